"""Detect drift between the store and a replica of the member profiles."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    equal_null,
    isnull,
    sha2,
    size,
    struct,
    unhex,
    when,
)

from guildbook.operators.profiles import Cohort, full_profiles
from guildbook.sources.store import Store

MISSING = "missing"
STALE = "stale"
SURPLUS = "surplus"


def detect_profile_drift(store: Store, replica: DataFrame) -> DataFrame:
    """Return each ``member_id`` for which ``replica`` differs from the store, with the type of ``drift``.

    ``replica`` has one row per ``member_id`` and any subset of the ``full_profiles`` columns; only those are compared.
    A member is ``missing`` if only in the store, ``surplus`` if only in the replica, or ``stale`` if values differ,
    in which case ``differing_columns`` lists the columns alphabetically. Comparisons are null-safe.

    Bios are replaced by their SHA-256 digest during the scan to avoid shuffling the full text.
    """
    columns = sorted(set(replica.columns) - {"member_id"})

    def pack_columns(profiles: DataFrame, alias: str) -> DataFrame:
        return profiles.select("member_id", struct("member_id", *columns).alias(alias))

    stored = full_profiles(
        Cohort(
            _with_bio_digest(store.members),
            store.flagged_personas,
            store.links,
            store.skills,
        )
    )
    joined = pack_columns(stored, "stored").join(
        pack_columns(_with_bio_digest(replica), "copied"), "member_id", "full"
    )

    row_drift = when(isnull("copied"), MISSING).when(isnull("stored"), SURPLUS)
    names = (
        when(row_drift.isNull() & ~equal_null(f"stored.{name}", f"copied.{name}"), name)
        for name in columns
    )
    differing = array_compact(array(*names)).cast("array<string>")
    drift = row_drift.when(size(differing) > 0, STALE)
    return joined.select(
        "member_id", drift.alias("drift"), differing.alias("differing_columns")
    ).dropna(subset="drift")


def _with_bio_digest(profiles: DataFrame) -> DataFrame:
    if "bio_or_comment" not in profiles.columns:
        return profiles
    return profiles.withColumn("bio_or_comment", unhex(sha2("bio_or_comment", 256)))
