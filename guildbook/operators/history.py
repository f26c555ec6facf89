"""Historical and point-in-time queries over the versioned personas and skill links."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    max_by,
    struct,
    when,
)

from guildbook import vocabulary
from guildbook.functions.dates import resolve_now, utc_month
from guildbook.operators.ordering import (
    group_consecutive_rows,
    top_per_key,
    with_previous_non_null,
)
from guildbook.operators.profiles import skill_sets, with_skills
from guildbook.operators.statistics import is_low_confidence
from guildbook.sources.store import Store


def personas_as_of(store: Store, as_of: datetime) -> DataFrame:
    """Return each stored member's persona at ``as_of``, that version's skills, and whether it was later superseded."""
    eligible_id = when(col("created_at") <= resolve_now(as_of), col("persona_id"))
    columns = ["persona_type", "confidence_score", "enrichment_version"]
    snapshot = (
        store.personas.groupBy("member_id")
        .agg(
            *(max_by(name, eligible_id).alias(name) for name in columns),
            (F.max("persona_id") > F.max(eligible_id)).alias("superseded"),
        )
        .filter("superseded IS NOT NULL")
        .join(store.members.select("member_id"), "member_id")
    )
    return with_skills(snapshot, store, per_version=True).select(
        "member_id", *columns, "skills", "superseded"
    )


def persona_periods(personas: DataFrame) -> DataFrame:
    """Collapse each member's consecutive rows with the same persona into validity periods."""
    history = personas.select(
        "member_id", "persona_id", "persona_type", "confidence_score", "created_at"
    )
    return group_consecutive_rows(
        history, "member_id", ["persona_id"], "persona_type"
    ).selectExpr(
        "member_id",
        "stretch AS spell",
        "persona_type",
        "first.created_at AS valid_from",
        "following.created_at AS valid_to",
        "length AS classifications",
        "last.confidence_score AS last_confidence",
    )


def persona_transitions(personas: DataFrame) -> DataFrame:
    """Count transitions between personas, including self-transitions and skipping fallback personas."""
    classified = personas.filter(
        ~col("persona_type").isin(*vocabulary.FALLBACK_PERSONAS)
    )
    history = classified.selectExpr(
        "member_id", "persona_id", "persona_type AS to_persona"
    )
    return (
        with_previous_non_null(
            history, "member_id", ["persona_id"], "to_persona", "from_persona"
        )
        .filter("from_persona IS NOT NULL")
        .groupBy("from_persona", "to_persona")
        .agg(
            count("*").alias("transitions"),
            count_distinct("member_id").alias("member_count"),
        )
        .withColumn(
            "share",
            expr("transitions / sum(transitions) OVER (PARTITION BY from_persona)"),
        )
    )


def persona_trend(personas: DataFrame) -> DataFrame:
    """Count members per persona at the end of each month that has at least one classification.

    Each member's history is first aggregated to one row per month, which bounds the window partition size.
    Members with the same persona and interval are counted before the interval is exploded into months.
    """
    history = personas.withColumn("month_start", utc_month(col("created_at")))
    months = (
        history.select("month_start")
        .distinct()
        .selectExpr("collect_list(month_start)")
        .scalar()
    )
    window = "OVER (PARTITION BY member_id ORDER BY month_start)"
    intervals = (
        history.groupBy("member_id", "month_start")
        .agg(
            F.max(
                struct(
                    "persona_id", "persona_type", is_low_confidence().alias("doubtful")
                )
            ).alias("latest")
        )
        .selectExpr(
            "month_start AS since",
            f"lead(month_start) {window} AS until",
            f"max(latest) {window} AS held",
        )
        .groupBy("since", "until", "held.persona_type")
        .agg(count("*").alias("members"), count_if("held.doubtful").alias("doubtful"))
    )
    months_in_interval = (
        "filter(months, month -> month >= since AND (until IS NULL OR month < until))"
    )
    return (
        intervals.withColumn("months", months)
        .withColumn("month_start", explode(expr(months_in_interval)))
        .groupBy("month_start", "persona_type")
        .agg(
            F.sum("members").alias("member_count"),
            F.sum("doubtful").alias("low_confidence"),
        )
    )


def skill_changes(store: Store) -> DataFrame:
    """Return the skills added or dropped between each member's two latest enrichment versions."""
    keys = ["member_id", "enrichment_version"]
    latest_two = top_per_key(
        store.personas.select(*keys).distinct(),
        ["member_id"],
        [desc("enrichment_version")],
        2,
    )
    return (
        latest_two.join(
            skill_sets(store.links, store.skills, per_version=True), keys, "left"
        )
        .selectExpr(
            "member_id",
            "struct(enrichment_version AS version, coalesce(skills, array()) AS skills) AS state",
        )
        .groupBy("member_id")
        .agg(F.min("state").alias("old"), F.max("state").alias("new"))
        .selectExpr(
            "*",
            """stack(2, 'added', array_except(new.skills, old.skills),
                        'dropped', array_except(old.skills, new.skills)) AS (change, names)""",
        )
        .selectExpr(
            "member_id",
            "explode(names) AS skill_name",
            "change",
            "old.version AS old_version",
            "new.version AS new_version",
        )
    )
