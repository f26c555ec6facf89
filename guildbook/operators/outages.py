"""Enrichment with a circuit breaker that detects model outages from call results and halts the affected runs.

Without it, an outage would replace every valid persona in a run with the ``Error`` fallback. Records from all runs
are sent in order, in batches (waves) of increasing size. After each batch, the circuit breaker checks each
run's most recent records, and any run that trips it is excluded from subsequent batches.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lag

from guildbook import vocabulary
from guildbook.models import CircuitBreaker
from guildbook.operators.enrichment import Enricher
from guildbook.operators.joins import skew_aware_join
from guildbook.operators.ordering import with_row_number_per_key
from guildbook.sources.filesystem import escape_glob
from guildbook.sources.scratch import new_scratch_path, stage

# A run's next batch holds up to this multiple of the number of records it has already sent.
_GROWTH_FACTOR = 7


class CircuitBreakerResult(NamedTuple):
    """The ``enriched`` records of completed runs, and the ``run_id`` and ``halted_at`` of each halted run."""

    enriched: DataFrame
    halts: DataFrame


def enrich_until_outage(
    enricher: Enricher, records: DataFrame, journal: str
) -> CircuitBreakerResult:
    """Run ``Enricher.enrich`` on records with a ``run_id``, applying the circuit breaker from the enricher's policy.

    ``halted_at`` is the ``record_id`` at which a run tripped the breaker, regardless of batch boundaries. Later
    records are sent only if they are in the same batch. If no breaker is configured, no run halts.
    """
    breaker, halts = enricher.policy.breaker, records.selectExpr(
        "run_id", "record_id AS halted_at"
    ).limit(0)
    if not breaker:
        return CircuitBreakerResult(enricher.enrich(records, journal), halts)

    def exclude_halted_runs(df: DataFrame) -> DataFrame:
        return skew_aware_join(df, halts, "run_id", "left_anti", spread_by="place")

    spark = records.sparkSession
    results_path = new_scratch_path(records.sparkSession, "waves")
    pending = numbered = stage(
        with_row_number_per_key(records, "run_id", ["record_id"], "place")
    )
    offset = 0
    while True:
        batch_size = max(breaker.first_wave, _GROWTH_FACTOR * offset)
        batch_size = min(batch_size, enricher.policy.wave_size or batch_size)
        batch = enricher.enrich(
            pending.filter(col("place") <= offset + batch_size), journal
        )
        batch.write.parquet(results_path, mode="append")
        results = spark.read.schema(batch.schema).parquet(escape_glob(results_path))
        recent = exclude_halted_runs(
            results.filter(col("place") > offset - breaker.window)
        )
        halts, offset = (
            stage(halts.union(find_first_breaker_trips(recent, breaker))),
            offset + batch_size,
        )
        pending = exclude_halted_runs(numbered.filter(col("place") > offset))
        if pending.isEmpty():
            return CircuitBreakerResult(
                exclude_halted_runs(results).drop("place"), halts
            )


def find_first_breaker_trips(results: DataFrame, breaker: CircuitBreaker) -> DataFrame:
    """Return ``halted_at`` per ``run_id``: the first record that reaches the failure threshold in a sliding window.

    ``results`` must include ``place``, the row number within the run. Failures are assigned to overlapping buckets
    two windows wide, so no task has to process an entire run.
    """
    bucket = expr(f"place DIV {breaker.window}")
    failures = results.filter(col("outcome") == vocabulary.CALL_FAILED).select(
        "run_id", "record_id", "place"
    )
    bucket_window = Window.partitionBy("run_id", "stretch").orderBy("place")
    return (
        failures.withColumn("stretch", explode(array(bucket, bucket + 1)))
        .withColumn("since", lag("place", breaker.failures - 1).over(bucket_window))
        .filter(col("place") - col("since") < breaker.window)
        .groupBy("run_id")
        .agg(F.min("record_id").alias("halted_at"))
    )
