"""Streaming monitors for the audit log, persona classifications and model calls."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    expr,
    lit,
    pmod,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from guildbook import vocabulary
from guildbook.functions.dates import utc_day
from guildbook.models import CallPolicy
from guildbook.operators.audits import is_logged
from guildbook.operators.joins import skew_aware_join
from guildbook.operators.ordering import as_of_join
from guildbook.operators.statistics import is_low_confidence
from guildbook.sources.scratch import stage
from guildbook.sources.store import Changes, Store
from guildbook.sources.tables import MEMBER_PARTITION_EXPR, Table
from guildbook.streaming.sink import create_store_writer

_MICROSECOND = timedelta(microseconds=1)
_DAY_MICROS = timedelta(days=1) // _MICROSECOND
_WEEK_MICROS = 7 * _DAY_MICROS


def _time_partition_sql(micros_expr: str, period_micros: int) -> str:
    """Return SQL that maps epoch microseconds to the index of a time partition spanning ``period_micros``."""
    return f"({micros_expr} - pmod({micros_expr}, {period_micros})) DIV {period_micros}"


def _get_overlapping_partitions(
    df: DataFrame, micros_expr: str, lookback: int, lookahead: int, period_micros: int
) -> set[str]:
    """Return the time partitions within ``lookback`` microseconds before or ``lookahead`` after any row's timestamp."""
    partitions_expr = f"sequence({_time_partition_sql(f'{micros_expr} - {lookback}', period_micros)}, {_time_partition_sql(f'{micros_expr} + {lookahead}', period_micros)})"
    return {
        str(partition)
        for (partition,) in df.selectExpr(f"explode({partitions_expr})")
        .distinct()
        .collect()
    }


DAILY_ERROR_RATES = Table(
    "daily_error_rates",
    {
        "log_date": "date",
        "processing_stage": "string",
        "log_rows": "bigint",
        "errors": "bigint",
        "error_rate": "double",
    },
)
REVIEW_QUEUE = Table(
    "review_queue",
    {
        "member_id": "bigint",
        "persona_id": "bigint",
        "persona_type": "string",
        "confidence_score": "double",
        "times_low": "bigint",
    },
    part=MEMBER_PARTITION_EXPR,
)
_LOG_ENTRY_COLUMNS = {
    "log_id": "bigint",
    "member_id": "bigint",
    "logged_micros": "bigint",
}
_WEEK_PARTITION_EXPR = _time_partition_sql("logged_micros", _WEEK_MICROS)
ENRICHMENT_LAG = Table(
    "enrichment_lag",
    _LOG_ENTRY_COLUMNS | {"enrichment_status": "string", "lag_micros": "bigint"},
    part=_WEEK_PARTITION_EXPR,
)
ENRICHMENTS_SEEN = Table(
    "enrichments_seen",
    _LOG_ENTRY_COLUMNS | {"status": "string"},
    part=_WEEK_PARTITION_EXPR,
)
# Bursts are partitioned by day. The few that span midnight share a dedicated partition.
_OVERNIGHT_PARTITION = "overnight"
_FIRST_DAY, _LAST_DAY = (
    _time_partition_sql(f"unix_micros({column})", _DAY_MICROS)
    for column in ("started_at", "ended_at")
)
RATE_LIMIT_BURSTS = Table(
    "rate_limit_bursts",
    {
        "model_name": "string",
        "started_at": "timestamp",
        "ended_at": "timestamp",
        "calls": "bigint",
        "last_attempts": "bigint",
    },
    part=f"IF({_FIRST_DAY} = {_LAST_DAY}, string({_FIRST_DAY}), '{_OVERNIGHT_PARTITION}')",
)


def error_rates(log: DataFrame, store_path: str) -> DataStreamWriter:
    """Maintain ``DAILY_ERROR_RATES``. Streaming state holds one row per UTC day and stage."""
    daily_df = (
        log.groupBy(utc_day(col("logged_at")).alias("log_date"), "processing_stage")
        .agg(
            count("*").alias("log_rows"),
            count_if(col("status") == vocabulary.ERROR).alias("errors"),
        )
        .withColumn("error_rate", expr("errors / log_rows"))
    )
    return create_store_writer(
        daily_df,
        store_path,
        "error_rates",
        lambda _, batch_df: Changes(replace={DAILY_ERROR_RATES: batch_df}),
        "complete",
    )


def review_queue(
    personas: DataFrame, store_path: str, threshold: float = vocabulary.REVIEW_THRESHOLD
) -> DataStreamWriter:
    """Maintain ``REVIEW_QUEUE``: members whose latest persona has low confidence. State holds one row per member."""
    members_df = (
        personas.groupBy("member_id")
        .agg(
            expr("max(struct(persona_id, persona_type, confidence_score)) AS latest"),
            count_if(is_low_confidence(threshold)).alias("times_low"),
        )
        .select("member_id", "latest.*", "times_low")
    )

    def process_batch(store: Store, changed_df: DataFrame) -> Changes:
        partitions = REVIEW_QUEUE.parts_of(changed_df)
        unchanged_df = store.read(REVIEW_QUEUE, partitions).join(
            changed_df, "member_id", "left_anti"
        )
        return Changes(
            revise={
                REVIEW_QUEUE: (
                    partitions,
                    unchanged_df.unionByName(
                        changed_df.filter(is_low_confidence(threshold))
                    ),
                )
            }
        )

    return create_store_writer(
        members_df, store_path, "review_queue", process_batch, "update"
    )


def enrichment_lag(
    log: DataFrame, store_path: str, within: timedelta = timedelta(hours=1)
) -> DataStreamWriter:
    """Maintain ``ENRICHMENT_LAG``: each ingested record and its member's next enrichment, if at most ``within`` later.

    The two events may arrive in either order. Each batch reads and rewrites only the weekly partitions it affects,
    and recomputes existing matches only for members with a new enrichment in that batch.
    """
    max_lag_micros = within // _MICROSECOND
    is_load = is_logged(vocabulary.INGESTION, vocabulary.SUCCESS)
    events_df = log.filter(
        col("member_id").isNotNull() & (is_load | is_logged(vocabulary.ENRICHMENT))
    ).select(
        "log_id",
        "member_id",
        unix_micros("logged_at").alias("logged_micros"),
        "status",
        is_load.alias("is_load"),
    )

    def process_batch(store: Store, batch_df: DataFrame) -> Changes:
        affected_weeks = _get_overlapping_partitions(
            batch_df, "logged_micros", max_lag_micros, 0, _WEEK_MICROS
        )
        # A record ingested near the end of a week may match an enrichment in a later partition.
        lookup_weeks = {
            str(int(week) + offset)
            for week in affected_weeks
            for offset in range(max_lag_micros // _WEEK_MICROS + 2)
        }
        new_enrichments_df = ENRICHMENTS_SEEN.conform(batch_df.filter("NOT is_load"))
        members_df = stage(
            batch_df.groupBy("member_id").agg(bool_or(~col("is_load")).alias("reopens"))
        )

        stored_lags_df = skew_aware_join(
            store.read(ENRICHMENT_LAG, affected_weeks),
            members_df,
            "member_id",
            "left",
            spread_by="log_id",
        )
        stored_enrichments_df = skew_aware_join(
            store.read(ENRICHMENTS_SEEN, lookup_weeks),
            members_df,
            "member_id",
            "left_semi",
            spread_by="log_id",
        )
        loads_df = (
            stored_lags_df.filter("reopens")
            .select(*_LOG_ENTRY_COLUMNS)
            .union(batch_df.filter("is_load").select(*_LOG_ENTRY_COLUMNS))
        )
        enrichments_df = new_enrichments_df.unionByName(stored_enrichments_df)
        matched_df = as_of_join(
            loads_df,
            enrichments_df,
            "logged_micros",
            tie="log_id",
            key="member_id",
            forward=True,
        )
        lag = col("matched.logged_micros") - col("logged_micros")
        lags_df = matched_df.select(
            *_LOG_ENTRY_COLUMNS,
            when(lag <= max_lag_micros, col("matched.status")),
            when(lag <= max_lag_micros, lag),
        )
        unchanged_df = ENRICHMENT_LAG.conform(
            stored_lags_df.filter("reopens IS NOT TRUE")
        )
        return Changes(
            append={ENRICHMENTS_SEEN: new_enrichments_df},
            revise={ENRICHMENT_LAG: (affected_weeks, unchanged_df.union(lags_df))},
        )

    return create_store_writer(events_df, store_path, "enrichment_lag", process_batch)


def rate_limit_bursts(
    replies: DataFrame,
    store_path: str,
    gap: timedelta = timedelta(seconds=60),
    last_attempt: int = CallPolicy.attempts,
) -> DataStreamWriter:
    """Maintain ``RATE_LIMIT_BURSTS`` by sessionizing each model's rate-limited calls that are at most ``gap`` apart.

    Streaming state holds the IDs of all rate-limited calls, so duplicates are dropped however late they arrive.
    Each batch recomputes only the daily partitions within ``gap`` of its calls, plus the overnight partition.
    """
    calls_df = (
        replies.filter(col("http_status") == vocabulary.HTTP_RATE_LIMITED)
        .select("reply_id", "model_name", "called_at", "attempt")
        .dropDuplicates(["reply_id"])
        .selectExpr(
            "model_name",
            "called_at AS started_at",
            "called_at AS ended_at",
            "1L AS calls",
            f"bigint(attempt = {last_attempt}) AS last_attempts",
        )
    )

    def process_batch(store: Store, batch_df: DataFrame) -> Changes:
        gap_micros = gap // _MICROSECOND
        partitions = _get_overlapping_partitions(
            batch_df, "unix_micros(started_at)", gap_micros, gap_micros, _DAY_MICROS
        ) | {_OVERNIGHT_PARTITION}
        bursts_df = _merge_bursts(
            store.read(RATE_LIMIT_BURSTS, partitions).unionByName(batch_df), gap_micros
        )
        return Changes(revise={RATE_LIMIT_BURSTS: (partitions, bursts_df)})

    return create_store_writer(calls_df, store_path, "rate_limit_bursts", process_batch)


def _merge_bursts(bursts_df: DataFrame, gap_micros: int) -> DataFrame:
    """Merge each model's bursts that overlap or are at most ``gap_micros`` apart.

    Bursts starting in the same time bucket of width ``gap_micros`` always merge, so they are pre-aggregated.
    The window then processes at most one row per bucket in the affected days, regardless of call volume.
    """
    agg_exprs = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("calls").alias("calls"),
        F.sum("last_attempts").alias("last_attempts"),
    ]
    start_micros = unix_micros("started_at")
    model_window = Window.partitionBy("model_name").orderBy("started_at")
    max_previous_end = F.max(unix_micros("ended_at")).over(
        model_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bursts_df.groupBy(
            "model_name", start_micros - pmod(start_micros, lit(gap_micros))
        )
        .agg(*agg_exprs)
        .withColumn("opens", start_micros - max_previous_end > gap_micros)
        .withColumn("burst", count_if("opens").over(model_window))
        .groupBy("model_name", "burst")
        .agg(*agg_exprs)
    )
