"""Window operations for sequences that are too large for a single task.

A standard window sends all rows of a key, or of the whole table, to one task. These functions instead
range-partition by key and sort order, which splits a long sequence into balanced partitions. Windows
run within each partition, and cross-partition state (a count, the last value) is computed
from a summary with at most two rows per partition.

In all functions, ``order`` must uniquely order the rows within a key, and keys must not be null.
"""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from guildbook.sources.scratch import checkpoint

Order = Sequence[Column | str]

# monotonically_increasing_id stores the partition ID in its upper bits and the row index in the lower 33.
_PARTITION_ID = "CAST(shiftright(_slot, 33) AS INT)"
_ROW_IN_PARTITION = f"(_slot & {2**33 - 1})"
_PRECEDING_ROWS = (Window.unboundedPreceding, -1)


def _sort_into_partitions(df: DataFrame, order: Order) -> tuple[DataFrame, int]:
    """Return the sorted rows and partition count. Checkpointing keeps the sampled range bounds stable across reads."""
    sorted_df = checkpoint(
        df.orderBy(*order).withColumn("_slot", monotonically_increasing_id())
    )
    return (
        sorted_df.withColumn("_slice", expr(_PARTITION_ID)),
        sorted_df.rdd.getNumPartitions(),
    )


class _KeyedPartitions:
    """Rows range-partitioned by key and sort order, with per-key window specs within and across partitions."""

    def __init__(self, df: DataFrame, key: str, order: Order):
        partitioned, num_partitions = _sort_into_partitions(df, [key, *order])
        self.key = key
        self.inside = Window.partitionBy(key, "_slice").orderBy("_slot")
        self.across = Window.partitionBy(key).orderBy("_slice")
        self.rows = partitioned
        self.cut_rows = partitioned.limit(0)
        if num_partitions > 1:
            self.rows = partitioned.repartitionById(num_partitions, "_slice")
            # Only a key that starts a partition can span a boundary, so at most one row per partition is broadcast.
            boundary_keys = partitioned.filter(
                f"_slice > 0 AND {_ROW_IN_PARTITION} = 0"
            ).select(key)
            self.cut_rows = partitioned.join(broadcast(boundary_keys), key, "left_semi")

    def carry(
        self,
        df: DataFrame,
        boundary_rows: DataFrame,
        summary: list[Column],
        carried: list[Column],
    ) -> DataFrame:
        """Add the ``carried`` columns to ``df``, computed from a ``summary`` of ``boundary_rows`` per key and partition.

        A partition has at most two boundary keys, which bounds the broadcast size. All other keys get nulls.
        """
        carryover = (
            boundary_rows.groupBy(self.key, "_slice")
            .agg(*summary)
            .select(self.key, "_slice", *carried)
        )
        return df.join(broadcast(carryover), [self.key, "_slice"], "left")


def with_row_number(
    df: DataFrame, order: Order, output_col: str = "position", first: int = 1
) -> DataFrame:
    """Sort the rows and add a global row number starting at ``first``. Collects one count per partition."""
    partitioned, num_partitions = _sort_into_partitions(df, order)
    sizes = (
        dict(partitioned.groupBy("_slice").count().collect())
        if num_partitions > 1
        else {}
    )
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(num_partitions - 1)), initial=first
    )
    row_number = f"from_json('{json.dumps(list(offsets))}', 'array<bigint>')[_slice] + {_ROW_IN_PARTITION}"
    return partitioned.withColumn(output_col, expr(row_number)).drop("_slot", "_slice")


def with_row_number_per_key(
    df: DataFrame, key: str, order: Order, output_col: str = "position", first: int = 1
) -> DataFrame:
    """Add a row number within each key, starting at ``first``."""
    partitions = _KeyedPartitions(df, key, order)
    with_carryover = partitions.carry(
        partitions.rows,
        partitions.cut_rows,
        summary=[count("*").alias("size")],
        carried=[
            F.sum("size")
            .over(partitions.across.rowsBetween(*_PRECEDING_ROWS))
            .alias("_earlier")
        ],
    )
    row_number = (
        coalesce("_earlier", lit(0))
        + F.row_number().over(partitions.inside)
        + (first - 1)
    )
    return with_carryover.select(*df.columns, row_number.alias(output_col))


def with_preceding_sums(
    df: DataFrame, key: str, order: Order, **totals: str
) -> DataFrame:
    """Add running sums per key, excluding the current row. ``totals`` maps output names to source columns."""
    partitions = _KeyedPartitions(df, key, order)
    with_carryover = partitions.carry(
        partitions.rows,
        partitions.cut_rows,
        summary=[F.sum(value_col).alias(name) for name, value_col in totals.items()],
        carried=[
            F.sum(name)
            .over(partitions.across.rowsBetween(*_PRECEDING_ROWS))
            .alias(f"_earlier_{name}")
            for name in totals
        ],
    )

    def sum_preceding(name: str, value_col: str) -> Column:
        local_sum = F.sum(value_col).over(
            partitions.inside.rowsBetween(*_PRECEDING_ROWS)
        )
        return (
            coalesce(f"_earlier_{name}", lit(0)) + coalesce(local_sum, lit(0))
        ).alias(name)

    return with_carryover.select(
        *df.columns,
        *(sum_preceding(name, value_col) for name, value_col in totals.items()),
    )


def with_previous_non_null(
    df: DataFrame, key: str, order: Order, value_col: str, output_col: str
) -> DataFrame:
    """Add the last non-null value of ``value_col`` from the preceding rows of the same key."""
    partitions = _KeyedPartitions(df, key, order)
    last_value = last(value_col, ignorenulls=True)
    with_carryover = partitions.carry(
        partitions.rows,
        partitions.cut_rows,
        summary=[
            max_by(value_col, when(col(value_col).isNotNull(), col("_slot"))).alias(
                value_col
            )
        ],
        carried=[
            last_value.over(partitions.across.rowsBetween(*_PRECEDING_ROWS)).alias(
                "_earlier"
            )
        ],
    )
    previous_value = coalesce(
        last_value.over(partitions.inside.rowsBetween(*_PRECEDING_ROWS)), "_earlier"
    )
    return with_carryover.select(*df.columns, previous_value.alias(output_col))


def as_of_join(
    probes: DataFrame,
    events: DataFrame,
    time_col: str,
    tie: str,
    key: str | None = None,
    forward: bool = False,
) -> DataFrame:
    """Add the nearest event with the same key to each probe row as the struct ``matched``, or null if none exists.

    Matches the latest event at or before the probe's ``time_col`` (highest ``tie`` breaks ties), or with
    ``forward`` the earliest at or after it (lowest ``tie`` breaks ties). Both sides are unioned into one
    sorted sequence, so probe-event pairs are never materialized.
    """
    group_key = col(key) if key else lit(0)
    combined = probes.withColumn("_group", group_key).unionByName(
        events.select(
            group_key.alias("_group"), time_col, struct(*events.columns).alias("_event")
        ),
        allowMissingColumns=True,
    )
    direction = desc if forward else asc
    # Probes with the same timestamp get the same match; the hash only distributes them across partitions.
    order = [
        direction(time_col),
        col("_event").isNull(),
        direction(f"_event.{tie}"),
        xxhash64(*probes.columns),
    ]
    filled = with_previous_non_null(combined, "_group", order, "_event", "matched")
    return filled.filter("_event IS NULL").select(*probes.columns, "matched")


def group_consecutive_rows(
    df: DataFrame, key: str, order: Order, label_col: str
) -> DataFrame:
    """Return one row per maximal group of a key's consecutive rows with equal non-null labels (gaps and islands).

    The output has the key, the label, ``stretch`` (the 1-based group number within the key), ``length``, and
    structs for the group's ``first`` and ``last`` rows and the ``following`` row (null for the key's last group).
    """
    partitions = _KeyedPartitions(df, key, order)
    row = struct(*(column for column in df.columns if column not in (key, label_col)))
    is_group_start = ~lag(label_col).over(partitions.inside).eqNullSafe(col(label_col))
    helper_columns = {
        "_row": row,
        "_next": lead(row).over(partitions.inside),
        "_opens": is_group_start.cast("int"),
    }

    def with_local_group_ids(partitioned: DataFrame) -> DataFrame:
        return partitioned.withColumns(helper_columns).withColumn(
            "_piece", F.sum("_opens").over(partitions.inside)
        )

    continues_group = (
        lag("last_label")
        .over(partitions.across)
        .eqNullSafe(col("first_label"))
        .cast("int")
    )
    with_carryover = partitions.carry(
        with_local_group_ids(partitions.rows),
        with_local_group_ids(partitions.cut_rows),
        summary=[
            F.max("_piece").alias("pieces"),
            min_by(label_col, "_slot").alias("first_label"),
            max_by(label_col, "_slot").alias("last_label"),
            min_by("_row", "_slot").alias("first_row"),
        ],
        carried=[
            (
                F.sum(col("pieces") - continues_group).over(partitions.across)
                - col("pieces")
            ).alias("_earlier"),
            lead("first_row").over(partitions.across).alias("_next_slice"),
        ],
    )
    return with_carryover.groupBy(
        key, label_col, expr("coalesce(_earlier, 0) + _piece").alias("stretch")
    ).agg(
        count("*").alias("length"),
        min_by("_row", "_slot").alias("first"),
        max_by("_row", "_slot").alias("last"),
        max_by(coalesce("_next", "_next_slice"), "_slot").alias("following"),
    )


def top_per_key(
    df: DataFrame,
    key: list[str],
    order: Order,
    limit: int,
    output_col: str = "position",
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1.

    Spark applies the limit in each map task before the shuffle, so hot keys do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return df.withColumn(output_col, row_number).filter(col(output_col) <= limit)
