"""Join helpers that handle data skew."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from guildbook.parallelism import get_shuffle_partitions

# Salts are hash-partitioned, so several are needed per task to balance the load.
_SALTS_PER_TASK = 4
_MAX_SALTS = 2_000
_SAMPLE_FRACTION = 0.02
_MAX_PUSHDOWN_KEYS = 1_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def size_in_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is measured for a table on disk but greatly inflated for a join."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``rows`` stay within ``spark.sql.autoBroadcastJoinThreshold``."""
    return size_in_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def key_filter(keys_df: DataFrame, on: str) -> Column:
    """Build an IN predicate from the keys in ``keys_df``, or an always-true predicate if there are too many.

    Unlike a join, an IN list is pushed down to the scan, where buckets, statistics and Bloom filters can skip data.
    """
    keys = [key for (key,) in keys_df.select(on).take(_MAX_PUSHDOWN_KEYS + 1)]
    return col(on).isin(keys) if len(keys) <= _MAX_PUSHDOWN_KEYS else lit(True)


def push_down_key_filter(df: DataFrame, keys_df: DataFrame, on: str) -> DataFrame:
    """Apply ``key_filter`` to ``df``, unless ``df`` is too small to justify collecting the keys."""
    return df if fits_broadcast(df) else df.filter(key_filter(keys_df, on))


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, on: str) -> DataFrame:
    """Drop nearly all rows of ``df`` whose key is not in ``keys_df``, to reduce the shuffle in a later join.

    Only key hashes are broadcast. Returns ``df`` unchanged if it is small or the hashes are too large to broadcast.
    """
    hashes = keys_df.select(xxhash64(on).alias("_wanted"))
    if fits_broadcast(df) or not fits_broadcast(hashes):
        return df
    return df.join(
        broadcast(hashes.distinct()), xxhash64(on) == col("_wanted"), "left_semi"
    )


def skew_aware_join(
    facts: DataFrame,
    dim: DataFrame,
    on: str,
    how: str = "inner",
    *,
    spread_by: str,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts``, which may have skewed keys, to a dimension table ``dim`` with few rows per key.

    If ``dim`` is within ``spark.sql.autoBroadcastJoinThreshold``, it is broadcast to avoid shuffling the
    facts. Otherwise the join is salted: hot keys are detected by sampling, their fact rows are salted
    with a hash of ``spread_by``, and only their dimension rows are replicated for each salt.
    Sampling affects only partitioning, never the result.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. If ``facts`` is expensive to compute,
    pass a cheaper DataFrame with the same join keys as ``keys`` to sample from instead.
    """
    if fits_broadcast(dim):
        return facts.join(broadcast(dim), on, how)

    num_salts = min(get_shuffle_partitions(facts) * _SALTS_PER_TASK, _MAX_SALTS)
    key_hash = xxhash64(on)
    sampled = (
        (facts if keys is None else keys)
        .sample(_SAMPLE_FRACTION, seed=0)
        .select(key_hash.alias("key"))
    )
    hot_key_hashes = sampled.freqItems(["key"], support=2 / num_salts).first()[0]
    is_hot = key_hash.isin(hot_key_hashes)
    salted_facts = facts.withColumn(
        "_salt", when(is_hot, pmod(F.hash(spread_by), lit(num_salts))).otherwise(0)
    )
    salted_dim = dim.withColumn(
        "_salt", explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    )
    return salted_facts.join(salted_dim, [on, "_salt"], how).drop("_salt")
