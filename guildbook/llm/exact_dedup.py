"""Exact deduplication by merging sorted runs of digests up a binomial tree, using only built-in Spark functions.

Each leaf node sorts the digests of a few thousand consecutive documents into a run. Each round merges the runs of
``fan_in`` adjacent nodes (the ``holder`` column) into their parent. To avoid processing the whole corpus in one task
at the root, each round also splits every run into ``fan_in`` hash buckets by digest (the ``lane`` column). The bucket
count grows as the node count shrinks, so run length stays constant at any scale.

Each merge collapses duplicates into the entry with the smallest identifier. A duplicate group therefore takes one
entry per run regardless of its size, and document text is never shuffled.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    get,
    inline,
    isnull,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    pmod,
    regexp_replace,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    xxhash64,
)

from guildbook.llm.corpus import SPACE, let, row_key, take_rows, text_or_empty
from guildbook.operators.joins import skew_aware_join
from guildbook.parallelism import ensure_min_partitions
from guildbook.sources.scratch import stage

# monotonically_increasing_id stores the partition ID in the upper bits and the row number in the lower 33 bits.
_PARTITION_ID_EXPR = "shiftright(identifier.place, 33)"
_ROW_IN_PARTITION_EXPR = f"(identifier.place & {2**33 - 1})"


def without_spaces(text: Column) -> Column:
    """Remove all ASCII whitespace from the text."""
    return regexp_replace(text, f"{SPACE}+", "")


def find_exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = without_spaces,
    *,
    digest: Callable[[Column], Column] = xxhash64,
    fan_in: int = 8,
    run_length: int = 4096,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``row_key`` for each input row.

    Among rows with the same normalised text, the one with the longest original text is kept, with ties broken by the
    smallest ID. Runs are sorted by the short ``digest``, but entries are merged only if their length and SHA-256 also
    match, so digest collisions affect performance but never drop a document.

    Null text is treated as empty, long text is compared in full, and null IDs sort last. Identical rows are all
    counted and exactly one is kept. Other columns are ignored, and empty input produces an empty result.
    """
    if fan_in < 2 or run_length < 1:
        raise ValueError("fan_in must be at least 2 and run_length at least 1")
    fingerprints = stage(_compute_fingerprints(docs, normalise, digest))
    entries = _merge_tree(fingerprints, fan_in, run_length).select(inline("run"))
    duplicate_groups = stage(
        entries.filter("copies > 1").withColumnRenamed("identifier", "keeper")
    )
    canonical = coalesce("keeper", "identifier")
    return skew_aware_join(
        fingerprints, duplicate_groups, "fingerprint", "left", spread_by="identifier"
    ).select(
        "row_key.doc_id",
        canonical["doc_id"].alias("keep_id"),
        coalesce("copies", lit(1)).alias("group_size"),
        (canonical["place"] == col("identifier.place")).alias("kept"),
        lower(F.hex("fingerprint.sha256")).alias("text_sha256"),
        "row_key",
    )


def drop_exact_duplicates(
    docs: DataFrame, normalise: Callable[[Column], Column] = without_spaces
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, with all their original columns."""
    return take_rows(
        docs, find_exact_duplicates(docs, normalise).filter("kept"), row_key()
    )


def _compute_fingerprints(
    docs: DataFrame, normalise: Callable, digest: Callable
) -> DataFrame:
    """Compute each row's content ``fingerprint`` and an ``identifier`` that sorts the canonical row first."""
    normalised_df = ensure_min_partitions(docs.select("doc_id", "text")).select(
        row_key(),
        length(text_or_empty()).alias("n_chars"),
        normalise(text_or_empty()).alias("normal"),
    )
    return normalised_df.select(
        "row_key",
        struct(
            digest(col("normal")).cast("bigint").alias("digest"),
            octet_length("normal").alias("length"),
            unhex(sha2("normal", 256)).alias("sha256"),
        ).alias("fingerprint"),
        struct(
            (-col("n_chars")).alias("shortness"),
            isnull("row_key.doc_id").alias("unnamed"),
            "row_key.doc_id",
            monotonically_increasing_id().alias("place"),
        ).alias("identifier"),
    )


def _merge_tree(fingerprints: DataFrame, fan_in: int, run_length: int) -> DataFrame:
    """Merge up the tree and return the root's runs, one per hash bucket. Each fingerprint appears exactly once."""
    max_partition_id, max_row_index = fingerprints.selectExpr(
        f"max({_PARTITION_ID_EXPR})", f"max({_ROW_IN_PARTITION_EXPR})"
    ).first()
    nodes_per_partition = (max_row_index or 0) // run_length + 1
    num_nodes = ((max_partition_id or 0) + 1) * nodes_per_partition
    num_buckets = 1
    runs = _merge_runs(
        fingerprints.selectExpr(
            f"{_PARTITION_ID_EXPR} * {nodes_per_partition} + {_ROW_IN_PARTITION_EXPR} DIV {run_length} AS holder",
            "0L AS lane",
            "array(struct(fingerprint, identifier, 1L AS copies)) AS run",
        )
    )
    while num_nodes > 1:
        runs = _merge_runs(_route_to_parent(runs, num_buckets, fan_in))
        num_nodes = -(-num_nodes // fan_in)
        num_buckets = num_buckets * fan_in
    return runs


def _route_to_parent(runs: DataFrame, num_buckets: int, fan_in: int) -> DataFrame:
    """Assign each run to its parent node, splitting its hash bucket into ``fan_in`` sub-buckets."""

    def build_sub_run(index: Column) -> Column:
        bucket = col("lane") + index.cast("bigint") * num_buckets
        run = F.filter(
            "run",
            lambda entry: pmod(
                entry["fingerprint"]["digest"], lit(num_buckets * fan_in)
            )
            == bucket,
        )
        return struct(bucket.alias("lane"), run.alias("run"))

    sub_runs = transform(sequence(lit(0), lit(fan_in - 1)), build_sub_run)
    return runs.select(
        expr(f"holder DIV {fan_in}").alias("holder"), inline(sub_runs)
    ).filter("size(run) > 0")


def _merge_runs(runs: DataFrame) -> DataFrame:
    """Merge runs into one sorted, deduplicated run per node and hash bucket."""
    merged = sort_array(flatten(collect_list("run")))
    return runs.groupBy("holder", "lane").agg(
        let(merged, _collapse_duplicates).alias("run")
    )


def _collapse_duplicates(run: Column) -> Column:
    """Keep the first entry for each fingerprint in a sorted run, summing ``copies`` over its duplicates."""

    def is_group_start(pos: Column) -> Column:
        return ~get(run, pos - 1)["fingerprint"].eqNullSafe(run[pos]["fingerprint"])

    def collapse_group(start: Column, next_start: Column) -> Column:
        positions = sequence(start, coalesce(next_start, size(run)) - 1)
        group_size = aggregate(
            positions, lit(0).cast("bigint"), lambda acc, pos: acc + run[pos]["copies"]
        )
        return run[start].withField("copies", group_size)

    group_starts = F.filter(sequence(lit(0), size(run) - 1), is_group_start)
    return let(
        group_starts,
        lambda starts: transform(
            starts, lambda start, index: collapse_group(start, get(starts, index + 1))
        ),
    )
