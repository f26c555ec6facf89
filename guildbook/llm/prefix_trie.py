"""Build a prefix trie of conversations and count the words saved by deduplicating shared prefixes.

Each node represents a prefix of turns and is keyed by the cumulative sum of their hashes, so the text is read once and
never shuffled. The sums are range-partitioned and the nodes are pre-aggregated before the shuffle, so neither a very
long conversation nor a very common prefix causes skew. Subtree totals are computed by ``tree_contraction``.
"""

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    conv,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sha2,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    substring,
    unhex,
)

from guildbook.llm.corpus import WORD, text_or_empty
from guildbook.llm.tree_contraction import compute_subtree_totals
from guildbook.operators.joins import skew_aware_join, union_all
from guildbook.operators.ordering import with_row_number_per_key, with_preceding_sums
from guildbook.sources.scratch import stage

# Each turn adds a signed 44-bit value to each lane, giving a 132-bit hash. The sums grow too slowly to overflow.
_HASH_LANES = ("lane_0", "lane_1", "lane_2")
_LANE_DIGITS = 11

# Ids are concatenated in chunks of at most 2 ** _CHUNK_BITS.
_CHUNK_BITS = 10
_DIGESTS_PER_BATCH = 10_000


class Trie(NamedTuple):
    """A trie's ``nodes``, plus ``ends``, which maps each conversation's ``member_id`` to its terminal node.

    A node is keyed by ``conv_id`` (its smallest member id) and ``depth``. Its other columns are ``parent_conv_id``,
    ``n_convs`` (member count), ``n_children``, ``n_words`` (in its last turn), and the subtree totals ``n_leaves`` and
    ``saved_tokens`` (words saved by storing each shared turn once).
    """

    nodes: DataFrame
    ends: DataFrame


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """Build a trie from ``turns``, which has columns ``conv_id``, ``turn`` (the sort key), ``role`` and ``text``.

    The root has depth 0 and no text. A ``conv_id`` that appears only in ``conversations`` belongs only to the root.

    A null role or text is treated as empty, and long text is compared in full. A null ``turn`` sorts first, ties are
    broken by role and then by the SHA-256 of the text, and duplicate rows count as separate turns. Rows with a null
    ``conv_id`` are dropped. Other columns are ignored, and empty input produces no root.
    """
    turn_prefixes = stage(_compute_prefixes(turns))
    id_dfs = [
        turn_prefixes.select("conv_id"),
        *([] if conversations is None else [conversations.select(_conv_id())]),
    ]
    root_members = union_all(id_dfs).filter("conv_id IS NOT NULL").distinct()
    root_members = root_members.select(
        "conv_id",
        _prefix("0L", *["0L"] * len(_HASH_LANES)).alias("prefix"),
        lit(0).alias("n_words"),
    )
    memberships = union_all([turn_prefixes, root_members])

    prefixes = stage(
        memberships.groupBy("prefix", "shorter", "n_words").agg(
            F.min("conv_id").alias("conv_id"), count("*").alias("n_convs")
        )
    )
    node_ids = prefixes.select("prefix", "conv_id")
    child_counts = prefixes.groupBy(col("shorter").alias("prefix")).agg(
        count("*").alias("n_children")
    )
    with_parents = skew_aware_join(
        prefixes,
        node_ids.toDF("shorter", "parent_conv_id"),
        "shorter",
        "left",
        spread_by="prefix",
    )
    tree = stage(
        with_parents.join(child_counts, "prefix", "left").selectExpr(
            "struct(conv_id, prefix.depth AS depth) AS node",
            "IF(prefix.depth = 0, NULL, struct(parent_conv_id AS conv_id, prefix.depth - 1 AS depth)) AS parent",
            "n_convs",
            "coalesce(n_children, 0) AS n_children",
            "n_words",
        )
    )
    metrics = {
        "n_leaves": expr("int(n_children = 0)"),
        "saved_tokens": expr("(n_convs - 1) * n_words"),
    }
    totals = compute_subtree_totals(
        tree.withColumns(metrics), list(metrics), _is_splice_scheduled
    )
    nodes = tree.join(totals, "node").selectExpr(
        "node.*",
        "parent.conv_id AS parent_conv_id",
        "n_convs",
        "n_children",
        *metrics,
        "n_words",
    )

    longest_prefixes = memberships.groupBy(col("conv_id").alias("member_id")).agg(
        F.max("prefix").alias("prefix")
    )
    ends = skew_aware_join(
        longest_prefixes, node_ids, "prefix", spread_by="member_id", keys=memberships
    )
    return Trie(nodes, ends.select("member_id", "conv_id", "prefix.depth"))


def with_end_digests(trie: Trie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, the hash of the sorted, comma-separated ids of conversations ending there.

    SHA-256 consumes its input sequentially, so it cannot be parallelised. Instead, the ids are sorted and concatenated
    in parallel chunks, and each node's chunks are streamed through the hash without holding them all in memory.
    """
    key_cols = ["conv_id", "depth"]
    id_chunks = trie.ends.groupBy(
        *key_cols, shiftright("member_id", _CHUNK_BITS).alias("stretch")
    ).agg(
        array_join(sort_array(collect_list("member_id")), ",")
        .cast("binary")
        .alias("ids")
    )

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def iter_digests() -> Iterator[dict]:
            for key, rows in groupby(
                (row for batch in batches for row in batch.to_pylist()),
                key=itemgetter(*key_cols),
            ):
                hasher = hashlib.sha256(next(rows)["ids"])
                for row in rows:
                    hasher.update(b"," + row["ids"])
                yield dict(zip(key_cols, key), ends_sha256=hasher.hexdigest())

        for digest_batch in batched(iter_digests(), _DIGESTS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(digest_batch))

    sorted_chunks = id_chunks.repartition(*key_cols).sortWithinPartitions(
        *key_cols, "stretch"
    )
    digests = sorted_chunks.mapInArrow(
        hash_partition, "conv_id bigint, depth bigint, ends_sha256 string"
    )
    nodes = trie.nodes.join(digests, key_cols, "left").fillna(
        hashlib.sha256().hexdigest(), ["ends_sha256"]
    )
    return nodes.selectExpr("* EXCEPT (n_words)", "n_words")


def _conv_id() -> Column:
    return col("conv_id").cast("bigint").alias("conv_id")


def _prefix(depth: str, *lanes: str) -> Column:
    return struct(
        *(
            expr(value).alias(name)
            for name, value in zip(("depth", *_HASH_LANES), (depth, *lanes))
        )
    )


def _compute_prefixes(turns: DataFrame) -> DataFrame:
    """Return each turn's ``conv_id``, ``n_words``, the ``prefix`` ending at it, and the parent prefix (``shorter``)."""
    turn_digests = turns.filter(col("conv_id").isNotNull()).select(
        _conv_id(),
        "turn",
        coalesce(col("role").cast("string"), lit("")).alias("role"),
        unhex(sha2(text_or_empty(), 256)).alias("digest"),
        regexp_count(text_or_empty(), lit(WORD)).cast("bigint").alias("n_words"),
        # Tiebreaker that lets duplicate rows be split across partitions; their order does not affect the result.
        monotonically_increasing_id().alias("row"),
    )
    numbered_turns = with_row_number_per_key(
        stage(turn_digests),
        "conv_id",
        [asc_nulls_first("turn"), "role", "digest", "row"],
        "depth",
    )

    def extract_lane(index: int) -> Column:
        digits = substring("step", 1 + index * _LANE_DIGITS, _LANE_DIGITS)
        return (conv(digits, 16, 10).cast("bigint") - 16**_LANE_DIGITS // 2).alias(
            _HASH_LANES[index]
        )

    turn_hash = expr("sha2(concat(digest, binary(concat(depth, ':', role))), 256)")
    hashed_turns = numbered_turns.withColumn("step", turn_hash).select(
        "conv_id", "depth", "n_words", *map(extract_lane, range(len(_HASH_LANES)))
    )
    preceding_sums = {f"before_{lane}": lane for lane in _HASH_LANES}
    return with_preceding_sums(
        hashed_turns, "conv_id", ["depth"], **preceding_sums
    ).select(
        "conv_id",
        "n_words",
        _prefix(
            "bigint(depth)",
            *(f"{sum_col} + {lane}" for sum_col, lane in preceding_sums.items()),
        ).alias("prefix"),
        _prefix("bigint(depth - 1)", *preceding_sums).alias("shorter"),
    )


def _is_splice_scheduled(node: Column, round_number: int) -> Column:
    """Return whether ``node`` is scheduled to be spliced out in this round.

    Splicing out odd depths first, then odd multiples of two, and so on, halves each chain in every round.
    """
    return node["depth"].bitwiseAND(-node["depth"]) == shiftleft(
        lit(1).cast("bigint"), round_number
    )
