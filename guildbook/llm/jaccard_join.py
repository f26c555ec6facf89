"""Exact Jaccard self-join on word shingles, using a forest of signature trees to find near-duplicate clusters or pairs.

A single tree over the whole corpus would prune nothing, because the bitmaps of its upper nodes are saturated. Instead,
the distinct shingle sets are distributed over many trees such that any two similar sets share a tree, and each tree is
self-joined by dual-tree traversal (see ``signature_tree``).

1. **Blocking.** Shingles are hashed into buckets. Similar sets differ in few shingles, hence in few buckets, and so
   match exactly on one of the buckets that ``routing_keys`` selects. Sets that share a key are assigned to the tree of
   the first such set, and heavily overlapping trees are merged. A key covers several shingles from across a text, so
   common phrases do not inflate the trees. A common passage can; such a tree is split using the shingles that are
   absent from its representative set.
2. **Subtree traversal.** Each tree is partitioned into task-sized subtrees, which are traversed independently. Most
   trees consist of a single subtree.
3. **Prefix filtering.** A large tree that is not yet a single component contains texts that overlap but fall below the
   threshold, such as those generated from one template. It is split on the shingles with the lowest document frequency.
   This also gives, for each set, the number of shingles that cannot contribute to an overlap.
4. **Cross-subtree traversal.** The upper levels of larger trees are traversed with Spark joins, one level at a time.
   Node pairs are pruned if their maximum overlap is too small or they are already connected; each remaining pair of
   subtrees becomes a task.

There are no false negatives. Shingles are compared by their 64-bit hashes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    first,
    greatest,
    lit,
    row_number,
    struct,
    xxhash64,
)
from xxhash import xxh3_128_digest

from guildbook.llm.chunks import iter_chunks
from guildbook.llm.corpus import row_key, take_rows, text_or_empty
from guildbook.llm.shingles import mix64, build_shingle_sets
from guildbook.llm.signature_tree import Traversal
from guildbook.operators.components import with_component
from guildbook.operators.joins import skew_aware_join, union_all
from guildbook.operators.ordering import with_preceding_sums
from guildbook.parallelism import get_shuffle_partitions, ensure_min_partitions
from guildbook.shipping import ship_library
from guildbook.sources.scratch import stage

_CROWN_FAN_OUT = 16
_GRAFTED_SHARE = 0.7
_LINKS_PER_BATCH = 10_000
# With fewer subtrees, comparing all subtree pairs is cheaper than splitting the tree.
_SUBTREES_WORTH_THINNING = 8
# The equivalent cutoff for prefix filtering, measured in subtrees outside the tree's largest component.
_SUBTREES_WORTH_COUNTING = 3


@dataclass(frozen=True)
class Similarity:
    """Join settings: documents match if their ``shingle_words``-word shingles have Jaccard similarity >= ``threshold``.

    A subtree is limited to roughly ``subtree_sets`` sets or ``subtree_shingles`` shingles. These limits bound task
    memory and do not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    subtree_sets: int = 512
    subtree_shingles: int = 1 << 18

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.subtree_sets, self.subtree_shingles) < 1
        ):
            raise ValueError(
                "threshold must be above 0 and at most 1, and the counts at least 1"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as an exact fraction, so that pairs exactly at the threshold match."""
        return Fraction(str(self.threshold))

    @property
    def load(self) -> Column:
        """The amount a set counts toward the ``subtree_shingles`` limit."""
        return greatest(
            "n_shingles", lit(math.ceil(self.subtree_shingles / self.subtree_sets))
        )


class _Forest(NamedTuple):
    """Input rows with their set ``digest``, distinct sets (one ``node`` each), tree members, and member texts.

    Each member has ``tree``, ``node`` and ``n_shingles``, plus its tree's total ``load`` and representative node
    (``typical``).
    """

    rows: DataFrame
    sets: DataFrame
    members: DataFrame
    texts: DataFrame


def find_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns ``doc_id``, ``n_shingles``, ``component_id``, ``component_size``, ``kept`` and ``row_key`` for every row.
    A component is identified by its smallest ``doc_id``, and that row is flagged as ``kept``.

    Null or blank texts have no shingles and match nothing; long texts are not truncated. Null IDs sort last. Duplicate
    rows match each other, and exactly one of them is kept. Other columns are ignored, and empty input produces an empty
    result.
    """
    forest = _build_forest(docs, similarity)
    return _assign_component_ids(
        forest, _find_connected_components(forest.members, forest.texts, similarity)
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the row that ``find_near_duplicates`` keeps for each component, with all its original columns."""
    return take_rows(
        docs, find_near_duplicates(docs, similarity).filter("kept"), row_key()
    )


def find_similar_pairs(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and a mapping from documents to sets.

    A set is identified by its smallest ``doc_id``. Pairs have ``set_id``, the larger ``other_id`` and their ``jaccard``
    similarity. The mapping has ``doc_id`` and ``set_id`` for every row with at least one word. Large near-duplicate
    clusters produce very many pairs, so use ``find_near_duplicates`` if only the clusters are needed.
    """
    forest = _build_forest(docs, similarity)
    members = forest.members.selectExpr(
        "tree", "node", "n_shingles", "node AS component"
    )
    members = _split_dense_trees(members, forest.texts, similarity)
    subtree_members = _assign_subtrees(
        members, ["unshared", "n_shingles", "node"], similarity
    )
    links = _traverse(
        _find_candidate_subtree_pairs(subtree_members, similarity),
        forest.texts,
        similarity,
        every_link=True,
    )
    for side, other_side in ("ab", "ba"):
        set_ids = forest.sets.selectExpr(
            f"node AS {side}", f"first.row_key.doc_id AS {side}_id"
        )
        links = skew_aware_join(links, set_ids, side, spread_by=other_side)
    pairs = links.selectExpr(
        "least(a_id, b_id) AS set_id", "greatest(a_id, b_id) AS other_id", "jaccard"
    ).distinct()
    set_ids = forest.sets.selectExpr("digest", "first.row_key.doc_id AS set_id")
    return pairs, skew_aware_join(
        forest.rows, set_ids, "digest", spread_by="rank"
    ).select("rank.row_key.doc_id", "set_id")


def routing_keys(
    tokens: np.ndarray, threshold: Fraction, common_tokens: np.ndarray | None = None
) -> np.ndarray:
    """Return blocking keys such that any two similar, non-empty sets share at least one.

    The number of hash buckets depends on the size class of the larger set, so each set emits keys for every class that
    a larger match could fall into. Two similar sets differ in at most ``max_diff`` shingles. With buckets ranked the
    same way on both sides (largest first), their top matching bucket is among the first ``max_diff + 1`` of each.
    Passing ``common_tokens``, which must be the same for both sets, increases the bucket count and gives all other
    tokens a much higher weight.
    """
    numerator, denominator = threshold.as_integer_ratio()
    max_diff = len(tokens) * (denominator - numerator) // numerator
    bucket_factor, weights = (
        (1.25, None)
        if common_tokens is None
        else (3, np.where(np.isin(tokens, common_tokens), 1, 1000))
    )
    token_hashes = mix64(tokens)
    keys = []
    for size_class in range(
        len(tokens).bit_length(), (len(tokens) + max_diff).bit_length() + 1
    ):
        n_buckets = (
            int(2**size_class * (denominator - numerator) // numerator * bucket_factor)
            + 1
        )
        bucket_ids = (tokens % np.uint64(n_buckets)).astype(np.intp)
        bucket_hashes = mix64(
            np.arange(n_buckets, dtype=np.uint64) + np.uint64(size_class << 48)
        )
        np.add.at(bucket_hashes, bucket_ids, token_hashes)
        keys.append(
            bucket_hashes[
                np.argsort(-np.bincount(bucket_ids, weights, n_buckets), kind="stable")[
                    : max_diff + 1
                ]
            ]
        )
    return np.concatenate(keys).view(np.int64)


def _build_forest(docs: DataFrame, similarity: Similarity) -> _Forest:
    ship_library(docs.sparkSession)
    texts = docs.select(row_key(), text_or_empty().alias("text"))
    rank_expr = "struct(isnull(row_key.doc_id) AS unnamed, row_key, monotonically_increasing_id() AS place) AS rank"
    rows = stage(
        _compute_set_signatures(ensure_min_partitions(texts), similarity).selectExpr(
            rank_expr, "n_shingles", "digest", "keys"
        )
    )
    non_empty = rows.filter("n_shingles > 0")
    by_set = non_empty.groupBy("digest", "n_shingles").agg(
        F.min("rank").alias("first"), count("*").alias("copies")
    )
    sets = stage(by_set.withColumn("node", col("first.place")))

    # Assign rows to trees before deduplicating identical sets, to avoid an extra shuffle of all the keys.
    nodes = non_empty.selectExpr("rank.place AS node", "digest", "keys")
    assignments = _assign_trees(nodes.drop("digest")).join(nodes.drop("keys"), "node")
    deduplicated = (
        assignments.groupBy("tree", "digest")
        .agg(F.max("kinship").alias("kinship"))
        .join(sets, "digest")
    )
    members = _add_tree_stats(
        deduplicated.select("tree", "node", "n_shingles", "kinship", "first.row_key"),
        similarity,
    )

    member_keys = members.groupBy("row_key").agg(first("node").alias("node"))
    texts = stage(
        texts.dropDuplicates(["row_key"])
        .join(member_keys.hint("merge"), "row_key")
        .select("node", "text")
    )
    return _Forest(
        rows,
        sets,
        _split_large_trees(members.drop("row_key"), texts, similarity),
        texts,
    )


def _compute_set_signatures(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute the size, ``digest`` and routing ``keys`` of each row's shingle set."""

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        threshold = similarity.ratio
        for chunk in iter_chunks(batches):
            sets = build_shingle_sets(chunk["text"], similarity.shingle_words)
            yield pa.record_batch(
                {
                    "row_key": chunk["row_key"],
                    "n_shingles": pa.array(
                        [len(tokens) for tokens in sets], pa.int64()
                    ),
                    "digest": pa.array(
                        [xxh3_128_digest(tokens.tobytes()) for tokens in sets],
                        pa.binary(),
                    ),
                    "keys": pa.array(
                        [routing_keys(tokens, threshold) for tokens in sets],
                        pa.list_(pa.int64()),
                    ),
                }
            )

    key_type = texts.schema["row_key"].dataType.simpleString()
    return texts.mapInArrow(
        compute_signatures,
        f"row_key {key_type}, n_shingles bigint, digest binary, keys array<bigint>",
    )


def _assign_trees(nodes: DataFrame) -> DataFrame:
    """Map each node's ``keys`` to trees, with one row per ``tree`` and ``node``. Nodes that share no key are dropped.

    ``kinship`` is the summed frequency of the keys that assign the node to that tree.
    """
    node_cols = nodes.drop("keys").columns
    postings = nodes.select(explode("keys").alias("key"), *node_cols)
    key_stats = postings.groupBy("key").agg(
        F.min("node").alias("tree"), count("*").alias("holders")
    )
    assignments = skew_aware_join(
        postings, stage(key_stats.filter("holders > 1")), "key", spread_by="node"
    )
    return (
        assignments.repartition("node")
        .groupBy("tree", *node_cols)
        .agg(F.sum("holders").alias("kinship"))
    )


def _merge_overlapping_trees(assignments: DataFrame) -> DataFrame:
    """Merge each tree into a larger one that already contains most of its members. Shared members then appear twice.

    A near-duplicate cluster initially spans many trees, one for each set that is the first to have some key. Without
    merging, its pairs would be compared in all of them.
    """
    assignments = stage(assignments)
    with_sizes = skew_aware_join(
        assignments,
        stage(assignments.groupBy("tree").agg(count("*").alias("size"))),
        "tree",
        spread_by="node",
    )
    largest_tree = F.max(struct("size", "tree")).over(Window.partitionBy("node"))[
        "tree"
    ]
    votes = (
        with_sizes.select("tree", "size", largest_tree.alias("stock"))
        .filter("stock != tree")
        .groupBy("tree", "size", "stock")
    )
    merge_targets = stage(
        votes.count()
        .filter(col("count") >= _GRAFTED_SHARE * col("size"))
        .select("tree", "stock")
    )
    return skew_aware_join(
        assignments, merge_targets, "tree", "left", spread_by="node"
    ).withColumn("tree", coalesce("stock", "tree"))


def _add_tree_stats(assignments: DataFrame, similarity: Similarity) -> DataFrame:
    """Merge overlapping trees, drop singletons, and add each tree's ``load`` and representative node (``typical``)."""
    assignments = stage(
        _merge_overlapping_trees(assignments)
        .groupBy(*assignments.drop("kinship").columns)
        .agg(F.sum("kinship").alias("kinship"))
    )
    tree_stats = assignments.groupBy("tree").agg(
        count("*").alias("size"),
        F.sum(similarity.load).alias("load"),
        expr("max((kinship, node)).node AS typical"),
    )
    return stage(
        skew_aware_join(
            assignments.drop("kinship"),
            stage(tree_stats.filter("size > 1").drop("size")),
            "tree",
            spread_by="node",
        )
    )


def _split_large_trees(
    members: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Split oversized trees for as long as each pass halves their total load. Near-duplicate clusters stay intact."""
    is_oversized = col("load") > _SUBTREES_WORTH_THINNING * similarity.subtree_shingles
    finalized, previous_load = [], math.inf
    while (
        0
        < (
            load := members.filter(is_oversized).agg(F.sum(similarity.load)).first()[0]
            or 0
        )
        <= previous_load / 2
    ):
        finalized.append(members.filter(~is_oversized))
        assignments = _assign_trees(
            stage(
                _rekey_by_representative(
                    members.filter(is_oversized), texts, similarity
                )
            )
        )
        members = _add_tree_stats(
            assignments.withColumn("tree", xxhash64("tree", lit(len(finalized)))),
            similarity,
        )
        previous_load = load
    return union_all([*finalized, members])


def _rekey_by_representative(
    members: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Compute new tree-scoped ``keys`` for each member, down-weighting the shingles of the tree's representative."""

    def rekey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        threshold = similarity.ratio
        for chunk in iter_chunks(batches):
            sets, common_sets = (
                build_shingle_sets(chunk[name], similarity.shingle_words)
                for name in ("text", "common")
            )
            trees = chunk["tree"].to_pylist()
            keys = [
                routing_keys(tokens, threshold, common) ^ tree
                for tokens, common, tree in zip(sets, common_sets, trees)
            ]
            yield chunk.select(["node", "n_shingles"]).append_column(
                "keys", pa.array(keys, pa.list_(pa.int64()))
            )

    representatives = stage(
        members.filter("node = typical")
        .join(texts, "node")
        .selectExpr("tree", "text AS common")
    )
    joined = skew_aware_join(
        members.join(texts.hint("merge"), "node"),
        representatives,
        "tree",
        spread_by="node",
        keys=members,
    )
    return joined.mapInArrow(
        rekey, "node bigint, n_shingles bigint, keys array<bigint>"
    )


def _find_connected_components(
    members: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the ``component`` of each ``node`` in ``texts``."""
    # Replicate each tree's representative to all its subtrees, connecting most of a near-duplicate cluster in one pass.
    n_subtrees_expr = f"ceil(load / {similarity.subtree_shingles})"
    subtree_ids_expr = f"IF(node = typical, sequence(0L, {n_subtrees_expr} - 1), array(pmod(xxhash64(node), {n_subtrees_expr})))"
    subtree_members = members.selectExpr(
        "tree", "node", f"explode({subtree_ids_expr}) AS subtree"
    )
    self_pairs = subtree_members.selectExpr(
        "*", "subtree AS left", "subtree AS right", "node AS component"
    )
    components = stage(
        with_component(texts.select("node"), _traverse(self_pairs, texts, similarity))
    )
    large_tree_members = members.filter(
        col("load") > similarity.subtree_shingles
    ).select("tree", "node", "n_shingles")
    if large_tree_members.isEmpty():
        return components

    links = _links_across_subtrees(
        stage(large_tree_members.join(components, "node")), texts, similarity
    )
    merged = with_component(
        links.selectExpr("explode(array(a, b)) AS node").distinct(), links
    )
    component_mapping = stage(
        merged.selectExpr("node AS component", "component AS merged")
    )
    relabeled = skew_aware_join(
        components, component_mapping, "component", "left", spread_by="node"
    )
    return relabeled.select("node", coalesce("merged", "component").alias("component"))


def _links_across_subtrees(
    members: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Reassign the subtrees of large trees, keeping components contiguous, and traverse the candidate subtree pairs."""
    members = _split_dense_trees(members, texts, similarity)
    sort_keys = stage(
        members.groupBy("component").agg(
            F.min(struct("unshared", "n_shingles")).alias("leader")
        )
    )
    with_sort_keys = stage(
        skew_aware_join(members, sort_keys, "component", spread_by="node")
    )
    subtree_members = _assign_subtrees(
        with_sort_keys, ["leader", "component", "n_shingles", "node"], similarity
    )
    return _traverse(
        _find_candidate_subtree_pairs(subtree_members, similarity), texts, similarity
    )


def _split_dense_trees(
    members: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Split trees that need many cross-component comparisons, for as long as each pass halves the estimated cost.

    A split that increases the cost, which can happen when no shingle is rare, is reverted. Adds ``unshared``: the
    number of a set's shingles that are absent from every set it must be compared with in that tree.
    """
    members = best_members = members.withColumn("unshared", lit(0))
    finalized, previous_cost = [], math.inf
    while True:
        component_loads = members.groupBy("tree", "component").agg(
            F.sum(similarity.load).alias("load")
        )
        tree_stats = component_loads.groupBy("tree").agg(
            F.sum("load").alias("load"), expr("sum(load) - max(load) AS strays")
        )
        dense_trees = tree_stats.filter(
            col("strays") > _SUBTREES_WORTH_COUNTING * similarity.subtree_shingles
        )
        cost = dense_trees.agg(expr("sum(double(load) * strays)")).first()[0] or 0
        if cost > previous_cost:
            return best_members
        best_members = union_all([*finalized, members])
        if not 0 < cost <= previous_cost / 2:
            return best_members
        dense_trees = stage(dense_trees.select("tree"))
        finalized.append(
            skew_aware_join(members, dense_trees, "tree", "left_anti", spread_by="node")
        )
        dense_members = skew_aware_join(
            members, dense_trees, "tree", "left_semi", spread_by="node"
        )
        assignments = _plant_by_rarity(dense_members, texts, similarity)
        members = assignments.withColumn("tree", xxhash64("tree", lit(-len(finalized))))
        previous_cost = cost


def _plant_by_rarity(
    members: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Reassign members so that any two similar sets are both in the tree of their rarest shared shingle.

    Each set's shingles are ranked by document frequency within its current tree. All shingles before the rarest shared
    one are unshared, so it must fall within a short prefix of both sets, about half as long for the smaller set (prefix
    filtering; Xiao, Wang, Lin and Yu, 2008). Template shingles rank last, so they create a tree only if they are enough
    to reach the threshold on their own.
    """
    numerator, denominator = similarity.ratio.as_integer_ratio()

    def compute_shingle_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            sets = build_shingle_sets(chunk["text"], similarity.shingle_words)
            keys = [
                tokens.view(np.int64) ^ tree
                for tokens, tree in zip(sets, chunk["tree"].to_pylist())
            ]
            yield chunk.drop_columns("text").append_column(
                "keys", pa.array(keys, pa.list_(pa.int64()))
            )

    member_cols = ["node", "n_shingles", "component"]
    member_texts = members.join(texts.hint("merge"), "node").select(
        "tree", *member_cols, "text"
    )
    sets = stage(
        member_texts.mapInArrow(
            compute_shingle_keys,
            "tree long, node long, n_shingles long, component long, keys array<long>",
        )
    )
    postings = sets.select("tree", *member_cols, explode("keys").alias("key"))
    doc_freqs = stage(postings.groupBy("key").count().filter("count > 1"))
    # Rank by descending frequency so that shingles unique to one set can be omitted without changing the ranks.
    max_overlap = row_number().over(
        Window.partitionBy("tree", "node").orderBy(desc("count"), "key")
    )
    prefix_postings = stage(
        skew_aware_join(postings, doc_freqs, "key", spread_by="node")
        .select("key", *member_cols, max_overlap.cast("bigint").alias("overlap"))
        .filter(f"{denominator} * overlap >= {numerator} * n_shingles")
    )
    # Shingles that occur in exactly the same sets, such as those spanning one template field, map to the same tree.
    key_to_tree = prefix_postings.groupBy("key").agg(
        bit_xor(xxhash64("node")).alias("tree"),
        expr(
            f"bool_or({denominator + numerator} * overlap >= {2 * numerator} * n_shingles) AS suffices"
        ),
        expr("min(component) < max(component) AS is_mixed"),
    )
    key_to_tree = stage(
        key_to_tree.filter("suffices AND is_mixed").select("key", "tree")
    )

    def deduplicate_members(df: DataFrame) -> DataFrame:
        return df.groupBy("tree", *member_cols).agg(F.max("overlap").alias("overlap"))

    assignments = deduplicate_members(
        _merge_overlapping_trees(
            deduplicate_members(
                skew_aware_join(prefix_postings, key_to_tree, "key", spread_by="node")
            )
        )
    )
    return stage(
        assignments.selectExpr("tree", *member_cols, "n_shingles - overlap AS unshared")
    )


def _assign_subtrees(
    members: DataFrame, order_by: list[str], similarity: Similarity
) -> DataFrame:
    """Add each member's ``subtree``, numbered from 0 within its tree."""
    with_offsets = with_preceding_sums(
        members.withColumn("load", similarity.load), "tree", order_by, before="load"
    )
    return stage(
        with_offsets.selectExpr(
            *members.columns, f"before DIV {similarity.subtree_shingles} AS subtree"
        )
    )


def _find_candidate_subtree_pairs(
    subtree_members: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the members of each subtree pair (``left``, ``right``) that could still connect two components.

    Nodes at these levels cover hundreds of sets or more, so their combined bitmaps are saturated. Overlap is bounded by
    counts instead: the maximum number of shareable shingles and the minimum number of unshared shingles of any set.
    """
    numerator, denominator = similarity.ratio.as_integer_ratio()
    max_subtree = subtree_members.agg(F.max("subtree")).first()[0] or 0
    span = 1
    while span * _CROWN_FAN_OUT <= max_subtree:
        span *= _CROWN_FAN_OUT
    node_stats_expr = """struct(
        min(n_shingles) smallest, max(n_shingles - unshared) sharable, min(unshared) unshared,
        min(component) low, max(component) high
    )"""
    max_overlap = "least(a.sharable, b.sharable)"
    min_unshared = (
        f"greatest({side}.unshared, {side}.smallest - {max_overlap})" for side in "ab"
    )
    may_link = f"{denominator} * {max_overlap} >= {numerator} * ({max_overlap} + {' + '.join(min_unshared)})"
    spans_components = "least(a.low, b.low) < greatest(a.high, b.high)"

    pairs = subtree_members.selectExpr("tree", "0L AS left", "0L AS right").distinct()
    while span:
        nodes = subtree_members.groupBy(
            "tree", expr(f"subtree DIV {span}").alias("id")
        ).agg(expr(node_stats_expr).alias("node"))
        children = stage(
            nodes.selectExpr("tree", f"id DIV {_CROWN_FAN_OUT} AS parent", "id", "node")
        )
        child_pairs = pairs.join(
            children.toDF("tree", "left", "left_child", "a"), ["tree", "left"]
        ).join(children.toDF("tree", "right", "right_child", "b"), ["tree", "right"])
        candidates = child_pairs.filter(
            f"left_child <= right_child AND {may_link} AND {spans_components}"
        )
        pairs = candidates.selectExpr(
            "tree", "left_child AS left", "right_child AS right"
        )
        span //= _CROWN_FAN_OUT
    pair_subtrees = pairs.selectExpr(
        "*", "explode(array_distinct(array(left, right))) AS subtree"
    )
    return subtree_members.join(pair_subtrees, ["tree", "subtree"])


def _traverse(
    work: DataFrame, texts: DataFrame, similarity: Similarity, every_link: bool = False
) -> DataFrame:
    """Traverse the members of each subtree pair in ``work`` and return links between components ``a`` and ``b``."""
    pair_cols = ["tree", "left", "right"]

    def traverse_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        groups = (
            list(rows)
            for _, rows in groupby(
                _with_shingle_sets(batches, similarity), key=itemgetter(*pair_cols)
            )
        )
        links = (
            link
            for rows in groups
            for link in _find_links(rows, similarity.ratio, every_link)
        )
        for link_batch in batched(links, _LINKS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(link_batch))

    partitioned = (
        work.join(texts.hint("merge"), "node")
        .repartition(get_shuffle_partitions(work), *pair_cols)
        .sortWithinPartitions(*pair_cols)
    )
    links_df = partitioned.select(
        *pair_cols, "subtree", "component", "text"
    ).mapInArrow(traverse_partition, "a long, b long, jaccard double")
    return stage(links_df)


def _with_shingle_sets(
    batches: Iterator[pa.RecordBatch], similarity: Similarity
) -> Iterator[dict]:
    for chunk in iter_chunks(batches):
        sets = build_shingle_sets(chunk["text"], similarity.shingle_words)
        for row, tokens in zip(chunk.drop_columns("text").to_pylist(), sets):
            yield row | {"tokens": tokens}


def _find_links(rows: list[dict], threshold: Fraction, every_link: bool) -> list[dict]:
    """Return all links if ``every_link`` is set; otherwise link each component to the lowest ID it is connected to."""
    components = [row["component"] for row in rows]
    subtree_ids = {rows[0]["left"], rows[0]["right"]}
    traversal = Traversal(
        [row["tokens"] for row in rows], threshold, None if every_link else components
    )
    trees = [
        traversal.tree(
            [i for i, row in enumerate(rows) if row["subtree"] == subtree_id]
        )
        for subtree_id in subtree_ids
    ]
    links = list(
        traversal.links_within(*trees)
        if len(trees) == 1
        else traversal.links_between(*trees)
    )
    if every_link:
        return [
            {"a": components[i], "b": components[j], "jaccard": jaccard}
            for i, j, jaccard in links
        ]
    groups = (
        sorted({components[member] for member in group}) for group in traversal.groups()
    )
    return [
        {"a": min_id, "b": other_id, "jaccard": math.nan}
        for min_id, *other_ids in groups
        for other_id in other_ids
    ]


def _assign_component_ids(forest: _Forest, components: DataFrame) -> DataFrame:
    """Build the output of ``find_near_duplicates``. Only sets whose rows may have duplicates are looked up."""
    sets = forest.sets.join(components, "node", "left").filter(
        "copies > 1 OR component IS NOT NULL"
    )
    sets = stage(
        sets.select(
            "digest",
            "first",
            "copies",
            coalesce("component", "node").alias("component"),
        )
    )
    component_stats = stage(
        sets.groupBy("component").agg(
            F.min("first").alias("head"), F.sum("copies").alias("size")
        )
    )
    component_lookup = stage(
        skew_aware_join(sets, component_stats, "component", spread_by="digest").select(
            "digest", "head", "size"
        )
    )
    return skew_aware_join(
        forest.rows, component_lookup, "digest", "left", spread_by="rank"
    ).selectExpr(
        "rank.row_key.doc_id",
        "n_shingles",
        "coalesce(head, rank).row_key.doc_id AS component_id",
        "coalesce(size, 1) AS component_size",
        "coalesce(head, rank).place = rank.place AS kept",
        "rank.row_key",
    )
