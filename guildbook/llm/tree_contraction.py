"""Compute totals for every subtree of a forest using parallel tree contraction (Miller and Reif, 1985).

Each round first *rakes*: every leaf is removed and its total is added to its parent. It then *compresses*: a set of
non-adjacent single-child nodes is spliced out, and the child carries their values to the grandparent. Each round
removes a constant fraction of the nodes, so a tree of any depth contracts in O(log n) rounds, at a total cost of a few
passes over the data. A raked node's total is known immediately. The rounds are then expanded in reverse order, and
each spliced node's total is derived from that of its remaining child.

The rake is an aggregation, so the children of a high-fan-out node are summed map-side before the shuffle; compression
is a one-to-one join. Every round is staged to shared storage.
"""

from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, xxhash64

from guildbook.operators.joins import union_all
from guildbook.sources.scratch import stage

Schedule = Callable[[Column, int], Column]


def compute_subtree_totals(
    nodes: DataFrame, value_columns: Sequence[str], has_priority: Schedule | None = None
) -> DataFrame:
    """Sum each of the integer ``value_columns`` over every ``node`` and its descendants.

    ``nodes`` has a unique ``node``, its ``parent`` (null for a root), its ``n_children`` and non-null value columns.
    The nodes to splice out of a chain are chosen pseudo-randomly, but ``has_priority(node, round)`` can prioritize
    some in a given round (0-based). This affects only the number of rounds.
    """
    slots = range(len(value_columns))
    active_nodes = nodes.select(
        "node",
        "parent",
        "n_children",
        *(
            col(name).cast("bigint").alias(f"own_{slot}")
            for slot, name in enumerate(value_columns)
        ),
        *(lit(0).cast("bigint").alias(f"carried_{slot}") for slot in slots),
    )
    initial_leaf_totals = _leaf_totals(active_nodes, slots)
    rounds = []
    for round_number in count():
        rounds.append(
            stage(
                _rake(active_nodes, slots).withColumn(
                    "is_spliced", _is_spliced(round_number, has_priority)
                )
            )
        )
        if rounds[-1].filter("n_children > 0").isEmpty():
            break
        active_nodes = _compress(rounds[-1], slots)

    totals = _leaf_totals(rounds.pop(), slots)
    while rounds:
        totals = _expand(rounds.pop(), totals, slots)
        totals = stage(totals) if rounds else totals
    return totals.unionByName(initial_leaf_totals).toDF("node", *value_columns)


def _rake(active_nodes: DataFrame, slots: range) -> DataFrame:
    """Remove the leaves and add their values to their parents' own values.

    Each remaining node also gets its new child count and, if that is one, the ``child`` and its carried values
    (``below``).
    """
    own_cols, carried_cols, below_cols = (
        [f"{prefix}_{slot}" for slot in slots] for prefix in ("own", "carried", "below")
    )
    internal_nodes = active_nodes.filter("n_children > 0").drop("n_children")
    leaf_contributions = active_nodes.filter("n_children = 0").select(
        col("parent").alias("node"),
        *(
            (col(own) + col(carried)).alias(own)
            for own, carried in zip(own_cols, carried_cols)
        ),
    )
    remaining_children = internal_nodes.select("parent", "node", *carried_cols).toDF(
        "node", "child", *below_cols
    )
    return (
        union_all([internal_nodes, leaf_contributions, remaining_children])
        .filter("node IS NOT NULL")
        .groupBy("node")
        .agg(
            F.max("parent").alias("parent"),
            F.count("child").alias("n_children"),
            F.max("child").alias("child"),
            *(
                F.sum(name).alias(name)
                for name in (*own_cols, *carried_cols, *below_cols)
            ),
        )
    )


def _is_spliced(round_number: int, has_priority: Schedule | None) -> Column:
    """Flag single-child nodes that rank below both parent and child, so adjacent nodes are never both spliced out."""

    def rank(name: str) -> Column:
        is_low_priority = (
            ~has_priority(col(name), round_number) if has_priority else lit(True)
        )
        return struct(
            is_low_priority.alias("can_wait"),
            xxhash64(lit(round_number), name).alias("chance"),
        )

    is_chain_node = expr("n_children = 1 AND parent IS NOT NULL")
    return (
        is_chain_node & (rank("node") < rank("parent")) & (rank("node") < rank("child"))
    )


def _compress(raked: DataFrame, slots: range) -> DataFrame:
    """Reparent each spliced node's child to its grandparent, adding the spliced node's values to those it carries."""
    reparented = raked.filter("is_spliced").selectExpr(
        "child AS node",
        "parent AS grandparent",
        *(f"own_{slot} + carried_{slot} AS passed_{slot}" for slot in slots),
    )
    return (
        raked.filter("NOT is_spliced")
        .join(reparented, "node", "left")
        .selectExpr(
            "node",
            "coalesce(grandparent, parent) AS parent",
            "n_children",
            *(f"own_{slot}" for slot in slots),
            *(
                f"carried_{slot} + coalesce(passed_{slot}, 0) AS carried_{slot}"
                for slot in slots
            ),
        )
    )


def _leaf_totals(nodes: DataFrame, slots: range) -> DataFrame:
    return nodes.filter("n_children = 0").selectExpr(
        "node", *(f"own_{slot} AS total_{slot}" for slot in slots)
    )


def _expand(raked: DataFrame, next_round_totals: DataFrame, slots: range) -> DataFrame:
    """Compute the totals of all nodes in a round from the totals of the next round."""
    known_totals = next_round_totals.unionByName(_leaf_totals(raked, slots))
    spliced = raked.filter("is_spliced").join(
        known_totals.withColumnRenamed("node", "child"), "child"
    )
    total_exprs = (
        f"own_{slot} + below_{slot} + total_{slot} AS total_{slot}" for slot in slots
    )
    return known_totals.unionByName(spliced.selectExpr("node", *total_exprs))
