"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, struct, xxhash64

from guildbook.operators.joins import skew_aware_join
from guildbook.sources.scratch import checkpoint, stage


def with_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its connected ``component`` in the undirected graph given by ``edges`` (``a, b``).

    Each iteration contracts every node into its neighbour with the lowest hash. This removes a constant
    fraction of the nodes, so even a long chain converges in O(log n) iterations. The first iteration orders by
    node value instead, which immediately resolves any component whose nodes are all adjacent to its minimum node.
    """
    mappings = []
    for seed in count():
        edges = checkpoint(
            edges.filter("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        if edges.isEmpty():
            break
        neighbours = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
        )
        sort_key = (
            struct(xxhash64(lit(seed), "neighbour"), "neighbour")
            if seed
            else col("neighbour")
        )
        mappings.append(
            stage(
                neighbours.groupBy("node").agg(
                    min_by("neighbour", sort_key).alias("target")
                )
            )
        )
        partly_relabeled = _relabel(edges, "a", mappings[-1], spread_by="b", keys=edges)
        edges = _relabel(partly_relabeled, "b", mappings[-1], spread_by="a", keys=edges)
    if not mappings:
        return nodes.withColumn("component", col("node"))

    # Compose the mappings in reverse, smallest first, so this costs no more than the first iteration.
    targets = mappings.pop()
    for mapping in reversed(mappings):
        targets = stage(
            _relabel(mapping, "target", targets, spread_by="node", keys=mapping)
        )
    return nodes.join(targets, "node", "left").select(
        *nodes.columns, coalesce("target", "node").alias("component")
    )


def _relabel(
    df: DataFrame, column: str, mapping: DataFrame, spread_by: str, keys: DataFrame
) -> DataFrame:
    targets = mapping.selectExpr(f"node AS {column}", "target AS _target")
    joined = skew_aware_join(
        df, targets, column, "left", spread_by=spread_by, keys=keys
    )
    return joined.withColumn(column, coalesce("_target", column)).drop("_target")
