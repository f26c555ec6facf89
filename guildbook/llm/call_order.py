"""Topologically sort the tool calls of each conversation, moving as few calls as possible.

A call stays in its message if all its dependencies are complete by then. Otherwise it is deferred to just after the
last message it depends on, in the first ``layer`` there that follows all its dependencies.

Only conversations with a forward dependency need sorting. Their calls are partitioned into blocks, and each block is
layered within a task using Kahn's algorithm. Cross-block dependencies are resolved by iterative joins, so no
conversation has to fit in a single task. A call that is never resolved is part of a cycle or depends on one.
"""

from collections.abc import Iterable, Iterator
from contextlib import suppress
from graphlib import CycleError, TopologicalSorter
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.pandas.types import from_arrow_schema

from guildbook.operators.joins import skew_aware_join, union_all
from guildbook.operators.ordering import with_row_number_per_key
from guildbook.sources.scratch import stage

_LAYER_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "number": pa.int64(),
        "message": pa.int64(),
        "layer": pa.int64(),
    }
)
_CALLS_PER_BATCH = 10_000


def topological_sort(graph: dict[int, Iterable[int]]) -> list[int]:
    """Return the keys in dependency order, ascending within each layer. Keys blocked by a cycle are omitted."""
    sorter = TopologicalSorter(
        {key: [dep for dep in deps if dep in graph] for key, deps in graph.items()}
    )
    with suppress(CycleError):
        sorter.prepare()
    order = []
    while ready := sorted(sorter.get_ready()):
        order += ready
        sorter.done(*ready)
    return order


def find_displaced_calls(edges: DataFrame, calls_per_block: int) -> DataFrame:
    """Find calls that cannot run in their original position, given dependency ``edges`` from ``call`` to ``needed``.

    A call is a struct of its message's position (``place``) and its ``step`` within that message. Returns the ``call``,
    the position it must follow (``behind``) and its 1-based ``layer`` there; both are null if a cycle blocks the call.
    """
    edges = edges.withColumn("conversation", struct("call.place.conv_id"))
    unsorted_conversations = stage(
        edges.where("needed >= call").select("conversation").distinct()
    )
    edges = stage(
        skew_aware_join(
            edges, unsorted_conversations, "conversation", "left_semi", spread_by="call"
        )
    )
    if edges.isEmpty():
        return edges.selectExpr("call", "call.place AS behind", "0L AS layer")

    # Tasks operate on integer ids. Messages share the calls' numbering, each as a step before its first call.
    endpoints = edges.selectExpr("conversation", "explode(array(call, needed)) AS call")
    nodes = endpoints.selectExpr(
        "conversation", "explode(array(call, struct(call.place, -1 AS step))) AS call"
    ).distinct()
    numbered = with_row_number_per_key(
        nodes, "conversation", ["call"], "number", first=0
    )
    numbered = stage(
        numbered.selectExpr("call", "struct(conversation.conv_id, number) AS key")
    )
    messages = numbered.where("call.step < 0").select("call.place", "key")
    calls = numbered.where("call.step >= 0").withColumn("place", col("call.place"))
    calls = stage(
        calls.join(messages.selectExpr("place", "key.number AS message"), "place").drop(
            "place"
        )
    )
    dependency_keys = calls.selectExpr("call AS needed", "key AS needed_key")
    pending = calls.join(
        skew_aware_join(edges, dependency_keys, "needed", spread_by="call"),
        "call",
        "left",
    )

    layers = _assign_layers(
        stage(pending.select("key", "message", "needed_key")), calls_per_block
    )
    displaced = (
        calls.drop("message")
        .join(layers, "key", "left")
        .where("layer IS DISTINCT FROM 0")
    )
    displaced = stage(
        displaced.selectExpr(
            "call", "struct(key.conv_id, message AS number) AS key", "layer"
        )
    )
    return skew_aware_join(
        displaced, messages, "key", "left", spread_by="call"
    ).selectExpr("call", "place AS behind", "layer")


def _assign_layers(pending: DataFrame, calls_per_block: int) -> DataFrame:
    """Assign a ``message`` and ``layer`` to each resolvable ``key``, given one row per dependency."""
    output_columns = ["struct(conv_id, number) AS key", "message", "layer"]
    results = [pending.selectExpr("key", "message", "0L AS layer").limit(0)]
    has_multiple_blocks = not pending.where(
        col("key.number") >= calls_per_block
    ).isEmpty()
    while True:
        resolved = union_all(results).toDF(
            "needed_key", "needed_message", "needed_layer"
        )
        joined = skew_aware_join(
            pending, resolved, "needed_key", "left", spread_by="key"
        ).selectExpr(
            "key.*",
            f"key.number DIV {calls_per_block} AS block",
            "message",
            "needed_key.number AS needed",
            "needed_message",
            "needed_layer",
        )
        blocks = joined.repartition("conv_id", "block").sortWithinPartitions(
            "conv_id", "number"
        )
        results.append(
            stage(
                blocks.mapInArrow(
                    _assign_layers_in_batches, from_arrow_schema(_LAYER_SCHEMA)
                ).selectExpr(*output_columns)
            )
        )
        if not has_multiple_blocks or results[-1].isEmpty():
            return union_all(results)
        pending = stage(pending.join(results[-1], "key", "left_anti"))


def _assign_layers_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    blocks = groupby(
        (row for batch in batches for row in batch.to_pylist()),
        key=itemgetter("conv_id", "block"),
    )
    assignments = (
        {"conv_id": conv_id, "number": number, "message": message, "layer": layer}
        for (conv_id, _), rows in blocks
        for number, (message, layer) in _assign_block_layers(rows).items()
    )
    for chunk in batched(assignments, _CALLS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(chunk), _LAYER_SCHEMA)


def _assign_block_layers(rows: Iterable[dict]) -> dict[int, tuple[int, int]]:
    """Assign a message and layer to each call in a block whose dependencies resolve in this or an earlier iteration."""
    graph, messages, previously_resolved = {}, {}, {}
    for row in rows:
        graph.setdefault(row["number"], []).extend(
            [] if row["needed"] is None else [row["needed"]]
        )
        messages[row["number"]] = row["message"]
        if row["needed_layer"] is not None:
            previously_resolved[row["needed"]] = (
                row["needed_message"],
                row["needed_layer"],
            )

    resolved = {}
    for number in topological_sort(graph):
        position = (messages[number], 0)
        dep_positions = [
            resolved.get(dep) or previously_resolved.get(dep) for dep in graph[number]
        ]
        if None not in dep_positions:
            message, layer = max([position, *dep_positions])
            resolved[number] = (
                position if (message, layer) == position else (message, layer + 1)
            )
    return resolved
