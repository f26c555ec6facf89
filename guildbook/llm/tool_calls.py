"""Build canonical JSON chat transcripts in which every tool call is validated and followed by its result.

Messages have ``conv_id``, ``turn``, ``role`` and ``text``, plus two optional columns. ``tool_calls`` is a JSON array
of objects with ``id``, ``name``, ``arguments`` and optionally ``after``, the ids of the calls it depends on; the name
and arguments may also be nested in a ``function`` object. ``tool_call_id`` identifies the call that a message with
the ``tool`` role responds to.

Calls and results are deduplicated by conversation and call id, then hash joined on that key. The calls of a whole
conversation are sorted topologically (see ``call_order``), and messages are then numbered by a range-partitioned sort,
so no conversation has to fit in one task. These steps run without the message payloads, which are joined back in at
the end.
"""

from collections.abc import Iterator, Mapping
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_size,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    expr,
    flatten,
    format_string,
    get,
    isnull,
    left,
    length,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from guildbook.llm.call_order import find_displaced_calls, topological_sort
from guildbook.llm.chunks import iter_chunks
from guildbook.llm.json_values import (
    canonical,
    check_schema,
    parse,
    split_container,
    violations,
)
from guildbook.operators.joins import skew_aware_join, union_all
from guildbook.operators.ordering import with_row_number_per_key
from guildbook.parallelism import ensure_min_partitions
from guildbook.shipping import ship_library
from guildbook.sources.scratch import stage

Schemas = Mapping[str, Mapping]

_INPUT_TYPES = {
    "conv_id": "bigint",
    "turn": "bigint",
    "role": "string",
    "text": "string",
}
_OPTIONAL_COLUMNS = ("tool_calls", "tool_call_id")
_PARSED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "tool_call_id": pa.string(),
        "json": pa.string(),
        "call_texts": pa.list_(pa.string()),
        "calls": pa.list_(
            pa.struct({"id": pa.string(), "after": pa.list_(pa.string())})
        ),
        "problems": pa.list_(pa.string()),
    }
)
# The anchor is a message's sort key: the message it follows (``behind``), its ``layer`` among the calls deferred there,
# the ``call`` it makes or answers, and which of the two it does (``part``). The default leaves a message in place.
_DEFAULT_ANCHOR = (
    "struct(place AS behind, 0L AS layer, struct(place, -1 AS step) AS call, 0 AS part)"
)


class _Unparsed(NamedTuple):
    """Placeholder for a JSON value that could not be parsed."""

    text: str


def link_tool_calls(
    messages: DataFrame, schemas: Schemas, *, block_calls: int = 100_000
) -> DataFrame:
    """Validate tool calls, link them to their results and sort each conversation in dependency order.

    Returns ``conv_id``, 0-based ``position``, ``exchange``, ``turn``, ``role``, ``json``, ``n_calls`` and ``problems``.
    ``schemas`` maps each tool to its JSON Schema. Messages stay in turn order, except that results follow the calling
    message; ``exchange`` is that message's position, or otherwise the message's own. Every call comes after its
    dependencies. A call that depends on a later message is moved after it, as a separate message flagged
    ``deferred_call``. ``block_calls`` limits how many calls a task sorts at a time and does not affect the result.

    Invalid records are flagged, not dropped, and a bad call does not prevent others from being linked. ``problems`` is
    a sorted list of: ``malformed_calls`` (not an array, or a call without an id), ``unknown_tool``,
    ``unreadable_arguments`` (not JSON, or over 200 levels deep; kept as text), ``invalid_arguments`` with the path,
    ``dependency_cycle`` (the call is in a cycle or depends on one, and is not moved), ``unmet_dependency`` (the
    dependency is missing or has no result), ``duplicate_call_id``, ``missing_result``, ``orphan_result``,
    ``duplicate_result`` and ``missing_role``. If several calls or results share an id, the first is linked.

    Null text is treated as empty and long text is never truncated. Null turns sort last, and null ids form one
    conversation. Ties on turn are broken by a content hash, and duplicate rows are removed. Other columns are ignored,
    and empty input returns no rows.
    """
    for schema in schemas.values():
        check_schema(schema)
    parsed = stage(_parse_messages(messages, schemas))
    metadata = stage(parsed.drop("json", "call_texts").dropDuplicates(["place"]))
    calls = metadata.select("place", "role", posexplode("calls").alias("step", "entry"))
    calls = calls.select(
        _link_key("entry.id"),
        struct("place", "step").alias("call"),
        "place",
        "role",
        "entry.after",
    )
    is_result = col("role").eqNullSafe("tool")
    results = metadata.where(is_result).withColumn("link", _link_key("tool_call_id"))

    first_calls = calls.groupBy("link").agg(F.min("call").alias("first_call"))
    first_results = results.groupBy("link").agg(F.min("place").alias("result"))
    links = stage(first_calls.join(first_results.hint("shuffle_hash"), "link", "full"))
    calls = stage(_resolve_calls(calls, links, block_calls))

    anchored = union_all(
        [
            _non_result_messages(metadata.where(~is_result), calls),
            _deferred_call_messages(calls),
            _result_messages(results, calls, links),
        ]
    )
    anchored = anchored.withColumn("conversation", struct("place.conv_id"))
    numbered = with_row_number_per_key(anchored, "conversation", ["anchor"], first=0)
    payloads = parsed.select("place", "json", "call_texts").dropDuplicates(["place"])
    return payloads.join(numbered.hint("merge"), "place").select(
        "place.conv_id",
        "position",
        expr("position - coalesce(answer_number, 0) AS exchange"),
        "place.turn",
        "role",
        _json_with_calls().alias("json"),
        expr("bigint(coalesce(array_size(steps), 0)) AS n_calls"),
        sort_array(array_distinct("problems")).alias("problems"),
    )


def build_transcripts(linked: DataFrame, messages_per_part: int = 512) -> DataFrame:
    """Aggregate linked messages into one canonical JSON object per conversation, splitting long ones into parts.

    Part n holds the exchanges that start in the n-th block of ``messages_per_part`` messages, so a call is never
    separated from its result. Returns ``conv_id``, ``part``, ``n_messages``, ``n_calls``, the distinct ``problems`` and
    ``json``.
    """
    parts = linked.groupBy(
        "conv_id", expr(f"exchange DIV {messages_per_part}").alias("part")
    ).agg(
        count("*").alias("n_messages"),
        F.sum("n_calls").alias("n_calls"),
        sort_array(array_distinct(flatten(collect_list("problems")))).alias("problems"),
        sort_array(collect_list(struct("position", "json"))).alias("messages"),
    )
    messages_json = array_join("messages.json", ",")
    transcript_json = format_string(
        '{"conv_id":%s,"messages":[%s],"part":%s}', "conv_id", messages_json, "part"
    )
    return parts.withColumn("json", transcript_json).drop("messages")


def parse_message(message: dict, schemas: Schemas) -> dict:
    """Parse a single message into its ``json`` (excluding calls), its sorted calls and its ``problems``."""
    payload = {"role": message["role"], "content": message["text"] or ""}
    calls, problems = [], [] if message["role"] else ["missing_role"]
    if message["role"] == "tool":
        payload["tool_call_id"] = message["tool_call_id"]
    elif message["tool_calls"]:
        calls, malformed = _parse_calls(message["tool_calls"])
        calls = _sort_topologically(calls)
        payload |= {"malformed_tool_calls": malformed} if malformed else {}
        problems += ["malformed_calls"] * bool(malformed)
        problems += [
            problem for call in calls for problem in _validate_call(call, schemas)
        ]
    return {
        "json": canonical(payload),
        "call_texts": [canonical(call) for call in calls],
        "calls": [
            {
                "id": _encode_escaped(call["id"]),
                "after": [*map(_encode_escaped, call.get("after", []))],
            }
            for call in calls
        ],
        "problems": [*map(_encode_escaped, problems)],
    }


def _encode_escaped(text: str) -> bytes:
    return text.encode(errors="backslashreplace")


def _parse_calls(text: str) -> tuple[list[dict], list[str]]:
    """Parse each entry of a JSON array independently, returning the calls and the raw text of malformed entries."""
    try:
        entries = [] if text.strip() == "null" else split_container(text, "[]")
    except ValueError:
        return [], [text]
    calls = [_normalize_call(_parse_partial_json(entry, levels=2)) for entry in entries]
    return [call for call in calls if call], [
        entry for entry, call in zip(entries, calls) if not call
    ]


def _parse_partial_json(text: str, levels: int = 0) -> Any:
    """Parse JSON text, falling back to parsing object members individually, up to ``levels`` deep."""
    try:
        return parse(text)
    except ValueError:
        if not levels:
            return _Unparsed(text)
    try:
        fragments = split_container(text, "{}")
        members = {
            str(parse(key)): member
            for key, member in zip(fragments[::2], fragments[1::2], strict=True)
        }
    except ValueError:
        return _Unparsed(text)
    return {
        key: _parse_partial_json(member, levels - 1 if key == "function" else 0)
        for key, member in members.items()
    }


def _normalize_call(entry: Any) -> dict | None:
    """Normalize a call, or return None if malformed. Accepts JSON-encoded arguments, which many chat APIs send."""
    if not isinstance(entry, dict) or not isinstance(
        dependency_ids := entry.get("after") or [], list
    ):
        return None
    if not all(isinstance(value, str) for value in (entry.get("id"), *dependency_ids)):
        return None
    function = entry["function"] if isinstance(entry.get("function"), dict) else entry
    name = function.get("name")
    arguments = function.get("arguments", {})
    arguments = (
        _parse_partial_json(arguments or "{}")
        if isinstance(arguments, str)
        else arguments
    )
    call = {"id": entry["id"], "name": name if isinstance(name, str) else None}
    call |= (
        {"unreadable_arguments": arguments.text}
        if isinstance(arguments, _Unparsed)
        else {"arguments": arguments}
    )
    return call | {"after": sorted(set(dependency_ids))} if dependency_ids else call


def _sort_topologically(calls: list[dict]) -> list[dict]:
    """Sort one message's calls in layers by their dependencies on each other. Calls blocked by a cycle come last."""
    first_index_by_id = {
        call["id"]: index for index, call in reversed(list(enumerate(calls)))
    }
    order = topological_sort(
        {
            index: [*map(first_index_by_id.get, call.get("after", []))]
            for index, call in enumerate(calls)
        }
    )
    return [
        calls[index]
        for index in order + sorted(set(range(len(calls))).difference(order))
    ]


def _validate_call(call: dict, schemas: Schemas) -> list[str]:
    problems = ["unknown_tool"] * (call["name"] not in schemas) + [
        "unreadable_arguments"
    ] * ("arguments" not in call)
    try:
        schema_errors = (
            []
            if problems
            else list(
                violations(call["arguments"], schemas[call["name"]], call["name"])
            )
        )
    except RecursionError:
        schema_errors = [f"{call['name']}: too deep for its schema"]
    return problems + [f"invalid_arguments {error}" for error in schema_errors]


def _parse_messages(messages: DataFrame, schemas: Schemas) -> DataFrame:
    """Apply ``parse_message`` to each row and add ``place``, the key that identifies and orders a message."""
    ship_library(messages.sparkSession)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            yield pa.RecordBatch.from_pylist(
                [row | parse_message(row, schemas) for row in chunk.to_pylist()],
                _PARSED_SCHEMA,
            )

    typed = messages.selectExpr(
        *(
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in _INPUT_TYPES.items()
        ),
        *(
            f"CAST({name if name in messages.columns else 'NULL'} AS string) AS {name}"
            for name in _OPTIONAL_COLUMNS
        ),
    )
    message_key = expr(
        "struct(conv_id, isnull(turn) AS unnumbered, turn, xxhash64(json, call_texts) AS content)"
    )
    return (
        ensure_min_partitions(typed)
        .mapInArrow(parse_batches, from_arrow_schema(_PARSED_SCHEMA))
        .withColumn("place", message_key)
    )


def _link_key(id_column: str) -> Column:
    return struct("place.conv_id", col(id_column).alias("id")).alias("link")


def _resolve_calls(calls: DataFrame, links: DataFrame, block_calls: int) -> DataFrame:
    """Resolve each call's ``result``, its ``anchor`` and any conversation-level problems (``faults``)."""
    dependencies = calls.select("call", "place", explode("after").alias("id")).select(
        "call", _link_key("id")
    )
    dependencies = skew_aware_join(
        dependencies, links, "link", "left", spread_by="call"
    )
    dependencies = stage(
        dependencies.selectExpr(
            "call",
            "first_call AS needed",
            "isnull(first_call) OR isnull(result) AS is_unmet",
        )
    )
    displaced = find_displaced_calls(
        dependencies.where("needed IS NOT NULL").drop("is_unmet"), block_calls
    )
    return (
        skew_aware_join(calls, links, "link", spread_by="call")
        .join(dependencies.where("is_unmet").drop("needed").distinct(), "call", "left")
        .join(displaced.withColumn("is_held_up", isnull("layer")), "call", "left")
        .selectExpr(
            "call.*",
            "role",
            "IF(call = first_call, result, NULL) AS result",
            "struct(coalesce(behind, place) AS behind, coalesce(layer, 0) AS layer, call, 0 AS part) AS anchor",
            """array_compact(array(
                CASE WHEN call != first_call THEN 'duplicate_call_id' WHEN result IS NULL THEN 'missing_result' END,
                IF(is_unmet, 'unmet_dependency', NULL),
                IF(is_held_up, 'dependency_cycle', NULL)
            )) AS faults""",
        )
    )


def _non_result_messages(messages: DataFrame, calls: DataFrame) -> DataFrame:
    """Anchor non-result messages at their original position, with the indexes (``steps``) of non-deferred calls."""
    non_deferred_calls = (
        calls.where("anchor.layer = 0")
        .groupBy("place")
        .agg(
            sort_array(collect_list("step")).alias("steps"),
            flatten(collect_set("faults")).alias("faults"),
        )
    )
    return messages.join(non_deferred_calls, "place", "left").selectExpr(
        "place",
        f"{_DEFAULT_ANCHOR} AS anchor",
        "role",
        "steps",
        "concat(problems, coalesce(faults, array())) AS problems",
    )


def _deferred_call_messages(calls: DataFrame) -> DataFrame:
    """Create a separate message for each call that depends on a later message."""
    return calls.where("anchor.layer > 0").selectExpr(
        "place",
        "anchor",
        "role",
        "array(step) AS steps",
        "array_append(faults, 'deferred_call') AS problems",
    )


def _result_messages(
    results: DataFrame, calls: DataFrame, links: DataFrame
) -> DataFrame:
    """Anchor linked results after their calls, numbered per exchange. Orphan and duplicate results are not moved."""
    exchange_window = Window.partitionBy(
        "place", expr("IF(anchor.layer > 0, step, -1)")
    ).orderBy("step")
    linked = calls.where("result IS NOT NULL").select(
        col("result"),
        col("anchor").withField("part", lit(1)).alias("anchor"),
        row_number().over(exchange_window).alias("answer_number"),
        array().cast("array<string>").alias("problems"),
    )
    unlinked = skew_aware_join(results, links, "link", spread_by="place").where(
        "first_call IS NULL OR result != place"
    )
    problems_expr = (
        "array(IF(first_call IS NULL, 'orphan_result', 'duplicate_result')) AS problems"
    )
    unlinked = unlinked.selectExpr(
        "place", f"{_DEFAULT_ANCHOR} AS anchor", problems_expr
    )
    return union_all(
        [linked.withColumnRenamed("result", "place"), unlinked]
    ).withColumn("role", lit("tool"))


def _json_with_calls() -> Column:
    """Add the calls in ``steps`` to a message's JSON. ``tool_calls`` sorts last, so appending keeps it canonical."""
    without_content = concat(
        lit('{"content":"","role":'), substring_index("json", ',"role":', -1)
    )
    message = when(col("anchor.layer") > 0, without_content).otherwise(col("json"))
    calls = array_join(transform("steps", lambda step: get("call_texts", step)), ",")
    with_calls = concat(
        left(message, length(message) - 1), lit(',"tool_calls":['), calls, lit("]}")
    )
    return when(array_size("steps") > 0, with_calls).otherwise(col("json"))
