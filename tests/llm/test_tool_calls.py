"""Tests for tool call linking against hand-computed transcripts. All chat turns and tool results are synthetic."""

import json
import random

import pytest

from guildbook.llm import queries
from guildbook.llm.json_values import canonical, check_schema, parse, violations
from guildbook.llm.tool_calls import link_tool_calls, parse_message, build_transcripts
from tests.llm.support import LONG_TEXT, read_sample_rows, with_conflicting_columns
from tests.support import create_dataframe, collect_dicts, collect_sorted_tuples

MESSAGE_SCHEMA = "conv_id bigint, turn bigint, role string, text string, tool_calls string, tool_call_id string"
WEATHER = {
    "type": "object",
    "properties": {
        "town": {"type": "string", "minLength": 2, "pattern": "^[A-Z]"},
        "days": {
            "type": "array",
            "maxItems": 2,
            "items": {"type": "integer", "minimum": 0},
        },
        "unit": {"anyOf": [{"enum": ["C", 1]}, {"type": "null"}]},
    },
    "required": ["town"],
    "additionalProperties": False,
}
TOOLS = {"weather": WEATHER, "clock": {}}


def calls(*specs: str) -> str:
    """Build a JSON array of clock tool calls. Each spec is a call ID followed by its dependency IDs."""
    return json.dumps(
        [
            {"id": spec.split()[0], "name": "clock", "after": spec.split()[1:]}
            for spec in specs
        ]
    )


def test_canonicalizes_json_and_rejects_invalid_input():
    raw_json = '{ "b": [1.0, 2.5e0, "\\u00e9\\ud800"],\n"a": null }'
    assert canonical(parse(raw_json)) == '{"a":null,"b":[1,2.5,"é\\ud800"]}'
    for invalid_json in (
        '{"a": 1, "a": 2}',
        "NaN",
        "1e999",
        "[1,]",
        "[" * 100_000,
        "[" * 900 + "]" * 900,
    ):
        with pytest.raises(ValueError):
            parse(invalid_json)


@pytest.mark.parametrize(
    "arguments, expected",
    [
        ({"town": "Velmora", "days": [0, 1], "unit": None}, []),
        ([], ["$: type"]),
        (
            {"days": [True, -1, 2]},
            [
                "$: required",
                "$.days: maxItems",
                "$.days[0]: type",
                "$.days[1]: minimum",
            ],
        ),
        (
            {"town": "x", "unit": True, "y": 1},
            [
                "$.town: minLength",
                "$.town: pattern",
                "$.unit: anyOf",
                "$.y: not allowed",
            ],
        ),
    ],
)
def test_schema_violations(arguments, expected):
    assert list(violations(arguments, WEATHER)) == expected


@pytest.mark.parametrize(
    "schema, complaint",
    [
        ({"properties": {"a": {"oneOf": [{"contains": {}}]}}}, "contains"),
        ({"$ref": "#/$defs/absent"}, "no part"),
        ({"$ref": "https://schemas.invalid/other"}, "no part"),
        ({"$defs": {"a": {"anyOf": [{"$ref": "#/$defs/a"}]}}}, "refers to itself"),
    ],
)
def test_rejects_unsupported_schemas(schema, complaint):
    check_schema(WEATHER)
    with pytest.raises(ValueError, match=complaint):
        check_schema(schema)


def test_schema_references_and_composition():
    amount_schema = {
        "allOf": [{"type": "number"}, {"exclusiveMinimum": 0, "multipleOf": 0.1}],
        "not": {"const": 13},
    }
    tree_schema = {
        "$defs": {"a/mount": amount_schema},
        "properties": {
            "size": {"$ref": "#/$defs/a~1mount"},
            "tag": {
                "oneOf": [
                    {"type": "integer"},
                    {"type": "number", "exclusiveMaximum": 5},
                ]
            },
            "parts": {
                "uniqueItems": True,
                "prefixItems": [{"type": "string"}],
                "items": {"$ref": "#"},
            },
        },
    }
    check_schema(tree_schema)
    assert not any(
        violations({"size": 0.3, "tag": 5, "parts": ["a", {"tag": 4.5}]}, tree_schema)
    )
    assert list(
        violations(
            {"size": 13, "tag": 4, "parts": [{}, {}, {"size": 0}, {"size": 0.25}]},
            tree_schema,
        )
    ) == [
        "$.size: not",
        "$.tag: oneOf",
        "$.parts: uniqueItems",
        "$.parts[0]: type",
        "$.parts[2].size: exclusiveMinimum",
        "$.parts[3].size: multipleOf",
    ]


def test_calls_are_topologically_sorted():
    rng = random.Random(1)
    for size in range(1, 40):
        deps = {
            str(key): [str(dep) for dep in rng.sample(range(key), min(key, 2))]
            for key in range(size)
        }
        specs = rng.sample(
            [" ".join([key, *dep_ids]) for key, dep_ids in deps.items()], size
        )
        parsed = parse_message(
            {"role": "assistant", "text": None, "tool_calls": calls(*specs)}, TOOLS
        )
        order = [json.loads(call)["id"] for call in parsed["call_texts"]]
        assert sorted(order) == sorted(deps) and not parsed["problems"]
        assert all(
            order.index(dep) < order.index(key) for key in deps for dep in deps[key]
        )


def brute_force_schedule(
    messages: list[list[str]], deps: dict[str, list[str]]
) -> tuple[list[set[str]], list[int]]:
    """Schedule calls as their dependencies complete. Return the call IDs per output message and the blocked turns."""

    def get_ready_calls(candidates: list[str], completed: set[str]) -> list[str]:
        return [
            key
            for key in candidates
            if key not in completed and completed.issuperset(deps[key])
        ]

    schedulable = set()
    completed = set()
    queued = []
    schedule = []
    while ready := get_ready_calls(list(deps), schedulable):
        schedulable.update(ready)
    for keys in messages:
        while ready := get_ready_calls(keys, completed):
            completed.update(ready)
        schedule.append(
            {key for key in keys if key in completed or key not in schedulable}
        )
        queued += keys
        while ready := get_ready_calls(queued, completed):
            completed.update(ready)
            schedule += [{key} for key in ready]
    return schedule, [
        turn for turn, keys in enumerate(messages) if not schedulable.issuperset(keys)
    ]


@pytest.mark.parametrize("block_calls", [1000, 9])
def test_random_cross_message_dependencies_match_brute_force(spark, block_calls):
    rng, rows, expected = random.Random(2), [], {}
    for conv_id in [None, *range(40)]:
        keys = [f"call{i}" for i in range(rng.randint(2, 14))]
        dep_pools = [keys if rng.random() < 0.1 else keys[:i] for i in range(len(keys))]
        deps = {
            key: rng.sample(pool, min(len(pool), rng.randrange(3)))
            for key, pool in zip(keys, dep_pools)
        }
        turns = {key: rng.randrange(5) for key in keys}
        texts = [
            calls(*(" ".join([key, *deps[key]]) for key in keys if turns[key] == turn))
            for turn in range(5)
        ]
        parsed = (
            parse_message({"role": "assistant", "text": "", "tool_calls": text}, TOOLS)
            for text in texts
        )
        expected[conv_id] = brute_force_schedule(
            [[call["id"].decode() for call in message["calls"]] for message in parsed],
            deps,
        )
        rows += [
            (conv_id, turn, "assistant", 'a,"role":b', text, None)
            for turn, text in enumerate(texts)
        ]
        rows += [(conv_id, rng.randrange(9), "tool", key, None, key) for key in keys]

    linked_rows = collect_dicts(
        link_tool_calls(
            create_dataframe(spark, MESSAGE_SCHEMA, rows),
            TOOLS,
            block_calls=block_calls,
        ).orderBy("position")
    )
    for conv_id, (expected_schedule, blocked_turns) in expected.items():
        conv_rows = [
            row | json.loads(row["json"])
            for row in linked_rows
            if row["conv_id"] == conv_id
        ]
        schedule = [
            [call["id"] for call in row.get("tool_calls", [])]
            for row in conv_rows
            if row["role"] == "assistant"
        ]
        assert [set(keys) for keys in schedule] == expected_schedule
        assert [row.get("tool_call_id") for row in conv_rows] == [
            key for keys in schedule for key in (None, *keys)
        ]
        assert [
            row["turn"] for row in conv_rows if "dependency_cycle" in row["problems"]
        ] == blocked_turns
    assert {problem for row in linked_rows for problem in row["problems"]} == {
        "deferred_call",
        "dependency_cycle",
    }
    assert all(canonical(parse(row["json"])) == row["json"] for row in linked_rows)


def test_malformed_call_does_not_prevent_linking_other_calls(spark):
    nested_json = "[" * 50_000 + "]" * 50_000
    entries = [
        json.dumps(
            {
                "id": "a",
                "type": "function",
                "function": {"name": "weather", "arguments": '{"town": "Ely"}'},
            }
        ),
        json.dumps({"id": "b", "name": "clock", "arguments": '{"cut": "off'}),
        f'{{"id": "c", "function": {{"name": "clock", "arguments": {nested_json}}}}}',
        '{"id": "d", "name": "clock", "arguments": {"twice": 1, "twice": NaN}}',
        '"no call, ]"',
    ]
    rows = [(1, 0, "assistant", "", f"[{', '.join(entries)}]", None)]
    rows += [(1, 1, "tool", "", None, key) for key in "dcba"]
    (transcript,) = collect_dicts(
        queries.checked_transcripts(
            create_dataframe(spark, MESSAGE_SCHEMA, rows), TOOLS
        )
    )
    request, *results = json.loads(transcript["json"])["messages"]
    assert transcript["problems"] == ["malformed_calls", "unreadable_arguments"]
    assert [result["tool_call_id"] for result in results] == list("abcd")
    assert request["tool_calls"][0] == {
        "id": "a",
        "name": "weather",
        "arguments": {"town": "Ely"},
    }
    assert (
        request["tool_calls"][2]["unreadable_arguments"] == nested_json
        and request["malformed_tool_calls"] == entries[-1:]
    )


def test_results_follow_their_calls_in_canonical_json(spark):
    weather_call = {
        "name": "weather",
        "id": "b",
        "after": ["a"],
        "arguments": '{"town": "Ås"}',
    }
    calls_json = json.dumps([weather_call, {"id": "a", "name": "clock"}])
    rows = [
        (1, 0, "user", 'Say "hi"\n', None, None),
        (1, 1, "tool", "rain", None, "b"),
        (1, 2, "assistant", None, calls_json, None),
        (1, 3, "assistant", "Wet.", None, None),
        (1, 4, "tool", "noon", None, "a"),
    ]
    expected_json = (
        '{"conv_id":1,"messages":[{"content":"Say \\"hi\\"\\n","role":"user"},'
        '{"content":"","role":"assistant","tool_calls":[{"arguments":{},"id":"a","name":"clock"},'
        '{"after":["a"],"arguments":{"town":"Ås"},"id":"b","name":"weather"}]},'
        '{"content":"noon","role":"tool","tool_call_id":"a"},{"content":"rain","role":"tool","tool_call_id":"b"},'
        '{"content":"Wet.","role":"assistant"}],"part":0}'
    )
    linked_df = link_tool_calls(create_dataframe(spark, MESSAGE_SCHEMA, rows), TOOLS)
    assert collect_sorted_tuples(build_transcripts(linked_df)) == [
        (1, 0, 5, 2, ["invalid_arguments weather.town: pattern"], expected_json)
    ]
    assert canonical(parse(expected_json)) == expected_json


def test_reports_problems_and_handles_edge_case_rows(spark, as_if_large):
    ordered_cases = [
        (
            (1, 0, "assistant", "", calls("a", "b absent"), None),
            ["missing_result", "unmet_dependency"],
        ),
        ((1, 5, "tool", "first", None, "a"), []),
        ((1, 1, "assistant", "", calls("c a"), None), []),
        ((1, 2, "tool", LONG_TEXT, None, "c"), []),
        ((1, 3, "assistant", "", calls("a"), None), ["duplicate_call_id"]),
        ((1, 6, "tool", "second", None, "a"), ["duplicate_result"]),
        (
            (1, 7, "assistant", "", calls("x y", "y x"), None),
            ["dependency_cycle", "missing_result", "unmet_dependency"],
        ),
        (
            (1, 8, "assistant", "", '[{"id": "z", "name": "radio"}]', None),
            ["missing_result", "unknown_tool"],
        ),
        ((1, 9, "assistant", "", '[{"id": 1}]', None), ["malformed_calls"]),
        ((1, None, "tool", None, None, None), ["orphan_result"]),
        ((2, 0, "tool", "of another conversation", None, "b"), ["orphan_result"]),
        ((None, 0, "assistant", "", calls("a"), None), []),
        ((None, 0, "tool", "", None, "a"), []),
        ((None, None, None, None, None, None), ["missing_role"]),
    ]
    rows = [row for row, _ in ordered_cases]
    linked_df = link_tool_calls(
        with_conflicting_columns(
            create_dataframe(spark, MESSAGE_SCHEMA, [*rows[::-1], rows[1], rows[2]])
        ),
        TOOLS,
    )
    actual = collect_dicts(
        linked_df.orderBy(linked_df["conv_id"].asc_nulls_last(), "position")
    )
    assert [
        (
            row["conv_id"],
            row["turn"],
            json.loads(row["json"])["content"],
            row["problems"],
        )
        for row in actual
    ] == [(row[0], row[1], row[3] or "", problems) for row, problems in ordered_cases]
    assert {
        json.loads(text)["conv_id"]
        for (text,) in collect_sorted_tuples(build_transcripts(linked_df), "json")
    } == {1, 2, None}


def test_splitting_long_conversation_keeps_calls_with_results(spark, as_if_large):
    call_rows = [
        (1, turn, "assistant", "", calls(f"{turn} {turn - 1}" if turn else "0"), None)
        for turn in range(600)
    ]
    result_rows = [
        (1, 2000 - turn, "tool", str(turn), None, str(turn)) for turn in range(600)
    ]
    parts = collect_dicts(
        build_transcripts(
            link_tool_calls(
                create_dataframe(spark, MESSAGE_SCHEMA, call_rows + result_rows), TOOLS
            ),
            499,
        ).orderBy("part")
    )
    assert [(part["n_messages"], part["problems"]) for part in parts] == [
        (500, []),
        (498, []),
        (202, []),
    ]
    contents = [
        message["content"]
        for part in parts
        for message in json.loads(part["json"])["messages"]
    ]
    assert contents == [content for turn in range(600) for content in ("", str(turn))]


def test_conversations_without_tool_columns_are_unchanged(spark, sample_dir):
    transcripts = collect_dicts(
        queries.chat_transcripts(spark, sample_dir).orderBy("conv_id", "part")
    )
    input_rows = sorted(
        read_sample_rows(sample_dir, "conversations"),
        key=lambda row: (row["conv_id"], row["turn"]),
    )
    messages = [
        message
        for row in transcripts
        for message in json.loads(row["json"])["messages"]
    ]
    assert messages == [
        {"role": row["role"], "content": row["text"]} for row in input_rows
    ]


def test_empty_input_produces_no_transcripts(spark):
    assert build_transcripts(
        link_tool_calls(create_dataframe(spark, MESSAGE_SCHEMA, []), TOOLS)
    ).isEmpty()
