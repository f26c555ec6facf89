"""Test reply parsing against Python's JSON parser. All replies are synthetic, and most are deliberately malformed."""

import json
import random
import re

from guildbook.functions import json_replies
from guildbook.operators.replies import ANSWER_FIELDS, parse_replies
from tests.awkward_tables import EDGE_CASE_REPLIES
from tests.support import apply_column_function, create_dataframe, collect_sorted_tuples

STRINGS = [
    '"Passive"',
    '""',
    '"85"',
    '" 12.5 "',
    '"1e1"',
    '"9%"',
    '"a\\n\\"\\u00e9📈"',
    '"tab\there"',
    "'x'",
]
NUMBERS = [
    "85",
    "-0.5",
    "0.85",
    "1E3",
    "1e400",
    "1234567890" * 5,
    "33.333333333333333333333",
    "01",
    "1.",
    "NaN",
]
NESTED = [
    "[]",
    '["a", "B"]',
    '["a", null]',
    "[null]",
    '["a", 1]',
    '[["a"]]',
    '["a",]',
    "{}",
    '{"a": 1, "a": 2}',
]
VALUES = [*STRINGS, *NUMBERS, *NESTED, "true", "null"]


def parse_reply_reference(text: str) -> tuple:
    """Return a reply's expected outcome and answer fields using a pure-Python reference implementation."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    null_fields = (None,) * 4
    try:
        parsed = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return "invalid_json", *null_fields
    if not isinstance(parsed, dict):
        return "bad_shape", *null_fields
    defaults = {
        "persona": "Unknown",
        "skills": [],
        "confidence_score": 0,
        "reasoning": "",
    }
    persona, skills, score, reasoning = (
        (defaults | parsed)[name] for name in ANSWER_FIELDS
    )
    is_numeric_string = isinstance(score, str) and re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", score.strip()
    )
    if type(score) not in (int, float) and not is_numeric_string:
        return "bad_shape", *null_fields
    if (
        not isinstance(persona, str)
        or not isinstance(skills, list)
        or {type(skill) for skill in skills} - {str}
    ):
        return "unstorable", *null_fields
    return (
        "ok",
        persona,
        skills,
        sorted([0, float(score) / 100, 1])[1],
        reasoning if isinstance(reasoning, str) else None,
    )


def generate_random_reply(rng: random.Random) -> str:
    fields = {
        "persona": '"Passive"',
        "skills": '["a", "B"]',
        "confidence_score": "85",
        "reasoning": '"so"',
    }
    pairs = rng.sample(list(fields.items()), rng.randint(0, 4))
    for _ in range(rng.randint(0, 2)):
        pairs.insert(
            rng.randint(0, 4),
            (
                rng.choice([*fields, "Persona", "p\\u0065rsona", "other"]),
                rng.choice(VALUES),
            ),
        )
    text = (
        "{"
        + rng.choice([",", " ,\n"]).join(f'"{name}": {value}' for name, value in pairs)
        + "}"
    )
    if rng.random() < 0.3:
        offset = rng.randint(0, len(text))
        text = (
            text[:offset]
            + rng.choice(["", ",", "]", "}", '"', " "])
            + text[offset + rng.randint(0, 1) :]
        )
    return text.strip()


def test_parse_replies_matches_python_reference(spark):
    rng = random.Random(11)
    texts = (
        [generate_random_reply(rng) for _ in range(8_000)]
        + VALUES
        + [reply for reply in EDGE_CASE_REPLIES if "`" not in reply]
    )
    texts += [
        "{}]",
        "{},0]",
        "{}] [",
        "{},{}",
        "{}{}",
        '{"persona": "a"}"persona": "b"}',
        '{"persona": "a",',
        "1 2",
    ]
    replies_df = create_dataframe(
        spark,
        "key int, http_status int, reply_text string",
        [(key, 200, text) for key, text in enumerate(texts)],
    )
    parsed_rows = collect_sorted_tuples(
        parse_replies(replies_df.repartition(4)), "key", "outcome", *ANSWER_FIELDS
    )
    assert [(texts[key], *rest) for key, *rest in parsed_rows] == [
        (text, *parse_reply_reference(text)) for text in texts
    ]


def test_successful_call_requires_status_200_and_reply_text(spark):
    calls = [(1, 200, None), (2, 500, "{}"), (3, None, "{}"), (4, 200, "{}")]
    parsed_df = parse_replies(
        create_dataframe(spark, "key int, http_status int, reply_text string", calls)
    )
    assert [
        outcome for _, outcome in collect_sorted_tuples(parsed_df, "key", "outcome")
    ] == ["call_failed"] * 3 + ["ok"]


def test_long_reply_is_parsed_without_truncation(spark):
    answer = {"skills": ["a"] * 50_000, "reasoning": '"\\' * 200_000}
    replies_df = create_dataframe(
        spark, "http_status int, reply_text string", [(200, json.dumps(answer))]
    )
    assert collect_sorted_tuples(parse_replies(replies_df), "skills", "reasoning") == [
        tuple(answer.values())
    ]


def test_extracts_json_block_from_code_fences(spark):
    examples = {
        " {} ": "{}",
        "Here:\n```json\n{}\n``` and ```json[]```": "{}",
        "```\nfirst\n```\n```json second": "second",
        "```JSON\n{}```": "JSON\n{}",
        "````json 1": "1",
        "``````": "",
    }
    assert apply_column_function(
        spark, json_replies.json_block, list(examples)
    ) == list(examples.values())
