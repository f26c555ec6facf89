"""Extract and parse JSON from language model replies."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    coalesce,
    concat,
    forall,
    from_json,
    instr,
    json_array_length,
    lit,
    regexp_replace,
    substr,
    substring_index,
    transform,
    when,
)

from guildbook.functions.text import strip

_FENCE = "```"
_JSON_FENCE = "```json"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_DECIMAL_NUMBER = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_MAX_SCORE = 100.0

# Answer fields with their SQL types, and regexes matching strict JSON of each type.
ANSWER_TYPES = {
    "persona": "string",
    "skills": "array<string>",
    "confidence_score": "double",
    "reasoning": "string",
}
_JSON_WHITESPACE = r"[ \t\r\n]*+"
_JSON_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_JSON_PATTERN_BY_TYPE = {
    "string": _JSON_STRING,
    "array<string>": rf"\[{_JSON_WHITESPACE}(?:{_JSON_STRING}{_JSON_WHITESPACE}(?:,{_JSON_WHITESPACE}{_JSON_STRING}{_JSON_WHITESPACE})*+)?\]",
    "double": r"-?(?:0|[1-9][0-9]{0,8})(?:\.[0-9]{1,20})?",
}


def fence_kind(reply: Column) -> Column:
    """Classify a reply's code fence: ``json`` if tagged as JSON, ``plain`` for any other fence, otherwise ``none``."""
    return (
        when(reply.contains(_JSON_FENCE), "json")
        .when(reply.contains(_FENCE), "plain")
        .otherwise("none")
    )


def json_block(reply: Column) -> Column:
    """Return the trimmed text of the first ``json`` fence, falling back to the first fence, then the whole reply."""

    def extract_block(opening_fence: str) -> Column:
        return substring_index(
            substr(reply, instr(reply, opening_fence) + len(opening_fence)), _FENCE, 1
        )

    block = when(reply.contains(_JSON_FENCE), extract_block(_JSON_FENCE)).when(
        reply.contains(_FENCE), extract_block(_FENCE)
    )
    return strip(block.otherwise(reply))


def parse_well_formed_answer(text: Column) -> Column:
    """Parse a JSON object with only correctly typed ``ANSWER_TYPES`` fields into a struct; otherwise return null.

    This single-pass fast path handles most replies. The functions below diagnose the rest.
    """
    field_pattern = "|".join(
        f'"{name}"{_JSON_WHITESPACE}:{_JSON_WHITESPACE}{_JSON_PATTERN_BY_TYPE[dtype]}'
        for name, dtype in ANSWER_TYPES.items()
    )
    is_valid = text.rlike(
        rf"\A\{{(?:{_JSON_WHITESPACE}(?:{field_pattern}){_JSON_WHITESPACE}(?:,(?!\z)|\}}\z))++\z"
    )
    return when(
        is_valid,
        from_json(
            text, ", ".join(f"{name} {dtype}" for name, dtype in ANSWER_TYPES.items())
        ),
    )


def is_strict_json(text: Column) -> Column:
    """Check whether the text is exactly one JSON value.

    Spark's JSON parsers ignore anything after the first value. Wrapping the text in an array makes trailing
    content an error, unless the text closes the array itself. Appending a second element detects that case.
    """
    parsed_array = from_json(
        concat(lit("["), text, lit("]")), "array<string>", _STRICT_JSON_OPTIONS
    )
    length_with_sentinel = json_array_length(concat(lit("["), text, lit(",0]")))
    return array_size(parsed_array).eqNullSafe(1) & length_with_sentinel.eqNullSafe(2)


def extract_tagged_fields(text: Column) -> Column:
    """Extract answer fields from a strict JSON object as a struct of type-tagged strings; missing fields are null.

    Spark's JSON parser loses type information: it conflates ``85`` with ``"85"``, and ``null`` with a missing field.
    Each scalar is therefore first rewritten as a string encoding its type: ``"85"`` as ``":85"``, ``85`` as ``"85:"``.
    Arrays and objects remain JSON text. For duplicate keys, the last value is used.
    """
    tagged = regexp_replace(text, r'"((?:[^"\\]++|\\.)*+)"|([-+.\w]++)', '"$2:$1"')
    fields = from_json(tagged, ", ".join(f"`:{name}` string" for name in ANSWER_TYPES))
    return fields.cast(
        f"struct<{', '.join(f'{name}: string' for name in ANSWER_TYPES)}>"
    )


def as_string(tagged: Column) -> Column:
    """Decode a tagged JSON string; return null for any other value."""
    return when(tagged.startswith(":"), substr(tagged, lit(2)))


def as_strings(tagged: Column) -> Column:
    """Decode a tagged JSON array containing only strings; return null for any other value."""
    items = transform(
        from_json(when(tagged.startswith("["), tagged), "array<string>"), as_string
    )
    return when(forall(items, lambda item: item.isNotNull()), items)


def as_number(tagged: Column) -> Column:
    """Decode a tagged JSON number or decimal string as a double; return null for any other value."""
    text = coalesce(strip(as_string(tagged)), substring_index(tagged, ":", 1))
    return when(text.rlike(_DECIMAL_NUMBER), text.try_cast("double"))


def scale_confidence(score: Column) -> Column:
    """Rescale a score from [0, 100] to [0, 1], clamping out-of-range values and preserving nulls."""
    return (
        when(score <= 0, 0.0)
        .when(score >= _MAX_SCORE, 1.0)
        .otherwise(score / _MAX_SCORE)
    )
