"""Strict parsing, canonical serialization and schema validation of individual JSON values."""

import json
import math
import re
from collections.abc import Callable, Iterator, Mapping
from fractions import Fraction
from typing import Any
from urllib.parse import unquote

Schema = Mapping | bool

# Python's JSON decoder and encoder are recursive, so values nested deeper than this are left as text.
_MAX_DEPTH = 200
_STRUCTURE = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[][{},:]', re.DOTALL)

_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}

# JSON Schema keywords that validate a value directly, mapped to (applicable type or None for any, predicate).
_KEYWORD_VALIDATORS: dict[str, tuple[str | None, Callable[[Any, Any], bool]]] = {
    "type": (
        None,
        lambda value, names: any(
            type(value) in _TYPES[name] for name in _as_list(names)
        ),
    ),
    "const": (None, lambda value, expected: canonical(value) == canonical(expected)),
    "enum": (None, lambda value, choices: canonical(value) in map(canonical, choices)),
    "minimum": ("number", lambda value, bound: value >= bound),
    "maximum": ("number", lambda value, bound: value <= bound),
    "exclusiveMinimum": ("number", lambda value, bound: value > bound),
    "exclusiveMaximum": ("number", lambda value, bound: value < bound),
    "multipleOf": (
        "number",
        lambda value, divisor: Fraction(str(value)) % Fraction(str(divisor)) == 0,
    ),
    "minLength": ("string", lambda value, bound: len(value) >= bound),
    "maxLength": ("string", lambda value, bound: len(value) <= bound),
    "pattern": ("string", lambda value, pattern: re.search(pattern, value) is not None),
    "minItems": ("array", lambda value, bound: len(value) >= bound),
    "maxItems": ("array", lambda value, bound: len(value) <= bound),
    "uniqueItems": (
        "array",
        lambda value, enabled: not enabled
        or len({*map(canonical, value)}) == len(value),
    ),
    "minProperties": ("object", lambda value, bound: len(value) >= bound),
    "maxProperties": ("object", lambda value, bound: len(value) <= bound),
    "required": ("object", lambda value, names: all(name in value for name in names)),
}
# Combinator keywords, mapped to a predicate on the number of subschemas that the value matches.
_COMBINATOR_CHECKS: dict[str, Callable[[int], bool]] = {
    "anyOf": lambda n_matches: n_matches > 0,
    "oneOf": lambda n_matches: n_matches == 1,
    "not": lambda n_matches: n_matches == 0,
}
# Keywords that contain subschemas: applied to the same value, applied to its elements, or keyed by name.
_COMBINATOR_KEYWORDS = ("allOf", *_COMBINATOR_CHECKS)
_ELEMENT_KEYWORDS = ("items", "prefixItems", "additionalProperties")
_SCHEMA_MAP_KEYWORDS = ("properties", "$defs", "definitions")
_ANNOTATIONS = (
    "$schema",
    "$comment",
    "title",
    "description",
    "default",
    "examples",
    "format",
    "deprecated",
)
_KEYWORDS = {
    *_KEYWORD_VALIDATORS,
    *_COMBINATOR_KEYWORDS,
    *_ELEMENT_KEYWORDS,
    *_SCHEMA_MAP_KEYWORDS,
    *_ANNOTATIONS,
    "$ref",
}


def parse(text: str) -> Any:
    """Parse JSON text. Raises ``ValueError`` for invalid syntax, duplicate keys, NaN, infinity or excessive nesting."""

    def parse_finite_float(literal: str) -> float:
        if not math.isfinite(value := float(literal)):
            raise ValueError(f"{literal} is not a finite number")
        return value

    def reject_duplicate_keys(pairs: list[tuple[str, Any]]) -> dict:
        if len(mapping := dict(pairs)) < len(pairs):
            raise ValueError("A key is repeated")
        return mapping

    try:
        value = json.loads(
            text,
            parse_float=parse_finite_float,
            parse_constant=parse_finite_float,
            object_pairs_hook=reject_duplicate_keys,
        )
    except RecursionError as error:
        raise ValueError("The value is nested too deeply") from error
    return _normalize_numbers(value, _MAX_DEPTH)


def canonical(value: Any) -> str:
    """Serialize a value to canonical JSON: sorted keys, no whitespace, integral floats as ints, minimal escaping."""
    text = json.dumps(
        _normalize_numbers(value),
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
    )
    return text.encode(errors="backslashreplace").decode()


def split_container(text: str, brackets: str) -> list[str]:
    """Split an array (``"[]"``) into unparsed elements, or an object (``"{}"``) into unparsed keys and values.

    Supports any nesting depth. Raises ``ValueError`` if the text is not enclosed in ``brackets``.
    """
    text = text.strip()
    if len(text) < 2 or text[0] + text[-1] != brackets:
        raise ValueError(f"The text is not enclosed in {brackets}")
    boundaries, depth = [0], 0
    for token in _STRUCTURE.finditer(text):
        depth += (token[0] in "[{") - (token[0] in "]}")
        boundaries += [token.start()] * (depth == 1 and token[0] in ",:")
    parts = (
        text[start + 1 : end].strip()
        for start, end in zip(boundaries, [*boundaries[1:], len(text) - 1])
    )
    return [part for part in parts if part]


def check_schema(root: Schema) -> None:
    """Raise ``ValueError`` for a keyword that ``violations`` does not support, or a ``$ref`` that it cannot resolve."""
    visited = set()

    def check(schema: Schema, ancestor_ids: tuple[int, ...]) -> None:
        if id(schema) in ancestor_ids:
            raise ValueError(
                "A schema refers to itself without going deeper into the value"
            )
        if isinstance(schema, bool):
            return
        if (
            unsupported := schema.keys() - _KEYWORDS
            | {*_as_list(schema.get("type", []))} - _TYPES.keys()
        ):
            raise ValueError(f"Unsupported in a schema: {sorted(unsupported)}")
        for subschema in [
            *_resolve_ref(schema, root),
            *_get_subschemas(schema, *_COMBINATOR_KEYWORDS),
        ]:
            check(subschema, (*ancestor_ids, id(schema)))
        if id(schema) not in visited:
            visited.add(id(schema))
            named_schemas = (
                subschema
                for keyword in _SCHEMA_MAP_KEYWORDS
                for subschema in schema.get(keyword, {}).values()
            )
            for subschema in [
                *_get_subschemas(schema, *_ELEMENT_KEYWORDS),
                *named_schemas,
            ]:
                check(subschema, ())

    check(root, ())


def violations(
    value: Any, schema: Schema, path: str = "$", root: Schema | None = None
) -> Iterator[str]:
    """Yield the path and keyword of each JSON Schema violation in a parsed value, such as ``$.limit: maximum``."""
    if isinstance(schema, bool):
        yield from () if schema else [f"{path}: not allowed"]
        return
    root = root or schema
    for keyword, (applies_to, is_valid) in _KEYWORD_VALIDATORS.items():
        if keyword in schema and (not applies_to or type(value) in _TYPES[applies_to]):
            yield from (
                () if is_valid(value, schema[keyword]) else [f"{path}: {keyword}"]
            )
    for keyword in filter(schema.__contains__, _COMBINATOR_CHECKS):
        matches = [
            not any(violations(value, subschema, path, root))
            for subschema in _get_subschemas(schema, keyword)
        ]
        yield from (
            () if _COMBINATOR_CHECKS[keyword](sum(matches)) else [f"{path}: {keyword}"]
        )
    for subschema in [*_resolve_ref(schema, root), *_get_subschemas(schema, "allOf")]:
        yield from violations(value, subschema, path, root)
    if isinstance(value, list):
        prefix_schemas = schema.get("prefixItems", [])
        for index, item in enumerate(value):
            subschema = (
                prefix_schemas[index]
                if index < len(prefix_schemas)
                else schema.get("items", True)
            )
            yield from violations(item, subschema, f"{path}[{index}]", root)
    elif isinstance(value, dict):
        for name, member in value.items():
            subschema = schema.get("properties", {}).get(
                name, schema.get("additionalProperties", True)
            )
            yield from violations(member, subschema, f"{path}.{name}", root)


def _get_subschemas(schema: Mapping, *keywords: str) -> list[Schema]:
    return [
        subschema
        for keyword in keywords
        for subschema in _as_list(schema.get(keyword, []))
    ]


def _resolve_ref(schema: Mapping, root: Schema) -> list[Schema]:
    """Resolve the schema's ``$ref`` against ``root``. Returns ``[target]``, or ``[]`` if there is no ``$ref``."""
    if "$ref" not in schema:
        return []
    target = {"#": root}
    try:
        for segment in unquote(schema["$ref"]).split("/"):
            target = target[
                (
                    int(segment)
                    if isinstance(target, list)
                    else segment.replace("~1", "/").replace("~0", "~")
                )
            ]
    except (LookupError, TypeError) as error:
        raise ValueError(f"{schema['$ref']} is no part of the schema") from error
    return [target]


def _as_list(value: Any) -> list:
    return value if isinstance(value, list) else [value]


def _normalize_numbers(value: Any, max_depth: float = math.inf) -> Any:
    """Recursively convert integral floats to ints. Raises ``ValueError`` if nesting exceeds ``max_depth``."""
    if max_depth < 1:
        raise ValueError("The value is nested too deeply")
    if isinstance(value, dict):
        return {
            name: _normalize_numbers(member, max_depth - 1)
            for name, member in value.items()
        }
    if isinstance(value, list):
        return [_normalize_numbers(item, max_depth - 1) for item in value]
    return (
        int(value)
        if isinstance(value, float) and value.is_integer() and abs(value) < 2**53
        else value
    )
