"""Prompt templates. ``{bio}`` is the only placeholder; all other braces must be escaped by doubling them."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    transform,
)

_PLACEHOLDER = "{bio}"
_LITERAL_TEXT = r"(?:[^{}]++|\{\{|\}\})*+"
TEMPLATE_PATTERN = rf"{_LITERAL_TEXT}(?:\{{bio\}}{_LITERAL_TEXT})*+"


def is_valid_template(template: Column) -> Column:
    """Check that the template is non-null and has no unescaped braces outside its placeholders."""
    return template.isNotNull() & template.rlike(rf"\A{TEMPLATE_PATTERN}\z")


def split_template(template: Column) -> Column:
    """Split a valid template on its placeholders and return the unescaped literal segments."""
    terminated_template = concat(template, lit(_PLACEHOLDER))
    segments = regexp_extract_all(
        terminated_template, lit(rf"\G({_LITERAL_TEXT})\{{bio\}}"), 1
    )
    return transform(
        segments, lambda segment: regexp_replace(segment, r"([{}])\1", "$1")
    )


def fill_template(segments: Column, bio: Column) -> Column:
    """Render a template by inserting the bio verbatim between its segments."""
    return call_function("array_join", segments, bio)
