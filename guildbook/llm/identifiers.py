"""Detect PII (emails, IP addresses, card numbers and phone numbers) with offsets, using only built-in Spark functions.

Offsets are zero-based code point positions, and end offsets are exclusive. All functions run in linear time: patterns
are possessive or anchored at the start of a run, which avoids rescanning long runs of letters or digits.
"""

import re
from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    coalesce,
    concat,
    exists,
    forall,
    get,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

LETTER = r"[\p{L}\p{M}\p{N}]"

# A control character that marks the start of each match, and a substitute for any occurrences already in the text.
_MARK, _STAND_IN = "\x01", "\x02"


def _digits(value: Column) -> Column:
    return regexp_extract_all(value, lit("[0-9]"), 0)


def _is_ip_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    """Check that the value has 13 to 19 digits and passes the Luhn check."""

    def weight_digit(digit: Column, pos: Column) -> Column:
        product = digit.cast("int") * (1 + pos % 2)
        return when(product > 9, product - 9).otherwise(product)

    checksum = aggregate(
        transform(reverse(_digits(value)), weight_digit), lit(0), lambda acc, x: acc + x
    )
    return size(_digits(value)).between(13, 19) & (checksum % 10 == 0)


class IdentifierType(NamedTuple):
    """An identifier type defined by a regex (``pattern``) and a validator (``valid``).

    ``clue`` is a prefilter regex: text that does not match it cannot contain the identifier and is skipped.
    """

    name: str
    clue: str
    pattern: str
    valid: Callable[[Column], Column]

    def occurs_in(self, text: Column) -> Column:
        return text.rlike(self.clue) & exists(
            regexp_extract_all(text, lit(self.pattern), 0), self.valid
        )


IDENTIFIER_TYPES = (
    IdentifierType(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    IdentifierType(
        "ip",
        r"\.[0-9]",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_ip_address,
    ),
    IdentifierType("card", "[0-9]", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    IdentifierType(
        "phone",
        r"\+[0-9]",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: size(_digits(value)).between(9, 15),
    ),
)


def named_entities(names: Sequence[str]) -> IdentifierType:
    """Build an ``entity`` identifier type that matches any of ``names`` as whole words, ignoring case."""
    names_pattern = (
        f"(?iu:{'|'.join(map(re.escape, sorted(names, key=len, reverse=True)))})"
    )
    return IdentifierType(
        "entity",
        names_pattern,
        f"(?<!{LETTER}){names_pattern}(?!{LETTER})",
        lambda value: lit(True),
    )


def has_identifier(
    text: Column, kinds: Sequence[IdentifierType] = IDENTIFIER_TYPES
) -> Column:
    """Check whether the text contains any identifier. Much cheaper than computing offsets with ``identifiers_in``."""
    return reduce(or_, (kind.occurs_in(text) for kind in kinds))


def identifiers_in(
    text: Column, kinds: Sequence[IdentifierType] = IDENTIFIER_TYPES
) -> Column:
    """Return identifier spans as structs of ``start``, ``end``, ``value`` and ``kind``, ordered by kind, then start.

    Each kind is matched independently from left to right, so spans of different kinds may overlap. Matches that fail
    validation are dropped and are not searched for shorter matches.
    """

    def find_spans(kind: IdentifierType) -> Column:
        valid_matches = F.filter(
            find_matches(text, kind.pattern), lambda match: kind.valid(match["value"])
        )
        tagged_matches = transform(
            valid_matches, lambda match: match.withField("kind", lit(kind.name))
        )
        return when(kind.occurs_in(text), tagged_matches).otherwise(array())

    return concat(*map(find_spans, kinds))


def find_matches(text: Column, pattern: str) -> Column:
    """Return a struct of ``start``, ``end`` and ``value`` per match. ``pattern`` must not match control characters.

    Spark does not expose match offsets, so a marker is inserted before each match. The offset is the marker's position
    minus the number of preceding markers.
    """
    marked_text = regexp_replace(
        replace(text, lit(_MARK), lit(_STAND_IN)), pattern, f"{_MARK}$0"
    )
    marker_positions = array_compact(
        transform(code_points(marked_text), lambda char, pos: when(char == _MARK, pos))
    )
    starts = transform(marker_positions, lambda pos, num_preceding: pos - num_preceding)

    def build_span(start: Column, value: Column) -> Column:
        return struct(
            start.alias("start"),
            (start + length(value)).alias("end"),
            value.alias("value"),
        )

    return zip_with(starts, regexp_extract_all(text, lit(pattern), 0), build_span)


def code_points(text: Column) -> Column:
    """Split text into a character array so ``excerpt`` can index by offset without scanning the string."""
    return split(text, "")


def excerpt(characters: Column, start: Column, end: Column) -> Column:
    """Return the substring ``[start, end)``, clipped to the text bounds, or an empty string unless ``start < end``."""
    selected_chars = transform(
        sequence(start, end - 1), lambda pos: get(characters, pos)
    )
    return when(start < end, array_join(selected_chars, "")).otherwise("")
