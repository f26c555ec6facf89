"""Search predicates for profile rows.

Search parameters are passed as columns, so the same predicate works for a single search
(literals) and for a table of searches (joined columns).
"""

from collections.abc import Sequence
from datetime import datetime, time, timedelta, timezone
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_size,
    coalesce,
    col,
    concat,
    date_sub,
    greatest,
    least,
    lit,
    lower,
    regexp_like,
    regexp_replace,
    replace,
    transform,
    translate,
    when,
)

from guildbook.functions.dates import resolve_now

# Text columns searched for a location.
LOCATION_SEARCH_COLUMNS = ("bio_or_comment", "member_name")

# Exceeds the number of days between any two dates with four-digit years.
_MAX_LOOKBACK_DAYS = 4_000_000


def has_persona(persona: str, min_confidence: float | None = None) -> Column:
    """Match rows with exactly this persona and, if given, at least ``min_confidence``."""
    matches = col("persona_type") == persona
    return (
        matches
        if min_confidence is None
        else matches & (col("confidence_score") >= min_confidence)
    )


def build_location_pattern(location: Column) -> Column:
    """Build a regex from a location with LIKE wildcards: ``%`` matches any text and ``_`` any single character.

    Each segment between ``%`` signs is an atomic group that matches its first occurrence, which avoids catastrophic
    backtracking with many wildcards on a long bio. Returns null for a null or empty location.
    """
    escaped = regexp_replace(lower(location), r"[\p{Punct}&&[^%_]]", r"\\$0")
    segments = replace(translate(escaped, "_", "."), lit("%"), lit(")(?>.*?"))
    return when(location != "", concat(lit(r"(?s)\A(?>.*?"), segments, lit(")")))


def matches_location(pattern: Column, lowercase_texts: Column | None = None) -> Column:
    """Match the bio or name against a ``build_location_pattern`` regex, ignoring case. A null pattern matches all rows.

    ``lowercase_texts`` is a struct of both columns already lowercased, for callers that evaluate many patterns.
    """
    texts = (
        lower(name) if lowercase_texts is None else lowercase_texts[name]
        for name in LOCATION_SEARCH_COLUMNS
    )
    in_bio, in_name = (regexp_like(text, pattern) for text in texts)
    return pattern.isNull() | in_bio | in_name


def active_since_day(days: Column, now: datetime) -> Column:
    """Match members last active on or after the date ``days`` days ago. Null or zero disables the filter."""
    today = resolve_now(now).astimezone(timezone.utc).date()
    lookback_days = greatest(
        lit(-_MAX_LOOKBACK_DAYS), least(lit(_MAX_LOOKBACK_DAYS), days)
    ).cast("int")
    return (
        days.isNull()
        | (days == 0)
        | (col("last_active_date") >= date_sub(lit(today), lookback_days))
    )


def active_since_instant(days: int, now: datetime) -> Column:
    """Match last-active dates starting at most ``days`` days before ``now``; normally excludes the cutoff date."""
    cutoff = resolve_now(now).astimezone(timezone.utc) - timedelta(days=days)
    start_date = (
        cutoff.date()
        if cutoff.time() == time.min
        else cutoff.date() + timedelta(days=1)
    )
    return col("last_active_date") >= lit(start_date)


def normalize_requested_skills(requested_skills: Column) -> Column:
    """Lowercase and deduplicate skill names without trimming them. Null input returns an empty array."""
    names = array_distinct(
        transform(array_compact(requested_skills), lambda name: lower(name))
    )
    return coalesce(names, array())


def has_all_skills(required_skills: Column) -> Column:
    """Match rows whose ``skills`` array contains every required skill."""
    return array_size(array_except(required_skills, "skills")) == 0


def split_terms(search_text: str | None) -> list[str]:
    """Split comma-separated search text into trimmed, non-blank terms."""
    return list(filter(None, map(str.strip, (search_text or "").split(","))))


def contains_all_terms(text: Column, terms: Sequence[str]) -> Column:
    """Check that every term is a literal, case-insensitive substring of the text: ``mentor`` matches ``mentoring``."""
    return reduce(
        and_, (lower(text).contains(lower(lit(term))) for term in terms), lit(True)
    )
