"""Date parsing and calendar arithmetic, independent of the session time zone."""

import re
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    date_from_unix_date,
    find_in_set,
    floor,
    length,
    lit,
    lower,
    regexp_replace,
    split,
    trunc,
    unix_date,
    unix_seconds,
    when,
)

from guildbook.functions.text import SPACE

# Accepted formats for user-entered dates, tried in order.
DATE_FORMATS = (
    "%Y-%m-%d",
    "%d/%m/%y",
    "%Y/%m/%d",
    "%d-%m-%Y",
    "%Y.%m.%d",
    "%b %d %Y",
    "%d-%m-%y",
)

_MONTHS = "jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec"
_FIELD_PATTERNS = {
    "%Y": "((?!0000)[0-9]{4})",
    "%y": "([0-9]{2})",
    "%m": "([0-9]{1,2})",
    "%b": "([A-Za-z]{3})",
    "%d": "([0-9]{1,2})",
    " ": f"{SPACE}++",
}
_TWO_DIGIT_YEAR_PIVOT = "69"
_SECONDS_PER_DAY = 86_400


def normalize_date(cell: Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse the trimmed value with the first format that yields a valid date, or return null if none does.

    Spark's date patterns are too lenient for this (they parse ``75`` as 2075 and accept year 0000), so a
    regex extracts the year, month and day. Formats that cannot match the same input share one regex.
    """
    format_groups, seen_signatures = [], set()
    for fmt in formats:
        signature = _format_signature(fmt)
        if (
            not format_groups
            or signature is None
            or {signature, None} & seen_signatures
        ):
            format_groups.append([])
            seen_signatures.clear()
        format_groups[-1].append(fmt)
        seen_signatures.add(signature)
    return coalesce(*(_parse_date_by_signature(cell, group) for group in format_groups))


def _format_signature(fmt: str) -> str | None:
    """Return a signature shared by formats that can match the same input, or None if ambiguous (e.g. ``%Y%m%d``)."""
    is_delimited = re.fullmatch(r"%.([^\w%]+%.)*", fmt)
    return re.sub("%[dmy]", "%d", " ".join(fmt.split())) if is_delimited else None


def _parse_date_by_signature(cell: Column, formats: Sequence[str]) -> Column:
    date_parts = _extract_date_parts(cell, formats)
    year = date_parts[0]
    month = date_parts[1]
    day = date_parts[2]
    century = (
        when(length(year) != 2, "")
        .when(year >= _TWO_DIGIT_YEAR_PIVOT, "19")
        .otherwise("20")
    )
    month = when(
        length(month) == 3, find_in_set(lower(month), lit(_MONTHS)).cast("string")
    ).otherwise(month)
    return concat_ws("-", concat(century, year), month, day).try_cast("date")


def _extract_date_parts(cell: Column, formats: Sequence[str]) -> Column:
    """Extract the raw year, month and day. Unmatched formats capture nothing, so all three are empty if none match."""
    format_patterns = (
        re.sub(
            "%.|.",
            lambda token: _FIELD_PATTERNS.get(token[0], re.escape(token[0])),
            fmt,
        )
        for fmt in formats
    )
    pattern = rf"(?s)\A(?:{SPACE}*+(?:{'|'.join(format_patterns)}){SPACE}*+|.*)\z"
    groups = list(enumerate(re.findall("%(.)", "".join(formats)), start=1))
    group_refs = (
        "".join(f"${index}" for index, code in groups if code in codes)
        for codes in ("Yy", "mb", "d")
    )
    return split(regexp_replace(cell, pattern, "-".join(group_refs)), "-")


def resolve_now(now: datetime | None) -> datetime:
    """Return the job's reference time, defaulting to the current time. Naive datetimes are treated as UTC."""
    if now is None:
        return datetime.now(timezone.utc)
    return now if now.tzinfo else now.replace(tzinfo=timezone.utc)


def days_since(day: Column, now: datetime) -> Column:
    """Return fractional days from the start of ``day`` (UTC) to ``now``; negative for a future date."""
    return lit(resolve_now(now).timestamp() / _SECONDS_PER_DAY) - unix_date(day)


def whole_days_since(day: Column, now: datetime) -> Column:
    """Return the number of calendar days from ``day`` to the UTC date of ``now``."""
    return floor(days_since(day, now))


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_day(timestamp), "month")
