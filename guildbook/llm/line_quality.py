"""Line-level quality filtering: remove lines that violate a rule, then reject documents that lose too much text.

Filtering lines first retains an article surrounded by a menu and a cookie notice, while rejecting pages that are
mostly boilerplate. Hard-wrapped lines are grouped so that sentences spanning several lines are evaluated together.
Each document is evaluated independently, so no shuffle is required.
"""

import re
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from operator import eq
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, struct
from pyspark.sql.pandas.types import from_arrow_type

from guildbook.llm.chunks import chunk_bounds
from guildbook.llm.corpus import doc_id, text_or_empty
from guildbook.parallelism import ensure_min_partitions
from guildbook.shipping import ship_library

# Markup and decorative symbols, sentence terminators, and menu item separators.
SYMBOLS = b"#*$%&|<>"
SENTENCE_MARK = re.compile("[.!?…。！？؟।።]")
MENU_SEPARATORS = frozenset(mark.encode() for mark in "| > >> » › • · / :: –".split())

# Common phrases in site navigation and boilerplate notices.
MENU_PATTERN = re.compile(
    r"\W*(home|menu|search|log ?(in|out)|sign (in|up|out)|register|skip to( main)? content|back to top|read more"
    r"|click here|(next|previous)( page| post| article)?|share( this| on \w+)?|page \d+ of \d+)\W*",
    re.IGNORECASE,
)
NOTICE_PATTERN = re.compile(
    r"all rights reserved|privacy policy|cookie (policy|settings)|uses? cookies|accept (all )?cookies"
    r"|terms (of use|of service|and conditions)|enable javascript|subscribe to our|items? in (your )?cart|lorem ipsum"
)
_MAX_MENU_ENTRY_WORDS = 5
_MAX_NOTICE_WORDS = 30
# Range of plausible hard-wrap widths, in characters.
_NARROWEST_WRAP, _WIDEST_WRAP = 40, 160


class Line(NamedTuple):
    """A line with at least one word.

    Its *passage* is the group of hard-wrapped lines it belongs to. ``punctuated`` is true if the passage contains a
    sentence terminator or ends with a colon. ``repeated`` is true if the same passage occurs earlier in the document.
    """

    text: str
    data: bytes
    words: list[bytes]
    punctuated: bool
    repeated: bool


def breaks_punctuation(line: Line) -> bool:
    """Return whether the line is not part of a sentence, or has too many symbols or exclamation marks."""
    return (
        not line.punctuated
        or _count_symbols(line.data) > max(3, 0.15 * len(line.text))
        or line.data.count(b"!") > max(2, len(line.words) / 2)
    )


def is_navigation(line: Line) -> bool:
    """Return whether the line is a delimited list of menu items or a single common navigation link."""
    if len(line.words) <= _MAX_MENU_ENTRY_WORDS and MENU_PATTERN.fullmatch(line.text):
        return True
    n_separators = sum(map(MENU_SEPARATORS.__contains__, line.words))
    return n_separators >= 2 and 5 * n_separators >= len(line.words)


def is_boilerplate(line: Line) -> bool:
    """Return whether the line is a standard notice, a repeated header or footer, or mostly adjacent duplicate words."""
    return (
        (line.repeated and len(line.words) >= 3)
        or (
            len(line.words) <= _MAX_NOTICE_WORDS
            and NOTICE_PATTERN.search(line.text.lower()) is not None
        )
        or sum(map(eq, line.words, line.words[1:])) > max(3, len(line.words) / 2)
    )


@dataclass(frozen=True)
class QualityRules:
    """Quality filter settings. A line that violates any of ``line_rules`` is removed and attributed to the first match.

    A document is rejected if the removed lines account for more than ``max_loss`` of its characters. Regardless of the
    line rules, it is also rejected if it has fewer than ``min_words`` words, or if more than ``max_repeat_percent``
    percent of its words are in duplicate n-grams of length ``repeat_window``.
    """

    line_rules: Mapping[str, Callable[[Line], bool]] = field(
        default_factory=lambda: {
            "navigation": is_navigation,
            "boilerplate": is_boilerplate,
            "punctuation": breaks_punctuation,
        }
    )
    max_loss: float = 0.5
    min_words: int = 20
    max_repeat_percent: int = 30
    repeat_window: int = 8


_VERDICT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "word_chars": pa.int64(),
        "n_symbols": pa.int64(),
        "n_dup_lines": pa.int64(),
        "n_repeat_words": pa.int64(),
        "base_failed": pa.bool_(),
        "kept": pa.bool_(),
        "lost_share": pa.float64(),
        "n_removed_lines": pa.int64(),
        "broken_rules": pa.list_(pa.string()),
        "shortened_text": pa.string(),
    }
)


def evaluate_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's ``doc_id``, metrics for the original text, filter result with reasons, and ``clean_text``.

    The metrics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words``. ``base_failed`` flags text that is too short or too repetitive. ``kept`` flags text that passes
    both checks and stays within ``max_loss``. ``lost_share``, ``n_removed_lines`` and ``broken_rules`` summarize the
    line filtering.

    Null or empty text has no words and is rejected. Long text is not truncated, and blank lines are preserved. Rows are
    evaluated independently, including duplicates and rows with a null ID. Other columns are ignored. Empty input
    returns no rows.
    """
    evaluated_df = _with_verdict(
        docs.select(doc_id(), text_or_empty().alias("text")), rules
    )
    result_cols = (
        f"verdict.{name}" for name in _VERDICT_TYPE.names if name != "shortened_text"
    )
    return evaluated_df.select(
        "row.doc_id", *result_cols, _clean_text().alias("clean_text")
    )


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the rows that pass ``evaluate_documents``, with low-quality lines removed.

    Only ``text`` and ``n_chars`` are modified. ``n_chars`` is recomputed if the column exists and the text changed.
    """
    row = col("row").withField("text", _clean_text())
    if "n_chars" in docs.columns:
        length = F.length("verdict.shortened_text").cast(
            docs.schema["n_chars"].dataType
        )
        row = row.withField("n_chars", coalesce(length, "row.n_chars"))
    return (
        _with_verdict(docs, rules)
        .where("verdict.kept")
        .select(row.alias("row"))
        .select("row.*")
    )


def evaluate_text(text: str, rules: QualityRules) -> dict:
    """Return the quality metrics and filter result for one text. ``shortened_text`` is None if no line was removed."""
    retained_lines = []
    words = []
    seen_lines = set()
    seen_passages = set()
    violations = Counter()
    n_dup_lines = removed_chars = 0
    for wrapped_lines in _group_wrapped_lines(text.split("\n")):
        passage = " ".join(wrapped_lines)
        punctuated = SENTENCE_MARK.search(
            passage
        ) is not None or passage.rstrip().endswith(":")
        repeated = passage in seen_passages
        seen_passages.add(passage)
        for line_text in wrapped_lines:
            line_bytes = line_text.encode()
            line = Line(line_text, line_bytes, line_bytes.split(), punctuated, repeated)
            if line.words:
                n_dup_lines += line_bytes in seen_lines
                seen_lines.add(line_bytes)
                words += line.words
                if rule := next(
                    (
                        name
                        for name, predicate in rules.line_rules.items()
                        if predicate(line)
                    ),
                    None,
                ):
                    violations[rule] += 1
                    removed_chars += len(line_text) + 1
                    continue
            retained_lines.append(line_text)

    word_bytes = b"".join(words)
    n_repeat_words = _count_repeated_ngram_words(words, rules.repeat_window)
    base_failed = len(
        words
    ) < rules.min_words or 100 * n_repeat_words > rules.max_repeat_percent * len(words)
    removed_fraction = removed_chars / (len(text) + 1)
    return {
        "n_words": len(words),
        "word_chars": len(word_bytes.decode()),
        "n_symbols": _count_symbols(word_bytes),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": not base_failed and removed_fraction <= rules.max_loss,
        "lost_share": removed_fraction,
        "n_removed_lines": violations.total(),
        "broken_rules": sorted(violations),
        "shortened_text": "\n".join(retained_lines) if violations else None,
    }


def _group_wrapped_lines(lines: list[str]) -> Iterator[list[str]]:
    """Group lines hard-wrapped at a common width, where each break is mid-sentence and the next word would not fit."""
    group = lines[:1]
    min_width = _NARROWEST_WRAP
    max_width = _WIDEST_WRAP
    for line in lines[1:]:
        prev = group[-1].rstrip()
        if (
            prev
            and len(prev) <= max_width
            and not SENTENCE_MARK.match(prev[-1])
            and (words := line.split(maxsplit=1))
        ):
            min_width = max(min_width, len(prev), len(line.rstrip()))
            max_width = min(max_width, len(prev) + len(words[0]))
            if min_width <= max_width:
                group.append(line)
                continue
        yield group
        group = [line]
        min_width = _NARROWEST_WRAP
        max_width = _WIDEST_WRAP
    yield group


def _count_symbols(data: bytes) -> int:
    return len(data) - len(data.translate(None, SYMBOLS))


def _count_repeated_ngram_words(words: list[bytes], ngram_size: int) -> int:
    """Count the words covered by any n-gram of length ``ngram_size`` that occurs more than once."""
    ngrams = list(zip(*(words[offset:] for offset in range(ngram_size))))
    counts = Counter(ngrams)
    if len(counts) == len(ngrams):
        return 0
    n_covered = prev_end = 0
    for start, ngram in enumerate(ngrams):
        if counts[ngram] > 1:
            n_covered += start + ngram_size - max(start, prev_end)
            prev_end = start + ngram_size
    return n_covered


def _with_verdict(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Return each input row and its evaluation as ``row`` and ``verdict`` structs to avoid column name collisions."""
    ship_library(docs.sparkSession)

    @arrow_udf(from_arrow_type(_VERDICT_TYPE))
    def evaluate_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for start, stop in chunk_bounds(texts):
                yield pa.array(
                    [
                        evaluate_text(text, rules)
                        for text in texts[start:stop].to_pylist()
                    ],
                    _VERDICT_TYPE,
                )

    # Mark the UDF as nondeterministic so Spark does not re-evaluate it for each filter on its result.
    evaluate_udf = evaluate_batches.asNondeterministic()
    return ensure_min_partitions(docs).select(
        struct("*").alias("row"), evaluate_udf(text_or_empty()).alias("verdict")
    )


def _clean_text() -> Column:
    return coalesce("verdict.shortened_text", "row.text")
