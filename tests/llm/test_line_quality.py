"""Tests for line-level cleaning: metrics against brute force, rules on synthetic pages and results against labels."""

import random
import re
import textwrap
from collections import Counter
from statistics import fmean

import pytest

from guildbook.llm import queries
from guildbook.llm.line_quality import (
    QualityRules,
    clean_documents,
    evaluate_documents,
    evaluate_text,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    prose,
    read_sample_rows,
    split_words,
)
from tests.support import collect_dicts, collect_sorted_tuples

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def brute_force_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_brute_force_on_random_texts():
    rng = random.Random(1)
    for _ in range(500):
        text = "".join(
            rng.choices(
                ["a ", "a ", "a\n", "é<", "\r\n", "\x0b", "\xa0", "\x1c", "😀 "],
                k=rng.randrange(150),
            )
        )
        assert tuple(
            map(evaluate_text(text, QualityRules()).get, METRIC_COLUMNS)
        ) == brute_force_metrics(text)


@pytest.mark.parametrize(
    "line, rule",
    [
        ("Home | News | About us | Contact.", "navigation"),
        ("Skip to content", "navigation"),
        ("We use cookies to improve this site.", "boilerplate"),
        ("deal deal deal deal deal deal deal now.", "boilerplate"),
        ("cheap watches best price", "punctuation"),
        ("Win$$$ big### money*** now.", "punctuation"),
        ("BUY!! IT!! NOW!!", "punctuation"),
        ("It costs $5, or 10% less than before.", None),
        ("What a day! Who would have thought so?", None),
        ("You will need:", None),
        ("今日は晴れです。", None),
    ],
)
def test_line_rules(line, rule):
    body = prose(1, 60)
    result = evaluate_text(f"{line}\n\n{body}", QualityRules())
    assert result["kept"] and result["broken_rules"] == [rule] * bool(rule)
    assert result["shortened_text"] == (f"\n{body}" if rule else None)


@pytest.mark.parametrize("width", [40, 72, 120])
def test_preserves_hard_wrapped_prose(sample_dir, width):
    def wrap_lines(text: str) -> str:
        return "\n".join(
            textwrap.fill(line, width, break_on_hyphens=False)
            for line in text.split("\n")
        )

    def is_kept_unchanged(text: str) -> bool:
        result = evaluate_text(text, QualityRules())
        return result["kept"] and result["shortened_text"] is None

    clean_texts = [
        row["text"]
        for row in read_sample_rows(sample_dir)
        if is_kept_unchanged(row["text"])
    ]
    assert (
        len(clean_texts) > 500
        and fmean(is_kept_unchanged(wrap_lines(text)) for text in clean_texts) > 0.99
    )
    body = wrap_lines(prose(3, 400))
    noisy_text = (
        f"Home | News | Sport\ncheap watches best price\n{body}\nbuy cheap watches"
    )
    assert evaluate_text(noisy_text, QualityRules())["shortened_text"] == body


def test_keeps_document_iff_bad_lines_are_at_most_half_of_text():
    rng, outcomes = random.Random(2), set()
    for seed in range(300):
        good_lines = [
            prose(10 * seed + i, 25).replace("\n", " ")
            for i in range(rng.randint(1, 4))
        ]
        bad_lines = [
            " | ".join(split_words(prose(-10 * seed - i, 20)))
            for i in range(1, rng.randint(2, 5))
        ]
        lines = rng.sample(good_lines + bad_lines, len(good_lines + bad_lines))
        result = evaluate_text("\n".join(lines), QualityRules())
        assert result["shortened_text"] == "\n".join(
            line for line in lines if line in good_lines
        )
        assert result["kept"] == (
            len("\n".join(bad_lines)) <= len("\n".join(good_lines))
        )
        outcomes.add(result["kept"])
    assert outcomes == {True, False}


def test_drops_bad_lines_and_low_quality_documents(spark):
    menu = "Home | News | Sport | Weather\n"
    body = prose(1, 40)
    bad_line = " | ".join(split_words(prose(2, 80)))
    cleaned_df = clean_documents(
        documents(
            spark,
            [
                (1, menu + body),
                (2, body),
                (3, f"{bad_line}\n{body}"),
                (4, "Too short."),
            ],
        )
    )
    assert collect_sorted_tuples(cleaned_df, "doc_id", "text", "n_chars") == [
        (1, body, len(body)),
        (2, body, len(body)),
    ]
    assert (
        cleaned_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )


def test_filter_results_agree_with_quality_labels(spark, large_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_sample_rows(large_dir, "labels")
    }
    results = [
        row
        for row in collect_dicts(queries.quality_verdicts(spark, large_dir))
        if row["doc_id"] in labels
    ]
    assert (
        fmean(
            row["kept"]
            for row in results
            if labels[row["doc_id"]] and not row["base_failed"]
        )
        > 0.995
    )
    assert fmean(row["kept"] for row in results if not labels[row["doc_id"]]) < 0.03


def test_edge_case_rows(odd_docs):
    expected = sort_rows(
        (doc_id, *brute_force_metrics(text)) for doc_id, text, _ in EDGE_CASE_ROWS
    )
    assert (
        sort_rows(
            collect_sorted_tuples(
                evaluate_documents(odd_docs), "doc_id", *METRIC_COLUMNS
            )
        )
        == expected
    )
    cleaned_df = clean_documents(odd_docs)
    assert cleaned_df.dtypes == odd_docs.dtypes
    assert sort_rows(collect_sorted_tuples(cleaned_df, "doc_id", "verdict")) == [
        (row[0], "verdict") for row in expected if not row[-1]
    ]


def test_empty_input(no_docs):
    assert evaluate_documents(no_docs).isEmpty() and clean_documents(no_docs).isEmpty()
