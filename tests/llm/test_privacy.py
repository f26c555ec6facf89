"""Test PII sanitisation against brute-force references. All names, addresses and numbers are synthetic."""

import math
import random
import re
from collections import Counter
from hashlib import sha256

import pytest
import regex

from guildbook.llm import queries
from guildbook.llm.identifiers import has_identifier, identifiers_in
from guildbook.llm.privacy import DisclosureConfig, sanitise
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import (
    apply_column_function,
    create_dataframe,
    count_shuffle_records,
    collect_dicts,
    collect_sorted_tuples,
)

CARD_NUMBER = "4111 1111 1111 1111"
TERM_PATTERN = regex.compile(r"[\p{L}\p{M}\p{N}]+")


def passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + index % 2), 10))
            for index, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


PII_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value, digits: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value, digits: 13 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value, digits: 9 <= len(digits) <= 15),
}


def brute_force_identifiers(text: str) -> list[tuple]:
    return [
        (kind, match.start(), match.end())
        for kind, (pattern, is_valid) in PII_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def brute_force_term_spans(
    texts: list[str], config: DisclosureConfig
) -> list[set[tuple]]:
    def get_term_forms(terms) -> set[str]:
        return {
            form
            for term in terms
            for form in (term[0].lower(), term[0].lower()[:2] + "*")
        }

    def normalise_entity(text: str, kind: str, start: int, end: int) -> tuple:
        return kind, (
            re.sub("[^0-9]", "", text[start:end])
            if kind in ("card", "phone")
            else text[start:end].lower()
        )

    doc_freq = Counter()
    for text in texts:
        terms, seen = list(TERM_PATTERN.finditer(text)), set()
        for kind, start, end in brute_force_identifiers(text):
            context_terms = [
                term
                for term in terms
                if max(start - term.start(), term.end() - end) <= config.reach
            ]
            seen |= {
                normalise_entity(text, kind, start, end),
                *(
                    (normalise_entity(text, kind, start, end), form)
                    for form in get_term_forms(context_terms)
                ),
            }
        doc_freq.update(seen | get_term_forms(terms))

    def discloses_entity(term: str, entity: tuple) -> bool:
        if not doc_freq[entity, term]:
            return False
        pmi = math.log(
            doc_freq[entity, term] * len(texts) / (doc_freq[entity] * doc_freq[term])
        )
        return pmi >= config.threshold * -math.log(doc_freq[entity] / len(texts))

    def find_term_spans(text: str):
        pii_spans = brute_force_identifiers(text)
        for term in TERM_PATTERN.finditer(text):
            disclosed_entities = [
                normalise_entity(text, *span)
                for span in pii_spans
                if discloses_entity(term[0].lower(), normalise_entity(text, *span))
            ]
            if disclosed_entities and not any(
                start <= term.start() and term.end() <= end
                for _, start, end in pii_spans
            ):
                should_remove = any(
                    discloses_entity(term[0].lower()[:2] + "*", entity)
                    for entity in disclosed_entities
                )
                yield (
                    "removed" if should_remove else "generalised"
                ), term.start(), term.end()

    return [set(find_term_spans(text)) for text in texts]


def test_pii_detection_matches_brute_force_on_random_texts(spark):
    rng = random.Random(1)
    fragments = [
        "a@b.c",
        "_x@y.zz",
        "@",
        ".",
        "1.2",
        "256",
        "007",
        CARD_NUMBER,
        "+1 (555) 010-9999",
        "+",
        "-",
        " ",
        "😀",
        "\x01",
        "\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(3000)]
    texts += ["0001.2.3.255.9", "9" * 30 + ".1.1.1"]
    expected = [brute_force_identifiers(text) for text in texts]
    actual = apply_column_function(spark, identifiers_in, texts)
    assert [
        [(span["kind"], span["start"], span["end"]) for span in spans]
        for spans in actual
    ] == expected
    assert apply_column_function(spark, has_identifier, texts) == [
        bool(spans) for spans in expected
    ]


def test_long_inputs_and_many_matches_do_not_overflow_stack_or_hang(spark):
    texts = [
        "a" * 400_000 + " x@y.z",
        "1" * 400_000 + ".2",
        "1 " * 200_000,
        "x@y" + ".z" * 200_000,
        "é 1.2.3.4 " * 40_000,
    ]
    assert [
        len(spans) for spans in apply_column_function(spark, identifiers_in, texts)
    ] == [1, 0, 0, 1, 40_000]


def test_disclosing_terms_are_generalised_or_removed_throughout_document(
    spark, as_if_large
):
    padding = " and so on" * 20
    texts = [
        f"Write to Zyx Velmora at zv@mail.example today{padding} says Velmora.",
        f"Pay by {CARD_NUMBER} or write to +1 555 010 9999.1.2.3 today.",
        *[
            "Write to me at my very own mail example today, or pay by 1 2 3, and so on, he says."
        ]
        * 30,
    ]
    sanitised = dict(
        collect_sorted_tuples(
            sanitise(documents(spark, enumerate(texts))), "doc_id", "sanitised_text"
        )
    )
    assert sanitised == dict(enumerate(texts)) | {
        0: f"Write to [REMOVED] ve* at [EMAIL] today{padding} says ve*.",
        1: "Pay by [CARD] or write to [PHONE] today.",
    }


def test_redacts_protected_entity_and_its_disclosing_terms(spark):
    texts = [
        "Has Grey Pox and takes zorbitol.",
        "Zorbitol helps with grey pox.",
        *["Has grey poxes and takes tea, which helps with it."] * 30,
    ]
    sanitised_df = sanitise(
        documents(spark, enumerate(texts)), protected=["grey pox"]
    ).filter("doc_id < 3")
    assert [
        text
        for _, text in collect_sorted_tuples(sanitised_df, "doc_id", "sanitised_text")
    ] == [
        "Has [ENTITY] and takes [REMOVED].",
        "[REMOVED] helps with [ENTITY].",
        texts[2],
    ]


def test_duplicates_do_not_count_towards_min_texts(spark):
    texts = [
        "Velmora: 10.0.0.1",
        "Velmora is at 10.0.0.1",
        *["Quexley: 10.0.0.2"] * 2,
        *["It is very quiet at home."] * 30,
    ]
    sanitised_df = sanitise(
        documents(spark, enumerate(texts)), DisclosureConfig(min_texts=2)
    ).filter("doc_id < 3")
    assert collect_sorted_tuples(sanitised_df, "doc_id", "sanitised_text") == [
        (0, "ve*: [IP]"),
        (1, "ve* is at [IP]"),
        (2, "Quexley: [IP]"),
    ]


@pytest.mark.parametrize("threshold", [0.6, 1])
def test_finds_all_disclosing_terms_for_skewed_entity(spark, as_if_large, threshold):
    padding = " and so on" * 20
    texts = [
        f"Ask own{i} at desk@mail.example{padding} or own{i}, not own{i + 1}"
        for i in range(0, 300, 2)
    ]
    texts += [
        f"Ask own{i} at 10.0.0.{i}{padding} OWN{i} own0" for i in range(1, 20, 2)
    ] * 2
    texts += ["Ask at home, and so on.", "", None] * 100
    config = DisclosureConfig(threshold)
    sanitised_df = sanitise(documents(spark, enumerate(texts)), config).orderBy(
        "doc_id"
    )
    actual_spans = (
        {(span["kind"], span["start"], span["end"]) for span in row["spans"]}
        for row in collect_dicts(sanitised_df)
    )
    texts = [text or "" for text in texts]
    expected_term_spans = brute_force_term_spans(texts, config)
    assert any(expected_term_spans)
    assert list(actual_spans) == [
        {*brute_force_identifiers(text), *term_spans}
        for text, term_spans in zip(texts, expected_term_spans)
    ]


def test_non_disclosing_terms_are_not_shuffled_individually(spark, as_if_large):
    filler = " ".join(f"word{i}" for i in range(1000))
    docs_df = documents(
        spark,
        [
            (doc_id, f"Ask own{doc_id} at 10.0.0.{doc_id}{' ' * 99}{filler}")
            for doc_id in range(100)
        ],
    )
    assert count_shuffle_records(spark, lambda: sanitise(docs_df)) < 100 * 1000 / 4


def test_personal_data_query_matches_brute_force(spark, sample_dir):
    rows = sorted(read_sample_rows(sample_dir), key=lambda row: row["doc_id"])
    expected_term_spans = brute_force_term_spans(
        [row["text"] for row in rows], DisclosureConfig()
    )
    reports = collect_dicts(queries.personal_data(spark, sample_dir).orderBy("doc_id"))
    assert any(expected_term_spans)
    for row, term_spans, report in zip(rows, expected_term_spans, reports, strict=True):
        pii_spans = brute_force_identifiers(row["text"])
        formatted_spans = [
            ":".join(map(str, span)) for span in [*pii_spans, *sorted(term_spans)]
        ]
        assert report["spans"] == ",".join(formatted_spans)
        assert (
            report["base_sha256"]
            == sha256(",".join(formatted_spans[: len(pii_spans)]).encode()).hexdigest()
        )
        assert all(
            report[f"n_{kind}"] == sum(span[0] == kind for span in pii_spans)
            for kind in PII_RULES
        )


def test_handles_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (doc_id, text and f"{text}{' ' * 99}1.2.3.4", source)
            for doc_id, text, source in EDGE_CASE_ROWS
        ),
    ]
    sanitised_df = sanitise(with_conflicting_columns(documents(spark, rows)))
    expected = (
        (doc_id, (text or "").replace("1.2.3.4", "[IP]")) for doc_id, text, _ in rows
    )
    assert sort_rows(
        collect_sorted_tuples(sanitised_df, "doc_id", "sanitised_text")
    ) == sort_rows(expected)


def test_preserves_clean_row_sharing_doc_id_with_pii_row(spark):
    rows = [
        (doc_id, text)
        for doc_id in (1, None)
        for text in ("ann@example.org", "nothing here")
    ]
    sanitised = collect_sorted_tuples(
        sanitise(create_dataframe(spark, "doc_id bigint, text string", rows)),
        "doc_id",
        "sanitised_text",
    )
    assert sanitised == [
        (doc_id, text) for doc_id in (None, 1) for text in ("[EMAIL]", "nothing here")
    ]


def test_handles_empty_input(no_docs):
    assert sanitise(no_docs).isEmpty()
