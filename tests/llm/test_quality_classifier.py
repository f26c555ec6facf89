"""Test text metrics against pure Python and the additive model on held-out rows. All texts are synthetic."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from guildbook.llm import queries
from guildbook.llm.additive_model import fit_additive_model
from guildbook.llm.corpus import DOCUMENTS, LABELS
from guildbook.llm.quality_classifier import score_quality, train_quality_model
from guildbook.llm.text_measures import METRICS, compute_text_metrics
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    prose,
    read_sample_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import create_dataframe, collect_dicts, collect_sorted_tuples

# Transformations that corrupt clean text to produce low-quality examples.
TEXT_CORRUPTIONS = (
    lambda text: text.replace(" ", "### "),
    str.upper,
    lambda text: " ".join([text[:150]] * 4),
)


def make_labelled_corpus(spark, n_docs: int):
    transforms = [*TEXT_CORRUPTIONS, *[str] * 3]
    rows = [
        (doc_id, transforms[doc_id % 6](prose(doc_id, 60 + doc_id % 50)))
        for doc_id in range(n_docs)
    ]
    return rows, create_dataframe(
        spark,
        "doc_id bigint, quality int",
        [(doc_id, int(doc_id % 6 >= 3)) for doc_id in range(n_docs)],
    )


def predict_probabilities(model, features: np.ndarray) -> np.ndarray:
    return model.probabilities(model.contributions(features))


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(["a ", "a ", "Bé.", "#", "\n", " \r\n", "7", "\x00"])
        ).map("".join)
    )
)
def test_batch_metrics_match_per_text_reference(texts):
    for text, row in zip(
        texts,
        compute_text_metrics(pa.array(["pad", *texts], pa.string())[1:]),
        strict=True,
    ):
        words, n_bytes = split_words(text), len(text.encode())
        lines = [line.strip(" \r") for line in text.split("\n") if split_words(line)]
        expected = {
            "bytes": n_bytes,
            "symbol_share": text.count("#") / max(n_bytes, 1),
            "beyond_ascii_share": 2 * text.count("é") / max(n_bytes, 1),
            "control_share": text.count("\x00") / max(n_bytes, 1),
            "words": len(words),
            "mean_word_length": len("".join(words).encode()) / max(len(words), 1),
            "word_variety": math.log(len(set(words)) + 2) / math.log(len(words) + 2),
            "top_word_share": max(Counter(words).values(), default=0)
            / max(len(words), 1),
            "finished_line_share": sum(line.endswith(".") for line in lines)
            / max(len(lines), 1),
            "repeated_line_share": (len(lines) - len(set(lines))) / max(len(lines), 1),
        }
        for n in (2, 4, 8):
            ngrams = [
                tuple(words[start : start + n]) for start in range(len(words) - n + 1)
            ]
            expected[f"repeated_{n}_word_share"] = (
                len(ngrams) - len(set(ngrams))
            ) / max(len(words), 1)
        assert {name: row[METRICS.index(name)] for name in expected} == pytest.approx(
            expected, rel=1e-6
        )


def test_model_recovers_additive_shape_functions():
    rng = np.random.default_rng(0)
    features = rng.uniform(-1, 1, (24_000, 3))
    true_probabilities = 1 / (
        1 + np.exp(-2 * np.sin(4 * features[:, 0]) - 3 * (np.abs(features[:, 1]) - 0.5))
    )
    model = fit_additive_model(
        features[:20_000],
        (rng.random(24_000) < true_probabilities)[:20_000].astype(float),
    )
    assert (
        np.abs(predict_probabilities(model, features) - true_probabilities)[
            20_000:
        ].mean()
        < 0.04
    )
    assert np.ptp(model.terms[2].table) < 0.5 < 3 < np.ptp(model.terms[0].table)


def test_learning_interaction_requires_pairwise_term():
    features = np.random.default_rng(1).normal(size=(6000, 6))
    labels = ((features[:, 1] > 0) != (features[:, 4] > 0)).astype(float)
    models = [
        fit_additive_model(features[:4000], labels[:4000], pairs=n_pairs)
        for n_pairs in (0, 1)
    ]
    baseline_accuracy, pairwise_accuracy = (
        ((predict_probabilities(model, features) > 0.5) == labels)[4000:].mean()
        for model in models
    )
    assert (
        models[1].terms[-1].features == (1, 4)
        and baseline_accuracy < 0.6
        and pairwise_accuracy > 0.97
    )


def test_logit_is_intercept_plus_term_contributions():
    features = np.random.default_rng(2).integers(0, 9, (500, 3)).astype(float)
    model = fit_additive_model(
        features, (features[:, 0] * features[:, 2] > 12).astype(float), pairs=2
    )
    test_features = np.concatenate([features[:30], [[-5, 4.5, 99]]])
    for row, probability in zip(
        test_features, predict_probabilities(model, test_features)
    ):
        bins = [
            sum(edge < value for edge in edges)
            for edges, value in zip(model.edges, row)
        ]
        contributions = (
            term.table[tuple(bins[feature] for feature in term.features)]
            for term in model.terms
        )
        assert probability == pytest.approx(
            1 / (1 + math.exp(-model.intercept - sum(contributions)))
        )


def test_model_classifies_unseen_documents_and_ignores_row_order(spark):
    rows, labels_df = make_labelled_corpus(spark, 600)
    model = train_quality_model(
        documents(spark, rows), labels_df.filter("doc_id < 480"), max_rows=300
    )
    scored = collect_dicts(score_quality(documents(spark, rows[480:]), model))
    assert (
        all((row["score"] > 0.7) == (row["doc_id"] % 6 >= 3) for row in scored)
        and len(scored) == 120
    )
    assert all(row["weakness"] for row in scored if row["score"] < 0.5)

    random.Random(0).shuffle(rows)
    retrained_model = train_quality_model(
        documents(spark, rows * 2),
        labels_df.filter("doc_id < 480").repartition(5),
        max_rows=300,
    )
    assert all(
        np.array_equal(term.table, retrained_term.table)
        for term, retrained_term in zip(model.terms, retrained_model.terms, strict=True)
    )
    assert round(302 / (1 + math.exp(model.intercept)), 6).is_integer()


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    scored = {
        row["doc_id"]: row
        for row in collect_dicts(queries.quality_scores(spark, sample_dir))
    }
    held_out = [
        label
        for label in read_sample_rows(sample_dir, "labels")
        if scored[label["doc_id"]]["held_out"]
    ]
    assert len(scored) == len(read_sample_rows(sample_dir)) and len(held_out) > 50
    assert (
        np.mean(
            [
                scored[label["doc_id"]]["predicted"] == label["quality"]
                for label in held_out
            ]
        )
        > 0.97
    )

    flip_labels_expr = (
        "if(crc32(string(doc_id)) % 4 = 2, 1 - quality, quality) AS quality"
    )
    LABELS.read(spark, sample_dir).selectExpr("doc_id", flip_labels_expr).write.parquet(
        LABELS.path_in(str(tmp_path))
    )
    DOCUMENTS.read(spark, sample_dir).select("doc_id", "text").write.parquet(
        DOCUMENTS.path_in(str(tmp_path))
    )
    assert {
        row["doc_id"]: row
        for row in collect_dicts(queries.quality_scores(spark, str(tmp_path)))
    } == scored


def test_handles_edge_case_rows_and_labels(spark, odd_docs):
    label_rows = [
        (7, 1),
        (7, 1),
        (11, 1),
        (12, 1),
        (12, 0),
        (3, 0),
        (-5, 0),
        (4, None),
        (None, 0),
        (2**62, 9),
        (99, 0),
    ]
    labels_df = with_conflicting_columns(
        create_dataframe(spark, "doc_id bigint, quality int", label_rows)
    )
    model = train_quality_model(odd_docs, labels_df)
    expected = predict_probabilities(
        model,
        compute_text_metrics(pa.array([text or "" for _, text, _ in EDGE_CASE_ROWS])),
    ).tolist()
    scored = collect_sorted_tuples(score_quality(odd_docs, model), "doc_id", "score")
    assert sort_rows(scored) == sort_rows(
        zip((doc_id for doc_id, *_ in EDGE_CASE_ROWS), expected)
    )
    assert dict(scored)[3] == dict(scored)[-5] < 0.5 < dict(scored)[7]


def test_handles_empty_inputs_and_single_class(spark, no_docs, odd_docs):
    labels_df = create_dataframe(spark, "doc_id bigint, quality int", [(7, 1)])
    for empty_model in (
        train_quality_model(no_docs, labels_df),
        train_quality_model(odd_docs, labels_df.limit(0)),
    ):
        assert set(
            collect_sorted_tuples(
                score_quality(odd_docs, empty_model), "score", "weakness"
            )
        ) == {(0.5, None)}
    single_class_model = train_quality_model(odd_docs, labels_df)
    assert all(
        0.5 < score < 1
        for (score,) in collect_sorted_tuples(
            score_quality(odd_docs, single_class_model), "score"
        )
    )
    assert score_quality(no_docs, single_class_model).isEmpty()


def test_unmatched_labels_do_not_count_towards_max_rows(spark):
    texts = [
        "$$$ BUY ### now !!!",
        "The river rose in the night, and the ferry stayed at its mooring.",
    ]
    docs_df = create_dataframe(
        spark,
        "doc_id bigint, text string",
        [(doc_id, texts[doc_id % 2]) for doc_id in range(200)],
    )
    labels_df = spark.range(100_000).selectExpr("id AS doc_id", "id % 2 AS quality")
    all_label_scores, matched_label_scores = (
        collect_sorted_tuples(
            score_quality(
                docs_df, train_quality_model(docs_df, train_labels_df, max_rows=200)
            ),
            "doc_id",
            "score",
        )
        for train_labels_df in (labels_df, labels_df.filter("doc_id < 200"))
    )
    assert all_label_scores == matched_label_scores and all(
        round(score) == doc_id % 2 for doc_id, score in matched_label_scores
    )
