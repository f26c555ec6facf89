"""Score document quality with a model that is trained on labelled documents and can be inspected as lookup tables.

The model (see ``additive_model``) uses only document-level metrics as features (see ``text_measures``). It is fitted on
a bounded sample of labelled rows, with features computed on the executors. Scoring is a single pass with no shuffle.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, shiftrightunsigned, xxhash64

from guildbook.llm.additive_model import AdditiveModel, fit_additive_model
from guildbook.llm.chunks import iter_chunks
from guildbook.llm.corpus import doc_id, text_or_empty
from guildbook.llm.text_measures import METRICS, compute_text_metrics
from guildbook.parallelism import ensure_min_partitions
from guildbook.shipping import ship_library
from guildbook.sources.scratch import stage


def train_quality_model(
    docs: DataFrame, labels: DataFrame, *, max_rows: int = 20_000
) -> AdditiveModel:
    """Train a classifier on the ``quality`` column (0 or 1) of ``labels``, joined to ``docs`` on ``doc_id``.

    Training uses at most ``max_rows`` labelled documents, sampled by a hash of their ids, so the model does not depend
    on row order or partitioning.

    Labels that are null, are neither 0 nor 1, or match no document are ignored; multiple labels for one id are
    averaged. Null text is treated as empty, long text is measured in full, and duplicate rows count once. Other columns
    are ignored. With no labelled documents, the model scores every text 0.5.
    """
    ship_library(docs.sparkSession)
    valid_labels = labels.select(doc_id(), col("quality").cast("double")).filter(
        "doc_id IS NOT NULL AND quality IN (0, 1)"
    )
    mean_labels = valid_labels.groupBy("doc_id").agg(avg("quality").alias("quality"))
    sampled_labels = _sample_by_hash(
        stage(
            mean_labels.join(docs.select(doc_id()).distinct().hint("merge"), "doc_id")
        ),
        max_rows,
    )

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            metrics = pa.array(
                list(compute_text_metrics(chunk["text"])), pa.list_(pa.float32())
            )
            yield chunk.select(["doc_id", "quality"]).append_column("measures", metrics)

    labelled_docs = _select_texts(docs).join(broadcast(sampled_labels), "doc_id")
    features = labelled_docs.mapInArrow(
        extract_features, "doc_id bigint, quality double, measures array<float>"
    ).distinct()
    examples = _sample_by_hash(stage(features), max_rows).toArrow()
    feature_matrix = (
        examples["measures"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(METRICS))
    )
    return fit_additive_model(feature_matrix, examples["quality"].to_numpy())


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` (the probability that quality is 1), and ``weakness``.

    ``weakness`` names the metric or pair of metrics that lowers the score most, or is null if none lowers it. Null text
    is treated as empty, and long text is scored in full. Rows with a null or duplicate id are scored like any other, so
    identical texts get the same score. Other columns are ignored, and empty input returns no rows.
    """
    ship_library(docs.sparkSession)
    term_names = [
        " with ".join(METRICS[feature] for feature in term.features)
        for term in model.terms
    ]

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            contributions = model.contributions(compute_text_metrics(chunk["text"]))
            weakness = pa.array(term_names).take(
                pa.array(
                    contributions.argmin(axis=1), mask=contributions.min(axis=1) >= 0
                )
            )
            scores = model.probabilities(contributions)
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "score": scores, "weakness": weakness}
            )

    return _select_texts(docs).mapInArrow(
        score_partition, "doc_id bigint, score double, weakness string"
    )


def _select_texts(docs: DataFrame) -> DataFrame:
    return ensure_min_partitions(docs.select(doc_id(), text_or_empty().alias("text")))


def _sample_by_hash(df: DataFrame, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` rows in hash order, pre-filtering on a hash threshold to avoid a full sort."""
    hash_fraction = shiftrightunsigned(xxhash64(*df.columns), 11) / float(2**53)
    return (
        df.filter(hash_fraction <= (2 * max_rows + 100) / max(df.count(), 1))
        .orderBy(hash_fraction, "doc_id")
        .limit(max_rows)
    )
