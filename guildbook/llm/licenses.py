"""Detect the licenses a document declares using a paragraph classifier and template matching.

One logistic regression per license family predicts, from unigram and bigram features, the probability that a paragraph
declares that family; the remaining probability is assigned to ``unknown``. All out-of-vocabulary (OOV) words map to a
single token, so an unseen name in a known phrasing is also a signal. The models are trained on known declarations
augmented with corpus prose, with negated and corrupted declarations as negatives, and are calibrated on held-out
phrasings and licenses. A prediction is accepted only if a template confirms it (see ``license_templates``). The model
is small enough to copy to every task, which avoids a shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise, product
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    coalesce,
    get,
    length,
    lit,
    pmod,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from guildbook.llm import license_notices as notices
from guildbook.llm.chunks import iter_chunks
from guildbook.llm.corpus import doc_id, text_or_empty
from guildbook.llm.license_templates import Templates, plain, without_number
from guildbook.llm.shingles import split_words
from guildbook.parallelism import ensure_min_partitions
from guildbook.shipping import ship_library

UNKNOWN = "unknown"

# A paragraph ends at a blank line or at a line that ends a sentence. Other line breaks are treated as line wrapping.
PARAGRAPH_BREAK = r"[.!?][ \t\r]*\n\s*|\n\s*\n"

Example = tuple[set[str], str]

_MAX_EXAMPLE_LENGTH = 4000
_EXAMPLES_PER_FAMILY = 120

_FINDING_TYPE = pa.struct(
    {
        "paragraph": pa.int64(),
        "family": pa.string(),
        "probability": pa.float64(),
        "similarity": pa.float64(),
    }
)
_SCAN_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_paragraphs": pa.int64(),
        "unknown_chance": pa.float64(),
        "findings": pa.list_(_FINDING_TYPE),
    }
)


class NgramFeaturizer:
    """Paragraph featurizer using the unigrams and bigrams of ``texts``, plus each word paired with the OOV token."""

    def __init__(self, texts: Sequence[str]):
        tokenized = [
            [*map(without_number, plain(text.encode()).decode().split())]
            for text in texts
        ]
        vocabulary = sorted(set().union(*tokenized))
        bigrams = sorted({bigram for words in tokenized for bigram in pairwise(words)})
        bigrams += [
            bigram for word in vocabulary for bigram in ((word, None), (None, word))
        ]
        self.features = [*((word,) for word in vocabulary), *bigrams]
        self._words = {word: index for index, word in enumerate(vocabulary)}
        # The last row and column are reserved for OOV words, which have index -1.
        self._pairs = np.full((len(vocabulary) + 1,) * 2, -1, np.int32)
        for feature_id, bigram in enumerate(bigrams, len(vocabulary)):
            self._pairs[tuple(self._words.get(word, -1) for word in bigram)] = (
                feature_id
            )

    def of(self, paragraphs: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the sparse binary paragraph-feature matrix as COO row and column indices, sorted by row."""
        unique_words, indices, offsets = split_words(
            pa.array(map(plain, paragraphs), pa.string())
        )
        word_ids = np.array(
            [self._words.get(without_number(word), -1) for word in unique_words],
            np.int32,
        )[indices]
        rows = np.repeat(np.arange(len(paragraphs)), np.diff(offsets))
        bigram_ids = np.where(
            rows[:-1] == rows[1:], self._pairs[word_ids[:-1], word_ids[1:]], -1
        )
        rows = np.concatenate([rows, rows[1:]])
        feature_ids = np.concatenate([word_ids, bigram_ids])
        flat_indices = np.sort(
            (rows * len(self.features) + feature_ids)[feature_ids >= 0]
        )
        return np.divmod(
            flat_indices[np.diff(flat_indices, prepend=-1) > 0], len(self.features)
        )


@dataclass(frozen=True)
class LicenseModel:
    """Calibrated license classifier with one row of ``weights`` per entry in ``families``."""

    grams: NgramFeaturizer
    templates: Templates
    families: list[str]
    weights: np.ndarray
    bias: np.ndarray
    held_out_accuracy: float

    def probabilities(self, paragraphs: Sequence[bytes]) -> np.ndarray:
        """Return the probability that each paragraph declares each family."""
        rows, feature_ids = self.grams.of(paragraphs)
        scores = [
            np.bincount(rows, weights[feature_ids], len(paragraphs))
            for weights in self.weights
        ]
        return _sigmoid(np.stack(scores, axis=1) + self.bias)


def train_license_model(
    docs: DataFrame,
    declarations: Sequence[tuple[str, str]] = (),
    *,
    max_paragraphs: int = 2000,
    seed: int = 0,
) -> LicenseModel:
    """Train the model on the built-in declarations, custom ``declarations`` (family, text) and corpus prose.

    At most ``max_paragraphs`` paragraphs are sampled from ``docs``.
    """
    return fit_license_model(
        _sample_paragraphs(docs, max_paragraphs, seed), declarations, seed
    )


def fit_license_model(
    paragraphs: Sequence[str],
    declarations: Sequence[tuple[str, str]] = (),
    seed: int = 0,
) -> LicenseModel:
    """Fit the model using ``paragraphs`` as ``unknown`` examples, skipping any with a known license name or phrase.

    A quarter of these examples, some phrasings and all unknown licenses are held out to calibrate the probabilities
    and measure accuracy.
    """
    rng = Random(seed)
    templates = Templates(declarations)
    passages = [*notices.passages(), *declarations]
    families = sorted({*notices.LICENSE_NAMES, *(family for family, _ in passages)})
    prose = [text for text in paragraphs if not templates.named_in(text.encode())]
    train_set = _augment_with_prose(
        _generate_training_examples(templates, passages, rng),
        prose[len(prose) // 4 :],
        rng,
    )
    held_out_set = _augment_with_prose(
        _generate_held_out_examples(), prose[: len(prose) // 4], rng
    )

    sentences = [
        phrasing.format(name)
        for phrasing in [*notices.PHRASINGS, *notices.NEGATED_PHRASINGS]
        for _, name in notices.names()
    ]
    featurizer = NgramFeaturizer(
        [*sentences, *(text for _, text in passages), *notices.HARD_NEGATIVES]
    )

    def vectorize(examples: list[Example]) -> tuple[np.ndarray, np.ndarray]:
        features = np.zeros((len(examples), len(featurizer.features) + 1), np.float32)
        features[featurizer.of([text.encode() for _, text in examples])] = features[
            :, -1
        ] = 1
        return features, np.array(
            [[family in labels for family in families] for labels, _ in examples],
            np.float32,
        )

    coefficients, (features, labels) = _fit(*vectorize(train_set)), vectorize(
        held_out_set
    )
    scale, offset = _calibrate(features @ coefficients, labels)
    accuracy = float(
        np.mean(((scale * features @ coefficients + offset > 0) == labels).all(axis=1))
    )
    weights = scale * coefficients[:-1].T
    bias = scale * coefficients[-1] + offset
    return LicenseModel(featurizer, templates, families, weights, bias, accuracy)


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    *,
    min_probability: float = 0.5,
    min_similarity: float = 0.75,
) -> DataFrame:
    """Return ``doc_id``, ``license``, ``licenses``, ``unknown_chance``, ``n_paragraphs`` and ``findings`` for each row.

    A finding is a family with a probability of at least ``min_probability`` in a paragraph (zero-indexed); a paragraph
    can have several. It is ``confirmed`` if its template similarity is at least ``min_similarity``. ``licenses`` is the
    sorted list of confirmed families, and ``license`` is the most probable one, or ``unknown``. ``unknown_chance`` is
    the minimum probability, across paragraphs, of declaring no known family.

    Null or empty text has no paragraphs and is labeled ``unknown``. Rows are scanned independently and without
    truncation, including duplicates and rows with a null ID. Other columns are ignored. Empty input returns no rows.
    """
    ship_library(docs.sparkSession)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            split_texts = pc.split_pattern_regex(chunk["text"], PARAGRAPH_BREAK)
            is_non_empty = pc.binary_length(split_texts.flatten()).to_numpy() > 0
            paragraphs = (
                split_texts.flatten()
                .filter(is_non_empty)
                .cast(pa.large_binary())
                .to_pylist()
            )
            doc_indices = pc.list_parent_indices(split_texts).to_numpy()[is_non_empty]
            offsets = np.searchsorted(doc_indices, np.arange(len(chunk) + 1))
            probs = model.probabilities(paragraphs)
            unknown_probs = np.ones(len(chunk))
            findings = [[] for _ in range(len(chunk))]
            np.minimum.at(unknown_probs, doc_indices, (1 - probs).prod(axis=1))
            for index in np.flatnonzero((probs >= min_probability).any(axis=1)):
                candidates = {
                    name: prob
                    for name, prob in zip(model.families, probs[index])
                    if prob >= min_probability
                }
                for family, similarity in zip(
                    candidates,
                    model.templates.similarities(paragraphs[index], list(candidates)),
                ):
                    index_in_doc = index - offsets[doc_indices[index]]
                    findings[doc_indices[index]].append(
                        (index_in_doc, family, round(candidates[family], 4), similarity)
                    )
            yield pa.record_batch(
                [chunk["doc_id"], np.diff(offsets), unknown_probs.round(4), findings],
                _SCAN_SCHEMA,
            )

    texts_df = ensure_min_partitions(
        docs.select(doc_id(), text_or_empty().alias("text"))
    )
    scanned_df = texts_df.mapInArrow(scan_batches, from_arrow_schema(_SCAN_SCHEMA))
    flagged_findings = transform(
        "findings",
        lambda x: x.withField("confirmed", x["similarity"] >= min_similarity),
    )
    confirmed_findings = F.filter("findings", lambda x: x["confirmed"])
    top_finding = array_max(
        transform(
            confirmed_findings,
            lambda x: struct(x["probability"], x["family"].alias("family")),
        )
    )
    return scanned_df.withColumn("findings", flagged_findings).select(
        "doc_id",
        coalesce(top_finding["family"], lit(UNKNOWN)).alias("license"),
        sort_array(array_distinct(confirmed_findings["family"])).alias("licenses"),
        "unknown_chance",
        "n_paragraphs",
        "findings",
    )


def _sample_paragraphs(docs: DataFrame, sample_size: int, seed: int) -> list[str]:
    """Sample one non-empty line of bounded length from each of up to ``sample_size`` documents, using a seeded hash."""
    sample_hash = pmod(xxhash64(lit(seed), "doc_id", "text"), lit(2**52))
    lines = split(text_or_empty(), "\n")
    sampled_df = docs.where(sample_hash < 2.0**53 * sample_size / max(docs.count(), 1))
    lines_df = sampled_df.select(
        sample_hash.alias("draw"),
        get(lines, (sample_hash % size(lines)).cast("int")).alias("line"),
    )
    valid_df = lines_df.where(length("line").between(1, _MAX_EXAMPLE_LENGTH))
    return [row["line"] for row in valid_df.orderBy("draw", "line").take(sample_size)]


def _generate_training_examples(
    templates: Templates, passages: Sequence[tuple[str, str]], rng: Random
) -> Iterator[Example]:
    """Yield single- and dual-license declarations balanced across families, along with hard negatives."""
    vocabulary = sorted(
        {word for _, text in [*notices.names(), *passages] for word in text.split()}
    )

    def corrupt_name(name: str) -> str:
        words = plain(name.encode()).decode().split()
        start = rng.randrange(len(words))
        replacements = rng.choices(
            ["quux", rng.choice(vocabulary)], k=rng.randint(1, 2)
        )
        return " ".join(
            [*words[:start], *replacements, *words[start + rng.randint(1, 2) :]]
        )

    for (family, names), index in product(
        notices.LICENSE_NAMES.items(), range(_EXAMPLES_PER_FAMILY)
    ):
        name, phrasing = names[index % len(names)], rng.choice(notices.PHRASINGS)
        use_bare_name = rng.random() < 0.25 and templates.named_in(name.encode())
        yield {family}, name if use_bare_name else phrasing.format(name)
        if not templates.named_in(
            (corrupted_text := phrasing.format(corrupt_name(name))).encode()
        ):
            yield set(), corrupted_text
        if rng.random() < 0.4:
            second_family, second_names = rng.choice(
                list(notices.LICENSE_NAMES.items())
            )
            yield {family, second_family}, phrasing.format(
                f"{name} {rng.choice(['or', 'and'])} {rng.choice(second_names)}"
            )
        elif rng.random() < 0.3:
            yield set(), rng.choice(notices.NEGATED_PHRASINGS).format(name)
    for (family, text), _ in product(passages, range(_EXAMPLES_PER_FAMILY // 4)):
        words = text.split()
        retained_words = (
            word
            for word in words
            if len(words) < 16 or word[0].isupper() or rng.random() > 0.1
        )
        yield {family}, " ".join(retained_words)
    yield from (
        (set(), text)
        for text in ["", *notices.HARD_NEGATIVES] * (_EXAMPLES_PER_FAMILY // 4)
    )


def _generate_held_out_examples() -> Iterator[Example]:
    for phrasing, (family, name) in product(
        notices.HELD_OUT_PHRASINGS, notices.names()
    ):
        yield {family}, phrasing.format(name)
    for phrasing, name in product(
        [*notices.PHRASINGS, *notices.HELD_OUT_PHRASINGS] * 2,
        notices.OTHER_LICENSE_NAMES,
    ):
        yield set(), phrasing.format(name)


def _augment_with_prose(
    examples: Iterator[Example], prose: Sequence[str], rng: Random
) -> list[Example]:
    """Randomly prepend and append prose to the examples, then add the prose itself as negative examples."""

    def sample_context() -> str:
        return rng.choice(prose) if prose and rng.random() < 0.3 else ""

    augmented = [
        (labels, f"{sample_context()} {text} {sample_context()}")
        for labels, text in examples
    ]
    return [*augmented, *((set(), text) for text in prose)]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logits.clip(-30, 30)))


def _fit(
    features: np.ndarray, labels: np.ndarray, steps: int = 150, l2_penalty: float = 0.05
) -> np.ndarray:
    """Fit one weight column per family with Adam, minimizing cross-entropy plus an L2 penalty on non-bias weights."""
    weights, first_moment, second_moment = np.zeros(
        (3, features.shape[1], labels.shape[1]), np.float32
    )
    weights[-1] = -6
    for step in range(1, steps + 1):
        gradient = features.T @ (_sigmoid(features @ weights) - labels)
        gradient[:-1] += l2_penalty * weights[:-1]
        first_moment = 0.8 * first_moment + 0.2 * gradient
        second_moment = 0.95 * second_moment + 0.05 * gradient**2
        weights -= (
            0.3 * (1.05 - step / steps) * first_moment / (np.sqrt(second_moment) + 0.1)
        )
    return weights


def _calibrate(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Grid search for the scale and offset, shared by all logits, that minimize log loss (Platt scaling)."""

    def log_loss(params: tuple[float, float]) -> float:
        scaled = params[0] * logits + params[1]
        return float((np.logaddexp(0, scaled) - labels * scaled).sum())

    return min(
        product(np.geomspace(0.5, 2, 9).tolist(), np.linspace(-3, 3, 25).tolist()),
        key=log_loss,
    )
