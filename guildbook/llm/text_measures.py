"""Vectorised text quality metrics for detecting clean prose in any space-delimited language."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from guildbook.llm.shingles import mix64

# ASCII character classes, each measured as a fraction of the text. Unlisted ASCII characters are control characters.
_CHARACTER_KINDS = {
    "lower_case": string.ascii_lowercase,
    "upper_case": string.ascii_uppercase,
    "digit": string.digits,
    "space": " \t\r",
    "line_break": "\n",
    "full_stop": ".",
    "comma": ",;:",
    "exclamation": "!?",
    "quote_or_dash": "\"'`-()",
    "separator": "|/\\_=~",
    "markup": "<>[]{}",
    "symbol": "#$%&*+@^",
}
_KINDS = (*_CHARACTER_KINDS, "beyond_ascii", "control")
_KIND_OF_BYTE = np.repeat(
    np.uint8([_KINDS.index("control"), _KINDS.index("beyond_ascii")]), 128
)
for _kind, _characters in enumerate(_CHARACTER_KINDS.values()):
    _KIND_OF_BYTE[list(_characters.encode())] = _kind

_NGRAM_SIZES = (2, 4, 8)

METRICS = (
    "bytes",
    *(f"{kind}_share" for kind in _KINDS),
    "words",
    "mean_word_length",
    "short_word_share",
    "long_word_share",
    "word_variety",
    "top_word_share",
    *(f"repeated_{width}_word_share" for width in _NGRAM_SIZES),
    "lines",
    "mean_line_length",
    "short_line_share",
    "finished_line_share",
    "repeated_line_share",
)


def compute_text_metrics(texts: pa.Array) -> np.ndarray:
    """Return one row of ``METRICS`` per non-null text. Each row is independent of the rest of the batch."""
    columns = [*_character_metrics(texts), *_word_metrics(texts), *_line_metrics(texts)]
    return np.stack(columns, axis=1).astype(np.float32)


class _TextSegments:
    """The non-empty words or lines in a batch of texts, each with its length, parent text index and dictionary code."""

    def __init__(self, segment_lists: pa.ListArray):
        segments = pc.ascii_trim_whitespace(segment_lists.flatten())
        is_non_empty = pc.not_equal(segments, "")
        self.values = segments.filter(is_non_empty)
        self.owners = (
            pc.list_parent_indices(segment_lists).filter(is_non_empty).to_numpy()
        )
        self.lengths = pc.binary_length(self.values).to_numpy()
        self.codes = self.values.dictionary_encode().indices.to_numpy()
        self.counts = np.bincount(self.owners, minlength=len(segment_lists))

    def mean(self, values: np.ndarray) -> np.ndarray:
        """Average per-segment ``values`` by text, returning 0 for texts with no segments."""
        return np.bincount(self.owners, values, len(self.counts)) / np.maximum(
            self.counts, 1
        )

    def tally(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct segment count and the frequency of its most common segment."""
        keys, frequencies = np.unique(
            self.owners << 32 | self.codes, return_counts=True
        )
        max_frequency = np.zeros(len(self.counts), np.int64)
        np.maximum.at(max_frequency, keys >> 32, frequencies)
        return np.bincount(keys >> 32, minlength=len(self.counts)), max_frequency


def _character_metrics(texts: pa.Array) -> list[np.ndarray]:
    sizes = pc.binary_length(texts).to_numpy()
    kinds_by_text = [
        _KIND_OF_BYTE[np.frombuffer(text, np.uint8)]
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    counts = np.array(
        [np.bincount(kinds, minlength=len(_KINDS)) for kinds in kinds_by_text]
    ).reshape(-1, len(_KINDS))
    return [sizes, *counts.T / np.maximum(sizes, 1)]


def _word_metrics(texts: pa.Array) -> list[np.ndarray]:
    words = _TextSegments(pc.ascii_split_whitespace(texts))
    n_distinct, max_frequency = words.tally()
    return [
        words.counts,
        words.mean(words.lengths),
        words.mean(words.lengths <= 3),
        words.mean(words.lengths >= 20),
        np.log(n_distinct + 2) / np.log(words.counts + 2),
        max_frequency / np.maximum(words.counts, 1),
        *_repeated_ngram_ratios(words),
    ]


def _repeated_ngram_ratios(words: _TextSegments) -> list[np.ndarray]:
    """For each n-gram size, return the fraction of words that start an n-gram seen earlier in the same text."""
    ratios, width = [], 1
    ngrams = mix64((words.owners << 32 | words.codes).astype(np.uint64))
    while width < _NGRAM_SIZES[-1]:
        ngrams = mix64(mix64(ngrams[:-width]) + ngrams[width:])
        width = 2 * width
        text_indices = words.owners[: len(ngrams)]
        valid_starts = np.flatnonzero(text_indices == words.owners[width - 1 :])
        starts_by_hash = valid_starts[np.argsort(ngrams[valid_starts])]
        repeats = starts_by_hash[1:][np.diff(ngrams[starts_by_hash]) == 0]
        ratios.append(
            np.bincount(text_indices[repeats], minlength=len(words.counts))
            / np.maximum(words.counts, 1)
        )
    return ratios


def _line_metrics(texts: pa.Array) -> list[np.ndarray]:
    lines = _TextSegments(pc.split_pattern(texts, "\n"))
    last_characters = pc.utf8_slice_codeunits(lines.values, -1)
    has_terminal_punct = pc.is_in(
        last_characters, pa.array(list('.!?"”»。！？'))
    ).to_numpy(zero_copy_only=False)
    return [
        lines.counts,
        lines.mean(lines.lengths),
        lines.mean(lines.lengths < 30),
        lines.mean(has_terminal_punct),
        (lines.counts - lines.tally()[0]) / np.maximum(lines.counts, 1),
    ]
