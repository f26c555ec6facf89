"""Vectorised 64-bit hashing of words and word n-grams for batches of texts."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def split_words(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return the word dictionary, each word's index in it, and each text's offset."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    dict_encoded = words.dictionary_encode()
    offsets = word_lists.offsets.to_numpy()
    starts = np.concatenate([[0], np.cumsum(is_word)])[offsets - offsets[0]]
    return (
        dict_encoded.dictionary.to_pylist(),
        dict_encoded.indices.to_numpy()[is_word],
        starts,
    )


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles, after ASCII lowercasing.

    A text with fewer than ``width`` words yields a single shingle of all its words. A text with no words yields none.
    """
    vocab, indices, starts = split_words(pc.ascii_lower(texts))
    word_hashes = np.fromiter(
        (xxh3_64_intdigest(word.encode()) for word in vocab), np.uint64, len(vocab)
    )[indices]
    ngrams = [word_hashes]
    while len(ngrams) < width:
        ngrams.append(mix64(ngrams[-1][:-1]) + word_hashes[len(ngrams) :])

    shingle_sets = []
    for start, stop in pairwise(starts.tolist()):
        size = min(width, stop - start)
        hashes = (
            np.sort(ngrams[size - 1][start : stop - size + 1])
            if size
            else word_hashes[:0]
        )
        shingle_sets.append(
            np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
        )
    return shingle_sets
