"""Top-k document retrieval within a shard, using range maximum queries over posting lists.

Each posting list has a sparse table (Bender and Farach-Colton, 2000) that gives the maximum impact in any range with
two lookups. Summed over the query terms, these maxima give an upper bound on the score of every document in an interval
of the shard. The search visits the intervals with the highest bounds first, scores the document with the largest
weighted impact in each, and splits the interval there. It stops when no interval can improve the current top k.
"""

from typing import NamedTuple

import numpy as np

DOCUMENT_BITS = 15
MAX_DOCUMENTS = 1 << DOCUMENT_BITS

_MAX_DOC_INDEX = MAX_DOCUMENTS - 1
# Number of highest-bound intervals to split in each vectorised step.
_INTERVALS_PER_STEP = 192


class Hits(NamedTuple):
    """The top documents' shard-local indices (``places``), their ``scores``, and the number of documents ``scored``."""

    places: np.ndarray
    scores: np.ndarray
    scored: int


class PostingLists:
    """Concatenated posting lists, built from the list ``lengths`` and each posting's document index and impact.

    ``places`` holds shard-local document indices, which must be below ``MAX_DOCUMENTS`` and ascending within each list.
    """

    def __init__(self, lengths: np.ndarray, places: np.ndarray, impacts: np.ndarray):
        self._starts = np.concatenate([[0], np.cumsum(lengths)])
        # Append a sentinel key that never matches, so a search past the last list stays in bounds.
        self._keys = np.append(
            np.repeat(np.arange(len(lengths)), lengths) << DOCUMENT_BITS | places,
            1 << 62,
        )
        # Pack the impact into the high bits and the inverted document index into the low bits. The maximum then gives
        # both and breaks ties by lowest index, so only the first few of many duplicates need scoring.
        self._table = np.zeros(
            (int(lengths.max(initial=1)).bit_length(), len(places) + 1), np.int64
        )
        self._table[0, :-1] = impacts << DOCUMENT_BITS | _MAX_DOC_INDEX - places
        for level in range(1, len(self._table)):
            prev_row = self._table[level - 1]
            half = 1 << (level - 1)
            np.maximum(
                prev_row[:-half], prev_row[half:], out=self._table[level, :-half]
            )
        self._level_of = np.maximum(
            np.frexp(np.arange(lengths.max(initial=1) + 1))[1] - 1, 0
        ).astype(np.int64)

    def maxima(
        self, start: np.ndarray, stop: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the maximum impact in each posting range ``[start, stop)`` (0 if empty) and its document index."""
        level = self._level_of[stop - start]
        cells = self._table.ravel()
        row_offset = level * self._table.shape[1]
        packed_max = np.maximum(
            cells[row_offset + start], cells[row_offset + stop - (1 << level)]
        ) * (stop > start)
        return packed_max >> DOCUMENT_BITS, ~packed_max & _MAX_DOC_INDEX

    def best_documents(
        self, list_ids: np.ndarray, weights: np.ndarray, limit: int, min_score: int = 1
    ) -> Hits:
        """Return the top ``limit`` documents by sum of weighted impacts, among those scoring at least ``min_score``.

        Ties are broken by lowest document index. Each interval is stored as the range it covers in each posting list.
        """
        doc_indices = scores = np.zeros(0, np.int64)
        start = self._starts[list_ids][None]
        stop = self._starts[list_ids + 1][None]
        first_doc = np.zeros(1, np.int64)
        bound, pivot = self._bounds(start, stop, weights)
        cutoff_score = min_score
        cutoff_doc = MAX_DOCUMENTS
        n_scored = 0
        while len(
            active := np.flatnonzero(
                (bound > cutoff_score)
                | (bound == cutoff_score) & (first_doc < cutoff_doc)
            )
        ):
            by_bound = active[np.argsort(-bound[active])]
            batch = by_bound[:_INTERVALS_PER_STEP]
            pending = by_bound[_INTERVALS_PER_STEP:]

            lookup_keys = list_ids << DOCUMENT_BITS | pivot[batch, None]
            pos = np.searchsorted(self._keys, lookup_keys)
            found = self._keys[pos] == lookup_keys
            doc_indices = np.concatenate([doc_indices, pivot[batch]])
            scores = np.concatenate(
                [scores, ((self._table[0, pos] >> DOCUMENT_BITS) * found) @ weights]
            )
            top_k = np.lexsort((doc_indices, -scores))[
                : min(limit, np.count_nonzero(scores >= min_score))
            ]
            doc_indices = doc_indices[top_k]
            scores = scores[top_k]
            n_scored = n_scored + len(batch)
            if len(top_k) == limit:
                cutoff_score = scores[-1]
                cutoff_doc = doc_indices[-1]

            new_start = np.concatenate([start[batch], pos + found])
            new_stop = np.concatenate([pos, stop[batch]])
            new_bound, new_pivot = self._bounds(new_start, new_stop, weights)
            first_doc = np.concatenate(
                [first_doc[pending], first_doc[batch], pivot[batch] + 1]
            )
            start = np.concatenate([start[pending], new_start])
            stop = np.concatenate([stop[pending], new_stop])
            bound = np.concatenate([bound[pending], new_bound])
            pivot = np.concatenate([pivot[pending], new_pivot])
        return Hits(doc_indices, scores, n_scored)

    def _bounds(
        self, start: np.ndarray, stop: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each interval's score upper bound and the pivot document to split it at."""
        impacts, doc_indices = self.maxima(start, stop)
        weighted = impacts * weights
        return (
            weighted.sum(axis=1),
            doc_indices[np.arange(len(start)), weighted.argmax(axis=1)],
        )
