"""A BM25 inverted index that uses block-max WAND to find all entries meeting a score threshold.

See Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011).
"""

import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate
from operator import attrgetter

import numpy as np

from textscreen.llm.batches import sizes_to_offsets, ragged_indices
from textscreen.llm.words import HashSet

K1, B = 1.2, 0.75
BLOCK_POSTINGS = 32
# Upper bounds and scores are summed in different orders, so comparisons allow for rounding error.
ROUNDING_TOLERANCE = 1e-9

_ENTRY = attrgetter("entry")


class Bm25Index:
    """Inverted index over entries given as arrays of term hashes, with ids assigned in input order.

    A query is a set of terms. Its BM25 score for an entry is normalized by the entry's score
    against itself, so scores lie in [0, 1] and one threshold works for entries of any length.
    """

    def __init__(
        self, entries: Sequence[np.ndarray], block_size: int = BLOCK_POSTINGS
    ) -> None:
        lengths = np.array([len(terms) for terms in entries], np.int64)
        hashes = np.concatenate([np.empty(0, np.uint64), *entries])
        distinct_hashes, term_ids = np.unique(hashes, return_inverse=True)
        postings, tf = np.unique(
            (term_ids << 32) + ragged_indices(lengths)[0], return_counts=True
        )
        term_ids = postings >> 32
        entry_ids = postings & 0xFFFFFFFF
        doc_freq = np.bincount(term_ids)
        idf = np.log1p((len(entries) - doc_freq + 0.5) / (doc_freq + 0.5))
        relative_length = lengths[entry_ids] * len(entries) / max(lengths.sum(), 1)
        weights = (
            idf[term_ids] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * relative_length))
        )

        self.terms = HashSet(distinct_hashes)
        self.block = block_size
        self.entries = entry_ids
        self.impacts = weights / np.bincount(entry_ids, weights)[entry_ids]
        self.list_starts = sizes_to_offsets(doc_freq)
        self.first_blocks = sizes_to_offsets(-(-doc_freq // block_size))
        self.list_maxima = np.maximum.reduceat(self.impacts, self.list_starts[:-1])
        block_starts = np.flatnonzero(ragged_indices(doc_freq)[1] % block_size == 0)
        self.block_maxima = np.maximum.reduceat(self.impacts, block_starts)

    def search(
        self, term_ids: Iterable[int], threshold: float
    ) -> Iterator[tuple[int, float]]:
        """Yield ``(entry_id, score)`` for every entry that scores at least ``threshold``.

        ``term_ids`` are indices into ``self.terms``. The pivot is the first entry at which the
        cumulative upper bound of the posting lists reaches the threshold. It is scored only if
        its block-max upper bound also reaches the threshold; otherwise the leading cursors skip
        to the nearest block boundary or the next cursor's entry, whichever comes first.
        """
        cursors, threshold = [
            _PostingCursor(self, term) for term in set(term_ids)
        ], threshold - ROUNDING_TOLERANCE
        while cursors := sorted((c for c in cursors if c.entry < math.inf), key=_ENTRY):
            pivot_index = bisect_left(
                list(accumulate(c.maximum for c in cursors)), threshold
            )
            if pivot_index == len(cursors):
                return
            pivot = cursors[pivot_index].entry
            leading_cursors = [cursor for cursor in cursors if cursor.entry <= pivot]
            block_maxima, block_ends = zip(
                *(cursor.block_of(pivot) for cursor in leading_cursors)
            )
            if sum(block_maxima) < threshold:
                target = min(
                    [
                        *block_ends,
                        *(cursor.entry for cursor in cursors[len(leading_cursors) :]),
                    ]
                )
            else:
                if (
                    score := sum(cursor.impact_on(pivot) for cursor in leading_cursors)
                ) >= threshold:
                    yield pivot, score
                target = pivot + 1
            for cursor in leading_cursors:
                cursor.seek(target)


class _PostingCursor:
    """Cursor over a term's posting list. ``entry`` is infinity once the list is exhausted."""

    def __init__(self, index: Bm25Index, term: int) -> None:
        postings = slice(*index.list_starts[term : term + 2])
        self._entries = memoryview(index.entries[postings])
        self._impacts = memoryview(index.impacts[postings])
        self._block_maxima = memoryview(index.block_maxima[index.first_blocks[term] :])
        self._later_blocks = self._entries[index.block :: index.block]
        self._position, self.entry = 0, self._entries[0]
        self.maximum = float(index.list_maxima[term])

    def seek(self, target: float) -> None:
        self._position = bisect_left(self._entries, target, self._position)
        is_exhausted = self._position == len(self._entries)
        self.entry = math.inf if is_exhausted else self._entries[self._position]

    def block_of(self, entry_id: int) -> tuple[float, float]:
        """Return the max impact of the block covering ``entry_id`` and the next block's first entry."""
        block_index = bisect_left(self._later_blocks, entry_id + 1)
        is_last_block = block_index == len(self._later_blocks)
        return self._block_maxima[block_index], (
            math.inf if is_last_block else self._later_blocks[block_index]
        )

    def impact_on(self, entry_id: int) -> float:
        self.seek(entry_id)
        return self._impacts[self._position] if self.entry == entry_id else 0.0
