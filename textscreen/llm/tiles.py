"""Generate and verify candidate pairs within one bounded tile of shingle sets."""

import numpy as np
import pyarrow as pa

from textscreen.llm.batches import sizes_to_offsets, ragged_indices
from textscreen.llm.shingles import Similarity
from textscreen.llm.words import HASH_MULTIPLIER

PAIRS_SCHEMA = "left_id bigint, right_id bigint, n_common bigint, n_union bigint"
MERGES_SCHEMA = "label bigint, merged bigint"


def _bit_matrix(
    rows: np.ndarray, columns: np.ndarray, n_rows: int, n_columns: int
) -> np.ndarray:
    """Build a bit matrix of 64-bit words with the given cells set. Cells must be distinct."""
    width = n_columns // 64 + 1
    bits = np.zeros(n_rows * width, "<u8")
    np.add.at(bits, rows * width + columns // 64, 1 << (columns % 64).astype(np.uint64))
    return bits.reshape(n_rows, width)


def _sort_shingles(shingles: np.ndarray, set_idx: np.ndarray, seed: int) -> np.ndarray:
    """Sort each set's shingles by a seeded global hash ordering; seed 0 keeps the input order."""
    if seed == 0:
        return shingles
    hashes = (shingles.view(np.uint64) ^ np.uint64(seed)) * HASH_MULTIPLIER
    return shingles[np.lexsort(((hashes ^ (hashes >> 32)) * HASH_MULTIPLIER, set_idx))]


class PrefixIndex:
    """Inverted index from each shingle to the sets with it in their prefix, for one ordering."""

    def __init__(self, shingles: np.ndarray, set_idx: np.ndarray, n_sets: int) -> None:
        distinct, self._numbers = np.unique(shingles, return_inverse=True)
        self._holders = _bit_matrix(self._numbers, set_idx, len(distinct), n_sets)
        self._starts = sizes_to_offsets(np.bincount(set_idx, minlength=n_sets))

    def sharing(self, row: int) -> np.ndarray:
        """Return a bitmap of the sets whose prefix overlaps that of set ``row``."""
        prefix = self._numbers[self._starts[row] : self._starts[row + 1]]
        return np.bitwise_or.reduce(self._holders[prefix])


class Tile:
    """Sets compared in one task: rows of ``doc_id``, ``n_shingles``, ``shared``, and ``side``.

    ``shared`` lists the shingles that also occur in another document of the corpus, rarest first.
    Unshared shingles sort first in every global ordering, so they only count toward the prefix
    length. If ``side`` has two distinct values, only pairs from opposite sides are compared.
    """

    def __init__(self, rows: pa.Table, similarity: Similarity, n_orders: int) -> None:
        self.rows = rows.sort_by("doc_id")
        self._percent = similarity.percent
        self._sizes, sides = (
            self.rows["n_shingles"].to_numpy(),
            self.rows["side"].to_numpy(),
        )
        self._sides = sides if np.ptp(sides) else np.arange(len(rows))
        shared = self.rows["shared"].combine_chunks()
        shingles = shared.flatten().to_numpy()
        n_shared = shared.value_lengths().to_numpy()
        set_idx, positions = ragged_indices(n_shared)
        in_prefix = (
            positions
            <= (similarity.slack(self._sizes) - (self._sizes - n_shared))[set_idx]
        )
        self._indexes = [
            PrefixIndex(
                _sort_shingles(shingles, set_idx, seed)[in_prefix],
                set_idx[in_prefix],
                len(rows),
            )
            for seed in range(n_orders)
        ]
        _, inverse, counts = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        repeated = counts[inverse] > 1
        bit_idx = np.cumsum(counts > 1)
        self._sets = _bit_matrix(
            set_idx[repeated], bit_idx[inverse[repeated]], len(rows), bit_idx[-1]
        )

    def candidates(self, row: int) -> np.ndarray:
        """Return rows after ``row`` that pass the size filter and each ordering's prefix filter."""
        bitmap = np.bitwise_and.reduce([index.sharing(row) for index in self._indexes])
        others = np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))
        size = self._sizes[row]
        other_sizes = self._sizes[others]
        size_ok = 100 * np.minimum(size, other_sizes) >= self._percent * np.maximum(
            size, other_sizes
        )
        return others[
            size_ok & (others > row) & (self._sides[others] != self._sides[row])
        ]

    def _verify(
        self, row: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        n_common = np.bitwise_count(self._sets[candidates] & self._sets[row]).sum(
            1, dtype=np.int64
        )
        n_union = self._sizes[row] + self._sizes[candidates] - n_common
        is_similar = 100 * n_common >= self._percent * n_union
        return candidates[is_similar], n_common[is_similar], n_union[is_similar]

    def pairs(self) -> pa.Table:
        """Return all similar pairs as ``PAIRS_SCHEMA`` rows."""
        doc_ids = self.rows["doc_id"].to_numpy()
        pairs = []
        for row, doc_id in enumerate(doc_ids):
            matches, n_common, n_union = self._verify(row, self.candidates(row))
            pairs.append(
                [np.full(len(matches), doc_id), doc_ids[matches], n_common, n_union]
            )
        return pa.table(
            list(np.hstack(pairs)), ["left_id", "right_id", "n_common", "n_union"]
        )

    def merges(self) -> pa.Table:
        """Return the ``label`` merges implied by similar pairs, as ``MERGES_SCHEMA`` rows.

        Sets already in the same connected component are not compared.
        """
        initial_labels = self.rows["label"].to_numpy()
        labels = initial_labels.copy()
        for row in range(len(labels)):
            if (labels[row:] == labels[row]).all():
                break
            candidates = self.candidates(row)
            matches, _, _ = self._verify(
                row, candidates[labels[candidates] != labels[row]]
            )
            if len(matches):
                labels_to_merge = np.append(labels[matches], labels[row])
                labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
        return pa.table({"label": initial_labels, "merged": labels}).filter(
            labels != initial_labels
        )
