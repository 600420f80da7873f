"""Word shingle sets, and a prefix filter that prunes documents with no possible near-duplicate."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from textscreen.llm.batches import (
    map_texts,
    sizes_to_offsets,
    ragged_indices,
    iter_text_slices,
)
from textscreen.llm.words import HASH_MULTIPLIER, Words
from textscreen.session import ship_package

# Each prefix filter bucket is sized for the shingles of this many bytes of input text.
BUCKET_TEXT_BYTES = 32 << 20
MIN_BUCKETS = 256

_PACK_COLUMNS = [
    "bucket",
    "lone",
    "owners",
    "repeated",
    "doc_id",
    "n_shingles",
    "lacking",
]
_PACKS_SCHEMA = (
    "bucket bigint, lone array<int>, owners array<bigint>, repeated array<int>, "
    "doc_id array<bigint>, n_shingles array<bigint>, lacking array<bigint>"
)


@dataclass(frozen=True)
class Similarity:
    """A Jaccard similarity threshold of ``percent`` over sets of ``n_words``-word shingles.

    Text is split into words on ASCII whitespace, with A-Z lowercased. A text shorter than
    ``n_words`` has one shingle containing all its words. Shingles are compared by 64-bit hashes.
    """

    n_words: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.n_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                f"Shingles need a word, and the percentage is from 1 to 100: {self}"
            )

    def slack(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum number of a set's shingles that can be missing from a similar set."""
        return sizes * (100 - self.percent) // 100

    def slack_column(self, size_col: str) -> Column:
        """Return ``slack`` as a column expression."""
        return floor(col(size_col) * (100 - self.percent) / 100).cast("int")

    def shingles(self, text: Column | str) -> Column:
        """Return the text's shingle set as an array of hashes."""
        return map_texts(text, self._sets, "array<bigint>")

    def _sets(self, texts: pa.Array) -> pa.ListArray:
        hashes, sizes = Words.between_spaces(texts).shingles(self.n_words)
        return pa.ListArray.from_arrays(sizes_to_offsets(sizes), hashes.view(np.int64))

    def sieve(self, docs: DataFrame, text_bytes: int) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``may_link`` for documents with unique ids.

        If the prefixes of two similar sets both extend ``k`` shingles beyond their slack, they
        share at least ``k``. A document therefore has no near-duplicate if its extended prefix, in
        hash order, shares fewer shingles with the union of all other prefixes. This prunes most of
        a corpus with no false negatives.

        Shingles are shuffled as 32-bit hashes in packed arrays. A shingle shared within a batch is
        counted on the map side and emitted once, so no shingle becomes a hot key.
        """
        ship_package(docs.sparkSession)
        n_buckets = max(MIN_BUCKETS, math.ceil(text_bytes / BUCKET_TEXT_BYTES))

        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for doc_ids, texts in iter_text_slices(batches):
                yield self._pack(doc_ids.to_numpy(), texts, n_buckets)

        return (
            docs.select("doc_id", "text")
            .mapInArrow(pack_batches, _PACKS_SCHEMA)
            .groupBy("bucket")
            .applyInArrow(
                _count_shared_shingles,
                "doc_id bigint, n_shingles bigint, lacking bigint",
            )
            .groupBy("doc_id")
            .agg(
                F.sum("n_shingles").alias("n_shingles"),
                (F.sum("lacking") <= 0).alias("may_link"),
            )
        )

    def _pack(
        self, doc_ids: np.ndarray, texts: pa.Array, n_buckets: int
    ) -> pa.RecordBatch:
        hashes, sizes = Words.between_spaces(texts).shingles(self.n_words)
        slack = self.slack(sizes)
        doc_idx, positions = ragged_indices(sizes)
        in_prefix = positions < (slack + self._extension(sizes))[doc_idx]
        hashes = hashes[in_prefix]
        doc_idx = doc_idx[in_prefix]
        distinct, inverse, counts = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        is_unique = counts[inverse] == 1
        repeated = distinct[counts > 1]
        # Use the smallest possible similar set as the bound, since it has the shortest extension.
        min_overlap = self._extension(sizes - slack)
        n_missing = min_overlap - np.bincount(
            doc_idx[~is_unique], minlength=len(doc_ids)
        )

        def group_by_bucket(
            keys: np.ndarray, *columns: np.ndarray
        ) -> list[pa.ListArray]:
            bucket = ((keys >> 32) % n_buckets).astype(np.min_scalar_type(n_buckets))
            offsets = sizes_to_offsets(np.bincount(bucket, minlength=n_buckets))
            order = bucket.argsort(stable=True)
            return [
                pa.ListArray.from_arrays(offsets, column[order]) for column in columns
            ]

        list_columns = [
            *group_by_bucket(
                hashes[is_unique],
                hashes[is_unique].astype(np.int32),
                doc_ids[doc_idx[is_unique]],
            ),
            *group_by_bucket(repeated, repeated.astype(np.int32)),
            *group_by_bucket(
                doc_ids.view(np.uint64) * HASH_MULTIPLIER, doc_ids, sizes, n_missing
            ),
        ]
        packed = pa.record_batch([np.arange(n_buckets), *list_columns], _PACK_COLUMNS)
        return packed.filter(
            sum(np.diff(column.offsets) for column in list_columns) > 0
        )

    def _extension(self, sizes: np.ndarray) -> np.ndarray:
        """Return the prefix length beyond the slack: a sixth of the minimum overlap, at least 1."""
        return 1 + np.maximum(sizes - self.slack(sizes) - 1, 0) // 6


def _count_shared_shingles(packed: pa.Table) -> pa.Table:
    """Return the per-document rows, plus rows subtracting shared shingles from ``lacking``."""
    flat = {
        name: packed[name].combine_chunks().flatten().to_numpy()
        for name in _PACK_COLUMNS[1:]
    }
    hashes = np.concatenate([flat["lone"], flat["repeated"]])
    _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    is_shared = counts[inverse[: len(flat["lone"])]] > 1
    doc_ids, n_shared = np.unique(flat["owners"][is_shared], return_counts=True)
    deltas = {
        "doc_id": doc_ids,
        "n_shingles": np.zeros_like(doc_ids),
        "lacking": -n_shared,
    }
    return pa.table(
        {name: np.concatenate([flat[name], deltas[name]]) for name in deltas}
    )
