"""Matrix operations on Arrow batches, and distributed aggregation of their results."""

import math
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor

from textscreen.session import ship_package

# Elements per serialized chunk of a partial sum. Each merge combines at most FAN_IN chunks.
SLAB_SIZE = 1 << 17
FAN_IN = 32
# Partial sums are merged on the executors until they fit in this many bytes or only one remains.
FETCH_BYTES = 64 << 20
# Elements gathered per step of a sparse product, sized to fit in the CPU cache.
GATHER_SIZE = 1 << 16
# Minimum row count and column density at which storing a column densely is faster.
DENSE_ROWS = 2048
DENSITY_THRESHOLD = 1 / 16
# Eigenvalues below this fraction of the largest one are treated as rounding error.
EIGENVALUE_TOLERANCE = 1e-12


def to_matrix(vectors: pa.ListArray | pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack the non-null arrays, all of length ``width``, as rows. Null elements become NaN."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = (
        vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    )
    return values.reshape(len(vectors) - vectors.null_count, width)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def leading_eigenpairs(
    symmetric: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``count`` eigenpairs above the tolerance, largest first, vectors as columns."""
    values, vectors = np.linalg.eigh(symmetric)
    top_indices = np.flatnonzero(
        values > EIGENVALUE_TOLERANCE * values.max(initial=0.0)
    )[::-1][:count]
    return values[top_indices], vectors[:, top_indices]


def sign_flip_matrix(components: np.ndarray, width: int) -> np.ndarray:
    """Return a transform that makes each column's largest-magnitude entry positive.

    The transform also zero-pads or truncates the result to ``width`` columns.
    """
    needs_flip = -components.min(axis=0, initial=0.0) > components.max(
        axis=0, initial=0.0
    )
    return np.where(needs_flip, -1.0, 1.0)[:, None] * np.eye(components.shape[1], width)


class SparseRows(NamedTuple):
    """A CSR matrix whose row ``i`` has the entries from ``offsets[i]`` to ``offsets[i + 1]``."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def counting(
        cls, rows: np.ndarray, columns: np.ndarray, n_rows: int
    ) -> "SparseRows":
        """Build a matrix that counts the occurrences of each (row, column) pair."""
        width = int(columns.max(initial=0)) + 1
        flat_indices, counts = np.unique(
            rows.astype(np.int64) * width + columns, return_counts=True
        )
        return cls(
            np.searchsorted(flat_indices, np.arange(n_rows + 1) * width),
            flat_indices % width,
            counts,
        )

    def rows(self) -> np.ndarray:
        """Return the row index of each stored entry."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def where(self, mask: np.ndarray) -> "SparseRows":
        """Filter the entries by a boolean ``mask``, preserving the number of rows."""
        offsets = np.concatenate(([0], np.cumsum(mask)))[self.offsets]
        return SparseRows(offsets, self.columns[mask], self.values[mask])

    def transposed(self, n_columns: int) -> "SparseRows":
        """Return the transpose."""
        order = np.argsort(
            self.columns.astype(np.min_scalar_type(n_columns)), kind="stable"
        )
        offsets = np.concatenate(
            ([0], np.cumsum(np.bincount(self.columns, minlength=n_columns)))
        )
        return SparseRows(offsets, self.rows()[order], self.values[order])

    def times(self, dense: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix. Rows of equal length are stacked but summed independently,
        so a row's result doesn't depend on its batch."""
        lengths = np.diff(self.offsets)
        product = np.zeros((len(lengths), dense.shape[1]))
        by_length = np.argsort(lengths)
        unique_lengths, starts = np.unique(lengths[by_length], return_index=True)
        for length, row_indices in zip(
            unique_lengths.tolist(), np.split(by_length, starts[1:])
        ):
            entries = self.offsets[row_indices, None] + np.arange(length)
            columns = self.columns[entries]
            values = self.values[entries][:, None, :]
            step = math.ceil(GATHER_SIZE / max(1, length * dense.shape[1]))
            for start in range(0, len(row_indices), step):
                block = slice(start, start + step)
                product[row_indices[block]] = (
                    values[block] @ dense.take(columns[block], axis=0)
                )[:, 0]
        return product


class MixedRows(NamedTuple):
    """A hybrid sparse/dense matrix that stores its high-density ``columns`` in ``dense``.

    Multiplication is faster than with ``SparseRows``, but rounding depends on the batch. Use it
    for aggregates over all rows, not for per-row results.
    """

    columns: np.ndarray
    dense: np.ndarray
    rest: SparseRows

    @classmethod
    def of(cls, matrix: SparseRows) -> "MixedRows":
        """Split ``matrix`` into dense and sparse parts. It must have no duplicate entries."""
        n_rows = len(matrix.offsets) - 1
        is_dense_col = (np.bincount(matrix.columns) >= DENSITY_THRESHOLD * n_rows) & (
            n_rows >= DENSE_ROWS
        )
        columns = np.flatnonzero(is_dense_col)
        is_dense_entry = is_dense_col[matrix.columns]
        entries = matrix.where(is_dense_entry)
        dense = np.zeros((n_rows, len(columns)))
        dense[entries.rows(), (np.cumsum(is_dense_col) - 1)[entries.columns]] = (
            entries.values
        )
        return cls(columns, dense, matrix.where(~is_dense_entry))

    def times(self, factor: np.ndarray) -> np.ndarray:
        """Multiply this matrix by ``factor``."""
        product = self.rest.times(factor)
        product += self.dense @ factor[self.columns]
        return product

    def transposed_times(self, factor: np.ndarray, n_columns: int) -> np.ndarray:
        """Multiply the transpose of this matrix by ``factor``."""
        product = self.rest.transposed(n_columns).times(factor)
        product[self.columns] = self.dense.T @ factor
        return product


def sum_over_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], Sequence[np.ndarray | float]],
    shapes: Sequence[tuple[int, ...]],
) -> list[np.ndarray]:
    """Apply ``batch_fn`` to each batch of ``df`` and sum the resulting arrays of fixed ``shapes``.

    Each task sums its own batches, and the partial sums are merged by tree aggregation. The bound
    on the data collected to the driver depends only on ``shapes``, not on the size of ``df``.
    """
    spark = df.sparkSession
    ship_package(spark)
    end_offsets = np.cumsum([math.prod(shape) for shape in shapes])
    schema = "part int, slab int, numbers binary"

    def unflatten(flat: np.ndarray) -> list[np.ndarray]:
        return [
            segment.reshape(shape)
            for segment, shape in zip(np.split(flat, end_offsets[:-1]), shapes)
        ]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flat = np.zeros(end_offsets[-1])
        for batch in batches:
            for total, array in zip(unflatten(flat), batch_fn(batch), strict=True):
                total += array
        for start in range(0, len(flat), SLAB_SIZE):
            if (chunk := flat[start : start + SLAB_SIZE]).any():
                yield _serialize_chunk(TaskContext.get().partitionId(), start, chunk)

    def merge_chunks(key: tuple[pa.Scalar, ...], chunks: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(payload.as_buffer()) for payload in chunks["numbers"])
        return pa.table(_serialize_chunk(key[0].as_py(), key[1].as_py(), total))

    n_partials = df.rdd.getNumPartitions()
    partial_sums = df.mapInArrow(sum_partition, schema)
    while n_partials > 1 and n_partials * end_offsets[-1] * 8 > FETCH_BYTES:
        partial_sums = partial_sums.withColumn(
            "part", floor(col("part") / FAN_IN).cast("int")
        )
        partial_sums = partial_sums.groupBy("part", "slab").applyInArrow(
            merge_chunks, schema
        )
        n_partials = math.ceil(n_partials / FAN_IN)

    flat = np.zeros(end_offsets[-1])
    collected = partial_sums.toArrow()
    for start, payload in zip(collected["slab"].to_pylist(), collected["numbers"]):
        flat[start : start + SLAB_SIZE] += np.frombuffer(payload.as_buffer())
    return unflatten(flat)


def _serialize_chunk(part: int, slab: int, numbers: np.ndarray) -> pa.RecordBatch:
    keys = {"part": pa.array([part], pa.int32()), "slab": pa.array([slab], pa.int32())}
    return pa.record_batch(
        keys | {"numbers": pa.array([numbers.tobytes()], pa.binary())}
    )
