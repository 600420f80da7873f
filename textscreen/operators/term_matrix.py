"""Document-term matrix for a text field, with the matrix products needed for SVD.

The most frequent terms, up to a fixed limit, are broadcast, so their entries are processed without
a shuffle. A pruned vocabulary normally fits within this limit. Any remaining rare terms stay in a
DataFrame and are joined to the records. That join is not skewed because all hot keys are broadcast.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    count_if,
    desc,
    expr,
    inline,
    lit,
    octet_length,
    sequence,
    transform,
    when,
)

from textscreen.functions.text import terms
from textscreen.layout import RECORD_KEY
from textscreen.operators.matrices import (
    MixedRows,
    SparseRows,
    from_matrix,
    sum_over_batches,
    to_matrix,
)
from textscreen.session import broadcast
from textscreen.sources.storage import materialize

FREQUENT_TERMS = 1 << 15
FREQUENT_TERM_BYTES = 1024
WEIGHTINGS = ("tfidf", "count")

_TERM_COUNTS_SCHEMA = "slots array<int>, counts array<int>, rare_terms array<string>, rare_counts array<int>"


@dataclass(frozen=True)
class TermSpace:
    """A field's vocabulary: ``frequent`` terms on the driver, any ``rare`` terms in a DataFrame."""

    frequent: pa.Table
    rare: DataFrame | None

    @classmethod
    def of(cls, vocabulary: DataFrame) -> "TermSpace":
        """Split a vocabulary into frequent and rare terms. Requires ``term``, ``df`` and ``idf``."""
        is_short = octet_length("term") <= FREQUENT_TERM_BYTES
        n_terms, n_short = vocabulary.agg(F.count("*"), count_if(is_short)).first()
        frequent, rare = vocabulary, None
        if n_terms > min(n_short, FREQUENT_TERMS):
            top_terms = (
                vocabulary.filter(is_short)
                .orderBy(desc("df"), "term")
                .limit(FREQUENT_TERMS)
            )
            top_terms = F.broadcast(materialize(top_terms.select("term")))
            frequent = vocabulary.join(top_terms, "term", "left_semi")
            rare = materialize(vocabulary.join(top_terms, "term", "left_anti"))
        return cls(
            frequent.toArrow().sort_by([("df", "descending"), ("term", "ascending")]),
            rare,
        )

    def count(self, text: Column) -> Column:
        """Count a text's terms, keyed by index into ``frequent`` or, if rare, by the term itself."""
        frequent_bc = broadcast(self.frequent["term"].combine_chunks())
        has_rare = self.rare is not None

        def count_terms(term_lists: pa.Array) -> pa.Array:
            return _count_terms(term_lists, frequent_bc.value, has_rare)

        return arrow_udf(count_terms, _TERM_COUNTS_SCHEMA)(terms(text))


def _count_terms(
    term_lists: pa.ListArray, frequent_terms: pa.Array, has_rare: bool
) -> pa.StructArray:
    encoded = term_lists.flatten().dictionary_encode()
    term_indices = (
        pc.index_in(encoded.dictionary, frequent_terms).fill_null(-1).to_numpy()
    )
    col_indices = np.where(
        term_indices >= 0,
        term_indices,
        len(frequent_terms) + np.arange(len(term_indices)),
    )
    row_indices = pc.list_parent_indices(term_lists).to_numpy()
    counts = SparseRows.counting(
        row_indices, col_indices[encoded.indices.to_numpy()], len(term_lists)
    )
    frequent_counts = counts.where(counts.columns < len(frequent_terms))
    rare_counts = counts.where((counts.columns >= len(frequent_terms)) & has_rare)
    fields = {
        "slots": (frequent_counts, frequent_counts.columns.astype(np.int32)),
        "counts": (frequent_counts, frequent_counts.values.astype(np.int32)),
        "rare_terms": (
            rare_counts,
            encoded.dictionary.take(rare_counts.columns - len(frequent_terms)),
        ),
        "rare_counts": (rare_counts, rare_counts.values.astype(np.int32)),
    }
    arrays = [
        pa.ListArray.from_arrays(matrix.offsets, values)
        for matrix, values in fields.values()
    ]
    return pa.StructArray.from_arrays(arrays, list(fields))


@dataclass(frozen=True)
class Loadings:
    """A matrix with one row per term: an array for frequent terms and a DataFrame for rare terms.

    ``rare`` has columns ``term``, ``idf`` and ``loadings``. If it is None, rare-term rows are zero.
    """

    frequent: np.ndarray
    rare: DataFrame | None = None

    @property
    def width(self) -> int:
        """The number of columns."""
        return self.frequent.shape[1]

    def times(self, small: np.ndarray) -> "Loadings":
        """Right-multiply by a matrix with ``width`` rows."""
        if self.rare is None:
            return Loadings(self.frequent @ small)

        def multiply(vectors: pa.Array) -> pa.Array:
            return from_matrix(to_matrix(vectors, len(small)) @ small)

        rare = self.rare.withColumn(
            "loadings", arrow_udf(multiply, "array<double>")("loadings")
        )
        return Loadings(self.frequent @ small, rare)

    def widened(self, rare_terms: DataFrame, width: int) -> "Loadings":
        """Pad to ``width`` columns with pseudo-random values for rare terms and zeros elsewhere."""
        noise = transform(
            sequence(lit(0), lit(width - 1)),
            lambda idx: when(
                idx >= self.width, F.hash("term", idx) / 2.0**31
            ).otherwise(0.0),
        )
        rare = rare_terms.select("term", "idf", noise.alias("loadings"))
        return Loadings(self.frequent @ np.eye(self.width, width), rare)

    def gram(self) -> np.ndarray:
        """Compute the Gram matrix (pairwise dot products of the columns)."""
        width = self.width
        gram = self.frequent.T @ self.frequent
        if self.rare is None:
            return gram

        def compute_batch_gram(batch: pa.RecordBatch) -> list[np.ndarray]:
            matrix = to_matrix(batch["loadings"], width)
            return [matrix.T @ matrix]

        return (
            gram
            + sum_over_batches(
                self.rare.select("loadings"), compute_batch_gram, [gram.shape]
            )[0]
        )


class GramProduct(NamedTuple):
    """``X.T @ Y``, ``Y.T @ Y`` and the squared Frobenius norm of ``X``, where ``Y = X @ loadings``."""

    image: Loadings
    gram: np.ndarray
    energy: float


@dataclass(frozen=True)
class TermMatrix:
    """The document-term matrix ``X``, stored as ``TermSpace.count`` output in the column ``field``.

    With ``tfidf`` weighting, counts are multiplied by the IDF and rows are L2-normalized.
    """

    field: str
    space: TermSpace
    weighting: str
    keys: Sequence[str] = RECORD_KEY

    def __post_init__(self) -> None:
        if self.weighting not in WEIGHTINGS:
            raise ValueError(
                f"Unknown weighting {self.weighting!r}; choose from {WEIGHTINGS}"
            )

    @property
    def idf(self) -> np.ndarray | None:
        """The IDF of each frequent term, or None if the weighting does not use it."""
        return (
            self.space.frequent["idf"].to_numpy() if self.weighting == "tfidf" else None
        )

    def times(self, df: DataFrame, loadings: Loadings) -> tuple[DataFrame, Column]:
        """Return ``df`` with rare-term contributions, and the ``X @ loadings`` column to select from it."""
        return self._with_rare_part(df, loadings), self._product(loadings.frequent)

    def gram_times(self, df: DataFrame, loadings: Loadings) -> GramProduct:
        """Compute the Gram product over all terms. Requires a vocabulary with rare terms."""
        df = materialize(
            self._with_rare_part(df.select(*self.keys, self.field), loadings)
        )
        (product,) = frequent_gram_products(df, [self], [loadings.frequent])
        scaled = df.filter(col(self.field)["rare_energy"] > 0).withColumn(
            "scaled", self._product(loadings.frequent, scale_twice=True)
        )
        # The IDF is constant per term, so apply it after aggregating.
        # Each task then shuffles one vector per term instead of one per entry.
        term_sums = (
            self._rare_counts(scaled, ["scaled"])
            .withColumnRenamed("count", "weight")
            .groupBy("term")
            .agg(_weighted_sum("scaled", loadings.width).alias("loadings"))
            .join(self.space.rare.select("term", "idf").hint("merge"), "term")
        )
        rare = term_sums.withColumn(
            "loadings", transform("loadings", lambda x: x * self._factor)
        )
        return product._replace(
            image=Loadings(product.image.frequent, materialize(rare))
        )

    @property
    def _factor(self) -> Column:
        return col("idf") if self.weighting == "tfidf" else lit(1.0)

    def _rare_counts(self, df: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
        entries = arrays_zip(
            col(self.field)["rare_terms"], col(self.field)["rare_counts"]
        )
        return df.select(*passthrough_cols, inline(entries).alias("term", "count"))

    def _rare_entries(
        self, df: DataFrame, passthrough_cols: Sequence[str], rare: DataFrame
    ) -> DataFrame:
        """Explode each row's rare terms, join them to ``rare`` and add the unnormalized ``weight``."""
        entries = self._rare_counts(df, passthrough_cols).join(
            rare.hint("merge"), "term"
        )
        return entries.withColumn("weight", col("count") * self._factor)

    def _with_rare_part(self, df: DataFrame, loadings: Loadings) -> DataFrame:
        """Attach the rare terms' contributions to each row's product and squared L2 norm."""
        if self.space.rare is None:
            return df
        if loadings.rare is None:
            rare = self.space.rare.select("term", "idf")
            rare_product = lit(None).cast("array<double>")
        else:
            rare = loadings.rare.select("term", "idf", "loadings")
            rare_product = _weighted_sum("loadings", loadings.width)
        contributions = (
            self._rare_entries(df, self.keys, rare)
            .groupBy(*self.keys)
            .agg(
                rare_product.alias("_part"), F.sum(col("weight") ** 2).alias("_energy")
            )
        )
        term_counts = col(self.field).withField("rare_part", col("_part"))
        return (
            df.join(contributions.hint("merge"), list(self.keys), "left")
            .withColumn(
                self.field, term_counts.withField("rare_energy", col("_energy"))
            )
            .drop("_part", "_energy")
        )

    def _product(self, loadings: np.ndarray, scale_twice: bool = False) -> Column:
        """Compute ``X @ loadings``; ``scale_twice`` rescales it for use with unnormalized weights."""
        params_bc = broadcast((self.idf, loadings))

        def multiply(term_counts: pa.Array) -> pa.Array:
            result = _multiply_batch(term_counts, *params_bc.value)
            return from_matrix(
                result.product * (result.scale[:, None] if scale_twice else 1.0)
            )

        return arrow_udf(multiply, "array<double>")(self.field)


def frequent_gram_products(
    df: DataFrame, matrices: Sequence[TermMatrix], loadings: Sequence[np.ndarray]
) -> list[GramProduct]:
    """Compute several Gram products in one pass. Each ``image`` covers frequent terms only."""
    params_bc = broadcast(
        [(m.field, m.idf, block) for m, block in zip(matrices, loadings)]
    )

    def compute_partial_sums(batch: pa.RecordBatch) -> list[np.ndarray | float]:
        sums = []
        for field, idf, block in params_bc.value:
            result = _multiply_batch(batch[field], idf, block, for_sums=True)
            image = result.weights.transposed_times(result.product, len(block))
            sums += [image, result.product.T @ result.product, result.energy]
        return sums

    fields = sorted({matrix.field for matrix in matrices})
    shapes = [
        shape for block in loadings for shape in (block.shape, block.shape[1:] * 2, ())
    ]
    totals = sum_over_batches(df.select(fields), compute_partial_sums, shapes)
    params_bc.destroy()
    return [
        GramProduct(Loadings(image), gram, float(squared_norm))
        for image, gram, squared_norm in batched(totals, 3)
    ]


def _weighted_sum(vector_col: str, width: int) -> Column:
    """Build an aggregate for the element-wise sum of an array column, weighted by ``weight``."""
    return expr(
        f"array({', '.join(f'sum(weight * {vector_col}[{i}])' for i in range(width))})"
    )


class _BatchProduct(NamedTuple):
    weights: SparseRows | MixedRows
    scale: np.ndarray
    product: np.ndarray
    energy: float


def _multiply_batch(
    term_counts: pa.StructArray,
    idf: np.ndarray | None,
    loadings: np.ndarray,
    for_sums: bool = False,
) -> _BatchProduct:
    """Weight a batch of rows and multiply it by ``loadings``, using ``MixedRows`` if ``for_sums``."""
    term_indices = term_counts.field("slots")
    counts = term_counts.field("counts").flatten().to_numpy()
    offsets = term_indices.offsets.to_numpy()
    col_indices = term_indices.flatten().to_numpy()
    values = counts * (1.0 if idf is None else idf[col_indices])
    weights = SparseRows(offsets - offsets[0], col_indices, values)
    has_rare = "rare_part" in term_counts.type.names

    row_indices = weights.rows()
    scale = np.ones(len(term_counts))
    squared_norms = np.bincount(row_indices, weights.values**2, len(term_counts))
    if has_rare:
        squared_norms = (
            squared_norms + term_counts.field("rare_energy").fill_null(0.0).to_numpy()
        )
    if idf is not None:
        np.divide(1.0, np.sqrt(squared_norms), out=scale, where=squared_norms > 0)
        weights = weights._replace(values=weights.values * scale[row_indices])

    if for_sums:
        weights = MixedRows.of(weights)
    product = weights.times(loadings)
    if has_rare:
        rare_product = term_counts.field("rare_part")
        rare_mask = rare_product.is_valid().to_numpy(zero_copy_only=False)
        product[rare_mask] += (
            to_matrix(rare_product, loadings.shape[1]) * scale[rare_mask, None]
        )
    return _BatchProduct(weights, scale, product, squared_norms @ scale**2)
