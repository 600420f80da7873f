"""Uncentred truncated SVD of a document-term matrix, computed in a few passes over the data.

``RowMatrix.computeSVD`` makes one pass per matrix-vector product, hundreds in total, and needs all
term loadings in one process. This implementation multiplies a block of vectors per pass (Musco and
Musco, 2015) and keeps the loadings of rare terms in a distributed table.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame

from textscreen.operators.matrices import (
    EIGENVALUE_TOLERANCE,
    leading_eigenpairs,
    sign_flip_matrix,
)
from textscreen.operators.term_matrix import (
    GramProduct,
    Loadings,
    TermMatrix,
    frequent_gram_products,
)

# Extra vectors beyond the target rank, to speed up convergence of the trailing components.
OVERSAMPLING = 16
# The search subspace is truncated to its leading vectors once it exceeds this many elements.
SEARCH_SPACE_SIZE = 1 << 20


@dataclass(frozen=True)
class ConvergenceCriteria:
    """Stop when no residual exceeds ``tolerance`` times its squared singular value.

    A fit raises if it needs more than ``max_passes``, so unconverged results are never stored.
    """

    tolerance: float
    max_passes: int


FEATURE_CONVERGENCE = ConvergenceCriteria(tolerance=0.08, max_passes=100)
STRICT_CONVERGENCE = ConvergenceCriteria(tolerance=1e-8, max_passes=80)


@dataclass(frozen=True)
class Svd:
    """The leading non-negligible singular values, with right singular vectors as ``loadings``.

    ``loadings`` always has the requested number of columns, zero-padded beyond the matrix's rank.
    ``energy`` is the squared Frobenius norm of the matrix.
    """

    singular_values: np.ndarray
    loadings: Loadings
    energy: float


def fit_svds(
    df: DataFrame,
    matrices: Sequence[TermMatrix],
    rank: int,
    criteria: ConvergenceCriteria = FEATURE_CONVERGENCE,
) -> list[Svd]:
    """Fit a truncated SVD for each matrix, sharing passes over ``df``.

    Frequent terms are fitted first, and the components are then refined with any rare terms.
    """
    solvers = [_BlockLanczosSolver(matrix, rank) for matrix in matrices]
    for _ in range(criteria.max_passes):
        unconverged = [
            solver for solver in solvers if solver.residual > criteria.tolerance
        ]
        if not unconverged:
            break
        probes = [solver.next_probe() for solver in unconverged]
        products = frequent_gram_products(
            df, [solver.matrix for solver in unconverged], probes
        )
        for solver, probe, product in zip(unconverged, probes, products):
            solver.absorb(probe, product)
    return [_finalize_svd(df, solver, criteria) for solver in solvers]


class _BlockLanczosSolver:
    """Restarted block Lanczos solver. Each pass adds the leading Ritz residuals to the basis."""

    def __init__(self, matrix: TermMatrix, rank: int):
        doc_freq = matrix.space.frequent["df"].to_numpy()
        self.matrix = matrix
        self.rank = rank
        self.width = rank + OVERSAMPLING
        self.basis = self._image = np.zeros((len(doc_freq), 0))
        self.eigenvalues = np.zeros(0)
        self.energy = 0.0
        self.residual = np.inf
        self._n_kept = max(2 * self.width, SEARCH_SPACE_SIZE // max(1, len(doc_freq)))
        self._directions = np.random.default_rng(0).normal(
            0, doc_freq[:, None], (len(doc_freq), self.width)
        )

    def next_probe(self) -> np.ndarray:
        """Return the next block of orthonormal vectors, orthogonal to the current basis."""
        probe = self._outside(self._directions)
        # Normalizing a tiny residual amplifies its rounding error, so reorthogonalize and drop
        # any vectors that were only numerical noise.
        probe = self._outside(probe @ _whitening_matrix(probe.T @ probe))
        squared_norms, rotation = np.linalg.eigh(probe.T @ probe)
        is_independent = squared_norms > 0.5
        return probe @ (
            rotation[:, is_independent] / np.sqrt(squared_norms[is_independent])
        )

    def absorb(self, probe: np.ndarray, product: GramProduct) -> None:
        """Extend the basis with ``probe`` and apply a Rayleigh-Ritz step using its Gram product."""
        basis = np.hstack([self.basis, probe])
        image = np.hstack([self._image, product.image.frequent])
        self.eigenvalues, rotation = leading_eigenpairs(basis.T @ image, self._n_kept)
        self.basis, self._image, self.energy = (
            basis @ rotation,
            image @ rotation,
            product.energy,
        )
        leading = slice(self.width)
        residuals = (
            self._image[:, leading] / self.eigenvalues[leading] - self.basis[:, leading]
        )
        norms = np.linalg.norm(residuals, axis=0)
        is_exhausted = probe.shape[1] == 0
        self.residual = 0.0 if is_exhausted else norms[: self.rank].max(initial=0.0)
        self._directions = residuals[:, norms > EIGENVALUE_TOLERANCE]

    def _outside(self, vectors: np.ndarray) -> np.ndarray:
        return vectors - self.basis @ (self.basis.T @ vectors)


def _finalize_svd(
    df: DataFrame, solver: _BlockLanczosSolver, criteria: ConvergenceCriteria
) -> Svd:
    matrix, rank = solver.matrix, solver.rank
    loadings = Loadings(solver.basis[:, : solver.width])
    if matrix.space.rare is not None:
        svd = _refine_with_rare_terms(df, matrix, loadings, rank, criteria)
    elif solver.residual <= criteria.tolerance:
        svd = Svd(np.sqrt(solver.eigenvalues[:rank]), loadings, solver.energy)
    else:
        raise _convergence_error(matrix, criteria)
    return replace(
        svd, loadings=svd.loadings.times(sign_flip_matrix(svd.loadings.frequent, rank))
    )


def _refine_with_rare_terms(
    df: DataFrame,
    matrix: TermMatrix,
    initial_loadings: Loadings,
    rank: int,
    criteria: ConvergenceCriteria,
) -> Svd:
    """Run subspace iteration on the full matrix, collecting only small Gram matrices.

    The first pass initializes the rare-term loadings. Its extra random columns capture any
    dominant component that consists only of rare terms.
    """
    width = max(initial_loadings.width, rank) + OVERSAMPLING
    image = matrix.gram_times(
        df, initial_loadings.widened(matrix.space.rare, width)
    ).image
    image_gram = image.gram()
    for _ in range(criteria.max_passes):
        loadings = image.times(_whitening_matrix(image_gram))
        image, product_gram, energy = matrix.gram_times(df, loadings)
        image_gram = image.gram()
        eigenvalues, rotation = leading_eigenpairs(product_gram, rank)
        squared_residuals = (
            np.diag(rotation.T @ image_gram @ rotation) / eigenvalues**2 - 1.0
        )
        if np.all(
            squared_residuals <= max(criteria.tolerance**2, EIGENVALUE_TOLERANCE)
        ):
            return Svd(np.sqrt(eigenvalues), loadings.times(rotation), energy)
    raise _convergence_error(matrix, criteria)


def _convergence_error(
    matrix: TermMatrix, criteria: ConvergenceCriteria
) -> ArithmeticError:
    return ArithmeticError(
        f"The SVD of {matrix.field} {matrix.weighting} missed {criteria}"
    )


def _whitening_matrix(gram: np.ndarray) -> np.ndarray:
    """Build an orthonormalizing transform from a Gram matrix, dropping dependent columns."""
    norms = np.sqrt(np.diag(gram))
    scale = np.divide(1.0, norms, out=np.zeros_like(norms), where=norms > 0)
    eigenvalues, eigenvectors = leading_eigenpairs(
        gram * np.outer(scale, scale), len(gram)
    )
    return scale[:, None] * eigenvectors / np.sqrt(eigenvalues)
