"""Truncated SVD tests, using NumPy's exact SVD as the reference."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.feature import CountVectorizer, Normalizer

from tests import brute_force
from tests.support import assert_rows, collect_sorted_rows
from textscreen.functions.text import lower_only
from textscreen.layout import TEXT_FIELDS
from textscreen.operators import term_matrix
from textscreen.operators.cleaning import clean_fields
from textscreen.operators.lexical import (
    LexicalModel,
    TermCounts,
    vectorize_text,
    vectorize_with_stages,
)
from textscreen.operators.lookups import create_local_dataframe
from textscreen.operators.svd import STRICT_CONVERGENCE, ConvergenceCriteria
from textscreen.operators.vocabulary import UNPRUNED
from textscreen.queries import lexical as queries
from textscreen.sources.tables import read_corpus, read_stop_words


def collect_sorted_columns(df):
    return (
        df.toArrow().sort_by([("split", "ascending"), ("id", "ascending")]).to_pydict()
    )


def expected_term_matrix(spark, data_dir, field, weighting, raw=False):
    texts = collect_sorted_columns(read_corpus(spark, data_dir))[field]
    if raw:
        texts = [brute_force.fill_missing(text).lower() for text in texts]
    else:
        stop_words = set(read_stop_words(spark, data_dir))
        texts = [brute_force.clean_text(text, stop_words) for text in texts]
    vocabulary = brute_force.build_vocabulary(texts, pruned=not raw)
    return brute_force.term_matrix(texts, vocabulary, weighting), list(vocabulary)


@pytest.mark.parametrize(
    ("query", "name", "weighting", "raw"),
    [
        (queries.tfidf_svd_features, "tfidf_svd", "tfidf", False),
        (queries.count_svd_features, "count_svd", "count", False),
        (queries.raw_count_svd_features, "svd", "count", True),
    ],
)
def test_projections_match_exact_svd(spark, small_dir, query, name, weighting, raw):
    vectors = collect_sorted_columns(query(spark, small_dir))
    for field in TEXT_FIELDS:
        matrix, _ = expected_term_matrix(spark, small_dir, field, weighting, raw)
        brute_force.assert_matches_svd_projection(vectors[f"{field}_{name}"], matrix)


def test_components_converge_to_exact_svd(spark, tiny_dir):
    expected = []
    for field in TEXT_FIELDS:
        matrix, terms = expected_term_matrix(spark, tiny_dir, field, "tfidf")
        _, singular_values, components = np.linalg.svd(matrix, full_matrices=False)
        cumulative_energy = np.cumsum(singular_values**2) / np.sum(matrix**2)
        for index, loadings in enumerate(np.abs(components[:64])):
            top_term = terms[loadings.round(9).argmax()]
            expected.append(
                (
                    field,
                    index,
                    singular_values[index],
                    cumulative_energy[index],
                    top_term,
                    loadings.max(),
                )
            )
    actual = sorted(queries.fit_svd_components(spark, tiny_dir).collect())
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, sorted(expected)):
        assert tuple(actual_row) == pytest.approx(expected_row, abs=1e-7)


@pytest.mark.parametrize(("weighting", "rank"), [("tfidf", 60), ("count", 4)])
def test_rare_terms_are_included_without_broadcast(
    spark, odd_dir, tmp_path, monkeypatch, weighting, rank
):
    monkeypatch.setattr(term_matrix, "FREQUENT_TERMS", 10)
    texts = clean_fields(read_corpus(spark, odd_dir), lower_only).select(
        "split", "id", "title"
    )
    counts = TermCounts.of(texts, UNPRUNED, ["title"])
    assert counts.spaces["title"].rare.count() > 10
    counts.fit([weighting], rank)[weighting].save(spark, str(tmp_path / "model"))

    vectors = collect_sorted_columns(
        LexicalModel.load(spark, str(tmp_path / "model")).transform(texts, "svd")
    )
    matrix, _ = expected_term_matrix(spark, odd_dir, "title", weighting, raw=True)
    brute_force.assert_matches_svd_projection(vectors["title_svd"], matrix)


def test_reloaded_model_produces_identical_vectors(
    spark, odd_dir, tmp_path, many_partitions
):
    texts = clean_fields(read_corpus(spark, odd_dir), lower_only).drop("judgement")
    counts = TermCounts.of(texts, UNPRUNED)
    model = counts.fit(["tfidf"], 5)["tfidf"]
    model.save(spark, str(tmp_path / "model"))
    reloaded = LexicalModel.load(spark, str(tmp_path / "model")).transform(texts, "svd")
    assert collect_sorted_rows(reloaded.drop(*TEXT_FIELDS)) == collect_sorted_rows(
        model.project(counts.rows, "svd")
    )


def test_fit_raises_if_not_converged_within_max_passes(spark, odd_dir):
    texts = clean_fields(read_corpus(spark, odd_dir), lower_only)
    counts = TermCounts.of(texts, UNPRUNED, ["title"])
    with pytest.raises(ArithmeticError, match="SVD of title tfidf missed"):
        counts.fit(["tfidf"], 3, ConvergenceCriteria(tolerance=1e-8, max_passes=1))


def test_fit_converges_on_badly_scaled_matrix(spark):
    rows = [(1, "aa " * 200_000 + "bb"), (2, "bb cc"), (3, "cc dd dd"), (4, "aa dd")]
    texts = create_local_dataframe(spark, rows, "id int, title string")
    model = TermCounts.of(texts, UNPRUNED, ["title"], ["id"]).fit(
        ["count"], 6, STRICT_CONVERGENCE
    )["count"]
    titles = [text for _, text in rows]
    matrix = brute_force.term_matrix(
        titles, brute_force.build_vocabulary(titles, pruned=False), "count"
    )
    assert model.svds["title"].singular_values == pytest.approx(
        np.linalg.svdvals(matrix), rel=1e-4
    )


def test_field_without_terms_produces_zero_vectors(spark):
    corpus = create_local_dataframe(
        spark, [(1, "? x", "aa aa"), (2, "", "")], "id int, a string, b string"
    )
    vectors = vectorize_text(corpus, rank=2, fields=["a", "b"], keys=["id"])
    assert_rows(vectors, [(1, [0.0, 0.0], [2.0, 0.0]), (2, [0.0, 0.0], [0.0, 0.0])])


def test_custom_pipeline_stages_are_fitted_per_field(spark):
    rows = [(1, "aa AA bb aa", None), (2, "aa", None)]
    corpus = create_local_dataframe(
        spark, rows, "id int, title string, abstract string"
    )
    stages = [
        CountVectorizer(inputCol="terms", outputCol="counts"),
        Normalizer(inputCol="counts", outputCol="vector", p=1.0),
    ]
    vectors = vectorize_with_stages(corpus, stages, keys=["id"])
    assert_rows(vectors, [(1, [0.75, 0.25], [1.0]), (2, [1.0, 0.0], [1.0])])


def test_dense_block_for_frequent_terms_matches_numpy_products():
    rng = np.random.default_rng(3)
    terms = np.array([f"t{index}" for index in range(6)])
    counts = rng.poisson([0.01, 3, 0.02, 1, 0.01, 0], (2_500, len(terms)))
    texts = pa.array([terms.repeat(row).tolist() for row in counts])
    batch_counts = term_matrix._count_terms(texts, pa.array(terms), has_rare=False)
    loadings = rng.normal(size=(len(terms), 3))
    batch = term_matrix._multiply_batch(batch_counts, None, loadings, for_sums=True)
    assert batch.weights.columns.tolist() == [1, 3]
    np.testing.assert_allclose(batch.product, counts @ loadings, atol=1e-12)
    gram_product = batch.weights.transposed_times(batch.product, len(terms))
    np.testing.assert_allclose(gram_product, counts.T @ counts @ loadings, atol=1e-9)
