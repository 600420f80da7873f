"""Queries that apply truncated SVD to the document-term matrices of titles and abstracts."""

from pyspark.sql import DataFrame, SparkSession

from textscreen.functions.text import build_full_cleaner
from textscreen.layout import SVD_RANK
from textscreen.operators.lexical import TermCounts, vectorize_text
from textscreen.operators.svd import STRICT_CONVERGENCE
from textscreen.operators.vocabulary import PRUNED
from textscreen.queries.text import clean_text
from textscreen.sources.storage import materialize, new_scratch_path
from textscreen.sources.tables import read_corpus, read_stop_words


def _build_lexical_block(
    spark: SparkSession, data_dir: str, weighting: str
) -> DataFrame:
    return vectorize_text(
        read_corpus(spark, data_dir),
        cleaner=build_full_cleaner(read_stop_words(spark, data_dir)),
        pruning=PRUNED,
        weighting=weighting,
        rank=SVD_RANK,
        name=f"{weighting}_svd",
    )


def tfidf_svd_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the TF-IDF block: each cleaned field's term weights reduced to 64 dimensions."""
    return _build_lexical_block(spark, data_dir, "tfidf")


def count_svd_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the count block: each cleaned field's term counts reduced to 64 dimensions."""
    return _build_lexical_block(spark, data_dir, "count")


def raw_count_svd_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce the raw text's term counts to 128 dimensions, without vocabulary pruning."""
    return vectorize_text(read_corpus(spark, data_dir))


def fit_svd_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each field's top 64 TF-IDF components, for rank selection and topic inspection.

    All loadings are saved with the vocabulary. A fit that misses the strict convergence criteria
    logs a warning and is flagged in the saved model.
    """
    counts = TermCounts.of(materialize(clean_text(spark, data_dir)), PRUNED)
    model = counts.fit(["tfidf"], SVD_RANK, STRICT_CONVERGENCE)["tfidf"]
    model.save(spark, new_scratch_path(spark, "svd"))
    return model.components(spark)
