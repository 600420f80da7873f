"""Queries that build vocabularies, term counts and TF-IDF weights for titles and abstracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, split

from textscreen.functions.text import build_full_cleaner, lower_only
from textscreen.layout import RECORD_KEY, TEXT_FIELDS
from textscreen.operators.vocabulary import (
    count_terms,
    estimate_term_totals,
    fit_vocabulary,
    load_vocabulary,
    index_terms,
    save_vocabulary,
    compute_tfidf,
)
from textscreen.queries.text import clean_text
from textscreen.sources.storage import materialize, new_scratch_path
from textscreen.sources.tables import read_corpus, read_stop_words


def pruned_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each field's terms with a document frequency of 0.1% to 99%, with their DF and IDF."""
    vocabulary = index_terms(fit_vocabulary(clean_text(spark, data_dir)))
    return vocabulary.selectExpr(
        "field", "term", "int(term_idx) AS term_idx", "df", "idf"
    )


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sparse document-term count matrices for titles and abstracts, one row per entry."""
    texts = materialize(clean_text(spark, data_dir))
    return count_terms(
        texts, materialize(index_terms(fit_vocabulary(texts)))
    ).selectExpr(
        *RECORD_KEY, "field", "term", "int(term_idx) AS term_idx", "count AS n"
    )


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sparse TF-IDF matrices for titles and abstracts, L2-normalized per text."""
    texts = materialize(clean_text(spark, data_dir))
    weights = compute_tfidf(texts, fit_vocabulary(texts))
    return weights.selectExpr(*RECORD_KEY, "field", "term", "tfidf AS weight")


def tfidf_for_new_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF for the test split using a saved vocabulary fitted on the train split only."""
    texts = clean_text(spark, data_dir)
    path = new_scratch_path(spark, "vocabulary")
    save_vocabulary(fit_vocabulary(texts.filter("split = 'train'")), path)
    weights = compute_tfidf(
        texts.filter("split = 'test'"), load_vocabulary(spark, path), ["id"]
    )
    return weights.selectExpr("id", "field", "term", "count AS n", "tfidf AS weight")


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate vocabulary size before and after cleaning, to size the term matrices in advance."""
    stages = {
        "raw": lower_only,
        "clean": build_full_cleaner(read_stop_words(spark, data_dir)),
    }
    variants = {
        f"{field}_{stage}": cleaner(col(field))
        for field in TEXT_FIELDS
        for stage, cleaner in stages.items()
    }
    texts = read_corpus(spark, data_dir).withColumns(variants)
    totals = estimate_term_totals(texts, list(variants))
    name_parts = split("field", "_")
    return totals.select(
        name_parts[0].alias("field"),
        name_parts[1].alias("stage"),
        "n_occurrences",
        "n_terms",
    )
