"""Vocabularies and long-format document-term matrices for text fields."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count_if,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    log,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from textscreen.functions.text import terms
from textscreen.layout import RECORD_KEY, TEXT_FIELDS
from textscreen.operators.lookups import join_long_tail
from textscreen.operators.ranking import add_row_numbers
from textscreen.schemas import schema_to_ddl
from textscreen.sources.storage import materialize

VOCABULARY_SCHEMA = {
    "field": "string",
    "term": "string",
    "df": "bigint",
    "idf": "double",
}
# A HyperLogLog sketch with 2**14 registers has a standard error of 0.8%.
SKETCH_BITS = 14


@dataclass(frozen=True)
class Pruning:
    """Inclusive bounds on a term's document frequency, as fractions of all records."""

    min_share: float = 0.001
    max_share: float = 0.99

    def keeps(self, doc_freq: Column, n_records: int) -> Column:
        """Check whether ``doc_freq`` is within bounds. Uses ``Fraction`` to avoid rounding errors."""
        low, high = (
            Fraction(str(ratio)) * n_records
            for ratio in (self.min_share, self.max_share)
        )
        return doc_freq.between(math.ceil(low), math.floor(high))


PRUNED = Pruning()
UNPRUNED = Pruning(0.0, 1.0)


def unpivot_text_fields(
    texts: DataFrame, keys: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Unpivot to one row of ``keys``, ``field`` and ``text`` per record and text field."""
    field_structs = [
        struct(lit(field).alias("field"), col(field).alias("text")) for field in fields
    ]
    return texts.select(*keys, inline(array(*field_structs)))


def token_frequencies(
    records: DataFrame, keys: Sequence[str], tokens: Column
) -> DataFrame:
    """Compute document frequency (``df``) and ``n_occurrences`` per ``token`` in one shuffle."""
    sorted_tokens = records.select(*keys, sort_array(tokens).alias("tokens"))
    exploded = sorted_tokens.select(
        "*", posexplode_outer("tokens").alias("place", "token")
    )
    is_first_occurrence = ~col("token").eqNullSafe(get("tokens", col("place") - 1))
    return (
        exploded.groupBy(*keys, "token")
        .agg(
            count_if(is_first_occurrence).alias("df"),
            F.count("token").alias("n_occurrences"),
        )
        .filter(col("token").isNotNull())
    )


def estimate_term_totals(
    texts: DataFrame, fields: Sequence[str] = TEXT_FIELDS
) -> DataFrame:
    """Compute exact ``n_occurrences`` and the approximate distinct count ``n_terms`` per ``field``.

    Shuffles only one small sketch per task and field, rather than the terms themselves.
    """
    exploded = unpivot_text_fields(texts, [], fields).select(
        "field", explode(terms(col("text"))).alias("term")
    )
    totals = []
    for field in fields:
        term = when(col("field") == field, col("term"))
        approx_distinct = hll_sketch_estimate(hll_sketch_agg(term, SKETCH_BITS))
        counts = F.count(term).alias("n_occurrences"), approx_distinct.alias("n_terms")
        totals.append(struct(lit(field).alias("field"), *counts))
    return exploded.agg(array(*totals).alias("totals")).select(inline("totals"))


def fit_vocabulary(
    texts: DataFrame,
    pruning: Pruning = PRUNED,
    fields: Sequence[str] = TEXT_FIELDS,
    persist: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Fit each field's pruned vocabulary with ``df`` and smoothed ``idf``, stored via ``persist``."""
    n_records = texts.count()
    return persist(
        unpivot_text_fields(texts, [], fields)
        .select("field", explode(array_distinct(terms(col("text")))).alias("term"))
        .groupBy("field", "term")
        .agg(F.count("*").alias("df"))
        .filter(pruning.keeps(col("df"), n_records))
        .withColumn("idf", log((1.0 + n_records) / (1.0 + col("df"))) + 1.0)
    )


def index_terms(vocabulary: DataFrame) -> DataFrame:
    """Add ``term_idx``, a zero-based index of each field's terms in code point order."""
    return add_row_numbers(vocabulary, ["field"], ["term"], "term_idx")


def save_vocabulary(vocabulary: DataFrame, path: str) -> None:
    """Write a fitted vocabulary to Parquet so that new records use the same terms and IDF."""
    vocabulary.select(*VOCABULARY_SCHEMA).write.parquet(path)


def load_vocabulary(spark: SparkSession, path: str) -> DataFrame:
    """Read a vocabulary written by ``save_vocabulary``."""
    return spark.read.schema(schema_to_ddl(VOCABULARY_SCHEMA)).parquet(path)


def count_terms(
    texts: DataFrame,
    vocabulary: DataFrame,
    keys: Sequence[str] = RECORD_KEY,
    fields: Sequence[str] = TEXT_FIELDS,
) -> DataFrame:
    """Return one row per record, field and matching vocabulary term, with its ``count``.

    Terms are sorted and run-length encoded within each row, so no shuffle is needed when the
    vocabulary is broadcast.
    """

    def is_run_end(end: Column) -> Column:
        return ~get("terms", end - 1).eqNullSafe(get("terms", end))

    run_start = zeroifnull(get("ends", col("run") - 1))
    term = get("terms", col("end") - 1)
    count = (col("end") - run_start).cast("bigint")
    counts = (
        unpivot_text_fields(texts, keys, fields)
        .select(*keys, "field", sort_array(terms(col("text"))).alias("terms"))
        .withColumn("ends", F.filter(sequence(lit(1), size("terms")), is_run_end))
        .select("*", posexplode_outer("ends").alias("run", "end"))
        .select(*keys, "field", term.alias("term"), count.alias("count"))
    )
    return join_long_tail(counts, vocabulary, ["field", "term"], "df")


def compute_tfidf(
    texts: DataFrame,
    vocabulary: DataFrame,
    keys: Sequence[str] = RECORD_KEY,
    fields: Sequence[str] = TEXT_FIELDS,
) -> DataFrame:
    """Return the output of ``count_terms`` with an added ``tfidf`` column.

    Weights are L2-normalized per text. Texts are repartitioned by record key before exploding, so
    the exploded terms are never shuffled when the vocabulary is broadcast.
    """
    term_counts = count_terms(
        texts.select(*keys, *fields).repartition(*keys), vocabulary, keys, fields
    )
    weight = col("count") * col("idf")
    l2_norm = sqrt(F.sum(weight * weight).over(Window.partitionBy(*keys, "field")))
    return term_counts.withColumn("tfidf", weight / l2_norm)
