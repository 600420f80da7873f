"""Clean and profile the text fields of a corpus."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    length,
    lit,
    struct,
)

from textscreen.functions.statistics import text_statistics
from textscreen.functions.stemming import stem_words
from textscreen.functions.text import Cleaner, normalize, filter_stop_words, words
from textscreen.layout import STATISTICS, TEXT_FIELDS
from textscreen.operators.vocabulary import unpivot_text_fields, token_frequencies


def clean_fields(
    corpus: DataFrame, cleaner: Cleaner, fields: Sequence[str] = TEXT_FIELDS
) -> DataFrame:
    """Replace each text field with its cleaned form."""
    return corpus.withColumns({field: cleaner(col(field)) for field in fields})


def drop_stop_words(
    corpus: DataFrame, stop_words: Collection[str], fields: Sequence[str] = TEXT_FIELDS
) -> DataFrame:
    """Normalize each field and drop its stop words, counting them in ``<field>_dropped``."""
    tokenized = corpus.withColumns(
        {field: words(normalize(col(field))) for field in fields}
    )
    filtered_cols = {
        f"{field}_kept": filter_stop_words(col(field), stop_words) for field in fields
    }
    columns = {}
    for field, filtered_col in zip(fields, filtered_cols):
        n_dropped = (array_size(field) - array_size(filtered_col)).cast("bigint")
        columns |= {field: array_join(filtered_col, " "), f"{field}_dropped": n_dropped}
    return (
        tokenized.withColumns(filtered_cols).withColumns(columns).drop(*filtered_cols)
    )


def with_statistics(
    texts: DataFrame,
    statistics: Sequence[str] = STATISTICS,
    fields: Sequence[str] = TEXT_FIELDS,
    suffix: str = "",
) -> DataFrame:
    """Add a ``<field><suffix>_<statistic>`` column for each field and statistic."""
    columns = {}
    for field in fields:
        field_stats = text_statistics(col(field))
        columns |= {f"{field}{suffix}_{name}": field_stats[name] for name in statistics}
    return texts.withColumns(columns)


def build_stem_dictionary(
    corpus: DataFrame, stop_words: Collection[str], fields: Sequence[str] = TEXT_FIELDS
) -> DataFrame:
    """Return each non-stop word with its stem, frequencies and the count of words per stem."""
    return (
        token_frequencies(corpus, [], words(normalize(concat_ws(" ", *fields))))
        .filter(~col("token").isin(*stop_words))
        .select(
            col("token").alias("word"),
            stem_words(col("token")).alias("stem"),
            "n_occurrences",
            col("df").alias("n_records"),
        )
        .withColumn("n_forms", count("*").over(Window.partitionBy("stem")))
    )


def measure_step_effects(
    corpus: DataFrame, steps: Mapping[str, Cleaner], fields: Sequence[str] = TEXT_FIELDS
) -> DataFrame:
    """Apply ``steps`` in order, counting changed texts, empty texts and characters per field."""
    texts = unpivot_text_fields(corpus, [], fields).withColumnRenamed("text", "text_0")
    step_metrics = []
    for step_no, (name, step) in enumerate(steps.items(), start=1):
        before = col(f"text_{step_no - 1}")
        after = col(f"text_{step_no}")
        texts = texts.withColumn(f"text_{step_no}", step(before))
        step_metrics.append(
            struct(
                lit(step_no).alias("step_no"),
                lit(name).alias("step"),
                count_if(~after.eqNullSafe(before)).alias("n_changed"),
                count_if(after == "").alias("n_empty"),
                F.sum(length(after)).alias("n_chars"),
            )
        )
    totals = texts.groupBy("field").agg(array(*step_metrics).alias("effects"))
    return totals.select("field", inline("effects"))
