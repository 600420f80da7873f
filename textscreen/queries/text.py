"""Queries that clean and profile the titles and abstracts of all records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from textscreen.functions.statistics import CHARACTERS_BY_STATISTIC
from textscreen.functions.text import (
    ACCENTED,
    UNACCENTED,
    cleaning_steps,
    encoder_text,
    fill_missing,
    build_full_cleaner,
    normalize,
)
from textscreen.layout import TEXT_FIELDS
from textscreen.operators.cleaning import (
    clean_fields,
    measure_step_effects,
    with_statistics,
    drop_stop_words,
    build_stem_dictionary,
)
from textscreen.operators.corpus import union_splits
from textscreen.sources.storage import new_scratch_path, write_table
from textscreen.sources.tables import read_corpus, read_stop_words, read_table


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, data_dir).drop("judgement")


CORPUS_SQL = """
SELECT 'train' AS split, id, title, abstract, judgement FROM train_records
UNION ALL SELECT 'test', id, title, abstract, NULL FROM test_records
"""


def stack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union train and test records, add the encoder input, fill missing text and save the result."""
    corpus = union_splits(
        read_table(spark, data_dir, "train_records"),
        read_table(spark, data_dir, "test_records"),
    ).withColumn("encoder_text", encoder_text(col("title"), col("abstract")))
    return write_table(
        clean_fields(corpus, fill_missing), new_scratch_path(spark, "corpus"), "split"
    )


STACK_CORPUS_SQL = f"""
SELECT split, id, coalesce(title, 'missing') AS title, coalesce(abstract, 'missing') AS abstract,
       judgement, concat(corpus.title, ' ', corpus.abstract) AS encoder_text
FROM ({CORPUS_SQL}) corpus
"""


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase text, strip standalone numbers, punctuation and accents, and collapse whitespace."""
    return clean_fields(_texts(spark, data_dir), normalize)


_SPACE_SQL = r"\t-\r\x1c-\x1f\x85\p{Z}"


def _normalized_sql(text: str) -> str:
    # DuckDB's lower() doesn't handle the Greek word-final sigma.
    text = rf"regexp_replace({text}, '([\p{{Lu}}\p{{Ll}}])Σ(\P{{L}}|$)', '\1ς\2', 'g')"
    tokens = (
        rf"regexp_extract_all(lower(coalesce({text}, '')), '[\pL\pN_]+|[^\pL\pN_]+')"
    )
    text = rf"list_transform({tokens}, lambda run: if(regexp_full_match(run, '\p{{Nd}}+'), ' ', run))"
    text = f"regexp_replace(coalesce(array_to_string({text}, ''), ''), '[[:punct:]]', ' ', 'g')"
    text = f"translate(translate({text}, '{ACCENTED}', '{UNACCENTED}'), 'øđł', 'odl')"
    text = f"replace(replace(replace({text}, 'ß', 'ss'), 'æ', 'ae'), 'œ', 'oe')"
    return f"trim(regexp_replace({text}, '[{_SPACE_SQL}]+', ' ', 'g'))"


NORMALIZE_TEXT_SQL = f"""
SELECT split, id, {_normalized_sql("title")} AS title, {_normalized_sql("abstract")} AS abstract
FROM ({CORPUS_SQL})
"""


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove stop words from normalized, unstemmed text and count the words removed."""
    return drop_stop_words(_texts(spark, data_dir), read_stop_words(spark, data_dir))


REMOVE_STOP_WORDS_SQL = f"""
WITH listed AS (
    SELECT split, id, regexp_extract_all(title, '[^ ]+') AS title,
           regexp_extract_all(abstract, '[^ ]+') AS abstract,
           (SELECT coalesce(list(word), []) FROM stop_words) AS stops
    FROM ({NORMALIZE_TEXT_SQL})
), kept AS (
    SELECT *, list_filter(title, lambda word: NOT list_contains(stops, word)) AS title_kept,
           list_filter(abstract, lambda word: NOT list_contains(stops, word)) AS abstract_kept
    FROM listed
)
SELECT split, id, coalesce(array_to_string(title_kept, ' '), '') AS title,
       coalesce(array_to_string(abstract_kept, ' '), '') AS abstract,
       len(kept.title) - len(title_kept) AS title_dropped,
       len(kept.abstract) - len(abstract_kept) AS abstract_dropped
FROM kept
"""


def stem_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each corpus word with its stem and frequencies, showing which words share a stem."""
    return build_stem_dictionary(
        _texts(spark, data_dir), read_stop_words(spark, data_dir)
    )


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess text for lexical features: fill nulls, normalize, remove stop words and stem."""
    return clean_fields(
        _texts(spark, data_dir), build_full_cleaner(read_stop_words(spark, data_dir))
    )


def cleaning_step_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the texts each cleaning step changes or empties, and the characters remaining."""
    return measure_step_effects(
        _texts(spark, data_dir), cleaning_steps(read_stop_words(spark, data_dir))
    )


def raw_text_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count characters, punctuation marks, symbols and words in the raw text."""
    return with_statistics(clean_fields(_texts(spark, data_dir), fill_missing)).drop(
        *TEXT_FIELDS
    )


def _statistics_sql(field: str) -> str:
    text = f"coalesce({field}, 'missing')"
    words = f"regexp_extract_all({text}, '[^{_SPACE_SQL}]+')"
    stat_exprs = {
        "num_chars": f"length({text})",
        **{
            name: f"len(regexp_extract_all({text}, '[{chars}]'))"
            for name, chars in CHARACTERS_BY_STATISTIC.items()
        },
        "num_words": f"len({words})",
        "num_unique_words": f"len(list_distinct({words}))",
        "words_vs_unique": f"len(list_distinct({words})) / nullif(len({words}), 0)",
        "words_vs_chars": f"len({words}) / nullif(length({text}), 0)",
    }
    return ", ".join(f"{expr} AS {field}_{name}" for name, expr in stat_exprs.items())


RAW_TEXT_STATISTICS_SQL = f"""
SELECT split, id, {_statistics_sql("title")}, {_statistics_sql("abstract")} FROM ({CORPUS_SQL})
"""


def clean_text_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the feature matrix's statistics block: 18 counts and ratios of the cleaned text."""
    return with_statistics(clean_text(spark, data_dir)).drop(*TEXT_FIELDS)
