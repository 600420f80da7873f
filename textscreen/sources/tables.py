"""Read named Parquet tables from a data directory and validate their schemas."""

import logging

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from textscreen.operators.corpus import union_splits
from textscreen.operators.lookups import collect_bounded
from textscreen.schemas import (
    LABELS_SCHEMA,
    RECORD_SCHEMAS_BY_SPLIT,
    TABLE_SCHEMAS,
    validate_schema,
)
from textscreen.sources.storage import exists, spread, write_table

logger = logging.getLogger(__name__)


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table listed in ``schemas.TABLE_SCHEMAS``, failing on a schema mismatch."""
    return validate_schema(
        spark.read.parquet(table_path(data_dir, name)), TABLE_SCHEMAS[name], name
    )


def read_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union labeled and unlabeled records, repartitioning if needed for heavy text processing."""
    names = ("train_records", "test_records")
    return spread(union_splits(*(read_table(spark, data_dir, name) for name in names)))


def write_by_split(vectors: DataFrame, path: str) -> DataFrame:
    """Write a corpus's feature vectors partitioned by ``split`` and read them back.

    Splits are written separately because ``partitionBy`` would sort each task's rows and spill the
    vectors to disk.
    """
    for split in RECORD_SCHEMAS_BY_SPLIT:
        split_df = vectors.filter(vectors["split"] == split).drop("split")
        write_table(split_df, f"{path}/split={split}", repetitive=False)
    return (
        vectors.sparkSession.read.schema(vectors.schema)
        .parquet(path)
        .select(*vectors.columns)
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``id`` and ``judgement`` from the labeled records."""
    return read_table(spark, data_dir, "train_records").select(*LABELS_SCHEMA)


def read_stop_words(spark: SparkSession, data_dir: str) -> tuple[str, ...]:
    """Return the sorted stop words from ``data_dir``, falling back to Spark's English list."""
    if not exists(spark, table_path(data_dir, "stop_words")):
        logger.warning(
            "%s has no stop_words table; using Spark's English list", data_dir
        )
        return tuple(sorted(StopWordsRemover.loadDefaultStopWords("english")))
    words = read_table(spark, data_dir, "stop_words").select("word").dropna()
    return tuple(sorted(collect_bounded(words, "The stop list")["word"].to_pylist()))
