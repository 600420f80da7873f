"""Streaming jobs that process incoming records and file deliveries.

Each job stores its tables and checkpoint in one directory. No job uses a watermark, because
late-arriving files must still be processed. Replaying a batch after a restart is idempotent.
"""

import logging
from collections.abc import Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col
from pyspark.sql.streaming import DataStreamWriter

from textscreen.functions.text import build_full_cleaner, terms
from textscreen.layout import MODEL_STATISTICS, TEXT_FIELDS, statistic_columns
from textscreen.operators.cleaning import clean_fields, with_statistics
from textscreen.operators.corpus import union_splits
from textscreen.operators.deliveries import (
    RECORD_VERSIONS_SCHEMA,
    REJECTED_ROWS_SCHEMA,
    VERSION_SCHEMA,
    validate_rows,
    count_daily_outcomes,
    deduplicate_files,
    get_latest_versions,
    get_rejected_rows,
    get_valid_records,
)
from textscreen.operators.vocabulary import (
    PRUNED,
    Pruning,
    unpivot_text_fields,
    token_frequencies,
)
from textscreen.schemas import TEST_RECORDS_SCHEMA
from textscreen.session import run_concurrently
from textscreen.sources.merged_table import MergeOnReadTable, create_counter_table
from textscreen.sources.storage import cached
from textscreen.streaming.runner import create_foreach_batch_writer

logger = logging.getLogger(__name__)

# Sentinel term whose document frequency is the record count. Real terms are never empty.
_ALL_RECORDS_KEY = ""


@dataclass(frozen=True)
class RecordIngestionStream:
    """Validates deliveries, appends to ``records`` and ``quarantine`` and updates daily counts."""

    spark: SparkSession
    folder: str

    def writer(self, files: DataFrame) -> DataStreamWriter:
        """Create the writer for a stream of delivered files."""
        return create_foreach_batch_writer(files, self.folder, self.apply)

    def apply(self, files: DataFrame, batch_id: int) -> None:
        """Ingest a batch of files, skipping those processed in earlier batches.

        Redelivered files are deduplicated before the shuffle, and only file IDs are kept as state.
        """
        new_files = deduplicate_files(files).join(
            self._seen.read(), "file_id", "left_anti"
        )
        validated = validate_rows(new_files)
        changes = (
            (self.records, get_valid_records(validated)),
            (self.quarantine, get_rejected_rows(validated)),
            (self.daily_counts, count_daily_outcomes(validated)),
        )
        with cached(validated):
            logger.info("Batch %d has %d new rows", batch_id, validated.count())
            run_concurrently(
                self.spark,
                [partial(table.apply, df, batch_id) for table, df in changes],
            )
        self._seen.apply(new_files, batch_id)

    @property
    def _seen(self) -> MergeOnReadTable:
        return MergeOnReadTable(
            self.spark, f"{self.folder}/seen", {"file_id": "bigint"}
        )

    @property
    def records(self) -> MergeOnReadTable:
        """Valid rows, partitioned by split."""
        return MergeOnReadTable(
            self.spark,
            f"{self.folder}/records",
            RECORD_VERSIONS_SCHEMA,
            folders=["split"],
        )

    @property
    def quarantine(self) -> MergeOnReadTable:
        """Rejected rows, partitioned by reason."""
        path = f"{self.folder}/quarantine"
        return MergeOnReadTable(
            self.spark, path, REJECTED_ROWS_SCHEMA, folders=["reason"]
        )

    @property
    def daily_counts(self) -> MergeOnReadTable:
        """Row and file counts per export day and outcome."""
        keys = {"export_day": "date", "outcome": "string"}
        return create_counter_table(
            self.spark, f"{self.folder}/daily_counts", keys, ["n_rows", "n_files"]
        )


@dataclass(frozen=True)
class TextFeatureStream:
    """Incrementally maintains each record's cleaned text and text statistics."""

    spark: SparkSession
    folder: str
    stop_words: Collection[str]

    def writer(self, files: DataFrame) -> DataStreamWriter:
        """Create the writer for a stream of delivered files."""
        return create_foreach_batch_writer(files, self.folder, self.apply)

    def apply(self, files: DataFrame, batch_id: int) -> None:
        """Upsert features for a batch of files, ignoring versions older than the stored one."""
        records = get_latest_versions(get_valid_records(validate_rows(files)))
        cleaned = clean_fields(records, build_full_cleaner(self.stop_words))
        self.features.apply(with_statistics(cleaned, MODEL_STATISTICS), batch_id)

    @property
    def features(self) -> MergeOnReadTable:
        """One feature row per record, computed from its latest export."""
        stats_schema = dict.fromkeys(statistic_columns(MODEL_STATISTICS), "bigint")
        schema = TEST_RECORDS_SCHEMA | VERSION_SCHEMA | stats_schema
        return MergeOnReadTable(
            self.spark, f"{self.folder}/features", schema, get_latest_versions
        )


@dataclass(frozen=True)
class VocabularyStream:
    """Maintains unpruned term frequencies, so initially rare terms retain their full counts."""

    spark: SparkSession
    folder: str
    stop_words: Collection[str]

    def writer(self, train: DataFrame, test: DataFrame) -> DataStreamWriter:
        """Create the writer for streams of labeled and unlabeled records."""
        return create_foreach_batch_writer(
            union_splits(train, test), self.folder, self.apply
        )

    def apply(self, records: DataFrame, batch_id: int) -> None:
        """Update the term counts with a batch of records."""
        texts = unpivot_text_fields(
            clean_fields(records, build_full_cleaner(self.stop_words)), [], TEXT_FIELDS
        )
        tokens = array_append(terms(col("text")), _ALL_RECORDS_KEY)
        counts = token_frequencies(texts, ["field"], tokens)
        self._counts.apply(counts.withColumnRenamed("token", "term"), batch_id)

    def frequencies(self, pruning: Pruning = PRUNED) -> DataFrame:
        """Return cumulative term counts, flagging terms that pass pruning as ``in_vocabulary``."""
        counts = self._counts.read()
        is_sentinel = col("term") == _ALL_RECORDS_KEY
        n_records = counts.filter(is_sentinel).agg(F.max("df")).first()[0] or 0
        in_vocabulary = pruning.keeps(col("df"), n_records)
        return counts.filter(~is_sentinel).withColumn("in_vocabulary", in_vocabulary)

    @property
    def _counts(self) -> MergeOnReadTable:
        keys = {"field": "string", "term": "string"}
        return create_counter_table(
            self.spark, f"{self.folder}/counts", keys, ["df", "n_occurrences"]
        )
