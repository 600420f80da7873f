"""Ingest CSV record files: validate rows, quarantine invalid ones and upsert the rest."""

from pyspark.sql import DataFrame, SparkSession

from textscreen.operators.deliveries import (
    RECORD_VERSIONS_SCHEMA,
    validate_rows,
    deduplicate_files,
    get_latest_versions,
    get_rejected_rows,
    get_valid_records,
)
from textscreen.session import run_concurrently
from textscreen.sources.merged_table import MergeOnReadTable
from textscreen.sources.storage import materialize, write_table


def ingest(files: DataFrame, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write valid rows partitioned by split and rejected rows by reason; return both tables."""
    validated_df = materialize(validate_rows(deduplicate_files(files)))
    records, rejected = run_concurrently(
        files.sparkSession,
        [
            lambda: write_table(
                get_valid_records(validated_df), f"{output_dir}/records", "split"
            ),
            lambda: quarantine(validated_df, f"{output_dir}/quarantine"),
        ],
    )
    return records, rejected


def quarantine(validated_df: DataFrame, path: str) -> DataFrame:
    """Write rejected rows with all their fields, partitioned by reason, and return the table."""
    return write_table(get_rejected_rows(validated_df), path, "reason")


def get_current_records_table(spark: SparkSession, path: str) -> MergeOnReadTable:
    """Return the table holding the latest exported version of each ingested record."""
    return MergeOnReadTable(spark, path, RECORD_VERSIONS_SCHEMA, get_latest_versions)


def upsert_deliveries(table: MergeOnReadTable, files: DataFrame, batch_id: int) -> None:
    """Upsert the valid records in ``files``. Older versions never replace newer ones."""
    table.apply(get_latest_versions(get_valid_records(validate_rows(files))), batch_id)
