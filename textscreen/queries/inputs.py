"""Queries that ingest, export and validate an experiment's input records and features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_micros

from textscreen.layout import FEATURE_COLUMNS
from textscreen.operators.alignment import profile_tables, find_unmatched_ids
from textscreen.operators.arrivals import split_by_arrival
from textscreen.operators.corpus import union_splits
from textscreen.operators.deliveries import validate_rows, deduplicate_files
from textscreen.plans.ingestion import (
    get_current_records_table,
    ingest,
    upsert_deliveries,
    quarantine,
)
from textscreen.queries.text import CORPUS_SQL
from textscreen.schemas import RECORD_SCHEMAS_BY_SPLIT, TABLE_SCHEMAS
from textscreen.sources.csv_files import (
    read_records,
    read_submission,
    with_row_index,
    write_records,
    write_submission,
)
from textscreen.sources.storage import new_scratch_path, spread
from textscreen.sources.tables import read_table

INPUT_TABLES = ("train_records", "test_records", "train_x", "test_x", "submit_template")
# Pairs of tables that should contain the same ids.
ALIGNED_PAIRS = (
    ("train_records", "train_x"),
    ("test_records", "test_x"),
    ("submit_template", "test_x"),
)
MERGE_BATCHES = 3


def _normalize_nulls_sql(expr: str) -> str:
    return f"if({expr} IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null'), NULL, {expr})"


VALIDATED_ROWS_SQL = r"""
WITH lined AS (
    SELECT DISTINCT file_id, file_name, exported_at,
           regexp_extract_all(regexp_replace(csv_text, '^\x{feff}', ''), '(?:"[^"]*"|[^"\r\n])+')
               AS lines
    FROM record_files
), parsed AS (
    SELECT file_id, file_name, exported_at, list_transform(lines, lambda line: list_transform(
               regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1),
               lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
           )) AS lines
    FROM lined
), numbered AS (
    SELECT file_id, file_name, exported_at, len(lines[1]) AS width,
           CASE lines[1] WHEN ['id', 'title', 'abstract', 'judgement'] THEN 'train'
                         WHEN ['id', 'title', 'abstract'] THEN 'test' END AS split,
           unnest(range(1, len(lines)))::INT AS row_no, unnest(lines[2:]) AS fields
    FROM parsed
)
SELECT *, CASE WHEN split IS NULL THEN 'header' WHEN len(fields) <> width THEN 'field_count'
               WHEN NOT regexp_full_match(fields[1], '[0-9]{1,18}') THEN 'id'
               WHEN split = 'train' AND fields[4] NOT IN ('0', '1') THEN 'judgement' END AS reason
FROM numbered
"""


def ingest_record_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the valid rows of all input files as typed records, and quarantine the rest."""
    files = read_table(spark, data_dir, "record_files")
    records, _ = ingest(files, new_scratch_path(spark, "ingest"))
    return records.drop("exported_at")


INGEST_RECORD_FILES_SQL = f"""
SELECT file_id, row_no, split, try_cast(fields[1] AS BIGINT) AS id,
       {_normalize_nulls_sql("fields[2]")} AS title, {_normalize_nulls_sql("fields[3]")} AS abstract,
       try_cast(fields[4] AS INT) AS judgement
FROM ({VALIDATED_ROWS_SQL}) WHERE reason IS NULL
"""


def quarantine_record_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows that fail schema validation, with a reason so they can be fixed upstream."""
    validated_df = validate_rows(
        deduplicate_files(read_table(spark, data_dir, "record_files"))
    )
    return quarantine(validated_df, new_scratch_path(spark, "quarantine")).drop(
        "fields"
    )


QUARANTINE_RECORD_ROWS_SQL = f"""
SELECT file_id, row_no, file_name, reason, len(fields)::INT AS n_fields, fields[1] AS raw_id
FROM ({VALIDATED_ROWS_SQL}) WHERE reason IS NOT NULL
"""


def upsert_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the input files into the current records table, in batches ordered by arrival time.

    The last batch is replayed to simulate a scheduler retry after a missed acknowledgement.
    """
    files = read_table(spark, data_dir, "record_files")
    table = get_current_records_table(spark, new_scratch_path(spark, "current-records"))
    batches = split_by_arrival(files, unix_micros("received_at"), MERGE_BATCHES)
    for batch_id, batch in enumerate([*batches, batches[-1]]):
        upsert_deliveries(table, spread(batch), batch_id)
    return table.read().select(
        "id", "split", "title", "abstract", "judgement", "file_id", "exported_at"
    )


UPSERT_RECORDS_SQL = f"""
SELECT id, split, title, abstract, judgement, file_id, exported_at
FROM ({INGEST_RECORD_FILES_SQL})
JOIN (SELECT DISTINCT file_id, exported_at FROM record_files) USING (file_id)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY exported_at DESC, file_id DESC, row_no DESC) = 1
"""


def record_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the records through an experiment's train and test CSV files."""
    output_dir = new_scratch_path(spark, "record-csv")
    split_dfs = []
    for split in RECORD_SCHEMAS_BY_SPLIT:
        table_name = f"{split}_records"
        path = f"{output_dir}/{split}.csv"
        write_records(spread(read_table(spark, data_dir, table_name)), path, split)
        split_dfs.append(read_records(spark, path, split))
    return union_splits(*split_dfs)


RECORD_CSV_ROUNDTRIP_SQL = f"""
SELECT split, id, {_normalize_nulls_sql("title")} AS title, {_normalize_nulls_sql("abstract")} AS abstract, judgement
FROM ({CORPUS_SQL})
"""


def submission_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the template in the submission format, and read it back with a row index."""
    path = new_scratch_path(spark, "submission")
    write_submission(read_table(spark, data_dir, "submit_template"), path)
    return with_row_index(read_submission(spark, path))


SUBMISSION_CSV_ROUNDTRIP_SQL = """
SELECT id, judgement, row_number() OVER (ORDER BY id) - 1 AS row_idx FROM submit_template
"""


def dataset_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the size and completeness of the five input tables; raise on a schema mismatch."""
    return profile_tables(
        {name: read_table(spark, data_dir, name) for name in INPUT_TABLES}
    )


def _profile_table_sql(table: str) -> str:
    missing_flags = ", ".join(
        (
            f"coalesce(isnan({column}), true)"
            if column in FEATURE_COLUMNS
            else f"{column} IS NULL"
        )
        for column in TABLE_SCHEMAS[table]
    )
    return f"""
    SELECT '{table}' AS table_name, count(*) AS n_rows, {len(TABLE_SCHEMAS[table])} AS n_columns,
           coalesce(sum(n), 0)::BIGINT AS n_missing_cells,
           count(*) FILTER (n > 0) AS n_incomplete_rows
    FROM (SELECT list_sum([{missing_flags}]::INT[]) AS n FROM {table})
    """


DATASET_SHAPES_SQL = "UNION ALL".join(map(_profile_table_sql, INPUT_TABLES))


def check_id_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unmatched ids between the records, the feature tables and the submission template."""
    tables = {name: read_table(spark, data_dir, name) for name in INPUT_TABLES}
    return find_unmatched_ids(tables, ALIGNED_PAIRS)


CHECK_ID_ALIGNMENT_SQL = " UNION ALL ".join(
    f"SELECT '{left}' AS present_in, '{right}' AS missing_from, id "
    f"FROM {left} ANTI JOIN {right} USING (id)"
    for pair in ALIGNED_PAIRS
    for left, right in (pair, pair[::-1])
)
