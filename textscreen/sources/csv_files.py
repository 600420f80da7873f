"""CSV readers and writers for experiments. A path may be a file or a directory of part files.

All files follow RFC 4180: quotes inside a field are doubled, and backslashes are literal.
"""

import csv
import math
from collections.abc import Iterable, Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
)

from textscreen.layout import TEXT_FIELDS
from textscreen.operators.ranking import add_row_numbers
from textscreen.schemas import (
    LABELS_SCHEMA,
    RECORD_SCHEMAS_BY_SPLIT,
    Schema,
    SchemaError,
    schema_to_ddl,
    validate_schema,
)
from textscreen.sources.storage import get_size_bytes, write_table

# Text field values that are treated as null.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null")
ROW_INDEX_COLUMN = "row_idx"
# Target CSV input size per partition, so imported records can be processed in parallel.
IMPORT_PARTITION_BYTES = 64 << 20

_CSV_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def write_csv(
    df: DataFrame,
    path: str,
    *,
    header: bool = True,
    folders: Sequence[str] = (),
    append: bool = False,
) -> None:
    """Write ``df`` to a new directory, or ``append`` to an existing one; never overwrite.

    Output is partitioned by the ``folders`` columns. Sort order is preserved when the part
    files are read in filename order.
    """
    writer = df.write.options(**_CSV_OPTIONS, header=header).partitionBy(*folders)
    writer.mode("append" if append else "errorifexists").csv(path)


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: Schema | None,
    *,
    header: bool = True,
    multi_line: bool = False,
    check_header: bool = True,
) -> DataFrame:
    """Read CSV, failing if a row or header doesn't match ``schema``; ``None`` infers the schema.

    Enable ``multi_line`` only if fields can contain line breaks: it makes files unsplittable.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS,
        header=header,
        multiLine=multi_line,
        mode="FAILFAST",
        enforceSchema=not check_header,
        inferSchema=schema is None,
    )
    return (reader if schema is None else reader.schema(schema_to_ddl(schema))).csv(
        path
    )


def normalize_null_tokens(text_col: Column) -> Column:
    """Replace values in ``NULL_TOKENS`` with null, leaving other text unchanged."""
    return when(~text_col.isin(*NULL_TOKENS), text_col)


def write_records(records_df: DataFrame, path: str, split: str) -> None:
    """Write labeled (``train``) or unlabeled (``test``) records as CSV with a header."""
    schema = RECORD_SCHEMAS_BY_SPLIT[split]
    write_csv(
        validate_schema(records_df, schema, f"{split} records").select(*schema), path
    )


def group_files_by_header(
    spark: SparkSession, path: str
) -> dict[tuple[str, ...], list[str]]:
    """Group the files at ``path`` by header; raise ``SchemaError`` if no file has one."""
    lines_df = spark.read.text(path).filter(
        "_metadata.file_block_start = 0 AND value != ''"
    )
    indexed_df = lines_df.selectExpr(
        "_metadata.file_path", "value", "monotonically_increasing_id() n"
    )
    files_by_header: dict[tuple[str, ...], list[str]] = {}
    for file_path, header_line in sorted(
        indexed_df.groupBy("file_path").agg(min_by("value", "n")).collect()
    ):
        files_by_header.setdefault(tuple(next(csv.reader([header_line]))), []).append(
            unquote(file_path)
        )
    if not files_by_header:
        raise SchemaError(f"{path} has no header")
    return files_by_header


def read_records(spark: SparkSession, path: str, split: str) -> DataFrame:
    """Read labeled (``train``) or unlabeled (``test``) records, normalizing only null tokens.

    Columns are resolved by name from each file's header; extra columns are ignored. Text may
    contain line breaks, so each file is read by a single task; ``import_records`` repartitions
    to restore parallelism.
    """
    return _read_records_by_header(spark, path, RECORD_SCHEMAS_BY_SPLIT[split]).drop(
        "ignored_columns"
    )


def import_records(
    spark: SparkSession, path: str, split: str, table_path: str
) -> DataFrame:
    """Repartition CSV records and write them as Parquet, with each file's ``ignored_columns``."""
    records_df = _read_records_by_header(spark, path, RECORD_SCHEMAS_BY_SPLIT[split])
    num_partitions = math.ceil(get_size_bytes(spark, path) / IMPORT_PARTITION_BYTES)
    num_partitions = max(num_partitions, spark.sparkContext.defaultParallelism)
    return write_table(records_df.repartition(num_partitions), table_path)


def _read_records_by_header(
    spark: SparkSession, path: str, schema: Schema
) -> DataFrame:
    record_dfs = []
    for header, files in group_files_by_header(spark, path).items():
        for name in schema:
            if header.count(name) != 1:
                match_count = header.count(name) or "no"
                raise SchemaError(
                    f"{files[0]} has {match_count} columns named {name}; it needs one"
                )
        positional_schema = {
            f"_{index}": schema.get(name, "string") for index, name in enumerate(header)
        }
        raw_df = read_csv(
            spark, files, positional_schema, multi_line=True, check_header=False
        )
        ignored_columns = lit([name for name in header if name not in schema]).cast(
            "array<string>"
        )
        matches = (col(f"_{header.index(name)}").alias(name) for name in schema)
        record_dfs.append(
            raw_df.select(*matches, ignored_columns.alias("ignored_columns"))
        )
    records_df = reduce(DataFrame.union, record_dfs)
    return records_df.withColumns(
        {field: normalize_null_tokens(col(field)) for field in TEXT_FIELDS}
    )


def write_submission(
    predictions_df: DataFrame, path: str, folders: Sequence[str] = (), order: str = "id"
) -> None:
    """Write ``id,judgement`` without a header, sorted by the column named by ``order``."""
    sorted_df = predictions_df.orderBy(*folders, order).select(*folders, *LABELS_SCHEMA)
    write_csv(sorted_df, path, header=False, folders=folders)


def read_submission(spark: SparkSession, path: str) -> DataFrame:
    """Read a submission or its template: ``id,judgement`` without a header."""
    return read_csv(spark, path, LABELS_SCHEMA, header=False)


def with_row_index(df: DataFrame) -> DataFrame:
    """Add a zero-based ``row_idx`` in file order; ``df`` must come directly from a CSV reader."""
    sort_key = struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
    )
    keyed_df = df.select("*", sort_key.alias("_place"))
    return add_row_numbers(keyed_df, [], ["_place"], ROW_INDEX_COLUMN).drop("_place")


def deduplicate_column_names(names: Iterable[str]) -> list[str]:
    """Suffix duplicates (``x, x, x`` becomes ``x, x_1, x_2``), avoiding name collisions."""
    names = list(names)
    original_names, unique_names = set(names), {}
    for name in names:
        candidate, suffix = name, 0
        while candidate in unique_names or (suffix and candidate in original_names):
            suffix += 1
            candidate = f"{name}_{suffix}"
        unique_names[candidate] = None
    return list(unique_names)


def read_numeric_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a feature or label file whose first column is its key.

    An unnamed key is a row index and becomes ``row_idx``. Duplicate column names are suffixed.
    ``judgement`` is read as an integer and every other non-key column as a double. All part files
    must have the same header.
    """
    files_by_header = group_files_by_header(spark, path)
    if len(files_by_header) > 1:
        example_files = " and ".join(files[0] for files in files_by_header.values())
        raise SchemaError(
            f"The parts of {path} differ in their headers: {example_files}"
        )
    ((key_col, *value_cols),) = files_by_header
    key_col, *value_cols = deduplicate_column_names(
        [key_col or ROW_INDEX_COLUMN, *value_cols]
    )
    schema = {key_col: "bigint"} | {
        name: LABELS_SCHEMA.get(name, "double") for name in value_cols
    }
    return read_csv(spark, path, schema, check_header=False)
