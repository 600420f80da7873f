"""Parse delivered CSV files, stored one per row, which may be late, duplicated or malformed.

Spark's CSV reader can't number the rows of such a file or count a row's fields, so the text is
parsed with regular expressions. All their quantifiers are possessive, which keeps matching time
linear and stack depth constant for fields of any length.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    date_from_unix_date,
    desc,
    explode,
    floor,
    get,
    length,
    lit,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    replace,
    row_number,
    substr,
    transform,
    unix_seconds,
    when,
)

from textscreen.schemas import RECORD_SCHEMAS_BY_SPLIT, TRAIN_RECORDS_SCHEMA
from textscreen.sources.csv_files import normalize_null_tokens

_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"
_ROW = rf"(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# A record's current version is the one that sorts last by these columns.
VERSION_SCHEMA = {"exported_at": "timestamp", "file_id": "bigint", "row_no": "int"}
RECORD_VERSIONS_SCHEMA = VERSION_SCHEMA | {"split": "string"} | TRAIN_RECORDS_SCHEMA
REJECTED_ROWS_SCHEMA = {
    "file_id": "bigint",
    "row_no": "int",
    "file_name": "string",
    "reason": "string",
    "n_fields": "int",
    "raw_id": "string",
    "fields": "array<string>",
}


def _unquote(field: Column) -> Column:
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    is_quoted = field.startswith('"') & field.endswith('"') & (octet_length(field) > 1)
    return when(is_quoted, unescaped).otherwise(field)


def _fields(row: Column) -> Column:
    raw_fields = regexp_extract_all(concat(row, lit(",")), lit(f"({_FIELD}),"), 1)
    return transform(raw_fields, _unquote)


def deduplicate_files(files: DataFrame) -> DataFrame:
    """Deduplicate delivered files by ``file_id``. Also supports streaming DataFrames."""
    return files.dropDuplicates(["file_id"])


def validate_rows(files: DataFrame) -> DataFrame:
    """Parse and validate each file's data rows, adding 1-based ``row_no``, ``fields`` and ``split``.

    ``reason`` is null for a valid row. Otherwise, it names the first failed check: ``header``,
    ``field_count``, ``id`` or ``judgement``.
    """
    metadata_cols = [name for name in files.columns if name != "csv_text"]
    text = col("csv_text")
    text = when(text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)
    with_lines = files.select(
        *metadata_cols, regexp_extract_all(text, lit(_ROW), 0).alias("lines")
    )

    header = _fields(get("lines", 0))
    split = coalesce(
        *(
            when(header == lit(list(schema)), name)
            for name, schema in RECORD_SCHEMAS_BY_SPLIT.items()
        )
    )
    # Exploding a single-element array stops later filters from reparsing the row for each check.
    fields = explode(array(_fields(col("line"))))
    rows = (
        with_lines.withColumn("split", split)
        .select(
            *metadata_cols, "split", posexplode_outer("lines").alias("row_no", "line")
        )
        .filter(col("row_no") > 0)
        .select(*metadata_cols, "split", "row_no", fields.alias("fields"))
    )
    expected_field_count = coalesce(
        *(
            when(col("split") == name, len(schema))
            for name, schema in RECORD_SCHEMAS_BY_SPLIT.items()
        )
    )
    reason = (
        when(col("split").isNull(), "header")
        .when(array_size("fields") != expected_field_count, "field_count")
        .when(~get("fields", 0).rlike(r"\A[0-9]{1,18}\z"), "id")
        .when(~get("fields", 3).isin("0", "1"), "judgement")
    )
    return rows.withColumn("reason", reason)


def get_valid_records(validated: DataFrame) -> DataFrame:
    """Return valid rows from ``validate_rows`` as typed records with ``VERSION_SCHEMA`` columns."""
    return validated.filter(col("reason").isNull()).select(
        *VERSION_SCHEMA,
        "split",
        get("fields", 0).try_cast("bigint").alias("id"),
        normalize_null_tokens(get("fields", 1)).alias("title"),
        normalize_null_tokens(get("fields", 2)).alias("abstract"),
        get("fields", 3).try_cast("int").alias("judgement"),
    )


def get_rejected_rows(validated: DataFrame) -> DataFrame:
    """Return invalid rows from ``validate_rows``, with diagnostics for fixing them upstream."""
    diagnostics = {"n_fields": array_size("fields"), "raw_id": get("fields", 0)}
    return (
        validated.filter(col("reason").isNotNull())
        .withColumns(diagnostics)
        .select(*REJECTED_ROWS_SCHEMA)
    )


def count_daily_outcomes(validated: DataFrame) -> DataFrame:
    """Count rows and files per UTC ``export_day`` and ``outcome`` (split or rejection reason)."""
    epoch_days = floor(unix_seconds("exported_at") / (24 * 60 * 60)).cast("int")
    return validated.groupBy(
        date_from_unix_date(epoch_days).alias("export_day"),
        coalesce("reason", "split").alias("outcome"),
    ).agg(count("*").alias("n_rows"), count_distinct("file_id").alias("n_files"))


def get_latest_versions(records: DataFrame) -> DataFrame:
    """Return the latest version of each ``id`` by export time, then file id, then row number.

    Spark also applies the rank limit before the shuffle, so a skewed id shuffles one row per task.
    """
    latest_first = Window.partitionBy("id").orderBy(*map(desc, VERSION_SCHEMA))
    ranked = records.withColumn("_age", row_number().over(latest_first))
    return ranked.filter(col("_age") == 1).drop("_age")
