"""Input table schemas and the schema validation that jobs run at startup."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from textscreen.layout import COUNT_STATISTICS, FEATURE_COLUMNS, statistic_columns

Schema = Mapping[str, str]

# Placeholder that matches any of the numeric types below during schema validation.
NUMERIC_TYPE = "a number"
_NUMERIC_TYPES = ("tinyint", "smallint", "int", "bigint", "float", "double")

_COUNT_COLUMNS = statistic_columns(COUNT_STATISTICS)
FEATURE_TYPES = {
    name: "bigint" if name in _COUNT_COLUMNS else "double" for name in FEATURE_COLUMNS
}

FEATURES_SCHEMA = {"id": "bigint"} | FEATURE_TYPES
LABELS_SCHEMA = {"id": "bigint", "judgement": "int"}
TEST_RECORDS_SCHEMA = {"id": "bigint", "title": "string", "abstract": "string"}
TRAIN_RECORDS_SCHEMA = TEST_RECORDS_SCHEMA | {"judgement": "int"}
RECORD_SCHEMAS_BY_SPLIT = {"train": TRAIN_RECORDS_SCHEMA, "test": TEST_RECORDS_SCHEMA}
RECORD_FILES_SCHEMA = {
    "file_id": "bigint",
    "file_name": "string",
    "exported_at": "timestamp",
    "received_at": "timestamp",
    "csv_text": "string",
}
EXPERIMENT_RUNS_SCHEMA = {
    "run_id": "bigint",
    "exp_name": "string",
    "view_name": "string",
    "grid_idx": "int",
    "num_leaves": "int",
    "max_depth": "int",
    "learning_rate": "double",
    "min_gain_to_split": "double",
    "n_fold": "int",
    "ratio": "int",
    "random_states": "array<int>",
    "started_at": "timestamp",
}
SCORE_LOG_SCHEMA = {
    "id": "bigint",
    "run_id": "bigint",
    "random_state": "int",
    "fold": "int",
    "score": "double",
    "scored_at": "timestamp",
}
TREES_SCHEMA = {
    "view_name": "string",
    "random_state": "int",
    "fold": "int",
    "round_no": "int",
    "nodes": "array<struct<feature:string,threshold:double,missing_left:boolean,"
    "left_node:int,right_node:int,gain:double,leaf_value:double>>",
}

TABLE_SCHEMAS: Mapping[str, Schema] = {
    "train_records": TRAIN_RECORDS_SCHEMA,
    "test_records": TEST_RECORDS_SCHEMA,
    "record_files": RECORD_FILES_SCHEMA,
    "train_x": FEATURES_SCHEMA,
    "train_y": LABELS_SCHEMA,
    "test_x": FEATURES_SCHEMA,
    "submit_template": LABELS_SCHEMA,
    "experiment_runs": EXPERIMENT_RUNS_SCHEMA,
    "oof_scores": SCORE_LOG_SCHEMA,
    "test_scores": SCORE_LOG_SCHEMA,
    "saved_trees": TREES_SCHEMA,
    "encoder_vocab": {
        "token_id": "bigint",
        "piece": "string",
        "weights": "array<float>",
    },
    "stop_words": {"word": "string"},
    "embeddings": {"vec_id": "bigint", "embedding": "array<float>"},
}


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def schema_to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(
        f"{quote_identifier(name)} {data_type}" for name, data_type in schema.items()
    )


def quote_identifier(name: str) -> str:
    """Quote and escape a column name for use in Spark SQL."""
    return "`" + name.replace("`", "``") + "`"


def validate_schema(df: DataFrame, expected: Schema, table_name: str) -> DataFrame:
    """Check that ``df`` has the expected columns and types and return it. Allow extra columns."""
    actual = dict(df.dtypes)
    errors = []
    for column, data_type in expected.items():
        if column not in actual:
            errors.append(f"column {column} is absent")
        elif actual[column] not in (
            _NUMERIC_TYPES if data_type == NUMERIC_TYPE else [data_type]
        ):
            errors.append(f"column {column} is {actual[column]}, not {data_type}")
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")
    return df
