"""Combine labeled and unlabeled records into one corpus table with a ``split`` column."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from textscreen.schemas import RECORD_SCHEMAS_BY_SPLIT, validate_schema


def validate_and_tag_split(records: DataFrame, split: str) -> DataFrame:
    """Validate ``records`` against the split's schema and add the ``split`` column."""
    schema = RECORD_SCHEMAS_BY_SPLIT[split]
    validate_schema(records, schema, f"{split} records")
    return records.select(lit(split).alias("split"), *schema)


def union_splits(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union the train and test records. Unlabeled records have a null ``judgement``."""
    return validate_and_tag_split(train, "train").unionByName(
        validate_and_tag_split(test, "test"), allowMissingColumns=True
    )


def separate_splits(features: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split a corpus feature table into train features, train labels and test features."""
    train, test = (
        features.filter(col("split") == split) for split in ("train", "test")
    )
    return (
        train.drop("split", "judgement"),
        train.select("id", "judgement"),
        test.drop("split", "judgement"),
    )
