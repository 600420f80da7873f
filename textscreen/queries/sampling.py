"""Queries that split the labeled records into folds and rebalance their classes."""

from pyspark.sql import DataFrame, SparkSession

from textscreen.operators.sampling import Folds, balance_classes
from textscreen.sources.tables import read_labels


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labeled record to one of five stratified folds, using a fixed random seed."""
    return Folds.deal(read_labels(spark, data_dir)).seats.drop("seat")


def fold_class_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return class counts, target sizes (20 negatives per positive) and feasibility per fold."""
    return Folds.deal(read_labels(spark, data_dir)).targets()


FOLD_CLASS_TARGETS_SQL = """
WITH dealt AS (
    SELECT judgement, (row_number() OVER (ORDER BY judgement) - 1) % 5 + 1 AS fold, id
    FROM train_records
), sides AS (
    SELECT fold, judgement, count(id) AS n_valid,
           (sum(count(id)) OVER (PARTITION BY judgement) - count(id))::BIGINT AS n_train
    FROM (SELECT fold::INT AS fold, unnest([0, 1]) AS judgement FROM range(1, 6) folds(fold))
    LEFT JOIN dealt USING (fold, judgement) GROUP BY fold, judgement
), targets AS (
    SELECT *, (sum(n_train * judgement) OVER (PARTITION BY fold)
               * if(judgement = 1, 1, 20))::BIGINT AS n_target
    FROM sides
)
SELECT *, n_target BETWEEN 1 AND n_train AS feasible FROM targets
"""


def undersample_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample each fold's training split with replacement, at exactly 20 negatives per positive."""
    return Folds.deal(read_labels(spark, data_dir)).draw()


def undersample_balanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the entire minority class and undersample the majority class to the same size."""
    return balance_classes(read_labels(spark, data_dir))
