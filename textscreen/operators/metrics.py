"""Classification metrics and score quantiles, grouped by ``keys``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    percentile_approx,
    struct,
    try_divide,
)

from textscreen.functions.scores import BETA
from textscreen.operators.thresholds import with_fbeta

# Maps each confusion matrix cell to its (judgement, prediction) pair.
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}


def confusion_counts(prediction: Column) -> list[Column]:
    """Count ``tp``, ``fp``, ``fn`` and ``tn`` for a binary prediction against ``judgement``."""
    return [
        count_if((col("judgement") == actual) & (prediction == predicted)).alias(name)
        for name, (actual, predicted) in CONFUSION_CELLS.items()
    ]


def evaluate_predictions(
    df: DataFrame, keys: Sequence[str], prediction: Column, beta: float = BETA
) -> DataFrame:
    """Compute confusion counts and ``fbeta`` per group for existing binary predictions."""
    return with_fbeta(df.groupBy(*keys).agg(*confusion_counts(prediction)), beta)


def unpivot_confusion_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot confusion counts to one row per cell, with ``rate`` normalized by true class."""
    class_size = {1: col("tp") + col("fn"), 0: col("fp") + col("tn")}
    cells = [
        struct(
            lit(actual).alias("judgement"),
            lit(predicted).alias("prediction"),
            col(name).alias("n"),
            coalesce(try_divide(name, class_size[actual]), lit(0.0)).alias("rate"),
        )
        for name, (actual, predicted) in CONFUSION_CELLS.items()
    ]
    return counts.select(*keys, inline(array(*cells)))


def score_quantiles(
    scores: DataFrame,
    keys: Sequence[str],
    percentiles: Sequence[int],
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate ``score`` percentiles with a mergeable sketch, accurate to ``rank_error``."""
    quantiles = percentile_approx(
        "score", [pct / 100 for pct in percentiles], round(1 / rank_error)
    )
    return (
        scores.groupBy(*keys)
        .agg(count("*").alias("n_records"), quantiles.alias("score"))
        .withColumn("pct", lit(list(percentiles)))
        .select(*keys, "n_records", inline(arrays_zip("pct", "score")))
    )
