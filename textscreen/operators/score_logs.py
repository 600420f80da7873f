"""Aggregate raw score logs to one score per record, dropping retry duplicates and failed scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from textscreen.functions.scores import is_probability, mean_of_state_means
from textscreen.operators.lookups import broadcast_if_small

RUN_KEY = ("run_id",)


def deduplicate_valid_scores(
    score_log: DataFrame, keys: Sequence[str] = RUN_KEY
) -> DataFrame:
    """Return distinct valid rows of ``keys``, ``random_state``, ``fold``, ``id`` and ``score``."""
    valid_scores = score_log.filter(is_probability(col("score")))
    return valid_scores.select(*keys, "random_state", "fold", "id", "score").distinct()


def attach_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``judgement`` by joining on ``id``, dropping unlabelled rows."""
    return df.join(broadcast_if_small(labels.select("id", "judgement").dropna()), "id")


def average_over_seeds(
    score_log: DataFrame, keys: Sequence[str] = RUN_KEY
) -> DataFrame:
    """Average each record's valid out-of-fold scores over its ``n_states`` seeds."""
    return average_over_folds(score_log.withColumn("fold", lit(0)), keys).drop(
        "n_scores"
    )


def average_over_folds(
    score_log: DataFrame, keys: Sequence[str] = RUN_KEY
) -> DataFrame:
    """Average each record's valid fold scores per seed, then across seeds with equal weight.

    A single shuffle deduplicates and collects each record's scores, one per fold model. Scores
    are summed in model order, regardless of what else is in the log. A record's rows are scattered
    across the log, so map-side aggregation would not reduce the shuffle.
    """
    sorted_scores = sort_array(collect_set(struct("random_state", "fold", "score")))
    valid_scores = score_log.filter(is_probability(col("score")))
    grouped = valid_scores.repartition(*keys, "id").groupBy(*keys, "id")
    return grouped.agg(sorted_scores.alias("each")).select(
        *keys,
        "id",
        mean_of_state_means(col("each")).alias("score"),
        size(array_distinct("each.random_state")).alias("n_states"),
        size("each").alias("n_scores"),
    )


def pivot_scores_by_seed(
    score_log: DataFrame, seeds: Sequence[int], keys: Sequence[str] = RUN_KEY
) -> DataFrame:
    """Pivot to one row per record, with each seed's valid score in a ``score_<seed>`` column."""
    score = when(is_probability(col("score")), col("score"))
    columns = [
        F.max(when(col("random_state") == seed, score)).alias(f"score_{seed}")
        for seed in seeds
    ]
    return (
        score_log.groupBy(*keys, "id").agg(*columns)
        if columns
        else score_log.select(*keys, "id").distinct()
    )


def check_fold_coverage(
    score_log: DataFrame, labels: DataFrame, runs: DataFrame
) -> DataFrame:
    """Report logged record counts and a completeness status for each fold expected by ``runs``."""
    fold_key = ["run_id", "random_state", "fold"]
    expected_folds = (
        runs.filter(col("n_fold") >= 1)
        .withColumn("random_state", explode(array_distinct("random_states")))
        .select(
            "run_id", "random_state", explode(sequence(lit(1), "n_fold")).alias("fold")
        )
    )
    is_invalid = ~coalesce(is_probability(col("score")), lit(False))
    counts = {
        "n_records": F.count("*"),
        "n_repeats": F.sum(col("n_rows") - 1),
        "n_invalid": count_if("invalid"),
        "n_unknown": count_if(col("judgement").isNull()),
        "n_positive": count_if(col("judgement") == 1),
    }
    fold_stats = (
        score_log.groupBy(*fold_key, "id")
        .agg(F.count("*").alias("n_rows"), bool_or(is_invalid).alias("invalid"))
        .join(labels, "id", "left")
        .groupBy(*fold_key)
        .agg(*(count.alias(name) for name, count in counts.items()))
    )
    status = (
        when(col("n_records") == 0, "missing")
        .when(col("n_invalid") > 0, "damaged")
        .otherwise("complete")
    )
    coverage = expected_folds.join(fold_stats, fold_key, "left").fillna(0, list(counts))
    return coverage.withColumn("status", status)
