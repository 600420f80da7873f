"""Queries that train and cross-validate boosted trees on the stored features."""

import os
from collections.abc import Sequence
from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from textscreen.layout import DEFAULT_VIEW
from textscreen.operators.boosting import BoostingSettings
from textscreen.operators.importance import TOP_FEATURES, importance_table
from textscreen.operators.thresholds import CONFUSION_COLUMNS, evaluate_scores
from textscreen.operators.trees import run_with_models
from textscreen.operators.voting import mark_best
from textscreen.plans.cross_validation import (
    CrossValidation,
    Trial,
    get_model_paths,
    read_oof_scores,
    read_trees,
)
from textscreen.plans.drills import PlannedStop, StoppingStore
from textscreen.plans.selection import compare_with_top_features
from textscreen.sources.artifacts import ArtifactStore
from textscreen.sources.storage import new_scratch_path, spread
from textscreen.sources.tables import read_labels, read_table

ROUND_LIMIT_ENV_VAR = "TEXTSCREEN_ROUND_LIMIT"
COMPARED_RATIOS = (1, 5, 10, 20)


def build_boosting_settings(
    round_limit: int | None = None, **overrides
) -> BoostingSettings:
    """Build settings, with ``round_limit`` defaulting to ``TEXTSCREEN_ROUND_LIMIT``, then 10,000."""
    if round_limit is None:
        round_limit = int(
            os.environ.get(ROUND_LIMIT_ENV_VAR, BoostingSettings.round_limit)
        )
    return BoostingSettings(round_limit=round_limit, **overrides)


def _build_cross_validation(
    spark: SparkSession, data_dir: str, trials: Sequence[Trial]
) -> CrossValidation:
    return CrossValidation(
        read_table(spark, data_dir, "train_x"),
        read_labels(spark, data_dir),
        trials,
        ArtifactStore(spark, new_scratch_path(spark, "models")),
    )


def train_out_of_fold(
    spark: SparkSession, data_dir: str, round_limit: int | None = None
) -> DataFrame:
    """Score each labeled record with a model trained on a rebalanced sample of the other folds."""
    models = _build_cross_validation(
        spark, data_dir, [Trial(build_boosting_settings(round_limit))]
    ).run()
    return read_oof_scores(spark, get_model_paths(models)).select(
        "id", "judgement", "fold", "score"
    )


def fit_boosted_trees(
    spark: SparkSession, data_dir: str, round_limit: int | None = None
) -> DataFrame:
    """Train on folds 2 to 5 without resampling, validate on fold 1 and return the learning curve."""
    trial = Trial(build_boosting_settings(round_limit), ratio=None)
    curve = _build_cross_validation(spark, data_dir, [trial]).learning_curve(
        trial, fold=1
    )
    return curve.withColumn("round_limit", lit(trial.settings.round_limit))


def resume_fold_training(
    spark: SparkSession, data_dir: str, round_limit: int | None = None
) -> DataFrame:
    """Interrupt and resume training to show that saved models are reused and score identically.

    Attempt 1 is interrupted while writing fold 3. Attempt 2 shares only the artifact store with it.
    """
    job = _build_cross_validation(
        spark, data_dir, [Trial(build_boosting_settings(round_limit))]
    )
    with suppress(PlannedStop):
        failing_store = StoppingStore(spark, job.store.root, stop_at="fold-3")
        replace(job, store=failing_store).run(folds=[1, 2, 3])
    models = job.run()
    reloaded_scores = run_with_models(
        read_trees(spark, get_model_paths(models)),
        lambda loaded_models: loaded_models.model_scores(
            spread(loaded_models.pack(job.features))
        ),
    ).selectExpr("id", "fold", "score AS reloaded_score")
    is_reused = col("fold").isin(
        [model.fold for model in models if model.artifact.reused]
    )
    return (
        read_oof_scores(spark, get_model_paths(models))
        .join(reloaded_scores, ["id", "fold"])
        .withColumn("attempt", when(is_reused, 1).otherwise(2))
        .select("id", "judgement", "fold", "attempt", "score", "reloaded_score")
    )


def compare_sampling_ratios(
    spark: SparkSession, data_dir: str, round_limit: int | None = None
) -> DataFrame:
    """Cross-validate 1, 5, 10 and 20 negatives per positive on the same folds and flag the best."""
    trials = [
        Trial(build_boosting_settings(round_limit), ratio=ratio)
        for ratio in COMPARED_RATIOS
    ]
    job = _build_cross_validation(spark, data_dir, trials)
    metrics = evaluate_scores(
        read_oof_scores(spark, get_model_paths(job.run())), ["view_name", "ratio"]
    )
    n_draws = coalesce(*(when(col("ratio") == t.ratio, job.n_draws(t)) for t in trials))
    return (
        mark_best(metrics, ["view_name"], "ratio")
        .withColumn("n_draws", n_draws.cast("bigint"))
        .selectExpr(
            "ratio",
            "tp + fp + fn + tn AS n_examples",
            "tp + fn AS n_positive",
            "n_draws",
            "threshold",
            *CONFUSION_COLUMNS,
            "fbeta AS f7",
            "auc",
            "is_best",
        )
    )


def train_feature_importance(
    spark: SparkSession, data_dir: str, round_limit: int | None = None
) -> DataFrame:
    """Fit a model per fold without resampling, and rank the features by their total split gain."""
    trial = Trial(build_boosting_settings(round_limit), ratio=None)
    models = _build_cross_validation(spark, data_dir, [trial]).run()
    importance = importance_table(
        read_trees(spark, get_model_paths(models)), [DEFAULT_VIEW]
    )
    return importance.select(
        "feature", "fold", "gain", "total_gain", "feature_rank", "in_top"
    )


def retrain_on_top_features(
    spark: SparkSession, data_dir: str, round_limit: int | None = None
) -> DataFrame:
    """Retrain each fold on the top 50 features and compare with training on all features."""
    job = _build_cross_validation(
        spark, data_dir, [Trial(build_boosting_settings(round_limit), view_name="all")]
    )
    return compare_with_top_features(job, TOP_FEATURES)
