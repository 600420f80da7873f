"""Queries that aggregate, audit and export the score logs of previous runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from textscreen.operators.metrics import score_quantiles
from textscreen.operators.score_logs import (
    attach_labels,
    check_fold_coverage,
    average_over_folds,
    average_over_seeds,
    deduplicate_valid_scores,
)
from textscreen.plans.logged_runs import export_scores_by_seed
from textscreen.sources.storage import new_scratch_path
from textscreen.sources.tables import read_labels, read_table

REPORTED_SEEDS = (777, 778, 779)
REPORTED_PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def read_labeled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid out-of-fold scores, deduplicated and joined to their labels."""
    scores = deduplicate_valid_scores(read_table(spark, data_dir, "oof_scores"))
    return attach_labels(scores, read_labels(spark, data_dir))


LABELED_SCORES_SQL = """
SELECT DISTINCT run_id, random_state, fold, id, judgement, score
FROM oof_scores JOIN train_records USING (id)
WHERE score BETWEEN 0 AND 1 AND NOT isnan(score)
"""


def seed_mean_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average out-of-fold scores across seeds for each run and labeled record."""
    mean_scores = average_over_seeds(read_table(spark, data_dir, "oof_scores"))
    labeled_scores = attach_labels(mean_scores, read_labels(spark, data_dir))
    return labeled_scores.select("run_id", "id", "judgement", "score", "n_states")


SEED_MEAN_SCORES_SQL = f"""
SELECT run_id, id, judgement, sum(score) / count(*) AS score, count(*)::INT AS n_states
FROM ({LABELED_SCORES_SQL}) GROUP BY run_id, id, judgement
"""


def fold_mean_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average scores across folds, then across seeds, for each run and unlabeled record."""
    return average_over_folds(read_table(spark, data_dir, "test_scores"))


FOLD_MEAN_SCORES_SQL = """
SELECT run_id, id, sum(score ORDER BY random_state) / count(*) AS score,
       count(*)::INT AS n_states, sum(n)::INT AS n_scores
FROM (
    SELECT run_id, id, random_state, sum(score) / count(*) AS score, count(*) AS n
    FROM (SELECT DISTINCT * FROM test_scores WHERE score BETWEEN 0 AND 1 AND NOT isnan(score))
    GROUP BY run_id, id, random_state
) GROUP BY run_id, id
"""


def audit_oof_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each run's expected folds as complete, damaged or missing to find folds to rerun."""
    return check_fold_coverage(
        read_table(spark, data_dir, "oof_scores"),
        read_labels(spark, data_dir),
        read_table(spark, data_dir, "experiment_runs"),
    )


AUDIT_OOF_COVERAGE_SQL = """
WITH planned AS (
    SELECT run_id, random_state, unnest(range(1, n_fold + 1))::INT AS fold
    FROM (SELECT DISTINCT run_id, n_fold, unnest(random_states) AS random_state
          FROM experiment_runs)
), counted AS (
    SELECT run_id, random_state, fold, count(DISTINCT s.id) AS n_records,
           count(s.id) - count(DISTINCT s.id) AS n_repeats,
           count(DISTINCT s.id) FILTER (score IS NULL OR isnan(score) OR score NOT BETWEEN 0 AND 1)
               AS n_invalid,
           count(DISTINCT s.id) FILTER (r.id IS NULL) AS n_unknown,
           count(DISTINCT s.id) FILTER (judgement = 1) AS n_positive
    FROM planned LEFT JOIN oof_scores s USING (run_id, random_state, fold)
    LEFT JOIN train_records r ON r.id = s.id
    GROUP BY run_id, random_state, fold
)
SELECT *, CASE WHEN n_records = 0 THEN 'missing' WHEN n_invalid > 0 THEN 'damaged'
               ELSE 'complete' END AS status
FROM counted
"""


def export_oof_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each run's out-of-fold scores with one column per seed, and read the export back."""
    oof_log = read_table(spark, data_dir, "oof_scores")
    matrix = export_scores_by_seed(oof_log, new_scratch_path(spark, "oof-matrix"))
    score_columns = [f"score_{seed}" for seed in REPORTED_SEEDS]
    missing_columns = {
        name: lit(None).cast("double")
        for name in score_columns
        if name not in matrix.columns
    }
    return matrix.withColumns(missing_columns).select("run_id", "id", *score_columns)


OOF_MATRIX_SQL = """
SELECT run_id, id,
       max(valid) FILTER (random_state = 777) AS score_777,
       max(valid) FILTER (random_state = 778) AS score_778,
       max(valid) FILTER (random_state = 779) AS score_779
FROM (SELECT *, if(score BETWEEN 0 AND 1 AND NOT isnan(score), score, NULL) AS valid
      FROM oof_scores)
GROUP BY run_id, id
"""


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate score percentiles per run and class to find the threshold for a target recall."""
    keys = ["run_id", "judgement"]
    quantiles = score_quantiles(
        seed_mean_scores(spark, data_dir), keys, REPORTED_PERCENTILES
    )
    return quantiles.select(*keys, "pct", "n_records", "score")
