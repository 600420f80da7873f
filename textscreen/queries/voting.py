"""Queries for model selection, ensemble voting and submissions from logged experiments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, percentile_approx, unix_micros

from textscreen.layout import VIEWS
from textscreen.operators.thresholds import CONFUSION_COLUMNS
from textscreen.operators.voting import (
    compute_miss_rates,
    rank_review_queue,
    tally_votes,
    pivot_votes,
)
from textscreen.plans.logged_runs import LoggedRuns
from textscreen.queries.score_logs import FOLD_MEAN_SCORES_SQL, SEED_MEAN_SCORES_SQL
from textscreen.queries.thresholds import (
    BEST_THRESHOLD_SQL,
    F7_SQL,
    confusion_counts_sql,
)
from textscreen.sources.csv_files import write_csv
from textscreen.sources.ledger import append_to_ledger, read_ledger
from textscreen.sources.storage import materialize, new_scratch_path
from textscreen.sources.tables import read_labels, read_table

EXPERIMENT_RECORD_KEY = ("exp_name", "id")


def _read_logged_runs(spark: SparkSession, data_dir: str) -> LoggedRuns:
    return LoggedRuns(
        runs=read_table(spark, data_dir, "experiment_runs"),
        oof_log=read_table(spark, data_dir, "oof_scores"),
        labels=read_labels(spark, data_dir),
    )


def _get_unlabeled_votes(
    spark: SparkSession, data_dir: str, gated: bool = True
) -> DataFrame:
    test_log = read_table(spark, data_dir, "test_scores")
    return _read_logged_runs(spark, data_dir).unjudged_votes(test_log, gated)


def best_grid_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best grid point per experiment and view, flagging those with F7 >= 0.83."""
    return _read_logged_runs(spark, data_dir).winners.selectExpr(
        "exp_name",
        "view_name",
        "n_points",
        "run_id",
        "grid_idx",
        "num_leaves",
        "max_depth",
        "learning_rate",
        "min_gain_to_split",
        "threshold",
        "fbeta AS f7",
        "kept",
    )


BEST_GRID_POINT_SQL = f"""
SELECT exp_name, view_name, (count(*) OVER (PARTITION BY exp_name, view_name))::INT AS n_points,
       run_id, grid_idx, num_leaves, max_depth, learning_rate, min_gain_to_split, threshold, f7,
       f7 >= 0.83 AS kept
FROM ({BEST_THRESHOLD_SQL}) JOIN experiment_runs USING (run_id)
QUALIFY row_number() OVER (PARTITION BY exp_name, view_name ORDER BY f7 DESC, grid_idx) = 1
"""
UNLABELED_VOTES_SQL = f"""
SELECT exp_name, view_name, kept, id, score, (score >= threshold)::INT AS vote
FROM ({FOLD_MEAN_SCORES_SQL}) JOIN ({BEST_GRID_POINT_SQL}) USING (run_id)
"""
LABELED_VOTES_SQL = f"""
SELECT exp_name, id, judgement, score, (score >= threshold)::INT AS vote
FROM ({SEED_MEAN_SCORES_SQL}) JOIN ({BEST_GRID_POINT_SQL}) USING (run_id) WHERE kept
"""


def view_prediction_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each experiment's 0/1 predictions, one column per view, ignoring the F7 cutoff."""
    votes = _get_unlabeled_votes(spark, data_dir, gated=False)
    matrix = materialize(pivot_votes(votes, EXPERIMENT_RECORD_KEY, VIEWS))
    write_csv(matrix, new_scratch_path(spark, "predictions"), folders=["exp_name"])
    return matrix


VIEW_PREDICTION_MATRIX_SQL = f"""
SELECT exp_name, id,
       {", ".join(f"max(vote) FILTER (view_name = '{view}') AS pred_{view}" for view in VIEWS)}
FROM ({UNLABELED_VOTES_SQL}) GROUP BY exp_name, id
"""


def majority_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the majority-vote prediction and vote counts per experiment and unlabeled record."""
    vote_counts = tally_votes(
        _get_unlabeled_votes(spark, data_dir), EXPERIMENT_RECORD_KEY
    )
    return vote_counts.selectExpr(
        *EXPERIMENT_RECORD_KEY, "n_votes", "n_yes", "decision AS judgement"
    )


MAJORITY_VOTE_SQL = f"""
SELECT exp_name, id, count(*)::INT AS n_votes, sum(vote)::INT AS n_yes,
       (avg(vote) > 0.5)::INT AS judgement
FROM ({UNLABELED_VOTES_SQL}) WHERE kept GROUP BY exp_name, id
"""


def submit_from_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a submission for each logged experiment with a prediction for every template row."""
    return _read_logged_runs(spark, data_dir).submit(
        read_table(spark, data_dir, "test_scores"),
        read_table(spark, data_dir, "submit_template"),
        new_scratch_path(spark, "submissions"),
    )


SUBMIT_FROM_SCORES_SQL = f"""
WITH asked AS (
    SELECT id, unnest((SELECT list(DISTINCT exp_name) FROM experiment_runs
                       WHERE run_id IN (SELECT run_id FROM test_scores))) AS exp_name
    FROM submit_template
)
SELECT exp_name, id, judgement,
       bool_and(judgement IS NOT NULL) OVER (PARTITION BY exp_name) AS submitted
FROM asked LEFT JOIN ({MAJORITY_VOTE_SQL}) USING (exp_name, id)
"""


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each experiment's predicted positives in review order, most likely relevant first."""
    titles = read_table(spark, data_dir, "test_records").select("id", "title")
    vote_counts = tally_votes(
        _get_unlabeled_votes(spark, data_dir), EXPERIMENT_RECORD_KEY
    )
    predicted_positives = (
        vote_counts.filter("decision = 1")
        .drop("n_votes", "decision")
        .join(titles, "id")
    )
    queue = rank_review_queue(predicted_positives, ["exp_name"])
    queue = materialize(
        queue.select(*EXPERIMENT_RECORD_KEY, "queue_rank", "n_yes", "score", "title")
    )
    sorted_queue = queue.orderBy("exp_name", "queue_rank")
    write_csv(sorted_queue, new_scratch_path(spark, "queues"), folders=["exp_name"])
    return queue


REVIEW_QUEUE_SQL = f"""
WITH flagged AS (
    SELECT exp_name, id, title, sum(vote)::INT AS n_yes, avg(score) AS score
    FROM ({UNLABELED_VOTES_SQL}) JOIN test_records USING (id)
    WHERE kept GROUP BY exp_name, id, title HAVING avg(vote) > 0.5
), stepped AS (
    SELECT *, lag(score) OVER (PARTITION BY exp_name, n_yes ORDER BY score DESC) - score AS gap
    FROM flagged
), tiered AS (
    SELECT *, count(*) FILTER (gap > 1e-12)
              OVER (PARTITION BY exp_name, n_yes ORDER BY score DESC) AS tier
    FROM stepped
)
SELECT exp_name, id,
       row_number() OVER (PARTITION BY exp_name ORDER BY n_yes DESC, tier, id) AS queue_rank,
       n_yes, score, title
FROM tiered
"""


def ensemble_oof_fbeta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the out-of-fold F7 of each experiment's ensemble with that of its best view."""
    metrics = _read_logged_runs(spark, data_dir).ensemble_quality()
    return metrics.selectExpr(
        "exp_name",
        "n_views",
        *CONFUSION_COLUMNS,
        "fbeta AS f7",
        "best_view_fbeta AS best_view_f7",
    )


ENSEMBLE_OOF_FBETA_SQL = f"""
SELECT exp_name, n_views, tp, fp, fn, tn, {F7_SQL} AS f7, best_view_f7
FROM (
    SELECT exp_name, {confusion_counts_sql("flagged")}
    FROM (SELECT exp_name, judgement, avg(vote) > 0.5 AS flagged
          FROM ({LABELED_VOTES_SQL}) GROUP BY exp_name, id, judgement)
    GROUP BY exp_name
) JOIN (
    SELECT exp_name, count(*)::INT AS n_views, max(f7) AS best_view_f7
    FROM ({BEST_GRID_POINT_SQL}) WHERE kept GROUP BY exp_name
) USING (exp_name)
"""


def positive_miss_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each positive's miss rate across selected views to find hard or mislabeled records."""
    miss_rates = compute_miss_rates(_read_logged_runs(spark, data_dir).judged_votes())
    positives = read_table(spark, data_dir, "train_records").filter("judgement = 1")
    return positives.select("id", "title").join(miss_rates, "id")


POSITIVE_MISS_RATES_SQL = f"""
SELECT id, title, count(*)::INT AS n_scored, sum(1 - vote)::INT AS n_missed,
       avg(1 - vote) AS miss_rate, min(score) AS lowest_score
FROM ({LABELED_VOTES_SQL}) JOIN train_records USING (id, judgement)
WHERE judgement = 1 GROUP BY id, title
"""


def append_experiment_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each experiment's best run to a new ledger in two batches, and read it back."""
    best_runs = materialize(_read_logged_runs(spark, data_dir).best_runs())
    start_micros = unix_micros("started_at")
    median_start = best_runs.agg(percentile_approx(start_micros, 0.5)).first()[0]
    ledger_path = new_scratch_path(spark, "ledger")
    append_to_ledger(best_runs.filter(start_micros <= lit(median_start)), ledger_path)
    append_to_ledger(best_runs, ledger_path)
    return read_ledger(spark, ledger_path).withColumnRenamed("fbeta", "f7")


EXPERIMENT_HISTORY_SQL = f"""
SELECT started_at, exp_name, f7, tp, fp, fn, tn, threshold, n_fold, ratio
FROM ({BEST_THRESHOLD_SQL}) JOIN experiment_runs USING (run_id)
QUALIFY row_number() OVER (PARTITION BY exp_name ORDER BY f7 DESC, run_id) = 1
"""
