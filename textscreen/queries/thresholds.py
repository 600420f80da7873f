"""Queries that tune and evaluate decision thresholds by F7 on logged out-of-fold scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from textscreen.functions.scores import fbeta
from textscreen.operators.metrics import unpivot_confusion_counts
from textscreen.operators.score_logs import RUN_KEY
from textscreen.operators.thresholds import (
    CONFUSION_COLUMNS,
    evaluate_scores,
    sweep_thresholds,
    tune_on_other_folds,
    tune_threshold,
    tune_threshold_approximately,
)
from textscreen.queries.score_logs import (
    LABELED_SCORES_SQL,
    SEED_MEAN_SCORES_SQL,
    read_labeled_scores,
    seed_mean_scores,
)

F7_SQL = "if(tp = 0, 0, 50 * tp::DOUBLE / (50 * tp + 49 * fn + fp))"


def curve_sql(scores_sql: str, keys: str) -> str:
    """Build SQL for the confusion counts and F7 at every distinct score in each group."""
    return f"""
    SELECT *, {F7_SQL} AS f7 FROM (
        SELECT {keys}, score AS threshold,
               (sum(pos) OVER flagged)::BIGINT AS tp, (sum(neg) OVER flagged)::BIGINT AS fp,
               (sum(pos) OVER whole - sum(pos) OVER flagged)::BIGINT AS fn,
               (sum(neg) OVER whole - sum(neg) OVER flagged)::BIGINT AS tn
        FROM (SELECT {keys}, score, sum(judgement) AS pos, sum(1 - judgement) AS neg
              FROM ({scores_sql}) GROUP BY {keys}, score)
        WINDOW whole AS (PARTITION BY {keys}), flagged AS (PARTITION BY {keys} ORDER BY score DESC)
    )"""


def best_point_sql(scores_sql: str, keys: str) -> str:
    """Build SQL that selects the threshold with the highest F7 in each group."""
    return f"""
    SELECT * FROM ({curve_sql(scores_sql, keys)})
    QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY f7 DESC, threshold DESC) = 1
    """


def confusion_counts_sql(predicate: str) -> str:
    """Build SQL for the four confusion counts of ``predicate`` against the ``judgement`` label."""
    return f"""
    count(*) FILTER (judgement = 1 AND {predicate}) AS tp,
    count(*) FILTER (judgement = 0 AND {predicate}) AS fp,
    count(*) FILTER (judgement = 1 AND NOT {predicate}) AS fn,
    count(*) FILTER (judgement = 0 AND NOT {predicate}) AS tn
    """


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts and F7 at every candidate threshold for each run."""
    curve = sweep_thresholds(seed_mean_scores(spark, data_dir), RUN_KEY)
    return curve.selectExpr("run_id", "threshold", *CONFUSION_COLUMNS, "fbeta AS f7")


THRESHOLD_CURVE_SQL = curve_sql(SEED_MEAN_SCORES_SQL, "run_id")


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximizes each run's F7 over its pooled folds."""
    best_thresholds = tune_threshold(seed_mean_scores(spark, data_dir), RUN_KEY)
    return best_thresholds.selectExpr(
        "run_id", "threshold", *CONFUSION_COLUMNS, "fbeta AS f7"
    )


BEST_THRESHOLD_SQL = best_point_sql(SEED_MEAN_SCORES_SQL, "run_id")


def approx_best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a threshold with F7 within 0.005 of each run's best, using a sketch to avoid a sort."""
    return tune_threshold_approximately(
        seed_mean_scores(spark, data_dir), RUN_KEY
    ).selectExpr(
        "run_id",
        "tp + fp + fn + tn AS n_records",
        "tp + fn AS n_positive",
        "threshold",
        "tp",
        "fp",
        "fbeta AS f7",
    )


def fold_fbeta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best threshold and F7 per validation fold to show their variation within a run."""
    keys = ["run_id", "random_state", "fold"]
    return tune_threshold(read_labeled_scores(spark, data_dir), keys).selectExpr(
        *keys,
        "tp + fp + fn + tn AS n_records",
        "tp + fn AS n_positive",
        "threshold",
        "fbeta AS f7",
    )


FOLD_FBETA_SQL = f"""
SELECT run_id, random_state, fold, tp + fp + fn + tn AS n_records, tp + fn AS n_positive,
       threshold, f7
FROM ({best_point_sql(LABELED_SCORES_SQL, "run_id, random_state, fold")})
"""


def held_out_threshold_fbeta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fold's F7 at a threshold tuned on the other folds to avoid optimistic bias."""
    metrics = tune_on_other_folds(
        read_labeled_scores(spark, data_dir), ["run_id", "random_state"]
    )
    return metrics.withColumnRenamed("fbeta", "f7")


HELD_OUT_THRESHOLD_FBETA_SQL = f"""
WITH scored AS ({LABELED_SCORES_SQL}), others AS (
    SELECT run_id, random_state, held.fold, judgement, score
    FROM scored JOIN (SELECT DISTINCT run_id, random_state, fold FROM scored) held
    USING (run_id, random_state) WHERE held.fold <> scored.fold
), tuned AS ({best_point_sql("FROM others", "run_id, random_state, fold")})
SELECT *, {F7_SQL} AS f7 FROM (
    SELECT run_id, random_state, fold, threshold, {confusion_counts_sql("score >= threshold")}
    FROM scored JOIN tuned USING (run_id, random_state, fold)
    GROUP BY run_id, random_state, fold, threshold
)
"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's confusion counts and rates per true class at its best threshold."""
    return unpivot_confusion_counts(best_threshold(spark, data_dir), RUN_KEY)


CONFUSION_MATRIX_SQL = f"""
SELECT run_id, judgement, prediction, n, if(class_size = 0, 0, n / class_size) AS rate
FROM (
    SELECT run_id, unnest([0, 0, 1, 1]) AS judgement, unnest([0, 1, 0, 1]) AS prediction,
           unnest([tn, fp, fn, tp]) AS n, unnest([tn + fp, tn + fp, fn + tp, fn + tp]) AS class_size
    FROM ({BEST_THRESHOLD_SQL})
)
"""


def run_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's ROC AUC and all-positive baseline F7, as F7 alone can overstate skill."""
    positives = col("tp") + col("fn")
    negatives = col("fp") + col("tn")
    return evaluate_scores(seed_mean_scores(spark, data_dir), RUN_KEY).select(
        "run_id",
        positives.alias("n_positive"),
        negatives.alias("n_negative"),
        "auc",
        fbeta(tp=positives, fp=negatives, fn=lit(0)).alias("flag_all_f7"),
    )


RUN_ROC_AUC_SQL = f"""
SELECT run_id, p AS n_positive, n AS n_negative,
       (rank_sum - p * (p + 1) / 2) / nullif(p * n, 0) AS auc, 50 * p / (50 * p + n) AS flag_all_f7
FROM (
    SELECT run_id, sum(judgement)::BIGINT AS p, sum(1 - judgement)::BIGINT AS n,
           sum(judgement * midrank) AS rank_sum
    FROM (
        SELECT run_id, judgement, rank() OVER (PARTITION BY run_id ORDER BY score)
               + (count(*) OVER (PARTITION BY run_id, score) - 1) / 2 AS midrank
        FROM ({SEED_MEAN_SCORES_SQL})
    ) GROUP BY run_id
)
"""
