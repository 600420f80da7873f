"""Queries that apply, evaluate, truncate and explain the pretrained boosted-tree models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from textscreen.layout import FEATURE_COLUMNS
from textscreen.operators.early_stopping import (
    apply_early_stopping,
    truncate_to_best_round,
)
from textscreen.operators.importance import TOP_FEATURES, rank_features
from textscreen.operators.score_logs import attach_labels
from textscreen.operators.trees import MODEL_KEY, score_views, run_with_models
from textscreen.plans.submission import submit, tune_views, vote_with
from textscreen.queries.thresholds import best_point_sql
from textscreen.sources.storage import (
    materialize,
    new_scratch_path,
    spread,
    write_table,
)
from textscreen.sources.tables import read_labels, read_table

_MODEL_KEY_SQL = ", ".join(MODEL_KEY)


def _tree_traversal_sql(table: str) -> str:
    """Build SQL that traverses every saved tree, level by level, for each feature table row."""
    return f"""
    WITH RECURSIVE cells AS MATERIALIZED (
        UNPIVOT (SELECT id, {", ".join(f"{name}::DOUBLE AS {name}" for name in FEATURE_COLUMNS)}
                 FROM {table})
        ON COLUMNS(* EXCLUDE (id)) INTO NAME feature VALUE x
    ), node AS MATERIALIZED (
        SELECT tree_id, unnest(range(len(nodes)))::INT AS place, unnest(nodes, recursive := true)
        FROM saved_trees
    ), walk AS (
        SELECT id, unnest((SELECT list(tree_id) FROM saved_trees)) AS tree_id, 0 AS place
        FROM {table}
        UNION ALL
        SELECT id, tree_id,
               if(if(x IS NULL OR isnan(x), missing_left, x <= threshold), left_node, right_node)
        FROM walk JOIN node USING (tree_id, place) LEFT JOIN cells USING (id, feature)
        WHERE feature IS NOT NULL
    )
    SELECT id, {_MODEL_KEY_SQL}, round_no, leaf_value
    FROM walk JOIN node USING (tree_id, place) JOIN saved_trees USING (tree_id)
    WHERE feature IS NULL
    """


def view_scores_sql(table: str) -> str:
    """Build SQL for the mean predicted probability per view for each feature table row."""
    return f"""
    SELECT id, view_name, avg(score ORDER BY score) AS score, sum(n)::INT AS n_models FROM (
        SELECT id, view_name, avg(score ORDER BY score) AS score, count(*) AS n FROM (
            SELECT id, {_MODEL_KEY_SQL}, 1 / (1 + exp(-sum(leaf_value ORDER BY round_no))) AS score
            FROM ({_tree_traversal_sql(table)}) GROUP BY id, {_MODEL_KEY_SQL}
        ) GROUP BY id, view_name, random_state
    ) GROUP BY id, view_name
    """


TUNED_VIEWS_SQL = best_point_sql(
    f"FROM ({view_scores_sql('train_x')}) JOIN train_records USING (id)", "view_name"
)


def score_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each unlabeled record's probability per view, averaged over the view's models."""
    trees, features = (
        read_table(spark, data_dir, name) for name in ("saved_trees", "test_x")
    )
    scores = score_views(trees, features).select("id", "view_name", "score", "n_models")
    return write_table(scores, new_scratch_path(spark, "scores"), "view_name")


SCORE_SAVED_MODELS_SQL = view_scores_sql("test_x")


def submit_from_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submit without training: tune thresholds on labeled data, filter views by F-beta and vote."""
    trees, train_x, test_x, template = (
        read_table(spark, data_dir, name)
        for name in ("saved_trees", "train_x", "test_x", "submit_template")
    )
    voters = materialize(tune_views(trees, train_x, read_labels(spark, data_dir)))
    votes = materialize(vote_with(trees, voters, test_x))
    return submit(votes, voters, template, new_scratch_path(spark, "submission"))


SUBMIT_FROM_SAVED_MODELS_SQL = f"""
SELECT id, count(vote)::INT AS n_votes, coalesce(sum(vote), 0)::INT AS n_yes,
       (avg(vote) > 0.5)::INT AS judgement
FROM (SELECT id FROM submit_template) LEFT JOIN (
    SELECT id, (score >= threshold)::INT AS vote
    FROM ({SCORE_SAVED_MODELS_SQL}) JOIN ({TUNED_VIEWS_SQL}) USING (view_name) WHERE f7 >= 0.83
) USING (id) GROUP BY id
"""


def validation_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's per-round log loss on labeled records, to detect overfitting."""
    features = read_table(spark, data_dir, "train_x")
    labels = read_labels(spark, data_dir)
    return run_with_models(
        read_table(spark, data_dir, "saved_trees"),
        lambda models: models.loss_curves(
            attach_labels(spread(models.pack(features)), labels)
        ),
    )


VALIDATION_LOSS_CURVE_SQL = f"""
SELECT {_MODEL_KEY_SQL}, round_no, count(*) AS n_rows,
       avg(ln(1 + exp(margin)) - judgement * margin ORDER BY id) AS log_loss
FROM (
    SELECT *, sum(leaf_value) OVER (PARTITION BY id, {_MODEL_KEY_SQL} ORDER BY round_no) AS margin
    FROM ({_tree_traversal_sql("train_x")})
) JOIN train_records USING (id) GROUP BY {_MODEL_KEY_SQL}, round_no
"""


def early_stopping_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved model's early stopping round and best round, with a patience of 100."""
    return apply_early_stopping(validation_loss_curve(spark, data_dir))


EARLY_STOPPING_ROUND_SQL = f"""
WITH marked AS (
    SELECT *, coalesce(log_loss < min(log_loss) OVER (PARTITION BY {_MODEL_KEY_SQL} ORDER BY round_no
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS improved
    FROM ({VALIDATION_LOSS_CURVE_SQL})
), walked AS (
    SELECT {_MODEL_KEY_SQL}, (count(*) OVER (PARTITION BY {_MODEL_KEY_SQL}))::INT AS n_rounds,
           max(round_no) FILTER (improved) OVER so_far AS best_round,
           min(log_loss) OVER so_far AS best_loss, round_no AS stop_round
    FROM marked WINDOW so_far AS (PARTITION BY {_MODEL_KEY_SQL} ORDER BY round_no)
)
SELECT *, stop_round - best_round = 100 AS stopped FROM walked
WHERE stopped OR stop_round = n_rounds
QUALIFY row_number() OVER (PARTITION BY {_MODEL_KEY_SQL} ORDER BY stop_round) = 1
"""


def score_truncated_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each model truncated to its best round, and score unlabeled records with the copies."""
    trees, features = (
        read_table(spark, data_dir, name) for name in ("saved_trees", "test_x")
    )
    truncated_trees = truncate_to_best_round(
        trees, early_stopping_round(spark, data_dir)
    )
    saved_trees = write_table(
        truncated_trees, new_scratch_path(spark, "models"), *MODEL_KEY
    )
    scores = run_with_models(
        saved_trees, lambda models: models.model_scores(spread(models.pack(features)))
    )
    return scores.withColumnRenamed("score", "probability")


SCORE_TRUNCATED_MODELS_SQL = f"""
SELECT id, {_MODEL_KEY_SQL}, count(*)::INT AS n_trees, 1 / (1 + exp(-sum(leaf_value))) AS probability
FROM ({_tree_traversal_sql("test_x")}) JOIN ({EARLY_STOPPING_ROUND_SQL}) USING ({_MODEL_KEY_SQL})
WHERE round_no <= best_round GROUP BY id, {_MODEL_KEY_SQL}
"""


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each view's top 50 features by split gain, with its distribution across models."""
    ranked = rank_features(read_table(spark, data_dir, "saved_trees"))
    return ranked.filter(col("feature_rank") <= TOP_FEATURES)


TOP_FEATURES_SQL = f"""
WITH gains AS (
    SELECT {_MODEL_KEY_SQL}, feature, sum(gain) AS gain
    FROM (SELECT {_MODEL_KEY_SQL}, unnest(nodes, recursive := true) FROM saved_trees)
    WHERE feature IS NOT NULL GROUP BY {_MODEL_KEY_SQL}, feature
), filled AS (
    SELECT view_name, feature, coalesce(gain, 0) AS gain, gain IS NOT NULL AS used
    FROM (SELECT DISTINCT {_MODEL_KEY_SQL} FROM saved_trees)
    JOIN (SELECT DISTINCT view_name, feature FROM gains) USING (view_name)
    LEFT JOIN gains USING ({_MODEL_KEY_SQL}, feature)
)
SELECT view_name, feature,
       (row_number() OVER (PARTITION BY view_name ORDER BY sum(gain) DESC, feature))::INT
           AS feature_rank,
       sum(gain) AS total_gain, min(gain) AS min_gain, quantile_cont(gain, 0.25) AS q1_gain,
       quantile_cont(gain, 0.5) AS median_gain, quantile_cont(gain, 0.75) AS q3_gain,
       max(gain) AS max_gain, (count(*) FILTER (used))::INT AS n_models_using
FROM filled GROUP BY view_name, feature QUALIFY feature_rank <= 50
"""
