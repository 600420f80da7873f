"""Streaming jobs that score incoming feature rows and aggregate score logs.

Each job stores its tables and checkpoint in one directory. The score log jobs use no watermark,
because a score may arrive or be retried days late. They deduplicate with an aggregation, which,
unlike ``dropDuplicates``, combines the duplicates of a hot key before the shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    count,
    current_timestamp,
    explode,
    lit,
    size,
    sort_array,
    struct,
)
from pyspark.sql.streaming import DataStreamWriter

from textscreen.functions.scores import binarize, is_probability
from textscreen.functions.vectors import array_sum
from textscreen.operators.lookups import join_lookup
from textscreen.operators.metrics import confusion_counts
from textscreen.operators.score_logs import attach_labels
from textscreen.operators.thresholds import CONFUSION_COLUMNS, with_fbeta
from textscreen.operators.trees import score_views
from textscreen.plans.submission import tune_views
from textscreen.sources.artifacts import ArtifactStore, compute_fingerprint
from textscreen.sources.merged_table import MergeOnReadTable, create_counter_table
from textscreen.sources.storage import cached, write_table
from textscreen.streaming.runner import create_foreach_batch_writer

MONITORED_THRESHOLD_PERCENTS = (1, 2, 5, 10, 25, 50)

_CV_REPEAT_KEY_SCHEMA = {"run_id": "bigint", "random_state": "int"}
_SCORE_GROUP_KEY_SCHEMA = _CV_REPEAT_KEY_SCHEMA | {"id": "bigint"}
_PREDICTIONS_DDL = "id bigint, score double, threshold double, judgement int"


def _deduplicate_stream(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Emit each key's ``value_cols`` only in the first batch that contains the key.

    Keeps one state row per key. Batches are identified by their start timestamp, which Spark
    checkpoints and reuses on replay.
    """
    is_new = F.min("seen_at") == F.max("seen_at")
    return (
        df.withColumn("seen_at", current_timestamp())
        .groupBy(*keys)
        .agg(*(F.max(name).alias(name) for name in value_cols), is_new.alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def _find_incomplete_groups(scores: DataFrame) -> DataFrame:
    with_counts = scores.withColumn(
        "n_reports", count("*").over(Window.partitionBy(*_SCORE_GROUP_KEY_SCHEMA))
    )
    return with_counts.filter(col("n_reports") < col("n_fold")).drop("n_reports")


class ScoringStream:
    """Classifies incoming feature rows using one view's saved models and a fixed threshold.

    The threshold is tuned on the labeled rows on the first run and reloaded on later runs.
    """

    def __init__(
        self,
        job_dir: str,
        trees: DataFrame,
        view: str,
        train_df: DataFrame,
        labels: DataFrame,
    ):
        self.spark = trees.sparkSession
        self.folder = job_dir
        self._trees = trees.filter(col("view_name") == view)

        def tune(path: str) -> None:
            thresholds = write_table(
                tune_views(self._trees, train_df, labels), f"{path}/tuned"
            )
            if thresholds.isEmpty():
                raise ValueError(
                    f"Tuning a threshold needs judged rows and models of view {view}"
                )

        store = ArtifactStore(self.spark, job_dir)
        cache_key = {"trees": compute_fingerprint(self._trees)}
        artifact = store.find("threshold", cache_key) or store.put(
            "threshold", cache_key, tune
        )
        thresholds = self.spark.read.schema("threshold double").parquet(
            f"{artifact.path}/tuned"
        )
        self.threshold: float = thresholds.first().threshold

    def writer(self, features: DataFrame) -> DataStreamWriter:
        """Create the writer for a stream of feature rows. It is stateless and needs no shuffle."""
        predictions = score_views(self._trees, features).select(
            "id",
            "score",
            lit(self.threshold).alias("threshold"),
            binarize(col("score"), self.threshold).alias("judgement"),
        )
        return predictions.writeStream.format("parquet").options(
            path=f"{self.folder}/predictions",
            checkpointLocation=f"{self.folder}/progress",
        )

    def predictions(self) -> DataFrame:
        """Read all predictions written so far."""
        return self.spark.read.schema(_PREDICTIONS_DDL).parquet(
            f"{self.folder}/predictions"
        )


@dataclass(frozen=True)
class FoldMeanStream:
    """Emits a record's mean score as soon as all fold models in a run have scored it."""

    spark: SparkSession
    folder: str
    runs: DataFrame

    def writer(self, score_log: DataFrame) -> DataStreamWriter:
        """Create the writer for a stream of fold scores. Keeps one small state row per score."""
        valid_df = score_log.filter(is_probability(col("score")))
        scores = _deduplicate_stream(
            valid_df, [*_SCORE_GROUP_KEY_SCHEMA, "fold"], ["score", "scored_at"]
        )
        joined_df = join_lookup(
            scores, self.runs.select("run_id", "n_fold"), ["run_id"]
        )
        in_range_df = joined_df.filter(col("fold").between(1, col("n_fold")))
        return create_foreach_batch_writer(
            in_range_df, self.folder, self.apply
        ).outputMode("update")

    def apply(self, scores: DataFrame, batch_id: int) -> None:
        """Write means for the groups this batch of new scores completes, and buffer the rest."""
        sorted_folds = sort_array(collect_list(struct("fold", "score", "scored_at")))
        with cached(scores):
            complete_groups = (
                scores.unionByName(self.waiting.read())
                .groupBy(*_SCORE_GROUP_KEY_SCHEMA, "n_fold")
                .agg(sorted_folds.alias("folds"))
                .filter(size("folds") == col("n_fold"))
                .withColumn("score", array_sum("folds.score") / col("n_fold"))
                .withColumn("completed_at", array_max("folds.scored_at"))
            )
            self.means.apply(complete_groups, batch_id)
            self.waiting.apply(_find_incomplete_groups(scores), batch_id)

    @property
    def waiting(self) -> MergeOnReadTable:
        """Buffered scores for groups that are still missing a fold."""
        score_schema = {
            "fold": "int",
            "score": "double",
            "scored_at": "timestamp",
            "n_fold": "int",
        }
        return MergeOnReadTable(
            self.spark,
            f"{self.folder}/waiting",
            _SCORE_GROUP_KEY_SCHEMA | score_schema,
            _find_incomplete_groups,
        )

    @property
    def means(self) -> MergeOnReadTable:
        """Mean scores for complete groups."""
        schema = _SCORE_GROUP_KEY_SCHEMA | {
            "score": "double",
            "completed_at": "timestamp",
        }
        return MergeOnReadTable(self.spark, f"{self.folder}/means", schema)


@dataclass(frozen=True)
class ConfusionMatrixStream:
    """Maintains confusion counts for running experiments at fixed thresholds, given in percent."""

    spark: SparkSession
    folder: str
    labels: DataFrame
    percents: Sequence[int] = MONITORED_THRESHOLD_PERCENTS

    def writer(self, score_log: DataFrame) -> DataStreamWriter:
        """Create the writer for out-of-fold scores. Keeps one small state row per score."""
        valid_df = score_log.filter(is_probability(col("score")))
        labeled_df = attach_labels(
            _deduplicate_stream(valid_df, list(_SCORE_GROUP_KEY_SCHEMA), ["score"]),
            self.labels,
        )
        return create_foreach_batch_writer(
            labeled_df, self.folder, self.apply
        ).outputMode("update")

    def apply(self, labeled_df: DataFrame, batch_id: int) -> None:
        """Update the confusion counts with a batch of new labeled scores."""
        prediction = binarize(col("score"), col("threshold_pct") / 100)
        counts = (
            labeled_df.withColumn("threshold_pct", explode(lit(list(self.percents))))
            .groupBy(*_CV_REPEAT_KEY_SCHEMA, "threshold_pct")
            .agg(*confusion_counts(prediction))
        )
        self._counts.apply(counts, batch_id)

    def quality(self) -> DataFrame:
        """Return cumulative confusion counts and ``fbeta`` per run, CV repeat and threshold."""
        return with_fbeta(self._counts.read())

    @property
    def _counts(self) -> MergeOnReadTable:
        keys = _CV_REPEAT_KEY_SCHEMA | {"threshold_pct": "int"}
        return create_counter_table(
            self.spark, f"{self.folder}/counts", keys, CONFUSION_COLUMNS
        )
