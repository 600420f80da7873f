"""Queries that replay stored tables through the streaming jobs and return the final output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros

from textscreen.layout import (
    DEFAULT_VIEW,
    MODEL_STATISTICS,
    TEXT_FIELDS,
    statistic_columns,
)
from textscreen.queries.inputs import VALIDATED_ROWS_SQL
from textscreen.queries.saved_models import SCORE_SAVED_MODELS_SQL, TUNED_VIEWS_SQL
from textscreen.queries.score_logs import LABELED_SCORES_SQL
from textscreen.queries.thresholds import F7_SQL, confusion_counts_sql
from textscreen.schemas import TABLE_SCHEMAS, Schema
from textscreen.sources.storage import new_scratch_path
from textscreen.sources.tables import read_labels, read_stop_words, read_table
from textscreen.streaming.records import (
    RecordIngestionStream,
    TextFeatureStream,
    VocabularyStream,
)
from textscreen.streaming.runner import backfill_stream
from textscreen.streaming.scores import (
    FoldMeanStream,
    ConfusionMatrixStream,
    ScoringStream,
)


def _read_sources(
    spark: SparkSession, data_dir: str, *names: str
) -> list[tuple[DataFrame, Schema]]:
    return [(read_table(spark, data_dir, name), TABLE_SCHEMAS[name]) for name in names]


def stream_ingest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate incoming files and return row and file counts by day and outcome."""
    job = RecordIngestionStream(spark, new_scratch_path(spark, "delivery-stream"))
    sources = _read_sources(spark, data_dir, "record_files")
    backfill_stream(sources, unix_micros("received_at"), job.writer, job.folder)
    return job.daily_counts.read()


DAILY_OUTCOMES_SQL = f"""
SELECT make_timestamp(epoch_us(exported_at))::DATE AS export_day,
       coalesce(reason, split) AS outcome, count(*) AS n_rows, count(DISTINCT file_id) AS n_files
FROM ({VALIDATED_ROWS_SQL}) GROUP BY export_day, outcome
"""


def stream_upsert_text_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each ingested record's cleaned text and statistics as revisions arrive."""
    work_dir = new_scratch_path(spark, "text-stream")
    job = TextFeatureStream(spark, work_dir, read_stop_words(spark, data_dir))
    sources = _read_sources(spark, data_dir, "record_files")
    backfill_stream(sources, unix_micros("received_at"), job.writer, work_dir)
    stat_columns = statistic_columns(MODEL_STATISTICS)
    return job.features.read().select("id", "file_id", *TEXT_FIELDS, *stat_columns)


def stream_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update term frequencies as records arrive and flag the terms in the pruned vocabulary."""
    work_dir = new_scratch_path(spark, "vocabulary-stream")
    job = VocabularyStream(spark, work_dir, read_stop_words(spark, data_dir))
    sources = _read_sources(spark, data_dir, "train_records", "test_records")
    backfill_stream(sources, col("id"), job.writer, work_dir)
    return job.frequencies()


def stream_score_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify incoming feature rows using saved models and a pre-tuned threshold."""
    job = ScoringStream(
        new_scratch_path(spark, "scoring-stream"),
        read_table(spark, data_dir, "saved_trees"),
        DEFAULT_VIEW,
        read_table(spark, data_dir, "train_x"),
        read_labels(spark, data_dir),
    )
    backfill_stream(
        _read_sources(spark, data_dir, "test_x"), col("id"), job.writer, job.folder
    )
    return job.predictions()


SAVED_VIEW_PREDICTIONS_SQL = f"""
SELECT id, score, threshold, (score >= threshold)::INT AS judgement
FROM ({SCORE_SAVED_MODELS_SQL}) JOIN ({TUNED_VIEWS_SQL}) USING (view_name)
WHERE view_name = '{DEFAULT_VIEW}'
"""


def stream_fold_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each record's mean probability once all fold models of a run have scored it."""
    runs = read_table(spark, data_dir, "experiment_runs")
    job = FoldMeanStream(spark, new_scratch_path(spark, "fold-mean-stream"), runs)
    sources = _read_sources(spark, data_dir, "test_scores")
    backfill_stream(sources, unix_micros("scored_at"), job.writer, job.folder)
    return job.means.read()


COMPLETE_FOLD_MEANS_SQL = """
SELECT run_id, random_state, id, avg(score) AS score, max(scored_at) AS completed_at
FROM (SELECT DISTINCT * FROM test_scores) JOIN experiment_runs USING (run_id)
WHERE fold BETWEEN 1 AND n_fold AND score BETWEEN 0 AND 1 AND NOT isnan(score)
GROUP BY run_id, random_state, id, n_fold HAVING count(*) = n_fold
"""


def stream_running_fbeta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update confusion counts and F7 at six fixed thresholds as out-of-fold scores arrive."""
    labels = read_labels(spark, data_dir)
    job = ConfusionMatrixStream(
        spark, new_scratch_path(spark, "quality-stream"), labels
    )
    sources = _read_sources(spark, data_dir, "oof_scores")
    backfill_stream(sources, unix_micros("scored_at"), job.writer, job.folder)
    return job.quality().withColumnRenamed("fbeta", "f7")


FIXED_THRESHOLD_FBETA_SQL = f"""
SELECT *, {F7_SQL} AS f7 FROM (
    SELECT run_id, random_state, threshold_pct, {confusion_counts_sql("score >= threshold_pct / 100")}
    FROM (SELECT *, unnest([1, 2, 5, 10, 25, 50]) AS threshold_pct FROM ({LABELED_SCORES_SQL}))
    GROUP BY run_id, random_state, threshold_pct
)
"""
