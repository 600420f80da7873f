"""Tests for streaming jobs with duplicates, late data and crashes between write and commit."""

from collections import Counter
from datetime import UTC, datetime, timedelta

import pytest

from tests import brute_force
from tests.odd_rows import CORPUS, STOP_WORDS
from tests.odd_trees import MODELS, ROWS, make_features, make_trees
from tests.support import assert_rows, append_to_inbox, delete_last_commit, make_table
from textscreen.operators.lookups import create_local_dataframe
from textscreen.queries.streams import stream_vocabulary
from textscreen.streaming.runner import run_available_now, use_state_store_conf
from textscreen.streaming.scores import (
    FoldMeanStream,
    ConfusionMatrixStream,
    ScoringStream,
)

NOW = datetime(2024, 3, 20, tzinfo=UTC)
LONG_AGO = NOW - timedelta(days=19)


def run_with_crashes(job, batches, tmp_path):
    """Process each batch, delete its commit to simulate a crash, and restart the job."""
    for batch_df in batches:
        stream_df = append_to_inbox(batch_df, tmp_path)
        run_available_now(job.writer(stream_df))
        delete_last_commit(job.folder)
    run_available_now(job.writer(stream_df))


def test_group_is_emitted_once_when_last_fold_arrives(spark, tmp_path):
    initial = [(1, 1, 7, 1, 0.25, NOW), (2, 1, 7, 1, 0.5, NOW), (2, 1, 7, 2, 1.0, NOW)]
    incomplete = [
        (3, 1, 7, 1, 0.5, NOW),
        (3, 1, 7, 3, 0.5, NOW),
        (3, 1, 7, 2, None, NOW),
    ]
    unknown_run = [(1, 9, 7, 1, 0.5, NOW), (1, 9, 7, 2, 0.5, NOW)]
    late = [(1, 1, 7, 2, 0.75, LONG_AGO)]
    batches = [initial + incomplete, initial + incomplete + unknown_run + late]

    runs_df = create_local_dataframe(spark, [(1, 2)], "run_id bigint, n_fold int")
    job = FoldMeanStream(spark, str(tmp_path / "job"), runs_df)
    run_with_crashes(
        job, [make_table(spark, "test_scores", rows) for rows in batches], tmp_path
    )
    assert_rows(job.means.read(), [(1, 7, 1, 0.5, NOW), (1, 7, 2, 0.75, NOW)])


def test_redelivered_batch_does_not_grow_state(spark, tmp_path):
    rows = [(1, 1, 7, 1, 0.25, NOW), (2, 1, 7, 1, 0.5, NOW), (2, 1, 7, 2, 1.0, NOW)]
    runs_df = create_local_dataframe(spark, [(1, 2)], "run_id bigint, n_fold int")
    job = FoldMeanStream(spark, str(tmp_path / "job"), runs_df)
    for _ in range(3):
        run_available_now(
            job.writer(
                append_to_inbox(make_table(spark, "test_scores", rows), tmp_path)
            )
        )
    with use_state_store_conf(spark):
        state_df = (
            spark.read.format("statestore")
            .load(f"{job.folder}/progress")
            .select("value.*")
        )
        assert (
            state_df.count() == len(rows)
            and "array" not in state_df.schema.simpleString()
        )
    assert (job.means.read().count(), job.waiting.read().count()) == (1, 1)


def test_confusion_matrix_stream_counts_each_score_once(spark, tmp_path):
    initial = [
        (1, 1, 7, 1, 0.25, NOW),
        (9, 1, 7, 1, 0.9, NOW),
        (3, 1, 7, 1, float("nan"), NOW),
    ]
    batches = [initial * 2, [*initial, (2, 1, 7, 2, 0.3, LONG_AGO)]]
    labels_df = make_table(spark, "train_y", [(1, 1), (2, 0), (3, 1)])
    job = ConfusionMatrixStream(
        spark, str(tmp_path / "job"), labels_df, percents=[25, 50]
    )
    run_with_crashes(
        job, [make_table(spark, "oof_scores", rows) for rows in batches], tmp_path
    )
    assert_rows(
        job.quality(), [(1, 7, 25, 1, 1, 0, 0, 50 / 51), (1, 7, 50, 0, 0, 1, 1, 0.0)]
    )


def test_scoring_stream_reuses_initial_threshold(spark, tmp_path):
    trees_df = make_trees(spark)
    features_df = make_features(spark)
    job_dir = str(tmp_path / "job")
    scores = {
        row["id"]: brute_force.predict_probability(MODELS["narrow", 7, 1], row)
        for row in ROWS
    }
    threshold = max(scores.values())
    labels_df = make_table(
        spark, "train_y", [(i, int(s == threshold)) for i, s in scores.items()]
    )

    ScoringStream(job_dir, trees_df, "narrow", features_df, labels_df)
    job = ScoringStream(
        job_dir, trees_df, "narrow", features_df, labels_df.filter("false")
    )
    run_with_crashes(
        job, [features_df.filter("id < 9"), features_df.filter("id >= 9")], tmp_path
    )
    expected = [
        (id_, score, threshold, int(score == threshold))
        for id_, score in scores.items()
    ]
    assert_rows(job.predictions(), expected)


def test_scoring_stream_requires_models(spark, tmp_path):
    features_df = make_features(spark)
    with pytest.raises(ValueError, match="models of view absent"):
        ScoringStream(
            str(tmp_path), make_trees(spark), "absent", features_df, features_df
        )


def test_stream_vocabulary(spark, odd_dir):
    expected = []
    for field_idx, field in ((2, "title"), (3, "abstract")):
        texts = [brute_force.clean_text(row[field_idx], STOP_WORDS) for row in CORPUS]
        occurrences = Counter(
            term for text in texts for term in brute_force.terms(text)
        )
        pruned_vocabulary = brute_force.build_vocabulary(texts)
        for term, (doc_freq, _) in brute_force.build_vocabulary(
            texts, pruned=False
        ).items():
            expected.append(
                (field, term, doc_freq, occurrences[term], term in pruned_vocabulary)
            )
    assert_rows(stream_vocabulary(spark, odd_dir), expected)
