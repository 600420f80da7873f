"""Tests that compare query output on small datasets with hand-calculated results."""

import math
from datetime import UTC, datetime

import pytest

from tests.odd_trees import make_leaf, split
from tests.support import assert_rows, write_tables
from textscreen.layout import FEATURE_COLUMNS
from textscreen.queries import inputs, saved_models, voting

NAN = float("nan")
NOON = datetime(2024, 3, 1, 12, tzinfo=UTC)
RECORDS = [
    (1, "easy", None, 1),
    (2, None, None, 1),
    *((n, "", None, 0) for n in range(3, 203)),
]
RUN_CONFIGS = [("all", 0), ("embed_only", 0), ("count_only", 0), ("all", 1)]
RUNS = [(run, "e", *config) for run, config in enumerate(RUN_CONFIGS, start=1)]
# Runs 1 and 4 tie with a perfect F-beta at threshold 0.6. Run 2 has no score for record 1, and
# record 3 is a false positive at its threshold of 0.7. Run 3 misses record 2 at its best
# threshold and fails the quality gate.
OOF_SCORES = {
    1: {1: 0.9, 2: 0.6, 3: 0.5, 4: 0.1},
    2: {1: NAN, 2: 0.7, 3: 0.7, 4: None, 5: 0.2},
    3: {1: 0.9, 2: 0.1} | dict.fromkeys(range(3, 203), 0.5),
    4: {1: 0.9, 2: 0.6, 3: 0.5},
}
TEST_SCORES = {
    1: {10: 0.6, 11: 0.59, 12: None},
    2: {10: 0.69, 12: 0.7},
    3: {13: 0.95},
    4: {11: 1.0},
}


def make_log_rows(scores):
    rows = [
        (id_, run, 7, 1, score, NOON)
        for run, run_scores in scores.items()
        for id_, score in run_scores.items()
    ]
    return rows + rows[:3]


@pytest.fixture(scope="module")
def logs_dir(spark, tmp_path_factory):
    return write_tables(
        spark,
        tmp_path_factory.mktemp("logs"),
        train_records=RECORDS,
        experiment_runs=[
            (*run, 31, 10, None, None, 2, 10 * run[0], [7], NOON) for run in RUNS
        ],
        oof_scores=make_log_rows(OOF_SCORES),
        test_scores=make_log_rows(TEST_SCORES),
    )


def test_ensemble_predicts_negative_on_ties_and_ignores_missing_votes(spark, logs_dir):
    assert_rows(
        voting.ensemble_oof_fbeta(spark, logs_dir), [("e", 2, 2, 0, 0, 3, 1.0, 1.0)]
    )


def test_prediction_matrix_includes_dropped_views_and_only_best_runs(spark, logs_dir):
    matrix_df = voting.view_prediction_matrix(spark, logs_dir)
    assert_rows(
        matrix_df.select(
            "id", "pred_all", "pred_embed_only", "pred_count_only", "pred_tfidf_only"
        ),
        [
            (10, 1, 0, None, None),
            (11, 0, None, None, None),
            (12, None, 1, None, None),
            (13, None, None, 1, None),
        ],
    )


def test_ledger_selects_first_of_tied_best_runs(spark, logs_dir):
    entry = (NOON, "e", 1.0, 2, 0, 0, 2, 0.6, 2, 10)
    assert_rows(voting.append_experiment_ledger(spark, logs_dir), [entry])


def test_miss_rates_only_count_selected_views_that_scored_the_record(spark, tmp_path):
    positives = dict.fromkeys(range(1, 10), 0.9)
    negatives = dict.fromkeys(range(100, 200), 0.5)
    scores = {
        1: positives | negatives | {0: 0.1},
        2: {0: 0.3, 1: NAN},
        3: negatives | {0: 0.0, 1: 0.9},
    }
    data_dir = write_tables(
        spark,
        tmp_path,
        train_records=[
            (n, None, None, int(n < 10)) for n in (0, *positives, *negatives)
        ],
        experiment_runs=[(*run, 31, 10, None, None, 2, 20, [7], NOON) for run in RUNS],
        oof_scores=make_log_rows(scores),
    )
    expected = [
        (0, None, 2, 1, 0.5, 0.1),
        *((n, None, 1, 0, 0.0, 0.9) for n in positives),
    ]
    assert_rows(voting.positive_miss_rates(spark, data_dir), expected)


def test_model_is_truncated_at_earliest_best_round(spark, tmp_path):
    def make_feature_row(id_, value):
        return (id_, value, *[None] * (len(FEATURE_COLUMNS) - 1))

    predictive_tree = [
        split(FEATURE_COLUMNS[0], 5.0, True, 1, 2),
        make_leaf(-1.0),
        make_leaf(1.0),
    ]
    model = [predictive_tree, predictive_tree, [make_leaf(0.0)], [make_leaf(9.0)]]
    data_dir = write_tables(
        spark,
        tmp_path,
        saved_trees=[("all", 7, 1, n, nodes) for n, nodes in enumerate(model, start=1)],
        train_records=[(1, None, None, 1), (2, None, None, 0)],
        train_x=[
            make_feature_row(1, 6),
            make_feature_row(2, 5),
            make_feature_row(3, 9),
        ],
        test_x=[make_feature_row(8, 6), make_feature_row(9, None)],
    )
    expected = [
        (n, "all", 7, 1, 2, 1 / (1 + math.exp(-margin)))
        for n, margin in [(8, 2), (9, -2)]
    ]
    assert_rows(saved_models.score_truncated_models(spark, data_dir), expected)


def test_submission_rows_are_numbered_in_id_order(spark, tmp_path):
    data_dir = write_tables(
        spark, tmp_path, submit_template=[(10, 1), (2**40, 0), (9, None)]
    )
    expected = [(9, None, 0), (10, 1, 1), (2**40, 0, 2)]
    assert_rows(inputs.submission_csv_roundtrip(spark, data_dir), expected)
