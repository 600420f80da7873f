"""Tests for averaging, voting and submission on score logs with retried, failed and missing rows."""

from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql.functions import col

from tests.support import (
    assert_rows,
    read_csv_lines,
    read_files_recursively,
    make_table,
)
from textscreen.functions.scores import binarize
from textscreen.operators import score_logs
from textscreen.operators.lookups import create_local_dataframe
from textscreen.operators.voting import (
    select_best_grid_points,
    rank_review_queue,
    tally_votes,
)
from textscreen.plans.logged_runs import LoggedRuns, export_scores_by_seed
from textscreen.sources.editions import VersionedTableStore

NAN = float("nan")
NOON = datetime(2024, 3, 1, 12, tzinfo=UTC)


def make_log(spark, rows):
    """Create a score log from (id, run, random state, fold, score) tuples."""
    return make_table(spark, "oof_scores", [(*row, NOON) for row in rows])


def make_runs(spark, rows):
    """Create a table of two-fold runs from (run, experiment, view, grid point) tuples."""
    settings = (31, 10, None, None, 2, 20, [7], NOON)
    return make_table(spark, "experiment_runs", [(*row, *settings) for row in rows])


def test_average_weights_seeds_equally_and_ignores_duplicates(spark):
    rows = [(1, 1, 7, 1, 0.0)] * 50 + [
        (1, 1, 7, 2, 0.5),
        (1, 1, -8, 1, 1.0),
        (1, 1, -8, 2, NAN),
    ]
    rows += [
        (1, 1, 9, 1, None),
        (2, 1, 7, 1, 1.5),
        (2, 1, 7, 2, -0.1),
        (1, 2, 7, 1, 0.125),
    ]
    means = score_logs.average_over_folds(make_log(spark, rows))
    assert_rows(means, [(1, 1, 0.625, 2, 3), (2, 1, 0.125, 1, 1)])


def test_single_view_ensemble_matches_view_fbeta_regardless_of_other_runs(spark):
    best_run_rows = [
        (1, 1, seed, 1, score) for seed, score in enumerate([0.1, 0.3, 0.2])
    ]
    best_run_rows += [
        (2, 1, seed, 1, score) for seed, score in enumerate([0.3, 0.2, 0.1])
    ]
    other_run_rows = [
        (id_, 2, seed, 1, 0.5) for id_ in (1, 2, 3) for seed in range(100, 170)
    ]
    logged_runs = LoggedRuns(
        make_runs(spark, [(1, "e", "all", 0), (2, "e", "all", 1)]),
        make_log(spark, best_run_rows + other_run_rows),
        make_table(spark, "train_y", [(1, 1), (2, 1), (3, 0)]),
    )
    assert_rows(
        logged_runs.ensemble_quality().select("fbeta", "best_view_fbeta"), [(1.0, 1.0)]
    )
    best_run_means, all_means = map(
        score_logs.average_over_seeds,
        (make_log(spark, best_run_rows), logged_runs.oof_log),
    )
    assert sorted(best_run_means.collect()) == sorted(
        all_means.filter("run_id = 1").collect()
    )


def test_coverage_distinguishes_complete_damaged_and_missing_folds(spark):
    rows = [(1, 1, 7, 1, 0.5)] * 3 + [
        (9, 1, 7, 1, 0.1),
        (1, 2, 7, 1, NAN),
        (2, 2, 7, 1, None),
    ]
    unexpected_rows = [(2, 1, 8, 1, 0.5), (2, 1, 7, 3, 0.5)]
    coverage = score_logs.check_fold_coverage(
        make_log(spark, rows + unexpected_rows),
        make_table(spark, "train_y", [(1, 1), (2, 0)]),
        make_runs(spark, [(1, "a", "all", 0), (2, "a", "all", 1)]),
    )
    expected = [
        (1, 7, 1, 2, 2, 0, 1, 1, "complete"),
        (2, 7, 1, 2, 0, 2, 0, 1, "damaged"),
    ]
    assert_rows(
        coverage, expected + [(run, 7, 2, 0, 0, 0, 0, 0, "missing") for run in (1, 2)]
    )


def test_reexporting_run_leaves_other_runs_unchanged(spark, tmp_path):
    initial_log = make_log(spark, [(1, 1, 7, 1, 0.1 + 0.2), (1, 2, 7, 1, NAN)])
    export_scores_by_seed(initial_log, str(tmp_path))
    files_before = read_files_recursively(tmp_path)
    updated_log = make_log(spark, [(5, 1, 7, 1, 0.9), (5, 2, 7, 1, 0.5)])
    export = export_scores_by_seed(updated_log, str(tmp_path), run_ids=[2])
    assert sorted(export.collect()) == [(1, 1, 0.1 + 0.2), (2, 5, 0.5)]
    assert files_before.items() <= read_files_recursively(tmp_path).items()
    partition_dirs = VersionedTableStore(spark, str(tmp_path)).current("scores")
    assert read_csv_lines(partition_dirs["run_id=2"]) == [
        ["id", "score_7"],
        ["5", "0.5"],
    ]


def test_binarize_threshold_is_inclusive_and_nan_returns_null(spark):
    scores = create_local_dataframe(
        spark, enumerate([0.5, 0.4999, NAN, None]), "id int, score double"
    )
    predictions = scores.select("id", binarize(col("score"), 0.5))
    assert_rows(predictions, [(0, 1), (1, 0), (2, None), (3, None)])


def test_grid_selection_breaks_ties_by_lowest_index_and_min_fbeta_is_inclusive(spark):
    rows = [
        ("a", 0, 0.8),
        ("a", 1, 0.91),
        ("a", 2, 0.91),
        ("b", 0, 83 / 100),
        ("c", 0, 0.8299),
    ]
    best_points = select_best_grid_points(
        create_local_dataframe(spark, rows, "v string, grid_idx int, fbeta double"),
        ["v"],
    )
    expected = [
        ("a", 1, 0.91, 3, True),
        ("b", 0, 0.83, 1, True),
        ("c", 0, 0.8299, 1, False),
    ]
    assert_rows(best_points, expected)


def test_tied_vote_predicts_zero_and_dropped_views_are_ignored(spark):
    votes_by_id = {1: [1, 1, 0], 2: [1, 0], 3: [1, None]}
    rows = [
        (id_, vote, True, 0.5) for id_, votes in votes_by_id.items() for vote in votes
    ]
    rows += [(2, 1, False, 0.9), (4, 1, False, 0.9)]
    votes = create_local_dataframe(
        spark, rows, "id int, vote int, kept boolean, score double"
    )
    expected = [(1, 3, 2, 0.5, 1), (2, 2, 1, 0.5, 0), (3, 1, 1, 0.5, 1)]
    assert_rows(tally_votes(votes, ["id"]), expected)


def test_review_queue_ranks_scores_within_rounding_error_by_id(spark, many_partitions):
    ranked_rows = [
        (9, 3, 0.1),
        (8, 2, 0.5 + 3e-12),
        (1, 2, 0.5 - 2e-13),
        (2, 2, 0.5 + 2e-13),
    ]
    ranked_rows += [(3, 2, 0.5), (0, 2, 0.5 - 1.9e-12)] + [
        (id_, 1, 0.7) for id_ in range(10, 40)
    ]
    schema = "queue string, id bigint, n_yes int, score double"
    flagged = create_local_dataframe(
        spark, [(q, *row) for q in "ab" for row in ranked_rows[::-1]], schema
    )
    expected = [
        (q, row[0], rank) for q in "ab" for rank, row in enumerate(ranked_rows, start=1)
    ]
    assert_rows(
        rank_review_queue(flagged, ["queue"]).select("queue", "id", "queue_rank"),
        expected,
    )


def test_submits_only_complete_experiments_and_replaces_them_on_rerun(spark, tmp_path):
    separable_rows = [
        (id_, run, 7, 1, score) for run in (2, 3) for id_, score in [(1, 0.6), (2, 0.1)]
    ]
    logged_runs = LoggedRuns(
        make_runs(
            spark, [(1, "good", "all", 0), (2, "good", "all", 1), (3, "gap", "all", 0)]
        ),
        make_log(spark, [(1, 1, 7, 1, 0.1), (2, 1, 7, 1, 0.9), *separable_rows]),
        make_table(spark, "train_y", [(1, 1), (2, 0)]),
    )
    unselected_run_rows = [(10, 1, 7, 1, 0.0), (11, 1, 7, 1, 1.0)]
    scores = make_log(
        spark,
        [
            (10, 2, 7, 1, 0.6),
            (11, 2, 7, 1, 0.5),
            (10, 3, 7, 1, 0.0),
            *unselected_run_rows,
        ],
    )
    template = make_table(spark, "submit_template", [(11, 1), (10, 0)])

    expected = [("good", 10, 1, True), ("good", 11, 0, True)]
    expected += [("gap", 10, 0, False), ("gap", 11, None, False)]
    assert_rows(logged_runs.submit(scores, template, str(tmp_path)), expected)

    def read_current_partitions(table):
        partition_dirs = (
            VersionedTableStore(spark, str(tmp_path)).current(table).items()
        )
        return {
            name.removeprefix("exp_name="): read_csv_lines(path)
            for name, path in partition_dirs
        }

    assert read_current_partitions("submissions") == {
        "good": [["10", "1"], ["11", "0"]]
    }
    assert read_current_partitions("unanswered") == {"gap": [["id"], ["11"]]}
    assert read_current_partitions("views")["gap"][1] == [
        "false",
        "all",
        "0.6",
        "1.0",
        "true",
    ]

    files_before = read_files_recursively(tmp_path)
    good_exp_scores = scores.filter("run_id != 3")
    logged_runs.submit(good_exp_scores.filter("id = 11"), template, str(tmp_path))
    assert read_current_partitions("submissions") == {}
    assert read_current_partitions("unanswered") == {
        "gap": [["id"], ["11"]],
        "good": [["id"], ["10"]],
    }

    logged_runs.submit(good_exp_scores, template.filter("id = 11"), str(tmp_path))
    assert read_current_partitions("submissions") == {"good": [["11", "0"]]}
    assert read_current_partitions("unanswered") == {"gap": [["id"], ["11"]]}
    assert files_before.items() <= read_files_recursively(tmp_path).items()


def test_uncommitted_version_is_ignored(spark, tmp_path):
    store = VersionedTableStore(spark, str(tmp_path))
    first_version_dir = store.publish(
        lambda version_dir: Path(version_dir, "table", "key=1").mkdir(parents=True)
    )
    (tmp_path / "edition-0002" / "table" / "key=1").mkdir(parents=True)
    assert store.current("table") == {"key=1": f"{first_version_dir}/table/key=1"}
    assert store.publish(lambda version_dir: None).endswith("edition-0003")
