"""Tests that compare threshold tuning with a brute-force search over all scores."""

import random
from collections import defaultdict

import pytest

from tests import brute_force
from tests.support import assert_rows, collect_sorted_rows, run_sql
from textscreen.operators import lookups, ranking
from textscreen.operators.lookups import create_local_dataframe
from textscreen.operators.metrics import unpivot_confusion_counts
from textscreen.operators.thresholds import (
    evaluate_scores,
    sweep_thresholds,
    tune_on_other_folds,
    tune_threshold,
    tune_threshold_approximately,
)
from textscreen.queries.score_logs import SEED_MEAN_SCORES_SQL, approx_score_quantiles
from textscreen.queries.thresholds import approx_best_threshold

_rng = random.Random(2)
SCORERS = {
    "spread": lambda judgement: _rng.random() ** (1 if judgement else 4),
    "few scores": lambda judgement: _rng.choice([0.0, 0.5, 1.0][judgement:]),
    "one bin": lambda judgement: 0.3 + (_rng.random() + judgement / 2) * 1e-9,
    "extremes": lambda judgement: _rng.choice(
        [0.0, 5e-324, 1e-30, 1 - 1e-16, 1.0][judgement:]
    ),
    "constant": lambda judgement: 0.25,
    "inverted": lambda judgement: _rng.random() / (9 if judgement else 1),
}
ROWS = [
    (run, i % 3 + 1, judgement, scorer(judgement))
    for run, scorer in SCORERS.items()
    for i, judgement in enumerate([1] * 5 + [0] * (400 if run == "spread" else 120))
]
ROWS += [
    ("no positives", fold, 0, score) for fold, score in [(1, 0.9), (1, 0.2), (2, 0.89)]
]
ROWS += [
    ("lone positive", 1, 1, 0.1),
    ("lone positive", 2, 0, 0.7),
    ("one fold", 4, 1, 0.5),
]


def group_score_pairs(rows):
    groups = defaultdict(list)
    for run, _, judgement, score, *_ in rows:
        groups[run].append((judgement, score))
    return groups


def expected_threshold_metrics(pairs, threshold):
    counts = brute_force.confusion_counts(pairs, threshold)
    return threshold, *counts, float(brute_force.f7_score(pairs, threshold))


@pytest.fixture
def scored(spark, many_partitions):
    return create_local_dataframe(
        spark, ROWS, "run string, fold int, judgement int, score double"
    )


@pytest.fixture(params=["small", "huge"])
def any_size(request, monkeypatch):
    """Also exercise the code paths for lookups and bins that are too large for one task."""
    if request.param == "huge":
        monkeypatch.setattr(lookups, "BROADCAST_BYTES", 0)
        monkeypatch.setattr(ranking, "ROWS_PER_TASK", 0)


def test_threshold_sweep_covers_every_distinct_score(scored):
    expected = [
        (run, *expected_threshold_metrics(pairs, score))
        for run, pairs in group_score_pairs(ROWS).items()
        for score in {score for _, score in pairs}
    ]
    assert_rows(sweep_thresholds(scored, ["run"]).drop("pos", "neg"), expected)


def test_best_threshold_matches_brute_force(scored, any_size):
    expected = [
        (run, *expected_threshold_metrics(pairs, brute_force.best_threshold(pairs)))
        for run, pairs in group_score_pairs(ROWS).items()
    ]
    assert_rows(tune_threshold(scored, ["run"]), expected)


def test_evaluate_scores_includes_auc(scored):
    expected = [
        (
            run,
            *expected_threshold_metrics(pairs, brute_force.best_threshold(pairs)),
            brute_force.auc(pairs),
        )
        for run, pairs in group_score_pairs(ROWS).items()
    ]
    columns = ["run", "threshold", "tp", "fp", "fn", "tn", "fbeta", "auc"]
    assert_rows(evaluate_scores(scored, ["run"]).select(columns), expected)


def test_held_out_fold_uses_threshold_tuned_on_other_folds(scored, any_size):
    expected = []
    for run, fold in {row[:2] for row in ROWS}:
        held_out_pairs = [row[2:] for row in ROWS if row[:2] == (run, fold)]
        if tuning_pairs := [
            row[2:] for row in ROWS if row[0] == run and row[1] != fold
        ]:
            expected.append(
                (
                    run,
                    fold,
                    *expected_threshold_metrics(
                        held_out_pairs, brute_force.best_threshold(tuning_pairs)
                    ),
                )
            )
    assert_rows(tune_on_other_folds(scored, ["run"]), expected)


def test_ties_resolve_to_highest_threshold(spark):
    rows = [(1, 0.9), (0, 0.5), (0, 0.5), (1, 0.1)]
    scores_df = create_local_dataframe(spark, rows, "judgement int, score double")
    assert_rows(tune_threshold(scores_df, [], beta=1), [(0.9, 1, 0, 1, 2, 2 / 3)])


def test_approximate_threshold_fbeta_is_within_tolerance(spark):
    large_run_rows = [
        ("many", 1, j, _rng.random() ** (1 if j else 9)) for j in [0, 0, 0, 1] * 250
    ]
    scores_df = create_local_dataframe(
        spark,
        ROWS + large_run_rows,
        "run string, fold int, judgement int, score double",
    )
    results = {
        row.run: row
        for row in tune_threshold_approximately(scores_df, ["run"], 0.05).collect()
    }
    for run, pairs in group_score_pairs(ROWS + large_run_rows).items():
        best_f7 = brute_force.f7_score(pairs, brute_force.best_threshold(pairs))
        assert results[run][1:] == expected_threshold_metrics(
            pairs, results[run].threshold
        )
        assert best_f7 - 0.05 <= results[run].fbeta <= float(best_f7)


def test_approx_best_threshold(spark, tiny_dir):
    groups = group_score_pairs(
        collect_sorted_rows(run_sql(SEED_MEAN_SCORES_SQL, tiny_dir))
    )
    rows = approx_best_threshold(spark, tiny_dir).collect()
    assert sorted(row.run_id for row in rows) == sorted(groups)
    for row in rows:
        pairs = groups[row.run_id]
        threshold, tp, fp, fn, _, f7 = expected_threshold_metrics(pairs, row.threshold)
        assert row[1:] == (len(pairs), tp + fn, threshold, tp, fp, f7)
        assert (
            f7 >= brute_force.f7_score(pairs, brute_force.best_threshold(pairs)) - 0.005
        )


def test_approx_score_quantiles(spark, small_dir):
    groups = group_score_pairs(
        collect_sorted_rows(run_sql(SEED_MEAN_SCORES_SQL, small_dir))
    )
    rows = approx_score_quantiles(spark, small_dir).collect()
    assert len(rows) == 7 * len(
        {(run, j) for run, pairs in groups.items() for j, _ in pairs}
    )
    for run, judgement, pct, n_records, quantile in rows:
        scores = [score for j, score in groups[run] if j == judgement]
        assert n_records == len(scores) and quantile in scores
        assert 100 * sum(score < quantile for score in scores) <= (pct + 1) * len(
            scores
        )
        assert 100 * sum(score <= quantile for score in scores) >= (pct - 1) * len(
            scores
        )


def test_confusion_matrix_includes_zero_count_cells(spark):
    counts_df = create_local_dataframe(
        spark, [(0, 3, 0, 2)], "tp bigint, fp bigint, fn bigint, tn bigint"
    )
    expected = [(0, 0, 2, 0.4), (0, 1, 3, 0.6), (1, 0, 0, 0.0), (1, 1, 0, 0.0)]
    assert_rows(unpivot_confusion_counts(counts_df, []), expected)
