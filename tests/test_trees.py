"""Tests for scoring, loss curves, early stopping and feature importance on hand-built trees."""

import math
from statistics import mean

import pytest

from tests import brute_force
from tests.odd_trees import MODELS, ROWS, make_features, make_trees
from tests.support import assert_rows
from textscreen.operators import trees as tree_scoring
from textscreen.operators.early_stopping import apply_early_stopping
from textscreen.operators.lookups import create_local_dataframe
from textscreen.operators.trees import score_views, run_with_models
from textscreen.schemas import SchemaError


@pytest.mark.parametrize("max_nodes", [tree_scoring.MAX_NODES, 15])
def test_scores_are_averaged_over_folds_then_seeds(spark, monkeypatch, max_nodes):
    monkeypatch.setattr(tree_scoring, "MAX_NODES", max_nodes)
    expected = []
    for row in ROWS:
        *fold_scores, other_seed_score, narrow_score = (
            brute_force.predict_probability(m, row) for m in MODELS.values()
        )
        wide_score = mean([mean(fold_scores), other_seed_score])
        expected += [
            (row["id"], "wide", 3, wide_score),
            (row["id"], "narrow", 1, narrow_score),
        ]
    assert_rows(score_views(make_trees(spark), make_features(spark)), expected)


def test_scores_are_identical_when_view_exceeds_max_nodes(spark, monkeypatch):
    expected = sorted(score_views(make_trees(spark), make_features(spark)).collect())
    monkeypatch.setattr(tree_scoring, "MAX_NODES", 4)
    assert (
        sorted(score_views(make_trees(spark), make_features(spark)).collect())
        == expected
    )


def test_schema_error_names_missing_feature(spark):
    with pytest.raises(SchemaError, match="column b is absent"):
        score_views(make_trees(spark), make_features(spark).drop("b"))


def test_log_loss_per_boosting_round(spark, many_partitions):
    def log_loss(model, row):
        probability = brute_force.predict_probability(model, row)
        return -math.log(probability if row["judgement"] else 1 - probability)

    features_df = make_features(spark)
    curves_df = run_with_models(
        make_trees(spark),
        lambda models: models.loss_curves(
            models.pack(features_df).join(features_df, "id")
        ),
    )
    expected = [
        (*key, n, len(ROWS), mean(log_loss(model[:n], row) for row in ROWS))
        for key, model in MODELS.items()
        for n in range(1, len(model) + 1)
    ]
    assert_rows(curves_df, expected)


def test_early_stopping_respects_patience(spark):
    cases = {
        "a later low is ignored": ([5, 4, 6, 6, 1], (5, 2, 4.0, 4, True)),
        "ties keep the earlier": ([5, 4, 4], (3, 2, 4.0, 3, False)),
        "stops at the last tree": ([1, 2, 2], (3, 1, 1.0, 3, True)),
        "improves just in time": ([3, 4, 2, 5], (4, 3, 2.0, 4, False)),
    }
    rows = [
        (name, 7, 1, n, float(loss))
        for name, (losses, _) in cases.items()
        for n, loss in enumerate(losses, start=1)
    ]
    schema = (
        "view_name string, random_state int, fold int, round_no int, log_loss double"
    )
    result_df = apply_early_stopping(
        create_local_dataframe(spark, rows, schema), patience=2
    )
    assert_rows(
        result_df, [(name, 7, 1, *expected) for name, (_, expected) in cases.items()]
    )
