"""Tests for fold assignment and sampling: exact sizes, source folds and partition independence."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from tests.support import assert_rows, make_table, collect_sorted_rows, write_tables
from textscreen.operators.sampling import Folds, balance_classes
from textscreen.queries import sampling as queries

LABELS = {2**40 + 3 * i: int(i < 103) for i in range(2500)}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    records = [(id_, None, "same text", judgement) for id_, judgement in LABELS.items()]
    return write_tables(spark, tmp_path_factory.mktemp("labels"), train_records=records)


@pytest.fixture(scope="module")
def fold_of(spark, data_dir):
    return {
        row.id: row.fold for row in queries.stratified_folds(spark, data_dir).collect()
    }


def make_labels(spark, judgements):
    return make_table(spark, "train_y", enumerate(judgements))


def test_round_robin_fold_assignment_continues_across_classes(fold_of):
    expected = Counter((i % 5 + 1, j) for i, j in enumerate(sorted(LABELS.values())))
    assert Counter((fold, LABELS[id_]) for id_, fold in fold_of.items()) == expected


def test_folds_depend_on_random_state_not_id_order(spark, fold_of):
    ordered_folds = [fold_of[id_] for id_ in sorted(fold_of)]
    steps = Counter(
        (curr - prev) % 5 for prev, curr in zip(ordered_folds, ordered_folds[1:])
    )
    assert max(steps.values()) < 0.25 * len(fold_of)
    reseeded_df = Folds.deal(
        make_table(spark, "train_y", LABELS.items()), random_state=778
    ).seats
    assert sum(
        fold_of[row.id] == row.fold for row in reseeded_df.collect()
    ) < 0.25 * len(fold_of)


def test_samples_have_exact_sizes_and_come_from_training_folds(
    spark, data_dir, fold_of
):
    samples = queries.undersample_ratio(spark, data_dir).collect()
    assert all(LABELS[row.id] == row.judgement for row in samples)
    assert all(fold_of[row.id] == row.home_fold != row.fold for row in samples)
    for fold in range(1, 6):
        n_positives = sum(
            LABELS[id_] for id_, home_fold in fold_of.items() if home_fold != fold
        )
        for judgement, target_size in [(1, n_positives), (0, 20 * n_positives)]:
            class_sample = [
                row for row in samples if (row.fold, row.judgement) == (fold, judgement)
            ]
            assert sorted(row.draw_no for row in class_sample) == list(
                range(1, target_size + 1)
            )
            assert len({row.home_fold for row in class_sample}) == 4
    distinct_positives = len(
        {(row.fold, row.id) for row in samples if row.judgement == 1}
    )
    assert distinct_positives / (4 * 103) == pytest.approx(0.63, abs=0.05)


def test_sampling_is_independent_of_row_order_and_partitioning(
    spark, data_dir, request
):
    sampled_rows = collect_sorted_rows(queries.undersample_ratio(spark, data_dir))
    balanced_rows = collect_sorted_rows(queries.undersample_balanced(spark, data_dir))
    request.getfixturevalue("many_partitions")
    shuffled_df = make_table(spark, "train_y", reversed(LABELS.items())).repartition(7)
    assert_rows(Folds.deal(shuffled_df).draw(), sampled_rows)
    assert_rows(balance_classes(shuffled_df), balanced_rows)


def test_predefined_folds_can_be_resampled(spark):
    assigned_df = make_labels(spark, [1] * 6 + [0] * 60).withColumn(
        "fold", when(col("id").isin(0, 1, *range(6, 26)), 1).otherwise(2)
    )
    samples_df = Folds.given(assigned_df, n_fold=2).draw(ratio=3)
    expected = [(1, 2, 1, 4), (1, 2, 0, 12), (2, 1, 1, 2), (2, 1, 0, 6)]
    assert_rows(samples_df.groupBy("fold", "home_fold", "judgement").count(), expected)


@pytest.mark.parametrize(
    ("judgements", "message"),
    [
        ([0] * 30 + [1], "fold 1 has no positive"),
        ([0] * 490 + [1] * 10, "needs 400 negatives"),
    ],
)
def test_infeasible_targets_fail_before_sampling(spark, judgements, message):
    folds = Folds.deal(make_labels(spark, judgements))
    assert not all(row.feasible for row in folds.targets(ratio=50).collect())
    with pytest.raises(ValueError, match=message):
        folds.draw(ratio=50)


def test_balancing_keeps_all_minority_class_records(spark, data_dir):
    rows = queries.undersample_balanced(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == [
        (j, n) for j in (0, 1) for n in range(1, 104)
    ]
    assert all(LABELS[row.id] == row.judgement for row in rows)
    assert len({row.id for row in rows if row.judgement == 1}) == 103


def test_balancing_handles_equal_or_missing_classes(spark):
    balanced_df = balance_classes(make_labels(spark, [0] * 20 + [1] * 20))
    assert_rows(
        balanced_df.filter("judgement = 0").select("id"), [(id_,) for id_ in range(20)]
    )
    assert balance_classes(make_labels(spark, [1, 1])).isEmpty()


def test_draw_counts_samples_once_and_matches_per_ratio_samples(spark, monkeypatch):
    folds = Folds.deal(make_labels(spark, [1] * 7 + [0] * 60), n_fold=3)
    ratios = [1, 4]
    samples = [
        Counter(collect_sorted_rows(folds.draw(ratio).select("id", "fold")))
        for ratio in ratios
    ]
    expected = []
    for id_ in {id_ for sample in samples for id_, _ in sample}:
        counts_by_ratio = (
            [sample[id_, fold] for fold in folds.numbers] for sample in samples
        )
        expected.append(
            (id_, *(counts if any(counts) else None for counts in counts_by_ratio))
        )

    calls, original_draw = [], Folds.draw
    monkeypatch.setattr(
        Folds, "draw", lambda *args: calls.append(args) or original_draw(*args)
    )
    assert sorted(map(tuple, folds.draw_counts(ratios).collect())) == sorted(expected)
    assert len(calls) == 1
