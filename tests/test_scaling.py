"""Tests for the data skew helpers and the query plans that rely on them."""

import random
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, greatest, lit, spark_partition_id, when

from tests.support import assert_rows, collect_sorted_rows
from textscreen.operators import lookups, matrices
from textscreen.operators.lookups import (
    collect_bounded,
    join_lookup,
    create_local_dataframe,
)
from textscreen.operators.matrices import SparseRows, sum_over_batches
from textscreen.operators.ranking import add_row_numbers, add_running_totals
from textscreen.queries import (
    inputs,
    sampling,
    saved_models,
    score_logs,
    text,
    vocabulary,
)
from textscreen.sources import storage
from textscreen.sources.tables import read_table


@pytest.fixture
def plan_of(capsys, monkeypatch):
    """Capture a DataFrame's physical plan, treating inputs as large enough to skip repartitioning."""
    monkeypatch.setattr(storage, "ROW_GROUP_BYTES", 1)

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("largest_group", [float("inf"), 300])
def test_running_totals_with_skewed_and_null_keys(
    spark, many_partitions, largest_group
):
    group_sizes = {"hot": 300, None: 40, "single": 1, "small": 9}
    rows, expected = [], []
    for key, size in group_sizes.items():
        amounts = [i * 7 % 5 for i in range(size)]
        for i, (amount, running_total) in enumerate(zip(amounts, accumulate(amounts))):
            rows.append((key, -i, amount))
            expected.append((key, -i, amount, running_total, sum(amounts)))
    random.Random(1).shuffle(rows)
    df = create_local_dataframe(spark, rows, "key string, place int, amount int")
    totals_df = add_running_totals(
        df, ["key"], [desc("place")], ["amount"], largest_group
    )
    assert_rows(totals_df, expected)


def test_row_numbering_distributes_one_group_across_partitions(spark, many_partitions):
    numbered_df = add_row_numbers(spark.range(1000), [], [desc("id")], "place", start=1)
    rows = numbered_df.withColumn("task", spark_partition_id()).collect()
    assert all(row.place == 1000 - row.id for row in rows)
    assert len({row.task for row in rows}) > 1


def test_large_lookup_is_salted_not_broadcast(
    spark, many_partitions, monkeypatch, plan_of
):
    facts_df = spark.range(300).withColumn("run", greatest(col("id") - 290, lit(0)))
    runs_df = create_local_dataframe(
        spark, [(0, "hot"), (3, "cold"), (99, "unused")], "run bigint, name string"
    )
    broadcast_df = join_lookup(facts_df, runs_df, ["run"])
    assert "BroadcastHashJoin" in plan_of(broadcast_df)

    monkeypatch.setattr(lookups, "BROADCAST_BYTES", 10)
    salted_df = join_lookup(facts_df, runs_df, ["run"])
    assert "Broadcast" not in plan_of(salted_df)
    assert_rows(salted_df, collect_sorted_rows(broadcast_df))
    assert (
        salted_df.filter("run = 0").select(spark_partition_id()).distinct().count() > 1
    )


def test_salted_join_distributes_long_hot_key_across_partitions(spark, many_partitions):
    long_key = "x" * 10_000
    facts_df = spark.range(2_000).withColumn(
        "term", when(col("id") > 1, long_key).otherwise("rare")
    )
    lookup_df = create_local_dataframe(
        spark, [(long_key, 1_998), ("unused", 1)], "term string, df bigint"
    )
    joined_df = lookups.join_salted(facts_df, lookup_df, ["term"], "df", "left")
    assert_rows(
        joined_df.select("id", "df"),
        [(n, 1_998 if n > 1 else None) for n in range(2_000)],
    )
    assert (
        joined_df.filter("id > 1").select(spark_partition_id()).distinct().count() > 1
    )


def test_collect_bounded_rejects_oversized_input(spark):
    with pytest.raises(ValueError, match="The list takes 1,600 bytes"):
        collect_bounded(spark.range(100), "The list", limit=1000)


def test_partial_sums_use_tree_aggregation(spark, monkeypatch):
    monkeypatch.setattr(matrices, "FETCH_BYTES", 0)
    monkeypatch.setattr(matrices, "FAN_IN", 3)
    monkeypatch.setattr(matrices, "SLAB_SIZE", 4)
    count, matrix_sum = sum_over_batches(
        spark.range(0, 100, 1, 10),
        lambda batch: [
            len(batch),
            np.arange(6).reshape(2, 3) * batch["id"].to_numpy().sum(),
        ],
        [(), (2, 3)],
    )
    assert count == 100
    np.testing.assert_array_equal(matrix_sum, np.arange(6).reshape(2, 3) * 4950)


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.tuples(st.integers(0, 5), st.integers(0, 7))))
def test_sparse_products_match_dense_products(cells):
    rows, columns = np.array(cells, dtype=np.int64).reshape(-1, 2).T
    dense = np.zeros((6, 8))
    factor = np.arange(24.0).reshape(8, 3)
    np.add.at(dense, (rows, columns), 1)
    sparse = SparseRows.counting(rows, columns, 6)
    np.testing.assert_allclose(sparse.times(factor), dense @ factor)
    np.testing.assert_allclose(
        sparse.transposed(8).times(factor[:6]), dense.T @ factor[:6]
    )


@pytest.mark.parametrize(
    ("query", "shuffles", "python_steps"),
    [
        (text.normalize_text, 0, 0),
        (text.remove_stop_words, 0, 0),
        (text.raw_text_statistics, 0, 0),
        (text.clean_text_statistics, 0, 2),
        (vocabulary.approx_vocabulary_size, 1, 2),
        (vocabulary.term_counts, 0, 0),
        (vocabulary.tfidf_for_new_records, 1, 1),
        (inputs.check_id_alignment, 1, 0),
        (score_logs.seed_mean_scores, 1, 0),
        (score_logs.fold_mean_scores, 1, 0),
        (saved_models.validation_loss_curve, 1, 1),
    ],
)
def test_shuffle_and_python_operator_counts(
    spark, tiny_dir, plan_of, query, shuffles, python_steps
):
    """Rows are sent to Python at most once: plans with two operators have one per record table."""
    plan = plan_of(query(spark, tiny_dir))
    assert plan.count(" Exchange ") == shuffles
    assert plan.count("ArrowEvalPython") + plan.count("MapInArrow") == python_steps
    assert "BatchEvalPython" not in plan


def test_predicate_pushdown_and_column_pruning(spark, tiny_dir, plan_of):
    plan = plan_of(score_logs.seed_mean_scores(spark, tiny_dir))
    assert "GreaterThanOrEqual(score,0.0)" in plan
    assert "struct<id:bigint,judgement:int>" in plan
    assert "scored_at" not in plan


def test_sampling_avoids_single_partition_exchange(spark, tiny_dir, plan_of):
    assert "SinglePartition" not in plan_of(sampling.undersample_ratio(spark, tiny_dir))
