import pytest
from pyspark.sql.functions import array_max, col, isnotnull, when

from tests.llm.corpus import physical_plan
from tests.support import assert_rows
from textscreen.llm import wide_rows
from textscreen.llm.wide_rows import (
    join_wide,
    search_model_shards,
    split_by_bloom_filter,
)
from textscreen.operators import lookups
from textscreen.operators.lookups import create_local_dataframe
from textscreen.sources.storage import materialize

ROWS = [(n, f"text {n}") for n in range(-100, 100)] + [
    (None, "no id"),
    (3, "again"),
    (3, None),
]
LOOKUP = [(n, 1) for n in range(0, 300, 3)] + [(None, 1), (2**40, 1)]


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
@pytest.mark.parametrize(("filter_words", "filter_keys"), [(4, 1000), (4, 0)])
def test_saturated_or_disabled_bloom_filter_preserves_join_result(
    spark, monkeypatch, how, filter_words, filter_keys
):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(wide_rows, "FILTER_WORDS", filter_words)
    monkeypatch.setattr(wide_rows, "FILTER_KEYS", filter_keys)
    docs = create_local_dataframe(spark, ROWS, "doc_id int, text string")
    lookup = create_local_dataframe(spark, LOOKUP, "doc_id bigint, n int")
    expected = docs.join(lookup, "doc_id", how).collect()
    assert_rows(join_wide(docs, lookup, ["doc_id"], how), expected)


def test_bloom_filter_keeps_known_keys_with_few_false_positives_and_no_shuffle(
    spark, monkeypatch
):
    monkeypatch.setattr(wide_rows, "FILTER_WORDS", 256)
    candidates, unmatched = split_by_bloom_filter(
        spark.range(20_000), spark.range(1_000), ["id"]
    )
    candidate_ids = {row.id for row in candidates.collect()}
    assert candidate_ids >= set(range(1_000)) and len(candidate_ids) < 1_400
    assert unmatched.count() == 20_000 - len(candidate_ids)
    assert "hashpartitioning" not in physical_plan(unmatched)


def test_join_wide_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="'full'"):
        join_wide(spark.range(1), spark.range(1), ["id"], "full")


def test_additional_shards_materialize_only_distinct_matches(spark, monkeypatch):
    materialized = []

    def materialize_spy(df):
        materialized.append(materialize(df))
        return materialized[-1]

    monkeypatch.setattr(wide_rows, "materialize", materialize_spy)
    cases = [("a", "a"), ("abc", "c"), ("x", None), (None, None), *[("ab", "b")] * 50]
    docs = create_local_dataframe(spark, [case[:1] for case in cases], "text string")
    searches = (when(col("text").contains(letter), letter) for letter in "abc")
    assert_rows(
        search_model_shards(docs, col("text"), searches, isnotnull, array_max), cases
    )
    assert [df.count() for df in materialized] == [2, 1, 2]
    assert not any("text" in df.columns for df in materialized)
