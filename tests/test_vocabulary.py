"""Tests that compare vocabularies and term weights with dense matrices built in plain Python."""

import pytest

from tests import brute_force
from tests.odd_rows import CORPUS, STOP_WORDS
from tests.support import assert_rows
from textscreen.operators import lookups
from textscreen.operators.lookups import create_local_dataframe
from textscreen.operators.vocabulary import Pruning, fit_vocabulary
from textscreen.queries import vocabulary as queries

FIELD_INDICES = {"title": 2, "abstract": 3}
TRAIN, TEST = (
    [row for row in CORPUS if row[0] == split] for split in ("train", "test")
)


def clean_field(rows, field):
    return [
        brute_force.clean_text(row[FIELD_INDICES[field]], STOP_WORDS) for row in rows
    ]


def entries(rows, fitted_on):
    """Yield (split, id, field, term, term index, count, weight) for each nonzero matrix entry."""
    for field in FIELD_INDICES:
        vocabulary = brute_force.build_vocabulary(clean_field(fitted_on, field))
        counts = brute_force.term_matrix(clean_field(rows, field), vocabulary, "count")
        weights = brute_force.term_matrix(clean_field(rows, field), vocabulary, "tfidf")
        for row_idx, term_idx in zip(
            *(indices.tolist() for indices in counts.nonzero())
        ):
            values = int(counts[row_idx, term_idx]), float(weights[row_idx, term_idx])
            yield (
                *rows[row_idx][:2],
                field,
                list(vocabulary)[term_idx],
                term_idx,
                *values,
            )


def test_pruned_vocabulary(spark, odd_dir, many_partitions):
    expected = [
        (field, term, term_idx, *frequencies)
        for field in FIELD_INDICES
        for term_idx, (term, frequencies) in enumerate(
            brute_force.build_vocabulary(clean_field(CORPUS, field)).items()
        )
    ]
    assert_rows(queries.pruned_vocabulary(spark, odd_dir), expected)


def test_both_pruning_bounds_are_inclusive(spark):
    texts = [
        (" ".join(f"in{doc_freq}" for doc_freq in (6, 7, 29, 30) if i < doc_freq),)
        for i in range(100)
    ]
    texts = create_local_dataframe(spark, texts, "title string")
    vocabulary_df = fit_vocabulary(texts, Pruning(0.07, 0.29), ["title"])
    assert_rows(vocabulary_df.select("term", "df"), [("in7", 7), ("in29", 29)])


def test_term_counts(spark, odd_dir):
    assert_rows(
        queries.term_counts(spark, odd_dir),
        [row[:6] for row in entries(CORPUS, CORPUS)],
    )


@pytest.mark.parametrize("broadcast_bytes", [lookups.BROADCAST_BYTES, 500])
def test_tfidf_weights_with_and_without_broadcast(
    spark, odd_dir, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(lookups, "HOT_ROW_BYTES", 100)
    expected = [(*row[:4], row[6]) for row in entries(CORPUS, CORPUS)]
    assert_rows(queries.tfidf_weights(spark, odd_dir), expected)


def test_new_records_use_saved_vocabulary(spark, odd_dir):
    expected = [(*row[1:4], *row[5:]) for row in entries(TEST, fitted_on=TRAIN)]
    assert_rows(queries.tfidf_for_new_records(spark, odd_dir), expected)


def test_approx_vocabulary_size(spark, odd_dir):
    rows = queries.approx_vocabulary_size(spark, odd_dir).collect()
    assert len({(row.field, row.stage) for row in rows}) == 4
    for field, stage, n_occurrences, n_terms in rows:
        raw_texts = [
            brute_force.fill_missing(row[FIELD_INDICES[field]]).lower()
            for row in CORPUS
        ]
        texts = raw_texts if stage == "raw" else clean_field(CORPUS, field)
        terms = [term for text in texts for term in brute_force.terms(text)]
        assert n_occurrences == len(terms)
        assert n_terms == pytest.approx(len(set(terms)), rel=0.05)
