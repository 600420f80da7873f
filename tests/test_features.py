"""Tests for the feature extraction job and feature views."""

import shutil
from dataclasses import replace

import numpy as np
import pytest

from tests import brute_force
from tests.odd_rows import PIECES, STOP_WORDS, TEST, TRAIN, WEIGHTS
from tests.support import assert_rows, make_table
from textscreen import cli
from textscreen.layout import VIEWS, view_columns
from textscreen.operators.views import pack_blocks
from textscreen.schemas import SchemaError
from textscreen.sources.tables import read_table


def assert_vectors_fitted_on(features, records):
    """Assert that all five vector columns match PCA or SVD projections fitted on ``records``."""
    features_by_key = {(row.split, row.id): row for row in features}

    def get_vectors(column):
        return [features_by_key[record[:2]][column] for record in records]

    tokens = [brute_force.token_ids(*record[2:4], PIECES)[:256] for record in records]
    embeddings = np.array([brute_force.embedding(ids, WEIGHTS) for ids in tokens])
    brute_force.assert_matches_svd_projection(
        get_vectors("embed_pca"), embeddings - embeddings.mean(0)
    )
    for index, field in ((2, "title"), (3, "abstract")):
        texts = [
            brute_force.clean_text(record[index], STOP_WORDS) for record in records
        ]
        for weighting in ("tfidf", "count"):
            matrix = brute_force.term_matrix(
                texts, brute_force.build_vocabulary(texts), weighting
            )
            brute_force.assert_matches_svd_projection(
                get_vectors(f"{field}_{weighting}_svd"), matrix
            )


def test_cli_builds_features_from_csv_records(spark, odd_dir, tmp_path):
    data_dir = tmp_path / "data"
    output_dir = str(tmp_path / "out")
    shutil.copytree(
        f"{odd_dir}/encoder_vocab.parquet", data_dir / "encoder_vocab.parquet"
    )
    (data_dir / "train.csv").write_text(
        'id,title,abstract,judgement\n1,"The, trials",NA,1\n'
    )
    (data_dir / "test.csv").write_text("id,title,abstract\n2,dose,risk\n")
    assert (
        cli.main(["features", "--csv", "--data", str(data_dir), "--out", output_dir])
        == 0
    )
    counts = read_table(spark, output_dir, "train_x").select(
        "id", "title_num_chars", "abstract_num_chars"
    )
    assert_rows(counts, [(1, len("trial"), len("miss"))])


def test_view_column_counts():
    assert [len(view_columns(view)) for view in VIEWS] == [
        390,
        134,
        134,
        134,
        262,
        262,
        262,
    ]


def test_errors_identify_unknown_views_and_missing_columns(spark):
    with pytest.raises(ValueError, match="Unknown feature view 'tfidf'"):
        view_columns("tfidf")
    with pytest.raises(SchemaError, match="column embed_pca_005 is absent"):
        pack_blocks(make_table(spark, "train_x", []).drop("embed_pca_005"), ["embed"])
