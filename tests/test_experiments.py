"""End-to-end experiment tests, from input data to output files."""

import json
import shutil
from pathlib import Path
from statistics import mean

import numpy as np
import pytest
from tests.support import read_csv_lines, write_tables
from textscreen import cli
from textscreen.layout import FEATURE_COLUMNS
from textscreen.sources.tables import read_table

N_TREES = 10
# To save time, jobs that train dozens of models must reach the same accuracy with fewer trees.
FEW_TREES = 3


def read_template_ids(spark, data_dir):
    return sorted(
        row.id for row in read_table(spark, data_dir, "submit_template").collect()
    )


# A positive label requires both signal features, so grid point 0 (a single split) must score worse.
GRID = {"num_leaves": [2, 4], "min_leaf_records": [2], "column_share": [1.0]}
SIGNAL_FEATURE_INDICES = [
    FEATURE_COLUMNS.index(name) for name in ("embed_pca_003", "embed_pca_100")
]
TEST_IDS = [500 - index for index in range(24)]


def make_rows(n_rows):
    features = np.zeros((n_rows, len(FEATURE_COLUMNS)))
    features[:, SIGNAL_FEATURE_INDICES] = [
        [index % 3 == 0, index % 2 == 0] for index in range(n_rows)
    ]
    return features, features[:, SIGNAL_FEATURE_INDICES].all(axis=1).astype(int)


@pytest.fixture(scope="module")
def command(spark, tmp_path_factory):
    """Run an experiment on CSVs with an index column and nonstandard headers; return its CLI args."""
    data_dir = tmp_path_factory.mktemp("data")
    output_dir = tmp_path_factory.mktemp("out")

    def write_indexed_csv(name, header, rows):
        lines = [["", *header], *([index, *row] for index, row in enumerate(rows))]
        (data_dir / name).write_text(
            "".join(",".join(map(str, line)) + "\n" for line in lines)
        )

    header = [f"vector={index % 64:03}" for index in range(len(FEATURE_COLUMNS))]
    train_x, train_y = make_rows(120)
    write_indexed_csv("train_x.csv", header, train_x)
    write_indexed_csv("train_y.csv", ["judgement"], train_y[:, None])
    write_indexed_csv("test_x.csv", header, make_rows(len(TEST_IDS))[0])
    (data_dir / "sample_submit.csv").write_text(
        "".join(f"{id_},0\n" for id_ in TEST_IDS)
    )

    args = ["experiment", "--csv", "--data", str(data_dir), "--grid", json.dumps(GRID)]
    args += "--exp-name first --folds 2 --ratio 4 --round-limit 1 --random-states 1 2".split()
    args += ["--out", str(output_dir)]
    assert cli.main(args) == 0
    return args


@pytest.fixture
def reports(command):
    return Path(command[-1], "first", "attempt-0001")


def test_submission_is_correct_and_sorted_by_id(reports):
    expected = sorted(zip(TEST_IDS, make_rows(len(TEST_IDS))[1]))
    assert read_csv_lines(reports / "submission") == [
        list(map(str, row)) for row in expected
    ]


def test_reports_cover_all_grid_points_and_best_model(reports):
    for grid_idx in (0, 1):
        lines = read_csv_lines(
            reports / "oof" / "view_name=tfidf_embed" / f"grid_idx={grid_idx}"
        )
        assert lines[0] == ["id", "score_1", "score_2"] and len(lines) == 121
    confusion_cells = {
        " ".join(line[1:5]) for line in read_csv_lines(reports / "confusion")[1:]
    }
    assert confusion_cells == {"1 1 1 20", "1 0 0 100", "1 0 1 0", "1 1 0 0"}
    assert read_csv_lines(reports / "predictions")[0] == ["id", "pred_tfidf_embed"]


def test_predict_classifies_new_rows_using_saved_attempt(spark, reports, tmp_path):
    features, labels = make_rows(7)
    test_x = [(id_, *map(int, row)) for id_, row in enumerate(features)]
    data_dir = write_tables(spark, tmp_path / "data", test_x=test_x)
    output_dir = tmp_path / "out"
    assert (
        cli.main(
            [
                "predict",
                f"--attempt={reports}",
                f"--data={data_dir}",
                f"--out={output_dir}",
            ]
        )
        == 0
    )
    assert read_csv_lines(output_dir / "submission") == [
        [str(id_), str(label)] for id_, label in enumerate(labels)
    ]


def test_predict_from_csv_preserves_template_row_order(command, reports, tmp_path):
    predict_args = ["predict", "--csv", f"--data={command[3]}", f"--out={tmp_path}"]
    assert cli.main([*predict_args, f"--attempt={reports}"]) == 0
    expected = zip(TEST_IDS, make_rows(len(TEST_IDS))[1])
    assert read_csv_lines(tmp_path / "submission") == [
        list(map(str, row)) for row in expected
    ]
