"""Tests for CSV I/O, the ledger, schema validation and the stores used for job recovery."""

from itertools import product
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit, raise_error, randn, spark_partition_id

from tests.support import assert_rows, make_table
from textscreen.operators.alignment import profile_tables
from textscreen.operators.lookups import create_local_dataframe
from textscreen.schemas import SchemaError
from textscreen.session import run_concurrently
from textscreen.sources import csv_files
from textscreen.sources.artifacts import ArtifactStore, compute_fingerprint
from textscreen.sources.merged_table import create_counter_table
from textscreen.sources.storage import get_shared_dir, get_size_bytes, write_table
from textscreen.sources.tables import read_table, table_path


def test_csv_roundtrip_preserves_special_characters(spark, tmp_path):
    special_chars = '\r\n",\\ \t\x00#é\N{ZERO WIDTH NO-BREAK SPACE}'
    texts = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product(special_chars, repeat=length)
    ]
    rows = [
        (id_, text, text[::-1]) for id_, text in enumerate([*texts, 'x"y,\n' * 100_000])
    ]
    path = str(tmp_path / "test.csv")
    csv_files.write_records(make_table(spark, "test_records", rows), path, "test")
    assert_rows(csv_files.read_records(spark, path, "test"), rows)


def test_reads_records_from_external_csv(spark, tmp_path):
    path = tmp_path / "train.csv"
    path.write_bytes(
        b'id,title,abstract,judgement\r\n1,NA,"a ""b""",1\r\n2, NA ,"",0\r\n'
    )
    records_df = csv_files.read_records(spark, str(path), "train")
    assert_rows(records_df, [(1, None, 'a "b"', 1), (2, " NA ", None, 0)])
    inferred_df = csv_files.read_csv(spark, str(path), None)
    assert [dtype for _, dtype in inferred_df.dtypes] == [
        "int",
        "string",
        "string",
        "int",
    ]


@pytest.mark.parametrize(
    ("content", "problem"),
    [
        ("id,Title,abstract\n1,a,b\n", "test.csv has no columns named title"),
        ("id,title,abstract,id\n1,a,b,2\n", "test.csv has 2 columns named id"),
        ("id,title,abstract\nx,a,b\n", "FAILED_READ_FILE"),
        ("", "has no header"),
    ],
)
def test_read_fails_on_invalid_header_or_malformed_row(
    spark, tmp_path, content, problem
):
    (tmp_path / "test.csv").write_text(content)
    with pytest.raises(Exception, match=problem):
        csv_files.read_records(spark, str(tmp_path / "test.csv"), "test").collect()


def test_import_resolves_columns_by_name_and_repartitions_large_file(spark, tmp_path):
    export_dir = tmp_path / "my exports"
    export_dir.mkdir()
    (export_dir / "a.csv").write_text(
        '\ufeffabstract,"x,y",id,title\r\nA,"1\n2",-1,T\r\n'
    )
    (export_dir / "b.csv").write_text(
        "title,id,abstract\n" + "".join(f"t,{n},a\n" for n in range(99))
    )
    imported_df = csv_files.import_records(
        spark, str(export_dir), "test", str(tmp_path / "table")
    )
    assert_rows(
        imported_df, [(-1, "T", "A", ["x,y"]), *((n, "t", "a", []) for n in range(99))]
    )
    partition_ids_df = (
        imported_df.filter("id >= 0").select(spark_partition_id()).distinct()
    )
    assert partition_ids_df.count() > spark.sparkContext.defaultParallelism / 2


def test_rejects_part_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "one.csv").write_text(",a,b\n0,1,2\n")
    (tmp_path / "two.csv").write_text(",b,a\n1,2,1\n")
    with pytest.raises(
        SchemaError, match="differ in their headers: .*one.csv and .*two.csv"
    ):
        csv_files.read_numeric_csv(spark, str(tmp_path))


@pytest.mark.parametrize(
    ("names", "unique"),
    [("x x y x", "x x_1 y x_2"), ("x x x_1", "x x_2 x_1"), ("", "")],
)
def test_deduplicates_column_names(names, unique):
    assert csv_files.deduplicate_column_names(names.split()) == unique.split()


def test_reads_numeric_csv_with_row_index(spark, tmp_path):
    (tmp_path / "x.csv").write_text(",a,a,judgement\n0,1.5,,1\n1,NaN,-2e-3,\n")
    df = csv_files.read_numeric_csv(spark, str(tmp_path / "x.csv"))
    assert df.columns == ["row_idx", "a", "a_1", "judgement"]
    assert_rows(df, [(0, 1.5, None, 1), (1, float("nan"), -0.002, None)])


def test_read_table_rejects_schema_mismatch(spark, tmp_path):
    invalid_df = spark.range(1).selectExpr("string(id) AS id", "'' AS title")
    invalid_df.write.parquet(table_path(str(tmp_path), "test_records"))
    with pytest.raises(
        SchemaError, match="id is string, not bigint; column abstract is absent"
    ):
        read_table(spark, str(tmp_path), "test_records")


def test_profile_counts_null_and_nan_but_not_empty_strings(spark):
    rows = [("NA", 1.0), ("", float("nan")), (None, None)]
    df = create_local_dataframe(spark, rows, "text string, value double")
    profile_df = profile_tables({"full": df, "empty": df.filter("false")})
    assert_rows(profile_df, [("full", 3, 2, 3, 2), ("empty", 0, 2, 0, 0)])


def test_fingerprint_depends_on_content_not_row_order(spark):
    def hash_rows(*rows):
        return compute_fingerprint(
            create_local_dataframe(spark, rows, "title string, abstract string")
        )

    row_a, row_b = ("a", None), ("b", "c")
    assert hash_rows(row_a, row_b) == hash_rows(row_b, row_a)
    assert (
        len(
            {
                hash_rows(row_a, row_b),
                hash_rows(row_a[::-1], row_b),
                hash_rows(row_a, row_a, row_a, row_b),
            }
        )
        == 3
    )


def test_fingerprint_distinguishes_null_positions_in_arrays(spark):
    arrays = ([1.0, None], [None, 1.0], [1.0], [None], [], None)
    assert (
        len(
            {
                compute_fingerprint(
                    create_local_dataframe(spark, [(a,)], "a array<double>")
                )
                for a in arrays
            }
        )
        == 6
    )


def test_store_ignores_partially_written_artifacts(spark, tmp_path):
    def write_then_fail(path):
        spark.range(3).write.parquet(f"{path}/rows")
        raise OSError("stopped")

    store = ArtifactStore(spark, str(tmp_path))
    with pytest.raises(OSError):
        store.put("block", {"input": 1}, write_then_fail)
    assert store.find("block", {"input": 1}) is None
    artifact = store.put("block", {"input": 1}, lambda path: None)
    assert store.find("block", {"input": 1}).path == artifact.path
    assert store.find("block", {"input": 2}) is None


def test_merged_table_is_idempotent_and_recovers_from_failed_batch(spark, tmp_path):
    table = create_counter_table(spark, str(tmp_path), {"id": "bigint"}, ["n"])
    increments_df = spark.range(0, 2, 1, 1).withColumn("n", lit(1).cast("bigint"))
    assert table.read().isEmpty()
    for batch_id in (0, 1, 1, 2, 0, 3):
        table.apply(increments_df, batch_id)
    with pytest.raises(Exception, match="stopped"):
        table.apply(
            increments_df.withColumn("n", raise_error("stopped").cast("bigint")), 4
        )
    assert_rows(table.read(), [(0, 4), (1, 4)])
    table.apply(increments_df, 4)
    assert_rows(table.read(), [(0, 5), (1, 5)])
    assert list(tmp_path.glob("*snapshot*"))


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_queued_jobs_do_not_start_after_failure(spark):
    started = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1 / 0, lambda: started.append(True)], limit=1)
    assert not started


def test_feature_values_compress_losslessly_below_eight_bytes(spark, tmp_path):
    n_values, path = 200_000, str(tmp_path / "values")
    values_df = spark.range(0, n_values, 1, 1).select(randn(1).alias("x"))
    stored_df = write_table(values_df, path, repetitive=False)
    assert get_size_bytes(spark, path) < 7.9 * n_values
    assert stored_df.toArrow()["x"].equals(values_df.toArrow()["x"])
