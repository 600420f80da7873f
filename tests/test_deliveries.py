"""Batch and streaming file ingestion tests, using Python's CSV reader as the reference."""

import csv
import io
import re
from collections import Counter
from datetime import UTC, datetime, timedelta

import pytest

from tests import brute_force
from tests.support import (
    assert_rows,
    append_to_inbox,
    delete_last_commit,
    make_table,
    write_tables,
)
from textscreen.plans.ingestion import get_current_records_table, upsert_deliveries
from textscreen.queries import inputs, streams
from textscreen.streaming.records import RecordIngestionStream
from textscreen.streaming.runner import run_available_now

TRAIN = "id,title,abstract,judgement"
TEST = "id,title,abstract"
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
LONG_FIELD = 'long, ""text"" ' * 9000
# Synthetic files, some deliberately malformed: (export time in hours after START, file content).
TEXTS = [
    (9, f'{BOM}{TRAIN}\r\n\r\n1,"new, ""best""","a\r\n\r\nb",1\r\n2,NA,"",0'),
    (0, f"{TRAIN}\n1,late and older,x,0\n007, back\\slash ,null,1\n"),
    (9, f'\n"id",title,abstract\n2,first,x\n2,studies,\n{"9" * 18},5" disk,b\n\n'),
    (
        3,
        f'{TRAIN}\n3,few\n4,a,b,1,many\n,a,b,1\n"5\n",a,b,1\n٣,a,b,1\n6,a,b,2\n6,a,b,\n""\n \n',
    ),
    (3, f'{TEST}\n{"9" * 19},a,b\n8,t,"{LONG_FIELD}"'),
    (30, "ID,title,abstract\n1,a,b\n"),
    (30, TRAIN),
    (30, ""),
]
START = datetime(2024, 3, 1, 20, tzinfo=UTC)
FILES = [
    (
        file_id,
        "records.csv",
        START + timedelta(hours=hours),
        START + timedelta(days=file_id),
        text,
    )
    for file_id, (hours, text) in enumerate(TEXTS)
]


def expected_row_outcomes():
    """Yield (file, row number, fields, split or rejection reason) for each data row."""
    for file in FILES:
        text = io.StringIO(file[4].removeprefix(BOM), newline="")
        header, *rows = list(filter(None, csv.reader(text))) or [[]]
        for row_no, fields in enumerate(rows, start=1):
            if ",".join(header) not in (TRAIN, TEST):
                outcome = "header"
            elif len(fields) != len(header):
                outcome = "field_count"
            elif not re.fullmatch("[0-9]{1,18}", fields[0]):
                outcome = "id"
            elif fields[3:] not in ([], ["0"], ["1"]):
                outcome = "judgement"
            else:
                outcome = "train" if fields[3:] else "test"
            yield file, row_no, fields, outcome


def valid_rows():
    """Yield (exported_at, file_id, row_no, split, id, title, abstract, judgement) per valid row."""
    for file, row_no, fields, outcome in expected_row_outcomes():
        if outcome in ("train", "test"):
            texts = [
                None if text in ("", "NA", "null") else text for text in fields[1:3]
            ]
            judgement = int(fields[3]) if outcome == "train" else None
            yield file[2], file[0], row_no, outcome, int(fields[0]), *texts, judgement


EXPECTED_REJECTED_ROWS = [
    (file[0], row_no, file[1], outcome, len(fields), fields[0], fields)
    for file, row_no, fields, outcome in expected_row_outcomes()
    if outcome not in ("train", "test")
]
EXPECTED_CURRENT_RECORDS = {
    row[4]: (row[4], row[3], *row[5:], row[1], row[0]) for row in sorted(valid_rows())
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    directory = tmp_path_factory.mktemp("deliveries")
    return write_tables(
        spark, directory, record_files=FILES + FILES[:4], stop_words=[("a",)]
    )


def test_ingest_record_files(spark, data_dir):
    assert_rows(
        inputs.ingest_record_files(spark, data_dir), [row[1:] for row in valid_rows()]
    )


def test_quarantine_record_rows(spark, data_dir):
    assert {row[3] for row in EXPECTED_REJECTED_ROWS} == {
        "header",
        "field_count",
        "id",
        "judgement",
    }
    assert_rows(
        inputs.quarantine_record_rows(spark, data_dir),
        [row[:-1] for row in EXPECTED_REJECTED_ROWS],
    )


def test_late_arriving_file_does_not_overwrite_newer_export(spark, tmp_path):
    table = get_current_records_table(spark, str(tmp_path))
    for batch_id, files in enumerate([FILES[2:], FILES[:1], FILES[1:2], FILES[1:2]]):
        upsert_deliveries(table, make_table(spark, "record_files", files), batch_id)
    columns = [
        "id",
        "split",
        "title",
        "abstract",
        "judgement",
        "file_id",
        "exported_at",
    ]
    assert_rows(table.read().select(columns), EXPECTED_CURRENT_RECORDS.values())


def test_stream_upsert_text_features(spark, data_dir):
    expected = []
    for id_, _, title, abstract, _, file_id, _ in EXPECTED_CURRENT_RECORDS.values():
        texts = [brute_force.clean_text(text, ["a"]) for text in (title, abstract)]
        counts = [
            count for text in texts for count in brute_force.model_statistics(text)
        ]
        expected.append((id_, file_id, *texts, *counts))
    assert_rows(streams.stream_upsert_text_features(spark, data_dir), expected)


def test_stream_counts_each_file_exactly_once_across_batches_and_crash_recovery(
    spark, tmp_path
):
    job = RecordIngestionStream(spark, str(tmp_path / "job"))
    for batch_id, files in enumerate([FILES[:2], FILES[1:4], FILES]):
        run_available_now(
            job.writer(
                append_to_inbox(make_table(spark, "record_files", files), tmp_path)
            )
        )
        if batch_id == 1:
            delete_last_commit(job.folder)

    assert_rows(job.records.read(), valid_rows())
    assert_rows(job.quarantine.read(), EXPECTED_REJECTED_ROWS)
    row_keys = [
        (file[2].date(), outcome, file[0])
        for file, _, _, outcome in expected_row_outcomes()
    ]
    n_rows = Counter(key[:2] for key in row_keys)
    n_files = Counter(key[:2] for key in set(row_keys))
    assert_rows(
        job.daily_counts.read(), [(*key, n_rows[key], n_files[key]) for key in n_rows]
    )
