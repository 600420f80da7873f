"""WARC write, read and recovery tests using synthetic pages and deliberately corrupted archives."""

import base64
import gzip
import hashlib

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import generate_text, read_table_rows, with_conflicting_columns
from tests.support import assert_rows
from textscreen.llm.queries import warc_round_trip
from textscreen.llm.warc import format_record, write_archives
from textscreen.llm.warc_salvage import (
    ArchiveReader,
    list_archives,
    read_archives,
    salvage_archives,
)
from textscreen.operators import lookups
from textscreen.operators.lookups import create_local_dataframe

PAGES_SCHEMA = "page_id bigint, url string, html string"
UNCOMPRESSED_RECORDS = [
    format_record(
        n,
        f"http://example.org/{n}",
        generate_text(n, 30).encode(),
        "2020-01-01T00:00:00Z",
    )
    for n in range(4)
]
GZIPPED_RECORDS = [gzip.compress(record) for record in UNCOMPRESSED_RECORDS]


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def entries(content, **limits):
    parsed = list(ArchiveReader(pa.BufferReader(content), **limits).entries())
    byte_ranges = sorted({(entry["offset"], entry["length"]) for entry in parsed})
    assert (
        b"".join(content[start : start + length] for start, length in byte_ranges)
        == content
    )
    return parsed


def summarize_entries(content, **limits):
    return [
        entry.get("damage") or entry["page_id"] for entry in entries(content, **limits)
    ]


@pytest.mark.parametrize(
    ("middle", "damage"),
    [
        (b"\x00" * 3_000_000, "no_version_line"),
        (GZIPPED_RECORDS[1][:-8] + bytes(8), "bad_gzip"),
        (b"\x1f\x8b\x08\xff" * 50, "bad_gzip"),
        (gzip.compress(b"not a record"), "no_version_line"),
        (gzip.compress(b""), "no_version_line"),
        (UNCOMPRESSED_RECORDS[1][:-20], "bad_length"),
        (UNCOMPRESSED_RECORDS[1][:60], "bad_header"),
        (
            UNCOMPRESSED_RECORDS[1].replace(
                b"Content-Length: ", b"Content-Length: x", 1
            ),
            "bad_header",
        ),
        (
            UNCOMPRESSED_RECORDS[1].replace(
                b"Content-Length: ", b"Content-Length: 99999", 1
            ),
            "truncated",
        ),
        (UNCOMPRESSED_RECORDS[1].replace(b"200 OK", b"404 NO"), "bad_digest"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_each_check_quarantines_only_corrupt_bytes(middle, damage):
    content = GZIPPED_RECORDS[0] + middle + UNCOMPRESSED_RECORDS[2] + GZIPPED_RECORDS[3]
    assert summarize_entries(content) == [0, damage, 2, 3]
    gap = entries(content)[1]
    assert gap == {
        "offset": len(GZIPPED_RECORDS[0]),
        "length": len(middle),
        "damage": damage,
    }


@given(
    st.sampled_from([UNCOMPRESSED_RECORDS, GZIPPED_RECORDS]),
    st.integers(0, 700),
    st.integers(0, 700),
    st.binary(),
)
def test_corrupt_record_does_not_affect_other_records(
    records, start, length, replacement
):
    corrupted = records[1][:start] + replacement + records[1][start + length :]
    outcomes = summarize_entries(b"".join([records[0], corrupted, *records[2:]]))
    assert [outcome for outcome in outcomes if outcome in (0, 2, 3)] == [0, 2, 3]


def test_reader_handles_eof_and_gzip_member_edge_cases():
    assert summarize_entries(b"") == []
    assert summarize_entries(GZIPPED_RECORDS[0] + GZIPPED_RECORDS[1][:50]) == [
        0,
        "truncated",
    ]
    assert summarize_entries(gzip.compress(b"".join(UNCOMPRESSED_RECORDS))) == [
        0,
        1,
        2,
        3,
    ]
    assert summarize_entries(
        gzip.compress(bytes(10**6)) + GZIPPED_RECORDS[1], record_bytes=10**4
    ) == ["too_large", 1]
    assert summarize_entries(
        format_record(9, None, UNCOMPRESSED_RECORDS[0] + GZIPPED_RECORDS[1], "")
    ) == [9]


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_edge_case_pages_round_trip(spark, tmp_path, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(lookups, "FACTS_PER_SALT", 2)
    long_html = generate_text(1, 400_000)
    adversarial_html = "é😀\r\n\r\nWARC/1.1\r\n"
    cases = [
        (1, None, None, "about:blank", 2),
        (2, "", "", "about:blank", None),
        (3, "a b\r\nWARC-Type: x", adversarial_html, "a%20b%0D%0AWARC-Type:%20x", None),
        (3, "again", adversarial_html, "again", None),
        (None, "no-id", adversarial_html, "no-id", 3),
        (-(2**63), "é", long_html, "é", None),
        *((n, "copy", "same", "copy", 29 if n < 29 else None) for n in range(10, 30)),
    ]
    pages = with_conflicting_columns(
        create_local_dataframe(spark, [case[:3] for case in cases], PAGES_SCHEMA)
    )
    output_dir = str(tmp_path / "with space")
    files = write_archives(pages.coalesce(2), output_dir, file_bytes=2_000)
    assert files.count() == len(list(tmp_path.glob("*/*.warc.gz"))) > 2
    columns = (
        "page_id url refers_to record_type payload payload_bytes payload_digest".split()
    )
    assert_rows(
        read_archives(list_archives(spark, output_dir)).select(columns),
        [
            (
                page_id,
                url,
                refers_to,
                *(("revisit", None) if refers_to else ("response", payload)),
                len(payload),
                digest(html),
            )
            for page_id, _, html, url, refers_to in cases
            for payload in [(html or "").encode()]
        ],
    )


def test_write_handles_small_payloads_empty_input_and_existing_directory(
    spark, tmp_path
):
    pages = create_local_dataframe(
        spark, enumerate(["ab", "ab", "abc", "abc"]), "page_id long, html string"
    )
    pages = pages.selectExpr("*", "'u' AS url")
    files = write_archives(pages, str(tmp_path / "small"), min_revisit_bytes=3)
    assert_rows(
        read_archives(files).filter("record_type = 'revisit'").select("page_id"), [(2,)]
    )
    assert read_archives(
        write_archives(pages.limit(0), str(tmp_path / "empty"))
    ).isEmpty()
    with pytest.raises(FileExistsError):
        write_archives(pages, str(tmp_path / "small"))


def test_salvage_writes_recovered_records_and_gap_log(spark, tmp_path):
    (tmp_path / "a.warc.gz").write_bytes(
        GZIPPED_RECORDS[0] + b"junk" + GZIPPED_RECORDS[1]
    )
    (tmp_path / "b.warc").write_bytes(
        UNCOMPRESSED_RECORDS[2][5:] + UNCOMPRESSED_RECORDS[3]
    )
    records, gaps = salvage_archives(
        list_archives(spark, str(tmp_path)), str(tmp_path / "out")
    )
    assert_rows(records.select("page_id"), [(0,), (1,), (3,)])
    assert_rows(
        gaps.select("offset", "length"),
        [(len(GZIPPED_RECORDS[0]), 4), (0, len(UNCOMPRESSED_RECORDS[2]) - 5)],
    )


def test_all_pages_round_trip(spark, small_dir):
    assert_rows(
        warc_round_trip(spark, small_dir).select("page_id", "payload_digest", "damage"),
        [
            (page["page_id"], digest(page["html"]), None)
            for page in read_table_rows(small_dir, "pages")
        ],
    )


def make_numbered_records(count):
    return [
        format_record(n, None, b"page %d" % n, "2024-03-01T12:00:00Z")
        for n in range(count)
    ]


def read_outcomes(content):
    parsed = ArchiveReader(pa.BufferReader(content)).entries()
    return [entry.get("damage") or entry["page_id"] for entry in parsed]


def test_corrupt_record_does_not_affect_others_in_same_gzip_member():
    records = make_numbered_records(4)
    # Corrupt the payload so that it no longer matches the declared digest.
    records[1] = records[1].replace(b"page 1", b"pagE 1")
    content = gzip.compress(b"".join(records[:3])) + gzip.compress(records[3])
    assert read_outcomes(content) == [0, "bad_digest", 2, 3]


def test_single_member_gzip_is_read_up_to_truncation():
    content = gzip.compress(b"".join(make_numbered_records(100)))
    *recovered, gap = read_outcomes(content[: len(content) // 2])
    assert (
        gap == "truncated"
        and recovered == list(range(len(recovered)))
        and len(recovered) > 40
    )
