"""Write pages as WARC 1.1 archives, with one gzip member per record and revisits for duplicates."""

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    sha2,
    struct,
    unhex,
    when,
)

from textscreen.llm.batches import slice_by_size
from textscreen.llm.files import new_folder_uri, publish
from textscreen.llm.wide_rows import join_wide
from textscreen.session import ship_package
from textscreen.sources.storage import materialize, write_table

MAX_FILE_BYTES = 256 << 20
BLANK_LINE = b"\r\n\r\n"
# The standard WARC profile for a revisit whose payload is identical to an earlier record's.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# WARC extension fields that store the page ids.
PAGE_ID = "WARC-Page-ID"
REFERS_TO_PAGE_ID = "WARC-Refers-To-Page-ID"

_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")


def sha1_base32(content: bytes) -> str:
    """Return the base32-encoded SHA-1 digest used in WARC headers."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    file_bytes: int = MAX_FILE_BYTES,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``) to a new folder.

    The payload is the untruncated HTML in UTF-8; null is treated as empty. Identical payloads of at
    least ``min_revisit_bytes`` are deduplicated: the row with the largest ``page_id`` becomes a
    response, and the others become revisits that refer to it and keep only their HTTP header. Rows
    that tie for that id are all responses, and null ids sort lowest. A null or empty URL is written
    as ``about:blank``, and spaces and control characters are percent-encoded. Other columns are
    ignored.

    Each task writes its own files, rolling over at about ``file_bytes``; empty input produces none.
    Returns each file's ``path``, ``n_records`` and ``n_bytes``, also saved under ``manifest``.
    """
    ship_package(pages.sparkSession)
    uri = new_folder_uri(pages.sparkSession, folder)
    payload = coalesce("html", lit("")).cast("binary")
    captures = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("content"),
    )
    originals = materialize(
        captures.filter(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(struct("page_id", "url")).alias("original"),
            count("*").alias("n_copies"),
        )
        .filter(col("n_copies") > 1)
    )
    is_revisit = ~col("page_id").eqNullSafe(col("original.page_id"))
    records = join_wide(captures, originals, ["content"], "left", "n_copies").select(
        "page_id", "url", "payload", when(is_revisit, col("original")).alias("original")
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write = partial(_write_files, uri=uri, date=date, file_bytes=file_bytes)
    manifest = records.mapInArrow(
        write, "path string, n_records bigint, n_bytes bigint"
    )
    return write_table(manifest, f"{folder}/manifest")


def _write_files(
    batches: Iterator[pa.RecordBatch], uri: str, date: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    members = (
        gzip.compress(format_record(date=date, **row), compresslevel=6, mtime=0)
        for batch in batches
        for row_slice in slice_by_size(pc.binary_length(batch["payload"]))
        for row in batch[row_slice].to_pylist()
    )
    for file_idx, first_member in enumerate(members):
        path = (
            f"{uri}/crawl-{TaskContext.get().partitionId():05d}-{file_idx:03d}.warc.gz"
        )
        n_records = n_bytes = 0
        with publish(path) as sink:
            for member in chain([first_member], members):
                n_records, n_bytes = n_records + 1, n_bytes + sink.write(member)
                if n_bytes >= file_bytes:
                    break
        yield pa.record_batch(
            {"path": [path], "n_records": [n_records], "n_bytes": [n_bytes]}
        )


def format_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    date: str,
    original: dict | None = None,
) -> bytes:
    """Serialize a response record, or a revisit if ``original`` (``page_id``, ``url``) is given."""
    digest = sha1_base32(payload)
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(digest, page_id, url),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(url),
        PAGE_ID: page_id,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(digest, **original),
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            REFERS_TO_PAGE_ID: original["page_id"],
        }
    return _format_header("WARC/1.1", fields) + block + BLANK_LINE


def _format_header(first_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + BLANK_LINE


def _record_id(digest: str, page_id: int | None, url: str | None) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{digest} {page_id} {url}').urn}>"


def _target_uri(url: str | None) -> str:
    return _UNSAFE_IN_URI.sub(lambda match: quote(match[0]), url or "about:blank")
