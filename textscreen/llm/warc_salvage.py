"""Read WARC archives, recovering every intact record and logging corrupt byte ranges."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from textscreen.llm.batches import SLICE_BYTES
from textscreen.llm.files import open_file
from textscreen.llm.warc import BLANK_LINE, PAGE_ID, REFERS_TO_PAGE_ID, sha1_base32
from textscreen.session import ship_package
from textscreen.sources.storage import write_table

ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "damage": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)
# A corrupt length or a compression bomb must not exhaust a worker's memory.
MAX_RECORD_BYTES = 1 << 30
WINDOW_BYTES = 1 << 20

_CHUNK_BYTES = 16 << 10
_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_RECORD_START = re.compile(_GZIP_MAGIC + b"|" + _VERSION_LINE.pattern)
_HEADER_END = re.compile(BLANK_LINE)
_VERSION_LINE_BYTES = len(b"WARC/1.1\r\n")
_HEADER_FIELD = re.compile(r"([!-9;-~]+):[ \t]*(.*)")
_LINE_CONTINUATION = re.compile(r"\r\n[ \t]+")
_NUMBER = re.compile(r"-?[0-9]{1,19}")


class CorruptRecordError(Exception):
    """Raised when the bytes at an offset fail validation; ``intact`` holds recovered records."""

    def __init__(self, reason: str, intact: Sequence[dict] = ()) -> None:
        super().__init__(reason)
        self.intact = intact


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``path`` of every ``.warc`` and ``.warc.gz`` file under a folder."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return reader.load(folder).select(col("_metadata.file_path").alias("path"))


def read_archives(
    archives: DataFrame, payloads: bool = True, record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read the files whose URIs are in the ``path`` column into ``ENTRY_SCHEMA`` rows.

    Records may be uncompressed or in gzip members. A valid record passes the gzip checksum and has
    a version line, well-formed fields, its declared length, the closing blank line and a matching
    block digest, if one is declared. After a failed check, the reader resumes at the next gzip
    member or version line that starts a valid record. The skipped bytes are reported as a gap: a
    row with only ``path``, ``offset``, ``length`` and the first failed check as ``damage``. Records
    and gaps together cover every byte of a file. A record or member whose uncompressed size exceeds
    ``record_bytes`` is also a gap.

    A member may hold many records, as in a file that was gzipped whole. It is scanned in the same
    way, and its records and gaps all have the member's ``offset`` and ``length``. A member
    truncated at EOF is a gap, but the records before its last are kept, with a length of 0.

    ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) are computed from the payload; revisits
    have no payload and use their header values. Null and duplicate paths are skipped, other columns
    are ignored, and an empty file produces no rows. Each file is streamed by one task.
    """
    ship_package(archives.sparkSession)
    paths = archives.select("path").dropna().distinct()
    read = partial(_read_files, payloads=payloads, record_bytes=record_bytes)
    partitioned_paths = paths.repartitionByRange(max(paths.count(), 1), "path")
    return partitioned_paths.mapInArrow(read, from_arrow_schema(ENTRY_SCHEMA))


def salvage_archives(archives: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read archives once into a new Parquet folder; return valid records and quarantined gaps."""
    entries = read_archives(archives).withColumn(
        "quarantined", col("damage").isNotNull()
    )
    stored = write_table(entries, folder, "quarantined")
    return (
        stored.filter(~col("quarantined")).drop("damage", "quarantined"),
        stored.filter("quarantined").select("path", "offset", "length", "damage"),
    )


def _read_files(
    batches: Iterator[pa.RecordBatch], payloads: bool, record_bytes: int
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        with open_file(path) as file:
            for entry in ArchiveReader(file, record_bytes).entries():
                rows.append(
                    entry | {"path": path} | ({} if payloads else {"payload": None})
                )
                buffered_bytes += entry["length"] + len(entry.get("payload") or b"")
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, ENTRY_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, ENTRY_SCHEMA)


class ArchiveReader:
    """Sliding-window reader for an archive, or for a decompressed gzip member if ``in_member``."""

    def __init__(
        self,
        file: pa.NativeFile,
        record_bytes: int = MAX_RECORD_BYTES,
        in_member: bool = False,
    ) -> None:
        self._file = file
        self._size = file.size()
        self._record_bytes = record_bytes
        self._window = b""
        self._window_start = 0
        self._in_member = in_member

    def entries(self) -> Iterator[dict]:
        """Yield records and gaps in file order."""
        offset, gap = 0, None
        while offset < self._size:
            try:
                entries, end = self._entries_at(offset)
            except CorruptRecordError as error:
                yield from (
                    record | {"offset": offset, "length": 0} for record in error.intact
                )
                gap = gap or {"offset": offset, "damage": str(error)}
                offset = self._search(_RECORD_START, offset + 1)
                continue
            if gap:
                yield gap | {"length": offset - gap["offset"]}
            yield from (
                entry | {"offset": offset, "length": end - offset} for entry in entries
            )
            offset, gap = end, None
        if gap:
            yield gap | {"length": self._size - gap["offset"]}

    def _read(self, offset: int, n_bytes: int) -> bytes:
        end = min(offset + n_bytes, self._size)
        if (
            not self._window_start
            <= offset
            <= end
            <= self._window_start + len(self._window)
        ):
            read_size = min(max(n_bytes, WINDOW_BYTES), self._size - offset)
            self._window, self._window_start = (
                self._file.read_at(read_size, offset),
                offset,
            )
        return self._window[offset - self._window_start : end - self._window_start]

    def _search(self, pattern: re.Pattern, start: int) -> int:
        """Return the offset of the next match of a short ``pattern``, or the file size if none."""
        for offset in range(start, self._size, _CHUNK_BYTES):
            if match := pattern.search(
                self._read(offset, _CHUNK_BYTES + _VERSION_LINE_BYTES)
            ):
                return offset + match.start()
        return self._size

    def _entries_at(self, offset: int) -> tuple[list[dict], int]:
        if self._in_member or self._read(offset, len(_GZIP_MAGIC)) != _GZIP_MAGIC:
            record, end = self._plain_record(offset)
            return [record], end
        content, end = self._inflate(offset)
        entries = _read_member_entries(content)
        if all("damage" in entry for entry in entries):
            raise CorruptRecordError(
                entries[0]["damage"] if entries else "no_version_line"
            )
        return entries, end

    def _inflate(self, offset: int) -> tuple[bytes, int]:
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        content = bytearray()
        while not decompressor.eof:
            if not (compressed := self._read(offset, _CHUNK_BYTES)):
                recovered = _read_member_entries(bytes(content))[:-1]
                raise CorruptRecordError(
                    "truncated", [entry for entry in recovered if "damage" not in entry]
                )
            try:
                content += decompressor.decompress(compressed)
            except zlib.error as error:
                raise CorruptRecordError("bad_gzip") from error
            if len(content) > self._record_bytes:
                raise CorruptRecordError("too_large")
            offset += len(compressed)
        return bytes(content), offset - len(decompressor.unused_data)

    def _plain_record(self, offset: int) -> tuple[dict, int]:
        if not _VERSION_LINE.match(self._read(offset, _VERSION_LINE_BYTES)):
            raise CorruptRecordError("no_version_line")
        header_end = self._search(_HEADER_END, offset)
        if header_end - offset > self._record_bytes:
            raise CorruptRecordError("too_large")
        fields, well_formed = _fields(self._read(offset, header_end - offset))
        length = _parse_int(fields.get("content-length"))
        if not well_formed or "warc-type" not in fields or length is None or length < 0:
            raise CorruptRecordError("bad_header")
        start = header_end + len(BLANK_LINE)
        if (end := start + length + len(BLANK_LINE)) > self._size:
            raise CorruptRecordError("truncated")
        if length > self._record_bytes:
            raise CorruptRecordError("too_large")
        if self._read(start + length, len(BLANK_LINE)) != BLANK_LINE:
            raise CorruptRecordError("bad_length")
        block = self._read(start, length)
        if not _digest_matches(block, fields.get("warc-block-digest", "")):
            raise CorruptRecordError("bad_digest")
        return _extract_record_metadata(fields, block), end


def _read_member_entries(content: bytes) -> list[dict]:
    return list(
        ArchiveReader(pa.BufferReader(content), len(content), in_member=True).entries()
    )


def _fields(header: bytes) -> tuple[dict[str, str], bool]:
    """Return the fields by lowercase name, and whether the input is a single well-formed header."""
    lines = _LINE_CONTINUATION.sub(" ", header.decode(errors="replace")).split("\r\n")[
        1:
    ]
    matches = [_HEADER_FIELD.fullmatch(line) for line in lines]
    fields = [(match[1].lower(), match[2].rstrip(" \t")) for match in matches if match]
    # A truncated header runs into the next record's header, producing two WARC-Type fields.
    is_single_header = sum(name == "warc-type" for name, _ in fields) <= 1
    return dict(fields), all(matches) and is_single_header


def _parse_int(value: str | None) -> int | None:
    is_int64 = value and _NUMBER.fullmatch(value) and -(2**63) <= int(value) < 2**63
    return int(value) if is_int64 else None


def _digest_matches(content: bytes, expected_digest: str) -> bool:
    """Check content against a base32 or hex digest. Unknown algorithms pass without a check."""
    algorithm, _, value = expected_digest.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, content).digest()
    encoded_digests = digest.hex(), base64.b32encode(digest).decode().lower().rstrip(
        "="
    )
    return value.rstrip("=") in encoded_digests


def _extract_record_metadata(fields: dict[str, str], block: bytes) -> dict:
    http_header, payload = b"", block
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = block.partition(BLANK_LINE)
    if fields["warc-type"] == "revisit":
        payload = None
        size = _parse_int(_fields(http_header)[0].get("content-length"))
        digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    else:
        size, digest = len(payload), sha1_base32(payload)
    return {
        "record_type": fields["warc-type"],
        "record_id": fields.get("warc-record-id"),
        "url": fields.get("warc-target-uri"),
        "page_id": _parse_int(fields.get(PAGE_ID.lower())),
        "refers_to": _parse_int(fields.get(REFERS_TO_PAGE_ID.lower())),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }
