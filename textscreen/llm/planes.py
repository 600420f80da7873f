"""A token id file format that transposes each chunk into separately compressed byte or bit planes.

The low and high bits of token ids have very different distributions, so each plane is entropy-coded
separately. The file layout is:

1. for each chunk of ``chunk_ids`` ids (the last may be shorter), one checksummed Zstandard frame
   per plane, least significant first;
2. the chunk index: each frame's start offset and the last frame's end offset, as 64-bit integers;
3. the ``FOOTER``: number of ids, ids per chunk, bytes per id, bits per plane, and ``MAGIC``.

All integers are little-endian.
"""

import math
import struct
from dataclasses import astuple, dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

MAGIC = b"IDPLANE1"
FOOTER = struct.Struct("<QIBB8s")
CHUNK_IDS = 1 << 16


@dataclass(frozen=True)
class PlaneLayout:
    """Chunk and plane sizes of a file. ``plane_bits`` is 8 for byte planes and 1 for bit planes."""

    chunk_ids: int = CHUNK_IDS
    id_bytes: int = 2
    plane_bits: int = 8

    def __post_init__(self) -> None:
        if (
            self.chunk_ids < 1
            or self.id_bytes not in range(1, 5)
            or self.plane_bits not in (1, 8)
        ):
            raise ValueError(f"Ids have 1 to 4 bytes, and planes 1 or 8 bits: {self}")

    @property
    def n_planes(self) -> int:
        """The number of planes per chunk."""
        return 8 * self.id_bytes // self.plane_bits

    def split(self, ids: np.ndarray) -> np.ndarray:
        """Transpose a chunk of ids into planes, with one row of bytes per plane."""
        planes = ids.astype("<u4").view(np.uint8).reshape(-1, 4).T[: self.id_bytes]
        if self.plane_bits == 1:
            planes = np.packbits(
                np.unpackbits(planes, axis=0, bitorder="little"), axis=1
            )
        return np.ascontiguousarray(planes)

    def join(self, planes: np.ndarray, n_ids: int) -> np.ndarray:
        """Reconstruct ids from their planes; the inverse of ``split``."""
        if self.plane_bits == 1:
            bits = np.unpackbits(planes, axis=1, count=n_ids)
            planes = np.packbits(bits, axis=0, bitorder="little")
        return sum(
            plane.astype("<u4") << (8 * index) for index, plane in enumerate(planes)
        )


class PlaneWriter:
    """Appends token ids to a file, buffering less than one chunk between calls."""

    def __init__(self, sink: pa.NativeFile, layout: PlaneLayout) -> None:
        self.n_ids = 0
        self._sink, self._layout = sink, layout
        self._compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
        self._pending = np.empty(0, np.int32)
        self._offsets = [0]

    def append(self, ids: np.ndarray) -> None:
        """Append ids to the buffer and flush any complete chunks."""
        self.n_ids += len(ids)
        pending = np.concatenate([self._pending, ids])
        chunk_size = self._layout.chunk_ids
        *chunks, self._pending = np.split(
            pending, range(chunk_size, len(pending) + 1, chunk_size)
        )
        for chunk in chunks:
            self._write_chunk(chunk)

    def finish(self) -> None:
        """Write the last chunk, the chunk index and the footer."""
        if len(self._pending):
            self._write_chunk(self._pending)
        self._sink.write(np.array(self._offsets, "<u8").tobytes())
        self._sink.write(FOOTER.pack(self.n_ids, *astuple(self._layout), MAGIC))

    def _write_chunk(self, ids: np.ndarray) -> None:
        for plane in self._layout.split(ids):
            bytes_written = self._sink.write(self._compressor.compress(plane))
            self._offsets.append(self._offsets[-1] + bytes_written)


class PlaneReader:
    """Reads any range of token ids from a file, decompressing only the chunks it overlaps."""

    def __init__(self, file: pa.NativeFile) -> None:
        index_end = file.size() - FOOTER.size
        if index_end < 0 or not (
            footer := file.read_at(FOOTER.size, index_end)
        ).endswith(MAGIC):
            raise ValueError("This is not a complete file of id planes")
        self.n_ids, *layout, _ = FOOTER.unpack(footer)
        self._file = file
        self._layout = PlaneLayout(*layout)
        n_frames = (
            math.ceil(self.n_ids / self._layout.chunk_ids) * self._layout.n_planes
        )
        index_bytes = 8 * (n_frames + 1)
        self._offsets = np.frombuffer(
            file.read_at(index_bytes, index_end - index_bytes), "<u8"
        )
        self._held_number = -1
        self._held = np.empty(0, "<u4")

    def read(self, start: int, count: int) -> np.ndarray:
        """Read ``count`` ids starting at position ``start``."""
        if not 0 <= start <= start + count <= self.n_ids:
            raise IndexError(
                f"Ids {start} to {start + count} are not among {self.n_ids}"
            )
        chunk_size = self._layout.chunk_ids
        parts = [self._held[:0]]
        for offset in range(start - start % chunk_size, start + count, chunk_size):
            parts.append(
                self._chunk(offset // chunk_size)[
                    max(start - offset, 0) : start + count - offset
                ]
            )
        return np.concatenate(parts)

    def _chunk(self, chunk_no: int) -> np.ndarray:
        if chunk_no != self._held_number:
            layout = self._layout
            offsets = self._offsets[chunk_no * layout.n_planes :][
                : layout.n_planes + 1
            ].tolist()
            compressed = self._file.read_at(offsets[-1] - offsets[0], offsets[0])
            frames = (
                compressed[a - offsets[0] : b - offsets[0]]
                for a, b in pairwise(offsets)
            )
            planes = [
                np.frombuffer(zstandard.decompress(frame), np.uint8) for frame in frames
            ]
            n_ids = min(layout.chunk_ids, self.n_ids - chunk_no * layout.chunk_ids)
            self._held_number, self._held = chunk_no, layout.join(
                np.array(planes), n_ids
            )
        return self._held
