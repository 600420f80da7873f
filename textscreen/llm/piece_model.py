"""SentencePiece model wrapper: vocabulary, scores, normalization and pre-tokenization."""

import heapq
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor

from textscreen.llm.batches import strings_from_utf8, utf8_bytes
from textscreen.llm.files import read_model

# SentencePiece's symbol for a space. Pieces and normalized text here use plain spaces instead.
SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"


class PieceModel:
    """A unigram or BPE SentencePiece ``.model`` file without user-defined symbols.

    The ``sentencepiece`` package parses the file and normalizes text, but never segments it.
    """

    def __init__(self, content: bytes) -> None:
        self.content = content

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "PieceModel":
        """Load a model from any path that Spark can read."""
        return cls(read_model(spark, path))

    def __reduce__(self) -> tuple:
        return type(self), (self.content,)

    @cached_property
    def processor(self) -> SentencePieceProcessor:
        """The SentencePiece processor loaded from the serialized model."""
        return SentencePieceProcessor(model_proto=self.content)

    @cached_property
    def ids(self) -> dict[str, int]:
        """The token id of each piece, excluding control, unknown, byte and unused pieces."""
        model = self.processor
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        return {
            model.id_to_piece(token_id).replace(SPACE_MARKER, " "): token_id
            for token_id in range(model.vocab_size())
            if not any(is_special(token_id) for is_special in special_checks)
        }

    @cached_property
    def scores(self) -> dict[str, float]:
        """Each piece's log probability in a unigram model, or its merge priority in a BPE model."""
        return {
            piece: self.processor.get_score(token_id)
            for piece, token_id in self.ids.items()
        }

    @cached_property
    def byte_ids(self) -> list[int]:
        """The byte-fallback token ids; empty if unknown characters map to the unknown token."""
        ids = [self.processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        return ids if all(map(self.processor.is_byte, ids)) else []

    @cached_property
    def is_unigram(self) -> bool:
        """Whether this is a unigram model, the only type that supports n-best segmentation."""
        try:
            self.processor.nbest_encode("a", nbest_size=2)
        except RuntimeError:
            return False
        return True

    @cached_property
    def _opens_word(self) -> np.ndarray:
        """Mask of ASCII characters (e.g. space) that never follow a different one in a piece."""
        inner_chars = {
            char for piece in self.ids for prev, char in pairwise(piece) if prev != char
        }
        encodable = {
            chr(byte) for byte in range(128) if self.byte_ids or chr(byte) in self.ids
        }
        return np.array(
            [
                chr(byte) in encodable and chr(byte) not in inner_chars
                for byte in range(256)
            ]
        )

    def pre_tokens(self, texts: pa.Array) -> pa.ListArray:
        """Normalize each text and split it into words at boundaries that no piece can span."""
        normalize = self.processor.normalize
        marker = SPACE_MARKER.encode()
        raw_texts = texts.cast(pa.binary()).to_pylist()
        content, offsets = utf8_bytes(
            pa.array(
                [normalize(text).replace(marker, b" ") for text in raw_texts],
                pa.binary(),
            )
        )
        is_start = np.append(
            self._opens_word[content] & (content != np.roll(content, 1)), True
        )
        is_start[offsets] = True
        starts = np.flatnonzero(is_start)
        return pa.ListArray.from_arrays(
            starts.searchsorted(offsets), strings_from_utf8(content, starts)
        )

    def merge(self, word: str) -> list[str]:
        """Apply standard BPE: repeatedly merge the top-scoring adjacent pair, leftmost on ties."""
        scores, size = self.scores, len(word)
        ends = list(range(1, size + 2))
        starts = list(range(-1, size))
        heap = []

        def push_candidate(start: int, middle: int) -> None:
            if (
                start >= 0
                and middle < size
                and (pair := word[start : ends[middle]]) in scores
            ):
                heapq.heappush(heap, (-scores[pair], start, middle, ends[middle]))

        for start in range(size - 1):
            push_candidate(start, start + 1)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if ends[start] == middle and ends[middle] == end:
                ends[start], ends[middle], starts[end] = end, 0, start
                push_candidate(starts[start], start)
                push_candidate(start, end)
        return [word[start:end] for start, end in enumerate(ends[:size]) if end]
