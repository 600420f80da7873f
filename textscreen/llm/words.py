"""Tokenize batches of texts and compute 64-bit hashes of their words and n-grams."""

from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from textscreen.llm.batches import (
    strings_from_utf8,
    sizes_to_offsets,
    ragged_indices,
    utf8_bytes,
)

WHITESPACE = " \t\n\x0b\x0c\r"
# 2**64 divided by the golden ratio: an odd multiplier that mixes bits well.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_NON_WHITESPACE = np.array([chr(byte) not in WHITESPACE for byte in range(256)])
_ALPHANUMERIC = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
_NON_ASCII_SEPARATOR = r"[^\pL\pM\pN\x00-\x7f]"
_FILTER_BITS = 22


class Words:
    """The flattened words of a batch of texts; text ``i`` has words ``bounds[i]:bounds[i + 1]``."""

    def __init__(
        self,
        texts: pa.Array,
        is_word_byte: np.ndarray,
        fold: Callable[[pa.Array], pa.Array],
    ) -> None:
        self._fold = fold
        self._content, self._text_starts = utf8_bytes(
            pc.binary_join_element_wise(texts, "", " ")
        )
        word_mask = is_word_byte[self._content]
        self._edges = np.flatnonzero(np.diff(word_mask, prepend=False))
        starts, ends = self._edges[::2], self._edges[1::2]
        self.strings = strings_from_utf8(
            self._content[word_mask], sizes_to_offsets(ends - starts)
        )
        self.bounds = np.searchsorted(starts, self._text_starts)

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Tokenize on ASCII whitespace. Hashes are case-insensitive for A-Z only."""
        return cls(texts, _NON_WHITESPACE, pc.ascii_lower)

    @classmethod
    def alphanumeric(cls, texts: pa.Array) -> "Words":
        """Tokenize into runs of Unicode letters, marks and digits. Hashes are case-insensitive."""
        normalized = pc.replace_substring_regex(texts, _NON_ASCII_SEPARATOR, " ")
        return cls(normalized, _ALPHANUMERIC, pc.utf8_lower)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each case-folded word."""
        encoded = self.strings.dictionary_encode()
        vocabulary = (
            self._fold(encoded.dictionary)
            .cast(pa.binary())
            .to_numpy(zero_copy_only=False)
        )
        return np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64)[
            encoded.indices.to_numpy()
        ]

    def of_text(self, text_index: int) -> np.ndarray:
        """Return the word hashes of one text."""
        return self.hashes[self.bounds[text_index] : self.bounds[text_index + 1]]

    def find_grams(
        self, hash_set: "HashSet", n: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, first word index and member index of n-grams in ``hash_set``."""
        positions, member_indices = hash_set.find(hash_ngrams(self.hashes, n))
        text_indices = np.searchsorted(self.bounds, positions, "right") - 1
        within_text = positions + n <= self.bounds[text_indices + 1]
        return (
            text_indices[within_text],
            positions[within_text],
            member_indices[within_text],
        )

    def shingles(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct n-gram hashes and the number of them per text.

        A non-empty text with fewer than ``n`` words yields a single shingle of all its words.
        """
        n_words = np.diff(self.bounds)
        counts = np.where(n_words > 0, np.maximum(n_words - n + 1, 1), 0)
        text_indices, positions = ragged_indices(counts)
        padded = np.insert(self.hashes, np.repeat(self.bounds[1:], n - 1), 0)
        hashes = hash_ngrams(padded, n)[
            self.bounds[text_indices] + (n - 1) * text_indices + positions
        ]
        for text_hashes in np.split(hashes, sizes_to_offsets(counts)[1:-1]):
            text_hashes.sort()
        is_distinct = (positions == 0) | (hashes != np.roll(hashes, 1))
        return hashes[is_distinct], np.bincount(
            text_indices[is_distinct], minlength=len(counts)
        )

    def character_span(
        self, text_index: int, start_word: int, end_word: int
    ) -> tuple[int, int]:
        """Return the code point offsets of words ``start_word:end_word`` within a text."""
        base = 2 * self.bounds[text_index]
        byte_offsets = [
            self._text_starts[text_index],
            *self._edges[[base + 2 * start_word, base + 2 * end_word - 1]],
        ]
        text_start, start, stop = (
            byte_offsets - np.searchsorted(self._continuation_bytes, byte_offsets)
        ).tolist()
        return start - text_start, stop - text_start

    @cached_property
    def _continuation_bytes(self) -> np.ndarray:
        return np.flatnonzero(self._content >> 6 == 2)


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Compute a polynomial hash of every window of ``n`` consecutive hashes."""
    count = max(len(hashes) - n + 1, 0)
    ngram_hashes = hashes[:count].copy()
    for offset in range(1, n):
        ngram_hashes *= HASH_MULTIPLIER
        ngram_hashes += hashes[offset : offset + count]
    return ngram_hashes


class HashSet:
    """Sorted distinct hashes, with a prefix filter that rejects most non-members up front."""

    def __init__(self, members: np.ndarray) -> None:
        self.members = members

    @cached_property
    def _taken(self) -> np.ndarray:
        has_prefix = np.zeros(1 << _FILTER_BITS, bool)
        has_prefix[self.members >> (64 - _FILTER_BITS)] = True
        return has_prefix

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of matching ``hashes`` and their indices in ``members``."""
        positions = np.flatnonzero(self._taken[hashes >> (64 - _FILTER_BITS)])
        member_indices = np.searchsorted(self.members[:-1], hashes[positions])
        is_match = self.members[member_indices] == hashes[positions]
        return positions[is_match], member_indices[is_match]
