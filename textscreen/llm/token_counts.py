"""Count BPE tokens with merges vectorized over a batch's words, using ragged NumPy arrays."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, octet_length

from textscreen.llm.batches import (
    map_texts,
    sizes_to_offsets,
    slice_by_size,
    utf8_bytes,
)
from textscreen.llm.piece_model import PieceModel

TOKEN_LIMIT = 4096
# Vectorized merging is quadratic in word length: about one full scan per character. Longer words
# fall back to a heap-based merge, which gives the same result.
MAX_VECTORIZED_LENGTH = 512
# Words are merged in batches of this many characters so that the arrays fit in the CPU cache.
VECTORIZED_BATCH_CHARACTERS = 1 << 17

_NO_MERGE_RANK = np.iinfo(np.int32).max
_N_CODE_POINTS = 0x110000
# The first code points that take two, three and four bytes in UTF-8.
_UTF8_LENGTH_BOUNDARIES = (0x80, 0x800, 0x10000)


class TokenCounter:
    """Counts the tokens of a SentencePiece BPE model without materializing token lists."""

    def __init__(self, model: PieceModel) -> None:
        if model.is_unigram:
            raise ValueError(
                "Merging needs a BPE model; encode with a unigram model instead"
            )
        self.model = model

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text. Each distinct word in the batch is merged once."""
        words = self.model.pre_tokens(texts)
        encoded = words.values.dictionary_encode()
        cumulative = sizes_to_offsets(
            self._count_words(encoded.dictionary)[encoded.indices.to_numpy()]
        )
        return pa.array(np.diff(cumulative[words.offsets.to_numpy()]))

    def _count_words(self, words: pa.Array) -> np.ndarray:
        lengths = pc.utf8_length(words).to_numpy()
        counts = np.zeros(len(words), np.int64)
        short_idx = np.flatnonzero(lengths <= MAX_VECTORIZED_LENGTH)
        for row_slice in slice_by_size(
            pa.array(lengths[short_idx]), VECTORIZED_BATCH_CHARACTERS
        ):
            batch_idx = short_idx[row_slice]
            counts[batch_idx] = self._merge_in_step(
                words.take(batch_idx), lengths[batch_idx]
            )
        for i in np.flatnonzero(lengths > MAX_VECTORIZED_LENGTH):
            _, (n_unmerged,) = self._characters(words[i : i + 1], lengths[i : i + 1])
            counts[i] = n_unmerged - (
                lengths[i] - len(self.model.merge(words[i].as_py()))
            )
        return counts

    def _characters(
        self, words: pa.Array, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the id of every character, and each word's token count before merging."""
        text = utf8_bytes(words)[0].tobytes().decode()
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        symbols = self._character_ids[code_points]
        starts = sizes_to_offsets(lengths)[:-1]
        is_unknown = symbols == self.model.processor.unk_id()
        if self.model.byte_ids:
            counts = 1 + is_unknown * np.searchsorted(
                _UTF8_LENGTH_BOUNDARIES, code_points, "right"
            )
        else:
            counts = 1 - (is_unknown & np.roll(is_unknown, 1))
            counts[starts] = 1
        return symbols, np.add.reduceat(counts, starts)

    def _merge_in_step(self, words: pa.Array, lengths: np.ndarray) -> np.ndarray:
        """Count tokens by repeatedly merging each word's lowest-ranked pair, leftmost on ties.

        ``ranks`` and ``merged`` describe the pair that starts at each symbol. Only the two pairs
        adjacent to a merge are looked up again, and fully merged words are dropped from the arrays.
        """
        symbols, counts = self._characters(words, lengths)
        ranks, merged = self._look_up(symbols, np.roll(symbols, -1))
        ranks[np.cumsum(lengths) - 1] = _NO_MERGE_RANK
        active = np.arange(len(words))
        while len(active):
            offsets = sizes_to_offsets(lengths)
            sort_keys = (ranks.astype(np.int64) << 32) + np.arange(len(ranks))
            min_keys = np.minimum.reduceat(sort_keys, offsets[:-1])
            can_merge = min_keys >> 32 != _NO_MERGE_RANK
            pos = min_keys[can_merge] & 0xFFFFFFFF
            symbols[pos], ranks[pos] = merged[pos], _NO_MERGE_RANK
            left = pos[pos > offsets[:-1][can_merge]] - 1
            right = pos[pos + 2 < offsets[1:][can_merge]]
            ranks[left], merged[left] = self._look_up(symbols[left], symbols[left + 1])
            ranks[right], merged[right] = self._look_up(
                symbols[right], symbols[right + 2]
            )
            keep_mask = np.repeat(can_merge, lengths)
            keep_mask[pos + 1] = False
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            merged = merged[keep_mask]
            active = active[can_merge]
            lengths = lengths[can_merge] - 1
            counts[active] -= 1
        return counts

    def _look_up(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        pairs, ranks, merged = self._merges
        lookup_keys = (left.astype(np.int64) << 32) + right
        idx = np.searchsorted(pairs[:-1], lookup_keys)
        return (
            np.where(pairs[idx] == lookup_keys, ranks[idx], _NO_MERGE_RANK),
            merged[idx],
        )

    @cached_property
    def _merges(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The merge table: all mergeable pairs, sorted, with the merged piece's rank and id."""
        ids, scores = self.model.ids, self.model.scores
        rank_by_score = {
            score: n
            for n, score in enumerate(sorted(set(scores.values()), reverse=True))
        }
        table = sorted(
            (
                (ids[piece[:split]] << 32) + ids[piece[split:]],
                rank_by_score[scores[piece]],
                piece_id,
            )
            for piece, piece_id in ids.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        )
        pairs, ranks, merged = zip((-1, _NO_MERGE_RANK, 0), *table)
        return np.array(pairs), np.array(ranks, np.int32), np.array(merged, np.int32)

    @cached_property
    def _character_ids(self) -> np.ndarray:
        table = np.full(_N_CODE_POINTS, self.model.processor.unk_id(), np.int32)
        for piece, piece_id in self.model.ids.items():
            if len(piece) == 1:
                table[ord(piece)] = piece_id
        return table


def count_tokens(
    docs: DataFrame, model: PieceModel, limit: int = TOKEN_LIMIT
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` in UTF-8, ``n_tokens`` and ``over_limit`` for each row.

    Counts match SentencePiece's, excluding BOS and EOS; strings such as ``<s>`` are plain text.
    Null text is treated as empty, and texts are never truncated. Exactly ``limit`` tokens is within
    the limit. Rows are counted independently, without a shuffle, so null ids and duplicate rows are
    preserved. Other columns are ignored, and empty input produces an empty result.
    """
    return docs.select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("bigint").alias("n_bytes"),
        map_texts("text", TokenCounter(model).count, "bigint").alias("n_tokens"),
    ).withColumn("over_limit", col("n_tokens") > limit)
