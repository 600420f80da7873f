"""SentencePiece encoding (a single Viterbi pass over an Aho-Corasick automaton) and decoding."""

import codecs
import math
from collections.abc import Callable
from functools import cached_property, lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, size

from textscreen.llm.batches import WordCache, map_texts, sizes_to_offsets, utf8_bytes
from textscreen.llm.piece_model import SPACE_MARKER, PieceModel
from textscreen.session import broadcast

# Unigram models score an out-of-vocabulary character as the lowest piece score minus this penalty.
UNKNOWN_PENALTY = 10.0
PAIR_CACHE_SIZE = 1 << 18

_DECODE_ERROR_HANDLER = "textscreen.replace_each_byte"
codecs.register_error(
    _DECODE_ERROR_HANDLER, lambda exc: ("\N{REPLACEMENT CHARACTER}", exc.start + 1)
)


class PieceCodec:
    """Encodes text to the same token ids as SentencePiece, and decodes ids back to text.

    The automaton scans each word once. At each position, its output links list the pieces that end
    there, and each piece relaxes that position's best score. In a unigram model, a path's score is
    the sum of its piece scores. BPE scores are only merge priorities, so maximizing their sum does
    not give the BPE segmentation. That segmentation is instead the unique path on which applying
    BPE to any two adjacent pieces in isolation yields the same two pieces (Berglund and van der
    Merwe, "Formalizing BPE Tokenization", 2023). For BPE, a transition therefore scores 0 between
    such compatible pieces and is disallowed otherwise.
    """

    def __init__(self, model: PieceModel) -> None:
        self.model = model

    def __reduce__(self) -> tuple:
        return type(self), (self.model,)

    @property
    def vocab_size(self) -> int:
        """The vocabulary size, equal to the largest token id plus one."""
        return self.model.processor.vocab_size()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text to token ids. Each distinct word is segmented once and cached."""
        return self._cache.encode(self.model.pre_tokens(texts))

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids to text; see ``decode_ids``."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unk_id = self.model.processor.unk_id()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < self.vocab_size), flat_ids, unk_id
        )
        content, token_offsets = utf8_bytes(self._surfaces.take(flat_ids))
        text_offsets = token_offsets[
            sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
        # The leading space added by normalization belongs to the first non-empty piece.
        first_ids = np.append(flat_ids, unk_id)[
            np.searchsorted(token_offsets, text_offsets[:-1], "right") - 1
        ]
        starts = text_offsets[:-1] + self._has_added_space[first_ids]
        texts = [
            content[start:end].tobytes().decode(errors=_DECODE_ERROR_HANDLER)
            for start, end in zip(starts, text_offsets[1:])
        ]
        return pa.array(
            texts, pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False)
        )

    def encode_checked(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's token ``ids`` and whether they decode back to exactly that text."""
        ids = self.encode(texts)
        arrays = [ids, pc.equal(self.decode(ids), texts)]
        return pa.StructArray.from_arrays(arrays, ["ids", "round_trip"])

    def segment(self, word: str) -> list[str]:
        """Return the Viterbi segmentation of a normalized word.

        Every character of the word must be in the automaton.
        """
        best_scores = [0.0] + [-math.inf] * len(word)
        last_pieces = [""] * (len(word) + 1)
        may_follow = self._may_follow
        for last_index, (piece, length, score) in self._automaton.iter(word):
            end = last_index + 1
            path_score = best_scores[end - length] + score
            if path_score > best_scores[end] and may_follow(
                last_pieces[end - length], piece
            ):
                best_scores[end], last_pieces[end] = path_score, piece
        path, end = [], len(word)
        while end:
            path.append(last_pieces[end])
            end -= len(last_pieces[end])
        return path[::-1]

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece, score in self.model.scores.items():
            automaton.add_word(
                piece, (piece, len(piece), score if self.model.is_unigram else 0.0)
            )
        unk_score = (
            min(self.model.scores.values()) - UNKNOWN_PENALTY
            if self.model.is_unigram
            else 0.0
        )
        # Normalized words never contain the space marker, so it can represent unknown characters.
        automaton.add_word(SPACE_MARKER, (SPACE_MARKER, 1, unk_score))
        automaton.make_automaton()
        return automaton

    @cached_property
    def _may_follow(self) -> Callable[[str, str], bool]:
        if self.model.is_unigram:
            return lambda left, right: True

        @lru_cache(PAIR_CACHE_SIZE)
        def is_compatible_pair(left: str, right: str) -> bool:
            return self.model.merge(left + right) == (
                [left, right] if left else [right]
            )

        return is_compatible_pair

    @cached_property
    def _alphabet(self) -> frozenset[str]:
        return frozenset(piece for piece in self.model.ids if len(piece) == 1)

    def _spell(self, word: str) -> list[int]:
        vocab, alphabet = self.model.ids, self._alphabet
        if alphabet.issuperset(word):
            return [vocab[piece] for piece in self.segment(word)]
        unknown_chars = (character for character in word if character not in alphabet)
        token_ids = []
        unk_id = self.model.processor.unk_id()
        for piece in self.segment(
            "".join(c if c in alphabet else SPACE_MARKER for c in word)
        ):
            if piece != SPACE_MARKER:
                token_ids.append(vocab[piece])
            elif self.model.byte_ids:
                token_ids += [
                    self.model.byte_ids[byte] for byte in next(unknown_chars).encode()
                ]
            elif token_ids[-1:] != [unk_id]:
                token_ids.append(unk_id)
        return token_ids

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(lambda words: [self._spell(word) for word in words])

    @cached_property
    def _surfaces(self) -> pa.BinaryArray:
        """The surface form of each token as bytes, indexed by token id."""
        unk_id = self.model.processor.unk_id()
        surfaces = {
            token_id: piece.encode() for piece, token_id in self.model.ids.items()
        }
        surfaces |= {
            token_id: bytes([byte]) for byte, token_id in enumerate(self.model.byte_ids)
        }
        surfaces[unk_id] = self.model.processor.decode([unk_id]).encode()
        return pa.array(
            [surfaces.get(token_id, b"") for token_id in range(self.vocab_size)]
        )

    @cached_property
    def _has_added_space(self) -> np.ndarray:
        mask = np.zeros(self.vocab_size, bool)
        if self.model.processor.normalize("a").startswith(SPACE_MARKER):
            mask[
                [
                    token_id
                    for piece, token_id in self.model.ids.items()
                    if piece[0] == " "
                ]
            ] = True
        return mask


def encode_text(text: Column | str, model: PieceModel) -> Column:
    """Encode a full text to token ids without BOS or EOS; null or empty text yields no ids."""
    return map_texts(text, PieceCodec(model).encode, "array<int>")


def decode_ids(ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of token ids to text; a null array returns null.

    Control tokens decode to the empty string, and null or out-of-range ids are treated as the
    unknown token. Each byte token that is not part of a valid UTF-8 sequence becomes U+FFFD.
    """
    broadcast_codec = broadcast(PieceCodec(model))

    @arrow_udf("string")
    def decoded(batch: pa.Array) -> pa.Array:
        return broadcast_codec.value.decode(batch)

    return decoded(ids)


def encode_documents(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, ``n_tokens``, ``ids`` and ``round_trip``.

    ``round_trip`` is true if the ids decode to exactly the input text. It is false when
    normalization is lossy, as it is in every model for the character U+2581. Null text is treated
    as empty, and text is never truncated. Tied merges are applied left to right. Rows are encoded
    independently, without a shuffle, so null ids and duplicate rows are preserved. Other columns
    are ignored, and empty input produces an empty result.
    """
    return_type = "struct<ids: array<int>, round_trip: boolean>"
    encoded = map_texts("text", PieceCodec(model).encode_checked, return_type).alias(
        "coded"
    )
    n_tokens = size("coded.ids").cast("bigint").alias("n_tokens")
    return docs.select("doc_id", encoded).select("doc_id", n_tokens, "coded.*")
