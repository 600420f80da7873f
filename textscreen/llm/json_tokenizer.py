"""Encode batches of texts with a ``tokenizer.json`` file from the ``tokenizers`` package."""

import string
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from textscreen.llm.batches import (
    SLICE_BYTES,
    WordCache,
    slice_by_size,
    encode_word_lists,
)
from textscreen.llm.files import read_model
from textscreen.llm.words import WHITESPACE, Words

_PROBE_WORDS = (
    "It's",
    "12",
    "été",
    "?!",
    "'s",
    "\N{COMBINING ACUTE ACCENT}a",
    "New",
    "York",
)
_PLAIN_PROBES = (
    "a",
    "The",
    "UNHEARDOF",
    "camelCase.",
    "zxqj,",
    "dogs'",
    "x?!",
    "--",
    "y_$",
)


def _split_word_and_punctuation(words: pa.Array) -> pa.ListArray:
    """Split each word into its lowercased ASCII letters and its trailing punctuation.

    Words that don't fit this pattern are left unchanged, with an empty second part.
    """
    stripped = pc.ascii_rtrim(words, string.punctuation)
    is_alpha = pc.ascii_is_alpha(stripped)
    prefixes = pc.if_else(is_alpha, pc.ascii_lower(stripped), words)
    suffixes = pc.if_else(is_alpha, pc.ascii_ltrim(words, string.ascii_letters), "")
    indices = np.arange(2 * len(words) + 1)
    interleaved = pa.concat_arrays([prefixes, suffixes]).take(
        indices[:-1].reshape(2, -1).T.ravel()
    )
    return pa.ListArray.from_arrays(indices[::2], interleaved)


class JsonTokenizer:
    """Produces the ids of ``Tokenizer.encode`` without added special tokens, truncation or padding.

    If the tokenizer discards whitespace, words are encoded independently and cached, so each
    distinct word is encoded once, which is several times faster. Otherwise, texts are encoded in
    full. The tokenizer is probed with sample inputs to determine which path is safe.
    """

    def __init__(self, content: bytes) -> None:
        self.content = content

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "JsonTokenizer":
        """Load a tokenizer from any path that Spark can read."""
        return cls(read_model(spark, path))

    def __reduce__(self) -> tuple:
        return type(self), (self.content,)

    @property
    def vocab_size(self) -> int:
        """The largest token id plus one."""
        return max(self._tokenizer.get_vocab().values()) + 1

    @cached_property
    def drops_white_space(self) -> bool:
        """Whether whitespace only delimits words and has no other effect on the token ids."""
        added_chars = "".join(self._added_tokens)
        expected = sum(self._spell(list(_PROBE_WORDS)), [])
        actual = self._spell(
            [(n * sep).join(_PROBE_WORDS) for sep in WHITESPACE for n in (1, 2)]
        )
        return set(WHITESPACE).isdisjoint(added_chars) and all(
            ids == expected for ids in actual
        )

    @cached_property
    def folds_words(self) -> bool:
        """Whether a run of ASCII letters is passed to the model as one lowercased pre-token."""
        suffixes = (token.lstrip(string.ascii_letters) for token in self._added_tokens)
        has_token_conflict = any(
            not suffix.strip(string.punctuation) for suffix in suffixes
        )
        folded_ids = WordCache(self._spell_folded).encode(
            _split_word_and_punctuation(pa.array(_PLAIN_PROBES))
        )
        return not has_token_conflict and folded_ids.to_pylist() == self._spell(
            list(_PLAIN_PROBES)
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text."""
        if self.drops_white_space:
            split_texts = Words.between_spaces(texts)
            words = pa.ListArray.from_arrays(split_texts.bounds, split_texts.strings)
            if self.folds_words:
                return encode_word_lists(
                    words,
                    lambda batch: self._cache.encode(
                        _split_word_and_punctuation(batch)
                    ),
                )
            return self._cache.encode(words)
        slices = slice_by_size(pc.binary_length(texts), SLICE_BYTES // 16)
        encoded = (self._spell(texts[rows].to_pylist()) for rows in slices)
        return pa.chunked_array(encoded, pa.list_(pa.int32())).combine_chunks()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._spell_folded if self.folds_words else self._spell)

    @property
    def _added_tokens(self) -> list[str]:
        return [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]

    def _spell_folded(self, words: list[str]) -> list[list[int]]:
        """Encode words, passing alphabetic ASCII straight to the model at under half the cost."""
        tokenize = self._tokenizer.model.tokenize
        return [
            (
                [token.id for token in tokenize(word)]
                if word.isascii() and word.isalpha()
                else self._spell([word])[0]
            )
            for word in words
        ]

    def _spell(self, texts: list[str]) -> list[list[int]]:
        # Avoid encode_batch: it would start one thread per machine core in every task.
        encode = self._tokenizer.encode
        return [encode(text, add_special_tokens=False).ids for text in texts]
