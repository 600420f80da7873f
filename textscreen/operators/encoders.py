"""Text encoders for the embedding job. Each processes a batch inside a Spark task."""

import hashlib
import re
import string
import unicodedata
from collections.abc import Callable
from functools import lru_cache
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from textscreen.operators.lookups import collect_bounded
from textscreen.operators.matrices import SparseRows, to_matrix
from textscreen.sources.storage import get_size_bytes

# Limit the encoder size because every executor holds a full copy.
MAX_ENCODER_BYTES = 1 << 30

UNKNOWN, START, END = "[UNK]", "[CLS]", "[SEP]"
CONTINUATION_PREFIX = "##"
MAX_WORD_LENGTH = 100

_WORD = re.compile(r"[\S\x1c-\x1f]+")
_MAX_CACHE_SIZE = 1 << 18


class Encoder(Protocol):
    """Encoder interface used by the embedding job. Implementations must be picklable."""

    identity: str
    width: int

    def tokenize(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's untruncated 64-bit token ids, including the start and end tokens."""

    def first_states(self, token_ids: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Return each padded sequence's last hidden state at position 0, of size ``width``."""


class _BoundedCache(dict):
    """A size-limited memoization cache. Unlike ``lru_cache``, it is picklable."""

    def __init__(self, function: Callable):
        self._function = function

    def __missing__(self, key):
        if len(self) >= _MAX_CACHE_SIZE:
            self.clear()
        self[key] = result = self._function(key)
        return result


class AttentionEncoder:
    """Pools subword embeddings with one attention step, using the start token as the query."""

    def __init__(self, vocabulary: DataFrame):
        """Load the encoder from a table of ``token_id``, ``piece`` and ``weights``."""
        rows = vocabulary.select("token_id", "piece", "weights")
        rows = collect_bounded(rows, "The encoder", MAX_ENCODER_BYTES).sort_by(
            "token_id"
        )
        self.pieces = dict(zip(rows["piece"].to_pylist(), rows["token_id"].to_pylist()))
        if missing := [
            piece for piece in (UNKNOWN, START, END) if piece not in self.pieces
        ]:
            raise ValueError(f"The encoder's vocabulary lacks {', '.join(missing)}")
        self.width = len(rows["weights"][0])
        self._token_ids = rows["token_id"].to_numpy()
        self._vectors = to_matrix(rows["weights"], self.width)
        query = self._vectors[np.searchsorted(self._token_ids, self.pieces[START])]
        self._relevance = self._vectors @ query / np.sqrt(self.width)
        self._chunks, self._words = _BoundedCache(self._spell_chunk), _BoundedCache(
            self._spell_word
        )
        content = repr(self.pieces).encode() + self._vectors.tobytes()
        self.identity = hashlib.sha256(content).hexdigest()

    def tokenize(self, texts: pa.Array) -> pa.ListArray:
        """Split on whitespace in Arrow, then tokenize each distinct chunk only once in Python."""
        chunks = pc.ascii_split_whitespace(texts)
        encoded = chunks.values.dictionary_encode()
        chunk_tokens = [self._chunks[chunk] for chunk in encoded.dictionary.to_pylist()]
        chunk_tokens = pa.array(chunk_tokens, pa.list_(pa.int64())).take(
            encoded.indices
        )
        offsets = chunk_tokens.offsets.to_numpy()[chunks.offsets.to_numpy()]
        special_ids = np.tile([self.pieces[START], self.pieces[END]], len(texts))
        token_ids = np.insert(
            chunk_tokens.values.to_numpy(), np.repeat(offsets, 2)[1:-1], special_ids
        )
        return pa.ListArray.from_arrays(
            offsets + 2 * np.arange(len(offsets)), token_ids
        )

    def first_states(self, token_ids: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Average the token embeddings, weighted by the softmax of their attention scores."""
        rows, positions = np.nonzero(mask)
        vocab_indices = np.searchsorted(self._token_ids, token_ids[rows, positions])
        token_counts = SparseRows.counting(rows, vocab_indices, len(mask))
        rows = token_counts.rows()
        starts = token_counts.offsets[:-1]
        scores = self._relevance[token_counts.columns]
        scores -= np.maximum.reduceat(scores, starts)[rows]
        attention = token_counts.values * np.exp(scores)
        weights = attention / np.bincount(rows, attention)[rows]
        return token_counts._replace(values=weights).times(self._vectors)

    def _spell_chunk(self, chunk: str) -> list[int]:
        normalized = unicodedata.normalize("NFD", chunk.lower()).translate(
            _NORMALIZED_CHARS
        )
        return [
            token_id
            for word in _WORD.findall(normalized)
            for token_id in self._words[word]
        ]

    def _spell_word(self, word: str) -> list[int]:
        """Tokenize a word with greedy longest-match WordPiece, falling back to ``UNKNOWN``."""
        token_ids, prefix, length = [], "", len(word)
        while 0 < length <= MAX_WORD_LENGTH:
            if (token_id := self.pieces.get(prefix + word[:length])) is None:
                length -= 1
            else:
                token_ids.append(token_id)
                word, prefix, length = (
                    word[length:],
                    CONTINUATION_PREFIX,
                    len(word) - length,
                )
        return [self.pieces[UNKNOWN]] if word else token_ids


def _normalize_char(character: str) -> str:
    """Strip nonspacing marks and pad punctuation with spaces so it is tokenized separately."""
    category = unicodedata.category(character)
    if character in string.punctuation or category.startswith("P"):
        return f" {character} "
    return "" if category == "Mn" else character


_NORMALIZED_CHARS = _BoundedCache(lambda code_point: _normalize_char(chr(code_point)))


class OnnxEncoder:
    """A pretrained transformer exported as ``model.onnx`` and ``tokenizer.json``.

    The model takes ``input_ids``, ``attention_mask`` and optionally ``token_type_ids``, and outputs
    ``last_hidden_state``. It runs on a GPU if one is available to ``onnxruntime``.
    """

    def __init__(self, spark: SparkSession, model_dir: str, batch_size: int = 32):
        paths = [f"{model_dir}/{name}" for name in ("model.onnx", "tokenizer.json")]
        if sum(get_size_bytes(spark, path) for path in paths) > MAX_ENCODER_BYTES:
            raise ValueError(
                f"The encoder in {model_dir} exceeds {MAX_ENCODER_BYTES:,} bytes"
            )
        reader = spark.read.format("binaryFile")
        self._model, self._tokenizer = (
            bytes(reader.load(path).first().content) for path in paths
        )
        self._threads = int(spark.conf.get("spark.task.cpus", "1"))
        self._batch_size = batch_size
        self.identity = hashlib.sha256(self._model + self._tokenizer).hexdigest()
        dummy_input = np.array(self.tokenize(pa.array([""])).to_pylist())
        self.width = self.first_states(dummy_input, np.ones_like(dummy_input)).shape[1]

    def tokenize(self, texts: pa.Array) -> pa.ListArray:
        """Return token ids from the model's tokenizer, without truncation or padding."""
        encodings = _open_tokenizer(self._tokenizer).encode_batch_fast(
            texts.to_pylist()
        )
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int64()))

    def first_states(self, token_ids: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Run inference in mini-batches, since the model outputs a hidden state per position."""
        session = _open_model(self._model, self._threads)
        inputs = {
            "input_ids": token_ids,
            "attention_mask": mask,
            "token_type_ids": 0 * mask,
        }
        inputs = {
            spec.name: inputs[spec.name].astype(np.int64)
            for spec in session.get_inputs()
        }
        states = []
        for start in range(0, len(mask), self._batch_size):
            batch = {
                name: tensor[start : start + self._batch_size]
                for name, tensor in inputs.items()
            }
            states.append(
                session.run(["last_hidden_state"], batch)[0][:, 0].astype(np.float64)
            )
        return np.concatenate(states)


@lru_cache(maxsize=1)
def _open_tokenizer(tokenizer_json: bytes):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=1)
def _open_model(model: bytes, n_threads: int):
    import onnxruntime

    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = n_threads
    preferred = ("CUDAExecutionProvider", "CPUExecutionProvider")
    providers = [
        name for name in preferred if name in onnxruntime.get_available_providers()
    ]
    return onnxruntime.InferenceSession(model, options, providers=providers)
