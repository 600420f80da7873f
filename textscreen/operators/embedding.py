"""Tokenize, pad and embed a corpus with an encoder, without a shuffle."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_repeat,
    array_size,
    arrow_udf,
    col,
    concat,
    count,
    count_if,
    explode,
    least,
    lit,
)

from textscreen.functions.text import encoder_text
from textscreen.operators.encoders import Encoder
from textscreen.operators.matrices import from_matrix
from textscreen.operators.pca import PcaModel, Vectorizer, fit_pca
from textscreen.session import broadcast

MAX_LEN = 256
# Encoding batch size. Tokens and hidden states use many times more memory than the input texts.
TEXTS_PER_BATCH = 2048


def raw_text() -> Column:
    """Return the encoder input for a record: its uncleaned title and abstract."""
    return encoder_text(col("title"), col("abstract"))


def _validate_max_len(max_len: int) -> None:
    if max_len < 1:
        raise ValueError(f"max_len must be at least 1, not {max_len}")


def pad_tokens(tokens: Column, max_len: int) -> tuple[Column, Column]:
    """Return ids truncated or zero-padded to ``max_len``, and a mask (1 = token, 0 = padding)."""
    _validate_max_len(max_len)
    seq_len = least(array_size(tokens), lit(max_len))
    padding = array_repeat(lit(0), max_len - seq_len)
    return (
        concat(F.slice(tokens, 1, max_len), padding),
        concat(array_repeat(lit(1), seq_len), padding),
    )


def with_tokens(corpus: DataFrame, encoder: Encoder) -> DataFrame:
    """Add a ``tokens`` column with the untruncated ids of each record's title and abstract."""
    encoder_bc = broadcast(encoder)

    def tokenize(texts: pa.Array) -> pa.Array:
        return encoder_bc.value.tokenize(texts)

    return corpus.withColumn("tokens", arrow_udf(tokenize, "array<bigint>")(raw_text()))


def _make_embedder(encoder: Encoder, max_len: int) -> Vectorizer:
    _validate_max_len(max_len)
    encoder_bc = broadcast(encoder)

    def embed_batches(texts: pa.Array) -> Iterator[np.ndarray]:
        for start in range(0, len(texts), TEXTS_PER_BATCH):
            tokens = encoder_bc.value.tokenize(texts.slice(start, TEXTS_PER_BATCH))
            truncated = pc.list_slice(tokens, 0, max_len)
            mask = np.arange(max_len) < truncated.value_lengths().to_numpy()[:, None]
            token_ids = np.zeros(mask.shape, np.int64)
            token_ids[mask] = truncated.flatten().to_numpy()
            yield np.asarray(
                encoder_bc.value.first_states(token_ids, mask.astype(np.int32)), float
            )

    return embed_batches


def embed_text(text: Column | str, encoder: Encoder, max_len: int = MAX_LEN) -> Column:
    """Embed ``text`` as the first token's hidden state, truncating and padding like ``pad_tokens``."""
    embed_batches = _make_embedder(encoder, max_len)

    def embed(texts: pa.Array) -> pa.Array:
        return from_matrix(np.concatenate(list(embed_batches(texts))))

    return arrow_udf(embed, "array<double>")(text)


def fit_embedding_pca(
    corpus: DataFrame, encoder: Encoder, rank: int, max_len: int = MAX_LEN
) -> PcaModel:
    """Fit PCA on all record embeddings, which stay local to the tasks that compute them."""
    texts = corpus.select(raw_text().alias("text"))
    return fit_pca(texts, "text", encoder.width, rank, _make_embedder(encoder, max_len))


def reduced_embedding(
    pca: PcaModel, encoder: Encoder, max_len: int = MAX_LEN
) -> Column:
    """Embed each record and apply the PCA projection in a single Python step."""
    return pca.transform(raw_text(), _make_embedder(encoder, max_len))


def with_embedding(
    corpus: DataFrame, encoder: Encoder, max_len: int = MAX_LEN
) -> DataFrame:
    """Add the ``embedding`` of each record's title and abstract."""
    return corpus.withColumn("embedding", embed_text(raw_text(), encoder, max_len))


def truncation_report(
    tokenized: DataFrame,
    keys: Sequence[str],
    max_lengths: Sequence[int],
    unknown_id: int,
) -> DataFrame:
    """Count retained, truncated, padding and unknown tokens per group and maximum length."""
    n_tokens = array_size("tokens")
    max_len = col("max_len")
    seq_len = least(n_tokens, max_len)
    known_tokens = array_remove(
        F.slice("tokens", 1, max_len), lit(unknown_id).cast("bigint")
    )
    return (
        tokenized.withColumn("max_len", explode(lit(list(max_lengths))))
        .groupBy(*keys, "max_len")
        .agg(
            count("*").alias("n_records"),
            count_if(n_tokens > max_len).alias("n_truncated"),
            F.sum(seq_len).alias("tokens_kept"),
            F.sum(n_tokens - seq_len).alias("tokens_lost"),
            F.sum(max_len - seq_len).alias("tokens_padded"),
            F.sum(seq_len - array_size(known_tokens)).alias("tokens_unknown"),
        )
    )
