"""Token padding and encoder tests, with reference token IDs and embeddings."""

from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests import brute_force
from tests.odd_rows import CORPUS, PIECES, WEIGHTS
from tests.support import assert_rows, make_table
from textscreen.operators import encoders
from textscreen.operators.embedding import pad_tokens
from textscreen.operators.encoders import AttentionEncoder
from textscreen.operators.lookups import create_local_dataframe

TOKENS = {
    (split, id_): brute_force.token_ids(title, abstract, PIECES)
    for split, id_, title, abstract, _ in CORPUS
}
EMBEDDINGS = {
    key: brute_force.embedding(tokens[:256], WEIGHTS) for key, tokens in TOKENS.items()
}


def test_pad_tokens_drops_end_token_when_truncating(spark):
    rows = [(1, [2, 7, 3]), (2, [2, 7, 8, 3]), (3, [2, 7, 8, 9, 3])]
    tokens = create_local_dataframe(spark, rows, "id int, tokens array<bigint>")
    expected = [
        (1, [2, 7, 3, 0], [1, 1, 1, 0]),
        (2, [2, 7, 8, 3], [1, 1, 1, 1]),
        (3, [2, 7, 8, 9], [1, 1, 1, 1]),
    ]
    assert_rows(tokens.select("id", *pad_tokens(col("tokens"), 4)), expected)


def test_encoder_requires_special_tokens(spark):
    with pytest.raises(ValueError, match=r"lacks \[UNK\], \[SEP\]"):
        AttentionEncoder(make_table(spark, "encoder_vocab", [(1, "[CLS]", [1.0])]))


def test_onnx_encoder_returns_first_token_hidden_state(spark, tmp_path, monkeypatch):
    # Stub model: the hidden state at each position is that position's token ID and attention mask.
    def fake_run(outputs, feeds):
        return [np.stack([feeds["input_ids"], feeds["attention_mask"]], axis=-1)]

    model_inputs = [
        SimpleNamespace(name=name) for name in ("input_ids", "attention_mask")
    ]
    model = SimpleNamespace(get_inputs=lambda: model_inputs, run=fake_run)
    tokenizer = SimpleNamespace(
        encode_batch_fast=lambda texts: [SimpleNamespace(ids=[2, 3])]
    )
    monkeypatch.setattr(encoders, "_open_model", lambda *_: model)
    monkeypatch.setattr(encoders, "_open_tokenizer", lambda _: tokenizer)
    for name in ("model.onnx", "tokenizer.json"):
        (tmp_path / name).write_text("unused")
    encoder = encoders.OnnxEncoder(spark, str(tmp_path), batch_size=2)
    states = encoder.first_states(np.array([[5, 6], [7, 8], [9, 0]]), np.ones((3, 2)))
    assert (encoder.width, states.tolist()) == (2, [[5, 1], [7, 1], [9, 1]])
