"""Fixtures for the corpus operator tests."""

import pytest

from tests.llm.corpus import read_tokenizer_bytes
from textscreen.llm.piece_model import PieceModel
from textscreen.llm.queries import PIECE_MODEL


@pytest.fixture(scope="session")
def piece_model():
    return PieceModel(read_tokenizer_bytes(PIECE_MODEL))
