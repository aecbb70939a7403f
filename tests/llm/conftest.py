"""Fixtures for the corpus tests."""

import os

import pytest

from tillstream.llm.pieces import read_model


@pytest.fixture(scope="session")
def model():
    """Load the default SentencePiece model, or skip if `TOKENIZER_DIR` is not set."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return read_model()
