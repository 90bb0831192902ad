"""Tokenizer files come from TOKENIZER_DIR."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def pieces_path(tokenizer_path) -> str:
    return os.path.join(os.path.dirname(tokenizer_path), "piece_bpe_32k.model")
