"""Fixtures for the training-data operator tests."""

from __future__ import annotations

from collections.abc import Callable

import pytest
from tokenizers import Tokenizer

from castledger.llm import batches, queries


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return queries.get_tokenizer_path()


@pytest.fixture(scope="session")
def encode(tokenizer_file: str) -> Callable[[str | None], list[int]]:
    """Return a reference encoder that gets token IDs by calling the tokenizer directly on the full text."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def small_chunks(monkeypatch: pytest.MonkeyPatch) -> None:
    monkeypatch.setattr(batches, "CHUNK_BYTES", 2000)
