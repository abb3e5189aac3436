"""Shared corpus and tokenizer fixtures."""

import os
from base64 import b64encode
from pathlib import Path

import pytest

from feira.llm.batching import load_tokenizer


@pytest.fixture(scope="session")
def corpus() -> str:
    """Return the path to 1,000 realistic documents with labels, a benchmark and embeddings."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def tokenizer(tmp_path_factory: pytest.TempPathFactory):
    """Return a byte-level BPE tokenizer with a few merges."""
    merges = [b"ka", b"xx", b"xxxx", b"  ", b"    ", b" " * 8]
    tokens = [*(bytes([byte]) for byte in range(256)), *merges]
    path = tmp_path_factory.mktemp("tokenizer") / "small.tiktoken"
    path.write_text(
        "".join(f"{b64encode(t).decode()} {rank}\n" for rank, t in enumerate(tokens))
    )
    return load_tokenizer(path)
