"""Small tables that the tests of this folder share."""

from __future__ import annotations

import os

import pytest

SCHEMA = "doc_id long, text string, source string, n_chars long, doc string, row int, quality string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from texts.  Besides the needed columns they have some whose names operators use inside."""
    def make(texts, ids=None):
        ids = list(range(len(texts))) if ids is None else ids
        rows = [(i, t, "site", len(t or ""), "x", 1, "y") for i, t in zip(ids, texts, strict=True)]
        return spark.createDataFrame(rows, SCHEMA).repartition(3)
    return make


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


def prose(words: int, seed: int) -> str:
    """Made-up text of so many words."""
    import random

    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefghij") for _ in range(draw.randint(2, 9))) for _ in range(words))
