"""Small document tables with odd rows, all made up for the tests."""

from __future__ import annotations

import os
import random

import pytest

WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "ru", "sta", "ti", "vo") for b in ("bar", "den", "fil", "gom", "hus", "lin", "per")]
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, component string, digest int"


def prose(n: int, seed: int) -> str:
    chosen = random.Random(seed)
    return " ".join(chosen.choice((*WORDS, "the", "of", "and", "to", "in", "is")) for _ in range(n))


def document_rows() -> list[tuple]:
    """Copies, near copies, null, empty and long texts, a repeated row, and columns whose names
    are also used inside the library."""
    long = prose(120, 1)
    texts = [long, long.replace(" ", "\n  "), long + " ending", None, "", "two words", "TWO  words", prose(20_000, 2),
             prose(150, 3), prose(150, 4), "ééé ßß 漢字 🙂 " * 30, "aaaa " * 100]
    rows = [(k, text, "en" if k % 2 else None, None, len(text or ""), "x", k) for k, text in enumerate(texts)]
    return [*rows, rows[8]]


@pytest.fixture(scope="session")
def docs(spark):
    return spark.createDataFrame(document_rows(), DOCUMENTS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCUMENTS)


@pytest.fixture(scope="session")
def tokenizers_folder() -> str:
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]
