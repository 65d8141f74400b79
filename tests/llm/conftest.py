"""Rows that every corpus operator must survive."""

from __future__ import annotations

import os
import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, score double, unit string"


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def prose():
    """Made-up text of ``n`` words for a seed."""
    def make(seed: int, n: int) -> str:
        rng = random.Random(seed)
        return " ".join("".join(rng.choices("abdeilnorstu", k=rng.randint(3, 9))) + rng.choice(["", "", "", ".", ","])
                        for _ in range(n))

    return make


@pytest.fixture(scope="session")
def odd_rows(prose) -> list[tuple]:
    """Nulls, empty and blank texts, a very long text, copies, repeated rows and a row without an id."""
    texts = [None, "", "  \n\t ", prose(1, 40), prose(1, 40), prose(2, 30_000), "naïve \U0001f600 日本  x\n\ny", "word"]
    rows = [(i, t) for i, t in enumerate(texts)] + [(3, texts[3]), (None, texts[3]), (None, None)]
    return [(i, t, None, "s", None, None, None) for i, t in rows]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_rows):
    return spark.createDataFrame(odd_rows, DOCUMENTS)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)
