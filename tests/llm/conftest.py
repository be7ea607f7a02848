"""Small made-up documents that every operator must cope with."""

from __future__ import annotations

import os
import random

import pytest

from inkwell.llm.bpe import read_ranks
from inkwell.llm.tokens import vocabulary

SCHEMA = "doc_id bigint, text string, size int, key string, removed string, secrets string"
SYLLABLES = "ba co di fu ga le mi no pe ra so tu ve wi".split()


def prose(seed: int, words: int) -> str:
    """Made-up sentences; equal seeds give equal texts."""
    rng = random.Random(seed)
    text = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)]
    for k in range(9, words, 10):
        text[k] += "." if k % 30 else ".\n"
    return " ".join(text)


ODD_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "one two",
    "\u00a0\u2003 é漢字 🎉 \x00 \x1c",
    "x" * 50_000,
    "same words " * 8_000,
    prose(1, 300),
    prose(1, 300),
]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Odd texts, a repeated row, a repeated id, null ids, and columns with names that operators use."""
    rows = [(k, text) for k, text in enumerate(ODD_TEXTS)]
    rows += [(8, ODD_TEXTS[8]), (3, "another text with the id of an earlier one"), (None, None), (None, prose(2, 100))]
    return spark.createDataFrame([(*row, 1, "k", "r", None) for row in rows], SCHEMA)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def rank_file() -> str:
    return vocabulary("byte_bpe_50k.tiktoken", os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def ranks(rank_file) -> dict[bytes, int]:
    return read_ranks(rank_file)
