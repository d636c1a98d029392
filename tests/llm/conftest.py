"""Rows that every operator must cope with, and the folder of the tokenizer files."""

from __future__ import annotations

import os

import pytest

# Made up for the tests: ordinary text, copies, near copies, blanks and odd characters.
BASE = " ".join(f"word{i}" for i in range(60))
TEXTS = [
    (1, BASE, "en", "a"), (2, BASE.upper(), "en", "b"), (3, BASE + " tail", "en", "a"), (4, None, None, None),
    (5, "", "fr", "a"), (6, "   \n\t", "fr", None), (7, "one two", "es", "b"), (7, "one two", "es", "b"),
    (8, "é ü ß   日本", None, "a"), (9, "x " * 20_000, "de", "c"), (None, "no id here", "en", "a"),
    (10, "\n".join(["same line here"] * 12), "en", "c"), (11, "12 34 !!", "en", "a"),
]
SCHEMA = "doc_id long, text string, lang string, source string, node long, row string, n long"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with extra columns whose names clash with the operators' own."""
    return spark.createDataFrame([(*t, 1, "r", 2) for t in TEXTS], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizer():
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)
