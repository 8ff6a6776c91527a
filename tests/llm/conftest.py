"""Small document tables for the corpus operators. All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest

COLUMNS = "doc_id long, text string, source string"


def prose(seed: int, n: int, vocabulary: int = 400) -> str:
    """Made-up prose of ``n`` words in sentences and lines."""
    draw = random.Random(seed)
    words = [f"{'aeiou'[k % 5]}{k:x}é"[: 3 + k % 4] if k % 7 == 0 else f"w{k}" for k in (draw.randrange(vocabulary) for _ in range(n))]
    return "".join(w + ((".\n" if k % 30 == 29 else ". ") if k % 10 == 9 else " ") for k, w in enumerate(words))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null ids and texts, blank, tiny and long texts, repeated rows, and columns named like results."""
    rows = [(1, prose(1, 80), "a"), (1, prose(1, 80), "a"), (2, None, "a"), (3, "", None), (4, " \n\t ", "b"), (None, prose(2, 70), None), (None, None, None), (5, "one", "b"), (6, prose(3, 30_000), "a"), (7, prose(1, 80), "b"), (8, "x" * 9_000, "b")]
    clashing = ["kept", "n_words", "removed", "start", "end", "n", "key", "ids", "words", "value", "component_id", "score", "g", "doc", "size", "items"]
    df = spark.createDataFrame(rows, COLUMNS)
    return df.selectExpr("*", *(f"'other' AS `{c}`" for c in clashing))


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)


@pytest.fixture(scope="session")
def vocabulary_folder() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder
