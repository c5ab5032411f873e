"""Small documents with odd rows, made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, component_id string, spans string"


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdefghijklmnop") for _ in range(pick.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="session")
def texts():
    """doc_id and text: copies, near copies, shared passages, empty, null and long texts."""
    shared = prose(99, 60)
    rows = [(i, prose(i, 40 + i)) for i in range(20)]
    rows += [(20, rows[3][1]), (21, rows[3][1].replace(" ", "\n")), (22, rows[4][1] + " end"), (23, None), (24, ""), (25, None)]
    rows += [(26, "é" + shared + " x"), (27, "long " * 3000 + shared.upper() + shared), (28, shared), (28, shared), (None, "no id"), (29, "a b"), (30, " \n\t")]
    return rows


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with columns whose names clash with results."""
    return spark.createDataFrame([(i, t, None if i == 5 else "en", "x", "y") for i, t in texts], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
