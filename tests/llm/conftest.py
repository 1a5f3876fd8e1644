"""Small tables made up for the tests of the corpus operators."""

import os

import numpy as np
import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ["PYTHONPATH"] = os.pathsep.join(p for p in (ROOT, os.environ.get("PYTHONPATH")) if p)

WORDS = ["".join(x) for x in np.random.default_rng(5).choice(list("abcdefghijklmnoprstuvw"), (4000, 6))]


@pytest.fixture(scope="session")
def prose():
    """prose(seed, n): n made-up words, other ones for each seed."""
    return lambda seed, n: " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="session")
def table(spark):
    """table(rows): documents with extra columns whose names operators use too."""
    schema = "doc_id long, text string, score string, kept string, node string, n_tokens string, rate string"
    return lambda rows: spark.createDataFrame([(i, t, "x", "x", "x", "x", "x") for i, t in rows], schema)


@pytest.fixture(scope="session")
def odd_rows(prose):
    """Null and empty texts, a repeated row, a null id, one very long text."""
    return [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (4, "one"), (None, "no id"), (5, prose(1, 60_000)), (6, "!?"), (7, "été 中文 🙂")]
