"""Small tables for the corpus operators, and the texts they share."""

from __future__ import annotations

import random

import pytest


@pytest.fixture(scope="session")
def words():
    """Made-up words."""
    rng = random.Random(5)
    return ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6))) for _ in range(300)]


@pytest.fixture(scope="session")
def odd_texts(words):
    """Made-up documents: copies, near copies, shared passages, repeats inside a text, and odd ones."""
    rng = random.Random(6)
    write = lambda n: [rng.choice(words) for _ in range(n)]
    base, passage = write(120), write(45)
    near = [" ".join([*base[:i], "changed", *base[i + 1:]]) for i in (3, 60, 119)]
    return [None, "", " \n", "one", "One", "two words", "two words", " ".join(base), " ".join(base), *near,
            " ".join(write(30) + passage + write(20)), "\n".join(write(10) + passage), " ".join(passage),
            "again " * 90, " ".join(write(4000) + passage), *(" ".join(write(n)) for n in (4, 5, 6, 34, 35, 36)),
            " ".join(base[:60]), "x" * 49, "x" * 50, "x" * 51]


@pytest.fixture(scope="session")
def docs(spark, odd_texts):
    """The documents with columns whose names the operators use themselves, and a repeated row."""
    rows = [(i, text, None if i % 7 == 0 else f"s{i % 3}", i, "kept") for i, text in enumerate(odd_texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size long, digest string").repartition(3)
