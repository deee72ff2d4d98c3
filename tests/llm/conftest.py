"""Small tables that the tests build. All texts, pages and vectors are made up."""

from __future__ import annotations

import random

import pytest


@pytest.fixture(scope="session")
def prose() -> list[str]:
    """Made-up texts: different ones, exact and near copies, a very long one."""
    rng = random.Random(5)
    words = ["".join(rng.choices(["ka", "lo", "mi", "ter", "an"], k=rng.randint(1, 4))) for _ in range(300)]
    texts = [" ".join(rng.choices(words, k=rng.randint(30, 200))) for _ in range(30)]
    near = texts[0].split()
    near[3] = "changed"
    return [*texts, texts[0], texts[0], " ".join(near), " ".join(rng.choices(words, k=20_000))]


ODD = [None, "", " \n\t ", "one", "Two words", "12 34 !!", "çà  ôù\n\nça's <|endoftext|>", "repeat " * 50]


@pytest.fixture(scope="session")
def documents(spark, prose):
    """Documents with odd texts, a repeated row, a NULL id, and columns whose
    names the operators use themselves."""
    rows = [(i, t, "xx" if i % 3 else None, None if i % 5 == 0 else f"s{i % 4}", "size") for i, t in enumerate([*prose, *ODD])]
    rows += [rows[1], (None, "no id at all", "xx", "s1", "size")]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, size string").repartition(3)


@pytest.fixture(scope="session")
def nothing(documents):
    return documents.limit(0)
