"""Rows that every text operator must take: nulls, blanks, repeats, long texts."""

from __future__ import annotations

import pytest

WORDS = "river stone light copper meadow signal harbour winter orange paper ladder window garden silver bridge".split()


def prose(seed: int, words: int) -> str:
    """Made-up text that differs between seeds."""
    out, x = [], seed * 7919 + 13
    for _ in range(words):
        x = (x * 1103515245 + 12345) % 2**31
        out.append(WORDS[(x >> 8) % len(WORDS)] + str((x >> 12) % 7))
    return " ".join(out)


@pytest.fixture(scope="session")
def odd_docs(spark):
    texts = [None, "", " \n\t ", "one", "ÄÖ ß 漢字 🙂 ▁  x", "12345", prose(1, 60), prose(1, 60), prose(2, 30_000), "x" * 50_000]
    rows = [(i, text, "clash", 1.5) for i, text in enumerate(texts)] + [(None, "no id", "clash", 1.5), (6, prose(1, 60), "clash", 1.5)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, score double")


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string, id string, score double")
