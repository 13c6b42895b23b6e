"""Groups equal those of comparing all pairs of shingle sets."""

from __future__ import annotations

import random

from framestream.llm.near_duplicates import near_duplicate_groups
from tests.llm.conftest import prose


def brute_force(texts: dict[int, str]) -> dict[int, int]:
    def shingles(text):
        words = text.lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()

    sets, group = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}
    for i in sorted(sets):
        for j in sorted(sets):
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= 75 * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return group


def test_groups_equal_brute_force(spark):
    r, texts = random.Random(4), {}
    for family in range(12):
        base = prose(100 + family, 150).split()
        for _ in range(6):
            words = list(base)
            for _ in range(r.randrange(0, 9)):
                words[r.randrange(len(words))] = f"new{r.randrange(10**6)}"
            texts[len(texts)] = " ".join(words)
    texts |= {500: "two words", 501: "Two  Words", 502: "two words more"}
    rows = near_duplicate_groups(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {row["doc_id"]: row["component_id"] for row in rows} == brute_force(texts)
    assert all(row["kept"] == (row["doc_id"] == row["component_id"]) for row in rows)


def test_pairs_at_the_threshold_are_hardly_ever_missed(spark):
    """Three shingles of four are a similarity of exactly 0.75.  A signature
    misses about 4 such pairs in a million, so more than 2 of 3000 show a fault."""
    texts = []
    for pair in range(3000):
        words = [f"w{pair}x{i}" for i in range(8)]
        texts += [(2 * pair, " ".join(words[:7])), (2 * pair + 1, " ".join(words))]
    groups = near_duplicate_groups(spark.createDataFrame(texts, "doc_id long, text string"))
    assert groups.where("component_id != doc_id - doc_id % 2").count() <= 2


def test_odd_rows(odd_docs, no_docs):
    rows = near_duplicate_groups(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    found = {row["doc_id"]: row for row in rows}
    assert [found[i]["n_shingles"] for i in range(4)] == [0, 0, 0, 1]
    assert found[7]["component_id"] == 6 and found[None]["kept"]
    assert all(found[i]["component_id"] == i for i in (0, 1, 2, 3, 8, 9))
    assert near_duplicate_groups(no_docs).count() == 0
