"""Large groups of texts that are alike, but mostly not enough to be near duplicates.

All texts are made up for the test.
"""

from __future__ import annotations

import random

import pytest
from quarry.llm import near_duplicates as nd


def similar_texts(count: int) -> list[tuple[int, str]]:
    """Texts that share 82 of 100 words; every tenth is followed by a near copy of it."""
    draw = random.Random(6)
    common = [f"c{i}" for i in range(82)]
    rows = []
    for i in range(count):
        text = " ".join(common + [f"w{draw.randrange(10**9)}" for _ in range(18)])
        if i % 10 == 9:
            text = rows[-1][1] + " more"
        rows.append((i, text))
    return rows


def test_links_in_large_groups_equal_those_of_small_ones(spark, monkeypatch):
    monkeypatch.setattr(nd, "LARGE", nd.BLOCK)
    table = spark.createDataFrame(similar_texts(700), "doc_id long, text string").repartition(4)
    got = {r.doc_id: r.class_id for r in nd.near_duplicate_report(table).collect()}
    assert got == {i: i - 1 if i % 10 == 9 else i for i in range(700)}


@pytest.mark.parametrize("count", [1000, 4000])
def test_compared_rows_grow_with_the_texts(spark, monkeypatch, count):
    monkeypatch.setattr(nd, "LARGE", nd.BLOCK)
    seen = []
    copies = nd._copies
    monkeypatch.setattr(nd, "_copies", lambda members: seen.append(copies(members)) or seen[-1])
    table = spark.createDataFrame(similar_texts(count), "doc_id long, text string").repartition(4)
    assert nd.near_duplicate_report(table).filter("class_size = 2").count() == count // 10 * 2
    assert seen and min(seen) < 5 * count
