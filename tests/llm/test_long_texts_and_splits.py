"""Personal data in very long texts against the plain patterns, and archives that Spark cuts in other places.

All addresses, numbers and pages here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import time

import pyarrow as pa
import pytest

from quarry.llm import personal_data, web_archive
from quarry.llm.words import PLAIN, chunks
from quarry.session import scratch_path

IP, CARD, PHONE = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"
EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """The patterns as they are written, without regard to time."""
    def luhn(digits: str) -> bool:
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(digits[::-1])) % 10 == 0

    def accepted(kind: int, match: str) -> bool:
        digits = re.sub("[^0-9]", "", match)
        return (kind == 0 or (kind == 1 and all(int(p) <= 255 for p in match.split(".")))
                or (kind == 2 and 16 <= len(digits) <= 19 and luhn(digits)) or (kind == 3 and 8 <= len(digits) <= 15))

    return sorted((kind, *m.span()) for kind, pattern in enumerate((EMAIL, IP, CARD, PHONE))
                  for m in re.finditer(pattern, text) if accepted(kind, m[0]))


def test_spans_equal_the_plain_patterns():
    draw = random.Random(8)
    pieces = ["1.2.3.4", "300.1.1.1", "4111 1111 1111 1111", "4111111111111112", "+1 (564) 555-4526", "a.b%c@d-e.fg", "@", ".", "+", " ",
              "x", "77", "\n", "é", "a@b", "%", "-", "1.2.3.4.5.6.7.8.9", "(", ")"]
    for _ in range(3000):
        text = "".join(draw.choices(pieces, k=draw.randint(1, 12)))
        assert sorted(personal_data.pattern_spans(text)) == plain_spans(text), text


@pytest.mark.parametrize("text,spans", [
    ("1" * 1_000_000, 0), ("a" * 1_000_000 + "@", 0), ("a" * 1_000_000, 0), ("+1" + "(" * 1_000_000, 0), ("1." * 300_000, 0),
    (" ".join(f"n{i}@example.org" for i in range(100_000)), 100_000)], ids=["digits", "mail", "letters", "phone", "dots", "many"])
def test_long_texts_take_seconds(text, spans):
    field = personal_data.SkipChainField([])
    start = time.monotonic()
    found = personal_data._labelled([text], field)[0]
    assert time.monotonic() - start < 30
    assert sum(pattern for *_, pattern in found) >= spans and (spans or not any(pattern and kind != 1 for kind, *_, pattern in found))


def test_archive_does_not_depend_on_the_number_of_splits(spark):
    rows = [(i, f"http://a/{i}", f"page {i} " * 20 + ("WARC/1.1\r\n" * (i % 3) if i % 4 == 0 else "")) for i in range(200)]
    path = scratch_path(spark, "test-archive")
    web_archive.write_warc(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3), path)
    settings = {"spark.sql.files.openCostInBytes": "1", "spark.sql.files.minPartitionNum": "4"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        pages = web_archive.read_warc(spark, path).select("page_id", "payload")
        spark.conf.set("spark.sql.files.minPartitionNum", "16")
        got = pages.collect()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert sorted(map(tuple, got)) == [(i, html) for i, _, html in rows]


def test_memory_of_earlier_batches_is_given_back():
    def held() -> float:
        with open("/proc/self/statm") as sizes:
            return int(sizes.read().split()[1]) * os.sysconf("SC_PAGE_SIZE") / 1e6

    earlier = [pa.array([bytes([i % 250 + 1]) * 100_000]) for i in range(2_000)]
    del earlier
    before = held()
    assert [len(c) for c in chunks(pa.array(["two words"]), PLAIN)] == [1]
    assert held() < before - 50
