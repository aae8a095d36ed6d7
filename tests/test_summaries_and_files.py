"""Frequent groups, quartiles, shared values, key ranges, compacted files and found types.

All rows are made up for the tests, unless they come from the payment tables.
"""

from __future__ import annotations

import bisect
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quarry.operators.sketches import most_frequent
from quarry.plans.payment_overviews import (
    PAYMENT_DAYS_SQL,
    PAYMENTS_TOP_RELATIONS_SQL,
    TABLES,
    payments_amounts_to_date,
    payments_column_overlap,
    payments_top_relations,
)
from quarry.session import scratch_path
from quarry.sources.compaction import compact_csv
from quarry.sources.files import EXACT_CSV
from quarry.sources.inference import load_inferred

from .oracle import assert_same, duck

DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_top_relations_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(payments_top_relations(spark, folder), duck(folder), PAYMENTS_TOP_RELATIONS_SQL)


@pytest.mark.parametrize("groups,hot", [(300, True), (300, False), (3, True), (0, False)])
def test_most_frequent_keeps_all_ties(spark, groups, hot):
    draw = random.Random(groups)
    names = [f"g{i}" for i in range(groups) for _ in range(draw.choice([1, 2, 9]) if hot else 1)]
    names += ["hot"] * 500 if hot else []
    rows = spark.createDataFrame([(n,) for n in names], "name string").repartition(4)
    # Few counters, so that many groups share them.
    got = most_frequent(rows, ["name"], 5, lambda some: some.groupBy("name").agg(F.count("*").alias("rows")), counters=16)
    counts = Counter(names)
    ranked = {n: 1 + sum(c > counts[n] for c in counts.values()) for n in counts}
    assert {r.name: (r["rows"], r["rank"]) for r in got.collect()} == {n: (counts[n], r) for n, r in ranked.items() if r <= 5}


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_quartiles_to_date_are_near(spark, request, which):
    folder = request.getfixturevalue(which)
    days = {d: a for d, _, a in duck(folder).execute(PAYMENT_DAYS_SQL).fetchall()}
    got = {r.day: r for r in payments_amounts_to_date(spark, folder).collect()}
    assert got.keys() == days.keys()
    for day, row in list(got.items())[::9]:
        amounts = sorted(x for d, a in days.items() if d.year == day.year and d <= day for x in a)
        assert row.payments == len(amounts) and row.q25 <= row.median <= row.q75
        for value, q in ((row.q25, 0.25), (row.median, 0.5), (row.q75, 0.75)):
            low, high, off = bisect.bisect_left(amounts, value), bisect.bisect_right(amounts, value), max(1, len(amounts) / 100)
            assert low < high and low + 1 - off <= q * len(amounts) <= high + off


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_shared_values_are_near(spark, request, which):
    folder = request.getfixturevalue(which)
    con = duck(folder)
    values = {f"{t}.{c}": {v for v, in con.execute(f'SELECT DISTINCT "{c}" FROM {t}').fetchall()} - {None}
              for t in TABLES for c, *_ in con.execute(f"DESCRIBE {t}").fetchall()}
    rows = payments_column_overlap(spark, folder).collect()
    assert len({(r.left_column, r.right_column) for r in rows}) == len(rows) == 80
    for left, right, *found in map(tuple, rows):
        a, b = values[left], values[right]
        assert left < right and left.split(".")[0] != right.split(".")[0]
        for n, exact, whole in zip(found, (len(a), len(b), len(a & b)), (len(a), len(b), len(a | b)), strict=True):
            assert abs(n - exact) <= 0.05 * whole


def test_types_are_found_from_all_values(spark):
    columns = {"i": ["1", "-2", "?"], "l": ["1", "", "3000000000"], "d": ["0", "1", "0.5"], "b": ["true", "FALSE", None],
               "s": ["1", "x", "2"], "none": ["?", "", None], "zeros": ["007", "+1", "1"], "blank": [" 1", "1", "1"],
               "big": ["1", "99999999999999999999", "1e3"], "mixed": ["true", "1", "0"]}
    text = spark.createDataFrame(list(zip(*columns.values(), strict=True)), ", ".join(f"{c} string" for c in columns))
    path = scratch_path(spark, "test-types")
    found = {r.field: (r.type, r.filled, r.missing) for r in load_inferred(text.repartition(3), path).collect()}
    assert found == {"i": ("int", 2, 1), "l": ("bigint", 2, 1), "d": ("double", 3, 0), "b": ("boolean", 2, 1), "s": ("string", 3, 0),
                     "none": ("string", 0, 3), "zeros": ("int", 3, 0), "blank": ("string", 3, 0), "big": ("double", 3, 0),
                     "mixed": ("string", 3, 0)}
    stored = spark.read.parquet(path)
    assert dict(stored.dtypes) == {c: t for c, (t, _, _) in found.items()}
    assert {r.l for r in stored.collect()} == {1, None, 3000000000}


def test_compacted_files_hold_every_value(spark):
    odd = ["", None, " a ", 'q"uo"te', "a,b", "line\nbreak", "cr\r\nlf", "back\\slash", "\\", '"', "ünï", "\\\\N", "#x", "''"]
    rows = [(f"r{i}", odd[i % len(odd)], odd[i // 3 % len(odd)]) for i in range(6000)]
    table = spark.createDataFrame(rows, "id string, a string, b string")
    source, target = scratch_path(spark, "test-small"), scratch_path(spark, "test-compact")
    table.repartition(60).withColumn("day", F.substring("id", 2, 1)).write.options(nullValue="\\N", **EXACT_CSV).partitionBy(
        "day").csv(source)
    for _ in range(2):
        files = compact_csv(spark, source, target, "id string, a string, b string", "\\N", file_bytes=30_000).collect()
        assert sum(r["rows"] for r in files) == 6000 and 2 <= len(files) <= 8
        assert max(r.bytes for r in files) < 1.2 * min(r.bytes for r in files)
        back = spark.read.schema("id string, a string, b string").options(nullValue="\\N", multiLine=True, **EXACT_CSV).csv(target)
        assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_compaction_keeps_neighbours_together(spark):
    source, target = scratch_path(spark, "test-neighbours"), scratch_path(spark, "test-neighbours-compact")
    # The lines of the later files are ten times as long, and the new files are of one size all the same.
    rows = spark.range(12_000).selectExpr("id div 300 AS day", "repeat('x', if(id < 6000, 10, 100)) AS a", "id")
    rows.repartition(4, "day").write.options(**EXACT_CSV).partitionBy("day").csv(source)
    files = compact_csv(spark, source, target, "a string, id int", "\\N", file_bytes=70_000).collect()
    assert sum(r["rows"] for r in files) == 12_000 and len(files) == 10
    assert max(r.bytes for r in files) < 1.1 * min(r.bytes for r in files)
    back = spark.read.schema("a string, id int").options(multiLine=True, **EXACT_CSV).csv(target)
    spread = back.groupBy(F.expr("id div 300")).agg(F.countDistinct("_metadata.file_name").alias("files")).collect()
    assert len(spread) == 40 and max(r.files for r in spread) <= 2
