"""The stored history rewrites only what a delivery touches, and closings follow late versions.

All members are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd

from quarry.operators.stored_history import create_history, deliver_snapshot, read_history
from quarry.plans.members import END, GAP, KEYS, OPEN_END, START
from quarry.session import scratch_path
from quarry.streaming.closings import VersionChain, changed_closings

SCHEMA = "id string, start_dt timestamp, end_dt timestamp, name string, tier string, city string"
OPEN = dt.datetime(2099, 12, 31)


def day(n: int) -> dt.datetime:
    return dt.datetime(2024, 1, n)


def files(spark, path: str) -> dict[str, int]:
    found = spark.read.parquet(path).select("_metadata.file_path", "bucket").distinct().collect()
    return {r.file_path: r.bucket for r in found}


def test_delivery_keeps_files_of_other_members_and_can_be_repeated(spark):
    path = scratch_path(spark, "test-history")
    rows = [(str(i), day(1), OPEN, "n", "gold", None) for i in range(60)]
    create_history(spark.createDataFrame(rows + rows[:5], SCHEMA), path, KEYS, buckets=16)
    before = files(spark, path)
    late = spark.createDataFrame([("7", day(9), OPEN, "n", "silver", "x"), ("8", day(9), day(10), "n", "gold", None)], SCHEMA)
    for _ in range(2):
        deliver_snapshot(late, path, 1, KEYS, START, END, OPEN_END, GAP, buckets=16)
        after = files(spark, path)
        changed = {before[f] for f in before.keys() - after.keys()}
        assert len(changed) == 1 and changed == {after[f] for f in after.keys() - before.keys()}
        stored = read_history(spark, path).collect()
        assert len(stored) == 66
        assert sorted((r.start_dt, r.end_dt, r.tier, r.delivery) for r in stored if r.id == "7") == [
            (day(1), day(9) - GAP, "gold", 1), (day(9), OPEN, "silver", 1)]
        assert {r.delivery for r in stored if r.id != "7"} == {0}


class Versions:
    """Stands in for Spark's state of one member."""

    def __init__(self):
        self.rows = []

    def getListState(self, name, schema):
        return self

    def exists(self):
        return bool(self.rows)

    def get(self):
        return iter(self.rows)

    def put(self, rows):
        self.rows = rows


def test_late_and_better_versions_are_announced_again():
    chain = VersionChain()
    chain.init(Versions())

    def arrive(*versions):
        frame = pd.DataFrame(versions, columns=["start", "source", "name", "tier", "city"])
        return [tuple(r) for f in chain.handleInputRows(("a",), iter([frame]), None) for r in f.itertuples(index=False)]

    chain.handleInitialState(("a",), pd.DataFrame([(10, 1, "n", "gold", None)], columns=["start", "source", "name", "tier", "city"]), None)
    assert arrive((30, 0, "n", None, None)) == [("a", 10, 30, "gold", None)]
    assert arrive((20, 0, "n", "silver", None)) == [("a", 10, 20, "gold", "silver"), ("a", 20, 30, "silver", None)]
    assert arrive((20, 0, "n", "silver", None)) == []
    assert arrive((10, 0, "z", "bronze", None), (40, 0, "n", "gold", None)) == [
        ("a", 10, 20, "bronze", "silver"), ("a", 30, 40, None, "gold")]


def test_closings_of_a_whole_batch_are_found_by_joins(spark):
    schema = "id string, start long, source int, name string, tier string, city string"
    known = [("a", 10, 1, "n", "gold", None), ("a", 20, 1, "n", "silver", None), ("a", 30, 0, "n", None, None), ("b", 1, 1, "n", "gold", None)]

    def arrive(*versions):
        found = changed_closings(spark.createDataFrame(known, schema), spark.createDataFrame(versions, schema)).collect()
        return sorted(map(tuple, found))

    assert arrive(known[2]) == []
    assert arrive(("a", 25, 0, "n", "bronze", None)) == [("a", 20, 25, "silver", "bronze"), ("a", 25, 30, "bronze", None)]
    assert arrive(("a", 10, 0, "z", "bronze", None), ("b", 5, 0, "n", None, None)) == [
        ("a", 10, 20, "bronze", "silver"), ("b", 1, 5, "gold", None)]
