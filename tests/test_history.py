"""Type-2 history merge: worked cases, validation and invariants on the member tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.operators.history import scd2_merge, split_null_safe
from quarry.plans import members

OPEN = "2099-12-31 00:00:00"
COLS = "id string, tier string, start_dt string, end_dt string"


def _frame(spark, rows, cols=COLS):
    df = spark.createDataFrame(rows, cols)
    return df.withColumns({c: F.col(c).cast("timestamp") for c in ("start_dt", "end_dt")})


def _rows(df):
    out = df.select("id", "tier", F.col("start_dt").cast("string"), F.col("end_dt").cast("string"))
    return sorted(tuple(r) for r in out.collect())


HISTORY = [
    ("1", "bronze", "2024-01-01 00:00:00", "2024-01-31 23:00:00"),
    ("1", "silver", "2024-02-01 00:00:00", OPEN),
    ("2", "bronze", "2024-01-01 00:00:00", OPEN),
    ("3", "bronze", "2024-01-01 00:00:00", OPEN),
    ("4", "gold", "2024-03-01 00:00:00", OPEN),
    ("5", "bronze", "2024-01-01 00:00:00", None),
    ("8", "gold", "2024-01-01 00:00:00", OPEN),
]
SNAPSHOT = [
    ("1", "gold", "2024-03-01 00:00:00", OPEN),
    ("3", "silver", "2024-01-01 00:00:00", OPEN),
    ("4", "silver", "2024-02-01 00:00:00", OPEN),
    ("6", "bronze", "2024-03-01 00:00:00", OPEN),
    ("7", "bronze", "2024-01-01 00:00:00", "2024-02-01 00:00:00"),
    ("8", "gold", "2024-01-01 00:30:00", OPEN),
]
EXPECTED = sorted([
    ("1", "bronze", "2024-01-01 00:00:00", "2024-01-31 23:00:00"),
    ("1", "silver", "2024-02-01 00:00:00", "2024-02-29 23:00:00"),
    ("1", "gold", "2024-03-01 00:00:00", OPEN),
    ("2", "bronze", "2024-01-01 00:00:00", OPEN),
    ("3", "silver", "2024-01-01 00:00:00", OPEN),
    ("4", "silver", "2024-02-01 00:00:00", "2024-02-29 23:00:00"),
    ("4", "gold", "2024-03-01 00:00:00", OPEN),
    ("5", "bronze", "2024-01-01 00:00:00", None),
    ("6", "bronze", "2024-03-01 00:00:00", OPEN),
    ("8", "gold", "2024-01-01 00:00:00", "2023-12-31 23:30:00"),
    ("8", "gold", "2024-01-01 00:30:00", OPEN),
])


def test_worked_case(spark):
    merged = scd2_merge(
        _frame(spark, HISTORY), _frame(spark, SNAPSHOT), ["id"], "start_dt", "end_dt",
        OPEN, dt.timedelta(hours=1),
    )
    assert merged.columns == ["id", "tier", "start_dt", "end_dt"]
    assert _rows(merged) == EXPECTED


def test_reordered_snapshot_columns_and_interval_text(spark):
    snap = _frame(spark, SNAPSHOT).select("end_dt", "start_dt", "tier", "id")
    merged = scd2_merge(_frame(spark, HISTORY), snap, ["id"], "start_dt", "end_dt", OPEN, "1 hour")
    assert _rows(merged) == EXPECTED


def test_two_column_key_and_empty_snapshot(spark):
    cols = "id string, region string, tier string, start_dt string, end_dt string"
    hist = _frame(spark, [("1", "a", "x", "2024-01-01 00:00:00", OPEN),
                          ("1", "b", "y", "2024-01-01 00:00:00", OPEN)], cols)
    snap = _frame(spark, [("1", "a", "z", "2024-02-01 00:00:00", OPEN)], cols)
    merged = scd2_merge(hist, snap, ["id", "region"], "start_dt", "end_dt", OPEN, "1 hour")
    got = sorted((r.region, r.tier, str(r.end_dt)) for r in merged.collect())
    assert got == [("a", "x", "2024-01-31 23:00:00"), ("a", "z", "2099-12-31 00:00:00"),
                   ("b", "y", "2099-12-31 00:00:00")]
    empty = hist.limit(0)
    assert merged.count() == 3
    assert scd2_merge(hist, empty, ["id", "region"], "start_dt", "end_dt", OPEN, "1 hour").count() == 2


def test_validation_rejects_bad_inputs(spark):
    hist = _frame(spark, HISTORY)
    with pytest.raises(ValueError):
        scd2_merge(hist, hist.withColumn("tier", F.lit(1)), ["id"], "start_dt", "end_dt", OPEN, "1 hour")
    with pytest.raises(ValueError):
        scd2_merge(hist.drop("id"), hist.drop("id"), ["id"], "start_dt", "end_dt", OPEN, "1 hour")
    with pytest.raises(ValueError):
        scd2_merge(hist, hist.drop("tier"), ["id"], "start_dt", "end_dt", OPEN, "1 hour")


def test_split_keeps_every_row(spark):
    hist = _frame(spark, HISTORY)
    a, b = split_null_safe(hist, "end_dt", F.lit(OPEN).cast("timestamp"))
    assert a.count() + b.count() == hist.count()
    assert b.filter(F.col("end_dt").isNull()).count() == 1


def test_member_tables_one_open_version_per_member(spark, medium):
    merged = members.merged_member_history(spark, medium)
    sentinel = F.lit(OPEN).cast("timestamp")
    per_id = merged.filter(F.col("end_dt") == sentinel).groupBy("id").count()
    assert per_id.filter("count > 1").count() == 0
    # closed history passes through unchanged, repeats included
    hist = members.with_timestamps(spark.read.parquet(f"{medium}/member_history.parquet"))
    closed = hist.filter(~F.col("end_dt").eqNullSafe(sentinel))
    assert closed.exceptAll(merged).count() == 0


def test_hot_members_split_over_tasks_give_the_same_history(spark, odd):
    from tests.oracle import assert_same, duck

    split = members.merged_member_history(spark, odd, max_rows_per_task=2)
    assert_same(split, duck(odd), members.MERGED_HISTORY_SQL)
    check = members.member_history_chain_check(spark, odd, max_rows_per_task=2)
    assert_same(check, duck(odd), members.MEMBER_HISTORY_CHAIN_CHECK_SQL)


def test_worked_case_with_every_key_split(spark):
    merged = scd2_merge(
        _frame(spark, HISTORY), _frame(spark, SNAPSHOT), ["id"], "start_dt", "end_dt",
        OPEN, dt.timedelta(hours=1), max_rows_per_task=1,
    )
    assert _rows(merged) == EXPECTED
