"""Exports by country, change logs, message patterns and field inventories on small rows."""

from __future__ import annotations

import datetime as dt
import json

from quarry.operators.history import scd2_rebuild
from quarry.operators.relational import classify_upserts
from quarry.plans import payments
from quarry.plans.logs import message_patterns_of_files
from quarry.plans.sites import field_inventory
from quarry.sources.files import open_writers, single_file_sink


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is not None, str(x)) for x in r))


def test_country_export_keeps_every_line_and_exact_names(spark, medium, tmp_path):
    columns = payments.raw_payments(spark, medium).columns
    # Made up for the test: names that look like numbers or dates, and text that CSV must quote.
    countries = ["007", "7", "2020-01-01", "us", "US", "US ", "a/b=c", None, "", *["many"] * 300]
    payer = 'say "hi",\\\nthen \\" leave\r\n'
    data = [
        tuple(c if k == payments.COUNTRY else str(i) if k == "record_id" else payer if k == payments.PAYER else None
              for k in columns)
        for i, c in enumerate(countries)
    ]
    lines = spark.createDataFrame(data, ", ".join(f"`{c}` string" for c in columns))
    path = str(tmp_path / "out")
    first = rows(payments.export_by_country(lines, path))
    again = payments.export_by_country(lines, path).collect()
    assert {r.country: r["rows"] for r in again} == {
        None: 2, "007": 1, "7": 1, "2020-01-01": 1, "us": 1, "US": 1, "US ": 1, "a/b=c": 1, "many": 300}
    assert len(first) == len(again)
    assert all(1 <= r.files <= 8 for r in again)
    assert {r.country: r.files for r in again}["many"] > 1


def test_null_keys_are_inserts(spark):
    updates = spark.createDataFrame([("1", "a"), (None, "b"), (None, "b"), ("9", "c")], "k string, v string")
    target = spark.createDataFrame([("1",), (None,)], "k string")
    assert rows(classify_upserts(updates, target, ["k"])) == [
        (None, "b", "INSERT"), (None, "b", "INSERT"), ("1", "a", "UPDATE"), ("9", "c", "INSERT")]


def test_message_patterns_fold_numbers(spark, tmp_path):
    head = "2024-05-01 10:00:0"
    (tmp_path / "a.log").write_text(
        f"{head}1 INFO [worker-1] db - took 12 ms, 3 rows\n{head}5 INFO [worker-2] db - took 7 ms, 44 rows\n"
        f"{head}3 INFO [worker-2] db - Took 7 ms\nnot a log line\n{head}3 INFO no message here\n")
    got = rows(message_patterns_of_files(spark, str(tmp_path)))
    at = [dt.datetime(2024, 5, 1, 10, 0, s) for s in (1, 3, 5)]
    assert got == [("db", "INFO", "Took # ms", 1, at[1], at[1]), ("db", "INFO", "took # ms, # rows", 2, at[0], at[2])]


def test_field_inventory_of_multiline_files(spark, tmp_path):
    one = {"dc_id": "a", "source": {"7": {"temp": 1, "geo": {"lat": 1.5}}, "x.y": None}, "tags": [{"k": 1}]}
    two = {"dc_id": 5, "source": {"8": {"temp": "hot"}, "9": {"temp": 2}}, "other": {"source": {"z": True}}}
    (tmp_path / "one.json").write_text(json.dumps(one, indent=2))
    (tmp_path / "more.json").write_text(json.dumps([one, two], indent=2))
    assert {(r.path, r.type): r.docs for r in field_inventory(spark, str(tmp_path)).collect()} == {
        ("dc_id", "string"): 2, ("dc_id", "number"): 1, ("source", "object"): 3, ("source.*", "object"): 3,
        ("source.*", "null"): 2, ("source.*.temp", "number"): 3, ("source.*.temp", "string"): 1,
        ("source.*.geo", "object"): 2, ("source.*.geo.lat", "number"): 2, ("tags", "array"): 2,
        ("other", "object"): 1, ("other.source", "object"): 1, ("other.source.z", "boolean"): 1}


def test_rebuilt_history_takes_late_rows_and_settles(spark):
    schema = "id string, start_dt timestamp, end_dt timestamp, name string"
    day, far = lambda d, h=0: dt.datetime(2024, 1, d, h), dt.datetime(2099, 12, 31)
    history = spark.createDataFrame(
        [("a", day(1), day(9), "1"), ("a", day(10), far, "2"), ("b", day(1), day(2), "1"), ("b", day(5), None, "2")], schema)
    late = spark.createDataFrame([("a", day(4), far, "late"), ("b", day(7), day(8), "closed")], schema)
    args = (["id"], "start_dt", "end_dt", far, "1 hour")
    built = scd2_rebuild(history, late, *args)
    want = [("a", day(1), day(3, 23), "1"), ("a", day(4), day(9, 23), "late"), ("a", day(10), far, "2"),
            ("b", day(1), day(2), "1"), ("b", day(5), None, "2")]
    assert rows(built) == rows(spark.createDataFrame(want, schema))
    assert rows(scd2_rebuild(built, late, *args)) == rows(built)


def test_validated_lines_are_written_without_a_sort(spark, tmp_path):
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before, seen = spark.conf.get(setting), []
    with open_writers(spark, 4):
        seen.append(spark.conf.get(setting))
    assert seen == ["4"] and spark.conf.get(setting) == before
    lines = spark.createDataFrame([(str(i), "bad_date" if i % 3 else None) for i in range(90)], "record_id string, reason string")
    report = payments.write_validated(lines.coalesce(1), str(tmp_path / "out")).collect()
    assert {r.reason: r["rows"] for r in report} == {None: 30, "bad_date": 60} and spark.conf.get(setting) == before


def test_light_export_is_one_file_without_a_shuffle(spark, tmp_path):
    path, tracker = str(tmp_path / "one"), spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("light-export", "one file")
    try:
        single_file_sink(spark.range(0, 500, 1, 5), path, light=True)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    stages = [s for job in tracker.getJobIdsForGroup("light-export") for s in tracker.getJobInfo(job).stageIds]
    back = spark.read.json(path)
    assert len(stages) == 1 and back.count() == 500 and len(back.inputFiles()) == 1
