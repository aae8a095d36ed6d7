"""Hand-written results on small rows: odd JSON, line breaks in CSV, and groups of any size."""

from __future__ import annotations

from quarry.functions.json import is_json_object
from quarry.operators.history import lead_with_default
from quarry.operators.nested import json_extract_paths
from quarry.plans.devices import parse_devices
from quarry.plans.members import history_gaps
from quarry.plans.payments import nest_payments
from quarry.plans.sites import dynamic_children, site_dc_sensor_stats, site_source_numeric_keys
from quarry.sources.files import csv_scan
from quarry.streaming.feeds import device_parse_batches


def test_only_one_complete_object_is_a_json_object(spark):
    texts = {'{"a":1}': True, '{"a":1}\n\t': True, ' {} ': True, '{"a":1}{"b":2}': False, '{"a":1} junk}': False,
             '{"a":1': False, '[1]': False, '1': False, '': False, None: False, '{"a":1}]': False, '{"a":1}] junk': False,
             '{"a":1}],[{"b":2}': False, "{'a':1}": False, '{"a":{\'b\':1}}': False, '{"a":1}} junk': False, '{"a":1},"b":2': False,
             '{"a":1},0] [': False, '{"a":NaN}': False, 'null': False, '{"a":1,"a":{"b":1,"b":2}}': True}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", is_json_object("t").alias("ok")).collect()
    assert {r.t: r.ok for r in rows} == texts


def test_paths_read_nothing_from_text_with_junk(spark):
    df = spark.createDataFrame([(1, '{"ip":"a"}\n'), (2, '{"ip":"a"} junk')], "id int, d string")
    assert [tuple(r) for r in json_extract_paths(df, "d", {"ip": "$.ip"}, ["id"]).orderBy("id").collect()] == [(1, "a"), (2, None)]


def test_children_of_any_type_are_json_text(spark):
    body = '{"source": {"t": "txt", "n": null, "i": 7, "d": 1.50, "o": {"id": 3, "temp": 4.5}, "a": [1, "x"], "q": "\\"1\\""}}'
    rows = [(1, body), (2, body + "]"), (3, None), (4, '{"source": 5}'), (5, '{"source": {"o": {"id": 1, "id": 2}, "n": null}}')]
    got = dynamic_children(spark.createDataFrame(rows, "doc_id long, body string")).collect()
    want = {"t": '"txt"', "n": "null", "i": "7", "d": "1.5", "o": '{"id":3,"temp":4.5}', "a": '[1,"x"]', "q": '"\\"1\\""'}
    assert {r.sensor_key: r.child for r in got if r.doc_id == 1} == want
    assert [(r.id, r.temp) for r in got if r.sensor_key == "o"][0] == (3, None)
    assert [r.child for r in got if r.doc_id == 5] == ['{"id":1,"id":2}', "null"] and {r.doc_id for r in got} == {1, 5}


def test_text_fields_of_another_json_type_are_null(spark):
    df = spark.createDataFrame([(1, '{"ip":123,"cn":{"a":1},"cca3":"DEU","temp":"7","signal":8}')], "id long, device string")
    row = parse_devices(df).first()
    assert (row.ip, row.cn, row.cca3, row.temp, row.signal) == (None, None, "DEU", None, 8)


def test_next_value_keeps_nulls_and_crosses_ranges(spark):
    rows = [("a", f"{i:03}", None if i % 7 == 0 else i) for i in range(200)] + [(None, "1", 5), (None, "2", 6), ("b", None, 1), ("b", "0", 2)]
    got = lead_with_default(spark.createDataFrame(rows, "k string, t string, v int"), ["k"], "t", "v", -1).collect()
    want = {("a", f"{i:03}"): -1 if i == 199 else None if (i + 1) % 7 == 0 else i + 1 for i in range(200)}
    want |= {(None, "1"): 6, (None, "2"): -1, ("b", None): 2, ("b", "0"): -1}
    assert {(r.k, r.t): r.next_v for r in got} == want and len(got) == len(rows)


def test_a_physician_is_one_record(spark):
    rows = [("1", str(i), "p", float(i), "Gift") for i in range(500)] + [("2", "x", None, None, None)]
    df = spark.createDataFrame(rows, "physician_id string, record_id string, payer string, amount double, Nature_of_payment string")
    assert {r.physician_id: len(r.payments) for r in nest_payments(df, parts=7).collect()} == {"1": 500, "2": 1}


def test_sites_without_temperature_and_repeated_keys(spark, tmp_path):
    bodies = ['{"dc_id":"a","source":{}}', '{"dc_id":"b","source":{"1":{"temp":3},"x":{"temp":4},"2":{}}}']
    spark.createDataFrame(list(enumerate(bodies)), "doc_id long, body string").write.parquet(f"{tmp_path}/site_docs.parquet")
    assert {r.dc_id: r.avg_temp for r in site_dc_sensor_stats(spark, str(tmp_path)).collect()} == {"a": None, "b": 3.5}
    assert {r.doc_id: (r.numeric_keys, r["keys"]) for r in site_source_numeric_keys(spark, str(tmp_path)).collect()} == {0: (0, 0), 1: (2, 3)}


def test_gaps_between_versions(spark):
    versions = [("a", "01 00", "01 09"), ("a", "01 10", "02 00"), ("a", "01 12", "01 13"), ("a", "03 00", "03 05"),
                ("a", "03 00", "03 05"), ("a", "04 00", None), ("b", "01 00", "01 01"), ("a", "02 12", "02 10")]
    rows = [(i, f"2024-01-{s}:00:00", e and f"2024-01-{e}:00:00") for i, s, e in versions]
    df = spark.createDataFrame(rows, "id string, s string, e string").selectExpr(
        "id", "timestamp(s) start_dt", "timestamp(e) end_dt")
    got = [(r.id, str(r.last_end), str(r.next_start)) for r in history_gaps(df).collect()]
    assert got == [("a", "2024-01-02 00:00:00", "2024-01-03 00:00:00")]


def test_csv_fields_keep_line_breaks(spark, tmp_path):
    rows = [("1", "two\nlines"), ("2", "plain")]
    spark.createDataFrame(rows, "id string, payer string").write.option("header", True).csv(f"{tmp_path}/feed")
    assert sorted(map(tuple, csv_scan(spark, f"{tmp_path}/feed").collect())) == rows


def test_stream_batches_keep_very_old_ids_and_drop_copies(spark, tmp_path):
    table, bad = f"{tmp_path}/table", f"{tmp_path}/bad"
    write = device_parse_batches(table, bad)
    feed = [[(30_000_000, '{"temp":1}'), (30_000_001, "{")], [(5, '{"temp":2}'), (30_000_000, '{"temp":1}'), (30_000_001, "{")]]
    for n in (0, 1, 1):
        write(spark.createDataFrame(feed[n], "id long, device string"), n)
    assert sorted((r.id, r.temp) for r in spark.read.parquet(table).collect()) == [(5, 2), (30_000_000, 1)]
    assert [r.id for r in spark.read.parquet(bad).collect()] == [30_000_001]
