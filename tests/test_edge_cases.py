"""Edge cases on small rows built by the tests (odd rows included)."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from quarry.functions.json import is_json_object
from quarry.functions.parse import decimal_amount, int32_text, name_key, us_date
from quarry.operators import relational as rel
from quarry.operators.layout import salted_repartition, size_based_salt, uniform_from_hash
from quarry.operators.nested import (
    composite_id,
    count_numeric_keys,
    explode_dynamic_keys,
    nest_records,
    rows_to_json,
)
from quarry.operators.profile import column_profile, pivot_first, unpivot_metrics
from quarry.operators.text import (
    id_name_reject_reason,
    log_reject_reason,
    parse_alias_pairs,
    parse_id_name,
    parse_int_fields,
    parse_log_lines,
    parse_log_records,
)
from quarry.plans.music import canonicalize_ids


def lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def test_log_levels_and_bad_dates(spark):
    df = lines(spark, [
        "2024-05-01 08:00:00 WARN disk",
        "2024-05-01 08:00:01 Info x",
        "2024-13-01 08:00:00 INFO x",
        "junk",
        "2024-05-01 08:00:02\tERROR tab separated",
        "2024-02-30 10:00:00 WARN no such day",
        "2024-03-05 24:00:00 WARN hour 24",
        "2024-05-01 08:00:03  WARN two spaces",
        "2024-05-01 08:00:04 warning lower case",
        "2024-05-01T08:00:05 WARN other layout",
    ])
    got = sorted((str(r.time), r.level) for r in parse_log_lines(df).collect())
    assert got == [("2024-05-01 08:00:00", "WARN"), ("2024-05-01 08:00:01", "I"),
                   ("2024-05-01 08:00:02", "ERROR")]
    reasons = dict(df.select("value", log_reject_reason(F.col("value")).alias("r")).collect())
    assert reasons["junk"] == "short_line"
    assert reasons["2024-13-01 08:00:00 INFO x"] == "bad_time"
    assert reasons["2024-03-05 24:00:00 WARN hour 24"] == "bad_time"
    assert reasons["2024-05-01T08:00:05 WARN other layout"] == "bad_layout"
    assert reasons["2024-05-01 08:00:03  WARN two spaces"] == "no_level"
    assert reasons["2024-05-01 08:00:04 warning lower case"] == "no_level"
    assert reasons["2024-05-01 08:00:00 WARN disk"] is None


def test_log_records_rest_of_line(spark):
    long_message = "x" * 3000
    df = lines(spark, [
        f"2024-03-01 00:00:00 INFO [worker-15] cache.Tier - {long_message}",
        "2024-03-01 00:00:01 Info [worker-2] store.Writer - queue - depth",
        "2024-03-01 00:00:02 WARN something else entirely",
    ])
    got = sorted(parse_log_records(df).collect(), key=lambda r: r.time)
    assert (got[0].level, got[0].worker, got[0].component, got[0].message) == ("INFO", 15, "cache.Tier", long_message)
    assert (got[1].level, got[1].worker, got[1].message) == ("I", 2, "queue - depth")
    assert (got[2].worker, got[2].component, got[2].message) == (None, None, None)


def test_artist_names(spark):
    df = lines(spark, ["7\t Alto ", "8\tA\tB", "9\t", "x\tBass", "10", " 11\tLead", "2147483648\tBig"])
    assert sorted(tuple(r) for r in parse_id_name(df).collect()) == [(7, "Alto"), (8, "A\tB"), (9, "")]
    reasons = dict(df.select("value", id_name_reject_reason(F.col("value"))).collect())
    assert reasons["10"] == "no_tab"
    assert reasons["x\tBass"] == "bad_id"
    assert reasons[" 11\tLead"] == "bad_id"
    assert reasons["2147483648\tBig"] == "bad_id"


def test_one_hop_alias_resolution(spark):
    aliases = parse_alias_pairs(lines(spark, ["1\t2", "2\t3", "\t9"]))
    plays = parse_int_fields(lines(spark, ["5 1 10", "5 2 4", "5 8 1"]))
    got = sorted(tuple(r) for r in canonicalize_ids(plays, "artist", aliases).collect())
    assert got == [(5, 2, 10), (5, 3, 4), (5, 8, 1)]


def test_alias_listed_twice_uses_largest_target(spark):
    aliases = parse_alias_pairs(lines(spark, ["1\t2", "1\t7"]))
    plays = parse_int_fields(lines(spark, ["5 1 10"]))
    assert canonicalize_ids(plays, "artist", aliases).collect()[0].artist == 7


@pytest.mark.parametrize("bad", ["5 1", "5  1 2", "5 1 2 ", "a 1 2", "-1 2 3"])
def test_malformed_play_line_fails_the_job(spark, bad):
    with pytest.raises(Exception, match="malformed line"):
        parse_int_fields(lines(spark, ["1 2 3", bad])).collect()


@pytest.mark.parametrize("bad", ["1\tx", "1\t2\t3", "1"])
def test_malformed_alias_line_fails_the_job(spark, bad):
    with pytest.raises(Exception, match="malformed alias line"):
        parse_alias_pairs(lines(spark, [bad])).collect()


def test_dynamic_keys_and_numeric_key_count(spark):
    doc = '{"1":{"c":"x","r":1},"2":{"c":"y"},"status":"ok","-5":{},"+3":{},"99999999999":{}}'
    df = spark.createDataFrame([(doc,)], "t string")
    rows = explode_dynamic_keys(df, "t", "c string, r double").select("key", "c.c", "c.r").collect()
    got = {r.key: (r.c, r.r) for r in rows}
    assert got["1"] == ("x", 1.0) and got["2"] == ("y", None) and got["status"] == (None, None)
    assert df.select(count_numeric_keys(F.col("t"))).first()[0] == 3


def test_amount_parsing_and_threshold(spark):
    values = ["1000", "1000.00", "1000.01", "n/a", "", "$1,250.00", "1.234,50", "-", "TBD",
              "-12.5", "1000.", ".5", "+5", "12\n", None]
    df = spark.createDataFrame([("k", v) for v in values], "nature string, raw string")
    typed = df.select("nature", decimal_amount("raw").alias("amount"), "raw")
    amounts = {r.raw: r.amount for r in typed.collect()}
    assert amounts["1000.01"] == 1000.01 and amounts["-12.5"] == -12.5
    for junk in ["n/a", "", "$1,250.00", "1.234,50", "-", "TBD", "1000.", ".5", "+5", "12\n", None]:
        assert amounts[junk] is None
    counted = rel.count_over_threshold(typed, "nature", "amount", 1000).collect()
    assert [(r.nature, r["count"]) for r in counted] == [("k", 1)]


def test_dates_ints_and_names(spark):
    df = spark.createDataFrame(
        [("02/28/2023", " 12", "  Acme   Labs "), ("2023-02-30", "12", "ACME LABS"),
         ("02/30/2023", "-7", None), ("2/3/2023", "2147483648", "acme\tlabs")],
        "d string, i string, p string",
    )
    got = df.select(us_date("d").alias("d"), int32_text("i").alias("i"), name_key("p").alias("p")).collect()
    assert str(got[0].d) == "2023-02-28" and got[1].d is None and got[2].d is None and got[3].d is None
    assert [r.i for r in got] == [None, 12, -7, None]
    assert [r.p for r in got] == ["acme labs", "acme labs", None, "acme labs"]


def test_json_validity(spark):
    df = spark.createDataFrame(
        [('{"a": 1}',), ('{"a": 1',), ('[{"a": 1}]',), ('"x"',), ("",), (None,), ('{"a": 1} junk',), ("{}",)],
        "t string",
    )
    assert [r[0] for r in df.select(is_json_object("t")).collect()] == [True, False, False, False, False, False,
                                                                         False, True]


def test_group_size_and_size_based_salt(spark):
    rows = [("a", i) for i in range(25)] + [("b", i) for i in range(5)] + [(None, 1), (None, 2)]
    df = spark.createDataFrame(rows, "k string, n int")
    salted = size_based_salt(df, ["k"], 10, u=uniform_from_hash(3, "k", "n")).collect()
    assert len(salted) == 30
    assert {r.bucket for r in salted if r.k == "a"} <= {0, 1, 2}
    assert {r.bucket for r in salted if r.k == "b"} == {0}
    again = size_based_salt(df.repartition(3), ["k"], 10, u=uniform_from_hash(3, "k", "n")).collect()
    assert sorted(map(tuple, salted)) == sorted(map(tuple, again))


def test_salted_repartition_caps_files_per_key(spark, tmp_path):
    df = spark.range(2000).select((F.col("id") % 3).alias("k"), "id")
    out = str(tmp_path / "salted")
    salted_repartition(df, 16, ["k"], salts=4).write.partitionBy("k").parquet(out)
    import os

    for k in range(3):
        files = [f for f in os.listdir(os.path.join(out, f"k={k}")) if f.endswith(".parquet")]
        assert 1 <= len(files) <= 4
    assert spark.read.parquet(out).count() == 2000


def test_salted_repartition_spreads_every_key_over_all_its_partitions(spark):
    df = spark.range(4000).select((F.col("id") % 20).alias("k"), "id")
    placed = salted_repartition(df, 16, ["k"], salts=4).select("k", F.spark_partition_id().alias("part")).distinct()
    assert {r["count"] for r in placed.groupBy("k").count().collect()} == {4}


def test_profile_worked_case(spark):
    df = spark.createDataFrame([(1,), (2,), (4,), (9,), (None,)], "x int")
    r = column_profile(df, ["x"]).first()
    assert (r.field, r["count"], r.mean, r.min, r.max) == ("x", 4, 4.0, 1.0, 9.0)
    assert math.isclose(r.stddev, 3.559026, rel_tol=1e-6)
    empty = column_profile(spark.createDataFrame([(None,)], "x double"), ["x"]).first()
    assert empty["count"] == 0 and empty.mean is None and empty.stddev is None


def test_pivot_undoes_unpivot(spark):
    df = spark.createDataFrame([(1, 0.5, None), (2, 1.0, 0.25)], "id long, a double, b double")
    long = unpivot_metrics(df, ["id"], ["a", "b"])
    assert long.count() == 4
    back = pivot_first(long, ["id"], "field", ["a", "b"], "value")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_nest_then_explode_and_json_once(spark):
    df = spark.createDataFrame([(1, "x", 2), (1, "y", 1), (2, None, 3)], "p int, name string, v int")
    nested = nest_records(df, ["p"], ["v", "name"])
    flat = nested.select("p", F.inline("items"))
    assert sorted(map(tuple, flat.select("p", "name", "v").collect())) == sorted(map(tuple, df.collect()))
    doc = rows_to_json(df.filter("p = 2")).first()[0]
    assert doc == '{"p":2,"v":3}'


def test_composite_id_writes_null(spark):
    df = spark.createDataFrame([("a", None, "c")], "x string, y string, z string")
    assert df.select(composite_id(["x", "y", "z"])).first()[0] == "a_null_c"


def test_classify_and_fixed_winner(spark):
    target = spark.createDataFrame([("a", "1"), ("b", "2")], "k string, v string")
    updates = spark.createDataFrame([("b", None), ("c", "3"), (None, "4"), ("b ", "5")], "k string, v string")
    ops = {(r.k, r.v): r.op for r in rel.classify_upserts(updates, target, ["k"]).collect()}
    assert ops == {("b", None): "UPDATE", ("c", "3"): "INSERT", (None, "4"): "INSERT", ("b ", "5"): "INSERT"}
    rows = spark.createDataFrame([("k", 3, "b"), ("k", 3, "a"), ("k", 1, "z"), ("j", None, "q")],
                                 "key string, n int, p string")
    order = rel.winner_order(F.col("n").isNull(), -F.col("n"), F.col("p"))
    won = sorted(map(tuple, rel.dedup_by_keys(rows, ["key"], order).collect()), key=str)
    assert won == [("j", None, "q"), ("k", 3, "a")]


def test_conform_schema_by_name_ignoring_case(spark):
    from pyspark.sql.types import DoubleType, StringType, StructField, StructType

    schema = StructType([StructField("Name", StringType()), StructField("amount", DoubleType())])
    df = spark.createDataFrame([("1.5", "x", "extra")], "AMOUNT string, name string, other string")
    out = rel.conform_schema(df, schema)
    assert out.columns == ["Name", "amount"] and out.first() == ("x", 1.5)
    with pytest.raises(ValueError):
        rel.conform_schema(df.drop("name"), schema)


def test_wall_clock_and_epoch_parsing_under_another_session_zone(spark):
    from quarry.plans.devices import parse_devices

    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 on 2024-03-10 does not exist in New York; a zone-less time keeps it
        df = lines(spark, ["2024-03-10 02:30:00 INFO gap hour"])
        assert str(parse_log_lines(df).first().time) == "2024-03-10 02:30:00"
        feed = spark.createDataFrame([(1, '{"device_id": 1, "timestamp": 1709251200}')], "id long, device string")
        ts = parse_devices(feed).select(F.unix_timestamp("timestamp")).first()[0]
        assert ts == 1709251200
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_lead_with_default_and_cell_puts(spark):
    from quarry.operators.history import lead_with_default
    from quarry.sources.cells import cell_put

    df = spark.createDataFrame([("a", 1), ("a", 5), ("a", 3), ("b", 2)], "k string, t int")
    got = sorted(map(tuple, lead_with_default(df, ["k"], "t", "t", 99).collect()))
    assert got == [("a", 1, 3), ("a", 3, 5), ("a", 5, 99), ("b", 2, 99)]
    rows = spark.createDataFrame([("r1", "x", "1", 0), ("r1", None, "2", 1), (None, "z", "3", 2)],
                                 "key string, a string, b string, seq int")
    cells = cell_put(None, rows, "key", "d", ["a", "b"], F.col("seq"))
    got = sorted((r.row_key, r.qualifier, bytes(r.value)) for r in cells.collect())
    # the null value of the second put leaves the earlier cell as it was
    assert got == [("r1", "a", b"x"), ("r1", "b", b"2")]


def test_top_k_per_group_matches_a_full_ranking(spark):
    import random

    rng = random.Random(5)
    rows = [("hot", f"p{i}", rng.randrange(50)) for i in range(500)] + [("cold", "q", 1), ("cold", "r", 1)]
    df = spark.createDataFrame(rows, "g string, p string, v int")
    got = rel.top_k_per_group(df, ["g"], [F.desc("v"), F.asc("p")], 3, spread_on=["p"], buckets=7)
    want = sorted(rows, key=lambda r: (r[0], -r[2], r[1]))
    expected = []
    for g in ("cold", "hot"):
        expected += [(g, r[1], r[2], i + 1) for i, r in enumerate([r for r in want if r[0] == g][:3])]
    assert sorted(map(tuple, got.select("g", "p", "v", "rank").collect())) == sorted(expected)


def test_file_sinks_round_trip(spark, tmp_path, odd):
    import os

    from quarry.sources import files

    raw = spark.read.parquet(f"{odd}/payment_master.parquet")
    part = str(tmp_path / "by_payer")
    files.partitioned_sink(raw.withColumn("bucket", F.pmod(F.xxhash64("physician_id"), F.lit(4))), part, ["bucket"])
    back = files.delimited_scan(spark, part, sep=",", header=False)
    assert back.count() == raw.count()
    assert sorted(d for d in os.listdir(part) if d.startswith("bucket=")) == [f"bucket={i}" for i in range(4)]

    js = str(tmp_path / "json")
    files.json_sink(raw, js)
    with pytest.raises(Exception):
        files.json_sink(raw, js)
    assert files.json_lines_scan(spark, js, raw.schema).exceptAll(raw).count() == 0

    one = str(tmp_path / "one")
    files.single_file_sink(raw, one)
    assert len([f for f in os.listdir(one) if f.startswith("part-")]) == 1

    text = str(tmp_path / "docs")
    files.text_sink(rows_to_json(raw), text)
    docs = files.json_lines_scan(spark, text, raw.schema)
    assert docs.exceptAll(raw).count() == 0 and raw.exceptAll(docs).count() == 0

    csv = str(tmp_path / "csv")
    files.csv_sink(raw, csv, null_value="\\N")
    assert files.csv_scan(spark, csv, null_value="\\N").exceptAll(raw).count() == 0


def test_text_source(spark, tmp_path, odd):
    from quarry.sources import files

    log = spark.read.parquet(f"{odd}/app_log.parquet").filter(~F.col("value").contains("\n"))
    folder = str(tmp_path / "log")
    files.text_sink(log, folder)
    assert parse_log_lines(files.text_scan(spark, folder)).exceptAll(parse_log_lines(log)).count() == 0
