"""Iterative operators against brute force, database upserts, streaming jobs, and the
approximate and learned outputs against their stated bounds."""

from __future__ import annotations

import functools
import os
import random
import sqlite3
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators.closure import connected_components, follow_chains
from quarry.plans import devices, linkage, payments


def _chains_brute(links: dict[int, int]):
    out = {}
    for start in links:
        path, cur, hops = [start], links[start], 1
        while True:
            if cur in path:
                cycle = path[path.index(cur):]
                out[start] = (min(cycle), hops)
                break
            if cur not in links:
                out[start] = (cur, hops)
                break
            path.append(cur)
            cur, hops = links[cur], hops + 1
    return out


def test_follow_chains_matches_brute_force(spark):
    rng = random.Random(7)
    links = {i: rng.randrange(0, 60) for i in rng.sample(range(60), 40)}
    links.update({100: 101, 101: 100, 102: 102, 103: 104})  # a two-cycle, a self-loop, a tail
    links.update({i: i + 1 for i in range(1000, 1700)})  # a long chain
    links.update({i: 2000 + (i - 1999) % 90 for i in range(2000, 2090)} | {i: i - 1 for i in range(2090, 2200)})  # a ring with a tail
    df = spark.createDataFrame(list(links.items()), "src long, dst long")
    got = {r.start: (r.final, r.hops) for r in follow_chains(df).collect()}
    assert got == _chains_brute(links)


def test_connected_components_matches_union_find(spark):
    rng = random.Random(11)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(150)]
    edges += [(i, i + 1) for i in range(300, 340)]  # a long path
    edges += [(500, 500)]  # a self-loop only
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges if e[0] != e[1] for n in e}
    want = {n: min(m for m in nodes if find(m) == find(n)) for n in nodes}
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == want


WANT = [("a", "1", "p", "n"), ("b", None, None, None), ("c", "3", "q", "m")]


def _land(spark, rows, folder):
    spark.createDataFrame(rows, devices.FEED_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    time.sleep(1.05)


def _rank_ok(values, q, got, tol=0.01):
    v = np.sort(np.asarray(values))
    n = len(v)
    target = q * n
    lo, hi = np.searchsorted(v, got, "left"), np.searchsorted(v, got, "right")
    if got not in set(v.tolist()):
        return False
    return lo <= target <= hi or min(abs(lo - target), abs(hi - target)) <= tol * n + 1


def test_quartiles_and_percentiles_within_rank_error(spark, medium):
    summary = {r.summary: r.amount for r in payments.payments_summary_quartiles(spark, medium).collect()}
    amounts = [r.amount for r in payments.payments_typed(spark, medium).collect() if r.amount is not None]
    for name, q in (("25%", 0.25), ("50%", 0.5), ("75%", 0.75)):
        assert _rank_ok(amounts, q, summary[name])
    assert summary["count"] == len(amounts)
    assert math_close(summary["mean"], float(np.mean(amounts)))
    pct = devices.device_temp_percentiles_approx(spark, medium).collect()
    temps = devices.distinct_readings(spark, medium).filter("temp is not null").select("device_type", "temp").collect()
    for r in pct:
        group = [t.temp for t in temps if t.device_type == r.device_type]
        assert r.readings == len(group)
        assert _rank_ok(group, 0.5, r.p50) and _rank_ok(group, 0.95, r.p95)


def math_close(a, b):
    return abs(a - b) <= 1e-9 * max(1.0, abs(b))


def test_summary_export_writes_ten_files(spark, medium, tmp_path):
    pairs = linkage.pairs(spark, medium)
    out = str(tmp_path / "csv")
    summary = linkage.summarize_and_export(pairs, out, str(tmp_path / "by_label"))
    files = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(files) == 10
    assert spark.read.csv(out).count() == pairs.count()
    stats = {(r.statistic, r.field): r.value for r in summary.collect()}
    assert stats[("count", "id_1")] == pairs.count()


def test_classifier_held_out_auc(spark, medium):
    scored = linkage.match_classifier(spark, medium)
    assert scored.count() == spark.read.parquet(f"{medium}/match_pairs.parquet").count()
    auc = linkage.held_out_auc(scored)
    assert auc is None or auc >= 0.95
    assert scored.filter((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0


def test_dynamic_children_keep_key_and_value(spark, odd):
    import json

    from quarry.plans import sites
    from tests.oracle import duck

    rows = sites.site_source_dynamic_children(spark, odd).collect()
    got = {(r.doc_id, r.sensor_key): r for r in rows}
    con = duck(odd)
    want = con.execute(f"SELECT doc_id, sensor_key, child FROM ({sites._entries()})").fetchall()
    assert len(rows) == len(want)
    for doc_id, key, child in want:
        row = got[(doc_id, key)]
        assert json.loads(row.child) == json.loads(child)
        value = json.loads(child)
        expected_id = value.get("id") if isinstance(value, dict) and type(value.get("id")) is int else None
        assert row.id == expected_id


def test_approximate_reach_within_stated_error(spark, medium):
    exact = {r.payer_key: r.physicians for r in payments.payer_physician_reach(spark, medium).collect()}
    approx = {r.payer_key: r.physicians for r in payments.payer_physician_reach_approx(spark, medium).collect()}
    assert set(approx) == set(exact)
    within5 = 0
    for key, n in exact.items():
        est = approx[key]
        if n <= 100:
            assert abs(est - n) <= 2
        assert abs(est - n) <= 0.10 * max(n, 1)
        within5 += abs(est - n) <= 0.05 * max(n, 1)
    assert within5 >= 0.95 * len(exact)


def test_country_salt_buckets_on_the_table(spark, odd):
    tagged = payments.payments_country_salt_buckets(spark, odd)
    raw = spark.read.parquet(f"{odd}/payments.parquet")
    assert tagged.count() == raw.filter("Recipient_Country is not null").count()
    bad = tagged.filter((F.col("bucket") < 0) | (F.col("bucket") >= F.col("country_rows") / 10)).count()
    assert bad == 0
    sizes = raw.groupBy("Recipient_Country").count().collect()
    got = {r.Recipient_Country: r.country_rows for r in tagged.select("Recipient_Country", "country_rows").distinct().collect()}
    assert got == {r.Recipient_Country: r["count"] for r in sizes if r.Recipient_Country is not None}
    again = payments.payments_country_salt_buckets(spark, odd)
    assert tagged.exceptAll(again).count() == 0


def test_pairs_summary_quartiles_are_values_near_their_rank(spark, medium, tmp_path):
    pairs = linkage.pairs(spark, medium)
    summary = linkage.summarize_and_export(pairs, str(tmp_path / "csv"), str(tmp_path / "by_label"))
    stats = {(r.statistic, r.field): r.value for r in summary.collect()}
    local = pairs.collect()
    for field in linkage.PROFILED:
        values = [float(r[field]) for r in local if r[field] is not None]
        assert stats[("count", field)] == len(values)
        for name, q in (("25%", 0.25), ("50%", 0.5), ("75%", 0.75)):
            assert _rank_ok(values, q, stats[(name, field)])


@pytest.mark.parametrize("job", [
    devices.device_temp_percentiles_approx,
    payments.payments_summary_quartiles,
    payments.payer_physician_reach_approx,
    linkage.match_scores_summary_export,
    linkage.match_classifier,
])
def test_jobs_without_exact_sql_run_on_odd_rows(spark, odd, job):
    df = job(spark, odd)
    assert df.count() > 0
