"""Recommendations find held-out artists about as well as a list of the best-known artists.

The cell-table test uses rows made up for it.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.plans.music import plays_canonical
from quarry.plans.recommend import artist_recommendations
from quarry.session import scratch_path
from quarry.sources.cells import apply_puts, put_into_stored, rows_to_puts, store_cells


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_recommendations_are_new_and_often_right(spark, request, which):
    folder = request.getfixturevalue(which)
    known: dict[int, set[int]] = {}
    held_out = set()
    for user, artist in plays_canonical(spark, folder).select("user", "artist").distinct().collect():
        if (user + artist) % 5:
            known.setdefault(user, set()).add(artist)
        else:
            held_out.add((user, artist))
    listeners = {a: sum(a in own for own in known.values()) for own in known.values() for a in own}
    popular = sorted(listeners, key=lambda a: (-listeners[a], a))
    got: dict[int, list] = {}
    for r in artist_recommendations(spark, folder).orderBy("user", "rank").collect():
        got.setdefault(r.user, []).append(r)
    assert got.keys() == known.keys()
    hits = base = 0
    for user, own in known.items():
        artists = [r.artist for r in got[user]]
        assert len(set(artists)) == len(artists) == min(10, len(popular) - len(own)) and not own & set(artists)
        assert set(artists) <= listeners.keys() and [r["rank"] for r in got[user]] == list(range(1, len(artists) + 1))
        assert all(a.score >= b.score for a, b in zip(got[user], got[user][1:], strict=False))
        hits += sum((user, a) in held_out for a in artists)
        base += sum((user, a) in held_out for a in [a for a in popular if a not in own][:10])
    assert base >= 100 and hits >= base / 2


def test_puts_leave_stored_cells_where_they_are(spark, capsys):
    rows = spark.range(500).select(F.col("id").cast("string").alias("k"), F.lit("old").alias("a"), F.lit("old").alias("b"))
    later = spark.createDataFrame([("7", "new", None), ("900", None, "new"), (None, "x", "x"), ("7", "newer", None)], "k string, a string, b string")
    puts = [rows_to_puts(df, "k", "d", ["a", "b"], F.struct("a")) for df in (rows, later)]
    stored = store_cells(apply_puts(None, puts[0]), scratch_path(spark, "test-cells"))
    result = put_into_stored(stored, puts[1])
    result.explain()
    plan = capsys.readouterr().out
    assert "Bucketed: true" in plan and plan.count("Exchange") <= 1
    got = {(r.row_key, r.qualifier): r.value.decode() for r in result.collect()}
    assert len(got) == 1001 and got["7", "a"] == "newer" and got["7", "b"] == "old" and got["900", "b"] == "new"
