"""A type-2 history kept as a stored table, where a delivery rewrites only what it touches.

The table is a Parquet folder with one subfolder for each bucket of the key's hash. A delivery
reads and replaces the buckets of the keys for which it has an open row; all other files stay.
Column ``delivery`` tells which delivery supplied a row or changed its end last, 0 for none.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.history import scd2_merge, sentinel_column

BUCKETS = 32


def _write(rows: DataFrame, path: str) -> None:
    # Rebalancing gives each bucket few files and still splits a bucket that holds a very large key.
    rows.hint("rebalance", "bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "bucket").parquet(path)


def _bucketed(rows: DataFrame, keys: Sequence[str], buckets: int, delivery: int) -> DataFrame:
    return rows.withColumns({"delivery": F.lit(delivery), "bucket": F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")})


def create_history(history: DataFrame, path: str, keys: Sequence[str], buckets: int = BUCKETS) -> None:
    """Store ``history`` in the new folder ``path``. Choose ``buckets`` so that a delivery misses most of them."""
    _write(_bucketed(history, keys, buckets, 0), path)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The stored history with ``delivery``, without the buckets."""
    return spark.read.parquet(path).drop("bucket")


def deliver_snapshot(
    snapshot: DataFrame, path: str, delivery: int, keys: Sequence[str], start: str, end: str, open_end,
    gap: dt.timedelta | str, buckets: int = BUCKETS,
) -> None:
    """Merge the open rows of ``snapshot`` into the history stored in ``path`` by :func:`scd2_merge`.

    Rows of keys without an open row in ``snapshot`` stay exactly as they are, repeats included.
    Deliveries are numbered upwards from 1. Buckets that already hold rows of this delivery or a
    later one are left out, so a delivery that broke off can simply be repeated.
    """
    spark = snapshot.sparkSession
    stored = spark.read.parquet(path)
    columns = [c for c in stored.columns if c not in ("delivery", "bucket")]
    arrived = _bucketed(snapshot.select(*columns), keys, buckets, delivery)
    arrived = arrived.filter(F.col(end).eqNullSafe(sentinel_column(snapshot, end, open_end)))
    done = {r.bucket for r in stored.filter(F.col("delivery") >= delivery).select("bucket").distinct().collect()}
    touched = [r.bucket for r in arrived.select("bucket").distinct().collect() if r.bucket not in done]
    if not touched:
        return
    arrived, stored = (rows.filter(F.col("bucket").isin(touched)) for rows in (arrived, stored))
    members = arrived.select(*(F.col(k).alias(f"__{k}") for k in keys)).distinct()
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys])
    payload = [c for c in columns if c not in {*keys, start, end}]
    merged = scd2_merge(
        stored.join(members, same, "left_semi").withColumn("__end", F.col(end)), arrived.withColumn("__end", F.col(end)),
        keys, start, end, open_end, gap, payload_order=[*payload, "delivery"])
    changed = ~F.col(end).eqNullSafe(F.col("__end"))
    merged = merged.withColumn("delivery", F.when(changed, F.lit(delivery)).otherwise(F.col("delivery"))).drop("__end")
    _write(merged.unionByName(stored.join(members, same, "left_anti")), path)
