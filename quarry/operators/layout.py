"""Output layout: spreading rows over tasks and files, including rows of hot keys.

A partitioned write produces one file per (task, partition value). Hashing on the key
alone sends a hot key to one task and one huge file; adding a salt spreads it over a
bounded number of tasks, so the write stays parallel and every key gets at most ``n``
files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.relational import join_group_size


def salted_repartition(df: DataFrame, n: int, keys: Sequence[str], salts: int = 8, seed: int = 0) -> DataFrame:
    """Spread each key's rows evenly over ``salts`` of ``n`` partitions, or over all if there are fewer.

    Each key lands in at most ``salts`` partitions, so a later ``partitionBy`` write gives
    at most ``salts`` files per key while a hot key is written by several tasks. They are neighbours,
    so no two shares of a key meet in one task. The salt is a hash of the whole row (not ``rand``),
    so a retried task places rows the same way.
    """
    salt = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns]), F.lit(salts))
    first = F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(n))
    return df.repartitionById(n, F.pmod(first + salt, F.lit(n)).cast("int"))


def uniform_from_hash(seed: int, *cols: str | Column) -> Column:
    """A uniform value in [0, 1) from a seeded hash of the given columns.

    Unlike ``rand(seed)`` it does not depend on how rows are partitioned, so reruns give
    the same values.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def size_based_salt(
    df: DataFrame,
    keys: Sequence[str],
    rows_per_bucket: int = 10,
    u: Column | None = None,
    size_name: str = "count",
    bucket_name: str = "bucket",
) -> DataFrame:
    """Give each row a sub-bucket of its key group: ``floor(u * group_size / rows_per_bucket)``.

    Larger groups get proportionally more buckets, each holding ``rows_per_bucket`` rows on
    average. Rows with a null key drop out (the group sizes are joined back on the key).
    ``u`` defaults to ``rand``; pass :func:`uniform_from_hash` for repeatable buckets.
    """
    sized = join_group_size(df, keys, name=size_name)
    u = F.rand() if u is None else u
    bucket = F.floor(u * F.col(size_name) / F.lit(rows_per_bucket)).cast("int")
    return sized.withColumn(bucket_name, bucket)
