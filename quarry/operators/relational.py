"""Relational building blocks: binding to a record type, dedup with a fixed winner,
grouped reports, checked broadcast joins and keyed classification.

All operators are lazy DataFrame transforms. Aggregations are written so Spark can
aggregate partially before the shuffle (map-side combine), which keeps a hot key from
sending all its rows to one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.session import cut_lineage

# Largest number of rows a side may have to be broadcast after its size was measured.
DEFAULT_BROADCAST_ROWS = 2_000_000


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Bind columns to a record type by name, ignoring case.

    Every field of ``schema`` must be present (case-insensitively), otherwise ``ValueError``.
    Columns are reordered to the record, extra columns dropped, and types cast with
    ``try_cast`` so unreadable values become null rather than failing the job.
    """
    by_lower = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in by_lower]
    if missing:
        raise ValueError(f"fields missing from input: {missing}")
    return df.select(
        *[
            F.col(f"`{by_lower[f.name.lower()]}`").try_cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Materialise ``df`` (a reliable checkpoint) and mark it for broadcast if it is small.

    The size is measured, not assumed: above ``max_rows`` the frame is returned unmarked
    and the join falls back to a shuffle join (with adaptive skew handling).
    """
    materialised = cut_lineage(df)
    if materialised.count() <= max_rows:
        return F.broadcast(materialised)
    return materialised


def winner_order(*cols: Column) -> Column:
    """An ordering key for ``min_by``: structs compare field by field with nulls first."""
    return F.struct(*[c.alias(f"k{i}") for i, c in enumerate(cols)])


def dedup_by_keys(df: DataFrame, keys: Sequence[str], order: Column) -> DataFrame:
    """One row per key: the row whose ``order`` value is smallest.

    ``min_by`` is a partial aggregate, so rows are reduced before the shuffle and a hot key
    never gathers into one buffer.
    """
    cols = df.columns
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*cols), order).alias("_w"))
    return picked.select(*[F.col(f"_w.`{c}`").alias(c) for c in cols])


def group_count(df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Rows per group; null is a group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def group_sum(df: DataFrame, keys: Sequence[str | Column], value: str, name: str = "total") -> DataFrame:
    """Sum per group, skipping nulls (null when a group has no value)."""
    return df.groupBy(*keys).agg(F.sum(value).alias(name))


def top_by_total(
    df: DataFrame, key: str, value: str, k: int, name: str | None = None, known_only: bool = False
) -> DataFrame:
    """The ``k`` values of ``key`` with the largest summed ``value``.

    A null total ranks last; ties by key ascending with nulls first. With ``known_only`` rows
    with a null key are dropped first.
    """
    if known_only:
        df = df.filter(F.col(key).isNotNull())
    totals = group_sum(df, [key], value)
    out = totals.orderBy(F.desc_nulls_last("total"), F.col(key).asc_nulls_first()).limit(k)
    return out.withColumnRenamed(key, name) if name else out


def count_over_threshold(
    df: DataFrame, key: str, value: str, threshold: float, name: str | None = None
) -> DataFrame:
    """Rows with ``value > threshold`` per key, largest count first, then key (nulls first)."""
    counted = group_count(df.filter(F.col(value) > F.lit(threshold)), [key])
    out = counted.orderBy(F.desc("count"), F.col(key).asc_nulls_first())
    return out.withColumnRenamed(key, name) if name else out


def join_group_size(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Attach each row's group size. Rows with a null key drop out (inner equi-join).

    The group sizes are aggregated partially before the shuffle and joined back; the
    sizes table is broadcast only after its row count was measured.
    """
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
    sizes = broadcast_if_small(sizes.filter(" AND ".join(f"`{k}` IS NOT NULL" for k in keys)))
    return df.join(sizes, list(keys), "inner")


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank: str = "rank",
    spread_on: Sequence[str] | None = None,
    buckets: int = 64,
) -> DataFrame:
    """The first ``k`` rows of each group in ``order`` (ranks 1..k, no gaps), exactly.

    Rows are first ranked within (group, hashed bucket of ``spread_on``) and only each
    bucket's first ``k`` survive; the final ranking sees at most ``k * buckets`` rows per
    group. A group holding a large share of the rows is therefore ranked by many tasks,
    not one. ``order`` must break ties completely for the result to be deterministic.
    """
    spread_cols = list(spread_on) if spread_on else [c for c in df.columns if c not in group]
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in spread_cols]), F.lit(buckets))
    local = Window.partitionBy(*group, "__bucket").orderBy(*order)
    pre = (
        df.withColumn("__bucket", bucket)
        .withColumn("__r", F.row_number().over(local))
        .filter(F.col("__r") <= k)
        .drop("__r", "__bucket")
    )
    final = Window.partitionBy(*group).orderBy(*order)
    return pre.withColumn(rank, F.row_number().over(final)).filter(F.col(rank) <= k)


def classify_upserts(
    updates: DataFrame, target: DataFrame, keys: Sequence[str], name: str = "op"
) -> DataFrame:
    """Label each incoming row ``UPDATE`` when its key exists in ``target``, else ``INSERT``.

    Keys compare exactly; a null key never matches. Target keys are deduplicated first,
    so the left join never multiplies incoming rows. Rows with a null key stay out of the join,
    which would send them all to one task.
    """
    known = reduce(and_, [F.col(k).isNotNull() for k in keys])
    present = target.select(*keys).distinct().withColumn("__hit", F.lit(True))
    joined = updates.filter(known).join(present, list(keys), "left").select(
        *updates.columns,
        F.when(F.col("__hit"), F.lit("UPDATE")).otherwise(F.lit("INSERT")).alias(name),
    )
    return joined.unionByName(updates.filter(~known).withColumn(name, F.lit("INSERT")))
