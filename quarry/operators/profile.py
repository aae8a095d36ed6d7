"""Column profiles: count, mean, sample standard deviation, min, max (and approximate
quartiles), for many columns at once.

Every profile is ONE aggregation pass over the input: all statistics of all columns are
computed by a single ``agg`` (partial aggregation on every partition, then a merge), and
the one wide result row is turned into long rows with ``inline``. Nothing is cached or
scanned twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STATS = ("count", "mean", "stddev", "min", "max")


def _stats(c: str, cond: Column | None = None) -> list[Column]:
    x = F.col(c).cast("double")
    if cond is not None:
        x = F.when(cond, x)
    return [
        F.count(x).alias(f"{c}__count"),
        F.avg(x).alias(f"{c}__mean"),
        F.stddev_samp(x).alias(f"{c}__stddev"),
        F.min(x).alias(f"{c}__min"),
        F.max(x).alias(f"{c}__max"),
    ]


def column_profile(df: DataFrame, columns: Sequence[str], by: str | None = None) -> DataFrame:
    """One row per column (and per value of ``by``): field, count, mean, stddev, min, max.

    Nulls are skipped; stddev is null below two values; a column without values has null
    statistics and count 0.
    """
    aggs = [e for c in columns for e in _stats(c)]
    wide = df.groupBy(by).agg(*aggs) if by else df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("field"),
                F.col(f"{c}__count").alias("count"),
                F.col(f"{c}__mean").alias("mean"),
                F.col(f"{c}__stddev").alias("stddev"),
                F.col(f"{c}__min").alias("min"),
                F.col(f"{c}__max").alias("max"),
            )
            for c in columns
        ]
    )
    keep = [F.col(by).alias("label")] if by else []
    return wide.select(*keep, F.inline(rows))


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Five rows (count, mean, stddev, min, max) with one double column per input column."""
    wide = df.agg(*[e for c in columns for e in _stats(c)])
    rows = F.array(
        *[
            F.struct(
                F.lit(s).alias("summary"),
                *[F.col(f"{c}__{s}").cast("double").alias(c) for c in columns],
            )
            for s in STATS
        ]
    )
    return wide.select(F.inline(rows))


def summary_long(df: DataFrame, columns: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """(statistic, field, value) rows for count, mean, stddev, min, 25%, 50%, 75%, max.

    Quartiles come from ``percentile_approx`` (actual values, rank error about
    ``1/accuracy``), computed in the same single pass as the exact statistics.
    """
    aggs = []
    for c in columns:
        aggs += _stats(c)
        aggs.append(
            F.percentile_approx(F.col(c).cast("double"), [0.25, 0.5, 0.75], accuracy).alias(f"{c}__q")
        )
    wide = df.agg(*aggs)
    names = ["count", "mean", "stddev", "min", "25%", "50%", "75%", "max"]

    def value(c: str, s: str) -> Column:
        if s in ("25%", "50%", "75%"):
            return F.col(f"{c}__q")[("25%", "50%", "75%").index(s)]
        return F.col(f"{c}__{s}").cast("double")

    rows = F.array(
        *[
            F.struct(F.lit(s).alias("statistic"), F.lit(c).alias("field"), value(c, s).alias("value"))
            for s in names
            for c in columns
        ]
    )
    return wide.select(F.inline(rows))


def unpivot_metrics(
    df: DataFrame, ids: Sequence[str], columns: Sequence[str], field: str = "field", value: str = "value"
) -> DataFrame:
    """Wide to long: one (ids..., field, value double) row per input row and column."""
    typed = df.select(*ids, *[F.col(c).cast("double").alias(c) for c in columns])
    return typed.unpivot(list(ids), list(columns), field, value)


def pivot_first(
    df: DataFrame, key: Sequence[str], on: str, values: Sequence[str], value: str
) -> DataFrame:
    """Long to wide over a fixed value list (no discovery pass), first value per cell."""
    return df.groupBy(*key).pivot(on, list(values)).agg(F.first(value))
