"""Windows over keys of any size: split hot keys into ordered chunks.

A window partitioned by a key sends every row of that key to one task, so a key holding a
large share of the table serialises the job. :func:`chunk_hot_keys` cuts the rows of each
key that has more than ``max_rows`` rows into consecutive ranges of the order column,
using approximate quantiles of that key (actual values of the column). A window
partitioned by ``(keys, chunk)`` then spreads a hot key over many tasks, and
:func:`lead_across_chunks` repairs the one place where chunking changes the answer:
the last row of a chunk, whose successor is the first row of the next chunk, i.e. the
next boundary itself.

Cost on ordinary data: one partial aggregate over the key columns to find hot keys; when
there are none the chunk is a constant and the window plan is unchanged. The boundary
table has at most ``total_rows / max_rows`` keys times ``parts`` values; its size is
measured before it is broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.relational import broadcast_if_small
from quarry.session import cut_lineage

CHUNK = "__chunk"
BOUNDS = "__bounds"

# Rows of one key that one task should handle at most.
DEFAULT_MAX_ROWS = 5_000_000


def chunk_hot_keys(
    df: DataFrame, keys: Sequence[str], order: str, max_rows: int = DEFAULT_MAX_ROWS
) -> DataFrame:
    """Add ``__chunk`` (int) and ``__bounds`` (sorted boundary values or null) to ``df``.

    Rows of an ordinary key get chunk 0 and no bounds. Rows of a hot key get the number of
    its boundaries that are ``<=`` their ``order`` value, so equal order values always share
    a chunk and chunks are consecutive ranges of the order.
    """
    counts = cut_lineage(
        df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n")).filter(F.col("__n") > max_rows)
    )
    largest = counts.agg(F.max("__n")).first()[0]
    if largest is None:
        return df.withColumn(CHUNK, F.lit(0)).withColumn(BOUNDS, F.lit(None).cast(f"array<{df.schema[order].dataType.simpleString()}>"))
    parts = min(4096, math.ceil(largest / max_rows))
    fractions = [i / parts for i in range(1, parts)]
    hot_rows = df.join(broadcast_if_small(counts.select(*keys)), list(keys), "left_semi")
    bounds = hot_rows.groupBy(*keys).agg(
        F.array_sort(
            F.array_distinct(F.percentile_approx(order, fractions, max(10000, 20 * parts)))
        ).alias(BOUNDS)
    )
    bounds = broadcast_if_small(bounds)
    joined = df.join(bounds, list(keys), "left")
    chunk = F.coalesce(F.size(F.filter(F.col(BOUNDS), lambda b: b <= F.col(order))), F.lit(0))
    return joined.withColumn(CHUNK, chunk.cast("int"))


def chunk_window(keys: Sequence[str], *order: Column) -> Window:
    """The window spec over chunked keys (``keys`` plus ``__chunk``)."""
    return Window.partitionBy(*keys, CHUNK).orderBy(*order)


def lead_across_chunks(order: str, w: Window) -> Column:
    """Next value of ``order`` within the key, correct across chunk edges.

    Inside a chunk it is ``lead``; for the last row of a chunk it is the next boundary,
    which is the first value of the next chunk (boundaries are actual order values).
    """
    next_bound = F.when(
        F.col(CHUNK) < F.size(F.col(BOUNDS)), F.element_at(F.col(BOUNDS), F.col(CHUNK) + 1)
    )
    return F.coalesce(F.lead(order, 1).over(w), next_bound)
