"""Type-2 slowly changing dimension (SCD2) history.

A type-2 table keeps every version of a keyed record with a validity period
``[start, end]``. The current version of a key is *open*: its end holds a sentinel
instant far in the future. Merging a new delivery (a *snapshot*) closes superseded
versions by setting each end to the next version's start minus a gap.

Plan shape (one shuffle): open history and open snapshot rows are pooled and hash
partitioned on the key; one sorted window pass drops duplicate starts and a second pass
over the same partitioning and order computes the next start. Closed history never enters
the shuffle; it is appended unchanged at the end. A key with more open versions than one
task should hold is split into consecutive start ranges (see ``quarry.operators.skew``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quarry.session import cut_lineage
from quarry.operators.skew import DEFAULT_MAX_ROWS, chunk_hot_keys, chunk_window, lead_across_chunks

_SRC = "__scd2_src"
_PREV = "__scd2_prev_start"
_RN = "__scd2_row"


def gap_column(gap: dt.timedelta | str) -> Column:
    """A day-time interval literal from a ``timedelta`` or an interval text such as ``'1 hour'``."""
    if isinstance(gap, dt.timedelta):
        return F.lit(gap)
    return F.expr(f"INTERVAL {gap}")


def sentinel_column(df: DataFrame, column: str, value) -> Column:
    """The open-end sentinel as a literal of the same type as ``df[column]``."""
    if value is None:
        return F.lit(None).cast(df.schema[column].dataType)
    return F.lit(value).cast(df.schema[column].dataType)


def validate_scd2_inputs(
    history: DataFrame, snapshot: DataFrame, keys: Sequence[str], start: str, end: str
) -> None:
    """Reject inputs that cannot be merged.

    Both inputs must have the same column names and types (order may differ), and must
    contain the key, start and end columns. Raises ``ValueError`` otherwise.
    """
    h = {f.name: f.dataType for f in history.schema.fields}
    s = {f.name: f.dataType for f in snapshot.schema.fields}
    if set(h) != set(s):
        raise ValueError(
            f"history and snapshot columns differ: {sorted(set(h) ^ set(s))}"
        )
    mismatched = sorted(n for n in h if h[n] != s[n])
    if mismatched:
        raise ValueError(f"history and snapshot types differ for columns {mismatched}")
    missing = [c for c in [*keys, start, end] if c not in h]
    if missing:
        raise ValueError(f"required columns missing: {missing}")


def split_null_safe(df: DataFrame, column: str, value: Column) -> tuple[DataFrame, DataFrame]:
    """Split on null-safe equality: (rows equal to ``value``, all other rows).

    A null in ``column`` lands in the second part, so the two parts always hold every row.
    """
    match = F.col(column).eqNullSafe(value)
    return df.filter(match), df.filter(~match)


def lead_with_default(
    df: DataFrame, keys: Sequence[str], order: str, value: str, default, name: str | None = None,
) -> DataFrame:
    """Add the next row's ``value`` within each key in ascending ``order``; the last row of a key
    gets ``default`` (a Python literal), and a next value that is null stays null.

    Rows are cut into ranges of (keys, order), so a key of any size spreads over many tasks. The
    last row of a key in one range takes its next value from the first row of the range that
    follows. Nulls in ``order`` come first.
    """
    ranged = cut_lineage(df.repartitionByRange(*keys, order).withColumn("__part", F.spark_partition_id()))
    here = F.struct(F.col(value).alias("v"))
    firsts = ranged.groupBy(*keys, "__part").agg(F.min_by(here, F.struct(order)).alias("__first"))
    later = F.lead("__first").over(Window.partitionBy(*keys).orderBy("__part"))
    edges = firsts.select(*(F.col(k).alias(f"__key{i}") for i, k in enumerate(keys)),
                          F.col("__part").alias("__edge"), later.alias("__later"))
    same = F.col("__part") == F.col("__edge")
    for i, k in enumerate(keys):
        same = same & F.col(k).eqNullSafe(F.col(f"__key{i}"))
    inside = F.lead(here).over(Window.partitionBy(*keys, "__part").orderBy(order))
    following = ranged.withColumn("__next", inside).join(edges, same, "left").withColumn(
        "__next", F.coalesce("__next", "__later"))
    result = F.when(F.col("__next").isNull(), F.lit(default)).otherwise(F.col("__next.v"))
    return following.select(*df.columns, result.alias(name or f"next_{value}"))


def _surviving_versions(
    history: DataFrame, snapshot: DataFrame, keys: Sequence[str], start: str,
    order: Sequence[str], max_rows_per_task: int,
) -> tuple[DataFrame, WindowSpec]:
    """Pool both inputs and keep one row per (key, start): a snapshot row beats a history row,
    then the smallest values of ``order`` (nulls first). Also returns the window that lists the
    survivors of a key by start."""
    pool = snapshot.select(*history.columns).withColumn(_SRC, F.lit(0)).unionByName(
        history.withColumn(_SRC, F.lit(1))
    )
    pool = chunk_hot_keys(pool, keys, start, max_rows_per_task)
    w = chunk_window(
        keys,
        F.col(start).asc_nulls_first(),
        F.col(_SRC).asc(),
        *[F.col(c).asc_nulls_first() for c in order],
    )
    # The first row of each (key, start) run wins; the run is contiguous in this order.
    survivors = (
        pool.withColumn(_PREV, F.lag(start, 1).over(w))
        .withColumn(_RN, F.row_number().over(w))
        .filter((F.col(_RN) == 1) | ~F.col(_PREV).eqNullSafe(F.col(start)))
    )
    return survivors, w


def scd2_close_versions(
    open_history: DataFrame,
    open_snapshot: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    open_end,
    gap: dt.timedelta | str,
    payload_order: Sequence[str] | None = None,
    max_rows_per_task: int = DEFAULT_MAX_ROWS,
) -> DataFrame:
    """Pool open versions and chain them per key.

    For one (key, start) one row survives: a snapshot row beats a history row, then the
    smallest payload in ``payload_order`` (nulls first). Each survivor ends at the next
    survivor's start minus ``gap``; the newest keeps ``open_end``.
    """
    columns = open_history.columns
    if payload_order is None:
        payload_order = [c for c in columns if c not in {*keys, start, end}]
    survivors, w = _surviving_versions(
        open_history, open_snapshot, keys, start, payload_order, max_rows_per_task
    )
    sentinel = sentinel_column(open_history, end, open_end)
    chained = survivors.withColumn(
        end, F.coalesce(lead_across_chunks(start, w) - gap_column(gap), sentinel)
    )
    return chained.select(*columns)


def scd2_merge(
    history: DataFrame,
    snapshot: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    open_end,
    gap: dt.timedelta | str,
    payload_order: Sequence[str] | None = None,
    max_rows_per_task: int = DEFAULT_MAX_ROWS,
) -> DataFrame:
    """Merge a snapshot into type-2 history.

    * Inputs are validated with :func:`validate_scd2_inputs`.
    * History rows whose end is (null-safe) equal to ``open_end`` are open; the rest,
      null ends included, are closed and pass through unchanged, repeats included.
    * Snapshot rows that are not open are discarded.
    * Open rows are chained by :func:`scd2_close_versions`.
    * Payloads are never compared, so an unchanged payload with a new start makes a new
      version; keys missing from the snapshot keep their rows; versions closer together
      than ``gap`` end before they start.

    The result has history's column order. Start and end should already be timestamps so
    that versions order by time, not as text.
    """
    validate_scd2_inputs(history, snapshot, keys, start, end)
    sentinel = sentinel_column(history, end, open_end)
    open_history, closed_history = split_null_safe(history, end, sentinel)
    open_snapshot, _ = split_null_safe(snapshot.select(*history.columns), end, sentinel)
    chained = scd2_close_versions(
        open_history, open_snapshot, keys, start, end, open_end, gap, payload_order,
        max_rows_per_task,
    )
    return chained.unionByName(closed_history)


def scd2_rebuild(
    history: DataFrame,
    snapshot: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    open_end,
    gap: dt.timedelta | str,
    payload_order: Sequence[str] | None = None,
    max_rows_per_task: int = DEFAULT_MAX_ROWS,
) -> DataFrame:
    """Chain all versions of each key anew, closed ones too, so that late rows take their place.

    Rows are chosen as in :func:`scd2_close_versions`, from the whole history and the open
    snapshot rows. A version ends at its own end or at the next start minus ``gap``, whichever
    is earlier; a null end takes the latter, and the newest version keeps its own end. Merging
    the same snapshot into the result again changes nothing.
    """
    validate_scd2_inputs(history, snapshot, keys, start, end)
    if payload_order is None:
        payload_order = [c for c in history.columns if c not in {*keys, start, end}]
    arrived, _ = split_null_safe(snapshot, end, sentinel_column(history, end, open_end))
    versions, w = _surviving_versions(
        history, arrived, keys, start, [*payload_order, end], max_rows_per_task
    )
    cut = F.least(F.col(end), lead_across_chunks(start, w) - gap_column(gap))
    return versions.withColumn(end, cut).select(*history.columns)
