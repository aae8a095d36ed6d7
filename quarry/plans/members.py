"""Member dimension jobs: type-2 merge of a snapshot delivery and reports over the history.

The member history is a pipe-delimited type-2 table keyed by ``id`` with validity
``start_dt``/``end_dt`` (text ``yyyy-MM-dd HH:mm:ss``). The open version of a member ends
at ``2099-12-31 00:00:00`` and a closed version ends one hour before its successor starts.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.parse import text_timestamp
from quarry.operators.history import gap_column, lead_with_default, scd2_merge, scd2_rebuild
from quarry.operators.skew import DEFAULT_MAX_ROWS, chunk_hot_keys, chunk_window, lead_across_chunks
from quarry.operators.stored_history import create_history, deliver_snapshot, read_history
from quarry.session import scratch_path
from quarry.sources.files import delimited_scan, read_table

OPEN_END = "2099-12-31 00:00:00"
GAP = dt.timedelta(hours=1)
KEYS = ("id",)
START, END = "start_dt", "end_dt"
# Days on which the second and the third delivery of the snapshot begin.
DELIVERY_DAYS = ("2024-02-01", "2024-03-01")


@dataclasses.dataclass(frozen=True)
class Scd2Config:
    """Settings of one SCD2 merge run, read from a JSON file at start.

    ``gap`` is an interval text such as ``"1 hour"``; ``null_value`` is the files' null
    marker, if they have one.
    """

    history_path: str
    snapshot_path: str
    output_path: str
    format: str = "csv"
    sep: str = "|"
    header: bool = True
    keys: Sequence[str] = KEYS
    start: str = START
    end: str = END
    open_end: str = OPEN_END
    gap: str = "1 hour"
    null_value: str | None = None

    @classmethod
    def from_file(cls, path: str) -> Scd2Config:
        with open(path, encoding="utf-8") as fh:
            raw = json.load(fh)
        if isinstance(raw.get("keys"), str):
            raw["keys"] = [k.strip() for k in raw["keys"].split(",") if k.strip()]
        return cls(**raw)


def with_timestamps(df: DataFrame, columns: Sequence[str] = (START, END)) -> DataFrame:
    """Cast the validity columns from text to timestamps."""
    return df.withColumns({c: text_timestamp(c) for c in columns})


def run_scd2_job(spark: SparkSession, config_path: str) -> DataFrame:
    """Configured SCD2 merge: read both deliveries, merge, write, and return the written table.

    The inputs are read as delimited text with a header (all columns text), validated,
    merged with :func:`scd2_merge` on timestamp validity columns, and written as Parquet
    to ``output_path``, which must be a new location other than either input.
    """
    cfg = Scd2Config.from_file(config_path)
    out = cfg.output_path.rstrip("/")
    if out in {cfg.history_path.rstrip("/"), cfg.snapshot_path.rstrip("/")}:
        raise ValueError("the merged history must be written to a new location")
    history = delimited_scan(spark, cfg.history_path, cfg.format, cfg.sep, cfg.header, cfg.null_value)
    snapshot = delimited_scan(spark, cfg.snapshot_path, cfg.format, cfg.sep, cfg.header, cfg.null_value)
    cols = (cfg.start, cfg.end)
    merged = scd2_merge(
        with_timestamps(history, cols),
        with_timestamps(snapshot, cols),
        list(cfg.keys),
        cfg.start,
        cfg.end,
        cfg.open_end,
        cfg.gap,
    )
    merged.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def merged_member_history(
    spark: SparkSession, folder: str, max_rows_per_task: int = DEFAULT_MAX_ROWS
) -> DataFrame:
    """The member history after merging the snapshot, from the Parquet copies of both files."""
    history = with_timestamps(read_table(spark, folder, "member_history"))
    snapshot = with_timestamps(read_table(spark, folder, "member_snapshot"))
    return scd2_merge(
        history, snapshot, list(KEYS), START, END, OPEN_END, GAP,
        max_rows_per_task=max_rows_per_task,
    )


def member_history_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """The member history with late snapshot rows in their place and no overlapping versions.

    Written to a new location, so the history being read stays as it is.
    """
    history = with_timestamps(read_table(spark, folder, "member_history"))
    snapshot = with_timestamps(read_table(spark, folder, "member_snapshot"))
    path = scratch_path(spark, "member-history-rebuilt")
    scd2_rebuild(history, snapshot, list(KEYS), START, END, OPEN_END, GAP).write.parquet(path)
    return spark.read.parquet(path)


def member_history_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """The stored member history after three successive deliveries of the snapshot, by start date."""
    path = scratch_path(spark, "member-history")
    create_history(with_timestamps(read_table(spark, folder, "member_history")), path, KEYS)
    snapshot = with_timestamps(read_table(spark, folder, "member_snapshot"))
    number = 1 + sum((F.col(START) >= F.lit(day).cast("timestamp")).cast("int") for day in DELIVERY_DAYS)
    for delivery in range(1, len(DELIVERY_DAYS) + 2):
        deliver_snapshot(snapshot.filter(number == delivery), path, delivery, KEYS, START, END, OPEN_END, GAP)
    return read_history(spark, path)


def member_current_view(spark: SparkSession, folder: str) -> DataFrame:
    """Open version of every member after the merge: id, start_dt, name, tier, city."""
    merged = merged_member_history(spark, folder)
    sentinel = F.lit(OPEN_END).cast("timestamp")
    return merged.filter(F.col(END) == sentinel).select("id", START, "name", "tier", "city")


def member_tier_as_of(
    spark: SparkSession, folder: str, instant: str = "2024-02-01 00:00:00"
) -> DataFrame:
    """Each member's tier at ``instant``: the valid version with the latest start.

    A version is valid when ``start_dt <= instant <= end_dt``; a null end is never valid.
    Ties on start go to the smallest tier.
    """
    t = F.lit(instant).cast("timestamp")
    valid = merged_member_history(spark, folder).filter(
        (F.col(START) <= t) & (F.col(END) >= t)
    )
    # min_by is a partial (map-side) aggregate, so a member with many versions never
    # gathers in one buffer; the order key is (latest start, then smallest tier).
    best = valid.groupBy("id").agg(
        F.min_by(
            F.struct("tier", START),
            F.struct((-F.unix_micros(START)).alias("s"), F.col("tier")),
        ).alias("v")
    )
    return best.select("id", F.col("v.tier").alias("tier"), F.col(f"v.{START}").alias(START))


def member_tier_monthly_changes(spark: SparkSession, folder: str) -> DataFrame:
    """New versions per calendar month of ``start_dt`` and tier in the merged history."""
    merged = merged_member_history(spark, folder)
    return merged.groupBy(
        F.trunc(F.col(START), "month").alias("month"), F.col("tier")
    ).agg(F.count(F.lit(1)).alias("versions"))


def member_history_open_split(spark: SparkSession, folder: str) -> DataFrame:
    """Every history row, as text, flagged ``is_open`` when its end is the open sentinel.

    Null ends count as closed; the open and closed parts together hold every input row.
    """
    history = read_table(spark, folder, "member_history")
    return history.withColumn("is_open", F.col(END).eqNullSafe(F.lit(OPEN_END)))


def history_gaps(history: DataFrame) -> DataFrame:
    """Periods between the versions of an id that no version covers: id, last_end, next_start.

    A version covers the time up to one hour after its end, where its successor starts; one
    without an end, or that ends an hour or more before it starts, covers nothing.
    """
    cover = history.filter(F.col(END) + F.expr("INTERVAL 1 HOUR") > F.col(START)).select("id", START, END)
    before = Window.partitionBy("id").orderBy(START).rowsBetween(Window.unboundedPreceding, -1)
    return cover.withColumn("last_end", F.max(END).over(before)).filter(
        F.col(START) > F.col("last_end") + F.expr("INTERVAL 1 HOUR")
    ).select("id", "last_end", F.col(START).alias("next_start"))


def member_history_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Times at which a member has no valid version in the merged history."""
    return history_gaps(merged_member_history(spark, folder))


def tier_stays(versions: DataFrame) -> DataFrame:
    """Consecutive versions of an id with the same tier as one stay, with its time and the tier that came next.

    Returns id, tier, since, until, next_tier and versions; the last stay of an id lasts to the open end.
    """
    w = Window.partitionBy("id").orderBy(START)
    changed = (F.row_number().over(w) == 1) | ~F.col("tier").eqNullSafe(F.lag("tier").over(w))
    numbered = versions.withColumn("changed", changed.cast("int")).withColumn("stay", F.sum("changed").over(w))
    stays = numbered.groupBy("id", "stay").agg(
        F.min(START).alias("since"), F.min("tier").alias("tier"), F.count("*").alias("versions"))
    begun = stays.withColumn("begin", F.struct("since", "tier"))
    return lead_with_default(begun, ["id"], "since", "begin", None, "next").select(
        "id", "tier", "since", F.coalesce("next.since", F.lit(OPEN_END).cast("timestamp")).alias("until"),
        F.col("next.tier").alias("next_tier"), "versions")


def member_tier_stays(spark: SparkSession, folder: str) -> DataFrame:
    """How long each member stayed in a tier, from the rebuilt history."""
    return tier_stays(member_history_rebuild(spark, folder))


def member_history_chain_check(
    spark: SparkSession, folder: str, max_rows_per_task: int = DEFAULT_MAX_ROWS
) -> DataFrame:
    """History versions whose stored end is not the next start minus one hour.

    Exact repeats count once. The newest version of a member is expected to be open; a
    null stored end always differs. Members with very many versions are split over tasks
    by start ranges.
    """
    history = with_timestamps(read_table(spark, folder, "member_history"))
    chunked = chunk_hot_keys(history.select("id", START, END), ["id"], START, max_rows_per_task)
    w = chunk_window(["id"], F.col(START))
    # Repeats are adjacent in start order, so a lag test removes them inside the same
    # shuffle the chain check needs.
    distinct = chunked.withColumn("_prev", F.lag(START).over(w)).filter(
        F.col("_prev").isNull() | (F.col("_prev") != F.col(START))
    )
    expected = F.coalesce(
        lead_across_chunks(START, w) - gap_column(GAP), F.lit(OPEN_END).cast("timestamp")
    )
    checked = distinct.select(
        "id", START, F.col(END).alias("stored_end"), expected.alias("expected_end")
    )
    return checked.filter(~F.col("stored_end").eqNullSafe(F.col("expected_end")))


def member_snapshot_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Classify every snapshot row by how the merge will treat it.

    Kinds, first match wins: ``not_open``, ``new_member``, ``same_start``, ``late``
    (before the member's latest history start), ``change``. History is reduced to one row
    per member (latest start) and one row per (member, start) by partial aggregates before
    it is joined to the snapshot, so a member with many versions never gathers in one task.
    """
    history = with_timestamps(read_table(spark, folder, "member_history"))
    snapshot = with_timestamps(read_table(spark, folder, "member_snapshot"))
    latest = history.groupBy("id").agg(F.max(START).alias("_latest"), F.lit(True).alias("_has"))
    starts = history.select("id", START).distinct().withColumn("_same", F.lit(True))
    marked = snapshot.select("id", START, END).join(latest, "id", "left").join(
        starts, ["id", START], "left"
    )
    kind = (
        F.when(~F.col(END).eqNullSafe(F.lit(OPEN_END).cast("timestamp")), "not_open")
        .when(F.col("_has").isNull(), "new_member")
        .when(F.col("_same").isNotNull(), "same_start")
        .when(F.col(START) < F.col("_latest"), "late")
        .otherwise("change")
    )
    return marked.select("id", START, kind.alias("kind"))


# Check SQL (DuckDB dialect) over the raw tables, used by the test-suite to check the
# jobs above. Each statement states the result independently of the Spark plan.
MERGED_HISTORY_SQL = """
WITH h AS (
  SELECT id, TRY_CAST(start_dt AS TIMESTAMP) AS start_dt, TRY_CAST(end_dt AS TIMESTAMP) AS end_dt,
         name, tier, city FROM member_history),
s AS (
  SELECT id, TRY_CAST(start_dt AS TIMESTAMP) AS start_dt, TRY_CAST(end_dt AS TIMESTAMP) AS end_dt,
         name, tier, city FROM member_snapshot),
pool AS (
  SELECT *, 1 AS src FROM h WHERE end_dt = TIMESTAMP '2099-12-31 00:00:00'
  UNION ALL
  SELECT *, 0 AS src FROM s WHERE end_dt = TIMESTAMP '2099-12-31 00:00:00'),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id, start_dt
      ORDER BY src, name NULLS FIRST, tier NULLS FIRST, city NULLS FIRST) AS rn FROM pool),
chained AS (
  SELECT id, start_dt,
         coalesce(lead(start_dt) OVER (PARTITION BY id ORDER BY start_dt) - INTERVAL 1 HOUR,
                  TIMESTAMP '2099-12-31 00:00:00') AS end_dt,
         name, tier, city
  FROM ranked WHERE rn = 1)
SELECT * FROM chained
UNION ALL
SELECT * FROM h WHERE end_dt IS DISTINCT FROM TIMESTAMP '2099-12-31 00:00:00'
"""

MEMBER_HISTORY_REBUILD_SQL = """
WITH pool AS (
  SELECT id, TRY_CAST(start_dt AS TIMESTAMP) AS start_dt, TRY_CAST(end_dt AS TIMESTAMP) AS end_dt,
         name, tier, city, 1 AS src FROM member_history
  UNION ALL
  SELECT id, TRY_CAST(start_dt AS TIMESTAMP), TIMESTAMP '2099-12-31 00:00:00', name, tier, city, 0
  FROM member_snapshot WHERE TRY_CAST(end_dt AS TIMESTAMP) = TIMESTAMP '2099-12-31 00:00:00'),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id, start_dt
      ORDER BY src, name NULLS FIRST, tier NULLS FIRST, city NULLS FIRST, end_dt NULLS FIRST) AS rn FROM pool)
SELECT id, start_dt,
       least(end_dt, lead(start_dt) OVER (PARTITION BY id ORDER BY start_dt NULLS FIRST) - INTERVAL 1 HOUR) AS end_dt,
       name, tier, city
FROM ranked WHERE rn = 1
"""

MEMBER_TIER_STAYS_SQL = f"""
WITH marked AS (
  SELECT *, row_number() OVER w AS n, lag(tier) OVER w AS before FROM ({MEMBER_HISTORY_REBUILD_SQL})
  WINDOW w AS (PARTITION BY id ORDER BY start_dt)),
numbered AS (
  SELECT *, sum(if(n = 1 OR tier IS DISTINCT FROM before, 1, 0)) OVER (PARTITION BY id ORDER BY start_dt) AS stay FROM marked),
stays AS (SELECT id, stay, min(tier) AS tier, min(start_dt) AS since, count(*) AS versions FROM numbered GROUP BY ALL)
SELECT id, tier, since, coalesce(lead(since) OVER w, TIMESTAMP '2099-12-31 00:00:00') AS until,
       lead(tier) OVER w AS next_tier, versions
FROM stays WINDOW w AS (PARTITION BY id ORDER BY stay)
"""

MEMBER_CURRENT_VIEW_SQL = f"""
WITH merged AS ({MERGED_HISTORY_SQL})
SELECT id, start_dt, name, tier, city FROM merged
WHERE end_dt = TIMESTAMP '2099-12-31 00:00:00'
"""

MEMBER_TIER_AS_OF_SQL = f"""
WITH merged AS ({MERGED_HISTORY_SQL}),
valid AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY start_dt DESC, tier ASC NULLS FIRST) AS rn
  FROM merged
  WHERE start_dt <= TIMESTAMP '2024-02-01 00:00:00' AND end_dt >= TIMESTAMP '2024-02-01 00:00:00')
SELECT id, tier, start_dt FROM valid WHERE rn = 1
"""

MEMBER_TIER_MONTHLY_CHANGES_SQL = f"""
WITH merged AS ({MERGED_HISTORY_SQL})
SELECT CAST(date_trunc('month', start_dt) AS DATE) AS month, tier, count(*) AS versions
FROM merged GROUP BY ALL
"""

MEMBER_HISTORY_OPEN_SPLIT_SQL = """
SELECT id, start_dt, end_dt, name, tier, city,
       coalesce(end_dt = '2099-12-31 00:00:00', false) AS is_open
FROM member_history
"""

MEMBER_HISTORY_CHAIN_CHECK_SQL = """
WITH d AS (
  SELECT DISTINCT id, TRY_CAST(start_dt AS TIMESTAMP) AS start_dt,
         TRY_CAST(end_dt AS TIMESTAMP) AS end_dt FROM member_history),
c AS (
  SELECT id, start_dt, end_dt AS stored_end,
         coalesce(lead(start_dt) OVER (PARTITION BY id ORDER BY start_dt) - INTERVAL 1 HOUR,
                  TIMESTAMP '2099-12-31 00:00:00') AS expected_end
  FROM d)
SELECT * FROM c WHERE stored_end IS DISTINCT FROM expected_end
"""

MEMBER_SNAPSHOT_AUDIT_SQL = """
WITH h AS (SELECT id, TRY_CAST(start_dt AS TIMESTAMP) AS start_dt FROM member_history),
s AS (SELECT id, TRY_CAST(start_dt AS TIMESTAMP) AS start_dt,
             TRY_CAST(end_dt AS TIMESTAMP) AS end_dt FROM member_snapshot)
SELECT s.id, s.start_dt,
  CASE
    WHEN s.end_dt IS DISTINCT FROM TIMESTAMP '2099-12-31 00:00:00' THEN 'not_open'
    WHEN NOT EXISTS (SELECT 1 FROM h WHERE h.id = s.id) THEN 'new_member'
    WHEN EXISTS (SELECT 1 FROM h WHERE h.id = s.id AND h.start_dt = s.start_dt) THEN 'same_start'
    WHEN s.start_dt < (SELECT max(h.start_dt) FROM h WHERE h.id = s.id) THEN 'late'
    ELSE 'change'
  END AS kind
FROM s
"""

MEMBER_HISTORY_GAPS_SQL = f"""
WITH cover AS (
  SELECT id, start_dt, end_dt FROM ({MERGED_HISTORY_SQL}) WHERE end_dt + INTERVAL 1 HOUR > start_dt)
SELECT DISTINCT c.id, (SELECT max(p.end_dt) FROM cover p WHERE p.id = c.id AND p.start_dt < c.start_dt) AS last_end,
       c.start_dt AS next_start
FROM cover c
WHERE c.start_dt > (SELECT max(p.end_dt) FROM cover p WHERE p.id = c.id AND p.start_dt < c.start_dt) + INTERVAL 1 HOUR
"""


def _delivery_sql(n: int) -> str:
    """Common table expressions: the history ``h<n>`` after delivery ``n``, from ``h<n - 1>``."""
    theirs = f"end_dt = TIMESTAMP '2099-12-31 00:00:00' AND id IN (SELECT id FROM s WHERE arrived = {n})"
    return f"""
p{n} AS (
  SELECT *, 1 AS src FROM h{n - 1} WHERE {theirs}
  UNION ALL SELECT id, start_dt, end_dt, name, tier, city, {n}, 0 FROM s WHERE arrived = {n}),
r{n} AS (
  SELECT *, row_number() OVER (PARTITION BY id, start_dt
      ORDER BY src, name NULLS FIRST, tier NULLS FIRST, city NULLS FIRST, delivery) AS rn FROM p{n}),
c{n} AS (
  SELECT *, coalesce(lead(start_dt) OVER (PARTITION BY id ORDER BY start_dt) - INTERVAL 1 HOUR,
                     TIMESTAMP '2099-12-31 00:00:00') AS next_end FROM r{n} WHERE rn = 1),
h{n} AS (
  SELECT id, start_dt, next_end AS end_dt, name, tier, city, if(next_end = end_dt, delivery, {n}) AS delivery FROM c{n}
  UNION ALL SELECT * FROM h{n - 1} WHERE ({theirs}) IS NOT TRUE)"""


MEMBER_HISTORY_DELIVERIES_SQL = f"""
WITH h0 AS (
  SELECT id, TRY_CAST(start_dt AS TIMESTAMP) AS start_dt, TRY_CAST(end_dt AS TIMESTAMP) AS end_dt,
         name, tier, city, 0 AS delivery FROM member_history),
s AS (
  SELECT id, start_dt::TIMESTAMP AS start_dt, end_dt::TIMESTAMP AS end_dt, name, tier, city,
         1 + (start_dt >= '2024-02-01')::INT + (start_dt >= '2024-03-01')::INT AS arrived
  FROM member_snapshot WHERE end_dt = '2099-12-31 00:00:00'),
{",".join(_delivery_sql(n) for n in (1, 2, 3))}
SELECT * FROM h3
"""

MEMBER_CLOSINGS_SQL = """
WITH pool AS (
  SELECT id, TRY_CAST(start_dt AS TIMESTAMP) AS start_dt, name, tier, city, 1 AS src
  FROM member_history WHERE end_dt = '2099-12-31 00:00:00'
  UNION ALL SELECT id, TRY_CAST(start_dt AS TIMESTAMP), name, tier, city, 0
  FROM member_snapshot WHERE end_dt = '2099-12-31 00:00:00'),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id, start_dt
      ORDER BY src, name NULLS FIRST, tier NULLS FIRST, city NULLS FIRST) AS rn FROM pool)
SELECT id, start_dt, lead(start_dt) OVER w - INTERVAL 1 HOUR AS end_dt, tier, lead(tier) OVER w AS next_tier
FROM ranked WHERE rn = 1 WINDOW w AS (PARTITION BY id ORDER BY start_dt) QUALIFY end_dt IS NOT NULL
"""
