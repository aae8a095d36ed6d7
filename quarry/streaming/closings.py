"""Announce member versions that a newer one closes, while snapshot rows arrive.

The open versions of each member are kept in a folder beside the open rows of the history; a batch
is joined with those of its own members, so its cost follows the rows, not calls for each member. A version that arrives closes the one before it; a late one also ends where the next
begins, and a better copy of a known version may change tiers. All closings that change are
announced with the batch that changes them, so the last announcement of a closing counts.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StatefulProcessor

from quarry.operators.history import scd2_close_versions
from quarry.plans.members import END, GAP, KEYS, OPEN_END, START, with_timestamps

# Executors get the processor with the job and need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: ``source`` is 0 for snapshot rows, which beat history rows (1) of the same start.
VERSION = "start bigint, source int, name string, tier string, city string"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _text(value: object) -> str | None:
    return value if isinstance(value, str) else None


def _rank(version: tuple) -> tuple:
    """The survivor of equal starts has the smallest rank; nulls come first."""
    return version[1], *((v is not None, v or "") for v in version[2:])


class VersionChain(StatefulProcessor):
    """The versions of one member, one for each start, as Spark state.

    It announces the same closings as :func:`changed_closings`, with several calls for each member, so
    it suits few members. The state store provider must be ``ROCKSDB``.
    """

    def init(self, handle) -> None:
        self.versions = handle.getListState("versions", VERSION)

    def _merge(self, frames: Iterator[pd.DataFrame]) -> tuple[dict[int, tuple], set[int]]:
        """All versions by start, and the starts of those that are new or replaced."""
        known = {v[0]: tuple(v) for v in self.versions.get()} if self.versions.exists() else {}
        changed = set()
        for frame in frames:
            for start, source, *texts in frame[["start", "source", "name", "tier", "city"]].itertuples(index=False):
                version = (int(start), int(source), *map(_text, texts))
                if version[0] not in known or _rank(version) < _rank(known[version[0]]):
                    known[version[0]] = version
                    changed.add(version[0])
        if changed:
            self.versions.put([known[s] for s in sorted(known)])
        return known, changed

    def handleInitialState(self, key, initialState: pd.DataFrame, timerValues) -> None:
        self._merge(iter([initialState]))

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        known, changed = self._merge(rows)
        starts = sorted(known)
        found = [(key[0], a, b, known[a][3], known[b][3]) for a, b in zip(starts, starts[1:], strict=False)
                 if a in changed or b in changed]
        yield pd.DataFrame(found, columns=["id", "start", "next_start", "tier", "next_tier"])

    def close(self) -> None:
        pass


def _versions(rows: DataFrame, source: int) -> DataFrame:
    """Open rows with their start in microseconds."""
    typed = with_timestamps(rows)
    return typed.filter(F.col(END) == F.lit(OPEN_END).cast("timestamp")).select(
        "id", F.unix_micros(START).alias("start"), F.lit(source).alias("source"), "name", "tier", "city")


def history_closings(history: DataFrame) -> DataFrame:
    """Closings among the open rows of the history itself, which no arriving row announces."""
    opened = with_timestamps(history).filter(F.col(END) == F.lit(OPEN_END).cast("timestamp"))
    chained = scd2_close_versions(opened, opened.limit(0), KEYS, START, END, OPEN_END, GAP)
    following = chained.select("id", F.col(START).alias("next_start"), F.col("tier").alias("next_tier"))
    closed = chained.withColumn("next_start", F.col(END) + F.lit(GAP)).filter(F.col(END) != F.lit(OPEN_END).cast("timestamp"))
    return closed.join(following, ["id", "next_start"]).select("id", START, END, "tier", "next_tier")


def changed_closings(known: DataFrame, arrived: DataFrame) -> DataFrame:
    """Closings that ``arrived`` versions cause or change, given all ``known`` versions of their members.

    Of equal starts the version that :func:`_rank` puts first survives. A closing counts as changed
    when either of its two versions is new or replaced an older copy.
    """
    version = F.struct("source", "name", "tier", "city")
    rows = known.withColumn("old", F.lit(True)).unionByName(arrived.withColumn("old", F.lit(False)))
    chain = rows.groupBy("id", "start").agg(F.min(version).alias("now"), F.min(F.when(F.col("old"), version)).alias("before"))
    chain = chain.select("id", "start", F.col("now.tier").alias("tier"), (~F.col("now").eqNullSafe(F.col("before"))).alias("changed"))
    following = Window.partitionBy("id").orderBy("start")
    pairs = chain.select("id", "start", F.lead("start").over(following).alias("next_start"), "tier",
                         F.lead("tier").over(following).alias("next_tier"), (F.col("changed") | F.lead("changed").over(following)).alias("changed"))
    return pairs.filter("next_start is not null and changed").drop("changed")


def announce_closings(snapshots: DataFrame, history: DataFrame, path: str, versions: str) -> DataStreamWriter:
    """Write the closings that each batch of ``snapshots`` causes to ``path/batch=<n>``.

    The open rows of ``history`` are known from the start, those of earlier batches are kept in the
    folder ``versions``. Of both, a batch takes the members that it holds, by a join. A repeated batch
    replaces its own folders and leaves out what later ones stored.
    """
    def write(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        _versions(batch, 0).write.mode("overwrite").parquet(f"{versions}/batch={number}")
        stored = spark.read.schema(f"id string, {VERSION}, batch long").parquet(versions)
        arrived = stored.filter(F.col("batch") == number).drop("batch")
        known = _versions(history, 1).unionByName(stored.filter(F.col("batch") < number).drop("batch"))
        known = known.join(arrived.select("id").distinct(), "id", "left_semi")
        changed_closings(known, arrived).select(
            "id", F.timestamp_micros("start").alias(START), (F.timestamp_micros("next_start") - F.lit(GAP)).alias(END),
            "tier", "next_tier").write.mode("overwrite").parquet(f"{path}/batch={number}")

    return snapshots.writeStream.foreachBatch(write)


def last_announcements(spark: SparkSession, path: str) -> DataFrame:
    """The closings that hold after all batches written to ``path``: id, start_dt, end_dt, tier, next_tier."""
    told = spark.read.parquet(path)
    last = told.groupBy("id", START).agg(F.max_by(F.struct(END, "tier", "next_tier"), "batch").alias("last"))
    return last.select("id", START, "last.*")
