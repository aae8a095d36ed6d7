"""Shards of nearly equal size in bytes, by histogram sort.

Documents are ordered by a hash of their text, then of their id, so copies of a text lie side by
side. Each edge between shards is found by counting: candidate edges are sent to all tasks, which
return the exact number of bytes between neighbouring ones; new candidates are placed where an edge
is still too far from its share. No sample and no sort is needed, and the documents move once, when
all edges are known.

A large shard consists of several pieces with edges of their own, so no task handles a whole one.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import scratch_path

SHARDS = 24
#: Bytes that each document counts besides its text.
OVERHEAD = 8
#: Allowed distance of an edge from its share of the bytes, in parts of a shard.
TOLERANCE = 0.0005
#: Bytes of text in one piece of a shard.
PIECE_BYTES = 1 << 30
#: Candidate edges in one round of counting.
CANDIDATES = 2000

_KEY = 16
#: The last key there is; the hashes of a document come out so by no realistic chance.
AFTER = (1 << 8 * _KEY) - 1


def document_size(text: str = "text") -> Column:
    """UTF-8 bytes of the text (null: none) plus ``OVERHEAD``."""
    return (F.coalesce(F.octet_length(F.col(text).cast("binary")), F.lit(0)) + OVERHEAD).cast("long")


def order_key(doc_id: str, text: str) -> Column:
    """16 bytes: a hash of the text (null as empty), then one of the id."""
    hashes = (F.xxhash64(F.coalesce(F.col(text), F.lit(""))), F.xxhash64(doc_id))
    return F.unhex(F.concat(*(F.lpad(F.hex(h), 16, "0") for h in hashes)))


def _keys(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), f"S{_KEY}")


def _text(key: int) -> bytes:
    return key.to_bytes(_KEY, "big")


def _count_rows(candidates: list[int]):
    """Bytes, smallest and greatest key between neighbouring candidates, once for each task."""
    edges = np.array([_text(c) for c in candidates], f"S{_KEY}")

    def run(batches):
        found: dict[int, tuple[int, bytes, bytes]] = {}
        for batch in batches:
            keys = _keys(batch.column(0))
            order = np.argsort(keys)
            keys = keys[order]
            total = np.concatenate(([0], np.cumsum(batch.column(1).to_numpy()[order])))
            cuts = np.concatenate(([0], np.searchsorted(keys, edges), [len(keys)]))
            for gap in np.flatnonzero(np.diff(cuts)).tolist():
                low, high = cuts[gap], cuts[gap + 1]
                size, first, last = int(total[high] - total[low]), *(bytes(keys[i]).ljust(_KEY, b"\0") for i in (low, high - 1))
                if gap in found:
                    before = found[gap]
                    size, first, last = size + before[0], min(first, before[1]), max(last, before[2])
                found[gap] = (size, first, last)
        yield pa.record_batch([pa.array(found.keys(), pa.int64()), *(
            pa.array([f[i] for f in found.values()], kind) for i, kind in enumerate((pa.int64(), pa.binary(), pa.binary())))],
            names=["gap", "size", "first", "last"])

    return run


def find_edges(keys: DataFrame, total: int, shares: int, tolerance: float) -> list[int]:
    """The ``shares - 1`` keys that cut ``keys`` (``key``, ``size``) into shares of equal size.

    An edge is at most ``tolerance`` shares away from its place, or as near to it as rows allow.
    """
    searched = {i: (0, AFTER) for i in range(1, shares)}
    found: dict[int, int] = {}
    while searched:
        many = max(3, CANDIDATES // len(searched))
        # The ends of a searched range are candidates too, so that no gap reaches beyond it.
        candidates = sorted({low + (high - low) * i // (many + 1) for low, high in searched.values() for i in range(many + 2)})
        gaps = {r.gap: r for r in keys.mapInArrow(_count_rows(candidates), "gap long, size long, first binary, last binary")
                .groupBy("gap").agg(F.sum("size").alias("size"), F.min("first").alias("first"), F.max("last").alias("last")).collect()}
        below = [0, *accumulate(gaps[i].size if i in gaps else 0 for i in range(len(candidates) + 1))]
        edges = [0, *candidates, AFTER]
        for i in list(searched):
            place = total * i / shares
            gap = min(bisect_right(below, place), len(below) - 1) - 1
            near = min((gap, gap + 1), key=lambda e: abs(below[e] - place))
            if abs(below[near] - place) <= tolerance * total / shares or gaps[gap].first == gaps[gap].last:
                found[i] = edges[near]
                del searched[i]
            else:
                searched[i] = (int.from_bytes(gaps[gap].first, "big"), int.from_bytes(gaps[gap].last, "big") + 1)
    return [found[i] for i in sorted(found)]


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS, doc_id: str = "doc_id", text: str = "text",
                 tolerance: float = TOLERANCE, piece_bytes: int = PIECE_BYTES) -> None:
    """Write ``docs`` to a new Parquet folder with one subfolder ``shard=N`` for each shard from 0.

    All columns stay; ``slot`` numbers the documents of a shard from 0 without gaps. Existing columns
    ``shard`` and ``slot`` are replaced. Shards differ by little more than the longest document. Null
    texts count as empty. Rows equal in text and id stay together, whatever their number. A table
    without rows gives a folder without shards.
    """
    spark = docs.sparkSession
    docs = docs.drop("shard", "slot")
    kept = scratch_path(spark, "shard-keys")
    docs.select(order_key(doc_id, text).alias("key"), document_size(text).alias("size")).write.parquet(kept)
    keys = spark.read.parquet(kept)
    total = keys.agg(F.sum("size")).first()[0] or 0
    pieces = max(1, -(-total // (shards * piece_bytes)))
    edges = np.array([_text(e) for e in find_edges(keys, total, shards * pieces, tolerance)] if total else [], f"S{_KEY}")

    @F.arrow_udf("int")
    def piece(key: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(edges, _keys(key), side="right"), pa.int32())

    shard = F.floor(F.col("_piece") / pieces).cast("int")
    before = Window.partitionBy(shard).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    counts = keys.groupBy(piece("key").alias("_piece")).count().select(
        F.col("_piece").alias("_same"), F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    # Each piece is one partition, so the low bits of the row id number its rows.
    moved = docs.withColumn("_key", order_key(doc_id, text)).withColumn("_piece", piece("_key")).repartitionById(
        shards * pieces, "_piece").withColumn("shard", shard).sortWithinPartitions("shard", "_key")
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    numbered = moved.withColumn("slot", row).join(F.broadcast(counts), F.col("_piece") == F.col("_same"))
    numbered.withColumn("slot", F.col("slot") + F.col("_before")).drop("_key", "_piece", "_same", "_before").write.partitionBy(
        "shard").parquet(path)


def read_shards(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The documents of all shards, with the columns of ``schema`` besides ``shard`` and ``slot``."""
    return spark.read.schema(f"{schema}, slot long, shard int").parquet(path)


def shard_report(docs: DataFrame) -> DataFrame:
    """Write ``docs`` to shards in the shared folder and tell where each document went."""
    spark = docs.sparkSession
    path = scratch_path(spark, "shards")
    write_shards(docs, path)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return read_shards(spark, path, f"doc_id {kind}, text string").select(
        "doc_id", document_size().alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
