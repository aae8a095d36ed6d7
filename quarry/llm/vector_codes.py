"""Short codes for vectors by product quantisation, with exact integer arithmetic.

A vector is cut into parts; each part is replaced by the number of the nearest entry in a small
codebook for its position. Codebooks are learned in rounds of assigning all parts and moving each
entry to the mean of its parts.

Equal parts are assigned once: they are grouped with their number of occurrences and sorted. In
this order the distinct parts are the leaves of a trie, and visiting them depth first lets parts
that begin alike share the distances summed up so far. A leaf takes the entry with the smallest
sum and counts as often as its part occurs. Only sums for each entry reach the driver.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import cut_lineage, scratch_path

PARTS, ENTRIES, ROUNDS = 8, 16, 6
#: Components are multiplied by this and rounded down.
SCALE = 4096
#: Whole components are limited to this size, so that sums of squares fit into 64 bits.
LARGEST = 1 << 26
#: Labels whose error is sent to every task; errors of less frequent labels are joined by a shuffle.
SENT_LABELS = 500_000


class TrieWalk:
    """Nearest entries for sorted distinct parts, given in consecutive blocks.

    ``path`` keeps the distance sums along the path to the last leaf, one row of sums for each
    depth, where the next block goes on.
    """

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.path = np.zeros((entries.shape[1], len(entries)), np.int64)
        self.leaf = None

    def visit(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest entry (the first one of equals) and squared distance for each row."""
        same = np.zeros(parts.shape, bool)
        same[1:] = parts[1:] == parts[:-1]
        if self.leaf is not None:
            same[0] = parts[0] == self.leaf
        shared = np.logical_and.accumulate(same, axis=1)
        sums, node = np.zeros((1, len(self.entries)), np.int64), np.zeros(len(parts), np.int64)
        for depth in range(parts.shape[1]):
            new = np.flatnonzero(~shared[:, depth])
            step = (parts[new, depth, None] - self.entries[:, depth]) ** 2
            sums = np.concatenate((self.path[depth, None], sums[node[new]] + step))
            node = np.cumsum(~shared[:, depth])
            self.path[depth] = sums[-1]
        self.leaf = parts[-1]
        return sums.argmin(axis=1)[node], sums.min(axis=1)[node]


def _edges(width: int) -> list[int]:
    return [width * i // PARTS for i in range(PARTS + 1)]


def whole_vectors(vectors: DataFrame, vec_id: str, vector: str, *others: str) -> DataFrame:
    """``vec_id``, ``whole`` (the vector as integers) and ``others``, without unusable vectors:
    null ones and those with null, infinite or undefined components."""
    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    x = F.col(vector).cast("array<double>")
    limited = F.transform(x, lambda c: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(c * SCALE))).cast("int"))
    return vectors.filter(F.forall(x, finite)).select(
        F.col(vec_id).alias("vec_id"), limited.alias("whole"), *(F.col(c).alias(c) for c in others))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.int64).reshape(-1, width)


def _sum_rows(books: list[np.ndarray]):
    """Sums of the parts nearest to each entry, by axis; axis -1 counts them."""
    def run(batches):
        sums = [np.zeros((len(b), b.shape[1] + 1), np.int64) for b in books]
        walks = [TrieWalk(b) for b in books]
        for batch in batches:
            positions, parts, many = batch.column(0).to_numpy(), batch.column(1), batch.column(2).to_numpy()
            cuts = np.searchsorted(positions, np.arange(len(books) + 1))
            for at, (low, high) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                if low < high:
                    rows = _matrix(parts.slice(low, high - low), books[at].shape[1])
                    nearest, _ = walks[at].visit(rows)
                    owner = (nearest == np.arange(len(books[at]))[:, None]).astype(np.int64)
                    weight = many[low:high, None]
                    sums[at] += owner @ np.concatenate((rows * weight, weight), axis=1)
        rows = [(at, entry, axis if axis < s.shape[1] - 1 else -1, int(s[entry, axis]))
                for at, s in enumerate(sums) for entry, axis in zip(*np.nonzero(s), strict=True)]
        yield pa.record_batch([pa.array([int(r[i]) for r in rows], pa.int64()) for i in range(4)],
                              names=["position", "entry", "axis", "total"])

    return run


def learn_codebooks(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding") -> list[np.ndarray]:
    """One array of entries (rows) for each part position, learned from all usable vectors.

    Entries start as the parts of the vectors with the smallest ids (nulls last, then by value),
    and fewer vectors than ``ENTRIES`` give fewer entries. Vectors of another length than the
    first one take no part. Means are rounded down; an entry that no part is nearest to stays.
    Without usable vectors the list is empty.
    """
    spark = vectors.sparkSession
    whole = whole_vectors(vectors, vec_id, vector)
    first = [r.whole for r in whole.orderBy(F.col("vec_id").asc_nulls_last(), "whole").limit(ENTRIES).collect()]
    first = np.array([v for v in first if len(v) == len(first[0])], np.int64)
    if not len(first):
        return []
    edges = _edges(first.shape[1])
    books = [first[:, a:b] for a, b in zip(edges[:-1], edges[1:], strict=True)]
    parts = F.array(*(F.slice("whole", a + 1, b - a) for a, b in zip(edges[:-1], edges[1:], strict=True)))
    path = scratch_path(spark, "vector-parts")
    whole.filter(F.size("whole") == first.shape[1]).select(F.posexplode(parts).alias("position", "part")).groupBy(
        "position", "part").count().sortWithinPartitions("position", "part").write.parquet(path)
    distinct = spark.read.parquet(path)
    for _ in range(ROUNDS):
        found = distinct.mapInArrow(_sum_rows(books), "position long, entry long, axis long, total long").groupBy(
            "position", "entry", "axis").agg(F.sum("total").alias("total")).collect()
        sums = [np.zeros((len(b), b.shape[1] + 1), np.int64) for b in books]
        for position, entry, axis, total in found:
            sums[position][entry, axis] = total
        books = [np.where(s[:, -1:] > 0, s[:, :-1] // np.maximum(s[:, -1:], 1), b)
                 for s, b in zip(sums, books, strict=True)]
    return books


def _code_rows(books: list[np.ndarray]):
    width = sum(b.shape[1] for b in books)
    edges = _edges(width)

    def run(batches):
        for batch in batches:
            rows = _matrix(batch.column(1), width)
            codes, error = np.zeros((len(rows), len(books)), np.uint8), np.zeros(len(rows), np.int64)
            for at, book in enumerate(books):
                parts = rows[:, edges[at]:edges[at + 1]]
                order = np.lexsort(parts.T[::-1]) if parts.shape[1] else np.arange(len(parts))
                if len(order):
                    codes[order, at], distance = TrieWalk(book).visit(parts[order])
                    error[order] += distance
            text = codes.tobytes().hex()
            step = 2 * len(books)
            yield pa.record_batch(
                [batch.column(0), pa.array([text[i:i + step] for i in range(0, len(text), step)], pa.string()), pa.array(error),
                 *batch.columns[2:]], names=["vec_id", "code", "error", *batch.schema.names[2:]])

    return run


def encode_vectors(vectors: DataFrame, books: list[np.ndarray], vec_id: str = "vec_id", vector: str = "embedding",
                   *others: str) -> DataFrame:
    """``vec_id``, ``code`` (two hex digits for each part), ``error`` (squared distance between the
    integer vector and its code) and ``others``, for each usable vector of the codebooks' length."""
    whole = whole_vectors(vectors, vec_id, vector, *others)
    kinds = ", ".join(f"`{c}` {whole.schema[c].dataType.simpleString()}" for c in others)
    schema = f"vec_id {whole.schema['vec_id'].dataType.simpleString()}, code string, error long" + (kinds and ", " + kinds)
    return whole.filter(F.size("whole") == sum(b.shape[1] for b in books)).mapInArrow(_code_rows(books), schema)


def decode_vectors(codes: DataFrame, books: list[np.ndarray], code: str = "code") -> DataFrame:
    """Add ``decoded``, the vector that a code stands for, in the scale of the original."""
    parts = [F.element_at(F.array(*(F.array(*(F.lit(float(x) / SCALE) for x in entry)) for entry in book)),
                          F.conv(F.substring(code, 2 * at + 1, 2), 16, 10).cast("int") + 1)
             for at, book in enumerate(books) if book.shape[1]]
    return codes.withColumn("decoded", F.concat(*parts))


def with_label_error(coded: DataFrame) -> DataFrame:
    """Add ``label_error``: the sum of ``error`` over all rows of the same ``label``, nulls together.

    The most frequent labels are sent to every task, so the shuffle for the others meets no large group.
    """
    sums = cut_lineage(coded.groupBy("label").agg(F.sum("error").alias("label_error"), F.count("*").alias("rows")))
    frequent = sums.orderBy(F.desc("rows"), "label").limit(SENT_LABELS)
    few = sums.count() <= SENT_LABELS

    def joined(rows: DataFrame, errors: DataFrame, how: str) -> DataFrame:
        errors = errors.select(F.col("label").alias("other"), "label_error")
        return rows.join(errors, F.col("label").eqNullSafe(F.col("other")), how).drop("other")

    found = joined(coded, F.broadcast(sums if few else frequent), "inner" if few else "left")
    if few:
        return found
    rest = found.filter("label_error is null").drop("label_error")
    return found.filter("label_error is not null").unionByName(joined(rest, sums, "inner"))


def vector_code_report(vectors: DataFrame) -> DataFrame:
    """One row per usable vector: its code and error, the error of its label, and a digest of the codebooks."""
    books = learn_codebooks(vectors)
    numbers = ",".join(str(x) for book in books for entry in book.tolist() for x in entry)
    coded = cut_lineage(encode_vectors(vectors, books, "vec_id", "embedding", "label"))
    return with_label_error(coded).select(
        "vec_id", "code", "error", "label_error", F.sha2(F.lit(numbers).cast("binary"), 256).alias("codebooks_sha256"))
