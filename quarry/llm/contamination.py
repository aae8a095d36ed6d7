"""Benchmark passages inside training documents, found with an FM-index of each shard.

A shard is a chunk of documents inside one task. Only runs of words that the benchmark also
uses can hold one of its passages, so these runs, numbered and closed by 0, are the indexed
text. Passages are searched backwards through ranks in a wavelet matrix of the
Burrows-Wheeler transform, and their places come from suffix positions sampled at every
eighth word. Documents aren't shuffled. The benchmark is a stated set of queries: it is read
in blocks of bounded size, and each block is one narrow pass over the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.columns import renamed
from quarry.llm.words import LOWER, PLAIN, Vocabulary, chunks, runs

#: Consecutive words of a benchmark item that make a hit.
WINDOW = 10
#: Benchmark text held by a task at once.
BLOCK_BYTES = 8 << 20
SAMPLE = 8


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Order of all suffixes, by doubling the compared length until ranks are distinct."""
    n = len(text)
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    width = 1
    while True:
        after = np.zeros(n, np.int64)
        after[: n - width] = rank[width:] + 1
        key = rank * (n + 1) + after
        order = np.argsort(key, kind="stable")
        fresh = np.concatenate(([0], np.cumsum(np.diff(key[order]) != 0)))
        rank[order] = fresh
        width *= 2
        if fresh[-1] == n - 1 or width >= n:
            return order


class FMIndex:
    """Counts and locates number sequences in a text over 0..top; a terminal of its own ends it."""

    def __init__(self, text: np.ndarray, top: int):
        text, top = np.concatenate((text + 1, [0])), top + 1
        order = suffix_array(text)
        self.last = text[order - 1]
        self.before = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=top + 2))))
        self.bits = max(1, int(top).bit_length())
        self.levels = []
        row = self.last
        for bit in reversed(range(self.bits)):
            ones = (row >> bit) & 1
            count = np.concatenate(([0], np.cumsum(ones)))
            zeros = len(row) - count[-1]
            self.levels.append((bit, count, zeros))
            row = np.concatenate((row[ones == 0], row[ones == 1]))
        self.known = order % SAMPLE == 0
        self.slot = np.cumsum(self.known) - 1
        self.place = order[self.known]

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol stands in the transform before each place."""
        low, high = np.zeros_like(at), at.copy()
        for bit, count, zeros in self.levels:
            one = (symbol >> bit) & 1 == 1
            low = np.where(one, zeros + count[low], low - count[low])
            high = np.where(one, zeros + count[high], high - count[high])
        return high - low

    def search(self, phrases: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges of phrases (rows, left-aligned, ``sizes`` long), searched backwards."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.last), np.int64)
        for back in range(1, int(sizes.max(initial=0)) + 1):
            live = np.flatnonzero((sizes >= back) & (high > low))
            symbol = phrases[live, sizes[live] - back] + 1
            low[live] = self.before[symbol] + self.rank(symbol, low[live])
            high[live] = self.before[symbol] + self.rank(symbol, high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffix rows: step back to a sampled one and add the steps."""
        at, out = rows.copy(), np.zeros(len(rows), np.int64)
        left, steps = np.arange(len(rows)), 0
        while len(left):
            done = self.known[at[left]]
            out[left[done]] = self.place[self.slot[at[left[done]]]] + steps
            left = left[~done]
            symbol = self.last[at[left]]
            at[left] = self.before[symbol] + self.rank(symbol, at[left])
            steps += 1
        return out


class Passages:
    """The windows of some benchmark items as numbered words."""

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        table = bytes(b if PLAIN[b] else 32 for b in LOWER)
        texts = [(item, text.translate(table).split()) for item, text in items]
        words = sorted({w for _, ws in texts for w in ws})
        number = {w: i + 1 for i, w in enumerate(words)}
        self.vocabulary, self.top = Vocabulary(words), len(words)
        found: dict[tuple[int, ...], set[str]] = {}
        for item, ws in texts:
            ids = [number[w] for w in ws]
            for i in range(max(1, len(ids) - window + 1) if ids else 0):
                found.setdefault(tuple(ids[i : i + window]), set()).add(item)
        self.items = list(found.values())
        self.sizes = np.array([len(p) for p in found], np.int64)
        self.phrases = np.zeros((len(found), window), np.int64)
        for row, phrase in zip(self.phrases, found, strict=True):
            row[: len(phrase)] = phrase
        self.least = int(self.sizes.min(initial=window))

    def find(self, texts: pa.Array) -> Iterator[tuple[int, list[tuple[int, int, int]]]]:
        """For each text its number of words, and (start, end, phrase) of every occurrence."""
        for chunk in chunks(texts, PLAIN, lower=True):
            ids = self.vocabulary.number(chunk.hashes())
            hits: list[list[tuple[int, int, int]]] = [[] for _ in range(len(chunk))]
            starts, ends = runs(ids > 0, chunk.bounds, self.least)
            if len(starts) and len(self.sizes):
                sizes = ends - starts + 1
                at = np.concatenate(([0], np.cumsum(sizes)))
                source = np.arange(at[-1]) - np.repeat(at[:-1] - starts, sizes)
                text = ids[np.minimum(source, len(ids) - 1)]
                text[at[1:] - 1] = 0
                index = FMIndex(text, self.top)
                low, high = index.search(self.phrases, self.sizes)
                many = np.maximum(high - low, 0)
                phrase = np.repeat(np.arange(len(many)), many)
                rows = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many - low, many)
                word = source[index.locate(rows)]
                owner = np.searchsorted(chunk.bounds, word, side="right") - 1
                for k, w, p in zip(owner.tolist(), (word - chunk.bounds[owner]).tolist(), phrase.tolist(), strict=True):
                    hits[k].append((w, w + int(self.sizes[p]), p))
            yield from zip(np.diff(chunk.bounds).tolist(), hits, strict=True)


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Unite spans that overlap or touch."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


_SPAN = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _blocks(benchmark: DataFrame, item: str, text: str) -> Iterator[list[tuple[str, bytes]]]:
    block, size = [], 0
    rows = benchmark.select(F.col(item).cast("string"), F.col(text).cast("binary"))
    for key, value in rows.toLocalIterator():
        if key is not None and value is not None:
            block.append((key, bytes(value)))
            size += len(value)
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    yield block


def find_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                       item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """Add ``contamination`` to ``docs``: ``n_words``, ``spans`` and ``items``.

    Words are runs of ASCII letters (lower-cased), digits and non-ASCII characters. ``spans``
    are merged word ranges covered by any ``window`` words of an item, or by a whole shorter
    item; ``items`` are the ids, as sorted text, of items found. A null or empty text has no
    words; items without id or words are never found; an empty benchmark finds nothing. A
    column already called ``contamination`` is replaced. Repeated rows are kept.
    """
    docs = docs.drop("contamination")
    result = pa.struct([("n_words", pa.int64()), ("spans", _SPAN), ("items", pa.list_(pa.string()))])
    kind = "struct<n_words:bigint,spans:array<struct<start:bigint,end:bigint>>,items:array<string>>"
    docs = docs.withColumn("contamination", F.lit(None).cast(kind))
    for block in _blocks(benchmark, item_id, item_text):

        def search(batches, block=block):
            passages = Passages(block, window)
            for batch in batches:
                at = batch.schema.get_field_index("contamination")
                out = []
                known = batch.column(at).to_pylist()
                for old, (n, hits) in zip(known, passages.find(batch.column(text)), strict=True):
                    spans = [(s["start"], s["end"]) for s in old["spans"]] if old else []
                    items = set(old["items"]) if old else set()
                    spans += [(a, b) for a, b, _ in hits]
                    items.update(*(passages.items[p] for _, _, p in hits))
                    merged = [{"start": a, "end": b} for a, b in merge_spans(spans)]
                    out.append({"n_words": n, "spans": merged, "items": sorted(items)})
                yield batch.set_column(at, "contamination", pa.array(out, result))

        docs = docs.mapInArrow(search, docs.schema)
    return docs


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: words, words hit, items found, a digest of their ids, the verdict."""
    found = F.col("contamination")
    hit = F.aggregate(found["spans"], F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return find_contamination(docs.select("doc_id", "text"), benchmark).select(
        "doc_id",
        found["n_words"].alias("n_words"),
        hit.alias("n_hit"),
        F.size(found["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(found["items"], ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def remove_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop documents that hold a benchmark passage; keep all others and all columns."""
    found = find_contamination(renamed(docs, "text"), benchmark)
    return found.filter(F.size("contamination.spans") == 0).drop("contamination").toDF(*docs.columns)


