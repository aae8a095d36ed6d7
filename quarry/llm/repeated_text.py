"""Removal of word passages that already stand earlier in the corpus, by recompression.

Recompression names a sequence again and again: first words, then pairs of neighbours, then
pairs of those. A pair joins if a hash of its left name says "left" and that of its right
name "right", so equal passages are cut and named alike everywhere but at their edges, without
a shared table of names. A run of one word never joins with itself and stays in single words.

After two rounds a name spans at most four words, and a cut depends on two words to either
side. Each window of ``WINDOW`` words therefore holds at least three whole names that any equal
window also has. The smallest such triple is the window's *anchor*; neighbouring windows mostly
share one. The job then runs in two steps:

1. Anchors are compared over the corpus, with a fingerprint of all words under their windows.
   Anchors that stand once need no more work. Where the fingerprint stands earlier, all their
   windows are repeats.
2. For the rest, mostly the edges of passages, each window is compared by itself.

Rows of the same anchor within a task are combined before the shuffle, so an anchor that half
of the documents share sends one row for each chunk of text.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.words import SPACED, Chunk, chunks, hash_spans, mix
from quarry.session import cut_lineage

#: Consecutive words that count as a repeat.
WINDOW = 20
#: Words at either edge of a window whose cuts may depend on words outside it.
MARGIN = 2
#: Names in an anchor.
NAMES = 3

_U = np.uint64
_PLACE_BITS = 28

#: Bytes of text in which equal anchors are combined before the shuffle.
CHUNK_BYTES = 2_000_000


def name_pairs(names: np.ndarray, cuts: np.ndarray, first: np.ndarray, bit: int) -> tuple[np.ndarray, np.ndarray]:
    """One round: join neighbours that a hash bit of their names puts left and right.

    ``cuts`` are the word positions where names start; ``first`` marks names that open a text.
    """
    right = (names >> _U(bit)) & _U(1) == 1
    joins = np.zeros(len(names), bool)
    joins[1:] = right[1:] & ~right[:-1] & ~first[1:]
    keep = np.flatnonzero(~joins)
    out = names[keep]
    after = np.minimum(keep + 1, len(names) - 1)
    joined = (after > keep) & joins[after]
    out[joined] = mix(out[joined] * _U(3) + names[after[joined]])
    return out, cuts[keep]


def _range_min(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Smallest value in each ``values[low:high + 1]``, from minima over powers of two."""
    size = high - low + 1
    level = np.frexp(size)[1] - 1
    out = np.empty(len(low), values.dtype)
    row = values
    for k in range(int(level.max(initial=0)) + 1):
        now = np.flatnonzero(level == k)
        out[now] = np.minimum(row[low[now]], row[high[now] - (1 << k) + 1])
        step = np.minimum(np.arange(len(row)) + (1 << k), len(row) - 1)
        row = np.minimum(row, row[step])
    return out


def _windows(bounds: np.ndarray, window: int) -> np.ndarray:
    """Start words of all windows that lie inside one text."""
    many = np.maximum(np.diff(bounds) - window + 1, 0)
    return np.arange(many.sum()) + np.repeat(bounds[:-1] - np.cumsum(many) + many, many)


def anchors(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor names and the inclusive range of window starts that each one serves."""
    starts = _windows(bounds, WINDOW)
    if not len(starts):
        return np.zeros(0, _U), starts, starts
    names, cuts = words, np.arange(len(words))
    opens = np.zeros(len(words) + 1, bool)
    opens[bounds] = True
    for bit in (7, 19):
        names, cuts = name_pairs(names, cuts, opens[cuts], bit)
    triple = mix(mix(names[:-2] * _U(3) + names[1:-1]) * _U(5) + names[2:])
    cut = np.zeros(len(words) + 1, np.int64)
    cut[cuts] = 1
    before = np.concatenate(([0], np.cumsum(cut)))
    low, high = before[starts + MARGIN], before[starts + WINDOW - MARGIN + 1] - 1 - NAMES
    places = np.arange(len(triple), dtype=_U)
    best = _range_min((triple >> _U(_PLACE_BITS) << _U(_PLACE_BITS)) | places, low, high)
    at = (best & _U((1 << _PLACE_BITS) - 1)).astype(np.int64)
    edge = np.flatnonzero((np.diff(at) != 0) | (np.diff(starts) != 1)) + 1
    head, tail = np.concatenate(([0], edge)), np.concatenate((edge, [len(starts)])) - 1
    return triple[at[head]], starts[head], starts[tail]


_ROWS = pa.schema([(c, pa.int64()) for c in ("name", "print", "doc_id", "place")])
#: ``place`` packs the first window, 15 bits for how many follow it, and whether they are repeats.
_ROWS_SQL = "name long, print long, doc_id long, place long"


def _combined(name, print_, doc, first, last) -> pa.RecordBatch:
    """Rows of one chunk. Only the earliest of equal ones has to meet other tasks' rows; the
    others are repeats already and get a name of their own, which spreads them evenly."""
    order = np.lexsort((first, doc, print_, name))
    name, print_, doc, first, last = (x[order] for x in (name, print_, doc, first, last))
    same = np.zeros(len(name), bool)
    same[1:] = (name[1:] == name[:-1]) & (print_[1:] == print_[:-1])
    head = np.maximum.accumulate(np.where(same, 0, np.arange(len(name))))
    later = same & ((doc != doc[head]) | (first != first[head]))
    name = np.where(later, mix(doc.astype(_U) * _U(31) + first.astype(_U)), name)
    place = first.astype(np.int64) << 16 | (last - first).astype(np.int64) << 1 | later
    columns = (name.view(np.int64), print_.view(np.int64), doc, place)
    return pa.record_batch([pa.array(c) for c in columns], schema=_ROWS)


def _owners(chunk: Chunk, ids: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text numbers in the chunk and document ids of word positions."""
    text = np.searchsorted(chunk.bounds, at, side="right") - 1
    return text, ids[chunk.first + text]


def _anchor_rows(batches):
    for batch in batches:
        ids = batch.column(0).to_numpy()
        for chunk in chunks(batch.column(1), SPACED, most=CHUNK_BYTES):
            words = chunk.hashes()
            name, first, last = anchors(words, chunk.bounds)
            if len(name):
                text, doc = _owners(chunk, ids, first)
                base = chunk.bounds[text]
                yield _combined(name, hash_spans(words, first, last + WINDOW), doc, first - base, last - base)


def _window_rows(batches):
    for batch in batches:
        batch = batch.filter(batch.column(2).is_valid())
        ids, asked = batch.column(0).to_numpy(), batch.column(2)
        for chunk in chunks(batch.column(1), SPACED, most=CHUNK_BYTES):
            rows = asked.slice(chunk.first, len(chunk))
            flat = rows.flatten()
            text = np.repeat(np.arange(len(chunk)), rows.value_lengths().to_numpy())
            name, first, last = (flat.field(i).to_numpy() for i in range(3))
            many = last.astype(np.int64) - first + 1
            start = np.arange(many.sum()) + np.repeat(first + chunk.bounds[text] - np.cumsum(many) + many, many)
            start_in = start - np.repeat(chunk.bounds[text], many)
            # Rows that share an id but not the text may ask for words that this text lacks.
            inside = start + WINDOW <= np.repeat(chunk.bounds[text + 1], many)
            start, start_in = start[inside], start_in[inside]
            if len(start):
                prints = hash_spans(chunk.hashes(), start, start + WINDOW)
                names = np.repeat(name, many)[inside].view(_U)
                doc = np.repeat(ids[chunk.first + text], many)[inside]
                yield _combined(names, prints, doc, start_in, start_in)


def _judged(rows: DataFrame) -> DataFrame:
    """Mark rows that repeat an earlier one; ``open`` ones share a name but not the print."""
    group = Window.partitionBy("name").orderBy("print", "doc_id", "place")
    whole = group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    lag = {c: F.lag(c).over(group) for c in ("print", "doc_id", "place")}
    rows = rows.withColumns({f"last_{c}": before for c, before in lag.items()} | {
        "open": F.min("print").over(whole) != F.max("print").over(whole)})
    first, last_first = F.shiftright("place", 16), F.shiftright("last_place", 16)
    earlier = (F.col("last_doc_id") < F.col("doc_id")) | ((F.col("last_doc_id") == F.col("doc_id")) & (last_first < first))
    later = F.coalesce((F.col("last_print") == F.col("print")) & earlier, F.lit(False))
    return rows.select("name", "doc_id", first.alias("first"), (first + F.shiftright("place", 1) % 32768).alias("last"),
                       "open", ((F.col("place") % 2 == 1) | later).alias("repeats"))


_OUT = pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.binary())])


def _kept(batches):
    for batch in batches:
        out = []
        for chunk in chunks(batch.column(1), SPACED, most=CHUNK_BYTES):
            ranges = batch.column(2).slice(chunk.first, len(chunk))
            for k, spans in enumerate(ranges):
                low, high = chunk.bounds[k], chunk.bounds[k + 1]
                starts, ends = chunk.starts[low:high], chunk.ends[low:high]
                change = np.zeros(len(starts) + 1, np.int64)
                if spans.is_valid and len(spans):
                    first, last = (spans.values.field(i).to_numpy() for i in range(2))
                    np.add.at(change, np.minimum(first, len(starts)), 1)
                    np.add.at(change, np.minimum(last.astype(np.int64) + WINDOW, len(starts)), -1)
                keep = np.cumsum(change)[:-1] == 0
                words = [chunk.data[a:b] for a, b in zip(starts[keep].tolist(), ends[keep].tolist(), strict=True)]
                out.append({"n_words": len(starts), "n_removed": len(starts) - len(words), "kept": b" ".join(words)})
        result = pa.array(out, _OUT)
        yield pa.record_batch([batch.column(0), *(result.field(i) for i in range(3))],
                              names=["doc_id", "n_words", "n_removed", "kept"])


def remove_repeated_text(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed`` and ``kept`` (UTF-8 bytes) for every row.

    Words are separated by spaces and control characters 9 to 13. A word goes if any window of
    20 words over it also starts earlier: in a document with a smaller id, or sooner in the
    same one. Windows are judged on the input. ``kept`` joins the remaining words by one space.

    A null or empty text has no words. A row without id keeps all words and removes none
    elsewhere. Repeated rows are judged alike; of rows that share an id but not the text, each
    also loses what is found at the same places in the others.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    named = docs.filter(F.col("doc_id").isNotNull())
    found = _judged(named.mapInArrow(_anchor_rows, _ROWS_SQL))
    found = cut_lineage(found.filter("repeats or open"))
    span = F.struct("first", "last")
    asked = found.filter("not repeats").groupBy("doc_id").agg(
        F.collect_list(F.struct("name", "first", "last")).alias("asked"))
    # Both left joins deal out the texts in the same way, so Spark shuffles them once.
    single = _judged(docs.join(asked, "doc_id", "left").mapInArrow(_window_rows, _ROWS_SQL))
    spans = (found.filter("repeats").select("doc_id", "first", "last")
             .unionByName(single.filter("repeats").select("doc_id", "first", "last"))
             .groupBy("doc_id").agg(F.collect_list(span).alias("spans")))
    return docs.join(spans, "doc_id", "left").mapInArrow(
        _kept, "doc_id long, n_words long, n_removed long, kept binary")


def repeated_text_report(docs: DataFrame) -> DataFrame:
    """One row per document: words, words removed and a digest of the text that is left."""
    return remove_repeated_text(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
