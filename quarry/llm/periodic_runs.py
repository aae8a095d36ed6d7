"""Periodic runs in text: stretches of words that repeat a pattern at least three times.

By the runs theorem (Bannai et al., 2017), each run holds a Lyndon word as long as its period,
and this is the longest Lyndon word that starts there, under the order of words or its reverse.
So the longest Lyndon words at all places, under both orders, name every run's period and one
place in it; comparing the text with itself at that distance gives the run's ends.

Those lengths come from the first phase of Baier's suffix sorting (2016), which groups suffixes
by their longest Lyndon prefix. It runs on words that stand in repeated eight-word passages; no
other word can be part of a run.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import SPACED, chunks, hash_spans, mix, runs

#: A run has at least so many words, and so many periods.
LEAST, TIMES = 24, 3
#: Each word of a run is covered by a passage of this length that the text holds twice.
PASSAGE = 8

_U = np.uint64


def lyndon_lengths(letters: list[int]) -> list[int]:
    """Length of the longest Lyndon word that starts at each place; ``letters`` are 0, 1, 2, ...

    Groups of suffixes are visited from the greatest down. A visited group's prefix is final, and
    it is appended to the prefix of the nearest place before it that is still open. Places whose
    prefix grows move to a new group right above their old one.
    """
    count = max(letters, default=-1) + 1
    group, size = list(letters), [1] * len(letters)
    places: list[list[int]] = [[] for _ in range(count)]
    for i, letter in enumerate(letters):
        places[letter].append(i)
    below, above = list(range(-1, count - 1)), list(range(1, count + 1))
    # Place i is entry i + 1; an open place is its own entry, a closed one points to the left.
    open_at = list(range(len(letters) + 1))
    now = count - 1
    while now >= 0:
        members = [i for i in places[now] if group[i] == now]
        for i in members:
            open_at[i + 1] = i
        grown: dict[int, int] = {}
        for i in members:
            at = i
            while open_at[at] != at:
                open_at[at] = at = open_at[open_at[at]]
            if at:
                grown[at - 1] = grown.get(at - 1, 0) + 1
        moved: dict[tuple[int, int], list[int]] = {}
        for i, times in grown.items():
            size[i] += times * size[members[0]]
            moved.setdefault((group[i], times), []).append(i)
        last = old = -1
        for key in sorted(moved):
            if key[0] != old:
                last = old = key[0]
            new, over = len(places), above[last]
            places.append(moved[key])
            below.append(last)
            above.append(over)
            above[last] = new
            if over < new:
                below[over] = new
            for i in moved[key]:
                group[i] = new
            last = new
        places[now] = []
        now = below[now]
    return size


def _agree(a: np.ndarray, b: np.ndarray) -> int:
    """Number of leading entries in which two arrays agree."""
    most, done, step = min(len(a), len(b)), 0, 64
    while done < most:
        differ = a[done:min(done + step, most)] != b[done:min(done + step, most)]
        if differ.any():
            return done + int(differ.argmax())
        done, step = done + step, step * 2
    return most


def stretch_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs in ``words`` (any integers), by start and period."""
    _, letters = np.unique(words, return_inverse=True)
    places, periods = [], []
    for order in (letters, letters.max(initial=0) - letters):
        period = np.array(lyndon_lengths(np.unique(order, return_inverse=True)[1].tolist()), np.int64)
        # The first such place of a run is followed by at least so many words that repeat.
        more = np.maximum(LEAST, TIMES * period) - 2 * period + 1
        at = np.flatnonzero(np.arange(len(words)) + period + more <= len(words))
        at = at[letters[at] == letters[at + period[at]]]
        names = letters.astype(_U) + _U(1)
        step, more = period[at], more[at]
        at = at[hash_spans(names, at, at + more) == hash_spans(names, at + step, at + step + more)]
        places.append(at)
        periods.append(period[at])
    place, period = np.concatenate(places), np.concatenate(periods)
    order = np.lexsort((place, period))
    found, end = [], {}
    for i, p in zip(place[order].tolist(), period[order].tolist(), strict=True):
        if i + p + max(LEAST, TIMES * p) - 2 * p + 1 <= end.get(p, 0):
            continue  # Lies in the run before.
        stop = i + p + _agree(letters[i:], letters[i + p:])
        start = i - _agree(letters[:i][::-1], letters[:i + p][::-1])
        end[p] = stop
        if stop - start >= max(LEAST, TIMES * p):
            found.append((start, stop - start, p))
    return sorted(set(found), key=lambda r: (r[0], r[2]))


def _repeated(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Which words lie in a passage of ``PASSAGE`` words that their text holds at least twice."""
    many = np.maximum(np.diff(bounds) - PASSAGE + 1, 0)
    start = np.arange(many.sum()) + np.repeat(bounds[:-1] - np.cumsum(many) + many, many)
    text = np.repeat(np.arange(len(many)), many).astype(_U)
    name = mix(hash_spans(words, start, start + PASSAGE) + text * _U(0xD6E8FEB86659FD93))
    order = np.argsort(name)
    equal = np.zeros(len(order) + 1, bool)
    equal[1:-1] = name[order[1:]] == name[order[:-1]]
    twice = start[order[equal[1:] | equal[:-1]]]
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, twice, 1)
    np.add.at(change, twice + PASSAGE, -1)
    return np.cumsum(change)[:-1] > 0


_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_OUT_SQL = "doc_id {}, runs array<struct<start:long,length:long,period:long>>, collapsed binary"


def _run_rows(batches):
    for batch in batches:
        found, kept = [], []
        for chunk in chunks(batch.column(1), SPACED):
            words = chunk.hashes()
            own: list[list[tuple[int, int, int]]] = [[] for _ in range(len(chunk))]
            keep = np.ones(len(words), bool)
            for low, high in zip(*runs(_repeated(words, chunk.bounds), chunk.bounds, LEAST), strict=True):
                text = int(np.searchsorted(chunk.bounds, low, side="right")) - 1
                for start, length, period in stretch_runs(words[low:high]):
                    own[text].append((int(low - chunk.bounds[text]) + start, length, period))
                    keep[low + start + period:low + start + length] = False
            found += [[dict(zip(("start", "length", "period"), r, strict=True)) for r in rs] for rs in own]
            kept += _joined(chunk, keep)
        yield pa.record_batch([batch.column(0), pa.array(found, pa.list_(_RUN)), pa.array(kept, pa.binary())],
                              names=["doc_id", "runs", "collapsed"])


def _joined(chunk, keep: np.ndarray) -> list[bytes]:
    """The kept words of each text, joined by one space."""
    data = np.frombuffer(chunk.data, np.uint8).copy()
    starts, ends = chunk.starts[keep], chunk.ends[keep]
    data[ends] = 0x20
    change = np.zeros(len(data) + 1, np.int8)
    change[starts] += 1
    change[ends + 1] -= 1
    out = data[np.cumsum(change[:-1], dtype=np.int8) > 0].tobytes()
    size = np.concatenate(([0], np.cumsum(ends - starts + 1)))
    at = size[np.concatenate(([0], np.cumsum(keep)))[chunk.bounds]].tolist()
    return [out[a:b - 1] if a < b else b"" for a, b in zip(at[:-1], at[1:], strict=True)]


def find_periodic_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Return ``doc_id``, ``runs`` and ``collapsed`` for every row.

    Words are separated by spaces and control characters 9 to 13. A run is a stretch of words with
    smallest period ``period``, at least ``LEAST`` words and ``TIMES`` periods long, that can't be
    extended either way; ``start`` counts words from 0. Runs are ordered by start, then period, and
    may overlap. ``collapsed`` (UTF-8) holds the words that are left when each run is cut down to
    its first period, joined by one space.

    Null and empty texts have no runs and an empty ``collapsed``. Repeated rows and null ids stay.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"))
    return docs.mapInArrow(_run_rows, _OUT_SQL.format(docs.schema["doc_id"].dataType.simpleString()))


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """One row per document: number of runs, the run with most periods, and digests of runs and text left."""
    def line(r: Column) -> Column:
        return F.concat(r["start"].cast("string"), F.lit(","), r["length"].cast("string"), F.lit(","),
                        r["period"].cast("string"), F.lit("\n"))

    # Exact comparison of fractions: a/b > c/d if a * d > c * b. Equal ones leave the earlier run.
    best = F.aggregate(
        "runs", F.get("runs", F.lit(0)),
        lambda top, r: F.when(r["length"] * top["period"] > top["length"] * r["period"], r).otherwise(top))
    return find_periodic_runs(docs).withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(F.expr("1000 * best.length div best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
