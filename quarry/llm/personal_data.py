"""Personal data in text: patterns, extended by a skip-chain conditional random field.

Patterns find what is written in full. People repeat themselves less carefully, so numbers and
addresses that no pattern accepts are labelled by a random field over all number- and mail-like
mentions of a document. A mention's shape gives a first opinion; neighbours share a potential,
and so do distant mentions with the same digits or name. Messages are passed along all of these
links until the opinions agree, so a number given once as ``+1 (564) 555-4526`` is also found as
``1 564 555 4526`` further down.

The field learns its weights from what the patterns find in a bounded sample of documents.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.columns import renamed

KINDS = ["email", "ip", "card", "phone"]
#: Different texts from which the random field learns.
SAMPLE = 20_000
#: Probability from which a mention counts as personal data; rounds of messages.
SURE, ROUNDS = 0.6, 8

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# Patterns start at the beginning of a run and take it as a whole, so long runs are read once.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_MENTION = re.compile(r"[+(]{0,2}[0-9](?:[ ().-]{0,3}[0-9])+")
_MAIL_LIKE = re.compile(r"(?<![\w.%+-])[\w.%+-]++ ?(?:@|\(at\)|\[at\]) ?[\w-]+(?:\.[\w-]+)*")


def _luhn(digits: str) -> bool:
    twice = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in twice)) % 10 == 0


def _emails(text: str) -> list[tuple[int, int]]:
    """Addresses around each ``@``: the longest name before it and a dotted domain after it."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1)
        done = at + 1
        if start < at and domain:
            done = domain.end()
            found.append((start, done))
        at = text.find("@", done)
    return found


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of mail addresses, IPv4 addresses, card and phone numbers."""
    found = [(0, *span) for span in _emails(text)]
    if _DIGIT.search(text):
        found += [(1, *m.span()) for m in _IP.finditer(text)
                  if all(len(p := part.lstrip("0")) < 3 or (len(p) == 3 and p <= "255") for part in m[0].split("."))]
        for kind, pattern, least, most in ((2, _CARD, 16, 19), (3, _PHONE, 8, 15)):
            for m in pattern.finditer(text):
                digits = re.sub("[^0-9]", "", m[0])
                if least <= len(digits) <= most and (kind == 3 or _luhn(digits)):
                    found.append((kind, *m.span()))
    return found


def mentions(text: str) -> list[tuple[int, int, int, str]]:
    """(start, end, shape, key) of what looks like a number or an address.

    ``shape`` has one bit for each of ``SHAPES`` properties; equal keys mean the same digits or
    the same name before the domain.
    """
    out = []
    if _DIGIT.search(text):
        for m in _MENTION.finditer(text):
            digits = re.sub("[^0-9]", "", m[0])
            size, dots = len(digits), m[0].count(".")
            if size < 7 and dots != 3:
                continue
            bits = [16 <= size < 20 and _luhn(digits), size < 10, 10 <= size < 16, 16 <= size < 20, size >= 20,
                    dots == 3, " " in m[0] or "-" in m[0], "(" in m[0], False]
            out.append((*m.span(), sum(b << i for i, b in enumerate(bits)), digits[-10:]))
    if "@" in text or "(at)" in text or "[at]" in text:
        for m in _MAIL_LIKE.finditer(text):
            name = re.split(r" ?(?:@|\(at\)|\[at\])", m[0], maxsplit=1)[0]
            out.append((*m.span(), 1 << 8 | ("." in m[0][len(name):]) << 5, name.lower()))
    return sorted(out)


SHAPES = 9


def _links(found: list[list[tuple[int, int, int, str]]], known: np.ndarray | None = None) -> np.ndarray:
    """(first, second, kind) for neighbouring mentions (0) and repeated ones (1) of each text.

    With ``known`` labels, the first mention of a key that a pattern accepts is linked to all others
    of this key, so what it tells reaches them in one step, however many there are.
    """
    links, base = [], 0
    for text in found:
        same: dict[str, list[int]] = {}
        for i, (*_, key) in enumerate(text, base):
            same.setdefault(key, []).append(i)
        links += [(i - 1, i, 0) for i in range(base + 1, base + len(text))]
        for places in same.values():
            links += [(a, b, 1) for a, b in pairwise(places)]
            full = None if known is None else next((i for i, m in enumerate(places) if known[m]), None)
            if full is not None:
                links += [(places[full], m, 1) for i, m in enumerate(places) if abs(i - full) > 1]
        base += len(text)
    return np.array(links, np.int64).reshape(-1, 3)


def _inputs(shapes: np.ndarray) -> np.ndarray:
    bits = (shapes[:, None] >> np.arange(SHAPES)) & 1
    return np.concatenate((bits, np.ones((len(shapes), 1), np.int64)), axis=1).astype(float)


def _known(text: str, found: list[tuple[int, int, int, str]]) -> list[int]:
    """0, or 1 + kind if a pattern's span covers most of the mention."""
    spans: list[list[tuple[int, int]]] = [[] for _ in KINDS]
    for kind, *span in pattern_spans(text):
        spans[kind].append(tuple(span))
    labels = [0] * len(found)
    for kind, own in enumerate(spans, 1):
        starts = [a for a, _ in own]
        for i, (start, end, *_) in enumerate(found):
            # A span over more than half of the mention holds its middle.
            at = bisect_right(starts, (start + end) // 2) - 1
            if at >= 0 and 2 * (min(own[at][1], end) - max(own[at][0], start)) > end - start:
                labels[i] = kind
    return labels


def _evidence(batches):
    """What the patterns say about mentions (link -1) and about pairs of linked ones."""
    for batch in batches:
        rows = []
        for value in batch.column(0):
            text = value.as_py() or ""
            found = mentions(text)
            labels = _known(text, found)
            rows += [(-1, shape, label, 0) for (_, _, shape, _), label in zip(found, labels, strict=True)]
            rows += [(kind, 0, labels[a], labels[b]) for a, b, kind in _links([found]).tolist()]
        yield pa.record_batch([pa.array([r[i] for r in rows], pa.int32()) for i in range(4)],
                              names=["link", "shape", "a", "b"])


class SkipChainField:
    """Weights of shapes, and potentials of both kinds of links, over "other" and ``KINDS``."""

    def __init__(self, evidence: list[tuple[int, int, int, int, int]]):
        size = len(KINDS) + 1
        single = np.array([e for e in evidence if e[0] < 0], np.int64).reshape(-1, 5)
        x, y, n = _inputs(single[:, 1]), np.eye(size)[single[:, 2]], single[:, 4:].astype(float)
        self.weights = np.zeros((SHAPES + 1, size))
        for _ in range(600 if len(n) else 0):
            p = np.exp(x @ self.weights)
            p /= p.sum(axis=1, keepdims=True)
            self.weights += 2 * (x.T @ ((y - p) * n) / n.sum() - 1e-3 * self.weights)
        # Repeated mentions agree unless the sample says otherwise; neighbours are neutral at first.
        counts = np.stack((np.ones((size, size)), np.ones((size, size)) + 20 * np.eye(size)))
        for link, _, a, b, many in evidence:
            if link >= 0:
                counts[link, a, b] += many
                counts[link, b, a] += many
        total = counts.sum(axis=(1, 2), keepdims=True)
        expected = counts.sum(axis=1, keepdims=True) * counts.sum(axis=2, keepdims=True) / total
        self.potentials = np.clip(np.log(counts / expected), -3, 3) * np.array([0.2, 1.0])[:, None, None]

    def label(self, shapes: np.ndarray, links: np.ndarray, fixed: np.ndarray) -> np.ndarray:
        """Probability of each label; ``fixed`` mentions keep the label that a pattern gave."""
        alone = _inputs(shapes) @ self.weights
        alone[fixed > 0] = -20
        alone[fixed > 0, fixed[fixed > 0]] = 20
        first, second, kind = np.concatenate((links, links[:, [1, 0, 2]])).T
        back = (np.arange(len(first)) + len(links)) % max(len(first), 1)
        message = np.zeros((len(first), alone.shape[1]))
        for _ in range(ROUNDS):
            belief = alone.copy()
            np.add.at(belief, second, message)
            sent = (belief[first] - message[back])[:, :, None] + self.potentials[kind]
            top = sent.max(axis=1, keepdims=True)
            message = np.log(np.exp(sent - top).sum(axis=1)) + top[:, 0]
            message -= message.max(axis=1, keepdims=True)
            message[fixed[second] > 0] = 0
        belief = alone.copy()
        np.add.at(belief, second, message)
        belief = np.exp(belief - belief.max(axis=1, keepdims=True))
        return belief / belief.sum(axis=1, keepdims=True)


def learn_field(docs: DataFrame, text: str = "text", sample: int = SAMPLE) -> SkipChainField:
    """Fit the field on at most ``sample`` different texts with a digit or an ``@``, chosen by a hash.

    Copies of a text count once.
    """
    some = docs.filter(F.col(text).rlike("[0-9@]")).select(F.xxhash64(text).alias("order")).distinct()
    last = some.orderBy("order").limit(sample).agg(F.max("order")).first()[0]
    if last is None:
        return SkipChainField([])
    chosen = docs.filter(F.col(text).rlike("[0-9@]") & (F.xxhash64(text) <= last)).select(text).distinct()
    counts = chosen.mapInArrow(_evidence, "link int, shape int, a int, b int").groupBy("link", "shape", "a", "b").count()
    return SkipChainField([tuple(r) for r in counts.collect()])


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("pattern", pa.bool_())]))
_SPANS_SQL = "array<struct<kind:string,start:bigint,end:bigint,pattern:boolean>>"


def _free(spans: list[tuple[int, int, int, bool]], found: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Those of ``found`` (ordered by start, not overlapping) that touch none of ``spans``."""
    taken = sorted((a, b) for _, a, b, _ in spans)
    starts, ends = [a for a, _ in taken], np.maximum.accumulate([b for _, b in taken] or [0]).tolist()
    return [f for f in found if not (i := bisect_right(starts, f[2] - 1)) or ends[i - 1] <= f[1]]


def _labelled(texts: list[str], field: SkipChainField) -> list[list[tuple[int, int, int, bool]]]:
    """(kind, start, end, found by a pattern) of all personal data in each text, in order."""
    spans = [[(*s, True) for s in pattern_spans(t)] for t in texts]
    found = [mentions(t) for t in texts]
    shapes = np.array([m[2] for ms in found for m in ms], np.int64)
    if len(shapes):
        fixed = np.array([x for t, ms in zip(texts, found, strict=True) for x in (_known(t, ms) if ms else [])], np.int64)
        chance = field.label(shapes, _links(found, fixed), fixed)
        best, at = chance.argmax(axis=1), 0
        for own, ms in zip(spans, found, strict=True):
            new, end = [], 0
            for i, m in enumerate(ms, at):
                if best[i] and not fixed[i] and chance[i, best[i]] >= SURE and m[0] >= end:
                    new.append((int(best[i]) - 1, m[0], end := m[1]))
            at += len(ms)
            own += [(*s, False) for s in _free(own, new)]
    return [sorted(s) for s in spans]


def find_personal_data(docs: DataFrame, text: str = "text", field: SkipChainField | None = None) -> DataFrame:
    """Add ``personal``: spans with ``kind``, ``start``, ``end`` (code points) and ``pattern``.

    Spans are ordered by kind as in ``KINDS``, then by start. Those with ``pattern`` come from
    patterns and may overlap between kinds; the others come from the random field and overlap
    nothing. Without ``field``, one is learned from ``docs``. Null and empty texts have no spans;
    an existing column ``personal`` is replaced; repeated rows stay.
    """
    field = field or learn_field(docs, text)
    docs = docs.drop("personal")
    column = docs.columns.index(text)

    def run(batches):
        for batch in batches:
            found = _labelled([v.as_py() or "" for v in batch.column(column)], field)
            rows = [[{"kind": KINDS[k], "start": a, "end": b, "pattern": p} for k, a, b, p in spans] for spans in found]
            yield batch.append_column("personal", pa.array(rows, _SPANS))

    return docs.mapInArrow(run, docs.withColumn("personal", F.lit(None).cast(_SPANS_SQL)).schema)


def mask_personal_data(docs: DataFrame, text: str = "text", field: SkipChainField | None = None) -> DataFrame:
    """Replace each span in ``text`` by its kind, as ``[EMAIL]``; overlapping spans become one.

    Spans are those of ``find_personal_data``. Null texts stay null, and all columns stay.
    """
    field = field or learn_field(docs, text)
    column, plain = docs.columns.index(text), renamed(docs, text)

    def run(batches):
        for batch in batches:
            texts = batch.column(column).to_pylist()
            out = []
            for value, spans in zip(texts, _labelled([t or "" for t in texts], field), strict=True):
                parts, end = [], 0
                for kind, start, stop, _ in sorted(spans, key=lambda s: (s[1], -s[2])):
                    if start >= end:
                        parts += [value[end:start], f"[{KINDS[kind].upper()}]"]
                    end = max(end, stop)
                out.append("".join((*parts, value[end:])) if parts else value)
            yield batch.set_column(column, text, pa.array(out, pa.string()))

    return plain.mapInArrow(run, plain.schema).toDF(*docs.columns)


def personal_data_report(docs: DataFrame) -> DataFrame:
    """One row per document: pattern counts by kind, a digest of their places, and all spans."""
    spans = F.col("personal")

    def joined(found):
        return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter(spans, lambda s: s["pattern"] & (s["kind"] == kind))).cast("long").alias(f"n_{kind}")

    return find_personal_data(docs.select("doc_id", "text")).select(
        "doc_id", *map(count, KINDS),
        F.sha2(joined(F.filter(spans, lambda s: s["pattern"])), 256).alias("base_sha256"),
        joined(spans).alias("spans"))
