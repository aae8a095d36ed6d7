"""Byte-level BPE encoding and decoding with a given vocabulary of ranks.

A text is split into pre-tokens by a pattern. Most pre-tokens are vocabulary entries and are
resolved as a whole through a minimal perfect hash: one slot for each entry, no empty ones, and a
comparison that rejects strangers. The others are merged from single bytes, always the pair of
lowest rank, until no pair is left: short ones many at a time, as rows of a matrix, and each long
one by itself, with its parts in a linked list and its pairs in a heap.

Token ids are kept as packed little-endian 32-bit integers.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import hash_spans, mix, release_memory

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: Pre-tokens whose ids a Python worker remembers, from one task to the next.
REMEMBERED = 150_000
#: Characters of text whose pre-tokens are looked up together.
GROUP_CHARS = 1_000_000
#: Longest pre-token, in bytes, that is merged together with others.
SHORT = 64

_NONE = 1 << 62

_U = np.uint64


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file: one base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _hashed(keys: list[bytes]) -> np.ndarray:
    ends = np.cumsum([len(k) for k in keys], dtype=np.int64)
    return hash_spans(np.frombuffer(b"".join(keys), np.uint8), np.concatenate(([0], ends[:-1])), ends)


class PerfectHash:
    """Minimal perfect hash: keys fall into buckets, and each bucket has a shift that sends its
    keys to free slots. Buckets with one key hold the slot itself."""

    def __init__(self, keys: list[bytes]):
        found = _hashed(keys)
        self.size, buckets = len(keys), len(keys)
        self.shift = np.zeros(buckets, np.int64)
        self.key = np.zeros(len(keys), np.int64)
        bucket = (found % _U(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        groups = np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1)
        free = np.ones(len(keys), bool)
        for group in sorted(groups, key=len, reverse=True):
            if len(group) == 1:
                break
            shift = 0
            while True:
                slots = self._slots(found[group], np.full(1, shift))
                if free[slots].all() and len(set(slots.tolist())) == len(slots):
                    break
                shift += 1
            self.shift[bucket[group[0]]] = shift
            free[slots], self.key[slots] = False, group
        left = iter(np.flatnonzero(free))
        for group in groups:
            if len(group) == 1:
                slot = next(left)
                self.shift[bucket[group[0]]], self.key[slot] = -slot - 1, group[0]

    def _slots(self, found: np.ndarray, shift: np.ndarray) -> np.ndarray:
        return (mix(found + shift.astype(_U) * _U(0xD1B54A32D192ED03)) % _U(self.size)).astype(np.int64)

    def find(self, keys: list[bytes]) -> list[int]:
        """The only vocabulary entry that each key can be."""
        found = _hashed(keys)
        shift = self.shift[(found % _U(len(self.shift))).astype(np.int64)]
        slots = np.where(shift < 0, -shift - 1, self._slots(found, np.maximum(shift, 0)))
        return self.key[slots].tolist()


def _packed(ids: tuple[int, ...]) -> bytes:
    return b"".join(i.to_bytes(4, "little") for i in ids)


class ByteBPE:
    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.tokens = ranks, list(ranks)
        self.ids = [_packed((rank,)) for rank in ranks.values()]
        self.whole = PerfectHash(self.tokens)
        self.single = np.array([ranks[bytes([b])] for b in range(256)])
        # Every pair of entries that makes up a third; the last one is no pair, and ends each search.
        pairs = {
            ranks[token[:i]] << 32 | ranks[token[i:]]: rank
            for token, rank in ranks.items() for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks
        }
        self.pairs = np.array([*sorted(pairs), _NONE])
        self.joined = np.array([*(pairs[p] for p in sorted(pairs)), _NONE])
        self.double = self._join(self.single[:, None], self.single)

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of the entries that pairs of ids make up, or ``_NONE``. An id of -1 is no entry."""
        pair = left << 32 | right
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.joined[at], _NONE)

    def merge_short(self, words: list[bytes], width: int) -> list[bytes]:
        """Packed ids of pre-tokens of at most ``width`` bytes, merged as in ``merge``."""
        columns = np.arange(width + 1)
        data = np.frombuffer(b"".join(w.ljust(width + 1, b"\0") for w in words), np.uint8).reshape(-1, width + 1)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ids = np.where(columns < sizes[:, None], self.single[data], -1)
        done, left = ids.copy(), np.arange(len(words))
        ranks = np.full(ids.shape, _NONE)
        ranks[:, :-1] = np.where(ids[:, 1:] >= 0, self.double[data[:, :-1], data[:, 1:]], _NONE)
        while len(left):
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(left)), at]
            more = best < _NONE
            done[left[~more]] = ids[~more]
            left, ids, ranks, at, best = left[more], ids[more], ranks[more], at[more], best[more]
            # The joined pair takes its first part's column, and what follows moves up by one.
            source = np.minimum(columns + (columns > at[:, None]), width)
            ids, ranks = np.take_along_axis(ids, source, 1), np.take_along_axis(ranks, source, 1)
            row = np.arange(len(left))
            ids[row, at] = best
            ranks[row, at] = self._join(best, ids[row, at + 1])
            row, at, best = row[at > 0], at[at > 0], best[at > 0]
            ranks[row, at - 1] = self._join(ids[row, at - 1], best)
        packed = done[done >= 0].astype("<u4").tobytes()
        ends = (4 * np.cumsum((done >= 0).sum(axis=1))).tolist()
        return [packed[start:end] for start, end in zip([0, *ends], ends, strict=False)]

    def merge(self, word: bytes) -> tuple[int, ...]:
        """Ids of one pre-token: join the pair of lowest rank, leftmost first, while there is one."""
        ranks, size = self.ranks, len(word)
        after, before = list(range(1, size + 2)), list(range(-1, size))
        heap = [(ranks[word[i : i + 2]], i, i + 2) for i in range(size - 1) if word[i : i + 2] in ranks]
        heapify(heap)
        while heap:
            _, start, end = heappop(heap)
            middle = after[start]
            if middle >= size or middle < 0 or after[middle] != end:
                continue
            after[start], after[middle] = end, -1
            if end < size:
                before[end] = start
                if (rank := ranks.get(word[start : after[end]])) is not None:
                    heappush(heap, (rank, start, after[end]))
            if (left := before[start]) >= 0 and (rank := ranks.get(word[left:end])) is not None:
                heappush(heap, (rank, left, end))
        out, at = [], 0
        while at < size:
            out.append(ranks[word[at : after[at]]])
            at = after[at]
        return tuple(out)

    def lookup(self, words: list[str]) -> dict[str, bytes]:
        """Packed ids of distinct pre-tokens."""
        keys = [w.encode() for w in words]
        found, short = {}, {}
        for word, key, place in zip(words, keys, self.whole.find(keys) if keys else (), strict=True):
            if self.tokens[place] == key:
                found[word] = self.ids[place]
            elif len(key) > SHORT:
                found[word] = _packed(self.merge(key))
            else:
                short.setdefault(1 << (len(key) - 1).bit_length(), {})[word] = key
        for width, group in short.items():
            found.update(zip(group, self.merge_short(list(group.values()), width), strict=True))
        return found


class _Found(dict):
    """Pre-tokens of some texts, before those that the worker remembers."""

    def __init__(self, found: dict, known: dict):
        super().__init__(found)
        self.known = known

    def __missing__(self, word: str) -> bytes:
        return self.known[word]


def _grouped(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in order (null: empty), in lists of about ``GROUP_CHARS`` characters or one longer text."""
    group, size = [], 0
    for value in texts:
        text = value.as_py() or ""
        if group and size + len(text) > GROUP_CHARS:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    yield group


def _encoder(docs: DataFrame, ranks: dict[bytes, int], text: str, out: str, pattern: str):
    """A function that appends the token ids ``out`` to Arrow batches of ``docs``."""
    bpe, split = ByteBPE(ranks), regex.compile(pattern)
    column = docs.columns.index(text)
    # A broadcast value lives as long as a worker process, so its tasks can share what they find.
    memory = docs.sparkSession.sparkContext.broadcast({})

    def run(batches):
        known: dict[str, bytes] = memory.value
        for batch in batches:
            release_memory()
            packed = []
            for texts in _grouped(batch.column(column)):
                split_texts = [split.findall(text) for text in texts]
                ids = known
                if new := set().union(*split_texts).difference(known):
                    found = bpe.lookup(list(new))
                    if len(known) < REMEMBERED:
                        known.update(found)
                    else:
                        ids = _Found(found, known)
                packed += [b"".join(map(ids.__getitem__, words)) for words in split_texts]
            yield batch.append_column(out, pa.array(packed, pa.binary()))

    return run


def _decoder(column: int, ranks: dict[bytes, int], out: str):
    """A function that appends the bytes ``out`` that the ids in ``column`` stand for."""
    size = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, rank in ranks.items():
        size[rank] = len(token)
    data = np.frombuffer(b"".join(sorted(ranks, key=ranks.__getitem__)), np.uint8)
    start = np.cumsum(size) - size

    def text(value: pa.Scalar) -> bytes:
        ids = np.frombuffer(value.as_py() or b"", "<u4")
        if len(ids) and (ids.max() >= len(size) or not size[ids].all()):
            raise KeyError("token id outside the vocabulary")
        many = size[ids]
        # Each byte's place in the vocabulary: where its token starts there, and how far the byte is into the token.
        return data[np.repeat(start[ids] - np.cumsum(many) + many, many) + np.arange(many.sum())].tobytes()

    def run(batches):
        for batch in batches:
            yield batch.append_column(out, pa.array(map(text, batch.column(column)), pa.binary()))

    return run


def encode(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", out: str = "ids",
           pattern: str = PATTERN) -> DataFrame:
    """Add ``out``: the text's token ids, packed as little-endian unsigned 32-bit integers.

    No special tokens are recognised. Null and empty texts have no tokens. An existing column
    ``out`` is replaced. ``ranks`` must hold all 256 single bytes.
    """
    docs = docs.drop(out)
    return docs.mapInArrow(_encoder(docs, ranks, text, out, pattern), docs.withColumn(out, F.lit(None).cast("binary")).schema)


def decode(docs: DataFrame, ranks: dict[bytes, int], ids: str = "ids", out: str = "decoded") -> DataFrame:
    """Add ``out``: the bytes that packed token ids stand for. Null ids give no bytes.

    An existing column ``out`` is replaced; an id outside the vocabulary raises ``KeyError``.
    """
    docs = docs.drop(out)
    return docs.mapInArrow(_decoder(docs.columns.index(ids), ranks, out), docs.withColumn(out, F.lit(None).cast("binary")).schema)


def round_trip(docs: DataFrame, ranks: dict[bytes, int], text: str = "text") -> DataFrame:
    """Replace ``text`` by ``ids``, its token ids, and ``decoded``, the bytes that they decode to.

    Same as ``encode`` and then ``decode``, but with one Python process for each task, not two.
    Existing columns ``ids`` and ``decoded`` are replaced.
    """
    docs = docs.drop("ids", "decoded")
    encoded = _encoder(docs, ranks, text, "ids", PATTERN)
    decoded = _decoder(len(docs.columns), ranks, "decoded")
    column = docs.columns.index(text)

    def run(batches):
        for batch in decoded(encoded(batches)):
            yield batch.remove_column(column)

    added = {name: F.lit(None).cast("binary") for name in ("ids", "decoded")}
    return docs.mapInArrow(run, docs.drop(text).withColumns(added).schema)


def vocabulary_path(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def token_report(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """One row per document: number of tokens, and digests of the ids and of the decoded bytes."""
    return round_trip(docs.select("doc_id", "text"), ranks).select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
