"""Vectorised word finding and hashing for Arrow batches of text.

A batch is handled in chunks, by default of about 250 KB, so that memory follows the chunk (or
the one longest text), not the batch. In a chunk, texts are joined by a separator byte; words
never cross it. Hashes depend on the bytes of a word only, so every task names words alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 250_000
#: Longest table of powers that a worker process keeps.
KEPT_POWERS = 1 << 21

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_powers: dict[str, np.ndarray] = {}


def _byte_class(separators: list[int]) -> np.ndarray:
    table = np.ones(256, bool)
    table[separators] = False
    return table


#: Words as runs of anything but a space and the control characters 9 to 13.
SPACED = _byte_class([0x20, *range(0x09, 0x0E)])
#: Words as runs of letters, digits and everything outside ASCII.
PLAIN = _byte_class([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
#: Lower-cases A to Z and nothing else.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


@dataclass
class Chunk:
    """Some consecutive texts of a batch: word ``i`` spans bytes ``starts[i]:ends[i]`` of
    ``data``; text ``k`` (row ``first + k``) holds words ``bounds[k]`` to ``bounds[k + 1]``."""

    first: int
    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def hashes(self) -> np.ndarray:
        return hash_spans(np.frombuffer(self.data, np.uint8), self.starts, self.ends)


def release_memory() -> None:
    """Give the system back what Arrow keeps of earlier batches.

    A Python worker lives on after its task, and would hold the memory of its largest batches
    while later tasks, also of other operators, take their own.
    """
    pa.default_memory_pool().release_unused()


def chunks(texts: pa.Array, kind: np.ndarray, lower: bool = False, most: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Split a binary or string Arrow array (null: no words) into chunks with their words."""
    release_memory()
    values = texts.cast(pa.binary())
    sizes = pc.fill_null(pc.binary_length(values), 0).to_pylist()
    first = 0
    while first < len(sizes):
        last, size = first, 0
        while last < len(sizes) and (last == first or size + sizes[last] <= most):
            size += sizes[last]
            last += 1
        part = [v or b"" for v in values[first:last].to_pylist()]
        data = b"\n" + b"\n".join(part) + b"\n"
        if lower:
            data = data.translate(LOWER)
        inside = kind[np.frombuffer(data, np.uint8)]
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        at = np.cumsum([1, *(len(v) + 1 for v in part)])
        yield Chunk(first, data, edges[::2], edges[1::2], np.searchsorted(edges[::2], at))
        first = last


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> _U(27))) * _U(0x94D049BB133111EB)
    return h ^ (h >> _U(31))


def _power(name: str, base: int, n: int) -> np.ndarray:
    if name in _powers and n <= len(_powers[name]):
        return _powers[name][:n]
    steps = np.full(1 << (n - 1).bit_length() if n <= KEPT_POWERS else n, base & (2**64 - 1), _U)
    steps[0] = 1
    table = np.cumprod(steps, dtype=_U)
    if len(table) <= KEPT_POWERS:
        _powers[name] = table
    return table[:n]


_BYTES = mix(np.arange(1, 257, dtype=_U))


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of ``values[start:end]``, for bytes or 64-bit names, from one prefix sum."""
    terms = _BYTES[values] if values.dtype == np.uint8 else values
    sums = np.zeros(len(values) + 1, _U)
    np.cumsum(terms * _power("up", _BASE, len(values)), out=sums[1:])
    down = _power("down", pow(_BASE, -1, 2**64), len(values) + 1)
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(_U))


class Vocabulary:
    """Numbers a fixed set of words from 1; any other word is 0."""

    def __init__(self, words: list[bytes]):
        data = b"\n" + b"\n".join(words) + b"\n"
        at = np.cumsum([1, *(len(w) + 1 for w in words)])
        found = hash_spans(np.frombuffer(data, np.uint8), at[:-1], at[1:] - 1)
        order = np.argsort(found)
        self.sorted, self.ids = found[order], (order + 1).astype(np.int64)
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[(found >> _U(44)).astype(np.int64)] = True

    def number(self, hashes: np.ndarray) -> np.ndarray:
        out = np.zeros(len(hashes), np.int64)
        if len(self.sorted):
            near = np.flatnonzero(self.maybe[(hashes >> _U(44)).astype(np.int64)])
            at = np.minimum(np.searchsorted(self.sorted, hashes[near]), len(self.sorted) - 1)
            out[near] = np.where(self.sorted[at] == hashes[near], self.ids[at], 0)
        return out


def runs(inside: np.ndarray, bounds: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of runs of true values, at least ``least`` long, that cross no bound."""
    cut = np.zeros(len(inside) + 1, bool)
    cut[bounds] = True
    before = np.concatenate(([False], inside))
    after = np.concatenate((inside, [False]))
    starts = np.flatnonzero(after & (~before | cut))
    ends = np.flatnonzero(before & (~after | cut))
    long = ends - starts >= least
    return starts[long], ends[long]
