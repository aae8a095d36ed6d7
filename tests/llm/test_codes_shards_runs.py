"""Vector codes, shards and periodic runs against brute force.

All texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import struct
import zlib

import pytest

from quarry.llm.periodic_runs import lyndon_lengths, periodic_run_report
from quarry.llm.shards import document_size, read_shards, shard_report, write_shards
from quarry.llm.vector_codes import decode_vectors, encode_vectors, learn_codebooks, vector_code_report
from quarry.session import scratch_path

VECTORS = "vec_id long, embedding array<float>, label int, code string, whole string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def expected_codes(rows: list[tuple]) -> dict[int, tuple]:
    """The codes by their definition, one vector and one part at a time."""
    kept = {r[0]: ([math.floor(4096 * x) for x in r[1]], r[2]) for r in rows
            if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])}
    width = len(next(iter(kept.values()))[0]) // 8
    books = [[kept[i][0][p * width:][:width] for i in sorted(kept)[:16]] for p in range(8)]

    def nearest(part: list[int], book: list[list[int]]) -> tuple[int, int]:
        return min((sum((a - b) ** 2 for a, b in zip(part, entry, strict=True)), e) for e, entry in enumerate(book))

    for _ in range(6):
        for p, book in enumerate(books):
            members: dict[int, list[list[int]]] = {}
            for v, _ in kept.values():
                part = v[p * width:][:width]
                members.setdefault(nearest(part, book)[1], []).append(part)
            books[p] = [[sum(x) // len(members[e]) for x in zip(*members[e], strict=True)] if e in members else entry
                        for e, entry in enumerate(book)]
    found = {i: [nearest(v[p * width:][:width], books[p]) for p in range(8)] for i, (v, _) in kept.items()}
    errors: dict[int | None, int] = {}
    for i, near in found.items():
        errors[kept[i][1]] = errors.get(kept[i][1], 0) + sum(d for d, _ in near)
    digest = sha(",".join(str(x) for book in books for entry in book for x in entry))
    return {i: ("".join(f"{e:02x}" for _, e in near), sum(d for d, _ in near), errors[kept[i][1]], digest)
            for i, near in found.items()}


@pytest.mark.parametrize("count", [5, 400])
def test_vector_codes_equal_their_definition(spark, count):
    draw = random.Random(count)
    rows = [(i, [draw.choice([draw.uniform(-1, 1), 0.25, -0.5]) for _ in range(16)], draw.choice([1, 2, None]), "x", None)
            for i in range(count)]
    rows = [(i, [struct_float(x) for x in v], *rest) for i, v, *rest in rows]
    # Many copies of one vector, and vectors that can't be used.
    rows += [(1000 + i, rows[2][1], 1, "x", None) for i in range(50)]
    rows += [(-5, None, 1, "x", None), (-4, [None] + [0.0] * 15, 1, "x", None), (-3, [math.inf] * 16, 2, "x", None),
             (-2, [math.nan] * 16, None, "x", None)]
    got = vector_code_report(spark.createDataFrame(rows, VECTORS).repartition(5)).collect()
    assert {r.vec_id: tuple(r)[1:] for r in got} == expected_codes(rows)


def struct_float(x: float) -> float:
    """Rounded as a 32-bit float."""
    return struct.unpack("f", struct.pack("f", x))[0]


def test_codes_decode_to_near_vectors_and_odd_tables_work(spark):
    rows = [(i, [i % 4 / 4.0] * 10, 0, "x", None) for i in range(40)] + [(None, [0.5] * 10, None, "y", "z"), (7, [1.0], 0, "", "")]
    table = spark.createDataFrame(rows, VECTORS)
    books = learn_codebooks(table)
    decoded = decode_vectors(encode_vectors(table, books), books).collect()
    assert len(decoded) == 41
    assert all(r.error == 0 and r.decoded == [(0.5 if r.vec_id is None else r.vec_id % 4 / 4.0)] * 10 for r in decoded)
    assert vector_code_report(table.limit(0)).collect() == []
    assert vector_code_report(table.filter("label is null")).count() == 1


DOCS = "doc_id long, text string, shard string, slot int, size int"


@pytest.fixture(scope="module")
def copies() -> list[tuple]:
    """A third of all documents are copies of one text; one text is much longer than the others."""
    draw = random.Random(3)
    rows = [(i, "copy of one text " * 4 if i % 3 == 0 else "ü" * draw.randrange(120), "s", 1, 2) for i in range(3000)]
    return rows + [(-1, None, None, None, None), (-2, "", None, None, None), (-3, "long " * 900, None, None, None)]


@pytest.mark.parametrize("piece_bytes", [1 << 30, 2000])
def test_shards_hold_all_documents_in_equal_size(spark, copies, piece_bytes):
    path = scratch_path(spark, "test-shards")
    write_shards(spark.createDataFrame(copies, DOCS).repartition(4), path, shards=7, piece_bytes=piece_bytes)
    got = read_shards(spark, path, "doc_id long, text string, size int").withColumn("bytes", document_size()).collect()
    assert sorted((r.doc_id, r.text, r["size"]) for r in got if r.text) == sorted((r[0], r[1], r[4]) for r in copies if r[1])
    assert len(got) == len(copies)
    sizes = [sum(r.bytes for r in got if r.shard == s) for s in range(7)]
    assert max(sizes) - min(sizes) <= 2 * 4508 and sorted(sizes)[-2] - min(sizes) <= 4508 + 400
    for s in range(7):
        assert sorted(r.slot for r in got if r.shard == s) == list(range(sum(r.shard == s for r in got)))


def test_shard_report_describes_texts(spark, copies):
    got = {r.doc_id: r for r in shard_report(spark.createDataFrame(copies, DOCS)).collect()}
    assert len(got) == len(copies)
    for doc, text, *_ in copies:
        data = (text or "").encode()
        assert (got[doc]["size"], got[doc].text_crc32, got[doc].law) == (len(data) + 8, zlib.crc32(data), "bytes")
    assert shard_report(spark.createDataFrame([], DOCS)).collect() == []
    same = shard_report(spark.createDataFrame([(1, "a", "", 1, 1)] * 30 + [(None, None, "", 1, 1)] * 2, DOCS)).collect()
    assert sorted(r["size"] for r in same) == [8] * 2 + [9] * 30


def is_lyndon(word: list[int]) -> bool:
    return all(word < word[i:] for i in range(1, len(word)))


def test_longest_lyndon_words():
    draw = random.Random(1)
    for _ in range(300):
        letters = [draw.randrange(3) for _ in range(draw.randint(1, 12))]
        letters = [sorted(set(letters)).index(x) for x in letters]
        want = [max(k for k in range(1, len(letters) - i + 1) if is_lyndon(letters[i:i + k])) for i in range(len(letters))]
        assert lyndon_lengths(letters) == want


def expected_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(24, 3 * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def test_periodic_runs_equal_brute_force(spark):
    draw = random.Random(2)
    rows = [(-1, None), (-2, ""), (-3, " \n "), (-4, "é " * 23), (-5, "é " * 24), (-6, "long " * 50_000), (-7, "x" * 20_000)]
    for i in range(400):
        words: list[str] = []
        while len(words) < draw.randint(10, 300):
            pattern = [draw.choice("abcdefgh"[: draw.choice([1, 2, 3, 8])]) for _ in range(draw.randint(1, 15))]
            words += (pattern * draw.randint(1, 9))[: draw.randint(1, 90)]
        rows.append((i, draw.choice([" ", "\n", " \t "]).join(words)))
    rows += [(None, rows[9][1]), rows[10]]
    want = []
    for doc, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        found = expected_runs(words) if doc != -6 else [(0, 50_000, 1)]
        best = max(found, key=lambda r: (r[1] * 10**12 // r[2], -r[0], -r[2]), default=(None, None, None))
        gone = {w for s, n, p in found for w in range(s + p, s + n)}
        want.append((doc, len(found), *best, best[0] if best[0] is None else 1000 * best[1] // best[2],
                     sha("".join(f"{s},{n},{p}\n" for s, n, p in found)),
                     sha(" ".join(w for i, w in enumerate(words) if i not in gone))))
    table = spark.createDataFrame([(*r, 1, "z") for r in rows], "doc_id long, text string, runs int, best string")
    got = [tuple(r) for r in periodic_run_report(table.repartition(5)).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert sum(r[1] > 1 for r in want) > 50
