"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts, numbers and pages here are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import random
import re
from collections import Counter
from math import log

import pytest
from pyspark.sql import functions as F

from quarry.llm import byte_bpe, contamination, licenses, near_duplicates, personal_data, quality
from quarry.llm import repeated_text, toxicity, url_filter, web_archive
from quarry.session import scratch_path

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string"


def plain(text: str | None) -> list[str]:
    return PLAIN.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Few different words, so that passages repeat by chance too, with copies and odd rows."""
    draw = random.Random(5)
    words = [draw.choice(["a", "b", "été", "The", "x1", "of"]) + draw.choice(["", "n", "r"]) for _ in range(9)]
    rows = [" ".join(draw.choices(words, k=draw.randint(0, 90))) for _ in range(60)]
    fresh = [" ".join(f"w{draw.randrange(5000)}" for _ in range(draw.randint(60, 200))) for _ in range(30)]
    near = [re.sub(r"^\S+", "changed", t) for t in fresh[:12]] + [t[: len(t) // 2] for t in fresh[12:20]]
    long = fresh[0] + "\n" + fresh[1] + "\n\n" + fresh[0]
    odd = [None, "", " \n ", "word", "a " * 300, "ab ab " * 40, "!!! ???", long, "x" * 9000, long + " " + fresh[2] * 30]
    return list(enumerate(rows + fresh + near + fresh[:5] + odd))


def test_repeated_passages_equal_brute_force(spark, texts):
    seen, want = set(), {}
    for doc, text in texts:
        words = SPACED.findall(text or "")
        gone = set()
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            gone |= set(range(i, i + 20)) if window in seen else set()
            seen.add(window)
        left = " ".join(w for i, w in enumerate(words) if i not in gone)
        want[doc] = (len(words), len(gone), sha(left))
    got = repeated_text.repeated_text_report(spark.createDataFrame(texts, DOCS).repartition(5)).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == want


def test_repeated_rows_and_missing_ids_keep_their_text(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(1, text), (1, text), (None, text), (2, text)]
    got = repeated_text.repeated_text_report(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in got) == [(0, 0), (1, 0), (1, 0), (2, 30)]


def test_near_duplicate_classes_equal_brute_force(spark, texts):
    sets = {}
    for doc, text in texts:
        w = plain(text)
        shingles = Counter(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4) if w else 0))
        sets[doc] = {s: 1 + log(n) for s, n in shingles.items()}
    want = {doc: doc for doc, _ in texts}
    content = dict(texts)
    for a in want:
        for b in range(a):
            shared = sum(min(sets[a][s], sets[b][s]) for s in sets[a].keys() & sets[b].keys())
            near = shared >= 0.8 * (sum(sets[a].values()) + sum(sets[b].values()) - shared) > 0
            if (near or (content[a] or "") == (content[b] or "")) and want[a] != want[b]:
                old, new = max(want[a], want[b]), min(want[a], want[b])
                want = {d: new if c == old else c for d, c in want.items()}
    got = near_duplicates.near_duplicate_report(spark.createDataFrame(texts, DOCS)).collect()
    assert {r.doc_id: r.class_id for r in got} == want


def test_large_group_of_copies_keeps_one_document(spark):
    draw = random.Random(3)
    base = [f"w{i}" for i in range(300)]
    rows = []
    for i in range(400):
        words = list(base)
        words[draw.randrange(300)] = f"v{i % 350}"
        rows.append((i, " ".join(words), "kept"))
    rows += [(0, rows[0][1], "kept"), (None, "no id", "kept")]
    docs = spark.createDataFrame(rows, DOCS + ", _rows string")
    kept = near_duplicates.drop_near_duplicates(docs).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, r._rows) for r in kept) == [(-1, "kept"), (0, "kept")]


def test_contamination_equals_brute_force(spark, texts):
    items = [(1, texts[62][1][:120]), (2, "word"), (3, None), (4, "..."), (5, texts[3][1]), (10, "x1 x1n")]
    windows: dict[tuple, set[str]] = {}
    for item, text in items:
        w = plain(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i : i + 10]), set()).add(str(item))
    want = {}
    for doc, text in texts:
        w, hit, found = plain(text), set(), set()
        for window, names in windows.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    found |= names
        want[doc] = (len(w), len(hit), len(found), sha(",".join(sorted(found))), bool(hit))
    docs, bench = spark.createDataFrame(texts, DOCS), spark.createDataFrame(items, "item_id long, text string")
    assert {r.doc_id: tuple(r)[1:] for r in contamination.contamination_report(docs, bench).collect()} == want
    assert contamination.contamination_report(docs, bench.limit(0)).filter("contaminated").count() == 0


def test_licenses(spark):
    notice = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software"
    rows = [(1, "x GNU General Public License, Apache License cc-by"), (2, notice), (3, None), (4, "MIT MIT License"),
            (5, "general public license of the apache")]
    got = {r.doc_id: tuple(r)[1:7] for r in licenses.license_report(spark.createDataFrame(rows, DOCS)).collect()}
    assert got[1] == (9, 3, 1, 7, "apache,cc-by,gpl", "apache,cc-by,gpl")
    assert got[2][1:] == (0, None, None, "", "mit")
    assert got[3] == (0, 0, None, None, "", "")
    assert got[4] == (3, 1, 1, 1, "mit", "mit")
    assert got[5][1:] == (0, None, None, "", "")


def test_byte_bpe_equals_library_and_round_trips(spark, texts):
    tiktoken = pytest.importorskip("tiktoken")
    ranks = byte_bpe.read_ranks(byte_bpe.vocabulary_path())
    rows = texts + [(900, "it's 'twas  two\n\n  \u00bd \u4f60\u597d \U0001f600 <|endoftext|>"), (901, "\t x\u00a0 y\u3000")]
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    coded = byte_bpe.decode(byte_bpe.encode(spark.createDataFrame(rows, DOCS), ranks), ranks)
    for row in coded.collect():
        assert list(memoryview(bytes(row.ids)).cast("I")) == library.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()


def test_short_pre_tokens_are_merged_together(monkeypatch):
    ranks = byte_bpe.read_ranks(byte_bpe.vocabulary_path())
    bpe, pick = byte_bpe.ByteBPE(ranks), random.Random(3)
    words = {"".join(pick.choices("aehnst \u00e9\u4f60", k=pick.randint(1, 90))) for _ in range(2000)} | {"a" * n for n in range(1, 70)}
    one_by_one = {w: byte_bpe._packed(bpe.merge(w.encode())) for w in words}
    merge, alone = bpe.merge, []
    monkeypatch.setattr(bpe, "merge", lambda word: alone.append(len(word)) or merge(word))
    assert bpe.lookup(list(words)) == one_by_one
    assert alone and min(alone) > byte_bpe.SHORT


def test_personal_data_is_found_and_masked(spark):
    rows = [(1, "mail a.b@c.de, +1 (564) 555-4526 or 1 564 555 4526; 1.2.3.4 not 1.2.3.999"),
            (2, "card 4111 1111 1111 1111, order 4111 1111 1111 1112"), (3, None), (4, "a@b é@c.d")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], DOCS + ", personal string")
    got = {r.doc_id: r for r in personal_data.personal_data_report(docs).collect()}
    assert tuple(got[1])[1:5] == (1, 1, 0, 1)
    assert tuple(got[2])[1:5] == (0, 0, 1, 0)
    assert got[2].base_sha256 == sha("card:5:24")
    assert got[1].spans.startswith("email:5:13,ip:52:59,") and got[3].spans == got[4].spans == ""
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs.drop("personal")).collect()}
    assert masked[2] == "card [CARD], order 4111 1111 1111 1112" and masked[3] is None


def test_a_repeated_number_is_labelled_like_its_full_form(spark):
    rows = [(i, f"call +1 (555) 010-{1000 + i} now, order 1234567{i:05}") for i in range(200)]
    rows += [(900, "call +1 (555) 010-7777 or later 1 555 010 7777")]
    found = personal_data.personal_data_report(spark.createDataFrame(rows, DOCS)).filter("doc_id = 900").first()
    assert found.n_phone == 1 and found.spans == "phone:5:22,phone:32:46"


def test_all_repeats_of_a_full_number_are_labelled(spark):
    # The number is made up for this test.
    text = "Call +1 (564) 555-4526 now. " + "Or 1 564 555 4526 again. " * 60
    field = personal_data.SkipChainField([])
    field.weights[-1, 0] = 1.5
    docs = spark.createDataFrame([(1, text)], DOCS)
    assert len(personal_data.find_personal_data(docs, field=field).first().personal) == 61


def test_copies_of_a_text_do_not_fill_the_sample(spark):
    # Numbers and addresses are made up for this test.
    rows = [(i, f"Call +1 564 555 {4000 + i} or 564 555 {4000 + i}, mail a{i}@b.org" if i % 2 else f"Order {10**11 + i}") for i in range(40)]
    docs = spark.createDataFrame(rows, DOCS)
    lowest = docs.orderBy(F.xxhash64("text")).limit(1)
    copies = docs.unionByName(lowest.crossJoin(spark.range(50).select("id")).drop("id"))
    once, often = (personal_data.learn_field(d, sample=20) for d in (docs, copies))
    assert once.weights == pytest.approx(often.weights) and once.potentials == pytest.approx(often.potentials)


def test_toxicity_on_held_out_rows(spark):
    draw = random.Random(1)
    rows = []
    for i in range(1500):
        words = [f"w{draw.randrange(400)}" for _ in range(draw.randint(5, 60))]
        toxic = i % 3 == 0
        if toxic:
            words[draw.randrange(len(words))] = draw.choice(["idiot", "grobxy", "grobxu."])
        rows.append((i, " ".join(words), int(toxic)))
    labelled = spark.createDataFrame(rows, DOCS + ", toxic int")
    docs = labelled.drop("toxic").unionByName(spark.createDataFrame([(None, None), (5000, "")], DOCS))
    scored = toxicity.score_toxicity(docs, labelled.drop("text")).cache()
    held = scored.filter("held_out").join(labelled, "doc_id").select("predicted", "toxic").collect()
    assert sum(r.predicted == r.toxic for r in held) >= 0.97 * len(held)
    assert scored.filter("score between 0 and 1").count() == 1502
    assert toxicity.score_toxicity(docs, labelled.drop("text").limit(0)).count() == 1502


def test_archive_reads_back_despite_magic_in_payloads(spark):
    fake = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    rows = [(1, "http://a/é", "x" + fake + fake + "y"), (2, "u\r\nb", fake), (3, None, None), (4, "", ""),
            (5, "q", "é\n\r\n\r\n"), (6, "z", fake), (7, "z", "WARC/1.1\r\n")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: tuple(r)[1:] for r in web_archive.archive_report(pages).collect()}
    revisits = {4: 3, 6: 2}
    for page, _, html in rows:
        data = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        kind = "revisit" if page in revisits else "response"
        assert got[page] == (len(data), digest, kind, revisits.get(page))


@pytest.mark.parametrize("split", ["128m", "300b"])
def test_archive_keeps_pages_after_adjacent_magic_lines(spark, split):
    magic = "WARC/1.1\r\n"
    texts = ["first", magic * 2, "x" + magic * 3 + "y", "later", magic * 2 + "z" * 700, "last"]
    pages = spark.createDataFrame(list(enumerate(texts)), "page_id long, html string").withColumn("url", F.lit("u"))
    path = scratch_path(spark, "adjacent-magic")
    web_archive.write_warc(pages.coalesce(1), path)
    sizes = {"spark.sql.files.maxPartitionBytes": split, "spark.sql.files.openCostInBytes": "1b"}
    before = {k: spark.conf.get(k) for k in sizes}
    try:
        for k, v in sizes.items():
            spark.conf.set(k, v)
        got = web_archive.read_warc(spark, path).select("page_id", "payload").collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sorted(map(tuple, got)) == list(enumerate(texts))


def test_quality_counts_equal_brute_force(spark, texts):
    docs = spark.createDataFrame(texts, DOCS).withColumn("source", F.when(F.col("doc_id") > 9, "web"))
    got = {r.doc_id: r for r in quality.quality_report(docs).collect()}
    for doc, text in texts:
        text = text or ""
        words = SPACED.findall(text)
        count = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if count[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if SPACED.search(line)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert tuple(got[doc])[1:6] == want
        assert got[doc].base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))


def test_url_rules(spark):
    urls = ["https://WWW.example.com/en/1?q", "http://a.example.com/en/", "http://example.com/en", "x://b.net/es/?a/b",
            "http://c.net/de/", "no url", None, "http://example.com", "http://notexample.com/en/x", "http:///x/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = [(r.rule, r.verdict) for r in url_filter.url_report(pages).orderBy("page_id").collect()]
    assert got == [("www.example.com/en/", "allow"), ("example.com/en/", "block"), ("com/", "allow"), ("net/es/", "block"),
                   (None, "allow"), (None, "allow"), (None, "allow"), (None, "allow"), ("com/", "allow"), (None, "allow")]


def test_filter_cascade_is_exact_for_many_keys(spark):
    keys = spark.range(6000).select(F.concat(F.lit("k"), "id").alias("key"), (F.col("id") % 3 == 0).alias("listed"))
    cascade = url_filter.FilterCascade(keys.filter("listed"), keys)
    wrong = keys.withColumns(cascade.columns("f")).filter(cascade.holds(F.col("key"), "f") != F.col("listed"))
    assert len(cascade.levels) > 1 and wrong.count() == 0


def test_filter_cascade_ends_for_few_rules_and_many_keys(spark, monkeypatch):
    levels = []

    class Counted(url_filter.BloomFilter):
        def __init__(self, *args):
            levels.append(args)
            assert len(levels) < 12
            super().__init__(*args)

    monkeypatch.setattr(url_filter, "BloomFilter", Counted)
    keys = spark.range(100_000).select(F.concat(F.lit("k"), "id").alias("key"), (F.col("id") < 2).alias("listed"))
    cascade = url_filter.FilterCascade(keys.filter("listed"), keys)
    wrong = keys.withColumns(cascade.columns("f")).filter(cascade.holds(F.col("key"), "f") != F.col("listed"))
    assert wrong.count() == 0


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS + ", source string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    bench, labels = spark.createDataFrame([], "item_id long, text string"), spark.createDataFrame([], "doc_id long, toxic int")
    ranks = byte_bpe.read_ranks(byte_bpe.vocabulary_path())
    for frame in (near_duplicates.near_duplicate_report(docs), repeated_text.repeated_text_report(docs),
                  contamination.contamination_report(docs, bench), licenses.license_report(docs),
                  byte_bpe.token_report(docs, ranks), personal_data.personal_data_report(docs),
                  toxicity.score_toxicity(docs, labels), web_archive.archive_report(pages),
                  quality.quality_report(docs), url_filter.url_report(pages)):
        assert frame.count() == 0
