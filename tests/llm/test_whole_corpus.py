"""The cleaning pipeline as a whole, and rules against plain loops.

All texts, labels and addresses are made up for these tests.
"""

from __future__ import annotations

import random
import re

import corpus_pipeline
from quarry.llm import contamination, licenses, personal_data, quality, toxicity, url_filter
from quarry.session import scratch_path

PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _word(number: int) -> str:
    return "".join(chr(97 + int(d)) for d in str(number))


def _labelled(count: int, every: int) -> list[tuple]:
    """Texts of random words; each of ``every`` holds an insult and is labelled toxic."""
    draw = random.Random(4)
    rows = []
    for i in range(count):
        words = [_word(draw.randrange(30000)) for _ in range(draw.randint(10, 60))]
        if i % every == 0:
            words[draw.randrange(len(words))] = "idiot"
        rows.append((i, " ".join(words), int(i % every == 0)))
    return rows


def test_pipeline_removes_and_masks_what_it_should(spark):
    rows = _labelled(600, 4)
    clean = {i for i, _, toxic in rows if not toxic}
    texts = {i: text for i, text, _ in rows}
    long = max(clean, key=lambda i: len(texts[i]))
    passage = " ".join(_word(70000 + i) for i in range(12))
    extra = [(1001, texts[1]), (1002, texts[long] + " tail"), (1003, f"{texts[3][:60]} {passage} end"),
             (1004, "Write to someone@mail.example.org about " + " ".join(map(_word, range(80000, 80030)))), (1005, None), (1006, "")]
    folder = scratch_path(spark, "test-corpus")
    docs = [(i, t, "en", "host", len(t or "")) for i, t in [*texts.items(), *extra]]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, toxic) for i, _, toxic in rows], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    # Of the two empty texts one stays, like of any other copies. The classifier may err on one text in a hundred.
    assert {1004, 1005} <= got.keys() <= clean | {1004, 1005} and len(got) >= 0.99 * len(clean)
    assert all(r.round_trip for r in got.values()) and got[1005].n_tokens == 0
    ranks = corpus_pipeline.byte_bpe.read_ranks(corpus_pipeline.byte_bpe.vocabulary_path())
    words = {n: w for w, n in ranks.items()}
    ids = got[1004].ids
    text = b"".join(words[int.from_bytes(ids[k:k + 4], "little")] for k in range(0, len(ids), 4)).decode()
    assert text.startswith("Write to [EMAIL] about iaaaa iaaab ")


def test_rare_toxic_labels_reach_trees_and_curve(spark):
    labelled = spark.createDataFrame(_labelled(400, 50), "doc_id long, text string, toxic int")
    scored = toxicity.score_toxicity(labelled.drop("toxic"), labelled.drop("text")).join(labelled, "doc_id").collect()
    assert all(r.predicted == r.toxic for r in scored)


def test_columns_of_the_caller_stay(spark):
    docs = spark.createDataFrame(_labelled(40, 4), "doc_id long, text string, toxic int")
    odd = docs.selectExpr("text", "doc_id", "1 as `a.b`", "2 as contamination", "3 as _counts", "4 as source_rate", "'s' as source")
    left = toxicity.drop_toxic(odd, docs.drop("text"))
    assert left.columns == odd.columns and 0 < left.count() <= 40
    bench = spark.createDataFrame([(1, "no such words")], "item_id long, text string")
    masked = personal_data.mask_personal_data(odd)
    assert masked.columns == odd.columns and masked.count() == 40
    clean = contamination.remove_contamination(odd, bench)
    assert clean.columns == odd.columns and {r.contamination for r in clean.collect()} == {2}
    judged = quality.judge_quality(odd)
    assert judged.filter("_counts = 3 and source_rate between 0 and 1").count() == 40
    pages = spark.createDataFrame([("http://a.com/x", 5, 6)], "url string, _best int, _block0 int")
    rules = spark.createDataFrame(url_filter.RULES, "key string, verdict string")
    found = url_filter.filter_urls(pages, rules).first()
    assert (found["_best"], found["_block0"], found["rule"]) == (5, 6, "com/")


def test_bad_sources_lose_all_their_documents(spark):
    good = " ".join(f"w{i}" for i in range(60))
    rows = [("bad", "short")] * 90 + [("bad", good)] * 10 + [("fine", good)] * 95 + [("fine", "short")] * 5 + [("new", "short"), ("new", good)]
    rows += [(f"fine{i}", good) for i in range(40)]
    judged = quality.judge_quality(spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, source string, text string"))
    kept = {r.source: r["count"] for r in judged.filter("kept").groupBy("source").count().collect()}
    assert "bad" not in kept and kept["fine"] == 95 and sum(kept.values()) in (135, 136)
    rates = {r.source: r.source_rate for r in judged.select("source", "source_rate").distinct().collect()}
    # Two documents say little: their source is drawn further towards the others than a large one.
    assert abs(rates["bad"] - 0.9) < 0.05 < 0.5 - rates["new"]


def test_url_rules_equal_a_plain_loop(spark):
    draw = random.Random(2)
    hosts = ["example.com", "www.example.com", "a.www.example.com", "notexample.com", "x.net", "net", "EXAMPLE.com", "com", "b.org", ""]
    paths = ["", "/", "/en", "/en/", "/en/a", "/EN/", "/es/", "/fr/x/", "/x/fr/", "//en/", "/en/?q=/es/", "?/en/", "#/en/", "/en#/"]
    urls = [f"{draw.choice(['http', 'ftp', ''])}://{h}{p}" for h in hosts for p in paths] + [None, "", "example.com/en/", "a://net/es/://com/"]

    def judge(url):
        _, mark, rest = (url or "").partition("://")
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host):])[0]
        host = host.lower()
        fits = []
        for rule, verdict in url_filter.RULES:
            name, _, folder = rule.partition("/")
            if (host == name or host.endswith("." + name)) and path.startswith("/" + folder):
                fits.append((len(rule), rule, verdict))
        return host, path, *(max(fits)[1:] if fits else (None, "allow"))

    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    assert {r.page_id: tuple(r)[1:] for r in url_filter.url_report(pages).collect()} == dict(enumerate(map(judge, urls)))


def test_named_licences_equal_a_plain_loop(spark):
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    draw = random.Random(6)
    words = "GNU general public license Apache CC by MIT licenses été".split()
    texts = [draw.choice([" ", "-", ", "]).join(draw.choices(words, k=draw.randrange(60))) for _ in range(80)] + [None, "", "cc by cc by", "gnu general public license"]
    want = {}
    for i, text in enumerate(texts):
        own = PLAIN.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        found = [(k, label) for k in range(len(own)) for phrase, label in phrases.items() if own[k:k + len(phrase.split())] == phrase.split()]
        places = [k for k, _ in found]
        want[i] = (len(own), len(found), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in found})))
    got = licenses.license_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: tuple(r)[1:6] for r in got.collect()} == want
