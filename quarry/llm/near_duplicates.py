"""Classes of near-identical documents from weighted MinHash sketches.

A document is a set of five-word shingles; a shingle that stands ``c`` times weighs
``1 + ln(c)``. Similarity is weighted Jaccard: the sum of smaller weights over the sum of larger
ones. Sketches are made as in DartMinHash (Christiani, 2020): a shingle owns a region as high as
its weight, darts hit that region at places that only its hash decides, and each coordinate of
the sketch keeps its earliest dart. The work follows the shingles and darts, not their product.

Documents that share a band of sketch values are candidates; their exact similarity decides.
Large groups of copies collapse by a comparison with one leader. Of what then is still in different
classes, small bands are compared as they are. Texts of large bands are alike, but most are not alike
enough: they are compared only with texts that share one of their rarest shingles, which any two
similar texts do. So no link is lost, no task holds a whole group, and pairs are never written out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import PLAIN, chunks, hash_spans, mix
from quarry.operators.closure import connected_components
from quarry.session import cut_lineage

SHINGLE = 5
SIMILARITY = 0.8
#: At similarity 0.8, a pair shares none of 26 bands of 5 values with probability 3e-5.
BANDS, ROWS = 26, 5
#: Members of a band that are held together while it is compared.
BLOCK = 128
#: Bands with more members are compared by rare shingles; in others a member is sent to 32 blocks at most.
LARGE = 32 * BLOCK
#: Counters that tell rare shingles from frequent ones (8 bytes each, sent to every task).
COUNTERS = 1 << 20

_U = np.uint64


def shingles(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash and weight of each distinct shingle; shorter texts are one shingle."""
    sizes = np.diff(bounds)
    many = np.where(sizes > 0, np.maximum(sizes - SHINGLE + 1, 1), 0)
    text = np.repeat(np.arange(len(sizes)), many)
    start = np.arange(many.sum()) + np.repeat(bounds[:-1] - np.cumsum(many) + many, many)
    found = hash_spans(words, start, np.minimum(start + SHINGLE, bounds[text + 1]))
    order = np.lexsort((found, text))
    text, found = text[order], found[order]
    head = np.flatnonzero(np.concatenate(([True], (np.diff(text) != 0) | (found[1:] != found[:-1])))[: len(text)])
    count = np.diff(np.concatenate((head, [len(text)])))
    return text[head], found[head], 1 + np.log(count)


def dart_sketches(text: np.ndarray, element: np.ndarray, weight: np.ndarray, texts: int, size: int) -> np.ndarray:
    """Sketches, one row for each text, of weighted elements; rows without elements stay 0.

    An element's region is cut into layers of weight 1. In each layer darts arrive as a Poisson
    process whose times, coordinates and heights come from hashes; those above the weight miss.
    """
    out = np.zeros((texts, size), _U)
    total = np.bincount(text, weight, texts)
    # So many darts that on average one text in eight needs a second throw.
    until = size * (np.log(size) + 2) / np.maximum(total, 1e-9)
    layers = np.ceil(weight).astype(np.int64)
    owner = np.repeat(np.arange(len(text)), layers)
    layer = np.arange(len(owner)) - np.repeat(np.cumsum(layers) - layers, layers)
    seed = mix(element[owner] + layer.astype(_U) * _U(0xD6E8FEB86659FD93))
    height, text = weight[owner] - layer, text[owner]
    while len(text):
        slots, times, darts = [], [], []
        live, time, step = np.arange(len(text)), np.zeros(len(text)), 1
        while len(live):
            dart = mix(seed[live] + _U(step * 0xA0761D6478BD642F % 2**64))
            time = time - np.log((dart >> _U(11)).astype(float) * 2.0**-53 + 2.0**-54)
            soon = time <= until[text[live]]
            live, time, dart = live[soon], time[soon], dart[soon]
            place = mix(dart)
            hit = (place >> _U(32)).astype(float) * 2.0**-32 < height[live]
            slots.append(text[live[hit]] * size + ((place[hit] & _U(0xFFFFFFFF)) % _U(size)).astype(np.int64))
            times.append(time[hit])
            darts.append(dart[hit])
            step += 1
        slot, time, dart = (np.concatenate(x) for x in (slots, times, darts))
        order = np.lexsort((time, slot))
        slot, dart = slot[order], dart[order]
        head = np.concatenate(([True], np.diff(slot) != 0))[: len(slot)]
        out.reshape(-1)[slot[head]] = dart[head]
        filled = np.bincount(slot[head] // size, minlength=texts)
        again = filled[text] < size
        seed, height, text = seed[again], height[again], text[again]
        until = until * 2
    return out


def _sketch_rows(batches):
    for batch in batches:
        bands = []
        for chunk in chunks(batch.column(2), PLAIN, lower=True):
            text, found, weight = shingles(chunk.hashes(), chunk.bounds)
            sketch = dart_sketches(text, found, weight, len(chunk), BANDS * ROWS)
            keys = np.arange(1, BANDS + 1, dtype=_U) + np.zeros((len(chunk), 1), _U)
            for row in range(ROWS):
                keys = mix(keys * _U(3) + sketch[:, row::ROWS])
            used = np.diff(chunk.bounds) > 0
            bands += [k if u else None for k, u in zip(keys.view(np.int64), used, strict=True)]
        yield pa.record_batch([batch.column(0), batch.column(1), pa.array(bands, pa.list_(pa.int64()))],
                              names=["doc_id", "print", "bands"])


def _set_rows(batches):
    """Sorted 32-bit shingle hashes and their weights, as one binary value for each text."""
    for batch in batches:
        sets = []
        for chunk in chunks(batch.column(1), PLAIN, lower=True):
            text, found, weight = shingles(chunk.hashes(), chunk.bounds)
            short, weight = (found >> _U(32)).astype(np.uint32), weight.astype(np.float32)
            at = np.searchsorted(text, np.arange(len(chunk) + 1))
            sets += [short[a:b].tobytes() + weight[a:b].tobytes() for a, b in zip(at[:-1], at[1:], strict=True)]
        yield pa.record_batch([batch.column(0), pa.array(sets, pa.binary()), batch.column(2)], names=["id", "shingles", "bands"])


def similarity(a: bytes, b: bytes) -> float:
    """Weighted Jaccard similarity of two values made by ``_set_rows``."""
    (ka, wa), (kb, wb) = ((np.frombuffer(x[: len(x) // 2], np.uint32), np.frombuffer(x[len(x) // 2 :], np.float32))
                          for x in (a, b))
    at = np.minimum(np.searchsorted(kb, ka), max(len(kb) - 1, 0))
    same = kb[at] == ka if len(kb) else np.zeros(len(ka), bool)
    shared = float(np.minimum(wa[same], wb[at[same]]).sum(dtype=float))
    return shared / max(float(wa.sum(dtype=float)) + float(wb.sum(dtype=float)) - shared, 1e-9)


def _linked(least: float):
    def check(batches):
        for batch in batches:
            near = [similarity(a.as_py(), b.as_py()) >= least for a, b in zip(batch.column(2), batch.column(3), strict=True)]
            yield batch.select([0, 1]).filter(pa.array(near, pa.bool_()))

    return check


def _count_shingles(batches):
    """How often each counter is hit, once for each task."""
    counts = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        for value in batch.column(0):
            data = value.as_buffer()
            counts += np.bincount(np.frombuffer(data, np.uint32, data.size // 8) % COUNTERS, minlength=COUNTERS)
    hit = np.flatnonzero(counts)
    yield pa.record_batch([pa.array(hit), pa.array(counts[hit])], names=["counter", "hits"])


def _rarest(counts: np.ndarray, least: float):
    """The rarest shingles of each text, in an order that is the same for all texts.

    Let two texts weigh x >= y and be similar. Then they share a weight of at least
    ``least / (1 + least) * (x + y)``, so the weight before the first shared shingle is at most
    ``(1 - least) * x`` in the heavier text and ``(1 - least) / (1 + least) * y`` in the lighter one.
    ``light`` marks shingles within the second limit. Shingles of a single text are left out.
    """
    def run(batches):
        for batch in batches:
            names, texts, lights, sizes = [], [], [], []
            for row, value in enumerate(batch.column(1)):
                data = value.as_buffer()
                many = data.size // 8
                name, weight = np.frombuffer(data, np.uint32, many), np.frombuffer(data, np.float32, many, 4 * many).astype(float)
                hits = counts[name % COUNTERS]
                order = np.lexsort((name, hits))
                before = np.cumsum(weight[order]) - weight[order]
                total = weight.sum()
                # The small surplus makes up for rounding.
                kept = (before <= (1 - least + 1e-5) * total) & (hits[order] > 1)
                names.append(name[order][kept])
                lights.append(before[kept] <= ((1 - least) / (1 + least) + 1e-5) * total)
                texts.append(np.full(kept.sum(), row))
                sizes.append(np.full(kept.sum(), total))
            if names:
                name, text, light, size = map(np.concatenate, (names, texts, lights, sizes))
                yield pa.record_batch([pa.array(name.astype(np.int64)), batch.column(0).take(pa.array(text)), batch.column(2).take(pa.array(text)),
                                       pa.array(light), pa.array(size)], names=["band", "id", "class", "light", "size"])

    return run


def _met(rows: list[dict], band: int):
    """Function that tells which of ``rows`` from a place on must be compared with row ``i`` in this group."""
    if rows[0]["bands"] is None:
        light, size = np.array([r["light"] for r in rows]), np.array([r["size"] for r in rows])
        return lambda i, start: np.where(size[start:] < size[i], light[start:], light[i])
    # A pair is compared only in the first band that it shares.
    bands = np.array([r["bands"] for r in rows])
    place = int(np.flatnonzero(bands[0] == band)[0])
    return lambda i, start: (bands[start:] == bands[i]).argmax(axis=1) == place


def _block_links(rows: list[dict], least: float) -> list[tuple[int, int]]:
    """Links that join classes within one block, or between the two blocks, of a band or shingle."""
    band, low, high = (rows[0][k] for k in ("band", "low", "high"))
    rows = sorted(rows, key=lambda r: r["block"])
    met = _met(rows, band)
    parent = {r["class"]: r["class"] for r in rows}

    def top(c: int) -> int:
        while parent[c] != c:
            parent[c] = c = parent[parent[c]]
        return c

    found = []
    cut = sum(r["block"] == low for r in rows)
    for i, a in enumerate(rows[:cut]):
        start = i + 1 if low == high else cut
        for j in start + np.flatnonzero(met(i, start)):
            b = rows[j]
            x, y = top(a["class"]), top(b["class"])
            if x != y and similarity(a["shingles"], b["shingles"]) >= least:
                parent[x] = y
                found.append((a["id"], b["id"]))
    return found


def _blocks(least: float):
    """Compare sorted rows block by block; a block ends where band, low or high change."""

    def compare(batches):
        rows, key = [], None
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                now = (row["band"], row["low"], row["high"])
                if now != key and rows:
                    out += _block_links(rows, least)
                    rows = []
                key = now
                rows.append(row)
            yield _pairs(out)
        yield _pairs(_block_links(rows, least) if rows else [])

    return compare


def _pairs(found: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.record_batch([pa.array([p[i] for p in found], pa.int64()) for i in (0, 1)], names=["u", "v"])


def text_print(text: str):
    """Equal for equal texts; a null text counts as an empty one."""
    return F.md5(F.coalesce(F.col(text), F.lit("")).cast("binary"))


def link_classes(members: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """``(node, component)`` of all ids with a link, from ``(band, id)`` and the ids' shingles.

    First each member of a band is compared with the band's smallest id, which unites most
    groups of copies. Bands that still hold several classes are cut into blocks, and each pair
    of blocks is compared in one place; only links that unite classes leave it.
    """
    lead = members.groupBy("band").agg(F.min("id").alias("u"))
    pairs = members.join(lead, "band").filter("id <> u").select("u", F.col("id").alias("v")).distinct()
    pairs = pairs.join(sets.select(F.col("id").alias("u"), F.col("shingles").alias("a")), "u")
    pairs = pairs.join(sets.select(F.col("id").alias("v"), F.col("shingles").alias("b")), "v")
    led = cut_lineage(pairs.select("u", "v", "a", "b").mapInArrow(_linked(least), "u long, v long"))
    classes = cut_lineage(connected_components(led, "u", "v"))

    now = members.join(classes.toDF("id", "class"), "id", "left").select(
        "band", "id", F.coalesce("class", "id").alias("class"))
    now = cut_lineage(_mixed(now))
    now = now.withColumns({"light": F.lit(None).cast("boolean"), "size": F.lit(None).cast("double")})
    large = now.filter(F.col("n") > LARGE)
    groups = _compared(now, sets, least)
    if not large.isEmpty():
        texts = sets.join(large.select("id", "class").distinct(), "id").select("id", "shingles", "class")
        rare = _mixed(_rare_shingles(texts, least)).filter("lights > 0")
        # Both ways find all links; texts that are mostly near copies of each other are fewer rows as they are.
        if _copies(rare) < _copies(large):
            without_bands = sets.withColumn("bands", F.lit(None).cast("array<long>"))
            groups = _compared(now.filter(F.col("n") <= LARGE), sets, least).unionByName(_compared(rare, without_bands, least))
    met = cut_lineage(groups)
    return classes if met.isEmpty() else connected_components(led.unionByName(met), "u", "v")


def _rare_shingles(texts: DataFrame, least: float) -> DataFrame:
    """The rows of ``_rarest`` for ``texts`` (``id``, ``shingles``, ``class``), named ``band`` like other groups."""
    counts = np.zeros(COUNTERS, np.int64)
    found = texts.select("shingles").mapInArrow(_count_shingles, "counter long, hits long").groupBy("counter").agg(
        F.sum("hits").alias("hits")).toArrow()
    counts[found["counter"].to_numpy()] = found["hits"].to_numpy()
    return cut_lineage(texts.mapInArrow(_rarest(counts, least), "band long, id long, class long, light boolean, size double"))


def _copies(members: DataFrame) -> int:
    """Rows that ``_compared`` sends for ``members``."""
    return members.agg(F.sum(F.ceil(F.col("n") / BLOCK))).first()[0] or 0


def _mixed(members: DataFrame) -> DataFrame:
    """Members of groups (``band``) with several classes, with the group's size ``n``."""
    light = F.count_if("light") if "light" in members.columns else F.lit(0)
    mixed = members.groupBy("band").agg(F.count("*").alias("n"), light.alias("lights"), F.min("class").alias("a"), F.max("class").alias("b"))
    return members.join(mixed.filter("a <> b").select("band", "n", "lights"), "band")


def _compared(members: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """Links between classes in each group, which is cut into blocks; each pair of blocks meets in one place."""
    parts = F.ceil(F.col("n") / BLOCK).cast("int")
    now = members.withColumn("block", F.pmod(F.xxhash64("id"), parts).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), parts - 1)))
    now = now.select("band", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                     "block", "id", "class", "light", "size")
    rows = now.join(sets, "id").repartition("band", "low", "high").sortWithinPartitions("band", "low", "high")
    return rows.mapInArrow(_blocks(least), "u long, v long")


def near_duplicate_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                           least: float = SIMILARITY) -> DataFrame:
    """Return ``doc_id``, ``print`` (equal for equal texts), ``class_id`` and ``class_size``.

    Words are runs of ASCII letters (lower-cased), digits and non-ASCII characters. Documents
    are in one class if a chain of documents links them, each at least ``least`` similar to the
    next. ``class_id`` is the smallest id of the class, ``class_size`` its number of rows.

    Equal texts are always in one class; null counts as empty. A text without words is similar
    to equal texts only. Different texts with one id count as one document. Rows without id take
    part, but name a class only if no other row can: such a class has a null id. Every row is
    returned, repeated ones too.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), text_print(text).alias("print"),
                       F.col(text).cast("binary").alias("text"))
    sketches = cut_lineage(docs.mapInArrow(_sketch_rows, "doc_id long, print string, bands array<long>"))
    distinct = sketches.groupBy("print").agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands"))
    members = distinct.filter("id is not null").select(F.explode("bands").alias("band"), "id")
    shared = members.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1").select("band")
    members = cut_lineage(members.join(shared, "band").select("band", "id").distinct())
    asked = distinct.join(members.select("id").distinct(), "id").withColumnRenamed("print", "own")
    texts = docs.join(asked, F.col("doc_id") == F.col("id")).filter("print = own").select("id", "text", "bands")
    sets = cut_lineage(texts.mapInArrow(_set_rows, "id long, shingles binary, bands array<long>").dropDuplicates(["id"]))
    classes = link_classes(members, sets, least)
    named = distinct.select("print", "id")
    named = named.join(classes.toDF("id", "class"), "id", "left").select("print", F.coalesce("class", "id").alias("id"))
    rows = sketches.groupBy("print").agg(F.count("*").alias("rows")).join(named, "print")
    sizes = rows.groupBy("id").agg(F.sum("rows").alias("class_size"))
    named = rows.join(sizes, "id", "left")
    return sketches.select("doc_id", "print").join(
        named.select("print", F.col("id").alias("class_id"), F.coalesce("class_size", "rows").alias("class_size")), "print"
    ).select("doc_id", "print", "class_id", "class_size")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep the document with the smallest id of each class, once; all columns stay.

    Rows without id can't be told apart by it, so all of them stay.
    """
    classes = near_duplicate_classes(docs).filter("doc_id = class_id")
    kept = classes.groupBy(F.col("doc_id").alias("id")).agg(F.min("print").alias("print"), F.count("*").alias("rows"))
    # Columns are named by table here, so a column of ``docs`` may have any name.
    named = docs.alias("docs").join(kept, docs["doc_id"] == kept["id"])
    named = named.filter(text_print("docs.text") == kept["print"])
    columns = [F.col(f"docs.`{c}`") for c in docs.columns]
    once = named.filter(kept["rows"] == 1).select(columns)
    repeated = named.filter(kept["rows"] > 1).select(columns).dropDuplicates(["doc_id"])
    return once.unionByName(repeated).unionByName(docs.filter("doc_id is null"))


def near_duplicate_report(docs: DataFrame) -> DataFrame:
    """One row per document: its class, named by the smallest id in it, and the class's size."""
    return near_duplicate_classes(docs).select("doc_id", "class_id", "class_size")
