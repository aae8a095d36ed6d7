"""Toxicity scores from gradient-boosted trees over a few dense features.

Features describe how a text speaks, not what language it is in: the density of lexicon words,
lexicon words close to a second person, capitals, exclamation, disguised words and length. The
lexicon holds known insults and word beginnings that labelled toxic texts favour. Trees are
fitted on other labelled texts than the lexicon, and an isotonic curve, fitted on a third part,
turns their output into a probability.

Learning uses a bounded sample of labelled rows. Scoring covers every text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.words import SPACED, Chunk, Vocabulary, chunks, hash_spans
from quarry.session import cut_lineage

#: Common insults.
INSULTS = "clown disgusting dumb idiot loser moron pathetic scum stupid trash worthless".split()
#: Words that address someone, in English, German, French and Spanish.
YOU = "you your yours du dich dir dein ihr tu toi vous votre tú ti usted ustedes".split()
#: Labelled rows that the model may learn from.
SAMPLE = 40_000
#: Leading bytes of a word that can be a lexicon entry.
STEMS = (4, 5)
#: How much more often a stem must stand in toxic texts, in how many at least, and entries kept.
RATIO, SUPPORT, ENTRIES = 20, 4, 2_000
NEAR = 3
FEATURES = ["insults", "addressed", "capitals", "exclaimed", "disguised", "length"]


def fold(doc_id: Column) -> Column:
    """0 to 4 from the id; fold 0 is never learned from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5


def _stems(chunk: Chunk, data: np.ndarray) -> list[np.ndarray]:
    return [hash_spans(data, chunk.starts, np.minimum(chunk.ends, chunk.starts + n)) for n in STEMS]


def _lexicon(sample: DataFrame) -> list[int]:
    """Hashes of word beginnings that toxic texts favour, most telling first."""

    def stems(batches):
        for batch in batches:
            for chunk in chunks(batch.column(0), SPACED, lower=True):
                labels = batch.column(1).to_numpy()[chunk.first : chunk.first + len(chunk)]
                text = np.searchsorted(chunk.bounds, np.arange(len(chunk.starts)), side="right") - 1
                both = [np.unique(np.stack((s, text.astype(np.uint64))), axis=1) for s in
                        _stems(chunk, np.frombuffer(chunk.data, np.uint8))]
                found = np.unique(np.concatenate(both, axis=1), axis=1)
                yield pa.record_batch([pa.array(found[0].view(np.int64)), pa.array(labels[found[1].astype(int)])],
                                      names=["stem", "toxic"])

    toxic = F.col("toxic") == 1
    texts = sample.agg(F.count(F.when(toxic, 1)).alias("bad"), F.count(F.when(~toxic, 1)).alias("good")).first()
    counts = sample.select(F.col("text").cast("binary"), "toxic").mapInArrow(stems, "stem long, toxic int").groupBy("stem").agg(
        F.count(F.when(toxic, 1)).alias("bad"), F.count(F.when(~toxic, 1)).alias("good"))
    ratio = (F.col("bad") / max(texts.bad, 1)) / ((F.col("good") + 0.5) / max(texts.good, 1))
    best = counts.filter((F.col("bad") >= SUPPORT) & (ratio >= RATIO)).orderBy(F.desc("bad"), "stem").limit(ENTRIES)
    return [r.stem for r in best.select("stem").collect()]


def text_features(docs: DataFrame, lexicon: list[int]) -> DataFrame:
    """Replace the column ``text`` by the features. Texts without words have zeros."""
    column = docs.columns.index("text")
    learned = np.array(sorted(np.array(lexicon, np.int64).view(np.uint64)), np.uint64)

    def run(batches):
        insults, you = (Vocabulary([w.encode() for w in words]) for words in (INSULTS, YOU))
        kinds = np.zeros((4, 256), np.int32)
        kinds[0, 65:91] = 1
        kinds[1, [33, 63]] = 1
        kinds[2, [*range(48, 58), *b"@$*#"]] = 1
        kinds[3, [*range(65, 91), *range(97, 123)]] = 1
        for batch in batches:
            rows = []
            for chunk in chunks(batch.column(column), SPACED):
                data = np.frombuffer(chunk.data, np.uint8)
                small = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
                ends = chunk.ends - np.isin(data[chunk.ends - 1], np.frombuffer(b".,;:!?", np.uint8)) if len(chunk.ends) else chunk.ends
                words = hash_spans(small, chunk.starts, np.maximum(ends, chunk.starts))
                hit = insults.number(words) > 0
                if len(learned):
                    for stem in _stems(chunk, small):
                        at = np.minimum(np.searchsorted(learned, stem), len(learned) - 1)
                        hit |= learned[at] == stem
                said = np.concatenate(([0], np.cumsum(you.number(words) > 0)))
                place = np.arange(len(hit))
                text = np.searchsorted(chunk.bounds, place, side="right") - 1
                low = np.maximum(place - NEAR, chunk.bounds[text])
                high = np.minimum(place + NEAR + 1, chunk.bounds[text + 1])
                totals = np.concatenate((np.zeros((4, 1), np.int32), np.cumsum(kinds[:, data], axis=1, dtype=np.int32)), axis=1)
                inside = totals[:, chunk.ends] - totals[:, chunk.starts]
                disguised = (inside[2] > 0) & (inside[3] > 0)
                sums = np.stack((hit, hit & (said[high] > said[low]), inside[0], inside[1], disguised))
                sums = np.concatenate((np.zeros((5, 1)), np.cumsum(sums, axis=1)), axis=1)
                sizes = np.diff(chunk.bounds)
                rates = (sums[:, chunk.bounds[1:]] - sums[:, chunk.bounds[:-1]]) / np.maximum(sizes, 1)
                rows.append(np.concatenate((rates, [np.log1p(sizes)])))
            made = np.concatenate(rows, axis=1) if rows else np.zeros((len(FEATURES), 0))
            others = [i for i in range(batch.num_columns) if i != column]
            yield pa.record_batch([*(batch.column(i) for i in others), *map(pa.array, made)],
                                  names=[*(batch.schema.names[i] for i in others), *FEATURES])

    kept = docs.drop("text")
    return docs.mapInArrow(run, kept.withColumns({f: F.lit(0.0) for f in FEATURES}).schema)


def score_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Return ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` for every row of ``docs``.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; others are ignored). The model learns from at
    most ``sample`` of them, never from held-out rows: ids whose crc32 is divisible by 5. Each label is
    dealt evenly to the parts of the sample that the lexicon, the trees and the curve learn from. With
    fewer than two texts of a label, the score is 1 where a known or learned insult stands, else 0. Null texts count as empty. Repeated rows get equal scores.
    """
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    known = labels.filter("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    known = known.withColumn("fold", fold(F.col("doc_id"))).filter("fold > 0").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    # At most ``sample`` ids are ranked. The trees and the curve come first when a label is rare.
    rank = F.row_number().over(Window.partitionBy("toxic").orderBy(F.xxhash64("doc_id"), "doc_id"))
    known = known.withColumn("part", (rank + 2) % 4 + 1)
    learn = cut_lineage(texts.join(F.broadcast(known), "doc_id"))
    lexicon = _lexicon(learn.filter("part in (2, 3)"))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    learn = cut_lineage(vectors.transform(text_features(learn, lexicon)).select("part", "features", F.col("toxic").cast("double").alias("label")))
    parts = {r["part"]: r["kinds"] for r in learn.filter("part in (1, 4)").groupBy("part").agg(
        F.countDistinct("label").alias("kinds")).collect()}
    scored = vectors.transform(text_features(texts, lexicon))
    if parts.get(1) == parts.get(4) == 2:
        trees = GBTClassifier(maxIter=10, maxDepth=3, seed=1).fit(learn.filter("part = 4"))

        def raised(frame: DataFrame) -> DataFrame:
            return trees.transform(frame).withColumn("raw", vector_to_array("probability")[1])

        curve = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="score").fit(raised(learn.filter("part = 1")))
        scored = curve.transform(raised(scored).drop("prediction"))
        score = F.least(F.greatest(F.col("score"), F.lit(0.0)), F.lit(1.0))
    else:
        score = (F.col("insults") > 0).cast("double")
    return scored.select("doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Drop documents predicted as toxic; keep all others, rows without id, and all columns."""
    toxic = score_toxicity(docs, labels).filter("predicted = 1").select(F.col("doc_id").alias("toxic_id")).distinct()
    return docs.join(toxic, docs["doc_id"] == toxic["toxic_id"], "left_anti")
