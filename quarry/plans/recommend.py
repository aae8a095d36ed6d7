"""Recommend artists that are new to a listener, learned from play counts.

A matrix factorisation (Spark's ALS with implicit preferences) describes listeners and artists by a
few numbers each; their product says how well an artist fits. The share of listeners who know the
artist is added, since few plays tell little about a listener's taste. One pair of listener and
artist in five is held out from learning, to count how many of them are found again.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.relational import top_k_per_group
from quarry.plans.music import artist_names_parse, plays_canonical
from quarry.session import cut_lineage, scratch_path

RECOMMENDED = 10
#: Artists whose factors are sent to the tasks at once (4 bytes for each of FACTORS); more take several rounds.
ARTISTS_AT_ONCE = 200_000
FACTORS, ITERATIONS, TRUST, PENALTY = 8, 8, 1.0, 1.0
#: Listeners that a task scores at once.
LISTENERS_AT_ONCE = 64


def learn_taste(known: DataFrame, path: str) -> None:
    """Learn from ``user``, ``artist``, ``plays`` and save the model in the new folder ``path``.

    Ids must fit into 32 bits. The logarithm keeps a few very long listening sessions from deciding.
    """
    als = ALS(userCol="user", itemCol="artist", ratingCol="liking", implicitPrefs=True, rank=FACTORS, maxIter=ITERATIONS,
              alpha=TRUST, regParam=PENALTY, seed=7)
    als.fit(known.select("user", "artist", F.log1p("plays").alias("liking"))).save(path)


def _best(artists: np.ndarray, factors: np.ndarray, share: np.ndarray, k: int):
    def run(batches):
        for batch in batches:
            rows = []
            for at in range(0, len(batch), LISTENERS_AT_ONCE):
                some = batch[at:at + LISTENERS_AT_ONCE]
                scores = np.stack(some["features"]).astype(np.float32) @ factors.T + share
                for user, own, score in zip(some["user"], some["known"], scores, strict=True):
                    place = np.searchsorted(artists, own)
                    place = place[(place < len(artists)) & (artists[np.minimum(place, len(artists) - 1)] == own)]
                    score[place] = -np.inf
                    first = np.argpartition(-score, min(k, len(score) - 1))[:k]
                    rows += [(user, artists[i], float(score[i])) for i in first if score[i] > -np.inf]
            yield pd.DataFrame(rows, columns=["user", "artist", "score"])

    return run


def recommend(model_path: str, known: DataFrame, k: int = RECOMMENDED) -> DataFrame:
    """``user``, ``rank``, ``artist``, ``score``: the ``k`` artists that fit each user best without being known to them."""
    model = ALSModel.load(model_path)
    listeners = known.groupBy(F.col("user").alias("id")).agg(F.collect_set("artist").alias("known")).join(model.userFactors, "id")
    listeners = cut_lineage(listeners.select(F.col("id").cast("long").alias("user"), "known", "features"))
    share = (F.count_distinct("user") / max(1, listeners.count())).alias("share")
    artists = cut_lineage(model.itemFactors.join(known.groupBy(F.col("artist").alias("id")).agg(share), "id"))
    rounds = -(-artists.count() // ARTISTS_AT_ONCE)
    found = None
    for n in range(rounds):
        some = artists.filter(F.pmod(F.xxhash64("id"), F.lit(rounds)) == n).toPandas().sort_values("id")
        if len(some):
            factors, known_to = np.stack(some["features"]).astype(np.float32), some["share"].to_numpy(np.float32)
            best = listeners.mapInPandas(_best(some["id"].to_numpy(np.int64), factors, known_to, k), "user long, artist long, score double")
            found = best if found is None else found.unionByName(best)
    if found is None:
        found = known.select("user", "artist", F.lit(0.0).alias("score")).limit(0)
    return top_k_per_group(cut_lineage(found), ["user"], [F.desc("score"), F.asc("artist")], k)


def held_out_hits(recommended: DataFrame, held_out: DataFrame) -> DataFrame:
    """One row: ``recommended`` rows, ``held_out`` pairs and ``hits``, the pairs that are in both."""
    both = recommended.select("user", "artist").join(held_out.select("user", "artist"), ["user", "artist"], "left_semi")
    return both.agg(F.count("*").alias("hits")).select(
        F.lit(recommended.count()).alias("recommended"), F.lit(held_out.count()).alias("held_out"), "hits")


def artist_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Ten new artists for each listener; the model and the hits on held-out pairs are saved beside them."""
    path = scratch_path(spark, "artist-recommendations")
    plays = cut_lineage(plays_canonical(spark, folder).groupBy("user", "artist").agg(F.sum("count").alias("plays")))
    held_out = (F.col("user") + F.col("artist")) % 5 == 0
    known = plays.filter(~held_out)
    if known.isEmpty():
        best = known.select("user", F.lit(1).alias("rank"), "artist", F.lit(0.0).alias("score"))
    else:
        learn_taste(known, f"{path}/model")
        best = cut_lineage(recommend(f"{path}/model", known))
        held_out_hits(best, plays.filter(held_out)).write.parquet(f"{path}/hits")
    names = artist_names_parse(spark, folder).groupBy(F.col("id").cast("long").alias("artist")).agg(F.min("name").alias("name"))
    return best.join(names, "artist", "left").select("user", "rank", "artist", "name", "score")
