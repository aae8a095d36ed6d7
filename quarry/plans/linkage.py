"""Record-linkage jobs over candidate pairs of patient records.

Each pair has two record ids, nine comparison scores (text, ``?`` when missing) and the
true label ``is_match``. Jobs profile the scores, compare them between matches and
non-matches, cluster linked records into entities and learn a match classifier.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.closure import connected_components
from quarry.operators.profile import column_profile, summary_long, unpivot_metrics
from quarry.sources.files import csv_scan_typed, csv_sink, read_table

CMP = [
    "cmp_fname_c1", "cmp_fname_c2", "cmp_lname_c1", "cmp_lname_c2", "cmp_sex", "cmp_bd",
    "cmp_bm", "cmp_by", "cmp_plz",
]
PROFILED = ["id_1", "id_2", *CMP]
# Schema of the pairs CSV: typed columns, ``?`` read as null.
PAIRS_CSV_SCHEMA = "id_1 bigint, id_2 bigint, " + ", ".join(f"{c} double" for c in CMP) + ", is_match boolean"


def score(c: str) -> Column:
    """A score as a double; ``?`` (and any unreadable text) is null."""
    return F.when(F.col(c) != F.lit("?"), F.col(c).try_cast("double"))


def typed_pairs(raw: DataFrame) -> DataFrame:
    return raw.select("id_1", "id_2", *[score(c).alias(c) for c in CMP], "is_match")


def pairs(spark: SparkSession, folder: str) -> DataFrame:
    return typed_pairs(read_table(spark, folder, "match_pairs"))


def read_pairs_csv(spark: SparkSession, path: str) -> DataFrame:
    """Pairs CSV with a header, typed columns and ``?`` as the null marker."""
    return csv_scan_typed(spark, path, PAIRS_CSV_SCHEMA, null_value="?")


def profile_pairs_csv(spark: SparkSession, path: str) -> DataFrame:
    """Profile of every numeric column of a pairs CSV, in one pass over the file."""
    return column_profile(read_pairs_csv(spark, path), PROFILED)


def match_scores_profile(spark: SparkSession, folder: str) -> DataFrame:
    return column_profile(pairs(spark, folder), PROFILED)


def match_scores_profile_by_label(spark: SparkSession, folder: str) -> DataFrame:
    return column_profile(pairs(spark, folder), PROFILED, by="is_match")


def export_pairs(df: DataFrame, path: str, files: int = 10) -> None:
    """Write rows as headerless CSV spread evenly (round-robin) over exactly ``files`` files."""
    csv_sink(df.repartition(files), path, header=False, mode="overwrite")


def summarize_and_export(df: DataFrame, export_path: str, by_label_path: str) -> DataFrame:
    """Export the pairs as 10 CSV files, store the per-label profile, return the summary."""
    export_pairs(df, export_path)
    column_profile(df, PROFILED, by="is_match").write.mode("overwrite").parquet(by_label_path)
    return summary_long(df, PROFILED)


def match_scores_summary_export(spark: SparkSession, folder: str) -> DataFrame:
    from quarry.session import scratch_path

    return summarize_and_export(
        pairs(spark, folder), scratch_path(spark, "pairs-csv"), scratch_path(spark, "pairs-by-label")
    )


def match_scores_unpivot(spark: SparkSession, folder: str) -> DataFrame:
    """One (id_1, id_2, is_match, field, value) row per pair and score column."""
    long = unpivot_metrics(pairs(spark, folder), ["id_1", "id_2", "is_match"], CMP)
    return long.select("id_1", "id_2", "is_match", "field", "value")


def match_rule_confusion(spark: SparkSession, folder: str, threshold: float = 4.0) -> DataFrame:
    """Label against an additive rule (lname_c1 + plz + by + bd + bm >= threshold)."""
    p = pairs(spark, folder)
    total = sum(F.coalesce(F.col(c), F.lit(0.0)) for c in ["cmp_lname_c1", "cmp_plz", "cmp_by", "cmp_bd", "cmp_bm"])
    return p.groupBy("is_match", (total >= F.lit(threshold)).alias("predicted")).agg(
        F.count(F.lit(1)).alias("pairs")
    )


def match_feature_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Per score column: mean and count among matches and non-matches, and their difference."""
    p = pairs(spark, folder)
    m, n = F.col("is_match"), ~F.col("is_match")
    aggs = []
    for c in CMP:
        aggs += [
            F.count(F.when(m, F.col(c))).alias(f"{c}__mc"),
            F.avg(F.when(m, F.col(c))).alias(f"{c}__mm"),
            F.count(F.when(n, F.col(c))).alias(f"{c}__nc"),
            F.avg(F.when(n, F.col(c))).alias(f"{c}__nm"),
        ]
    wide = p.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("field"),
                F.col(f"{c}__mc").alias("match_count"),
                F.col(f"{c}__mm").alias("match_mean"),
                F.col(f"{c}__nc").alias("miss_count"),
                F.col(f"{c}__nm").alias("miss_mean"),
                (F.col(f"{c}__mm") - F.col(f"{c}__nm")).alias("delta"),
            )
            for c in CMP
        ]
    )
    return wide.select(F.inline(rows))


def match_entity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Records linked by matching pairs, directly or transitively, as clusters."""
    edges = read_table(spark, folder, "match_pairs").filter(F.col("is_match")).select("id_1", "id_2")
    comp = connected_components(edges, "id_1", "id_2")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("record_id"), F.col("component").alias("cluster_id"), "size"
    )


# Check SQL (DuckDB dialect) used by the test-suite.
def _score_sql(c: str) -> str:
    return f"CASE WHEN {c} <> '?' THEN TRY_CAST({c} AS DOUBLE) END"


TYPED_PAIRS_SQL = (
    "SELECT id_1, id_2, " + ", ".join(f"{_score_sql(c)} AS {c}" for c in CMP) + ", is_match FROM match_pairs"
)


def _profile_sql(where: str = "", label: str = "") -> str:
    parts = []
    for c in PROFILED:
        parts.append(
            f"SELECT {label}'{c}' AS field, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS stddev, "
            f"CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max FROM ({TYPED_PAIRS_SQL}) {where}"
        )
    return "\nUNION ALL\n".join(parts)


MATCH_SCORES_PROFILE_SQL = _profile_sql()
MATCH_SCORES_PROFILE_BY_LABEL_SQL = (
    _profile_sql("WHERE is_match", "true AS label, ")
    + "\nUNION ALL\n"
    + _profile_sql("WHERE NOT is_match", "false AS label, ")
)

MATCH_SCORES_UNPIVOT_SQL = f"""
WITH t AS ({TYPED_PAIRS_SQL})
SELECT id_1, id_2, is_match, field, value
FROM t UNPIVOT INCLUDE NULLS (value FOR field IN ({", ".join(CMP)}))
"""

MATCH_RULE_CONFUSION_SQL = f"""
SELECT is_match, (coalesce(cmp_lname_c1, 0) + coalesce(cmp_plz, 0) + coalesce(cmp_by, 0)
                  + coalesce(cmp_bd, 0) + coalesce(cmp_bm, 0)) >= 4.0 AS predicted, count(*) AS pairs
FROM ({TYPED_PAIRS_SQL}) GROUP BY 1, 2
"""

MATCH_FEATURE_DELTA_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS field, count({c}) FILTER (WHERE is_match) AS match_count,
       avg({c}) FILTER (WHERE is_match) AS match_mean,
       count({c}) FILTER (WHERE NOT is_match) AS miss_count,
       avg({c}) FILTER (WHERE NOT is_match) AS miss_mean,
       avg({c}) FILTER (WHERE is_match) - avg({c}) FILTER (WHERE NOT is_match) AS delta
FROM ({TYPED_PAIRS_SQL})"""
    for c in CMP
)

MATCH_ENTITY_CLUSTERS_SQL = """
WITH RECURSIVE e AS (
  SELECT id_1 AS a, id_2 AS b FROM match_pairs WHERE is_match
  UNION SELECT id_2, id_1 FROM match_pairs WHERE is_match),
reach(node, other) AS (
  SELECT a, a FROM e
  UNION
  SELECT r.node, e.b FROM reach r JOIN e ON e.a = r.other),
c AS (SELECT node, min(other) AS cluster_id FROM reach GROUP BY node)
SELECT node AS record_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS size FROM c
"""


def held_out_share(percent: int = 20) -> Column:
    """True for the fixed share of pairs whose hash of (id_1, id_2) falls in ``percent``%."""
    return F.pmod(F.xxhash64("id_1", "id_2"), F.lit(100)) < F.lit(percent)


def match_features(df: DataFrame) -> DataFrame:
    """Model inputs: each score with missing as 0, plus a missing-value indicator."""
    cols = []
    for c in CMP:
        cols += [F.coalesce(F.col(c), F.lit(0.0)).alias(f"{c}__v"),
                 F.col(c).isNull().cast("double").alias(f"{c}__missing")]
    return df.select("*", *cols)


def _pipeline():
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    inputs = [f"{c}__{k}" for c in CMP for k in ("v", "missing")]
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="keep"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=1e-4),
        ]
    )


def train_match_model(train: DataFrame, model_path: str):
    """Fit the classifier on labelled pairs and save it to ``model_path``."""
    labelled = match_features(train).withColumn("label", F.col("is_match").cast("double"))
    model = _pipeline().fit(labelled)
    model.write().overwrite().save(model_path)
    return model


def score_pairs(model_path: str, df: DataFrame) -> DataFrame:
    """Probability of a match for every pair, from a saved model (no retraining)."""
    from pyspark.ml import PipelineModel
    from pyspark.ml.functions import vector_to_array

    model = PipelineModel.load(model_path)
    scored = model.transform(match_features(df))
    return scored.withColumn("probability", vector_to_array("probability")[1])


def held_out_auc(scored: DataFrame) -> float | None:
    """Area under the ROC curve on held-out rows, or None when they lack a class."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    test = scored.filter("held_out").withColumn("label", F.col("is_match").cast("double"))
    classes = test.agg(F.countDistinct("label")).first()[0]
    if classes < 2:
        return None
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label")
    return evaluator.evaluate(test)


def match_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the non-held-out pairs, save the model, score every pair from the saved model."""
    from quarry.session import scratch_path

    p = pairs(spark, folder).withColumn("held_out", held_out_share())
    model_path = scratch_path(spark, "match-model")
    train_match_model(p.filter(~F.col("held_out")), model_path)
    scored = score_pairs(model_path, p).select("id_1", "id_2", "is_match", "held_out", "probability")
    report_quality(scored, f"{model_path}-quality")
    return scored


def report_quality(scored: DataFrame, path: str) -> DataFrame:
    """Write the held-out area under the ROC curve (null when a class is missing) to ``path``."""
    auc = held_out_auc(scored)
    report = scored.sparkSession.createDataFrame([("held_out_auc", auc)], "metric string, value double")
    report.write.mode("overwrite").parquet(path)
    return report
