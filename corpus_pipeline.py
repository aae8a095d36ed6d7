"""Clean a folder of documents for training and tokenise what is left.

Each stage takes the session, the documents that the stage before it kept, and the folder with
the other tables. Its result is written to the shared folder and read again, so a lost executor
costs one stage at most and no stage is computed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import byte_bpe
from quarry.llm.contamination import remove_contamination
from quarry.llm.near_duplicates import drop_near_duplicates
from quarry.llm.personal_data import mask_personal_data
from quarry.llm.toxicity import drop_toxic
from quarry.session import scratch_path


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier calls toxic."""
    return drop_toxic(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-identical ones."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with passages of the benchmark."""
    return remove_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data in the texts and count their characters anew."""
    masked = mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts; ``round_trip`` tells whether the ids decode to the same bytes."""
    ranks = byte_bpe.read_ranks(byte_bpe.vocabulary_path())
    digest = F.sha2(F.coalesce(F.col("text"), F.lit("")).cast("binary"), 256)
    kept = [c for c in ("doc_id", "lang", "source") if c in docs.columns]
    coded = byte_bpe.round_trip(docs.select(*kept, "text", digest.alias("digest")), ranks)
    same = F.sha2("decoded", 256) == F.col("digest")
    return coded.select(*kept, "ids", (F.length("ids") / 4).cast("long").alias("n_tokens"), same.alias("round_trip"))


STAGES = [
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("personal_data", personal_data),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``<sf_dir>/documents.parquet`` and return the tokenised documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
