"""The operators applied to a folder of tables: ``<folder>/documents.parquet`` and others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.llm import byte_bpe
from quarry.llm.contamination import contamination_report
from quarry.llm.licenses import license_report
from quarry.llm.near_duplicates import near_duplicate_report
from quarry.llm.personal_data import personal_data_report
from quarry.llm.quality import quality_report
from quarry.llm.repeated_text import repeated_text_report
from quarry.llm.shards import shard_report
from quarry.llm.toxicity import score_toxicity
from quarry.llm.url_filter import url_report
from quarry.llm.vector_codes import vector_code_report
from quarry.llm.web_archive import archive_report


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-identical texts that each document belongs to."""
    return near_duplicate_report(_table(spark, folder, "documents"))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document already stands earlier in the corpus."""
    return repeated_text_report(_table(spark, folder, "documents"))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in each document."""
    return contamination_report(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named or quoted in each document."""
    return license_report(_table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of each document, with the vocabulary in ``TOKENIZER_DIR``."""
    return byte_bpe.token_report(_table(spark, folder, "documents"), byte_bpe.read_ranks(byte_bpe.vocabulary_path()))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document."""
    return personal_data_report(_table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for each document, learned from ``labels``."""
    return score_toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as it reads back from a WARC archive."""
    return archive_report(_table(spark, folder, "pages"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and the verdict on each document."""
    return quality_report(_table(spark, folder, "documents"))


def page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The URL rule and verdict for each page."""
    return url_report(_table(spark, folder, "pages"))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """A short code for each embedding, and how much it loses."""
    return vector_code_report(_table(spark, folder, "embeddings"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of equal size, and the place in it, where each document is stored."""
    return shard_report(_table(spark, folder, "documents"))
