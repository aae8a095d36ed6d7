"""Overviews of the payments that small mergeable summaries answer: closest relations, quartiles
to date, and values that the columns of the payment tables share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.parse import decimal_amount, name_key, us_date
from quarry.operators.sketches import distinct_values, most_frequent, quartiles_to_date, shared_values, summarize_days
from quarry.plans.payments import _AMOUNT_SQL, _DATE_SQL, _PAYER_KEY_SQL, AMOUNT, DATE, PAYER, PHYSICIAN, distinct_lines, raw_payments
from quarry.session import scratch_path
from quarry.sources.files import read_table

TABLES = ("payment_master", "payment_updates", "payments")


def payments_top_relations(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The closest relations between a physician and a payer, by number of payments.

    Repeated lines count once. Relations with equally many payments share a rank, and all that tie
    for the last rank are returned.
    """
    lines = raw_payments(spark, folder).select(
        "record_id", F.col(PHYSICIAN).alias("physician_id"), name_key(PAYER).alias("payer_key"), decimal_amount(AMOUNT).alias("amount"))

    def count(some: DataFrame) -> DataFrame:
        return some.distinct().groupBy("physician_id", "payer_key").agg(F.count("*").alias("rows"), F.sum("amount").alias("total"))

    found = most_frequent(lines.dropna(subset=["physician_id", "payer_key"]), ["physician_id", "payer_key"], k, count)
    return found.select("rank", "physician_id", "payer_key", F.col("rows").alias("payments"), "total")


def store_day_summaries(raw: DataFrame, path: str) -> None:
    """Add one summary of payment amounts per day of ``raw`` to the folder ``path``.

    Lines without a readable date or amount are left out, and repeated ones count once.
    """
    lines = distinct_lines(raw, DATE, AMOUNT).select(us_date(DATE).alias("day"), decimal_amount(AMOUNT).alias("amount")).dropna()
    summarize_days(lines, "day", "amount").write.mode("append").parquet(path)


def payments_amounts_to_date(spark: SparkSession, folder: str) -> DataFrame:
    """Number and approximate quartiles of the payments of each year up to each day, from stored summaries."""
    path = scratch_path(spark, "payment-days")
    store_day_summaries(raw_payments(spark, folder), path)
    return quartiles_to_date(spark.read.parquet(path), F.year("day")).withColumnRenamed("values", "payments")


def payments_column_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Roughly how many distinct values any two columns of different payment tables have in common."""
    tables = {t: read_table(spark, folder, t) for t in TABLES}
    first, *others = (distinct_values(df, f"{t}.") for t, df in tables.items())
    for sketches in others:
        first = first.unionByName(sketches)
    names = sorted((f"{t}.{c}", t) for t, df in tables.items() for c in df.columns)
    pairs = [(a, b) for i, (a, s) in enumerate(names) for b, t in names[i + 1:] if s != t]
    return shared_values(first, pairs)


# Check SQL (DuckDB dialect).
PAYMENTS_TOP_RELATIONS_SQL = f"""
WITH lines AS (
  SELECT DISTINCT record_id, Physician_Profile_ID AS physician_id, {_PAYER_KEY_SQL} AS payer_key, {_AMOUNT_SQL} AS amount
  FROM payments),
relations AS (
  SELECT physician_id, payer_key, count(*) AS payments, sum(amount) AS total
  FROM lines WHERE physician_id IS NOT NULL AND payer_key IS NOT NULL GROUP BY ALL)
SELECT CAST(rank() OVER (ORDER BY payments DESC) AS INT) AS rank, physician_id, payer_key, payments, total
FROM relations QUALIFY rank <= 100
"""

PAYMENT_DAYS_SQL = f"""
SELECT day, count(*) AS payments, list_sort(list(amount)) AS amounts
FROM (SELECT DISTINCT record_id, {_DATE_SQL} AS day, {_AMOUNT_SQL} AS amount FROM payments)
WHERE day IS NOT NULL AND amount IS NOT NULL GROUP BY day
"""
