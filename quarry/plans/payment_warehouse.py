"""A payment warehouse that grows load by load: a fact table and a payer table with lasting ids.

Both tables are Parquet folders that are only appended to. A load first adds the payers that it
brings, then its payments, and skips whatever is stored already. So a load that was interrupted, or
comes twice, is simply run again. One load may run at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.parse import decimal_amount, name_key, us_date
from quarry.operators.relational import broadcast_if_small, dedup_by_keys
from quarry.plans.payments import (
    _AMOUNT_SQL, _DATE_SQL, _PAYER_KEY_SQL, AMOUNT, DATE, NATURE, PAYER, PAYMENTS_VALIDATE_QUARANTINE_SQL, PHYSICIAN,
    payment_reasons, raw_payments,
)
from quarry.session import cut_lineage, scratch_path

FACTS = "record_id string, payment_date date, physician_id string, payer_id bigint, nature string, amount double"
PAYERS = "payer_id bigint, payer_key string"
#: Groups of payer keys that are numbered apart from each other, so that no task numbers all payers.
NUMBERED_APART = 1024


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table in the folder ``path``, created empty if there is none."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    return spark.read.schema(schema).parquet(path)


def number_payers(keys: DataFrame, payers: DataFrame) -> DataFrame:
    """Give each ``payer_key`` of ``keys`` that ``payers`` lacks a ``payer_id`` of its own.

    The remainder of an id by ``NUMBERED_APART`` is the hash group of its key. Within the group, numbers
    go on from the highest one stored. Null is a key like any other.
    """
    group = F.pmod(F.xxhash64("payer_key"), F.lit(NUMBERED_APART))
    unknown = keys.select("payer_key").distinct().alias("new").join(
        payers.alias("old"), F.col("new.payer_key").eqNullSafe(F.col("old.payer_key")), "left_anti")
    used = payers.groupBy((F.col("payer_id") % NUMBERED_APART).alias("group")).agg(
        F.max(F.floor(F.col("payer_id") / NUMBERED_APART)).alias("used"))
    # There is at most one row of ``used`` for each group.
    numbered = unknown.withColumn("group", group).join(F.broadcast(used), "group", "left")
    place = F.row_number().over(Window.partitionBy("group").orderBy("payer_key"))
    number = F.coalesce("used", F.lit(-1)) + place
    return numbered.select((number * NUMBERED_APART + F.col("group")).alias("payer_id"), "payer_key")


def load_payments(raw: DataFrame, path: str) -> None:
    """Add the usable lines of ``raw`` to the tables ``path/facts`` and ``path/payers``.

    A ``record_id`` is stored once, however often it comes. Stored payers keep their ids.
    """
    spark = raw.sparkSession
    usable = raw.filter(payment_reasons(raw).isNull()).select(
        "record_id", us_date(DATE).alias("payment_date"), F.col(PHYSICIAN).alias("physician_id"),
        name_key(PAYER).alias("payer_key"), F.col(NATURE).alias("nature"), decimal_amount(AMOUNT).alias("amount"))
    once = dedup_by_keys(usable, ["record_id"], F.struct(*usable.columns[1:]))
    facts, payers = _stored(spark, f"{path}/facts", FACTS), _stored(spark, f"{path}/payers", PAYERS)
    new = cut_lineage(once.alias("new").join(
        facts.select("record_id").alias("old"), F.col("new.record_id").eqNullSafe(F.col("old.record_id")), "left_anti"))
    number_payers(new, payers).write.mode("append").parquet(f"{path}/payers")
    with_payer(new, _stored(spark, f"{path}/payers", PAYERS), "payer_key").select(
        "record_id", "payment_date", "physician_id", "payer_id", "nature", "amount").write.mode("append").parquet(f"{path}/facts")


def with_payer(rows: DataFrame, payers: DataFrame, by: str) -> DataFrame:
    """Add the other column of the payer table to ``rows``, which hold ``payer_id`` or ``payer_key``."""
    known = broadcast_if_small(payers.withColumnRenamed(by, "_by"))
    return rows.join(known, F.col(by).eqNullSafe(F.col("_by"))).drop("_by")


def payments_star_load(spark: SparkSession, folder: str, second_from: str = "2023-07-01") -> DataFrame:
    """Load the usable payments in two parts, those before ``second_from`` first, and return all with their payer."""
    path = scratch_path(spark, "payment-warehouse")
    raw, early = raw_payments(spark, folder), us_date(DATE) < F.lit(second_from).cast("date")
    for part in (early, ~early):
        load_payments(raw.filter(part), path)
    facts, payers = spark.read.parquet(f"{path}/facts"), spark.read.parquet(f"{path}/payers")
    return with_payer(facts, payers, "payer_id").select(
        "record_id", "payment_date", "physician_id", "payer_id", "payer_key", "nature", "amount")


#: The stored payments (DuckDB) without the payer's id, which is free to choose.
LOADED_PAYMENTS_SQL = f"""
SELECT DISTINCT record_id, {_DATE_SQL} AS payment_date, Physician_Profile_ID AS physician_id, {_PAYER_KEY_SQL} AS payer_key,
       Nature_of_Payment_or_Transfer_of_Value AS nature, {_AMOUNT_SQL} AS amount
FROM payments WHERE record_id IN (SELECT record_id FROM ({PAYMENTS_VALIDATE_QUARANTINE_SQL}) WHERE reason IS NULL)
"""
