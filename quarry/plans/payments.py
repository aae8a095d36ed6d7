"""Payment report jobs over the raw payment lines.

The raw table keeps the CSV header names and every value as text. The typed record renames
the columns and reads the amount as a number (strictly: an optional minus, digits and an
optional point with digits; anything else is null). Reports either count every line or,
where stated, first remove exact repeated lines (copies share ``record_id``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from quarry.functions.parse import decimal_amount, is_blank, name_key, us_date
from quarry.operators import relational as rel
from quarry.operators.layout import salted_repartition, size_based_salt, uniform_from_hash
from quarry.operators.nested import composite_id
from quarry.sources.files import (
    EXACT_CSV,
    csv_scan,
    csv_sink,
    open_writers,
    parquet_sink,
    partitioned_sink,
    read_table,
    spread,
)

PHYSICIAN = "Physician_Profile_ID"
DATE = "Date_of_Payment"
PAYER = "Applicable_Manufacturer_or_Applicable_GPO_Making_Payment_Name"
AMOUNT = "Total_Amount_of_Payment_USDollars"
SPECIALTY = "Physician_Specialty"
NATURE = "Nature_of_Payment_or_Transfer_of_Value"
COUNTRY = "Recipient_Country"

# The typed payment record, in export order.
PAYMENT_RECORD = StructType(
    [
        StructField("physician_id", StringType()),
        StructField("date_payment", StringType()),
        StructField("record_id", StringType()),
        StructField("payer", StringType()),
        StructField("amount", DoubleType()),
        StructField("Physician_Specialty", StringType()),
        StructField("Nature_of_payment", StringType()),
    ]
)

TYPED_VIEW = "payments_typed"


def raw_payments(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "payments")


def distinct_lines(raw: DataFrame, *columns: str) -> DataFrame:
    """Remove exact repeated lines, keeping only ``columns`` (plus ``record_id``).

    Copies share ``record_id`` and every other value, so distinct (record_id, columns)
    rows are exactly the distinct lines. Grouping on the projected columns runs as a
    hash aggregate with map-side dedup and shuffles only the columns the report needs.
    """
    keep = ["record_id", *[c for c in columns if c != "record_id"]]
    return raw.select(*keep).distinct()


def typed_payments(raw: DataFrame) -> DataFrame:
    """Rename the raw header to the typed record and read the amount; text is unchanged."""
    renamed = raw.select(
        F.col(PHYSICIAN).alias("physician_id"),
        F.col(DATE).alias("date_payment"),
        F.col("record_id"),
        F.col(PAYER).alias("payer"),
        decimal_amount(AMOUNT).alias("amount"),
        F.col(SPECIALTY).alias("physician_specialty"),
        F.col(NATURE).alias("nature_of_payment"),
    )
    return rel.conform_schema(renamed, PAYMENT_RECORD)


def export_typed_payments(
    spark: SparkSession, csv_path: str, out_path: str, null_value: str | None = None
) -> DataFrame:
    """Read payment CSV (header, all text), bind it to the typed record, register it as the
    ``payments_typed`` view for the SQL reports, and write it as CSV with a header,
    overwriting ``out_path``. Returns the exported rows read back. ``null_value`` is the
    feed's null marker, used for reading and writing."""
    typed = typed_payments(csv_scan(spark, csv_path, null_value))
    typed.createOrReplaceTempView(TYPED_VIEW)
    csv_sink(typed, out_path, header=True, mode="overwrite", null_value=null_value)
    reader = spark.read.schema(PAYMENT_RECORD).option("header", True)
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    return reader.csv(out_path)


def reported_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Register the typed payments as the view that the ranked reports query, and return it."""
    payments_typed(spark, folder).createOrReplaceTempView(TYPED_VIEW)
    return spark.table(TYPED_VIEW)


def top_natures_by_count_sql(spark: SparkSession, view: str = TYPED_VIEW, k: int = 5) -> DataFrame:
    """The ``k`` natures with the most lines, as SQL over the registered typed view."""
    return spark.sql(
        f"""
        SELECT Nature_of_payment, count(*) AS count
        FROM {view}
        GROUP BY Nature_of_payment
        ORDER BY count DESC, Nature_of_payment ASC NULLS FIRST
        LIMIT {int(k)}
        """
    )


def append_and_count(
    spark: SparkSession, csv_path: str, parquet_folder: str, null_value: str | None = None
) -> DataFrame:
    """Append payment CSV lines (all text) to a Parquet folder, then count what it holds."""
    parquet_sink(csv_scan(spark, csv_path, null_value), parquet_folder, mode="append")
    return spark.read.parquet(parquet_folder).agg(F.count(F.lit(1)).alias("rows"))


def payments_typed(spark: SparkSession, folder: str) -> DataFrame:
    return typed_payments(raw_payments(spark, folder))


def payments_over_1000_by_nature(spark: SparkSession, folder: str) -> DataFrame:
    """Lines with an amount strictly above 1000 per nature, largest count first."""
    typed = reported_payments(spark, folder)
    return rel.count_over_threshold(typed, "Nature_of_payment", "amount", 1000)


def payments_top_nature_by_count(spark: SparkSession, folder: str) -> DataFrame:
    """The five natures with the most lines (null nature included)."""
    reported_payments(spark, folder)
    return top_natures_by_count_sql(spark)


def payments_top_nature_by_total(spark: SparkSession, folder: str) -> DataFrame:
    """The five natures with the largest total amount (null nature included)."""
    return rel.top_by_total(reported_payments(spark, folder), "Nature_of_payment", "amount", 5)


def payments_top_specialty_by_total(spark: SparkSession, folder: str) -> DataFrame:
    """The five specialties with the largest total amount, lines without one removed."""
    return rel.top_by_total(
        reported_payments(spark, folder), "Physician_Specialty", "amount", 5, known_only=True
    )


def payer_payment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per payer name exactly as delivered (null payer is a group)."""
    raw = raw_payments(spark, folder)
    return rel.group_count(raw, [F.col(PAYER).alias("payer")])


def payer_normalized_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Line count and total amount per folded payer name, after removing repeated lines."""
    lines = distinct_lines(raw_payments(spark, folder), PAYER, AMOUNT)
    return lines.groupBy(name_key(PAYER).alias("payer_key")).agg(
        F.count(F.lit(1)).alias("payments"), F.sum(decimal_amount(AMOUNT)).alias("total")
    )


def payer_physician_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct physicians per folded payer name (null payers dropped)."""
    raw = raw_payments(spark, folder).select(name_key(PAYER).alias("payer_key"), PHYSICIAN)
    return raw.filter(F.col("payer_key").isNotNull()).groupBy("payer_key").agg(
        F.count_distinct(PHYSICIAN).alias("physicians")
    )


def payer_physician_reach_approx(
    spark: SparkSession, folder: str, rsd: float = 0.01
) -> DataFrame:
    """HyperLogLog++ estimate of distinct physicians per folded payer name.

    Sketches merge map-side, so no physician list is ever shuffled; ``rsd=0.01`` keeps
    the standard error near 1%.
    """
    raw = raw_payments(spark, folder).select(name_key(PAYER).alias("payer_key"), PHYSICIAN)
    return raw.filter(F.col("payer_key").isNotNull()).groupBy("payer_key").agg(
        F.approx_count_distinct(PHYSICIAN, rsd).alias("physicians")
    )


def payments_monthly_by_specialty(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly line count and total per specialty, over lines with a valid MM/DD/YYYY date."""
    lines = distinct_lines(raw_payments(spark, folder), DATE, SPECIALTY, AMOUNT)
    dated = lines.select(
        F.trunc(us_date(DATE), "month").alias("month"), SPECIALTY, decimal_amount(AMOUNT).alias("a")
    ).filter(F.col("month").isNotNull())
    return dated.groupBy("month", SPECIALTY).agg(
        F.count(F.lit(1)).alias("payments"), F.sum("a").alias("total")
    )


def payments_summary_quartiles(
    spark: SparkSession, folder: str, accuracy: int = 10000
) -> DataFrame:
    """count, mean, stddev, min, 25%, 50%, 75%, max of the amount, in that order.

    One aggregation pass; quartiles are approximate (actual values, rank error about
    ``1/accuracy``).
    """
    amount = payments_typed(spark, folder).select("amount")
    q = F.percentile_approx("amount", [0.25, 0.5, 0.75], accuracy)
    stats = amount.agg(
        F.count("amount").cast("double").alias("count"),
        F.avg("amount").alias("mean"),
        F.stddev_samp("amount").alias("stddev"),
        F.min("amount").alias("min"),
        q.alias("q"),
        F.max("amount").alias("max"),
    )
    rows = F.array(
        *[
            F.struct(F.lit(name).alias("summary"), value.alias("amount"))
            for name, value in [
                ("count", F.col("count")),
                ("mean", F.col("mean")),
                ("stddev", F.col("stddev")),
                ("min", F.col("min")),
                ("25%", F.col("q")[0]),
                ("50%", F.col("q")[1]),
                ("75%", F.col("q")[2]),
                ("max", F.col("max")),
            ]
        ]
    )
    return stats.select(F.inline(rows))


def payments_largest(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` largest distinct payments; ties by record_id. Planned as a top-k
    (``TakeOrderedAndProject``), never a full sort."""
    lines = distinct_lines(raw_payments(spark, folder), PHYSICIAN, PAYER, AMOUNT)
    typed = lines.select(
        "record_id",
        F.col(PHYSICIAN).alias("physician_id"),
        F.col(PAYER).alias("payer"),
        decimal_amount(AMOUNT).alias("amount"),
    ).filter(F.col("amount").isNotNull())
    return typed.orderBy(F.desc("amount"), F.asc("record_id")).limit(k)


def nature_top_payers_ranked(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Top ``k`` folded payers by total amount within each nature (ranks 1..k, no gaps).

    Ranking runs over the (nature, payer) totals, already reduced by a partial aggregate,
    and in two stages (per hashed payer bucket, then per nature), so a nature with very
    many payers is ranked by many tasks.
    """
    lines = distinct_lines(raw_payments(spark, folder), NATURE, PAYER, AMOUNT)
    totals = (
        lines.select(
            F.col(NATURE).alias("Nature_of_payment"),
            name_key(PAYER).alias("payer_key"),
            decimal_amount(AMOUNT).alias("amount"),
        )
        .filter(F.col("payer_key").isNotNull() & F.col("amount").isNotNull())
        .groupBy("Nature_of_payment", "payer_key")
        .agg(F.sum("amount").alias("total"))
    )
    ranked = rel.top_k_per_group(
        totals, ["Nature_of_payment"], [F.desc("total"), F.asc("payer_key")], k,
        spread_on=["payer_key"],
    )
    return ranked.select("Nature_of_payment", "rank", "payer_key", "total")


def physician_payment_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per physician: lines, total, distinct folded payers, first and last valid date."""
    lines = distinct_lines(raw_payments(spark, folder), PHYSICIAN, AMOUNT, PAYER, DATE).filter(
        F.col(PHYSICIAN).isNotNull()
    )
    parsed = lines.select(
        F.col(PHYSICIAN).alias("physician_id"),
        decimal_amount(AMOUNT).alias("amount"),
        name_key(PAYER).alias("payer_key"),
        us_date(DATE).alias("d"),
    )
    return parsed.groupBy("physician_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("amount").alias("total"),
        F.count_distinct("payer_key").alias("payers"),
        F.min("d").alias("first_date"),
        F.max("d").alias("last_date"),
    )


def payments_country_salt_buckets(
    spark: SparkSession, folder: str, rows_per_bucket: int = 10, seed: int = 10
) -> DataFrame:
    """Tag each line with a sub-bucket of its country holding about ``rows_per_bucket`` rows.

    bucket = floor(u * country_rows / rows_per_bucket) with a repeatable uniform ``u`` drawn
    from a seeded hash of the line; lines without a country drop out.
    """
    raw = raw_payments(spark, folder).select("record_id", COUNTRY)
    u = uniform_from_hash(seed, "record_id", COUNTRY)
    salted = size_based_salt(raw, [COUNTRY], rows_per_bucket, u=u, size_name="country_rows")
    return salted.select("record_id", COUNTRY, "country_rows", "bucket")


def export_by_country(raw: DataFrame, path: str, most_files: int = 8) -> DataFrame:
    """Write payment lines as headerless CSV in one folder per country, replacing ``path``, and
    return the rows and files that each folder then holds.

    A country's lines are spread over at most ``most_files`` files. Lines with a null or empty
    country share a folder, reported as null. Country names are exact text in the report.
    """
    spark = raw.sparkSession
    lines = raw.withColumn(COUNTRY, F.when(F.col(COUNTRY) != "", F.col(COUNTRY)))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    partitioned_sink(salted_repartition(lines, parts, [COUNTRY], most_files), path, [COUNTRY], header=False, **EXACT_CSV)
    # A declared type keeps Spark from reading folder names as numbers or dates.
    back = spark.read.schema(lines.schema).options(multiLine=True, **EXACT_CSV).csv(path)
    files = back.groupBy(COUNTRY, F.col("_metadata.file_path").alias("file")).agg(F.count("*").alias("rows"))
    return files.groupBy(F.col(COUNTRY).alias("country")).agg(
        F.sum("rows").alias("rows"), F.count("*").cast("int").alias("files")
    )


def payments_country_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export all payment lines by recipient country and report rows and files per country."""
    from quarry.session import scratch_path

    return export_by_country(raw_payments(spark, folder), scratch_path(spark, "payments-by-country"))


def payment_reasons(raw: DataFrame) -> F.Column:
    """First failing check of a raw line, or null for a usable line."""
    d = us_date(DATE)
    return (
        F.when(is_blank(PHYSICIAN), F.lit("missing_physician"))
        .when(decimal_amount(AMOUNT).isNull(), F.lit("bad_amount"))
        .when(d.isNull(), F.lit("bad_date"))
        .when(F.year(d) != 2023, F.lit("outside_year"))
    )


def validate_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw line with the first reason it cannot be used (null when usable)."""
    raw = raw_payments(spark, folder)
    return raw.withColumn("reason", payment_reasons(raw))


def write_validated(checked: DataFrame, path: str) -> DataFrame:
    """Write usable and quarantined lines to separate outputs in one pass.

    Lines land under ``path/lines/outcome=usable`` and ``path/lines/outcome=quarantined``
    (with their reason); the number of lines per reason is written to ``path/report``.
    Returns the report.
    """
    spark = checked.sparkSession
    outcome = F.when(F.col("reason").isNull(), "usable").otherwise("quarantined")
    # Two outcomes; a task sorts only when it meets as many as the limit.
    with open_writers(spark, 4):
        checked.withColumn("outcome", outcome).write.mode("overwrite").partitionBy("outcome").parquet(
            f"{path}/lines"
        )
    report = spark.read.parquet(f"{path}/lines").groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
    report.write.mode("overwrite").parquet(f"{path}/report")
    return spark.read.parquet(f"{path}/report")


def payments_validate_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """record_id and the first failing reason of every raw line (null when usable), read back
    from the usable and quarantine outputs."""
    from quarry.session import scratch_path

    path = scratch_path(spark, "payments-validated")
    write_validated(spread(validate_payments(spark, folder)), path)
    return spark.read.parquet(f"{path}/lines").select("record_id", "reason")


def with_composite_id(typed: DataFrame) -> DataFrame:
    """``_id`` = physician_id, date_payment and record_id joined with ``_``; a null part is
    written ``null``. record_id is then dropped."""
    return typed.select(
        composite_id(["physician_id", "date_payment", "record_id"]).alias("_id"),
        "physician_id", "date_payment", "payer", "amount", "Physician_Specialty", "Nature_of_payment",
    )


def export_json_with_id(typed: DataFrame, path: str) -> DataFrame:
    """Write one JSON object per line (each document encoded once) and read it back."""
    keyed = with_composite_id(typed)
    keyed.write.mode("overwrite").json(path)
    return typed.sparkSession.read.schema(keyed.schema).json(path)


def payments_json_with_id(spark: SparkSession, folder: str) -> DataFrame:
    """Typed payment records keyed by a composite id, as exported to JSON lines."""
    from quarry.session import scratch_path

    return export_json_with_id(payments_typed(spark, folder), scratch_path(spark, "payments-json"))


NESTED_PAYMENT = "payments"


def nest_payments(typed_raw: DataFrame, parts: int = 64) -> DataFrame:
    """One record per physician holding the list of its payments.

    Lists are first collected over ``parts`` hashed parts of each physician, so that the rows
    of a very active one are gathered by many tasks; only finished lists meet in one place.
    """
    part = F.pmod(F.xxhash64("record_id", "payer", "amount"), F.lit(parts))
    payment = F.struct("record_id", "payer", "amount", "Nature_of_payment")
    lists = typed_raw.groupBy("physician_id", part.alias("_part")).agg(F.collect_list(payment).alias("_list"))
    return lists.groupBy("physician_id").agg(F.flatten(F.collect_list("_list")).alias(NESTED_PAYMENT))


def flatten_selected(nested: DataFrame, natures=("Gift", "Honoraria")) -> DataFrame:
    """Flatten nested payments, keep the given natures, replace null text by '' and sort."""
    flat = nested.select("physician_id", F.inline(NESTED_PAYMENT))
    chosen = flat.filter(F.col("Nature_of_payment").isin(*natures)).na.fill("")
    return chosen.select("physician_id", "record_id", "payer", "amount", "Nature_of_payment").orderBy(
        F.asc("physician_id"), F.desc_nulls_last("amount"), F.asc("record_id")
    )


def physician_nested_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Nest payments per physician, store and reload as Parquet, then flatten and filter."""
    from quarry.session import scratch_path

    raw = raw_payments(spark, folder)
    typed = raw.select(
        F.col(PHYSICIAN).alias("physician_id"),
        "record_id",
        F.col(PAYER).alias("payer"),
        decimal_amount(AMOUNT).alias("amount"),
        F.col(NATURE).alias("Nature_of_payment"),
    )
    path = scratch_path(spark, "physician-nested")
    nest_payments(typed).write.mode("overwrite").parquet(path)
    return flatten_selected(spark.read.parquet(path))


def payments_refunds_by_payer(spark: SparkSession, folder: str) -> DataFrame:
    """Refunds (negative amounts) per folded payer name and month of a valid payment date.

    Repeated lines count once; lines without a payer or a valid date are left out.
    refunds = number of negative amounts, refunded = their sum (a negative number).
    """
    lines = distinct_lines(raw_payments(spark, folder), PAYER, DATE, AMOUNT)
    neg = lines.select(
        name_key(PAYER).alias("payer_key"),
        F.trunc(us_date(DATE), "month").alias("month"),
        decimal_amount(AMOUNT).alias("amount"),
    ).filter(F.col("payer_key").isNotNull() & F.col("month").isNotNull() & (F.col("amount") < 0))
    return neg.groupBy("payer_key", "month").agg(
        F.count(F.lit(1)).alias("refunds"), F.sum("amount").alias("refunded")
    )


def payments_late_by_payer(spark: SparkSession, folder: str, program_year: int = 2023) -> DataFrame:
    """Per folded payer name: lines with a valid date, how many of them are dated before the
    program year (late reports), and that share. Repeated lines count once."""
    lines = distinct_lines(raw_payments(spark, folder), PAYER, DATE)
    dated = lines.select(name_key(PAYER).alias("payer_key"), us_date(DATE).alias("d")).filter(
        F.col("payer_key").isNotNull() & F.col("d").isNotNull()
    )
    late = (F.year("d") < program_year).cast("int")
    return dated.groupBy("payer_key").agg(
        F.count(F.lit(1)).alias("dated"), F.sum(late).cast("bigint").alias("late")
    ).withColumn("late_share", F.col("late") / F.col("dated"))


# Check SQL (DuckDB dialect) over the raw ``payments`` table, used by the test-suite.
_AMOUNT_SQL = (
    "CASE WHEN regexp_full_match(Total_Amount_of_Payment_USDollars, '-?[0-9]+(\\.[0-9]+)?') "
    "THEN TRY_CAST(Total_Amount_of_Payment_USDollars AS DOUBLE) END"
)
_DATE_SQL = (
    "CASE WHEN regexp_full_match(Date_of_Payment, '[0-9]{2}/[0-9]{2}/[0-9]{4}') "
    "THEN CAST(TRY_STRPTIME(Date_of_Payment, '%m/%d/%Y') AS DATE) END"
)
_PAYER_KEY_SQL = (
    "lower(trim(regexp_replace("
    "Applicable_Manufacturer_or_Applicable_GPO_Making_Payment_Name, '\\s+', ' ', 'g')))"
)

PAYMENTS_TYPED_SQL = f"""
SELECT Physician_Profile_ID AS physician_id, Date_of_Payment AS date_payment, record_id,
       Applicable_Manufacturer_or_Applicable_GPO_Making_Payment_Name AS payer,
       {_AMOUNT_SQL} AS amount, Physician_Specialty,
       Nature_of_Payment_or_Transfer_of_Value AS Nature_of_payment
FROM payments
"""

PAYMENTS_OVER_1000_BY_NATURE_SQL = f"""
SELECT Nature_of_payment, count(*) AS count FROM ({PAYMENTS_TYPED_SQL})
WHERE amount > 1000 GROUP BY 1
"""

PAYMENTS_TOP_NATURE_BY_COUNT_SQL = """
SELECT Nature_of_Payment_or_Transfer_of_Value AS Nature_of_payment, count(*) AS count
FROM payments GROUP BY 1 ORDER BY count DESC, 1 ASC NULLS FIRST LIMIT 5
"""

PAYMENTS_TOP_NATURE_BY_TOTAL_SQL = f"""
SELECT Nature_of_payment, sum(amount) AS total FROM ({PAYMENTS_TYPED_SQL})
GROUP BY 1 ORDER BY total DESC NULLS LAST, 1 ASC NULLS FIRST LIMIT 5
"""

PAYMENTS_TOP_SPECIALTY_BY_TOTAL_SQL = f"""
SELECT Physician_Specialty, sum(amount) AS total FROM ({PAYMENTS_TYPED_SQL})
WHERE Physician_Specialty IS NOT NULL
GROUP BY 1 ORDER BY total DESC NULLS LAST, 1 ASC LIMIT 5
"""

PAYER_PAYMENT_COUNTS_SQL = """
SELECT Applicable_Manufacturer_or_Applicable_GPO_Making_Payment_Name AS payer, count(*) AS count
FROM payments GROUP BY 1
"""

PAYER_NORMALIZED_TOTALS_SQL = f"""
SELECT {_PAYER_KEY_SQL} AS payer_key, count(*) AS payments, sum({_AMOUNT_SQL}) AS total
FROM (SELECT DISTINCT * FROM payments) GROUP BY 1
"""

PAYER_PHYSICIAN_REACH_SQL = f"""
SELECT {_PAYER_KEY_SQL} AS payer_key, count(DISTINCT Physician_Profile_ID) AS physicians
FROM payments WHERE Applicable_Manufacturer_or_Applicable_GPO_Making_Payment_Name IS NOT NULL
GROUP BY 1
"""

PAYMENTS_MONTHLY_BY_SPECIALTY_SQL = f"""
SELECT CAST(date_trunc('month', d) AS DATE) AS month, Physician_Specialty,
       count(*) AS payments, sum(a) AS total
FROM (SELECT {_DATE_SQL} AS d, {_AMOUNT_SQL} AS a, Physician_Specialty
      FROM (SELECT DISTINCT * FROM payments))
WHERE d IS NOT NULL GROUP BY 1, 2
"""

PAYMENTS_LARGEST_SQL = f"""
SELECT record_id, Physician_Profile_ID AS physician_id,
       Applicable_Manufacturer_or_Applicable_GPO_Making_Payment_Name AS payer, {_AMOUNT_SQL} AS amount
FROM (SELECT DISTINCT * FROM payments)
WHERE {_AMOUNT_SQL} IS NOT NULL ORDER BY amount DESC, record_id LIMIT 10
"""

NATURE_TOP_PAYERS_RANKED_SQL = f"""
WITH t AS (
  SELECT Nature_of_Payment_or_Transfer_of_Value AS Nature_of_payment, {_PAYER_KEY_SQL} AS payer_key,
         sum({_AMOUNT_SQL}) AS total
  FROM (SELECT DISTINCT * FROM payments)
  WHERE Applicable_Manufacturer_or_Applicable_GPO_Making_Payment_Name IS NOT NULL
    AND {_AMOUNT_SQL} IS NOT NULL
  GROUP BY 1, 2)
SELECT Nature_of_payment, rank, payer_key, total FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY Nature_of_payment ORDER BY total DESC, payer_key)
                 AS INTEGER) AS rank FROM t)
WHERE rank <= 3
"""

PHYSICIAN_PAYMENT_PROFILE_SQL = f"""
SELECT Physician_Profile_ID AS physician_id, count(*) AS payments, sum({_AMOUNT_SQL}) AS total,
       count(DISTINCT {_PAYER_KEY_SQL}) AS payers, min({_DATE_SQL}) AS first_date,
       max({_DATE_SQL}) AS last_date
FROM (SELECT DISTINCT * FROM payments) WHERE Physician_Profile_ID IS NOT NULL GROUP BY 1
"""

PAYMENTS_VALIDATE_QUARANTINE_SQL = f"""
SELECT record_id,
  CASE
    WHEN Physician_Profile_ID IS NULL OR trim(Physician_Profile_ID) = '' THEN 'missing_physician'
    WHEN {_AMOUNT_SQL} IS NULL THEN 'bad_amount'
    WHEN {_DATE_SQL} IS NULL THEN 'bad_date'
    WHEN year({_DATE_SQL}) <> 2023 THEN 'outside_year'
  END AS reason
FROM payments
"""

PAYMENTS_JSON_WITH_ID_SQL = f"""
SELECT coalesce(physician_id, 'null') || '_' || coalesce(date_payment, 'null') || '_' ||
       coalesce(record_id, 'null') AS _id,
       physician_id, date_payment, payer, amount, Physician_Specialty, Nature_of_payment
FROM ({PAYMENTS_TYPED_SQL})
"""

PHYSICIAN_NESTED_ROUNDTRIP_SQL = f"""
SELECT coalesce(physician_id, '') AS physician_id, coalesce(record_id, '') AS record_id,
       coalesce(payer, '') AS payer, amount, Nature_of_payment
FROM ({PAYMENTS_TYPED_SQL})
WHERE Nature_of_payment IN ('Gift', 'Honoraria')
"""

PAYMENTS_PARQUET_COUNT_SQL = "SELECT count(*) AS rows FROM payments"

PAYMENTS_REFUNDS_BY_PAYER_SQL = f"""
SELECT payer_key, month, count(*) AS refunds, sum(amount) AS refunded FROM (
  SELECT {_PAYER_KEY_SQL} AS payer_key, CAST(date_trunc('month', {_DATE_SQL}) AS DATE) AS month,
         {_AMOUNT_SQL} AS amount
  FROM (SELECT DISTINCT * FROM payments))
WHERE payer_key IS NOT NULL AND month IS NOT NULL AND amount < 0
GROUP BY 1, 2
"""

PAYMENTS_LATE_BY_PAYER_SQL = f"""
SELECT payer_key, count(*) AS dated, CAST(sum(CASE WHEN year(d) < 2023 THEN 1 ELSE 0 END) AS BIGINT) AS late,
       sum(CASE WHEN year(d) < 2023 THEN 1 ELSE 0 END) / count(*) AS late_share
FROM (SELECT {_PAYER_KEY_SQL} AS payer_key, {_DATE_SQL} AS d FROM (SELECT DISTINCT * FROM payments))
WHERE payer_key IS NOT NULL AND d IS NOT NULL
GROUP BY 1
"""
