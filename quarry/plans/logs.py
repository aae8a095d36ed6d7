"""Application log jobs: parse time and level, count by hour, quarantine what does not fit,
and ingest a typed table stored by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.parse import truncate_ntz
from quarry.operators.text import log_reject_reason, parse_log_lines, parse_log_records
from quarry.sources.files import read_table, text_scan


def app_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "app_log")


def log_time_level(spark: SparkSession, folder: str) -> DataFrame:
    return parse_log_lines(app_log(spark, folder))


def log_level_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    parsed = parse_log_lines(app_log(spark, folder))
    return parsed.groupBy(truncate_ntz("time", "hour").alias("hour"), "level").agg(
        F.count(F.lit(1)).alias("lines")
    )


def log_malformed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every line the level parser drops, with the first reason."""
    lines = app_log(spark, folder)
    checked = lines.select(F.col("value").alias("line"), log_reject_reason(F.col("value")).alias("reason"))
    return checked.filter(F.col("reason").isNotNull())


def ingest_log(lines: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Write parsed lines partitioned by day, replacing only the days present in ``lines``;
    write non-fitting lines to ``quarantine_path``. Returns the parsed rows."""
    parsed = parse_log_records(lines).withColumn("day", F.to_date("time"))
    out = parsed.select("day", "time", "level", "worker", "component", "message")
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(table_path)
    )
    rejected = lines.select(
        F.col("value").alias("line"), log_reject_reason(F.col("value")).alias("reason")
    ).filter(F.col("reason").isNotNull())
    rejected.write.mode("append").parquet(quarantine_path)
    return out


def log_ingest_parsed(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the log into a day-partitioned table and read it back."""
    from quarry.session import scratch_path

    table = scratch_path(spark, "app-log-table")
    ingest_log(app_log(spark, folder), table, scratch_path(spark, "app-log-quarantine"))
    back = spark.read.parquet(table)
    return back.select("day", "time", "level", "worker", "component", "message")


def log_error_rate_by_component(spark: SparkSession, folder: str) -> DataFrame:
    """Per component and hour: parsed lines, error lines (ERROR or FATAL) and their share.

    Lines whose rest does not read as ``[worker-N] component - message`` have no component
    and are left out.
    """
    records = parse_log_records(app_log(spark, folder)).filter(F.col("component").isNotNull())
    errors = F.col("level").isin("ERROR", "FATAL").cast("int")
    return records.groupBy("component", truncate_ntz("time", "hour").alias("hour")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(errors).cast("bigint").alias("errors")
    ).withColumn("error_rate", F.col("errors") / F.col("lines"))


def message_patterns(lines: DataFrame) -> DataFrame:
    """Kinds of log message: messages that differ only in their numbers count as one.

    ``pattern`` is the message with each run of digits replaced by ``#``. Per component, level
    and pattern: the number of lines and the first and last time. Lines without a message are
    left out.
    """
    records = parse_log_records(lines).filter(F.col("message").isNotNull())
    pattern = F.regexp_replace("message", "[0-9]+", "#")
    return records.groupBy("component", "level", pattern.alias("pattern")).agg(
        F.count(F.lit(1)).alias("lines"), F.min("time").alias("first_time"), F.max("time").alias("last_time")
    )


def message_patterns_of_files(spark: SparkSession, path: str) -> DataFrame:
    """:func:`message_patterns` of plain log files, one record per line."""
    return message_patterns(text_scan(spark, path))


# Check SQL (DuckDB dialect) used by the test-suite.
_HEAD = "^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})[ \\t]([A-Z]+)"


def _time_sql(text: str) -> str:
    # DuckDB reads hour 24 as midnight of the next day; the log rule rejects it.
    return f"CASE WHEN substr({text}, 12, 2) < '24' THEN TRY_CAST({text} AS TIMESTAMP) END"

LOG_TIME_LEVEL_SQL = f"""
SELECT time, level FROM (
  SELECT {_time_sql(f"regexp_extract(value, '{_HEAD}', 1)")} AS time,
         regexp_extract(value, '{_HEAD}', 2) AS level
  FROM app_log WHERE regexp_matches(value, '{_HEAD}'))
WHERE time IS NOT NULL
"""

LOG_LEVEL_HOURLY_COUNTS_SQL = f"""
SELECT date_trunc('hour', time) AS hour, level, count(*) AS lines FROM ({LOG_TIME_LEVEL_SQL}) GROUP BY 1, 2
"""

LOG_MALFORMED_QUARANTINE_SQL = f"""
SELECT line, reason FROM (
  SELECT value AS line,
    CASE WHEN length(value) < 21 THEN 'short_line'
         WHEN NOT regexp_full_match(substr(value, 1, 19), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
           THEN 'bad_layout'
         WHEN {_time_sql("substr(value, 1, 19)")} IS NULL THEN 'bad_time'
         WHEN NOT regexp_matches(value, '{_HEAD}') THEN 'no_level'
    END AS reason
  FROM app_log)
WHERE reason IS NOT NULL
"""

_REST = "^\\S* \\[worker-([0-9]+)\\] (\\S+) - (.*)$"
LOG_INGEST_PARSED_SQL = f"""
WITH f AS (
  SELECT {_time_sql(f"regexp_extract(value, '{_HEAD}', 1)")} AS time,
         regexp_extract(value, '{_HEAD}', 2) AS level,
         substr(value, length(regexp_extract(value, '{_HEAD}', 0)) + 1) AS rest
  FROM app_log WHERE regexp_matches(value, '{_HEAD}'))
SELECT CAST(time AS DATE) AS day, time, level,
  CASE WHEN regexp_matches(rest, '(?s){_REST}') THEN TRY_CAST(regexp_extract(rest, '(?s){_REST}', 1) AS INTEGER) END AS worker,
  CASE WHEN regexp_matches(rest, '(?s){_REST}') THEN regexp_extract(rest, '(?s){_REST}', 2) END AS component,
  CASE WHEN regexp_matches(rest, '(?s){_REST}') THEN regexp_extract(rest, '(?s){_REST}', 3) END AS message
FROM f WHERE time IS NOT NULL
"""

LOG_ERROR_RATE_BY_COMPONENT_SQL = f"""
SELECT component, date_trunc('hour', time) AS hour, count(*) AS lines,
       CAST(sum(CASE WHEN level IN ('ERROR', 'FATAL') THEN 1 ELSE 0 END) AS BIGINT) AS errors,
       sum(CASE WHEN level IN ('ERROR', 'FATAL') THEN 1 ELSE 0 END) / count(*) AS error_rate
FROM ({LOG_INGEST_PARSED_SQL}) WHERE component IS NOT NULL GROUP BY 1, 2
"""
