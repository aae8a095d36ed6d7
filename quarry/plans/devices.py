"""Device telemetry jobs: parse the embedded device JSON under a declared schema, flag rows
that cannot be parsed, and report per device, per device type and per hour.

Each feed row is ``id`` (arrival number) and ``device`` (JSON text). Rows with the same
``id`` are exact copies. ``timestamp`` in the payload is epoch seconds; it must be a JSON
integer, like every numeric field, or it reads as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.json import is_json_object, json_text
from quarry.functions.parse import is_blank
from quarry.operators.nested import json_array_to_rows, json_extract_paths
from quarry.sources.files import read_table, single_file_sink

# Declared payload schema; timestamp is read as an integer and converted below. Text fields are
# read as variants, because the JSON reader would turn numbers and objects into text.
DEVICE_SCHEMA = (
    "battery_level bigint, c02_level bigint, cca3 variant, cn variant, device_id bigint, "
    "device_type variant, signal bigint, ip variant, temp bigint, timestamp bigint"
)
TEXT_FIELDS = {"cca3", "cn", "device_type", "ip"}
DEVICE_FIELDS = [
    "battery_level", "c02_level", "cca3", "cn", "device_id", "device_type", "signal", "ip",
    "temp", "timestamp",
]
FEED_SCHEMA = "id bigint, device string"


def with_payload(feed: DataFrame, text: str = "device") -> DataFrame:
    """Add ``__ok`` (one complete JSON object) and ``__p`` (the payload under the declared
    schema): each text is parsed once, whatever is derived from it afterwards."""
    return feed.select("*", is_json_object(text).alias("__ok"), F.from_json(F.col(text), DEVICE_SCHEMA).alias("__p"))


def payload_fields() -> list[F.Column]:
    """The ten payload fields from ``__p``; all null when the text is not a JSON object."""
    ok = F.col("__ok")
    values = {f: json_text(F.col(f"__p.{f}")) if f in TEXT_FIELDS else F.col(f"__p.{f}") for f in DEVICE_FIELDS}
    fields = [F.when(ok, v).alias(f) for f, v in values.items() if f != "timestamp"]
    return fields + [F.when(ok, F.timestamp_seconds(F.col("__p.timestamp"))).alias("timestamp")]


def parse_devices(feed: DataFrame, text: str = "device") -> DataFrame:
    """``id`` plus the ten payload fields; a text that is not one complete JSON object gives
    all ten fields null.

    The payload passes through a one-element array. Otherwise Spark moves a caller's filter on the
    fields before the parsing, and parses each text again for every field that the filter names.
    """
    parsed = with_payload(feed, text).select("id", F.inline(F.array(F.struct("__ok", "__p"))))
    return parsed.select("id", *payload_fields())


def parse_failure(text: str = "device") -> F.Column:
    """Why a feed row's text isn't a JSON object, or null (needs :func:`with_payload`)."""
    c = F.col(text)
    return (
        F.when(c.isNull(), F.lit("null_payload"))
        .when(is_blank(c), F.lit("empty_payload"))
        .when(~F.col("__ok"), F.lit("malformed"))
    )


def reject_reason(text: str = "device") -> F.Column:
    """First reason a feed row cannot be used, or null: also rows without device or time."""
    return (
        parse_failure(text)
        .when(F.col("__p.device_id").isNull(), F.lit("no_device_id"))
        .when(F.col("__p.timestamp").isNull(), F.lit("no_timestamp"))
    )


def feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "device_feed")


def distinct_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed readings with copies (same id, hence same text) removed before parsing."""
    return parse_devices(feed(spark, folder).select("id", "device").distinct())


def device_feed_roundtrip_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Write the raw feed as exactly one JSON-lines file, read it back and flatten it."""
    from quarry.session import scratch_path

    path = scratch_path(spark, "device-feed-json")
    single_file_sink(feed(spark, folder).select("id", "device"), path, fmt="json", light=True)
    return parse_devices(spark.read.schema(FEED_SCHEMA).json(path))


def device_json_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level device_type, ip and cca3 as text, pulled by JSON path without a schema."""
    paths = {k: f"$.{k}" for k in ("device_type", "ip", "cca3")}
    return json_extract_paths(feed(spark, folder), "device", paths, keep=["id"])


def device_latest_per_device(spark: SparkSession, folder: str) -> DataFrame:
    """Latest reading per device by event time (ties by greatest id).

    ``max_by`` reduces map-side, so a device with a huge share of the feed does not
    gather in one task.
    """
    parsed = parse_devices(feed(spark, folder)).filter(
        F.col("device_id").isNotNull() & F.col("timestamp").isNotNull()
    )
    best = parsed.groupBy("device_id").agg(
        F.max_by(
            F.struct("timestamp", "temp", "battery_level", "c02_level", "id"),
            F.struct("timestamp", "id"),
        ).alias("r")
    )
    return best.select(
        "device_id", F.col("r.timestamp").alias("ts"), "r.temp", "r.battery_level",
        "r.c02_level", "r.id",
    )


def hourly_stats(readings: DataFrame) -> DataFrame:
    """Readings, mean temperature and peak CO2 per (device_type, UTC hour of the timestamp).

    The hour is cut on epoch seconds, so it is the UTC hour whatever the session zone.
    """
    timed = readings.filter(F.col("timestamp").isNotNull())
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("timestamp") / 3600) * 3600)
    return timed.groupBy("device_type", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("temp").alias("avg_temp"),
        F.max("c02_level").alias("max_c02"),
    )


def device_hourly_stats(spark: SparkSession, folder: str) -> DataFrame:
    return hourly_stats(distinct_readings(spark, folder))


def device_temp_percentiles_approx(
    spark: SparkSession, folder: str, accuracy: int = 10000
) -> DataFrame:
    """Exact reading count and approximate median and 95th percentile temperature per type."""
    temps = distinct_readings(spark, folder).filter(F.col("temp").isNotNull())
    q = F.percentile_approx("temp", [0.5, 0.95], accuracy)
    return temps.groupBy("device_type").agg(
        F.count(F.lit(1)).alias("readings"), q.alias("q")
    ).select("device_type", "readings", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


def split_feed(raw: DataFrame, quarantine_path: str) -> DataFrame:
    """Write rejected rows (raw text and reason) to ``quarantine_path``; return the parsed
    remaining rows. The reason is computed once and the input is scanned once per output."""
    checked = with_payload(raw).withColumn("reason", reject_reason())
    checked.filter(F.col("reason").isNotNull()).select("id", "device", "reason").write.mode(
        "overwrite"
    ).parquet(quarantine_path)
    return checked.filter(F.col("reason").isNull()).select("id", *payload_fields())


def device_feed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """id and reason of every feed row that fails, as written to the quarantine output."""
    from quarry.session import scratch_path

    path = scratch_path(spark, "device-quarantine")
    split_feed(feed(spark, folder), path)
    return spark.read.parquet(path).select("id", "reason")


def device_day_arrays_from(docs: DataFrame) -> DataFrame:
    """Rows of day documents (``day``, ``readings`` holding a JSON array of device objects)."""
    rows = json_array_to_rows(docs, "readings", "device_id bigint, timestamp bigint", keep=["day"])
    return rows.select(
        "day", F.col("pos").cast("int").alias("pos"), "device_id",
        F.timestamp_seconds("timestamp").alias("timestamp"),
    )


# Check SQL (DuckDB dialect) used by the test-suite. ``v`` is the device text when it is
# one complete JSON object, else null; it is derived in two steps so that no JSON function
# ever sees malformed text.
_SAFE_FEED = """(
  SELECT id, device, CASE WHEN json_type(j) = 'OBJECT' THEN j END AS v
  FROM (SELECT id, device, CASE WHEN json_valid(device) THEN device END AS j FROM device_feed))"""


def _field(name: str, kind: str) -> str:
    if kind == "long":
        return (f"CASE WHEN json_type(v, '$.{name}') IN ('BIGINT', 'UBIGINT') "
                f"THEN CAST(json_extract(v, '$.{name}') AS BIGINT) END")
    return (f"CASE WHEN json_type(v, '$.{name}') = 'VARCHAR' "
            f"THEN json_extract_string(v, '$.{name}') END")


_KINDS = {"battery_level": "long", "c02_level": "long", "cca3": "text", "cn": "text",
          "device_id": "long", "device_type": "text", "signal": "long", "ip": "text",
          "temp": "long", "timestamp": "long"}

PARSED_DEVICES_SQL = "SELECT id, " + ", ".join(
    f"{_field(k, v)} AS {k}" if k != "timestamp" else f"make_timestamp({_field(k, v)} * 1000000) AS {k}"
    for k, v in _KINDS.items()
) + f" FROM {_SAFE_FEED}"

DEVICE_FEED_QUARANTINE_SQL = f"""
SELECT id, reason FROM (
  SELECT id,
    CASE WHEN device IS NULL THEN 'null_payload'
         WHEN trim(device) = '' THEN 'empty_payload'
         WHEN v IS NULL THEN 'malformed'
         WHEN coalesce(json_type(v, '$.device_id') NOT IN ('BIGINT', 'UBIGINT'), true) THEN 'no_device_id'
         WHEN coalesce(json_type(v, '$.timestamp') NOT IN ('BIGINT', 'UBIGINT'), true) THEN 'no_timestamp'
    END AS reason
  FROM {_SAFE_FEED})
WHERE reason IS NOT NULL
"""

DEVICE_HOURLY_STATS_SQL = f"""
SELECT device_type, date_trunc('hour', timestamp) AS hour, count(*) AS readings,
       avg(temp) AS avg_temp, max(c02_level) AS max_c02
FROM (SELECT DISTINCT * FROM ({PARSED_DEVICES_SQL})) WHERE timestamp IS NOT NULL GROUP BY 1, 2
"""

DEVICE_LATEST_PER_DEVICE_SQL = f"""
SELECT device_id, timestamp AS ts, temp, battery_level, c02_level, id FROM (
  SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY timestamp DESC, id DESC) AS rn
  FROM ({PARSED_DEVICES_SQL}) WHERE device_id IS NOT NULL AND timestamp IS NOT NULL)
WHERE rn = 1
"""

DEVICE_JSON_PATHS_SQL = f"""
SELECT id,
  json_extract_string(j, '$.device_type') AS device_type,
  json_extract_string(j, '$.ip') AS ip,
  json_extract_string(j, '$.cca3') AS cca3
FROM (SELECT id, CASE WHEN json_valid(device) THEN device END AS j FROM device_feed)
"""


def parse_devices_job(spark: SparkSession, folder: str) -> DataFrame:
    """The feed with its payload parsed and flattened (no round trip through files)."""
    return parse_devices(feed(spark, folder))
