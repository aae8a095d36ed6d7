"""Streaming versions of the device feed and application log jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.parse import ntz_as_utc_instant, truncate_ntz
from quarry.operators.text import log_level, log_time
from quarry.plans.devices import parse_devices, parse_failure, payload_fields, with_payload


def _stored_ids(spark: SparkSession, path: str, batch_id: int, low: int, high: int) -> DataFrame:
    """Ids between ``low`` and ``high`` that batches before ``batch_id`` stored under ``path``."""
    stored = spark.read.schema("id bigint, batch bigint").parquet(path)
    return stored.filter(F.col("batch") < batch_id).filter(F.col("id").between(low, high)).select("id")


def device_parse_batches(table_path: str, quarantine_path: str):
    """A ``foreachBatch`` function: parsed rows to ``table_path/batch=<n>``, and texts that aren't
    JSON objects, with the reason, to ``quarantine_path/batch=<n>``.

    Copies of a row (same id) are stored once, however late they come: a batch is compared with
    the ids that earlier batches stored in its own id range, which file statistics narrow down.
    Both writes overwrite the batch's own folder, so a replayed batch changes nothing.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.dropDuplicates(["id"])
        span = batch.agg(F.min("id").alias("low"), F.max("id").alias("high")).first()
        if batch_id and span.low is not None:
            for path in (table_path, quarantine_path):
                rows = rows.join(_stored_ids(spark, path, batch_id, span.low, span.high), "id", "left_anti")
        checked = with_payload(rows).withColumn("reason", parse_failure())
        checked.filter(F.col("reason").isNotNull()).select("id", "device", "reason").write.mode(
            "overwrite"
        ).parquet(f"{quarantine_path}/batch={batch_id}")
        checked.filter(F.col("reason").isNull()).select("id", *payload_fields()).write.mode(
            "overwrite"
        ).parquet(f"{table_path}/batch={batch_id}")

    return write


def device_parse_stream(stream: DataFrame, table_path: str, quarantine_path: str):
    """Writer for the continuous parse job (start it with :func:`run_available` or a trigger)."""
    return stream.writeStream.foreachBatch(device_parse_batches(table_path, quarantine_path))


def device_hourly_stream(stream: DataFrame, lateness: str = "7 hours") -> DataFrame:
    """Hourly readings, mean temperature and peak CO2 per device type by event time.

    Rows arriving up to ``lateness`` behind the latest timestamp seen still count; copies
    (same id, hence same timestamp) count once, with state bounded by the watermark. Each
    hour is emitted once, when the watermark passes its end (append mode).
    """
    parsed = parse_devices(stream).filter(F.col("timestamp").isNotNull())
    deduped = parsed.withWatermark("timestamp", lateness).dropDuplicates(["id", "timestamp"])
    hourly = deduped.groupBy("device_type", F.window("timestamp", "1 hour")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("temp").alias("avg_temp"),
        F.max("c02_level").alias("max_c02"),
    )
    return hourly.select(
        "device_type", F.col("window.start").alias("hour"), "readings", "avg_temp", "max_c02"
    )


def device_session_stream(stream: DataFrame, lateness: str = "7 hours", silence_hours: int = 24) -> DataFrame:
    """The periods in which each device kept sending, with pauses of at most ``silence_hours``.

    A period is emitted once, when no reading up to ``lateness`` behind the latest one can prolong it
    or join it to another. Copies of a reading (same id) count once. State holds one row for each open
    period, however many readings it has.
    """
    parsed = parse_devices(stream).filter(F.col("device_id").isNotNull() & F.col("timestamp").isNotNull())
    deduped = parsed.withWatermark("timestamp", lateness).dropDuplicates(["id", "timestamp"])
    # Readings are whole seconds apart: half a second more keeps a pause of exactly the limit inside.
    period = F.session_window("timestamp", f"{silence_hours} hours 500 milliseconds")
    return deduped.groupBy("device_id", period).agg(
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
        F.count(F.lit(1)).alias("readings"),
        F.min("battery_level").alias("min_battery"),
    ).drop("session_window")


def log_level_minute_stream(lines: DataFrame, lateness: str = "30 minutes") -> DataFrame:
    """Parsed log lines per minute and level by the time written in the line.

    The zone-less time drives the watermark as the instant it denotes in UTC, so the
    result does not depend on the session zone; the minute label is the zone-less time
    truncated to the minute.
    """
    v = F.col("value")
    parsed = lines.select(log_time(v).alias("time"), log_level(v).alias("level")).filter(
        F.col("time").isNotNull()
    )
    timed = parsed.select(
        ntz_as_utc_instant("time").alias("t"), truncate_ntz("time", "minute").alias("minute"), "level"
    )
    counts = (
        timed.withWatermark("t", lateness)
        .groupBy(F.window("t", "1 minute"), "minute", "level")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    return counts.select("minute", "level", "lines")
