"""Data-centre sensor document jobs.

Each ``site_docs`` row holds one pretty-printed, multi-line JSON document (``body``): a data
centre id, a status and a ``source`` object whose keys are sensor names or bare numeric ids
and change from document to document. Keys are data, so the source is read as a map rather
than a struct: the schema stays fixed however many distinct keys arrive.

Every document is one record: parsing the whole ``body`` value never splits it by line.
Repeated rows (same ``doc_id``) are exact copies, so ``distinct`` on (doc_id, body) removes
them with a hash aggregate.
Children are parsed one by one from their JSON text, so a malformed child only nulls its
own fields.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.json import is_json_object, object_entries
from quarry.operators.nested import is_int32_key
from quarry.sources.files import json_variant_scan, read_table, spread

# Child record with position as a struct (the declared schema of the sensor documents).
SENSOR_SCHEMA = (
    "description string, ip string, id bigint, temp bigint, c02_level bigint, "
    "geo struct<lat: double, long: double>"
)
# Alternative child record: ints, the co2 field spelled with the letter o, position as a map.
SENSOR_GEO_MAP_SCHEMA = (
    "id int, temp int, ip string, description string, co2_level int, geo map<string, double>"
)


def docs(spark: SparkSession, folder: str) -> DataFrame:
    """The documents, spread over all cores: parsing multi-line JSON is the costly step."""
    return spread(read_table(spark, folder, "site_docs"))


# One parse of a document gives its header and its source entries (each child kept as
# JSON text, so children of any shape never fail the document).
DOC_SCHEMA = "dc_id string, status string, source map<string, string>"


def with_header(df: DataFrame, body: str = "body") -> DataFrame:
    """Add ``valid`` (complete JSON object), ``dc_id``, ``status`` and the ``source`` entries
    (null when the source is missing or not an object)."""
    doc = F.from_json(F.col(body), DOC_SCHEMA)
    ok = is_json_object(body)
    return df.select("*", ok.alias("valid"), doc.alias("__doc")).select(
        *df.columns,
        "valid",
        F.when(F.col("valid"), F.col("__doc.dc_id")).alias("dc_id"),
        F.when(F.col("valid"), F.col("__doc.status")).alias("status"),
        F.when(F.col("valid"), F.col("__doc.source")).alias("source"),
    )


def sensor_entries(df: DataFrame, child_schema: str, body: str = "body") -> DataFrame:
    """One row per source entry: doc_id, dc_id, sensor_key, and the child parsed under
    ``child_schema`` as struct ``c``. Invalid bodies and empty sources give no rows."""
    headed = with_header(df, body).filter(F.col("valid"))
    exploded = headed.select("doc_id", "dc_id", F.explode("source").alias("sensor_key", "child"))
    return exploded.select(
        "doc_id", "dc_id", "sensor_key", "child", F.from_json("child", child_schema).alias("c")
    )


def sensor_rows(raw: DataFrame) -> DataFrame:
    """Flattened sensors under the declared schema, one row per source entry."""
    e = sensor_entries(raw, SENSOR_SCHEMA)
    return e.select(
        "doc_id", "dc_id", "sensor_key", "c.description", "c.ip", "c.id", "c.temp",
        "c.c02_level", F.col("c.geo.lat").alias("lat"), F.col("c.geo.long").alias("long"),
    )


def export_sensor_rows(rows: DataFrame, path: str) -> DataFrame:
    """Write flattened sensor rows as JSON lines (failing if ``path`` exists) and read them
    back under the same schema."""
    rows.write.mode("errorifexists").json(path)
    return rows.sparkSession.read.schema(rows.schema).json(path)


def site_sensor_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Flattened sensors, exported as JSON lines to a new folder and read back."""
    from quarry.session import scratch_path

    return export_sensor_rows(sensor_rows(docs(spark, folder)), scratch_path(spark, "sensor-rows"))


def site_sensor_geo_map(spark: SparkSession, folder: str) -> DataFrame:
    """Sensors under the alternative schema, fixed keys of the ``geo`` map as columns."""
    e = sensor_entries(docs(spark, folder), SENSOR_GEO_MAP_SCHEMA)
    return e.select(
        "doc_id", "dc_id", "sensor_key", "c.id", "c.temp", "c.co2_level",
        F.col("c.geo")["lat"].alias("lat"), F.col("c.geo")["long"].alias("long"),
    )


def site_source_dynamic_children(spark: SparkSession, folder: str) -> DataFrame:
    """One row per source entry with its key, its JSON text and id and temp read from it."""
    return dynamic_children(docs(spark, folder))


def dynamic_children(raw: DataFrame) -> DataFrame:
    """The entries of each document's source object, whatever their names and types."""
    texts, values = (F.from_json("body", f"source map<string,{kind}>")["source"] for kind in ("string", "variant"))
    entries = raw.filter(is_json_object("body")).select(
        "doc_id", F.inline(object_entries(texts, values)).alias("sensor_key", "child"))
    child = F.from_json("child", "id bigint, temp bigint")
    return entries.withColumn("c", child).select("doc_id", "sensor_key", "child", "c.id", "c.temp")


def site_source_numeric_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: distinct source keys that are 32-bit integers, and all distinct keys."""
    d = with_header(docs(spark, folder).select("doc_id", "body").distinct())
    keys = F.array_distinct(F.map_keys("source"))
    return d.filter(F.col("valid") & F.col("source").isNotNull()).select(
        "doc_id",
        F.size(F.filter(keys, is_int32_key)).cast("bigint").alias("numeric_keys"),
        F.size(keys).cast("bigint").alias("keys"),
    )


def read_documents(raw: DataFrame, quarantine_path: str) -> DataFrame:
    """Documents with dc_id, status and sensor count; unparseable ones go to quarantine.

    ``sensors`` is the number of source entries, 0 for an empty source and null when the
    source is missing or not an object.
    """
    headed = with_header(raw.select("doc_id", "body").distinct())
    headed.filter(~F.col("valid")).select("doc_id", "body").write.mode("overwrite").parquet(
        quarantine_path
    )
    n = F.size("source")
    return headed.filter(F.col("valid")).select(
        "doc_id", "dc_id", "status", F.when(F.col("source").isNotNull(), n).alias("sensors")
    )


def site_docs_multiline_read(spark: SparkSession, folder: str) -> DataFrame:
    from quarry.session import scratch_path

    return read_documents(docs(spark, folder), scratch_path(spark, "site-docs-quarantine"))


def _field_types(value: dict, path: str | None = None) -> Iterator[tuple[str, str]]:
    """Path and type of every field below a parsed JSON object. Keys of ``source`` are data and
    become ``*``; arrays are not entered."""
    for key, child in value.items():
        here = key if path is None else f"{path}.*" if path == "source" else f"{path}.{key}"
        yield here, _JSON_TYPES[type(child)]
        if isinstance(child, dict):
            yield from _field_types(child, here)


_JSON_TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null",
               int: "number", float: "number"}


def _inventory_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = Counter(field for text in batch.column(0).to_pylist() for field in set(_field_types(json.loads(text))))
        rows = [{"path": path, "type": kind, "docs": n} for (path, kind), n in counts.items()]
        yield pa.RecordBatch.from_pylist(rows, pa.schema({"path": pa.string(), "type": pa.string(), "docs": pa.int64()}))


def field_inventory(spark: SparkSession, path: str) -> DataFrame:
    """Fields of the documents in multi-line JSON files: path, type and number of documents.

    No schema is declared or inferred, so a field that comes with two types has two rows. A file
    holds one document or an array of them; anything but an object is left out. To accept
    documents that repeat a key, set ``spark.sql.variant.allowDuplicateKeys``.
    """
    files = json_variant_scan(spark, path)
    items = F.coalesce(F.try_variant_get("value", "$", "array<variant>"), F.array("value"))
    found = files.select(F.explode(items).alias("doc")).filter(F.schema_of_variant("doc").startswith("OBJECT"))
    counts = found.select(F.to_json("doc").alias("doc")).mapInArrow(_inventory_rows, "path string, type string, docs long")
    return counts.groupBy("path", "type").agg(F.sum("docs").alias("docs"))


def site_dc_sensor_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per data centre: parseable documents, sensor readings, mean temp and peak CO2.

    Sensors are summarised inside each document with higher-order functions, so the only
    shuffle is the per-centre aggregate, which combines partially before it; a centre with
    most of the documents does not gather in one task.
    """
    d = with_header(docs(spark, folder).select("doc_id", "body").distinct()).filter(F.col("valid"))
    children = F.transform(
        F.map_values(F.coalesce(F.col("source"), F.create_map().cast("map<string,string>"))),
        lambda t: F.from_json(t, "temp bigint, c02_level bigint"),
    )
    temps = F.filter(F.transform(children, lambda c: c["temp"]), lambda x: x.isNotNull())
    per_doc = d.select(
        "dc_id",
        F.size(children).alias("n"),
        F.aggregate(temps, F.lit(0).cast("bigint"), lambda a, x: a + x).alias("tsum"),
        F.size(temps).alias("tcnt"),
        F.array_max(F.transform(children, lambda c: c["c02_level"])).alias("cmax"),
    )
    return per_doc.groupBy("dc_id").agg(
        F.count(F.lit(1)).alias("docs"),
        F.sum("n").cast("bigint").alias("readings"),
        F.try_divide(F.sum("tsum"), F.sum("tcnt")).alias("avg_temp"),
        F.max("cmax").alias("max_c02"),
    )


# Check SQL (DuckDB dialect) used by the test-suite.
_OK = "(b IS NOT NULL)"
# Documents whose body is one complete JSON object, as ``b`` (null otherwise); derived in two
# steps so that no JSON function ever sees malformed text.
_SAFE_DOCS = """(
  SELECT doc_id, body, CASE WHEN json_type(j) = 'OBJECT' THEN j END AS b
  FROM (SELECT doc_id, body, CASE WHEN json_valid(body) THEN body END AS j FROM site_docs))"""


def _entries(table: str = _SAFE_DOCS) -> str:
    return f"""
SELECT doc_id, json_extract_string(b, '$.dc_id') AS dc_id, e.key AS sensor_key, e.value AS child
FROM {table}, json_each(CASE WHEN json_type(b, '$.source') = 'OBJECT' THEN json_extract(b, '$.source') END) AS e
"""


_ENTRIES = _entries()


def _child(name: str, kind: str, path: str | None = None) -> str:
    p = path or f"$.{name}"
    if kind == "long":
        return (f"CASE WHEN json_type(child, '{p}') IN ('BIGINT', 'UBIGINT') "
                f"THEN CAST(json_extract(child, '{p}') AS BIGINT) END")
    if kind == "int":
        return (f"CASE WHEN json_type(child, '{p}') IN ('BIGINT', 'UBIGINT') "
                f"THEN TRY_CAST(json_extract(child, '{p}') AS INTEGER) END")
    if kind == "double":
        return (f"CASE WHEN json_type(child, '{p}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
                f"THEN CAST(json_extract(child, '{p}') AS DOUBLE) END")
    return (f"CASE WHEN json_type(child, '{p}') = 'VARCHAR' "
            f"THEN json_extract_string(child, '{p}') END")


SITE_SENSOR_ROWS_SQL = f"""
SELECT doc_id, dc_id, sensor_key, {_child('description', 'text')} AS description,
       {_child('ip', 'text')} AS ip, {_child('id', 'long')} AS id, {_child('temp', 'long')} AS temp,
       {_child('c02_level', 'long')} AS c02_level, {_child('lat', 'double', '$.geo.lat')} AS lat,
       {_child('long', 'double', '$.geo.long')} AS long
FROM ({_ENTRIES})
"""

SITE_SENSOR_GEO_MAP_SQL = f"""
SELECT doc_id, dc_id, sensor_key, {_child('id', 'int')} AS id, {_child('temp', 'int')} AS temp,
       {_child('co2_level', 'int')} AS co2_level, {_child('lat', 'double', '$.geo.lat')} AS lat,
       {_child('long', 'double', '$.geo.long')} AS long
FROM ({_ENTRIES})
"""

SITE_SOURCE_NUMERIC_KEYS_SQL = f"""
SELECT doc_id,
  count(DISTINCT k) FILTER (WHERE regexp_full_match(k, '-?[0-9]+') AND TRY_CAST(k AS INTEGER) IS NOT NULL)
    AS numeric_keys,
  count(DISTINCT k) AS keys
FROM (SELECT DISTINCT doc_id, b FROM {_SAFE_DOCS} WHERE {_OK} AND json_type(b, '$.source') = 'OBJECT')
LEFT JOIN LATERAL unnest(json_keys(b, '$.source')) AS t(k) ON true
GROUP BY doc_id
"""

SITE_DOCS_MULTILINE_READ_SQL = f"""
SELECT doc_id, json_extract_string(b, '$.dc_id') AS dc_id,
       json_extract_string(b, '$.status') AS status,
       CASE WHEN json_type(b, '$.source') = 'OBJECT'
            THEN CAST(len(json_keys(b, '$.source')) AS INTEGER) END AS sensors
FROM (SELECT DISTINCT doc_id, b FROM {_SAFE_DOCS}) WHERE {_OK}
"""

SITE_DC_SENSOR_STATS_SQL = f"""
WITH d AS (SELECT DISTINCT doc_id, b FROM {_SAFE_DOCS} WHERE {_OK}),
s AS (
  SELECT doc_id, {_child('temp', 'long')} AS temp, {_child('c02_level', 'long')} AS c02
  FROM ({_entries("d")}))
SELECT json_extract_string(d.b, '$.dc_id') AS dc_id, count(DISTINCT d.doc_id) AS docs,
       count(s.doc_id) AS readings, avg(s.temp) AS avg_temp, max(s.c02) AS max_c02
FROM d LEFT JOIN s ON s.doc_id = d.doc_id
GROUP BY 1
"""
