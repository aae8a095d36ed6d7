"""Few CSV files of similar size from many small ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sources.files import EXACT_CSV

FILE_BYTES = 1_100_000
GOLDEN = 0.6180339887498949


def compact_csv(
    spark: SparkSession, source: str, target: str, schema: str, null_value: str, file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Rewrite all headerless CSV files below ``source`` as files of about ``file_bytes`` in ``target``.

    Returns ``file``, ``rows`` and ``bytes`` of each new file, found by reading them. ``null_value``
    marks nulls in both folders, so empty text stays different. ``target`` is replaced. Sizes are
    similar as long as single lines are much shorter than a file.

    The source files are laid end to end in the order of their paths, and each new file takes the next
    ``file_bytes``. So the lines of a source file go to few new files, and they are moved once, unsorted.
    """
    options = {**EXACT_CSV, "nullValue": null_value, "multiLine": "true"}
    lines = spark.read.schema(schema).options(recursiveFileLookup="true", **options).csv(source)
    # Spark can't tell the size of a CSV file beforehand, so the lines are measured as they will be written.
    written = F.octet_length(F.to_csv(F.struct("*"), {k: v for k, v in options.items() if k != "multiLine"})) + 1
    source_file = F.col("_metadata.file_path").alias("source")
    sizes = lines.groupBy(source_file).agg(F.sum(written).alias("size"))
    # One row for each source file.
    ends = sizes.withColumn("end", F.sum("size").over(Window.orderBy("source"))).persist()
    total = ends.agg(F.max("end")).first()[0] or 0
    n = max(1, round(total / file_bytes))
    # Multiples of the golden ratio spread any stretch of lines evenly over the place of their source file,
    # so a stretch of long lines doesn't make one new file larger.
    share = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) * GOLDEN % 1
    place = F.floor((F.col("end") - F.col("size") * share) * n / max(1, total))
    placed = lines.select(F.struct("*").alias("line"), source_file).join(F.broadcast(ends), "source").select(
        "line", F.least(place, F.lit(n - 1)).cast("int").alias("place"))
    placed.repartitionById(n, "place").select("line.*").write.mode("overwrite").options(**options).csv(target)
    ends.unpersist()
    back = spark.read.schema(schema).options(**options).csv(target)
    return back.groupBy(F.col("_metadata.file_name").alias("file"), F.col("_metadata.file_size").alias("bytes")).agg(
        F.count("*").alias("rows")).select("file", "rows", "bytes")
