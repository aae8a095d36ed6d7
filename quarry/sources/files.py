"""File readers and writers.

Every reader returns a lazy DataFrame; every writer is one Spark write action. CSV readers accept line breaks inside quoted
fields; such files can't be split. A caller who knows that a feed has no such line breaks says
``line_breaks=False``, and large files are then read by several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


#: CSV in which every text comes back as it was: quotes inside a field are doubled, blanks stay, and
#: the line end is fixed, as Spark would otherwise guess it from line breaks inside the first fields.
EXACT_CSV = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "lineSep": "\n"}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the default parallelism when it has fewer input partitions.

    For CPU-heavy first stages (JSON parsing, wide writes): a table stored as a few large
    row groups or unsplittable files is otherwise processed by a few tasks. Splittable
    inputs of any size already have enough partitions, so this only adds a (small) shuffle
    when the input itself is small or unsplittable. Filters and column pruning still reach
    the scan below the repartition.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def csv_scan(spark: SparkSession, path: str, null_value: str | None = None, line_breaks: bool = True) -> DataFrame:
    """CSV with a header line; every column is read as text.

    With a ``null_value`` marker (such as ``\\N``), only that marker reads as null and a
    quoted empty field stays an empty string; by default both read as null.
    """
    reader = spark.read.option("header", True).option("inferSchema", False).option("multiLine", line_breaks)
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    return reader.csv(path)


def csv_scan_typed(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    null_value: str | None = None,
    header: bool = True,
    line_breaks: bool = True,
) -> DataFrame:
    """CSV under a declared schema: no inference pass, and ``null_value`` reads as null."""
    reader = spark.read.schema(schema).option("header", header).option("multiLine", line_breaks)
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    return reader.csv(path)


def delimited_scan(
    spark: SparkSession, path: str, fmt: str = "csv", sep: str = "|", header: bool = True,
    null_value: str | None = None, line_breaks: bool = True,
) -> DataFrame:
    """Delimited text (pipe by default) with or without a header, all columns as text."""
    reader = (
        spark.read.format(fmt)
        .option("sep", sep)
        .option("header", header)
        .option("inferSchema", False)
        .option("multiLine", line_breaks)
    )
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    return reader.load(path)


def text_scan(spark: SparkSession, path: str) -> DataFrame:
    """One row per line, in a single ``value`` column."""
    return spark.read.text(path)


def json_lines_scan(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """JSON lines (one object per line); the schema is inferred unless one is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def json_variant_scan(spark: SparkSession, path: str) -> DataFrame:
    """JSON files that span lines as one ``value`` of type variant per file, without a schema."""
    return spark.read.options(multiLine=True, singleVariantColumn="value").json(path).select("value")


def csv_sink(
    df: DataFrame, path: str, header: bool = True, mode: str = "overwrite",
    null_value: str | None = None,
) -> None:
    """Write CSV; ``mode='errorifexists'`` refuses to touch an existing folder.

    Values are written exactly: Spark's CSV writer would otherwise strip leading and
    trailing blanks from text. With ``null_value`` nulls are written as that marker, so
    they stay distinct from empty strings.
    """
    writer = df.write.option("ignoreLeadingWhiteSpace", False).option(
        "ignoreTrailingWhiteSpace", False
    )
    if null_value is not None:
        writer = writer.option("nullValue", null_value)
    writer.csv(path, mode=mode, header=header)


def partitioned_sink(df: DataFrame, path: str, by: Sequence[str], fmt: str = "csv", **options) -> None:
    """Overwrite a ``col=value/`` folder tree, one sub-folder per value of ``by``."""
    df.write.mode("overwrite").partitionBy(*by).format(fmt).options(**options).save(path)


@contextmanager
def open_writers(spark: SparkSession, most: int) -> Iterator[None]:
    """Let each task of a partitioned write keep up to ``most`` files open at once.

    By default Spark sorts a task's rows by partition value first, which takes memory, and disk
    when they don't fit. Here only a task that meets more values than ``most`` sorts what is left.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, most)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def json_sink(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write JSON lines; fails by default when the target exists."""
    df.write.json(path, mode=mode)


def single_file_sink(df: DataFrame, path: str, fmt: str = "json", light: bool = False) -> None:
    """Overwrite ``path`` with exactly one part file.

    ``repartition(1)`` rather than ``coalesce(1)``: the upstream work still runs in
    parallel and only the final write is funnelled through one task. Suited to small
    results and exports; large tables should keep many files.

    With ``light`` (``df`` is a stored table, or little more) the writing task also reads the
    table: its compressed columns are much smaller than the rows that a shuffle would send.
    """
    (df.coalesce(1) if light else df.repartition(1)).write.mode("overwrite").format(fmt).save(path)


def parquet_sink(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write Parquet (nested columns kept); ``mode='append'`` adds files to the folder."""
    df.write.parquet(path, mode=mode)


def text_sink(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a single string column as text lines (for JSON documents built with ``to_json``)."""
    df.write.mode(mode).text(path)
