"""Wide-column cell tables: (row_key, family, qualifier, value bytes).

A *put* writes one cell per non-null column of a row; it replaces the cell with the same
row key, family and qualifier. Applying a sequence of puts keeps, per cell, the value of
the last put that wrote it. Here the sequence is a sortable ordering column, so applying
any number of puts is one aggregation (``max_by``) instead of a row-at-a-time client loop.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from quarry.session import cut_lineage

CELL_SCHEMA = StructType(
    [
        StructField("row_key", StringType()),
        StructField("family", StringType()),
        StructField("qualifier", StringType()),
        StructField("value", BinaryType()),
    ]
)
CELL_KEY = ["row_key", "family", "qualifier"]


def rows_to_puts(
    df: DataFrame, row_key: str, family: str, qualifiers: Sequence[str], order: Column
) -> DataFrame:
    """Encode rows as puts: one (row_key, family, qualifier, value, seq) per non-null column.

    Values are the UTF-8 bytes of the column's text; rows with a null key write nothing.
    Columns are cast to text first because ``unpivot`` needs one value type.
    """
    keyed = df.filter(F.col(row_key).isNotNull()).select(
        F.col(row_key).alias("row_key"),
        order.alias("seq"),
        *[F.col(q).cast("string").alias(q) for q in qualifiers],
    )
    long = keyed.unpivot(["row_key", "seq"], list(qualifiers), "qualifier", "text")
    return long.filter(F.col("text").isNotNull()).select(
        "row_key",
        F.lit(family).alias("family"),
        "qualifier",
        F.encode("text", "UTF-8").alias("value"),
        "seq",
    )


def apply_puts(cells: DataFrame | None, puts: DataFrame) -> DataFrame:
    """The cell table after applying ``puts`` (with a ``seq`` ordering) to ``cells``.

    Existing cells rank before every put. Per cell the value with the greatest ``seq``
    wins; ``max_by`` aggregates partially, so a hot row key never gathers in one buffer.
    """
    pool = puts.select(*CELL_KEY, "value", F.struct(F.lit(1).alias("p"), F.col("seq").alias("s")).alias("o"))
    if cells is not None:
        prior = cells.select(
            *CELL_KEY,
            "value",
            F.struct(F.lit(0).alias("p"), F.lit(None).cast(puts.schema["seq"].dataType).alias("s")).alias("o"),
        )
        pool = prior.unionByName(pool)
    return pool.groupBy(*CELL_KEY).agg(F.max_by("value", "o").alias("value"))


def cell_put(
    cells: DataFrame | None,
    df: DataFrame,
    row_key: str,
    family: str,
    qualifiers: Sequence[str],
    order: Column,
) -> DataFrame:
    """Put every row of ``df`` (in ``order``) into the cell table ``cells`` (or an empty one)."""
    return apply_puts(cells, rows_to_puts(df, row_key, family, qualifiers, order))


def store_cells(cells: DataFrame, path: str) -> DataFrame:
    """Store cells in the new folder ``path``, in buckets of the cell key, and return them as a table.

    The buckets are as many as a shuffle has partitions, so puts can be joined to them as they lie.
    """
    spark = cells.sparkSession
    name = f"cells_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cells.select(*CELL_KEY, "value").write.bucketBy(buckets, *CELL_KEY).sortBy(*CELL_KEY).option("path", path).saveAsTable(name)
    return spark.table(name)


def put_into_stored(stored: DataFrame, puts: DataFrame) -> DataFrame:
    """The cells of :func:`store_cells` after ``puts``. Only the puts are shuffled, however large the table is."""
    # Stored first: a family that is the same in all puts would otherwise drop out of the join key, and the buckets not fit it.
    last = cut_lineage(puts.groupBy(*CELL_KEY).agg(F.max_by("value", "seq").alias("new")))
    return stored.join(last, CELL_KEY, "full").select(*CELL_KEY, F.coalesce("new", "value").alias("value"))
