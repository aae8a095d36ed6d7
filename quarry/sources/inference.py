"""Tables of text, such as CSV files, stored with column types that are found from their data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHOLE = r"^[+-]?[0-9]+\z"
DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def column_types(text: DataFrame, missing: Sequence[str] = ("", "?")) -> DataFrame:
    """``field``, ``type``, ``filled`` and ``missing`` for each column of text, from one aggregate.

    The type is the first of int, bigint, double, boolean and string that fits all values, so it
    depends neither on their order nor on the number of files. Texts in ``missing`` are no values.
    """
    def fits(v: Column, test: Column) -> Column:
        return F.coalesce(F.bool_and(F.when(v.isNotNull(), F.coalesce(test, F.lit(False)))), F.lit(False))

    found = []
    for c in text.columns:
        v = present(c, missing)
        whole = v.rlike(WHOLE)
        kind = F.when(fits(v, whole & v.try_cast("int").isNotNull()), "int").when(
            fits(v, whole & v.try_cast("bigint").isNotNull()), "bigint").when(fits(v, v.rlike(DECIMAL)), "double").when(
            fits(v, F.lower(v).isin("true", "false")), "boolean").otherwise("string")
        found.append(F.struct(F.lit(c).alias("field"), kind.alias("type"), F.count(v).alias("filled"),
                              (F.count("*") - F.count(v)).alias("missing")))
    return text.agg(F.array(*found).alias("fields")).select(F.inline("fields"))


def present(column: str, missing: Sequence[str]) -> Column:
    """The text of a column, null where it stands for a missing value."""
    return F.when(~F.col(f"`{column}`").isin(*missing), F.col(f"`{column}`"))


def load_inferred(text: DataFrame, path: str, missing: Sequence[str] = ("", "?")) -> DataFrame:
    """Store a table of text as Parquet with the types found from its data; returns :func:`column_types`."""
    found = column_types(text, missing).collect()
    text.select(*(present(r.field, missing).cast(r.type).alias(r.field) for r in found)).write.parquet(path)
    return text.sparkSession.createDataFrame(found, "field string, type string, filled long, missing long")
