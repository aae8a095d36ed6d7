"""Nested data: JSON text to tables and back, structs, arrays and maps.

Schemas are declared wherever the job knows them (no inference pass); objects whose keys
are data are read as maps, so the schema does not grow with the number of distinct keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.json import is_json_value, object_entries


def json_array_to_rows(df: DataFrame, col: str, element_schema: str, keep: Sequence[str] = ()) -> DataFrame:
    """A text holding a top-level JSON array gives one row per element: ``pos`` (0-based)
    and the element's fields."""
    arr = F.from_json(F.col(col), f"array<struct<{element_schema}>>")
    return df.select(*keep, F.posexplode(arr).alias("pos", "__e")).select(*keep, "pos", "__e.*")


def json_extract_paths(df: DataFrame, col: str, paths: dict[str, str], keep: Sequence[str] = ()) -> DataFrame:
    """Values by JSON path as text, with no schema: ``{"name": "$.a.b"}``. Text that isn't
    exactly one JSON value gives nulls."""
    checked = df.select(*keep, F.when(is_json_value(col), F.col(col)).alias("__json"))
    return checked.select(*keep, *[F.get_json_object("__json", p).alias(n) for n, p in paths.items()])


def rows_to_json(df: DataFrame, name: str = "value") -> DataFrame:
    """Each row serialised once as a JSON document (write it with a text sink, not the JSON
    writer, or it would be encoded a second time)."""
    return df.select(F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias(name))


def explode_dynamic_keys(
    df: DataFrame, col: str, child_schema: str, key_name: str = "key", keep: Sequence[str] = ()
) -> DataFrame:
    """An object whose keys change between documents, one row per child: the key, the child
    as JSON text (``child``) and its fields parsed under ``child_schema`` (struct ``c``).
    Children with different field sets all parse; missing fields are null."""
    entries = object_entries(F.from_json(col, "map<string,string>"), F.from_json(col, "map<string,variant>"))
    entries = df.select(*keep, F.inline(entries).alias(key_name, "child"))
    return entries.select(*keep, key_name, "child", F.from_json("child", child_schema).alias("c"))


def is_int32_key(k: Column) -> Column:
    """True for a key that is an optional minus and digits within the signed 32-bit range."""
    return k.rlike(r"^-?[0-9]+\z") & k.try_cast("int").isNotNull()


def count_numeric_keys(obj_text: Column) -> Column:
    """Number of distinct keys of a JSON object that are 32-bit integers (optional minus and
    digits, no blanks); null when the text is not an object."""
    keys = F.array_distinct(F.json_object_keys(obj_text))
    return F.size(F.filter(keys, is_int32_key))


def composite_id(cols: Sequence[str], sep: str = "_") -> Column:
    """Fields joined with ``sep``; a null part is written as ``null`` (``concat_ws`` alone
    would skip it)."""
    return F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in cols])


def nest_records(df: DataFrame, parent: Sequence[str], child: Sequence[str], name: str = "items") -> DataFrame:
    """Parent columns plus the sorted list of child structs per parent.

    The whole group becomes one list, so this suits bounded groups; for groups of unknown
    size split the parent by a hashed sub-key first (see the physician nesting job).
    """
    return df.groupBy(*parent).agg(
        F.sort_array(F.collect_list(F.struct(*[F.col(c) for c in child]))).alias(name)
    )
