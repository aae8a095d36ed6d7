"""JSON helpers as column expressions: validity checks and schema-declared parsing.

Spark's JSON reader keeps the fields it can read and nulls the others ("partial results"),
which is what the device and sensor feeds need: a quoted number nulls that one field, not
the whole record. The helpers below add the checks the reader does not make itself.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_json_value(c: Column | str) -> Column:
    """True when the text is exactly one complete JSON value other than ``null``, with any white
    space around it. Single quotes and numbers such as ``NaN`` aren't JSON.

    The text is read as the only element of an array and as the value of an object's field. Text
    that goes on after its first value can close one of the two early, but never both.
    """
    c = _col(c)
    alone = F.json_array_length(F.concat(F.lit("["), c, F.lit("]"))) == 1
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    field = F.from_json(F.concat(F.lit('{"value":'), c, F.lit("}")), "value string", strict)["value"]
    return F.coalesce(alone & field.isNotNull(), F.lit(False))


def is_json_object(c: Column | str) -> Column:
    """True when the text is exactly one complete JSON object."""
    return F.coalesce(_col(c).rlike(r"^[ \t\r\n]*\{"), F.lit(False)) & is_json_value(c)


def json_text(value: Column) -> Column:
    """The text of a variant that holds a JSON string; null for any other JSON type."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def object_entries(texts: Column, values: Column) -> Column:
    """The entries of a JSON object as an array of ``key`` and ``value``, each value as JSON text.

    Takes the same object read as ``map<string,string>`` and as ``map<string,variant>``. The first
    keeps numbers and nested values as they are; the second tells texts, which need their quotes,
    and nulls from them. Where it is null, because nested keys repeat, the first alone counts.
    """
    def text(entry: Column, value: Column) -> Column:
        quoted = F.when(F.schema_of_variant(value) == "STRING", F.to_json(value))
        return F.struct(entry["key"].alias("key"), F.coalesce(quoted, entry["value"], F.lit("null")).alias("value"))

    kinds = F.coalesce(F.map_values(values), F.array().cast("array<variant>"))
    return F.zip_with(F.map_entries(texts), kinds, text)
