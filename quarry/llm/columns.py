"""Names of helper columns and of a caller's columns, kept apart."""

from __future__ import annotations

from pyspark.sql import DataFrame


def own_prefix(df: DataFrame) -> str:
    """More underscores than any column name of ``df`` starts with."""
    return "_" * (1 + max((len(c) - len(c.lstrip("_")) for c in df.columns), default=0))


def renamed(df: DataFrame, *used: str) -> DataFrame:
    """``df`` with all columns but ``used`` named by their place, so that no name clashes or holds a
    dot, which ``mapInArrow`` can't take. ``toDF`` gives the names back."""
    return df.toDF(*(c if c in used else f"column {i}" for i, c in enumerate(df.columns)))
