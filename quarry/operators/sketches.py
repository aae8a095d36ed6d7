"""Answers over very many values from small summaries that Spark merges.

* :func:`most_frequent` - the exact top groups by rows, without shuffling all groups
* :func:`distinct_values`, :func:`shared_values` - distinct and common values of columns (theta sketches)
* :func:`summarize_days`, :func:`quartiles_to_date` - quartiles of any period from one summary a day (KLL sketches)
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import cut_lineage

#: Counters in each of the two rows of the count-min sketch.
COUNTERS = 1 << 16
#: Theta sketches of 2^14 hashes: a standard error under 1% of the values that two columns have together.
THETA_SIZE = 14
#: KLL sketches of this size give ranks within 0.4%.
KLL_SIZE = 800


def most_frequent(
    rows: DataFrame, keys: Sequence[str], k: int, count: Callable[[DataFrame], DataFrame], counters: int = COUNTERS,
) -> DataFrame:
    """The groups with a ``rank`` of at most ``k`` by their number of rows, all ties included.

    ``count`` turns rows into one row per group with its exact number in column ``rows``, which may
    leave rows out (such as repeated ones) but not add any. It only sees groups that can be among
    the first. These are found by a count-min sketch: two hashes of a group name two counters, and
    each of them is at least as high as the group's number of rows. ``rank`` is 1 plus the number of
    groups with more rows.
    """
    name = F.xxhash64(*keys)
    cells = [F.pmod(name, F.lit(counters)), F.pmod(F.xxhash64(name, F.lit("second")), F.lit(counters))]
    sketch = cut_lineage(rows.select(F.posexplode(F.array(*cells)).alias("line", "cell")).groupBy("line", "cell").count())

    def within(found: DataFrame, line: int, counts: DataFrame) -> DataFrame:
        chosen = counts.filter(F.col("line") == line).select(F.col("cell").alias("__cell"))
        return found.join(F.broadcast(chosen), cells[line] == F.col("__cell"), "left_semi")

    # The k-th largest number in any k groups is a lower bound for the k-th largest of all.
    highest = sketch.filter("line = 0").orderBy(F.desc("count"), "cell").limit(k)
    first = count(within(rows, 0, highest)).orderBy(F.desc("rows")).limit(k).agg(F.min("rows"), F.count("*")).first()
    least = first[0] if first[1] == k else 0
    likely = sketch.filter(F.col("count") >= least)
    groups = cut_lineage(count(within(within(rows, 0, likely), 1, likely)).filter(F.col("rows") >= least))
    # Ranks are found for the few different numbers, not over all groups in one task.
    numbers = groups.groupBy("rows").agg(F.count("*").alias("groups"))
    before = Window.orderBy(F.desc("rows")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = numbers.select("rows", (1 + F.coalesce(F.sum("groups").over(before), F.lit(0))).cast("int").alias("rank"))
    return groups.join(F.broadcast(ranks.filter(F.col("rank") <= k)), "rows")


def distinct_values(df: DataFrame, prefix: str) -> DataFrame:
    """``column`` (with ``prefix`` before its name) and a ``sketch`` of the distinct values of each column.

    Values count as exact text and nulls are left out. One pass over the table serves all columns.
    """
    # Sketches ignore empty text, so each value gets a letter before it.
    sketches = df.agg(*(F.theta_sketch_agg(F.concat(F.lit("v"), F.col(f"`{c}`").cast("string")), THETA_SIZE).alias(f"c{i}")
                        for i, c in enumerate(df.columns)))
    return sketches.select(F.inline(F.array(*(
        F.struct(F.lit(prefix + c).alias("column"), F.col(f"c{i}").alias("sketch")) for i, c in enumerate(df.columns)))))


def shared_values(sketches: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """For each pair of columns, roughly how many distinct values each has and how many both have."""
    sketches = cut_lineage(sketches)
    asked = sketches.sparkSession.createDataFrame(pairs, "left_column string, right_column string")
    for side in ("left", "right"):
        asked = asked.join(sketches.select(F.col("column").alias(f"{side}_column"), F.col("sketch").alias(side)), f"{side}_column")
    both = F.theta_intersection("left", "right")
    return asked.select("left_column", "right_column", *(
        F.theta_sketch_estimate(s).cast("long").alias(n) for s, n in (("left", "left_values"), ("right", "right_values"), (both, "shared"))))


def summarize_days(values: DataFrame, day: str, value: str) -> DataFrame:
    """One row per day: ``day``, the number of values and a ``sketch`` of them."""
    return values.groupBy(F.col(day).alias("day")).agg(
        F.count(value).alias("values"), F.kll_sketch_agg_double(value, KLL_SIZE).alias("sketch"))


def quartiles_to_date(days: DataFrame, period: Column) -> DataFrame:
    """For each day, the number and approximate quartiles of all values since its ``period`` began.

    Takes the rows of :func:`summarize_days`, at most a few hundred in a period; a day may have several.
    """
    so_far = Window.partitionBy(period).orderBy("day")
    merged = days.select("day", F.sum("values").over(so_far).alias("values"), F.kll_merge_agg_double("sketch", KLL_SIZE).over(so_far).alias("sketch"))
    quartiles = {n: F.kll_sketch_get_quantile_double("sketch", F.lit(q)) for n, q in (("q25", 0.25), ("median", 0.5), ("q75", 0.75))}
    return merged.dropDuplicates(["day"]).select("day", "values", *(q.alias(n) for n, q in quartiles.items()))
