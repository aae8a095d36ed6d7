"""Line parsers for application logs and tab/space separated dictionaries.

Every parser is a set of regular-expression and cast expressions evaluated inside the JVM,
so parsing runs in whole-stage generated code with no Python on the executors. Strict
parsers that must not guess (play counts, alias pairs) fail the job with ``raise_error``
naming the offending line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.parse import DATETIME_PREFIX, int32_text

# A log line: 19-character date-time, one space or tab, then a run of capital letters.
LOG_HEAD = r"^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})[ \t]([A-Z]+)"
# The rest of an ingested line after the level run.
LOG_REST = r"^\S* \[worker-([0-9]+)\] (\S+) - (.*)\z"
PLAY_LINE = r"^([0-9]+) ([0-9]+) ([0-9]+)\z"
# Characters at or below U+0020 (spaces, tabs, control characters) at either end.
EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+\z"


def log_time(value: Column) -> Column:
    """The leading date-time when the line fits the log layout, else null."""
    stamp = F.regexp_extract(value, LOG_HEAD, 1)
    return F.when(value.rlike(LOG_HEAD), stamp.try_cast("timestamp_ntz"))


def log_level(value: Column) -> Column:
    return F.regexp_extract(value, LOG_HEAD, 2)


def parse_log_lines(lines: DataFrame, col: str = "value") -> DataFrame:
    """(time, level) of every fitting line; other lines are dropped.

    A line fits when its first 19 characters are a real ``yyyy-MM-dd HH:mm:ss`` date-time,
    followed by exactly one space or tab and at least one capital letter; the level is the
    whole run of capitals (so ``Info`` gives ``I``).
    """
    v = F.col(col)
    parsed = lines.select(log_time(v).alias("time"), log_level(v).alias("level"))
    return parsed.filter(F.col("time").isNotNull())


def log_reject_reason(value: Column) -> Column:
    """Why a line does not fit the log rule, or null when it fits."""
    head = F.substring(value, 1, 19)
    return (
        F.when(F.length(value) < 21, F.lit("short_line"))
        .when(~head.rlike(DATETIME_PREFIX + r"\z"), F.lit("bad_layout"))
        .when(head.try_cast("timestamp_ntz").isNull(), F.lit("bad_time"))
        .when(~value.rlike(LOG_HEAD), F.lit("no_level"))
    )


def parse_log_records(lines: DataFrame, col: str = "value") -> DataFrame:
    """Fitting lines as (time, level, worker, component, message).

    After the level the line must read ``[worker-N] component - message``; lines that fit
    the time/level rule but not this layout keep time and level with the rest null.
    """
    v = F.col(col)
    fits = lines.select(
        v.alias("_line"), log_time(v).alias("time"), log_level(v).alias("level")
    ).filter(F.col("time").isNotNull())
    line = F.col("_line")
    rest = F.substring(line, F.length(F.regexp_extract(line, LOG_HEAD, 0)) + 1, F.lit(1 << 30))
    ok = rest.rlike("(?s)" + LOG_REST)
    return fits.select(
        "time",
        "level",
        F.when(ok, F.regexp_extract(rest, "(?s)" + LOG_REST, 1).try_cast("int")).alias("worker"),
        F.when(ok, F.regexp_extract(rest, "(?s)" + LOG_REST, 2)).alias("component"),
        F.when(ok, F.regexp_extract(rest, "(?s)" + LOG_REST, 3)).alias("message"),
    )


def parse_int_fields(lines: DataFrame, names=("user", "artist", "count"), col: str = "value") -> DataFrame:
    """Lines of exactly three non-negative integers separated by single spaces, as longs.

    Any other line fails the whole job with an error naming the line.
    """
    v = F.col(col)
    ok = v.rlike(PLAY_LINE)
    parts = [F.regexp_extract(v, PLAY_LINE, i + 1).try_cast("bigint") for i in range(len(names))]
    bad = F.raise_error(F.concat(F.lit("malformed line: "), F.coalesce(v, F.lit("<null>"))))
    return lines.select(
        *[F.when(ok & p.isNotNull(), p).otherwise(bad).alias(n) for p, n in zip(parts, names)]
    )


def split_first_tab(value: Column) -> tuple[Column, Column, Column]:
    """(has a tab, text before the first tab, text after it)."""
    pos = F.instr(value, "\t")
    return pos > 0, F.substring_index(value, "\t", 1), F.substring(value, pos + 1, F.lit(1 << 30))


def parse_id_name(lines: DataFrame, col: str = "value") -> DataFrame:
    """Dictionary lines ``id<TAB>name`` as (id int, name).

    The id is an optional sign and digits in the 32-bit range with no blanks; lines with no
    tab or a bad id are dropped. The name is everything after the first tab with characters
    at or below U+0020 removed from both ends; inner tabs stay.
    """
    v = F.col(col)
    has_tab, head, tail = split_first_tab(v)
    parsed = lines.select(
        has_tab.alias("_tab"),
        int32_text(head).alias("id"),
        F.regexp_replace(tail, EDGE_CONTROL, "").alias("name"),
    )
    return parsed.filter(F.col("_tab") & F.col("id").isNotNull()).select("id", "name")


def id_name_reject_reason(value: Column) -> Column:
    """``no_tab`` or ``bad_id`` for dictionary lines the name parser drops, else null."""
    return F.when(F.instr(value, "\t") == 0, F.lit("no_tab")).when(
        int32_text(F.substring_index(value, "\t", 1)).isNull(), F.lit("bad_id")
    )


def parse_alias_pairs(lines: DataFrame, col: str = "value") -> DataFrame:
    """Alias lines ``alias_id<TAB>canonical_id`` as two ints.

    Lines whose first field is empty are dropped. Any other line must be exactly two
    32-bit integers or the job fails naming the line.
    """
    v = F.col(col)
    fields = F.split(v, "\t", -1)
    first = F.get(fields, 0)
    kept = lines.filter(first != F.lit(""))
    fields = F.split(F.col(col), "\t", -1)
    a, b = int32_text(F.get(fields, 0)), int32_text(F.get(fields, 1))
    ok = (F.size(fields) == 2) & a.isNotNull() & b.isNotNull()
    bad = F.raise_error(F.concat(F.lit("malformed alias line: "), F.col(col)))
    return kept.select(
        F.when(ok, a).otherwise(bad).alias("alias_id"),
        F.when(ok, b).otherwise(bad).alias("canonical_id"),
    )
