"""Listening-count jobs: parse play lines and artist dictionaries, resolve alias ids and
report per artist and per listener.

Play lines are ``user artist count``; the artist dictionary is ``id<TAB>name``; the alias
dictionary maps an alias id to its canonical id. Alias resolution takes one hop (a target
that is itself an alias is not followed); an alias listed with several targets uses the
largest one. Dictionaries are catalogues that grow slowly, so the alias map is broadcast
after its size has been measured; above the bound the join shuffles instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import relational as rel
from quarry.operators.closure import follow_chains
from quarry.operators.text import (
    id_name_reject_reason,
    parse_alias_pairs,
    parse_id_name,
    parse_int_fields,
)
from quarry.sources.files import read_table


def plays_parse(spark: SparkSession, folder: str) -> DataFrame:
    return parse_int_fields(read_table(spark, folder, "play_lines"))


def artist_names_parse(spark: SparkSession, folder: str) -> DataFrame:
    return parse_id_name(read_table(spark, folder, "artist_lines"))


def artist_alias_parse(spark: SparkSession, folder: str) -> DataFrame:
    return parse_alias_pairs(read_table(spark, folder, "alias_lines"))


def artist_lines_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    lines = read_table(spark, folder, "artist_lines")
    checked = lines.select(F.col("value").alias("line"), id_name_reject_reason(F.col("value")).alias("reason"))
    return checked.filter(F.col("reason").isNotNull())


def alias_map(aliases: DataFrame) -> DataFrame:
    """One target per alias id: the largest canonical id listed for it."""
    return aliases.groupBy("alias_id").agg(F.max("canonical_id").alias("canonical_id"))


def canonicalize_ids(df: DataFrame, col: str, aliases: DataFrame) -> DataFrame:
    """Replace ``col`` by its canonical id when it is an alias id (one hop), else keep it."""
    amap = rel.broadcast_if_small(
        alias_map(aliases).select(
            F.col("alias_id").cast("bigint").alias("__alias"),
            F.col("canonical_id").cast("bigint").alias("__canon"),
        )
    )
    joined = df.join(amap, df[col] == amap["__alias"], "left")
    return joined.select(
        *[F.coalesce("__canon", col).alias(col) if c == col else F.col(c) for c in df.columns]
    )


def plays_canonical(spark: SparkSession, folder: str) -> DataFrame:
    plays = plays_parse(spark, folder)
    return canonicalize_ids(plays, "artist", artist_alias_parse(spark, folder))


def user_play_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per listener: total plays and distinct canonical artists."""
    plays = plays_canonical(spark, folder)
    return plays.groupBy("user").agg(
        F.sum("count").alias("plays"), F.count_distinct("artist").alias("artists")
    )


def artist_top_plays(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` most played canonical artists with their (smallest) dictionary name."""
    plays = plays_canonical(spark, folder)
    top = (
        plays.groupBy("artist")
        .agg(F.sum("count").alias("plays"))
        .orderBy(F.desc("plays"), F.asc("artist"))
        .limit(k)
    )
    names = artist_names_parse(spark, folder).groupBy("id").agg(F.min("name").alias("name"))
    named = top.join(names, top["artist"] == names["id"], "left")
    return named.select("artist", "name", "plays").orderBy(F.desc("plays"), F.asc("artist"))


def artist_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Artist ids listed with two or more distinct names."""
    names = artist_names_parse(spark, folder)
    return (
        names.groupBy("id")
        .agg(F.count_distinct("name").alias("names"), F.min("name").alias("first_name"))
        .filter(F.col("names") >= 2)
    )


def plays_describe(spark: SparkSession, folder: str) -> DataFrame:
    """count, mean, sample stddev, min and max of user, artist and count, as doubles."""
    plays = plays_parse(spark, folder)
    from quarry.operators.profile import describe_columns

    return describe_columns(plays, ["user", "artist", "count"])


def artist_alias_closure(spark: SparkSession, folder: str) -> DataFrame:
    """Every alias id followed through alias chains to its final canonical id."""
    amap = alias_map(artist_alias_parse(spark, folder))
    chains = follow_chains(amap, "alias_id", "canonical_id")
    return chains.select(
        F.col("start").alias("alias_id"), F.col("final").alias("final_id"),
        F.col("hops").cast("int").alias("hops"),
    )


# Check SQL (DuckDB dialect) used by the test-suite.
PLAYS_PARSE_SQL = """
SELECT CAST(split_part(value, ' ', 1) AS BIGINT) AS "user", CAST(split_part(value, ' ', 2) AS BIGINT) AS artist,
       CAST(split_part(value, ' ', 3) AS BIGINT) AS count
FROM play_lines
"""

ALIAS_PARSE_SQL = """
SELECT CAST(split_part(value, chr(9), 1) AS INTEGER) AS alias_id,
       CAST(split_part(value, chr(9), 2) AS INTEGER) AS canonical_id
FROM alias_lines WHERE split_part(value, chr(9), 1) <> ''
"""

ARTIST_NAMES_PARSE_SQL = """
SELECT CAST(head AS INTEGER) AS id,
       regexp_replace(regexp_replace(tail, '^[\\x00-\\x20]+', ''), '[\\x00-\\x20]+$', '') AS name
FROM (SELECT split_part(value, chr(9), 1) AS head, substr(value, strpos(value, chr(9)) + 1) AS tail, value
      FROM artist_lines WHERE strpos(value, chr(9)) > 0)
WHERE regexp_full_match(head, '[+-]?[0-9]+') AND TRY_CAST(head AS INTEGER) IS NOT NULL
"""

ARTIST_LINES_QUARANTINE_SQL = """
SELECT value AS line,
  CASE WHEN strpos(value, chr(9)) = 0 THEN 'no_tab' ELSE 'bad_id' END AS reason
FROM artist_lines
WHERE strpos(value, chr(9)) = 0
   OR NOT (regexp_full_match(split_part(value, chr(9), 1), '[+-]?[0-9]+')
           AND TRY_CAST(split_part(value, chr(9), 1) AS INTEGER) IS NOT NULL)
"""

PLAYS_CANONICAL_SQL = f"""
WITH a AS (SELECT alias_id, max(canonical_id) AS canonical_id FROM ({ALIAS_PARSE_SQL}) GROUP BY 1)
SELECT p."user", coalesce(a.canonical_id, p.artist) AS artist, p.count
FROM ({PLAYS_PARSE_SQL}) p LEFT JOIN a ON p.artist = a.alias_id
"""

USER_PLAY_TOTALS_SQL = f"""
SELECT "user", CAST(sum(count) AS BIGINT) AS plays, count(DISTINCT artist) AS artists
FROM ({PLAYS_CANONICAL_SQL}) GROUP BY 1
"""

ARTIST_TOP_PLAYS_SQL = f"""
WITH t AS (SELECT artist, CAST(sum(count) AS BIGINT) AS plays FROM ({PLAYS_CANONICAL_SQL}) GROUP BY 1
           ORDER BY plays DESC, artist LIMIT 20),
n AS (SELECT id, min(name) AS name FROM ({ARTIST_NAMES_PARSE_SQL}) GROUP BY 1)
SELECT t.artist, n.name, t.plays FROM t LEFT JOIN n ON n.id = t.artist
"""

ARTIST_NAME_CONFLICTS_SQL = f"""
SELECT id, count(DISTINCT name) AS names, min(name) AS first_name
FROM ({ARTIST_NAMES_PARSE_SQL}) GROUP BY 1 HAVING count(DISTINCT name) >= 2
"""

PLAYS_DESCRIBE_SQL = f"""
WITH p AS ({PLAYS_PARSE_SQL})
SELECT 'count' AS summary, CAST(count("user") AS DOUBLE) AS "user", CAST(count(artist) AS DOUBLE) AS artist,
       CAST(count(count) AS DOUBLE) AS count FROM p
UNION ALL SELECT 'mean', avg("user"), avg(artist), avg(count) FROM p
UNION ALL SELECT 'stddev', stddev_samp("user"), stddev_samp(artist), stddev_samp(count) FROM p
UNION ALL SELECT 'min', min("user"), min(artist), min(count) FROM p
UNION ALL SELECT 'max', max("user"), max(artist), max(count) FROM p
"""

ARTIST_ALIAS_CLOSURE_SQL = f"""
WITH RECURSIVE a AS (SELECT alias_id, max(canonical_id) AS canonical_id FROM ({ALIAS_PARSE_SQL}) GROUP BY 1),
walk(start, cur, hops, path) AS (
  SELECT alias_id, canonical_id, 1, [alias_id] FROM a
  UNION ALL
  SELECT w.start, a.canonical_id, w.hops + 1, list_append(w.path, w.cur)
  FROM walk w JOIN a ON a.alias_id = w.cur
  WHERE NOT list_contains(w.path, w.cur))
SELECT start AS alias_id,
  CASE WHEN list_contains(path, cur)
       THEN list_min(path[list_position(path, cur):])
       ELSE cur END AS final_id,
  hops
FROM walk w
WHERE list_contains(path, cur) OR NOT EXISTS (SELECT 1 FROM a WHERE a.alias_id = w.cur)
"""
