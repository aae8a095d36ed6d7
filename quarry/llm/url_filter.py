"""URL rules looked up in a cascade of Bloom filters.

A rule is a key such as ``example.com/en/``: a host, which stands for its subdomains too, and the
start of a path. Each URL gives a few candidate keys, and the longest listed one decides.

A Bloom filter alone would also accept some keys that aren't listed. But all keys that will ever
be asked for are known: those of the URLs at hand. So a second filter holds the strangers that the
first one accepts, a third the listed keys that the second accepts, and so on until no key is
left. The first filter that rejects a key then tells exactly whether it is listed, and URLs need
no join with the rules. Filters hold 16 bits for each of their keys. Each has hash functions of its
own: with shared ones, keys that accept each other would do so in all later filters, without end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.columns import own_prefix
from quarry.session import cut_lineage

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BITS_PER_KEY, HASHES = 16, 4

#: Folders and top-level domains with a standing decision.
RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
         ("net/es/", "block"), ("net/fr/", "block")]


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A to Z lower-cased) and path; both are empty for null or a text without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, parts, 1), UPPER, LOWER), F.regexp_extract(url, parts, 2)


def url_keys(host: Column, path: Column, labels: int, folders: int) -> Column:
    """Every key that a rule of up to ``labels`` host labels and ``folders`` slashes may have."""
    names, steps = F.split(host, r"\."), F.split(path, "/")
    hosts = F.when(host == "", F.array().cast("array<string>")).otherwise(F.transform(
        F.sequence(F.lit(1), F.least(F.size(names), F.lit(labels))),
        lambda i: F.array_join(F.slice(names, -i, i), ".")))
    many = F.least(F.size(steps) - 1, F.lit(folders))
    paths = F.when(many < 1, F.array().cast("array<string>")).otherwise(F.transform(
        F.sequence(F.lit(1), F.greatest(many, F.lit(1))),
        lambda i: F.concat(F.array_join(F.slice(steps, 1, i), "/"), F.lit("/"))))
    return F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat(h, p))))


class BloomFilter:
    """A filter over the ``key`` column of a DataFrame, as an array of 64-bit words.

    Filters of different ``level`` have different hash functions.
    """

    def __init__(self, keys: DataFrame, size: int, level: int):
        self.level = level
        self.words = 1 << max(0, (size * BITS_PER_KEY - 1) // 64).bit_length()
        bits = keys.select(F.explode(F.array(*(self._bit(F.col("key"), i) for i in range(HASHES)))).alias("bit"))
        words = bits.groupBy(F.shiftright("bit", 6).alias("word")).agg(
            F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits"))
        every = keys.sparkSession.range(self.words).join(words, F.col("id") == F.col("word"), "left")
        ordered = F.sort_array(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0)).alias("bits"))))
        self.bits = cut_lineage(every.agg(F.transform(ordered, lambda x: x["bits"]).alias("bits")))

    def _bit(self, key: Column, i: int) -> Column:
        return F.xxhash64(F.lit(self.level * HASHES + i), key).bitwiseAND(F.lit(self.words * 64 - 1))

    def accepts(self, key: Column, bits: Column) -> Column:
        """``bits`` is this filter's array, as a scalar subquery or a column that holds it."""
        found = F.lit(True)
        for i in range(HASHES):
            bit = self._bit(key, i)
            word = F.get(bits, F.shiftright(bit, 6).cast("int"))
            found = found & (F.call_function("getbit", word, bit.bitwiseAND(F.lit(63)).cast("int")) == 1)
        return found


class FilterCascade:
    """Exact membership in ``listed`` for all keys of ``universe`` (both with a column ``key``)."""

    def __init__(self, listed: DataFrame, universe: DataFrame):
        self.levels: list[BloomFilter] = []
        inside = cut_lineage(listed.select("key").filter("key is not null").distinct())
        outside, size = universe.select("key"), inside.count()
        while size:
            level = BloomFilter(inside, size, len(self.levels))
            self.levels.append(level)
            wrong = outside.filter(level.accepts(F.col("key"), level.bits.scalar()))
            if len(self.levels) == 1:
                wrong = wrong.distinct().join(inside, "key", "left_anti")
            inside, outside = cut_lineage(wrong), inside
            size = inside.count()

    def columns(self, name: str) -> dict[str, Column]:
        """The filters' arrays as columns, for ``holds`` with the same ``name``."""
        return {f"_{name}{i}": level.bits.scalar() for i, level in enumerate(self.levels)}

    def holds(self, key: Column, name: str) -> Column:
        """True if the first filter that rejects ``key`` is an even one (the second, fourth, ...)."""
        found = F.lit(len(self.levels) % 2 == 1)
        for i, level in reversed(list(enumerate(self.levels))):
            found = F.when(level.accepts(key, F.col(f"_{name}{i}")), found).otherwise(F.lit(i % 2 == 1))
        return found


def filter_urls(pages: DataFrame, rules: DataFrame, url: str = "url", otherwise: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to ``pages``.

    ``rules`` has ``key`` (``host/`` or ``host/folder/``, ending with a slash) and ``verdict``
    (``allow`` or ``block``; a key listed as both is blocked). The longest key that fits decides;
    without one, ``rule`` is null and the verdict is ``otherwise``. A URL without host or path
    fits no rule. Existing columns of these names are replaced; repeated rows stay.
    """
    depth = rules.select(
        F.max(F.size(F.split(F.substring_index("key", "/", 1), r"\."))).alias("labels"),
        F.max(F.size(F.split("key", "/")) - 1).alias("folders")).first()
    host, path = split_url(F.col(url))
    own = own_prefix(pages)
    pages = pages.withColumns({"host": host, "path": path})
    keys = url_keys(F.col("host"), F.col("path"), depth.labels or 1, depth.folders or 1)
    universe = pages.select(F.explode(keys).alias("key"))
    blocked, allowed = (FilterCascade(rules.filter(F.col("verdict") == v), universe) for v in ("block", "allow"))
    judged = F.transform(keys, lambda k: F.struct(
        F.length(k).alias("size"), k.alias("key"),
        F.when(blocked.holds(k, own + "block"), "block").when(allowed.holds(k, own + "allow"), "allow").alias("verdict")))
    best = F.array_max(F.filter(judged, lambda x: x["verdict"].isNotNull()))
    filters = blocked.columns(own + "block") | allowed.columns(own + "allow")
    return pages.withColumns(filters).withColumn(own + "best", best).withColumns({
        "rule": F.col(own + "best.key"), "verdict": F.coalesce(F.col(own + "best.verdict"), F.lit(otherwise)),
    }).drop(own + "best", *filters)


def url_report(pages: DataFrame) -> DataFrame:
    """One row per page: host, path, the rule that fits best, and the verdict."""
    rules = pages.sparkSession.createDataFrame(RULES, "key string, verdict string")
    return filter_urls(pages.select("page_id", "url"), rules).select("page_id", "host", "path", "rule", "verdict")
