"""Quality rules for documents, with a verdict on the source they come from.

Text rules judge each document alone. A source whose documents fail often is suspect as a whole,
but a small source says little, so its failure rate is shrunk towards the rate that sources have
in general: a beta prior is fitted to the rates of all sources by their mean and variance. A
document is kept if it passes the rules and its source's shrunk rate isn't too high.

Everything is a DataFrame expression. Counts within a document use sorted hashes, so the work
grows with the words of a text times their logarithm.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.columns import own_prefix
from quarry.session import cut_lineage

#: White space that separates words.
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
#: Share of words, in per cent, that may stand in repeated three-word windows.
MOST_REPEATED = 50
#: A source is dropped if more of its documents than this are expected to fail.
MOST_FAILING = 0.5


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """How many words are covered by three-word windows that stand at least twice."""

    def marked(windows: Column) -> Column:
        def repeated(x: Column, i: Column) -> Column:
            return (x["h"] == F.get(windows, i - 1)["h"]) | (x["h"] == F.get(windows, i + 1)["h"])

        places = F.transform(F.filter(windows, lambda x, i: F.coalesce(repeated(x, i), F.lit(False))), lambda x: x["i"])
        return F.size(F.array_distinct(F.flatten(F.transform(places, lambda i: F.array(i, i + 1, i + 2)))))

    def counted(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(windows)) < F.size(windows), _with(placed, marked)).otherwise(0)

    def windows(words: Column) -> Column:
        starts = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
        return F.transform(starts, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))

    return _with(words, lambda w: _with(windows(w), counted))


def text_rules(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed``.

    Words are separated by spaces and control characters 9 to 13; ``word_chars`` counts their
    code points. ``n_dup_lines`` counts lines with a word that equal an earlier line;
    ``n_repeat_words`` counts words in three-word windows that stand twice or more, compared by
    64-bit hashes. A text fails with under 50 words, or if over half of them are such repeats.
    Null counts as empty. Existing columns of these names are replaced.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    words = F.filter(F.split(value, "[ \\t\\n\\x0B\\f\\r]+"), lambda w: w != "")
    lines = F.filter(F.split(value, "\n"), lambda x: F.translate(x, SPACES, "") != "")
    counts = _with(words, lambda w: F.struct(F.size(w).alias("words"), _repeated_words(w).alias("repeated")))
    own = own_prefix(docs) + "counts"
    docs = docs.withColumn(own, counts).withColumns({
        "n_words": F.col(own + ".words").cast("long"),
        "word_chars": F.length(F.translate(value, SPACES, "")).cast("long"),
        "n_symbols": (F.length(value) - F.length(F.translate(value, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": _with(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": F.col(own + ".repeated").cast("long"),
    }).drop(own)
    return docs.withColumn("base_failed", (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words")))


def source_rates(judged: DataFrame, source: str = "source") -> DataFrame:
    """``source``, ``documents``, ``failed`` and ``rate``: its failure rate, shrunk by a beta prior.

    The prior has the mean of the sources' rates and their variance, less what chance gives to
    sources of their size. Documents without a source form one source of their own (null).
    """
    counts = judged.groupBy(source).agg(
        F.count("*").alias("documents"), F.count(F.when(F.col("base_failed"), 1)).alias("failed"))
    own = F.col("failed") / F.col("documents")
    mean, chance = F.avg(own), F.avg(own * (1 - own) / F.col("documents"))
    spread = F.greatest(F.coalesce(F.var_samp(own), F.lit(0.0)) - chance, F.lit(1e-4))
    strength = F.greatest(mean * (1 - mean) / spread - 1, F.lit(1.0))
    prior = counts.agg(F.struct(mean.alias("mean"), strength.alias("strength"))).scalar()
    return counts.withColumn("_prior", prior).select(
        source, "documents", "failed",
        ((F.col("failed") + F.col("_prior.mean") * F.col("_prior.strength"))
         / (F.col("documents") + F.col("_prior.strength"))).alias("rate"))


def judge_quality(docs: DataFrame, text: str = "text", source: str = "source") -> DataFrame:
    """Replace ``text`` by the columns of ``text_rules``, ``source_rate`` and ``kept``.

    ``kept`` is false for a failed text, and for any text of a source whose shrunk failure rate
    is above one half. Every row is returned. Existing columns of these names are replaced.
    """
    judged = cut_lineage(text_rules(docs, text).drop(text, "source_rate"))
    own = own_prefix(judged) + "source"
    rates = source_rates(judged, source).select(F.col(source).alias(own), F.col("rate").alias("source_rate"))
    return judged.join(rates, F.col(source).eqNullSafe(F.col(own)), "left").drop(own).withColumn(
        "kept", ~F.col("base_failed") & (F.col("source_rate") <= MOST_FAILING))


def quality_report(docs: DataFrame) -> DataFrame:
    """One row per document: counts, failed rules, the source's shrunk failure rate, the verdict."""
    return judge_quality(docs.select("doc_id", "source", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "source_rate")
