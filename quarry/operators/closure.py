"""Chain following and connected components as iterative DataFrame jobs.

Both run a fixed-point loop on the driver whose body is a distributed join; the driver
only sees one count per round. Each round's state is checkpointed to the shared folder,
so plans stay short and a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import cut_lineage


def follow_chains(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Follow ``src -> dst`` links (at most one per ``src``) from every ``src`` to its end.

    Returns ``(start, final, hops)``: ``final`` is the first id that has no link, ``hops``
    the number of links followed. When a chain returns to an id already visited, ``final``
    is the smallest id on the cycle and ``hops`` counts the steps up to the first repeat.

    Each round doubles the length of the jumps, so a chain of a thousand links takes ten rounds.
    """
    links = edges.select(F.col(src).alias("start"), F.col(dst).alias("to"))
    ended, endless = _jump(links)
    found = ended.select("start", F.col("to").alias("final"), "hops")
    if endless.isEmpty():
        return found
    # After so many steps every endless walk is on its cycle, and each id of a cycle is where some walk is.
    rings = endless.select(F.col("to").alias("start")).distinct().join(endless, "start").select("start", "low")
    rings = cut_lineage(rings.join(rings.groupBy("low").agg(F.count("*").alias("size")), "low").select("start", "low", "size"))
    tails = endless.select("start").join(rings, "start", "left_anti").join(links, "start")
    entered, _ = _jump(tails)
    entered = entered.select("start", "to", "hops").join(rings.select(F.col("start").alias("to"), "low", "size"), "to")
    return found.unionByName(rings.select("start", F.col("low").alias("final"), F.col("size").alias("hops"))).unionByName(
        entered.select("start", F.col("low").alias("final"), (F.col("hops") + F.col("size")).alias("hops")))


def _jump(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Follow all links ``start -> to`` at once: the walks that end, and those that never do.

    Rows have the place ``to``, the ``hops`` to it and the smallest id ``low`` passed on the way.
    """
    walks = cut_lineage(links.select("start", "to", F.lit(1).cast("long").alias("hops"), F.col("start").alias("low"), F.lit(True).alias("open")))
    steps, before = 1, -1
    while True:
        many = walks.filter("open").count()
        # Each round ends the shortest walks left. If it ends none, the others are endless; they
        # enter their cycle within as many steps as there are such walks.
        if many == 0 or (many == before and steps >= many):
            return walks.filter("not open"), walks.filter("open")
        following = walks.select(*(F.col(c).alias(f"_{c}") for c in walks.columns))
        moved = walks.filter("open").join(following, F.col("to") == F.col("_start"), "left").select(
            "start", F.coalesce("_to", "to").alias("to"), (F.col("hops") + F.coalesce("_hops", F.lit(0))).alias("hops"),
            F.least("low", "_low").alias("low"), F.coalesce("_open", F.lit(False)).alias("open"))
        walks = cut_lineage(walks.filter("not open").unionByName(moved))
        steps, before = 2 * steps, many


def connected_components(edges: DataFrame, a: str = "src", b: str = "dst") -> DataFrame:
    """Connected components of an undirected graph: ``(node, component)`` where component is
    the smallest node id of its component. Only nodes that appear in an edge are returned.

    Alternates the large-star and small-star operations (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014) until the edge set stops changing; each
    operation is a per-node minimum (partial aggregate) joined back to the edges. The
    number of rounds grows with the logarithm of the component size, not its diameter.
    """
    e = edges.select(F.col(a).alias("u"), F.col(b).alias("v")).filter(F.col("u") != F.col("v"))
    e = cut_lineage(_canonical(e))
    while True:
        nxt = cut_lineage(_small_star(_large_star(e)))
        changed = nxt.exceptAll(e).limit(1).count() + e.exceptAll(nxt).limit(1).count()
        e = nxt
        if changed == 0:
            break
    nearest = _both_ways(e).groupBy("u").agg(F.min("v").alias("mv"))
    return nearest.select(
        F.col("u").alias("node"), F.least(F.col("u"), F.col("mv")).alias("component")
    )


def _canonical(e: DataFrame) -> DataFrame:
    return e.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct()


def _both_ways(e: DataFrame) -> DataFrame:
    return e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(e: DataFrame) -> DataFrame:
    """Link every neighbour larger than a node to the smallest id of that node's neighbourhood."""
    n = _both_ways(e)
    m = n.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    out = n.filter(F.col("v") > F.col("u")).join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return _canonical(out.filter(F.col("u") != F.col("v")))


def _small_star(e: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    n = _both_ways(e).filter(F.col("v") <= F.col("u"))
    m = n.groupBy("u").agg(F.min("v").alias("m"))
    out = n.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
        m.select(F.col("u"), F.col("m").alias("v"))
    )
    return _canonical(out.filter(F.col("u") != F.col("v")))
