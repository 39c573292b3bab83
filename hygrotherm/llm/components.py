"""Connected components of a distributed table of links."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hygrotherm.llm.rows import join_counted
from hygrotherm.session import materialize


def spanning_forest(links: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Each linked id with the smallest id that these links reach from it (roots left out).

    Tasks send this on instead of all their links, so a group of many mutual
    links costs one row per member.
    """
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.get(x, x)) != x:
            parent[x] = parent.get(up, up)
            x = up
        return x

    for a, b in links:
        a, b = root(a), root(b)
        if a != b:
            parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in list(parent)}


# Links that one task takes at least; small tables of links are not dealt out over more tasks than there are cores.
LINKS_PER_TASK = 100_000


def count_links(links: DataFrame) -> tuple[int, bool]:
    """How many links there are, and whether each ``a`` hangs on one ``b`` only, which hangs on nothing itself."""
    upper = F.struct(F.col("a").alias("id"), F.lit(1).alias("hangs"), F.lit(0).alias("holds"))
    lower = F.struct(F.col("b").alias("id"), F.lit(0).alias("hangs"), F.lit(1).alias("holds"))
    ids = links.select(F.inline(F.array(upper, lower))).groupBy("id").agg(F.sum("hangs").alias("n"), F.max("holds").alias("holds"))
    count, loose = ids.agg(F.sum("n"), F.count_if(F.col("n") + F.col("holds") * F.signum("n") > 1)).first()
    return count or 0, not loose


def connected_components(links: DataFrame) -> DataFrame:
    """``links(a, b)`` as (id, component): the smallest id that links reach from each linked id.

    Alternates two steps until every id hangs on the smallest one of its
    component: every id hangs its larger neighbours on the smallest one around
    it, then its smaller ones.  Each round shortens all paths, so the number of
    rounds grows with the logarithm of the longest chain.  Links of an id to
    itself and ids without links give no row.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    links = materialize(links)
    while True:
        count, settled = count_links(links)
        if settled:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            )
        # A round reads its links several times, each time with as many tasks as they have partitions.
        tasks = max(links.sparkSession.sparkContext.defaultParallelism, count // LINKS_PER_TASK)
        links = links.coalesce(tasks)
        both = links.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"), F.count("*").alias("n"))
        large = join_counted(both, lowest, "a", 2 * count).where("b > a")
        large = materialize(large.select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()).coalesce(tasks)
        lowest = large.groupBy("a").agg(F.min("b").alias("low"), F.count("*").alias("n"))
        small = join_counted(large, lowest, "a", count).where("b <> low")
        small = small.select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = materialize(small.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct())
