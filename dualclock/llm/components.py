"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dualclock.session import materialize

#: Rows for each partition of a table of links, so that the many steps on a small graph don't each write hundreds of small files.
_ROWS = 100_000


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id is connected to.

    ``links`` has columns a and b (long). Returns id and class, one row for each id that has a link to another. Every
    step hooks ids to the smallest id next to them, first across larger then across smaller neighbours, until all links
    are stars; that takes a few steps even for long chains, and no task gathers the neighbours of an id.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct())
    edges, state, before = edges.coalesce(_partitions(edges.count())), None, ()
    while before != (state := edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()):
        before, parts = state, _partitions(state[0])
        both = edges.union(edges.select("v", "u"))
        smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")).coalesce(parts)
        edges = both.join(smallest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct().coalesce(parts)
        smallest = edges.groupBy("u").agg(F.min("v").alias("m")).coalesce(parts)
        hooked = edges.join(smallest, "u")
        edges = materialize(
            hooked.select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(smallest.select("u", "m"))
            .where("u != v")
            .distinct()
            .coalesce(parts)
        )
    return edges.select(F.col("u").alias("id"), F.col("v").alias("class"))


def _partitions(rows: int) -> int:
    return rows // _ROWS + 1
