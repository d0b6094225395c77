"""Connected components of a graph that is held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxledger.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node of ``links`` (``a``, ``b``, longs): ``node`` and ``root``.

    ``root`` is the smallest node of the component. Links to oneself and
    repeated links are allowed; no links give no rows.

    Every round hangs the larger neighbours of each node below its smallest
    one, then does the same with the smaller neighbours. Components become
    stars in a number of rounds that grows with the logarithm of their size.
    """
    links = stored(links.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("high > low").distinct())
    before = None
    while (now := _summary(links)) != before:
        before = now
        both = links.union(links.select("low", "high")).toDF("node", "other")
        lowest = both.groupBy("node").agg(F.least("node", F.min("other")).alias("lowest"))
        up = both.where("other > node").join(lowest, "node").select("other", "lowest").toDF("high", "low")
        up = up.distinct()
        lowest = up.groupBy("high").agg(F.min("low").alias("lowest"))
        down = up.join(lowest, "high").select(F.col("low").alias("high"), F.col("lowest").alias("low"))
        links = stored(down.where("high > low").union(lowest).distinct())
    roots = links.select("low").distinct()
    return links.toDF("node", "root").union(roots.select("low", "low"))


def _summary(links: DataFrame) -> tuple:
    """Count and checksum of the links, to see whether a round changed any."""
    mixed = F.xxhash64("high", "low")
    return tuple(links.agg(F.count("*"), F.sum(mixed.cast("decimal(38,0)"))).first())
