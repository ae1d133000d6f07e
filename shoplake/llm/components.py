"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.storage import stored


def _hang_on_lowest(links: DataFrame, only_larger: bool) -> DataFrame:
    """Link the neighbours of every node to the lowest node among them and itself.

    With ``only_larger`` only neighbours above the node move, otherwise
    ``links`` hold only neighbours below it.
    """
    lowest = links.groupBy(F.col("node").alias("center")).agg(F.min("other").alias("lowest"))
    joined = links.join(lowest, F.col("node") == F.col("center"))
    if only_larger:
        return joined.filter(F.col("other") > F.col("node")).select(
            F.col("other").alias("node"), F.least("node", "lowest").alias("other"))
    moved = joined.filter(F.col("other") > F.col("lowest")).select(
        F.col("other").alias("node"), F.col("lowest").alias("other"))
    return moved.union(lowest.select(F.col("center").alias("node"), F.col("lowest").alias("other")))


def connected_components(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Name each component after the smallest label in it.

    ``links`` has node columns ``a`` and ``b``; ``nodes`` has every ``node``
    with its ``label``. Links are moved towards the lowest node of their
    neighbourhood in two alternating steps until every component is a star,
    which takes a number of rounds that grows with the logarithm of its size.
    Each round is stored, so a lost executor repeats one round at most.

    Returns ``node`` and ``component``.
    """
    stars = stored(links.filter("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")),
                   "links")
    summary = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(20,0)"))).first()
        if state == summary or not state[0]:
            break
        summary = state
        both = stars.union(stars.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = _hang_on_lowest(both, only_larger=True).distinct()
        stars = stored(_hang_on_lowest(larger, only_larger=False).distinct(), "links")
    rooted = nodes.join(stars.withColumnRenamed("node", "leaf"), F.col("node") == F.col("leaf"), "left").select(
        "node", "label", F.coalesce("other", "node").alias("root"))
    names = rooted.groupBy(F.col("root").alias("center")).agg(F.min("label").alias("component"))
    return rooted.join(names, F.col("root") == F.col("center")).select("node", "component")
