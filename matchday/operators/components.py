"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.session import stored


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("other").alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: columns ``node`` and ``root``.

    ``links`` holds undirected links in its columns ``node`` and ``other``.
    Nodes without a link to a different node do not appear; the root of a
    component appears with itself. Alternating star contraction: every node
    first hangs its larger neighbours on its smallest one, then its smaller
    neighbours, until each component is one star. Neighbours are never
    gathered; only their minimum is.
    """
    links = links.where("node <> other").select(
        F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")
    )
    links, state = stored(links.distinct(), "links"), None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
        both = links.union(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        hung = (
            both.join(_smallest_neighbour(both), "node")
            .where("other > node")
            .select(F.col("other").alias("node"), F.least("least", "node").alias("other"))
            .distinct()
        )
        least = _smallest_neighbour(hung)
        smaller = hung.join(least, "node").where("other <> least").select(F.col("other").alias("node"), F.col("least").alias("other"))
        links = stored(smaller.union(least.toDF("node", "other")).distinct(), "links")
    roots = links.select(F.col("other").alias("node"), F.col("other").alias("root")).distinct()
    return links.toDF("node", "root").union(roots)
