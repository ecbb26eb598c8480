"""Connected components of a graph given as a table of links.

Links are rewritten in two alternating steps.  The first links each node's
larger neighbours to the smallest neighbour, the second its smaller ones.  Both
keep components whole, and the table ends as one star per component around its
smallest node, after a number of steps that grows with the logarithm of the
longest chain.  Each step aggregates by node map-side and joins the one smallest
neighbour per node back to the links.  The links of a node with very many of them
are spread over several tasks for that join, so no task gathers a large component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specflow.session import cut_lineage

MAX_ROUNDS = 200
HOT_LINKS = 500_000  # links of one node above which they are spread
SALTS = 64  # tasks over which they are spread


def _busy_nodes(stars: DataFrame) -> list:
    """Nodes with more than ``HOT_LINKS`` links; there are at most two per ``HOT_LINKS`` links in all."""
    ends = stars.select(F.explode(F.array("high", "low")).alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("n"))
    return [row[0] for row in ends.where(F.col("n") > HOT_LINKS).select("node").collect()]


def _with_hubs(links: DataFrame, end: str, hubs: DataFrame, busy: list) -> DataFrame:
    """``links`` with the ``hub`` that ``hubs`` has for the node at their ``end``; links of ``busy`` nodes meet it in several tasks."""
    if not busy:
        return links.join(hubs, F.col(end) == F.col("node"))
    salt = F.when(F.col(end).isin(busy), F.pmod(F.xxhash64("high", "low"), F.lit(SALTS))).otherwise(F.lit(0).cast("long"))
    every = F.when(F.col("node").isin(busy), F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))).otherwise(F.array(F.lit(0).cast("long")))
    hubs = hubs.withColumn("hub_salt", F.explode(every))
    return links.withColumn("salt", salt).join(hubs, (F.col(end) == F.col("node")) & (F.col("salt") == F.col("hub_salt")))


def link_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """``node, component`` for every node that has a link to another node.

    ``component`` is the smallest node reachable.  Null ends, links of a node to
    itself and repeated links have no effect.  Raises if the rounds run out.
    """
    a, b = F.col(left), F.col(right)
    stars = cut_lineage(links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct())
    before, busy = None, _busy_nodes(stars) if stars.count() > HOT_LINKS else []
    for _ in range(MAX_ROUNDS):
        both = stars.unionByName(stars.select(F.col("low").alias("high"), F.col("high").alias("low")))
        smallest = both.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("hub"))
        smallest = smallest.select("node", F.least("node", "hub").alias("hub"))
        # Larger neighbours of each node move to its smallest neighbour.
        large = _with_hubs(stars, "low", smallest, busy).select("high", F.col("hub").alias("low")).distinct()
        hubs = large.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("hub"))
        moved = _with_hubs(large, "high", hubs, busy)
        # Smaller neighbours of each node move to the smallest of them, and so does the node.
        small = moved.select(F.explode(F.array(F.struct("high", F.col("hub").alias("low")), F.struct(F.col("low").alias("high"), F.col("hub").alias("low")))).alias("link"))
        stars = cut_lineage(small.select("link.*").where("high != low").distinct())
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            hubs = stars.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
            return stars.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(hubs)
        before, busy = state, _busy_nodes(stars) if state[0] > HOT_LINKS else []
    raise RuntimeError(f"components not found within {MAX_ROUNDS} rounds")
