"""Connected components of records linked through shared keys.

Every record of a key is linked to the key's smallest record, so the number of
links follows the number of (record, key) pairs.  A hot key (one mailbox on a
third of the rows) is pre-aggregated map-side, and its records are salted over
several tasks when that smallest record is joined back to them.  So are the
records of a component that holds many of them when they get its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specflow.operators.links import link_components
from specflow.operators.skew import hot_keys, salted_join
from specflow.session import cut_lineage


def connected_components(nodes: DataFrame, links: DataFrame, node: str = "Id", key: str = "key") -> DataFrame:
    """``node, component, component_size`` where component is the smallest node id reachable.

    ``nodes`` holds every node once (column ``node``); ``links`` holds
    ``(node, key)`` pairs.  Nodes without links form components of one.
    """
    links = cut_lineage(links.select(node, key).where(F.col(key).isNotNull()).distinct())
    hot = cut_lineage(hot_keys(links, key))
    first = links.groupBy(key).agg(F.min(node).alias("first"))
    pairs = salted_join(links, first, key, "inner", hot).select(node, "first")
    found = link_components(pairs, node, "first").withColumnRenamed("node", node)
    labels = nodes.select(node).distinct().join(found, node, "left").select(node, F.coalesce("component", node).alias("label"))
    labels = cut_lineage(labels)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    large = cut_lineage(hot_keys(labels, "label"))
    return salted_join(labels, sizes, "label", "inner", large).select(node, F.col("label").alias("component"), "component_size")
