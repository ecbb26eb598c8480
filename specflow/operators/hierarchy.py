"""Parent-chain operators over a forest of records that point to their parent.

Both operators use pointer doubling: every round each node's pointer jumps as far
again as it already reaches, so chains of depth d take about log2(d) rounds, and
each round handles at most one row per node.  Nodes whose chain has ended take no
further part in the joins, so the many nodes below one top do not meet again.
Every round's result is checkpointed to the shared checkpoint folder, which
cuts the lineage and survives executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specflow.operators.links import link_components
from specflow.session import cut_lineage

MAX_ROUNDS = 64  # enough for chains of 2**63 nodes


def _parent_edges(nodes: DataFrame, key: str, parent: str) -> DataFrame:
    """``child, parent`` for nodes whose parent is itself a node."""
    known = nodes.select(F.col(key).alias("parent"))
    edges = nodes.select(F.col(key).alias("child"), F.col(parent).alias("parent")).where(F.col("parent").isNotNull())
    return edges.join(known, "parent", "left_semi")


def ultimate_parent(nodes: DataFrame, key: str = "Id", parent: str = "ParentId") -> DataFrame:
    """``Id, top_id, depth``: the top of each node's parent chain and the steps taken.

    A parent that is not itself a node ends the chain.  Nodes on a cycle, or
    leading into one, get null ``top_id`` and ``depth``.
    """
    edges = _parent_edges(nodes, key, parent)
    state = nodes.select(F.col(key).alias("node")).join(edges.withColumnRenamed("child", "node"), "node", "left")
    state = cut_lineage(
        state.select(
            "node",
            F.coalesce("parent", "node").alias("ptr"),
            F.col("parent").isNotNull().cast("long").alias("dist"),
            F.col("parent").isNull().alias("done"),
        )
    )
    open_before = None
    for _ in range(MAX_ROUNDS):
        open_ = state.where("not done")
        n_open = open_.count()
        if n_open in (0, open_before):  # what stays open leads into a cycle
            break
        open_before = n_open
        hop = state.select(F.col("node").alias("ptr"), F.col("ptr").alias("next"), F.col("dist").alias("further"), F.col("done").alias("ends"))
        moved = open_.join(hop, "ptr").select("node", F.col("next").alias("ptr"), (F.col("dist") + F.col("further")).alias("dist"), F.col("ends").alias("done"))
        state = cut_lineage(state.where("done").unionByName(moved))
    else:
        raise RuntimeError(f"parent chains not resolved within {MAX_ROUNDS} rounds")
    return state.select(
        F.col("node").alias(key),
        F.when(F.col("done"), F.col("ptr")).alias("top_id"),
        F.when(F.col("done"), F.col("dist")).cast("int").alias("depth"),
    )


def subtree_totals(nodes: DataFrame, value: str, key: str = "Id", parent: str = "ParentId") -> DataFrame:
    """``Id, n_descendants, subtree_revenue``: size and value sum of each node's subtree.

    The subtree holds the node and all nodes below it; members of a parent
    cycle share one subtree, in which each counts once.  Null values add nothing.

    After k rounds a node's sums cover the nodes fewer than 2**k steps below it.
    The next round adds the sums of the nodes exactly 2**k steps below.
    """
    own = cut_lineage(nodes.select(F.col(key).alias("node"), F.lit(1).cast("long").alias("size"), F.coalesce(F.col(value), F.lit(0.0)).alias("total")))
    edges = cut_lineage(_parent_edges(nodes, key, parent))
    sums, up = own, edges.select(F.col("child").alias("node"), F.col("parent").alias("ptr"))
    reached_before = None
    for _ in range(MAX_ROUNDS):
        reached = up.select(F.col("ptr").alias("node")).distinct()
        n_reached = reached.count()
        if n_reached in (0, reached_before):  # only cycles can be climbed for ever
            break
        reached_before = n_reached
        below = up.join(sums, "node").groupBy(F.col("ptr").alias("node")).agg(F.sum("size").alias("more"), F.sum("total").alias("added"))
        sums = cut_lineage(
            sums.join(below, "node", "left").select(
                "node",
                (F.col("size") + F.coalesce("more", F.lit(0))).alias("size"),
                (F.col("total") + F.coalesce("added", F.lit(0.0))).alias("total"),
            )
        )
        up = cut_lineage(up.join(up.select(F.col("node").alias("ptr"), F.col("ptr").alias("next")), "ptr").select("node", F.col("next").alias("ptr")))
    else:
        raise RuntimeError(f"subtrees not summed within {MAX_ROUNDS} rounds")
    if n_reached:
        sums = _with_cycle_totals(own, sums, edges, cut_lineage(reached))
    return sums.select(F.col("node").alias(key), (F.col("size") - 1).alias("n_descendants"), F.col("total").alias("subtree_revenue"))


def _with_cycle_totals(own: DataFrame, sums: DataFrame, edges: DataFrame, cyclic: DataFrame) -> DataFrame:
    """``sums`` with the rows of ``cyclic`` nodes replaced by the totals of their whole cycle and all below it."""
    links = edges.join(cyclic.withColumnRenamed("node", "child"), "child", "left_semi")
    found = link_components(links, "child", "parent")
    cycles = cut_lineage(cyclic.join(found, "node", "left").select("node", F.coalesce("component", "node").alias("cycle")))
    apart = sums.join(cyclic, "node", "left_anti")
    hanging = edges.join(cyclic.withColumnRenamed("node", "parent"), "parent", "left_semi").join(apart.withColumnRenamed("node", "child"), "child")
    parts = own.join(cyclic, "node", "left_semi").unionByName(hanging.select(F.col("parent").alias("node"), "size", "total"))
    by_node = parts.groupBy("node").agg(F.sum("size").alias("size"), F.sum("total").alias("total"))
    totals = by_node.join(cycles, "node").groupBy("cycle").agg(F.sum("size").alias("size"), F.sum("total").alias("total"))
    return apart.unionByName(cycles.join(totals, "cycle").select("node", "size", "total"))
