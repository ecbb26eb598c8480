"""Approximate nearest neighbours with learned partitions.

A neighbour graph of a bounded sample is cut into balanced parts with few
neighbours across cuts.  A small neural classifier learns to name a vector's
part.  It places every vector of the table in its likeliest part and sends each
query to several of its likeliest parts, where all vectors are compared exactly.
How many parts a query needs is measured on sample vectors that the classifier
has not seen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from specflow.llm.vectors import fingerprint, unit_rows, vector_table
from specflow.session import cut_lineage, read_table

BLOCK_ROWS = 20_000  # vectors of a part that one task compares with as many queries


def neighbour_graph(rows: np.ndarray, count: int) -> np.ndarray:
    """Indices of the ``count`` nearest other rows of each row."""
    found = []
    for start in range(0, len(rows), 1024):
        scores = rows[start : start + 1024] @ rows.T
        scores[np.arange(len(scores)), np.arange(start, start + len(scores))] = -np.inf
        found.append(np.argpartition(-scores, count - 1, axis=1)[:, :count])
    return np.concatenate(found)


def balanced_parts(graph: np.ndarray, parts: int, seed: int) -> np.ndarray:
    """Cut a neighbour graph into equal parts by halving again and again.

    Each half is split at the median of the slowest-varying function on its
    graph, which power iteration finds and which keeps neighbours together.
    """
    random = np.random.default_rng(seed)
    owner = np.zeros(len(graph), dtype=np.int64)
    for _ in range(int(np.log2(parts))):
        for part in np.unique(owner):
            members = np.flatnonzero(owner == part)
            place = np.full(len(graph), -1)
            place[members] = np.arange(len(members))
            tail = np.repeat(np.arange(len(members)), graph.shape[1])
            head = place[graph[members].ravel()]
            tail, head = tail[head >= 0], head[head >= 0]
            degree = np.bincount(tail, minlength=len(members)) + np.bincount(head, minlength=len(members)) + 1.0
            value = random.normal(size=len(members))
            for _ in range(60):
                value -= (value * degree).sum() / degree.sum()
                spread = np.bincount(tail, value[head], len(members)) + np.bincount(head, value[tail], len(members))
                value = (value + (value + spread) / degree) / 2
                value /= np.abs(value).max() + 1e-30
            owner[members[np.argsort(value, kind="stable")[len(members) // 2 :]]] += parts
        owner = np.unique(owner, return_inverse=True)[1]
    return owner


class Router:
    """One hidden layer that scores the parts of a vector."""

    def __init__(self, rows: np.ndarray, parts: np.ndarray, hidden: int = 128, steps: int = 250, seed: int = 7):
        random = np.random.default_rng(seed)
        count = int(parts.max()) + 1
        sizes = [rows.shape[1], hidden, count]
        self.layers = [random.normal(0, np.sqrt(2 / a), (a, b)).astype(np.float32) for a, b in zip(sizes, sizes[1:])]
        self.layers[0] *= np.sqrt(rows.shape[1])  # unit rows have small components
        moments = [(np.zeros_like(v), np.zeros_like(v)) for v in self.layers]
        rows, wanted = rows.astype(np.float32), np.eye(count, dtype=np.float32)[parts]
        for step in range(1, steps + 1):
            at = random.integers(0, len(rows), min(1024, len(rows)))
            inner = np.maximum(rows[at] @ self.layers[0], 0)
            odds = inner @ self.layers[1]
            odds = np.exp(odds - odds.max(1, keepdims=True))
            error = (odds / odds.sum(1, keepdims=True) - wanted[at]) / len(at)
            slopes = [rows[at].T @ ((error @ self.layers[1].T) * (inner > 0)), inner.T @ error]
            for value, slope, (mean, square) in zip(self.layers, slopes, moments):
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope**2 - square)
                value -= 0.005 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)

    def order(self, rows: np.ndarray) -> np.ndarray:
        """Parts of each row, likeliest first."""
        return np.argsort(-(np.maximum(rows.astype(np.float32) @ self.layers[0], 0) @ self.layers[1]), axis=1, kind="stable")


def train_router(rows: np.ndarray, parts: int, neighbours: int, recall: float, seed: int) -> tuple[Router | None, int]:
    """A router and how many parts reach ``recall`` of the nearest neighbours of unseen sample vectors."""
    parts = 1 << max(0, int(np.log2(max(1, min(parts, len(rows) // 32)))))
    if parts == 1:
        return None, 1
    held = np.arange(len(rows)) % 8 == 0
    known, unseen = rows[~held], rows[held]
    router = Router(known, balanced_parts(neighbour_graph(known, 10), parts, seed), seed=seed)
    home = router.order(known)[:, 0]
    near = np.argpartition(-(unseen @ known.T), neighbours - 1, axis=1)[:, :neighbours]
    rank = np.argsort(router.order(unseen), axis=1)  # place of each part in each query's order
    needed = np.sort(np.take_along_axis(rank, home[near], axis=1).ravel()) + 1
    return router, int(needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))))])


def meetings(base: DataFrame, asked: DataFrame, queries: int) -> tuple[DataFrame, DataFrame]:
    """Add ``block`` and ``query_block``, so that each vector meets each of the ``queries`` sent to its part in one group.

    A group holds about ``BLOCK_ROWS`` rows of either side at most.
    """
    blocks = F.broadcast(base.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks")))  # one row per part
    query_blocks = max(1, -(-queries // BLOCK_ROWS))
    base = base.join(blocks, "part").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    base = base.withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
    asked = asked.join(blocks, "part").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    asked = asked.withColumn("query_block", F.pmod(F.xxhash64("id"), F.lit(query_blocks)).cast("int"))
    columns = ["part", "block", "query_block", "id", "vector"]
    return base.select(columns), asked.select(columns)


def nearest(table: DataFrame, queries: DataFrame, count: int = 5, sample_rows: int = 8192, recall: float = 0.96, seed: int = 7, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id, rank, key, score``: the nearest rows of ``table`` for each row of ``queries`` by cosine.

    A query never finds the row with its own key.  Equal scores rank by key.
    Unusable vectors (null, zero, or with null or non-finite components) and
    those whose length differs from the commonest one take no part, and neither
    do rows without a key; keys are taken to be unique.  The router
    learns from at most ``sample_rows`` vectors; every vector is indexed.  Of
    equal vectors only the ``count + 1`` smallest keys can be among any query's
    nearest, so the others are left out before the search.
    """
    base = vector_table(table.where(F.col(key).isNotNull()), key, vector)
    sizes = base.groupBy("size").count().orderBy(F.desc("count"), "size").first()
    total, size = (sizes["count"], sizes["size"]) if sizes else (0, 0)
    base, asked = (x.where(F.col("size") == size).drop("size") for x in (base, vector_table(queries.where(F.col(key).isNotNull()), key, vector)))
    equal = Window.partitionBy("print_a", "print_b").orderBy("id")
    base = base.select("*", *fingerprint(F.col("vector"))).withColumn("turn", F.row_number().over(equal))
    base = base.where(F.col("turn") <= count + 1).select("id", "vector")
    sample = base.orderBy(F.xxhash64("id"), "id").limit(sample_rows).toArrow() if total else None
    rows = unit_rows(sample.column("vector").combine_chunks()) if sample is not None and len(sample) else np.zeros((0, 1))
    wanted = int(np.sqrt(total) / 6) or 1  # more parts for larger tables, as far as the sample can describe them
    router, probes = train_router(rows, wanted, count, recall, seed)
    shared = base.sparkSession.sparkContext.broadcast(router)

    def place(probed: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if len(batch):
                    own = shared.value
                    parts = own.order(unit_rows(batch.column("vector")))[:, :probed] if own else np.zeros((len(batch), 1), dtype=np.int64)
                    row = pa.array(np.repeat(np.arange(len(batch)), parts.shape[1]))
                    yield pa.RecordBatch.from_arrays([batch.column("id").take(row), batch.column("vector").take(row), pa.array(parts.ravel(), pa.int32())], ["id", "vector", "part"])

        return run

    schema = f"id {base.schema['id'].dataType.simpleString()}, vector {base.schema['vector'].dataType.simpleString()}, part int"
    base = cut_lineage(base.mapInArrow(place(1), schema))
    base, asked = meetings(base, asked.mapInArrow(place(probes), schema), asked.count())

    def compare(own: pa.Table, questions: pa.Table) -> pa.Table:
        ids, asking, scores = [], [], []
        if len(own) and len(questions):
            rows, names = unit_rows(own.column("vector").combine_chunks()), own.column("id").to_numpy()
            query_names = questions.column("id").to_numpy()
            query_rows = unit_rows(questions.column("vector").combine_chunks())
            for start in range(0, len(query_rows), 256):
                for name, found in zip(query_names[start : start + 256], query_rows[start : start + 256] @ rows.T):
                    found[names == name] = -np.inf
                    top = np.flatnonzero(found >= np.partition(found, max(0, len(found) - count))[max(0, len(found) - count)])
                    top = top[found[top] > -np.inf]
                    top = top[np.lexsort((names[top], -found[top]))][:count]
                    ids.append(names[top])
                    scores.append(found[top])
                    asking.append(np.full(len(top), name))
        join = lambda x, kind: pa.array(np.concatenate(x) if x else [], kind)
        kind = own.schema.field("id").type
        return pa.table({"query_id": join(asking, kind), "id": join(ids, kind), "score": join(scores, pa.float64())})

    kind = base.schema["id"].dataType.simpleString()
    group = ["part", "block", "query_block"]
    found = base.groupBy(*group).cogroup(asked.groupBy(*group)).applyInArrow(compare, f"query_id {kind}, id {kind}, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return ranked.select("query_id", "rank", F.col("id").alias(key), "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    embeddings = read_table(spark, folder, "embeddings")
    return nearest(embeddings, embeddings.where(F.col("vec_id") % 50 == 0))
