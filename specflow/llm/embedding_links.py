"""Near-duplicate embeddings by cross-polytope hashing.

Each table of buckets rotates the vectors at random (three rounds of sign flips
and a fast Hadamard transform) and names the nearest vertex of the
cross-polytope, that is the largest coordinate and its sign.  A bucket joins the
vertices of several rotations.  Multiprobe puts a vector into the buckets of its
next-best vertices too.  All pairs of a bucket are then compared exactly, within
the task that holds it; no pair leaves it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specflow.llm.pairs import link_table
from specflow.llm.vectors import fingerprint, unit_rows, usable, vector_table
from specflow.operators.links import link_components
from specflow.session import cut_lineage, read_table

BLOCK_ROWS = 2000  # vectors of a bucket that are compared at once with as many others
GROUP_ROWS = 20_000  # rows of all buckets that one group of rows holds on average
SMALL_BUCKET = 48  # up to this size, pairs of many buckets are compared together


def hadamard(columns: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each column; the column length must be a power of two.

    Vectors stand side by side, so that each step adds whole rows of memory.
    """
    width, half = len(columns), 1
    while half < width:
        pairs = columns.reshape(-1, 2, half, columns.shape[1])
        columns = np.stack([pairs[:, 0] + pairs[:, 1], pairs[:, 0] - pairs[:, 1]], axis=1).reshape(width, -1)
        half *= 2
    return columns / np.sqrt(width)


def bucket_codes(rows: np.ndarray, tables: int, rotations: int, probes: int, seed: int = 7) -> np.ndarray:
    """``probes`` different bucket codes per unit row and table, ascending within the table."""
    width = 1 << max(1, int(np.ceil(np.log2(rows.shape[1]))))
    padded = np.zeros((width, len(rows)))
    padded[: rows.shape[1]] = rows.T
    random = np.random.default_rng([seed, rows.shape[1]])
    codes = []
    for table in range(tables):
        best = np.zeros((len(rows), 1), dtype=np.int64)
        loss = np.zeros((len(rows), 1))
        for _ in range(rotations):
            turned = padded
            for _ in range(3):
                turned = hadamard(turned * random.choice([-1.0, 1.0], width)[:, None])
            turned = np.ascontiguousarray(turned.T)
            options = np.argsort(-np.abs(turned), axis=1)[:, : min(4, width)]
            value = np.take_along_axis(turned, options, axis=1)
            size = np.abs(value)
            # The best joint choices of vertices so far, each with how far its coordinates fall short of the largest.
            best = (best[:, :, None] * (2 * width) + (2 * options + (value < 0))[:, None, :]).reshape(len(rows), -1)
            loss = (loss[:, :, None] + ((size[:, :1] - size) ** 2)[:, None, :]).reshape(len(rows), -1)
            keep = np.argsort(loss, axis=1, kind="stable")[:, :probes]
            best, loss = np.take_along_axis(best, keep, axis=1), np.take_along_axis(loss, keep, axis=1)
        codes.append(np.sort(best * tables + table, axis=1))
    return np.stack(codes, axis=1)


def first_shared(codes: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Code of the first bucket that the rows at ``left`` and ``right`` share, pair by pair; -1 without one.

    Tables are taken in turn, and the smallest shared code of a table first.  Near
    vectors mostly meet in the first table, so few pairs are left for the others.
    """
    first = np.full(len(left), -1, dtype=np.int64)
    open_ = np.arange(len(left))
    for table in range(codes.shape[1]):
        own, other = codes[left[open_], table], codes[right[open_], table]
        for column in range(codes.shape[2]):
            hit = (other == own[:, column, None]).any(axis=1)
            first[open_[hit]] = own[hit, column]
            own, other, open_ = own[~hit], other[~hit], open_[~hit]
    return first


def bucket_pairs(rows: np.ndarray, bounds: np.ndarray, side: np.ndarray, crossed: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs within buckets whose cosine is at least ``least``.

    ``bounds`` are the first rows of the buckets.  In ``crossed`` buckets only
    pairs of different ``side`` are compared.
    """
    sizes = np.diff(bounds)
    last = np.repeat(np.where(sizes <= SMALL_BUCKET, bounds[1:], 0), sizes)
    crossing = np.repeat(crossed, sizes)
    for lag in range(1, SMALL_BUCKET):
        a = np.flatnonzero(np.arange(lag, len(rows) + lag) < last)
        a = a[~crossing[a] | (side[a] != side[a + lag])]
        for part in np.array_split(a, len(a) // 20_000 + 1):
            near = part[np.einsum("ij,ij->i", rows[part], rows[part + lag]) >= least]
            yield near, near + lag
    for bucket in np.flatnonzero(sizes > SMALL_BUCKET):
        at = np.arange(bounds[bucket], bounds[bucket + 1])
        left, right = (at[~side[at]], at[side[at]]) if crossed[bucket] else (at, at)
        for start in range(0, len(left), 500):
            a, b = np.nonzero(rows[left[start : start + 500]] @ rows[right].T >= least)
            a, b = left[start + a], right[b]
            yield (a, b) if crossed[bucket] else (a[a < b], b[a < b])


def near_duplicates(table: DataFrame, least: float = 0.9, tables: int = 8, seed: int = 7, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``key, n_links, component_id, kept`` for every row, linked to rows with a cosine of at least ``least``.

    ``n_links`` counts the rows linked directly, ``component_id`` is the smallest
    key reachable and ``kept`` marks that row.  Equal vectors are compared once.
    Unusable vectors (null, zero, or with null or non-finite components) link
    with nothing, nor do rows without a key, and vectors of different length don't
    link.  Equal rows all get the same result.  With the
    default tables, a pair at the threshold shares a bucket in more than 99 of
    100 cases, and nearer pairs more often.  Larger tables use more rotations per
    bucket, so that buckets of unlike vectors stay small, and more probes to make
    up for it.  A large bucket is compared block by block.
    """
    takes_part = F.col(key).isNotNull() & usable(F.col(vector))
    members = vector_table(table.where(takes_part), key, vector).select("*", *fingerprint(F.col("vector")))
    classes = members.groupBy("print_a", "print_b").agg(F.min(F.struct("id", "vector")).alias("first"), F.count(F.lit(1)).alias("copies"))
    classes = cut_lineage(classes.select("first.*", "copies", "print_a", "print_b"))
    distinct, width = classes.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    corners = 2 << int(np.ceil(np.log2(max(2, width or 0))))
    rotations = max(2, int(np.ceil(np.log(4 * max(1, distinct)) / np.log(corners))))
    probes = 2**rotations
    kind = classes.schema["id"].dataType.simpleString()

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                for start in range(0, len(part), 2048):
                    own = part.slice(start, 2048)
                    codes = bucket_codes(unit_rows(own.column("vector")), tables, rotations, probes, seed)
                    codes = pa.ListArray.from_arrays(pa.array(np.arange(len(own) + 1) * codes[0].size, pa.int32()), pa.array(codes.ravel(), pa.int64()))
                    yield pa.RecordBatch.from_arrays([own.column("id"), own.column("vector"), own.column("copies"), own.column("size"), codes], ["id", "vector", "copies", "size", "codes"])

    hashed = classes.select("id", "vector", "copies", F.size("vector").alias("size"))
    hashed = cut_lineage(hashed.mapInArrow(hashes, f"id {kind}, vector {classes.schema['vector'].dataType.simpleString()}, copies long, size int, codes array<long>"))
    places = hashed.select("id", "size", F.explode("codes").alias("code"))
    buckets = places.groupBy("size", "code").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    places = places.join(buckets, ["size", "code"]).withColumn("blocks", F.ceil(F.col("members") / BLOCK_ROWS))
    # A group compares two blocks of a bucket, so a vector goes to as many groups as its bucket has blocks.
    places = places.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
    places = places.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    places = places.select("id", "code", "size", F.least("block", "other").alias("row"), F.greatest("block", "other").alias("column"), "block")
    places = cut_lineage(places)
    slots = max(1, places.count() // GROUP_ROWS)
    places = places.withColumn("slot", F.pmod(F.xxhash64("size", "code", "row", "column"), F.lit(slots)))
    groups = places.join(hashed.drop("size"), "id")

    def compare(own: pa.Table) -> pa.Table:
        own = own.sort_by([("code", "ascending"), ("row", "ascending"), ("column", "ascending"), ("id", "ascending")])
        rows = unit_rows(own.column("vector").combine_chunks())
        codes = own.column("codes").combine_chunks().flatten().to_numpy().reshape(len(own), tables, -1)
        code = own.column("code").to_numpy()
        low, high, block = (own.column(c).to_numpy() for c in ("row", "column", "block"))
        starts = np.flatnonzero(np.concatenate([[True], (code[1:] != code[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1])]))
        pairs = []
        for a, b in bucket_pairs(rows, np.append(starts, len(own)), block == high, (low != high)[starts], least):
            for x, y in zip(np.array_split(a, len(a) // 100_000 + 1), np.array_split(b, len(b) // 100_000 + 1)):
                counted = first_shared(codes, x, y) == code[x]  # a pair counts in the first bucket that both share
                pairs.append((x[counted], y[counted]))
        a, b = (np.concatenate(x) for x in zip(*pairs))
        return link_table(own.column("id").combine_chunks(), own.column("copies").to_numpy(), a, b)

    found = cut_lineage(groups.groupBy("size", "slot").applyInArrow(compare, f"id {kind}, peer {kind}, links long"))
    linked = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = link_components(found.where(F.col("peer").isNotNull()), "id", "peer").withColumnRenamed("node", "id")
    classes = classes.join(linked, "id", "left").join(components, "id", "left").select(
        "print_a", "print_b", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )
    linked = members.select("id", "print_a", "print_b").join(classes, ["print_a", "print_b"]).select("id", "n_links", "component_id")
    others = table.where(~takes_part).select(F.col(key).alias("id"), F.lit(0).cast("long").alias("n_links"), F.col(key).alias("component_id"))
    return linked.unionByName(others).select(
        F.col("id").alias(key), "n_links", "component_id", F.col("component_id").eqNullSafe(F.col("id")).alias("kept")
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Link near-equal embeddings and keep one of each group."""
    return near_duplicates(read_table(spark, folder, "embeddings"))
