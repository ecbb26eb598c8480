"""Similarity join of documents on their word n-grams with a prefix tree.

Two documents link when the Jaccard similarity of their n-gram sets reaches a
threshold.  Documents with equal sets count once.  Sets are cut at fixed places
of the hash range into more parts than a linked pair can have differences, so
linked sets have a part in common; equal parts gather documents into families.
Within a family, sets are stored in a prefix tree in one order of n-grams.  A
traversal meets all documents at once, shares the overlap of common beginnings
and leaves a branch when the n-grams that remain can't lift any document to the
threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from specflow.llm.pairs import link_table
from specflow.llm.text import BASE, LOWER, mix, pieces, prefix_hashes, range_hashes, text_bytes, word_bounds
from specflow.operators.links import link_components
from specflow.session import cut_lineage, read_table

PIECE_BYTES = 4 << 20  # text whose n-grams are held at a time
BLOCK_ROWS = 3000  # documents of a family that are compared at once with as many others
GROUP_ROWS = 1000  # documents of all families that one group of rows holds on average
MATRIX_BYTES = 48 << 20  # memory for which documents hold which n-grams


def ngram_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Ascending distinct hashes of each text's word n-grams, case of A to Z ignored.

    A text with fewer words gives all of them as one n-gram, one without words an
    empty set.
    """
    data, offsets = text_bytes(texts)
    starts, ends, firsts = word_bounds(data, offsets)
    hashes = range_hashes(prefix_hashes(LOWER[data]), starts, ends)
    grams = np.zeros(max(0, len(hashes) - words + 1), dtype=np.uint64)
    for i in range(words):
        grams = mix(grams * BASE + hashes[i : i + len(grams)])
    sets = []
    for first, last in zip(firsts.tolist(), firsts[1:].tolist()):
        if last - first >= words:
            own = np.sort(grams[first : last - words + 1])
            sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        elif last > first:
            whole = np.array([last - first], dtype=np.uint64)
            for i in range(first, last):
                whole = mix(whole * BASE + hashes[i])
            sets.append(whole)
        else:
            sets.append(np.zeros(0, dtype=np.uint64))
    return sets


@cache
def size_class(size: int) -> tuple[int, int]:
    """Number of the size class that holds ``size``, and the largest size in it."""
    number, low = 0, 1
    while True:
        high = max(low + 1, low * 3 // 2)
        if size < high:
            return number, high - 1
        number, low = number + 1, high


def size_classes(smallest: int, size: int) -> Iterator[tuple[int, int]]:
    """All size classes that hold sizes from ``smallest`` to ``size``.

    A set has parts for each, so it meets linked sets of every smaller size.
    """
    while smallest <= size:
        number, largest = size_class(smallest)
        yield number, largest
        smallest = largest + 1


@cache
def part_count(largest: int, percent: int) -> tuple[int, int]:
    """Parts for sets up to ``largest``, and how many may be empty for a common part to be certain.

    Linked sets differ in at most ``differ`` n-grams.  One part more than that is
    enough.  For large sets, fewer parts leave some 20 untouched on average, and
    the chance that a linked pair has none in common is below that of two equal
    64-bit hashes among the pairs of a large corpus.
    """
    differ = largest * (100 - percent) // percent
    spare = -(-differ * 15 // 100)
    parts = differ + 1 + spare
    fewer = max(1, differ // 4)
    while fewer < parts and fewer * np.exp(-differ / fewer) < 20:
        fewer += max(1, fewer // 50)
    return (parts, spare) if fewer >= parts else (fewer, fewer)


def part_hashes(grams: np.ndarray, percent: int) -> np.ndarray:
    """Hashes that two sets linked at ``percent`` have at least one of in common."""
    size = len(grams)
    if not size:
        return np.zeros(0, dtype=np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams ^ BASE))])
    found = []
    smallest = -(-size * percent // 100)
    for number, largest in size_classes(smallest, size):
        parts, spare = part_count(largest, percent)
        edges = np.searchsorted(grams, (np.arange(1, parts, dtype=np.float64) * (2.0**64 / parts)).astype(np.uint64))
        edges = np.concatenate([[0], edges, [size]])
        filled = np.flatnonzero(np.diff(edges))
        tag = np.array([number << 40], dtype=np.uint64)
        found.append(mix((sums[edges[filled + 1]] - sums[edges[filled]]) + mix(tag + filled.astype(np.uint64))))
        if parts - len(filled) > spare:  # too many empty parts: linked sets also share one of their first n-grams
            found.append(mix(grams[: size - smallest + 1] + mix(tag + np.uint64(1 << 39))))
    return np.concatenate(found)


def tree_join(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of positions ``a < b`` whose sets have a Jaccard similarity of ``percent`` or more."""
    sizes = np.array([len(own) for own in sets])
    every = np.concatenate(sets)
    grams, code, held = np.unique(every, return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    # The commonest n-grams come first, so near copies share long beginnings; those of one set only never overlap.
    rank = np.empty(len(grams), dtype=np.int64)
    rank[np.argsort(-held, kind="stable")] = np.arange(len(grams))
    shared = held[code] > 1
    owner, code = owner[shared], rank[code[shared]]
    order = np.lexsort((code, owner))
    owner, code = owner[order], code[order]
    bounds = np.searchsorted(owner, np.arange(len(sets) + 1))
    rows = [code[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
    leaves = sorted(range(len(sets)), key=lambda i: rows[i].astype(">u4").tobytes())
    lengths = np.diff(bounds)[leaves]
    common = np.zeros(len(sets) + 1, dtype=np.int64)  # beginning that each leaf shares with the one before
    for i in range(1, len(leaves)):
        a, b = rows[leaves[i - 1]], rows[leaves[i]]
        short = min(len(a), len(b))
        differ = np.flatnonzero(a[:short] != b[:short])
        common[i] = differ[0] if len(differ) else short
    leaf_sizes, names = sizes[leaves], np.array(leaves)
    width = int(code.max()) + 1 if len(code) else 1
    left, right = [], []
    step = max(1, MATRIX_BYTES // width)
    for start in range(0, len(sets), step):
        probes = np.arange(start, min(start + step, len(sets)))
        holds = np.zeros((width, len(probes)), dtype=bool)
        own = slice(bounds[probes[0]], bounds[probes[-1] + 1])
        holds[code[own], owner[own] - start] = True
        stack = [(0, len(leaves), 0, np.arange(len(probes)), np.zeros(len(probes), dtype=np.int64))]
        while stack:
            low, high, depth, alive, overlap = stack.pop()
            end = int(common[low + 1 : high].min()) if high - low > 1 else int(lengths[low])
            if end > depth:
                overlap = overlap + holds[rows[leaves[low]][depth:end]][:, alive].sum(axis=0)
            # Jaccard is at least p% when (100 + p) * overlap >= p * (sum of sizes).
            rest = int(lengths[low:high].max()) - end
            open_ = (100 + percent) * (overlap + rest) >= percent * (sizes[probes[alive]] + int(leaf_sizes[low:high].min()))
            alive, overlap = alive[open_], overlap[open_]
            if not len(alive):
                continue
            if high - low == 1 or end == int(lengths[low:high].max()):  # all sets of this branch end here
                for leaf in range(low, high):
                    good = (100 + percent) * overlap >= percent * (sizes[probes[alive]] + leaf_sizes[leaf])
                    found = probes[alive[good]]
                    found = found[found < names[leaf]]
                    left.append(found)
                    right.append(np.full(len(found), names[leaf]))
                continue
            cuts = [low, *(low + 1 + np.flatnonzero(common[low + 1 : high] == end)).tolist(), high]
            stack.extend((a, b, end, alive, overlap) for a, b in zip(cuts, cuts[1:]))
    return np.concatenate(left) if left else np.zeros(0, np.int64), np.concatenate(right) if right else np.zeros(0, np.int64)


def leader_links(parts: DataFrame) -> DataFrame:
    """``id, leader`` for each ``id`` with a ``part`` that a smaller one has too; the leader is the smallest.

    Parts are many times as many as documents, so they are shuffled only once.
    """
    so_far = Window.partitionBy("part").orderBy("id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return parts.select("id", F.first("id").over(so_far).alias("leader")).where("id != leader").distinct()


def similar_documents(documents: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_shingles, component_id, n_links`` for every document.

    Documents link when their sets of ``words``-word n-grams have a Jaccard
    similarity of ``percent`` or more.  ``component_id`` is the smallest key
    reachable by links and ``n_links`` the number of documents linked directly.
    Texts that are null or without words have an empty set and no links.  Equal
    rows all get the same result.  Where a key has several different texts, their
    links count together and which text is compared is open.
    """
    rows = documents.select(F.col(key).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text", PIECE_BYTES):
                sets = ngram_sets(part.column("text"), words)
                hashes = [part_hashes(own, percent) for own in sets]
                prints = np.array([[mix(own).sum(dtype=np.uint64), mix(own ^ BASE).sum(dtype=np.uint64)] for own in sets], dtype=np.uint64).astype(np.int64)
                offsets = np.cumsum([0, *(len(own) for own in hashes)])
                flat = np.concatenate(hashes).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array([len(own) for own in sets], pa.int64()), pa.array(prints[:, 0]), pa.array(prints[:, 1]), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat))],
                    ["id", "size", "print_a", "print_b", "parts"],
                )

    described = cut_lineage(rows.mapInArrow(describe, f"id {kind}, size long, print_a long, print_b long, parts array<long>"))
    same_set = ["size", "print_a", "print_b"]
    classes = described.where("size > 0").groupBy(*same_set).agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
    classes = cut_lineage(classes)
    parts = described.select("id", "parts").join(classes.select(F.col("first").alias("id")), "id", "left_semi").select("id", F.explode("parts").alias("part"))
    families = cut_lineage(link_components(leader_links(parts), "id", "leader").select(F.col("node").alias("id"), F.col("component").alias("family")))

    sizes = families.groupBy("family").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("blocks"))
    cells = families.join(sizes, "family").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
    cells = cells.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cells = cells.select("id", "family", F.least("block", "other").alias("row"), F.greatest("block", "other").alias("column"), "block")
    slots = max(1, cells.count() // GROUP_ROWS)
    cells = cells.withColumn("slot", F.pmod(F.xxhash64("family", "row", "column"), F.lit(slots)))
    copies = classes.select(F.col("first").alias("id"), "copies")
    groups = rows.join(cells.join(copies, "id"), "id")

    def compare(own: pa.Table) -> pa.Table:
        own = own.combine_chunks().sort_by([("family", "ascending"), ("row", "ascending"), ("column", "ascending"), ("id", "ascending")])
        places = [pc.run_end_encode(own.column(c).combine_chunks()) for c in ("family", "row", "column", "id")]
        own = own.take(pa.array(np.unique(np.concatenate([[0], *(x.run_ends.to_numpy()[:-1] for x in places)]))))  # equal rows once
        cell = own.select(["family", "row", "column"])
        ids = pa.array(np.arange(len(own)))
        starts = cell.append_column("at", ids).group_by(["family", "row", "column"]).aggregate([("at", "min")]).column("at_min").to_numpy()
        bounds = [*np.sort(starts).tolist(), len(own)]
        low, high, block = (own.column(c).to_numpy() for c in ("row", "column", "block"))
        left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for start, stop in zip(bounds, bounds[1:]):
            batch = own.select(["text"]).slice(start, stop - start).combine_chunks().to_batches()[0]
            sets = [s for part in pieces(batch, "text", PIECE_BYTES) for s in ngram_sets(part.column("text"), words)]
            a, b = tree_join(sets, percent)
            if low[start] != high[start]:  # pairs within one block belong to that block's own cell
                crossed = block[start + a] != block[start + b]
                a, b = a[crossed], b[crossed]
            left.append(start + a)
            right.append(start + b)
        return link_table(own.column("id").combine_chunks(), own.column("copies").to_numpy(), np.concatenate(left), np.concatenate(right))

    found = cut_lineage(groups.groupBy("slot").applyInArrow(compare, f"id {kind}, peer {kind}, links long"))
    linked = found.where(F.col("peer").isNull()).groupBy("id").agg(F.sum("links").alias("links"))
    components = link_components(found.where(F.col("peer").isNotNull()), "id", "peer").withColumnRenamed("node", "id")
    classes = classes.withColumnRenamed("first", "id").join(linked, "id", "left").join(components, "id", "left")
    classes = classes.select(*same_set, F.coalesce("component", "id").alias("component_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return described.select("id", *same_set).join(classes, same_set, "left").select(
        F.col("id").alias(key), F.col("size").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def document_links(spark: SparkSession, folder: str) -> DataFrame:
    """Link documents that share nine tenths of their three-word n-grams."""
    return similar_documents(read_table(spark, folder, "documents"), words=3, percent=90)
