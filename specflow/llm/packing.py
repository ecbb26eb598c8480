"""Pack documents into training sequences of a fixed length with little padding.

Each task keeps a fixed number of open windows while documents stream through
it.  A document goes to the window that it fills best.  If none has room for
it, the fullest window is emitted, topped up from the document where more than a
few tokens are free.  Longer documents first fill whole windows of their own.
The windows still open at the end of the tasks, whose number depends on the
tasks and not on the documents, are then put end to end and cut anew.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from specflow.llm.text import pieces
from specflow.llm.tokens import BATCH_BYTES, encoder, id_checksums
from specflow.session import new_work_path, read_table

SERIAL_BITS = 33  # sequences that one task may number
MERGED = 1 << 62  # sequence ids of merged windows start here
EMITTED_TOKENS = 1 << 20  # tokens that a task gathers before it hands them on
PIECE_FIELDS = "start long, length long, ids array<int>, doc_tokens long, sequence_id long, offset long"

Piece = tuple[object, int, np.ndarray, int]  # key, start in its document, ids, tokens of the document


class OpenWindows:
    """A fixed number of partly filled windows, from which full ones are handed out."""

    def __init__(self, size: int, most: int, most_padding: int):
        self.size, self.most, self.most_padding = size, most, most_padding
        self.free: list[tuple[int, int]] = []  # free tokens and number of each open window, ascending
        self.held: dict[int, list[Piece]] = {}
        self.opened = 0

    def put(self, at: int, piece: Piece) -> list[Piece] | None:
        """Add a piece to the window at place ``at`` of ``free``; a full window is closed and returned."""
        free, window = self.free.pop(at)
        self.held[window].append(piece)
        if free == len(piece[2]):
            return self.held.pop(window)
        insort(self.free, (free - len(piece[2]), window))
        return None

    def add(self, key: object, ids: np.ndarray) -> Iterator[list[Piece]]:
        """Place a document; yields the windows that this closes."""
        total, start = len(ids), 0
        while total - start >= self.size:
            yield [(key, start, ids[start : start + self.size], total)]
            start += self.size
        while start < total:
            rest = ids[start:].copy()  # so that the batch can be freed
            best = bisect_left(self.free, (len(rest), -1))
            if best == len(self.free):
                if len(self.free) < self.most:
                    self.held[self.opened] = []
                    insort(self.free, (self.size, self.opened))
                    self.opened += 1
                    best = len(self.free) - 1
                elif self.free[0][0] <= self.most_padding:
                    yield self.held.pop(self.free.pop(0)[1])
                    continue
                else:
                    best, rest = 0, rest[: self.free[0][0]]
            closed = self.put(best, (key, start, rest, total))
            start += len(rest)
            if closed:
                yield closed


def _rows(windows: list[list[Piece]], first_id: int, kind: pa.DataType, is_open: bool) -> pa.RecordBatch:
    """The pieces of windows numbered from ``first_id`` as rows."""
    flat = [piece for window in windows for piece in window]
    lengths = np.array([len(piece[2]) for piece in flat], dtype=np.int64)
    counts = np.array([len(window) for window in windows])
    ends = np.cumsum(lengths)
    before = np.concatenate([[0], ends])[np.cumsum(counts) - counts]  # tokens ahead of each window
    ids = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(np.concatenate([piece[2] for piece in flat]), pa.int32()))
    return pa.RecordBatch.from_arrays([
        pa.array([piece[0] for piece in flat], kind), pa.array([piece[1] for piece in flat], pa.int64()), pa.array(lengths), ids,
        pa.array([piece[3] for piece in flat], pa.int64()), pa.array(np.repeat(first_id + np.arange(len(windows)), counts)),
        pa.array(ends - lengths - np.repeat(before, counts)), pa.array(np.full(len(flat), is_open)),
    ], ["key", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "is_open"])


def fill_windows(documents: DataFrame, tokenizer_file: str, end_id: int | None, size: int, most_open: int, most_padding: int, key: str, text: str) -> DataFrame:
    """Pieces of all documents in the windows of each task; ``is_open`` marks those left over at its end."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, windows = encoder(tokenizer_file), OpenWindows(size, most_open, most_padding)
        next_id, closed, kind = TaskContext.get().partitionId() << SERIAL_BITS, [], pa.null()
        for batch in batches:
            kind = batch.column("key").type
            for part in pieces(batch, "text", BATCH_BYTES):
                ids, offsets = codec.encode(part.column("text"))
                if end_id is not None:
                    ids = np.insert(ids, offsets[1:], end_id)
                    offsets = offsets + np.arange(len(offsets))
                for name, a, b in zip(part.column("key").to_pylist(), offsets.tolist(), offsets[1:].tolist()):
                    for window in windows.add(name, ids[a:b]):
                        closed.append(window)
                        if len(closed) * size >= EMITTED_TOKENS:
                            yield _rows(closed, next_id, kind, False)
                            next_id, closed = next_id + len(closed), []
                if closed:  # they may hold parts of this batch
                    yield _rows(closed, next_id, kind, False)
                    next_id, closed = next_id + len(closed), []
        if windows.held:
            yield _rows(list(windows.held.values()), next_id, kind, True)

    kind = documents.schema[key].dataType.simpleString()
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(fill, f"key {kind}, {PIECE_FIELDS}, is_open boolean")


def merge_windows(left: DataFrame, size: int) -> DataFrame:
    """Put open windows end to end and cut them into full ones.

    The last tokens, fewer than a window, go to windows whose lengths are
    powers of two, which need no padding.  Only one total per task is gathered.
    """
    task = F.shiftright("sequence_id", SERIAL_BITS)
    left = left.withColumn("task", task)
    totals = left.groupBy("task").agg(F.sum("length").alias("tokens"))
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("task", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("task_start"))
    within = Window.partitionBy("task").orderBy("sequence_id", "offset").rowsBetween(Window.unboundedPreceding, -1)
    placed = left.withColumn("at", F.coalesce(F.sum("length").over(within), F.lit(0))).join(totals, "task")
    placed = placed.withColumn("at", F.col("task_start") + F.col("at"))

    every = left.agg(F.sum("length")).first()[0] or 0
    full, rest = every - every % size, every % size
    tail = [full + (rest >> bit + 1 << bit + 1) for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]
    end = F.col("at") + F.col("length")
    edge = F.least(F.floor((end - 1) / size) * size, F.lit(full))  # the last start of a full window in the piece, if any
    edges = F.array_distinct(F.array(F.col("at"), edge, *map(F.lit, tail)))
    inside = F.array_sort(F.filter(edges, lambda e: (e >= F.col("at")) & (e < end)))
    parts = placed.withColumn("edges", inside).select("*", F.posexplode("edges").alias("part", "opens"))
    stops = F.coalesce(F.try_element_at("edges", F.col("part") + 2), end)
    first = F.floor(F.col("opens") / size) * size
    for start in tail:
        first = F.when(F.col("opens") >= start, F.lit(start)).otherwise(first)
    skipped, length = F.col("opens") - F.col("at"), stops - F.col("opens")
    return parts.select(
        "key", (F.col("start") + skipped).alias("start"), length.alias("length"),
        F.slice("ids", (skipped + 1).cast("int"), length.cast("int")).alias("ids"), "doc_tokens",
        (F.lit(MERGED) + first).alias("sequence_id"), (F.col("opens") - first).alias("offset"),
    )


def pack_documents(documents: DataFrame, tokenizer_file: str, end_id: int | None = None, size: int = 4096, most_open: int = 32, most_padding: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut all documents into pieces that fill sequences of ``size`` tokens.

    Returns ``key, start, length, ids, doc_tokens, sequence_id, offset``: which
    tokens of its document a piece holds, and where they stand in which
    sequence.  Every token lies in exactly one piece.  A sequence has at most
    ``most_padding`` free tokens, but for fewer than a dozen last ones whose
    lengths are powers of two.  ``sequence_id`` is unique, not consecutive.
    ``end_id`` is put after each document.  Null texts count as empty; without
    an ``end_id`` they have no tokens and so no piece.  Null and repeated keys
    are kept as they are.  Other columns are dropped.
    """
    path = new_work_path(documents.sparkSession, "windows")
    filled = fill_windows(documents, tokenizer_file, end_id, size, most_open, most_padding, key, text)
    filled.write.option("parquet.block.size", str(16 << 20)).parquet(path)
    saved = documents.sparkSession.read.parquet(path)
    merged = merge_windows(saved.where("is_open"), size)
    return saved.where("not is_open").drop("is_open").unionByName(merged).withColumnRenamed("key", key)


def packed_sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id, ids``: the tokens of every sequence in order, ready for training."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda part: part["ids"])).alias("ids"))


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens and report each piece with a checksum of its ids."""
    tokenizer_file = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack_documents(read_table(spark, folder, "documents"), tokenizer_file, end_id=2)
    others = ["start", "length", "doc_tokens", "sequence_id", "offset"]
    return id_checksums(packed, "doc_id", others).select("doc_id", "start", "length", "ids_crc32", *others[2:])
