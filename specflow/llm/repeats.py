"""Removal of byte strings that repeat anywhere in a corpus.

Every window of the given length belongs to the run of neighbouring windows that
share its anchor, a short string picked by hash.  Runs that occur twice as a
whole need no closer look; copies that are read together are found on the spot,
so a passage in very many texts is compared once for each batch of them.  Where an anchor repeats within different runs, their
windows are matched byte by byte: bytes that all windows of a narrow band
have in common become one symbol, each shard of the resulting strings gets its
suffix array and Burrows-Wheeler transform, and the transforms are merged by
iterative interleave refinement.  Each round extends the common prefixes by one
symbol and splits the intervals of suffixes that share them; intervals left after
as many rounds as a window has symbols are repeated windows.

An anchor in a passage that very many texts share would bring all their strings
together.  Its windows are matched in bands so narrow that few different strings
can share a core; equal strings are counted first, and two of each are matched.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specflow.llm.text import gather_runs, pieces, prefix_hashes, range_hashes, text_bytes
from specflow.session import cut_lineage, new_work_path, read_table

ANCHOR_BYTES = 16
BAND = 24  # window starts that are matched together
FREQUENT_RUNS = 50_000  # different runs from which an anchor counts as frequent
NARROW_BAND = 3  # the same for frequent anchors: strings around one core differ in two bytes at most
PIECE_BYTES = 2 << 20  # text handled at a time
GROUP_RUNS = 3_000  # runs whose strings are merged in one group on average
SHARDS = 4  # transforms merged in one group


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` neighbouring values."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, dtype=values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    onward = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[: len(values) - width + 1], onward[width - 1 : len(values)])


def window_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Cut all windows of ``length`` bytes into runs that share their anchor.

    The anchor of a window is its 16-byte string with the smallest hash, so equal
    windows have equal anchors at equal places.  Returns per run: its text, its
    first byte in ``data``, its end, the place of its anchor, and the hashes of its
    anchor and of all its bytes.
    """
    none = np.zeros(0, dtype=np.int64)
    if len(data) < length:
        return none, none, none, none, none.astype(np.uint64), none.astype(np.uint64)
    sums = prefix_hashes(data)
    places = np.arange(len(data) - ANCHOR_BYTES + 1)
    hashes = range_hashes(sums, places, places + ANCHOR_BYTES)
    bits = np.uint64(int(len(data)).bit_length())
    anchors = sliding_least(((hashes >> bits) << bits) | places.astype(np.uint64), length - ANCHOR_BYTES + 1)
    anchors = (anchors & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    valid = owner[: len(anchors)] == owner[length - 1 :]
    first = valid.copy()
    first[1:] &= (anchors[1:] != anchors[:-1]) | ~valid[:-1] | (owner[1 : len(anchors)] != owner[: len(anchors) - 1])
    last = np.append(first[1:] | ~valid[1:], True) & valid
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + length
    return owner[starts], starts, ends, anchors[starts], hashes[anchors[starts]], range_hashes(sums, starts, ends)


def run_cutter(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cut texts into runs, and return each different run of the texts read together once, with its number of copies.

    ``stretches`` holds the spans of neighbouring runs that have copies among these
    texts, beside the run that each span begins with.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text", PIECE_BYTES):
                data, offsets = text_bytes(part.column("text"))
                owner, starts, ends, anchors, anchor_hashes, run_hashes = window_runs(data, offsets, length)
                starts, ends, anchors = starts - offsets[owner], ends - offsets[owner], anchors - offsets[owner]
                order = np.lexsort((run_hashes, anchor_hashes))
                fresh = np.ones(len(order), dtype=bool)
                fresh[1:] = (np.diff(anchor_hashes[order]) != 0) | (np.diff(run_hashes[order]) != 0)
                first = order[fresh]
                code = np.empty(len(order), dtype=np.int64)
                code[order] = np.cumsum(fresh) - 1
                copies = np.bincount(code, minlength=len(first))
                # Neighbouring runs of a text overlap, so those with copies make one span.
                repeated = copies[code] > 1
                joined = repeated[1:] & repeated[:-1] & (owner[1:] == owner[:-1])
                opens, closes = repeated.copy(), repeated.copy()
                opens[1:] &= ~joined
                closes[:-1] &= ~joined
                opens, closes = np.flatnonzero(opens), np.flatnonzero(closes)
                by_run = np.argsort(code[opens], kind="stable")
                opens, closes = opens[by_run], closes[by_run]
                ids = part.column("id")
                spans = pa.StructArray.from_arrays([ids.take(pa.array(owner[opens])), pa.array(starts[opens].astype(np.int32)), pa.array(ends[closes].astype(np.int32))], ["id", "start", "end"])
                bounds = np.concatenate([[0], np.cumsum(np.bincount(code[opens], minlength=len(first)))])
                columns = [ids.take(pa.array(owner[first])), *(pa.array(x[first].astype(np.int32)) for x in (starts, ends, anchors)), *(pa.array(x[first].view(np.int64)) for x in (anchor_hashes, run_hashes))]
                columns += [pa.array(copies.astype(np.int64)), pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), spans)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "start", "end", "place", "anchor", "run", "copies", "stretches"])

    return cut


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Suffix array by prefix doubling."""
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    width = 1
    while True:
        after = np.full(len(rank), -1, dtype=np.int64)
        after[: len(rank) - width] = rank[width:] if width < len(rank) else rank[:0]
        key = rank * (len(rank) + 1) + after + 1
        order = np.argsort(key, kind="stable")
        new = np.empty(len(rank), dtype=np.int64)
        new[order] = np.cumsum(np.diff(key[order], prepend=key[order[0]]) != 0)
        if new[order[-1]] == len(rank) - 1:
            return order
        rank, width = new, width * 2


class ShardTransform:
    """Burrows-Wheeler transform of a shard of strings, each closed by symbol 0."""

    def __init__(self, symbols: np.ndarray, ends: np.ndarray):
        """``symbols`` holds all strings one after another; ``ends`` the places of their closing symbols."""
        distinct = symbols.astype(np.int64) + len(ends)
        distinct[ends] = np.arange(len(ends))  # closing symbols differ, so no common prefix reaches past one
        self.suffixes = suffix_order(distinct)
        before = np.where(self.suffixes > 0, self.suffixes - 1, len(symbols) - 1)
        self.symbols = symbols[before]  # the transform
        place = np.empty(len(symbols), dtype=np.int64)
        place[self.suffixes] = np.arange(len(symbols))
        self.longer = place[before]  # where the suffix longer by that symbol stands


def repeated_suffixes(shards: list[ShardTransform], depth: int) -> list[np.ndarray]:
    """Places of suffixes, shard by shard, whose first ``depth`` symbols begin another suffix of any shard.

    The merged order is refined round by round: taking the suffixes in their
    order so far and dealing each one's longer suffix to the bucket of its first
    symbol orders all by one symbol more.  Suffixes themselves are not sorted.
    """
    sizes = [len(shard.suffixes) for shard in shards]
    bases = np.concatenate([[0], np.cumsum(sizes)])
    symbols = np.concatenate([shard.symbols for shard in shards])
    longer = np.concatenate([shard.longer + base for shard, base in zip(shards, bases)])
    # Suffixes that begin with a closing symbol come first, each in an interval of its own.
    closing = np.concatenate([base + np.arange(int((shard.symbols == 0).sum())) for shard, base in zip(shards, bases)])
    merged = np.arange(len(symbols))
    interval = np.zeros(len(symbols), dtype=np.int64)
    for _ in range(depth):
        own = symbols[merged]
        order = np.argsort(own, kind="stable")[len(closing) :]
        own, interval_before = own[order], interval[order]
        fresh = np.ones(len(order), dtype=np.int64)
        fresh[1:] = (own[1:] != own[:-1]) | (interval_before[1:] != interval_before[:-1])
        merged = np.concatenate([closing, longer[merged[order]]])
        interval = np.concatenate([np.arange(len(closing)), len(closing) - 1 + np.cumsum(fresh)])
    repeated = np.zeros(len(symbols), dtype=bool)
    repeated[merged] = np.bincount(interval)[interval] > 1
    return [shard.suffixes[repeated[a:b]] for shard, a, b in zip(shards, bases, bases[1:])]


def repeated_windows(cores: np.ndarray, left: pa.Array, right: pa.Array, band: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and window starts (counted from the left flank's first byte) of windows that occur more than once.

    Each row is a string: the bytes ``left``, a symbol for ``core``, the bytes ``right``.
    A window is the core's symbol with ``band - 1`` bytes around it.
    """
    code = np.unique(cores, return_inverse=True)[1]
    (left_data, left_at), (right_data, right_at) = text_bytes(left), text_bytes(right)
    lengths = np.diff(left_at) + np.diff(right_at) + 2
    ends = np.cumsum(lengths) - 1
    starts = ends - lengths + 1
    symbols = np.zeros(int(lengths.sum()), dtype=np.int64)
    middle = starts + np.diff(left_at)
    every = np.arange(len(symbols))
    symbols[gather_runs(every, starts, np.diff(left_at))] = left_data.astype(np.int64) + 1
    symbols[middle] = code + 257
    symbols[gather_runs(every, middle + 1, np.diff(right_at))] = right_data.astype(np.int64) + 1
    symbols = symbols.astype(np.uint16 if len(cores) < 65_000 else np.int64)
    shards, firsts = [], []
    for rows in np.array_split(np.arange(len(cores)), min(SHARDS, len(cores))):
        base = starts[rows[0]]
        shards.append(ShardTransform(symbols[base : ends[rows[-1]] + 1], ends[rows] - base))
        firsts.append(base)
    found = np.concatenate([own + base for own, base in zip(repeated_suffixes(shards, band), firsts)])
    row = np.searchsorted(ends, found)
    inside = (found <= middle[row]) & (found + band > middle[row])  # windows hold the core
    return row[inside], (found - starts[row])[inside]


def packed(table: DataFrame, column: str) -> DataFrame:
    """``table`` with a text column as compressed bytes, for shuffles that carry whole texts."""
    fields = [f"`{f.name}` {'binary' if f.name == column else f.dataType.simpleString()}" for f in table.schema]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd", compression_level=1)
        for batch in batches:
            texts = batch.column(column).cast(pa.binary()).to_pylist()
            closed = [None if x is None else len(x).to_bytes(8, "little") + codec.compress(x, asbytes=True) for x in texts]
            yield batch.set_column(batch.schema.get_field_index(column), column, pa.array(closed, pa.binary()))

    return table.mapInArrow(pack, ", ".join(fields))


def unpack(column: pa.Array) -> pa.Array:
    """The texts of a compressed column, as bytes."""
    codec = pa.Codec("zstd")
    opened = [None if x is None else codec.decompress(x[8:], int.from_bytes(x[:8], "little"), asbytes=True) for x in column.to_pylist()]
    return pa.array(opened, pa.large_binary())


def band_strings(length: int, width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cut the runs of compressed texts into strings, each around the bytes that ``width`` neighbouring windows share."""

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        core = length - width + 1
        for batch in batches:
            for part in pieces(batch, "text", PIECE_BYTES // 2):
                data, offsets = text_bytes(unpack(part.column("text")))
                lists = part.column("runs")
                owner = np.repeat(np.arange(len(part)), np.diff(np.asarray(lists.offsets)))
                start, end, place, still = (x.to_numpy(zero_copy_only=False) for x in lists.flatten().flatten())
                start, last, place = start + offsets[owner], end + offsets[owner] - length, place + offsets[owner]
                low, high = (place - last) // width, (place - start) // width
                row = np.repeat(np.arange(len(owner)), high - low + 1)
                band = gather_runs(np.arange(int(high.max(initial=0)) + 1), low, high - low + 1)
                middle = place[row] - band * width  # where the bytes that all windows of the band share begin
                first = np.maximum(start[row], middle - width + 1)
                stop = np.minimum(last[row], middle) + length
                hashes = range_hashes(prefix_hashes(data), middle, middle + core)
                flank = lambda a, b: pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(a), [None, pa.py_buffer(np.concatenate([[0], np.cumsum(b - a)]).astype(np.int64)), pa.py_buffer(gather_runs(data, a, b - a))]).cast(pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(owner[row])), pa.array((first - offsets[owner[row]]).astype(np.int32)), pa.array(still[row].astype(bool)), pa.array(hashes.view(np.int64)), flank(first, middle), flank(middle + core, stop)],
                    ["id", "first", "open", "core", "left", "right"],
                )

    return strings


def string_matcher(length: int, width: int) -> Callable[[pa.Table], pa.Table]:
    """Find the spans of strings around shared cores whose windows occur more than once in the group."""

    def match(own: pa.Table) -> pa.Table:
        cores = own.column("core").to_numpy()
        _, code, held = np.unique(cores, return_inverse=True, return_counts=True)
        own = own.filter(pa.array(held[code] > 1)).combine_chunks()
        ids, first = own.column("id"), own.column("first").to_numpy()
        starts = row = np.zeros(0, dtype=np.int64)
        if len(own):
            flanks = [own.column(c).combine_chunks() for c in ("left", "right")]
            row, offset = repeated_windows(own.column("core").to_numpy(), *flanks, width)
            still = own.column("open").to_numpy(zero_copy_only=False)[row]
            order = np.lexsort((offset[still], row[still]))
            row, offset = row[still][order], offset[still][order]
            starts = first[row] + offset
        # Neighbouring windows of a row make one span.
        opens = np.ones(len(row), dtype=bool)
        opens[1:] = (row[1:] != row[:-1]) | (starts[1:] != starts[:-1] + 1)
        closes = np.append(opens[1:], True)[: len(row)]
        return pa.table({"id": ids.take(pa.array(row[opens])), "start": pa.array(starts[opens].astype(np.int32)), "end": pa.array((starts[closes] + length).astype(np.int32))})

    return match


def remove_repeats(documents: DataFrame, length: int = 200, key: str = "doc_id", text: str = "text", digest: bool = False) -> DataFrame:
    """Remove every byte that lies in a string of ``length`` bytes which also starts anywhere else.

    Texts are UTF-8 bytes, matches never cross texts, overlapping occurrences
    count, and strings are judged on the input, so all occurrences go.  Returns
    ``documents`` with the remaining text, and with ``n_bytes``, ``n_removed`` and
    ``n_spans`` (runs of removed bytes).  Characters cut apart by a removal are
    dropped from the text.  With ``digest``, only ``key`` and these counts are
    returned, with ``kept_sha256``, the digest of the exact remaining bytes.  A
    null text counts as empty and stays null.  Rows with equal or null keys are
    told apart by their texts.
    Input columns named ``spans``, ``span_id`` or ``row_id`` are left out, and those
    named like the counts are replaced.
    """
    spark = documents.sparkSession
    row_id = F.struct(F.col(key).alias("key"), F.xxhash64(F.col(text)).alias("print"))
    rows = documents.select(row_id.alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    fields = f"id {kind}, start int, end int, place int, anchor long, run long, copies long, stretches array<struct<id: {kind}, start: int, end: int>>"
    runs = rows.where(F.octet_length("text") >= length).mapInArrow(run_cutter(length), fields)
    # Most anchors occur once.  The others' runs are saved, which costs far less than saving all.
    common = cut_lineage(runs.groupBy("anchor").agg(F.sum("copies").alias("times")).where("times > 1").select("anchor"))
    path = new_work_path(spark, "runs")
    runs.join(common, "anchor", "left_semi").write.parquet(path)
    runs = spark.read.parquet(path)
    distinct = runs.groupBy("anchor", "run").agg(F.sum("copies").alias("copies"), F.min(F.struct("id", "start", "end", "place")).alias("first"))
    distinct = cut_lineage(distinct)
    # Copies read together are in the stretches; the others have theirs in texts read elsewhere.
    apart = runs.where("copies = 1").join(distinct.where("copies > 1"), ["anchor", "run"], "left_semi")
    whole = runs.select(F.inline("stretches")).unionByName(apart.select("id", "start", "end"))

    mixed = distinct.groupBy("anchor").agg(F.count(F.lit(1)).alias("runs"), F.min("copies").alias("least")).where("runs > 1 and least = 1")
    open_ = distinct.join(mixed, "anchor").select("first.*", (F.col("copies") == 1).alias("open"), "runs")
    texts = packed(rows, "text")

    def strings(chosen: DataFrame, width: int) -> DataFrame:
        lists = chosen.groupBy("id").agg(F.collect_list(F.struct("start", "end", "place", "open")).alias("runs"))
        return texts.join(lists, "id").mapInArrow(band_strings(length, width), f"id {kind}, first int, open boolean, core long, left binary, right binary")

    slots = max(1, distinct.count() // GROUP_RUNS)
    usual = strings(open_.where(F.col("runs") <= FREQUENT_RUNS), BAND).withColumn("slot", F.pmod(F.xxhash64("core"), F.lit(slots)))
    partly = usual.groupBy("slot").applyInArrow(string_matcher(length, BAND), f"id {kind}, start int, end int")

    spans = whole.unionByName(partly)
    if not cut_lineage(mixed.where(F.col("runs") > FREQUENT_RUNS).select("anchor")).isEmpty():
        frequent = strings(open_.where(F.col("runs") > FREQUENT_RUNS), NARROW_BAND).withColumn("string", F.struct("core", "left", "right"))
        counted = frequent.groupBy("string").agg(F.least(F.count(F.lit(1)), F.lit(2)).alias("copies"))
        pairs = counted.select(F.col("string").alias("id"), F.lit(0).alias("first"), F.lit(True).alias("open"), "string.*", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
        pairs = pairs.withColumn("slot", F.pmod(F.xxhash64("core"), F.lit(slots * BAND // NARROW_BAND)))
        found = pairs.groupBy("slot").applyInArrow(string_matcher(length, NARROW_BAND), "id struct<core: long, left: binary, right: binary>, start int, end int").distinct()
        often = frequent.where("open").join(found.withColumnRenamed("id", "string"), "string").select("id", (F.col("first") + F.col("start")).alias("start"), (F.col("first") + F.col("end")).alias("end"))
        spans = spans.unionByName(often)
    spans = spans.groupBy("id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    spans = spans.withColumnRenamed("id", "span_id")
    kept = [] if digest else [c for c in documents.columns if c not in ("n_bytes", "n_removed", "n_spans", "spans", "span_id", "row_id")]
    source = packed(documents.select(*(kept or [key, text]), row_id.alias("row_id")), text).join(spans, F.col("row_id") == F.col("span_id"), "left").drop("span_id", "row_id")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, text, PIECE_BYTES // 2):
                data, offsets = text_bytes(unpack(part.column(text)))
                lists = part.column("spans")
                owner = np.repeat(np.arange(len(part)), np.diff(np.asarray(lists.offsets)))
                start, end = (x.to_numpy() for x in lists.flatten().flatten())
                change = np.bincount(start + offsets[owner], minlength=len(data) + 1) - np.bincount(end + offsets[owner], minlength=len(data) + 1)
                gone = np.cumsum(change)[:-1] > 0
                opens = gone.copy()
                opens[1:] &= ~gone[:-1]
                opens[offsets[:-1][offsets[:-1] < len(data)]] = gone[offsets[:-1][offsets[:-1] < len(data)]]
                removed, spans_ = (np.diff(np.concatenate([[0], np.cumsum(x)])[offsets]) for x in (gone, opens))
                raw = data[~gone].tobytes()
                bounds = (offsets - np.concatenate([[0], np.cumsum(removed)])).tolist()
                rest = [raw[a:b] for a, b in zip(bounds, bounds[1:])]
                counts = [pa.array(x.astype(np.int64)) for x in (np.diff(offsets), removed, spans_)]
                if digest:
                    columns = [part.column(key), *counts, pa.array([hashlib.sha256(x).hexdigest() for x in rest], pa.string())]
                else:
                    missing = part.column(text).is_null().to_pylist()
                    texts = pa.array([None if none else x.decode("utf-8", "ignore") for none, x in zip(missing, rest)], pa.string())
                    columns = [*(texts if c == text else part.column(c) for c in kept), *counts]
                yield pa.RecordBatch.from_arrays(columns, names)

    names = [*(kept or [key]), "n_bytes", "n_removed", "n_spans", *(["kept_sha256"] if digest else [])]
    fields = [f"`{c}` {documents.schema[c].dataType.simpleString()}" for c in (kept or [key])]
    fields += ["n_bytes long", "n_removed long", "n_spans long", *(["kept_sha256 string"] if digest else [])]
    return source.mapInArrow(remove, ", ".join(fields))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the strings of 200 bytes that occur twice."""
    return remove_repeats(read_table(spark, folder, "documents"), digest=True)
