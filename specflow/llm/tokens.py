"""Token ids of whole documents as Parquet files, and the exact length histogram.

The token file format is a folder of Parquet files.  Each row is a document:
its id, ``n_tokens`` and its ids as a list column.  Files and rows within them
ascend by document id.  Small row groups and pages with min/max indexes let a
reader fetch the tokens of a few documents, or only the lengths, without
reading the rest.  Ids are dictionary encoded (about two bytes an id for
vocabularies below 65,536) or delta encoded.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from specflow.llm.text import LOWER, SPACE, gather_runs, pieces, prefix_hashes, range_hashes, text_bytes
from specflow.session import cut_lineage, new_work_path, read_table

BATCH_BYTES = 4 << 20  # text whose distinct words are encoded together
HASHED_BYTES = 2 << 20  # text hashed at a time; the hash tables hold eight bytes for each
REMEMBERED_UNITS = 200_000  # distinct words that a Python worker keeps from batch to batch
ENCODINGS = {
    "dictionary": {"parquet.enable.dictionary": "true", "parquet.dictionary.page.size": str(4 << 20)},
    "delta": {"parquet.enable.dictionary": "false", "parquet.writer.version": "PARQUET_2_0"},
}

_LETTER, _DIGIT, _MARK, _HIGH = 1, 2, 3, 4
_CLASS = np.full(256, _MARK, dtype=np.uint8)
_CLASS[SPACE] = 0
_CLASS[[*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1)]] = _LETTER
_CLASS[[*range(ord("0"), ord("9") + 1)]] = _DIGIT
_CLASS[128:] = _HIGH


class WordEncoder:
    """Encodes texts with a ``tokenizers`` file that drops white space and folds case.

    No token of such a tokenizer spans white space, so each distinct word of a
    batch is encoded once by the library and its ids are copied to every place
    where the word stands.  The result equals encoding each whole text.
    Other tokenizers are refused, because their tokens may hold white space.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        steps = (spec.get("normalizer") or {}).get("normalizers", [])
        splits = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [{}])
        self.suffix = spec["model"].get("end_of_word_suffix")
        if not (self.suffix and {"type": "Lowercase"} in steps and splits[0].get("invert") and splits[0].get("behavior") == "Removed"):
            raise ValueError(f"{path} is not a tokenizer of separate, case-folded words")
        # Words hold no ASCII white space, and the split drops any other kind, so collapsing it first has no effect.
        spec["normalizer"]["normalizers"] = [step for step in steps if step["type"] != "Replace"]
        self.tokenizer = Tokenizer.from_str(json.dumps(spec))
        # Plain units need no normalising, and white space alone separates them.
        spec["normalizer"] = None
        spec["pre_tokenizer"]["pretokenizers"][0] = {"type": "WhitespaceSplit"}
        self.plain = Tokenizer.from_str(json.dumps(spec))
        vocabulary = self.plain.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith(self.suffix)]] = True
        self.forget()

    def forget(self) -> None:
        """Drop the units remembered from earlier batches."""
        self.known = pd.Index(np.zeros(0, dtype=np.uint64))
        self.ids = np.zeros(0, dtype=np.int32)
        self.counts = np.zeros(0, dtype=np.int64)

    def fold(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lower-case ASCII and Latin-1 letters, and the kind of each byte.

        A letter before any other non-ASCII character keeps its case, because
        the two may compose into one character before case folding.
        """
        kind = _CLASS[data]
        folded = LOWER[data]
        lead = np.flatnonzero(data[:-1] == 0xC3)
        trail = data[lead + 1]
        lead, trail = (x[(trail != 0x97) & (trail != 0xB7)] for x in (lead, trail))
        kind[lead] = kind[lead + 1] = _LETTER
        folded[lead + 1] += np.where(trail < 0x9F, 32, 0).astype(np.uint8)
        kept = np.flatnonzero((kind[1:] == _HIGH) & (kind[:-1] == _LETTER))
        folded[kept] = data[kept]
        return folded, kind

    def units(self, data: np.ndarray, kind: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of the units that are encoded apart, and the first unit of each text.

        Letters, single digits and runs of marks never share a token.  An
        apostrophe may open a suffix, and other characters may join marks, so
        there is no cut beside them.
        """
        free = (data != ord("'")) & (kind != _HIGH)
        before, after = kind[:-1], kind[1:]
        cut = np.ones(len(data) + 1, dtype=bool)
        cut[1:-1] = ((before != after) & free[:-1] & free[1:]) | (before == 0) | (after == 0) | ((before == _DIGIT) & (after == _DIGIT))
        cut[offsets] = True
        bounds = np.flatnonzero(cut)
        starts, ends = bounds[:-1], bounds[1:]
        filled = kind[starts] != 0
        starts, ends = starts[filled], ends[filled]
        return starts, ends, np.searchsorted(starts, offsets)

    def encode_units(self, units: list[str], plain: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all units one after another, and how many each has; plain units must come first."""
        simple = units[: int(plain.sum())]
        texts = [" ".join(simple[i : i + 500]) for i in range(0, len(simple), 500)]
        ids = [np.array(coded.ids, dtype=np.int32) for coded in self.plain.encode_batch_fast(texts, add_special_tokens=False)]
        flat = np.concatenate([*ids, np.zeros(0, dtype=np.int32)])
        stops = np.flatnonzero(self.ends[flat]) + 1  # the last token of each unit carries the end-of-word suffix
        if len(stops) != len(simple):
            raise ValueError("the tokenizer split a plain unit")
        rest = [coded.ids for coded in self.tokenizer.encode_batch_fast(units[len(simple) :], add_special_tokens=False)]
        counts = np.concatenate([np.diff(stops, prepend=0), np.array([len(x) for x in rest], dtype=np.int64)])
        return np.concatenate([flat, np.array([i for x in rest for i in x], dtype=np.int32)]), counts

    def learn(self, hashes: np.ndarray, units: list[str], plain: np.ndarray) -> None:
        """Encode new units and remember their ids."""
        order = np.argsort(~plain, kind="stable")
        ids, counts = self.encode_units([units[i] for i in order], plain)
        self.known = self.known.append(pd.Index(hashes[order]))
        self.ids = np.concatenate([self.ids, ids])
        self.counts = np.concatenate([self.counts, counts])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and the offsets of each text's ids."""
        data, offsets = text_bytes(texts)
        if not len(data):
            return np.zeros(0, dtype=np.int32), np.zeros(len(offsets), dtype=np.int64)
        folded, kind = self.fold(data)
        starts, ends, firsts = self.units(folded, kind, offsets)
        hashes = np.empty(len(starts), dtype=np.uint64)
        for at in range(0, len(folded), HASHED_BYTES):
            low, high = np.searchsorted(starts, [at, at + HASHED_BYTES])
            if low < high:
                sums = prefix_hashes(folded[at : ends[high - 1]])
                hashes[low:high] = range_hashes(sums, starts[low:high] - at, ends[low:high] - at)
        codes, distinct = pd.factorize(hashes)
        if len(self.known) > REMEMBERED_UNITS:
            self.forget()
        new = np.flatnonzero(self.known.get_indexer(distinct) < 0)
        if len(new):
            first = np.empty(len(distinct), dtype=np.int64)
            first[codes[::-1]] = np.arange(len(codes) - 1, -1, -1)
            first = first[new]
            odd = np.concatenate([[0], np.cumsum((kind == _HIGH) | (folded == ord("'")), dtype=np.int64)])
            raw = folded.tobytes()
            units = [raw[s:e].decode("utf-8") for s, e in zip(starts[first].tolist(), ends[first].tolist())]
            self.learn(distinct[new], units, odd[ends[first]] == odd[starts[first]])
        place = self.known.get_indexer(distinct)
        begins = np.cumsum(self.counts) - self.counts
        lengths = self.counts[place][codes]
        totals = np.concatenate([[0], np.cumsum(lengths)])
        return gather_runs(self.ids, begins[place][codes], lengths), totals[firsts]


_encoders: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file, loaded once per Python worker."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def encode_documents(documents: DataFrame, tokenizer_file: str, end_id: int | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_tokens, ids`` of every whole text, with ``end_id`` after its last token if one is given.

    A null text counts as empty.  The tokenizer file must be readable at the
    same path on every executor.  Other columns are dropped.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = encoder(tokenizer_file)
        for batch in batches:
            for part in pieces(batch, "text", BATCH_BYTES):
                ids, offsets = codec.encode(part.column("text"))
                if end_id is not None:
                    ids = np.insert(ids, offsets[1:], end_id)
                    offsets = offsets + np.arange(len(offsets))
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(np.diff(offsets), pa.int64()), lists], [key, "n_tokens", "ids"])

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        encode, f"`{key}` {kind}, n_tokens long, ids array<int>"
    )


def write_token_files(documents: DataFrame, path: str, tokenizer_file: str, end_id: int | None = None, key: str = "doc_id", text: str = "text", encoding: str = "dictionary", row_group_bytes: int = 16 << 20, page_rows: int = 1000, shard_bytes: int = 24 << 20) -> None:
    """Encode ``documents`` and write them to the new folder ``path`` in ascending order of ``key``.

    Each file holds about ``shard_bytes`` of text.  ``encoding`` is
    ``dictionary`` or ``delta``.  Pages hold ``page_rows`` documents at most and
    row groups about ``row_group_bytes``; both carry min/max indexes.  An empty
    table gives files without rows.
    """
    size = documents.agg(F.sum(F.octet_length(text))).first()[0] or 0
    ordered = documents.select(key, text).repartitionByRange(max(1, -(-size // shard_bytes)), key).sortWithinPartitions(key)
    options = ENCODINGS[encoding] | {"parquet.block.size": str(row_group_bytes), "parquet.page.row.count.limit": str(page_rows)}
    encode_documents(ordered, tokenizer_file, end_id, key, text).write.options(**options).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token folder; filters on the id or length and column choice reach the files."""
    return spark.read.parquet(path)


def with_starts(tokens: DataFrame, key: str = "doc_id", checksums: bool = False) -> DataFrame:
    """``key, n_tokens, start``: each document's place in the stream of all ids in ascending ``key`` order.

    Works on files written in that order: totals per file (one row each) give
    each file's start, and a window within each file does the rest.  Every row
    of the files gives one row; those without a key come first, and rows with
    equal keys stand as in their file.  ``checksums`` adds ``ids_crc32``.
    """
    place = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")]
    rows = tokens.select(key, "n_tokens", *place)
    files = rows.groupBy("file").agg(F.sum("n_tokens").alias("file_tokens"), F.min(key).alias("first"))
    before = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("file_tokens").over(before), F.lit(0)).alias("file_start"))
    if checksums:
        rows = id_checksums(tokens.select(key, "n_tokens", "ids", *place), key, ["n_tokens", "file", "row"])
    within = Window.partitionBy("file").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("offset", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)))
    start = (F.col("file_start") + F.col("offset")).alias("start")
    return placed.join(files, "file").select(key, "n_tokens", start, *(["ids_crc32"] if checksums else []))


def id_checksums(tokens: DataFrame, key: str = "doc_id", others: Sequence[str] = ()) -> DataFrame:
    """``key, ids_crc32``: checksum of each document's ids as little-endian unsigned 32-bit integers.

    The columns ``others`` stand between the two.
    """
    kept = [key, *others]

    def checksum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            data = memoryview(lists.values.to_numpy().astype("<u4")).cast("B")
            bounds = (np.asarray(lists.offsets) * 4).tolist()
            sums = [zlib.crc32(data[a:b]) for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(sums, pa.int64())], [*kept, "ids_crc32"])

    fields = [f"`{c}` {tokens.schema[c].dataType.simpleString()}" for c in kept]
    return tokens.select(*kept, "ids").mapInArrow(checksum, ", ".join([*fields, "ids_crc32 long"]))


def length_histogram(documents: DataFrame, tokenizer_file: str, text: str = "text", band: int = 1024) -> DataFrame:
    """Documents by exact encoded length, with totals for every context limit.

    One row per occurring length ``n_tokens``: ``n_documents`` of that length,
    ``longer`` (documents of at least that length), ``tokens_kept`` (all tokens
    left if documents are cut to that length), ``tokens_cut`` (tokens lost by
    it) and ``share`` (documents of at most that length, for quantiles).
    Between two lengths, ``tokens_kept`` grows by ``longer`` of the next row for
    each token.  Null and empty texts count with length 0; an empty table gives
    no rows.  Sums run within bands of ``band`` lengths, then over band totals.
    """
    documents = documents.select(F.col(text).alias("text"), F.lit(0).alias("doc"))
    counted = encode_documents(documents, tokenizer_file, key="doc").groupBy("n_tokens").agg(F.count(F.lit(1)).alias("n_documents"))
    counted = counted.withColumns({"band": F.floor(F.col("n_tokens") / band), "tokens": F.col("n_tokens") * F.col("n_documents")})
    counted = cut_lineage(counted)  # one row for each length; the texts are encoded once
    totals = counted.groupBy("band").agg(F.sum("n_documents").alias("d"), F.sum("tokens").alias("t"))
    above = Window.orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(
        "band", F.coalesce(F.sum("d").over(above), F.lit(0)).alias("documents_above"), F.coalesce(F.sum("t").over(above), F.lit(0)).alias("tokens_above"),
        F.sum("d").over(Window.partitionBy()).alias("all_documents"), F.sum("t").over(Window.partitionBy()).alias("all_tokens"),
    )
    onward = Window.partitionBy("band").orderBy(F.desc("n_tokens"))
    sums = counted.join(totals, "band").withColumns({
        "longer": F.col("documents_above") + F.sum("n_documents").over(onward),
        "tokens_longer": F.col("tokens_above") + F.sum("tokens").over(onward),
    })
    cut = F.col("tokens_longer") - F.col("n_tokens") * F.col("longer")
    return sums.select(
        "n_tokens", "n_documents", "longer", (F.col("all_tokens") - cut).alias("tokens_kept"), cut.alias("tokens_cut"),
        (1 - (F.col("longer") - F.col("n_documents")) / F.col("all_documents")).alias("share"),
    )


def token_files(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write the documents' token files, read them back, and report each document's place, length and checksum.

    Documents without a ``doc_id`` or with a repeated one have a row each, too.
    """
    path = new_work_path(spark, "tokens")
    tokenizer_file = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(read_table(spark, folder, "documents"), path, tokenizer_file, end_id=2)
    return with_starts(read_token_files(spark, path), checksums=True).select("doc_id", "start", "n_tokens", "ids_crc32")


def document_lengths(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """The exact token-length histogram of all documents."""
    tokenizer_file = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return length_histogram(read_table(spark, folder, "documents"), tokenizer_file)
