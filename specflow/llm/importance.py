"""Importance resampling: draw the documents whose n-grams look most like those of a target text collection.

Features are runs of one and two consecutive words, counted in hash buckets.  A
bucket's gain is the log ratio of its share in the target to its share in the
corpus, a document's weight the mean gain of its features, and Gumbel noise on
the weights turns the highest scores into a sample without replacement.

Line breaks never stand within a word, so they cut texts into lines that can be
counted apart: the features of each distinct line of a batch are computed once
and counted as often as the line occurs, and the word pairs that span two lines
are added on their own.  Very long lines are cut between words in the same way,
so memory is bounded by the batch and not by the text.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specflow.llm.text import LOWER, pieces, prefix_hashes, range_hashes, text_bytes
from specflow.operators.positions import with_positions
from specflow.session import cut_lineage, read_table

BATCH_BYTES = 2 << 20  # text whose distinct lines are counted together
LINE_BREAK = 0x0A
TABLED_BYTES = 64  # lengths for which the checksum shift has a table

_WORD = np.zeros(256, dtype=bool)
_WORD[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True


def _byte_table() -> np.ndarray:
    """What a byte leaves in a CRC-32 register."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> np.uint32(1)) ^ np.where(table & np.uint32(1), np.uint32(0xEDB88320), np.uint32(0))
    return table


_BYTE = _byte_table()


def _shift_tables() -> np.ndarray:
    """For each length up to TABLED_BYTES, what each byte of a checksum becomes when that many bytes follow."""
    tables = np.empty((TABLED_BYTES + 1, 4, 256), dtype=np.uint32)
    tables[0] = np.arange(256, dtype=np.uint32) << (np.arange(4, dtype=np.uint32) * 8)[:, None]
    for i in range(TABLED_BYTES):
        tables[i + 1] = (tables[i] >> np.uint32(8)) ^ _BYTE[tables[i] & np.uint32(0xFF)]
    return tables


_SHIFT = _shift_tables()


def joined_checksums(first: np.ndarray, second: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of two byte strings put together, from that of each and the length of the second."""
    first, left = first.copy(), lengths.copy()
    at = np.arange(len(first))
    while len(at):
        step, own = np.minimum(left[at], TABLED_BYTES), first[at]
        first[at] = _SHIFT[step, 0, own & 255] ^ _SHIFT[step, 1, (own >> 8) & 255] ^ _SHIFT[step, 2, (own >> 16) & 255] ^ _SHIFT[step, 3, own >> 24]
        left[at] -= step
        at = at[left[at] > 0]
    return first ^ second


class LineFeatures:
    """Buckets of the features of one chunk of texts, by distinct line, and of the word pairs that span lines."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, docs: np.ndarray, buckets: int, before: tuple[int, int]):
        """``starts`` are the lines' first bytes and ``docs`` their texts; ``before`` is the text and checksum of the last word so far."""
        word = _WORD[data]
        opens, closes = word.copy(), word.copy()
        opens[1:] &= ~word[:-1]
        closes[:-1] &= ~word[1:]
        opens[starts] = word[starts]  # texts end without a separator
        closes[starts[1:] - 1] = word[starts[1:] - 1]
        first, last = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        line = np.searchsorted(starts, first, side="right") - 1

        sums = prefix_hashes(data)
        ends = np.append(starts[1:], len(data))
        ends = ends - (data[ends - 1] == LINE_BREAK)
        codes, _ = pd.factorize(range_hashes(sums, starts, ends))
        example = np.zeros(codes.max() + 1, dtype=np.int64)
        example[codes[::-1]] = np.arange(len(codes) - 1, -1, -1)
        chosen = (example[codes] == np.arange(len(codes)))[line]
        first, last, line = first[chosen], last[chosen], codes[line[chosen]]

        names, distinct = pd.factorize(range_hashes(sums, first, last))
        place = np.zeros(len(distinct), dtype=np.int64)
        place[names[::-1]] = np.arange(len(names) - 1, -1, -1)
        raw = data.tobytes()
        word_sums = np.array([zlib.crc32(raw[a:b]) for a, b in zip(first[place].tolist(), last[place].tolist())], dtype=np.uint32)
        spaced = ~word_sums
        spaced = ~((spaced >> np.uint32(8)) ^ _BYTE[(spaced ^ np.uint32(0x20)) & np.uint32(0xFF)])  # of the word and a space
        single, spaced, sizes = word_sums[names], spaced[names], last - first

        inner = np.flatnonzero(line[1:] == line[:-1])
        pairs = joined_checksums(spaced[inner], single[inner + 1], sizes[inner + 1])
        self.buckets = np.concatenate([single, pairs]) % np.uint32(buckets)
        self.lines = np.concatenate([line, line[inner]])  # the distinct line of each feature
        self.codes, self.docs = codes, docs  # the distinct line and the text of each line that occurs
        self.words = np.bincount(line, minlength=len(example))

        opening, closing = np.zeros(len(example), dtype=np.int64), np.zeros(len(example), dtype=np.int64)
        opening[line[::-1]] = np.arange(len(line) - 1, -1, -1)
        closing[line] = np.arange(len(line))
        filled = self.words[codes] > 0
        own, texts = codes[filled], docs[filled]
        heads = np.concatenate([np.array([before[1]], dtype=np.uint32), spaced[closing[own]]])
        owners = np.concatenate([[before[0]], texts])
        same = np.flatnonzero(owners[:-1] == texts)
        self.pair_docs = texts[same]
        self.pairs = joined_checksums(heads[same], single[opening[own[same]]], sizes[opening[own[same]]]) % np.uint32(buckets)
        self.after = (int(owners[-1]), int(heads[-1]))


def line_features(texts: pa.Array, buckets: int) -> Iterator[LineFeatures]:
    """The features of all texts, chunk by chunk; ASCII letters count as lower case."""
    data, offsets = text_bytes(texts)
    before, at = (-1, 0), 0
    while at < len(data):
        stop = min(at + BATCH_BYTES, len(data))
        if stop < len(data):  # cut between words, or after a word that is longer than a chunk
            gaps = np.flatnonzero(~_WORD[LOWER[data[at:stop]]])
            while not len(gaps) and stop < len(data):
                at_most = min(stop + BATCH_BYTES, len(data))
                gaps = np.flatnonzero(~_WORD[LOWER[data[stop:at_most]]])[:1] + (stop - at)
                stop = at_most
            stop = at + int(gaps[-1]) + 1 if len(gaps) else len(data)
        chunk = LOWER[data[at:stop]]
        breaks = np.flatnonzero(chunk == LINE_BREAK) + 1
        inside = offsets[(offsets > at) & (offsets < stop)] - at
        starts = np.unique(np.concatenate([[0], breaks[breaks < len(chunk)], inside]))
        found = LineFeatures(chunk, starts, np.searchsorted(offsets, starts + at, side="right") - 1, buckets, before)
        yield found
        before, at = found.after, stop


def feature_counts(texts: DataFrame, buckets: int, text: str = "text") -> DataFrame:
    """``bucket, n``: how many features of all texts fall into each bucket; empty buckets are left out."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for part in pieces(batch, "text", BATCH_BYTES):
                for found in line_features(part.column("text"), buckets):
                    times = np.bincount(found.codes, minlength=len(found.words))
                    total += np.bincount(found.buckets, times[found.lines], buckets).astype(np.int64)
                    total += np.bincount(found.pairs, minlength=buckets)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(total[filled])], ["bucket", "n"])

    counted = texts.select(F.col(text).alias("text")).mapInArrow(count, "bucket long, n long")
    return counted.groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(corpus: DataFrame, target: DataFrame, buckets: int) -> np.ndarray:
    """Gain of every bucket in thousandths: the smoothed log ratio of its share in the target to that in the corpus.

    Reads one count per bucket and side to the driver.
    """
    own, wanted = np.zeros(buckets, dtype=object), np.zeros(buckets, dtype=object)
    for counts, side in ((corpus, own), (target, wanted)):
        for row in counts.collect():
            side[row.bucket] = row.n
    all_own, all_wanted = int(own.sum()), int(wanted.sum())
    ratio = lambda s, t: float(t + 1) * float(all_own + buckets) / (float(s + 1) * float(all_wanted + buckets))
    return np.array([math.floor(1000 * math.log(ratio(s, t))) for s, t in zip(own, wanted)], dtype=np.int64)


def feature_weights(documents: DataFrame, gains: np.ndarray, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_words, n_features, weight``: the floored mean gain of each text's features, 0 without any."""
    buckets = len(gains)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text", BATCH_BYTES):
                words, total = np.zeros(len(part), dtype=np.int64), np.zeros(len(part), dtype=np.int64)
                for found in line_features(part.column("text"), buckets):
                    of_line = np.bincount(found.lines, gains[found.buckets], len(found.words)).astype(np.int64)
                    total += np.bincount(found.docs, of_line[found.codes], len(part)).astype(np.int64)
                    total += np.bincount(found.pair_docs, gains[found.pairs], len(part)).astype(np.int64)
                    words += np.bincount(found.docs, found.words[found.codes], len(part)).astype(np.int64)
                features = np.maximum(2 * words - 1, 0)
                columns = [part.column("key"), *map(pa.array, (words, features, total // np.maximum(features, 1)))]
                yield pa.RecordBatch.from_arrays(columns, [key, "n_words", "n_features", "weight"])

    kind = documents.schema[key].dataType.simpleString()
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(weigh, f"`{key}` {kind}, n_words long, n_features long, weight long")


def resample(documents: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, buckets: int = 10_000, seed: int = 7, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Weigh every document by its likeness to ``target`` and draw ``percent`` of those with ``least_words`` words.

    Returns ``key, n_features, weight, score, rank``; ``rank`` counts the drawn
    documents from 1 in descending order of score, equal scores in ascending
    order of ``key``, and is null for the others.  Weights and scores are in
    thousandths.  The noise comes from ``seed`` and the key, so reruns agree; a
    null key counts as empty text there and stands last among equals.  Null and
    empty texts have no features and weight 0.  Rows with a repeated key share
    their noise and are drawn apart.  Other columns are dropped.
    """
    gains = bucket_gains(feature_counts(documents, buckets, text), feature_counts(target, buckets, text), buckets)
    print_ = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.left(print_, F.lit(8)), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = feature_weights(documents, gains, key, text).withColumns({
        "score": F.col("weight") + noise, "open": F.col("n_words") >= least_words,
    })
    scored = cut_lineage(scored.drop("n_words"))
    drawn = scored.where("open").count() * percent // 100
    placed = with_positions(scored, F.desc("open"), F.desc("score"), F.col(key).asc_nulls_last(), name="rank")
    rank = F.when(F.col("open") & (F.col("rank") <= drawn), F.col("rank"))
    return placed.select(key, "n_features", "weight", "score", rank.alias("rank"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a quarter of the documents, those whose wording is most like the benchmark's."""
    return resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
