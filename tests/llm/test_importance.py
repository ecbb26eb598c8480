"""Importance resampling against a plain count of every feature."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from specflow.llm import importance

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def buckets_of(text, buckets):
    words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
    return len(words), [zlib.crc32(run.encode()) % buckets for run in runs]


def plain_resample(documents, target, percent, least_words, buckets, seed=7):
    own = {key: buckets_of(text, buckets) for key, text in documents}
    corpus, wanted = Counter(b for _, x in own.values() for b in x), Counter(b for text in target for b in buckets_of(text, buckets)[1])
    s, t = corpus.total(), wanted.total()
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s + buckets) / ((corpus[b] + 1) * (t + buckets)))) for b in range(buckets)]
    rows = {}
    for key, (_, found) in own.items():
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()[:8], 16)
        rows[key] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    long = sorted((key for key in rows if own[key][0] >= least_words), key=lambda k: (-rows[k][2], k))
    for rank, key in enumerate(long[: len(long) * percent // 100], 1):
        rows[key][3] = rank
    return {(key, *row) for key, row in rows.items()}


def odd_texts(count):
    """Made-up texts with shared lines, odd separators, long words and several scripts."""
    own = random.Random(5)
    words = ["a", "The", "straße", "Ünder", "x1", "文字", "end", "z" * 70, "ÀB", "İi", "0"]
    line = lambda: own.choice([" ", ", ", "\t", "--", "\r"]).join(own.choices(words, k=own.randrange(9)))
    shared = [line() for _ in range(5)]
    return ["\n".join(own.choice([line(), own.choice(shared)]) for _ in range(own.randrange(12))) for _ in range(count)]


@pytest.mark.parametrize("chunk", [2 << 20, 50])
def test_counts_and_weights_match_a_plain_count(monkeypatch, chunk):
    monkeypatch.setattr(importance, "BATCH_BYTES", chunk)
    texts = [*odd_texts(60), None, "", "\n\n", "one", "two", "y" * 300, "q w\n" * 40]
    total, own, words = Counter(), [Counter() for _ in texts], np.zeros(len(texts))
    for found in importance.line_features(pa.array(texts), 97):
        times = np.bincount(found.codes)
        for bucket, line in zip(found.buckets, found.lines):
            total[int(bucket)] += int(times[line])
        for line, doc in zip(found.codes, found.docs):
            own[doc].update(found.buckets[found.lines == line].tolist())
            words[doc] += found.words[line]
        for bucket, doc in zip(found.pairs.tolist(), found.pair_docs):
            total[bucket] += 1
            own[doc][bucket] += 1
    expected = [buckets_of(text, 97) for text in texts]
    assert own == [Counter(x) for _, x in expected]
    assert words.tolist() == [n for n, _ in expected]
    assert total == sum((Counter(x) for _, x in expected), Counter())


def test_resampling_matches_a_plain_version(spark):
    documents = [*enumerate(odd_texts(80)), (100, None), (101, ""), (102, "same text " * 20), (103, "same text " * 20)]
    target = odd_texts(90)[80:]
    table = spark.createDataFrame([(*row, "x") for row in documents], "doc_id long, text string, score string")
    found = importance.resample(table, spark.createDataFrame([(t,) for t in target], "text string"), 30, 10, 500)
    assert {tuple(row) for row in found.collect()} == plain_resample(documents, target, 30, 10, 500)


def test_missing_and_repeated_keys_and_empty_tables(spark):
    kind = "doc_id long, text string"
    text = "a b c " * 10
    found = importance.resample(spark.createDataFrame([(None, text), (1, text), (1, text), (2, None)], kind), spark.createDataFrame([], kind), 100)
    assert sorted((row.doc_id, row.rank) for row in found.collect() if row.doc_id)[-1] == (2, None)
    assert sorted(row.rank for row in found.collect() if row.rank) == [1, 2, 3]
    assert importance.resample(spark.createDataFrame([], kind), spark.createDataFrame([], kind)).count() == 0
