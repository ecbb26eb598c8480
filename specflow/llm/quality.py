"""Quality classifier: a factorisation machine over words and structure statistics.

A text's features are the shares of its hashed words and one-hot bins of its
structure statistics and length.  The model adds a weight per feature and, for
every pair of features, the product of their low-rank factors.  All pairs are
summed in linear time: half of the squared sum minus the sum of squares.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specflow.llm.language import fold
from specflow.llm.text import LOWER, pieces, prefix_hashes, range_hashes, text_bytes, word_bounds
from specflow.session import read_table

WORD_COLUMNS = 2048
PIECE_BYTES = 2 << 20  # text whose features are held at a time
PIECE_ROWS = 512
STATISTICS = ("capitals", "digits", "marks", "non_ascii", "lines", "bars", "mean_word", "repeated_words", "marked_words", "words")

_KINDS = {
    "capitals": [*range(ord("A"), ord("Z") + 1)],
    "digits": [*range(ord("0"), ord("9") + 1)],
    "marks": [b for b in range(33, 127) if not chr(b).isalnum()],
    "non_ascii": [*range(128, 256)],
    "lines": [10],
    "bars": [ord("|")],
}
_MARKS = np.isin(np.arange(256), _KINDS["marks"]).astype(np.int64)


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word shares (scaled so that a text's values have comparable weight) and raw statistics, a row per text."""
    data, offsets = text_bytes(texts)
    rows = len(texts)
    words = np.zeros((rows, WORD_COLUMNS), dtype=np.float32)
    stats = np.zeros((rows, len(STATISTICS)), dtype=np.float64)
    if not len(data):
        return words, stats
    starts, ends, firsts = word_bounds(data, offsets)
    counts = np.diff(firsts)
    owner = np.repeat(np.arange(rows), counts)
    columns = (range_hashes(prefix_hashes(LOWER[data]), starts, ends) % np.uint64(WORD_COLUMNS)).astype(np.int64)
    held = np.bincount(owner * WORD_COLUMNS + columns, minlength=rows * WORD_COLUMNS).reshape(rows, WORD_COLUMNS)
    some = np.maximum(counts, 1)
    words = (held / some[:, None]).astype(np.float32) * np.sqrt(np.float32(WORD_COLUMNS)) / 4
    size = np.maximum(np.diff(offsets), 1)
    for i, name in enumerate(_KINDS):
        flag = np.zeros(256, dtype=np.int64)
        flag[_KINDS[name]] = 1
        total = np.concatenate([[0], np.cumsum(flag[data])])
        stats[:, i] = np.diff(total[offsets]) / size
    stats[:, 6] = np.bincount(owner, weights=ends - starts, minlength=rows) / some
    stats[:, 7] = 1 - (held > 0).sum(1) / np.minimum(some, WORD_COLUMNS)
    stats[:, 8] = np.bincount(owner, weights=_MARKS[data[ends - 1]], minlength=rows) / some
    stats[:, 9] = counts
    return words, stats


class FactorisationMachine:
    """Second-order factorisation machine with a logistic output, fitted by Adam on all rows at once."""

    def __init__(self, texts: list[str], labels: np.ndarray, rank: int, bins: int, steps: int, decay: float, seed: int):
        parts = [features(part.column("text")) for part in self.parts(pa.array(texts, pa.string()))]
        stats = np.concatenate([own for _, own in parts]) if parts else np.zeros((1, len(STATISTICS)))
        self.edges = [np.unique(np.quantile(stats[:, i], np.linspace(0, 1, bins + 1)[1:-1])) for i in range(len(STATISTICS))]
        width = WORD_COLUMNS + sum(len(edges) + 1 for edges in self.edges)
        random = np.random.default_rng(seed)
        self.bias = np.zeros(1, dtype=np.float32)
        self.weights = np.zeros(width, dtype=np.float32)
        self.factors = random.normal(0, 0.02, (width, rank)).astype(np.float32)
        if parts and len(set(labels)) > 1:
            x = np.empty((len(stats), width), dtype=np.float32)
            for end in np.cumsum([len(own) for own, _ in parts]).tolist():
                own = self.columns(*parts.pop(0))  # each part is let go once it is copied
                x[end - len(own) : end] = own
            self.fit(x, labels.astype(np.float32), steps, decay)

    @staticmethod
    def parts(texts: pa.Array) -> Iterator[pa.RecordBatch]:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        for start in range(0, len(batch), PIECE_ROWS):
            yield from pieces(batch.slice(start, PIECE_ROWS), "text", PIECE_BYTES)

    def columns(self, words: np.ndarray, stats: np.ndarray) -> np.ndarray:
        """Word shares and one-hot bins side by side."""
        bins = [np.eye(len(edges) + 1, dtype=np.float32)[np.searchsorted(edges, stats[:, i], side="right")] for i, edges in enumerate(self.edges)]
        return np.concatenate([words, *bins], axis=1)

    def margin(self, x: np.ndarray, squares: np.ndarray | None = None) -> np.ndarray:
        sums = x @ self.factors
        squares = x**2 if squares is None else squares
        return self.bias[0] + x @ self.weights + 0.5 * ((sums**2).sum(1) - squares @ (self.factors**2).sum(1))

    def fit(self, x: np.ndarray, labels: np.ndarray, steps: int, decay: float) -> None:
        squares = x**2
        values = [self.bias, self.weights, self.factors]
        moments = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
        for step in range(1, steps + 1):
            error = (1 / (1 + np.exp(-self.margin(x, squares))) - labels) / len(labels)
            sums = x @ self.factors
            slopes = [
                error.sum(keepdims=True),
                x.T @ error + decay * self.weights,
                x.T @ (error[:, None] * sums) - (squares.T @ error)[:, None] * self.factors + decay * self.factors,
            ]
            for value, slope, (mean, square) in zip(values, slopes, moments):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                value -= 0.02 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Chance of label 1 per text."""
        return 1 / (1 + np.exp(-np.clip(self.margin(self.columns(*features(texts))).astype(np.float64), -30, 30)))


def train(documents: DataFrame, labels: DataFrame, max_rows: int = 6000, rank: int = 8, bins: int = 12, steps: int = 150, decay: float = 1e-4, seed: int = 7, key: str = "doc_id", text: str = "text", label: str = "quality") -> FactorisationMachine:
    """Fit on at most ``max_rows`` labelled texts, chosen by a hash of ``key``; only they reach the driver.

    The choice is made among keys and labels, so no other text is moved.  Null
    texts count as empty, and rows without a label are left out.
    """
    known = labels.where(F.col(label).isNotNull()).select(F.col(key).alias("id"), F.col(label).alias("wanted"))
    known = known.join(documents.select(F.col(key).alias("id")), "id", "left_semi")
    chosen = known.orderBy(F.xxhash64("id"), "id").limit(max_rows)
    texts = documents.select(F.col(key).alias("text_id"), F.coalesce(text, F.lit("")).alias("text"))
    rows = texts.join(F.broadcast(chosen), F.col("text_id") == F.col("id")).drop("text_id")
    sample = rows.toPandas().sort_values("id")
    return FactorisationMachine(sample["text"].tolist(), sample["wanted"].to_numpy(), rank, bins, steps, decay, seed)


def score(documents: DataFrame, model: FactorisationMachine, text: str = "text", column: str = "score") -> DataFrame:
    """``documents`` with the chance that each whole text is of good quality; null counts as empty.

    A column named like the new one is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in documents.columns if c != column]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), PIECE_ROWS):
                for part in pieces(batch.slice(start, PIECE_ROWS), text, PIECE_BYTES):
                    own = pa.array(shared.value.scores(part.column(text)), pa.float64())
                    yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), own], [*kept, column])

    fields = [f"`{c}` {documents.schema[c].dataType.simpleString()}" for c in kept]
    return documents.select(*kept).mapInArrow(run, ", ".join([*fields, f"`{column}` double"]))


def document_quality(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Score every document with a model that has not seen the labels of the held-out fold."""
    documents = read_table(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = train(documents.where(~held_out), read_table(spark, folder, "labels"))
    scored = score(documents.select("doc_id", "text"), model).drop("text")
    return scored.select("doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= threshold, 1).otherwise(0).alias("predicted"))
