"""Language identification with a string kernel.

Two texts are as similar as the byte n-grams that both hold (lengths 1 to 3,
presence only, hashed to a fixed number of columns), over the geometric mean of
how many each holds.  A bounded sample of labelled texts serves as Nyström
landmarks, one-versus-rest kernel ridge regression learns weights on them, and
a batch of texts is scored with two matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from specflow.llm.text import LOWER, pieces, text_bytes
from specflow.session import read_table

COLUMNS = 1 << 13  # hashed n-gram columns
PIECE_BYTES = 2 << 20  # text whose n-grams are found at a time
PIECE_ROWS = 512


def presence(texts: pa.Array) -> np.ndarray:
    """One row per text with 1 in the column of every n-gram that it holds, case of A to Z ignored."""
    data, offsets = text_bytes(texts)
    held = np.zeros((len(texts), COLUMNS), dtype=bool)
    if not len(data):
        return held.astype(np.float32)
    flat = held.reshape(-1)
    codes = LOWER[data].astype(np.uint32)
    rows = np.repeat(np.arange(len(texts), dtype=np.int64) * COLUMNS, np.diff(offsets))
    grams = codes.copy()
    left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))  # bytes from here to the text's end
    for length in (1, 2, 3):
        if length > 1:
            grams = grams[:-1] * np.uint32(257) + codes[length - 1 :]
        slots = (grams * np.uint32(2654435761) + np.uint32(length * 40503)) >> np.uint32(32 - 13)
        inside = left[: len(grams)] >= length
        flat[(rows[: len(grams)] + slots)[inside]] = True
    return held.astype(np.float32)


class LanguageModel:
    """Kernel ridge regression on Nyström landmarks, one output per language."""

    def __init__(self, texts: list[str], languages: list[str], landmarks: int, ridge: float):
        self.languages = sorted(set(languages))
        if not self.languages:
            return
        held = presence(pa.array(texts, pa.string()))
        marks = held[np.linspace(0, len(held) - 1, min(landmarks, len(held))).astype(int)]
        self.marks = marks
        self.norms = np.maximum(marks.sum(1), 1)
        inner = self.kernel(marks).astype(np.float64)
        values, vectors = np.linalg.eigh(inner)
        good = values > 1e-6 * values.max()
        whiten = vectors[:, good] / np.sqrt(values[good])
        features = self.kernel(held) @ whiten
        wanted = np.array([[1.0 if own == language else -1.0 for language in self.languages] for own in languages])
        weight = np.array([1 / languages.count(own) for own in languages])
        weighted = features * weight[:, None]
        solved = np.linalg.solve(features.T @ weighted + ridge * np.eye(features.shape[1]), weighted.T @ wanted)
        self.weights = (whiten @ solved).astype(np.float32)

    def kernel(self, held: np.ndarray) -> np.ndarray:
        """Similarity of each row to each landmark."""
        return (held @ self.marks.T) / np.sqrt(np.maximum(held.sum(1), 1)[:, None] * self.norms)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """A probability-like score per text and language."""
        margins = 4 * (self.kernel(presence(texts)) @ self.weights)
        odds = np.exp(margins - margins.max(1, keepdims=True))
        return odds / odds.sum(1, keepdims=True)


def train(labelled: DataFrame, per_language: int = 300, landmarks: int = 256, ridge: float = 1e-3, key: str = "doc_id", text: str = "text", language: str = "lang") -> LanguageModel:
    """Fit on at most ``per_language`` texts of each language, chosen by a hash of ``key``.

    Rows without text or language are left out.  The sample is what reaches the
    driver, so it is bounded by the number of languages, not by the table.
    """
    rows = labelled.select(F.col(key).alias("id"), F.col(text).alias("text"), F.col(language).alias("own"))
    rows = rows.where(F.col("text").rlike(r"\p{L}") & F.col("own").isNotNull())
    turn = Window.partitionBy("own").orderBy(F.xxhash64("id"), "id")
    chosen = rows.select("id", "own").withColumn("turn", F.row_number().over(turn)).where(F.col("turn") <= per_language).select("id").distinct()
    texts = rows.join(F.broadcast(chosen), "id").select("text", "own", "id")
    sample = texts.toPandas().sort_values("id")
    return LanguageModel(sample["text"].tolist(), sample["own"].tolist(), landmarks, ridge)


def predict(documents: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, lang_pred, score`` for every whole text; ``und`` with score 0 for texts that are null or without letters."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        names = np.array([*own.languages, "und"])
        for batch in batches:
            for start in range(0, len(batch), PIECE_ROWS):
                for part in pieces(batch.slice(start, PIECE_ROWS), "text", PIECE_BYTES):
                    lettered = pc.fill_null(pc.match_substring_regex(part.column("text"), r"\pL"), False).to_numpy(zero_copy_only=False)
                    best, score = np.full(len(part), len(own.languages)), np.zeros(len(part))
                    if own.languages and lettered.any():
                        found = own.scores(part.column("text").filter(pa.array(lettered)))
                        best[lettered], score[lettered] = found.argmax(1), found.max(1)
                    yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(names[best].tolist(), pa.string()), pa.array(score, pa.float64())], [key, "lang_pred", "score"])

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(run, f"`{key}` {kind}, lang_pred string, score double")


def fold(key: Column, folds: int) -> Column:
    """A stable fold number per row."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document with a model that has not seen the held-out fold."""
    documents = read_table(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    found = predict(documents, train(documents.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
