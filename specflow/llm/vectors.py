"""Helpers for embedding columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, not zero, and without null or non-finite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def fingerprint(vector: Column) -> list[Column]:
    """Two hash columns that are equal only for equal vectors."""
    return [F.xxhash64(vector).alias("print_a"), F.xxhash64(vector, F.lit(1)).alias("print_b")]


def unit_rows(lists: pa.Array) -> np.ndarray:
    """Vectors of one length as unit rows in double precision."""
    rows = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return rows / np.sqrt((rows**2).sum(axis=1, keepdims=True))


def vector_table(table: DataFrame, key: str, vector: str) -> DataFrame:
    """``id, vector, size`` of the usable rows."""
    rows = table.select(F.col(key).alias("id"), F.col(vector).alias("vector"))
    return rows.where(usable(F.col("vector"))).withColumn("size", F.size("vector"))
