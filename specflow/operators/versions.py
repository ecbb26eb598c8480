"""Reduction of versioned records to their current state.

A record is delivered many times: as successive versions, as exact repeats,
re-sent in later batches, or late.  The current version of a key is the row
with the greatest ordering key (modification instant first, then the
delivery's own order).  The reduction is a window ranking partitioned by the
record key: Spark plans it as one shuffle by key with a partial top-1 limit
before the shuffle, so repeats are dropped map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column], tie_break: Sequence[str] = ()) -> DataFrame:
    """One row per ``keys``: the first row by ``order`` (give descending columns for 'greatest').

    Rows that tie on ``order`` may differ elsewhere; with ``tie_break``
    columns, a hash of those columns decides, so the same input always gives
    the same choice whatever the partitioning.  Leave it empty when callers
    need only a few columns: the hash would make every listed column part of
    the scan.
    """
    tail = [F.xxhash64(*[F.col(f"`{c}`") for c in tie_break]).desc()] if tie_break else []
    window = Window.partitionBy(*keys).orderBy(*order, *tail)
    return df.withColumn("_version_rank", F.row_number().over(window)).where("_version_rank = 1").drop("_version_rank")


def live(df: DataFrame, deleted: str = "IsDeleted") -> DataFrame:
    """Rows whose current version is not marked deleted."""
    return df.where(~F.coalesce(F.col(deleted), F.lit(False)))
