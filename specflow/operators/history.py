"""Point-in-time, change-capture and merge operators over versioned Contact rows.

All functions take delivered rows with ``modified_at`` (see
``sources.objects.contact_versions``) and are order-independent: the current
state is always the greatest (modified_at, batch_id, fetched_at) per Id, so
merging batches one by one, all at once or twice gives the same table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from specflow.operators.versions import latest_by, live
from specflow.sources.objects import contact_order


def snapshot(versions: DataFrame, max_batch: int | None = None, as_of: dt.datetime | None = None) -> DataFrame:
    """Live records as they stood after batch ``max_batch`` or at instant ``as_of`` (UTC)."""
    rows = versions
    if max_batch is not None:
        rows = rows.where(F.col("batch_id") <= F.lit(max_batch))
    if as_of is not None:
        rows = rows.where(F.col("modified_at") <= F.lit(as_of).cast("timestamp_ntz"))
    return live(latest_by(rows, ["Id"], contact_order()))


def distinct_versions(versions: DataFrame) -> DataFrame:
    """One row per (Id, modified_at): copies collapse to the latest delivered one."""
    rows = versions.where(F.col("modified_at").isNotNull())
    return latest_by(rows, ["Id", "modified_at"], contact_order()[1:])


def validity_intervals(versions: DataFrame) -> DataFrame:
    """SCD type 2 history: ``valid_from``, ``valid_to`` (next version) and ``is_current``."""
    by_id = Window.partitionBy("Id").orderBy("modified_at")
    return (
        distinct_versions(versions)
        .withColumn("valid_from", F.col("modified_at"))
        .withColumn("valid_to", F.lead("modified_at").over(by_id))
        .withColumn("is_current", F.col("valid_to").isNull())
    )


def changes_between(versions: DataFrame, before: Column, after: Column, delivery: Sequence[str]) -> DataFrame:
    """``Id, change, modified_at``: records inserted, updated or deleted from one state to another.

    Each state is what the rows that meet its condition add up to: per Id the
    greatest ``modified_at``, then the greatest ``delivery`` columns, deleted records
    left out.  One grouping finds both, so the rows are read and shuffled once,
    and only the newest of each task travel.
    """
    newest = F.struct("modified_at", *delivery, F.coalesce("IsDeleted", F.lit(False)).alias("deleted"))
    states = versions.where(before | after).groupBy("Id").agg(F.max(F.when(before, newest)).alias("old"), F.max(F.when(after, newest)).alias("new"))
    was, is_ = (F.coalesce(~F.col(f"{state}.deleted"), F.lit(False)) for state in ("old", "new"))
    change = (
        F.when(is_ & ~was, F.lit("insert"))
        .when(was & ~is_, F.lit("delete"))
        .when(was & is_ & ~F.col("old.modified_at").eqNullSafe(F.col("new.modified_at")), F.lit("update"))
    )
    return states.select("Id", change.alias("change"), F.when(is_, F.col("new.modified_at")).alias("modified_at")).where("change is not null")
