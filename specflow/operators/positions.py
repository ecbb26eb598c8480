"""Gapless global positions in a sort order, without sending all rows through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from specflow.session import cut_lineage

ROW_BITS = 33  # monotonically_increasing_id keeps the row's place in its partition in these low bits


def with_positions(df: DataFrame, *order: Column | str, name: str = "position") -> DataFrame:
    """Add the place of every row in the given order, from 1 without gaps.

    Range partitions hold consecutive runs of the order, so a row's place is the
    number of rows in the partitions before it plus its place in its own.  Only
    one count per partition is gathered.  The sorted rows are checkpointed, so
    the partitions stay the same whenever they are read.  Rows that tie on the
    whole order stand in any order among themselves; include a unique column
    where that matters, which also lets frequent values be split.
    """
    ranged = cut_lineage(df.repartitionByRange(*order).sortWithinPartitions(*order))
    ids = F.monotonically_increasing_id()
    placed = ranged.withColumns({"_part": F.shiftright(ids, ROW_BITS), "_row": ids.bitwiseAND(F.lit((1 << ROW_BITS) - 1))})
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    starts = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    position = (F.col("_start") + F.col("_row") + 1).alias(name)
    return placed.join(F.broadcast(starts), "_part").select(*[placed[c] for c in df.columns if c != name], position)
