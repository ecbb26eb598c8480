"""As-of join: for each fact, the latest version of its key at the fact's own time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from specflow.operators.positions import ROW_BITS
from specflow.session import cut_lineage


def as_of_join(
    facts: DataFrame, versions: DataFrame, key: tuple[str, str], at: tuple[str, str],
    take: Sequence[str], among_equals: str | None = None,
) -> DataFrame:
    """Facts with the columns ``take`` of the latest version of their key that is not later than they are.

    ``key`` and ``at`` give the key and the time of facts and versions, in this
    order.  Versions of one key and time rank by ``among_equals``, greatest last.
    Facts without a key or time, or before the first version, get nulls.

    Both sides are merged in order of key and time, and each row takes the last
    version before it.  Range partitions cut a busy key anywhere; only the last
    version of each partition is passed on to the next ones, so neither a busy
    key nor its many versions meet in one task, and no pairs are formed.
    """
    side = lambda i: F.lit(i).alias("_side")
    tie = F.col(among_equals) if among_equals else F.lit(None).cast("long")
    right = versions.select(
        F.col(key[1]).alias("_key"), F.col(at[1]).alias("_at"),
        side(0), tie.alias("_tie"), F.struct(*take).alias("_version"),
    ).where("_key is not null and _at is not null")
    left = facts.select(
        F.col(key[0]).alias("_key"), F.col(at[0]).alias("_at"),
        side(1), F.struct(*[F.col(f"`{c}`") for c in facts.columns]).alias("_fact"),
    )
    order = ["_key", "_at", "_side", "_tie"]
    merged = right.unionByName(left, allowMissingColumns=True)
    merged = cut_lineage(merged.repartitionByRange(*order).sortWithinPartitions(*order))
    ids = F.monotonically_increasing_id()
    merged = merged.withColumns({"_row": ids, "_part": F.shiftright(ids, ROW_BITS)})

    ends = merged.where("_side = 0").groupBy("_part").agg(F.max_by(F.struct("_key", "_version"), "_row").alias("_end"))
    parts = merged.select("_part").distinct().join(ends, "_part", "left")  # one row per partition
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select("_part", F.last("_end", ignorenulls=True).over(earlier).alias("_carried"))

    so_far = Window.partitionBy("_part", "_key").orderBy("_row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    own = merged.withColumn("_own", F.last("_version", ignorenulls=True).over(so_far)).where("_side = 1")
    handed = F.when(F.col("_carried._key") == F.col("_key"), F.col("_carried._version"))
    found = own.join(F.broadcast(carried), "_part").withColumn("_found", F.when(F.col("_at").isNotNull(), F.coalesce("_own", handed)))
    return found.select("_fact.*", "_found.*")
