"""Current records of all objects, each under a surrogate key that it keeps for good.

The store is a folder with one generation of the whole table for each run.  A run
merges its pages with the generation before it and writes a new one, so
repeating the latest run gives the same table and keys, and a run that fails
leaves the last generation in force.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specflow.operators.positions import with_positions
from specflow.operators.versions import latest_by
from specflow.session import cut_lineage, list_folder
from specflow.sources import pages as P
from specflow.sources.objects import page_order

STATE = (
    "object_name string, Id string, WID bigint, modified_at timestamp_ntz, requested_at {requested}, page_id bigint,"
    " is_deleted boolean, record map<string,variant>, in_run boolean, change string"
)
KEY = ["object_name", "Id"]


class KeyedRecords:
    """Keyed current records, refreshed run by run from newly saved pages."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def generations(self) -> list[str]:
        """Names of all complete generations, oldest first; repeated runs are numbered."""
        names = list_folder(self.spark, self.root) or []
        return [name for name in names if "_SUCCESS" in (list_folder(self.spark, f"{self.root}/{name}") or [])]

    def table(self, run: dt.date | None = None) -> DataFrame:
        """The records as they stood after a run, by default the latest."""
        names = [name for name in self.generations() if run is None or name.startswith(f"{run}.")]
        if not names:
            raise ValueError(f"no run {run or ''} in {self.root}")
        return self.spark.read.parquet(f"{self.root}/{names[-1]}")

    def refresh(self, pages: DataFrame, run: dt.date) -> DataFrame:
        """Merge the pages of one run and return the records they held, with ``change`` and key ``WID``.

        ``change`` is ``new``, ``updated`` if the stored modification instant moved, or
        ``unchanged``.  Of all deliveries of a record the latest modification stays, then
        the latest page.  Only new records get keys, above all keys given
        before.  Records without an Id and unreadable pages are left out.  Runs come in order of their
        dates; the latest may be repeated.
        """
        names = self.generations()
        if names and names[-1] > f"{run}.~":
            raise ValueError(f"run {run} comes before one that is stored already")
        before = [name for name in names if name < f"{run}."]
        requested = pages.schema["requested_at"].dataType.simpleString()
        stored = self.spark.read.parquet(f"{self.root}/{before[-1]}") if before else self.spark.createDataFrame([], STATE.format(requested=requested))
        stored = stored.drop("in_run", "change")

        incoming = latest_by(P.open_records(P.parse_bodies(pages, P.OPEN_RECORD)).where("Id is not null"), KEY, page_order())
        deleted = F.try_variant_get(F.try_element_at("record", F.lit("IsDeleted")), "$", "boolean")
        incoming = cut_lineage(incoming.withColumn("is_deleted", F.coalesce(deleted, F.lit(False))))
        last_key = stored.agg(F.max("WID")).first()[0] or 0
        fresh = with_positions(incoming.select(*KEY).join(stored.select(*KEY), KEY, "left_anti"), *KEY, name="place")

        order = ["modified_at", "requested_at", "page_id"]
        fields = [*order, "is_deleted", "record"]
        came = incoming.join(fresh, KEY, "left").select(*KEY, "place", F.struct(*fields).alias("came"))
        had = stored.select(*KEY, "WID", F.struct(*fields).alias("had"))
        merged = came.join(had, KEY, "full_outer")
        at = lambda side: F.struct(*[F.col(f"{side}.{name}") for name in order])
        newer = F.col("had").isNull() | (F.col("came").isNotNull() & (at("came") > at("had")))
        moved = F.coalesce(F.col("came.modified_at") > F.col("had.modified_at"), F.col("had.modified_at").isNull() & F.col("came.modified_at").isNotNull())
        change = F.when(F.col("had").isNull(), "new").when(F.col("came").isNotNull(), F.when(moved, "updated").otherwise("unchanged"))
        merged = merged.select(
            *KEY, F.coalesce("WID", F.col("place") + last_key).alias("WID"), F.when(newer, F.col("came")).otherwise(F.col("had")).alias("now"),
            F.col("came").isNotNull().alias("in_run"), change.alias("change"),
        )
        attempt = sum(name.startswith(f"{run}.") for name in list_folder(self.spark, self.root) or [])
        merged.select(*KEY, "WID", "now.*", "in_run", "change").write.parquet(f"{self.root}/{run}.{attempt:06d}")
        return self.changes(run)

    def changes(self, run: dt.date) -> DataFrame:
        """``run, object_name, Id, WID, change, is_deleted`` of the records in the pages of a run."""
        rows = self.table(run).where("in_run")
        return rows.select(F.lit(run).alias("run"), *KEY, "WID", "change", "is_deleted")
