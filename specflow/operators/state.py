"""A keyed current-state table kept up to date by merging batches of versions.

The table is a managed Parquet table partitioned by generation.  A merge appends
the greatest version per key of its batch to the present generation, so it writes
in proportion to the batch, and readers take the greatest version per key.  After a
number of merges the reduced state is written as the next generation, and only
then does a table property name it as the present one.  No write replaces rows
that readers or a replay still need: after a crash at any point, merging the
batch again leaves the same table.  Deleted winners stay as tombstones, so late,
early and repeated batches may be merged in any order.  Generations before the
present one are never read again and may be dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specflow.operators.versions import latest_by, live
from specflow.sinks.tables import overwrite_partitions, quote_name
from specflow.sources.objects import contact_order

STATE_COLUMNS = ("Id", "AccountId", "Name", "Email", "Phone", "Score__c", "IsDeleted", "modified_at", "batch_id", "fetched_at")
STATE_DDL = (
    "Id STRING, AccountId STRING, Name STRING, Email STRING, Phone STRING, Score__c DOUBLE, IsDeleted BOOLEAN, "
    "modified_at TIMESTAMP_NTZ, batch_id BIGINT, fetched_at TIMESTAMP_NTZ, generation BIGINT"
)
PUBLISHED_COLUMNS = ("Id", "AccountId", "Name", "Email", "Phone", "Score__c", "modified_at")

GENERATION_PROPERTY = "specflow.generation"
MERGES_PROPERTY = "specflow.merges"


def _reduced(versions: DataFrame) -> DataFrame:
    return latest_by(versions, ["Id"], contact_order(), STATE_COLUMNS).select(*STATE_COLUMNS)


class ContactStateTable:
    """Current Contact state in managed table ``name``, compacted every ``compact_every`` merges.

    One job at a time may write to the table; readers may run beside it.
    """

    def __init__(self, spark: SparkSession, name: str, compact_every: int = 48):
        self.spark = spark
        self.name = name
        self.compact_every = compact_every

    def create(self) -> None:
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {quote_name(self.name)} ({STATE_DDL}) USING parquet PARTITIONED BY (generation)")

    def _progress(self) -> tuple[int, int]:
        """The present generation and the merges appended to it."""
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {quote_name(self.name)}").collect()
        found = {r["key"]: r["value"] for r in rows}
        return int(found.get(GENERATION_PROPERTY, 0)), int(found.get(MERGES_PROPERTY, 0))

    def _record(self, generation: int, merges: int) -> None:
        self.spark.sql(
            f"ALTER TABLE {quote_name(self.name)} SET TBLPROPERTIES "
            f"('{GENERATION_PROPERTY}' = '{generation}', '{MERGES_PROPERTY}' = '{merges}')"
        )

    def _start_generation(self, rows: DataFrame) -> None:
        """Write ``rows`` as a new generation, then make it the present one."""
        partitions = self.spark.sql(f"SHOW PARTITIONS {quote_name(self.name)}").collect()
        new = 1 + max([self._progress()[0], *(int(r[0].split("=")[1]) for r in partitions)])
        overwrite_partitions(rows.withColumn("generation", F.lit(new).cast("bigint")), self.name, only_present=True)
        self._record(new, 0)

    def load(self, versions: DataFrame) -> None:
        """Replace the whole state with the current versions among ``versions``."""
        self.create()
        self._start_generation(_reduced(versions))

    def merge(self, versions: DataFrame) -> None:
        """Merge a batch of versions (rows with ``modified_at``) into the table."""
        self.create()
        generation, merges = self._progress()
        rows = _reduced(versions).withColumn("generation", F.lit(generation).cast("bigint"))
        rows.write.insertInto(quote_name(self.name))
        self._record(generation, merges + 1)
        if merges + 1 >= self.compact_every:
            self.compact()

    def compact(self) -> None:
        """Write the reduced state as a new generation, so that readers reduce fewer rows."""
        self._start_generation(self.state())

    def state(self) -> DataFrame:
        """The greatest version of every record, deleted ones included."""
        present = F.col("generation") == F.lit(self._progress()[0])
        return _reduced(self.spark.table(quote_name(self.name)).where(present))

    def current(self) -> DataFrame:
        """Published rows: live records only."""
        return live(self.state()).select(*PUBLISHED_COLUMNS)
