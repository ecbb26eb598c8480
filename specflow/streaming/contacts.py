"""Streaming jobs over Contact deliveries landing as files.

Both jobs treat the fetch batch (``batch_id``) as the logical unit of
arrival, whatever number of batches one trigger picks up, so their results
do not depend on trigger sizes.  Progress lives in the stream checkpoint and
every sink write is idempotent per micro-batch, so a stopped job restarted
from its checkpoint neither loses nor doubles a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from specflow.functions.datetimes import api_instant
from specflow.operators.state import STATE_COLUMNS, ContactStateTable
from specflow.sinks.tables import overwrite_partitions, quote_name
from specflow.sources.objects import contact_versions
from specflow.sources.pages import ADDRESS, ATTRIBUTES

CONTACT_RECORD_SCHEMA = T.StructType([
    T.StructField("Id", T.StringType()),
    T.StructField("attributes", ATTRIBUTES),
    *[T.StructField(n, T.StringType()) for n in (
        "AccountId", "FirstName", "LastName", "Name", "AssistantName", "Email", "Phone", "Title", "LeadSource", "Level__c",
    )],
    T.StructField("Score__c", T.DoubleType()),
    T.StructField("Birthdate", T.StringType()),
    T.StructField("Description", T.StringType()),
    T.StructField("MailingAddress", ADDRESS),
    T.StructField("CreatedDate", T.StringType()),
    T.StructField("LastModifiedDate", T.StringType()),
    T.StructField("IsDeleted", T.BooleanType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])


def contact_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = 1) -> DataFrame:
    """Contact rows from Parquet files landing in ``landing``, oldest file first.

    Without ``files_per_trigger`` a micro-batch takes all files that have landed.
    """
    limit = {"maxFilesPerTrigger": files_per_trigger} if files_per_trigger else {}
    return spark.readStream.schema(CONTACT_RECORD_SCHEMA).options(**limit).parquet(landing)


# Default trigger: consume what has landed, then stop (a scheduled run).  Pass
# e.g. {"processingTime": "5 minutes"} to keep a job running.
AVAILABLE_NOW = {"availableNow": True}


def start_contact_upsert(
    spark: SparkSession, landing: str, checkpoint: str, store: ContactStateTable, files_per_trigger: int | None = 1,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Merge every landed micro-batch into ``store`` (by default until the landed files are consumed)."""
    store.create()

    def merge(batch: DataFrame, epoch_id: int) -> None:
        store.merge(contact_versions(batch))

    return (
        contact_stream(spark, landing, files_per_trigger)
        .select(*[c for c in STATE_COLUMNS if c != "modified_at"], "LastModifiedDate")
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


# ------------------------------------------------------- hourly modification counts
HOURLY_DDL = (
    "epoch BIGINT, window_start TIMESTAMP_NTZ, n_rows BIGINT, batch_id BIGINT, max_event_time TIMESTAMP_NTZ, base_epoch BIGINT"
)
WATERMARK_DELAY_HOURS = 24
COMPACT_EVERY = 96


def _markers_before(markers: DataFrame, epoch_id: int) -> DataFrame:
    """The markers left by the last micro-batch before ``epoch_id`` that left any."""
    found = markers.where(F.col("epoch") == F.lit(epoch_id - 1))
    if found.isEmpty():
        last = markers.where(F.col("epoch") < F.lit(epoch_id)).agg(F.max("epoch")).first()[0]
        found = markers.where(F.col("epoch") == F.lit(last))
    return found


def start_hourly_counts(
    spark: SparkSession, landing: str, checkpoint: str, table: str, files_per_trigger: int | None = 1,
    delay_hours: int = WATERMARK_DELAY_HOURS, trigger: dict | None = None, compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Count modifications per UTC hour with a watermark of ``delay_hours``.

    A fetch batch's watermark is the greatest event time of all batches with
    a smaller id minus the delay; its rows older than that are dropped.  So a
    batch that is spread over several files counts the same however they are
    dealt to micro-batches, as long as batches arrive in order.  Each
    micro-batch writes into its own partition of ``table`` (replaced on
    replay): its partial counts, and per fetch batch seen so far a marker row
    with its greatest event time, so the next micro-batch reads only these.
    Every ``compact_every`` micro-batches the partition holds the cumulative
    counts instead, and markers name that partition as the base, so readers
    sum one base and at most ``compact_every`` partial partitions.  A
    compaction reads only older partitions, which keeps replays idempotent.
    """
    name = quote_name(table)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({HOURLY_DDL}) USING parquet PARTITIONED BY (epoch)")

    def apply(batch: DataFrame, epoch_id: int) -> None:
        events = batch.select("batch_id", api_instant("LastModifiedDate").alias("event_time"))
        events = events.where(F.col("event_time").isNotNull()).persist()
        try:
            count_batch(events, epoch_id)
        finally:
            events.unpersist()

    def count_batch(events: DataFrame, epoch_id: int) -> None:
        state = events.sparkSession.table(name)
        previous = _markers_before(state.where(F.col("window_start").isNull()), epoch_id)
        marker = previous.select("base_epoch").first()
        base = marker["base_epoch"] if marker else 0
        # One row per fetch batch, a few a day, so ordering them in one task is cheap.
        maxima = events.groupBy("batch_id").agg(F.max("event_time").alias("max_event_time"))
        maxima = previous.select("batch_id", "max_event_time").unionByName(maxima)
        maxima = maxima.groupBy("batch_id").agg(F.max("max_event_time").alias("max_event_time"))
        before = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
        seen = F.max("max_event_time").over(before)
        marks = maxima.select("batch_id", (seen - F.make_dt_interval(F.lit(0), F.lit(delay_hours))).alias("watermark"))
        kept = events.join(marks, "batch_id").where(F.col("watermark").isNull() | (F.col("event_time") >= F.col("watermark")))
        counts = kept.groupBy(F.date_trunc("hour", "event_time").alias("window_start")).agg(F.count(F.lit(1)).alias("n_rows"))
        if compact_every and epoch_id > 0 and epoch_id % compact_every == 0:
            older = state.where(
                F.col("window_start").isNotNull() & (F.col("epoch") >= F.lit(base)) & (F.col("epoch") < F.lit(epoch_id))
            )
            counts = older.select("window_start", "n_rows").unionByName(counts).groupBy("window_start").agg(
                F.sum("n_rows").alias("n_rows")
            )
            base = epoch_id
        epoch = F.lit(epoch_id).cast("bigint").alias("epoch")
        rows = counts.select(
            "window_start", "n_rows", F.lit(None).cast("bigint").alias("batch_id"),
            F.lit(None).cast("timestamp_ntz").alias("max_event_time"), F.lit(None).cast("bigint").alias("base_epoch"), epoch,
        ).unionByName(
            maxima.select(
                F.lit(None).cast("timestamp_ntz").alias("window_start"), F.lit(None).cast("bigint").alias("n_rows"),
                "batch_id", "max_event_time", F.lit(base).cast("bigint").alias("base_epoch"), epoch,
            )
        )
        overwrite_partitions(rows, table, only_present=True)

    return (
        contact_stream(spark, landing, files_per_trigger)
        .select("batch_id", "LastModifiedDate")
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def hourly_counts(spark: SparkSession, table: str) -> DataFrame:
    """``window_start, window_end, n_rows`` from the state the hourly job keeps.

    Sums the latest base partition and the partial partitions after it.
    """
    state = spark.table(quote_name(table))
    markers = state.where(F.col("window_start").isNull())
    last = markers.orderBy(F.desc("epoch")).select("base_epoch").first()
    base = last["base_epoch"] if last and last["base_epoch"] is not None else 0
    current = state.where(F.col("window_start").isNotNull() & (F.col("epoch") >= F.lit(base)))
    return current.groupBy("window_start").agg(F.sum("n_rows").alias("n_rows")).select(
        "window_start",
        (F.col("window_start") + F.make_dt_interval(F.lit(0), F.lit(1))).alias("window_end"),
        "n_rows",
    )
