"""Streaming ingestion of landed files into exactly-once file sinks.

Spark's file sink records committed files in its own log, so a restarted
query neither loses nor repeats output; readers of the sink folder see only
committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from specflow.session import few_rows_at_a_time
from specflow.sources import pages as P
from specflow.sources.text import parse_staff

PAGE_TABLE_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("connection", T.StringType()),
    T.StructField("object_name", T.StringType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("query_locator", T.StringType()),
    T.StructField("body", T.StringType()),
])
OPPORTUNITY_STREAM_COLUMNS = ("page_id", "position", "Id", "AccountId", "StageName", "Amount", "IsWon", "LastModifiedDate")


# Default trigger: consume what has landed, then stop (a scheduled run).
AVAILABLE_NOW = {"availableNow": True}


def _to_files(df: DataFrame, path: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    return (
        df.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start(path)
    )


def start_page_ingest(
    spark: SparkSession, landing: str, records_path: str, quarantine_path: str, checkpoint: str,
    object_name: str = "Opportunity", files_per_trigger: int | None = 1, trigger: dict | None = None,
) -> list[StreamingQuery]:
    """Append one row per record of every readable landed page; quarantine the others.

    Returns the two running queries (records and quarantine).  Without
    ``files_per_trigger`` a micro-batch takes all files that have landed.
    """
    limit = {"maxFilesPerTrigger": files_per_trigger} if files_per_trigger else {}
    pages = spark.readStream.schema(PAGE_TABLE_SCHEMA).options(**limit).parquet(landing)
    parsed = P.object_pages(pages, object_name)
    records = P.records(parsed, keep=("page_id",)).select(*OPPORTUNITY_STREAM_COLUMNS)
    with few_rows_at_a_time(spark):
        return [
            _to_files(records, records_path, f"{checkpoint}/records", trigger),
            _to_files(P.unreadable(parsed), quarantine_path, f"{checkpoint}/quarantine", trigger),
        ]


STAFF_STREAM_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("age", T.IntegerType()),
])


def landed_file_name(path: F.Column) -> F.Column:
    """Name of a landed file: its ``file_name=`` folder when partitioned, else its base name."""
    partitioned = F.regexp_extract(path, r"file_name=([^/]+)/[^/]*$", 1)
    return F.coalesce(F.nullif(partitioned, F.lit("")), F.regexp_extract(path, r"([^/]+)$", 1))


def start_staff_ingest(
    spark: SparkSession, landing: str, output_path: str, checkpoint: str, files_per_trigger: int | None = None,
    trigger: dict | None = None, bytes_per_trigger: int = 1 << 30,
) -> StreamingQuery:
    """Parse each staff file landing under ``landing`` once; rows keep file name and line number.

    Staff files are small and many, so unless ``files_per_trigger`` is given, a
    micro-batch is bounded by the bytes of its files and not by their number.
    """
    limit = {"maxFilesPerTrigger": files_per_trigger} if files_per_trigger else {"maxBytesPerTrigger": bytes_per_trigger}
    files = (
        spark.readStream.format("text").option("wholetext", "true").options(**limit)
        .option("recursiveFileLookup", "true")
        .load(landing)
        .select(landed_file_name(F.col("_metadata.file_path")).alias("file_name"), "value")
    )
    body = F.regexp_replace("value", r"\n$", "")
    lines = files.select("file_name", F.posexplode(F.split(body, "\n", -1)).alias("pos", "value")).select(
        "file_name", (F.col("pos") + 1).cast("bigint").alias("line_no"), "value"
    )
    return _to_files(parse_staff(lines, keep=("file_name", "line_no")), output_path, checkpoint, trigger)
