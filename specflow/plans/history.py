"""Delivery monitoring and history jobs over Contact deliveries."""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from specflow.functions.text import as_text
from specflow.operators.history import changes_between, distinct_versions, snapshot, validity_intervals
from specflow.operators.versions import latest_by
from specflow.plans.sql_views import CONTACT_VERSIONS
from specflow.session import read_table
from specflow.sources.objects import contact_order, contact_versions

# Start of fetch batch 1; every batch covers six hours from there.
BATCH_EPOCH = dt.datetime(2015, 1, 1)
BATCH_HOURS = 6
LATE_AFTER_BATCHES = 4


def versions(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered Contact rows with their UTC modification instant."""
    return contact_versions(read_table(spark, folder, "contact_records"))


def contact_as_of_snapshot(spark: SparkSession, folder: str, as_of: dt.datetime = dt.datetime(2016, 1, 1)) -> DataFrame:
    """Live Contacts as they stood at instant ``as_of`` (UTC), for audits and reruns of old reports."""
    return snapshot(versions(spark, folder), as_of=as_of).select("Id", "AccountId", "Name", "Email", "modified_at")


def contact_scd2_history(spark: SparkSession, folder: str) -> DataFrame:
    """Validity intervals of every Contact version, for point-in-time joins."""
    return validity_intervals(versions(spark, folder)).select(
        "Id", "valid_from", "valid_to", "is_current", "AccountId", "Name", "Email", "IsDeleted"
    )


def snapshot_change_capture(spark: SparkSession, folder: str, first_batch: int = 1000, second_batch: int = 2000) -> DataFrame:
    """Contacts inserted, updated or deleted between the states after two fetch batches."""
    batch = F.col("batch_id")
    return changes_between(versions(spark, folder), batch <= first_batch, batch <= second_batch, ("batch_id", "fetched_at"))


def home_batch(instant: F.Column) -> F.Column:
    """Fetch batch whose six-hour window holds ``instant``."""
    seconds = F.timestamp_diff("SECOND", F.lit(BATCH_EPOCH).cast("timestamp_ntz"), instant)
    return F.floor(seconds / F.lit(BATCH_HOURS * 3600)).cast("bigint") + F.lit(1)


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per fetch batch, rows that arrived more than four batches after the window of their modification."""
    lag = F.col("batch_id") - home_batch(F.col("modified_at"))
    late = versions(spark, folder).select("batch_id", lag.alias("lag")).where(F.col("lag") > LATE_AFTER_BATCHES)
    return late.groupBy("batch_id").agg(F.count(F.lit(1)).alias("late_rows"), F.max("lag").alias("max_lag"))


def with_parts(value: F.Column, kind: T.DataType) -> list[F.Column]:
    """A value and, for a struct, all values inside it."""
    parts = kind.fields if isinstance(kind, T.StructType) else []
    return [value, *(inner for part in parts for inner in with_parts(value[part.name], part.dataType))]


def batch_delivery_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch: rows, distinct ids, exact repeats, deletions, first and last fetch.

    Repeats are rows of one record in one batch with the same 128-bit hash of all
    columns, so that only the hash is shuffled and not the whole row.  Hashes pass
    over nulls; which values are null is hashed too, to tell such rows apart.
    """
    raw = read_table(spark, folder, "contact_records")
    nulls = [value.isNull() for field in raw.schema.fields for value in with_parts(F.col(f"`{field.name}`"), field.dataType)]
    prints = [F.xxhash64(F.lit(seed), *raw.columns, *nulls).alias(f"print_{seed}") for seed in (1, 2)]
    rows = raw.select("batch_id", "Id", "IsDeleted", "fetched_at", *prints)
    whole = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))
    return whole.groupBy("batch_id").agg(
        F.sum("copies").alias("n_rows"),
        F.count_distinct("Id").alias("n_ids"),
        (F.sum("copies") - F.count(F.lit(1))).alias("n_repeats"),
        F.coalesce(F.sum(F.when(F.col("IsDeleted") == F.lit(True), F.col("copies"))), F.lit(0)).alias("n_deleted"),
        F.min("fetched_at").cast("timestamp_ntz").alias("first_fetch"),
        F.max("fetched_at").cast("timestamp_ntz").alias("last_fetch"),
    )


def daily_contact_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day: Contact versions, new records, deletions and distinct records, for load monitoring."""
    by_id = Window.partitionBy("Id").orderBy("modified_at")
    days = distinct_versions(versions(spark, folder)).select(
        "Id",
        F.to_date("modified_at").alias("day"),
        (F.row_number().over(by_id) == 1).alias("is_new"),
        F.coalesce(F.col("IsDeleted"), F.lit(False)).alias("is_deleted"),
    )
    return days.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.count(F.when(F.col("is_new"), F.lit(1))).alias("n_new"),
        F.count(F.when(F.col("is_deleted"), F.lit(1))).alias("n_deleted"),
        F.count_distinct("Id").alias("n_ids"),
    )


def contact_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls, empty texts and distinct values of every column of the raw deliveries.

    Each column is read by itself and counted by value first, so neither wide rows
    nor a frequent value's repeats are shuffled.  Structs compare as whole values.
    """
    raw = read_table(spark, folder, "contact_records")

    def profile(field: T.StructField) -> DataFrame:
        value, rows = F.col("value"), F.col("n")
        is_empty = value == "" if isinstance(field.dataType, T.StringType) else F.lit(False)
        total = lambda condition: F.coalesce(F.sum(F.when(condition, rows)), F.lit(0))
        values = raw.select(F.col(f"`{field.name}`").alias("value")).groupBy("value").agg(F.count(F.lit(1)).alias("n"))
        return values.agg(
            F.lit(field.name).alias("column_name"),
            total(F.lit(True)).alias("n_rows"),
            total(value.isNull()).alias("n_null"),
            total(is_empty).alias("n_empty"),
            F.count("value").alias("n_distinct"),
        )

    return functools.reduce(DataFrame.unionByName, map(profile, raw.schema.fields))


NOT_TRACKED = ("Id", "attributes", "CreatedDate", "LastModifiedDate", "batch_id", "fetched_at")


def contact_field_history(spark: SparkSession, folder: str) -> DataFrame:
    """The audit trail of Contact fields: which one changed when, from which value to which.

    Consecutive versions of a record are compared field by field.  Parts of an
    address count as fields of their own; numbers are kept as numbers.
    """
    delivered = read_table(spark, folder, "contact_records")
    # Dealt by record once: repeats are dropped and versions compared where the rows then are.
    by_record = contact_versions(delivered).where("modified_at is not null").repartition("Id")
    versions = latest_by(by_record, ["Id", "modified_at"], contact_order()[1:])
    values = {}
    for field in delivered.schema.fields:
        if isinstance(field.dataType, T.StructType) and field.name not in NOT_TRACKED:
            values |= {f"{field.name}.{part.name}": (F.col(field.name)[part.name], part.dataType) for part in field.dataType.fields}
        elif field.name not in NOT_TRACKED:
            values[field.name] = (F.col(field.name), field.dataType)
    number = lambda value, kind: value if isinstance(kind, T.DoubleType) else F.lit(None).cast("double")
    text = lambda value, kind: F.lit(None).cast("string") if isinstance(kind, T.DoubleType) else F.when(value.isNotNull(), as_text(value, kind))
    now = F.array(*[F.struct(F.lit(name).alias("field"), text(*value).alias("text"), number(*value).alias("number")) for name, value in values.items()])
    compared = versions.select("Id", "modified_at", now.alias("now")).withColumn("before", F.lag("now").over(Window.partitionBy("Id").orderBy("modified_at")))
    pairs = F.filter(F.arrays_zip("before", "now"), lambda pair: ~pair["before"].eqNullSafe(pair["now"]))
    changes = compared.where("before is not null").select("Id", F.col("modified_at").alias("changed_at"), F.explode(pairs).alias("pair"))
    return changes.select(
        "Id", "changed_at", "pair.now.field", F.col("pair.before.text").alias("old_text"), F.col("pair.now.text").alias("new_text"),
        F.col("pair.before.number").alias("old_number"), F.col("pair.now.number").alias("new_number"),
    )


# ----------------------------------------------------------- reference SQL (DuckDB)


def _latest_live_sql(where: str) -> str:
    return f"""SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY Id ORDER BY modified_at DESC NULLS LAST, batch_id DESC NULLS LAST, fetched_at DESC NULLS LAST
        ) AS rn FROM contact_versions WHERE {where}
    ) WHERE rn = 1 AND NOT coalesce(IsDeleted, false)"""


_DISTINCT_VERSIONS_SQL = """distinct_versions AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY Id, modified_at ORDER BY batch_id DESC NULLS LAST, fetched_at DESC NULLS LAST
        ) AS rn FROM contact_versions WHERE modified_at IS NOT NULL
    ) WHERE rn = 1
)"""

CONTACT_AS_OF_SNAPSHOT_SQL = f"""WITH {CONTACT_VERSIONS}
SELECT Id, AccountId, Name, Email, modified_at FROM ({_latest_live_sql("modified_at <= TIMESTAMP '2016-01-01 00:00:00'")})"""
CONTACT_SCD2_HISTORY_SQL = f"""WITH {CONTACT_VERSIONS}, {_DISTINCT_VERSIONS_SQL}
SELECT Id, modified_at AS valid_from, lead(modified_at) OVER (PARTITION BY Id ORDER BY modified_at) AS valid_to,
       lead(modified_at) OVER (PARTITION BY Id ORDER BY modified_at) IS NULL AS is_current,
       AccountId, Name, Email, IsDeleted
FROM distinct_versions"""
SNAPSHOT_CHANGE_CAPTURE_SQL = f"""WITH {CONTACT_VERSIONS},
s1 AS ({_latest_live_sql("batch_id <= 1000")}),
s2 AS ({_latest_live_sql("batch_id <= 2000")})
SELECT coalesce(s1.Id, s2.Id) AS Id,
       CASE WHEN s1.Id IS NULL THEN 'insert' WHEN s2.Id IS NULL THEN 'delete' ELSE 'update' END AS change,
       s2.modified_at
FROM s1 FULL OUTER JOIN s2 ON s1.Id = s2.Id
WHERE s1.Id IS NULL OR s2.Id IS NULL OR s1.modified_at IS DISTINCT FROM s2.modified_at"""
LATE_ARRIVAL_REPORT_SQL = f"""WITH {CONTACT_VERSIONS},
lags AS (
    SELECT batch_id, batch_id - (CAST(floor((epoch_ms(modified_at) - epoch_ms(TIMESTAMP '2015-01-01')) / 21600000.0) AS BIGINT) + 1) AS lag
    FROM contact_versions
)
SELECT batch_id, count(*) AS late_rows, max(lag) AS max_lag FROM lags WHERE lag > 4 GROUP BY batch_id"""
BATCH_DELIVERY_STATS_SQL = """WITH whole AS (SELECT DISTINCT * FROM contact_records),
distinct_rows AS (SELECT batch_id, count(*) AS n FROM whole GROUP BY batch_id)
SELECT r.batch_id, count(*) AS n_rows, count(DISTINCT r.Id) AS n_ids, count(*) - any_value(d.n) AS n_repeats,
       count(*) FILTER (WHERE r.IsDeleted) AS n_deleted, min(r.fetched_at) AS first_fetch, max(r.fetched_at) AS last_fetch
FROM contact_records r JOIN distinct_rows d ON d.batch_id = r.batch_id GROUP BY r.batch_id"""
DAILY_CONTACT_CHANGES_SQL = f"""WITH {CONTACT_VERSIONS}, {_DISTINCT_VERSIONS_SQL},
days AS (
    SELECT Id, CAST(modified_at AS DATE) AS day, row_number() OVER (PARTITION BY Id ORDER BY modified_at) = 1 AS is_new,
           coalesce(IsDeleted, false) AS is_deleted
    FROM distinct_versions
)
SELECT day, count(*) AS n_versions, count(*) FILTER (WHERE is_new) AS n_new, count(*) FILTER (WHERE is_deleted) AS n_deleted,
       count(DISTINCT Id) AS n_ids
FROM days GROUP BY day"""
_PROFILED_COLUMNS = (
    ("Id", True), ("attributes", False), ("AccountId", True), ("FirstName", True), ("LastName", True), ("Name", True),
    ("AssistantName", True), ("Email", True), ("Phone", True), ("Title", True), ("LeadSource", True),
    ("Level__c", True), ("Score__c", False), ("Birthdate", True), ("Description", True), ("MailingAddress", False),
    ("CreatedDate", True), ("LastModifiedDate", True), ("IsDeleted", False), ("batch_id", False), ("fetched_at", False),
)
CONTACT_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS column_name, count(*) AS n_rows, count(*) - count("{name}") AS n_null,
       {f'count(*) FILTER (WHERE "{name}" = {chr(39)}{chr(39)})' if text else 'CAST(0 AS BIGINT)'} AS n_empty,
       count(DISTINCT "{name}") AS n_distinct FROM contact_records"""
    for name, text in _PROFILED_COLUMNS
)
