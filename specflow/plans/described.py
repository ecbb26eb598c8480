"""Load objects whose record layout is known only from their descriptions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from specflow.functions.types import fitted
from specflow.operators.versions import latest_by
from specflow.session import new_work_path, read_table
from specflow.sinks.tables import ensure_database, swap_table
from specflow.sources import pages as P
from specflow.sources.catalog import latest_description
from specflow.sources.objects import page_order

DATABASE = "described"
UNREADABLE = "unreadable_pages"
REPORT = "object_name string, name string, n_records bigint, n_filled bigint, n_failed bigint, n_distinct bigint"


def typed_columns(fields: list[Row]) -> dict[str, Column]:
    """The described fields of a ``record`` as typed columns; values that don't fit are null."""
    value = lambda field: F.try_element_at("record", F.lit(field["name"]))
    return {f["name"]: fitted(value(f), f["type"], f["length"], f["precision"], f["scale"]) for f in fields}


def load_object(records: DataFrame, fields: list[Row], table: str) -> DataFrame:
    """Replace ``table`` with the typed records of one object, and count per field what it holds.

    ``name, n_records, n_filled, n_failed, n_distinct``.  Values are counted by
    field and text, so columns with many values need no row for each column.
    """
    columns = typed_columns(fields)
    swap_table(records.select(*[column.alias(name) for name, column in columns.items()]), table)
    value = lambda name: F.try_element_at("record", F.lit(name))
    given = lambda name: value(name).isNotNull() & ~F.is_variant_null(value(name))
    entries = [F.struct(F.lit(name).alias("name"), column.cast("string").alias("value"), given(name).alias("given")) for name, column in columns.items()]
    values = records.select(F.inline(F.array(*entries)))
    by_value = values.groupBy("name", "value").agg(F.count(F.lit(1)).alias("n"), F.count_if("given").alias("n_given"))
    filled = F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0))
    return by_value.groupBy("name").agg(
        F.sum("n").alias("n_records"), filled.alias("n_filled"), (F.sum("n_given") - filled).alias("n_failed"), F.count("value").alias("n_distinct")
    )


def load_described(spark: SparkSession, pages: DataFrame, descriptions: DataFrame, database: str = DATABASE) -> DataFrame:
    """Load every described object into a table typed by its latest description, and report each field.

    The current records of all objects are reduced and saved once.  Each object
    then replaces table ``<database>.<object>``; pages that are not whole JSON
    go to ``<database>.unreadable_pages``.  A newly described object needs no
    change here.  Objects without records get an empty table and zeros; objects
    without a description are left out, as are fields that no description names.
    """
    ensure_database(spark, database)
    by_object: dict[str, dict[str, Row]] = {}
    for field in latest_description(descriptions).orderBy("object_name", "name").collect():  # one row per field
        by_object.setdefault(field["object_name"], {}).setdefault(field["name"].lower(), field)

    parsed = P.parse_bodies(pages, P.OPEN_RECORD)
    swap_table(P.unreadable(parsed), f"{database}.{UNREADABLE}")
    path = new_work_path(spark, "described")
    wanted = parsed.where(F.col("object_name").isin(*by_object))
    latest_by(P.open_records(wanted), ["object_name", "Id"], page_order()).write.partitionBy("object_name").parquet(path)
    saved = spark.read.schema("record map<string,variant>, object_name string").parquet(path)

    reports = []
    for name, fields in by_object.items():
        own = list(fields.values())
        counted = load_object(saved.where(F.col("object_name") == name), own, f"{database}.{name}")
        every = spark.createDataFrame([(name, field["name"]) for field in own], "object_name string, name string")
        counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_records", "n_filled", "n_failed", "n_distinct")]
        reports.append(every.join(F.broadcast(counted), "name", "left").select("object_name", "name", *counts))  # a row per field
    return reduce(DataFrame.unionByName, reports, spark.createDataFrame([], REPORT))


def load_described_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Load the further objects of the saved pages as their descriptions type them, and report misfits per field."""
    return load_described(spark, read_table(spark, folder, "object_pages"), read_table(spark, folder, "object_fields"))
