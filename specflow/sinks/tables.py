"""Catalog sinks: per-customer databases, managed tables, session views."""

from __future__ import annotations

import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from specflow.session import list_folder


def quote_name(name: str) -> str:
    """Backquoted, possibly database-qualified, table name."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def ensure_database(spark: SparkSession, name: str, location: str | None = None) -> str:
    """Create database ``name`` unless the catalog has it; returns the name.

    Without a ``location`` it is placed in the catalog's warehouse folder.  If a
    catalog that is gone left a folder of that name there, a new one beside it
    is used and the old one stays as it is.
    """
    if not spark.catalog.databaseExists(name):
        where = location or f"{spark.conf.get('spark.sql.warehouse.dir')}/{name}.db"
        if location is None and list_folder(spark, where) is not None:
            where = f"{where[:-3]}-{uuid.uuid4().hex[:12]}.db"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_name(name)} LOCATION '{where}'")
    return name


def replace_table(df: DataFrame, name: str, fmt: str = "parquet") -> DataFrame:
    """Fully replace managed table ``name`` (schema included) with ``df``; returns the table.

    A source that reads the table it replaces is refused by Spark, which
    keeps a failed run from destroying its own input.
    """
    df.write.mode("overwrite").format(fmt).option("overwriteSchema", "true").saveAsTable(name)
    return df.sparkSession.table(name)


def swap_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` aside and then put it in the place of managed table ``name``; returns the table.

    Unlike with ``replace_table``, the old table stays whole and readable until
    the new one is complete, and a failed write leaves it as it was.
    """
    spark = df.sparkSession
    aside = f"{name}__{uuid.uuid4().hex[:12]}"
    try:
        df.write.format("parquet").saveAsTable(quote_name(aside))
    except Exception:
        spark.sql(f"DROP TABLE IF EXISTS {quote_name(aside)}")
        raise
    spark.sql(f"DROP TABLE IF EXISTS {quote_name(name)}")
    spark.sql(f"ALTER TABLE {quote_name(aside)} RENAME TO {quote_name(name)}")
    return spark.table(quote_name(name))


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` to SQL for the rest of the session."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(quote_name(name))


_OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"
_OVERWRITE_LOCK = threading.Lock()


def overwrite_partitions(df: DataFrame, table: str, only_present: bool) -> None:
    """Insert ``df`` (columns in table order) over the partitioned ``table``.

    With ``only_present`` just the partitions that ``df`` holds are replaced;
    otherwise the whole table is.  ``insertInto`` takes the mode from the
    session only, so the mode is set for the duration of this write (one such
    write at a time) and restored afterwards.
    """
    session = df.sparkSession
    with _OVERWRITE_LOCK:
        previous = session.conf.get(_OVERWRITE_MODE)
        session.conf.set(_OVERWRITE_MODE, "dynamic" if only_present else "static")
        try:
            df.write.insertInto(quote_name(table), overwrite=True)
        finally:
            session.conf.set(_OVERWRITE_MODE, previous)
