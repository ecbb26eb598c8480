"""Batch upsert of Contact fetch batches into a warehouse current-state table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specflow.operators.state import ContactStateTable
from specflow.plans.sql_views import CURRENT_CONTACTS
from specflow.session import read_table
from specflow.sinks.tables import ensure_database
from specflow.sources.objects import contact_versions

WAREHOUSE_DATABASE = "crm"


def merge_batches(store: ContactStateTable, versions: DataFrame, initial_cutoff: int, step: int) -> int | None:
    """Load batches up to ``initial_cutoff``, then merge later batches ``step`` batch ids at a time, in order.

    Returns the last batch id seen (None when there are no rows).
    """
    store.load(versions.where(F.col("batch_id") <= initial_cutoff))
    last = versions.agg(F.max("batch_id")).first()[0]
    start = initial_cutoff + 1
    while last is not None and start <= last:
        store.merge(versions.where(F.col("batch_id").between(start, start + step - 1)))
        start += step
    return last


def contact_upsert_merge(
    spark: SparkSession, folder: str, initial_cutoff: int = 1460, step: int = 400, table: str | None = None
) -> DataFrame:
    """Current Contacts after an initial load and ordered merges of every later batch.

    The last merged range is merged a second time to show that replays
    change nothing.
    """
    name = table or f"{ensure_database(spark, WAREHOUSE_DATABASE)}.contact_current"
    store = ContactStateTable(spark, name)
    versions = contact_versions(read_table(spark, folder, "contact_records"))
    last = merge_batches(store, versions, initial_cutoff, step)
    if last is not None and last > initial_cutoff:
        store.merge(versions.where(F.col("batch_id").between(max(initial_cutoff + 1, last - step + 1), last)))
    return store.current()


# ----------------------------------------------------------- reference SQL (DuckDB)

CURRENT_CONTACT_TABLE_SQL = f"""WITH {CURRENT_CONTACTS}
SELECT Id, AccountId, Name, Email, Phone, Score__c, modified_at FROM live_contacts"""
