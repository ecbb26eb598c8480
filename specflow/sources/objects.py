"""The CRM objects, read from the tables that hold their deliveries.

Every object is exposed as the current version of each record:

* ``Contact``: rows of ``contact_records``, delivered in fetch batches;
* ``Account`` and ``Opportunity``: records inside saved ``response_pages``;
* ``Product2``: ``product_records``;
* ``Product_Family__c``: ``product_families``.

The functions take DataFrames so that callers can feed filtered, streamed
or test inputs; ``object_frame`` reads an object straight from a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specflow.functions.datetimes import api_date, api_instant
from specflow.operators.versions import latest_by
from specflow.session import read_table
from specflow.sources import pages as P

CONTACT_FIELDS = (
    "Id", "AccountId", "FirstName", "LastName", "Name", "AssistantName", "Email", "Phone", "Title",
    "LeadSource", "Level__c", "Score__c", "Birthdate", "Description", "MailingAddress", "CreatedDate",
    "LastModifiedDate", "IsDeleted",
)
ACCOUNT_FIELDS = tuple(f.name for f in P.ACCOUNT_RECORD.fields if f.name != "attributes")
OPPORTUNITY_FIELDS = tuple(f.name for f in P.OPPORTUNITY_RECORD.fields if f.name != "attributes")

def contact_order() -> tuple:
    """Order that picks the current delivery of a Contact: latest modification, then latest batch."""
    return tuple(F.col(c).desc_nulls_last() for c in ("modified_at", "batch_id", "fetched_at"))


def page_order() -> tuple:
    """Order that picks the current record among saved pages: latest modification, then latest page."""
    return tuple(F.col(c).desc_nulls_last() for c in ("modified_at", "requested_at", "page_id"))


# ---------------------------------------------------------------- contacts
def contact_versions(contact_records: DataFrame) -> DataFrame:
    """Delivered Contact rows with ``modified_at``, the UTC instant of LastModifiedDate."""
    return contact_records.withColumn("modified_at", api_instant("LastModifiedDate"))


def current_contacts(contact_records: DataFrame, keep_delivery: bool = False, repeatable: bool = False) -> DataFrame:
    """Current version of every Contact (deleted ones kept, flagged by IsDeleted).

    Columns: the Contact fields plus ``modified_at``; ``batch_id`` and
    ``fetched_at`` too when ``keep_delivery`` is set.  ``repeatable`` breaks
    full ties by the record's fields (all of them are then read).
    """
    tie_break = CONTACT_FIELDS if repeatable else ()
    latest = latest_by(contact_versions(contact_records), ["Id"], contact_order(), tie_break)
    extra = ("batch_id", "fetched_at") if keep_delivery else ()
    return latest.select(*CONTACT_FIELDS, "modified_at", *extra)


# ------------------------------------------------------- accounts, opportunities
def page_records(response_pages: DataFrame, object_name: str) -> DataFrame:
    """Records of readable pages of one object, with page_id, requested_at and modified_at."""
    parsed = P.object_pages(response_pages, object_name)
    rows = P.records(parsed, keep=("page_id", "requested_at"))
    return rows.withColumn("modified_at", api_instant("LastModifiedDate"))


def current_accounts(response_pages: DataFrame, repeatable: bool = False) -> DataFrame:
    """Current version of every Account in the saved pages (deleted ones kept)."""
    latest = latest_by(page_records(response_pages, "Account"), ["Id"], page_order(), ACCOUNT_FIELDS if repeatable else ())
    return latest.select(*ACCOUNT_FIELDS, "modified_at")


def current_opportunities(response_pages: DataFrame, repeatable: bool = False) -> DataFrame:
    """Current version of every Opportunity in the saved pages, with ``close_date``."""
    tie_break = OPPORTUNITY_FIELDS if repeatable else ()
    latest = latest_by(page_records(response_pages, "Opportunity"), ["Id"], page_order(), tie_break)
    return latest.select(*OPPORTUNITY_FIELDS, "modified_at", api_date("CloseDate").alias("close_date"))


# ---------------------------------------------------------------- products
def current_products(product_records: DataFrame) -> DataFrame:
    """One row per product Id (repeated deliveries collapse to the latest)."""
    versions = product_records.withColumn("modified_at", api_instant("LastModifiedDate"))
    order = (F.col("modified_at").desc_nulls_last(), F.col("CreatedDate").desc_nulls_last())
    return latest_by(versions, ["Id"], order).drop("modified_at")


def product_families(families: DataFrame) -> DataFrame:
    """Product families as delivered (one row per Id)."""
    return families


# ----------------------------------------------------------------- registry
OBJECT_TABLES = {
    "Contact": "contact_records",
    "Account": "response_pages",
    "Opportunity": "response_pages",
    "Product2": "product_records",
    "Product_Family__c": "product_families",
}
KNOWN_OBJECTS = tuple(OBJECT_TABLES)


def object_from_table(object_name: str, table: DataFrame) -> DataFrame:
    """Current records of ``object_name`` from the DataFrame of its delivery table."""
    if object_name == "Contact":
        return current_contacts(table).drop("modified_at")
    if object_name == "Account":
        return current_accounts(table).drop("modified_at")
    if object_name == "Opportunity":
        return current_opportunities(table).drop("modified_at", "close_date")
    if object_name == "Product2":
        return current_products(table)
    if object_name == "Product_Family__c":
        return product_families(table)
    raise KeyError(f"unknown object {object_name!r}")


def object_frame(spark: SparkSession, folder: str, object_name: str) -> DataFrame:
    """Current records of ``object_name``, read from the tables in ``folder``."""
    if object_name not in OBJECT_TABLES:
        raise KeyError(f"unknown object {object_name!r}")
    return object_from_table(object_name, read_table(spark, folder, OBJECT_TABLES[object_name]))
