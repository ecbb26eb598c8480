"""Jobs that keep personal data from where it has no place."""

from __future__ import annotations

import hmac
import os
import secrets
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specflow.functions.datetimes import api_date
from specflow.operators.purge import purge_deleted
from specflow.operators.versions import live
from specflow.session import new_work_path, read_table
from specflow.sources import pages as P
from specflow.sources.objects import current_contacts

SECRET_VARIABLE = "CONTACT_MASK_SECRET"
PERSONAL = {"Name": "name_code", "Email": "email_code", "Phone": "phone_code"}
COPIED = ("Title", "LeadSource", "Level__c", "Score__c")


def purge_deleted_from_pages(spark: SparkSession, folder: str, archive: str | None = None) -> DataFrame:
    """Write all readable saved pages anew without the records that the source has deleted, and return them.

    The new archive holds ``pages`` and, apart from them, the ``unreadable`` ones,
    which may hide such records.
    """
    archive = archive or new_work_path(spark, "archive")
    columns = ["page_id", "object_name", "requested_at", "body"]
    pages = reduce(DataFrame.unionByName, [read_table(spark, folder, name).select(*columns) for name in ("response_pages", "object_pages")])
    pages.where(~P.is_json_object(F.col("body"))).select("page_id", "body").write.parquet(f"{archive}/unreadable")
    purge_deleted(pages).write.parquet(f"{archive}/pages")
    return spark.read.parquet(f"{archive}/pages")


def pseudonyms(df: DataFrame, columns: dict[str, str], secret: bytes) -> DataFrame:
    """``df`` with each text column replaced by keyed digests of its values under a new name; null stays null.

    Equal values of a column have equal digests.  The secret goes to the tasks
    inside the function, so no plan, log or event shows it.
    """
    kept = [c for c in df.columns if c not in columns]

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            masked = [
                pa.array([None if v is None else hmac.digest(secret, f"{name}:{v}".encode(), "sha256").hex() for v in batch.column(name).to_pylist()], pa.string())
                for name in columns
            ]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), *masked], [*kept, *columns.values()])

    fields = [f"`{c}` {df.schema[c].dataType.simpleString()}" for c in kept]
    return df.mapInArrow(mask, ", ".join([*fields, *(f"`{name}` string" for name in columns.values())]))


def contact_masked_copy(spark: SparkSession, folder: str, secret: str | None = None, path: str | None = None) -> DataFrame:
    """Publish current Contacts for test and analysis systems, with persons behind pseudonyms that still join and count.

    Mailboxes are compared without outer white space and case.  The secret comes
    from the argument or the variable ``CONTACT_MASK_SECRET``; without either a
    fresh one is drawn, and the pseudonyms hold within this copy only.
    """
    key = (secret or os.environ.get(SECRET_VARIABLE) or secrets.token_hex(32)).encode()
    contacts = live(current_contacts(read_table(spark, folder, "contact_records")))
    mailbox = F.lower(F.regexp_replace("Email", r"(?U)\A\s+|\s+\z", ""))
    people = contacts.select(
        "Id", "AccountId", "Name", F.when(mailbox != "", mailbox).alias("Email"), "Phone", F.year(api_date("Birthdate")).alias("birth_year"), *COPIED,
    )
    path = path or new_work_path(spark, "masked_contacts")
    pseudonyms(people, PERSONAL, key).select("Id", "AccountId", *PERSONAL.values(), "birth_year", *COPIED).write.parquet(path)
    return spark.read.parquet(path)
