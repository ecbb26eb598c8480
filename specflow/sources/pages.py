"""Saved responses of the paged query API, turned into one row per record.

Each saved page holds a JSON body ``{"totalSize", "done", "nextRecordsUrl",
"records": [...]}``.  Bodies are parsed on the executors with a declared
schema; a body that is not valid JSON is routed to a quarantine frame instead
of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from specflow.functions.datetimes import api_instant

ADDRESS = T.StructType([T.StructField(n, T.StringType()) for n in ("street", "city", "state", "postalCode", "country")])
ATTRIBUTES = T.StructType([T.StructField("type", T.StringType()), T.StructField("url", T.StringType())])


def _fields(spec: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, data_type) for name, data_type in spec])


# Record layouts of the objects served through saved pages.
ACCOUNT_RECORD = _fields([
    ("attributes", ATTRIBUTES), ("Id", T.StringType()), ("Name", T.StringType()), ("ParentId", T.StringType()),
    ("Industry", T.StringType()), ("Type", T.StringType()), ("AnnualRevenue", T.DoubleType()),
    ("NumberOfEmployees", T.LongType()), ("BillingAddress", ADDRESS), ("CreatedDate", T.StringType()),
    ("LastModifiedDate", T.StringType()), ("IsDeleted", T.BooleanType()),
])
OPPORTUNITY_RECORD = _fields([
    ("attributes", ATTRIBUTES), ("Id", T.StringType()), ("AccountId", T.StringType()), ("Name", T.StringType()),
    ("StageName", T.StringType()), ("Amount", T.DoubleType()), ("Probability", T.DoubleType()),
    ("CloseDate", T.StringType()), ("IsClosed", T.BooleanType()), ("IsWon", T.BooleanType()),
    ("LeadSource", T.StringType()), ("Type", T.StringType()), ("CreatedDate", T.StringType()),
    ("LastModifiedDate", T.StringType()), ("IsDeleted", T.BooleanType()),
])
VISIT_RECORD = _fields([
    ("Id", T.StringType()), ("Account__c", T.StringType()), ("Visited_At__c", T.StringType()), ("Outcome__c", T.StringType()),
    ("LastModifiedDate", T.StringType()), ("IsDeleted", T.BooleanType()),
])
RECORD_SCHEMAS = {"Account": ACCOUNT_RECORD, "Opportunity": OPPORTUNITY_RECORD, "Visit__c": VISIT_RECORD}

OPEN_RECORD = T.MapType(T.StringType(), T.VariantType())  # any object's record: JSON values by field name


def page_schema(record: T.DataType) -> T.StructType:
    """Schema of one response body with the given record layout."""
    return _fields([
        ("totalSize", T.LongType()), ("done", T.BooleanType()), ("nextRecordsUrl", T.StringType()),
        ("records", T.ArrayType(record)),
    ])


STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(body: Column) -> Column:
    """Whether a body is one complete JSON object, with nothing but white space around it.

    The body is read as the first of two elements of an array, so whatever
    follows the object breaks the array or adds to it.  Repeated names are allowed.
    """
    framed = F.from_json(F.concat(F.lit("["), body, F.lit(',"end"]')), "array<string>", STRICT_JSON)
    return F.coalesce(body.rlike(r"\A\s*\{") & (F.size(framed) == 2) & (F.try_element_at(framed, F.lit(2)) == "end"), F.lit(False))


def parse_bodies(pages: DataFrame, record: T.DataType) -> DataFrame:
    """Pages with their parsed body in column ``page``, which is null for unreadable bodies.

    A value that doesn't fit its field's type is null; the rest of its page stays.
    """
    parsed = F.from_json("body", page_schema(record), {"mode": "PERMISSIVE"})
    return pages.withColumn("page", F.when(is_json_object(F.col("body")), parsed))


def readable(parsed: DataFrame) -> DataFrame:
    """Pages whose body parsed as JSON."""
    return parsed.where(F.col("page").isNotNull())


def unreadable(parsed: DataFrame) -> DataFrame:
    """Pages whose body is not valid JSON: ``page_id, body``."""
    return parsed.where(F.col("page").isNull()).select("page_id", "body")


def records(parsed: DataFrame, keep: tuple[str, ...] = ("page_id",), drop_metadata: bool = True) -> DataFrame:
    """One row per record of every readable page: ``keep`` columns, ``position``, record fields.

    ``position`` is the 0-based place of the record in its page's list;
    the per-record ``attributes`` metadata is dropped unless asked otherwise.
    """
    # The outer form and a filter after it parse each body once; a filter before it would parse it again.
    exploded = parsed.select(*keep, F.posexplode_outer("page.records").alias("position", "record")).where("position is not null")
    fields = [f.name for f in exploded.schema["record"].dataType.fields if not (drop_metadata and f.name == "attributes")]
    return exploded.select(*keep, F.col("position").cast("int").alias("position"), *[F.col(f"record.{n}").alias(n) for n in fields])


def open_records(parsed: DataFrame) -> DataFrame:
    """Records of pages parsed with ``OPEN_RECORD``, whatever their object, with their page and modification instant.

    Columns: ``object_name, page_id, requested_at, position, Id, modified_at,
    record``; ``position`` is the 0-based place in the page's list and ``record``
    maps each field's name to its JSON value.
    """
    exploded = parsed.select("object_name", "page_id", "requested_at", F.posexplode_outer("page.records").alias("position", "record"))
    text = lambda name: F.try_variant_get(F.try_element_at("record", F.lit(name)), "$", "string")
    return exploded.where("record is not null").select(
        "object_name", "page_id", "requested_at", "position", text("Id").alias("Id"), api_instant(text("LastModifiedDate")).alias("modified_at"), "record"
    )


def object_pages(pages: DataFrame, object_name: str) -> DataFrame:
    """Saved pages of one object, with their bodies parsed."""
    return parse_bodies(pages.where(F.col("object_name") == object_name), RECORD_SCHEMAS[object_name])
