"""Field catalog jobs: type mapping, description drift, typed conversion."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specflow.functions.types import convert, legacy_target_type, target_type
from specflow.plans.sql_views import CURRENT_CONTACTS, instant_sql
from specflow.session import cut_lineage, read_table
from specflow.sources.catalog import description_fields, latest_description
from specflow.sources.objects import current_contacts

COMPARED_PROPERTIES = ("type", "length", "precision", "scale", "custom", "label", "nillable")


def field_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The object descriptions."""
    return read_table(spark, folder, "field_catalog")


def map_field_types(spark: SparkSession, folder: str) -> DataFrame:
    """Relational column type of every field of each object's latest description, default and legacy forms."""
    fields = latest_description(field_catalog(spark, folder))
    args = ("type", "length", "precision", "scale")
    return fields.select(
        "object_name", "name", "type",
        target_type(*args).alias("target_type"),
        legacy_target_type(*args).alias("legacy_type"),
    ).distinct()


def field_catalog_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Fields added, removed or changed between each object's first and latest description."""
    catalog = field_catalog(spark, folder).distinct()
    spans = catalog.groupBy("object_name").agg(
        F.min("described_at").alias("first_at"), F.max("described_at").alias("last_at"),
        F.count_distinct("described_at").alias("n_descriptions"),
    ).where("n_descriptions >= 2")
    cols = ["object_name", "name", *COMPARED_PROPERTIES]
    first = catalog.join(spans, "object_name").where(F.col("described_at") == F.col("first_at")).select(
        *cols
    ).distinct()
    last = catalog.join(spans, "object_name").where(F.col("described_at") == F.col("last_at")).select(
        *cols
    ).distinct()
    a, b = first.alias("a"), last.alias("b")
    same = F.lit(True)
    for p in COMPARED_PROPERTIES:
        same = same & F.col(f"a.{p}").eqNullSafe(F.col(f"b.{p}"))
    joined = a.join(b, ["object_name", "name"], "full_outer")
    change = (
        F.when(F.col("a.type").isNull() & F.col("a.length").isNull() & F.col("a.label").isNull(), F.lit("added"))
        .when(F.col("b.type").isNull() & F.col("b.length").isNull() & F.col("b.label").isNull(), F.lit("removed"))
        .when(~same, F.lit("changed"))
    )
    return joined.select("object_name", "name", change.alias("change")).where(F.col("change").isNotNull())


CAST_COLUMNS = ("Id", "AccountId", "Score__c", "Birthdate", "CreatedDate", "LastModifiedDate", "IsDeleted")


log = logging.getLogger("specflow.catalog")


def typed_extract(raw: DataFrame, fields: list[dict], columns=CAST_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """Columns converted to their described types, and one row of conversion failures.

    The failure row holds, per column, the non-null values that became null.
    """
    by_name = {f["name"]: f for f in fields}
    converted = []
    for name in columns:
        f = by_name.get(name)
        typed = convert(F.col(name), f["type"], f.get("precision"), f.get("scale")) if f else F.col(name)
        converted.append(typed.alias(name))
    staged = raw.select(*converted, *[F.col(c).alias(f"_raw_{c}") for c in columns])
    failures = staged.agg(
        *[F.count(F.when(F.col(f"_raw_{c}").isNotNull() & F.col(c).isNull(), F.lit(1))).alias(c) for c in columns]
    )
    return staged.select(*columns), failures


def cast_extract_to_types(spark: SparkSession, folder: str) -> DataFrame:
    """Current Contacts converted from delivered text to their described types; failures are counted and logged."""
    fields = description_fields(field_catalog(spark, folder), "Contact")
    contacts = current_contacts(read_table(spark, folder, "contact_records"))
    typed, failures = typed_extract(cut_lineage(contacts.select(*CAST_COLUMNS)), fields)  # reduced once for both results
    log.info("values that failed conversion: %s", failures.first().asDict())
    return typed


# ----------------------------------------------------------- reference SQL (DuckDB)

LATEST_DESCRIPTION_SQL = """latest_description AS (
    SELECT DISTINCT * EXCLUDE (newest) FROM (
        SELECT *, max(described_at) OVER (PARTITION BY object_name) AS newest FROM field_catalog
    ) WHERE described_at = newest
)"""
MAP_FIELD_TYPES_SQL = f"""WITH {LATEST_DESCRIPTION_SQL},
typed AS (
    SELECT object_name, name, type,
           CASE WHEN type IN ('id', 'string', 'picklist', 'reference', 'textarea') THEN 'varchar(' || length || ')'
                WHEN type = 'boolean' THEN 'decimal(1,0)'
                WHEN type IN ('datetime', 'date') THEN 'timestamp(6)'
                WHEN type = 'double' THEN 'decimal(' || precision || ', ' || scale || ')' END AS target_type
    FROM latest_description
)
SELECT DISTINCT object_name, name, type, target_type,
       CASE WHEN type IN ('id', 'string', 'boolean', 'datetime', 'date', 'double') THEN target_type ELSE 'None' END AS legacy_type
FROM typed"""
FIELD_CATALOG_DRIFT_SQL = """WITH catalog AS (SELECT DISTINCT * FROM field_catalog),
spans AS (
    SELECT object_name, min(described_at) AS first_at, max(described_at) AS last_at FROM catalog
    GROUP BY object_name HAVING count(DISTINCT described_at) >= 2
),
a AS (SELECT c.* FROM catalog c JOIN spans s ON c.object_name = s.object_name AND c.described_at = s.first_at),
b AS (SELECT c.* FROM catalog c JOIN spans s ON c.object_name = s.object_name AND c.described_at = s.last_at)
SELECT coalesce(a.object_name, b.object_name) AS object_name, coalesce(a.name, b.name) AS name,
       CASE WHEN a.name IS NULL THEN 'added' WHEN b.name IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM a FULL OUTER JOIN b ON a.object_name = b.object_name AND a.name = b.name
WHERE a.name IS NULL OR b.name IS NULL
   OR a.type IS DISTINCT FROM b.type OR a.length IS DISTINCT FROM b.length OR a.precision IS DISTINCT FROM b.precision
   OR a.scale IS DISTINCT FROM b.scale OR a.custom IS DISTINCT FROM b.custom OR a.label IS DISTINCT FROM b.label
   OR a.nillable IS DISTINCT FROM b.nillable"""
CAST_EXTRACT_TO_TYPES_SQL = f"""WITH {CURRENT_CONTACTS}
SELECT Id, AccountId, TRY_CAST(CAST(Score__c AS VARCHAR) AS DECIMAL(18, 2)) AS Score__c,
       CAST(TRY_CAST(Birthdate AS DATE) AS TIMESTAMP) AS Birthdate,
       {instant_sql('CreatedDate')} AS CreatedDate, {instant_sql('LastModifiedDate')} AS LastModifiedDate,
       CAST(CAST(IsDeleted AS INT) AS DECIMAL(1, 0)) AS IsDeleted
FROM current_contacts"""
