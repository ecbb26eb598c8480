"""Ingestion quality reports: paged-result completeness, field fill rates, account moves, industry spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from specflow.operators.history import distinct_versions
from specflow.operators.versions import latest_by
from specflow.plans.opportunities import canonical_industry
from specflow.plans.sql_views import CONTACT_VERSIONS, CURRENT_ACCOUNTS
from specflow.session import read_table
from specflow.sources import pages as P
from specflow.sources.objects import contact_versions, current_accounts

# Contact fields whose fill rate is tracked per fetch batch.
TRACKED_CONTACT_FIELDS = (
    "AccountId", "FirstName", "LastName", "Name", "AssistantName", "Email", "Phone", "Title", "LeadSource",
    "Level__c", "Score__c", "Birthdate", "Description", "MailingAddress", "CreatedDate", "LastModifiedDate",
)


def page_result_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Per saved query result: pages present and missing, unreadable pages, records against totalSize.

    A page saved twice counts once (its latest save).  A result is complete
    when pages 1..n are all present and readable, the last one is marked
    done, and the records received equal the announced total.
    """
    pages = read_table(spark, folder, "response_pages")
    saved = latest_by(
        pages, ["object_name", "query_locator", "page_no"], (F.col("requested_at").desc_nulls_last(), F.col("page_id").desc())
    )
    layout = P.page_schema(T.StructType([T.StructField("Id", T.StringType())]))
    parsed = saved.withColumn("page", F.when(P.is_json_object(F.col("body")), F.from_json("body", layout)))
    readable = F.col("page").isNotNull()
    last_page = F.max_by(F.when(readable, F.col("page.done")), F.col("page_no"))
    result = parsed.groupBy("object_name", "query_locator").agg(
        F.count(F.lit(1)).alias("n_pages"),
        (F.max("page_no") - F.count(F.lit(1))).alias("n_missing_pages"),
        F.count(F.when(~readable, F.lit(1))).alias("n_unreadable"),
        F.coalesce(F.sum(F.when(readable, F.size("page.records"))), F.lit(0)).cast("bigint").alias("n_records"),
        F.max(F.when(readable, F.col("page.totalSize"))).alias("total_size"),
        last_page.alias("last_page_done"),
    )
    complete = (
        (F.col("n_missing_pages") == 0) & (F.col("n_unreadable") == 0)
        & F.coalesce(F.col("last_page_done"), F.lit(False)) & (F.col("n_records") == F.col("total_size"))
    )
    return result.withColumn("complete", F.coalesce(complete, F.lit(False)))


def contact_field_fill_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Per fetch batch and Contact field: rows, filled values (not null, not empty text) and fill rate."""
    raw = read_table(spark, folder, "contact_records")
    text = {f.name for f in raw.schema.fields if f.dataType.typeName() == "string"}
    filled = [
        F.count(F.when(F.col(c).isNotNull() & ((F.col(c) != "") if c in text else F.lit(True)), F.lit(1))).alias(c)
        for c in TRACKED_CONTACT_FIELDS
    ]
    per_batch = raw.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_rows"), *filled)
    pairs = ", ".join(f"'{c}', `{c}`" for c in TRACKED_CONTACT_FIELDS)
    long = per_batch.selectExpr("batch_id", "n_rows", f"stack({len(TRACKED_CONTACT_FIELDS)}, {pairs}) AS (field, n_filled)")
    return long.withColumn("fill_rate", F.col("n_filled") / F.col("n_rows"))


# ----------------------------------------------------------- reference SQL (DuckDB)
PAGE_RESULT_COMPLETENESS_SQL = """WITH saved AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY object_name, query_locator, page_no ORDER BY requested_at DESC NULLS LAST, page_id DESC
        ) AS rn FROM response_pages
    ) WHERE rn = 1
),
parsed AS (
    SELECT object_name, query_locator, page_no, json_valid(body) AS readable,
           CASE WHEN json_valid(body) THEN CAST(json_extract(body, '$.done') AS BOOLEAN) END AS done,
           CASE WHEN json_valid(body) THEN json_array_length(json_extract(body, '$.records')) END AS n,
           CASE WHEN json_valid(body) THEN CAST(json_extract(body, '$.totalSize') AS BIGINT) END AS total
    FROM saved
),
result AS (
    SELECT object_name, query_locator, count(*) AS n_pages, max(page_no) - count(*) AS n_missing_pages,
           count(*) FILTER (WHERE NOT readable) AS n_unreadable, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_records,
           max(total) AS total_size, arg_max(done, page_no) AS last_page_done
    FROM parsed GROUP BY object_name, query_locator
)
SELECT *, coalesce(n_missing_pages = 0 AND n_unreadable = 0 AND coalesce(last_page_done, false)
                   AND n_records = total_size, false) AS complete
FROM result"""
NON_TEXT_TRACKED_FIELDS = ("Score__c", "MailingAddress")


def _filled_sql(field: str) -> str:
    """SQL condition: the field holds a value (and, for text, not the empty text)."""
    condition = f'"{field}" IS NOT NULL'
    return condition if field in NON_TEXT_TRACKED_FIELDS else f"{condition} AND \"{field}\" <> ''"


CONTACT_FIELD_FILL_BY_BATCH_SQL = "\nUNION ALL\n".join(
    f"""SELECT batch_id, count(*) AS n_rows, '{c}' AS field, count(*) FILTER (WHERE {_filled_sql(c)}) AS n_filled,
       (count(*) FILTER (WHERE {_filled_sql(c)})) / count(*) AS fill_rate
FROM contact_records GROUP BY batch_id"""
    for c in TRACKED_CONTACT_FIELDS
)


def contact_account_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Contacts re-parented between accounts across their versions: one row per (from, to) pair.

    Versions are distinct (Id, modification instant), copies once; a move is
    a consecutive pair of versions whose AccountId differs (a null account on
    either side counts as a value).
    """
    by_id = Window.partitionBy("Id").orderBy("modified_at")
    versions = distinct_versions(contact_versions(read_table(spark, folder, "contact_records")))
    steps = versions.select(
        "Id",
        F.lag("AccountId").over(by_id).alias("from_account"),
        F.col("AccountId").alias("to_account"),
        F.row_number().over(by_id).alias("n"),
    )
    moves = steps.where((F.col("n") > 1) & ~F.col("from_account").eqNullSafe(F.col("to_account")))
    return moves.groupBy("from_account", "to_account").agg(
        F.count(F.lit(1)).alias("n_moves"), F.count_distinct("Id").alias("n_contacts")
    )


def industry_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Per canonical industry, each delivered spelling and how many current accounts carry it."""
    accounts = current_accounts(read_table(spark, folder, "response_pages")).where(F.col("Industry").isNotNull())
    return accounts.groupBy(canonical_industry(F.col("Industry")).alias("industry"), F.col("Industry").alias("spelling")).agg(
        F.count(F.lit(1)).alias("n_accounts")
    )


CONTACT_ACCOUNT_MOVES_SQL = f"""WITH {CONTACT_VERSIONS},
distinct_versions AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY Id, modified_at ORDER BY batch_id DESC NULLS LAST, fetched_at DESC NULLS LAST
        ) AS rn FROM contact_versions WHERE modified_at IS NOT NULL
    ) WHERE rn = 1
),
steps AS (
    SELECT Id, lag(AccountId) OVER (PARTITION BY Id ORDER BY modified_at) AS from_account, AccountId AS to_account,
           row_number() OVER (PARTITION BY Id ORDER BY modified_at) AS n
    FROM distinct_versions
)
SELECT from_account, to_account, count(*) AS n_moves, count(DISTINCT Id) AS n_contacts
FROM steps WHERE n > 1 AND from_account IS DISTINCT FROM to_account GROUP BY 1, 2"""
INDUSTRY_SPELLING_VARIANTS_SQL = f"""WITH {CURRENT_ACCOUNTS}
SELECT upper(substr(nullif(trim(Industry), ''), 1, 1)) || lower(substr(nullif(trim(Industry), ''), 2)) AS industry,
       Industry AS spelling, count(*) AS n_accounts
FROM current_accounts WHERE Industry IS NOT NULL GROUP BY 1, 2"""
