"""Account reports: current state, contact coverage, hierarchy."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specflow.operators import hierarchy
from specflow.operators.history import changes_between
from specflow.operators.skew import hot_keys, salted_join
from specflow.operators.versions import live
from specflow.plans.contacts import account_contact_counts, live_contacts
from specflow.plans.sql_views import CURRENT_ACCOUNTS, CURRENT_CONTACTS, CURRENT_OPPORTUNITIES
from specflow.session import cut_lineage, read_table
from specflow.sources.objects import current_accounts, current_opportunities, page_records

ACCOUNT_COLUMNS = ("Id", "Name", "ParentId", "Industry", "Type", "AnnualRevenue", "NumberOfEmployees", "IsDeleted", "modified_at")


def pages(spark: SparkSession, folder: str) -> DataFrame:
    """The saved response pages."""
    return read_table(spark, folder, "response_pages")


def live_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Current, not deleted Accounts."""
    return live(current_accounts(pages(spark, folder)))


def latest_account_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Current version of every Account in the saved pages, deleted ones included, with its UTC modification instant."""
    return current_accounts(pages(spark, folder), repeatable=True).select(*ACCOUNT_COLUMNS)


def hot_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts that receive at least 1% of all Contact deliveries (a bounded list).

    Counted on the raw deliveries, which needs only the AccountId column; the
    list only steers how rows are spread, never which rows are joined.  It is
    materialised once so both sides of a salted join read the same small list.
    """
    return cut_lineage(hot_keys(read_table(spark, folder, "contact_records"), "AccountId"))


def account_contact_enrichment(spark: SparkSession, folder: str, how: str = "inner") -> DataFrame:
    """Live contacts with their live account's name and industry.

    The contact side is skewed on AccountId (one account may hold a large
    share), so the rows of hot accounts are salted over several tasks.
    """
    accounts = live_accounts(spark, folder).select(
        F.col("Id").alias("AccountId"), F.col("Name").alias("account_name"), F.col("Industry").alias("industry")
    )
    people = live_contacts(spark, folder).select("Id", "Name", "Email", "AccountId")
    joined = salted_join(people, accounts, "AccountId", how, hot_accounts(spark, folder))
    return joined.select("Id", "Name", "Email", "AccountId", "account_name", "industry")


def orphan_contact_references(spark: SparkSession, folder: str) -> DataFrame:
    """Live contacts whose account reference names no live account: broken links to fix before loading."""
    accounts = live_accounts(spark, folder).select(F.col("Id").alias("AccountId"))
    people = live_contacts(spark, folder).where(F.col("AccountId").isNotNull()).select("Id", "AccountId")
    return salted_join(people, accounts, "AccountId", "left_anti", hot_accounts(spark, folder)).select("Id", "AccountId")


def accounts_without_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Live accounts that no live contact references, for coverage follow-up."""
    referenced = account_contact_counts(live_contacts(spark, folder)).select(F.col("AccountId").alias("Id"))
    return live_accounts(spark, folder).join(referenced, "Id", "left_anti").select("Id", "Name")


def account_opportunity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Open pipeline, won amount and live contacts per live account.

    Both fact sides are aggregated per account before joining, so each join
    sees one row per account whatever the skew of the facts.
    """
    opps = live(current_opportunities(pages(spark, folder)))
    per_account = opps.groupBy("AccountId").agg(
        F.count(F.when(F.col("IsClosed") == F.lit(False), F.lit(1))).alias("n_open"),
        F.sum(F.when(F.col("IsClosed") == F.lit(False), F.col("Amount"))).alias("open_amount"),
        F.sum(F.when(F.col("IsWon") == F.lit(True), F.col("Amount"))).alias("won_amount"),
    ).withColumnRenamed("AccountId", "Id")
    people = account_contact_counts(live_contacts(spark, folder)).withColumnRenamed("AccountId", "Id")
    return (
        live_accounts(spark, folder).select("Id")
        .join(per_account, "Id", "left")
        .join(people, "Id", "left")
        .select(
            "Id",
            F.coalesce("n_open", F.lit(0)).cast("bigint").alias("n_open"),
            F.coalesce("open_amount", F.lit(0.0)).alias("open_amount"),
            F.coalesce("won_amount", F.lit(0.0)).alias("won_amount"),
            F.coalesce("n_contacts", F.lit(0)).cast("bigint").alias("n_contacts"),
        )
    )


def account_change_capture(
    spark: SparkSession, folder: str, first: dt.datetime = dt.datetime(2015, 7, 1), second: dt.datetime = dt.datetime(2016, 1, 1)
) -> DataFrame:
    """Accounts inserted, updated or deleted between the pages requested up to two cutoffs.

    The state at a cutoff is the current live version of each Account among
    pages requested at or before it.
    """
    by = lambda cutoff: F.col("requested_at") <= F.lit(cutoff).cast("timestamp_ntz")
    return changes_between(page_records(pages(spark, folder), "Account"), by(first), by(second), ("requested_at", "page_id"))


def account_ultimate_parent(spark: SparkSession, folder: str) -> DataFrame:
    """Top of each live account's parent chain and its distance, null inside parent cycles."""
    nodes = live_accounts(spark, folder).select("Id", "ParentId")
    return hierarchy.ultimate_parent(nodes)


def account_hierarchy_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and account count rolled up over each live account's subtree of child accounts."""
    nodes = live_accounts(spark, folder).select("Id", "ParentId", "AnnualRevenue")
    return hierarchy.subtree_totals(nodes, value="AnnualRevenue")


# ----------------------------------------------------------- reference SQL (DuckDB)

LATEST_ACCOUNT_VERSIONS_SQL = f"""WITH {CURRENT_ACCOUNTS}
SELECT Id, Name, ParentId, Industry, Type, AnnualRevenue, NumberOfEmployees, IsDeleted, modified_at FROM current_accounts"""
ACCOUNT_CONTACT_ENRICHMENT_SQL = f"""WITH {CURRENT_CONTACTS}, {CURRENT_ACCOUNTS}
SELECT c.Id, c.Name, c.Email, c.AccountId, a.Name AS account_name, a.Industry AS industry
FROM live_contacts c JOIN live_accounts a ON c.AccountId = a.Id"""
ORPHAN_CONTACT_REFERENCES_SQL = f"""WITH {CURRENT_CONTACTS}, {CURRENT_ACCOUNTS}
SELECT c.Id, c.AccountId FROM live_contacts c
WHERE c.AccountId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM live_accounts a WHERE a.Id = c.AccountId)"""
ACCOUNTS_WITHOUT_CONTACTS_SQL = f"""WITH {CURRENT_CONTACTS}, {CURRENT_ACCOUNTS}
SELECT a.Id, a.Name FROM live_accounts a WHERE NOT EXISTS (SELECT 1 FROM live_contacts c WHERE c.AccountId = a.Id)"""
ACCOUNT_OPPORTUNITY_SUMMARY_SQL = f"""WITH {CURRENT_CONTACTS}, {CURRENT_ACCOUNTS}, {CURRENT_OPPORTUNITIES},
o AS (
    SELECT AccountId, count(*) FILTER (WHERE IsClosed = false) AS n_open,
           sum(Amount) FILTER (WHERE IsClosed = false) AS open_amount, sum(Amount) FILTER (WHERE IsWon) AS won_amount
    FROM live_opportunities GROUP BY AccountId
),
c AS (SELECT AccountId, count(*) AS n FROM live_contacts GROUP BY AccountId)
SELECT a.Id, CAST(coalesce(o.n_open, 0) AS BIGINT) AS n_open, coalesce(o.open_amount, 0.0) AS open_amount,
       coalesce(o.won_amount, 0.0) AS won_amount, CAST(coalesce(c.n, 0) AS BIGINT) AS n_contacts
FROM live_accounts a LEFT JOIN o ON o.AccountId = a.Id LEFT JOIN c ON c.AccountId = a.Id"""
_ACCOUNT_EDGES_SQL = """edges AS (
    SELECT a.Id AS child, a.ParentId AS parent FROM live_accounts a JOIN live_accounts p ON a.ParentId = p.Id
)"""
ACCOUNT_ULTIMATE_PARENT_SQL = f"""WITH RECURSIVE {CURRENT_ACCOUNTS}, {_ACCOUNT_EDGES_SQL},
walk(start, cur, depth, path) AS (
    SELECT Id, Id, 0, [Id] FROM live_accounts
    UNION ALL
    SELECT w.start, e.parent, w.depth + 1, list_append(w.path, e.parent)
    FROM walk w JOIN edges e ON e.child = w.cur WHERE NOT list_contains(w.path, e.parent)
),
ends AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY start ORDER BY depth DESC) AS rn FROM walk) WHERE rn = 1)
SELECT start AS Id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM edges e WHERE e.child = ends.cur) THEN cur END AS top_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM edges e WHERE e.child = ends.cur) THEN CAST(depth AS INT) END AS depth
FROM ends"""
ACCOUNT_HIERARCHY_REVENUE_SQL = f"""WITH RECURSIVE {CURRENT_ACCOUNTS}, {_ACCOUNT_EDGES_SQL},
closure(descendant, ancestor) AS (
    SELECT child, parent FROM edges
    UNION
    SELECT c.descendant, e.parent FROM closure c JOIN edges e ON c.ancestor = e.child
)
SELECT a.Id, CAST(count(c.descendant) AS BIGINT) AS n_descendants,
       coalesce(any_value(a.AnnualRevenue), 0.0) + coalesce(sum(d.AnnualRevenue), 0.0) AS subtree_revenue
FROM live_accounts a
LEFT JOIN closure c ON c.ancestor = a.Id AND c.descendant <> a.Id
LEFT JOIN live_accounts d ON d.Id = c.descendant
GROUP BY a.Id"""


def _live_accounts_requested_by_sql(cutoff: str) -> str:
    return f"""SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY Id ORDER BY modified_at DESC NULLS LAST, requested_at DESC NULLS LAST, page_id DESC NULLS LAST
        ) AS rn FROM account_records WHERE requested_at <= TIMESTAMP '{cutoff}'
    ) WHERE rn = 1 AND NOT coalesce(IsDeleted, false)"""


ACCOUNT_CHANGE_CAPTURE_SQL = f"""WITH {CURRENT_ACCOUNTS},
s1 AS ({_live_accounts_requested_by_sql('2015-07-01 00:00:00')}),
s2 AS ({_live_accounts_requested_by_sql('2016-01-01 00:00:00')})
SELECT coalesce(s1.Id, s2.Id) AS Id,
       CASE WHEN s1.Id IS NULL THEN 'insert' WHEN s2.Id IS NULL THEN 'delete' ELSE 'update' END AS change,
       s2.modified_at
FROM s1 FULL OUTER JOIN s2 ON s1.Id = s2.Id
WHERE s1.Id IS NULL OR s2.Id IS NULL OR s1.modified_at IS DISTINCT FROM s2.modified_at"""
