"""Sales jobs that tie opportunities to what was known of their accounts at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specflow.functions.datetimes import api_instant
from specflow.operators.asof import as_of_join
from specflow.operators.positions import with_positions
from specflow.operators.versions import latest_by, live
from specflow.plans.sql_views import CURRENT_ACCOUNTS, CURRENT_OPPORTUNITIES, instant_sql, latest_records_sql, page_records_sql
from specflow.session import read_table
from specflow.sinks.tables import ensure_database, swap_table
from specflow.sources.objects import current_opportunities, page_order, page_records

DATABASE = "sales"


def account_dimension(response_pages: DataFrame) -> DataFrame:
    """One row per account version, a distinct record id and modification instant, with a key of its own.

    Columns: ``account_key, account_id, account_name, industry, account_since``.
    Keys count the versions from 1 in order of record and time, so the same
    pages always give the same keys.
    """
    records = page_records(response_pages, "Account")
    versions = latest_by(records, ["Id", "modified_at"], page_order()[1:]).select(
        F.col("Id").alias("account_id"), F.col("Name").alias("account_name"), F.col("Industry").alias("industry"),
        F.col("modified_at").alias("account_since"),
    )
    return with_positions(versions, "account_id", "account_since", name="account_key")


def opportunity_account_star(spark: SparkSession, folder: str, database: str = DATABASE) -> DataFrame:
    """Load the account dimension with history, and opportunities that point to the account as it stood when they last changed.

    Writes tables ``dim_account`` and ``fact_opportunity`` and returns the facts
    with the attributes of the version that each points to.
    """
    pages = read_table(spark, folder, "response_pages")
    database = ensure_database(spark, database)
    dimension = swap_table(account_dimension(pages), f"{database}.dim_account")
    facts = live(current_opportunities(pages)).select("Id", "AccountId", "Amount", "modified_at")
    take = ["account_key", "account_name", "industry", "account_since"]
    tied = as_of_join(facts, dimension, ("AccountId", "account_id"), ("modified_at", "account_since"), take)
    return swap_table(tied.drop("modified_at"), f"{database}.fact_opportunity")


def opportunity_visits_while_open(spark: SparkSession, folder: str) -> DataFrame:
    """For each closed opportunity, the visits that its account received from its creation to its close day.

    Visits are numbered in order of account and time.  The number of the last
    one up to the close day, less that of the last one before the creation day,
    counts those between, so no opportunity meets the visits one by one.
    """
    opportunities = live(current_opportunities(read_table(spark, folder, "response_pages"))).where("IsClosed")
    opportunities = opportunities.select(
        "Id", "IsWon", "AccountId", F.to_date(api_instant("CreatedDate")).alias("opened"), F.col("close_date").alias("closed"),
    ).withColumn("day_before", F.date_sub("opened", 1))
    records = latest_by(page_records(read_table(spark, folder, "object_pages"), "Visit__c"), ["Id"], page_order())
    visits = live(records).select(
        F.col("Id").alias("visit_id"), F.col("Account__c").alias("visited"), api_instant("Visited_At__c").alias("last_visit"), F.col("Outcome__c").alias("last_outcome"),
    ).where("visited is not null and last_visit is not null")
    visits = with_positions(visits, "visited", "last_visit", "visit_id", name="number").withColumn("day", F.to_date("last_visit"))
    firsts = visits.groupBy("visited").agg(F.min("number").alias("first"))
    numbered = visits.join(firsts, "visited").select("visited", "day", "number", "last_visit", "last_outcome", (F.col("number") - F.col("first") + 1).alias("so_far"))

    tied = as_of_join(opportunities, numbered, ("AccountId", "visited"), ("closed", "day"), ["number", "so_far", "last_visit", "last_outcome"], "number")
    tied = tied.withColumnRenamed("number", "last_number")
    earlier = numbered.select("visited", "day", "number", F.col("so_far").alias("before"))
    tied = as_of_join(tied, earlier, ("AccountId", "visited"), ("day_before", "day"), ["before"], "number")
    between = F.coalesce(F.col("so_far"), F.lit(0)) - F.coalesce(F.col("before"), F.lit(0))
    count = F.when(F.col("opened").isNotNull() & (between > 0), between).otherwise(0)
    within = lambda name: F.when(F.col("n_visits") > 0, F.col(name)).alias(name)
    return tied.withColumn("n_visits", count.cast("long")).select("Id", "IsWon", "n_visits", within("last_visit"), within("last_outcome"))


# ----------------------------------------------------------- reference SQL (DuckDB)

OPPORTUNITY_ACCOUNT_STAR_SQL = f"""WITH {CURRENT_ACCOUNTS}, {CURRENT_OPPORTUNITIES},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY Id, modified_at ORDER BY requested_at DESC, page_id DESC) AS rn FROM account_records
),
versions AS (
    SELECT Id AS account_id, Name AS account_name, Industry AS industry, modified_at AS account_since,
           row_number() OVER (ORDER BY Id NULLS FIRST, modified_at NULLS FIRST) AS account_key
    FROM ranked WHERE rn = 1
)
SELECT o.Id, o.AccountId, o.Amount, v.account_key, v.account_name, v.industry, v.account_since
FROM live_opportunities o ASOF LEFT JOIN (SELECT * FROM versions WHERE account_since IS NOT NULL) v
  ON o.AccountId = v.account_id AND o.modified_at >= v.account_since"""
_VISIT_JSON = (
    '{"records":[{"Id":"VARCHAR","Account__c":"VARCHAR","Visited_At__c":"VARCHAR","Outcome__c":"VARCHAR",'
    '"LastModifiedDate":"VARCHAR","IsDeleted":"BOOLEAN"}]}'
)
OPPORTUNITY_VISITS_WHILE_OPEN_SQL = f"""WITH {CURRENT_OPPORTUNITIES},
{page_records_sql('visit_records', 'Visit__c', _VISIT_JSON, 'object_pages')}, {latest_records_sql('current_visits', 'visit_records')},
visits AS (SELECT *, {instant_sql('Visited_At__c')} AS visited_at FROM current_visits WHERE NOT coalesce(IsDeleted, false))
SELECT o.Id, o.IsWon, count(v.Id) AS n_visits, max(v.visited_at) AS last_visit,
       (list(v.Outcome__c ORDER BY v.visited_at DESC, v.Id DESC) FILTER (WHERE v.Id IS NOT NULL))[1] AS last_outcome
FROM live_opportunities o LEFT JOIN visits v
  ON v.Account__c = o.AccountId AND CAST(v.visited_at AS DATE) BETWEEN CAST({instant_sql('o.CreatedDate')} AS DATE) AND o.close_date
WHERE o.IsClosed GROUP BY o.Id, o.IsWon"""
