"""Opportunity reports: current state, pipeline, win rates, stage history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from specflow.functions.datetimes import seconds_between
from specflow.operators.model import fit_and_score
from specflow.operators.versions import latest_by, live
from specflow.plans.sql_views import CURRENT_ACCOUNTS, CURRENT_OPPORTUNITIES, OPPORTUNITY_JSON, page_records_sql
from specflow.session import cut_lineage, read_table
from specflow.sources.objects import current_accounts, current_opportunities, page_order, page_records

OPPORTUNITY_COLUMNS = (
    "Id", "AccountId", "StageName", "Amount", "close_date", "IsClosed", "IsWon", "LeadSource", "Type", "IsDeleted", "modified_at",
)


def pages(spark: SparkSession, folder: str) -> DataFrame:
    """The saved response pages."""
    return read_table(spark, folder, "response_pages")


def latest_opportunity_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Current version of every Opportunity, deleted ones included, with close date and UTC modification instant."""
    return current_opportunities(pages(spark, folder), repeatable=True).select(*OPPORTUNITY_COLUMNS)


def live_opportunities(spark: SparkSession, folder: str) -> DataFrame:
    """Current, not deleted Opportunities."""
    return live(current_opportunities(pages(spark, folder)))


def open_by_stage_month(spark: SparkSession, folder: str) -> DataFrame:
    """Open pipeline (count and amount) by stage and expected close month."""
    open_opps = live_opportunities(spark, folder).where(F.col("IsClosed") == F.lit(False))
    return (
        open_opps.groupBy("StageName", F.trunc("close_date", "month").alias("close_month"))
        .agg(F.count(F.lit(1)).alias("n_opps"), F.coalesce(F.sum("Amount"), F.lit(0.0)).alias("amount"))
    )


def win_rate_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Closed, won and win rate of live opportunities per lead source."""
    closed = live_opportunities(spark, folder).where(F.col("IsClosed") == F.lit(True))
    return (
        closed.groupBy("LeadSource")
        .agg(
            F.count(F.lit(1)).alias("n_closed"),
            F.count(F.when(F.col("IsWon") == F.lit(True), F.lit(1))).alias("n_won"),
        )
        .withColumn("win_rate", F.col("n_won") / F.col("n_closed"))
    )


def top_by_amount(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The ``n`` largest live opportunities by amount; the record id breaks ties."""
    ranked = live_opportunities(spark, folder).where(F.col("Amount").isNotNull())
    order = (F.desc("Amount"), F.asc("Id"))
    top = ranked.select("Id", "Amount").orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "Id", "Amount")


def stage_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (Id, modification instant) versions of Opportunities with their stage."""
    records = page_records(pages(spark, folder), "Opportunity").where(F.col("modified_at").isNotNull())
    return latest_by(records, ["Id", "modified_at"], page_order()[1:]).select("Id", "modified_at", "StageName")


def stage_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Stage-to-stage moves between consecutive versions of each opportunity."""
    by_id = Window.partitionBy("Id").orderBy("modified_at")
    moves = stage_versions(spark, folder).select(
        F.lag("StageName").over(by_id).alias("from_stage"),
        F.col("StageName").alias("to_stage"),
        F.row_number().over(by_id).alias("n"),
    )
    return (
        moves.where((F.col("n") > 1) & ~F.col("from_stage").eqNullSafe(F.col("to_stage")))
        .groupBy("from_stage", "to_stage")
        .agg(F.count(F.lit(1)).alias("n_moves"))
    )


def stage_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Mean days spent in a stage, over stays that ended by moving to another stage."""
    by_id = Window.partitionBy("Id").orderBy("modified_at")
    versions = stage_versions(spark, folder).withColumn("previous", F.lag("StageName").over(by_id)).withColumn(
        "n", F.row_number().over(by_id)
    )
    starts = versions.where((F.col("n") == 1) | ~F.col("previous").eqNullSafe(F.col("StageName")))
    stays = starts.withColumn("ended_at", F.lead("modified_at").over(by_id)).where(F.col("ended_at").isNotNull())
    return stays.groupBy("StageName").agg(
        F.count(F.lit(1)).alias("n_stays"),
        F.avg(seconds_between("modified_at", "ended_at") / F.lit(86400.0)).alias("avg_days"),
    )


def canonical_industry(industry: F.Column) -> F.Column:
    """Picklist form of an industry text: trimmed, first letter capital, the rest lower case."""
    trimmed = F.nullif(F.trim(industry), F.lit(""))
    return F.concat(F.upper(F.substring(trimmed, 1, 1)), F.lower(F.substring(trimmed, 2, 1 << 30)))


def won_bookings_by_industry_month(spark: SparkSession, folder: str) -> DataFrame:
    """Won amounts per account industry and close month.

    Won deals are first summed per (account, month), so the join to account
    industries sees one row per account and month however many deals a hot
    account holds; the per-industry totals then add those partial sums.
    """
    page_frame = pages(spark, folder)
    won = live(current_opportunities(page_frame)).where(F.col("IsWon") == F.lit(True))
    per_account = won.groupBy("AccountId", F.trunc("close_date", "month").alias("close_month")).agg(
        F.count(F.lit(1)).alias("n_won"), F.sum("Amount").alias("amount")
    )
    accounts = current_accounts(page_frame).select(F.col("Id").alias("AccountId"), canonical_industry(F.col("Industry")).alias("industry"))
    return (
        per_account.join(accounts, "AccountId", "left")
        .groupBy("industry", "close_month")
        .agg(F.sum("n_won").alias("n_won"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount"))
    )


def opportunity_pipeline_as_of(spark: SparkSession, folder: str, as_of: dt.datetime = dt.datetime(2016, 1, 1)) -> DataFrame:
    """Open pipeline by stage as it stood at instant ``as_of`` (UTC), for period-end audits.

    Each opportunity counts with its latest version modified at or before
    ``as_of``; deleted or closed ones at that time are left out.
    """
    records = page_records(pages(spark, folder), "Opportunity").where(
        F.col("modified_at") <= F.lit(as_of).cast("timestamp_ntz")
    )
    then = latest_by(records, ["Id"], page_order())
    open_then = live(then).where(F.col("IsClosed") == F.lit(False))
    return open_then.groupBy("StageName").agg(
        F.count(F.lit(1)).alias("n_opps"), F.coalesce(F.sum("Amount"), F.lit(0.0)).alias("amount")
    )


def opportunity_win_model(spark: SparkSession, folder: str, cutoff: str = "2016-01-01") -> DataFrame:
    """Chance that a closed opportunity is won, learned on those closed before ``cutoff``."""
    page_frame = pages(spark, folder)
    closed = live(current_opportunities(page_frame)).where(F.col("IsClosed") == F.lit(True))
    accounts = current_accounts(page_frame).select(
        F.col("Id").alias("AccountId"),
        canonical_industry(F.col("Industry")).alias("industry"),
        "AnnualRevenue",
        "NumberOfEmployees",
    )
    # Training iterates over its input many times: materialise it once in the shared checkpoint folder.
    rows = cut_lineage(closed.join(accounts, "AccountId", "left").withColumn("label", F.col("IsWon").cast("double")))
    day = F.lit(cutoff).cast("date")
    train = rows.where((F.col("close_date") < day) & F.col("label").isNotNull())
    score = rows.where(F.col("close_date") >= day)
    return fit_and_score(train, score)


# ----------------------------------------------------------- reference SQL (DuckDB)

LATEST_OPPORTUNITY_VERSIONS_SQL = f"""WITH {CURRENT_OPPORTUNITIES}
SELECT Id, AccountId, StageName, Amount, TRY_CAST(CloseDate AS DATE) AS close_date, IsClosed, IsWon, LeadSource, Type,
       IsDeleted, modified_at
FROM current_opportunities"""
OPEN_BY_STAGE_MONTH_SQL = f"""WITH {CURRENT_OPPORTUNITIES}
SELECT StageName, CAST(date_trunc('month', close_date) AS DATE) AS close_month, count(*) AS n_opps,
       coalesce(sum(Amount), 0.0) AS amount
FROM live_opportunities WHERE IsClosed = false GROUP BY 1, 2"""
WIN_RATE_BY_SOURCE_SQL = f"""WITH {CURRENT_OPPORTUNITIES}
SELECT LeadSource, count(*) AS n_closed, count(*) FILTER (WHERE IsWon) AS n_won,
       (count(*) FILTER (WHERE IsWon)) / count(*) AS win_rate
FROM live_opportunities WHERE IsClosed = true GROUP BY LeadSource"""
TOP_BY_AMOUNT_SQL = f"""WITH {CURRENT_OPPORTUNITIES}
SELECT CAST(row_number() OVER (ORDER BY Amount DESC, Id) AS INT) AS rank, Id, Amount
FROM live_opportunities WHERE Amount IS NOT NULL ORDER BY rank LIMIT 20"""
_STAGE_VERSIONS_SQL = """stage_versions AS (
    SELECT Id, modified_at, StageName FROM (
        SELECT *, row_number() OVER (
            PARTITION BY Id, modified_at ORDER BY requested_at DESC NULLS LAST, page_id DESC NULLS LAST
        ) AS rn FROM opportunity_records WHERE modified_at IS NOT NULL
    ) WHERE rn = 1
),
ordered AS (
    SELECT *, lag(StageName) OVER (PARTITION BY Id ORDER BY modified_at) AS previous,
           row_number() OVER (PARTITION BY Id ORDER BY modified_at) AS n
    FROM stage_versions
)"""
STAGE_TRANSITIONS_SQL = f"""WITH {CURRENT_OPPORTUNITIES}, {_STAGE_VERSIONS_SQL}
SELECT previous AS from_stage, StageName AS to_stage, count(*) AS n_moves
FROM ordered WHERE n > 1 AND previous IS DISTINCT FROM StageName GROUP BY 1, 2"""
STAGE_DURATIONS_SQL = f"""WITH {CURRENT_OPPORTUNITIES}, {_STAGE_VERSIONS_SQL},
starts AS (SELECT * FROM ordered WHERE n = 1 OR previous IS DISTINCT FROM StageName),
stays AS (SELECT StageName, modified_at, lead(modified_at) OVER (PARTITION BY Id ORDER BY modified_at) AS ended_at FROM starts)
SELECT StageName, count(*) AS n_stays, avg(epoch(ended_at) - epoch(modified_at)) / 86400.0 AS avg_days
FROM stays WHERE ended_at IS NOT NULL GROUP BY StageName"""
WON_BOOKINGS_BY_INDUSTRY_MONTH_SQL = f"""WITH {CURRENT_OPPORTUNITIES}, {CURRENT_ACCOUNTS},
industries AS (
    SELECT Id AS AccountId, upper(substr(nullif(trim(Industry), ''), 1, 1)) || lower(substr(nullif(trim(Industry), ''), 2)) AS industry
    FROM current_accounts
)
SELECT i.industry, CAST(date_trunc('month', o.close_date) AS DATE) AS close_month, count(*) AS n_won,
       coalesce(sum(o.Amount), 0.0) AS amount
FROM live_opportunities o LEFT JOIN industries i ON i.AccountId = o.AccountId
WHERE o.IsWon = true GROUP BY 1, 2"""
OPPORTUNITY_PIPELINE_AS_OF_SQL = f"""WITH {page_records_sql('opportunity_records', 'Opportunity', OPPORTUNITY_JSON)},
as_of_versions AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY Id ORDER BY modified_at DESC NULLS LAST, requested_at DESC NULLS LAST, page_id DESC NULLS LAST
        ) AS rn FROM opportunity_records WHERE modified_at <= TIMESTAMP '2016-01-01 00:00:00'
    ) WHERE rn = 1
)
SELECT StageName, count(*) AS n_opps, coalesce(sum(Amount), 0.0) AS amount
FROM as_of_versions WHERE NOT coalesce(IsDeleted, false) AND IsClosed = false GROUP BY StageName"""
