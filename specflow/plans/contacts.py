"""Current-state reports over Contact deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from specflow.functions.text import normalize_email, normalize_phone, null_safe_length, prefix_text
from specflow.operators.graph import connected_components
from specflow.operators.versions import live
from specflow.plans.sql_views import CURRENT_CONTACTS
from specflow.session import read_table
from specflow.sources.objects import current_contacts


def contacts(spark: SparkSession, folder: str) -> DataFrame:
    """The delivered Contact rows."""
    return read_table(spark, folder, "contact_records")


def live_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Current, not deleted Contacts."""
    return live(current_contacts(contacts(spark, folder)))


def latest_contact_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Current version of every Contact, deleted ones included."""
    return current_contacts(contacts(spark, folder), repeatable=True)


def account_contact_counts(live_contact_rows: DataFrame) -> DataFrame:
    """``AccountId, n_contacts`` over live contacts with an account reference.

    A partial aggregation runs before the shuffle, so a hot account costs one
    pre-aggregated row per task instead of all of its contacts.
    """
    return (
        live_contact_rows.where(F.col("AccountId").isNotNull())
        .groupBy("AccountId")
        .agg(F.count(F.lit(1)).alias("n_contacts"))
    )


def contacts_per_account(spark: SparkSession, folder: str) -> DataFrame:
    """Live contacts per referenced account, missing accounts included."""
    return account_contact_counts(live_contacts(spark, folder))


def top_accounts_by_contacts(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` accounts with most live contacts; ties broken by account id."""
    top = account_contact_counts(live_contacts(spark, folder)).orderBy(F.desc("n_contacts"), F.asc("AccountId")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("n_contacts"), F.asc("AccountId")))
    return top.select(rank.cast("int").alias("rank"), "AccountId", "n_contacts")


def null_safe_assistant_length(spark: SparkSession, folder: str) -> DataFrame:
    """Characters of each current Contact's AssistantName, null counting as zero."""
    contacts = current_contacts(read_table(spark, folder, "contact_records"))
    return contacts.select("Id", null_safe_length("AssistantName").alias("assistant_len"))


def prefixed_account_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Each current Contact's AccountId behind the constant prefix; null stays null."""
    contacts = current_contacts(read_table(spark, folder, "contact_records"))
    return contacts.select("Id", prefix_text("AccountId").alias("tagged"))


def contact_email_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Mailboxes held by two or more live contacts, with the sorted contact ids."""
    keyed = live_contacts(spark, folder).select("Id", normalize_email("Email").alias("email")).where("email IS NOT NULL")
    return (
        keyed.groupBy("email")
        .agg(F.count(F.lit(1)).alias("n_contacts"), F.array_sort(F.collect_list("Id")).alias("ids"))
        .where("n_contacts >= 2")
    )


def contact_entity_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of live contacts that share a normalised mailbox or phone number."""
    people = live_contacts(spark, folder).select(
        "Id",
        normalize_email("Email").alias("email"),
        normalize_phone("Phone").alias("phone"),
    )
    links = people.select("Id", F.concat(F.lit("e:"), "email").alias("key")).unionByName(
        people.select("Id", F.concat(F.lit("p:"), "phone").alias("key"))
    )
    clusters = connected_components(people.select("Id"), links)
    return clusters.select("Id", F.col("component").alias("cluster_id"), F.col("component_size").alias("cluster_size"))


def approx_distinct_emails(spark: SparkSession, folder: str, relative_error: float = 0.005) -> DataFrame:
    """Estimated distinct normalised mailboxes over all deliveries (HyperLogLog++)."""
    keys = contacts(spark, folder).select(normalize_email("Email").alias("email"))
    return keys.agg(F.approx_count_distinct("email", rsd=relative_error).cast("double").alias("n_emails"))


# Percentiles reported for contact scores.
SCORE_QUANTILES = (0.5, 0.9, 0.99)


def approx_score_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate score percentiles (Greenwald-Khanna summaries merged across tasks)."""
    scores = live_contacts(spark, folder).where(F.col("Score__c").isNotNull())
    levels = F.array(*[F.lit(q) for q in SCORE_QUANTILES])
    estimated = scores.agg(F.percentile_approx("Score__c", levels, accuracy).alias("scores"))
    return estimated.select(F.posexplode("scores").alias("i", "score")).select(
        F.element_at(levels, F.col("i") + 1).alias("q"), "score"
    )


def approx_heavy_accounts(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Accounts receiving at least ``share`` of all deliveries that carry an account.

    Per-account counts are combined map-side before the shuffle, so the
    shuffle carries one row per account per task; the reported counts are
    exact, which is within any error bound of an estimate.
    """
    rows = contacts(spark, folder).where(F.col("AccountId").isNotNull()).select("AccountId")
    counts = rows.groupBy("AccountId").agg(F.count(F.lit(1)).alias("n_rows"))
    total = rows.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("n_rows") >= F.lit(share) * total).select(
        "AccountId", F.col("n_rows").cast("double").alias("n_rows")
    )


# ----------------------------------------------------------- reference SQL (DuckDB)

CONTACT_FIELDS_SQL = (
    "Id, AccountId, FirstName, LastName, Name, AssistantName, Email, Phone, Title, LeadSource, Level__c, Score__c, "
    "Birthdate, Description, MailingAddress, CreatedDate, LastModifiedDate, IsDeleted"
)
NORMALIZED_EMAIL_SQL = r"nullif(lower(regexp_replace(Email, '^\s+|\s+$', '', 'g')), '')"

LATEST_CONTACT_VERSIONS_SQL = f"WITH {CURRENT_CONTACTS} SELECT {CONTACT_FIELDS_SQL}, modified_at FROM current_contacts"
CONTACTS_PER_ACCOUNT_SQL = f"""WITH {CURRENT_CONTACTS}
SELECT AccountId, count(*) AS n_contacts FROM live_contacts WHERE AccountId IS NOT NULL GROUP BY AccountId"""
TOP_ACCOUNTS_BY_CONTACTS_SQL = f"""WITH {CURRENT_CONTACTS},
counts AS (SELECT AccountId, count(*) AS n_contacts FROM live_contacts WHERE AccountId IS NOT NULL GROUP BY AccountId)
SELECT CAST(row_number() OVER (ORDER BY n_contacts DESC, AccountId) AS INT) AS rank, AccountId, n_contacts
FROM counts ORDER BY rank LIMIT 10"""
NULL_SAFE_ASSISTANT_LENGTH_SQL = f"""WITH {CURRENT_CONTACTS}
SELECT Id, CAST(coalesce(length(AssistantName), 0) AS INT) AS assistant_len FROM current_contacts"""
PREFIXED_ACCOUNT_IDS_SQL = f"WITH {CURRENT_CONTACTS} SELECT Id, 'ADD_SOMETHING' || AccountId AS tagged FROM current_contacts"
CONTACT_EMAIL_DUPLICATES_SQL = f"""WITH {CURRENT_CONTACTS},
keyed AS (SELECT Id, {NORMALIZED_EMAIL_SQL} AS email FROM live_contacts)
SELECT email, count(*) AS n_contacts, list_sort(list(Id)) AS ids FROM keyed WHERE email IS NOT NULL
GROUP BY email HAVING count(*) >= 2"""
