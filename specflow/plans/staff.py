"""Staff file jobs: the typed staff table, line counts and data-quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specflow.session import new_work_path, read_table
from specflow.sinks.tables import ensure_database, quote_name
from specflow.sources.text import count_lines, is_good_staff_line, parse_staff

STAFF_DATABASE = "staff"
STAFF_TABLE = "H_EMPLOYEE"


def staff_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the staff files: ``file_name, line_no, value``."""
    return read_table(spark, folder, "staff_lines")


def reload_staff_table(spark: SparkSession, lines: DataFrame, table: str) -> DataFrame:
    """Create ``table`` if missing, empty it and load the typed lines by position.

    Reloading the same lines always leaves the same rows.
    """
    name = quote_name(table)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} (id INT, name STRING, age INT) USING parquet")
    spark.sql(f"TRUNCATE TABLE {name}")
    parse_staff(lines).write.insertInto(name)
    return spark.table(name)


def staff_table(spark: SparkSession) -> str:
    """Qualified name of the staff table, creating its database if needed."""
    return f"{ensure_database(spark, STAFF_DATABASE)}.{STAFF_TABLE}"


def staff_table_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Reload the staff table from all staff lines; returns the table."""
    return reload_staff_table(spark, staff_lines(spark, folder), staff_table(spark))


def staff_name_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Names of the reloaded staff table, queried in FROM-first form."""
    table = staff_table(spark)
    reload_staff_table(spark, staff_lines(spark, folder), table)
    return spark.sql(f"FROM {quote_name(table)} SELECT name")


def staff_file_line_count(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per staff file, blank and header lines included."""
    return count_lines(staff_lines(spark, folder))


def staff_bad_lines(
    spark: SparkSession, folder: str, quarantine_path: str | None = None, mode: str = "errorifexists"
) -> DataFrame:
    """Lines that are not exactly an integer id, a name and an integer age.

    They are written to a quarantine Parquet folder and returned as read back.
    """
    path = quarantine_path or new_work_path(spark, "quarantine/staff_lines")
    bad = staff_lines(spark, folder).where(~is_good_staff_line(F.col("value"))).select("file_name", "line_no", "value")
    bad.write.mode(mode).parquet(path)
    return spark.read.parquet(path)


def staff_repeated_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Staff ids that appear on two or more lines, with the files and line variants carrying them."""
    parsed = parse_staff(staff_lines(spark, folder), keep=("file_name", "value")).where(F.col("id").isNotNull())
    return (
        parsed.groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_distinct("file_name").alias("n_files"),
            F.count_distinct("value").alias("n_variants"),
        )
        .where("n_lines >= 2")
    )


# ----------------------------------------------------------- reference SQL (DuckDB)
def _integer_sql(field: str) -> str:
    return f"CASE WHEN regexp_full_match({field}, '[+-]?[0-9]+') THEN TRY_CAST({field} AS INTEGER) END"


STAFF_FIELDS_SQL = f"""SELECT file_name, line_no, value, len(string_split(value, ',')) AS n_fields,
       {_integer_sql("string_split(value, ',')[1]")} AS id,
       CASE WHEN string_split(value, ',')[2] NOT IN ('\\N', '') THEN string_split(value, ',')[2] END AS name,
       {_integer_sql("string_split(value, ',')[3]")} AS age
FROM staff_lines"""
STAFF_TABLE_RELOAD_SQL = f"SELECT id, name, age FROM ({STAFF_FIELDS_SQL}) WHERE value <> ''"
STAFF_NAME_LISTING_SQL = f"SELECT name FROM ({STAFF_FIELDS_SQL}) WHERE value <> ''"
STAFF_BAD_LINES_SQL = f"""SELECT file_name, line_no, value FROM ({STAFF_FIELDS_SQL})
WHERE NOT (n_fields = 3 AND id IS NOT NULL AND name IS NOT NULL AND age IS NOT NULL)"""
STAFF_REPEATED_IDS_SQL = f"""SELECT id, count(*) AS n_lines, count(DISTINCT file_name) AS n_files, count(DISTINCT value) AS n_variants
FROM ({STAFF_FIELDS_SQL}) WHERE value <> '' AND id IS NOT NULL GROUP BY id HAVING count(*) >= 2"""
STAFF_FILE_LINE_COUNT_SQL = "SELECT file_name, count(*) AS n_lines FROM staff_lines GROUP BY file_name"
