"""Plain text files as lines, and comma-separated staff lines as typed rows.

A staff file holds ``id,name,age`` lines without a header.  Parsing follows
the delimited-table rules of the original loader: split at every comma
(quotes are ordinary characters), missing fields are null, fields past the
third are ignored, ``\\N`` and empty fields are null, and an id or age is
null unless it is exactly an optionally signed decimal integer in int range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
NULL_TEXT = "\\N"

STAFF_SCHEMA = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("age", T.IntegerType()),
])


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``file_name, line_no, value`` for every line of the text files under ``path``.

    Large files are read in splits by many tasks.  A line's number is the number
    of lines in the splits of its file before its own, plus its place there, so
    only one count per split is gathered.  Lines end at line feeds; a final one
    does not start another line, and an empty file has none.
    """
    split = ["file", "start"]
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("row"), "value",
    )
    counts = lines.groupBy(*split).agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("first"))
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*split, (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1).alias("offset"))
    return lines.join(F.broadcast(offsets), split).select(
        F.regexp_extract("file", r"([^/]+)$", 1).alias("file_name"), (F.col("row") + F.col("offset")).alias("line_no"), "value"
    )


def count_lines(lines: DataFrame) -> DataFrame:
    """``file_name, n_lines``: every line counted, blank and repeated ones included."""
    return lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_lines"))


def _field(fields: Column, i: int) -> Column:
    return F.get(fields, i)


def _integer(text: Column) -> Column:
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def _text(text: Column) -> Column:
    return F.when(~text.isin(NULL_TEXT, ""), text)


def parse_staff(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed ``id, name, age`` rows of every non-empty line (``keep`` columns first)."""
    fields = F.split(F.col("value"), ",", -1)
    return lines.where(F.col("value") != "").select(
        *keep,
        _integer(_field(fields, 0)).alias("id"),
        _text(_field(fields, 1)).alias("name"),
        _integer(_field(fields, 2)).alias("age"),
    )


def is_good_staff_line(value: Column) -> Column:
    """True for exactly three fields: integer id, a name that is not empty or \\N, integer age."""
    fields = F.split(value, ",", -1)
    return (
        (F.size(fields) == 3)
        & _integer(_field(fields, 0)).isNotNull()
        & _text(_field(fields, 1)).isNotNull()
        & _integer(_field(fields, 2)).isNotNull()
    )


def read_staff_files(spark: SparkSession, path: str) -> DataFrame:
    """Typed ``file_name, line_no, id, name, age`` rows of the staff files under ``path``."""
    return parse_staff(read_lines(spark, path), keep=("file_name", "line_no"))
