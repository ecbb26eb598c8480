"""Table specs: the JSON documents that describe one extract each.

A spec names a connection, either a free-form query or an object with a
column list, a raw ``WHERE`` clause and a raw ``LIMIT`` clause, a target
table and a rename map.  The spec folder is parsed by Spark
(``parse_spec_table``) so that validation and reporting run as ordinary
DataFrame jobs; the few parsed specs are then collected as ``TableSpec``
values to plan one extract job per spec.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from specflow.functions.datetimes import api_instant

CORRUPT_COLUMN = "_corrupt_record"
SPEC_SUFFIX = ".json"

SPEC_SCHEMA = T.StructType([
    T.StructField("namespace", T.StringType()),
    T.StructField("sfdc_connection", T.StringType()),
    T.StructField("file_connection", T.StringType()),
    T.StructField("soql_query", T.StringType()),
    T.StructField("src_table", T.StringType()),
    T.StructField("src_columns", T.ArrayType(T.StringType())),
    T.StructField("where", T.StringType()),
    T.StructField("limit", T.StringType()),
    T.StructField("tgt_table", T.StringType()),
    T.StructField("columns_map", T.MapType(T.StringType(), T.StringType())),
    T.StructField("actionID", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("serialize", T.StringType()),
    T.StructField(CORRUPT_COLUMN, T.StringType()),
])

# Object named by a query: the identifier after FROM (keyword in any case).
QUERY_OBJECT_PATTERN = r"(?i)\bfrom\s+([A-Za-z_][A-Za-z0-9_]*)"
# Select list of a query: the text between SELECT and FROM.
QUERY_COLUMNS_PATTERN = r"(?is)^\s*select\s+(.*?)\s+from\s"
WHERE_KEYWORD_PATTERN = r"(?is)^\s*where\s+"
# Raw limit clause: an ordering, a row cap and rows to skip, each optional.
LIMIT_PATTERN = r"(?is)^\s*(?:order\s+by\s+(.+?)\s*)??(?:\blimit\s+(\d+)\s*)?(?:\boffset\s+(\d+)\s*)?$"
SORT_PATTERN = r"(?i)^([\w.]+)(?:\s+(asc|desc))?(?:\s+nulls\s+(first|last))?$"
# An unquoted date or datetime, with the field it is compared to where there is one.
INSTANT_PATTERN = re.compile(
    r"(?:([A-Za-z_][\w.]*)(\s*(?:<=|>=|!=|<>|=|<|>)\s*))?(?<![\w.:+-])"
    r"(\d{4}-\d{2}-\d{2})(T\d{2}:\d{2}:\d{2}(?:\.\d+)?(?:Z|[+-]\d{2}:?\d{2}))?(?![\w:-])"
)


def _blank_to_null(c: Column) -> Column:
    return F.when(F.trim(c) != "", c)


def final_names(columns: Column, rename: Column) -> Column:
    """Names after renaming all columns at once; map keys match case-insensitively."""
    def renamed(name: Column) -> Column:
        hits = F.filter(F.map_entries(rename), lambda e: F.lower(e["key"]) == F.lower(name))
        return F.coalesce(F.try_element_at(hits, F.lit(1))["value"], name)

    return F.transform(F.coalesce(columns, F.array().cast("array<string>")), renamed)


def parse_spec_table(table_specs: DataFrame) -> DataFrame:
    """One row per spec file with its parsed fields and derived plan facts.

    Columns: spec_file, is_spec (name ends in .json), valid (body parses),
    connection, query, src_table, object_name, source_columns, where_clause,
    limit_rows, offset_rows, ordering, target, columns_map, final_columns.
    """
    options = {"columnNameOfCorruptRecord": CORRUPT_COLUMN, "mode": "PERMISSIVE"}
    parsed = table_specs.select(
        "spec_file", "modified_at", F.from_json("body", SPEC_SCHEMA, options).alias("s")
    )
    s = F.col("s")
    valid = s.isNotNull() & s[CORRUPT_COLUMN].isNull()
    query = _blank_to_null(s["soql_query"])
    query_object = F.nullif(F.regexp_extract(query, QUERY_OBJECT_PATTERN, 1), F.lit(""))
    query_columns = F.transform(
        F.split(F.regexp_extract(query, QUERY_COLUMNS_PATTERN, 1), ","), lambda c: F.trim(c)
    )
    source_columns = F.when(query.isNotNull(), query_columns).otherwise(s["src_columns"])
    rename = F.coalesce(s["columns_map"], F.create_map().cast("map<string,string>"))
    limit_part = lambda group: F.nullif(F.regexp_extract(s["limit"], LIMIT_PATTERN, group), F.lit(""))
    return parsed.select(
        "spec_file",
        "modified_at",
        F.col("spec_file").endswith(SPEC_SUFFIX).alias("is_spec"),
        valid.alias("valid"),
        F.when(valid, s["sfdc_connection"]).alias("connection"),
        F.when(valid, query).alias("query"),
        F.when(valid, _blank_to_null(s["src_table"])).alias("src_table"),
        F.when(valid, F.coalesce(query_object, _blank_to_null(s["src_table"]))).alias("object_name"),
        F.when(valid, source_columns).alias("source_columns"),
        F.when(valid, _blank_to_null(s["where"])).alias("where_clause"),
        F.when(valid, _blank_to_null(s["limit"])).alias("limit_clause"),
        F.when(valid, limit_part(2).try_cast("int")).alias("limit_rows"),
        F.when(valid, limit_part(3).try_cast("int")).alias("offset_rows"),
        F.when(valid, limit_part(1)).alias("ordering"),
        F.when(valid, s["tgt_table"]).alias("target"),
        F.when(valid, rename).alias("columns_map"),
        F.when(valid, final_names(source_columns, rename)).alias("final_columns"),
    )


@dataclass(frozen=True)
class TableSpec:
    """Arguments of one extract job."""

    spec_file: str
    target: str
    connection: str | None = None
    query: str | None = None
    object_name: str | None = None
    columns: tuple[str, ...] = ()
    where: str | None = None
    limit: int | None = None
    rename: tuple[tuple[str, str], ...] = ()
    order_by: tuple[str, ...] = field(default=())
    offset: int | None = None

    @property
    def rename_map(self) -> dict[str, str]:
        return dict(self.rename)


def spec_from_row(row) -> TableSpec:
    """A TableSpec from a row of ``parse_spec_table``."""
    rename = row["columns_map"] or {}
    clause = (row["limit_clause"] or "").lower()
    read = {"limit": row["limit_rows"], "offset": row["offset_rows"], "order by": row["ordering"]}
    unread = [word for word in ("limit", "offset") if word in clause and read[word] is None]
    if clause and row["query"] is None and (unread or all(value is None for value in read.values())):
        raise ValueError(f"spec {row['spec_file']!r} has a limit clause that can't be read: {row['limit_clause']!r}")
    return TableSpec(
        spec_file=row["spec_file"],
        target=row["target"],
        connection=row["connection"],
        query=row["query"],
        object_name=row["object_name"],
        columns=tuple(row["source_columns"] or ()) if row["query"] is None else (),
        where=row["where_clause"],
        limit=row["limit_rows"],
        rename=tuple(rename.items()),
        order_by=tuple(part.strip() for part in (row["ordering"] or "").split(",") if part.strip()),
        offset=row["offset_rows"],
    )


def load_spec(table_specs: DataFrame, spec_file: str) -> TableSpec:
    """Parse and return one spec; raises ValueError if it is missing or not valid JSON."""
    rows = parse_spec_table(table_specs.where(F.col("spec_file") == spec_file)).collect()
    if not rows or not rows[0]["valid"]:
        raise ValueError(f"spec {spec_file!r} is missing or not valid JSON")
    return spec_from_row(rows[0])


# ----------------------------------------------------------- query text rewriting
def spark_predicate(where: str | None) -> str | None:
    """Spark SQL predicate for a raw ``WHERE`` clause of the source's query language.

    The keyword is removed, comparisons with ``null`` become nullness tests, as
    the source means them, and unquoted dates and datetimes become typed
    literals.  An empty clause gives None.
    """
    text = re.sub(WHERE_KEYWORD_PATTERN, "", where or "").strip()
    if not text:
        return None
    return _spark_text(text)


def _read_ordering(text: str) -> tuple[str, Callable[[Column], Column]]:
    """Field of one part of an ordering, and what gives a column the direction it asks for."""
    match = re.match(SORT_PATTERN, text.strip())
    if match is None:
        raise ValueError(f"ordering can't be read: {text!r}")
    name, direction, nulls = match.groups()
    way = "desc" if (direction or "").lower() == "desc" else "asc"
    return name, lambda c: getattr(c, f"{way}_nulls_{(nulls or 'first').lower()}")()


def sort_keys(df: DataFrame, parts: Sequence[str]) -> list[Column]:
    """Sort columns for the parts of an ordering; nulls come first unless it says otherwise, as in the source.

    Datetimes held as text sort by their instant, whatever their offset.
    """
    keys = []
    for part in parts:
        name, directed = _read_ordering(part)
        if isinstance(df.select(name).schema[0].dataType, T.StringType):
            instant = api_instant(name)
            keys += [directed(instant), directed(F.when(instant.isNull(), F.col(name)))]
        else:
            keys.append(directed(F.col(name)))
    return keys


def _typed_instant(match: re.Match) -> str:
    """A date or datetime as a typed literal, and the text field beside it as the same type."""
    name, comparison, day, time = match.groups()
    kind = "TIMESTAMP" if time else "DATE"
    field_text = f"try_cast({name} AS {kind}){comparison}" if name else ""
    return f"{field_text}{kind} '{day}{time or ''}'"


def _spark_text(text: str) -> str:
    """Null comparisons and unquoted dates in Spark's terms; quoted text stays as it is."""
    parts = re.split(r"('(?:[^'\\]|\\.)*')", text)
    for i in range(0, len(parts), 2):
        part = re.sub(r"(?i)\s*(?:!=|<>)\s*null\b", " IS NOT NULL", parts[i])
        part = re.sub(r"(?i)(?<![<>!=])\s*=\s*null\b", " IS NULL", part)
        parts[i] = INSTANT_PATTERN.sub(_typed_instant, part)
    return "".join(parts)


def spark_query(query: str, placeholder: str = "source") -> tuple[str, str]:
    """Rewrite a source query for ``spark.sql``: its object becomes ``{placeholder}``.

    Returns (query text, object name).
    """
    match = re.search(QUERY_OBJECT_PATTERN, query)
    if match is None:
        raise ValueError(f"query names no object: {query!r}")
    escaped = query.replace("{", "{{").replace("}", "}}")
    match = re.search(QUERY_OBJECT_PATTERN, escaped)
    text = escaped[: match.start(1)] + "{" + placeholder + "}" + escaped[match.end(1):]
    return _spark_text(text), match.group(1)


def query_parts(query: str) -> tuple[tuple[str, ...], str, str | None]:
    """Columns, object and raw predicate of a query that selects records of one object.

    Raises ValueError for a query with other clauses, which can't be answered range by range.
    """
    match = re.match(r"(?is)^\s*select\s+(.+?)\s+from\s+(\w+)\s*(?:where\s+(.+?))?\s*$", query)
    unquoted = re.sub(r"'(?:[^'\\]|\\.)*'", "''", query)
    if match is None or re.search(r"(?i)\b(group\s+by|order\s+by|having|limit|offset)\b", unquoted):
        raise ValueError(f"query is not a plain selection of records: {query!r}")
    columns, object_name, predicate = match.groups()
    return tuple(c.strip() for c in columns.split(",")), object_name, predicate


def rename_targets(columns: list[str], rename: Mapping[str, str]) -> list[str]:
    """Names of ``columns`` after renaming all at once (keys match case-insensitively)."""
    lowered: dict[str, str] = {}
    for key, value in rename.items():
        lowered.setdefault(key.lower(), value)
    return [lowered.get(c.lower(), c) for c in columns]
