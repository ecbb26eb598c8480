"""Sinks read back exactly what they wrote; pages quarantine what they cannot read."""

import json

from pyspark.sql import functions as F
from specflow.sinks.tables import ensure_database, replace_table
from specflow.sources import pages as P
from specflow.sources.text import read_lines

# Made-up contact values for the test, chosen to stress delimited text.
TRICKY = [
    ("1", "Ada Reyes", "", "  padded@x ", "1 Main St"),
    ("2", "Zoë, Jr.", None, 'say "hi"', "12 Elm\nApt 4"),
    ("3", "", "None", None, None),
    ("4", "株式会社", "\\N", ",", " "),
]
SCHEMA = "Id string, Name string, AssistantName string, Email string, street string"


def test_table_replace_is_idempotent(spark):
    db = ensure_database(spark, "sink_case")
    df = spark.createDataFrame([(1, "a")], "k int, v string")
    replace_table(df, f"{db}.t")
    again = replace_table(df.withColumn("extra", F.lit(1)), f"{db}.t")
    assert again.columns == ["k", "v", "extra"] and again.count() == 1


def test_pages_quarantine_and_positions(spark):
    record = {"attributes": {"type": "Account"}, "Id": "001A", "Name": "Acme", "tribute": "kept out of the layout"}
    bodies = [
        (1, json.dumps({"totalSize": 2, "done": True, "records": [record, dict(record, Id="001B", Name=None)]})),
        (2, json.dumps({"totalSize": 0, "done": True, "records": []})),
        (3, '{"totalSize": 1, "done": true, "records": [{"Id": "001C"'),  # made-up truncated body
        (4, json.dumps({"totalSize": 2, "done": True, "records": [record, dict(record, Id="001B", Name=None)]})),
    ]
    pages = spark.createDataFrame([(i, "Account", b) for i, b in bodies], "page_id bigint, object_name string, body string")
    parsed = P.object_pages(pages, "Account")
    rows = sorted((r.page_id, r.position, r.Id, r.Name) for r in P.records(parsed).collect())
    assert rows == [(1, 0, "001A", "Acme"), (1, 1, "001B", None), (4, 0, "001A", "Acme"), (4, 1, "001B", None)]
    assert "attributes" not in P.records(parsed).columns
    assert [(r.page_id,) for r in P.unreadable(parsed).collect()] == [(3,)]


def test_lines_keep_their_numbers_across_splits(spark, scratch):
    texts = {"long.csv": [f"line {i} " + "x" * (i % 40) for i in range(900)], "short.csv": ["", "a\rb", "", "é"], "empty.csv": []}
    for name, lines in texts.items():
        with open(f"{scratch}/{name}", "w", newline="") as file:
            file.write("".join(line + "\n" for line in lines))
    setting = "spark.sql.files.maxPartitionBytes"
    spark.conf.set(setting, "1000")
    try:
        lines = read_lines(spark, scratch)
        assert lines.rdd.getNumPartitions() > 10
        found = {}
        for row in lines.collect():
            found.setdefault(row.file_name, {})[row.line_no] = row.value
    finally:
        spark.conf.unset(setting)
    assert found == {name: dict(enumerate(own, 1)) for name, own in texts.items() if own}
