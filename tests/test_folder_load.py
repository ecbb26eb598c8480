"""Loading a whole spec folder into the warehouse."""

import json

import pytest
from specflow.sinks.tables import quote_name, swap_table
from specflow.sources.pages import is_json_object


def spec_row(name, **fields):
    keys = {"sfdc_connection": "org_alpha", "soql_query": "", "src_table": "Product_Family__c", "src_columns": ["Id"], "where": "", "limit": "", "columns_map": {}}
    return name, json.dumps(keys | {"tgt_table": name.removesuffix(".json").upper()} | fields), None


@pytest.fixture()
def folder(spark, scratch):
    """Made-up families and specs: a plain one, a query, one that can't be read and one that fails when it runs."""
    families = [("f1", "Tools", True), ("f2", None, False)]
    spark.createDataFrame(families, "Id string, Name string, IsActive__c boolean").write.parquet(f"{scratch}/product_families.parquet")

    def write(*rows):
        spark.createDataFrame(rows, "spec_file string, body string, modified_at timestamp").write.mode("overwrite").parquet(f"{scratch}/table_specs.parquet")

    write(
        spec_row("fl_plain.json", src_columns=["Name", "IsActive__c", "Id"], columns_map={"name": "FAMILY"}),
        spec_row("fl_query.json", soql_query="SELECT Id FROM Product_Family__c WHERE IsActive__c = true", src_columns=["Name"]),
        spec_row("fl_unread.json", limit="LIMIT ten"), spec_row("fl_fails.json", where="WHERE NoSuchField = 1"),
        spec_row("fl_unknown.json", sfdc_connection="nowhere"),
    )
    return scratch, write


def test_a_failed_write_leaves_the_old_table(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS swapped")
    swap_table(spark.range(3), "swapped.t")
    with pytest.raises(Exception):
        swap_table(spark.range(3).selectExpr("raise_error('made up') AS x"), "swapped.t")
    assert spark.table(quote_name("swapped.t")).count() == 3


def test_bodies_are_one_whole_json_object(spark):
    bodies = {
        '{"a": 1}': True, ' {"a": {"b": 1, "b": 2}}\n': True, '{"a": 1} {"b": 2}': False, '{"a": 1} done': False, '{"a": 1}}': False,
        '{"a": 1},{"a": 2}': False, '{}],[{}': False, "[1]": False, '{"a": 1': False, "<html>": False, "{'a': 1}": False, '{"a": NaN}': False, "": False,
    }
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    assert {r.body: r.ok for r in df.select("body", is_json_object(df.body).alias("ok")).collect()} == bodies
