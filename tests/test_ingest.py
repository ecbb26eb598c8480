"""Spec parsing, extraction order, renames, stringify and surrogate keys."""

import json

import pytest
from pyspark.sql import functions as F
from specflow.sources.specs import  spark_predicate, spark_query


def spec_table(spark, specs: dict):
    rows = [(name, body if isinstance(body, str) else json.dumps(body)) for name, body in specs.items()]
    return spark.createDataFrame(rows, "spec_file string, body string").withColumn("modified_at", F.current_timestamp())


CONTACT_SPEC = {
    "sfdc_connection": "org_alpha", "soql_query": "", "src_table": "Contact",
    "src_columns": ["Title", "Name", "IsDeleted"], "where": "WHERE Level__c = 'A' AND Email != null", "limit": "LIMIT 2",
    "tgt_table": "T_CONTACT", "columns_map": {"Title": "JOB_TITLE", "Name": "PERSON", "Missing": "X"},
}


def contacts(spark):
    return spark.createDataFrame(
        [("A1", "Ada", False, "A", "a@x"), (None, "Zoë, Jr.", True, "A", "b@x"), ("A3", "Cy", False, "B", "c@x"),
         ("A4", "Di", False, "A", None), ("A5", "Ed", False, "A", "e@x")],
        "Title string, Name string, IsDeleted boolean, Level__c string, Email string",
    )


def test_predicate_rewrites_null_comparisons():
    assert spark_predicate("WHERE IsDeleted = false AND Email != null") == "IsDeleted = false AND Email IS NOT NULL"
    assert spark_predicate("where X = NULL or Y <> null") == "X IS NULL or Y IS NOT NULL"
    assert spark_predicate("") is None and spark_predicate(None) is None
    assert spark_predicate("WHERE Score >= null") == "Score >= null"


def test_query_text_binds_its_object():
    text, obj = spark_query("select Title, Name from Contact where Email = null")
    assert obj == "Contact" and text == "select Title, Name from {source} where Email IS NULL"


SPECS = {
    "good.json": CONTACT_SPEC,
    "bad.json": '{"sfdc_connection": "org_alpha", "serialize": "hive,\n}',
    "gamma.json": dict(CONTACT_SPEC, sfdc_connection="org_gamma", tgt_table="G"),
    "nosource.json": dict(CONTACT_SPEC, src_table="", tgt_table="N"),
    "invoice.json": dict(CONTACT_SPEC, src_table="Invoice__c", tgt_table="I"),
    "clash.json": dict(CONTACT_SPEC, src_columns=["FirstName", "LastName"], columns_map={"FirstName": "P", "LastName": "p"},
                       tgt_table="C"),
    "swap.json": dict(CONTACT_SPEC, src_columns=["FirstName", "LastName"],
                      columns_map={"FirstName": "LastName", "LastName": "FirstName"}, tgt_table="S"),
    "dup_a.json": dict(CONTACT_SPEC, tgt_table="DUP"),
    "dup_b.json": dict(CONTACT_SPEC, tgt_table="dup"),
    "notes.txt": "not a spec",
    "UPPER.JSON": CONTACT_SPEC,
}
