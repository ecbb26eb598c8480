"""Inputs that must neither vanish nor pass unnoticed; all rows here are made up."""

import json

import pytest
from specflow.sources import pages as P
from specflow.sources.specs import load_spec, spark_predicate
from specflow.sources.text import parse_staff


def test_a_misfit_value_keeps_its_page(spark):
    page = lambda *records: json.dumps({"totalSize": len(records), "done": True, "records": list(records)})
    bodies = [
        page({"Id": "a", "NumberOfEmployees": 7.5, "Name": "A"}, {"Id": "b", "AnnualRevenue": "many", "Name": "B"}),
        page({"Id": "c"})[:-3], page({"Id": "d"}) + " and more", page({"Id": "e"}) + "\n", "<html>", "[]",
    ]
    rows = spark.createDataFrame(list(enumerate(bodies)), "page_id long, body string")
    parsed = P.parse_bodies(rows, P.ACCOUNT_RECORD)
    found = {r.Id: (r.Name, r.NumberOfEmployees, r.AnnualRevenue) for r in P.records(parsed).collect()}
    assert found == {"a": ("A", None, None), "b": ("B", None, None), "e": (None, None, None)}
    assert {r.page_id for r in P.unreadable(parsed).collect()} == {1, 2, 4, 5}


def spec_with(spark, **fields):
    body = json.dumps({"sfdc_connection": "c", "src_table": "Contact", "src_columns": ["Id"], "tgt_table": "t", **fields})
    return load_spec(spark.createDataFrame([("a.json", body, None)], "spec_file string, body string, modified_at timestamp"), "a.json")


@pytest.mark.parametrize("clause", ["LIMIT ten", "10", "LIMIT 99999999999 OFFSET 5", "OFFSET 5 LIMIT 10"])
def test_unreadable_limit_is_an_error(spark, clause):
    with pytest.raises(ValueError, match="limit clause"):
        spec_with(spark, limit=clause)


def test_quoted_text_is_not_rewritten():
    assert spark_predicate("WHERE Name = 'a = null b' AND Title != null") == "Name = 'a = null b' AND Title IS NOT NULL"


def test_line_break_after_a_number_is_no_integer(spark):
    rows = parse_staff(spark.createDataFrame([("1,x,30\r",), ("2,y,31\n",), ("3,z,32",)], "value string")).collect()
    assert {(r.id, r.age) for r in rows} == {(1, None), (2, None), (3, 32)}
