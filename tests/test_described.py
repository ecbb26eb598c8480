"""Objects loaded by their descriptions, on made-up pages and against the shared ones."""

import json
from datetime import datetime
from decimal import Decimal

from specflow.plans.described import load_described

FIELDS = "object_name string, name string, type string, length int, precision int, scale int, custom boolean, label string, nillable boolean, described_at timestamp"
PAGES = "page_id long, connection string, object_name string, requested_at timestamp, page_no int, query_locator string, body string"


def described(*fields, on=2):
    return [("Gadget", name, kind, length, precision, scale, False, "", True, datetime(2016, 1, on)) for name, kind, length, precision, scale in fields]


def page(i, *records, after=""):
    return i, "org", "Gadget", datetime(2016, 1, 1, i), 1, "q", json.dumps({"records": records}) + after


def test_values_that_do_not_fit_are_counted_and_left_out(spark):
    fields = described(("Id", "id", 3, 0, 0), ("Price", "double", 0, 4, 2), ("Live", "boolean", 0, 0, 0), ("Day", "date", 0, 0, 0),
                       ("At", "datetime", 0, 0, 0), ("Note", "string", 4, 0, 0), ("Mail", "email", 2, 0, 0))
    fields += [*fields[:1], *described(("Gone", "string", 9, 0, 0), on=1), ("Unused", *described(("Id", "id", 18, 0, 0))[0][1:])]
    at = lambda n: f"2016-01-0{n}T00:00:00.000+0000"
    records = [
        {"Id": "a", "LastModifiedDate": at(1), "Price": 1.005, "Live": True, "Day": "2016-02-29", "At": "2016-01-01T01:00:00.000+0200", "Note": "ab😀d", "Mail": "long enough"},
        {"Id": "b", "LastModifiedDate": at(1), "Price": "12.5", "Live": "true", "Day": "2015-02-29", "At": "soon", "Note": "abcde", "Mail": None, "Other": 1},
        {"Id": "c", "LastModifiedDate": at(1), "Price": 123.4, "Live": 1, "Day": "01/02/2016", "Note": 7},
        {"Id": "d", "LastModifiedDate": at(1), "Price": "1e1"},
    ]
    old = {"Id": "a", "LastModifiedDate": at(1), "Price": 9}
    pages = spark.createDataFrame([page(1, old), page(2, *records), page(3, {"Id": "z"}, after=" {}")], PAGES)
    rows = {row.name: tuple(row)[2:] for row in load_described(spark, pages, spark.createDataFrame(fields, FIELDS), "gadgets").collect() if row.object_name == "Gadget"}
    assert rows == {
        "Id": (4, 4, 0, 4), "Price": (4, 2, 2, 2), "Live": (4, 1, 2, 1), "Day": (4, 1, 2, 1), "At": (4, 1, 1, 1), "Note": (4, 1, 2, 1), "Mail": (4, 1, 0, 1),
    }
    table = {row.Id: row for row in spark.table("gadgets.Gadget").collect()}
    assert (table["a"].Price, table["b"].Price, table["a"].At) == (Decimal("1.01"), Decimal("12.50"), datetime(2015, 12, 31, 23))
    assert [row.page_id for row in spark.table("gadgets.unreadable_pages").collect()] == [3]
    assert spark.table("gadgets.Unused").count() == 0


def test_repeated_loads_of_the_shared_pages_agree(spark, sf001):
    pages, fields = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("object_pages", "object_fields"))
    first, second = ({(r.object_name, r.name): tuple(r)[2:] for r in load_described(spark, pages, fields).collect()} for _ in range(2))
    assert first == second
    assert first["Campaign", "Id"] == (0, 0, 0, 0) and first["Case", "Id"][0] > 0
    assert not {"Quote"} & {name for name, _ in first}
    assert ("Case", "Severity__c") not in first
    assert all(n_filled + n_failed <= n_records and n_distinct <= n_filled for n_records, n_filled, n_failed, n_distinct in first.values())
