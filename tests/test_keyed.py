"""Keys that stay with their records from run to run."""

import datetime as dt
import json

import pytest

from specflow.operators.registry import KeyedRecords

PAGES = "page_id long, object_name string, requested_at timestamp_ntz, body string"
DAYS = [dt.date(2016, 1, 1), dt.date(2016, 4, 1), dt.date(2016, 7, 1)]


def page(i, run, *records, name="Thing"):
    rows = [{"Id": key, "LastModifiedDate": f"2016-01-{day:02d}T00:00:00.000+0000", "IsDeleted": gone, "v": i} for key, day, gone in records]
    return i, name, dt.datetime(2016, run * 3 - 2, 5), json.dumps({"records": rows})


def test_only_new_records_get_keys(spark, scratch):
    store = KeyedRecords(spark, f"{scratch}/store")
    runs = [
        [page(1, 1, ("a", 1, False), ("b", 5, False)), page(2, 1, ("a", 3, False)), page(3, 1, ("a", 9, False), name="Other")],
        [page(4, 2, ("b", 4, True), ("a", 4, True), ("A", 1, False)), (5, "Thing", dt.datetime(2016, 4, 2), "{")],
        [page(6, 3, ("c", 1, False), ("b", 5, False))],
    ]
    load = lambda i: {(r.object_name, r.Id): (r.WID, r.change, r.is_deleted) for r in store.refresh(spark.createDataFrame(runs[i], PAGES), DAYS[i]).collect()}
    first, second, third = load(0), load(1), load(2)
    assert {key: row[1:] for key, row in first.items()} == {("Thing", "a"): ("new", False), ("Thing", "b"): ("new", False), ("Other", "a"): ("new", False)}
    assert {key: row[1:] for key, row in second.items()} == {("Thing", "a"): ("updated", True), ("Thing", "b"): ("unchanged", False), ("Thing", "A"): ("new", False)}
    assert {key: row[1:] for key, row in third.items()} == {("Thing", "c"): ("new", False), ("Thing", "b"): ("unchanged", False)}
    keys = {}
    for run in (first, second, third):
        for key, row in run.items():
            assert keys.setdefault(key, row[0]) == row[0] > 0
    assert len(set(keys.values())) == len(keys) == 5

    table = lambda: sorted((r.object_name, r.Id, r.WID, str(r.modified_at), r.page_id, r.is_deleted) for r in store.table().collect())
    before = table()
    assert [row[4] for row in before] == [3, 4, 4, 6, 6]
    assert load(2) == third and table() == before  # the latest run, repeated
    with pytest.raises(ValueError):
        store.refresh(spark.createDataFrame(runs[0], PAGES), DAYS[0])
