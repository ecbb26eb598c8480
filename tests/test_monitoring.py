"""Completeness of saved paged results, on pages built here."""

import datetime as dt
import json

from specflow.plans.monitoring import page_result_completeness


def page(n, total, done, records=1):
    return json.dumps({"totalSize": total, "done": done, "records": [{"Id": f"r{n}-{i}"} for i in range(records)]})


def test_page_result_completeness(spark, tmp_path):
    rows = [
        (1, "Account", "q-full", 1, page(1, 3, False, 2)),
        (2, "Account", "q-full", 2, page(2, 3, True, 1)),
        (3, "Account", "q-full", 2, page(2, 3, True, 1)),  # the same page saved twice
        (4, "Account", "q-gap", 1, page(1, 4, False, 2)),
        (5, "Account", "q-gap", 3, page(3, 4, True, 2)),  # page 2 never saved
        (6, "Opportunity", "q-cut", 1, '{"totalSize": 2, "done": true, "records": [{"Id"'),  # made-up truncated body
        (7, "Opportunity", "q-empty", 1, page(1, 0, True, 0)),
    ]
    frame = spark.createDataFrame(
        [(pid, "org_alpha", obj, dt.datetime(2015, 1, pid), no, loc, body) for pid, obj, loc, no, body in rows],
        "page_id bigint, connection string, object_name string, requested_at timestamp_ntz, page_no int, query_locator string, body string",
    )
    frame.write.parquet(str(tmp_path / "response_pages.parquet"))
    got = {r.query_locator: r for r in page_result_completeness(spark, str(tmp_path)).collect()}
    assert (got["q-full"].n_pages, got["q-full"].n_records, got["q-full"].complete) == (2, 3, True)
    assert (got["q-gap"].n_missing_pages, got["q-gap"].complete) == (1, False)
    assert (got["q-cut"].n_unreadable, got["q-cut"].complete) == (1, False)
    assert (got["q-empty"].n_records, got["q-empty"].total_size, got["q-empty"].complete) == (0, 0, True)
