"""Merging versions: order independence, idempotence, tombstones, snapshots."""

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from specflow.operators.history import changes_between, snapshot, validity_intervals
from specflow.operators.state import ContactStateTable
from specflow.plans.history import batch_delivery_stats, contact_field_history

COLUMNS = "Id string, AccountId string, Name string, Email string, Phone string, Score__c double, IsDeleted boolean, " \
          "modified_at timestamp_ntz, batch_id bigint, fetched_at timestamp_ntz"


def t(day: int) -> dt.datetime:
    return dt.datetime(2015, 1, day)


ROWS = [
    ("c1", "A", "v1", None, None, 1.0, False, t(1), 1, t(1)),
    ("c1", "A", "v2", None, None, 2.0, False, t(3), 3, t(3)),
    ("c1", "A", "v0-late", None, None, 0.5, False, t(2), 5, t(5)),  # older version arriving late
    ("c2", "B", "x", None, None, None, False, t(1), 2, t(2)),
    ("c2", "B", "x", None, None, None, True, t(4), 4, t(4)),  # deleted
    ("c2", "B", "x-late", None, None, None, False, t(2), 6, t(6)),  # must not resurrect c2
    ("c3", None, "y", None, None, None, False, t(2), 2, t(2)),
    ("c3", None, "y", None, None, None, False, t(2), 2, t(2)),  # exact repeat
]


def test_merge_is_order_independent_and_idempotent(spark):
    expected = {("c1", "v2"), ("c3", "y")}
    batches = sorted({r[8] for r in ROWS})
    for i, order in enumerate(itertools.islice(itertools.permutations(batches), 0, 720, 97)):
        store = ContactStateTable(spark, f"merge_case_{i}", compact_every=3 + i)
        store.load(spark.createDataFrame([], COLUMNS))
        for b in order:
            batch = spark.createDataFrame([r for r in ROWS if r[8] == b], COLUMNS)
            store.merge(batch)
            store.merge(batch)
        assert {(r.Id, r.Name) for r in store.current().collect()} == expected


def test_snapshots_and_changes(spark):
    versions = spark.createDataFrame(ROWS, COLUMNS)
    early = snapshot(versions, max_batch=2)
    late = snapshot(versions, max_batch=6)
    assert {(r.Id, r.Name) for r in early.collect()} == {("c1", "v1"), ("c2", "x"), ("c3", "y")}
    batch = F.col("batch_id")
    changes = changes_between(versions, batch <= 2, batch <= 6, ("batch_id", "fetched_at")).collect()
    assert {tuple(r) for r in changes} == {("c1", "update", t(3)), ("c2", "delete", None)}
    first = changes_between(versions, batch <= 0, batch <= 4, ("batch_id", "fetched_at")).collect()
    assert {tuple(r) for r in first} == {("c1", "insert", t(3)), ("c3", "insert", t(2))}
    as_of = snapshot(versions, as_of=t(2))
    assert {(r.Id, r.Name) for r in as_of.collect()} == {("c1", "v0-late"), ("c2", "x-late"), ("c3", "y")}


def test_validity_intervals_chain(spark):
    history = validity_intervals(spark.createDataFrame(ROWS, COLUMNS)).orderBy("Id", "valid_from").collect()
    c1 = [(r.valid_from, r.valid_to, r.is_current) for r in history if r.Id == "c1"]
    assert c1 == [(t(1), t(2), False), (t(2), t(3), False), (t(3), None, True)]
    assert len([r for r in history if r.Id == "c3"]) == 1


def test_full_load_replaces_everything_whatever_the_session_mode(spark):
    store = ContactStateTable(spark, "load_case")
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        store.load(spark.createDataFrame(ROWS, COLUMNS))
        store.load(spark.createDataFrame([r for r in ROWS if r[0] == "c3"], COLUMNS))
        assert {r.Id for r in store.current().collect()} == {"c3"}
        assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == "dynamic"
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def test_ties_resolve_the_same_way_under_any_partitioning(spark):
    from specflow.operators.versions import latest_by
    from pyspark.sql import functions as F

    tied = [("c9", f"name{i}", t(1), 1, t(1)) for i in range(20)]
    df = spark.createDataFrame(tied, "Id string, Name string, modified_at timestamp_ntz, batch_id bigint, fetched_at timestamp_ntz")
    order = [F.col("modified_at").desc(), F.col("batch_id").desc(), F.col("fetched_at").desc()]
    picks = {latest_by(df.repartition(n), ["Id"], order, ["Name"]).first().Name for n in (1, 3, 7, 11)}
    assert len(picks) == 1


def test_interrupted_writes_lose_nothing(spark, monkeypatch):
    versions = lambda *ids: spark.createDataFrame([r for r in ROWS if r[0] in ids], COLUMNS)
    ids = lambda: sorted(r.Id for r in ContactStateTable(spark, "crash_case").current().collect())
    store = ContactStateTable(spark, "crash_case", compact_every=2)
    store.load(versions("c1"))
    store.merge(versions("c2"))

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as broken:
        broken.setattr(store, "_record", stop)  # the rows are written, their progress is not
        with pytest.raises(RuntimeError):
            store.merge(versions("c3"))
        with pytest.raises(RuntimeError):
            store.compact()
    assert ids() == ["c1", "c3"]
    store.merge(versions("c3"))  # the batch comes again and completes the compaction
    assert ids() == ["c1", "c3"]
    assert spark.table("crash_case").where("generation = 3").count() == 3  # one row per record, the deleted one too


DELIVERED = "Id string, attributes struct<type: string>, Name string, Email string, Score__c double, MailingAddress struct<city: string, state: string>, " \
            "LastModifiedDate string, IsDeleted boolean, batch_id bigint, fetched_at timestamp_ntz"


def delivered(spark, folder, rows):
    spark.createDataFrame(rows, DELIVERED).repartition(3).write.parquet(f"{folder}/contact_records.parquet")


def exchanges(df):
    return [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange " in line]


def test_field_history_shuffles_deliveries_once(spark, scratch):
    at = "2015-01-0{}T10:00:00.000+0000".format
    rows = [
        ("c1", None, "old", None, 1.0, None, at(1), False, 1, t(1)),
        ("c1", None, "old", None, 1.0, None, at(1), False, 1, t(1)),  # exact repeat
        ("c1", None, "lost", "x", 5.0, None, at(2), False, 2, t(2)),  # the same version came again in a later batch
        ("c1", None, "new", "", 1.0, ("Ulm", None), "2015-01-02T12:00:00.000+0200", False, 3, t(3)),
        ("c1", None, "new", None, float("nan"), (None, None), at(3), True, 4, t(4)),
        ("c1", None, "unreadable", None, None, None, "yesterday", False, 5, t(5)),
        ("c2", None, "single", None, None, None, at(1), False, 1, t(1)),
        (None, None, "a", None, float("nan"), None, at(1), None, 1, t(1)),
        (None, None, "b", None, float("nan"), None, at(2), None, 1, t(1)),
    ]
    delivered(spark, scratch, rows)
    history = contact_field_history(spark, scratch)
    assert len(exchanges(history)) == 1
    second, third = (dt.datetime(2015, 1, day, 10) for day in (2, 3))
    assert sorted((tuple(row) for row in history.collect()), key=str) == sorted([
        ("c1", second, "Name", "old", "new", None, None),
        ("c1", second, "Email", None, "", None, None),
        ("c1", second, "MailingAddress.city", None, "Ulm", None, None),
        ("c1", third, "Email", "", None, None, None),
        ("c1", third, "Score__c", None, None, 1.0, pytest.approx(float("nan"), nan_ok=True)),
        ("c1", third, "MailingAddress.city", "Ulm", None, None, None),
        ("c1", third, "IsDeleted", "False", "True", None, None),
        (None, second, "Name", "a", "b", None, None),
    ], key=str)


def test_delivery_stats_tell_rows_apart_without_shuffling_them(spark, scratch):
    same = ("c1", ("Contact",), "n", None, 0.0, None, "x", True, 1, t(1))
    rows = [
        same,
        same,
        (*same[:4], -0.0, *same[5:]),  # zeros are equal whatever their sign
        (*same[:2], None, "n", *same[4:]),  # the same values in other columns
        (*same[:5], (None, None), *same[6:]),  # an address without values is not a missing one
        (*same[:5], ("Ulm", None), *same[6:]),
        (*same[:5], (None, "Ulm"), *same[6:]),
        (None, *same[1:7], None, 1, t(3)),
        (None, *same[1:7], None, 1, t(3)),
        ("c1", None, "n", None, float("nan"), None, "x", False, 2, t(2)),
        ("c1", None, "n", None, float("nan"), None, "x", False, 2, t(2)),
        ("c2", None, "n", None, None, None, "x", False, None, t(2)),
    ]
    delivered(spark, scratch, rows)
    stats = batch_delivery_stats(spark, scratch)
    assert exchanges(stats) and not [line for line in exchanges(stats) if "Name" in line or "MailingAddress" in line]
    assert {tuple(row) for row in stats.collect()} == {
        (1, 9, 1, 3, 7, t(1), t(3)), (2, 2, 1, 1, 0, t(2), t(2)), (None, 1, 1, 0, 0, t(2), t(2)),
    }
