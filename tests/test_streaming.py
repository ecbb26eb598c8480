"""Stream jobs on files the test lands: restarts neither lose nor double a batch."""

import datetime as dt
import json
import tempfile

from pyspark.sql import functions as F

from specflow.operators.state import ContactStateTable
from specflow.session import READ_ROWS
from specflow.streaming import files
from specflow.streaming.contacts import CONTACT_RECORD_SCHEMA, hourly_counts, start_contact_upsert, start_hourly_counts
from specflow.streaming.files import start_page_ingest, start_staff_ingest


def contact_rows():
    """Made-up deliveries: (Id, LastModifiedDate, IsDeleted, batch_id)."""
    raw = [
        ("c1", "2015-01-01T01:10:00.000+0000", False, 1), ("c2", "2015-01-01T02:20:00.000+0000", False, 1),
        ("c1", "2015-01-03T05:00:00.000+0000", False, 2), ("c3", "2015-01-01T00:30:00.000+0000", False, 2),
        ("c2", "2015-01-03T06:00:00.000+0200", True, 3), ("c4", "2015-01-03T04:59:00.000+0000", False, 3),
        ("c5", "2015-01-01T03:00:00.000+0000", False, 4), ("c1", "2015-01-02T00:00:00.000+0000", False, 4),
    ]
    return [(i, d, deleted, b) for i, d, deleted, b in raw]


def land(spark, rows, folder):
    df = spark.createDataFrame(rows, "Id string, LastModifiedDate string, IsDeleted boolean, batch_id bigint")
    for field in CONTACT_RECORD_SCHEMA.fields:
        if field.name not in df.columns:
            df = df.withColumn(field.name, F.lit(None).cast(field.dataType))
    for b in sorted({r[3] for r in rows}):
        df.where(F.col("batch_id") == b).select(*CONTACT_RECORD_SCHEMA.fieldNames()).coalesce(1).write.mode("append").parquet(folder)


def test_upsert_stream_survives_restart(spark, scratch):
    rows = contact_rows()
    store = ContactStateTable(spark, "stream_case_upsert", compact_every=2)
    land(spark, [r for r in rows if r[3] <= 2], f"{scratch}/landing")
    start_contact_upsert(spark, f"{scratch}/landing", f"{scratch}/ckpt", store).awaitTermination()
    land(spark, [r for r in rows if r[3] > 2], f"{scratch}/landing")
    start_contact_upsert(spark, f"{scratch}/landing", f"{scratch}/ckpt", store).awaitTermination()
    start_contact_upsert(spark, f"{scratch}/landing", f"{scratch}/ckpt", store).awaitTermination()
    got = {(r.Id, r.modified_at) for r in store.current().collect()}
    assert got == {
        ("c1", dt.datetime(2015, 1, 3, 5)), ("c3", dt.datetime(2015, 1, 1, 0, 30)), ("c4", dt.datetime(2015, 1, 3, 4, 59)),
        ("c5", dt.datetime(2015, 1, 1, 3)),
    }


def brute_hourly(rows, delay=dt.timedelta(hours=24)):
    def instant(text):
        local = dt.datetime.strptime(text[:23], "%Y-%m-%dT%H:%M:%S.%f")
        sign = -1 if text[23] == "-" else 1
        return local - sign * dt.timedelta(hours=int(text[24:26]), minutes=int(text[26:28]))

    counts, seen = {}, None
    for b in sorted({r[3] for r in rows}):
        events = [instant(r[1]) for r in rows if r[3] == b]
        mark = seen - delay if seen else None
        for e in events:
            if mark is None or e >= mark:
                hour = e.replace(minute=0, second=0, microsecond=0)
                counts[hour] = counts.get(hour, 0) + 1
        seen = max([*events, *([seen] if seen else [])])
    return counts


def test_hourly_counts_apply_the_batch_watermark(spark, scratch):
    rows = contact_rows()
    table = "stream_case_hourly"
    land(spark, [r for r in rows if r[3] <= 2], f"{scratch}/landing")
    start_hourly_counts(spark, f"{scratch}/landing", f"{scratch}/ckpt", table, files_per_trigger=2).awaitTermination()
    land(spark, [r for r in rows if r[3] > 2], f"{scratch}/landing")
    start_hourly_counts(spark, f"{scratch}/landing", f"{scratch}/ckpt", table).awaitTermination()
    got = {r.window_start: r.n_rows for r in hourly_counts(spark, table).collect()}
    expected = brute_hourly(rows)
    assert got == expected
    assert dt.datetime(2015, 1, 1, 3) not in got  # c5 arrived more than a day behind the watermark


def test_page_stream_quarantines_and_restarts(spark, scratch):
    good = {"totalSize": 1, "done": True, "records": [{"Id": "006A", "StageName": "Proposal", "Amount": 5.0, "IsWon": False}]}
    pages = [
        (1, "Opportunity", dt.datetime(2015, 1, 1), json.dumps(good)),
        (2, "Opportunity", dt.datetime(2015, 1, 2), '{"records": [{"Id": "006B"'),  # made-up truncated body
        (3, "Account", dt.datetime(2015, 1, 3), json.dumps(good)),
        (4, "Opportunity", dt.datetime(2015, 1, 4), json.dumps(dict(good, records=[]))),
    ]
    df = spark.createDataFrame(pages, "page_id bigint, object_name string, requested_at timestamp_ntz, body string")
    df = df.select("page_id", F.lit("org_alpha").alias("connection"), "object_name", "requested_at",
                   F.lit(1).alias("page_no"), F.lit("q").alias("query_locator"), "body")
    for part in ([1, 2], [3, 4]):
        df.where(F.col("page_id").isin(part)).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        for q in start_page_ingest(spark, f"{scratch}/landing", f"{scratch}/records", f"{scratch}/bad", f"{scratch}/ckpt"):
            q.awaitTermination()
    records = spark.read.parquet(f"{scratch}/records").collect()
    assert [(r.page_id, r.position, r.Id) for r in records] == [(1, 0, "006A")]
    assert [r.page_id for r in spark.read.parquet(f"{scratch}/bad").collect()] == [2]


def test_staff_stream_processes_each_file_once(spark, scratch):
    import os

    os.makedirs(f"{scratch}/landing")
    with open(f"{scratch}/landing/s1.csv", "w") as f:
        f.write("1,Ann,30\n\n2,Bo,x\n")
    start_staff_ingest(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt").awaitTermination()
    with open(f"{scratch}/landing/s2.csv", "w") as f:
        f.write("3,Cy,5\n")
    start_staff_ingest(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt").awaitTermination()
    rows = sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/out").collect())
    assert rows == [("s1.csv", 1, 1, "Ann", 30), ("s1.csv", 3, 2, "Bo", None), ("s2.csv", 1, 3, "Cy", 5)]


def test_hourly_counts_survive_compaction_and_restart(spark, scratch):
    rows = contact_rows()
    table = "stream_case_hourly_compacted"
    land(spark, [r for r in rows if r[3] <= 2], f"{scratch}/landing")
    start_hourly_counts(spark, f"{scratch}/landing", f"{scratch}/ckpt", table, compact_every=2).awaitTermination()
    land(spark, [r for r in rows if r[3] > 2], f"{scratch}/landing")
    start_hourly_counts(spark, f"{scratch}/landing", f"{scratch}/ckpt", table, compact_every=2).awaitTermination()
    got = {r.window_start: r.n_rows for r in hourly_counts(spark, table).collect()}
    assert got == brute_hourly(rows)
    bases = {r.base_epoch for r in spark.table(table).where("window_start IS NULL").collect()}
    assert max(bases) >= 2


def test_hourly_counts_do_not_depend_on_how_a_batch_is_split(spark, scratch):
    # Made-up deliveries: batch 2 lands as two files, and its first file alone is three days ahead of its second.
    rows = [
        ("c1", "2015-01-01T01:10:00.000+0000", False, 1), ("c2", "2015-01-04T02:20:00.000+0000", False, 2),
        ("c3", "2015-01-01T05:00:00.000+0000", False, 2), ("c4", "2015-01-02T00:00:00.000+0000", False, 3),
    ]
    for part in (rows[:1], rows[1:2], rows[2:3], rows[3:]):
        land(spark, part, f"{scratch}/landing")
    for files in (1, 10):
        table = f"stream_case_split_{files}"
        start_hourly_counts(spark, f"{scratch}/landing", f"{scratch}/ckpt{files}", table, files_per_trigger=files).awaitTermination()
        hours = {r.window_start for r in hourly_counts(spark, table).collect()}
        assert hours == {dt.datetime(2015, 1, 1, 1), dt.datetime(2015, 1, 4, 2), dt.datetime(2015, 1, 1, 5)}


def test_many_staff_files_take_one_micro_batch(spark, scratch):
    import os

    os.makedirs(f"{scratch}/landing")
    for i in range(12):
        with open(f"{scratch}/landing/s{i:02}.csv", "w") as f:
            f.write(f"{i},Ann,30\n")
    start_staff_ingest(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt").awaitTermination()
    assert spark.read.parquet(f"{scratch}/out").count() == 12
    assert [name for name in os.listdir(f"{scratch}/ckpt/commits") if name.isdigit()] == ["0"]


def test_upserts_take_all_landed_files_at_once_when_unlimited(spark, scratch):
    import os

    store = ContactStateTable(spark, "stream_case_unlimited")
    land(spark, contact_rows(), f"{scratch}/landing")
    start_contact_upsert(spark, f"{scratch}/landing", f"{scratch}/ckpt", store, files_per_trigger=None).awaitTermination()
    assert sorted(r.Id for r in store.current().collect()) == ["c1", "c3", "c4", "c5"]
    assert [name for name in os.listdir(f"{scratch}/ckpt/commits") if name.isdigit()] == ["0"]


def test_page_streams_read_few_rows_at_a_time(spark, scratch, monkeypatch):
    before, during = spark.conf.get(READ_ROWS), []
    monkeypatch.setattr(files, "_to_files", lambda *args: during.append(int(spark.conf.get(READ_ROWS))))
    start_page_ingest(spark, tempfile.mkdtemp(dir=scratch), f"{scratch}/records", f"{scratch}/bad", f"{scratch}/ckpt")
    assert len(during) == 2 and max(during) <= 100
    assert spark.conf.get(READ_ROWS) == before
