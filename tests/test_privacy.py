"""Purged pages, masked copies and the audit trail of fields."""

import json

import pyarrow as pa

from specflow.operators.purge import cut_records, few_pages, purge_deleted
from specflow.plans.history import contact_field_history
from specflow.plans.privacy import contact_masked_copy, purge_deleted_from_pages
from specflow.sources.objects import contact_versions


def test_elements_are_cut_out_of_the_text():
    body = '{ "records" : [ {"a": "]},{"}, 2.50 ,{"b":[1, 2]} ], "records2": [1], "done":true}'
    assert cut_records(body, {0}) == '{ "records" : [2.50,{"b":[1, 2]}], "records2": [1], "done":true}'
    assert json.loads(cut_records(body, {0, 1, 2}))["records"] == []
    assert cut_records('{"x": {"records": [1]}, "n": 1}', {0}) == '{"x": {"records": [1]}, "n": 1}'


def test_purged_pages_match_a_plain_version(spark, sf001):
    pages = [spark.read.parquet(f"{sf001}/{name}.parquet").collect() for name in ("response_pages", "object_pages")]
    bodies, latest = {}, {}
    for row in [row for table in pages for row in table]:
        try:
            bodies[row.object_name, row.page_id] = page = json.loads(row.body)
        except ValueError:
            continue
        for record in page["records"]:
            moment = contact_instant(record["LastModifiedDate"]), row.requested_at, row.page_id, bool(record.get("IsDeleted"))
            own = row.object_name, record["Id"]
            latest[own] = max(latest.get(own, moment), moment)
    purged = purge_deleted_from_pages(spark, sf001)
    found = {(row.object_name, row.page_id): row for row in purged.collect()}
    assert found.keys() == bodies.keys()
    for (name, page_id), page in bodies.items():
        kept = [record for record in page["records"] if not latest[name, record["Id"]][3]]
        row = found[name, page_id]
        assert json.loads(row.body) == page | {"records": kept}
        assert (row.n_removed, row.n_kept) == (len(page["records"]) - len(kept), len(kept))
    assert sum(row.n_removed for row in found.values()) > 0
    stamped = purged.selectExpr("page_id", "object_name", "timestamp_ntz '2016-01-01' AS requested_at", "body")
    assert purge_deleted(stamped).where("n_removed > 0").count() == 0


def contact_instant(text):
    from datetime import datetime

    return datetime.strptime(text, "%Y-%m-%dT%H:%M:%S.%f%z")


def test_pseudonyms_join_and_count_like_the_originals(spark, scratch):
    # Contacts made up for this test.
    people = [("1", "Ann", " A@x.org ", "5"), ("2", "Ann", "a@X.org", "6"), ("3", "ann", " ", None), ("4", None, None, "Ann")]
    rows = [(i, name, mail, phone, "1980-02-01", "2016-01-01T00:00:00.000+0000") for i, name, mail, phone in people]
    known = spark.createDataFrame(rows, "Id string, Name string, Email string, Phone string, Birthdate string, LastModifiedDate string")
    rest = ["AccountId", "FirstName", "LastName", "AssistantName", "Title", "LeadSource", "Level__c", "Description", "CreatedDate"]
    table = known.selectExpr("*", *[f"cast(null AS string) AS {name}" for name in rest], "1.5D AS Score__c", "cast(null AS struct<street string>) AS MailingAddress",
                             "false AS IsDeleted", "1L AS batch_id", "timestamp '2016-01-01' AS fetched_at")
    table.write.parquet(f"{scratch}/contact_records.parquet")
    copy = lambda secret: {row.Id: row for row in contact_masked_copy(spark, scratch, secret).collect()}
    found, again, other = copy("one"), copy("one"), copy("two")
    assert found == again and found["1"].name_code != other["1"].name_code
    assert found["1"].name_code == found["2"].name_code != found["3"].name_code
    assert found["1"].email_code == found["2"].email_code and found["3"].email_code is None is found["4"].name_code
    assert found["4"].phone_code != found["1"].name_code and found["1"].birth_year == 1980
    assert contact_masked_copy(spark, scratch).columns == [
        "Id", "AccountId", "name_code", "email_code", "phone_code", "birth_year", "Title", "LeadSource", "Level__c", "Score__c"]


def test_field_changes_lead_from_the_first_version_to_the_last(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    versions = {}
    for row in contact_versions(spark.read.parquet(f"{folder}/contact_records.parquet")).collect():
        place = (row.batch_id, row.fetched_at)
        own = versions.setdefault(row.Id, {})
        if row.modified_at not in own or place > own[row.modified_at][0]:
            own[row.modified_at] = (place, row)
    changes = {}
    for row in contact_field_history(spark, folder).collect():
        changes.setdefault(row.Id, []).append(row)
    text = lambda v: {True: "True", False: "False"}.get(v, v) if isinstance(v, bool) else v

    def fields(row):
        address = row.MailingAddress.asDict() if row.MailingAddress else dict.fromkeys(("street", "city", "state", "postalCode", "country"))
        plain = {k: text(v) for k, v in row.asDict().items() if k not in ("Id", "attributes", "CreatedDate", "LastModifiedDate", "batch_id", "fetched_at", "modified_at", "MailingAddress")}
        return plain | {f"MailingAddress.{k}": v for k, v in address.items()}

    assert changes
    for key, own in versions.items():
        times = sorted(own)
        state = fields(own[times[0]][1])
        for change in sorted(changes.get(key, []), key=lambda r: r.changed_at):
            old, new = (change.old_number, change.new_number) if change.field == "Score__c" else (change.old_text, change.new_text)
            assert state[change.field] == old != new
            state[change.field] = new
        assert state == fields(own[times[-1]][1])


def test_pages_are_cut_a_few_at_a_time(spark):
    whole = pa.RecordBatch.from_pydict({"page_id": list(range(40))})
    assert [len(part) for part in few_pages([whole])] == [16, 16, 8]
    body = json.dumps({"records": [{"Id": "a", "IsDeleted": True}, {"Id": "b"}]})
    pages = spark.range(40).coalesce(1).selectExpr("id AS page_id", "'Account' AS object_name", "timestamp_ntz'2015-01-01' AS requested_at", f"'{body}' AS body")
    rows = purge_deleted(pages).collect()
    assert len(rows) == 40 and {(r.n_removed, r.n_kept, r.body) for r in rows} == {(1, 1, '{"records": [{"Id": "b"}]}')}
