"""Jobs' side effects and open-choice results, checked on the sf0.01 tables."""

import glob
import json

from specflow.plans import staff
from specflow.plans.catalog import typed_extract


def test_bad_staff_lines_are_quarantined(spark, sf001, tmp_path):
    path = str(tmp_path / "quarantine")
    bad = staff.staff_bad_lines(spark, sf001, path)
    assert spark.read.parquet(path).count() == bad.count() > 0


def test_typed_extract_counts_failures(spark):
    raw = spark.createDataFrame(
        [("1", "2015-01-01T00:00:00.000+0000", "1990-01-01", 1.005), ("2", "garbage", "1990-13-01", 1.0e30), ("3", None, None, None)],
        "Id string, CreatedDate string, Birthdate string, Score__c double",
    )
    fields = [
        {"name": "CreatedDate", "type": "datetime"}, {"name": "Birthdate", "type": "date"},
        {"name": "Score__c", "type": "double", "precision": 18, "scale": 2},
    ]
    typed, failures = typed_extract(raw, fields, ("Id", "CreatedDate", "Birthdate", "Score__c"))
    assert failures.first().asDict() == {"Id": 0, "CreatedDate": 1, "Birthdate": 1, "Score__c": 1}
    assert typed.where("Id = '1'").first().Score__c == __import__("decimal").Decimal("1.01")
