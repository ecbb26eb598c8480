"""Key-range API reads cover every record once, whatever the ranges and page size."""

import json
import os
from datetime import datetime

import pytest
from api_stub import RECORDS
from pyspark.sql import types as T
from specflow.sources.api import KeyRange, KeyRangeReader, key_bounds, read_key_ranges
from specflow.sources.specs import query_parts


def test_every_record_once_for_any_ranges(spark):
    expected = sorted((r["Id"], r["Amount"]) for r in RECORDS)
    for bounds, page in (([], 7), (["Id050", "Id100", "Id150"], 10), (["Id000", "Id001", "Id199", "zzz"], 1000)):
        df = read_key_ranges(spark, "api_stub:make_client", "Thing", "Id string, Amount double", bounds, page_size=page)
        assert df.rdd.getNumPartitions() == len(bounds) + 1
        assert sorted(map(tuple, df.collect())) == expected


def test_retried_range_gives_the_same_rows():
    reader = KeyRangeReader(T.StructType([T.StructField("Id", T.StringType())]), {"client": "api_stub:make_client", "object": "Thing", "page_size": "9"})
    part = KeyRange(1, "Id010", "Id020")
    rows = lambda: [row for batch in reader.read(part) for row in batch.to_pylist()]
    assert rows() == rows() == [{"Id": f"Id{i:03d}"} for i in range(10, 20)]


def test_bounds_split_known_keys(spark):
    keys = spark.createDataFrame([(r["Id"],) for r in RECORDS], "Id string")
    bounds = key_bounds(keys, 4)
    assert len(bounds) == 3 and bounds == sorted(bounds)


FIELDS = "object_name string, name string, type string, length int, precision int, scale int, custom boolean, label string, nillable boolean, described_at timestamp"


def test_only_plain_selections_go_to_the_api():
    assert query_parts("select A, b.C from X where Note = 'order by, limit'") == (("A", "b.C"), "X", "Note = 'order by, limit'")
    assert query_parts(" SELECT Id FROM X ") == (("Id",), "X", None)
    for query in ("SELECT Id FROM X LIMIT 5", "SELECT Id FROM X WHERE a = 1 ORDER BY Id", "DELETE X"):
        with pytest.raises(ValueError):
            query_parts(query)
