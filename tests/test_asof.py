"""As-of join against a plain search, with busy keys cut across partitions."""

import random

import pytest

from specflow.operators.asof import as_of_join


@pytest.mark.parametrize("keys", [1, 9])
def test_each_fact_gets_the_latest_version_not_after_it(spark, keys):
    own = random.Random(keys)
    pick = lambda: own.choice([f"k{own.randrange(keys)}"] * 9 + [None])
    facts = [(i, pick(), own.choice([*range(60), None])) for i in range(400)]
    versions = [(i, pick(), own.choice([*range(20, 60), None])) for i in range(150)]
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")  # so few rows would be put together again
    try:
        found = as_of_join(
            spark.createDataFrame(facts, "id long, key string, at long"), spark.createDataFrame(versions, "version long, owner string, since long"),
            ("key", "owner"), ("at", "since"), ["version", "since"], among_equals="version",
        ).collect()
    finally:
        spark.conf.unset(setting)
    expected = {}
    for i, key, at in facts:
        known = [(since, v) for v, owner, since in versions if None not in (key, at, since) and owner == key and since <= at]
        expected[i] = (key, at, *reversed(max(known, default=(None, None))))
    assert {row.id: tuple(row)[1:] for row in found} == expected and len(found) == len(facts)
    assert found[0].asDict().keys() == {"id", "key", "at", "version", "since"}


def test_empty_sides(spark):
    none = spark.createDataFrame([], "key string, at long")
    one = spark.createDataFrame([("a", 1)], "key string, at long")
    versions = lambda df: df.withColumnsRenamed({"key": "owner", "at": "since"})
    assert as_of_join(none, versions(one), ("key", "owner"), ("at", "since"), ["since"]).count() == 0
    assert [tuple(r) for r in as_of_join(one, versions(none), ("key", "owner"), ("at", "since"), ["since"]).collect()] == [("a", 1, None)]
