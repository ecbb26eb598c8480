"""Salted joins return exactly the rows of plain joins, with one key holding most rows."""

import random

from specflow.operators.skew import hot_keys, salted_join


def test_salted_join_equals_plain_join(spark):
    rng = random.Random(3)
    fact = [(i, "HOT" if rng.random() < 0.4 else (None if rng.random() < 0.05 else f"k{rng.randint(0, 30)}"), rng.random())
            for i in range(2000)]
    fact += [(9000, "HOT", 0.5), (9000, "HOT", 0.5)]  # an exact repeat of a hot-key row
    dim = [(f"k{i}", f"name{i}") for i in range(0, 40, 2)] + [("HOT", "hot account"), ("HOT2", "unused")]
    f = spark.createDataFrame(fact, "id int, key string, v double")
    d = spark.createDataFrame(dim, "key string, name string")
    hot = hot_keys(f, "key", 0.1)
    assert [r.key for r in hot.collect()] == ["HOT"]
    for how in ("inner", "left", "left_semi", "left_anti"):
        plain = sorted(map(tuple, f.join(d, "key", how).collect()), key=str)
        salted = sorted(map(tuple, salted_join(f, d, "key", how, hot, salts=7).collect()), key=str)
        assert salted == plain, how
