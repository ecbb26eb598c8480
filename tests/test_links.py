import random

from specflow.operators import links
from specflow.operators.links import link_components


def components(pairs):
    root = {}

    def find(x):
        root.setdefault(x, x)
        while root[x] != x:
            x = root[x]
        return x

    for a, b in pairs:
        if a is not None and b is not None and a != b:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {x: find(x) for x in root}


def found(spark, pairs, kind="long"):
    links = spark.createDataFrame(pairs, f"a {kind}, b {kind}")
    rows = link_components(links).collect()
    assert len(rows) == len({row.node for row in rows})
    return {row.node: row.component for row in rows}


def test_long_chain_star_and_odd_links(spark):
    order = random.Random(3).sample(range(60), 60)
    pairs = [*zip(order, order[1:]), *((900, x) for x in range(100, 140)), (5, 5), (None, 7), (8, None), (901, 901)]
    assert found(spark, pairs) == components(pairs)


def test_random_links_and_text_ids(spark):
    random_ = random.Random(5)
    pairs = [(random_.randrange(300), random_.randrange(300)) for _ in range(170)]
    assert found(spark, pairs) == components(pairs)
    assert found(spark, [("b", "a"), ("c", "b"), ("x", "y")], "string") == {"a": "a", "b": "a", "c": "a", "x": "x", "y": "x"}


def test_no_links(spark):
    assert found(spark, []) == {}


def test_links_of_a_busy_node_are_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(links, "HOT_LINKS", 100)
    stars = spark.range(1, 1001).selectExpr("id AS high", "0L AS low")
    assert links._busy_nodes(stars) == [0]
    joined = links._with_hubs(stars, "low", spark.sql("SELECT 0L AS node, 0L AS hub"), [0])
    assert joined.count() == 1000 and joined.select("salt").distinct().count() > links.SALTS // 2
    pairs = stars.unionByName(spark.range(1001, 1400).selectExpr("id AS high", "id - 1000 AS low"))
    found = link_components(pairs, "high", "low").collect()
    assert {(r.node, r.component) for r in found} == {(i, 0) for i in range(1400)} and len(found) == 1400
