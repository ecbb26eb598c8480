"""Hierarchy and connected-component operators against brute-force answers."""

import random

from specflow.operators.graph import connected_components
from specflow.operators.hierarchy import subtree_totals, ultimate_parent


def brute_top(parents: dict):
    out = {}
    for node in parents:
        seen, cur, depth = {node}, node, 0
        while parents.get(cur) in parents:
            nxt = parents[cur]
            if nxt in seen:
                cur = depth = None
                break
            seen.add(nxt)
            cur, depth = nxt, depth + 1
        out[node] = (cur, depth)
    return out


def brute_subtree(parents: dict, values: dict):
    out = {}
    for node in parents:
        members = {n for n in parents if node in ancestors(parents, n) or n == node}
        out[node] = (len(members) - 1, sum(values[m] or 0.0 for m in members))
    return out


def ancestors(parents, node):
    found, cur = set(), parents.get(node)
    while cur in parents and cur not in found:
        found.add(cur)
        cur = parents.get(cur)
    return found


def forest(seed: int, n: int = 60):
    rng = random.Random(seed)
    ids = [f"a{i:03d}" for i in range(n)]
    parents = {}
    for i, node in enumerate(ids):
        roll = rng.random()
        parents[node] = None if roll < 0.2 else (f"zz{i}" if roll < 0.25 else rng.choice(ids))
    parents["a000"], parents["a001"] = "a001", "a000"  # a two-node cycle
    parents["a002"] = "a002"  # a self-loop
    values = {node: (None if rng.random() < 0.2 else float(rng.randint(1, 100))) for node in ids}
    return parents, values


def test_ultimate_parent_matches_brute_force(spark):
    for seed in range(3):
        parents, _ = forest(seed)
        nodes = spark.createDataFrame(list(parents.items()), "Id string, ParentId string")
        got = {r.Id: (r.top_id, r.depth) for r in ultimate_parent(nodes).collect()}
        assert got == brute_top(parents)


def test_subtree_totals_match_brute_force(spark):
    for seed in range(3):
        parents, values = forest(seed)
        nodes = spark.createDataFrame([(k, v, values[k]) for k, v in parents.items()], "Id string, ParentId string, AnnualRevenue double")
        got = {r.Id: (r.n_descendants, r.subtree_revenue) for r in subtree_totals(nodes, "AnnualRevenue").collect()}
        assert got == brute_subtree(parents, values)


def test_deep_chain_with_a_hot_parent_and_a_ring(spark):
    parents = {f"c{i:03d}": f"c{i - 1:03d}" if i else None for i in range(100)}
    parents |= {f"h{i:03d}": "c001" for i in range(200)}  # most nodes share one parent
    parents |= {f"r{i}": f"r{(i + 1) % 7}" for i in range(7)} | {"t0": "r3", "t1": "t0", "t2": "t0"}
    values = {node: float(i % 11) for i, node in enumerate(parents)}
    nodes = spark.createDataFrame([(k, v, values[k]) for k, v in parents.items()], "Id string, ParentId string, AnnualRevenue double")
    assert {r.Id: (r.n_descendants, r.subtree_revenue) for r in subtree_totals(nodes, "AnnualRevenue").collect()} == brute_subtree(parents, values)
    assert {r.Id: (r.top_id, r.depth) for r in ultimate_parent(nodes).collect()} == brute_top(parents)


def test_hierarchies_of_no_nodes_are_empty(spark):
    nodes = spark.createDataFrame([], "Id string, ParentId string, AnnualRevenue double")
    assert subtree_totals(nodes, "AnnualRevenue").isEmpty() and ultimate_parent(nodes).isEmpty()


def test_connected_components_match_brute_force(spark):
    rng = random.Random(7)
    nodes = [f"c{i:03d}" for i in range(80)]
    links = [(n, f"k{rng.randint(0, 60)}") for n in nodes for _ in range(rng.randint(0, 2))]
    links.append((nodes[0], "hot"))
    links += [(n, "hot") for n in nodes[50:70]]  # one key shared by many records
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    by_key = {}
    for n, k in links:
        by_key.setdefault(k, []).append(n)
    for members in by_key.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            parent[max(a, b)] = min(a, b)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    expected = {n: (min(g), len(g)) for g in groups.values() for n in g}
    result = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "Id string"), spark.createDataFrame(links, "Id string, key string")
    )
    assert {r.Id: (r.component, r.component_size) for r in result.collect()} == expected


def test_long_chain_collapses_in_few_rounds(spark):
    import specflow.operators.links as graph

    nodes = [f"n{i:04d}" for i in range(300)]
    links = [(nodes[i], f"k{i}") for i in range(299)] + [(nodes[i + 1], f"k{i}") for i in range(299)]
    rounds = {"n": 0}
    real = graph.cut_lineage

    def counting(df):
        rounds["n"] += 1
        return real(df)

    graph.cut_lineage = counting
    try:
        result = connected_components(
            spark.createDataFrame([(n,) for n in nodes], "Id string"), spark.createDataFrame(links, "Id string, key string")
        )
        rows = result.collect()
    finally:
        graph.cut_lineage = real
    assert {(r.component, r.component_size) for r in rows} == {("n0000", 300)}
    assert rounds["n"] < 40
