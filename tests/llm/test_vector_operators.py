"""Operators on embeddings against brute force."""

import numpy as np

from specflow.llm import embedding_links, neighbours

ODD_VECTORS = [None, [], [0.0] * 16, [1.0, None] * 8, [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0]]


def vectors(spark, rows):
    return spark.createDataFrame([(i, row, "x") for i, row in enumerate(rows)], "vec_id long, embedding array<float>, id string")


def made_up(seed, groups):
    """Clusters of close and equal vectors among random ones."""
    random = np.random.default_rng(seed)
    rows = []
    for size in groups:
        base = random.normal(size=16)
        rows += [(base + random.normal(size=16) * random.choice([0, 0.1, 0.3])).astype(np.float32).tolist() for _ in range(size)]
    return rows


def cosines(rows):
    x = np.array(rows, dtype=float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    return x @ x.T


def test_duplicates_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_links, "BLOCK_ROWS", 30)
    rows = made_up(2, [1] * 60 + [70, 8, 5])
    close = cosines(rows) >= 0.9
    np.fill_diagonal(close, False)
    component = np.arange(len(rows))
    for _ in rows:
        component = np.minimum(component, np.where(close, component, len(rows)).min(axis=1))
    found = embedding_links.near_duplicates(vectors(spark, rows + ODD_VECTORS)).orderBy("vec_id").collect()
    assert [row.n_links for row in found] == [*close.sum(axis=1), *[0] * len(ODD_VECTORS)]
    assert [row.component_id for row in found] == [*component, *range(len(rows), len(found))]
    assert all(row.kept == (row.vec_id == row.component_id) for row in found)
    assert embedding_links.near_duplicates(vectors(spark, [])).count() == 0


def test_transform_and_shared_buckets_equal_their_definitions():
    random = np.random.default_rng(3)
    rows = random.normal(size=(20, 8))
    matrix = np.array([[(-1) ** (i & j).bit_count() for j in range(8)] for i in range(8)]) / np.sqrt(8)
    assert np.allclose(embedding_links.hadamard(rows.T), matrix @ rows.T)
    codes = embedding_links.bucket_codes(rows / np.linalg.norm(rows, axis=1, keepdims=True), tables=3, rotations=2, probes=4)
    assert codes.shape == (20, 3, 4) and (np.diff(codes, axis=2) > 0).all()
    left, right = np.triu_indices(20, 1)
    expected = []
    for a, b in zip(codes[left], codes[right]):
        shared = [min(set(own) & set(other)) for own, other in zip(a.tolist(), b.tolist()) if set(own) & set(other)]
        expected.append(shared[0] if shared else -1)
    assert embedding_links.first_shared(codes, left, right).tolist() == expected
    assert embedding_links.first_shared(codes, right, left).tolist() == expected  # a pair counts once, whichever row comes first
    assert len(set(expected)) > 5 and -1 in expected


def test_neighbours_reach_recall(spark):
    rows = made_up(4, [1] * 300 + [40] * 30)
    score = cosines(rows)
    np.fill_diagonal(score, -2)
    table = vectors(spark, rows + ODD_VECTORS)
    found = neighbours.nearest(table, table.where("vec_id % 10 = 0")).collect()
    queries = range(0, len(rows), 10)
    assert {(row.query_id, row.rank) for row in found} == {(q, rank) for q in queries for rank in range(1, 6)}
    hits = sum(score[row.query_id, row.vec_id] >= np.sort(score[row.query_id])[-5] - 1e-12 for row in found)
    assert hits >= 0.9 * len(found)
    few = neighbours.nearest(vectors(spark, rows[:3]), vectors(spark, rows[:3]))
    assert few.count() == 6
    assert neighbours.nearest(vectors(spark, ODD_VECTORS[:4]), table).count() == 0


def test_rows_without_a_key_are_no_neighbours(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0]), (None, [1.0, 0.1]), (2, [0.0, 1.0]), (None, [1.0, 0.0])], "vec_id long, embedding array<float>")
    found = neighbours.nearest(table, table)
    assert sorted((row.query_id, row.rank, row.vec_id) for row in found.collect()) == [(1, 1, 2), (2, 1, 1)]


def test_neighbour_groups_are_bounded(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 50)
    table = spark.range(400).selectExpr("id", "array(1.0) AS vector", "0 AS part")
    group = ["part", "block", "query_block"]
    base, asked = neighbours.meetings(table, table, 400)
    for side in (base, asked):
        assert max(row["count"] for row in side.groupBy(*group).count().collect()) < 100
    met = base.withColumnRenamed("id", "own").join(asked, group).select("own", "id")
    assert met.count() == met.distinct().count() == 400 * 400
    rows = made_up(6, [1] * 200)
    score = cosines(rows)
    np.fill_diagonal(score, -2)
    found = neighbours.nearest(vectors(spark, rows), vectors(spark, rows), recall=1.0).where("rank = 1").collect()
    assert len(found) == len(rows)
    assert sum(row.vec_id == score[row.query_id].argmax() for row in found) >= 0.9 * len(rows)


def test_repeated_rows_and_missing_keys_link_once(spark):
    rows = [(2, [1.0, 0.0]), (2, [1.0, 0.0]), (1, [0.99, 0.01]), (None, [1.0, 0.0]), (5, None), (6, [0.0, 1.0])]
    found = embedding_links.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted(((r.vec_id, r.n_links, r.component_id, r.kept) for r in found), key=str) == [
        (1, 2, 1, True), (2, 2, 1, False), (2, 2, 1, False), (5, 0, 5, True), (6, 0, 6, True), (None, 0, None, True),
    ]
