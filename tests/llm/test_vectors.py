import math

import numpy as np
import pytest

from blueline.llm.metric_tree import MetricTree, largest_products
from blueline.llm import neighbours
from blueline.llm.neighbours import nearest_neighbours, rotate
from tests.conftest import data_dir


def embeddings(spark, vectors, ids=None):
    ids = range(len(vectors)) if ids is None else ids
    return spark.createDataFrame([(i, v, 1) for i, v in zip(ids, vectors)], "vec_id long, embedding array<float>, size int")


def odd_vectors():
    chooser = np.random.default_rng(4)
    vectors = [row.tolist() for row in chooser.normal(size=(300, 12)).astype(np.float32)]
    vectors[10:60] = [vectors[100]] * 50
    vectors[61:70] = [None, [], [math.nan] * 12, [math.inf] + [0.0] * 11, [None] + [1.0] * 11, [0.0] * 12,
                      [1.0, 2.0], [1.0, 2.5], [3.0]]
    return vectors


def usable(vectors, zeros):
    return {i: np.array(v, float) for i, v in enumerate(vectors)
            if v and None not in v and np.isfinite(np.array(v, float)).all() and (zeros or any(v))}


def test_largest_products_equal_a_full_comparison(spark):
    vectors = odd_vectors()
    rows = {i: np.floor(256 * v) for i, v in usable(vectors, True).items()}
    expected = set()
    for i, query in rows.items():
        if i % 10 == 0:
            order = sorted((-int(query @ v), j) for j, v in rows.items() if j != i and len(v) == len(query))
            expected |= {(i, rank, j, -score) for rank, (score, j) in enumerate(order[:5], 1)}
    found = largest_products(embeddings(spark, vectors), every=10)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    assert {tuple(row) for row in found.collect()} == expected


def test_tree_skips_pages_and_keeps_results():
    chooser = np.random.default_rng(1)
    points = np.round(chooser.normal(size=(2000, 4)) * 10 + chooser.integers(0, 9, (2000, 1)) * 300)
    queries, ids = points[::100], np.arange(2000)
    at, found, score = MetricTree(points).search(queries, ids[::100], ids, 3)
    full = queries @ points.T
    for k in range(len(queries)):
        order = sorted((-full[k, j], j) for j in range(2000) if j != 100 * k)[:3]
        assert [(s, f) for a, f, s in zip(at, found, score) if a == k] == [(-s, j) for s, j in order]


def test_huge_components_and_empty_tables(spark):
    found = largest_products(embeddings(spark, [[1e15, 1.0], [1e15, 2.0], [-3e30, 0.0]]), every=50).collect()
    assert [(row.vec_id, row.score) for row in found] == [(1, 2 ** 63 - 1), (2, -2 ** 63)]
    assert largest_products(embeddings(spark, [])).collect() == []
    assert nearest_neighbours(embeddings(spark, [])).collect() == []


def test_rotation_keeps_lengths_and_angles():
    vectors = np.random.default_rng(2).normal(size=(5, 24))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    turned = rotate(vectors, 1)
    assert turned.shape == (5, 32) and np.allclose(turned @ turned.T, unit @ unit.T)


def recall(found, rows, every, count):
    """Share of the true neighbours found; scores and order are exact."""
    hits = total = 0
    for i, query in rows.items():
        if i % every == 0:
            others = {j: float(np.sqrt(((query - v) ** 2).sum())) for j, v in rows.items() if j != i and len(v) == len(query)}
            mine = sorted((row.rank, row.vec_id, row.score) for row in found if row.query_id == i)
            assert [rank for rank, _, _ in mine] == list(range(1, len(mine) + 1))
            assert all(math.isclose(others[j], score, rel_tol=1e-12) for _, j, score in mine)
            assert [(s, j) for _, j, s in mine] == sorted((s, j) for _, j, s in mine)
            true = sorted((d, j) for j, d in others.items())[:count]
            hits += len({j for _, j in true} & {j for _, j, _ in mine})
            total += len(true)
    return hits / total


def test_blocks_of_queries_do_not_change_neighbours(monkeypatch):
    """Whatever the block, also where rows are equal and distances tie."""
    rows = np.random.default_rng(8).integers(0, 3, (90, 4)).astype(float)
    ids = np.arange(90)
    whole = neighbours._nearest(5)(ids, rows, ids, rows)
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", 7)
    assert all(np.array_equal(a, b) for a, b in zip(whole, neighbours._nearest(5)(ids, rows, ids, rows)))
    distances = np.sqrt(((rows[:, None] - rows) ** 2).sum(2))
    for k in ids:
        order = sorted((distances[k, j], j) for j in ids if j != k)[:5]
        assert [(s, j) for a, j, s in zip(*whole) if a == k] == order


def test_neighbours_of_odd_vectors(spark):
    vectors = odd_vectors()
    found = nearest_neighbours(embeddings(spark, vectors), every=10, count=5).collect()
    assert recall(found, usable(vectors, False), 10, 5) >= 0.9


def test_isolated_vectors_get_all_neighbours(spark):
    """A tight cluster needs few probes; a vector opposite to it still gets as many neighbours."""
    vectors = (np.eye(16)[0] + np.random.default_rng(6).normal(size=(600, 16)) * 1e-3).astype(np.float32)
    vectors[0] *= -1
    found = nearest_neighbours(embeddings(spark, [row.tolist() for row in vectors]), every=100, count=10).collect()
    assert sorted((row.query_id, row.rank) for row in found) == [(i, k) for i in range(0, 600, 100) for k in range(1, 11)]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_recall_on_stored_vectors(spark, scale):
    table = spark.read.parquet(data_dir(scale) + "/embeddings.parquet")
    rows = {row.vec_id: np.array(row.embedding, float) for row in table.collect()}
    assert recall(nearest_neighbours(table).collect(), rows, 100, 10) >= 0.9
