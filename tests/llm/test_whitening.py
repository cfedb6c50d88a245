import numpy as np
import pytest

from blueline.llm.whitening import Whitening, eigenvalues_above, leading_components, spectrum_intervals, whitening_digest
from tests.conftest import data_dir

KIND = "vec_id long, embedding array<float>, vector string, n int"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "x", None) for i, v in enumerate(vectors)], KIND).repartition(3)


@pytest.mark.parametrize("values", [
    np.linspace(0, 1, 40) ** 3, np.repeat([5.0, 2.0, 1.0, 0.0], 10), np.ones(30), [3.0], [1.0, 0.0],
    np.concatenate([np.full(20, 1.0), np.full(20, 1.0 + 1e-9), [1e6]])])
def test_largest_eigenvalues_are_found_with_ties_and_gaps(values):
    values = np.sort(np.asarray(values, float))[::-1]
    turn = np.linalg.qr(np.random.default_rng(3).standard_normal((len(values), len(values))))[0]
    symmetric = turn * values @ turn.T
    symmetric = (symmetric + symmetric.T) / 2
    found, vectors = leading_components(symmetric, 25)
    expected = values[:25][values[:25] > 1e-9 * values[0]]
    assert np.allclose(found, expected, rtol=1e-12, atol=1e-13 * values[0])
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-13)
    assert np.allclose(symmetric @ vectors, vectors * found, atol=1e-12 * values[0])


def test_pivots_count_eigenvalues_of_indefinite_matrices():
    for seed in range(20):
        half = np.random.default_rng(seed).standard_normal((12, 12))
        symmetric = half + half.T
        np.fill_diagonal(symmetric, 0)  # needs pairs of rows as pivots
        values = np.linalg.eigvalsh(symmetric)
        assert [eigenvalues_above(symmetric, s) for s in (-2.0, 0.0, 1.5)] == [int((values > s).sum()) for s in (-2.0, 0.0, 1.5)]
        assert sum(held for _, _, held in spectrum_intervals(symmetric, 12)) == 12


def test_whitened_table_equals_a_plain_computation(spark):
    rows = spark.read.parquet(f"{data_dir('sf0.001')}/embeddings.parquet")
    found = whitening_digest(rows).toPandas()
    usable = [r for r in rows.collect() if r.embedding is not None and None not in r.embedding and np.isfinite(r.embedding).all()]
    x = np.floor(64 * np.array([r.embedding for r in usable], np.float64)).astype(np.int64) + 1_000_000
    n, total = len(x), x.sum(axis=0)
    centred = x - total / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    order = np.argsort(-values)[:32]
    expected = centred @ vectors[:, order] / np.sqrt(values[order])
    assert len(found) == 32 * n and (found.n == n).all() and found.identity_error.max() < 1e-9
    by_row = found.pivot(index="vec_id", columns="component", values="whitened").loc[[r.vec_id for r in usable]].to_numpy()
    sign = np.sign((by_row * expected).sum(axis=0))
    assert np.allclose(by_row, expected * sign, atol=1e-6)
    deviation = found.groupby("vec_id").deviation.first().loc[[r.vec_id for r in usable]].tolist()
    assert deviation == [sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, total)) for row in x]
    assert np.allclose(found.groupby("component").explained.first(), values[order] / values.sum(), rtol=1e-10)


def test_unusable_and_repeated_vectors(spark):
    odd = [None, [], [1.0, None, 0.0], [float("nan"), 0.0, 0.0], [float("inf"), 0.0, 0.0], [1.0, 2.0]]
    good = [[0.0, 0.0, 5.0], [1.0, 0.0, 5.0], [0.0, 2.0, 5.0], [0.0, 2.0, 5.0]]
    found = whitening_digest(table(spark, odd + good)).toPandas()
    assert sorted(set(found.vec_id)) == [6, 7, 8, 9] and sorted(set(found.component)) == [1, 2]  # the third never varies
    assert found[found.vec_id == 8].whitened.tolist() == found[found.vec_id == 9].whitened.tolist()
    assert found.identity_error.max() < 1e-12


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 5])
def test_tables_without_variance_give_no_rows(spark, vectors):
    found = whitening_digest(table(spark, vectors))
    assert found.count() == 0
    assert [f.name for f in found.schema] == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]


def test_sums_stay_exact_for_large_numbers(spark):
    rows = spark.createDataFrame([(i, [2**52 + i % 7, i]) for i in range(5000)], "vec_id long, vector array<long>")
    fit = Whitening(rows.repartition(4), 2)
    assert fit.sums == [5000 * 2**52 + sum(i % 7 for i in range(5000)), sum(range(5000))]
    assert fit.identity_error() < 1e-9
