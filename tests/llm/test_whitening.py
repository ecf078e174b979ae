"""Whitened components against exact sums and a full eigendecomposition."""

import numpy as np
import pytest

from reviewlens.llm import queries, whitening


def orthogonal(size, seed=1):
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))[0]


@pytest.mark.parametrize("spectrum", [
    [9, 5, 4, 1, 0.5, 0.1], [3, 3, 3, 2, 2, 1], [5, 5 - 1e-9, 5 - 2e-9, 1e-3, 0, 0], [1e9, 30, 2, 0, 0, 0], [2.0] * 6, [7], [4, 1],
    list(range(70, 0, -1)), [0, 0, 0]])
def test_leading_components(spectrum):
    q = orthogonal(len(spectrum))
    matrix = (q * spectrum) @ q.T
    matrix = (matrix + matrix.T) / 2
    values, vectors = whitening.leading_components(matrix, 5)
    expected = [v for v in spectrum[:5] if v > 1e-12 * max(spectrum)]
    tolerance = 1e-13 * max(1e-9, sum(spectrum))
    assert np.allclose(values, expected, atol=tolerance, rtol=1e-12)
    assert np.abs(matrix @ vectors.T - vectors.T * values).max(initial=0) <= 10 * tolerance
    assert np.abs(vectors @ vectors.T - np.eye(len(values))).max(initial=0) < 1e-12


def test_matrices_in_blocks():
    """Columns that need no reflection, and pivots that are exactly zero."""
    matrix = np.diag([4.0, 1.0, 3.0, 2.0])
    matrix[0, 1] = matrix[1, 0] = 2.0
    values, _ = whitening.leading_components(matrix, 4)
    assert np.allclose(values, [5.0, 3.0, 2.0])  # the fourth is zero


def check(rows, found, width, components=16):
    """rows: (vec_id, vector)."""
    good = [(i, [int(np.floor(64 * np.float64(np.float32(c)))) + 1_000_000 for c in v]) for i, v in rows
            if v and len(v) == width and all(c is not None and np.isfinite(c) for c in v)]
    fit = np.array(sorted({tuple(x) for _, x in good}), dtype=object)
    n, sums = len(fit), fit.sum(axis=0)
    centred = (fit - sums / n).astype(float)
    covariance = centred.T @ centred / n
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    assert len(found) == len(good) * len(values)
    assert {r["n"] for r in found} == {n}
    assert max(r["identity_error"] for r in found) < 1e-9
    by_key = {}
    for r in found:
        by_key.setdefault((r["vec_id"], r["component"]), []).append(r)
    signs = {}
    for vec_id, x in good:
        deviation = int(((n * np.array(x, dtype=object) - sums) ** 2).sum())
        expected = (np.array(x, dtype=float) - (sums / n).astype(float)) @ vectors / np.sqrt(values)
        for c, value in enumerate(expected.tolist(), 1):
            r = by_key[vec_id, c][0]
            assert r["deviation"] == deviation
            assert np.isclose(r["explained"], values[c - 1] / np.trace(covariance), rtol=1e-9)
            assert np.isclose(abs(r["whitened"]), abs(value), atol=1e-6)
            if abs(value) > 1e-3:
                assert signs.setdefault(c, np.sign(value * r["whitened"])) == np.sign(value * r["whitened"])


def test_rows_that_can_and_cannot_be_used(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(c) for c in rng.normal(size=5) * [9, 4, 3, 2, 1]]) for i in range(60)]
    rows += [(70, rows[0][1]), (70, rows[0][1]), (71, None), (72, []), (73, [1.0, None, 2.0, 3.0, 4.0]), (74, [float("nan")] * 5),
             (75, [float("inf")] * 5), (76, [1.0, 2.0]), (None, rows[1][1])]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, n int")
    check(rows, whitening.whiten(table).collect(), 5)


def test_tables_without_variance(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert whitening.whiten(table).count() == 0
    assert whitening.whiten(table.limit(0)).count() == 0


def test_deviation_beyond_a_long_is_null(spark):
    table = spark.createDataFrame([(1, [0.0, 3e9]), (2, [1.0, 0.0]), (3, [0.0, 1.0])], "vec_id long, embedding array<double>")
    assert {r["vec_id"] for r in whitening.whiten(table).filter("deviation IS NULL").collect()} == {1, 2, 3}
    table = spark.createDataFrame([(1, [0.0, 3e6]), (2, [1.0, 0.0]), (3, [0.0, 1.0])], "vec_id long, embedding array<double>")
    assert whitening.whiten(table).filter("deviation IS NULL").count() == 0


def test_query_over_all_embeddings(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        rows = [(r["vec_id"], r["embedding"]) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
        check(rows, queries.whitened_embeddings(spark, folder).collect(), 64)
