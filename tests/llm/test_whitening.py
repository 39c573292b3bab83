"""Whitened vectors against a direct eigendecomposition of the covariance."""

import numpy as np
import pytest

from hygrotherm.llm import whitening
from tests.llm.texts import save


def usable(row):
    return row is not None and None not in row and np.isfinite(row).all()


def expected(rows, components=4):
    """n, deviation of each row, and the components of all distinct rows, computed directly."""
    x = [[int(np.floor(256 * float(np.float32(c)))) for c in r] for r in rows]
    distinct = np.array(sorted({tuple(r) for r in x}), dtype=float)
    n, sums = len(distinct), distinct.sum(axis=0).astype(int).tolist()
    centred = distinct - distinct.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    deviations = [sum((n * c - s) ** 2 for c, s in zip(r, sums, strict=True)) for r in x]
    white = (np.array(x) - distinct.mean(axis=0)) @ vectors[:, ::-1][:, :components]
    return n, deviations, white, values[::-1][:components], values.sum()


@pytest.mark.parametrize("dimensions", [1, 3, 64])
def test_report(spark, scratch_dir, dimensions):
    rng = np.random.default_rng(dimensions)
    rows = (rng.standard_normal((700, dimensions)) * rng.uniform(0.05, 1, dimensions)).astype(np.float32).tolist()
    rows += [rows[0]] * 300 + [None, [], [float("nan")] * dimensions, [None] * dimensions, [float("inf")] * dimensions, [0.5] * 99]
    table = spark.createDataFrame([(i, r, 0) for i, r in enumerate(rows)], "vec_id bigint, embedding array<float>, component int")
    save(table.repartition(5), scratch_dir, "embeddings")
    found = whitening.whitening_report(spark, scratch_dir).collect()
    kept = [i for i, r in enumerate(rows) if usable(r) and len(r) == dimensions]
    n, deviations, white, values, total = expected([rows[i] for i in kept])
    k = min(4, dimensions)
    assert sorted((r["vec_id"], r["component"]) for r in found) == [(i, c + 1) for i in kept for c in range(k)]
    place = {i: p for p, i in enumerate(kept)}
    got = np.zeros((len(kept), k))
    for r in found:
        assert (r["n"], r["deviation"]) == (n, deviations[place[r["vec_id"]]])
        assert r["explained"] == pytest.approx(values[r["component"] - 1] / total)
        assert r["identity_error"] < 1e-9
        got[place[r["vec_id"]], r["component"] - 1] = r["whitened"]
    white /= np.sqrt(values)
    signs = np.sign((got * white).sum(axis=0))
    np.testing.assert_allclose(got, white * signs, atol=1e-9)


@pytest.mark.parametrize("rows", [[], [None], [[0.1, 0.2]], [[0.1, 0.2]] * 3 + [[3e38, 1.0]]])
def test_tables_without_variance(spark, scratch_dir, rows):
    save(spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "vec_id bigint, embedding array<float>"), scratch_dir, "embeddings")
    found = whitening.whitening_report(spark, scratch_dir).collect()
    assert len(found) == 2 * sum(r == [0.1, 0.2] for r in rows)
    assert all((r["n"], r["deviation"], r["whitened"], r["explained"]) == (1, 0, None, None) for r in found)


def test_partial_spectra_merge_to_the_whole(spark):
    """Few distinct values give equal and zero eigenvalues on the way."""
    rng = np.random.default_rng(5)
    x = rng.integers(-2, 3, (400, 6))
    x[:, 3] = 7
    x[:, 4] = x[:, 0] - x[:, 1]
    whole = whitening.add_vectors(None, x)
    parts = [whitening.add_vectors(None, p) for p in np.array_split(x, 7)]
    merged = parts[0]
    for part in parts[1:]:
        merged = whitening.merge_spectra(merged, part)
    scatter = np.cov(x.T, bias=True) * len(x)
    for state in (whole, merged):
        vectors = state["vectors"]
        np.testing.assert_allclose(vectors * state["values"] @ vectors.T, scatter, atol=1e-9)
        np.testing.assert_allclose(vectors.T @ vectors, np.eye(6), atol=1e-12)
