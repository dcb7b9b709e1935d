"""Whitened embeddings against plain NumPy, and exact products against Python."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from roomscope.llm import whitening

SCHEMA = "vec_id long, embedding array<float>"


def whitened(spark, rows, schema=SCHEMA):
    table = spark.createDataFrame(rows, schema).withColumns({c: F.lit("extra") for c in ("vector", "n", "component", "packed", "dim")})
    return whitening.whiten_embeddings(table)


@pytest.mark.parametrize("high", [1, 200, 70_000, 1 << 45])
def test_products_of_bit_planes_are_exact(high):
    rng = np.random.default_rng(high)
    steps = rng.integers(0, high, (301, 5), endpoint=True).astype(np.min_scalar_type(high))
    bits = np.array([int(c.max()).bit_length() for c in steps.T])
    got = whitening.bit_plane_products(steps, bits)
    exact = steps.astype(object)
    for i in range(5):
        for j in range(i, 5):
            assert sum(int(m[i, j]) << (whitening.PART_BITS * p) for p, m in got.items()) == sum(exact[:, i] * exact[:, j])


def test_whitening_equals_plain_covariance(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.standard_normal((400, 20)) * np.linspace(1, 300, 20)).astype(np.float32)
    vectors[7] = vectors[3]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(0, vectors[0].tolist())]
    got = whitened(spark, rows).toPandas()
    assert len(got) == 401 * 16 and got["identity_error"].max() < 1e-12
    steps = np.floor(vectors.astype(float) * 64).astype(np.int64)
    fit = np.unique(steps, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    values, components = np.linalg.eigh(centred.T @ centred / n)
    want = ((steps - sums / n) @ components[:, ::-1][:, :16]) / np.sqrt(values[::-1][:16])
    table = got.drop_duplicates(["vec_id", "component"]).pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(np.abs(table), np.abs(want), atol=1e-8)
    share = got.drop_duplicates("component").sort_values("component")["explained"]
    assert np.allclose(share, values[::-1][:16] / values.sum(), rtol=1e-9)
    deviation = got.drop_duplicates("vec_id").set_index("vec_id")["deviation"]
    exact = ((n * steps.astype(object) - sums) ** 2).sum(axis=1)
    assert [deviation[i] for i in range(400)] == exact.tolist() and set(got["n"]) == {n}


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 2.0]), (2, [3.0, 2.0]), (2, [3.0, 2.0]), (None, [2.0, 2.0]), (3, None), (4, [1.0, None]), (5, [nan, 1.0]),
            (6, [inf, 1.0]), (7, []), (8, [1.0])]
    got = whitened(spark, rows).collect()
    assert sorted((r["vec_id"] or 0, r["component"]) for r in got) == [(0, 1), (0, 2), (1, 1), (1, 2), (2, 1), (2, 1), (2, 2), (2, 2)]
    assert {r["n"] for r in got} == {3}
    # The second dimension never varies.
    assert all((r["whitened"] is None) == (r["component"] == 2) for r in got)
    assert whitened(spark, []).count() == 0
    assert whitened(spark, [(1, None)]).count() == 0
    assert [r["whitened"] for r in whitened(spark, [(1, [1.0])]).collect()] == [None]


def test_huge_entries(spark):
    got = whitened(spark, [(1, [1e30, 1.0]), (2, [-1e30, 2.0]), (3, [0.0, 5.0])]).where("component = 1").orderBy("vec_id").collect()
    assert [r["deviation"] for r in got][:2] == [None, None]
    assert np.isclose(abs(got[0]["whitened"]), 1.5 ** 0.5) and abs(got[2]["whitened"]) < 1e-9
