import math
import random

import numpy as np
import pytest

from landwise.llm.queries import whitened_embeddings
from landwise.llm.whitening import exact_product, fit, refined_eigenvectors, whiten

SCHEMA = "vec_id bigint, embedding array<float>, x string, id string, whitened int"


def random_symmetric(values, seed):
    q = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))[0].astype(np.longdouble)
    for _ in range(3):  # orthogonal beyond double precision
        q = q + q @ (np.eye(len(q), dtype=np.longdouble) - q.T @ q) / 2
    a = (q * np.array(values, dtype=np.longdouble)) @ q.T
    return (a + a.T) / 2


@pytest.mark.parametrize("values", [
    [9, 5, 4, 2, 1, 0.5],
    [7, 7, 7, 3, 3, 1],
    [5, 5 + 1e-9, 5 - 1e-9, 5 + 1e-12, 2, 2 + 1e-10],
    [1e6, 1e6 + 1e-3, 1, 1 + 1e-8, 1e-3, 0],
    [0, 0, 0], [4]])
def test_eigenvectors_are_exact_also_in_clusters(values):
    a = random_symmetric(values, len(values))
    found, x = refined_eigenvectors(a)
    size = max(values) or 1
    assert abs(found - np.sort(np.array(values, dtype=np.longdouble))[::-1]).max() < 1e-17 * size
    assert abs(x.T @ x - np.eye(len(a))).max() < 1e-17
    assert abs(a @ x - x * found).max() < 1e-17 * size


def test_products_are_exact():
    small, large = np.array([[3, -2], [5, 7]]), np.array([[2 ** 40 + 1, 3], [-2 ** 41, 2 ** 45 - 1]])
    for a in (small, large):
        exact = [[sum(int(r[i]) * int(r[j]) for r in a) for j in (0, 1)] for i in (0, 1)]
        assert exact_product(a, a).tolist() == exact


def rows_with_odd_ones():
    dice = random.Random(4)
    rows = [(i, [dice.gauss(0, 1 + k) + 30 * (k == 2) for k in range(6)]) for i in range(300)]
    rows += [(1000 + i, rows[7][1]) for i in range(200)]
    return rows + [(2000, None), (2001, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (2002, [math.nan] * 6),
                   (2003, [math.inf] + [0.0] * 5), (None, rows[3][1]), (2005, []), (2006, [1.0, 2.0])]


def test_query_equals_direct_computation(spark, tmp_path):
    rows = rows_with_odd_ones()
    spark.createDataFrame([(i, v, "a", "b", 1) for i, v in rows], SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    good = [(i, tuple(math.floor(256 * float(np.float32(c))) for c in v)) for i, v in rows
            if v and len(v) == 6 and all(c is not None and math.isfinite(c) for c in v)]
    fitted = sorted({x for _, x in good})
    n, sums = len(fitted), [sum(c) for c in zip(*fitted, strict=True)]
    centred = np.array(fitted, dtype=float) - np.array(sums) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    got = whitened_embeddings(spark, str(tmp_path)).collect()
    assert len(got) == 4 * len(good) and {r.component for r in got} == {1, 2, 3, 4}
    by_id = dict(good)
    sign = {}
    for r in got:
        x, e, v = by_id[r.vec_id], values[-r.component], vectors[:, -r.component]
        assert r.n == n and r.deviation == sum((n * c - s) ** 2 for c, s in zip(x, sums, strict=True))
        wanted = (np.array(x) - np.array(sums) / n) @ v / math.sqrt(e)
        flip = sign.setdefault(r.component, 1 if wanted * r.whitened >= 0 else -1)
        assert r.whitened == pytest.approx(flip * wanted, abs=1e-9)
        assert r.explained == pytest.approx(e / values.sum(), rel=1e-10)
        assert 0 <= r.identity_error < 1e-10


def test_flat_and_empty_tables(spark, tmp_path):
    same = spark.createDataFrame([(1, [1.0, 2.0], "", "", 0), (2, [1.0, 2.0], "", "", 0)], SCHEMA)
    model = fit(same)
    assert model.n == 1 and len(model.components) == 0
    assert [(r.vec_id, int(r.deviation), r.whitened) for r in whiten(same, model).collect()] == [(1, 0, []), (2, 0, [])]
    assert fit(same.limit(0)) is None
    same.limit(0).write.parquet(f"{tmp_path}/embeddings.parquet")
    empty = whitened_embeddings(spark, str(tmp_path))
    assert empty.collect() == [] and "identity_error" in empty.columns
