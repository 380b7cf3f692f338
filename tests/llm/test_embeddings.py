"""Hard negatives and whitening against plain NumPy on invented vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from topicflow.llm import hard_negatives
from topicflow.llm.hard_negatives import mine_hard_negatives, product_bounds, rotation, sign_codes
from topicflow.llm.whitening import characteristic_polynomial, largest_roots, null_vectors, whiten

SCHEMA = "vec_id bigint, embedding array<float>, label int"
ODD = [(900, None, 1), (902, [float("nan")] * 6, 1), (904, [1.0, None] * 3, 1), (906, [1.0], 2), (908, [float("inf")] * 6, 2)]


def rows(n=240, d=6):
    rng = np.random.default_rng(3)
    return [(i, (rng.normal(size=d) + (i % 4 == 0)).astype("float32").tolist(), i % 4) for i in range(n)]


def test_intervals_hold_the_true_products():
    rng = np.random.default_rng(0)
    for d in (5, 64, 130):
        x, q, turn = rng.integers(-90, 90, (200, d)).astype(float), rng.integers(-90, 90, d).astype(float), rotation(d)
        x[0] = 0
        codes, alignment = sign_codes(x, turn)
        for anchor in (q, np.zeros(d), x[5]):
            estimate, spread = product_bounds(codes, alignment, (x * x).sum(1), anchor, turn)
            assert (np.abs(x @ anchor - estimate) <= spread).all()


@pytest.mark.parametrize("cell", [32_768, 50])
def test_hard_negatives_equal_all_products(spark, monkeypatch, cell):
    monkeypatch.setattr(hard_negatives, "_CELL", cell)
    monkeypatch.setattr(hard_negatives, "_BLOCK", cell // 10)
    vectors = rows() + [(300 + i, rows()[7][1], i % 2) for i in range(20)]  # twenty equal vectors: ties
    frame = spark.createDataFrame([*vectors, vectors[8], vectors[30], *ODD, (910, [1.0] * 6, None)], SCHEMA)
    x = np.array([np.floor(256 * np.array(v, float)) for _, v, _ in vectors]).astype(int)
    ids, label = np.array([i for i, *_ in vectors]), np.array([k for *_, k in vectors])
    expected = set()
    for a in np.flatnonzero(ids % 10 == 0):
        score = x @ x[a]
        order = [i for i in np.lexsort((ids, -score)) if i != a]
        for p in [i for i in order if label[i] == label[a]][:5]:
            hard = [i for i in order if label[i] != label[a] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]][:3]
            expected |= {(ids[a], ids[p], rank, ids[i], score[p], score[i]) for rank, i in enumerate(hard, 1)}
    got = [tuple(r) for r in mine_hard_negatives(frame, F.col("id") % 10 == 0).where("anchor_id < 900").collect()]
    assert len(got) == len(set(got)) and set(got) == expected
    assert mine_hard_negatives(frame.limit(0), F.col("id") % 10 == 0).count() == 0


def test_whitening_equals_an_eigenvalue_solver_over_different_vectors(spark):
    vectors = rows()
    frame = spark.createDataFrame([(*v, "x") for v in [*vectors, *[(500 + i, vectors[0][1], 0) for i in range(100)], *ODD]], SCHEMA + ", component string")
    x = {i: np.floor(256 * np.array(v, float)) for i, v, _ in vectors}
    fit = np.array(list(x.values()))
    variance, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    got = whiten(frame).collect()
    assert len(got) == 4 * 340 and {r["n"] for r in got} == {240} and max(r["identity_error"] for r in got) < 1e-9
    signs = {}
    for r in got:
        v = x[r["vec_id"] if r["vec_id"] < 500 else 0]
        k = -r["component"]
        value = (v - fit.mean(0)) @ directions[:, k] / np.sqrt(variance[k])
        signs.setdefault(k, np.sign(value * r["whitened"]))
        assert abs(value * signs[k] - r["whitened"]) < 1e-9 and abs(r["explained"] - variance[k] / variance.sum()) < 1e-12
        assert int(r["deviation"]) == int(((240 * v - fit.sum(0)) ** 2).sum())


def test_tables_without_variance_have_no_components(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0], 0) for i in range(3)], SCHEMA)
    assert whiten(same).count() == 0 and whiten(same.limit(0)).count() == 0
    line = whiten(same.union(spark.createDataFrame([(9, [2.0, 2.0], 0)], SCHEMA))).collect()  # varies in one direction only
    assert {r["component"] for r in line} == {1} and {round(r["explained"], 12) for r in line} == {1.0}


def test_repeated_roots_and_their_components(spark):
    rng = np.random.default_rng(1)
    basis = np.array([[1, 1, 1, 1], [1, -1, 1, -1], [1, 1, -1, -1], [1, -1, -1, 1]])  # at right angles, length 2
    scatter = (basis.T @ np.diag([7, 7, 7, 2]) @ basis).astype(object)
    polynomial = characteristic_polynomial(spark, scatter)
    assert np.allclose(np.array(polynomial[::-1], float), np.poly([28, 28, 28, 8]))
    roots = largest_roots(polynomial, 4, int(np.trace(scatter)))
    assert [r / 2**40 for r in roots] == pytest.approx([28, 28, 28, 8])
    v = null_vectors(scatter, roots)
    assert np.allclose(v.T @ v, np.eye(4)) and np.allclose(scatter.astype(float) @ v, v * [28, 28, 28, 8])
    wide = rng.integers(-(10**9), 10**9, (12, 12)).astype(object)
    wide = wide.T @ wide
    assert sum(c * 12345**k for k, c in enumerate(characteristic_polynomial(spark, wide))) == determinant(12345 * np.eye(12, dtype=int).astype(object) - wide)


def determinant(a) -> int:
    """Exact determinant of whole numbers, by elimination without fractions."""
    a, previous = [list(map(int, row)) for row in a], 1
    for k in range(len(a) - 1):
        for i in range(k + 1, len(a)):
            for j in range(k + 1, len(a)):
                a[i][j] = (a[i][j] * a[k][k] - a[i][k] * a[k][j]) // previous
        previous = a[k][k]
    return a[-1][-1]
