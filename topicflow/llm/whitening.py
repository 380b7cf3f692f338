"""Whitening of embeddings by exact principal components.

The scatter of whole-number vectors is a matrix of whole numbers, so its
characteristic polynomial can be had exactly: modulo many primes by reduction
to Hessenberg form, then put together by the Chinese remainder theorem.  All
roots of it are real, which lets Descartes' rule of signs count them in any
range, and halving ranges isolates the largest ones to any precision.  The
matrix less such a root has a null space, and inverse iteration finds the
component in it.  Nothing here depends on how rows are dealt to tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from decimal import Decimal, localcontext

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.llm.vectors import matrix, stored, whole_vectors

_SCHEMA = "vec_id bigint, component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double"
#: Binary places to which roots are isolated; the matrix holds whole numbers.
_PLACES = 40


def _primes(bits: float) -> list[int]:
    """Primes just below 2**31 whose product has more than ``bits`` bits."""
    small = [p for p in range(3, 46_400, 2) if all(p % q for q in range(3, math.isqrt(p) + 1, 2))]
    found, p = [], 2**31 - 1
    while len(found) * 30.9 <= bits:
        if all(p % q for q in small):
            found.append(p)
        p -= 2
    return found


def polynomial_modulo(a: np.ndarray, p: int) -> list[int]:
    """Coefficients of det(xI - a) modulo the prime ``p`` below 2**31, from the constant one up."""
    a, d = a % p, len(a)
    for k in range(1, d - 1):  # similar matrices with zeros below the first subdiagonal
        rows = np.flatnonzero(a[k:, k - 1])
        if not len(rows):
            continue
        pivot = k + rows[0]
        a[[k, pivot]] = a[[pivot, k]]
        a[:, [k, pivot]] = a[:, [pivot, k]]
        factor = a[k + 1 :, k - 1] * pow(int(a[k, k - 1]), -1, p) % p
        a[k + 1 :] = (a[k + 1 :] - factor[:, None] * a[k] % p) % p
        a[:, k] = (a[:, k] + (a[:, k + 1 :] * factor % p).sum(1)) % p
    polynomials = np.zeros((d + 1, d + 1), np.int64)  # of the leading minors
    polynomials[0, 0] = 1
    for k in range(d):
        polynomials[k + 1, 1:] = polynomials[k, :-1]
        product = 1
        for i in range(k, -1, -1):
            polynomials[k + 1] = (polynomials[k + 1] - int(a[i, k]) * product % p * polynomials[i]) % p
            product = product * int(a[i, i - 1]) % p
    return polynomials[d].tolist()


def characteristic_polynomial(spark: SparkSession, scatter: np.ndarray) -> list[int]:
    """The exact coefficients of det(xI - scatter), a matrix of Python integers without negative eigenvalues.

    The primes are dealt over tasks: their number grows with the dimensions,
    not with the rows behind the matrix.
    """
    d, trace = len(scatter), int(np.trace(scatter))
    # With roots of 0 or more and this sum, no coefficient is larger than if all roots were equal.
    bits = max(math.log2(math.comb(d, k)) + k * (math.log2(trace or 1) - math.log2(d) + 1e-9) for k in range(d + 1)) + 8
    primes = _primes(max(bits, 1))

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for p in batch.column(0).to_pylist():
                yield pa.RecordBatch.from_pydict({"p": [p], "c": [polynomial_modulo((scatter % p).astype(np.int64), p)]})

    dealt = spark.createDataFrame([(p,) for p in primes], "p bigint").repartition(min(len(primes), 32))
    residues = {r["p"]: r["c"] for r in dealt.mapInArrow(reduce, "p bigint, c array<bigint>").collect()}
    product = math.prod(primes)
    weights = {p: product // p * pow(product // p, -1, p) for p in primes}
    sums = [sum(residues[p][k] * weights[p] for p in primes) % product for k in range(d + 1)]
    return [c - product if 2 * c > product else c for c in sums]


def _roots_above(polynomial: list[int], x: int) -> int:
    """How many roots are above ``x``, by the changes of sign after moving ``x`` to 0; exact if all roots are real."""
    c = list(polynomial)
    for i in range(len(c) - 1):
        for j in range(len(c) - 2, i - 1, -1):
            c[j] += x * c[j + 1]
    signs = [v > 0 for v in c if v]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int, top: int) -> list[int]:
    """The ``count`` largest positive roots, each ``2**_PLACES`` times and rounded down; none is above ``top``.

    A root that comes several times is listed as often.
    """
    d = len(polynomial) - 1
    moved = [c << _PLACES * (d - k) for k, c in enumerate(polynomial)]
    count, roots, seen = min(count, _roots_above(moved, 0)), [], {}
    for k in range(1, count + 1):
        low, high = 0, (top << _PLACES) + 1
        while high - low > 1:
            middle = (low + high) // 2
            if middle not in seen:
                seen[middle] = _roots_above(moved, middle)
            low, high = (middle, high) if seen[middle] >= k else (low, middle)
        roots.append(low)
    return roots


def null_vectors(scatter: np.ndarray, roots: list[int]) -> np.ndarray:
    """A unit vector for each root, as columns: at right angles to each other, and the largest entry positive."""
    d, found = len(scatter), []
    with localcontext() as context:
        context.prec = 2 * len(str(int(np.trace(scatter)) << _PLACES)) + 30
        half = Decimal(2) ** -(_PLACES + 1)
        exact = np.array([[Decimal(int(v)) for v in row] for row in scatter], object).reshape(d, d)
        for root in roots:
            shifted = exact - np.diag([Decimal(root) / 2**_PLACES + half] * d)  # never singular: a root that is a fraction is whole
            # Another start for each, or the vectors of a root that comes several times would all be the same one.
            v = np.array([Decimal(c) for c in np.random.default_rng(len(found)).normal(size=d).tolist()], object)
            for _ in range(3):
                a = np.column_stack([shifted, v])
                for k in range(d):
                    pivot = k + max(range(d - k), key=lambda i: abs(a[k + i, k]))
                    a[[k, pivot]] = a[[pivot, k]]
                    a[k + 1 :, k:] -= np.outer(a[k + 1 :, k] / a[k, k], a[k, k:])
                for k in range(d - 1, -1, -1):
                    v[k] = (a[k, d] - (a[k, k + 1 : d] * v[k + 1 :]).sum()) / a[k, k]
                for _ in range(2):
                    for other in found:
                        v = v - other * (other * v).sum()
                    v = v / (v * v).sum().sqrt()
            found.append(v if max(v, key=abs) > 0 else -v)
        return np.array([[float(c) for c in v] for v in found]).reshape(len(found), d).T


def _products(x: np.ndarray) -> np.ndarray:
    """x'x in Python integers.  Blocks whose sums stay below 2**53 are multiplied as doubles, which is exact and fast."""
    total, most = np.zeros((x.shape[1],) * 2, object), int(np.abs(x).max(initial=0))
    rows = 2**53 // max(most * most, 1)
    if not rows:
        return x.astype(object).T @ x.astype(object)
    for at in range(0, len(x), rows):
        block = x[at : at + rows].astype(float)
        total = total + (block.T @ block).astype(np.int64).astype(object)
    return total


def _scatter(fit: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of vectors, sums by dimension, and n*x'x less the product of the sums, which is n**2 times the covariance."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if len(batch):
                total = total + _products(np.column_stack([np.ones(len(batch), np.int64), matrix(batch.column(0))]))
        if isinstance(total, np.ndarray):
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total[i, j].tolist(), pa.decimal128(38, 0))], ["i", "j", "v"])

    sums = fit.mapInArrow(add, "i int, j int, v decimal(38,0)").groupBy("i", "j").agg(F.sum("v").alias("v")).collect()  # one row for two dimensions
    size = 1 + max((r["j"] for r in sums), default=0)
    total = np.zeros((size, size), object)
    for r in sums:
        total[r["i"], r["j"]] = total[r["j"], r["i"]] = int(r["v"])
    n, s = int(total[0, 0]), total[0, 1:]
    return n, s, n * total[1:, 1:] - np.outer(s, s)


def whiten(vectors: DataFrame, components: int = 4, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Each vector's coordinates along the largest principal components, scaled to unit variance.

    Components c of vectors become ``floor(scale * c)``.  The covariance is that
    of all different vectors, each once, whatever their copies.  One row for
    each vector and component (from 1, by falling variance): ``n`` different
    vectors, ``deviation`` (the squared distance to the mean, times n squared,
    exact), ``whitened``, ``explained`` (the component's share of the whole
    variance) and ``identity_error`` (how far the covariance of the whitened
    different vectors is from the identity at most).

    Vectors that are null, hold null or non-finite components or have another
    length than most are left out.  Components without variance are none, so
    an empty table, or one of equal vectors only, gives no rows.  Repeated rows
    stay.  The work on the matrix, beyond the tasks, grows with the dimensions
    alone; it takes seconds for some hundred.
    """
    spark = vectors.sparkSession
    rows = whole_vectors(vectors, scale, vector_col, id=("bigint", id_col))
    fit = stored(rows.select("x").distinct(), "different_vectors")
    n, sums, scatter = _scatter(fit)
    trace = int(np.trace(scatter))
    if not trace:
        return spark.createDataFrame([], _SCHEMA)
    roots = largest_roots(characteristic_polynomial(spark, scatter), components, trace)
    variance = np.array([float(Decimal(2 * r + 1) / 2 ** (_PLACES + 1)) for r in roots])
    directions = null_vectors(scatter, roots) / np.sqrt(variance)
    explained = variance / float(trace)
    most = max(map(abs, sums))

    def centred(x: np.ndarray) -> np.ndarray:
        """n*x less the sums, in 64-bit integers unless these are too small."""
        wide = (n * int(np.abs(x).max(initial=0)) + most) ** 2 * x.shape[1] >= 2**63
        return n * x.astype(object if wide else np.int64) - sums.astype(object if wide else np.int64)

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(roots) + 1,) * 2)
        for batch in batches:
            if len(batch):
                w = np.column_stack([np.ones(len(batch)), centred(matrix(batch.column(0))).astype(float) @ directions])
                total += w.T @ w
        yield pa.RecordBatch.from_pydict({"k": list(range(total.size)), "v": total.ravel()})

    added = fit.mapInArrow(moments, "k bigint, v double").groupBy("k").agg(F.sum("v").alias("v")).orderBy("k").collect()
    total = np.array([r["v"] for r in added]).reshape(len(roots) + 1, -1) / n
    error = float(np.abs(total[1:, 1:] - np.outer(total[0, 1:], total[0, 1:]) - np.eye(len(roots))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(roots)
        for batch in batches:
            x = centred(matrix(batch.column(1)))
            row = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(row)),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(row), n)),
                    pa.array((x * x).sum(1).tolist(), pa.decimal128(38, 0)).take(pa.array(row)),
                    pa.array((x.astype(float) @ directions).ravel()),
                    pa.array(np.tile(explained, len(x))),
                    pa.array(np.full(len(row), error)),
                ],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return rows.mapInArrow(project, _SCHEMA)
