"""Whitening of embeddings through the exact characteristic polynomial of their scatter.

Vectors become integers, so their scatter matrix is exact, whatever the order in which rows
are summed. Its components are found without rounding until the last step:

1. Spark sums the rows' integers and products.
2. Its characteristic polynomial is computed modulo many primes, each by a reduction to
   Hessenberg form, in Spark tasks. Chinese remaindering gives the integer coefficients.
3. All roots are real, so the sign changes of the shifted polynomial count the roots above a
   point exactly. Bisection isolates the largest roots to 80 bits.
4. Inverse iteration in 100 digits finds the null space of each root.

The matrix is as large as the vectors' dimensions squared, which no number of rows changes.
Steps 2 and 3 take time with the cube of the dimensions and more: they suit some hundreds.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal, localcontext
from math import isqrt, prod

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import job
from .common import read_table, stored

SCALE, OFFSET = 1024, 100_000
#: Bits after the point of a root, and bits of its value that are certain.
POINT, EXACT = 64, 80


def integers(vectors: np.ndarray) -> np.ndarray:
    """Entries as whole numbers: floor(SCALE * c) + OFFSET."""
    return np.floor(vectors.astype(np.float64) * SCALE).astype(np.int64) + OFFSET


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy())


def usable(vector: Column) -> Column:
    """True for vectors with entries, all of them finite numbers (below 2**50, so that they fit as integers)."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda c: F.coalesce(
        ~F.isnan(c) & (F.abs(c) < 2.0**50), F.lit(False))), F.lit(False))


def exact_sums(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Column sums, and sums of products of columns, as Python integers."""
    y = x - OFFSET
    most = int(np.abs(y).max(initial=0))
    # In float64 products and their sums are exact below 2**53, and much faster.
    if most * most * len(y) < 2**53:
        f = y.astype(np.float64)
        sums, products = y.sum(axis=0).astype(object), (f.T @ f).astype(np.int64).astype(object)
    else:
        y = y.astype(object)
        sums, products = y.sum(axis=0), y.T @ y
    n = len(y)
    shift = sums * OFFSET
    return sums + n * OFFSET, products + shift[:, None] + shift[None, :] + n * OFFSET * OFFSET


def scatter(vectors: DataFrame, dims: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Rows n, sums S, and n * sum(x x') - S S', all exact. ``vectors`` has one column."""
    upper = np.triu_indices(dims)

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = [0] * (1 + dims + len(upper[0]))
        for batch in batches:
            for at in range(0, len(batch), 1024):
                x = integers(_matrix(batch.iloc[at:at + 1024, 0]))
                s, products = exact_sums(x)
                total = [a + b for a, b in zip(total, [len(x), *s, *products[upper]])]
        if total[0]:
            yield pd.DataFrame({"place": range(len(total)), "total": list(map(Decimal, total))})

    found = (vectors.mapInPandas(sums, "place int, total decimal(38,0)").groupBy("place")
             .agg(F.sum("total").cast("decimal(38,0)").alias("total")).collect())
    total = [0] * (1 + dims + len(upper[0]))
    for row in found:
        total[row["place"]] = int(row["total"])
    n, s = total[0], np.array(total[1:dims + 1], object)
    products = np.zeros((dims, dims), object)
    products[upper] = total[dims + 1:]
    products = products + np.triu(products, 1).T
    return n, s, n * products - np.outer(s, s)


# ------------------------------------------------------ characteristic polynomial

def _is_prime(n: int) -> bool:
    return all(n % d for d in range(3, isqrt(n) + 1, 2))


def primes_above_product(bound: int) -> list[int]:
    """The largest odd primes below 2**31 whose product is above ``bound``."""
    found, candidate, product = [], 2**31 - 1, 1
    while product <= bound:
        if _is_prime(candidate):
            found.append(candidate)
            product *= candidate
        candidate -= 2
    return found


def polynomial_mod(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of det(x I - matrix) modulo a prime below 2**31, constant term first."""
    h = matrix % p
    d = len(h)
    for k in range(1, d - 1):
        pivots = np.flatnonzero(h[k:, k - 1])
        if not len(pivots):
            continue
        at = k + pivots[0]
        h[[k, at]] = h[[at, k]]
        h[:, [k, at]] = h[:, [at, k]]
        factors = h[k + 1:, k - 1] * pow(int(h[k, k - 1]), -1, p) % p
        h[k + 1:] = (h[k + 1:] - factors[:, None] * h[k] % p) % p
        h[:, k] = (h[:, k] + (h[:, k + 1:] * factors % p).sum(axis=1)) % p
    # Polynomials of the leading blocks, each from all smaller ones.
    blocks = np.zeros((d + 1, d + 1), np.int64)
    blocks[0, 0] = 1
    for k in range(1, d + 1):
        weights, below = np.empty(k, np.int64), 1
        for i in range(k - 1, -1, -1):
            weights[i] = h[i, k - 1] * below % p
            below = below * int(h[i, i - 1]) % p if i else below
        blocks[k, 1:] = blocks[k - 1, :-1]
        blocks[k] = (blocks[k] - (weights[:, None] * blocks[:k] % p).sum(axis=0)) % p
    return blocks[d]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients of det(x I - matrix) of a positive semidefinite integer matrix.

    Its roots are at least 0, so no coefficient is above (1 + trace / d) ** d.
    """
    d = len(matrix)
    primes = primes_above_product(2 * (int(np.trace(matrix)) // d + 2) ** d + 1)
    modulus = prod(primes)
    entries = [str(v) for v in matrix.ravel()]

    def residues(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        whole = np.array([int(v) for v in entries], object).reshape(d, d)
        for batch in batches:
            yield pd.DataFrame({"p": batch["p"], "c": [
                polynomial_mod((whole % int(p)).astype(np.int64), int(p)).tolist() for p in batch["p"]]})

    rows = (spark.createDataFrame([(p,) for p in primes], "p long").repartition(min(len(primes), 64))
            .mapInPandas(residues, "p long, c array<long>").collect())
    total = [0] * (d + 1)
    for row in rows:
        rest = modulus // row["p"]
        unit = rest * pow(rest, -1, row["p"])
        total = [t + unit * c for t, c in zip(total, row["c"])]
    return [c - modulus if 2 * c > modulus else c for c in (t % modulus for t in total)]


# -------------------------------------------------------------------------- roots

def roots_above(coefficients: list[int], point: int) -> int:
    """How many roots of a polynomial that has only real roots are above a point (Descartes)."""
    c = list(coefficients)
    for start in range(len(c) - 1):  # Taylor shift by Horner's rule
        for i in range(len(c) - 2, start - 1, -1):
            c[i] += point * c[i + 1]
    signs = [v > 0 for v in c if v]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def _sign_at(coefficients: list[int], point: int) -> int:
    value = 0
    for c in reversed(coefficients):
        value = value * point + c
    return (value > 0) - (value < 0)


def largest_roots(coefficients: list[int], most: int) -> list[int]:
    """The largest positive roots, falling, repeated by multiplicity, times 2**POINT."""
    d = len(coefficients) - 1
    c = [v << (POINT * (d - i)) for i, v in enumerate(coefficients)]
    top = -c[d - 1] + 1  # the sum of all roots
    found = []
    for rank in range(1, min(most, roots_above(c, 0)) + 1):
        low, high, n_low, n_high = 0, top, d, 0
        while high - low > max(1, low >> EXACT):
            middle = (low + high) // 2
            if n_low - n_high == 1:  # a single root: the sign tells its side
                above = n_high + (_sign_at(c, middle) * (-1) ** n_high < 0)
            else:
                above = roots_above(c, middle)
            low, n_low, high, n_high = ((middle, above, high, n_high) if above >= rank
                                        else (low, n_low, middle, above))
        found.append(high)
    return found


def components(matrix: np.ndarray, roots: list[int]) -> np.ndarray:
    """Unit eigenvectors of the roots, one a row; equal roots have orthogonal ones.

    The largest entry of each is positive.
    """
    d = len(matrix)
    with localcontext() as context:
        context.prec = 100
        exact = np.array([[Decimal(int(v)) for v in row] for row in matrix], object).reshape(d, d)
        found: list[np.ndarray] = []
        for root in roots:
            a = exact.copy()
            a[np.diag_indices(d)] -= Decimal(root) / (1 << POINT)
            order = list(range(d))
            for k in range(d):  # elimination with row exchanges, factors kept below the diagonal
                at = k + int(np.argmax(np.abs(a[k:, k])))
                a[[k, at]] = a[[at, k]]
                order[k], order[at] = order[at], order[k]
                if not a[k, k]:
                    a[k, k] = Decimal(10) ** -60
                a[k + 1:, k] /= a[k, k]
                a[k + 1:, k + 1:] -= np.outer(a[k + 1:, k], a[k, k + 1:])
            v = np.array([Decimal((i * i + 7 * len(found)) % 101 + 1) for i in range(d)], object)
            for _ in range(4):
                v = v[order]
                for k in range(d):
                    v[k] -= a[k, :k] @ v[:k] if k else 0
                for k in range(d - 1, -1, -1):
                    v[k] = (v[k] - (a[k, k + 1:] @ v[k + 1:] if k < d - 1 else 0)) / a[k, k]
                v = v / max(abs(v))
                for other in found:
                    v = v - (v @ other) * other
                v = v / (v @ v).sqrt()
            found.append(v if v[int(np.argmax(np.abs(v)))] > 0 else -v)
        return np.array(found, np.float64).reshape(len(found), d)


# ---------------------------------------------------------------------- whitening

def squares(x: np.ndarray) -> list[Decimal]:
    """Exact sum of squares of each row."""
    if int(np.abs(x).max(initial=0)) ** 2 * x.shape[1] >= 2**63:
        x = x.astype(object)
    return [Decimal(int(v)) for v in (x * x).sum(axis=1)]


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
           most: int = 8) -> DataFrame:
    """Each usable vector in whitened coordinates.

    Columns: the id; ``n`` rows used; ``deviation``, the sum of squares of n * x - S over the
    dimensions; ``whitened`` and ``explained``, one entry for each component by falling variance; and
    ``identity_error``, the largest difference of the whitened vectors' covariance from the
    identity. Null vectors and vectors with null or non-finite entries are left out, and so are
    those that don't have as many entries as most have. Repeated rows count as often as they
    occur. Components without variance don't exist, so vectors that are all equal have none. An empty table
    gives an empty result.
    """
    spark = vectors.sparkSession
    schema = f"id {vectors.schema[id_col].dataType.simpleString()}, n long, deviation decimal(38,0), whitened array<double>"
    result = f"{id_col}", "n", "deviation", "whitened", "explained", "identity_error"
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("v")).where(usable(F.col("v")))
    size = rows.groupBy(F.size("v").alias("d")).count().orderBy(F.desc("count"), "d").first()
    if size is None:
        return spark.createDataFrame([], schema + ", explained array<double>, identity_error double").toDF(
            id_col, *result[1:])
    rows = rows.where(F.size("v") == size["d"])
    n, sums, matrix = scatter(rows.select("v"), size["d"])
    roots = largest_roots(characteristic_polynomial(spark, matrix), most)
    axes = components(matrix, roots)
    # The scatter is n * n times the covariance.
    lengths = np.array([float(Decimal(r) / (1 << POINT)) for r in roots])
    axes = axes / np.sqrt(lengths)[:, None]
    explained = [float(Decimal(r) / (1 << POINT) / int(np.trace(matrix))) for r in roots]
    sums = sums.astype(np.int64)

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                apart = n * integers(_matrix(batch["v"])) - sums
                yield pd.DataFrame({"id": batch["id"], "n": n, "deviation": squares(apart),
                                    "whitened": list(apart.astype(np.float64) @ axes.T)})

    white = stored(rows.mapInPandas(project, schema), "whitening")
    k = len(roots)
    errors = [F.abs(F.covar_pop(F.get("whitened", F.lit(i)), F.get("whitened", F.lit(j))) - float(i == j))
              for i in range(k) for j in range(i, k)]
    error = max(white.agg(*errors).first()) if errors else None
    return white.select(F.col("id").alias(id_col), "n", "deviation", "whitened",
                        F.array(*map(F.lit, explained)).cast("array<double>").alias("explained"),
                        F.lit(error).cast("double").alias("identity_error"))


@job
def run_whitening(spark: SparkSession, root: str) -> DataFrame:
    """One row for each stored embedding and component. Deviations beyond 64 bits are null."""
    white = whiten(read_table(spark, root, "embeddings"))
    return white.select("vec_id", "n", "deviation", "identity_error", F.posexplode(
        F.arrays_zip("whitened", "explained")).alias("at", "c")).select(
            "vec_id", (F.col("at") + 1).alias("component"), "n",
            F.col("deviation").try_cast("long").alias("deviation"), F.col("c.whitened").alias("whitened"),
            F.col("c.explained").alias("explained"), "identity_error")
