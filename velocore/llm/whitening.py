"""Whitened principal components, found without ever forming the covariance matrix.

A block of directions is multiplied by the covariance in passes over the vectors,
each of which sends back one small matrix.  A Chebyshev recurrence over these
passes damps the part of the spectrum that is not wanted and lifts the rest;
then the block is made orthogonal and the covariance restricted to it is solved
(Rayleigh-Ritz).  This goes on until what is left over of each wanted direction
certifies it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Directions beyond those wanted, which make the wanted ones converge sooner.
SPARE = 16
#: A direction is certified when the covariance turns it by less than this part of the largest eigenvalue.
CERTIFIED = 1e-13
#: Components with less than this part of the largest variance are constant up to rounding.
CONSTANT = 1e-12
#: Larger components would overflow 64-bit sums.
LARGEST = 2.0**40


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def sum_over_rows(rows: DataFrame, term: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``term`` (a matrix of doubles) over all batches of vectors in ``rows``."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(term(_matrix(b["embedding"])) for b in batches if len(b))
        if np.ndim(total):
            yield pa.RecordBatch.from_pydict({"place": np.arange(total.size), "value": total.ravel()})

    cells = rows.select("embedding").mapInArrow(add, "place long, value double").groupBy("place").agg(F.sum("value")).collect()
    return np.array([value for _, value in sorted(cells)])


def centring(scale: int, shift: int, n: int, sums: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """A function that turns vectors into integer vectors less their mean."""
    # The mean in whole and fractional part, so that centring loses no digits.
    whole = sums // n
    rest = (sums - whole * n) / n
    whole = (whole - shift).astype(np.float64)
    return lambda vectors: np.floor(vectors * scale) - whole - rest


def covariance_times(rows: DataFrame, centred: Callable, n: int, block: np.ndarray) -> np.ndarray:
    """The product of the covariance of ``rows`` with a block of columns: one pass over the vectors."""

    def term(vectors: np.ndarray) -> np.ndarray:
        x = centred(vectors)
        return x.T @ (x @ block)

    return sum_over_rows(rows, term).reshape(block.shape) / n


def lowest_eigenvalue(product: Callable[[np.ndarray], np.ndarray], start: np.ndarray, steps: int = 6) -> float:
    """A safe lower bound of the spectrum from a few Lanczos steps."""
    basis, diagonal, beside = [start / np.linalg.norm(start)], [], []
    for _ in range(min(steps, len(start))):
        q = product(basis[-1][:, None])[:, 0]
        diagonal.append(q @ basis[-1])
        for _ in range(2):
            q = q - np.array(basis).T @ (np.array(basis) @ q)
        beside.append(np.linalg.norm(q))
        if beside[-1] <= CONSTANT * abs(diagonal[0]):
            break
        basis.append(q / beside[-1])
    ritz = np.linalg.eigvalsh(np.diag(diagonal) + np.diag(beside[:-1], 1) + np.diag(beside[:-1], -1))
    return max(0.0, ritz[0] - beside[-1])


def leading_eigenvectors(product: Callable[[np.ndarray], np.ndarray], dims: int, k: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a positive semidefinite operator, falling, and their unit eigenvectors as columns.

    ``product`` multiplies the operator with a block of columns.
    """
    random = np.random.default_rng(seed)
    k = min(k, dims)
    width = min(dims, k + SPARE)
    low = lowest_eigenvalue(product, random.normal(size=dims)) if width < dims else 0.0
    block = np.linalg.qr(random.normal(size=(dims, width)))[0]
    before, slow = np.inf, 0
    while True:
        image = product(block)
        small = block.T @ image
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        left = np.linalg.norm(image - block * values, axis=0)[:k].max()
        top = max(values[0], 0.0)
        # Rounding may keep a little more than CERTIFIED; then no further round lowers it.
        if left <= CERTIFIED * top or width == dims or (left <= 1e3 * CERTIFIED * top and left > before / 2):
            return np.maximum(values[:k], 0.0), block[:, :k]
        slow = slow + 1 if left > before / 10 else 0
        before = left
        if slow == 3:  # the spectrum is too flat for this block
            extra = random.normal(size=(dims, min(dims, 2 * width) - width))
            block = np.linalg.qr(np.hstack([block, extra]))[0]
            width, slow, before = block.shape[1], 0, np.inf
            continue
        # Damp what lies between ``low`` and the smallest value of the block.
        middle, half = (values[-1] + low) / 2, max((values[-1] - low) / 2, CONSTANT * top)
        # Keep the largest direction from drowning the others in rounding errors.
        degree = int(np.clip(16 / np.arccosh(max((top - middle) / half, 1.01)), 2, 12))
        last, now = block, (image - middle * block) / half
        for _ in range(degree - 1):
            last, now = now, 2 * (product(now) - middle * now) / half - last
        block = np.linalg.qr(now)[0]


def whiten(vectors: DataFrame, k: int = 32, scale: int = 64, shift: int = 1_000_000) -> DataFrame:
    """Project vectors on their leading principal components, each scaled to variance one.

    ``vectors`` has vec_id and embedding.  A component c counts as the integer
    floor(scale * c) + shift.  Returns for each vector and component (from 1, by
    falling variance) vec_id, component, n (the number of vectors), deviation (the
    sum over dimensions of (n * x - sum of x)**2, exact; null beyond 64 bits),
    whitened, explained (the component's share of all variance) and identity_error
    (how far the covariance of all whitened values is from the identity).

    Vectors that are null or empty, or have null, non-finite or enormous entries
    (2**40 and more), take no part, nor do those of another length than most.
    Directions in which all vectors agree have no variance to scale and are left out.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        f"size(embedding) > 0 AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < {LARGEST:.0f})"
    )
    result = (
        "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    )
    size = F.size("embedding")
    width = rows.groupBy(size.alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    if width is None:
        return vectors.sparkSession.createDataFrame([], result)
    dims, n = width
    rows = rows.where(size == dims)
    entry = F.floor(F.col("c") * scale) + shift
    sums = rows.select(F.posexplode("embedding").alias("place", "c")).groupBy("place").agg(F.sum(entry).alias("sum")).collect()
    sums = np.array([s for _, s in sorted(sums)], dtype=np.int64)

    centred = centring(scale, shift, n, sums)
    total = sum_over_rows(rows, lambda v: np.array([(centred(v) ** 2).sum()]))[0] / n
    values, basis = leading_eigenvectors(lambda block: covariance_times(rows, centred, n, block), dims, k)
    varies = values > CONSTANT * max(total, CONSTANT)
    values, basis = values[varies], basis[:, varies]
    if not len(values):
        return vectors.sparkSession.createDataFrame([], result)
    project = lambda v: centred(v) @ basis / np.sqrt(values)

    def moments(v: np.ndarray) -> np.ndarray:
        w = project(v)
        return np.vstack([w.T @ w, w.sum(axis=0)])

    *second, first = sum_over_rows(rows, moments).reshape(-1, len(values)) / n
    error = float(np.abs(np.array(second) - np.outer(first, first) - np.eye(len(values))).max())
    explained = values / total

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = _matrix(batch["embedding"])
            away = n * (np.floor(v * scale).astype(np.int64) + shift) - sums
            fits = (away.astype(np.float64) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
            deviation = pa.array((away * away).sum(axis=1), mask=~fits)
            at = np.repeat(np.arange(len(v)), len(values))
            yield pa.RecordBatch.from_pydict(
                {
                    "vec_id": batch["vec_id"].take(pa.array(at)),
                    "component": np.tile(np.arange(1, len(values) + 1, dtype=np.int32), len(v)),
                    "n": np.full(len(at), n),
                    "deviation": deviation.take(pa.array(at)),
                    "whitened": project(v).ravel(),
                    "explained": np.tile(explained, len(v)),
                    "identity_error": np.full(len(at), error),
                }
            )

    return rows.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").mapInArrow(write, result)
