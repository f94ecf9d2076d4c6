"""Whitening of embeddings on their leading principal components, found by FEAST contour integration.

Spark gathers the covariance in two passes over the vectors: exact sums first,
then products of centred entries, added up per cell.  Only that matrix, whose
size follows the number of dimensions and not of rows, reaches the driver.

There an interval that holds the wanted eigenvalues is cut off by inertia counts.
A quadrature along a circle around it solves complex shifted systems, which
projects random vectors onto the eigenspace inside; Rayleigh-Ritz extracts the
components.  This repeats until residuals vanish and the interval's inertia
confirms that no eigenvalue was missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import DataFrame, SparkSession

from accesslens.llm import documents

COMPONENTS = 8
SCALE, SHIFT = 1024, 100_000
# Largest size of an entry; more is cut off, so that whole-number sums stay exact.
LARGEST = float(1 << 40)
NODES = 8
SEED = 7


def usable(vectors: DataFrame, column: str) -> tuple[DataFrame, int]:
    """Rows whose vector has entries, all finite, and as many as most vectors have (more of them on a tie); and that number."""
    entries = F.col(column)
    whole = vectors.where(entries.isNotNull() & (F.size(entries) > 0))
    whole = whole.where(F.forall(entries, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) != float("inf")), F.lit(False))))
    common = whole.groupBy(F.size(entries).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    dimensions = common["size"] if common else 0
    return whole.where(F.size(entries) == dimensions), dimensions


def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Small slices of the batches, so that wide vectors take little memory."""
    return (b.slice(at, documents.ROWS_AT_ONCE) for b in batches for at in range(0, b.num_rows, documents.ROWS_AT_ONCE))


def grid(column: pa.Array, dimensions: int) -> np.ndarray:
    """Vectors as whole numbers on a grid of 1/SCALE, one row each."""
    entries = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, dimensions)
    return np.floor(np.clip(SCALE * entries, -LARGEST, LARGEST)).astype(np.int64) + SHIFT


def summed(vectors: DataFrame, column: str, dimensions: int) -> tuple[int, list[int]]:
    """Number of vectors and the exact sum of each dimension on the grid."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, np.zeros(dimensions, object)
        for batch in parts(batches):
            n, total = n + batch.num_rows, total + grid(batch.column(0), dimensions).sum(0).astype(object)
        if n:
            yield pa.RecordBatch.from_pydict({"cell": range(-1, dimensions), "total": [str(n), *map(str, total)]})

    cells = vectors.select(column).mapInArrow(add, "cell bigint, total string").groupBy("cell").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    found = {r["cell"]: int(r["total"]) for r in cells.collect()}
    return found.get(-1, 0), [found.get(d, 0) for d in range(dimensions)]


def deviations(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """n times the distance of each entry from its mean, as exact whole numbers."""
    if n * max(int(np.abs(x).max(initial=0)), 1) < 1 << 61:
        return n * x - np.array(sums, np.int64)
    return n * x.astype(object) - np.array(sums, object)


def covariance(vectors: DataFrame, column: str, n: int, sums: list[int]) -> np.ndarray:
    """Covariance on the grid with divisor n; entries are centred before they are multiplied."""
    dimensions = len(sums)
    upper = np.triu_indices(dimensions)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((dimensions, dimensions))
        for batch in parts(batches):
            centred = deviations(grid(batch.column(0), dimensions), n, sums).astype(float) / n
            products += centred.T @ centred
        yield pa.RecordBatch.from_pydict({"cell": np.arange(len(upper[0])), "total": products[upper]})

    cells = vectors.select(column).mapInArrow(multiply, "cell bigint, total double").groupBy("cell").agg(F.sum("total").alias("total"))
    matrix = np.zeros((dimensions, dimensions))
    for r in cells.collect():
        matrix[upper[0][r["cell"]], upper[1][r["cell"]]] = r["total"] / n
    return matrix + np.triu(matrix, 1).T


def tridiagonal(matrix: np.ndarray) -> tuple[list[float], list[float]]:
    """Diagonal and side diagonal of a matrix with the same eigenvalues, by Householder reflections."""
    rest = matrix.copy()
    for k in range(len(rest) - 2):
        mirror = rest[k + 1 :, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        if length := np.linalg.norm(mirror):
            mirror /= length
            rest[k + 1 :] -= 2 * np.outer(mirror, mirror @ rest[k + 1 :])
            rest[:, k + 1 :] -= 2 * np.outer(rest[:, k + 1 :] @ mirror, mirror)
    return np.diag(rest).tolist(), np.diag(rest, 1).tolist()


def count_above(reduced: tuple[list[float], list[float]], level: float) -> int:
    """How many eigenvalues exceed `level`: the positive pivots of the shifted matrix (Sylvester's law of inertia)."""
    diagonal, side = reduced
    pivot, positive = 1.0, 0
    for own, beside in zip(diagonal, [0.0, *side], strict=True):
        pivot = own - level - beside * beside / pivot or -1e-300
        positive += pivot > 0
    return positive


def bisected(low: float, high: float, is_low: Callable[[float], bool], steps: int) -> tuple[float, float]:
    for _ in range(steps):
        middle = (low + high) / 2
        low, high = (middle, high) if is_low(middle) else (low, middle)
    return low, high


def interval(reduced: tuple[list[float], list[float]], wanted: int) -> tuple[float, float, int]:
    """An interval with the `wanted` largest of all eigenvalues, which lie between 0 and 1, and how many it holds.

    It holds more than `wanted` only where eigenvalues are equal up to rounding.
    """
    high = bisected(0.0, 2.0, lambda level: count_above(reduced, level) > 0, 10)[1]
    low, top = 0.0, high
    while count_above(reduced, low) > wanted and top - low > 1e-14:
        low, top = bisected(low, top, lambda level: count_above(reduced, level) >= wanted, 1)
    return low, high, count_above(reduced, low)


def leading_components(matrix: np.ndarray, wanted: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors as columns, by FEAST.

    Directions without variance (up to rounding) are no components.
    """
    size, trace = len(matrix), float(np.trace(matrix))
    if trace <= 0:
        return np.zeros(0), np.zeros((size, 0))
    matrix, noise = matrix / trace, size * np.finfo(float).eps
    reduced = tridiagonal(matrix)
    wanted = min(wanted, count_above(reduced, noise))
    low, high, held = interval(reduced, wanted)
    centre, radius = (low + high) / 2, (high - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(NODES)
    turns = np.exp(1j * np.pi * (nodes + 1) / 2)
    found = np.random.default_rng(SEED).standard_normal((size, min(size, 2 * held + 4)))
    for _ in range(100):
        # The half circle above the real axis is enough: the other half gives the conjugate.
        inside = sum(w * radius * (t * np.linalg.solve((centre + radius * t) * np.eye(size) - matrix, found)).real for t, w in zip(turns, weights, strict=True))
        basis = np.linalg.qr(inside)[0]
        values, vectors = np.linalg.eigh(basis.T @ matrix @ basis)
        found = basis @ vectors
        best = np.flatnonzero((values > low) & (values <= high))[::-1][:wanted]
        residual = np.abs(matrix @ found[:, best] - found[:, best] * values[best]).max(initial=0)
        if ((values > low) & (values <= high)).sum() == held and residual <= 4 * noise * values.max():
            return values[best] * trace, found[:, best]
    raise ArithmeticError("the components did not converge")


def squared_lengths(deviation: np.ndarray) -> list[int | None]:
    """Exact sum of squares of each row; None where it exceeds 64 bits."""
    if deviation.dtype == object or deviation.shape[1] * int(np.abs(deviation).max(initial=0)) ** 2 >= 1 << 63:
        exact = [sum(v * v for v in row) for row in deviation.tolist()]
        return [v if v < 1 << 63 else None for v in exact]
    return (deviation * deviation).sum(1).tolist()


def project(fit: DataFrame, key: str, column: str, n: int, sums: list[int], axes: np.ndarray) -> DataFrame:
    """Coordinates of every vector on the axes: (key, deviation, coordinates)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            deviation = deviations(grid(batch.column(1), len(sums)), n, sums)
            coordinates = (deviation.astype(float) / n) @ axes
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(squared_lengths(deviation), pa.int64()), pa.array(list(coordinates), pa.list_(pa.float64()))],
                names=[key, "deviation", "coordinates"],
            )

    return fit.select(key, column).mapInArrow(run, f"`{key}` {fit.schema[key].dataType.simpleString()}, deviation bigint, coordinates array<double>")


def identity_error(projected: DataFrame, components: int) -> float:
    """Largest entry, by size, of the covariance of all coordinates minus the identity."""
    pairs = list(combinations_with_replacement(range(components), 2))
    found = projected.agg(*(F.covar_pop(F.col("coordinates")[a], F.col("coordinates")[b]) for a, b in pairs)).first()
    return max(abs(v - (a == b)) for v, (a, b) in zip(found, pairs, strict=True))


def whitened(vectors: DataFrame, key: str, column: str, components: int = COMPONENTS) -> DataFrame:
    """Every vector on the leading components, each scaled to unit variance.

    Returns (key, component, n, deviation, whitened, explained, identity_error), one
    row per usable vector and component.  `deviation` is the squared distance from the
    mean, times n squared, exact; null if it exceeds a bigint.  `identity_error` compares
    the covariance of all whitened vectors with the identity.  Null vectors, those with
    null or non-finite entries and those of an unusual length are left out.  Without
    variance there are no components and so no rows.
    """
    entries = documents.free_name("entries", [key])
    fit, dimensions = usable(vectors.select(key, F.col(column).alias(entries)), entries)
    n, sums = summed(fit, entries, dimensions)
    spread = covariance(fit, entries, n, sums) if n else np.zeros((0, 0))
    values, axes = leading_components(spread, components)
    projected = documents.stored(project(fit, key, entries, n, sums, axes / np.sqrt(values)), "whitened")
    error = identity_error(projected, len(values)) if len(values) else 0.0
    explained = F.array(*map(F.lit, (values / max(np.trace(spread), 1e-300)).tolist())).cast("array<double>")
    rows = projected.select(key, "deviation", F.posexplode("coordinates").alias("at", "whitened"))
    return rows.select(
        key,
        (F.col("at") + 1).alias("component"),
        F.lit(n).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whitened coordinates of every usable embedding."""
    return whitened(documents.read(spark, tables_dir, "embeddings"), "vec_id", "embedding")
