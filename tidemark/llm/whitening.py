"""Whitening of embeddings by an eigendecomposition that grows vector by vector.

Each task keeps the spectrum of the vectors it has seen.  A new vector changes their
scatter matrix by one centred rank-one term, whose effect on the eigenvalues follows from
the roots of a secular equation.  Spectra of tasks are combined in the same way, one
eigenpair after another, in rounds of Spark groups.  A last pass over all vectors projects
their covariance on the directions found (Rayleigh-Ritz), which brings these to double
precision.

Vectors enter as whole numbers, floor(64 c) + 1000000, so sums and deviations are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.plans.workspace import new_workspace

EPS = np.finfo(float).eps
#: Spectra that one task combines.
FAN_IN = 8
#: Largest magnitude of an entry; larger ones count as not finite.
LARGEST = float(1 << 40)

SPECTRUM = "id long, n long, mean binary, values binary, vectors binary"
Spectrum = tuple[int, np.ndarray, np.ndarray, np.ndarray]


def secular_roots(d: np.ndarray, z2: np.ndarray) -> np.ndarray:
    """d[j] - root[i] for the roots of 1 + sum z2[j] / (d[j] - x) = 0, with ascending d and positive z2.

    Root i lies between d[i] and d[i+1].  It is sought as an offset from the nearer of
    the two, so that differences keep their precision, with steps that model the poles
    on each side by one pole each and fall back to bisection.
    """
    k = len(d)
    span = np.append(np.diff(d), z2.sum())
    rows = np.arange(k)
    right = rows[:-1] + 1
    middle = 1 + (z2 / (d - (d + span / 2)[:, None])).sum(1)
    origin = rows.copy()
    origin[:-1] = np.where(middle[:-1] < 0, right, rows[:-1])
    delta = d - d[origin][:, None]
    low = np.where(origin == rows, np.where(middle < 0, span / 2, 0), -span / 2)
    high = np.where(origin == rows, np.where((middle < 0) & (rows == k - 1), span, span / 2), 0)
    left_side = rows <= rows[:, None]
    pole, beyond = delta[rows, rows], np.append(delta[rows[:-1], right], np.inf)
    x = (low + high) / 2
    for _ in range(80):
        gap = delta - x[:, None]
        part = z2 / gap
        slope = part / gap
        psi, phi = (part * left_side).sum(1), (part * ~left_side).sum(1)
        f = 1 + psi + phi
        low, high = np.where(f < 0, x, low), np.where(f < 0, high, x)
        if (np.abs(f) <= 4 * EPS * k * (1 + np.abs(psi) + phi)).all():
            break
        near, far = pole - x, beyond - x
        s, t = (slope * left_side).sum(1) * near**2, (slope * ~left_side).sum(1)
        with np.errstate(all="ignore"):
            c = f - s / near - t * far
            a, b = c * (near + far) + s + t * far**2, f * near * far
            root = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
            step = np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
            last = 1 + psi[-1] - s[-1] / near[-1]
            step[-1] = near[-1] + s[-1] / last
            new = x + step
        inside = (new > low) & (new < high)
        new = np.where(inside, new, (low + high) / 2)
        if (new == x).all():
            break
        x = new
    return delta - x[:, None]


def add_rank_one(values: np.ndarray, vectors: np.ndarray, direction: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spectrum of a matrix with the given ascending eigenvalues and eigenvectors after adding direction x direction'."""
    z = vectors.T @ direction
    size = max(abs(values[-1]), float(z @ z))
    if size == 0:
        return values, vectors
    small = 8 * EPS * size
    # Deflation: within a run of equal eigenvalues, one reflection turns z into a single entry.
    cuts = np.flatnonzero(np.append(np.append(True, np.diff(values) > small), True))
    if len(cuts) <= len(values):
        vectors = vectors.copy()
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if b - a > 1 and (norm := np.linalg.norm(z[a:b])) > 0:
                mirror = z[a:b].copy()
                mirror[-1] += np.copysign(norm, mirror[-1])
                vectors[:, a:b] -= np.outer(vectors[:, a:b] @ mirror, mirror * (2 / (mirror @ mirror)))
                z[a:b] = np.append(np.zeros(b - a - 1), -np.copysign(norm, z[b - 1]))
    # Deflation: directions that the new term hardly touches keep their eigenpair.
    active = np.flatnonzero(np.abs(z) * np.sqrt(size) > small)
    if not len(active):
        return values, vectors
    d, z = values[active], z[active]
    gap = secular_roots(d, z * z)  # gap[i, j] = d[j] - root[i]
    # The z for which the roots found are exact keeps the eigenvectors orthogonal.
    apart = d - d[:, None]
    np.fill_diagonal(apart, 1)
    z = np.copysign(np.sqrt(np.abs(np.prod(gap / apart, axis=0))), z)
    turn = (z / gap).T
    turn /= np.sqrt((turn * turn).sum(0))
    values, fresh = values.copy(), vectors.copy()
    values[active] = d - np.diagonal(gap)
    fresh[:, active] = vectors[:, active] @ turn
    order = np.argsort(values, kind="stable")
    return values[order], fresh[:, order]


def combine(a: Spectrum, b: Spectrum) -> Spectrum:
    """Spectrum of the scatter of two sets of vectors together."""
    (n, mean, values, vectors), (m, other, more, directions) = a, b
    for value, direction in zip(more, directions.T, strict=True):
        if value > 0:
            values, vectors = add_rank_one(values, vectors, direction * np.sqrt(value))
    shift = other - mean
    values, vectors = add_rank_one(values, vectors, shift * np.sqrt(n * m / (n + m)))
    return n + m, mean + shift * (m / (n + m)), values, vectors


def whole_numbers(batch: pa.RecordBatch, size: int) -> np.ndarray:
    entries = batch["vector"].flatten().to_numpy(zero_copy_only=False)
    return np.floor(64 * entries.astype(float)).astype(np.int64).reshape(-1, size) + 1_000_000


def _packed(key: int, spectrum: Spectrum) -> dict:
    n, mean, values, vectors = spectrum
    return {"id": key, "n": n, "mean": mean.tobytes(), "values": values.tobytes(), "vectors": np.ascontiguousarray(vectors).tobytes()}


def _unpacked(row: dict) -> Spectrum:
    mean, values, vectors = (np.frombuffer(row[c]) for c in ("mean", "values", "vectors"))
    return row["n"], mean, values, vectors.reshape(len(mean), -1)


def _spectra(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    n, mean, values, vectors = 0, np.zeros(size), np.zeros(size), np.eye(size)
    for batch in batches:
        for x in whole_numbers(batch, size):
            change = x - mean
            if n:
                values, vectors = add_rank_one(values, vectors, change * np.sqrt(n / (n + 1)))
            n += 1
            mean = mean + change / n
    if n:
        yield pa.RecordBatch.from_pylist([_packed(TaskContext.get().partitionId(), (n, mean, values, vectors))])


def _combine(group: pa.Table) -> pa.Table:
    rows = group.sort_by("id").to_pylist()
    return pa.Table.from_pylist([_packed(rows[0]["id"] // FAN_IN, reduce(combine, map(_unpacked, rows)))])


def _sums(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    n, total = 0, np.zeros(size, np.int64)
    for batch in batches:
        x = whole_numbers(batch, size)
        n, total = n + len(x), total + x.sum(0)
    yield pa.record_batch([pa.array(np.arange(size + 1)), pa.array(np.append(total, n))], ["cell", "value"])


def _products(batches: Iterator[pa.RecordBatch], size: int, n: int, total: np.ndarray, turn: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sums, over a task's vectors, of the projections on the columns of `turn` and of their products."""
    products, first = np.zeros((turn.shape[1],) * 2), np.zeros(turn.shape[1])
    for batch in batches:
        seen = ((n * whole_numbers(batch, size) - total) / n) @ turn
        products, first = products + seen.T @ seen, first + seen.sum(0)
    cells = np.append(products.ravel(), first)
    yield pa.record_batch([pa.array(np.arange(len(cells))), pa.array(cells)], ["cell", "value"])


def _covariance(vectors: DataFrame, size: int, n: int, total: np.ndarray, turn: np.ndarray) -> np.ndarray:
    """Covariance of all vectors' projections, from as many numbers as the matrix has."""
    parts = vectors.mapInArrow(partial(_products, size=size, n=n, total=total, turn=turn), "cell long, value double")
    cells = np.array([v for _, v in sorted(parts.groupBy("cell").agg(F.sum("value")).collect())]) / n
    k = turn.shape[1]
    return cells[: k * k].reshape(k, k) - np.outer(cells[k * k :], cells[k * k :])


def _whiten(batches: Iterator[pa.RecordBatch], size: int, n: int, total: np.ndarray, turn: np.ndarray, more: np.ndarray, error: float) -> Iterator[pa.RecordBatch]:
    k = turn.shape[1]
    reach = 0
    for batch in batches:
        apart = n * whole_numbers(batch, size) - total
        reach = max(reach, int(np.abs(apart).max(initial=0)))
        if reach * reach * size >= 1 << 63:
            raise OverflowError("the squared deviations do not fit 64 bits")
        ids, deviation = batch["vec_id"].to_numpy(), (apart * apart).sum(1)
        rows = len(ids)
        columns = {
            "vec_id": np.repeat(ids, k),
            "component": np.tile(np.arange(1, k + 1, dtype=np.int32), rows),
            "n": np.full(rows * k, n),
            "deviation": np.repeat(deviation, k),
            "whitened": ((apart / n) @ turn).ravel(),
            "explained": np.tile(more, rows),
            "identity_error": np.full(rows * k, error),
        }
        yield pa.record_batch(list(columns.values()), list(columns))


RESULT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def whiten(embeddings: DataFrame, components: int = 32) -> DataFrame:
    """Project vectors (`vec_id`, `embedding`) on their principal components, each scaled to unit variance.

    Returns a row for each vector and component: `vec_id`, `component` (1 explains
    most), `n` vectors in all, the vector's exact `deviation` from the mean (see
    the module for its scale), `whitened`, the component's share of the variance in
    `explained`, and `identity_error`, the largest departure of the whitened
    vectors' covariance from the identity.

    Vectors that are null, empty, hold null or non-finite entries or differ in
    length from most others are left out, as are components without variance.
    Rows that share a `vec_id` each count.
    """
    spark = embeddings.sparkSession
    entries = F.col("embedding").cast("array<double>")
    usable = F.forall(entries, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST)) & (F.size(entries) > 0)
    vectors = embeddings.select(F.col("vec_id").cast("long"), entries.alias("vector")).where(usable)
    usual = vectors.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if usual is None:
        return spark.createDataFrame([], RESULT)
    size = usual["size"]
    vectors = vectors.where(F.size("vector") == size)
    sums = vectors.mapInArrow(partial(_sums, size=size), "cell long, value long").groupBy("cell").agg(F.sum("value")).collect()
    *total, n = (v for _, v in sorted(sums))
    total = np.array(total)

    scratch = new_workspace(spark, "spectra")
    spectra, level = vectors.mapInArrow(partial(_spectra, size=size), SPECTRUM), 0
    while True:
        spectra.write.parquet(f"{scratch}/{level}")
        spectra = spark.read.schema(SPECTRUM).parquet(f"{scratch}/{level}")
        if spectra.count() == 1:
            break
        spectra, level = spectra.groupBy(F.expr(f"id div {FAN_IN}")).applyInArrow(_combine, SPECTRUM), level + 1
    *_, found = _unpacked(spectra.first().asDict())

    # Rayleigh-Ritz on the orthogonal directions found.
    basis, _ = np.linalg.qr(found)
    values, turn = np.linalg.eigh(_covariance(vectors, size, n, total, basis))
    values, turn = values[::-1], basis @ turn[:, ::-1]
    trace = values.sum()
    k = min(components, int((values > size * EPS * max(values[0], 0)).sum()))
    if not k:
        return spark.createDataFrame([], RESULT)
    scaled = turn[:, :k] / np.sqrt(values[:k])
    error = float(np.abs(_covariance(vectors, size, n, total, scaled) - np.eye(k)).max())
    return vectors.mapInArrow(partial(_whiten, size=size, n=n, total=total, turn=scaled, more=values[:k] / trace, error=error), RESULT)
