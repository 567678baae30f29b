"""The strongest singular vectors of the adjacency: link communities.

``A·a = σ·h`` and ``Aᵀ·h = σ·a``: each pair holds the authorities and hubs of one community.
A block of vectors is multiplied by ``AᵀA`` again and again (two half-steps over the
partitioned edges for all of them), and every new block is made orthogonal to all earlier
ones, so values that several pairs share come out as often as they occur. The vectors stay
in Spark, as arrays per vertex. Tasks multiply their rows with NumPy, and only the small
matrices of inner products are added up on the Spark driver, which solves the projected
problem. Once the basis has ``MOST_COLUMNS`` vectors it restarts from the best ones.
The basis stays where it is, partitioned by vertex; each step moves only its new block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.propagate import Graph
from linkrank.session import materialize

# Vectors of a block beyond those asked for; they speed up convergence.
SPARE = 3
MOST_COLUMNS = 64
# Rows of vectors that a task holds as a matrix.
ROWS_AT_ONCE = 20_000


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _arrays(rows: np.ndarray) -> pa.Array:
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.ascontiguousarray(rows).reshape(-1)))


def _mapped(table: DataFrame, change: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """``id, q``: the vectors ``change(q, z)`` of a table ``id, q, z``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                rows = change(_matrix(batch.column("q")), _matrix(batch.column("z")))
                yield pa.RecordBatch.from_arrays([batch.column("id"), _arrays(rows)], ["id", "q"])

    return table.select("id", "q", "z").mapInArrow(run, "id long, q array<double>")


def _products(table: DataFrame, left: Callable, right: Callable) -> np.ndarray:
    """``leftᵀ·right`` over all rows of ``id, q, z``; one small matrix per task is added up."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                some = batch.slice(at, ROWS_AT_ONCE)
                q, z = _matrix(some.column("q")), _matrix(some.column("z"))
                total = total + left(q, z).T @ right(q, z)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array([list(total.shape)]), pa.array([total.reshape(-1)])], ["shape", "m"])

    rows = table.select("q", "z").mapInArrow(run, "shape array<long>, m array<double>").collect()
    return sum(np.array(r["m"]).reshape(r["shape"]) for r in rows)


def _unit(gram: np.ndarray, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """``s, r`` with ``w·s`` orthonormal and ``w = (w·s)·r``, from ``gram = wᵀw``; directions
    that are rounding noise against ``scale`` are left out."""
    values, vectors = np.linalg.eigh((gram + gram.T) / 2)
    keep = values > (1e-11 * scale) ** 2
    roots, vectors = np.sqrt(values[keep]), vectors[:, keep]
    return vectors / roots, (vectors * roots).T


def singular_triplets(graph: Graph, k: int, tol: float = 3e-7, max_steps: int = 300) -> tuple[list[float], DataFrame]:
    """The ``k`` largest singular values, descending, and ``id, authority, hub`` with one
    unit vector each, as arrays, for every vertex. Zero values are left out.

    ``tol`` bounds ``‖AᵀA·a − σ²·a‖ / σ²``.
    """
    width = k + SPARE
    names = [f"v{i}" for i in range(width)]
    # A start with no direction in particular: each vertex gets numbers from hashes of its id.
    start = F.array(*[F.xxhash64("id", F.lit(i)) / F.lit(2.0 ** 63) for i in range(width)])
    first = materialize(graph.degrees.filter("in_degree > 0").select("id", F.array().cast("array<double>").alias("q"), start.alias("z")))
    n = first.count()
    if not n:
        return [], graph.degrees.select("id", F.array().cast("array<double>").alias("authority"), F.array().cast("array<double>").alias("hub"))
    gram = _products(first, lambda q, z: z, lambda q, z: z)
    s, _ = _unit(gram, math.sqrt(np.trace(gram)))
    basis = materialize(_mapped(first, lambda q, z: z @ s).repartition("id"))
    size = width_now = s.shape[1]
    projected = np.zeros((size, size))
    for _ in range(max_steps):
        last = F.slice("q", size - width_now + 1, width_now)
        x = basis.select("id", *[last[i].alias(names[i]) for i in range(width_now)])
        z = graph.sum_to_dst(graph.held(graph.sum_to_src(x, names[:width_now])), names[:width_now])
        both = materialize(basis.join(z.select("id", F.array(*names[:width_now]).alias("z")).hint("merge"), "id", "left").select(
            "id", "q", F.coalesce("z", F.array(*[F.lit(0.0)] * width_now)).alias("z")))
        h = _products(both, lambda q, z: q, lambda q, z: z)
        # A second pass takes out what rounding left of earlier vectors.
        again = _products(both, lambda q, z: np.hstack([q, z - q @ h]), lambda q, z: z - q @ h)
        c, rest = again[:size], again[size:] - again[:size].T @ again[:size]
        h = h + c
        projected[:, size - width_now:] = h
        projected[size - width_now:] = h.T
        values, vectors = np.linalg.eigh(projected)
        order = np.argsort(-values)
        values, vectors = values[order], vectors[:, order]
        s, r = _unit(rest, values[0])
        wanted = [i for i in range(min(k, size)) if values[i] > 1e-12 * values[0]]
        errors = np.linalg.norm(r @ vectors[size - width_now:], axis=0) if len(r) else np.zeros(size)
        if all(errors[i] <= tol * values[i] for i in wanted) and (size >= min(k, n) or not len(r)):
            return _triplets(graph, both, np.sqrt(values[wanted]), vectors[:, wanted])
        if size + len(r) > MOST_COLUMNS:
            # The best vectors so far, and the new block, which is orthogonal to them.
            keep = vectors[:, :width]
            basis = materialize(_mapped(both, lambda q, z: np.hstack([q @ keep, (z - q @ h) @ s])).repartition("id"))
            corner, projected = r @ keep[size - width_now:], np.diag(values[:width])
        else:
            block = _mapped(both, lambda q, z: (z - q @ h) @ s).withColumnRenamed("q", "new")
            basis = materialize(both.join(block.hint("merge"), "id").select("id", F.concat("q", "new").alias("q")))
            corner = np.hstack([np.zeros((len(r), size - width_now)), r])
        size, width_now = len(projected) + len(r), len(r)
        projected = np.block([[projected, corner.T], [corner, np.zeros((len(r), len(r)))]])
    raise ArithmeticError(f"singular vectors did not converge in {max_steps} steps")


def _triplets(graph: Graph, table: DataFrame, sigmas: np.ndarray, mix: np.ndarray) -> tuple[list[float], DataFrame]:
    names = [f"v{i}" for i in range(len(sigmas))]
    authority = materialize(_mapped(table, lambda q, z: q @ mix))
    hub = graph.sum_to_src(authority.select("id", *[F.col("q")[i].alias(n) for i, n in enumerate(names)]), names)
    hub = hub.select("id", F.array(*[F.col(n) / F.lit(float(s)) for n, s in zip(names, sigmas)]).alias("hub"))
    none = F.array(*[F.lit(0.0)] * len(names))
    return sigmas.tolist(), graph.degrees.select("id").join(authority, "id", "left").join(hub, "id", "left").select(
        "id", F.coalesce("q", none).alias("authority"), F.coalesce("hub", none).alias("hub"))
