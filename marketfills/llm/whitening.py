"""Whitening of embeddings: uncorrelated components of variance one, largest first.

Vectors are read on a grid of whole numbers, so the sums behind mean and covariance
are exact whatever the order of the tasks. The covariance's eigenvectors are found in
single precision and then refined: each step multiplies matrices in extended
precision and squares the error (Ogita and Aishima). Eigenvalues too close for such a
step to tell apart are separated by a small problem of their own, shifted by their
common value.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shared import matrix_of

Wide = np.longdouble
EPS = np.finfo(Wide).eps
LONG = 2**63


def on_grid(df: DataFrame, id_col: str, vector_col: str, steps: int, offset: int = 0) -> DataFrame:
    """``id`` and ``x`` (array<long>): every component in whole steps of ``1 / steps``, plus ``offset``.

    Leaves out vectors that are null or empty, or that hold a component that is null,
    not finite, or too large for a long.
    """
    vector = F.col(vector_col).cast("array<double>")
    step = lambda c: F.when(~F.isnan(c) & (F.abs(c) * steps < float(2**62)), F.floor(c * steps).cast("long") + offset)
    placed = df.select(F.col(id_col).alias("id"), F.transform(vector, step).alias("x"))
    return placed.where((F.size("x") > 0) & F.forall("x", lambda c: c.isNotNull()))


@dataclass
class Whitening:
    """``n`` vectors with exact ``sums``; column k of ``vectors`` belongs to ``values[k]``."""

    n: int
    sums: list[int]
    values: np.ndarray
    vectors: np.ndarray

    @property
    def rank(self) -> int:
        """Number of components; directions in which the vectors do not vary give none."""
        return int((self.values > len(self.values) * np.finfo(float).eps * self.values.max(initial=0)).sum())

    @property
    def explained(self) -> list[float]:
        """Each component's share of all variance."""
        return (self.values[: self.rank] / self.values.sum()).tolist()


def refined_eigenvectors(a: np.ndarray, most_steps: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Falling eigenvalues and unit eigenvectors of the symmetric ``a``, in extended precision.

    Equal eigenvalues get some orthogonal basis of their common space.
    """
    scale = np.abs(a).max()
    if not scale > 0:
        return np.zeros(len(a), Wide), np.eye(len(a), dtype=Wide)
    a, one = a.astype(Wide) / scale, np.eye(len(a), dtype=Wide)
    x = np.linalg.eigh(a.astype(np.float32))[1][:, ::-1].astype(Wide)
    enough = 4 * len(a) * EPS
    for _ in range(most_steps):
        off = one - x.T @ x
        seen = x.T @ (a @ x)
        off, seen = (off + off.T) / 2, (seen + seen.T) / 2
        values = np.diag(seen) / (1 - np.diag(off))
        rest = seen - np.diag(np.diag(seen))
        blur = 32 * (np.linalg.norm(rest.astype(float)) + np.linalg.norm(off.astype(float)) * np.linalg.norm(a.astype(float)))
        gap = values[None, :] - values[:, None]
        close = np.abs(gap) <= blur
        step = np.where(close, off / 2, (seen + values[None, :] * off) / np.where(close, 1, gap))
        x = x + x @ step
        mixed = close & (np.abs(rest) > enough)
        if mixed.any():
            x = _separated(a, x, values, blur)
        elif np.abs(step).max() <= np.sqrt(EPS) * 1e-3:
            break
    x = x + x @ (one - x.T @ x) / 2
    values = np.einsum("ij,ij->j", x, a @ x)
    order = np.argsort(-values, kind="stable")
    return values[order] * scale, x[:, order]


def _separated(a: np.ndarray, x: np.ndarray, values: np.ndarray, blur: float) -> np.ndarray:
    """``x`` with every run of eigenvalues closer than ``blur`` solved within its own space."""
    order = np.argsort(-values, kind="stable")
    runs = np.split(order, np.flatnonzero(-np.diff(values[order]) > blur) + 1)
    x = x.copy()
    for run in runs:
        if len(run) > 1:
            own = x[:, run]
            small = own.T @ (a @ own - values[run].mean() * own)
            x[:, run] = own @ np.linalg.eigh(((small + small.T) / 2 / np.abs(small).max()).astype(float))[1][:, ::-1]
    return x


def _products(c: np.ndarray) -> np.ndarray:
    """Exact sums of products of all pairs of columns, as Python integers."""
    if int(np.abs(c).max(initial=0)) ** 2 * len(c) < 2**53:
        c = c.astype(float)
        return (c.T @ c).astype(np.int64).astype(object)
    c = c.astype(object)
    return c.T @ c


def fit_whitening(points: DataFrame) -> Whitening:
    """Learned from all ``points`` (see ``on_grid``), which need equal lengths.

    The driver holds one matrix of dimensions squared.
    """
    each = points.select(F.posexplode("x")).groupBy("pos").agg(F.count("*"), F.sum(F.col("col").cast("decimal(38,0)"))).collect()
    if not each:
        return Whitening(0, [], np.zeros(0), np.zeros((0, 0)))
    sizes, (_, n, _) = {r[1] for r in each}, each[0]
    if len(sizes) > 1:
        raise ValueError("vectors of different lengths cannot be whitened together")
    sums = [int(r[2]) for r in sorted(each)]
    d, centre = len(sums), [(2 * s + n) // (2 * n) for s in sums]

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(_products(matrix_of(batch.column("x"), np.int64) - np.array(centre)) for batch in batches if len(batch))
        if not isinstance(total, int):
            i, j = np.triu_indices(d)
            exact = pa.array([Decimal(v) for v in total[i, j]], pa.decimal128(38, 0))
            yield pa.record_batch([pa.array(i, pa.int32()), pa.array(j, pa.int32()), exact], names=["i", "j", "product"])

    parts = points.select("x").mapInArrow(multiply, "i int, j int, product decimal(38,0)")
    spread = np.zeros((d, d), object)
    for i, j, product in parts.groupBy("i", "j").agg(F.sum("product")).collect():
        spread[i, j] = spread[j, i] = int(product)
    left = np.array([s - n * c for s, c in zip(sums, centre)], object)
    covariance = (n * spread - np.outer(left, left)).astype(Wide) / Wide(n) ** 2
    values, vectors = refined_eigenvectors(covariance)
    return Whitening(n, sums, values.astype(float), vectors.astype(float))


def whiten(points: DataFrame, model: Whitening, components: int) -> DataFrame:
    """Per point ``id``, ``whitened`` (array<double>) for up to ``components`` components,
    and ``deviation``: the sum over all dimensions of (n * x - sum) squared, or null
    if that is no long."""
    k = min(components, model.rank)
    centre = np.array([(2 * s + model.n) // (2 * model.n) for s in model.sums]) if model.n else np.zeros(0, np.int64)
    left = [s - model.n * int(c) for s, c in zip(model.sums, centre)]
    turn = model.vectors[:, :k] / np.sqrt(model.values[:k])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            c = matrix_of(batch.column("x"), np.int64) - centre
            far = c.astype(object) if (int(np.abs(c).max()) + 1) ** 2 * model.n**2 * len(left) >= LONG else c
            deviation = ((far * model.n - np.array(left)) ** 2).sum(axis=1)
            moved = (c - np.array(left, float) / model.n) @ turn
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, len(c) * k + 1, k) if k else np.zeros(len(c) + 1), pa.int32()), pa.array(moved.ravel()))
            yield pa.record_batch([batch.column("id"), lists, pa.array([int(v) if v < LONG else None for v in deviation], pa.int64())], names=["id", "whitened", "deviation"])

    return points.mapInArrow(run, f"id {points.schema['id'].dataType.simpleString()}, whitened array<double>, deviation long")


def identity_error(whitened: DataFrame) -> float:
    """Largest entry by which the covariance of ``whitened`` differs from the identity."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if len(batch):
                w = matrix_of(batch.column("whitened"))
                w = np.hstack([np.ones((len(w), 1)), w])
                total = total + w.T @ w
        if not isinstance(total, int):
            i, j = np.indices(total.shape)
            yield pa.record_batch([pa.array(i.ravel(), pa.int32()), pa.array(j.ravel(), pa.int32()), pa.array(total.ravel())], names=["i", "j", "product"])

    sums = whitened.select("whitened").mapInArrow(multiply, "i int, j int, product double").groupBy("i", "j").agg(F.sum("product")).collect()
    if not sums:
        return 0.0
    total = np.zeros((max(r[0] for r in sums) + 1,) * 2)
    for i, j, product in sums:
        total[i, j] = product
    mean = total[0, 1:] / total[0, 0]
    return float(np.abs(total[1:, 1:] / total[0, 0] - np.outer(mean, mean) - np.eye(len(mean))).max(initial=0))
