"""All pairs of vectors within a cosine threshold, by dual traversal of cover trees.

Vectors are spread over groups by a hash, and a task builds a group's cover tree once:
nested levels whose radii halve, each node knowing the radius that covers what is
below it. Every pair of trees is then walked from the top by one task. A pair of
nodes too far apart for any link is dropped, one so close that everything below must
link is counted as a whole, and only the rest is opened, down to single vectors,
whose cosines are exact. Equal vectors are one point with a weight, so a large set
of copies costs no more than one vector.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import smallest_reachable
from .shared import matrix_of, table_of, written
from .vectors import dimensions_of, usable_vectors

RADII = (1.0, 0.5, 0.25, 0.125)
#: Top nodes are compared in bands of similar radius, single vectors apart.
BANDS = (0.0, 0.25, 0.5, 0.75)
GROUP, SLACK, BLOCK = "grp int, ids array<long>, tree binary", 1e-6, 512


def _gaps(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances between unit vectors, row by row, or all with all for two matrices."""
    return np.sqrt(np.maximum(0, 2 - 2 * (a @ b.T)))


def _net(points: np.ndarray, radius: float) -> np.ndarray:
    """For every point the centre it belongs to: centres lie further apart than
    ``radius``, and no point lies further than that from its own."""
    owner, centres = np.full(len(points), -1), np.zeros(0, np.int64)
    near = 1 - radius * radius / 2
    for a in range(0, len(points), BLOCK):
        block = np.arange(a, min(a + BLOCK, len(points)))
        if len(centres):
            like = points[block] @ points[centres].T
            best = like.argmax(1)
            held = like[np.arange(len(block)), best] >= near
            owner[block[held]] = centres[best[held]]
            block = block[~held]
        like, fresh = points[block] @ points[block].T, []
        for k in range(len(block)):
            if owner[block[k]] < 0:
                fresh.append(block[k])
                mine = (like[k] >= near) & (owner[block] < 0)
                mine[k] = True
                owner[block[mine]] = block[k]
        centres = np.append(centres, np.array(fresh, np.int64))
    return owner


@dataclass
class Level:
    """Nodes of one level: each covers the points ``begin`` to ``end`` within ``radius`` of ``centre``."""

    begin: np.ndarray
    end: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    children: np.ndarray


class CoverTree:
    """``points`` (distinct unit vectors) in tree order; ``order`` leads back to the given rows."""

    def __init__(self, points: np.ndarray):
        cells, levels = [np.arange(len(points))], []
        for radius in RADII:
            split, children = [], [0]
            for cell in cells:
                if len(cell) > 1:
                    owner = _net(points[cell], radius)
                    order = np.argsort(owner, kind="stable")
                    split += np.split(cell[order], np.flatnonzero(np.diff(owner[order])) + 1)
                else:
                    split.append(cell)
                children.append(len(split))
            levels.append(np.array(children))
            cells = split
        self.order = np.concatenate(cells) if len(points) else np.zeros(0, np.int64)
        self.points = points[self.order]
        begin = np.concatenate([[0], np.cumsum([len(c) for c in cells])]).astype(np.int64)
        self.levels = [Level(np.arange(len(points)), np.arange(1, len(points) + 1), np.arange(len(points)), np.zeros(len(points)), np.zeros(0, np.int64))]
        down = begin
        for k in range(len(RADII) - 1, -1, -1):
            first, last = begin[:-1], begin[1:]
            wide = np.flatnonzero(last - first > 1)
            radius = np.zeros(len(first))
            for n in wide:
                radius[n] = _gaps(self.points[first[n] : last[n]], self.points[first[n] : first[n] + 1]).max()
            self.levels.insert(0, Level(first, last, first, radius, down))
            down, begin = levels[k], begin[levels[k]]


def _pairs(a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All children of ``i`` with all children of ``j``, pair by pair."""
    na, nb = a[i + 1] - a[i], b[j + 1] - b[j]
    each = na * nb
    pair = np.repeat(np.arange(len(i)), each)
    within = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
    return a[i][pair] + within // nb[pair], b[j][pair] + within % nb[pair]


def linked_nodes(a: CoverTree, b: CoverTree, cosine: float) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Point ranges (begin, end in ``a``; begin, end in ``b``) of which all points link, each link once."""
    reach, found = np.sqrt(2 - 2 * cosine), []

    def visit(k: int, i: np.ndarray, j: np.ndarray) -> None:
        x, y = a.levels[k], b.levels[k]
        like = np.einsum("nd,nd->n", a.points[x.centre[i]], b.points[y.centre[j]])
        gap, wide = np.sqrt(np.maximum(0, 2 - 2 * like)), x.radius[i] + y.radius[j]
        full = np.where(wide == 0, like >= cosine, gap + wide <= reach - SLACK)
        found.append((x.begin[i[full]], x.end[i[full]], y.begin[j[full]], y.end[j[full]]))
        open_ = ~full & (wide > 0) & (gap - wide <= reach + SLACK)
        i, j = i[open_], j[open_]
        for s in range(0, len(i), BLOCK):
            visit(k + 1, *_pairs(x.children, y.children, i[s : s + BLOCK], j[s : s + BLOCK]))

    # Finer nodes are tighter, and comparing two in a matrix product is about 64 times
    # cheaper than opening them, so the walk starts from the finest level that this pays for.
    size = [len(x.centre) * len(y.centre) for x, y in zip(a.levels, b.levels)]
    top = max(k for k in range(len(size)) if size[k] <= 64 * size[0])
    x, y = a.levels[top], b.levels[top]
    left, right = a.points[x.centre].astype(np.float32), b.points[y.centre].astype(np.float32)
    # Single precision only rules out pairs; its rounding error is less than this.
    error = (a.points.shape[1] + 4) * 2.0**-23
    order = np.argsort(y.radius, kind="stable")
    for band in np.split(order, np.searchsorted(y.radius[order], BANDS, side="right")):
        if not len(band):
            continue
        widest = np.minimum(x.radius + y.radius[band[-1]] + reach + SLACK, 2)
        least, others = (1 - widest**2 / 2 - error).astype(np.float32), right[band].T
        for s in range(0, len(left), BLOCK):
            i, j = np.nonzero(left[s : s + BLOCK] @ others >= least[s : s + BLOCK, None])
            for t in range(0, len(i), 1 << 16):
                visit(top, i[t : t + (1 << 16)] + s, band[j[t : t + (1 << 16)]])
    return [np.concatenate(parts) for parts in zip(*found)] if found else [np.zeros(0, np.int64)] * 4


def _distinct(ids: np.ndarray, vectors: np.ndarray) -> tuple[CoverTree, np.ndarray, np.ndarray, np.ndarray]:
    """A group's tree over its distinct directions, the weight of each point, the point of each id, and each point's smallest id."""
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    units, place = np.unique(units, axis=0, return_inverse=True)
    tree = CoverTree(units)
    where = np.empty(len(units), np.int64)
    where[tree.order] = np.arange(len(units))
    place = where[place.reshape(-1)]
    least = np.full(len(units), np.iinfo(np.int64).max)
    np.minimum.at(least, place, ids)
    return tree, np.bincount(place, minlength=len(units)), place, least


def _counts(begin: np.ndarray, end: np.ndarray, weight: np.ndarray, n: int) -> np.ndarray:
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, begin, weight)
    np.add.at(change, end, -weight)
    return np.cumsum(change)[:-1]


def _joined(n: int, a0: np.ndarray, a1: np.ndarray, b0: np.ndarray, b1: np.ndarray) -> np.ndarray:
    """Root of every point when all points of each two ranges hang together."""
    root = list(range(n))

    def find(k: int) -> int:
        while root[k] != k:
            root[k] = k = root[root[k]]
        return k

    for p, q, r, s in zip(a0.tolist(), a1.tolist(), b0.tolist(), b1.tolist()):
        top = find(p)
        for k in (*range(p + 1, q), *range(r, s)):
            root[find(k)] = top
    return np.array([find(k) for k in range(n)], np.int64)


def cosine_links(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.9, group_rows: int = 8_192) -> DataFrame:
    """Every vector's links and class: two vectors link when their cosine reaches ``cosine``.

    Returns ``id_col`` (long), ``n_links``, ``component_id`` (smallest id reachable over
    links, the vector itself included) and ``kept`` (the vector has that id). Vectors
    that are null, empty, zero or hold a null or non-finite component link with nothing.
    Cosines are taken in double precision. An empty table gives an empty result.
    """
    vectors = usable_vectors(df, id_col, vector_col)
    dimensions_of(vectors)
    rows = vectors.count()
    groups = max(20, -(-rows // group_rows))

    def plant(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        return table_of(GROUP, grp=[key[0].as_py()], ids=[ids], tree=[pickle.dumps(_distinct(ids, matrix_of(table.column("vector"))))])

    planted = written(vectors.withColumn("grp", F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int")).groupBy("grp").applyInArrow(plant, GROUP), "trees")

    def walk(batches):
        for batch in batches:
            for row in batch.to_pylist():
                sides = [pickle.loads(row[f"tree_{s}"]) for s in "ab"[: 1 + (row["a"] != row["b"])]]
                (tree, weight, place, least), (other, other_weight, other_place, other_least) = sides[0], sides[-1]
                a0, a1, b0, b1 = linked_nodes(tree, other, cosine)
                summed = [np.concatenate([[0], np.cumsum(w)]) for w in (weight, other_weight)]
                n, m = len(weight), len(other_weight)
                links = [_counts(a0, a1, summed[1][b1] - summed[1][b0], n)[place]]
                ids = [np.array(row["ids_a"], np.int64)]
                if len(sides) == 1:
                    root = _joined(n, a0, a1, b0, b1)
                    links[0] -= 1
                    places = [place]
                else:
                    root, least = _joined(n + m, a0, a1, b0 + n, b1 + n), np.concatenate([least, other_least])
                    links.append(_counts(b0, b1, summed[0][a1] - summed[0][a0], m)[other_place])
                    ids.append(np.array(row["ids_b"], np.int64))
                    places = [place, other_place + n]
                smallest = np.full(len(root), np.iinfo(np.int64).max)
                np.minimum.at(smallest, root, least)
                for i, count, at in zip(ids, links, places):
                    held = count > 0
                    yield pa.record_batch([pa.array(i[held]), pa.array(count[held]), pa.array(smallest[root[at[held]]])], names=["id", "links", "reached"])

    side = lambda s: planted.select(F.col("grp").alias(s), F.col("ids").alias(f"ids_{s}"), F.col("tree").alias(f"tree_{s}"))
    # Every two trees meet once, at either of them, so that each has as many visitors.
    visited = F.filter(F.sequence(F.lit(0), F.lit(groups - 1)), lambda b: (b == F.col("a")) | ((b > F.col("a")) == ((F.col("a") + b) % 2 == 0)))
    tiles = side("a").withColumn("b", F.explode(visited)).repartition(groups * 4, "b").join(side("b"), "b")
    found = written(tiles.mapInArrow(walk, "id long, links long, reached long"), "links")
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = smallest_reachable(found, "id", "reached")
    every = df.select(F.col(id_col).cast("long").alias("id"))
    component = F.coalesce("component_id", "id")
    return every.join(counts, "id", "left").join(classes, "id", "left").select(
        F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("id") == component).alias("kept"))
