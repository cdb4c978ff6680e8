"""Approximate nearest neighbours by robust-pruned directed graphs, one per shard.

Vectors are spread over shards by a hash. A shard's graph grows in batches: a greedy
search from a central vector proposes neighbours, and pruning keeps an edge only if
no kept neighbour is clearly closer to its end, which leaves edges in all directions.
Every query searches every shard's graph with a beam, and the shards' best answers
are merged. Equal vectors are one node that keeps all the ids an answer can need.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .shared import matrix_of, table_of
from .vectors import dimensions_of, usable_vectors

FOUND = "query_id long, vec_id long, score double"


class Graph:
    """A directed graph over unit vectors; ``edges`` holds neighbours row by row, -1 where there are fewer."""

    def __init__(self, points: np.ndarray, degree: int = 32, beam: int = 48, relax: float = 1.2, seed: int = 5):
        self.points, self.degree, self.relax = points.astype(np.float32), degree, relax
        n = len(points)
        self.edges = np.full((n, degree), -1, np.int64)
        self.start = int((self.points @ self.points.mean(0)).argmax()) if n else 0
        order = np.random.default_rng(seed).permutation(n)
        order = np.concatenate([[self.start], order[order != self.start]]).astype(np.int64) if n else order
        done = 1
        while done < n:
            batch = order[done : done + max(1, min(done, 256))]
            near, _ = self.search(self.points[batch], beam)
            self.edges[batch] = self._prune(batch, near)
            self._link_back(batch)
            done += len(batch)

    @staticmethod
    def _likeness(one: np.ndarray, many: np.ndarray) -> np.ndarray:
        """Cosines of every vector with the vectors in its own row."""
        return (many @ one[:, :, None])[:, :, 0]

    def _prune(self, nodes: np.ndarray, near: np.ndarray) -> np.ndarray:
        """Of each node's candidates, nearest first, those that no kept one is ``relax`` times closer to."""
        near = np.where(near == nodes[:, None], -1, near)
        ends = self.points[near]
        between = self.relax**2 * (2 - 2 * (ends @ ends.transpose(0, 2, 1)))
        to_node = np.where(near < 0, np.inf, 2 - 2 * self._likeness(self.points[nodes], ends))
        kept, left, rows = np.full((len(nodes), self.degree), -1, np.int64), to_node.copy(), np.arange(len(nodes))
        for k in range(self.degree):
            best = left.argmin(1)
            open_ = np.isfinite(left[rows, best])
            if not open_.any():
                break
            kept[open_, k] = near[rows, best][open_]
            left[between[rows, best] <= to_node] = np.inf
            left[rows, best] = np.inf
        return kept

    def _link_back(self, batch: np.ndarray) -> None:
        source = np.repeat(batch, self.degree)
        target = self.edges[batch].reshape(-1)
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        ends, at = np.unique(target[order], return_index=True)
        full, wide = [], []
        for node, new in zip(ends.tolist(), np.split(source[order], at[1:])):
            held = self.edges[node][self.edges[node] >= 0]
            new = np.union1d(held, new)
            if len(new) <= self.degree:
                self.edges[node, : len(new)] = new
            else:
                full.append(node)
                wide.append(new)
        if full:
            near = np.full((len(full), max(map(len, wide))), -1, np.int64)
            for row, new in zip(near, wide):
                row[: len(new)] = new
            self.edges[full] = self._prune(np.array(full), near)

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` best nodes met from the start on, nearest first, and their cosines; -1 where fewer were met."""
        parts = [self._search(queries[k : k + 256].astype(np.float32), beam) for k in range(0, len(queries), 256)]
        return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])

    def _search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        rows = np.arange(len(queries))
        nodes, like = np.full((len(queries), beam), -1, np.int64), np.full((len(queries), beam), -np.inf, np.float32)
        nodes[:, 0], like[:, 0] = self.start, queries @ self.points[self.start]
        opened, seen = nodes < 0, np.zeros((len(queries), len(self.points) + 1), bool)
        seen[:, self.start] = seen[:, -1] = True
        while len(rows):
            best = np.where(opened[rows], -np.inf, like[rows]).argmax(1)
            todo = ~opened[rows, best]
            rows, best = rows[todo], best[todo]
            if not len(rows):
                break
            opened[rows, best] = True
            near = self.edges[nodes[rows, best]]
            fresh = ~seen[rows[:, None], near]
            seen[rows[:, None], near] = True
            found = np.where(fresh, self._likeness(queries[rows], self.points[near]), -np.inf)
            merged = np.concatenate([like[rows], found], 1)
            top = np.argpartition(-merged, beam - 1, 1)[:, :beam]
            pick = lambda old, new: np.take_along_axis(np.concatenate([old[rows], new], 1), top, 1)
            nodes[rows], opened[rows], like[rows] = pick(nodes, np.where(fresh, near, -1)), pick(opened, ~fresh), pick(like, found)
        order = np.argsort(-like, 1, kind="stable")
        return np.take_along_axis(nodes, order, 1), np.take_along_axis(like, order, 1)


def nearest_neighbours(df: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 5,
                       shard_rows: int = 3_000, beam: int = 64) -> DataFrame:
    """The ``k`` nearest other vectors found for every row that ``is_query`` selects.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the cosine in
    double precision; ties go to the smaller id. Vectors that are null, empty, zero or
    hold a null or non-finite component take no part. Fewer than ``k`` other vectors
    give as many rows; an empty table gives none.
    """
    vectors = usable_vectors(df, id_col, vector_col)
    dimensions_of(vectors)
    shards = max(16, -(-vectors.count() // shard_rows))
    queries = usable_vectors(df.where(is_query), id_col, vector_col)
    held = vectors.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
    asked = queries.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))

    def answer(shard: pa.Table, queries: pa.Table) -> pa.Table:
        if not len(shard) or not len(queries):
            return table_of(FOUND, query_id=[], vec_id=[], score=[])
        shard = shard.sort_by("id")
        ids, points, wanted = shard.column("id").to_numpy(), matrix_of(shard.column("vector")), matrix_of(queries.column("vector"))
        distinct, place = np.unique(points, axis=0, return_inverse=True)
        order = np.argsort(place.reshape(-1), kind="stable")
        copies = np.split(ids[order], np.cumsum(np.bincount(place.reshape(-1)))[:-1])
        size, asked_size = np.linalg.norm(distinct, axis=1), np.linalg.norm(wanted, axis=1)
        near, _ = Graph(distinct / size[:, None]).search(wanted / asked_size[:, None], beam)
        near = near[:, : k + 1]
        score = np.einsum("nd,nkd->nk", wanted, distinct[near]) / (asked_size[:, None] * size[near])
        rows = [(q, i, s) for q, nodes, scores in zip(queries.column("id").to_pylist(), near, score) for n, s in zip(nodes, scores) if n >= 0 for i in copies[n][: k + 1] if i != q]
        q, i, s = zip(*rows) if rows else ([], [], [])
        return table_of(FOUND, query_id=q, vec_id=i, score=s)

    found = held.groupBy("shard").cogroup(asked.groupBy("shard")).applyInArrow(answer, FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
