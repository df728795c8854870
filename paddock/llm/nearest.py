"""Approximate nearest neighbours by forests of random-projection trees.

A tree halves its shard at each node by the projection on the line between two
random vectors.  All trees of a shard are searched through one priority queue,
which visits leaves in the order of how near the query lies to their side of
every split; the vectors of the visited leaves are ranked exactly.  How many
leaves a search visits is set for each shard by an audit against all its vectors.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.vectors import dealt, shards, usable

SHARD_ROWS = 16384
BLOCK_ROWS = 2048


class ProjectionForest:
    """Trees over the rows of ``vectors``; nearness is the largest inner product."""

    def __init__(self, vectors: np.ndarray, trees: int = 6, leaf: int = 128, seed: int = 0):
        self.vectors, rng = vectors, np.random.default_rng(seed)
        # One more component gives all vectors one length, so that near means a large inner product.
        squares = (vectors ** 2).sum(1)
        self.points = np.column_stack([vectors, np.sqrt(np.maximum(squares.max() - squares, 0))])
        self.normals: list[np.ndarray] = []
        self.offsets: list[float] = []
        self.children: list[tuple[int, int]] = []  # a leaf is -1 minus its place in leaves
        self.leaves: list[np.ndarray] = []
        self.roots = [self._grow(np.arange(len(vectors)), leaf, rng) for _ in range(trees)]
        self.normal_matrix = np.array(self.normals).reshape(len(self.normals), self.points.shape[1])
        self.visits = 1

    def _grow(self, rows: np.ndarray, leaf: int, rng: np.random.Generator) -> int:
        if len(rows) <= leaf:
            self.leaves.append(rows)
            return -len(self.leaves)
        a, b = self.points[rng.choice(rows, 2, replace=False)]
        normal = (a - b) / max(np.linalg.norm(a - b), 1e-12)
        along = self.points[rows] @ normal
        order, half = np.argsort(along, kind="stable"), len(rows) // 2
        node = len(self.normals)
        self.normals.append(normal)
        self.offsets.append(float(along[order[half]]))
        self.children.append((0, 0))
        self.children[node] = (self._grow(rows[order[:half]], leaf, rng), self._grow(rows[order[half:]], leaf, rng))
        return node

    def _sides(self, queries: np.ndarray) -> np.ndarray:
        """How far each query lies beyond each split, at the vectors' length."""
        length = np.linalg.norm(self.points[0])
        scaled = queries * (length / np.maximum(np.linalg.norm(queries, axis=1, keepdims=True), 1e-300))
        return scaled @ self.normal_matrix[:, :-1].T - np.array(self.offsets)

    def candidates(self, sides: np.ndarray, visits: int) -> np.ndarray:
        """Rows of the first ``visits`` leaves for a query with these ``sides``."""
        queue = [(-np.inf, root) for root in self.roots]
        found = np.zeros(len(self.vectors), bool)
        while queue and visits:
            far, node = heapq.heappop(queue)
            while node >= 0:
                side, (low, high) = sides[node], self.children[node]
                node, other = (high, low) if side >= 0 else (low, high)
                heapq.heappush(queue, (max(far, abs(side)), other))
            found[self.leaves[-node - 1]] = True
            visits -= 1
        return np.flatnonzero(found)

    def audit(self, queries: np.ndarray, k: int, recall: float) -> None:
        """Visit more leaves until the queries' true k nearest are found often enough."""
        scores = queries @ self.vectors.T
        k = min(k, len(self.vectors))
        true = np.argpartition(-scores, k - 1, axis=1)[:, :k]
        sides = self._sides(queries).tolist()
        while self.visits < len(self.leaves):
            found = [np.isin(t, self.candidates(s, self.visits)).mean() for t, s in zip(true, sides)]
            if np.mean(found) >= recall:
                break
            self.visits = min(len(self.leaves), self.visits + 1 + self.visits // 4)

    def search(self, queries: np.ndarray, ids: np.ndarray, own: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(ids, scores) of each query's k best candidates but itself; ties go to smaller ids."""
        for query, self_id, sides in zip(queries, own, self._sides(queries).tolist()):
            rows = self.candidates(sides, self.visits)
            rows = rows[ids[rows] != self_id]
            scores = np.einsum("ij,j->i", self.vectors[rows], query)
            if len(rows) > k:
                near = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
                rows, scores = rows[near], scores[near]
            best = np.lexsort((ids[rows], -scores))[:k]
            yield ids[rows[best]], scores[best]


def _searched(k: int, recall: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest = ids = None
        for is_shard, own, vectors in shards(batches, ["size"]):
            if is_shard:
                forest, ids = ProjectionForest(vectors), own
                continue
            if forest.visits == 1:
                forest.audit(vectors[:48], k + 1, recall)
            found = list(forest.search(vectors, ids, own, k))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(own, [len(x) for x, _ in found]), pa.int64()),
                 pa.array(np.concatenate([x for x, _ in found]), pa.int64()),
                 pa.array(np.concatenate([s for _, s in found]), pa.float64())], ["query_id", "vec_id", "score"])
    return run


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.97) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the k vectors with the largest inner product for each query.

    Both tables hold vec_id and embedding (numbers of any kind); a query is not
    its own neighbour.  Scores are inner products of the original vectors in
    double precision, ties go to the smaller vec_id, and a query with fewer than
    k candidates gets them all.  Vectors that are null, zero, or hold null or
    non-finite components take no part, nor do those of another dimension than
    the query's.  ``recall`` is the share of true neighbours that each shard's
    audit asks for.  Other columns are ignored.
    """
    slim = lambda df: usable(df.select("vec_id", "embedding"))
    found = (dealt(slim(vectors), slim(queries), ["size"], SHARD_ROWS, BLOCK_ROWS)
             .mapInArrow(_searched(k, recall), "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
