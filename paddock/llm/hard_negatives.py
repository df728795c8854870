"""Hard negatives for contrastive training, found by cover trees.

One more component gives all vectors of a shard the same length, which makes the
inner product with a query a matter of the angle alone.  A cover tree nests balls
around centres that lie farther apart than their radii, and each ball's radius
bounds the inner products of all vectors in it.  A search opens the balls in the
order of these bounds, skips those that lie outside of every window of wanted
scores, and compares with the vectors of the remaining leaves exactly.

An anchor's positives are its nearest vectors with the same label.  Its negatives
for a positive are the nearest with another label whose score lies in a window
below the positive's.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.groups import stage
from paddock.llm.vectors import dealt, shards

SHARD_ROWS = 16384
BLOCK_ROWS = 1024


class CoverTree:
    """Nested balls over ``vectors``; node 0 holds them all.

    ``order`` has the rows in the order of the leaves, so that each ball is a range of it.
    """

    def __init__(self, vectors: np.ndarray, leaf: int = 512, fan: int = 32):
        self.leaf, self.fan = leaf, fan
        squares = (vectors ** 2).sum(1)
        self.length = float(np.sqrt(squares.max()))
        self.points = np.column_stack([vectors, np.sqrt(np.maximum(squares.max() - squares, 0))])
        self.centres: list[int] = []
        self.radii: list[float] = []
        self.children: list[list[int]] = []
        self.ranges: list[tuple[int, int]] = []
        leaves = []
        self._cover(np.arange(len(vectors)), 0, np.linalg.norm(self.points - self.points[0], axis=1), 0, leaves)
        self.order = np.concatenate(leaves)
        self.vectors, self.centre_vectors = vectors[self.order], vectors[self.centres]
        self.angles = 2 * np.arcsin(np.minimum(np.array(self.radii) / max(2 * self.length, 1e-300), 1))

    def _cover(self, rows: np.ndarray, centre: int, far: np.ndarray, begin: int, leaves: list[np.ndarray]) -> int:
        """Adds the ball of these rows, which lie ``far`` from its centre, and all balls in it."""
        node, radius = len(self.centres), float(far.max())
        self.centres.append(centre)
        self.radii.append(radius)
        self.children.append([])
        self.ranges.append((begin, begin + len(rows)))
        if len(rows) <= self.leaf or not radius:
            leaves.append(rows)
            return node
        points, centres, owner, far = self.points[rows], [centre], np.zeros(len(rows), int), far.copy()
        # The farthest row is the next centre, until all rows are within half the radius of one or balls get too small.
        while len(centres) < min(self.fan, 2 + len(rows) // self.leaf) and far.max() > radius / 2:
            new = int(far.argmax())
            apart = np.linalg.norm(points - points[new], axis=1)
            closer = apart < far
            owner[closer], far[closer] = len(centres), apart[closer]
            centres.append(int(rows[new]))
        # Balls too small to be worth a visit are one ball around the parent's centre.
        small = (np.bincount(owner, minlength=len(centres)) < self.leaf / 8)[owner]
        owner[small], far[small] = len(centres), np.linalg.norm(points[small] - self.points[centre], axis=1)
        for i, new in enumerate([*centres, centre]):
            if (own := owner == i).any():
                self.children[node].append(self._cover(rows[own], new, far[own], begin, leaves))
                begin += int(own.sum())
        return node

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and the largest inner product that each query can have in each ball."""
        most = np.linalg.norm(queries, axis=1, keepdims=True) * self.length
        angles = np.arccos(np.clip(queries @ self.centre_vectors.T / np.maximum(most, 1e-300), -1, 1))
        slack = 1e-7 * most
        return (most * np.cos(np.minimum(angles + self.angles, np.pi)) - slack,
                most * np.cos(np.maximum(angles - self.angles, 0)) + slack)

    def search(self, query: np.ndarray, least: np.ndarray, most: np.ndarray, ids: np.ndarray, allowed: np.ndarray,
               windows: list[tuple[float, float]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """(ids, scores) of the k best allowed rows in each window of scores, ties to smaller ids.

        ``least`` and ``most`` are the query's bounds; ``ids`` and ``allowed`` follow ``order``.
        """
        best = [(np.zeros(0, np.int64), np.zeros(0))] * len(windows)
        floors = [low if low <= high else np.inf for low, high in windows]
        queue, together = [(-most[0], 0)], 1
        while queue:
            # Leaves are compared 1, 2, 4 ... at a time, as few searches end early and many don't.
            leaves, floor = [], min(floors, default=np.inf)
            while queue and -queue[0][0] >= floor and len(leaves) < together:
                node = heapq.heappop(queue)[1]
                for child in self.children[node]:
                    if any(most[child] >= f and least[child] <= high for f, (_, high) in zip(floors, windows)):
                        heapq.heappush(queue, (-most[child], child))
                if not self.children[node]:
                    leaves.append(self.ranges[node])
            if not leaves:
                break
            together *= 2
            scores = np.concatenate([self.vectors[begin:end] @ query for begin, end in leaves])
            rows = np.concatenate([np.arange(begin, end) for begin, end in leaves])
            rows, scores = rows[allowed[rows]], scores[allowed[rows]]
            for i, (_, high) in enumerate(windows):
                fits = (scores >= floors[i]) & (scores <= high)
                found, values = np.append(best[i][0], ids[rows[fits]]), np.append(best[i][1], scores[fits])
                if len(found) > 4 * k:  # sort only what can be among the best
                    near = values >= np.partition(values, len(values) - k)[len(values) - k]
                    found, values = found[near], values[near]
                order = np.lexsort((found, -values))[:k]
                best[i] = found[order], values[order]
                if len(order) == k:
                    floors[i] = max(floors[i], float(values[order[-1]]))
        return best


def _shard(ids: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One row for each id, the smallest."""
    if len(np.unique(ids)) < len(ids):
        order = np.lexsort((*rows.T[::-1], ids))
        order = order[np.flatnonzero(np.diff(ids[order], prepend=ids[order[0]] - 1))]
        return ids[order], rows[order]
    return ids, rows


def _searched(head: int, k: int, same_label: bool, windows: Callable[[np.ndarray], list[tuple[float, float]]]):
    """Searches each shard for each query row, whose first ``head`` numbers aren't part of its vector."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = labels = ids = None
        for is_shard, own, rows in shards(batches, ["size"]):
            if is_shard:
                ids, rows = _shard(own, rows)
                tree = CoverTree(np.ascontiguousarray(rows[:, 1:]))
                ids, labels = ids[tree.order], rows[tree.order, 0]
                continue
            least, most = tree.bounds(rows[:, head:])
            found = []
            for i, row in enumerate(rows):
                allowed = (labels == row[0]) & (ids != own[i]) if same_label else labels != row[0]
                wanted = windows(row[1:head])
                for number, (near, scores) in enumerate(tree.search(row[head:], least[i], most[i], ids, allowed, wanted, k)):
                    found.append((np.full(len(near), own[i]), np.full(len(near), number), near, scores))
            columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0)] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.float64()))],
                                             ["anchor_id", "window", "vec_id", "score"])
    return run


def _first(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   least_percent: int = 80, most_percent: int = 100) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score for each anchor among ``vectors``.

    ``vectors`` has vec_id, embedding and a numeric label.  Scores are inner
    products with the anchor in double precision, higher ones come first and ties
    go to the smaller vec_id.  Each anchor has its first ``positives`` rows of the
    same label, itself left out.  For each of them it gets the first ``negatives``
    rows of other labels that score from ``least_percent`` to ``most_percent`` of
    the positive's score, ranked from 1; a positive without any has no row.

    Rows take no part if vec_id, label, vector or a component is null, or a
    component isn't finite.  Of rows that share a vec_id, the one with the
    smallest label and vector counts.  Only vectors of one dimension meet.  Other
    columns are ignored.
    """
    vector = F.col("embedding").cast("array<double>")
    sound = (F.col("vec_id").isNotNull() & F.col("label").isNotNull()
             & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    # A row travels as one array: its label, then its vector.
    labelled = lambda df: df.where(sound).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.size("embedding").alias("size"),
        F.concat(F.array(F.col("label").cast("double")), vector).alias("vector"))
    rows = labelled(vectors)
    anchors = labelled(vectors.where(is_anchor)).groupBy("vec_id", "size").agg(F.min("vector").alias("vector"))
    schema = "anchor_id long, window int, vec_id long, score double"

    everything = lambda _: [(-np.inf, np.inf)]
    near = dealt(rows, anchors, ["size"], SHARD_ROWS, BLOCK_ROWS).mapInArrow(_searched(1, positives, True, everything), schema)
    chosen = stage(_first(near, ["anchor_id"], positives).select(
        "anchor_id", (F.col("rank") - 1).alias("window"), F.col("vec_id").alias("positive_id"),
        F.col("score").alias("positive_score")), "positives")

    # An anchor now carries the scores of its positives between its label and its vector.
    scores = chosen.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("window", "positive_score"))).alias("found"))
    padded = F.transform(F.sequence(F.lit(1), F.lit(positives)), lambda i: F.coalesce(
        F.try_element_at("found.positive_score", i), F.lit(float("nan"))))
    asking = (anchors.join(scores, F.col("vec_id") == F.col("anchor_id"))
              .select("vec_id", "size", F.concat(F.slice("vector", 1, 1), padded,
                                                 F.slice("vector", F.lit(2), F.col("size"))).alias("vector")))

    def window(scores: np.ndarray) -> list[tuple[float, float]]:
        return [(least_percent * s / 100, most_percent * s / 100) for s in scores if s == s]

    missed = dealt(rows, asking, ["size"], SHARD_ROWS, BLOCK_ROWS).mapInArrow(
        _searched(1 + positives, negatives, False, window), schema)
    return (_first(missed, ["anchor_id", "window"], negatives).join(chosen, ["anchor_id", "window"])
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
