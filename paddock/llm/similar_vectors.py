"""Near-duplicate embeddings by pivots in a navigable small-world graph.

Some of each shard's vectors are pivots and become a hierarchy of graphs: every
pivot lies in the lowest, one in sixteen in each next one, and all link to diverse
near neighbours.  A search goes down from the top and keeps a beam of the best
pivots met, which puts every vector of the shard in the cell of a near pivot.

Every vector meets every shard of its label and is compared with all vectors of
the cells that can hold a link: by the triangle inequality for angles, a cell is
left out only if the vector is further from its pivot than the cell's own vectors
and a link together reach.  So no link is lost, whichever pivot a search finds, and
both of its vectors count it.  Tasks report a count per vector and which vectors
hang together, not the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.groups import components, local_roots, stage
from paddock.llm.vectors import dealt, shards, usable

SHARD_ROWS = 8192
BLOCK_ROWS = 512
LINKS = 16
VECTORS_PER_PIVOT = 16
COMPARED_ROWS = 64


def beam_search(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entry: np.ndarray,
                width: int) -> tuple[np.ndarray, np.ndarray]:
    """(rows, similarities) of the best ``width`` vectors that each query meets; rows are -1 where there are fewer."""
    count, every = len(queries), np.arange(len(queries))
    seen = np.zeros((count, len(vectors) + 1), bool)
    seen[every, entry] = seen[:, -1] = True
    rows, near = np.full((count, width), -1), np.full((count, width), -np.inf, np.float32)
    fresh = np.zeros((count, width), bool)
    rows[:, 0], near[:, 0], fresh[:, 0] = entry, np.einsum("ij,ij->i", vectors[entry], queries), True
    while True:
        waiting = np.where(fresh, near, -np.inf)
        best = np.argmax(waiting, axis=1)
        busy = np.flatnonzero(waiting[every, best] > -np.inf)
        if not len(busy):
            return rows, near
        fresh[busy, best[busy]] = False
        met = links[rows[busy, best[busy]]]
        new = ~seen[busy[:, None], met]
        seen[busy[:, None], met] = True
        found = np.where(new, np.einsum("ijk,ik->ij", vectors[met], queries[busy]), -np.inf)
        all_near = np.concatenate([near[busy], found], axis=1)
        keep = np.argpartition(-all_near, width - 1, axis=1)[:, :width]
        take = lambda old, added: np.take_along_axis(np.concatenate([old, added], axis=1), keep, axis=1)
        near[busy] = np.take_along_axis(all_near, keep, axis=1)
        rows[busy] = take(rows[busy], np.where(new, met, -1))
        fresh[busy] = take(fresh[busy], new)


class SmallWorld:
    """A hierarchy of neighbour graphs over the rows of ``vectors``, which have length one."""

    def __init__(self, vectors: np.ndarray, seed: int = 0):
        self.vectors = vectors.astype(np.float32)
        order = np.random.default_rng(seed).permutation(len(vectors))
        self.layers: list[tuple[np.ndarray, np.ndarray]] = []  # rows of the layer, and links between its places
        size = len(vectors)
        sizes = [size]
        while size > 64:
            size //= 16
            sizes.append(max(size, 1))
        for size in reversed(sizes):
            members = order[:size]
            self.layers.append((members, self._linked(members)))

    def _entry(self, queries: np.ndarray) -> np.ndarray:
        """The nearest vector met in the layers above, which is at the same place in every lower one."""
        place = np.zeros(len(queries), int)
        for members, links in self.layers:
            found, _ = beam_search(self.vectors[members], links, queries, place, 1)
            place = found[:, 0]
        return place

    def _linked(self, members: np.ndarray) -> np.ndarray:
        vectors, count = self.vectors[members], len(members)
        links = np.full((count, 2 * LINKS), -1)
        done = 0
        while done < count:
            batch = np.arange(done, min(count, max(2 * done, 64), done + 512))
            near = vectors[batch] @ vectors[batch].T
            np.fill_diagonal(near, -np.inf)
            chosen = np.argsort(-near, axis=1)[:, :2 * LINKS]
            rows, scores = batch[chosen], np.take_along_axis(near, chosen, axis=1)
            if done:
                entry = self._entry(vectors[batch])
                entry[entry >= done] = 0  # a vector of a higher layer that this one has yet to take in
                found, close = beam_search(vectors[:done], links[:done], vectors[batch], entry, 2 * LINKS)
                rows, scores = np.concatenate([rows, found], axis=1), np.concatenate([scores, close], axis=1)
            for node, own_rows, own_scores in zip(batch, rows, scores):
                picked = self._diverse(vectors, own_rows, own_scores)
                self._add(vectors, links, node, picked)
                for other in picked:
                    self._add(vectors, links, other, [node])
            done = batch[-1] + 1
        return links

    def _add(self, vectors: np.ndarray, links: np.ndarray, node: int, others: np.ndarray | list[int]) -> None:
        there = np.union1d(links[node][links[node] >= 0], others)
        if len(there) > links.shape[1]:
            there = self._diverse(vectors, there, vectors[there] @ vectors[node])
        links[node] = -1
        links[node, :len(there)] = there

    @staticmethod
    def _diverse(vectors: np.ndarray, rows: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Up to LINKS of the rows, best first, each nearer to the node than to those picked before; then the best others."""
        sound = (rows >= 0) & (scores > -np.inf)
        order = np.argsort(-scores[sound], kind="stable")[:2 * LINKS]
        rows, scores = rows[sound][order], scores[sound][order]
        among = vectors[rows] @ vectors[rows].T
        hidden, picked = np.zeros(len(rows), bool), []
        for i in range(len(rows)):
            if not hidden[i]:
                picked.append(i)
                hidden |= among[i] > scores
        rest = [i for i in range(len(rows)) if i not in picked]
        return rows[(picked + rest)[:LINKS]]

    def search(self, queries: np.ndarray, width: int) -> np.ndarray:
        """Rows met by a beam of ``width`` in the lowest layer, -1 where there are fewer."""
        members, links = self.layers[-1]
        found, _ = beam_search(self.vectors[members], links, queries, self._entry(queries), width)
        return np.where(found >= 0, members[found], -1)


def _angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


class Cells:
    """The vectors of a shard around their pivots."""

    def __init__(self, vectors: np.ndarray, least: float):
        # Dividing by the largest component first keeps squares of very large and small numbers finite.
        self.vectors, self.least = vectors / np.abs(vectors).max(1, keepdims=True), least
        self.lengths = np.linalg.norm(self.vectors, axis=1)
        self.unit = self.vectors / self.lengths[:, None]
        picked = np.random.default_rng(0).permutation(len(vectors))[:-(-len(vectors) // VECTORS_PER_PIVOT)]
        self.pivots, graph = self.unit[picked], SmallWorld(self.unit[picked])
        self.cell = np.concatenate([graph.search(self.unit[i:i + BLOCK_ROWS].astype(np.float32), 1)[:, 0]
                                    for i in range(0, len(vectors), BLOCK_ROWS)])
        self.radius = np.full(len(picked), -np.inf)
        np.maximum.at(self.radius, self.cell, _angles(np.einsum("ij,ij->i", self.unit, self.pivots[self.cell])))

    def links(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(query, shard row) of every pair with a cosine of at least ``least``, for some queries at a time."""
        queries = queries / np.abs(queries).max(1, keepdims=True)
        lengths = np.linalg.norm(queries, axis=1)
        unit = queries / lengths[:, None]
        away = _angles(unit @ self.pivots.T)
        within = away <= self.radius + _angles(self.least) + 1e-6
        order = np.argsort(away.argmin(1), kind="stable")  # queries near one pivot need the same cells
        for start in range(0, len(order), COMPARED_ROWS):
            part = order[start:start + COMPARED_ROWS]
            rows = np.flatnonzero(within[part].any(0)[self.cell])
            near = unit[part] @ self.unit[rows].T
            q, r = np.nonzero(near >= self.least - 1e-9)
            close = near[q, r] < self.least + 1e-9  # so close to the limit that rounding may decide
            q, r = part[q], rows[r]
            a, b = q[close], r[close]
            sure = np.ones(len(q), bool)
            sure[close] = np.einsum("ij,ij->i", queries[a], self.vectors[b]) / (lengths[a] * self.lengths[b]) >= self.least
            yield q[sure], r[sure]


def _linked(group: list[str], least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = ids = None
        for is_shard, own, vectors in shards(batches, group):
            if is_shard:
                cells, ids = Cells(vectors, least), own
                continue
            nodes, places = np.unique(np.concatenate([own, ids]), return_inverse=True)
            counts, roots = np.zeros(len(own), int), np.arange(len(nodes))
            for q, r in cells.links(vectors):
                other = own[q] != ids[r]
                q, r = q[other], r[other]
                counts += np.bincount(q, minlength=len(own))
                roots = local_roots(len(nodes), np.concatenate([np.arange(len(nodes)), places[q]]),
                                    np.concatenate([roots, places[len(own) + r]]))
            hung = np.flatnonzero(roots != np.arange(len(nodes)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([own, nodes[hung]]), pa.int64()),
                 pa.array(np.concatenate([own, nodes[roots[hung]]]), pa.int64()),
                 pa.array(np.concatenate([counts, np.zeros(len(hung), int)]), pa.int64())], ["a", "b", "links"])
    return run


def similar_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """vec_id, n_links, component_id and kept of every row of ``vectors`` (vec_id, embedding, label).

    Vectors of one label are linked if their cosine is at least ``least``.
    n_links counts a vector's direct links, component_id is the smallest vec_id
    that it reaches and kept marks the vector that has it.  Null labels, null or
    zero vectors, those with null or non-finite components and those of another
    dimension are linked with nothing.  A row without vec_id has no component_id
    and is kept.  Other columns are ignored.
    """
    rows = vectors.select("vec_id", "embedding", F.col("label").alias("label"))
    group = ["label", "size"]
    sound = usable(rows.where("label is not null"))
    found = stage(dealt(sound, sound, group, SHARD_ROWS, BLOCK_ROWS)
                  .mapInArrow(_linked(group, least), "a long, b long, links long"), "vector-links")
    counts = found.where("a = b").groupBy(F.col("a").alias("vec_id")).agg(F.sum("links").alias("n_links"))
    joined = components(found.where("a <> b").select("a", "b")).withColumnRenamed("id", "vec_id")
    return (rows.select("vec_id").join(counts, "vec_id", "left").join(joined, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
