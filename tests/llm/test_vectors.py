"""Nearest neighbours and near-duplicate vectors against brute force."""
import math
import random

import numpy as np

from paddock.llm.nearest import nearest_neighbours
from paddock.llm.queries import deduplicate_embeddings, nearest_embeddings
from paddock.llm.similar_vectors import SmallWorld, similar_vectors


def test_recall_on_embeddings(spark, data_root):
    found = {}
    for r in nearest_embeddings(spark, f"{data_root}/sf0.1").collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    rows = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet").collect()
    ids, vectors = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], float)
    hits = 0
    for i in np.flatnonzero(ids % 20 == 0):
        scores = vectors @ vectors[i]
        scores[i] = -np.inf
        true = ids[np.lexsort((ids, -scores))[:20]]
        got = found[ids[i]]
        assert sorted(got) == list(range(1, 21))
        assert all(math.isclose(s, scores[ids == v][0], abs_tol=1e-12) for v, s in got.values())
        hits += len({v for v, _ in got.values()} & set(true))
    assert hits >= 0.95 * 20 * len(found)


def test_unequal_lengths_ties_and_odd_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [5.0, 5.0]), (2, [1.0, 0.0]), (3, [1.0, 0.0]), (4, None), (5, [0.0, 0.0]),
            (6, [float("nan"), 1.0]), (7, [None, 1.0]), (8, [1.0]), (9, [float("inf"), 0.0]), (10, [-1.0, 0.0])]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, rank int")
    found = nearest_neighbours(table, table.where("vec_id in (0, 4, 5, 8)"), k=3).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 5.0), (0, 2, 2, 1.0), (0, 3, 3, 1.0)]
    assert nearest_neighbours(table.where("false"), table.where("false")).count() == 0


def plain_links(rows, least):
    links = {i: set() for i, _, _ in rows}
    sound = [(i, np.array(v, float), l) for i, v, l in rows if v and None not in v and l is not None]
    sound = [(i, v / np.linalg.norm(v), l) for i, v, l in sound if np.isfinite(v).all() and v.any()]
    for label in {l for _, _, l in sound}:
        own = [(i, v) for i, v, l in sound if l == label]
        near = np.array([v for _, v in own]) @ np.array([v for _, v in own]).T >= least
        for a, b in zip(*np.nonzero(near)):
            if a != b:
                links[own[a][0]].add(own[b][0])
    reach = {}
    for i in sorted(links):
        if i not in reach:
            todo = [i]
            while todo:
                if (n := todo.pop()) not in reach:
                    reach[n] = i
                    todo += links[n]
    return {i: (len(links[i]), reach[i], reach[i] == i) for i in links}


def as_dict(found):
    return {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found.collect()}


def test_links_equal_all_pairs(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet").select("vec_id", "embedding", "label").collect()
    assert as_dict(deduplicate_embeddings(spark, f"{data_root}/sf0.1")) == plain_links([tuple(r) for r in rows], 0.93)


def test_small_shards_copies_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr("paddock.llm.similar_vectors.SHARD_ROWS", 150)
    monkeypatch.setattr("paddock.llm.similar_vectors.BLOCK_ROWS", 100)
    rng = random.Random(2)
    near = lambda v: [x + rng.gauss(0, .04) for x in v]
    centres = [[rng.gauss(0, 1) for _ in range(12)] for _ in range(30)]
    rows = [(i, near(rng.choice(centres)), rng.choice([1, 1, 2, None])) for i in range(700)]
    rows += [(700 + i, list(centres[0]), 1) for i in range(200)]
    rows += [(1000, None, 1), (1001, [0.0] * 12, 1), (1002, [float("nan")] * 12, 1), (1003, [None] * 12, 1)]
    table = spark.createDataFrame([(*r, 5) for r in rows], "vec_id long, embedding array<double>, label int, size int")
    assert as_dict(similar_vectors(table)) == plain_links(rows, 0.93)
    assert similar_vectors(table.where("false")).count() == 0


def test_no_link_is_lost_in_dense_clusters(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(6, 64))[rng.integers(0, 6, 4000)] + rng.normal(size=(4000, 64)) * 0.45
    vectors[:2000] = vectors[2000:] + rng.normal(size=(2000, 64)) * 0.2
    rows = [(i, v, 1) for i, v in enumerate(vectors.tolist())]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    assert as_dict(similar_vectors(table)) == plain_links(rows, 0.93)


def test_beams_find_neighbours():
    vectors = np.random.default_rng(4).normal(size=(3000, 8))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    graph, queries = SmallWorld(vectors), vectors[:200]
    true = np.argsort(-(queries @ vectors.T), axis=1)[:, :10]
    found = graph.search(queries.astype(np.float32), 64)
    assert np.mean([len(set(t) & set(f)) for t, f in zip(true, found)]) >= 9
