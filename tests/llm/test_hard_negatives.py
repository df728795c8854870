"""Hard negatives against all pairs in plain Python."""
import math
import random

import numpy as np
from pyspark.sql import functions as F

from paddock.llm.hard_negatives import CoverTree, hard_negatives
from paddock.llm.queries import embedding_hard_negatives


def plain_negatives(rows, is_anchor, k=5):
    sound = {}
    for i, vector, label in rows:
        if i is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            sound[i] = min(sound.get(i, (label, vector)), (label, vector))
    found = []
    for anchor in filter(is_anchor, sound):
        label, query = sound[anchor]
        scored = sorted((-sum(x * y for x, y in zip(v, query)), i, other) for i, (other, v) in sound.items()
                        if i != anchor and len(v) == len(query))
        for best, positive, _ in [s for s in scored if s[2] == label][:k]:
            fits = [s for s in scored if s[2] != label and 80 * -best <= 100 * -s[0] <= 100 * -best]
            found += [(anchor, positive, rank, i, -best, -score) for rank, (score, i, _) in enumerate(fits[:k], 1)]
    return sorted(found)


def test_equals_all_pairs_in_small_shards(spark, monkeypatch):
    monkeypatch.setattr("paddock.llm.hard_negatives.SHARD_ROWS", 200)
    monkeypatch.setattr("paddock.llm.hard_negatives.BLOCK_ROWS", 20)
    rng = random.Random(4)
    centres = [[rng.randint(-9, 9) for _ in range(6)] for _ in range(12)]
    rows = [(i, [float(x + rng.randint(-2, 2)) for x in rng.choice(centres)], rng.choice([1, 1, 2, 3, None])) for i in range(700)]
    rows += [(700 + i, [float(x) for x in centres[0]], 1 + i % 2) for i in range(300)]  # copies with two labels
    rows += [(1000, [0.0] * 6, 1), (1010, None, 1), (1020, [1.0, None, 1.0, 1.0, 1.0, 1.0], 1), (1030, [math.nan] * 6, 2),
             (1040, [1.0, 2.0], 1), (1041, [1.0, 2.0], 2), (1042, [2.0, 2.0], 1), (1050, [], 1), (1051, [], 1), (1052, [], 2),
             (None, [1.0] * 6, 1), (10, [5.0] * 6, 3), (10, [5.0] * 6, 3), (11, [-5.0] * 6, 1), (1060, [-50.0] * 6, 9), (1061, [60.0] * 6, 9)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, size string")
    found = hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == plain_negatives(rows, lambda i: i % 10 == 0)
    assert hard_negatives(table.where("false"), F.lit(True)).count() == 0


def test_stored_embeddings(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = [(r.vec_id, [math.floor(256 * x) for x in r.embedding], (r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label)
            for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    assert sorted(map(tuple, embedding_hard_negatives(spark, folder).collect())) == plain_negatives(rows, lambda i: i % 100 == 0)


def test_balls_hold_their_rows_and_bounds():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(12, 8))[rng.integers(0, 12, 3000)] + rng.normal(size=(3000, 8)) * .1
    tree, queries = CoverTree(vectors, leaf=16, fan=8), rng.normal(size=(20, 8))
    least, most = tree.bounds(queries)
    scores = queries @ vectors.T

    for node, (begin, end) in enumerate(tree.ranges):
        inside = scores[:, tree.order[begin:end]]
        assert (least[:, node] <= inside.min(1)).all() and (inside.max(1) <= most[:, node]).all()
    assert sorted(tree.order) == list(range(3000)) and tree.ranges[0] == (0, 3000) and len(tree.ranges) > 100
