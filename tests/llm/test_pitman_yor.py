"""The language model: exact counts, probabilities that add up to one, and better held-out scores than word frequencies."""
import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from paddock.llm import pitman_yor
from paddock.llm.pitman_yor import Model, Shard, Totals, score_texts, seat
from paddock.llm.queries import document_scores


def split(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower) + [None]


@pytest.mark.parametrize("characters", [20_000_000, 50_000])
def test_counts_and_base_scores(spark, data_root, monkeypatch, characters):
    monkeypatch.setattr(pitman_yor, "TASK_CHARACTERS", characters)
    found = {r.doc_id: r for r in document_scores(spark, f"{data_root}/sf0.001").collect()}
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").withColumn("fold", F.crc32(F.col("doc_id").cast("string")) % 7).collect()
    seen = Counter(w for r in docs if r.fold != 2 for w in split(r.text))
    tokens = sum(seen.values())
    assert set(found) == {r.doc_id for r in docs}
    for r in docs:
        own, got = split(r.text), found[r.doc_id]
        assert (got.held_out, got.n_tokens, got.n_known, got.train_tokens) == (r.fold == 2, len(own), sum(w in seen for w in own), tokens)
        assert math.isclose(got.base_score, sum(math.log10((seen[w] + 1) / (tokens + len(seen) + 1)) for w in own), rel_tol=1e-9)
    held = [r for r in found.values() if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_word_order_is_learned(spark):
    # Made up for the test: each word has one successor.
    cycle = [f"w{i}" for i in range(50)]
    rows = [(i, " ".join((cycle * 2)[i % 50:i % 50 + 40])) for i in range(300)] + [(1000, " ".join(cycle)), (1001, " ".join(cycle[::-1]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") >= 1000).collect()}
    assert found[1000].perplexity < 3 < 100 < found[1001].perplexity


def test_probabilities_add_up_to_one():
    rng = np.random.default_rng(0)
    words, contexts = rng.zipf(1.5, 4000) % 60, rng.integers(0, 5, 4000)
    order = np.argsort(words, kind="stable")
    distinct, counts = np.unique(words, return_counts=True)
    # Every word occurs once more, after every context, in a text held out.
    row = lambda w, n, p, held: dict(slice=0, words=w.astype("u8").tobytes(), counts=n.astype("u4").tobytes(), places=p.astype("u4").tobytes(),
                                     held=held, blocks=np.array([[0], [len(w)], [2]], "i8").tobytes())
    places = [np.concatenate([contexts[order][words[order] == w] << pitman_yor.DOC_BITS, (np.arange(5) << pitman_yor.DOC_BITS) | 1]) for w in distinct]
    shard = Shard(row(distinct, counts + 5, np.concatenate(places), b"\0\1"))
    history = []
    for turn in range(4):
        history.append(Totals(*shard.totals(Model(history), turn)))
    model = Model(history)
    chances = np.bincount(shard.context, shard.probabilities(model), 5)[:5]
    # What is left is the probability of a word never seen, which is small.
    assert ((chances < 1) & (chances > 0.97)).all(), chances


def test_seating_grows_as_expected():
    rng, strength, discount = np.random.default_rng(1), 0.8, 0.5
    tables = seat(np.full(20_000, 40), np.full(20_000, strength), discount, rng)
    exact = np.ones(20_000)
    for n in range(1, 40):
        exact += rng.random(20_000) < strength / (strength + n - discount * exact)
    assert abs(tables.mean() - exact.mean()) < 0.08 and tables.max() <= 40 and tables.min() >= 1


def test_odd_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, None, 2), (2, "", 2), (None, "a a", 3), (3, "a a", 3), (3, "a a", 3)], "doc_id long, text string, tokens int")
    found = sorted((r.doc_id or 0, r.n_tokens, r.n_known, r.train_tokens) for r in score_texts(docs, F.col("doc_id") == 2).collect())
    assert found == [(0, 3, 3, 10), (1, 1, 1, 10), (2, 1, 1, 10), (3, 3, 3, 10), (3, 3, 3, 10)]
    assert score_texts(docs.where("false"), F.lit(False)).count() == 0


def test_a_task_seats_counts_and_not_occurrences(spark, monkeypatch):
    staged, stage = [], pitman_yor.stage
    monkeypatch.setattr(pitman_yor, "stage", lambda df, label: staged.append(stage(df, label)) or staged[-1])
    # Made up for the test: one word in a row, in more and more texts.
    sizes = []
    for n in (100, 4000):
        docs = spark.range(n).select(F.col("id").alias("doc_id"), F.lit("again " * 50).alias("text"))
        one = score_texts(docs, F.lit(False)).agg(F.sum("n_tokens"), F.count_distinct(F.round("score", 6))).first()
        assert tuple(one) == (51 * n, 1)
        sizes.append(staged[-1].selectExpr("sum(length(places))").first()[0])
    assert sizes[0] == sizes[1]


def test_scores_do_not_depend_on_how_documents_are_grouped(spark, monkeypatch):
    # Made up for the test: words drawn by a fixed rule.
    docs = spark.range(0, 3000, 1, 3).select(F.col("id").alias("doc_id"), F.expr("concat_ws(' ', transform(sequence(1, 20), i -> concat('w', id * i % 97)))").alias("text"))
    scores = lambda: {r.doc_id: round(r.score, 6) for r in score_texts(docs, F.col("doc_id") % 7 == 2).collect()}
    whole = scores()
    monkeypatch.setattr(pitman_yor, "DOCS_GATHERED", 1000)
    assert len(whole) == 3000 and scores() == whole
