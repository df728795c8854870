"""Benchmark passages in documents against a plain search, on texts made up for the test."""
import hashlib
import random
import re

import numpy as np
import pytest

from paddock.llm.decontamination import benchmark_overlaps, suffix_array, without_benchmark
from paddock.llm.queries import benchmark_contamination


def plain_words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain_overlaps(docs, benchmark, width=10):
    windows = {}
    for item, text in benchmark:
        words = plain_words(text)
        for i in range(max(1, len(words) - width + 1) if words else 0):
            windows.setdefault(tuple(words[i:i + width]), set()).add(str(item))
    found = []
    for doc_id, text in docs:
        words, hit, items = plain_words(text), set(), set()
        for i in range(len(words)):
            for n in range(1, width + 1):
                if i + n <= len(words) and (there := windows.get(tuple(words[i:i + n]))):
                    hit |= set(range(i, i + n))
                    items |= there
        found.append((doc_id, len(words), len(hit), sorted(items)))
    return found


def made_up_rows():
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(40)] + ["É", "don't", "x-1"]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, text(rng.choice((3, 9, 10, 11, 40)))) for i in range(30)]
    items += [(100, items[4][1]), (101, "?!"), (102, None), (103, text(12) + " " + items[5][1]), (4, items[4][1]), (104, "Solo")]
    docs = [None, "", "...", "solo", "so lo", items[6][1].upper(), items[6][1] + "," + items[6][1]]
    for _ in range(150):
        parts = []
        for _ in range(rng.randrange(1, 5)):
            passage = (rng.choice(items)[1] or "").split(" ")
            cut = rng.randrange(len(passage))
            parts += [text(rng.randrange(0, 30)), " ".join(passage[cut // 2:])]
        docs.append(rng.choice((" ", "\n", " -- ")).join(parts))
    docs += [docs[-1]] * 3
    return list(enumerate(docs)), items


def tables(spark, docs, items):
    return (spark.createDataFrame([(i, t, 0, "x") for i, t in docs], "doc_id long, text string, n_hit int, items string"),
            spark.createDataFrame([(i, t) for i, t in items], "item_id long, text string"))


@pytest.mark.parametrize("shard_words, block_chars", [(1 << 20, 1 << 20), (300, 1500)])
def test_equals_plain_search(spark, monkeypatch, shard_words, block_chars):
    monkeypatch.setattr("paddock.llm.decontamination.SHARD_WORDS", shard_words)
    monkeypatch.setattr("paddock.llm.decontamination.BLOCK_CHARS", block_chars)
    docs, items = made_up_rows()
    found = benchmark_overlaps(*tables(spark, docs, items)).collect()
    assert sorted((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found) == plain_overlaps(docs, items)
    texts, stored = dict(docs), {}
    for item, text in items:
        stored.setdefault(str(item), plain_words(text))
    for row in found:
        words, covered = plain_words(texts[row.doc_id]), set()
        for m in row.matches:
            assert words[m.start:m.start + m.length] == stored[m.item_id][m.item_start:m.item_start + m.length]
            covered |= set(range(m.start, m.start + m.length))
        assert len(covered) == row.n_hit


def test_longest_match_wins_and_long_items_are_searched_whole(spark, monkeypatch):
    monkeypatch.setattr("paddock.llm.decontamination.PIECE_WORDS", 50)
    words = [f"v{i}" for i in range(400)]
    items = [("short", " ".join(words[100:115])), ("long", " ".join(words))]
    docs = [(1, "a b " + " ".join(words[100:130])), (2, " ".join(words[145:155])), (3, " ".join(words[391:]))]
    found = {r.doc_id: r for r in benchmark_overlaps(tables(spark, docs, [])[0], spark.createDataFrame(items, "item_id string, text string")).collect()}
    assert [tuple(m) for m in found[1].matches] == [(2, 30, "long", 100)] and found[1]["items"] == ["long", "short"]
    assert found[2].n_hit == 10 and found[3].n_hit == 0


def test_affected_documents_go(spark):
    docs, items = made_up_rows()
    table, benchmark = tables(spark, docs, items)
    left = without_benchmark(table, benchmark)
    assert left.columns == table.columns
    assert sorted(r.doc_id for r in left.collect()) == [i for i, _, hit, _ in plain_overlaps(docs, items) if not hit]


@pytest.mark.parametrize("depth", [1, 2, 5])
def test_suffixes_are_sorted(depth):
    words = np.random.default_rng(0).integers(1, 4, 400)
    order, ranks = suffix_array(words, depth)
    passages = [tuple([*words[i:i + depth], *[-1] * depth][:depth]) for i in range(len(words))]
    assert [passages[i] for i in order] == sorted(passages)
    assert [ranks[i] for i in order] == [1 + sorted(set(passages)).index(passages[i]) for i in order]


def test_empty_tables(spark):
    docs, benchmark = tables(spark, [(1, "a b c")], [(1, "a b c")])
    assert benchmark_overlaps(docs.where("false"), benchmark).count() == 0
    assert [r.n_hit for r in benchmark_overlaps(docs, benchmark.where("false")).collect()] == [0]


def test_stored_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    read = lambda name: [(r[0], r.text) for r in spark.read.parquet(f"{folder}/{name}.parquet").collect()]
    expected = [(i, n, hit, len(items), hashlib.sha256(",".join(items).encode()).hexdigest(), hit > 0)
                for i, n, hit, items in plain_overlaps(read("documents"), read("benchmark"))]
    assert sorted(map(tuple, benchmark_contamination(spark, folder).collect())) == sorted(expected)
