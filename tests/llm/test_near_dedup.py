"""Near duplicates against all pairs in plain Python, on texts made up for the test."""
import random
import re

import pytest

from paddock.llm.near_dedup import near_duplicates


def plain_components(rows, width, percent):
    sets = {}
    for doc_id, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        n = min(width, len(found))
        sets[doc_id] = {tuple(found[i:i + n]) for i in range(len(found) - n + 1)} if n else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(sets[i]), find(i), find(i) == i) for i in ids}


def made_up_texts():
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)] + ["É", "Été", "I I"]
    passage = [rng.choice(vocabulary) for _ in range(60)]
    texts = [None, "", " \t\n", "one", "ONE", "one two", "one  two", "One Two three"]
    for _ in range(40):
        base = [rng.choice(vocabulary) for _ in range(rng.choice((5, 30, 90, 300)))]
        if rng.random() < .5:
            base[3:3] = passage
        for _ in range(rng.randrange(1, 9)):
            copy = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) // 25)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(rng.choice((" ", "\n")).join(copy).replace("w1", rng.choice(("w1", "W1"))))
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("width, percent", [(3, 85), (5, 80)])
def test_equals_all_pairs(spark, width, percent):
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in rows], "doc_id long, text string, kept int, component string")
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, width, percent).collect()}
    assert found == plain_components(rows, width, percent)


def test_blocks_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr("paddock.llm.near_dedup.LIST_BLOCK", 3)
    monkeypatch.setattr("paddock.llm.near_dedup.FAMILY_BLOCK", 3)
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, 3, 85).collect()}
    assert found == plain_components(rows, 3, 85)


def test_empty_table_and_odd_rows(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    rows = [(None, "a b c"), (7, "a b c"), (7, "a b c"), (9, "a b c")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1, r.kept) for r in found) == [
        (-1, -1, True), (7, 7, True), (7, 7, True), (9, 7, False)]
