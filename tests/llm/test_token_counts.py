"""The automaton against greedy longest match by trying every length."""
import json
import os
import random

import regex
from tokenizers import pre_tokenizers

from paddock.llm.token_counts import WORDS, PieceCounter, count_tokens


def greedy(word, pieces):
    count, at = 0, 0
    while at < len(word):
        length = next((n for n in range(len(word) - at, 0, -1) if word[at:at + n] in pieces), 0)
        if not length:
            return 1
        count, at = count + 1, at + length
    return count


def test_small_vocabularies():
    rng = random.Random(1)
    for _ in range(300):
        pieces = {bytes(rng.choices(b"abc", k=rng.randrange(1, 6))) for _ in range(rng.randrange(1, 12))}
        counter = PieceCounter(pieces)
        for _ in range(40):
            word = bytes(rng.choices(b"abc", k=rng.randrange(0, 14)))
            assert counter.count(word) == greedy(word, pieces), (word, pieces)


def pieces_of(word, vocabulary):
    """Longest match on the file's own spelling, in which </w> ends a word."""
    spelled = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(word)[0][0]
    count, at = 0, 0
    while at < len(spelled):
        at += next(n for n in range(len(spelled) - at, 0, -1)
                   if spelled[at:at + n] + "</w>" * (at + n == len(spelled)) in vocabulary)
        count += 1
    return count


def test_vocabulary_file(spark, data_root):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        vocabulary = json.load(f)["model"]["vocab"]
    texts = [None, "", "The unbelievable theatregoers", "Été 12 !!", "x" * 5000, "日本", "the the", "the the"]
    texts += [r.text for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").limit(60).collect()]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    found = {r.doc_id: (r.n_words, r.n_tokens) for r in count_tokens(docs, path).collect()}
    words = [regex.findall(WORDS, (t or "").lower()) for t in texts]
    assert found == {i: (len(w), sum(pieces_of(x, vocabulary) for x in w)) for i, w in enumerate(words)}
    assert count_tokens(docs.where("false"), path).count() == 0
