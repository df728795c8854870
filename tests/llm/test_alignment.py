"""Tokens of two tokenizers against a plain alignment of what the libraries give for whole texts."""
import hashlib
import os
import re
from collections import Counter
from itertools import accumulate

import pyarrow as pa
import sentencepiece
from tokenizers import Tokenizer

from paddock.llm import alignment
from paddock.llm.alignment import align_tokenizers
from paddock.llm.queries import document_token_alignment

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain_alignment(rows):
    first, second = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    # Each byte is spelled by one character: by its own if that is visible, else by the next one from 256 on.
    letters = sorted(c for i in range(256) for c in [first.id_to_token(i)])
    spelled = {c: ord(c) for c in letters if ord(c) < 256}
    spelled |= dict(zip((c for c in letters if ord(c) > 255), sorted(set(range(256)) - set(spelled.values()))))
    found, documents = [], Counter()
    for doc_id, text in rows:
        streams = []
        if text:
            a = first.encode(" " + text, add_special_tokens=False)
            streams.append([(i, bytes(spelled[c] for c in t)) for i, t in zip(a.ids, a.tokens)])
            pieces = [(i, second.id_to_piece(i)) for i in second.encode(text)]
            byte = re.compile("<0x(..)>")
            streams.append([(i, bytes.fromhex(byte.fullmatch(p)[1]) if byte.fullmatch(p) else p.replace("\u2581", " ").encode())
                            for i, p in pieces])
        if not text or any(b"".join(b for _, b in s) != (" " + text).encode() for s in streams):
            found.append((doc_id, [], [], []))
            continue
        ends = [list(accumulate(len(b) for _, b in s)) for s in streams]
        groups, i, j = [], 0, 0
        for cut in sorted(set(ends[0]) & set(ends[1])):
            k, m = ends[0].index(cut, i) + 1, ends[1].index(cut, j) + 1
            groups.append(([t for t, _ in streams[0][i:k]], [t for t, _ in streams[1][j:m]]))
            i, j = k, m
        links = [(a, b) for x, y in groups for a in x for b in y]
        documents.update(set(links))
        found.append((doc_id, streams, groups, links))
    best = {}
    for (a, _), n in documents.items():
        best[a] = max(best.get(a, 0), n)
    for doc_id, streams, groups, links in found:
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        yield (doc_id, *([len(s) for s in streams] or (0, 0)), len(groups), len(links), sum(documents[p] == best[p[0]] for p in links),
               sum(documents[p] for p in links), hashlib.sha256(text.encode()).hexdigest() if groups else "")


ODD_TEXTS = [
    None, "", " ", "  ", "\n", "a", " a", "a ", "a  b", "a\u00a0  b", "x\u00a0y \u00a0 z", "\t\tif x:\n\n\n  y\r\n ", "foo \n\n  bar",
    "!\x1c\x1d ?\x1f", "a\x85b \u2003 c\u3000d", "<|endoftext|> <s></s> <unk> <0x41>", "a\u2581b", "\u65e5\u672c\u8a9e\u3067\u3059 \u0416\u0438",
    "\U0001f600\U0001f468\u200d\U0001f469 e\u0301 \ufb01", "don't WON'T it's", "=" * 700, "12345678 3.14", "\x00\x01", "long" * 3000,
    "word " * 3000, " " * 100 + "x" + " " * 37, "a b c", "a b c", " " * 300_000 + "x", "\u00e9" * 200_000]


def test_odd_texts(spark, monkeypatch):
    monkeypatch.setattr("paddock.llm.alignment.BROADCAST_PAIRS", 40)
    rows = list(enumerate(ODD_TEXTS))
    table = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, row int")
    found, pairs = align_tokenizers(table, *FILES)
    assert sorted(map(tuple, found.collect())) == list(plain_alignment(rows))
    assert pairs.where("documents < 1").count() == 0 and pairs.select("a", "b").distinct().count() == pairs.count()


def test_small_lanes(monkeypatch):
    whole = alignment._aligned(pa.array(range(len(ODD_TEXTS))), ODD_TEXTS, *alignment._tokenizers(*FILES), 0)
    monkeypatch.setattr(alignment, "LANE_BYTES", 7)
    assert whole == alignment._aligned(pa.array(range(len(ODD_TEXTS))), ODD_TEXTS, *alignment._tokenizers(*FILES), 0)


def test_stored_documents(spark, data_root):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").collect()]
    found = document_token_alignment(spark, f"{data_root}/sf0.01")
    assert sorted(map(tuple, found.collect())) == sorted(plain_alignment(rows))


def test_empty_table(spark):
    found, pairs = align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), *FILES)
    assert found.count() == 0 and pairs.count() == 0
