"""Packing gives every token id of a text back, once and in order."""
import os
import struct
import zlib
from collections import defaultdict

from tokenizers import Tokenizer

from paddock.llm.packing import cuts, pack_documents
from paddock.llm.tokens import TokenIds

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Made up for the test: signs, digits, special-token strings, other scripts and combining marks.
TEXTS = [None, "", " ", "Hello,  WORLD's 123 <|endoftext|> x<|startoftext|>y", "Ünïcode İstanbul ΣΑΣ é é 東京 ²",
         "a b c\x1fd\x85e", "don't'S we'll", "word " * 5000, "x" * 3000, "same text", "same text"]


def test_ids_are_the_tokenizers():
    ids, whole = TokenIds(PATH, most=5), Tokenizer.from_file(PATH)
    for text in TEXTS[1:]:
        own = ids.of(text)
        assert list(struct.unpack(f"<{len(own) // 4}I", own)) == whole.encode(text, add_special_tokens=False).ids


def test_cuts_add_up():
    for n in range(1, 5000):
        found = list(cuts(n, 2048, 64))
        assert sum(found) == n and max(found) <= 2048 and (n < 64 or min(found) >= 64)


def test_every_id_lies_in_one_piece(spark):
    rows = [(i if i != 3 else None, t, 1) for i, t in enumerate(TEXTS * 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int").repartition(5)
    found = pack_documents(docs, PATH).collect()
    whole, pieces, filled = Tokenizer.from_file(PATH), defaultdict(list), defaultdict(list)
    for r in found:
        pieces[r.doc_id].append(r)
        filled[r.sequence_id].append((r.offset, r.length))
    for i, text, _ in rows:
        ids = whole.encode(text or "", add_special_tokens=False).ids + [1]
        start = 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            part = ids[start:start + r.length]
            assert (r.start, r.doc_tokens) == (start, len(ids))
            assert r.ids_crc32 == zlib.crc32(struct.pack(f"<{len(part)}I", *part))
            start += r.length
        assert start == len(ids)
    for places in filled.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    used = sum(r.length for r in found)
    assert 2048 * len(filled) < 1.05 * used + 2 * 2048


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), PATH).count() == 0
