"""Token counts without tokens: greedy longest-match word pieces by a linear automaton.

The vocabulary is a trie.  Where a word leaves it, the failure link of the node
leads to the node of what remains after taking the longest pieces off the front,
and the node knows how many pieces those are.  A word is thus counted in one
pass over its bytes and no piece is ever built.

In a vocabulary that marks word ends, a marked piece can only end a word and no
other piece can.  A word's last byte is a symbol of its own there.
"""

from __future__ import annotations

import functools
import json
from collections import deque
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

LAST = 256  # added to a byte that ends a word
WORDS = r"\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"


class PieceCounter:
    """Counts the pieces of words; a word that the pieces can't spell counts as one."""

    def __init__(self, pieces: Iterable[Sequence[int]]):
        self.next: list[dict[int, int]] = [{}]
        ends = [False]
        for piece in pieces:
            node = 0
            for byte in piece:
                if byte not in self.next[node]:
                    self.next[node][byte] = len(self.next)
                    self.next.append({})
                    ends.append(False)
                node = self.next[node][byte]
            ends[node] = node > 0
        self.fail = [-1] * len(self.next)
        self.popped = [0] * len(self.next)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for byte, node in self.next[parent].items():
                queue.append(node)
                if ends[node]:
                    self.fail[node], self.popped[node] = 0, 1
                    continue
                at, popped = self.fail[parent], self.popped[parent]
                while at >= 0 and byte not in self.next[at]:
                    popped += self.popped[at]
                    at = self.fail[at]
                if at >= 0:
                    self.fail[node], self.popped[node] = self.next[at][byte], popped

    def count(self, word: Sequence[int]) -> int:
        node, total = 0, 0
        for byte in word:
            while byte not in self.next[node]:
                total += self.popped[node]
                node = self.fail[node]
                if node < 0:
                    return 1
            node = self.next[node][byte]
        while node > 0:
            total += self.popped[node]
            node = self.fail[node]
        return total if node == 0 else 1


def last_marked(text: bytes) -> tuple[int, ...]:
    """The bytes, of which the last one is marked as a word's end."""
    return (*text[:-1], text[-1] + LAST)


def vocabulary_pieces(path: str) -> tuple[list[Sequence[int]], bool]:
    """The pieces of a byte-level vocabulary file, and whether it marks word ends."""
    from tokenizers import pre_tokenizers
    with open(path, encoding="utf-8") as f:
        model = json.load(f)["model"]
    spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
    # Every byte of a text is spelled as one printable character; two-byte characters cover the high bytes.
    byte_of = {}
    for code in [*range(128), *range(128, 2048)]:
        for shown, byte in zip(spell(chr(code))[0][0], chr(code).encode()):
            byte_of[shown] = byte
    byte_of |= {shown: byte for code in (0x800, 0x1000, 0x2000, 0x3000, 0x4000, 0x5000, 0x6000, 0x7000, 0x8000, 0x9000,
                                         0xA000, 0xB000, 0xC000, 0xD000, 0xE000, 0xF000, 0x10000, 0x40000, 0x80000,
                                         0xC0000, 0x100000)
                for shown, byte in zip(spell(chr(code))[0][0], chr(code).encode())}
    end = model.get("end_of_word_suffix") or ""
    found = []
    for token in model["vocab"]:
        ends = bool(end) and token.endswith(end)
        plain = token.removesuffix(end) if ends else token
        if plain and all(c in byte_of for c in plain):
            text = bytes(byte_of[c] for c in plain)
            found.append(last_marked(text) if ends else text)
    return found, bool(end)


class TextCounts(dict):
    """(words, pieces) of each white-space separated chunk met so far, up to ``most`` of them."""

    def __init__(self, counter: PieceCounter, marks_ends: bool, most: int = 800_000):
        super().__init__()
        self.symbols = last_marked if marks_ends else bytes
        self.counter, self.most, self.split = counter, most, regex.compile(WORDS).findall

    def __missing__(self, chunk: bytes) -> tuple[int, int]:
        found = self.split(chunk.decode("utf-8", "replace").lower())
        counts = len(found), sum(self.counter.count(self.symbols(w.encode("utf-8", "replace"))) for w in found)
        if len(chunk) <= 64:
            if len(self) >= self.most:
                self.clear()
            self[chunk] = counts
        return counts

    def of(self, text: str | None) -> tuple[int, int]:
        words = pieces = 0
        for w, p in map(self.__getitem__, (text or "").encode("utf-8", "replace").split()):
            words += w
            pieces += p
        return words, pieces


@functools.lru_cache(maxsize=1)
def _text_counts(path: str) -> TextCounts:
    pieces, marks_ends = vocabulary_pieces(path)
    return TextCounts(PieceCounter(pieces), marks_ends)


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id, n_words and n_tokens of every row of ``docs`` (doc_id, text).

    Texts are lower-cased and split into runs of letters, single digits and runs
    of signs; n_tokens is how many greedy longest-match pieces of the vocabulary
    file these words take.  Null and empty texts have none.  Other columns are
    ignored and repeated rows get a row each.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _text_counts(vocabulary)
        for batch in batches:
            found = [counts.of(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array([x[i] for x in found], pa.int64()) for i in (0, 1))],
                ["doc_id", "n_words", "n_tokens"])

    return (docs.selectExpr("cast(doc_id as long) as doc_id", "text")
            .mapInArrow(run, "doc_id long, n_words long, n_tokens long"))
