"""Benchmark passages in training documents, found by suffix arrays over the documents.

A task lays its documents end to end in shards and sorts their suffixes.  Every
test suffix, which is a benchmark item from one of its words on, is then binary
searched in each shard by its first words.  From each place found, the match is
followed to its end, so that a document's longest verbatim matches and where they
lie in both texts are known; affected documents can then be removed.

Documents aren't shuffled.  The benchmark goes to the tasks in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.groups import stage

SHARD_WORDS = 1 << 20
BLOCK_CHARS = 4 << 20
PIECE_WORDS = 4096

_END = 0  # after each text; no word has this number
_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))

MATCH = "array<struct<start:int,length:int,item_id:string,item_start:int>>"
_FOUND = f"n_words long, n_hit long, items array<string>, matches {MATCH}"


def item_words(text: str | None) -> list[bytes]:
    """The text's words: runs of letters and digits, with A-Z lower-cased; every character beyond ASCII counts as a letter."""
    return text.encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split() if text else []


def suffix_array(words: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes in the order of their first ``depth`` words, and each suffix's rank, which equal beginnings share.

    ``words`` are numbers from 1 to len(words) + 1; 0 stands for an end.  Ranks by 1, 2, 4 ... words are combined from those by half as many.
    """
    count, ranks, known = len(words), words.astype(np.int64), 1
    bits = (count + 2).bit_length()
    while True:
        step = min(known, depth - known)
        key = ranks << bits | np.concatenate([ranks[step:], np.zeros(step, np.int64)])[:count] if step else ranks
        if 3 * bits < 64:  # the place fits beside the key, and plain sorting is much faster
            packed = np.sort(key << bits | np.arange(count))
            order, key = packed & ((1 << bits) - 1), packed >> bits
        else:
            order = np.argsort(key, kind="stable")
            key = key[order]
        ranks = np.empty(count, np.int64)
        ranks[order] = np.cumsum(np.concatenate([[1], key[1:] != key[:-1]]))[:count]
        known += step
        if known >= depth:
            break
    return order, ranks


class _Numbers(dict):
    """Numbers words from 1 in the order in which they are met."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self) + 1
        return number


@dataclass
class TestSuffixes:
    """A block of benchmark pieces as one stream of word numbers, and its distinct suffixes to search for."""

    vocabulary: list[bytes]
    stream: np.ndarray
    ids: list[str]
    item: np.ndarray  # of each place of the stream
    place: np.ndarray  # within the item
    starts: np.ndarray  # a place in the stream of each distinct suffix
    lengths: np.ndarray  # words by which each is searched
    first: np.ndarray  # each suffix's range in ``same``
    same: np.ndarray  # places of equal suffixes together

    @classmethod
    def of(cls, pieces: list[tuple[str, int, str]], width: int) -> TestSuffixes:
        numbers, parts, items, places, starts, lengths = _Numbers(), [], [], [], [], []
        ids = sorted({item for item, _, _ in pieces})
        known, at = {item: i for i, item in enumerate(ids)}, 0
        for item, start, text in pieces:
            words = [numbers[w] for w in text.encode("utf-8", "surrogatepass").split()]
            suffixes = max(1, len(words) - width + 1)
            starts.append(np.arange(at, at + suffixes))
            lengths.append(np.full(suffixes, min(width, len(words))))
            parts.append(np.array(words + [_END] * width))
            items.append(np.full(len(parts[-1]), known[item]))
            places.append(np.arange(start, start + len(parts[-1])))
            at += len(parts[-1])
        join = lambda arrays: np.concatenate(arrays) if arrays else np.zeros(0, np.int64)
        stream, starts, lengths = join(parts), join(starts), join(lengths)
        ranks = suffix_array(stream, width)[1][starts]
        order = np.argsort(ranks, kind="stable")
        new = np.flatnonzero(np.concatenate([[True], np.diff(ranks[order]) != 0])[:len(order)])
        return cls(list(numbers), stream, ids, join(items), join(places), starts[order][new], lengths[order][new],
                   np.append(new, len(order)), starts[order])


class TrainingShard:
    """The words of some documents, with all their suffixes sorted by their first ``width`` words."""

    def __init__(self, width: int):
        self.width, self.numbers, self.parts, self.sizes = width, _Numbers(), [], []

    def add(self, text: str | None) -> int:
        words = item_words(text)
        self.parts.append(np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words)))
        self.sizes.append(len(words))
        return len(words) + 1

    def sort(self) -> None:
        end = np.array([_END])
        self.words = np.concatenate([*(x for part in self.parts for x in (part, end)), np.full(self.width, _END)])
        self.ends = np.cumsum(np.array(self.sizes, int) + 1)
        self.parts = []
        self.order = suffix_array(self.words, self.width)[0]

    def find(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that begin with each pattern, by binary search one word after the other."""
        low, high = np.zeros(len(patterns), int), np.full(len(patterns), len(self.order))
        high[(patterns < 0).any(1)] = 0
        for depth in range(self.width):
            open_ = np.flatnonzero((low < high) & (lengths > depth))
            if not len(open_):
                break
            wanted = patterns[open_, depth]
            low[open_], high[open_] = (self._bound(low[open_], high[open_], depth, wanted + more) for more in (0, 1))
        return low, np.maximum(low, high)

    def _bound(self, low: np.ndarray, high: np.ndarray, depth: int, wanted: np.ndarray) -> np.ndarray:
        """The first suffix of each range whose word at ``depth`` isn't below the wanted one."""
        last = len(self.words) - 1
        for _ in range(int((high - low).max()).bit_length()):
            middle = (low + high) // 2
            below = (self.words[np.minimum(self.order[np.minimum(middle, last)] + depth, last)] < wanted) & (low < high)
            low, high = np.where(below, middle + 1, low), np.where(below, high, middle)
        return low

    def matches(self, test: TestSuffixes) -> Iterator[tuple[int, list[int], list[tuple[int, int, int, int]]]]:
        """(document, items, matches) of each affected document; a match is (start, length, item, its start there)."""
        if not len(test.starts):
            return
        known = np.array([_END, *(self.numbers.get(w, -1) for w in test.vocabulary)])
        stream = known[test.stream]
        low, high = self.find(stream[test.starts[:, None] + np.arange(self.width)], test.lengths)
        count = high - low
        suffix = np.repeat(np.arange(len(low)), count)
        at = self.order[np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - low, count)]
        order = np.lexsort((-test.lengths[suffix], at))
        at, suffix = at[order], suffix[order]
        doc = np.searchsorted(self.ends, at, "right")
        cuts = np.flatnonzero(np.diff(doc, prepend=-1, append=-1)) if len(doc) else []
        for begin, end in zip(cuts[:-1], cuts[1:]):
            which, first = np.unique(suffix[begin:end]), int(self.ends[doc[begin]] - self.sizes[doc[begin]] - 1)
            items = np.unique(np.concatenate([test.item[test.same[test.first[s]:test.first[s + 1]]] for s in which]))
            found, covered = [], -1
            for place, s in zip(at[begin:end].tolist(), suffix[begin:end].tolist()):
                if place + int(test.lengths[s]) <= covered:
                    continue
                rivals, length = test.same[test.first[s]:test.first[s + 1]], int(test.lengths[s])
                while len(longer := rivals[stream[rivals + length] == self.words[place + length]]) and self.words[place + length]:
                    rivals, length = longer, length + 1
                covered = place + length
                found.append((place - first, length, int(test.item[rivals[0]]), int(test.place[rivals[0]])))
            yield int(doc[begin]), items.tolist(), found


def _covered(matches: list[dict]) -> int:
    """Words inside any match."""
    total = reached = 0
    for match in sorted(matches, key=lambda m: m["start"]):
        end = match["start"] + match["length"]
        total += max(0, end - max(reached, match["start"]))
        reached = max(reached, end)
    return total


def _by_shard(width: int, test: Broadcast, result: Callable[[pa.RecordBatch, list[int], dict], pa.RecordBatch]):
    """Calls ``result`` with rows, their word counts and the findings by row, one shard after the other."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, begin = batch.column("text"), 0
            while begin < batch.num_rows:
                shard, words, end = TrainingShard(width), 0, begin
                while end < batch.num_rows and words < SHARD_WORDS:
                    words += shard.add(texts[end].as_py())
                    end += 1
                shard.sort()
                found = {doc: (items, matches) for doc, items, matches in shard.matches(test.value)}
                yield result(batch.slice(begin, end - begin), shard.sizes, found)
                begin = end
    return run


def _pieces(width: int):
    """Long items in pieces that overlap by one word less than ``width``, so that no suffix is lost."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch.column("item_id").to_pylist(), batch.column("text").to_pylist()):
                words = item_words(text)
                starts = range(0, max(1, len(words) - width + 1), PIECE_WORDS) if words else ()
                yield pa.RecordBatch.from_pydict(
                    {"item_id": pa.array([item] * len(starts), pa.string()), "start": pa.array(starts, pa.int32()),
                     "words": pa.array([b" ".join(words[s:s + PIECE_WORDS + width - 1]).decode("utf-8", "replace")
                                        for s in starts], pa.string())})
    return run


def _test_blocks(benchmark: DataFrame, width: int) -> Iterator[Broadcast]:
    """The benchmark's suffixes in blocks of about BLOCK_CHARS at most, one of them on its way at a time."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("item_id is not null").distinct()
    pieces = stage(items.mapInArrow(_pieces(width), "item_id string, start int, words string").distinct(), "benchmark")
    blocks = max(1, math.ceil((pieces.agg(F.sum(F.length("words"))).first()[0] or 0) / BLOCK_CHARS))
    for block in range(blocks):
        rows = pieces.where(F.pmod(F.xxhash64("item_id", "start"), F.lit(blocks)) == block).collect()
        yield benchmark.sparkSession.sparkContext.broadcast(TestSuffixes.of(sorted(map(tuple, rows)), width))


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """doc_id, n_words, n_hit, items and matches of every row of ``docs`` (doc_id, text).

    A benchmark item (item_id, text) occurs where ``width`` of its consecutive
    words do, or all its words if it has fewer.  ``items`` are the sorted
    item_ids that occur in a document, and ``n_hit`` counts the document's words
    inside any occurrence.  ``matches`` covers these words from left to right with
    the longest verbatim matches: start and length in the document's words, and
    item_id and item_start of one item that reads the same.  A match ends at the
    latest after some 4,000 words of an item, where the next one begins.

    Null and empty texts have no words.  Repeated documents get a row each,
    repeated items count once, items without an item_id are ignored, and so are
    other columns.
    """
    rows = docs.select("doc_id", "text")
    doc_type = rows.schema["doc_id"].dataType.simpleString()
    blocks = _test_blocks(benchmark, width)
    test = next(blocks)
    while test is not None:
        later = next(blocks, None)

        def result(test, last, rows, sizes, found):
            ids, columns = test.value.ids, {n: rows.column(n) for n in (("doc_id",) if last else ("doc_id", "text"))}
            earlier = [rows.column(n).to_pylist() if n in rows.schema.names else [[]] * rows.num_rows for n in ("items", "matches")]
            items, matches = ([list(x) for x in column] for column in earlier)
            for row, (own_items, own) in found.items():
                items[row] = sorted({*items[row], *(ids[i] for i in own_items)})
                matches[row] += [{"start": s, "length": n, "item_id": ids[i], "item_start": p} for s, n, i, p in own]
            match = pa.struct([("start", pa.int32()), ("length", pa.int32()), ("item_id", pa.string()), ("item_start", pa.int32())])
            return pa.RecordBatch.from_pydict(columns | {
                "n_words": pa.array(sizes, pa.int64()), "n_hit": pa.array(list(map(_covered, matches)), pa.int64()),
                "items": pa.array(items, pa.list_(pa.string())), "matches": pa.array(matches, pa.list_(match))})

        run = _by_shard(width, test, lambda *found, test=test, last=later is None: result(test, last, *found))
        rows = rows.mapInArrow(run, f"doc_id {doc_type}, {'' if later is None else 'text string, '}{_FOUND}")
        if later is not None:
            rows = stage(rows, "overlaps")
        test = later
    return rows


def without_benchmark(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """The rows of ``docs`` in which no benchmark item occurs (see ``benchmark_overlaps``), with all their columns."""
    for test in _test_blocks(benchmark, width):
        def clean(rows, sizes, found):
            return rows.filter(pa.array([i not in found for i in range(rows.num_rows)]))
        docs = docs.mapInArrow(_by_shard(width, test, clean), docs.schema)
    return docs
