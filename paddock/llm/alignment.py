"""Alignment of two tokenizers over the same texts.

Tokens of both are laid along the bytes of a text.  Where a token of each ends at
the same byte, the text is cut; between two cuts, every token of one is linked
with every token of the other.  All documents of a batch are merged at once: one
NumPy array holds where each document stands in both token streams, and each
step moves the stream that is behind, cuts where they meet, and lets finished
documents go.  A long document stands in that array several times, once for every
few thousand bytes.

How many documents link two tokens is counted over the corpus, and each document
is compared with these counts.
"""

from __future__ import annotations

import functools
import hashlib
import json
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.groups import stage

LANE_BYTES = 1024
BATCH_CHARS = 1 << 20
BROADCAST_PAIRS = 2_000_000

# How byte-level vocabularies of this kind split a text before they merge bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LINKS = "array<struct<pair:long,times:int>>"


class Tokens:
    """A tokenizer, which sees every text behind a space, with the bytes of its tokens."""

    def __init__(self, encode: Callable[[list[str]], list], token_bytes: list[bytes]):
        self.encode, self.count = encode, len(token_bytes)
        self.sizes = np.array([len(b) for b in token_bytes], np.int64)
        self.starts, self.bytes = np.cumsum(self.sizes) - self.sizes, np.frombuffer(b"".join(token_bytes), np.uint8)
        names = [str(i).encode() for i in range(self.count)]
        self.names = {end: np.array([n + end for n in names]) for end in (b",", b"|", b";")}

    @classmethod
    def byte_level(cls, path: str) -> Tokens:
        """From a byte-level BPE file, in which one character spells each byte and ids follow the order of merging."""
        import tiktoken
        plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        others = [b for b in range(256) if b not in plain]
        spelled = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
        with open(path, encoding="utf-8") as f:
            model = json.load(f)["model"]
        merges = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        if any(model["vocab"][m] != 256 + i for i, m in enumerate(merges)):
            raise ValueError(f"the ids in {path} don't follow its merges")
        names = sorted(model["vocab"], key=model["vocab"].get)[:256 + len(merges)]
        found = [bytes(spelled[c] for c in name) for name in names]
        encoding = tiktoken.Encoding("own", pat_str=_SPLIT, mergeable_ranks={b: i for i, b in enumerate(found)}, special_tokens={})
        return cls(lambda texts: [encoding.encode_to_numpy(" " + t, disallowed_special=()) for t in texts], found)

    @classmethod
    def pieces(cls, path: str) -> Tokens:
        """From a sentence-piece file that puts a space before each text and spells unknown characters in bytes."""
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_file=path)

        def spell(i: int) -> bytes:
            piece = model.id_to_piece(i)
            return bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
        return cls(lambda texts: model.encode(texts, num_threads=1), [spell(i) for i in range(model.get_piece_size())])

    def of(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The texts' ids in a row, and how many each text has."""
        found = [np.asarray(ids, np.int64) for ids in self.encode(texts)]
        return np.concatenate([np.zeros(0, np.int64), *found]), np.array([len(ids) for ids in found], np.int64)

    def spelled(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of these tokens in a row."""
        return self.bytes[_repeat(self.starts[ids], self.sizes[ids])]


@functools.lru_cache(maxsize=1)
def _tokenizers(first: str, second: str) -> tuple[Tokens, Tokens]:
    """One pair per Python worker, which keeps it from task to task."""
    return Tokens.byte_level(first), Tokens.pieces(second)


def _repeat(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """starts[i], starts[i] + 1 ... of counts[i] numbers each, in a row."""
    return np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)


def merged(a_ends: np.ndarray, b_ends: np.ndarray, lanes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token of both streams, whether one of the other ends at the same byte.

    ``lanes`` are the bytes, in order, at which the stretches begin that are merged side by side.
    """
    a_cut, b_cut = np.zeros(len(a_ends), bool), np.zeros(len(b_ends), bool)
    a, b = np.searchsorted(a_ends, lanes, "right"), np.searchsorted(b_ends, lanes, "right")
    a_stop, b_stop = np.append(a[1:], len(a_ends)), np.append(b[1:], len(b_ends))
    live = (a < a_stop) & (b < b_stop)
    while live.any():
        if not live.all():
            a, a_stop, b, b_stop = a[live], a_stop[live], b[live], b_stop[live]
        a_end, b_end = a_ends[a], b_ends[b]
        cut = a_end == b_end
        a_cut[a[cut]] = b_cut[b[cut]] = True
        a, b = a + (a_end <= b_end), b + (b_end <= a_end)
        live = (a < a_stop) & (b < b_stop)
    return a_cut, b_cut


def _groups(a_cut: np.ndarray, b_cut: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First token and number of tokens of each group in both streams."""
    bounds = [np.concatenate([[0], np.flatnonzero(c) + 1]) for c in (a_cut, b_cut)]
    return bounds[0][:-1], np.diff(bounds[0]), bounds[1][:-1], np.diff(bounds[1])


def _aligned(doc_ids: pa.Array, texts: list[str | None], first: Tokens, second: Tokens, row: int) -> pa.RecordBatch:
    """One row per text: its counts, the digest of its groups, and how often it links each pair of tokens."""
    whole = [b" " + t.encode("utf-8", "surrogatepass") if t else b"" for t in texts]
    filled, sound = np.flatnonzero([len(w) > 0 for w in whole]), np.array([len(w) > 0 for w in whole], bool)
    streams = []
    for tokens in (first, second):
        ids, counts = tokens.of([texts[i] for i in filled])
        size = np.zeros(len(texts), np.int64)
        size[filled] = counts
        ends = np.cumsum(np.concatenate([[0], tokens.sizes[ids]]))[np.concatenate([[0], np.cumsum(size)])]
        spelled = tokens.spelled(ids).tobytes()
        sound &= [spelled[x:y] == w for x, y, w in zip(ends[:-1].tolist(), ends[1:].tolist(), whole)]
        streams.append((ids, size))
    (a_ids, a_size), (b_ids, b_size) = ((ids[np.repeat(sound, size)], np.where(sound, size, 0)) for ids, size in streams)
    sizes = np.where(sound, [len(w) for w in whole], 0)
    lanes = _repeat(np.zeros(len(texts), np.int64), -(-sizes // LANE_BYTES)) * LANE_BYTES + np.repeat(
        np.cumsum(sizes) - sizes, -(-sizes // LANE_BYTES))
    a_cut, b_cut = merged(np.cumsum(first.sizes[a_ids]), np.cumsum(second.sizes[b_ids]), lanes)
    a_first, a_count, b_first, b_count = _groups(a_cut, b_cut)

    # Each group's tokens as text, those of the first tokenizer before those of the second.
    spelled = np.empty(len(a_ids) + len(b_ids), max(first.names[b","].dtype, second.names[b","].dtype))
    group = np.repeat(np.arange(len(a_count)), a_count), np.repeat(np.arange(len(b_count)), b_count)
    spelled[np.arange(len(a_ids)) + b_first[group[0]]] = np.where(a_cut, first.names[b"|"][a_ids], first.names[b","][a_ids])
    spelled[np.arange(len(b_ids)) + (a_first + a_count)[group[1]]] = np.where(
        b_cut, second.names[b";"][b_ids], second.names[b","][b_ids])
    digests, begin = [], 0
    for size in (a_size + b_size).tolist():
        text = spelled[begin:begin + size].tobytes().translate(None, b"\0")
        digests.append(hashlib.sha256(text[:-1]).hexdigest() if size else "")
        begin += size

    # Every token of a group with every token of the other stream, then equal pairs of a document together.
    doc = np.repeat(np.arange(len(texts)), a_size)
    partners, many = b_count[group[0]], second.count
    pairs = np.repeat((doc * first.count + a_ids) * many, partners) + b_ids[_repeat(b_first[group[0]], partners)]
    pairs.sort()
    new = np.flatnonzero(np.diff(pairs, prepend=-1))
    times, (left, right) = np.diff(np.append(new, len(pairs))), np.divmod(pairs[new], many)
    left_doc, left = np.divmod(left, first.count)
    links = pa.ListArray.from_arrays(
        pa.array(np.searchsorted(left_doc, np.arange(len(texts) + 1)), pa.int32()),
        pa.StructArray.from_arrays([pa.array(left << 32 | right, pa.int64()), pa.array(times, pa.int32())], ["pair", "times"]))
    count = lambda which, weights=None: np.bincount(which, weights, len(texts)).astype(np.int64)
    return pa.RecordBatch.from_arrays(
        [pa.array(row + np.arange(len(texts)), pa.int64()), doc_ids, pa.array(a_size), pa.array(b_size),
         pa.array(count(doc[a_cut])), pa.array(count(doc, partners)), pa.array(digests, pa.string()), links],
        ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links"])


def _run(first: str, second: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers, row = _tokenizers(first, second), TaskContext.get().partitionId() << 40
        for batch in batches:
            ids, texts, begin = batch.column("doc_id"), batch.column("text").to_pylist(), 0
            while begin < len(texts):
                end, size = begin, 0
                while end < len(texts) and size < BATCH_CHARS:
                    size += len(texts[end] or "")
                    end += 1
                yield _aligned(ids[begin:end], texts[begin:end], *tokenizers, row)
                row, begin = row + end - begin, end
    return run


def align_tokenizers(docs: DataFrame, first: str, second: str) -> tuple[DataFrame, DataFrame]:
    """How the tokens of two tokenizers meet in each document, and the corpus-wide counts of linked token pairs.

    ``first`` is the file of a byte-level BPE, ``second`` that of a sentence-piece
    model with byte fallback; both see a text (doc_id, text) with a space before it.

    The first table has a row per document: doc_id, n_a and n_b (tokens), n_groups,
    n_links, n_best (links that no other partner of their first token exceeds in
    count), count_sum (the counts of all links) and groups_sha256, the digest of
    ``a1,a2|b1;a3|b2,b3``: each group's token ids in order.  The second has a, b,
    documents (that link the two) and is_best.

    Texts that are null or empty, or that either tokenizer doesn't give back
    exactly, have no tokens: zeros and an empty digest.  Repeated documents count
    one by one; other columns are ignored.
    """
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    found = stage(docs.select("doc_id", "text").mapInArrow(
        _run(first, second), f"row long, doc_id {doc_type}, n_a long, n_b long, n_groups long, n_links long, "
                             f"groups_sha256 string, links {_LINKS}"), "alignment")
    pairs = found.select(F.inline("links")).groupBy("pair").agg(F.count("*").alias("documents"))
    a = F.shiftright("pair", 32)
    best = F.max("documents").over(Window.partitionBy(a))
    counts = stage(pairs.withColumn("is_best", F.col("documents") == best), "pairs")

    # Counts go to all tasks in parts of bounded size, each of which adds its share to the documents' sums.
    parts, sums = max(1, math.ceil(counts.count() / BROADCAST_PAIRS)), None
    for part in range(parts):
        some = counts.where(F.pmod(F.xxhash64("pair"), F.lit(parts)) == part)
        share = (found.select("row", F.inline("links")).join(F.broadcast(some), "pair").groupBy("row")
                 .agg(F.sum(F.when(F.col("is_best"), F.col("times")).otherwise(0)).alias("n_best"),
                      F.sum(F.col("times") * F.col("documents")).alias("count_sum")))
        sums = share if sums is None else sums.unionByName(share)
    sums = sums.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    zero = lambda name: F.coalesce(name, F.lit(0).cast("long")).alias(name)
    return (found.drop("links").join(sums, "row", "left")
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", zero("n_best"), zero("count_sum"), "groups_sha256"),
            counts.select(a.cast("int").alias("a"), F.col("pair").bitwiseAND(F.lit((1 << 32) - 1)).cast("int").alias("b"),
                          "documents", "is_best"))
