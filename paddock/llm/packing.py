"""Harmonic packing of documents into training sequences.

Piece lengths fall into reciprocal-capacity classes: class j holds the lengths
of which exactly j, and no more, fit a sequence.  Every worker fills the
sequences of each class with j pieces as they come and needs to know nothing
about the others.  Documents are cut where that leaves no padding: into powers
of two, which fill their class's sequences to the last token, and one short rest.

What a worker has left of a class when its input ends (fewer than j pieces) is
gathered by class and packed the same way; the last few pieces of every class,
whose number does not depend on the input, share the final sequences.
"""

from __future__ import annotations

import struct
import zlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.groups import stage
from paddock.llm.tokens import token_ids

PIECE = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
         "sequence_id long, offset long")
_NAMES = [x.split()[0] for x in PIECE.split(", ")]
_LENGTH, _SEQUENCE, _OFFSET = 2, 5, 6


def cuts(tokens: int, capacity: int, least: int) -> Iterator[int]:
    """Lengths of a document's pieces: powers of two, then a rest of ``least`` to twice that.

    Whole documents below that stay whole.
    """
    while tokens:
        take = min(capacity, 1 << (tokens.bit_length() - 1))
        if take < 2 * least and tokens < 2 * least and take != tokens:
            take = tokens
        elif 0 < tokens - take < least:
            take //= 2
        yield take
        tokens -= take


class Sequences:
    """Fills sequences class by class; ``rows`` are full ones in the order of completion."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.next_id = capacity, first_id
        self.open: dict[int, list[list]] = defaultdict(list)
        self.rows: list[list] = []

    def close(self, pieces: list[list]) -> None:
        offset = 0
        for piece in pieces:
            piece[_SEQUENCE], piece[_OFFSET] = self.next_id, offset
            offset += piece[_LENGTH]
        self.rows += pieces
        self.next_id += 1

    def add(self, piece: list) -> None:
        count = self.capacity // piece[_LENGTH]
        waiting = self.open[count]
        waiting.append(piece)
        if len(waiting) == count:
            self.close(self.open.pop(count))

    def take(self) -> pa.RecordBatch:
        rows, self.rows = self.rows, []
        return _batch(rows)

    def rest(self) -> list[list]:
        return [piece for waiting in self.open.values() for piece in waiting]


def _batch(rows: list[list]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in _NAMES]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], _NAMES)


def _first_id(turn: int) -> int:
    return (turn << 60) + (TaskContext.get().partitionId() << 36)


def _tokenized(path: str, end_id: int, capacity: int, least: int):
    end = struct.pack("<I", end_id)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, sequences = token_ids(path), Sequences(capacity, _first_id(0))
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids, start = tokens.of(text) + end, 0
                for length in cuts(len(ids) // 4, capacity, least):
                    crc = zlib.crc32(memoryview(ids)[4 * start:4 * (start + length)])
                    sequences.add([doc_id, start, length, crc, len(ids) // 4, None, None])
                    start += length
            yield sequences.take()
        yield _batch(sequences.rest())
    return run


def _by_class(capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = Sequences(capacity, _first_id(1))
        for batch in batches:
            for piece in zip(*(c.to_pylist() for c in batch.columns)):
                sequences.add(list(piece))
            yield sequences.take()
        yield _batch(sequences.rest())
    return run


def _together(capacity: int):
    """Best fit over the last pieces of all classes, longest first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = [list(p) for b in batches for p in zip(*(c.to_pylist() for c in b.columns))]
        room: dict[int, list[list[list]]] = defaultdict(list)
        for piece in sorted(pieces, key=lambda p: -p[_LENGTH]):
            length = piece[_LENGTH]
            left = min((r for r, bins in room.items() if bins and r >= length), default=capacity)
            pieces_there = room[left].pop() if room[left] else []
            room[left - length].append(pieces_there + [piece])
        sequences = Sequences(capacity, _first_id(2))
        for bins in room.values():
            for found in bins:
                sequences.close(found)
        yield sequences.take()
    return run


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = 2048,
                   least: int = 64) -> DataFrame:
    """One row per piece of the documents (doc_id, text), packed into sequences of ``capacity`` tokens.

    A document is its text's ids, by the tokenizer file at ``tokenizer`` without
    special tokens, and then ``end_id``; a null or empty text is ``end_id`` alone.
    Returns doc_id, start (ids of the document before the piece), length,
    ids_crc32 (of the piece's little-endian 32-bit ids), doc_tokens, sequence_id
    and offset (the piece's place in its sequence, without gaps).  Every row is
    packed, also those that repeat a doc_id or have none; other columns are
    ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    first = stage(rows.mapInArrow(_tokenized(tokenizer, end_id, capacity, least), PIECE), "pieces")
    left = first.where("sequence_id is null").repartition(F.floor(capacity / F.col("length")))
    second = stage(left.mapInArrow(_by_class(capacity), PIECE), "class-rests")
    last = second.where("sequence_id is null").repartition(1).mapInArrow(_together(capacity), PIECE)
    return (first.where("sequence_id is not null")
            .unionByName(second.where("sequence_id is not null")).unionByName(last))
