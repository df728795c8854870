"""A hierarchical Pitman-Yor language model over word pairs, and its score of every text.

Each word is seated in the restaurant of its context, the word before it; each
table there sends one customer to the restaurant that all contexts share, whose
own tables draw from a uniform choice of words.  Gibbs sweeps sample how many
tables every (context, word) has, and the probability of a word is averaged over
the sweeps after the first.

The corpus is dealt by word: a task holds how often its words occur in each
context, and so the shared restaurant's counts for them.  Where they occur is
read once more, block by block, when the documents are scored.  What crosses words is
a few totals of each context.  Contexts are hashed into 2**18 restaurants, which
bounds those totals whatever the vocabulary; a sweep seats all words given the
totals of the sweep before, and draws by seeds of its own, so a later pass (or a
task that runs again) finds the same seating.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.groups import stage, whole_groups
from paddock.llm.words import WordHashes, words

CONTEXT_BITS, DOC_BITS = 18, 14
CONTEXTS, BLOCK_DOCS = 1 << CONTEXT_BITS, 1 << 10
CONTEXT_PART = 1 << 12
# A task seats the words that this many characters hold, a slice after the other.
TASK_CHARACTERS, SLICES = 20_000_000, 6
# A scoring task gathers the sums of so many documents, and so many tasks share these documents' words.
DOCS_GATHERED, SCORING_TASKS = 2_000_000, 64
_END = b" end "  # no word holds a space

_DOCUMENTS = ["doc_ids", "held", "tokens"]
_COLUMNS = ["words", "counts", "places", "times", *_DOCUMENTS]
_MESSAGE = pa.schema([("slice", pa.int32()), ("block", pa.int64()), *((x, pa.binary()) for x in _COLUMNS)])
_SUMMED = pa.schema([("block", pa.int64()), *((x, pa.binary()) for x in ("score", "base", "known", *_DOCUMENTS))])


def _ddl(schema: pa.Schema) -> str:
    return ", ".join(f"{f.name} {dict(int32='int', int64='long')[str(f.type)] if f.type != pa.binary() else 'binary'}" for f in schema)


def _added(word: np.ndarray, context: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words; and for each (word, context) cell the word's index, the context and the sum of ``times``."""
    distinct, which = np.unique(word, return_inverse=True)
    key, cell = np.unique((which << CONTEXT_BITS) | context.astype(np.int64), return_inverse=True)
    return distinct, key >> CONTEXT_BITS, key & (CONTEXTS - 1), np.bincount(cell, times, len(key)).astype(np.int64)


def _by_slice(slices: int, word: np.ndarray, place: np.ndarray, times: np.ndarray | None = None) -> list[dict[str, bytes]]:
    """For each slice: its words, how many places each has, and these places."""
    distinct, which, counts = np.unique(word, return_inverse=True, return_counts=True)
    part = (distinct % np.uint64(slices)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    placed = np.argsort(rank[which], kind="stable")
    place, times = place[placed], None if times is None else times[placed].astype(np.uint32)
    distinct, counts = distinct[order], counts[order].astype(np.uint32)
    ends = np.searchsorted(part[order], np.arange(slices + 1))
    place_ends = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])[ends]
    return [dict(words=distinct[a:b].tobytes(), counts=counts[a:b].tobytes(), places=place[x:y].tobytes(),
                 times=b"" if times is None else times[x:y].tobytes())
            for a, b, x, y in zip(ends[:-1], ends[1:], place_ends[:-1], place_ends[1:])]


def _dealt(slices: int, counted: bool):
    """For each block of documents and each slice of the words: the words and where they occur.

    If ``counted``, only how often they occur in training after each context.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, block = WordHashes(150_000), TaskContext.get().partitionId() << 24
        for whole in batches:
            for start in range(0, whole.num_rows, BLOCK_DOCS):
                batch = whole.slice(start, BLOCK_DOCS)
                found = [hashes.of(words(t.as_py()) + [_END]) for t in batch.column("text")]
                tokens = np.array([len(x) for x in found], np.int32)
                word, doc = np.concatenate(found), np.repeat(np.arange(len(found)), tokens)
                before = np.concatenate([word[-1:], word[:-1]])  # a text's first word follows an end
                context = (before >> np.uint64(64 - CONTEXT_BITS)).astype(np.uint32)
                held = np.array(batch.column("held_out").to_pylist(), np.uint8)
                about = dict.fromkeys(_DOCUMENTS, b"")
                if counted:
                    distinct, which, context, times = _added(word, context, held[doc] == 0)
                    rows = _by_slice(slices, distinct[which], context.astype(np.uint32) << np.uint32(DOC_BITS), times)
                else:
                    rows = _by_slice(slices, word, (context << np.uint32(DOC_BITS)) | doc.astype(np.uint32))
                    rows[0] |= dict(doc_ids=np.array(batch.column("row").to_pylist(), np.int64).tobytes(),
                                    held=held.tobytes(), tokens=tokens.tobytes())
                yield pa.RecordBatch.from_pylist([{"slice": k, "block": block} | about | row for k, row in enumerate(rows)], schema=_MESSAGE)
                block += 1
    return run


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]
        pa.default_memory_pool().release_unused()


def _places(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """The word and the place of every occurrence, or of every cell."""
    return np.repeat(np.frombuffer(row["words"], np.uint64), np.frombuffer(row["counts"], np.uint32)), np.frombuffer(row["places"], np.uint32)


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each slice, with the counts of all blocks added up; it comes before any block."""
    for number, rows in itertools.groupby(_rows(batches), lambda row: row["slice"]):
        waiting, size, most = [], 0, 1_000_000
        for row in rows:
            word, place = _places(row)
            waiting.append((word, place >> np.uint32(DOC_BITS), np.frombuffer(row["times"], np.uint32)))
            size += len(word)
            if size > most:
                distinct, which, context, times = _added(*map(np.concatenate, zip(*waiting)))
                waiting, size = [(distinct[which], context, times)], len(which)
                most = max(most, 2 * size)
        distinct, which, context, times = _added(*map(np.concatenate, zip(*waiting)))
        yield pa.RecordBatch.from_pylist([dict.fromkeys(_DOCUMENTS, b"") | dict(
            slice=number, block=-1, words=distinct.tobytes(), counts=np.bincount(which, minlength=len(distinct)).astype(np.uint32).tobytes(),
            places=(context.astype(np.uint32) << np.uint32(DOC_BITS)).tobytes(), times=times.tobytes())], schema=_MESSAGE)


def seat(customers: np.ndarray, strength: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Tables taken when ``customers`` of each dish sit down one after another.

    ``strength`` is the weight of a new table.  Beyond the first few, customers
    come in groups of an eighth of those seated, for whom the odds stay as they are.
    """
    tables = (customers > 0).astype(np.int64)
    seated, busy = tables.copy(), np.flatnonzero(customers > 1)
    while len(busy):
        now, there = seated[busy], tables[busy]
        group = np.minimum(customers[busy] - now, np.maximum(now // 8, 1))
        tables[busy] += rng.binomial(group, strength[busy] / (strength[busy] + now - discount * there))
        seated[busy] += group
        busy = busy[seated[busy] < customers[busy]]
    return tables


@dataclass
class Totals:
    """What a sweep needs to know of all shards: per context customers and tables, and sums over words."""

    customers: np.ndarray
    tables: np.ndarray
    sums: dict[str, float] = field(default_factory=dict)


@dataclass
class Model:
    """Totals after the first seating (one table per dish) and after each sweep."""

    history: list[Totals]
    concentration: float = 1.0

    @staticmethod
    def _discount(once: float, twice: float) -> float:
        return min(max(once / max(once + 2 * twice, 1), 0.05), 0.95)

    def discounts(self) -> tuple[float, float]:
        s = self.history[0].sums
        return self._discount(s["pairs_once"], s["pairs_twice"]), self._discount(s["words_once"], s["words_twice"])


class Shard:
    """The (word, context) cells of a slice's words.

    ``row`` holds the words, their places, and how often each place was met in
    training or, instead, which documents are held out.
    """

    def __init__(self, row: dict):
        self.number = row["slice"]
        word, places = _places(row)
        times = (np.frombuffer(row["times"], np.int64) if row.get("times") else
                 np.frombuffer(row["held"], np.uint8)[places & np.uint32((1 << DOC_BITS) - 1)] == 0)
        self.words, self.word, self.context, self.customers = _added(word, places >> np.uint32(DOC_BITS), times)
        self.n_words = len(self.words)
        self.seen = self._by_word(self.customers)

    def cells(self, word: np.ndarray, context: np.ndarray) -> np.ndarray:
        """Where the cells of these words and contexts are, all of which the shard has."""
        key = (np.searchsorted(self.words, word) << CONTEXT_BITS) | context.astype(np.int64)
        return np.searchsorted((self.word << CONTEXT_BITS) | self.context, key)

    def _by_word(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.word, values, self.n_words).astype(np.int64)

    def _by_context(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.context, values, CONTEXTS).astype(np.int64)

    def seatings(self, model: Model, turns: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Tables per cell, then shared customers and tables per word: at first and after each of the sweeps."""
        tables = (self.customers > 0).astype(np.int64)
        shared, shared_tables = self._by_word(tables), (self.seen > 0).astype(np.int64)
        yield tables, shared, shared_tables
        for turn in range(turns):
            rng = np.random.default_rng([self.number, turn])
            before, (discount, shared_discount) = model.history[turn], model.discounts()
            parent = self.parent(model, turn, shared, shared_tables)
            strength = (model.concentration + discount * before.tables[self.context]) * parent[self.word]
            tables = seat(self.customers, strength, discount, rng)
            shared = self._by_word(tables)
            weight = (model.concentration + shared_discount * before.sums["shared_tables"]) / (before.sums["vocabulary"] + 1)
            shared_tables = seat(shared, np.full(self.n_words, weight), shared_discount, rng)
            yield tables, shared, shared_tables

    def parent(self, model: Model, turn: int, shared: np.ndarray, shared_tables: np.ndarray) -> np.ndarray:
        """Each word's probability in the shared restaurant, at the seating of that turn."""
        sums, discount, c = model.history[turn].sums, model.discounts()[1], model.concentration
        new = (c + discount * sums["shared_tables"]) / (sums["vocabulary"] + 1)
        return (np.maximum(shared - discount * shared_tables, 0) + new) / (c + sums["shared"])

    def probabilities(self, model: Model) -> np.ndarray:
        """Of each cell's word after its context, averaged over the sweeps after the first."""
        last, total = len(model.history) - 1, np.zeros(len(self.word))
        first, c, discount = min(2, last), model.concentration, model.discounts()[0]
        for turn, (tables, shared, shared_tables) in enumerate(self.seatings(model, last)):
            if turn >= first:
                at = model.history[turn]
                new = (c + discount * at.tables[self.context]) * self.parent(model, turn, shared, shared_tables)[self.word]
                total += (np.maximum(self.customers - discount * tables, 0) + new) / (c + at.customers[self.context])
        return total / (last - first + 1)

    def totals(self, model: Model, turn: int) -> tuple[np.ndarray, np.ndarray, dict[str, float]]:
        *_, (tables, shared, shared_tables) = self.seatings(model, turn)
        sums = {"shared": shared.sum(), "shared_tables": shared_tables.sum(), "vocabulary": (self.seen > 0).sum(),
                "tokens": self.seen.sum(), "pairs_once": (self.customers == 1).sum(), "pairs_twice": (self.customers == 2).sum(),
                "words_once": (shared == 1).sum(), "words_twice": (shared == 2).sum()}
        return self._by_context(self.customers), self._by_context(tables), {k: int(v) for k, v in sums.items()}


_SUMS = ["shared", "shared_tables", "vocabulary", "tokens", "pairs_once", "pairs_twice", "words_once", "words_twice"]


def _sweep(shards: DataFrame, history: list[Totals]) -> Totals:
    """Seat all words once more and add up the totals, a range of contexts at a time."""
    shared = shards.sparkSession.sparkContext.broadcast(Model(history))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        contexts, sums = np.zeros((2, CONTEXTS), np.int64), np.zeros(len(_SUMS), np.int64)
        for row in _rows(batches):
            customers, tables, own = Shard(row).totals(shared.value, len(history))
            contexts += np.stack([customers, tables])
            sums += np.array([own[k] for k in _SUMS])
        if sums.any():
            values = [*contexts.reshape(2, -1, CONTEXT_PART).transpose(1, 0, 2).reshape(-1, 2 * CONTEXT_PART), sums]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(values)), pa.int32()), pa.array(values, pa.list_(pa.int64()))],
                                             ["part", "values"])

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, values in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[part] = sums.get(part, 0) + values.values.to_numpy()
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(list(sums.values()), pa.list_(pa.int64()))],
                                         ["part", "values"])

    schema = "part int, values array<long>"
    # As many rows as there are ranges of contexts, whatever the corpus.
    rows = {r["part"]: np.array(r["values"]) for r in
            shards.mapInArrow(run, schema).repartition("part").mapInArrow(added, schema).toArrow().to_pylist()}
    shared.destroy()
    last = CONTEXTS // CONTEXT_PART
    if not rows:
        return Totals(np.zeros(CONTEXTS), np.zeros(CONTEXTS), dict.fromkeys(_SUMS, 0))
    both = np.stack([rows[p].reshape(2, -1) for p in range(last)], axis=1).reshape(2, -1)
    return Totals(both[0], both[1], dict(zip(_SUMS, rows[last].tolist())))


def _scored(slices: DataFrame, model: Model) -> DataFrame:
    """The documents' sums over each task's words, block by block; a slice's counts come before its blocks."""
    shared = slices.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for row in _rows(batches):
            if row["block"] < 0:
                shard = Shard(row)
                seen = shard.seen[shard.word]
                values = np.log10(shard.probabilities(shared.value)), np.log10(seen + 1), seen > 0
                continue
            word, places = _places(row)
            cell, doc = shard.cells(word, places >> np.uint32(DOC_BITS)), places & np.uint32((1 << DOC_BITS) - 1)
            own = np.stack([np.bincount(doc, v[cell], BLOCK_DOCS) for v in values])
            sums[row["block"]] = sums.get(row["block"], 0) + own
            if row["doc_ids"]:
                yield pa.RecordBatch.from_pylist([{k: row[k] for k in ("block", *_DOCUMENTS)}
                                                  | dict.fromkeys(("score", "base", "known"), b"")], schema=_SUMMED)
        for block, own in sums.items():
            yield pa.RecordBatch.from_pylist([{"block": block} | {x: v.tobytes() for x, v in zip(("score", "base", "known"), own)}
                                              | dict.fromkeys(_DOCUMENTS, b"")], schema=_SUMMED)

    return slices.mapInArrow(run, _ddl(_SUMMED))


def _by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The blocks' documents, each with its sums over all words."""
    for table, starts in whole_groups(batches, ["block"]):
        for low, high in zip(starts[:-1], starts[1:]):
            rows = table.slice(low, high - low)
            found = lambda name, kind: [np.frombuffer(x, kind) for x in rows[name].to_pylist() if x]
            ids, held, tokens = found("doc_ids", "i8")[0], found("held", "u1")[0], found("tokens", "i4")[0]
            total = {x: np.sum(found(x, "f8"), axis=0)[:len(ids)] for x in ("score", "base", "known")}
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array(held.astype(bool)), pa.array(tokens, pa.int64()), pa.array(total["known"].astype(np.int64)),
                 pa.array(total["base"]), pa.array(total["score"])],
                ["doc_id", "held_out", "n_tokens", "n_known", "base", "score"])


def score_texts(docs: DataFrame, held_out: Column, sweeps: int = 3) -> DataFrame:
    """Learn from the rows of ``docs`` (doc_id, text) that aren't ``held_out`` and score all of them.

    Words are lower-cased in A-Z, and every text ends with a token of its own; a
    null text is empty.  Returns doc_id, held_out, n_tokens, n_known (tokens seen
    in training), train_tokens, base_score (log10 probability by add-one word
    frequencies), score (by this model) and perplexity (of the score, per token).
    A null doc_id comes back as null and is learned from unless held out.
    Repeated rows count and get a row each; other columns are ignored.
    """
    no_id = -2 ** 63
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(no_id)).alias("row"), "text",
                       F.coalesce(held_out, F.lit(False)).alias("held_out"))
    n_docs, characters = rows.agg(F.count("*"), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    tasks = 1 + characters // TASK_CHARACTERS
    shards = stage(rows.mapInArrow(_dealt(tasks * SLICES, True), _ddl(_MESSAGE))
                   .repartitionById(tasks, F.col("slice") % tasks).sortWithinPartitions("slice")
                   .mapInArrow(_merged, _ddl(_MESSAGE)), "word-counts")
    history: list[Totals] = []
    for _ in range(sweeps + 1):
        history.append(_sweep(shards, history))
    sums = history[0].sums
    # Each group of blocks is scored by tasks of its own, so that neither a frequent word nor the documents' sums outgrow a task.
    groups, sharing = 1 + n_docs // DOCS_GATHERED, min(tasks, SCORING_TASKS)
    occurrences = rows.mapInArrow(_dealt(tasks * SLICES, False), _ddl(_MESSAGE)).withColumn("group", F.pmod(F.xxhash64("block"), F.lit(groups)))
    both = occurrences.unionByName(shards.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))))
    slices = (both.repartitionById(groups * sharing, (F.col("group") * sharing + F.col("slice") % sharing).cast("int"))
              .sortWithinPartitions("slice", "block").drop("group"))
    return (_scored(slices, Model(history)).repartition("block").sortWithinPartitions("block")
            .mapInArrow(_by_document, "doc_id long, held_out boolean, n_tokens long, n_known long, base double, score double")
            .select(F.when(F.col("doc_id") != no_id, F.col("doc_id")).alias("doc_id"), "held_out", "n_tokens", "n_known",
                    F.lit(sums["tokens"]).cast("long").alias("train_tokens"),
                    (F.col("base") - F.col("n_tokens") * float(np.log10(sums["tokens"] + sums["vocabulary"] + 1))).alias("base_score"),
                    "score", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity")))
