"""Near-duplicate documents by bottom-k sketches.

One hash function orders the shingles of every document; the k smallest are its
sketch.  Inverted lists of the retained values bring documents together, the
sketches' overlap estimates their similarity, and full shingle sets confirm
each link.

Two documents as similar as the threshold share at least ``least_overlap``
retained values (all but about one such pair in ten million), so only each
document's rarest values need lists: passages and lines that many documents
share have long lists, which are then hardly ever needed.  Similar documents
form families, inside which full sets are compared block by block.  Neither step
writes out pairs: each block reports only which documents hang together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.groups import components, keep_likely, local_roots, pair_blocks, stage, whole_groups
from paddock.llm.words import WordHashes, shingles

SKETCH = 32
LIST_BLOCK = 2000
FAMILY_BLOCK = 600


def least_overlap(size: int, percent: int, miss: float = 1e-7) -> int:
    """Retained values that two documents at the threshold share, but for a chance of ``miss``.

    ``size`` is the sketch's length.  A sketch so short that a partner's sketch is
    its whole set too gives a sure bound; else each of the union's smallest
    values lies in both sets with the threshold's probability.
    """
    if size * 100 <= SKETCH * percent:
        return -(-size * percent // 100)
    p, below = percent / 100, 0.0
    for shared in range(size + 1):
        below += math.comb(size, shared) * p ** shared * (1 - p) ** (size - shared)
        if below > miss:
            return max(shared, 1)
    return size


def _sketches(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sizes, firsts, seconds, kept = [], [], [], []
            for text in batch.column("text").to_pylist():
                own = shingles(text, width, hashes)
                sizes.append(len(own))
                # Two sums over the set stand for it: equal sets only, up to 128-bit chance.
                firsts.append(int(own.sum(dtype=np.uint64).view(np.int64)) if len(own) else 0)
                seconds.append(int((own * (own | np.uint64(1))).sum(dtype=np.uint64).view(np.int64)) if len(own) else 0)
                kept.append(own[:SKETCH].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(firsts, pa.int64()),
                 pa.array(seconds, pa.int64()), pa.array(kept, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_a", "set_b", "sketch"])
    return run


def _overlaps(values: np.ndarray, owner: np.ndarray, n: int, columns: int = 4096) -> np.ndarray:
    """Shared values of every two of n sets, given as (value, owner) entries."""
    _, column, count = np.unique(values, return_inverse=True, return_counts=True)
    shared = count > 1
    renumbered = np.cumsum(shared) - 1
    entry = shared[column]
    column, owner = renumbered[column[entry]], owner[entry]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    total = np.zeros((n, n), np.float32)
    for start in range(0, int(shared.sum()), columns):
        low, high = np.searchsorted(column, [start, start + columns])
        part = np.zeros((n, min(columns, int(shared.sum()) - start)), np.float32)
        part[owner[low:high], column[low:high] - start] = 1
        total += part @ part.T
    return total


def _links_to_smallest(ids: np.ndarray, linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ascending ids: every linked node with the smallest id it reaches here."""
    roots = local_roots(len(ids), *np.nonzero(np.triu(linked, 1)))
    hung = np.flatnonzero(roots != np.arange(len(ids)))
    return ids[hung], ids[roots[hung]]


def _edges(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    a, b = (np.concatenate([x[i] for x in found]) if found else np.zeros(0, np.int64) for i in (0, 1))
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _alike(percent: int):
    """Within each inverted list: which documents' sketches overlap enough."""
    needed = np.array([least_overlap(n, percent) for n in range(SKETCH + 1)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, ["value", "left_block", "right_block"]):
            ids, sizes = table["doc_id"].to_numpy(), table["n_shingles"].to_numpy()
            lists = table["sketch"].combine_chunks()
            values, offsets = lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(lists.value_lengths())])
            found = []
            for low, high in zip(starts[:-1], starts[1:]):
                if high - low < 2:
                    continue
                lengths, size = np.diff(offsets[low:high + 1]), sizes[low:high]
                owner = np.repeat(np.arange(high - low), lengths)
                overlap = _overlaps(values[offsets[low]:offsets[high]], owner, high - low)
                close = np.minimum.outer(size, size) * 100 >= np.maximum.outer(size, size) * percent
                found.append(_links_to_smallest(
                    ids[low:high], close & (overlap >= needed[np.minimum.outer(lengths, lengths)])))
            yield _edges(found)
    return run


def _confirmed(width: int, percent: int):
    """Within each family: which documents' full sets are as similar as asked."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for table, starts in whole_groups(batches, ["family", "left_block", "right_block"]):
            ids, found = table["doc_id"].to_numpy(), []
            for low, high in zip(starts[:-1], starts[1:]):
                sets = [shingles(x, width, hashes) for x in table["text"].slice(low, high - low).to_pylist()]
                size = np.array([len(x) for x in sets])
                shared = _overlaps(np.concatenate(sets), np.repeat(np.arange(len(sets)), size), len(sets)).astype(np.int64)
                union = np.add.outer(size, size) - shared
                found.append(_links_to_smallest(ids[low:high], 100 * shared >= percent * union))
            yield _edges(found)
    return run


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept of every row of ``docs`` (doc_id, text).

    Documents are linked when their sets of distinct ``width``-word shingles have
    a Jaccard similarity of at least ``percent`` / 100.  component_id is the
    smallest doc_id reachable over links and kept marks the document that has it.
    A text with fewer words is one shingle; a null, empty or blank text has none
    and is linked with nothing.  Rows that repeat a doc_id get a row each; a null
    doc_id is linked with nothing, has no component_id and is kept.  Other
    columns are ignored.
    """
    all_docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = stage(all_docs.mapInArrow(
        _sketches(width), "doc_id long, n_shingles long, set_a long, set_b long, sketch array<long>"), "sketches")
    same_set = ["n_shingles", "set_a", "set_b"]
    linkable = sketches.where("n_shingles > 0 and doc_id is not null")
    # Equal sets are one node from here on: the smallest doc_id stands for them.
    classes = stage(linkable.groupBy(*same_set).agg(F.min_by("sketch", "doc_id").alias("sketch"),
                                                    F.min("doc_id").alias("doc_id")), "classes")

    entries = classes.select("doc_id", F.explode("sketch").alias("value"))
    common = entries.groupBy("value").agg(F.count("*").alias("holders")).where("holders > 1")
    needed = F.element_at(F.array(*[F.lit(least_overlap(n, percent)) for n in range(1, SKETCH + 1)]),
                          F.size("sketch"))
    # Values that nobody else retains are the rarest and come first, without lists.
    listed = (entries.join(common, "value").groupBy("doc_id")
              .agg(F.sort_array(F.collect_list(F.struct("holders", "value"))).alias("shared"))
              .join(classes.select("doc_id", "n_shingles", "sketch"), "doc_id")
              .withColumn("lists", F.size("shared") - needed + 1).where("lists > 0")
              .withColumn("entry", F.explode(F.slice("shared", F.lit(1), F.col("lists"))))
              .select("doc_id", "n_shingles", "sketch", "entry.value", "entry.holders"))
    keys = ["value", "left_block", "right_block"]
    alike = (pair_blocks(listed, F.col("doc_id"), F.col("holders"), LIST_BLOCK)
             .select(*keys, "doc_id", "n_shingles", "sketch")
             .repartition(*keys).sortWithinPartitions(*keys, "doc_id")
             .mapInArrow(_alike(percent), "a long, b long"))
    families = components(alike)

    sized = families.join(families.groupBy("component").agg(F.count("*").alias("members")), "component")
    keys = ["family", "left_block", "right_block"]
    sized = sized.select(F.col("id").alias("doc_id"), F.col("component").alias("family"), "members")
    members = keep_likely(all_docs, "doc_id", sized).join(sized, "doc_id")
    links = (pair_blocks(members, F.col("doc_id"), F.col("members"), FAMILY_BLOCK)
             .select(*keys, "doc_id", "text")
             .repartition(*keys).sortWithinPartitions(*keys, "doc_id")
             .mapInArrow(_confirmed(width, percent), "a long, b long"))
    found = components(links).withColumnRenamed("id", "class_id")

    of_class = (classes.select(*same_set, F.col("doc_id").alias("class_id")).join(found, "class_id", "left")
                .select(*same_set, F.coalesce("component", "class_id").alias("component")))
    return (sketches.select("doc_id", *same_set).join(of_class, same_set, "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
