"""Whole groups of a sorted partition, staged tables and connected components.

An operator that needs the rows of a key together repartitions and sorts by
that key, then reads its partition as a stream of complete groups.  Groups that
may outgrow a task are first dealt into blocks (``pair_blocks``): every two rows
of a group still meet in exactly one block pair or more, and no task holds more
than two blocks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.session import stage


def _starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    changed = np.zeros(table.num_rows - 1, bool)
    for key in keys:
        column = table[key].combine_chunks()
        changed |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
    return np.concatenate([[0], np.flatnonzero(changed) + 1, [table.num_rows]])


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of complete groups, with the row at which each group starts and the row count last.

    The batches come sorted by the keys, which hold no nulls.
    """
    rest = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        if rest is not None:
            table = pa.concat_tables([rest, table])
        starts = _starts(table, keys)
        if starts[-2]:
            yield table.slice(0, starts[-2]), starts[:-1]
        rest = table.slice(starts[-2])
    if rest is not None:
        yield rest, np.array([0, rest.num_rows])


def pair_blocks(df: DataFrame, row_id: Column, size: Column, block: int) -> DataFrame:
    """Deal the rows of groups of ``size`` rows into blocks and send each row to all its block pairs.

    Adds ``left_block`` <= ``right_block`` and ``own_block``.  A group of up to
    ``block`` rows has the one pair (0, 0).
    """
    blocks = F.greatest(F.ceil(size / block), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64(row_id), blocks).cast("int")
    return (df.withColumns({"own_block": own, "blocks": blocks})
            .withColumn("other_block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumns({"left_block": F.least("own_block", "other_block"),
                          "right_block": F.greatest("own_block", "other_block")})
            .drop("blocks", "other_block"))


def keep_likely(df: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """The rows of ``df`` whose ``key`` may be among the keys of ``wanted``, and few others.

    One bit per hashed key, 2**26 in all, goes to every task (8 MB at most,
    whatever the size of ``wanted``), so that a join moves hardly any row
    that finds no partner.
    """
    slot = F.pmod(F.xxhash64(F.col(key)), F.lit(1 << 26))
    part, bit = F.floor(slot / 32768), F.pmod(slot, F.lit(32768))
    bits = wanted.groupBy(part.alias("bits_part")).agg(F.bitmap_construct_agg(bit).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.pmod(F.floor(byte / F.pow(F.lit(2), F.pmod(bit, F.lit(8)))), F.lit(2)) == 1
    return df.join(F.broadcast(bits), part == F.col("bits_part")).where(is_set).select(*df.columns)


def local_roots(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest index that each of n nodes reaches over the given links."""
    root = np.arange(n)
    while len(left):
        low = np.minimum(root[left], root[right])
        before = root.copy()
        np.minimum.at(root, root[left], low)
        np.minimum.at(root, root[right], low)
        while not np.array_equal(root, jumped := root[root]):
            root = jumped
        if np.array_equal(root, before):
            break
    return root


def components(edges: DataFrame) -> DataFrame:
    """(id, component) of every node of the edges (a, b): the smallest id that it reaches.

    Alternates two star operations until every node hangs on its component's
    smallest id; each turn works on a staged edge table no longer than the first.
    """
    turned = lambda e: e.select(F.col("a").alias("b"), F.col("b").alias("a"))
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    edges, seen = stage(edges, "edges"), None
    while True:
        both = edges.unionByName(turned(edges))
        low = both.groupBy("a").agg(F.min("b").alias("low"))
        large = (both.join(low, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        joined = large.join(low, "a")
        small = (joined.select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                                 F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
                 .select("e.a", "e.b").where("a > b").distinct())
        edges = stage(small, "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    return (edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
            .unionByName(edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()))
