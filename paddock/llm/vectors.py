"""Embedding rows dealt to shards that a task can index, with the queries that search them.

Every shard holds up to a stated number of vectors and is met by all queries of
its group, block by block, so that a task keeps one shard and one block at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.groups import whole_groups


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector, size and all others) of the rows that can be compared.

    Null and zero vectors, those with null or non-finite components and rows
    without a vec_id are left out.
    """
    vector = F.col("embedding").cast("array<double>")
    sound = (F.col("vec_id").isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
             & F.exists(vector, lambda x: x != 0))
    return (vectors.where(sound).withColumn("vector", F.col("embedding").cast("array<double>"))
            .withColumn("size", F.size("vector")))


def dealt(vectors: DataFrame, queries: DataFrame, group: list[str], shard_rows: int, block_rows: int) -> DataFrame:
    """Partitions of (group, shard, part, vec_id, vector), sorted; part 0 is the shard, the others are query blocks."""
    columns = [*group, "vec_id", "vector"]
    count = lambda rows, most: F.greatest(F.ceil(F.count("*") / most), F.lit(1)).cast("int").alias(rows)
    sizes = vectors.groupBy(*group).agg(count("shards", shard_rows))
    blocks = queries.groupBy(*group).agg(count("blocks", block_rows))
    hashed = lambda most, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.col(most)).cast("int")
    rows = (vectors.select(*columns).join(sizes, group)
            .select(*group, hashed("shards", 0).alias("shard"), F.lit(0).alias("part"), "vec_id", "vector"))
    asked = (queries.select(*columns).join(sizes, group).join(blocks, group)
             .withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
             .select(*group, "shard", (hashed("blocks", 1) + 1).alias("part"), "vec_id", "vector"))
    keys = [*group, "shard"]
    return rows.unionByName(asked).repartition(*keys).sortWithinPartitions(*keys, "part", "vec_id")


def shards(batches: Iterable[pa.RecordBatch], group: list[str]) -> Iterator[tuple[bool, np.ndarray, np.ndarray]]:
    """(is a shard, ids, vectors) for each shard and then each query block that meets it."""
    keys, held = [*group, "shard"], None
    for table, starts in whole_groups(batches, [*keys, "part"]):
        parts = table["part"].to_numpy()
        for low, high in zip(starts[:-1], starts[1:]):
            rows = table.slice(low, high - low)
            key = tuple(rows[k][0].as_py() for k in keys)
            vectors = rows["vector"].combine_chunks().flatten().to_numpy().reshape(high - low, -1)
            if parts[low] == 0:
                held = key
            if key == held:  # a shard may have got no vectors
                yield parts[low] == 0, rows["vec_id"].to_numpy(), vectors
