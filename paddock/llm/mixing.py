"""Mixing sources to target weights by Poisson replication.

Every document is repeated a Poisson-distributed number of times whose mean is
its source's repetition rate: the source's target share of the mix over its
share of the input.  The count comes from inverting the distribution at a
uniform number hashed from the document, so a rerun or a replayed task draws
the same copies.  Everything here is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.groups import stage

LARGEST_MEAN = 16.0


def source_sizes(docs: DataFrame) -> DataFrame:
    """(source, size): characters of each source's texts, plus one for each document."""
    return docs.groupBy("source").agg(
        F.sum(F.coalesce(F.length("text"), F.lit(0)) + 1).cast("double").alias("size"))


def tempered_weights(docs: DataFrame, power: float = 0.7) -> DataFrame:
    """(source, weight): sizes raised to ``power``; below 1, small sources gain and large ones lose."""
    return source_sizes(docs).select("source", F.pow("size", F.lit(power)).alias("weight"))


def _uniform(*parts: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*parts), 11).cast("double") / float(2 ** 53)


def repetition_rates(docs: DataFrame, weights: DataFrame, epochs: float = 1.0) -> DataFrame:
    """(source, rate) of each weighted source; the mix is ``epochs`` times as large as those sources."""
    sized = (source_sizes(docs).alias("s")
             .join(weights.where("weight > 0").alias("w"), F.col("s.source").eqNullSafe(F.col("w.source")))
             .select("s.source", "s.size", F.col("w.weight").cast("double").alias("weight")))
    sized = stage(sized, "source-sizes")
    total = sized.agg((F.sum("size") * F.lit(float(epochs)) / F.sum("weight")).alias("unit"))
    return sized.select("source", (F.col("weight") * total.scalar() / F.col("size")).alias("rate"))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, epochs: float = 1.0, seed: int = 0) -> DataFrame:
    """Repeat the rows of ``docs`` so that sources take part by weight, in globally shuffled order.

    ``weights`` (source, weight > 0) needs one row per source and defaults to
    ``tempered_weights``; sources without a weight take no part, and the null
    source is one like any other.  Sizes count characters.  Returns all columns
    of ``docs`` with mix_copy (from 1) and mix_key, the random key by which rows
    are dealt to partitions and sorted there; columns of these names are
    replaced.  Repeated rows draw the same number of copies each.
    """
    docs = docs.drop("mix_copy", "mix_key")
    rates = repetition_rates(docs, tempered_weights(docs) if weights is None else weights, epochs)
    # A large mean is the sum of equal smaller ones, each inverted at a number of its own.
    parts = F.greatest(F.ceil(F.col("rate") / LARGEST_MEAN), F.lit(1)).cast("int")
    mean = F.col("rate") / F.col("parts")
    steps = F.sequence(F.lit(1), F.lit(int(LARGEST_MEAN * 6)))
    chances = F.aggregate(
        steps, F.struct(F.exp(-mean).alias("term"), F.array(F.exp(-mean)).alias("below")),
        lambda done, k: F.struct((done.term * mean / k).alias("term"),
                                 F.array_append(done.below, F.element_at(done.below, -1) + done.term * mean / k)
                                 .alias("below")),
        lambda done: done.below)
    table = stage(rates.withColumn("parts", parts)
                  .select(F.struct("source", "parts", chances.alias("below")).alias("mix_rate")), "source-rates")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("mix_row")
    drawn = F.aggregate(
        F.sequence(F.lit(1), F.col("mix_rate.parts")), F.lit(0),
        lambda total, part: total + F.size(F.filter(
            F.col("mix_rate.below"),
            lambda below: below <= _uniform(F.lit(seed), part, F.col("mix_row.doc_id"), F.col("mix_row.text")))))
    return (docs.select(row)
            .join(table, F.col("mix_row.source").eqNullSafe(F.col("mix_rate.source")))
            .select("mix_row", drawn.alias("copies")).where("copies > 0")
            .select("mix_row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("mix_copy"))
            .withColumn("mix_key", F.xxhash64(F.lit(seed), F.lit("order"), "mix_copy", "mix_row.doc_id", "mix_row.text"))
            .repartition("mix_key").sortWithinPartitions("mix_key")
            .select("mix_row.*", "mix_copy", "mix_key"))
