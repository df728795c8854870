"""Copies follow the Poisson distribution and the target weights, on rows made up for the test."""
import math
from collections import Counter

from pyspark.sql import functions as F

from paddock.llm.mixing import mix_sources


def test_counts_and_shares(spark):
    docs = (spark.range(30_000).select(F.col("id").alias("doc_id"), F.lit("x" * 9).alias("text"),
                                       F.when(F.col("id") % 3 > 0, "big").when(F.col("id") % 30 > 0, "mid").alias("source"),
                                       F.lit(1).alias("copies"), F.lit(2).alias("rate")))
    weights = spark.createDataFrame([("big", 1.0), ("mid", 1.0), (None, 2.0)], "source string, weight double")
    mixed = mix_sources(docs, weights)
    assert mixed.columns == ["doc_id", "text", "source", "copies", "rate", "mix_copy", "mix_key"]
    rows = mixed.groupBy("source", "doc_id").count().collect()
    per_source = Counter()
    for r in rows:
        per_source[r.source] += r["count"]
    for source, target in (("big", 7500), ("mid", 7500), (None, 15000)):
        assert abs(per_source[source] - target) < 5 * math.sqrt(target)
    # 20,000 documents at a mean of 0.375: as many with none, one and two copies as the distribution says.
    seen = Counter(r["count"] for r in rows if r.source == "big")
    for copies in (1, 2, 3):
        expected = 20_000 * math.exp(-.375) * .375 ** copies / math.factorial(copies)
        assert abs(seen[copies] - expected) < 5 * math.sqrt(expected)
    assert mixed.exceptAll(mix_sources(docs.repartition(7), weights)).count() == 0


def test_large_means_odd_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, "", None), (2, "", None), (3, "x" * 10_000, "b"), (None, "y", "c")],
                                 "doc_id long, text string, source string")
    weights = spark.createDataFrame([("a", 1.0), (None, 1.0), ("b", 0.0)], "source string, weight double")
    found = Counter((r.doc_id, r.source) for r in mix_sources(docs, weights, epochs=2000).collect())
    assert set(found) == {(1, "a"), (2, None)}
    assert abs(found[1, "a"] - 3000) < 300 and abs(found[2, None] - 3000) < 420
    assert mix_sources(docs.where("false")).count() == 0


def test_no_python_in_the_plan(spark):
    docs = spark.createDataFrame([(1, "a", "s")], "doc_id long, text string, source string")
    plan = mix_sources(docs)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
