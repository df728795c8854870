"""Exact ranks, quantiles and AUC without an unpartitioned window.

All three need, for each distinct value, the total weight of strictly smaller
values in its group (a prefix sum in value order).  A plain window ordered by
the value would put a whole group - often the whole table - into one task.
Instead:

1. rows are aggregated per (group, value) first (map-side combine);
2. each value gets a coarse, order-preserving bucket;
3. bucket totals (a small table: groups x buckets) are cumulated to give
   each bucket's offset;
4. a window partitioned by (group, bucket) adds the local running sum.

So every task sees one bucket of one group, and the exact result is still
exact: bucketing only decides where the work runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Buckets per factor of e in magnitude; finer buckets spread work wider.
LOG_BUCKETS = 64


def order_bucket(x: Column, per_unit: int = LOG_BUCKETS) -> Column:
    """A monotone non-decreasing bucket number of a double.

    Negative values come first, then zero, then positive values, each side
    bucketed on a log scale so widely ranged columns still spread out.
    """
    mag = F.floor(F.log(F.abs(x)) * per_unit).cast("long")
    return (F.when(x > 0, F.lit(1_000_000_000) + mag)
            .when(x < 0, F.lit(-1_000_000_000) - mag)
            .otherwise(F.lit(0)))


def unit_bucket(x: Column, buckets: int = 4096) -> Column:
    """Equal-width buckets for values in [0, 1] (probabilities)."""
    return F.least(F.greatest(F.floor(x * buckets), F.lit(0)), F.lit(buckets)).cast("long")


def _window(group: list[str]) -> Window:
    return Window.partitionBy(*group) if group else Window.partitionBy()


def prefix_sums(df: DataFrame, group: list[str], value: str, weights: list[str],
                bucket: Column | None = None, maxes: list[str] = ()) -> DataFrame:
    """Running aggregates over strictly smaller values of the group.

    Adds ``<w>_below`` = sum of ``w`` for each of ``weights`` and
    ``<m>_before`` = max of ``m`` for each of ``maxes``.  ``df`` must hold
    one row per (group, value).  ``bucket`` must be a non-decreasing function
    of the value; it only spreads the work: a window over the small
    (group, bucket) table gives each bucket's offset, and a window inside
    each (group, bucket) adds the local part, so no task holds a whole group.
    """
    b = bucket if bucket is not None else order_bucket(F.col(value))
    staged = df.withColumn("_bucket", b)
    totals = staged.groupBy(*group, "_bucket").agg(
        *[F.sum(w).alias(f"_t_{w}") for w in weights], *[F.max(m).alias(f"_x_{m}") for m in maxes])
    before = _window(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group, "_bucket",
        *[F.coalesce(F.sum(f"_t_{w}").over(before), F.lit(0)).alias(f"_o_{w}") for w in weights],
        *[F.max(f"_x_{m}").over(before).alias(f"_y_{m}") for m in maxes])
    local = Window.partitionBy(*group, "_bucket").orderBy(value).rowsBetween(
        Window.unboundedPreceding, -1)
    out = staged.join(offsets, [*group, "_bucket"], "inner")
    return out.select(
        *[c for c in df.columns],
        *[(F.col(f"_o_{w}") + F.coalesce(F.sum(w).over(local), F.lit(0))).alias(f"{w}_below")
          for w in weights],
        *[F.greatest(F.col(f"_y_{m}"), F.max(m).over(local)).alias(f"{m}_before") for m in maxes])


def value_counts(df: DataFrame, group: list[str], value: str) -> DataFrame:
    """Rows per (group, non-NULL value)."""
    return (df.filter(F.col(value).isNotNull()).groupBy(*group, value)
            .agg(F.count(F.lit(1)).alias("cnt")))


def _with_group_size(ranked: DataFrame, counts: DataFrame, group: list[str]) -> DataFrame:
    """Attach the group's non-NULL count ``n``: a join on real keys, else a scalar."""
    if group:
        return ranked.join(counts.groupBy(*group).agg(F.sum("cnt").alias("n")), group, "inner")
    return ranked.withColumn("n", counts.select(F.sum("cnt")).scalar())


def average_rank_pct(df: DataFrame, group: list[str], value: str) -> DataFrame:
    """Per (group, value): rows and (rows below + (rows + 1) / 2) / n."""
    counts = value_counts(df, group, value)
    ranked = _with_group_size(prefix_sums(counts, group, value, ["cnt"]), counts, group)
    return ranked.select(*group, value, F.col("cnt").alias("rows"),
                         ((F.col("cnt_below") + (F.col("cnt") + 1) / 2.0) / F.col("n")).alias("pct"))


def exact_quantiles(df: DataFrame, group: list[str], value: str,
                    quantiles: list[float], bucket: Column | None = None) -> DataFrame:
    """Exact quantiles with linear interpolation at position q*(n-1).

    One row per (group, q) with columns q, n and the value; groups without
    non-NULL values are absent.  Each distinct value is checked against the
    requested positions (a constant number of quantiles), so only the two
    order statistics around each position survive.  ``bucket`` spreads the
    work (see ``prefix_sums``).
    """
    counts = value_counts(df, group, value)
    ranked = _with_group_size(prefix_sums(counts, group, value, ["cnt"], bucket), counts, group)
    pos = F.col("q") * (F.col("n") - 1)
    staged = (ranked.withColumn("q", F.explode(F.array(*[F.lit(float(q)) for q in quantiles])))
              .withColumn("pos", pos).withColumn("r_lo", F.floor("pos")).withColumn("r_hi", F.ceil("pos")))
    below, cnt = F.col("cnt_below"), F.col("cnt")
    hit_lo = (below <= F.col("r_lo")) & (F.col("r_lo") < below + cnt)
    hit_hi = (below <= F.col("r_hi")) & (F.col("r_hi") < below + cnt)
    picks = (staged.filter(hit_lo | hit_hi)
             .groupBy(*group, "q", "n", "pos", "r_lo").agg(
                 F.max(F.when(hit_lo, F.col(value))).alias("v_lo"),
                 F.max(F.when(hit_hi, F.col(value))).alias("v_hi")))
    return picks.select(*group, "q", "n", (F.col("v_lo") + (F.col("pos") - F.col("r_lo"))
                                           * (F.col("v_hi") - F.col("v_lo"))).alias(value))


def auc_by_group(df: DataFrame, group: list[str], score: str, label: str,
                 bucket: Column | None = None) -> DataFrame:
    """Exact rank AUC per group: P(score of a positive > score of a negative), ties 1/2.

    Scores are probabilities unless ``bucket`` tells how to spread others (see
    ``prefix_sums``); positives and negatives are counted per
    distinct score, then negatives below each score come from prefix sums.
    """
    counts = (df.filter(F.col(score).isNotNull() & F.col(label).isNotNull())
              .groupBy(*group, score).agg(
                  F.sum(F.col(label).cast("long")).alias("pos"),
                  F.sum((1 - F.col(label)).cast("long")).alias("neg")))
    ranked = prefix_sums(counts, group, score, ["neg"], unit_bucket(F.col(score)) if bucket is None else bucket)
    auc = F.try_divide(F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") / 2.0)),
                       F.sum("pos").cast("double") * F.sum("neg").cast("double")).alias("auc")
    return ranked.groupBy(*group).agg(auc) if group else ranked.agg(auc)
