"""Data-quality profiles and column statistics.

Wide per-column statistics are computed on a long (column_name, value)
projection so one grouped aggregate covers every column in a single scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.functions import odds, text
from paddock.operators import history, ranking
from paddock.sources.tables import PRICE_VOLUME_COLUMNS

IMPUTED_COLUMNS = ["win_bsp", "place_bsp", "distance", *PRICE_VOLUME_COLUMNS]
FORM_STAT_COLUMNS = ["form_score", "neural_rating", "time_rating", "ai_rank", "ai_price",
                     "prize_money"]
# Rank error, as a share of the rows, of the approximate percentiles that bracket a median.
BRACKET_ERROR = 1e-4


def long_values(df: DataFrame, columns: list[str], keep: list[str] | None = None) -> DataFrame:
    """Unpivot ``columns`` into (column_name, value DOUBLE) rows."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
                      for c in columns])
    return df.select(*(keep or []), F.explode(pairs).alias("_p")).select(*(keep or []), "_p.*")


def column_coverage(market_history: DataFrame) -> DataFrame:
    """Non-NULL (and non-NaN) count and share of every column over all raw rows."""
    def present(f: T.StructField):
        c = F.col(f.name)
        ok = c.isNotNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            ok = ok & ~F.isnan(c)
        return F.count_if(ok).alias(f.name)

    fields = market_history.schema.fields
    wide = market_history.agg(F.count(F.lit(1)).alias("_rows"), *[present(f) for f in fields])
    long = wide.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).alias("non_null"))
        for f in fields])).alias("_c")).select("_c.*", F.col("_rows").alias("rows"))
    return long.select("column_name", "non_null", "rows",
                       F.when(F.col("rows") > 0, 100.0 * F.col("non_null") / F.col("rows")).alias("pct"))


def track_name_variants(market_history: DataFrame) -> DataFrame:
    """How raw track spellings fold into normalised keys."""
    rows = market_history.select("track", text.norm_name(F.col("track")).alias("track_name_norm"))
    return rows.groupBy("track_name_norm").agg(
        F.count_distinct("track").alias("variants"), F.count(F.lit(1)).alias("rows"),
        F.array_sort(F.collect_set("track")).alias("raw_examples"))


def imputation_input(market_history: DataFrame) -> DataFrame:
    """Current rows with NaN and zero last prices read as NULL, over the imputed columns."""
    rn = history.current_rows(market_history, IMPUTED_COLUMNS)
    last = "win_preplay_last_price_taken"
    cols = [odds.nan_to_null(F.col(c)).alias(c) for c in IMPUTED_COLUMNS if c != last]
    cols.append(odds.zero_to_null(odds.nan_to_null(F.col(last))).alias(last))
    return rn.select("win_market_id", "selection_id", *cols).select(
        "win_market_id", "selection_id", *IMPUTED_COLUMNS)


def exact_medians(values: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, median) with the exact median of each column's non-NULL values.

    Approximate percentiles on both sides of the middle bracket each median.
    Values outside the bracket then move to its ends, which leaves the median
    where it is, so only the few distinct values inside are shuffled and ranked.
    """
    sides = [0.5 - 5 * BRACKET_ERROR, 0.5 + 5 * BRACKET_ERROR]
    brackets = values.agg(F.struct(*[
        F.percentile_approx(F.col(c).cast("double"), sides, round(1 / BRACKET_ERROR)).alias(c)
        for c in columns]).alias("brackets")).scalar()

    def inside(c: str) -> Column:
        low, high = F.col(f"_brackets.{c}")[0], F.col(f"_brackets.{c}")[1]
        return F.when(F.col(c).isNotNull(), F.greatest(low, F.least(high, F.col(c).cast("double"))))

    # One column holds the subquery, however many columns read it.
    long = long_values(values.select(*columns, brackets.alias("_brackets")).select(
        *[inside(c).alias(c) for c in columns]), columns)
    # A bracket is narrow, so fine buckets still spread what it holds.
    return ranking.exact_quantiles(long, ["column_name"], "value", [0.5],
                                   ranking.order_bucket(F.col("value"), 2 ** 20)).select(
        "column_name", F.col("value").alias("median"))


def with_medians(df: DataFrame, columns: list[str]) -> DataFrame:
    """``df`` with the map ``_medians`` from column name to exact median."""
    medians = exact_medians(df, columns).select(
        F.map_from_entries(F.collect_list(F.struct("column_name", "median")))).scalar()
    return df.withColumn("_medians", medians)


def fill_medians(df: DataFrame, columns: list[str]) -> DataFrame:
    """NULLs of ``columns`` replaced by their column's exact median, computed before any filling.

    The medians reach the fill as one scalar map; non-NULL values pass through.
    """
    return with_medians(df, columns).withColumns({
        c: F.coalesce(F.col(c), F.try_element_at("_medians", F.lit(c))) for c in columns}).drop("_medians")


def impute_global_median(market_history: DataFrame) -> DataFrame:
    """Every NULL of the price and volume columns replaced by its column's median."""
    return fill_medians(imputation_input(market_history), IMPUTED_COLUMNS)


def approx_global_medians(market_history: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact counts with approximate quartiles (rank error about n/accuracy)."""
    long = long_values(imputation_input(market_history), IMPUTED_COLUMNS)
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    return long.groupBy("column_name").agg(F.count("value").alias("n"), q.alias("_q")).select(
        "column_name", "n", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
        F.col("_q")[2].alias("q75"))


def column_stats(df: DataFrame, columns: list[str]) -> DataFrame:
    """n, min, mean, max and sample standard deviation of each column."""
    long = long_values(df, columns)
    v = F.col("value")
    return long.groupBy("column_name").agg(
        F.count(v).alias("n"), F.min(v).alias("min"), F.avg(v).alias("mean"),
        F.max(v).alias("max"), F.stddev_samp(v).alias("sd"))


def global_price_percentile(result_archive: DataFrame) -> DataFrame:
    """Average-rank percentile of each distinct starting price; the shortest tenth win."""
    pct = ranking.average_rank_pct(result_archive.select(
        odds.nan_to_null(F.col("starting_price")).alias("starting_price")), [], "starting_price")
    return pct.select("starting_price", "rows", "pct", (F.col("pct") < 0.1).alias("pseudo_win"))


# Parts of names of columns that identify a runner or describe it in words.
NO_FEATURE = ["name", "comment", "trainer", "driver", "jockey", "sire", "_horse", "selection_id", "market_id"]


def numeric_feature_screen(market_history: DataFrame) -> DataFrame:
    """Per numeric column: whether its name allows it as a feature, and how well it tells winners from losers.

    ``auc`` and ``price_auc`` compare all winners with all losers that have both the
    column and a starting price.  A column that beats the price may hold later knowledge.
    """
    rows = history.current_rows(market_history, None)
    names = [f.name for f in rows.schema.fields if f.dataType.typeName() in ("integer", "long", "double")]
    result = F.upper(F.trim("win_result"))
    values = F.explode(F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(n).cast("double").alias("value")) for n in names]))
    long = (rows.where(result.isin("WINNER", "LOSER"))
            .select((result == "WINNER").cast("int").alias("won"), (-F.col("win_bsp")).alias("price"), values.alias("v"))
            .select("won", "price", "v.*").where("price is not null and value is not null"))
    known = rows.sparkSession.createDataFrame(
        [(n, not any(part in n for part in NO_FEATURE)) for n in names], "column_name string, selected boolean")
    auc, price = (ranking.auc_by_group(long, ["column_name"], c, "won", ranking.order_bucket(F.col(c))).select("column_name", F.col("auc").alias(a))
                  for c, a in (("value", "auc"), ("price", "price_auc")))
    strength = lambda c: F.greatest(F.col(c), 1 - F.col(c))
    return (known.join(long.groupBy("column_name").agg(F.count(F.lit(1)).alias("runners")), "column_name", "left")
            .join(auc, "column_name", "left").join(price, "column_name", "left")
            .select("column_name", "selected", F.coalesce("runners", F.lit(0)).alias("runners"), "auc", "price_auc",
                    F.when(F.col("auc").isNotNull() & F.col("price_auc").isNotNull(),
                           strength("auc") - strength("price_auc") > 1e-9).alias("beats_price")))
