"""Jobs over the market history: landing, profiling, star schema and tip feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions import dates
from paddock.operators import enrich, history, market, quality, star
from paddock.session import scratch_path
from paddock.sources import tips
from paddock.sources.landed import current_history
from paddock.sources.tables import read_table


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "market_history")


def unify_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed, de-duplicated row per runner with keys and normalised names, from the table landed by month."""
    return history.unify_history(current_history(spark, data_dir))


def column_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.column_coverage(_raw(spark, data_dir))


def numeric_feature_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which numeric history columns may feed a win model, and which give the result away."""
    return quality.numeric_feature_screen(current_history(spark, data_dir))


def track_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.track_name_variants(_raw(spark, data_dir))


def impute_global_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.impute_global_median(current_history(spark, data_dir))


def approx_global_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.approx_global_medians(current_history(spark, data_dir))


def race_no_from_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.race_no_from_time(current_history(spark, data_dir))


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The races table of the star schema (meetings and runners via ``store_star``)."""
    return star.build_star_schema(current_history(spark, data_dir))


def store_star(spark: SparkSession, data_dir: str, root: str) -> None:
    """Write meetings, races, runners and a manifest of the rows written below ``root``."""
    written = star.write_star_schema(star.star_tables(current_history(spark, data_dir)), root)
    counts = spark.createDataFrame(list(written.items()), "table_name string, rows long")
    ranges = star.row_manifest(star.read_star_schema(spark, root)).drop("rows")
    counts.join(ranges, "table_name").write.mode("overwrite").parquet(f"{root}/manifest")


def write_star(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Store the star schema below ``root`` (a new work folder by default), read it back and check it."""
    root = root or scratch_path(spark, "star")
    store_star(spark, data_dir, root)
    return star.check_stored(star.read_star_schema(spark, root), spark.read.parquet(f"{root}/manifest"))


def _stored_star(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Build the star schema into a fresh folder of the shared work root and read it back."""
    root = scratch_path(spark, "star")
    store_star(spark, data_dir, root)
    return star.read_star_schema(spark, root)


def load_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.load_star_schema(_stored_star(spark, data_dir))


def row_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.row_manifest(star.star_tables(current_history(spark, data_dir)))


def canonical_value_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    return tips.canonical_value_tips(read_table(spark, data_dir, "value_tips"))


def canonical_rank_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    return tips.canonical_rank_tips(read_table(spark, data_dir, "rank_tips"))


def _feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (current_history(spark, data_dir), read_table(spark, data_dir, "value_tips"),
            read_table(spark, data_dir, "rank_tips"))


def enriched_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.enriched_history(*_feeds(spark, data_dir))


def tip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both outside model feeds as complete numeric features per runner."""
    return enrich.tip_features(*_feeds(spark, data_dir))


def tip_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether an outside signal separates winners better than it could without their results."""
    return enrich.tip_leakage_audit(*_feeds(spark, data_dir))


def write_enriched(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Store the enriched runners partitioned by event month."""
    (enriched_history(spark, data_dir).withColumn("event_month", dates.month_key(F.col("event_date")))
     .write.mode("overwrite").partitionBy("event_month").parquet(out_dir))


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.training_table(*_feeds(spark, data_dir))


def write_training_table(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    training_table(spark, data_dir).write.mode("overwrite").parquet(out_dir)


def write_canonical_tips(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    canonical_value_tips(spark, data_dir).write.mode("overwrite").parquet(f"{out_dir}/value_tips")
    canonical_rank_tips(spark, data_dir).write.mode("overwrite").parquet(f"{out_dir}/rank_tips")
