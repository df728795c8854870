"""Horse ratings from the third-source result archive.

Career-to-date features per archive row, a fitted win classifier, and a
per-horse blend of the classifier's mean probability with the lifetime win
rate.  Only rows up to a cutoff year are used, so later results cannot leak
into the ratings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions import odds, text
from paddock.operators import history, models

ARCHIVE_FEATURES = ["race_distance", "barrier", "weight", "starting_price", "runs_life", "wins_life",
                    "win_rate_life"]


def career_rows(result_archive: DataFrame, cutoff_year: int) -> DataFrame:
    """Archive rows up to ``cutoff_year`` with run count, earlier wins and win rate."""
    rows = (result_archive
            .filter(F.year("race_date") <= cutoff_year)
            .withColumn("horse_name_norm", text.norm_name(F.col("horse")))
            .filter(F.col("horse_name_norm").isNotNull())
            .withColumns({c: odds.nan_to_null(F.col(c)) for c in ("weight", "starting_price")})
            .withColumn("y", F.coalesce((F.col("finishing_position") == 1).cast("int"), F.lit(0))))
    w = Window.partitionBy("horse_name_norm").orderBy(
        "race_date", "venue", "race_distance", "barrier", "finishing_position")
    runs = F.row_number().over(w)
    wins = F.coalesce(F.sum("y").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (rows.withColumn("runs_life", runs.cast("int"))
            .withColumn("wins_life", wins.cast("int"))
            .withColumn("win_rate_life", F.col("wins_life") / F.col("runs_life")))


def stratified_split(df: DataFrame, label: str, test_share: float = 0.2, seed: int = 42):
    """Per-class random split, so train and test keep the label balance."""
    parts = [df.filter(F.col(label) == v).randomSplit([1.0 - test_share, test_share], seed)
             for v in (0, 1)]
    return parts[0][0].unionByName(parts[1][0]), parts[0][1].unionByName(parts[1][1])


def model_horse_ratings(result_archive: DataFrame, cutoff_year: int, num_trees: int = 40):
    """(ratings per horse, held-out AUC column)."""
    rows = models.feature_rows(career_rows(result_archive, cutoff_year), ARCHIVE_FEATURES, "y")
    train, test = stratified_split(rows, "y")
    clf = models.gbt(num_trees=num_trees, step=0.1)
    model = models.fit_pipeline(train, ARCHIVE_FEATURES, clf)
    auc = models.quality(models.predict(model, test)).select("auc").scalar()
    scored = models.predict(model, rows)
    ratings = scored.groupBy("horse_name_norm").agg(
        F.max("race_date").alias("last_event_date"), F.max("runs_life").alias("runs_life"),
        F.max("win_rate_life").alias("win_rate_life"), F.avg("model_prob").alias("model_prob"))
    ratings = ratings.withColumn("horse_rating", 0.6 * F.col("model_prob") + 0.4 * F.col("win_rate_life"))
    return ratings, auc


def apply_archive_ratings(market_history: DataFrame, ratings: DataFrame, cutoff_year: int) -> DataFrame:
    """Market runners after the cutoff year with their horse's archive rating, NULL without one."""
    later = (history.runners(market_history).where(F.year("event_date") > cutoff_year)
             .select("win_market_id", "selection_id", "event_date", "horse_name_norm"))
    rated = ratings.select("horse_name_norm", "runs_life", "win_rate_life", "model_prob", "horse_rating")
    return later.join(rated, "horse_name_norm", "left").select(*later.columns, *rated.columns[1:])
