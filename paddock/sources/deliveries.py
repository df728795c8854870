"""Landing CSV deliveries whose headers, columns and text encoding differ from file to file.

A first pass reads the files as lines, in any number of splits, to learn each
file's header and whether it is valid UTF-8.  Files with the same header and encoding are
then read together, and the values of all files are staged as text by column name.
Values may hold line breaks, so this second pass streams each file through one task.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.functions import dates, odds, text
from paddock.session import scratch_path
from paddock.sources import files
from paddock.sources.tables import MARKET_HISTORY

COLUMNS = ["win_market_id", "selection_id", "market_start_time", "local_meeting_date", "track", "state_code", "race_no",
           "win_market_name", "distance", "tab_number", "selection_name", "win_result", "win_bsp",
           "win_preplay_last_price_taken", "win_preplay_volume", "source_file", "ingested_at"]
RESULTS = T.StructType([MARKET_HISTORY[c] for c in COLUMNS])
# Columns that may stand in for another one, in order.
STAND_INS = {"track": ["track", "venue", "event_name"]}
FILE = "_delivered_in"


def file_layouts(spark: SparkSession, folder: str) -> dict[tuple[str, str], list[str]]:
    """The files below a folder by encoding and header line: UTF-8 where the whole file is valid, else Latin-1."""
    lines = spark.read.option("recursiveFileLookup", "true").text(folder).select(
        F.col("_metadata.file_path").alias("path"), "value", F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"))
    found = lines.groupBy("path").agg(F.bool_and(F.is_valid_utf8("value")).alias("utf8"),
                                      F.min_by("value", F.struct("block", "line")).cast("binary").alias("header"))
    layouts: dict[tuple[str, str], list[str]] = {}
    for r in found.orderBy("path").collect():  # one row per file
        encoding = "UTF-8" if r["utf8"] else "ISO-8859-1"
        layouts.setdefault((encoding, bytes(r["header"]).decode(encoding)), []).append(unquote(r["path"]))
    return layouts


def read_deliveries(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    """The wanted columns of all files below a folder as unchanged text, with the file of each row."""
    parts = []
    for (encoding, _), paths in file_layouts(spark, folder).items():
        raw = (spark.read.option("header", "true").option("multiLine", "true").option("escape", '"')
               .option("encoding", encoding).csv(paths))
        names = {files.snake_case(c): c for c in reversed(raw.columns)}
        parts.append(raw.select(F.col("_metadata.file_path").alias(FILE),
                                *[F.col(f"`{names[c]}`").alias(c) for c in columns if c in names]))
    if not parts:
        return spark.createDataFrame([], T.StructType([T.StructField(c, T.StringType()) for c in [FILE, *columns]]))
    rows = files.union_files(parts)
    return rows.select(FILE, *[F.col(c) if c in rows.columns else F.lit(None).cast("string").alias(c) for c in columns])


def _value(v: Column, kind: T.DataType) -> Column:
    """Text as delivered, or its value; empty text, NaN and what can't be read are NULL."""
    if isinstance(kind, T.StringType):
        return F.nullif(v, F.lit(""))
    if isinstance(kind, (T.LongType, T.IntegerType)):
        return F.coalesce(F.trim(v).try_cast(kind), text.whole_number(F.trim(v)).cast(kind))
    value = F.trim(v).try_cast(kind)
    return odds.nan_to_null(value) if isinstance(kind, T.DoubleType) else value


def land_deliveries(spark: SparkSession, folder: str, out_dir: str, schema: T.StructType = RESULTS,
                    stand_ins: dict[str, list[str]] = STAND_INS) -> DataFrame:
    """Land all result files below a folder as one typed table by year, with a report per year; returns the rows.

    Each file takes a column with stand-ins from the first of them that holds any value in that file.
    """
    sources = {f.name: stand_ins.get(f.name, [f.name]) for f in schema}
    staged = scratch_path(spark, "deliveries")
    read_deliveries(spark, folder, list(dict.fromkeys(c for s in sources.values() for c in s))).write.parquet(staged)
    rows = spark.read.parquet(staged)
    choices = [c for c in sources if len(sources[c]) > 1]
    if choices:
        def first_with_values(names: list[str]) -> Column:
            return F.coalesce(*[F.when(F.bool_or(F.coalesce(F.trim(c) != "", F.lit(False))), F.lit(c)) for c in names])
        rows = rows.join(rows.groupBy(FILE).agg(*[first_with_values(sources[c]).alias(f"_{c}") for c in choices]), FILE)
    found = {c: F.coalesce(*[F.when(F.col(f"_{c}") == s, F.col(s)) for s in names]) if c in choices else F.col(c)
             for c, names in sources.items()}
    typed = rows.select(*[_value(found[f.name], f.dataType).alias(f.name) for f in schema])
    day = dates.event_date(F.col("local_meeting_date"), F.col("market_start_time"))
    (typed.withColumn("year", F.year(day)).hint("rebalance", "year").write.mode("overwrite").partitionBy("year")
     .parquet(f"{out_dir}/results"))
    landed = spark.read.schema(T.StructType([*schema.fields, T.StructField("year", T.IntegerType())])).parquet(
        f"{out_dir}/results")
    landed.groupBy("year").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("win_market_id").alias("distinct_races"),
        F.min(day).alias("first_date"), F.max(day).alias("last_date")).write.mode("overwrite").parquet(f"{out_dir}/report")
    return landed.select(*schema.names)
