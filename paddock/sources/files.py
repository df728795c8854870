"""Raw delivery files: CSV extracts with drifting headers, many files per feed.

Monthly market extracts and weekly tip files arrive as CSV (sometimes
gzip-compressed, sometimes with a UTF-8 byte-order mark) whose headers vary
in case, spacing and spelling between deliveries.  These helpers read them
as text, resolve the headers to canonical names, type the values with
``try_cast`` (bad values become NULL instead of failing the job), union many
files by name and keep each row's source file.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.functions import text
from paddock.session import path_exists

_CAMEL = re.compile(r"(?<=[a-z0-9])(?=[A-Z])")


def snake_case(name: str) -> str:
    """'Win BSP', 'win-bsp', 'winBsp' -> 'win_bsp'; a leading byte-order mark is dropped."""
    name = name.lstrip("﻿").strip()
    name = _CAMEL.sub("_", name)
    name = re.sub(r"[\s\-]+", "_", name)
    return re.sub(r"_+", "_", name).lower()


def snake_case_headers(df: DataFrame) -> DataFrame:
    """Rename every column to snake case; spreadsheet 'Unnamed' columns are dropped."""
    keep = [c for c in df.columns if not c.lstrip("﻿").startswith("Unnamed")]
    return df.select(*[F.col(f"`{c}`").alias(snake_case(c)) for c in keep])


def resolve_columns(df: DataFrame, aliases: dict[str, list[str]]) -> DataFrame:
    """Rename the first present alias of each canonical column; missing ones become NULL.

    Aliases are compared in snake case, so 'Race Name', 'race_name' and
    'RaceName' resolve alike.  Only the schema is inspected.
    """
    present = {snake_case(c): c for c in df.columns}
    cols = []
    for target, candidates in aliases.items():
        found = next((present[snake_case(a)] for a in [target, *candidates] if snake_case(a) in present), None)
        cols.append(F.col(f"`{found}`").alias(target) if found else F.lit(None).cast("string").alias(target))
    return df.select(*cols)


def typed(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project text columns onto ``schema``: trimmed, ``try_cast``, missing columns NULL."""
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            v = F.nullif(F.trim(F.col(f.name).cast("string")), F.lit(""))
            if isinstance(f.dataType, T.StringType):
                cols.append(v.alias(f.name))
            elif isinstance(f.dataType, (T.LongType, T.IntegerType, T.ShortType)):
                # Whole numbers may arrive as '123.0'.
                cols.append(text.whole_number(v).cast(f.dataType).alias(f.name))
            else:
                cols.append(v.try_cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def read_csv_text(spark: SparkSession, paths: str | list[str], encoding: str = "UTF-8",
                  recursive: bool = False) -> DataFrame:
    """Read CSV files with a header, every value as text, plus the source file name.

    Reading as text keeps one bad value from failing a whole file; typing
    happens afterwards with ``typed``.  Gzip files are read transparently
    (each is one split, so land them to Parquet once).
    """
    reader = (spark.read.option("header", "true").option("inferSchema", "false")
              .option("encoding", encoding).option("multiLine", "false"))
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    df = reader.csv(paths)
    return df.withColumn("source_file", F.col("_metadata.file_name"))


def read_csv_typed(spark: SparkSession, paths: str | list[str], schema: T.StructType,
                   aliases: dict[str, list[str]] | None = None, **options) -> DataFrame:
    """CSV deliveries -> canonical typed columns plus source_file.

    Each entry of ``paths`` is one header layout (a file, or a folder of
    files sharing a header): CSV headers are read per path, so layouts are
    resolved separately and then unioned by name.
    """
    out_schema = schema if "source_file" in schema.fieldNames() else T.StructType(
        [*schema.fields, T.StructField("source_file", T.StringType())])
    parts = []
    for p in [paths] if isinstance(paths, str) else paths:
        raw = snake_case_headers(read_csv_text(spark, p, **options))
        resolved = resolve_columns(raw, {**aliases, "source_file": []}) if aliases else raw
        parts.append(typed(resolved, out_schema))
    return union_files(parts)


def union_files(frames: Iterable[DataFrame]) -> DataFrame:
    """Stack frames whose column sets differ, matching by name."""
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def year_from_file(name: Column) -> Column:
    """The first four-digit year in a file name ('win_place_2023_12.csv' -> 2023)."""
    return F.nullif(F.regexp_extract(name, r"((?:19|20)\d{2})", 1), F.lit("")).try_cast("int")


def read_table_any(spark: SparkSession, base: str) -> DataFrame:
    """A stored table by name: Parquet if present, else gzip CSV, else CSV."""
    for suffix, reader in ((".parquet", lambda p: spark.read.parquet(p)),
                           (".csv.gz", lambda p: read_csv_text(spark, p)),
                           (".csv", lambda p: read_csv_text(spark, p))):
        if path_exists(spark, base + suffix):
            return reader(base + suffix)
    raise FileNotFoundError(f"no parquet or csv table at {base}")


def write_csv_gz(df: DataFrame, path: str) -> None:
    """Write a result as gzip-compressed CSV files with a header."""
    df.write.mode("overwrite").option("header", "true").option("compression", "gzip").csv(path)


def month_calendar(spark: SparkSession, start: str, end: str) -> DataFrame:
    """One row per month touching [start, end], as yyyy-MM."""
    months = F.sequence(F.trunc(F.lit(start).cast("date"), "month"),
                        F.trunc(F.lit(end).cast("date"), "month"), F.expr("INTERVAL 1 MONTH"))
    return (spark.range(1).select(F.explode(months).alias("m"))
            .select(F.date_format("m", "yyyy-MM").alias("month")))
