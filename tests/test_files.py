"""Raw CSV deliveries: header drift, typing, unions, lineage and sinks."""

import gzip
import os

from pyspark.sql import types as T

from paddock.sources import deliveries, files

SCHEMA = T.StructType([
    T.StructField("win_market_id", T.StringType()), T.StructField("selection_id", T.LongType()),
    T.StructField("win_bsp", T.DoubleType()), T.StructField("race_name", T.StringType()),
])
ALIASES = {"win_market_id": ["Market Id", "MarketID"], "selection_id": ["Selection", "SelectionID"],
           "win_bsp": ["BSP", "Win BSP"], "race_name": ["Race Name", "RaceName"]}


def write(path, text, gz=False):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    opener = gzip.open if gz else open
    with opener(path, "wt", encoding="utf-8") as fh:
        fh.write(text)


def test_snake_case():
    assert files.snake_case("﻿Win BSP") == "win_bsp"
    assert files.snake_case("winMarketId") == "win_market_id"
    assert files.snake_case("Race-Name") == "race_name"


def test_typed_union_with_header_drift(spark, scratch):
    # Made-up delivery files: a BOM header, different spellings and a bad number.
    write(f"{scratch}/feed/2023/win_2023_01.csv", "﻿Market Id,Selection,BSP,Race Name,Unnamed: 4\n"
          "1.23,101,4.5,R1 Mdn,\n1.23,102,oops,R1 Mdn,\n")
    write(f"{scratch}/feed/2024/win_2024_02.csv.gz", "MarketID,SelectionID,Win BSP\n1.24,103.0,2.0\n", gz=True)
    df = files.read_csv_typed(spark, [f"{scratch}/feed/2023", f"{scratch}/feed/2024"], SCHEMA, ALIASES)
    rows = sorted((r["win_market_id"], r["selection_id"], r["win_bsp"], r["race_name"]) for r in df.collect())
    assert rows == [("1.23", 101, 4.5, "R1 Mdn"), ("1.23", 102, None, "R1 Mdn"), ("1.24", 103, 2.0, None)]


def test_lineage_and_year(spark, scratch):
    write(f"{scratch}/m/win_place_2023_12.csv", "a,b\n1,2\n")
    df = files.read_csv_text(spark, f"{scratch}/m")
    row = df.select("source_file", files.year_from_file(df["source_file"]).alias("y")).first()
    assert row["source_file"] == "win_place_2023_12.csv" and row["y"] == 2023


def test_union_by_name_allows_missing_columns(spark):
    a = spark.createDataFrame([(1, "x")], "k int, a string")
    b = spark.createDataFrame([(2, 3.0)], "k int, b double")
    rows = sorted(tuple(r) for r in files.union_files([a, b]).collect())
    assert rows == [(1, "x", None), (2, None, 3.0)]


def test_table_fallback_and_gzip_sink(spark, scratch):
    write(f"{scratch}/t.csv", "x\n1\n")
    assert files.read_table_any(spark, f"{scratch}/t").count() == 1
    files.write_csv_gz(spark.createDataFrame([(1,)], "x int"), f"{scratch}/out")
    assert any(n.endswith(".csv.gz") for n in os.listdir(f"{scratch}/out"))


def test_month_calendar(spark):
    got = [r["month"] for r in files.month_calendar(spark, "2024-11-20", "2025-02-01").collect()]
    assert got == ["2024-11", "2024-12", "2025-01", "2025-02"]


def test_deliveries_differ_in_encoding_headers_and_columns(spark, scratch):
    # Made-up result files.
    def save(name, text, encoding):
        os.makedirs(f"{scratch}/in/{name[0]}", exist_ok=True)
        with open(f"{scratch}/in/{name[0]}/{name}", "w", encoding=encoding, newline="") as fh:
            fh.write(text)

    save("a.csv", 'Win Market Id,selectionId,Track,VENUE,Selection-Name,Win BSP,Local Meeting Date\n'
         '1.10,7,,"Bär, ""Süd""\r\nTor", Zoë ,NaN,2024-01-02\n1.10,8.0,,,,2.5,2024-01-02\n', "latin-1")
    save("b.csv", 'event_name,win_market_id,selection_id,selection_name,local_meeting_date,extra\n'
         'Łódź,1.20,9,"a\\b",2025-03-04,x\n', "utf-8-sig")
    save("c.csv", "track,venue,win_market_id\n,Elsewhere,1.30\nHere,Elsewhere,1.30\n", "utf-8")
    got = deliveries.land_deliveries(spark, f"{scratch}/in", f"{scratch}/out")
    assert got.columns == deliveries.COLUMNS
    rows = {tuple(r) for r in got.select("win_market_id", "selection_id", "track", "selection_name", "win_bsp").collect()}
    assert rows == {("1.10", 7, 'Bär, "Süd"\r\nTor', " Zoë ", None), ("1.10", 8, None, None, 2.5),
                    ("1.20", 9, "Łódź", "a\\b", None),
                    # The track column of the last file holds a value, so its venue never counts.
                    ("1.30", None, None, None, None), ("1.30", None, "Here", None, None)}
    report = {r["year"]: (r["rows"], r["distinct_races"]) for r in spark.read.parquet(f"{scratch}/out/report").collect()}
    assert report == {2024: (2, 1), 2025: (1, 1), None: (2, 1)}


def test_no_deliveries_give_an_empty_table(spark, scratch):
    os.makedirs(f"{scratch}/in")
    assert deliveries.land_deliveries(spark, f"{scratch}/in", f"{scratch}/out").count() == 0
