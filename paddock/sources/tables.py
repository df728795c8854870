"""Declared schemas of the raw tables and a typed reader.

Every job reads its inputs through ``read_table`` so the schema is fixed in
one place and never inferred; Parquet column pruning and filter push-down
still apply because the declared schema is a projection of the file schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _D, _L, _I = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType()
_TS, _DT, _B = T.TimestampType(), T.DateType(), T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The 13 price and volume columns of a market result file, in file order.
PRICE_VOLUME_COLUMNS = [
    "win_bsp_volume",
    "win_preplay_max_price_taken",
    "win_preplay_min_price_taken",
    "win_preplay_last_price_taken",
    "win_preplay_weighted_average_price_taken",
    "win_preplay_volume",
    "win_inplay_max_price_taken",
    "win_inplay_min_price_taken",
    "win_last_price_taken",
    "win_inplay_volume",
    "place_preplay_volume",
    "best_avail_back_at_scheduled_off",
    "best_avail_lay_at_scheduled_off",
]

MARKET_HISTORY = _struct(
    ("win_market_id", _S), ("selection_id", _L), ("market_start_time", _TS),
    ("local_meeting_date", _DT), ("scheduled_race_time", _S),
    ("actual_off_time", _TS), ("track", _S), ("state_code", _S),
    ("race_no", _I), ("win_market_name", _S), ("place_market_id", _S),
    ("racing_type", _S), ("race_type", _S), ("distance", _D),
    ("tab_number", _I), ("selection_name", _S), ("win_result", _S),
    ("win_bsp", _D), ("place_result", _S), ("place_bsp", _D),
    *[(c, _D) for c in PRICE_VOLUME_COLUMNS],
    ("source_file", _S), ("ingested_at", _TS),
)

FORM_DOCS = _struct(("doc_id", _L), ("meeting_ref", _S), ("request_month", _S),
                    ("fetched_at", _TS), ("body", _S))

VALUE_TIPS = _struct(
    ("event_date", _S), ("track", _S), ("race_name", _S), ("race", _S),
    ("market", _S), ("selection", _S), ("number", _I), ("horse", _S),
    ("rp", _D), ("win_bsp", _D), ("win_result", _S), ("place_bsp", _D),
    ("place_result", _S), ("value", _S), ("race_speed", _D),
    ("speed_category", _S), ("early_speed", _D), ("late_speed", _D),
    ("source_file", _S),
)

RANK_TIPS = _struct(
    ("event_date", _S), ("track", _S), ("race_name", _S), ("race", _I),
    ("market_id", _S), ("selection_id", _S), ("number", _I), ("horse", _S),
    ("rank", _I), ("win_result", _S), ("win_bsp", _D), ("place_result", _S),
    ("place_bsp", _D), ("source_file", _S),
)

RESULT_ARCHIVE = _struct(
    ("race_date", _DT), ("venue", _S), ("horse", _S), ("race_distance", _I),
    ("barrier", _I), ("weight", _D), ("finishing_position", _I),
    ("starting_price", _D),
)

RUNNER_SCORES = _struct(
    ("score_id", _L), ("win_market_id", _S), ("selection_id", _L),
    ("model_version", _S), ("scored_at", _TS), ("model_prob", _D),
)

_LADDER = T.ArrayType(_struct(("price", _D), ("size", _D)))

BOOK_SNAPSHOTS = _struct(
    ("snapshot_id", _L), ("market_id", _S), ("fetched_at", _TS),
    ("received_at", _TS), ("total_matched", _D), ("status", _S),
    ("inplay", _B),
    ("runners", T.ArrayType(_struct(
        ("selection_id", _L), ("status", _S), ("last_price_traded", _D),
        ("sp_actual", _D), ("available_to_back", _LADDER),
        ("traded_volume", _LADDER)))),
)

MARKET_CATALOGUE = _struct(
    ("market_id", _S), ("market_name", _S), ("market_start_time", _TS),
    ("event", _struct(("name", _S), ("venue", _S), ("country_code", _S))),
    ("runners", T.ArrayType(_struct(("selection_id", _L), ("runner_name", _S)))),
    ("fetched_at", _TS),
)

STRATEGY_GRIDS = _struct(
    ("grid_id", _S), ("margins", T.ArrayType(_D)), ("top_ns", T.ArrayType(_I)),
    ("stakes", T.ArrayType(_D)), ("min_model_probs", T.ArrayType(_D)),
    ("max_win_odds", T.ArrayType(_D)), ("filters", _S), ("version", _S),
)

SCHEMAS: dict[str, T.StructType] = {
    "market_history": MARKET_HISTORY,
    "form_docs": FORM_DOCS,
    "value_tips": VALUE_TIPS,
    "rank_tips": RANK_TIPS,
    "result_archive": RESULT_ARCHIVE,
    "runner_scores": RUNNER_SCORES,
    "book_snapshots": BOOK_SNAPSHOTS,
    "market_catalogue": MARKET_CATALOGUE,
    "strategy_grids": STRATEGY_GRIDS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_source(data_dir: str, name: str) -> str:
    """A path a file-stream source accepts for one table.

    A folder of files is used as is.  A table stored as a single file is
    addressed through a glob that matches exactly that file, because stream
    sources list folders or globs, not plain files.
    """
    return f"{data_dir.rstrip('/')}/{name}[.]parquet"
