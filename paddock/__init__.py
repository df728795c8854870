"""paddock: racing-market analytics on Apache Spark.

The library turns raw exchange market files, form-guide documents, external
tip feeds, archived results and live order-book polls into typed runner
tables, horse ratings, race features, model evaluations and strategy
back-tests.  Every operator is a DataFrame -> DataFrame (or Column -> Column)
transformation, so Catalyst plans, prunes and pushes down the whole job.

Layout:
  functions/  column expressions (names, odds, edges, dates, keys, bands)
  sources/    typed readers for the raw tables, JSON and nested book polls
  operators/  reusable DataFrame operators (history, ratings, windows, ...)
  plans/      the named jobs, each a function of (spark, data_dir)
  streaming/  Structured Streaming jobs for live polls and daily appends
"""

__all__ = ["session"]
