"""cornerman: head-to-head fight statistics as Spark DataFrame jobs.

The package turns stored web pages into typed bout, round and odds tables,
refreshes a bout history incrementally, reshapes bouts into one row per
competitor, computes trailing form features with window functions, matches
odds lines to bouts with a distributed fuzzy join and assembles a table for
modelling.

Layout:
    functions/  Column expressions (parsing, normalising, ratios, distances).
    sources/    Table schemas, readers and writers, HTML page parsing.
    operators/  Reusable DataFrame operators (ordinals, lags, reshaping,
                fuzzy joins, connected components).
    plans/      The jobs, each a function of DataFrames, plus a thin
                ``*_job(spark, tables_dir)`` form that reads the tables.
    streaming/  Structured Streaming forms of the refresh and odds merge.
"""

__all__ = ["session"]
