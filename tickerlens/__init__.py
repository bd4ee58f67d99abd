"""tickerlens: stock-trend analytics on Spark DataFrames.

The package turns a table of daily price records and a table of company listings into per-ticker
statistics, sector-year trends and groups of companies whose yearly price changes match. Every
analysis is a function from DataFrames to a DataFrame built from Spark's built-in expressions, so
Catalyst plans it, pushes filters into the Parquet scan and runs it inside whole-stage code
generation.

Layout:

* ``sources``   reading tables, parsing the raw comma-separated feed, sinks and catalog objects
* ``functions`` column expressions (percent change, rounding, trend distance, text rendering)
* ``operators`` the relational building blocks (daily series, summaries, joins, groupings)
* ``plans``     the named end-to-end analyses over a folder of tables, and report rendering
* ``streaming`` Structured Streaming versions of the upsert, the feed ingest and the analyses
"""

__version__ = "0.1.0"
