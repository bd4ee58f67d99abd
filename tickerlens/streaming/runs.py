"""Streaming jobs over a folder of tables, run until the data present has been processed.

Each function streams the folder's price records (or feed lines) through its query with an
available-now trigger, waits for it to finish and returns the maintained result. State, tables and
the stream checkpoint live in the warehouse, in a folder for each query and input folder, so a
second call goes on where the first ended and reads new files only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerlens.operators import sectors as s
from tickerlens.operators import trends as t
from tickerlens.operators.daily import daily_series
from tickerlens.operators.quotes import ticker_year_summary
from tickerlens.schemas import QUOTES
from tickerlens.sources.storage import folder_id, lasting_path, read_parquet_if_exists
from tickerlens.sources.tables import read_listings, stream_source
from tickerlens.streaming import feed as sfeed
from tickerlens.streaming import quotes as squotes
from tickerlens.streaming import silences as ssilences

TREND_YEARS = (2016, 2017, 2018)
# Files taken per micro-batch, so a large backlog is processed in bounded steps.
MAX_FILES_PER_TRIGGER = 1000


def _paths(spark: SparkSession, name: str, data_dir: str) -> dict[str, str]:
    root = lasting_path(spark, "streams", name, folder_id(data_dir))
    return {k: squotes._join(root, k) for k in ("current", "summary", "result", "checkpoint", "out")}


def _run_summary_stream(spark: SparkSession, data_dir: str, name: str, analysis) -> DataFrame:
    """Stream the price records, keep the current table and ticker-year summary, and after every
    batch republish ``analysis(summary)`` as the result table. Returns the final result."""
    p = _paths(spark, name, data_dir)

    def summary(session: SparkSession) -> DataFrame:
        stored = read_parquet_if_exists(session, p["summary"])
        if stored is None:
            return ticker_year_summary(daily_series(session.createDataFrame([], QUOTES)))
        return stored

    def publish(session: SparkSession) -> None:
        analysis(summary(session)).write.mode("overwrite").parquet(p["result"])

    stream = squotes.quote_stream(spark, stream_source(data_dir, "quotes"), MAX_FILES_PER_TRIGGER)
    query = squotes.start_quote_upsert(stream, p["current"], p["checkpoint"], summary_path=p["summary"], publish=publish)
    query.awaitTermination()
    publish(spark)  # the listings may have changed, even if no price record has arrived
    return spark.read.parquet(p["result"])


def streaming_quote_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current record per (ticker, date) kept by the streaming upsert."""
    p = _paths(spark, "quote_upsert", data_dir)
    stream = squotes.quote_stream(spark, stream_source(data_dir, "quotes"), MAX_FILES_PER_TRIGGER)
    squotes.start_quote_upsert(stream, p["current"], p["checkpoint"]).awaitTermination()
    return squotes.read_current(spark, p["current"])


def streaming_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed price rows ingested from the streamed feed lines."""
    p = _paths(spark, "feed_ingest", data_dir)
    stream = sfeed.feed_stream(spark, stream_source(data_dir, "feed_lines"), MAX_FILES_PER_TRIGGER)
    sfeed.start_feed_ingest(stream, p["out"], p["checkpoint"]).awaitTermination()
    return sfeed.read_ingested(spark, p["out"])


def silent_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every silence of ten days or more in a ticker's prices, reported while it lasts and corrected later."""
    p = _paths(spark, "silent_tickers", data_dir)
    stream = squotes.quote_stream(spark, stream_source(data_dir, "quotes"), MAX_FILES_PER_TRIGGER)
    ssilences.start_silence_watch(stream, p["current"], p["result"], p["checkpoint"]).awaitTermination()
    return ssilences.read_silences(spark, p["current"])


def streaming_ticker_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticker statistics of 2008-2018, republished from the stream's ticker-year summary."""
    return _run_summary_stream(spark, data_dir, "ticker_stats", squotes.ticker_stats_from_summary)


def streaming_sector_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-ticker sector trend of 2008-2018, republished from the stream's summary."""
    listings = read_listings(spark, data_dir)

    def analysis(summary: DataFrame) -> DataFrame:
        return s.sector_trend_per_ticker(summary.where("year BETWEEN 2008 AND 2018"), listings)

    return _run_summary_stream(spark, data_dir, "sector_trend", analysis).orderBy("sector", "year")


def streaming_trend_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of companies with equal complete 2016-2018 trends, republished from the stream."""
    listings = read_listings(spark, data_dir)

    def analysis(summary: DataFrame) -> DataFrame:
        company_year = t.company_year_per_ticker(summary.where("year BETWEEN 2016 AND 2018"), listings)
        return t.trend_groups(t.complete_trends(company_year, list(TREND_YEARS)))

    return _run_summary_stream(spark, data_dir, "trend_groups", analysis)
