"""Price records read as a stream: the current-quote table and the analyses kept up to date.

The stream reads Parquet files of price records as they land in a folder. Each micro-batch is
handled in ``foreachBatch``:

1. the batch's current record per (ticker, date) goes into the *current* table, a quote store (see
   ``sources.quote_store``): what replaces a stored record or is new is added as new files, so a late
   record doesn't rewrite its month;
2. for the (ticker, year) pairs the batch touches, the ticker-year summary is recomputed from the
   current table and replaces the old summary rows;
3. optionally, an analysis is derived from the whole summary and published.

Late records and corrections simply win in step 1 and change their ticker-year in step 2, however old
the year. Every step is idempotent: the current table only gains records that it lacks, and the summary is
recomputed, not incremented. Summaries are staged under the stream's batch identity (see
``sources.storage.upsert_partitions``). So when a batch is replayed after a failure or a restart
(Spark replays the last uncommitted batch from its checkpoint), the tables end up the same, with no
lost or doubled rows.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickerlens.functions import pct_change, round_half_even
from tickerlens.operators.daily import current_quotes
from tickerlens.operators.quotes import ticker_year_summary
from tickerlens.schemas import QUOTES
from tickerlens.sources.quote_store import compact, merge_records, read_store
from tickerlens.sources.storage import partition_values, upsert_partitions

CURRENT_COLUMNS = ["ticker", "open", "close", "adj_close", "low", "high", "volume", "date", "received_at"]


def _join(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}" if "://" in base else os.path.join(base, name)


def quote_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of price records from the Parquet files at ``source`` (a folder or a glob)."""
    reader = spark.readStream.schema(QUOTES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def batch_current_rows(batch: DataFrame) -> DataFrame:
    """The current record per (ticker, date) within one batch, with its year."""
    return current_quotes(batch).select(*CURRENT_COLUMNS).withColumn("year", F.year("date"))


def _replace_keys(keys):
    def merge(existing: DataFrame, fresh: DataFrame) -> DataFrame:
        return existing.join(fresh.select(*keys), keys, "left_anti").unionByName(fresh)

    return merge


def merge_quote_batch(batch: DataFrame, current_path: str) -> DataFrame:
    """Merge one batch into the current table; returns the batch's current rows."""
    rows = batch_current_rows(batch)
    merge_records(rows.withColumn("source", F.lit("stream")), current_path)
    compact(batch.sparkSession, current_path)
    return rows


def refresh_summaries(rows: DataFrame, current_path: str, summary_path: str, commit_key: str | None = None) -> None:
    """Recompute the ticker-year summary for the (ticker, year) pairs present in ``rows``."""
    spark = rows.sparkSession
    touched = rows.select("ticker", "year").distinct()
    years = partition_values(rows, "year")
    current = read_store(spark, current_path, years).withColumn("year", F.year("date"))
    affected = current.join(touched, ["ticker", "year"], "left_semi").select("ticker", "date", "close", "volume")
    fresh = ticker_year_summary(affected)
    upsert_partitions(fresh, summary_path, _replace_keys(["ticker", "year"]), "year", commit_key)


def start_quote_upsert(
    stream: DataFrame,
    current_path: str,
    checkpoint_location: str,
    summary_path: str | None = None,
    publish: Callable[[SparkSession], None] | None = None,
    available_now: bool = True,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Keep the current table (and optionally the ticker-year summary) up to date.

    With ``available_now`` the query processes what has arrived and stops; otherwise it runs on
    a ``processing_time`` trigger. Restarting with the same ``checkpoint_location`` resumes after
    the last committed batch.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        rows = merge_quote_batch(batch, current_path)
        if summary_path is not None:
            refresh_summaries(rows, current_path, summary_path, f"{checkpoint_location}#{batch_id}")
        if publish is not None:
            publish(batch.sparkSession)

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_current(spark: SparkSession, current_path: str) -> DataFrame:
    """The current table: one row per (ticker, date)."""
    return read_store(spark, current_path).select(*CURRENT_COLUMNS)


def ticker_stats_from_summary(summary: DataFrame, first_year: int = 2008, last_year: int = 2018) -> DataFrame:
    """Ticker statistics over whole calendar years, from the ticker-year summary.

    First and last close come from the first and last year; extremes and the mean volume combine
    the yearly extremes and sums, so the result equals the statistics over the daily records.
    """
    s = summary.where(F.col("year").between(first_year, last_year))
    g = s.groupBy("ticker").agg(
        F.min_by("first_close", "first_date").alias("first_close"),
        F.max_by("last_close", "last_date").alias("last_close"),
        F.min("min_close").alias("min_price"),
        F.max("max_close").alias("max_price"),
        (F.sum("sum_volume") / F.sum("n_days")).alias("avg_volume"),
    )
    variation = round_half_even(pct_change("first_close", "last_close", "ratio")).cast("bigint")
    return g.select("ticker", variation.alias("variation"), "min_price", "max_price", "avg_volume")
