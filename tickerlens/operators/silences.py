"""Tickers without a price for many days, kept up to date as records arrive in any order.

What counts of a ticker's price days are its *runs*: stretches without a silence, from a first to a last
day. A further price day lies in a run and changes nothing, extends one, joins two or starts one. Runs
can thus be merged in any order, repeatedly, and there are few for each ticker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SILENT_DAYS = 10
PLACEHOLDER_DAYS = ("1900-01-01", "2099-12-31")


def price_days(quotes: DataFrame) -> DataFrame:
    """Runs of one day: the days on which a ticker has a close, placeholder dates left out."""
    real = quotes.where(F.col("close").isNotNull() & ~F.col("date").cast("string").isin(*PLACEHOLDER_DAYS))
    return real.select("ticker", F.col("date").alias("first_day"), F.col("date").alias("last_day")).distinct()


def merged_runs(runs: DataFrame, silent_days: int = SILENT_DAYS) -> DataFrame:
    """Runs joined wherever fewer than ``silent_days`` days lie between them."""
    by_day = Window.partitionBy("ticker").orderBy("first_day", "last_day")
    before = F.max("last_day").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    starts = runs.withColumn("starts", F.coalesce(F.date_diff("first_day", before) > silent_days, F.lit(True)).cast("int"))
    numbered = starts.withColumn("run", F.sum("starts").over(by_day.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("ticker", "run").agg(F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day")).drop("run")


def silences(runs: DataFrame, silent_days: int = SILENT_DAYS) -> DataFrame:
    """The silences between merged runs, and those that last: ``ticker``, ``last_day``, ``next_day``, ``n_days``.

    ``next_day`` is null while a silence lasts. It is then counted up to the latest price day of any ticker.
    """
    newest = runs.agg(F.max("last_day").alias("newest"))
    follows = F.lead("first_day").over(Window.partitionBy("ticker").orderBy("first_day"))
    ended = F.date_diff("next_day", "last_day") - 1
    gaps = runs.select("ticker", "last_day", follows.alias("next_day")).join(F.broadcast(newest))  # one row
    lengths = gaps.withColumn("n_days", F.coalesce(ended, F.date_diff("newest", "last_day")).cast("bigint"))
    return lengths.where(F.col("n_days") >= silent_days).select("ticker", "last_day", "next_day", "n_days")
