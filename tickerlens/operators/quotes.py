"""Per-ticker statistics over a period (job 1) and the per-ticker-year summary.

All measures of a ticker come out of a single ``groupBy('ticker').agg(...)`` over the daily series:
one scan, one partial aggregation per map task and one small exchange keyed by ticker. The first
and last close are ``min_by``/``max_by`` over the date, which is unique per ticker in the daily
series, so they are deterministic and run in a hash aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens.functions import in_period, pct_change, round_value


def ticker_endpoints(daily: DataFrame, keys=("ticker",)) -> DataFrame:
    """First and last trading day per group and the close on each (daily series input)."""
    return daily.groupBy(*keys).agg(
        F.min("date").alias("first_date"),
        F.min_by("close", "date").alias("first_close"),
        F.max("date").alias("last_date"),
        F.max_by("close", "date").alias("last_close"),
    )


def ticker_stats(
    daily: DataFrame,
    form: str = "ratio",
    rounding: str | None = "half_even",
) -> DataFrame:
    """Per ticker: % change from first to last close, least and greatest close, mean volume.

    ``daily`` is the daily series restricted to the period. Rows come back unsorted;
    ``sort_by_variation`` orders them.
    """
    stats = daily.groupBy("ticker").agg(
        F.min_by("close", "date").alias("first_close"),
        F.max_by("close", "date").alias("last_close"),
        F.min("close").alias("min_price"),
        F.max("close").alias("max_price"),
        F.avg("volume").alias("avg_volume"),
    )
    variation = round_value(pct_change("first_close", "last_close", form), rounding)
    return stats.select("ticker", variation.alias("variation"), "min_price", "max_price", "avg_volume")


def sort_by_variation(stats: DataFrame) -> DataFrame:
    """Largest change first, tickers without a change last, ties by ticker."""
    return stats.orderBy(F.desc_nulls_last("variation"), F.asc("ticker"))


def top_k(stats: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest changes; Spark plans sort-then-limit as a single top-k operator."""
    return sort_by_variation(stats).limit(k)


def period_variation(daily: DataFrame) -> DataFrame:
    """Per ticker, first and last close and the unrounded change in both ratio and diff forms."""
    ends = ticker_endpoints(daily)
    return ends.select(
        "ticker",
        "first_close",
        "last_close",
        pct_change("first_close", "last_close", "ratio").alias("variation_ratio"),
        pct_change("first_close", "last_close", "diff").alias("variation_diff"),
    )


def first_last_close(daily: DataFrame) -> DataFrame:
    """Per ticker, its first and last day in the period and the close on each."""
    return ticker_endpoints(daily).select("ticker", "first_date", "first_close", "last_date", "last_close")


def date_bounds(quotes: DataFrame) -> DataFrame:
    """Per ticker over the raw records: least and greatest date, distinct dates and row count.

    The distinct-date count is an exact ``count(DISTINCT date)``; Spark plans it as two hash
    aggregations (by ticker and date, then by ticker), so no ticker's dates are gathered in one
    buffer.
    """
    return quotes.groupBy("ticker").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_distinct("date").alias("n_dates"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def period_endpoint_rows(quotes: DataFrame, start, end) -> DataFrame:
    """Every raw record on a ticker's first or last day of the period, ties and repeats kept.

    The bounds come from one aggregation; the records are fetched back with an equi-join on
    (ticker, date) against the two endpoint dates, so the work stays a hash join however many
    records share an endpoint.
    """
    rows = quotes.where(F.col("close").isNotNull() & in_period("date", start, end)).select(
        "ticker", "date", "close", "volume", "received_at"
    )
    bounds = rows.groupBy("ticker").agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    ends = bounds.select(
        "ticker",
        F.explode(
            F.array(
                F.struct(F.col("first_date").alias("date"), F.lit("first").alias("endpoint")),
                F.struct(F.col("last_date").alias("date"), F.lit("last").alias("endpoint")),
            )
        ).alias("e"),
    ).select("ticker", "e.date", "e.endpoint")
    return rows.join(ends, ["ticker", "date"]).select("ticker", "date", "close", "volume", "received_at", "endpoint")


def ticker_year_summary(daily: DataFrame) -> DataFrame:
    """Per ticker and calendar year: day count, sums, endpoints, extremes and the year's change.

    This small table (tickers x years) feeds every sector and company analysis, so the daily
    series is aggregated once, before any join with the listings.
    """
    summary = daily.groupBy("ticker", F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.sum("volume").alias("sum_volume"),
        F.sum("close").alias("sum_close"),
        F.min("date").alias("first_date"),
        F.min_by("close", "date").alias("first_close"),
        F.max("date").alias("last_date"),
        F.max_by("close", "date").alias("last_close"),
        F.min("close").alias("min_close"),
        F.max("close").alias("max_close"),
    )
    return summary.withColumn("variation", pct_change("first_close", "last_close", "ratio"))
