"""Profiles and checks of the input tables, and subsets for runs at smaller sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens.functions import in_period

QUOTE_COLUMNS = ["ticker", "open", "close", "adj_close", "low", "high", "volume", "date", "received_at"]


def profile_quotes(quotes: DataFrame) -> DataFrame:
    """One row: counts, date range, nulls, repeated (ticker, date) keys and exact repeats.

    Computed bottom-up in three aggregations - by whole row, by key, then overall - so every
    count is exact and no step gathers more than one key's rows.
    """
    # Rows dealt out by key serve both aggregations, so the table is shuffled once.
    by_row = quotes.repartition("ticker", "date").groupBy(*QUOTE_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    by_key = by_row.groupBy("ticker", "date").agg(
        F.sum("_copies").alias("_rows"),
        F.count(F.lit(1)).alias("_distinct_rows"),
        F.sum(F.when(F.col("close").isNull(), F.col("_copies")).otherwise(0)).alias("_null_close"),
        F.sum(F.when(F.col("volume").isNull(), F.col("_copies")).otherwise(0)).alias("_null_volume"),
        F.sum(F.when(F.col("open").isNull(), F.col("_copies")).otherwise(0)).alias("_null_open"),
    )
    total = by_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.count_distinct("ticker").alias("n_tickers"),
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
        F.coalesce(F.sum("_null_close"), F.lit(0)).cast("bigint").alias("null_close"),
        F.coalesce(F.sum("_null_volume"), F.lit(0)).cast("bigint").alias("null_volume"),
        F.coalesce(F.sum("_null_open"), F.lit(0)).cast("bigint").alias("null_open"),
        F.count_if(F.col("_rows") > 1).alias("repeated_keys"),
        F.coalesce(F.sum(F.col("_rows") - F.col("_distinct_rows")), F.lit(0)).cast("bigint").alias("exact_repeats"),
    )
    return total


def duplicate_quote_keys(quotes: DataFrame) -> DataFrame:
    """Every (ticker, date) delivered more than once: versions, distinct closes, first and last
    arrival."""
    keys = quotes.groupBy("ticker", "date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("close").alias("n_closes"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    return keys.where(F.col("n_rows") >= 2)


def multi_ticker_companies(listings: DataFrame) -> DataFrame:
    """Companies (exact names) with at least two listing rows: tickers and distinct sectors."""
    g = listings.groupBy("name").agg(
        F.count(F.lit(1)).alias("n_tickers"),
        F.array_sort(F.collect_list("ticker")).alias("tickers"),
        F.count_distinct("sector").alias("n_sectors"),
    )
    return g.where(F.col("n_tickers") >= 2).select("name", "n_tickers", "tickers", "n_sectors")


def multi_sector_companies(listings: DataFrame) -> DataFrame:
    """Companies whose tickers sit in at least two distinct (non-null) sectors."""
    g = listings.groupBy("name").agg(F.array_sort(F.collect_set("sector")).alias("sectors"))
    g = g.select("name", F.size("sectors").cast("bigint").alias("n_sectors"), "sectors")
    return g.where(F.col("n_sectors") >= 2)


def approx_distinct_counts(quotes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of distinct tickers and (ticker, date) keys, per year and overall.

    ``rollup('year')`` yields one row per year and one with a null year for the whole table, in a
    single aggregation whose sketches merge map-side. With ``rsd=0.01`` the relative standard error
    is one percent.
    """
    q = quotes.select("ticker", "date", F.year("date").alias("year"))
    out = q.rollup("year").agg(
        F.approx_count_distinct("ticker", rsd).alias("n_tickers"),
        F.approx_count_distinct(F.xxhash64("ticker", "date"), rsd).alias("n_keys"),
    )
    return out.select(F.col("year").cast("int").alias("year"), "n_tickers", "n_keys")


def ticker_subset(quotes: DataFrame, percent: float, buckets: int = 10_000) -> DataFrame:
    """Every record of about ``percent`` % of the tickers, chosen by a hash of the ticker text.

    A ticker's bucket depends on its text alone, so it is always kept or always dropped, and the
    set kept at 25 % is contained in the set kept at 50 %.
    """
    bucket = F.pmod(F.xxhash64("ticker"), F.lit(buckets))
    return quotes.where(bucket < F.lit(percent * buckets / 100.0))


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows, for a quick look."""
    return df.limit(n)


def quotes_in_period(quotes: DataFrame, start, end) -> DataFrame:
    """Records whose trading day lies between ``start`` and ``end``, both included."""
    return quotes.where(in_period("date", start, end))


def late_arrival_profile(quotes: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Per year of the trading day: records, records arriving more than ``late_after_days`` whole
    days after their trading day, the late share and the longest delay in days.

    Delays are measured from midnight UTC of the trading day, whatever the session time zone, so
    late deliveries show up year by year before they change an analysis.
    """
    delay = F.floor((F.unix_seconds("received_at") - F.unix_date("date").cast("bigint") * 86400) / 86400)
    q = quotes.select(F.year("date").alias("year"), delay.cast("bigint").alias("delay_days"))
    out = q.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("delay_days") > late_after_days).alias("n_late"),
        F.max("delay_days").alias("max_delay_days"),
    )
    return out.select(
        "year", "n_rows", "n_late", (F.col("n_late") / F.col("n_rows")).alias("late_share"), "max_delay_days"
    )


def ticker_gaps(daily: DataFrame) -> DataFrame:
    """Per ticker in the daily series: trading days, first and last day, and the longest gap
    between consecutive days with the day it starts from (the earliest such day on ties).

    The previous day comes from a window over each ticker's own days, which holds at most one
    row per calendar day whatever the number of deliveries.
    """
    from pyspark.sql import Window

    w = Window.partitionBy("ticker").orderBy("date")
    steps = daily.select("ticker", "date", F.lag("date").over(w).alias("prev_date"))
    steps = steps.withColumn("gap", F.datediff("date", "prev_date"))
    largest = F.max_by("prev_date", F.struct(F.col("gap"), (-F.unix_date("prev_date")).alias("earliest")))
    out = steps.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.max("gap").alias("max_gap_days"),
        largest.alias("gap_from"),
    )
    return out.select("ticker", "n_days", "first_date", "last_date", F.col("max_gap_days").cast("int"), "gap_from")
