"""Sector-year trends (job 2) and the per-sector rankings.

Every function here takes the ticker-year summary (``operators.quotes.ticker_year_summary``),
which holds one row per ticker and year, and joins it to the listings. Aggregating before the join
means the join sees tickers x years rows instead of every daily record. The listings are a
dimension table; Spark broadcasts them when their estimated size is below
``spark.sql.autoBroadcastJoinThreshold`` and adaptive execution confirms it at run time, and
falls back to a shuffle join otherwise.

The three versions of the job weight tickers differently:

* ``per_ticker``   each ticker-year counts once; measures are rounded half to even
* ``day_weighted`` each daily record counts once; the ticker-year change is rounded half up
* ``pooled``       a sector-year is one price series from its earliest to its latest close
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlens.functions import pct_change, round_half_even, round_half_up
from tickerlens.operators.daily import valid_quotes


def known_value(col: str):
    """True for a listing value that is present and not the placeholder ``N/A``."""
    return F.col(col).isNotNull() & (F.col(col) != "N/A")


def known_sector(col: str = "sector"):
    """True for a sector that is present and not the placeholder ``N/A``."""
    return known_value(col)


def with_sector(summary: DataFrame, listings: DataFrame, keep_unknown: bool = False) -> DataFrame:
    """Inner join on ticker, adding the listing's sector."""
    joined = summary.join(listings.select("ticker", "sector"), "ticker")
    return joined if keep_unknown else joined.where(known_sector())


def _per_ticker_measures():
    return [
        round_half_even(F.avg(round_half_even(F.col("sum_volume") / F.col("n_days")))).cast("bigint").alias("avg_volume"),
        round_half_even(F.avg(round_half_even("variation"))).cast("bigint").alias("variation"),
        round_half_even(F.avg(F.col("sum_close") / F.col("n_days"))).cast("bigint").alias("avg_close"),
    ]


def _day_weighted_variation():
    change = round_half_up("variation").cast("bigint")
    weight = F.when(change.isNotNull(), F.col("n_days"))
    return F.sum(change * F.col("n_days")) / F.sum(weight)


def _pooled_variation():
    first = F.min_by("first_close", F.struct("first_date", "ticker"))
    last = F.max_by("last_close", F.struct("last_date", "ticker"))
    return pct_change(first, last, "diff")


def sector_trend_per_ticker(summary: DataFrame, listings: DataFrame, keep_unknown: bool = False) -> DataFrame:
    """Sector-year means in which each ticker counts once, rounded half to even.

    avg_volume = round(mean of round(ticker mean volume)); variation = round(mean of
    round(ticker change)), null changes left out; avg_close = round(mean of ticker mean close).
    """
    s = with_sector(summary, listings, keep_unknown)
    return s.groupBy("sector", "year").agg(*_per_ticker_measures()).orderBy("sector", "year")


def sector_of_the_day(daily: DataFrame, listings: DataFrame) -> DataFrame:
    """The daily series with the sector that each ticker was listed under at the end of the day.

    ``listings`` has the listing records as they arrived. Both are put in one order by ticker and time, in
    which a day takes the sector of the latest listing before its end; a ticker has at most one row for
    each calendar day and for each listing. Days before the first listing are left out.
    """
    end_of_day = F.timestamp_seconds((F.unix_date("date") + 1).cast("long") * 86400)  # midnight UTC
    days = daily.select("ticker", end_of_day.alias("at"), F.struct("date", "close", "volume").alias("day"))
    changes = listings.select("ticker", F.col("arrived_at").alias("at"), "file", "line_no", F.struct("sector").alias("listing"))
    so_far = Window.partitionBy("ticker").orderBy("at", F.col("day").isNotNull(), "file", "line_no").rowsBetween(Window.unboundedPreceding, 0)
    placed = days.unionByName(changes, allowMissingColumns=True).withColumn("listing", F.last("listing", ignorenulls=True).over(so_far))
    return placed.where("day IS NOT NULL AND listing IS NOT NULL").select("ticker", "day.*", "listing.sector")


def sector_trend_as_listed(daily: DataFrame, listings: DataFrame) -> DataFrame:
    """``sector_trend_per_ticker`` with the sector that each ticker had on each day.

    A ticker that moved counts in both sectors, each with its own days of the year.
    """
    days = sector_of_the_day(daily, listings).where(known_sector() & (F.col("sector") != ""))
    return days.groupBy("ticker", "sector", F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.sum("volume").alias("sum_volume"),
        F.sum("close").alias("sum_close"),
        pct_change(F.min_by("close", "date"), F.max_by("close", "date"), "ratio").alias("variation"),
    ).groupBy("sector", "year").agg(*_per_ticker_measures()).orderBy("sector", "year")


def sector_trend_day_weighted(summary: DataFrame, listings: DataFrame, keep_unknown: bool = True) -> DataFrame:
    """Sector-year means over daily records; ticker changes weighted by their trading days.

    Equal to attaching each ticker-year's change to its daily rows and averaging those rows, but
    computed from the summary with sums, so no daily row is joined.
    """
    s = with_sector(summary, listings, keep_unknown)
    out = s.groupBy("sector", "year").agg(
        (F.sum("sum_volume") / F.sum("n_days")).alias("avg_volume"),
        _day_weighted_variation().alias("variation"),
        (F.sum("sum_close") / F.sum("n_days")).alias("avg_close"),
    )
    return out.orderBy(F.asc_nulls_first("sector"), "year")


def sector_trend_pooled(summary: DataFrame, listings: DataFrame, keep_unknown: bool = True) -> DataFrame:
    """A sector-year as one price series: means over daily records and the change from its
    earliest close (ties to the smallest ticker) to its latest close (ties to the largest)."""
    s = with_sector(summary, listings, keep_unknown)
    out = s.groupBy("sector", "year").agg(
        (F.sum("sum_volume") / F.sum("n_days")).alias("avg_volume"),
        _pooled_variation().alias("variation"),
        (F.sum("sum_close") / F.sum("n_days")).alias("avg_close"),
    )
    return out.orderBy(F.asc_nulls_first("sector"), "year")


def sector_yearly_volume(summary: DataFrame, listings: DataFrame) -> DataFrame:
    """Per known sector and year: tickers trading that year and their mean yearly total volume."""
    s = with_sector(summary, listings, keep_unknown=False)
    return s.groupBy("sector", "year").agg(
        F.count(F.lit(1)).alias("n_tickers"),
        F.avg("sum_volume").alias("avg_yearly_volume"),
    )


def sector_method_comparison(summary: DataFrame, listings: DataFrame) -> DataFrame:
    """The sector-year change under the three methods, side by side, unknown sectors kept."""
    s = with_sector(summary, listings, keep_unknown=True)
    return s.groupBy("sector", "year").agg(
        round_half_even(F.avg(round_half_even("variation"))).cast("bigint").alias("per_ticker"),
        _day_weighted_variation().alias("day_weighted"),
        _pooled_variation().alias("pooled"),
    )


def daily_rows_with_year_variation(daily: DataFrame, summary: DataFrame, listings: DataFrame) -> DataFrame:
    """Each daily record of a listed ticker with its year and the ticker-year change, rounded half
    up, attached by an equi-join with the ticker-year summary."""
    listed = daily.join(listings.select("ticker"), "ticker", "left_semi")
    changes = summary.select("ticker", "year", round_half_up("variation").cast("bigint").alias("year_variation"))
    rows = listed.withColumn("year", F.year("date")).join(changes, ["ticker", "year"])
    return rows.select("ticker", "date", "year", "close", "volume", "year_variation")


def top_movers_by(
    stats: DataFrame, listings: DataFrame, group: str, k: int = 10, spread: int = 16, known_only: bool = True
) -> DataFrame:
    """Per value of the listing column ``group``, the ``k`` tickers with the largest change (ties
    by ticker). Tickers without a change are left out; with ``known_only`` so are null and
    ``N/A`` groups.

    The ranking runs in two rounds so that a group holding most tickers is not sorted by one
    task: first within ``spread`` hash slices of each group, keeping each slice's top ``k``, then
    over the at most ``k * spread`` survivors per group. Both rounds keep exact ranks.
    """
    s = stats.where(F.col("variation").isNotNull()).join(listings.select("ticker", group), "ticker")
    if known_only:
        s = s.where(known_value(group))
    s = s.withColumn("_slice", F.pmod(F.xxhash64("ticker"), F.lit(spread)))
    order = [F.desc("variation"), F.asc("ticker")]
    local = s.withColumn("_r", F.row_number().over(Window.partitionBy(group, "_slice").orderBy(*order)))
    survivors = local.where(F.col("_r") <= k)
    ranked = survivors.withColumn("rank", F.row_number().over(Window.partitionBy(group).orderBy(*order)))
    return ranked.where(F.col("rank") <= k).drop("_slice", "_r").withColumn("rank", F.col("rank").cast("int"))


def top_movers_by_sector(stats: DataFrame, listings: DataFrame, k: int = 10, spread: int = 16) -> DataFrame:
    """Per known sector, the ``k`` tickers with the largest change (ties by ticker)."""
    ranked = top_movers_by(stats.select("ticker", "variation"), listings, "sector", k, spread)
    return ranked.select("sector", "rank", "ticker", "variation")


def sector_restatements(quotes: DataFrame, listings: DataFrame, start, end) -> DataFrame:
    """Per known sector and year, the yearly change as first published and as it is today.

    What was published rests on records received before 1 February (UTC) of the following year. Both
    versions come out of one aggregation by ticker and date and one by ticker and year.
    """
    deadline = F.unix_date(F.make_date(F.year("date") + 1, F.lit(2), F.lit(1))).cast("bigint") * 86400
    record = F.struct("received_at", "close", "volume")
    daily = valid_quotes(quotes, start, end).groupBy("ticker", "date").agg(
        F.max(record)["close"].alias("current"),
        F.max(F.when(F.unix_seconds("received_at") < deadline, record))["close"].alias("published"),
    )

    def change(version: str):
        day = F.when(F.col(version).isNotNull(), F.col("date"))
        return round_half_even(pct_change(F.min_by(version, day), F.max_by(version, day), "ratio")).alias(version)

    yearly = daily.groupBy("ticker", F.year("date").alias("year")).agg(change("published"), change("current"))
    means = [round_half_even(F.avg(version)).cast("bigint").alias(version) for version in ("published", "current")]
    return with_sector(yearly, listings).groupBy("sector", "year").agg(*means)
