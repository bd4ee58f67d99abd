"""The three analyses end to end, with the parameters that select between their versions.

Each function takes the raw ``quotes`` (and ``listings``) DataFrames and returns a DataFrame; none
collects data to the driver except ``last_years``, which fetches one number when the years of job 3
are left to the data.

Versions of a job differ in period, percent-change form, rounding and weighting. ``method``
selects the weighting: ``per_ticker`` (each ticker counts once), ``day_weighted`` (each daily
record counts once) and ``pooled`` (a group is one price series).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens.functions import in_period, year_bounds
from tickerlens.operators import quotes as q
from tickerlens.operators import sectors as s
from tickerlens.operators import trends as t
from tickerlens.operators.daily import daily_series, valid_quotes, whole_prices
from tickerlens.sources import feed
from tickerlens.sources.storage import checkpoint_dir


def ticker_stats(
    quotes: DataFrame,
    first_year: int | None = 2008,
    last_year: int | None = 2018,
    form: str = "ratio",
    rounding: str | None = "half_even",
    truncate_close: bool = False,
    limit: int | None = None,
) -> DataFrame:
    """Job 1: per ticker, % change from first to last close, least and greatest close and mean
    volume over a period of years, largest change first (nulls last, then ticker). With
    ``truncate_close`` the records are read as if they held whole prices."""
    start, end = year_bounds(first_year, last_year)
    records = whole_prices(quotes) if truncate_close else quotes
    return ticker_stats_from_daily(daily_series(records, start, end), None, None, form, rounding, limit)


def ticker_stats_from_daily(
    daily: DataFrame,
    first_year: int | None = None,
    last_year: int | None = None,
    form: str = "ratio",
    rounding: str | None = "half_even",
    limit: int | None = None,
) -> DataFrame:
    """``ticker_stats`` over an already computed daily series, optionally cut to a period."""
    start, end = year_bounds(first_year, last_year)
    if start is not None or end is not None:
        daily = daily.where(in_period("date", start, end))
    stats = q.ticker_stats(daily, form, rounding)
    return q.top_k(stats, limit) if limit is not None else q.sort_by_variation(stats)


def ticker_year_summary(quotes: DataFrame, first_year: int | None = None, last_year: int | None = None) -> DataFrame:
    """Per ticker and year: days, sums, endpoints and the year's change (all years by default)."""
    start, end = year_bounds(first_year, last_year)
    return q.ticker_year_summary(daily_series(quotes, start, end))


def sector_trend(
    quotes: DataFrame,
    listings: DataFrame,
    first_year: int | None = 2008,
    last_year: int | None = 2018,
    method: str = "per_ticker",
    keep_unknown: bool | None = None,
) -> DataFrame:
    """Job 2: per sector and year, mean volume, mean yearly change and mean close."""
    summary = ticker_year_summary(quotes, first_year, last_year)
    if method == "per_ticker":
        return s.sector_trend_per_ticker(summary, listings, bool(keep_unknown))
    if method == "day_weighted":
        return s.sector_trend_day_weighted(summary, listings, True if keep_unknown is None else keep_unknown)
    if method == "pooled":
        return s.sector_trend_pooled(summary, listings, True if keep_unknown is None else keep_unknown)
    raise ValueError(f"unknown method: {method!r}")


def last_years(quotes: DataFrame, n: int = 3) -> list[int]:
    """The last ``n`` calendar years present in the records with a close and a volume.

    A trading day cannot lie after the moment its record arrived, so records dated after their
    arrival (placeholder dates far in the future) do not count towards the latest year. The
    comparison uses midnight UTC of the trading day, whatever the session time zone.
    """
    arrived = F.unix_date("date").cast("bigint") * 86400 <= F.unix_seconds("received_at")
    latest = (
        quotes.where(F.col("close").isNotNull() & F.col("volume").isNotNull() & arrived)
        .agg(F.max(F.year("date")).alias("y"))
        .first()["y"]
    )
    return [] if latest is None else list(range(latest - n + 1, latest + 1))


def sector_trend_last_years(quotes: DataFrame, listings: DataFrame, n: int = 11, placeholders: Sequence[str] = ("1900-01-01", "2099-12-31")) -> DataFrame:
    """``sector_trend`` over the ``n`` latest calendar years that have a record, placeholder dates left out.

    The years present reach the driver, one number each.
    """
    dated = quotes.where(~F.col("date").isin([dt.date.fromisoformat(day) for day in placeholders]))
    present = valid_quotes(dated).select(F.year("date").alias("year")).distinct().orderBy(F.desc("year")).limit(n).collect()
    years = [row["year"] for row in present]
    start, end = year_bounds(min(years), max(years)) if years else (None, None)
    summary = q.ticker_year_summary(daily_series(dated, start, end))
    return s.sector_trend_per_ticker(summary, listings)


def feed_disagreements(feed_lines: DataFrame, quotes: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Ticker-days whose close in the price feed differs from the stored one by more than ``tolerance``.

    On either side the latest delivery counts, ties to the larger close.
    """
    lines = feed.parse_lines(feed.files_with_prefix(feed_lines, "quotes_"))
    latest = F.max(F.struct("arrived_at", "close", "file", "line_no")).alias("line")
    delivered = feed.typed_prices(lines, ("arrived_at", "file", "line_no")).groupBy("ticker", "date").agg(latest)
    stored = daily_series(quotes).select("ticker", "date", F.col("close").alias("store_close"))
    return (
        delivered.join(stored, ["ticker", "date"])
        .where(F.abs(F.col("line.close") - F.col("store_close")) > tolerance)
        .select("ticker", "date", F.col("line.close").alias("feed_close"), "store_close", "line.file", "line.line_no")
    )


def company_year_variation(
    quotes: DataFrame,
    listings: DataFrame,
    method: str = "per_ticker",
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Per company and year, the company's yearly change under ``method``."""
    if years is not None:
        years = list(years)
        summary = ticker_year_summary(quotes, min(years), max(years))
        summary = summary.where(F.col("year").isin(years))
    else:
        summary = ticker_year_summary(quotes)
    if method == "per_ticker":
        return t.company_year_per_ticker(summary, listings)
    if method == "day_weighted":
        return t.company_year_day_weighted(summary, listings)
    if method == "pooled":
        return t.company_year_pooled(summary, listings)
    raise ValueError(f"unknown method: {method!r}")


def _years(quotes: DataFrame, years: Sequence[int] | None) -> list[int]:
    return last_years(quotes) if years is None else list(years)


def company_trends(
    quotes: DataFrame,
    listings: DataFrame,
    years: Sequence[int] | None = None,
    method: str = "per_ticker",
    complete: bool = True,
) -> DataFrame:
    """Per company, its trend over ``years`` (``company``, ``trend``).

    Whole-number methods round the company-year value (half even for ``per_ticker``, half up for
    ``day_weighted``); ``pooled`` keeps two decimals, rounded half up. With ``complete`` only
    companies with a value in every year take part; otherwise the values present are listed in
    year order.
    """
    years = _years(quotes, years)
    cy = company_year_variation(quotes, listings, method, years)
    return company_trends_of(cy, years, method, complete)


def company_trends_of(cy: DataFrame, years: Sequence[int], method: str = "per_ticker", complete: bool = True) -> DataFrame:
    """Company trends from company-year values computed with ``method`` (see ``company_trends``)."""
    years = list(years)
    if method == "day_weighted":
        cy = cy.withColumn("variation", F.round("variation").cast("bigint"))
    elif method == "pooled":
        cy = cy.withColumn("variation", F.round("variation", 2))
    cy = cy.where(F.col("variation").isNotNull())
    return t.complete_trends(cy, years) if complete else t.present_trends(cy, years)


def trend_groups(
    quotes: DataFrame,
    listings: DataFrame,
    years: Sequence[int] | None = None,
    method: str = "per_ticker",
    complete: bool = True,
    min_size: int = 2,
) -> DataFrame:
    """Job 3: companies grouped by identical trend (``trend``, ``companies``)."""
    return t.trend_groups(company_trends(quotes, listings, years, method, complete), min_size)


def materialized_trends(quotes: DataFrame, listings: DataFrame, years: Sequence[int]) -> DataFrame:
    """Complete company trends, checkpointed.

    The similarity analyses read the trends several times (distinct trends, both sides of the
    pair join, the anchors). The table is small (one row per company) while the work behind it
    scans every price record, so it is computed once and written to the checkpoint folder.
    """
    checkpoint_dir(quotes.sparkSession)
    return company_trends(quotes, listings, years).checkpoint()


def similar_trend_pairs(
    quotes: DataFrame,
    listings: DataFrame,
    years: Sequence[int] | None = None,
    tolerance: int = 1,
) -> DataFrame:
    """Pairs of companies whose complete trends lie within L1 distance ``tolerance``."""
    years = _years(quotes, years)
    trends = materialized_trends(quotes, listings, years)
    return t.similar_trend_pairs_of(trends, len(years), tolerance)


def similar_trend_groups(
    quotes: DataFrame,
    listings: DataFrame,
    years: Sequence[int] | None = None,
    tolerance: int = 1,
) -> DataFrame:
    """Job 3, near matches: each company with its later neighbours within ``tolerance``."""
    years = _years(quotes, years)
    trends = materialized_trends(quotes, listings, years)
    return t.similar_trend_groups_of(trends, len(years), tolerance)


def similar_trend_components(
    quotes: DataFrame,
    listings: DataFrame,
    years: Sequence[int] | None = None,
    tolerance: int = 1,
) -> DataFrame:
    """Connected groups of companies under the near-match relation, taken transitively."""
    years = _years(quotes, years)
    trends = materialized_trends(quotes, listings, years)
    return t.similar_trend_components_of(trends, len(years), tolerance)
