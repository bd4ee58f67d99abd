"""Named analyses over a folder of tables.

Each function takes a ``SparkSession`` and a folder holding ``quotes.parquet``, ``listings.parquet``
and ``feed_lines.parquet`` and returns the analysis as a DataFrame, with the parameters of the
report it reproduces. These are the entry points a scheduler or the command line runs.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.operators import jumps, momentum, names, quantiles, splits
from tickerlens.operators import profile as prof
from tickerlens.operators import quotes as q
from tickerlens.operators import risk
from tickerlens.operators import sectors as s
from tickerlens.operators import trends as t
from tickerlens.operators.daily import current_quotes, daily_series
from tickerlens.plans import analyses as a
from tickerlens.plans import jobs, reports
from tickerlens.sources import feed
from tickerlens.sources.sinks import tsv_lines, write_lines
from tickerlens.sources.storage import checkpoint_dir, folder_id, lasting_path
from tickerlens.sources.tables import read_all_feed_lines, read_feed_lines, read_listings, read_quotes

# Period of jobs 1 and 2 and years of job 3, as the reports specify them.
PERIOD_START = _dt.date(2008, 1, 1)
PERIOD_END = _dt.date(2018, 12, 31)
TREND_YEARS = (2016, 2017, 2018)


def _ql(spark: SparkSession, data_dir: str):
    return read_quotes(spark, data_dir), read_listings(spark, data_dir)


def _reported(result: DataFrame, name: str, lines=tsv_lines, single_file: bool = False) -> DataFrame:
    """``result``, computed once and written as the text report ``name``, which replaces the last one."""
    spark = result.sparkSession
    checkpoint_dir(spark)
    result = result.checkpoint()
    write_lines(lines(result), lasting_path(spark, "reports", name), single_file=single_file)
    return result


# ---- job 1: ticker statistics ---------------------------------------------------------------


def ticker_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ticker over 2008-2018: half-even rounded % change, least and greatest close, mean
    volume; largest change first."""
    return _reported(a.ticker_stats(read_quotes(spark, data_dir)), "ticker_stats")


def ticker_stats_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten rows of ``ticker_stats``."""
    return a.ticker_stats(read_quotes(spark, data_dir), limit=10)


def ticker_stats_whole_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten of 2008-2018 on closes cut to whole numbers, change in diff form, unrounded."""
    return _reported(a.ticker_stats(read_quotes(spark, data_dir), form="diff", rounding=None, truncate_close=True, limit=10), "ticker_stats_whole_prices")


def ticker_stats_unrounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ticker from 2009 onward, change in diff form, unrounded."""
    return _reported(a.ticker_stats(read_quotes(spark, data_dir), first_year=2009, last_year=None, form="diff", rounding=None), "ticker_stats_unrounded", reports.ticker_tuple_lines, single_file=True)


def ticker_period_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker over 2008-2018, the unrounded change in both ratio and diff forms."""
    daily = daily_series(read_quotes(spark, data_dir), PERIOD_START, PERIOD_END)
    return q.period_variation(daily)


def ticker_first_last_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker, first and last trading day of 2008-2018 and the close on each."""
    daily = daily_series(read_quotes(spark, data_dir), PERIOD_START, PERIOD_END)
    return q.first_last_close(daily)


def ticker_date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker over all raw records: least and greatest date, distinct dates, rows."""
    return q.date_bounds(read_quotes(spark, data_dir))


def period_endpoint_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw record on a ticker's first or last day of 2008-2018, repeats kept."""
    return q.period_endpoint_rows(read_quotes(spark, data_dir), PERIOD_START, PERIOD_END)


def ticker_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker and calendar year (all years): days, sums, endpoints and the year's change."""
    summary = a.ticker_year_summary(read_quotes(spark, data_dir))
    return summary.select(
        "ticker", "year", "n_days", "sum_volume", "sum_close",
        "first_date", "first_close", "last_date", "last_close", "variation",
    )


def top_movers_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per known sector, the ten tickers with the largest rounded change over 2008-2018."""
    quotes, listings = _ql(spark, data_dir)
    daily = daily_series(quotes, PERIOD_START, PERIOD_END)
    return s.top_movers_by_sector(q.ticker_stats(daily), listings)


def top_movers_by_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listing exchange, the ten tickers with the largest rounded change over 2008-2018, with
    their price range and mean volume."""
    quotes, listings = _ql(spark, data_dir)
    stats = q.ticker_stats(daily_series(quotes, PERIOD_START, PERIOD_END))
    ranked = s.top_movers_by(stats, listings, "exchange")
    return ranked.select("exchange", "rank", "ticker", "variation", "min_price", "max_price", "avg_volume")


def ticker_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker, its deepest fall from an earlier high over 2008-2018."""
    return risk.drawdowns(daily_series(read_quotes(spark, data_dir), PERIOD_START, PERIOD_END))


def likely_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lasting price jumps of 2008-2018 that look like share splits, and what they do to the yearly change."""
    return splits.likely_splits(daily_series(read_quotes(spark, data_dir), PERIOD_START, PERIOD_END))


def momentum_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of 2008-2018 and tenth of the tickers by past change, the change of the following month."""
    daily = daily_series(read_quotes(spark, data_dir), _dt.date(2007, 1, 1), _dt.date(2019, 1, 31))
    return momentum.momentum_deciles(daily, "2008-01-01", "2018-12-01")


def ticker_sector_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker, how closely its monthly returns of 2008-2018 follow those of its sector."""
    quotes, listings = _ql(spark, data_dir)
    return risk.sector_beta(daily_series(quotes, PERIOD_START, PERIOD_END), listings)


# ---- job 2: sector trends -------------------------------------------------------------------


def sector_trend_last_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """``sector_trend`` over the eleven latest years present, so that the report follows the data."""
    return _reported(a.sector_trend_last_years(*_ql(spark, data_dir)), "sector_trend_last_years")


def sector_trend_as_listed(spark: SparkSession, data_dir: str) -> DataFrame:
    """``sector_trend`` with the sector that each ticker was listed under on each day."""
    daily = daily_series(read_quotes(spark, data_dir), PERIOD_START, PERIOD_END)
    listed = feed.typed_listings(feed.parse_lines(feed.files_with_prefix(read_feed_lines(spark, data_dir), "listings_")))
    return _reported(s.sector_trend_as_listed(daily, listed), "sector_trend_as_listed")


def price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low, typical and high closes and volumes per sector and year of 2008-2018, from stored monthly summaries."""
    quotes, listings = _ql(spark, data_dir)
    return quantiles.price_quantiles(jobs.store_price_summaries(quotes, listings), 200801, 201812)


def sector_trend_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sector's yearly change of 2008-2018 as first published and as it is today."""
    return s.sector_restatements(*_ql(spark, data_dir), PERIOD_START, PERIOD_END)


def sector_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per known sector and year of 2008-2018, each ticker counting once, rounded half even."""
    return _reported(a.sector_trend(*_ql(spark, data_dir)), "sector_trend")


def sector_trend_day_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sector and year of 2008-2018, each daily record counting once; unknown sectors kept."""
    return _reported(a.sector_trend(*_ql(spark, data_dir), method="day_weighted", keep_unknown=True), "sector_trend_day_weighted")


def sector_trend_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sector and year from 2009 on, a sector as one price series; unknown sectors kept."""
    return a.sector_trend(*_ql(spark, data_dir), first_year=2009, last_year=None, method="pooled", keep_unknown=True)


def sector_trend_yearly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per known sector and year of 2008-2018, the mean over tickers of yearly total volume."""
    quotes, listings = _ql(spark, data_dir)
    return s.sector_yearly_volume(a.ticker_year_summary(quotes, 2008, 2018), listings)


def sector_trend_method_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sector and year of 2009-2018, the change under the three methods side by side."""
    quotes, listings = _ql(spark, data_dir)
    return s.sector_method_comparison(a.ticker_year_summary(quotes, 2009, 2018), listings)


def daily_rows_with_year_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each daily record of 2008-2018 of a listed ticker, with its ticker-year change attached."""
    quotes, listings = _ql(spark, data_dir)
    daily = daily_series(quotes, PERIOD_START, PERIOD_END)
    return s.daily_rows_with_year_variation(daily, q.ticker_year_summary(daily), listings)


# ---- job 3: company trends ------------------------------------------------------------------


def company_year_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company and year (all years), the half-even mean of its tickers' rounded changes."""
    return a.company_year_variation(*_ql(spark, data_dir), method="per_ticker")


def company_year_variation_day_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company and year, its tickers' half-up rounded changes weighted by trading days."""
    return a.company_year_variation(*_ql(spark, data_dir), method="day_weighted")


def company_year_variation_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company and year, the change from its earliest to its latest close over all tickers."""
    return a.company_year_variation(*_ql(spark, data_dir), method="pooled")


def company_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company, the years of 2016-2018 that have a value and the values."""
    cy = a.company_year_variation(*_ql(spark, data_dir), method="per_ticker", years=TREND_YEARS)
    return t.company_trend(cy, TREND_YEARS).select(
        "company", F.col("years").cast("array<int>").alias("years"), "trend"
    )


def company_trend_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company, its 2016, 2017 and 2018 values in fixed columns."""
    cy = a.company_year_variation(*_ql(spark, data_dir), method="per_ticker", years=TREND_YEARS)
    return t.company_trend_pivot(cy, TREND_YEARS)


def trend_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of two or more companies with the same complete 2016-2018 trend."""
    return _reported(a.trend_groups(*_ql(spark, data_dir), years=TREND_YEARS), "trend_groups", reports.trend_group_lines)


def trend_groups_day_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups by day-weighted trend over 2016-2018, partial histories allowed."""
    return _reported(a.trend_groups(*_ql(spark, data_dir), years=TREND_YEARS, method="day_weighted", complete=False), "trend_groups_day_weighted")


def trend_groups_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups by two-decimal pooled trend over 2016-2018, single companies kept."""
    return _reported(a.trend_groups(*_ql(spark, data_dir), years=TREND_YEARS, method="pooled", min_size=1), "trend_groups_pooled", reports.pooled_group_lines, single_file=True)


def similar_trend_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of companies whose complete 2016-2018 trends lie within distance 1."""
    return a.similar_trend_pairs(*_ql(spark, data_dir), years=TREND_YEARS, tolerance=1)


def similar_trend_pairs_tolerance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of companies whose complete 2013-2018 trends lie within distance 3."""
    return a.similar_trend_pairs(*_ql(spark, data_dir), years=range(2013, 2019), tolerance=3)


def similar_trend_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each company with its later neighbours within distance 1 over 2016-2018."""
    return _reported(a.similar_trend_groups(*_ql(spark, data_dir), years=TREND_YEARS, tolerance=1), "similar_trend_groups", lambda groups: reports.similar_group_lines(groups, TREND_YEARS))


def similar_trend_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected groups of companies linked within distance 1 over 2016-2018."""
    return a.similar_trend_components(*_ql(spark, data_dir), years=TREND_YEARS, tolerance=1)


def renamed_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company names that differ by at most two letters, in the listings and all their deliveries."""
    delivered = feed.typed_listings(feed.parse_lines(read_feed_lines(spark, data_dir))).select("ticker", "name")
    return names.renamed_companies(read_listings(spark, data_dir).select("ticker", "name").unionByName(delivered))


def companies_jumping_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of companies whose prices of 2008-2018 often moved by 5 % or more on the same days."""
    daily = daily_series(read_quotes(spark, data_dir), PERIOD_START, PERIOD_END)
    return jumps.jumping_together(jumps.jump_days(daily, read_listings(spark, data_dir)))


# ---- profiles and checks --------------------------------------------------------------------


def profile_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row profile of the raw price records."""
    return prof.profile_quotes(read_quotes(spark, data_dir))


def duplicate_quote_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (ticker, date) delivered more than once."""
    return prof.duplicate_quote_keys(read_quotes(spark, data_dir))


def multi_ticker_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies listed under several tickers."""
    return prof.multi_ticker_companies(read_listings(spark, data_dir))


def multi_sector_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies whose tickers sit in more than one sector."""
    return prof.multi_sector_companies(read_listings(spark, data_dir))


def approx_profile_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct tickers and keys per year and overall."""
    return prof.approx_distinct_counts(read_quotes(spark, data_dir))


def ticker_subset_by_percent(spark: SparkSession, data_dir: str, percent: float = 25) -> DataFrame:
    """All records of about ``percent`` % of the tickers, chosen by ticker text."""
    return prof.ticker_subset(read_quotes(spark, data_dir), percent)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Any ten raw price records."""
    return prof.preview(read_quotes(spark, data_dir))


def quotes_in_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw price records of 2008-2018, repeats and nulls kept."""
    return prof.quotes_in_period(read_quotes(spark, data_dir), PERIOD_START, PERIOD_END)


def current_quotes_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current record of every (ticker, date), with how many versions were delivered."""
    return current_quotes(read_quotes(spark, data_dir))


def trend_clusters(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Companies with complete 2016-2018 trends clustered into ``k`` groups by k-means."""
    from tickerlens.operators.clusters import trend_clusters_of

    return trend_clusters_of(a.company_trends(*_ql(spark, data_dir), years=TREND_YEARS), k)


# ---- raw feed -------------------------------------------------------------------------------


def drop_header_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed line except headers, unchanged."""
    return feed.drop_header_lines(read_feed_lines(spark, data_dir))


def feed_line_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-blank feed line split into trimmed, quote-aware fields."""
    return feed.line_fields(read_feed_lines(spark, data_dir))


def feed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of every line of every delivered file."""
    return feed.file_audit(read_all_feed_lines(spark, data_dir))


def feed_quotes_vs_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticker-days whose close differs between the price feed and the stored quotes."""
    return a.feed_disagreements(read_all_feed_lines(spark, data_dir), read_quotes(spark, data_dir))


def listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each ticker's listing with the time it was valid, stored as a table."""
    return jobs.store_listing_history(read_feed_lines(spark, data_dir))


def merge_feed_into_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quote store after merging the raw price deliveries into it."""
    return jobs.merge_feed_into_store(read_feed_lines(spark, data_dir), read_quotes(spark, data_dir), lasting_path(spark, "quote_store", folder_id(data_dir)))


def load_quotes_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid price lines of the quotes files, typed; loads them and quarantines the rest."""
    return jobs.load_quotes_feed(read_feed_lines(spark, data_dir))


def load_listings_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current listing per ticker from the listings files, upserted into the company table."""
    return jobs.load_listings_feed(read_feed_lines(spark, data_dir))


def split_mixed_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of combined files routed to prices, listings or rejected."""
    return jobs.split_mixed_feed(read_feed_lines(spark, data_dir))


def quarantine_bad_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every invalid non-header feed line with the first reason it fails."""
    return jobs.quarantine_bad_feed_lines(read_feed_lines(spark, data_dir))


# ---- tables, views and reports --------------------------------------------------------------


def current_quotes_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current record per (ticker, date), merged into the ``current_quotes`` table."""
    return jobs.current_quotes_upsert(read_quotes(spark, data_dir))


def reload_job_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``prices`` and ``stocks`` (create if absent, replace contents) and count them."""
    return jobs.reload_job_tables(*_ql(spark, data_dir))


def register_stage_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the job tables, then expose every stage of the three jobs as a view."""
    jobs.reload_job_tables(*_ql(spark, data_dir))
    return jobs.register_stage_views(spark)


def drop_job_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the tables and views of the three jobs, then drop them twice; the second round
    finds nothing left. Returns ``job``, ``round``, ``name``, ``kind``, ``existed``."""
    jobs.reload_job_tables(*_ql(spark, data_dir))
    jobs.register_stage_views(spark)
    rows = []
    for round_no in (1, 2):
        for job in jobs.JOB_OBJECTS:
            for name, kind, existed in jobs.drop_job_objects(spark, job):
                rows.append((job, round_no, name, kind, existed))
    return spark.createDataFrame(rows, "job string, round int, name string, kind string, existed boolean")


def export_ticker_report_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top-ten ticker report lines, also written to a fresh report folder."""
    return jobs.export_ticker_report(read_quotes(spark, data_dir), lasting_path(spark, "reports", "ticker_report"))


def export_sector_report_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sector-trend report lines, also written to a fresh report folder."""
    return jobs.export_sector_report(*_ql(spark, data_dir), lasting_path(spark, "reports", "sector_report"))


def export_trend_groups_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trend-group report lines, also written to a fresh report folder."""
    return jobs.export_trend_groups(*_ql(spark, data_dir), lasting_path(spark, "reports", "trend_groups_text"))


def export_similar_groups_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The similar-group report lines, also written to a fresh report folder."""
    return jobs.export_similar_groups(*_ql(spark, data_dir), lasting_path(spark, "reports", "similar_groups_text"))


def export_ticker_stats_single_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unrounded ticker statistics as list-literal lines, also written as one file."""
    return jobs.export_ticker_stats_single_file(read_quotes(spark, data_dir), lasting_path(spark, "reports", "ticker_stats_single_file"))


def run_all_analyses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three jobs once over the inputs and write each report to its folder."""
    return jobs.run_all_analyses(*_ql(spark, data_dir), lasting_path(spark, "reports", "all"))


# ---- data quality ---------------------------------------------------------------------------


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year of trading day, how many records arrived more than two days late."""
    return prof.late_arrival_profile(read_quotes(spark, data_dir))


def ticker_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker, the longest gap between consecutive trading days of its daily series."""
    return prof.ticker_gaps(daily_series(read_quotes(spark, data_dir)))


def trend_groups_last_three_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of two or more companies with the same complete trend over the last three calendar
    years present in the price records, the period the trend report describes."""
    return a.trend_groups(*_ql(spark, data_dir), years=None)
