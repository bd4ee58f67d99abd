"""Jobs that load, store, export and expose the analyses.

These functions have side effects on storage: catalog tables, temporary views and report
folders. Each takes its inputs as DataFrames and its destinations as arguments.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.operators import quotes as q
from tickerlens.operators import sectors as s
from tickerlens.operators import trends as t
from tickerlens.operators.daily import PRICE_VALUE_COLUMNS, current_quotes, daily_series, merge_current, month_key, valid_quotes
from tickerlens.operators.quantiles import price_summaries
from tickerlens.plans import analyses as a
from tickerlens.plans import reports
from tickerlens.schemas import LISTING_COLUMNS, PRICE_COLUMNS
from tickerlens.sources import catalog, feed, quote_store
from tickerlens.sources.sinks import tsv_lines, write_lines, write_tsv
from tickerlens.sources.storage import checkpoint_dir

# ---- job tables and stage views -------------------------------------------------------------

# Objects each job creates: the tables it loads and the views of its stages.
JOB_OBJECTS = {
    "job1": {"tables": ["prices"], "views": ["job1_period_prices", "job1_ticker_stats"]},
    "job2": {
        "tables": ["prices", "stocks"],
        "views": [
            "job2_ticker_year",
            "job2_sector_trend",
            "job2_sector_trend_day_weighted",
            "job2_sector_trend_pooled",
        ],
    },
    "job3": {
        "tables": ["prices", "stocks"],
        "views": [
            "job3_ticker_year",
            "job3_company_year",
            "job3_company_trend",
            "job3_trend_groups",
            "job3_similar_pairs",
            "job3_similar_groups",
        ],
    },
}


def daily_prices(quotes: DataFrame) -> DataFrame:
    """The daily series with the eight price columns: the table every job reads."""
    return daily_series(quotes, columns=PRICE_VALUE_COLUMNS).select(*PRICE_COLUMNS)


def reload_job_tables(quotes: DataFrame, listings: DataFrame, database: str | None = None) -> DataFrame:
    """Create ``prices`` and ``stocks`` if absent and replace their contents.

    ``prices`` receives the daily series (one schema for every job), ``stocks`` the listings as
    given. Returns ``table_name``, ``row_count`` counted from the stored tables.
    """
    catalog.reload_table(daily_prices(quotes), "prices", database)
    catalog.reload_table(listings.select(*LISTING_COLUMNS), "stocks", database)
    return catalog.table_counts(quotes.sparkSession, ["prices", "stocks"], database)


def stage_frames(
    spark: SparkSession,
    database: str | None = None,
    period=(2008, 2018),
    trend_years: Sequence[int] = (2016, 2017, 2018),
) -> dict[str, DataFrame]:
    """Every stage of the three jobs as a DataFrame over the loaded ``prices`` and ``stocks``."""
    prices = spark.table(catalog.qualified("prices", database))
    stocks = spark.table(catalog.qualified("stocks", database))
    first, last = period
    period_prices = prices.where(F.col("date").between(f"{first}-01-01", f"{last}-12-31"))
    ticker_year = q.ticker_year_summary(period_prices)
    years = list(trend_years)
    trend_prices = prices.where(F.col("date").between(f"{min(years)}-01-01", f"{max(years)}-12-31"))
    trend_ticker_year = q.ticker_year_summary(trend_prices)
    company_year = t.company_year_per_ticker(trend_ticker_year, stocks)
    trends = t.complete_trends(company_year, years)
    pairs = t.similar_trend_pairs_of(trends, len(years), 1)
    return {
        "job1_period_prices": period_prices,
        "job1_ticker_stats": q.sort_by_variation(q.ticker_stats(period_prices)),
        "job2_ticker_year": ticker_year,
        "job2_sector_trend": s.sector_trend_per_ticker(ticker_year, stocks),
        "job2_sector_trend_day_weighted": s.sector_trend_day_weighted(ticker_year, stocks),
        "job2_sector_trend_pooled": s.sector_trend_pooled(ticker_year, stocks),
        "job3_ticker_year": trend_ticker_year,
        "job3_company_year": company_year,
        "job3_company_trend": t.company_trend(company_year, years),
        "job3_trend_groups": t.trend_groups(trends),
        "job3_similar_pairs": pairs,
        "job3_similar_groups": t.similar_trend_groups_of(trends, len(years)),
    }


def register_stage_views(spark: SparkSession, database: str | None = None) -> DataFrame:
    """Expose every stage as a replaceable temporary view over the loaded tables.

    Returns ``view_name``, ``job`` and ``row_count`` per view, the counts computed from the views.
    """
    names = catalog.register_views(stage_frames(spark, database))
    frames = [
        spark.table(n).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(n).alias("view_name"), F.lit(n.split("_")[0]).alias("job"), "row_count"
        )
        for n in names
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def drop_job_objects(spark: SparkSession, job: str, database: str | None = None) -> list[tuple[str, str, bool]]:
    """Drop one job's views and tables, each by its kind; safe to repeat."""
    objects = JOB_OBJECTS[job]
    return catalog.drop_objects(spark, objects["tables"], objects["views"], database)


# ---- raw feed loads -------------------------------------------------------------------------


def load_quotes_feed(
    feed_lines: DataFrame,
    price_table: str = "feed_prices",
    quarantine_table: str = "feed_quarantine",
    database: str | None = None,
) -> DataFrame:
    """Parse the ``quotes_`` files: valid lines replace the contents of ``price_table``, invalid
    non-blank, non-header lines replace ``quarantine_table``. Returns the typed valid rows."""
    parsed = feed.parse_lines(feed.files_with_prefix(feed_lines, "quotes_")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stored = catalog.replace_table(feed.typed_prices(parsed), price_table, database)
        catalog.replace_table(feed.quarantine(parsed, include_blank=False), quarantine_table, database)
    finally:
        parsed.unpersist()
    return stored.select(*feed.PRICE_FIELDS, "file", "line_no")


def _merge_listings(current: DataFrame, new: DataFrame) -> DataFrame:
    return feed.current_listings(current.unionByName(new.select(*current.columns)))


def load_listings_feed(
    feed_lines: DataFrame,
    company_table: str = "feed_stocks",
    quarantine_table: str = "feed_listing_quarantine",
    database: str | None = None,
) -> DataFrame:
    """Parse the ``listings_`` files and upsert one current row per ticker into ``company_table``
    (later arrivals replace earlier ones); invalid lines go to ``quarantine_table``.

    Returns the current row per ticker from this feed: ticker, exchange, name, sector, industry,
    file, line_no.
    """
    parsed = feed.parse_lines(feed.files_with_prefix(feed_lines, "listings_"))
    current = feed.current_listings(feed.typed_listings(parsed))
    catalog.upsert_table(current, company_table, _merge_listings, database)
    catalog.replace_table(feed.quarantine(parsed, include_blank=False), quarantine_table, database)
    return current.select(*LISTING_COLUMNS, "file", "line_no")


def store_listing_history(feed_lines: DataFrame, history_table: str = "listing_history", database: str | None = None) -> DataFrame:
    """Every version of each listing in the ``listings_`` files, which replaces ``history_table``."""
    parsed = feed.parse_lines(feed.files_with_prefix(feed_lines, "listings_"))
    return catalog.replace_table(feed.listing_versions(feed.typed_listings(parsed)), history_table, database)


def split_mixed_feed(
    feed_lines: DataFrame,
    price_table: str = "mixed_prices",
    company_table: str = "mixed_stocks",
    database: str | None = None,
) -> DataFrame:
    """Route the records of ``combined_`` files by field count: valid price records replace
    ``price_table``, valid listing records are upserted into ``company_table``. Returns
    ``file``, ``line_no``, ``n_fields``, ``target`` per record."""
    parsed = feed.parse_lines(feed.files_with_prefix(feed_lines, "combined_"))
    catalog.replace_table(feed.typed_prices(parsed), price_table, database)
    catalog.upsert_table(feed.current_listings(feed.typed_listings(parsed)), company_table, _merge_listings, database)
    return feed.route_mixed(feed_lines)


def merge_feed_into_store(feed_lines: DataFrame, quotes: DataFrame, path: str, quarantine_table: str = "merge_quarantine", database: str | None = None) -> DataFrame:
    """Bring the price records of raw deliveries, and ``quotes`` themselves, into the quote store at ``path``.

    Records of ``quotes_`` and ``combined_`` files count as received when their file arrived. Lines that
    are neither a valid record nor blank nor a header replace ``quarantine_table``. Returns the store:
    the current record of every (ticker, date), with its ``source``, ``store`` or ``feed``.
    """
    spark = quotes.sparkSession
    parsed = feed.parse_lines(feed_lines.where(F.col("file").startswith("quotes_") | F.col("file").startswith("combined_")))
    catalog.replace_table(feed.quarantine(parsed, include_blank=False), quarantine_table, database)
    delivered = feed.typed_prices(parsed, origin=("arrived_at",)).withColumnRenamed("arrived_at", "received_at").withColumn("source", F.lit("feed"))
    held = valid_quotes(quotes).withColumn("source", F.lit("store"))
    quote_store.merge_records(held.select(*quote_store.COLUMNS).unionByName(delivered.select(*quote_store.COLUMNS)), path)
    quote_store.compact(spark, path)
    return quote_store.read_store(spark, path)


def quarantine_bad_feed_lines(
    feed_lines: DataFrame, quarantine_table: str = "feed_rejects", database: str | None = None
) -> DataFrame:
    """Every non-header line that is not a valid record for its layout, with the first reason it
    fails, stored in ``quarantine_table``."""
    bad = feed.quarantine(feed.parse_lines(feed_lines))
    catalog.replace_table(bad, quarantine_table, database)
    return bad


def store_price_summaries(quotes: DataFrame, listings: DataFrame, table: str = "price_summaries", database: str | None = None) -> DataFrame:
    """The monthly summaries of each sector's prices and volumes, which replace ``table``."""
    return catalog.replace_table(price_summaries(daily_series(quotes), listings), table, database)


# ---- current quotes -------------------------------------------------------------------------


def upsert_current_quotes(
    rows: DataFrame, table: str = "current_quotes", database: str | None = None, run_id: str | None = None
) -> DataFrame:
    """Merge current-quote rows into ``table``, keyed by (ticker, date), partitioned by month
    (``year * 100 + month``).

    Only the months present in ``rows`` are read and rewritten (dynamic partition overwrite), so a
    batch of recent records does not rewrite the history. The merge keeps the later delivery per
    key, so merging the same rows again, or older ones, leaves the table unchanged. A ``run_id``
    stages the commit so that a run interrupted during its overwrite can be finished by running
    it again with the same id.
    """
    cols = rows.columns
    staged = rows.withColumn("month", month_key())

    def merge(existing: DataFrame, new: DataFrame) -> DataFrame:
        return merge_current(existing.select(*cols), new.select(*cols)).withColumn("month", month_key())

    return catalog.upsert_partitioned_table(staged, table, merge, "month", database, run_id).select(*cols)


def current_quotes_upsert(
    quotes: DataFrame, table: str = "current_quotes", database: str | None = None, run_id: str | None = None
) -> DataFrame:
    """Compute the current record per (ticker, date) from ``quotes`` and merge it into ``table``.

    Returns the current rows computed from ``quotes`` with ``n_versions``.
    """
    rows = current_quotes(quotes)
    upsert_current_quotes(rows, table, database, run_id)
    return rows


def _stored(df: DataFrame) -> DataFrame:
    """``df``, computed once and kept in the checkpoint folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


# ---- reports --------------------------------------------------------------------------------


def export_ticker_report(quotes: DataFrame, path: str) -> DataFrame:
    """Top ten ticker statistics of 2008-2018 as tab-separated lines with a ``%`` on the change."""
    lines = _stored(reports.ticker_report_lines(a.ticker_stats(quotes, limit=10)))
    write_lines(lines.orderBy("rank"), path, single_file=True)
    return lines


def export_sector_report(quotes: DataFrame, listings: DataFrame, path: str) -> DataFrame:
    """``sector_trend`` as tab-separated lines: sector, year, volume, change, close."""
    lines = _stored(reports.sector_report_lines(a.sector_trend(quotes, listings)))
    write_lines(lines.orderBy("sector", "year"), path)
    return lines


def export_trend_groups(quotes: DataFrame, listings: DataFrame, path: str, years=(2016, 2017, 2018)) -> DataFrame:
    """``trend_groups`` as lines: companies joined by commas, a tab, the trend values."""
    lines = _stored(reports.trend_group_lines(a.trend_groups(quotes, listings, years)))
    write_lines(lines, path)
    return lines


def export_similar_groups(quotes: DataFrame, listings: DataFrame, path: str, years=(2016, 2017, 2018)) -> DataFrame:
    """``similar_trend_groups`` as lines: a company list literal, then year-labelled changes."""
    lines = _stored(reports.similar_group_lines(a.similar_trend_groups(quotes, listings, years), list(years)))
    write_lines(lines.orderBy("anchor"), path)
    return lines


def export_ticker_stats_single_file(quotes: DataFrame, path: str) -> DataFrame:
    """``ticker_stats_unrounded`` as one text file of list-literal lines, largest change first."""
    stats = a.ticker_stats(quotes, first_year=2009, last_year=None, form="diff", rounding=None)
    lines = _stored(reports.ticker_tuple_lines(stats))
    write_lines(lines, path, single_file=True)
    return lines


# ---- all analyses ---------------------------------------------------------------------------


def _child(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}" if "://" in base else os.path.join(base, name)


def analysis_reports(quotes: DataFrame, listings: DataFrame, trend_years: Sequence[int] = (2016, 2017, 2018)):
    """Every report of the three jobs as ``name -> (lines, single_file)``.

    The daily series (all years) and the ticker-year summary are checkpointed once and shared by all
    reports but the one on whole prices, which chooses its daily series from cut closes.
    """
    years = list(trend_years)
    checkpoint_dir(quotes.sparkSession)
    daily = daily_series(quotes).checkpoint()
    summary = q.ticker_year_summary(daily).checkpoint()
    period = summary.where(F.col("year").between(2008, 2018))
    from_2009 = summary.where(F.col("year") >= 2009)
    trend_summary = summary.where(F.col("year").isin(years))

    def groups(method, complete, min_size):
        cy = {
            "per_ticker": t.company_year_per_ticker,
            "day_weighted": t.company_year_day_weighted,
            "pooled": t.company_year_pooled,
        }[method](trend_summary, listings)
        return t.trend_groups(a.company_trends_of(cy, years, method, complete), min_size)

    complete = a.company_trends_of(t.company_year_per_ticker(trend_summary, listings), years)
    stats = a.ticker_stats_from_daily(daily, 2008, 2018)
    return {
        "ticker_stats": (tsv_lines(stats), False),
        "ticker_stats_top10": (reports.ticker_report_lines(q.top_k(stats, 10)).orderBy("rank"), True),
        "ticker_stats_whole_prices": (
            tsv_lines(a.ticker_stats(quotes, form="diff", rounding=None, truncate_close=True, limit=10)), True
        ),
        "ticker_stats_unrounded": (
            reports.ticker_tuple_lines(a.ticker_stats_from_daily(daily, 2009, None, "diff", None)), True
        ),
        "sector_trend": (tsv_lines(s.sector_trend_per_ticker(period, listings)), False),
        "sector_trend_day_weighted": (tsv_lines(s.sector_trend_day_weighted(period, listings)), False),
        "sector_trend_pooled": (tsv_lines(s.sector_trend_pooled(from_2009, listings)), False),
        "trend_groups": (reports.trend_group_lines(groups("per_ticker", True, 2)), False),
        "trend_groups_day_weighted": (reports.trend_group_lines(groups("day_weighted", False, 2)), False),
        "trend_groups_pooled": (reports.pooled_group_lines(groups("pooled", True, 1)), True),
        "similar_trend_groups": (
            reports.similar_group_lines(t.similar_trend_groups_of(complete, len(years)), years).orderBy("anchor"), False
        ),
    }


def run_all_analyses(quotes: DataFrame, listings: DataFrame, out_dir: str) -> DataFrame:
    """Run the three jobs over inputs read once and write each report to its own folder.

    Reports with a bounded number of rows that are read as one file (the top ten, the
    list-literal outputs) are written as a single file; the others in parallel parts. Returns
    ``report``, ``path`` and ``row_count`` read back from the written folders.
    """
    spark = quotes.sparkSession
    counts = []
    for name, (lines, single_file) in analysis_reports(quotes, listings).items():
        path = _child(out_dir, name)
        write_lines(lines, path, single_file=single_file)
        counts.append(
            spark.read.text(path).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("report"), F.lit(path).alias("path"), "row_count"
            )
        )
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
