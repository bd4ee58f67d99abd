"""Physical plans: pruned and filtered scans, no Python evaluation, no nested-loop joins."""

import pytest

from tickerlens.plans import queries
from tickerlens.sources import feed
from tickerlens.sources.tables import read_feed_lines
from tests.conftest import data_dir


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def analyses_themselves(monkeypatch):
    """Reports store their result and read it back. Here the plan that computes it counts."""
    monkeypatch.setattr(queries, "_reported", lambda result, *args, **options: result)


def test_ticker_stats_scan_is_pruned_and_filtered(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = plan_text(queries.ticker_stats(spark, data_dir("sf0.001")))
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "ReadSchema: struct<ticker:string,close:double,volume:bigint,date:date,received_at:timestamp>" in plan
    assert "GreaterThanOrEqual(date,2008-01-01)" in plan and "LessThanOrEqual(date,2018-12-31)" in plan


def test_top_ten_is_a_top_k(spark):
    assert "TakeOrderedAndProject" in plan_text(queries.ticker_stats_top10(spark, data_dir("sf0.001")))


# Analyses and the feed load: every one of them is planned without Python and without nested loops.
READ_ONLY = [
    "ticker_stats", "ticker_stats_top10", "ticker_stats_whole_prices", "ticker_stats_unrounded",
    "ticker_period_variation", "ticker_first_last_close", "ticker_date_bounds", "period_endpoint_rows",
    "ticker_year_summary", "top_movers_by_sector", "top_movers_by_exchange", "sector_trend", "sector_trend_day_weighted",
    "sector_trend_pooled", "sector_trend_yearly_volume", "sector_trend_method_comparison",
    "daily_rows_with_year_variation", "company_year_variation", "company_year_variation_day_weighted",
    "company_year_variation_pooled", "company_trend", "company_trend_pivot", "trend_groups",
    "trend_groups_day_weighted", "trend_groups_pooled", "similar_trend_pairs", "similar_trend_pairs_tolerance",
    "similar_trend_groups", "similar_trend_components", "profile_quotes", "duplicate_quote_keys",
    "multi_ticker_companies", "multi_sector_companies", "approx_profile_distinct_counts",
    "ticker_subset_by_percent", "quotes_in_period", "late_arrival_profile", "ticker_gaps",
    "trend_groups_last_three_years",
    "drop_header_lines", "feed_line_fields",
]


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_python_and_no_nested_loops(spark, name):
    check_plan(getattr(queries, name)(spark, data_dir("sf0.001")))


def test_feed_parsing_has_no_python_and_no_nested_loops(spark):
    parsed = feed.parse_lines(read_feed_lines(spark, data_dir("sf0.001")))
    check_plan(feed.typed_prices(parsed))
    check_plan(feed.quarantine(parsed))


def check_plan(df):
    plan = plan_text(df)
    assert "FileScan parquet" in plan or "Scan ExistingRDD" in plan
    for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in plan


def test_upsert_reads_only_touched_partitions(spark, scratch_dir):
    import os

    from pyspark.sql import functions as F

    from tickerlens.sources.storage import partition_values
    from tickerlens.sources.tables import read_quotes

    quotes = read_quotes(spark, data_dir("sf0.001")).withColumn("year", F.year("date"))
    path = os.path.join(scratch_dir, "t")
    quotes.write.partitionBy("year").parquet(path)
    batch = quotes.where("year IN (2016, 2017)")
    read = spark.read.parquet(path).where(F.col("year").isin(partition_values(batch, "year")))
    assert "IN (2016,2017)" in plan_text(read)
