"""Tables, views, upserts and report files behave as jobs that can run again."""

import ast
import os

from pyspark.sql import functions as F

from tickerlens.operators.daily import current_quotes
from tickerlens.plans import jobs, reports
from tickerlens.plans import analyses as a
from tickerlens.sources import catalog
from tickerlens.sources.sinks import write_tsv
from tickerlens.sources.tables import read_feed_lines, read_listings, read_quotes
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def inputs(spark):
    d = data_dir("odd")
    return read_quotes(spark, d), read_listings(spark, d)


def test_reload_twice_gives_same_tables(spark):
    quotes, listings = inputs(spark)
    first = {r.table_name: r.row_count for r in jobs.reload_job_tables(quotes, listings).collect()}
    second = {r.table_name: r.row_count for r in jobs.reload_job_tables(quotes, listings).collect()}
    assert first == second
    assert first["stocks"] == listings.count()
    assert first["prices"] == current_quotes(quotes).count()
    assert spark.table("prices").columns == ["ticker", "open", "close", "adj_close", "low", "high", "volume", "date"]


def test_views_then_drops_are_repeatable(spark):
    quotes, listings = inputs(spark)
    jobs.reload_job_tables(quotes, listings)
    views = {r.view_name: r.row_count for r in jobs.register_stage_views(spark).collect()}
    assert set(views) == {v for j in jobs.JOB_OBJECTS.values() for v in j["views"]}
    assert spark.sql("SELECT count(*) AS n FROM job1_ticker_stats").first().n == views["job1_ticker_stats"]
    first = jobs.drop_job_objects(spark, "job2")
    again = jobs.drop_job_objects(spark, "job2")
    assert all(existed for _, _, existed in first)
    assert not any(existed for _, _, existed in again)
    assert not spark.catalog.tableExists("stocks")


def test_current_quote_upsert_is_idempotent(spark):
    quotes, _ = inputs(spark)
    spark.sql("DROP TABLE IF EXISTS cq_test")
    older = quotes.where(F.col("received_at") < F.lit("2010-01-01"))
    jobs.current_quotes_upsert(older, table="cq_test")
    jobs.current_quotes_upsert(quotes, table="cq_test")
    once = spark.table("cq_test").drop("month").collect()
    jobs.current_quotes_upsert(quotes, table="cq_test")
    jobs.current_quotes_upsert(older, table="cq_test")
    assert_same_rows(spark.table("cq_test").drop("month").collect(), once)
    expected = current_quotes(quotes).collect()
    got = {(r.ticker, r.date): r.close for r in once}
    assert got == {(r.ticker, r.date): r.close for r in expected}


def test_listing_upsert_keeps_latest_arrival(spark):
    lines = read_feed_lines(spark, data_dir("odd"))
    spark.sql("DROP TABLE IF EXISTS stocks_test")
    late = lines.where(F.col("arrived_at") >= F.lit("2015-01-01"))
    jobs.load_listings_feed(late, company_table="stocks_test", quarantine_table="stocks_test_bad")
    full = jobs.load_listings_feed(lines, company_table="stocks_test", quarantine_table="stocks_test_bad")
    jobs.load_listings_feed(late, company_table="stocks_test", quarantine_table="stocks_test_bad")
    stored = spark.table("stocks_test").select(*full.columns).collect()
    assert_same_rows(stored, full.collect())


def test_tsv_and_report_files(spark, scratch_dir):
    quotes, listings = inputs(spark)
    stats = a.ticker_stats(quotes)
    path = os.path.join(scratch_dir, "ticker_stats")
    write_tsv(stats, path)
    lines = [r.value for r in spark.read.text(path).collect()]
    assert len(lines) == stats.count()
    first = stats.first()
    fields = lines[0].split("\t")
    assert fields[0] == first.ticker and float(fields[2]) == first.min_price and float(fields[4]) == first.avg_volume

    single = os.path.join(scratch_dir, "single")
    jobs.export_ticker_stats_single_file(quotes, single)
    parts = [f for f in os.listdir(single) if f.startswith("part-")]
    assert len(parts) == 1

    top = jobs.export_ticker_report(quotes, os.path.join(scratch_dir, "top")).collect()
    assert [r.rank for r in top] == list(range(1, len(top) + 1))
    assert all(r.line.split("\t")[1].endswith("%") for r in top)

    groups = reports.trend_group_lines(a.trend_groups(quotes, listings, [2016, 2017, 2018])).collect()
    for g in groups:
        names, values = g.line.split("\t")
        assert values == ",".join(f"{v}.0" for v in g.trend)


def test_run_all_writes_three_reports(spark, scratch_dir):
    quotes, listings = inputs(spark)
    out = {r.report: r.row_count for r in jobs.run_all_analyses(quotes, listings, scratch_dir).collect()}
    assert out["ticker_stats"] == a.ticker_stats(quotes).count()
    assert out["sector_trend"] == a.sector_trend(quotes, listings).count()
    assert out["trend_groups"] == a.trend_groups(quotes, listings, [2016, 2017, 2018]).count()


def test_run_all_reports_match_the_analyses(spark, scratch_dir):
    quotes, listings = inputs(spark)
    written = {r.report: r for r in jobs.run_all_analyses(quotes, listings, scratch_dir).collect()}
    assert len(written) == 11
    pooled = [r.value for r in spark.read.text(written["trend_groups_pooled"].path).collect()]
    expected = a.trend_groups(quotes, listings, [2016, 2017, 2018], method="pooled", min_size=1).collect()
    assert len(pooled) == len(expected)
    for line in pooled:
        trend, companies = ast.literal_eval(line)
        assert isinstance(trend, tuple) and isinstance(companies, list)
    assert len(os.listdir(written["trend_groups_pooled"].path.replace("file:", ""))) >= 1
    dw = a.trend_groups(quotes, listings, [2016, 2017, 2018], method="day_weighted", complete=False).count()
    assert written["trend_groups_day_weighted"].row_count == dw
    assert written["sector_trend_pooled"].row_count == a.sector_trend(
        quotes, listings, first_year=2009, last_year=None, method="pooled").count()
    assert written["ticker_stats_top10"].row_count == min(10, a.ticker_stats(quotes).count())


def test_staged_table_upsert_finishes_an_interrupted_run(spark):
    quotes, _ = inputs(spark)
    for t in ("cq_staged", "cq_staged__staged", "cq_staged__staged_run"):
        spark.sql(f"DROP TABLE IF EXISTS {t}")
    older = quotes.where(F.col("received_at") < F.lit("2010-01-01"))
    jobs.current_quotes_upsert(older, table="cq_staged", run_id="load-1")
    jobs.current_quotes_upsert(quotes, table="cq_staged", run_id="load-2")
    expected = spark.table("cq_staged").collect()

    # Simulate a crash of run 3 during its final overwrite: its staged copy and marker exist, and
    # one month of the table is left half-written.
    rows = current_quotes(quotes).withColumn("month", (F.year("date") * 100 + F.month("date")).cast("int"))
    rows.select(*spark.table("cq_staged__staged").columns).write.insertInto("cq_staged__staged", overwrite=True)
    spark.createDataFrame([("load-3",)], "run_id string").write.insertInto("cq_staged__staged_run", overwrite=True)
    month = spark.table("cq_staged").groupBy("month").count().orderBy(F.desc("count")).first()["month"]
    torn = spark.table("cq_staged").where((F.col("month") == month) & (F.dayofmonth("date") < 10)).checkpoint()
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    torn.write.insertInto("cq_staged", overwrite=True)
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    assert spark.table("cq_staged").count() < len(expected)

    jobs.current_quotes_upsert(quotes, table="cq_staged", run_id="load-3")
    assert_same_rows(spark.table("cq_staged").collect(), expected)
    assert spark.table("cq_staged__staged_run").count() == 0


def test_loads_of_one_warehouse_leave_each_others_files(spark):
    """A second session has a catalog of its own, or none yet, but the same warehouse."""
    first = catalog.reload_table(spark.range(5), "shared_load")
    spark.sql("DROP TABLE shared_load")  # what a session that doesn't know the table starts from
    second = catalog.reload_table(spark.range(7), "shared_load")
    third = catalog.reload_table(spark.range(3), "shared_load")
    assert not set(first.inputFiles()) & set(second.inputFiles())
    assert (first.count(), second.count(), third.count(), spark.table("shared_load").count()) == (5, 7, 3, 3)
    spark.sql("DROP TABLE shared_load")
