"""Streaming jobs end in the same state as the batch jobs, across batches and restarts."""

import os
import uuid

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tickerlens.operators import sectors as s
from tickerlens.operators import trends as t
from tickerlens.operators.daily import current_quotes, merge_current, month_key
from tickerlens.plans import analyses as a
from tickerlens.sources import feed
from tickerlens.sources.storage import upsert_partitions
from tickerlens.sources.tables import read_feed_lines, read_listings, read_quotes
from tickerlens.streaming import feed as sfeed
from tickerlens.streaming import quotes as squotes
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def deliveries(df, order_col, n_files, folder):
    """Write ``df`` as ``n_files`` Parquet files in arrival order, one subfolder per delivery."""
    ranked = df.withColumn("_slot", F.ntile(n_files).over(Window.orderBy(order_col)))
    paths = []
    for i in range(1, n_files + 1):
        path = os.path.join(folder, f"delivery_{i:03d}")
        ranked.where(F.col("_slot") == i).drop("_slot").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def move_in(paths, landing):
    """Make prepared deliveries visible to the stream by renaming them into the landing folder."""
    os.makedirs(landing, exist_ok=True)
    for p in paths:
        for name in os.listdir(p):
            if name.endswith(".parquet"):
                os.rename(os.path.join(p, name), os.path.join(landing, f"{os.path.basename(p)}_{name}"))


@pytest.fixture(scope="module")
def odd(spark):
    d = data_dir("odd")
    return read_quotes(spark, d), read_listings(spark, d)


def expected_current(quotes):
    return current_quotes(quotes).drop("n_versions").collect()


def test_upsert_over_batches_and_restart_equals_batch(spark, odd, scratch_dir):
    quotes, _ = odd
    staged = deliveries(quotes, "received_at", 6, os.path.join(scratch_dir, "staged"))
    landing = os.path.join(scratch_dir, "landing")
    current = os.path.join(scratch_dir, "current")
    ckpt = os.path.join(scratch_dir, "checkpoint")

    move_in(staged[:3], landing)
    squotes.start_quote_upsert(squotes.quote_stream(spark, landing, 1), current, ckpt).awaitTermination()
    first = squotes.read_current(spark, current).count()
    assert first > 0

    # Restart with the same checkpoint after more deliveries arrived.
    move_in(staged[3:], landing)
    squotes.start_quote_upsert(squotes.quote_stream(spark, landing, 1), current, ckpt).awaitTermination()
    assert_same_rows(squotes.read_current(spark, current).collect(), expected_current(quotes))

    # A third start finds nothing new and changes nothing.
    squotes.start_quote_upsert(squotes.quote_stream(spark, landing, 1), current, ckpt).awaitTermination()
    assert_same_rows(squotes.read_current(spark, current).collect(), expected_current(quotes))


def test_replayed_batch_changes_nothing(spark, odd, scratch_dir):
    quotes, _ = odd
    current = os.path.join(scratch_dir, "current")
    batch = quotes.where(F.year("date") >= 2015)
    squotes.merge_quote_batch(batch, current)
    before = squotes.read_current(spark, current).collect()
    squotes.merge_quote_batch(batch, current)
    squotes.merge_quote_batch(batch.where(F.year("date") == 2016), current)
    assert_same_rows(squotes.read_current(spark, current).collect(), before)


def test_maintained_analyses_equal_batch(spark, odd, scratch_dir):
    quotes, listings = odd
    staged = deliveries(quotes, "received_at", 5, os.path.join(scratch_dir, "staged"))
    landing = os.path.join(scratch_dir, "landing")
    move_in(staged, landing)
    current, summary = os.path.join(scratch_dir, "current"), os.path.join(scratch_dir, "summary")
    query = squotes.start_quote_upsert(
        squotes.quote_stream(spark, landing, 1), current, os.path.join(scratch_dir, "ckpt"), summary_path=summary
    )
    query.awaitTermination()
    summary_df = spark.read.parquet(summary)

    stats = squotes.ticker_stats_from_summary(summary_df).collect()
    assert_same_rows(stats, a.ticker_stats(quotes).collect())

    trend = s.sector_trend_per_ticker(summary_df.where("year BETWEEN 2008 AND 2018"), listings).collect()
    assert_same_rows(trend, a.sector_trend(quotes, listings).collect(), ordered=True)

    cy = t.company_year_per_ticker(summary_df.where("year BETWEEN 2016 AND 2018"), listings)
    groups = t.trend_groups(t.complete_trends(cy, [2016, 2017, 2018])).collect()
    assert_same_rows(groups, a.trend_groups(quotes, listings, [2016, 2017, 2018]).collect())


def test_feed_ingest_restart_has_no_lost_or_doubled_rows(spark, scratch_dir):
    lines = read_feed_lines(spark, data_dir("odd"))
    staged = deliveries(lines, "arrived_at", 4, os.path.join(scratch_dir, "staged"))
    landing = os.path.join(scratch_dir, "landing")
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    move_in(staged[:2], landing)
    sfeed.start_feed_ingest(sfeed.feed_stream(spark, landing, 1), out, ckpt).awaitTermination()
    move_in(staged[2:], landing)
    sfeed.start_feed_ingest(sfeed.feed_stream(spark, landing, 1), out, ckpt).awaitTermination()
    expected = feed.typed_prices(feed.parse_lines(feed.files_with_prefix(lines, "quotes_"))).collect()
    assert_same_rows(sfeed.read_ingested(spark, out).collect(), expected)


def test_streaming_runner_on_empty_folder(spark, scratch_dir):
    from tickerlens.schemas import LISTINGS, QUOTES
    from tickerlens.streaming import runs

    # An empty delivery: a quotes file with no rows, and no listings.
    spark.createDataFrame([], QUOTES).coalesce(1).write.parquet(os.path.join(scratch_dir, "quotes.parquet"))
    spark.createDataFrame([], LISTINGS).coalesce(1).write.parquet(os.path.join(scratch_dir, "listings.parquet"))
    assert runs.streaming_ticker_stats(spark, scratch_dir).count() == 0
    assert runs.streaming_trend_groups(spark, scratch_dir).count() == 0


def test_late_records_add_files_and_rewrite_none(spark, odd, scratch_dir):
    quotes, _ = odd
    current = os.path.join(scratch_dir, "current")
    late = quotes.where("datediff(received_at, date) > 5")
    squotes.merge_quote_batch(quotes.subtract(late), current)
    files = lambda: {os.path.join(folder, name) for folder, _, names in os.walk(current) for name in names if name.endswith(".parquet")}
    before = files()
    squotes.merge_quote_batch(late, current)
    added = files() - before
    assert before < files()
    assert_same_rows(squotes.read_current(spark, current).collect(), expected_current(quotes))

    # A crash can leave a part of a batch's files. Replaying the batch adds the others' records.
    for name in sorted(added)[::2]:
        os.rename(name, os.path.join(scratch_dir, os.path.basename(name) + uuid.uuid4().hex))
    spark.catalog.refreshByPath(current)
    squotes.merge_quote_batch(late, current)
    assert_same_rows(squotes.read_current(spark, current).collect(), expected_current(quotes))


def test_staged_commit_is_finished_on_replay(spark, odd, scratch_dir):
    quotes, _ = odd
    path = os.path.join(scratch_dir, "by_month")
    rows = lambda condition: current_quotes(quotes.where(condition)).withColumn("month", month_key())
    stored = lambda: spark.read.parquet(path).select(*rows("true").columns)
    upsert_partitions(rows("year(date) < 2010"), path, merge_current, "month", "stream#0")
    upsert_partitions(rows("year(date) >= 2005"), path, merge_current, "month", "stream#1")
    expected = stored().collect()

    # Simulate a crash in the middle of the commit of batch 1: one touched partition is replaced
    # by a partial copy after the staged copy and its marker were written.
    torn = stored().where((F.col("month") == 200806) & (F.dayofmonth("date") < 10))
    torn.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path)
    assert stored().count() < len(expected)

    # Replaying batch 1 finishes the commit from the staged copy.
    upsert_partitions(rows("year(date) >= 2005"), path, merge_current, "month", "stream#1")
    assert_same_rows(stored().collect(), expected)


def test_replayed_feed_batch_rewrites_its_own_partition(spark, scratch_dir):
    lines = read_feed_lines(spark, data_dir("odd"))
    parsed = feed.parse_lines(feed.files_with_prefix(lines, "quotes_"))
    rows = feed.typed_prices(parsed)
    out = os.path.join(scratch_dir, "prices")
    sfeed._write_batch_partition(rows, out, 0)
    sfeed._write_batch_partition(rows.limit(5), out, 1)
    sfeed._write_batch_partition(rows, out, 0)
    stored = spark.read.parquet(out)
    assert stored.where("batch_id = 0").count() == rows.count()
    assert stored.where("batch_id = 1").count() == 5
