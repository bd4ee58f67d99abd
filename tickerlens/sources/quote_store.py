"""A store of current price records that takes changes in and tidies up later.

The store is a Parquet dataset with a partition per month. Merging a delivery adds those of its records
that replace what the store has, as new files; nothing is rewritten, however old the month of a late
record. Readers choose the current record of every (ticker, date). Once a month has many files,
``compact`` writes its current records anew.

A record is current if it was received last; ties go to the larger close, then the larger volume, then
the source that sorts last, then the other prices. The order is total, so the store ends up the same
whatever the order of deliveries, and merging one again adds nothing.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.operators.daily import month_key
from tickerlens.sources.storage import overwrite_partitions, partition_values, read_parquet_if_exists, sibling

COLUMNS = ["ticker", "open", "close", "adj_close", "low", "high", "volume", "date", "received_at", "source"]
SCHEMA = "ticker string, open double, close double, adj_close double, low double, high double, volume bigint, date date, received_at timestamp, source string"
ORDER = ["received_at", "close", "volume", "source", "open", "adj_close", "low", "high"]
#: A month with more files than this is written anew by ``compact``.
MOST_FILES = 16


def _record(stored: bool) -> Column:
    """The winner among the records that are, or aren't, in the store."""
    return F.max(F.when(F.col("stored") == stored, F.struct(*ORDER)))


def _unpacked(winners: DataFrame) -> DataFrame:
    return winners.select(*[F.col(c) if c in ("ticker", "date") else F.col(f"record.{c}").alias(c) for c in COLUMNS])


def current_records(records: DataFrame) -> DataFrame:
    """The current record of every (ticker, date) among ``records``."""
    return _unpacked(records.groupBy("ticker", "date").agg(F.max(F.struct(*ORDER)).alias("record")))


def read_store(spark: SparkSession, path: str, years: Sequence[int] | None = None) -> DataFrame:
    """The current record of every (ticker, date) in the store, or of those in ``years``."""
    finish_compaction(spark, path)
    files = read_parquet_if_exists(spark, path)
    if files is None:
        return spark.createDataFrame([], SCHEMA)
    return current_records(files if years is None else files.where(F.floor(F.col("month") / 100).isin(list(years))))


def merge_records(records: DataFrame, path: str) -> None:
    """Add those of ``records`` (COLUMNS) to the store that replace its current ones or are new to it.

    The months that they touch are read, not rewritten. If the job is cut off, running it again adds
    what is missing.
    """
    spark = records.sparkSession
    finish_compaction(spark, path)
    incoming = records.select(*COLUMNS, month_key().alias("month"))
    stored = read_parquet_if_exists(spark, path)
    both = incoming.withColumn("stored", F.lit(False))
    if stored is not None:
        touched = stored.where(F.col("month").isin(partition_values(incoming, "month")))
        both = both.unionByName(touched.select(*incoming.columns).withColumn("stored", F.lit(True)))
    winners = both.groupBy("ticker", "date").agg(_record(True).alias("before"), _record(False).alias("record"))
    changes = _unpacked(winners.where("record IS NOT NULL AND (before IS NULL OR record > before)"))
    changes.withColumn("month", month_key()).hint("rebalance", "month").write.mode("append").partitionBy("month").parquet(path)


def compact(spark: SparkSession, path: str, most_files: int = MOST_FILES) -> list[int]:
    """Write the current records of months with more than ``most_files`` files anew; returns these months.

    They are first written beside the store. A note of that lets ``finish_compaction`` replace the
    months later if the job is cut off while it does so.
    """
    finish_compaction(spark, path)
    files = read_parquet_if_exists(spark, path)
    if files is None:
        return []
    counts = Counter(int(file.rsplit("month=", 1)[1].split("/")[0]) for file in files.inputFiles())
    months = sorted(month for month, count in counts.items() if count > most_files)
    if months:
        tidy = current_records(files.where(F.col("month").isin(months))).withColumn("month", month_key())
        tidy.write.mode("overwrite").parquet(sibling(path, "_compacted"))
        spark.createDataFrame([(m,) for m in months], "month int").write.mode("overwrite").parquet(sibling(path, "_pending"))
        finish_compaction(spark, path)
    return months


def finish_compaction(spark: SparkSession, path: str) -> None:
    """Replace months that were written anew but have not, or not entirely, replaced the old ones."""
    pending = read_parquet_if_exists(spark, sibling(path, "_pending"))
    if pending is not None and not pending.isEmpty():
        overwrite_partitions(spark.read.parquet(sibling(path, "_compacted")), path, "month")
        spark.createDataFrame([], "month int").write.mode("overwrite").parquet(sibling(path, "_pending"))
