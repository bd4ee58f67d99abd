"""A stream of price records watched for tickers that fall silent.

The state is a small table of each ticker's runs of price days (see ``operators.silences``). Every batch
merges its price days into it and publishes all silences anew, so one that lasts is reported at once, and
late records shorten, split or remove what was reported before. Merging a batch again changes nothing,
and each write of the state is staged under the batch's identity, so a stream that was stopped
resumes without lost or doubled reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickerlens.operators.silences import merged_runs, price_days, silences
from tickerlens.sources.storage import read_parquet_if_exists, upsert_partitions

#: The state is kept in so many parts, by ticker; a batch rewrites those that it touches.
PARTS = 16


def merge_price_days(batch: DataFrame, state_path: str, commit_key: str | None = None) -> None:
    """Merge the price days of ``batch`` into the runs at ``state_path``."""

    def merge(stored: DataFrame, new: DataFrame) -> DataFrame:
        return with_part(merged_runs(stored.unionByName(new).drop("part")))

    upsert_partitions(with_part(merged_runs(price_days(batch))), state_path, merge, "part", commit_key)


def with_part(runs: DataFrame) -> DataFrame:
    return runs.withColumn("part", F.pmod(F.hash("ticker"), F.lit(PARTS)))


def read_silences(spark: SparkSession, state_path: str) -> DataFrame:
    """All silences as the records so far tell them."""
    runs = read_parquet_if_exists(spark, state_path)
    return silences(spark.createDataFrame([], "ticker string, first_day date, last_day date") if runs is None else runs.drop("part"))


def start_silence_watch(
    stream: DataFrame, state_path: str, report_path: str, checkpoint_location: str, available_now: bool = True, processing_time: str = "1 minute"
) -> StreamingQuery:
    """Watch a stream of price records and keep the table of silences at ``report_path`` up to date."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_price_days(batch, state_path, f"{checkpoint_location}#{batch_id}")
        read_silences(batch.sparkSession, state_path).write.mode("overwrite").parquet(report_path)

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
