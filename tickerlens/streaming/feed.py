"""Raw feed files read as a stream: parse, validate and append typed price rows.

Each micro-batch of feed lines is parsed with the same expressions as the batch load. Valid price
rows and quarantined lines are written to Parquet folders partitioned by the batch id, replacing
that batch's partition. A batch replayed after a stop therefore rewrites its own partition instead
of appending a second copy, and the stream's checkpoint makes a restart resume after the last
committed batch: no line is lost or doubled.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickerlens.schemas import FEED_LINES
from tickerlens.sources import feed
from tickerlens.sources.storage import read_parquet_if_exists

PRICE_ROW_COLUMNS = ["ticker", "open", "close", "adj_close", "low", "high", "volume", "date", "file", "line_no"]


def _join(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}" if "://" in base else os.path.join(base, name)


def feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of feed lines from the Parquet files at ``source`` (a folder or a glob)."""
    reader = spark.readStream.schema(FEED_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn("batch_id", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def start_feed_ingest(
    stream: DataFrame,
    out_dir: str,
    checkpoint_location: str,
    available_now: bool = True,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Parse the ``quotes_`` files of a feed-line stream into ``<out_dir>/prices`` and
    ``<out_dir>/quarantine``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        parsed = feed.parse_lines(feed.files_with_prefix(batch, "quotes_"))
        _write_batch_partition(feed.typed_prices(parsed), _join(out_dir, "prices"), batch_id)
        _write_batch_partition(feed.quarantine(parsed, include_blank=False), _join(out_dir, "quarantine"), batch_id)
        batch.unpersist()

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    """All price rows ingested so far."""
    df = read_parquet_if_exists(spark, _join(out_dir, "prices"))
    if df is None:
        return spark.createDataFrame([], "ticker string, open double, close double, adj_close double, low double, "
                                         "high double, volume bigint, date date, file string, line_no bigint")
    return df.select(*PRICE_ROW_COLUMNS)
