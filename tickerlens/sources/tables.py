"""Reading the input tables.

The stored tables are Parquet; the raw deliveries are comma-separated text. Reads never infer a
schema: the column types are fixed in ``tickerlens.schemas``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlens import schemas


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return os.path.join(data_dir, f"{name}.parquet")


def stream_source(data_dir: str, name: str) -> str:
    """Glob matching table ``name`` and any later deliveries saved beside it (``name*.parquet``),
    for reading the table as a stream of files."""
    return os.path.join(data_dir, f"{name}*.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered price records: ticker, open, close, adj_close, low, high, volume, date, received_at."""
    return read_table(spark, data_dir, "quotes")


def read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company listings: ticker, exchange, name, sector, industry (one row per ticker)."""
    return read_table(spark, data_dir, "listings")


def read_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw feed text: file, line_no, line, arrived_at."""
    return read_table(spark, data_dir, "feed_lines")


def read_all_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw feed text with the files in which the provider sends price records again."""
    return read_feed_lines(spark, data_dir).unionByName(read_table(spark, data_dir, "recap_lines"))


def read_prices_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read comma-separated price files with a header into typed rows.

    Malformed rows are dropped explicitly rather than by the reader's ``DROPMALFORMED`` mode, whose
    outcome changes with column pruning: a row is kept only when it parsed cleanly and its ticker,
    close, volume and date are present.
    """
    schema = T.StructType([*schemas.PRICES.fields, T.StructField("_corrupt", T.StringType())])
    df = (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt")
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )
    ok = (
        F.col("_corrupt").isNull()
        & F.col("ticker").isNotNull()
        & (F.col("ticker") != "ticker")
        & F.col("close").isNotNull()
        & F.col("volume").isNotNull()
        & F.col("date").isNotNull()
    )
    return df.where(ok).select(*schemas.PRICE_COLUMNS)


def read_stocks_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read comma-separated company files with a header, honouring quoted fields.

    A field holding a comma or a quote is enclosed in double quotes and inner quotes are doubled,
    so both the quote and the escape character are ``"``. Repeated header rows are removed.
    """
    df = (
        spark.read.schema(schemas.LISTINGS)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    return df.where(F.col("ticker").isNotNull() & (F.col("ticker") != "ticker"))
