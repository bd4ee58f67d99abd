"""Schemas of the input tables and of the typed price and company records."""

from pyspark.sql import types as T

# Price records as stored: one row per delivered record, with the time it reached the store.
QUOTES = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("received_at", T.TimestampType()),
])

# The eight columns of a price line in the feed and of the loaded price table.
PRICE_COLUMNS = ["ticker", "open", "close", "adj_close", "low", "high", "volume", "date"]
PRICES = T.StructType([f for f in QUOTES.fields if f.name in PRICE_COLUMNS])

# Company listings: one row per ticker.
LISTING_COLUMNS = ["ticker", "exchange", "name", "sector", "industry"]
LISTINGS = T.StructType([T.StructField(c, T.StringType()) for c in LISTING_COLUMNS])

# Raw feed: one row per text line of a delivered file.
FEED_LINES = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
])

# Header lines of the two feed layouts, exactly as the files write them.
PRICE_HEADER = "ticker,open,close,adj_close,low,high,volume,date"
LISTING_HEADER = "ticker,exchange,name,sector,industry"
