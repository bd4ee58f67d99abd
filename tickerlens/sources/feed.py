"""Parsing the raw comma-separated feed.

Deliveries arrive as text files, stored one row per line (``file``, ``line_no``, ``line``,
``arrived_at``). Three kinds of file exist, told apart by name: ``quotes_`` files hold price lines
(``ticker,open,close,adj_close,low,high,volume,date``), ``listings_`` files hold listing lines
(``ticker,exchange,name,sector,industry``) and ``combined_`` files hold a price section followed by
a listing section. Every file starts with the header of its layout, and headers may repeat.

Parsing is per line and uses only built-in expressions, so it runs as a narrow, code-generated
projection over any number of files:

1. trim spaces, tabs and carriage returns at both ends;
2. split on commas outside double quotes (an unclosed quote reaches to the end of the line); a quoted
   field loses its quotes and doubled quotes become one;
3. classify: blank, header, or a record validated against its layout, with the first reason it
   fails (``field_count``, ``empty_ticker``, ``empty_name``, ``bad_number``, ``bad_date``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlens.schemas import LISTING_HEADER, PRICE_HEADER

TRIM_PATTERN = r"^[ \t\r]+|[ \t\r]+\z"
# A field after its comma: text outside quotes, and quoted parts; an unclosed quote runs to the end.
# Possessive repetition keeps the work in proportion to the length of the line.
FIELD_PATTERN = r',((?:[^",]++|"[^"]*+(?:"|\z))*+)'
# Optional sign, digits, optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?\z"
WHOLE_PATTERN = r"^[+-]?[0-9]+\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

PRICE_FIELDS = ["ticker", "open", "close", "adj_close", "low", "high", "volume", "date"]
LISTING_FIELDS = ["ticker", "exchange", "name", "sector", "industry"]
REJECT_REASONS = ["blank", "field_count", "empty_ticker", "empty_name", "bad_number", "bad_date"]


def trim_line(line: Column) -> Column:
    """Strip spaces, tabs and carriage returns at both ends."""
    return F.regexp_replace(line, TRIM_PATTERN, "")


def unquote(field: Column) -> Column:
    """Remove the enclosing quotes of a quoted field and undouble its inner quotes."""
    quoted = (F.length(field) >= 2) & field.startswith('"') & field.endswith('"')
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def split_fields(text: Column) -> Column:
    """Quote-aware split of a trimmed line into its field texts (empty fields kept)."""
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_PATTERN), F.lit(1)), unquote)


def _number_ok(field: Column) -> Column:
    return field.rlike(NUMBER_PATTERN) & field.try_cast("double").isNotNull()


def _whole_ok(field: Column) -> Column:
    return field.rlike(WHOLE_PATTERN) & field.try_cast("bigint").isNotNull()


def _date_ok(field: Column) -> Column:
    return field.rlike(DATE_PATTERN) & F.try_to_date(field, "yyyy-MM-dd").isNotNull()


def layout_of(file: Column, n_fields: Column) -> Column:
    """``price`` or ``listing`` by file name; combined files by field count (8, 5, else price)."""
    return (
        F.when(file.startswith("quotes_"), "price")
        .when(file.startswith("listings_"), "listing")
        .when(file.startswith("combined_"), F.when(n_fields == 5, "listing").otherwise("price"))
    )


def price_reject_reason(fields: Column, n_fields: Column) -> Column:
    """First reason a split line is not a valid price record, or null when it is valid."""
    f = [fields.getItem(i) for i in range(8)]
    numbers_ok = _number_ok(f[1])
    for i in range(2, 6):
        numbers_ok = numbers_ok & _number_ok(f[i])
    numbers_ok = numbers_ok & _whole_ok(f[6])
    return (
        F.when(n_fields != 8, "field_count")
        .when(f[0] == "", "empty_ticker")
        .when(~numbers_ok, "bad_number")
        .when(~_date_ok(f[7]), "bad_date")
    )


def listing_reject_reason(fields: Column, n_fields: Column) -> Column:
    """First reason a split line is not a valid listing record, or null when it is valid."""
    return (
        F.when(n_fields != 5, "field_count")
        .when(fields.getItem(0) == "", "empty_ticker")
        .when(fields.getItem(2) == "", "empty_name")
    )


def is_header(text: Column) -> Column:
    """Whether a trimmed line is the header of a layout."""
    return text.isin(PRICE_HEADER, LISTING_HEADER)


def parse_lines(feed_lines: DataFrame) -> DataFrame:
    """Every feed line with its trimmed text, fields, field count, kind and validation.

    Adds ``text``, ``fields``, ``n_fields``, ``is_blank``, ``is_header``, ``layout`` and ``reason``
    (null for a valid record, and for blank and header lines, which are not records).
    """
    # The trimmed text and the split fields are each produced by a one-element generator. Filters
    # on them then stay above the generator instead of being pushed down with the expression
    # inlined, so the quote-aware split runs once per line however many checks read its fields.
    df = feed_lines.select("*", F.explode(F.array(trim_line(F.col("line")))).alias("text"))
    df = df.select("*", F.explode(F.array(split_fields(F.col("text")))).alias("fields"))
    df = df.withColumn("n_fields", F.size("fields").cast("int"))
    df = df.withColumn("is_blank", F.col("text") == "")
    df = df.withColumn("is_header", is_header(F.col("text")))
    df = df.withColumn("layout", layout_of(F.col("file"), F.col("n_fields")))
    reason = F.when(F.col("layout") == "price", price_reject_reason(F.col("fields"), F.col("n_fields"))).when(
        F.col("layout") == "listing", listing_reject_reason(F.col("fields"), F.col("n_fields"))
    )
    return df.withColumn("reason", F.when(F.col("is_blank") | F.col("is_header"), None).otherwise(reason))


def records(parsed: DataFrame) -> DataFrame:
    """Lines that are neither blank nor headers."""
    return parsed.where(~F.col("is_blank") & ~F.col("is_header"))


def typed_prices(parsed: DataFrame, origin: Sequence[str] = ("file", "line_no")) -> DataFrame:
    """Valid price records as typed rows, with the columns ``origin`` of their lines."""
    valid = records(parsed).where((F.col("layout") == "price") & F.col("reason").isNull())
    f = F.col("fields")
    return valid.select(
        f.getItem(0).alias("ticker"),
        *[f.getItem(i).try_cast("double").alias(PRICE_FIELDS[i]) for i in range(1, 6)],
        f.getItem(6).try_cast("bigint").alias("volume"),
        F.try_to_date(f.getItem(7), "yyyy-MM-dd").alias("date"),
        *origin,
    )


def typed_listings(parsed: DataFrame) -> DataFrame:
    """Valid listing records as text fields, with ``file``, ``line_no`` and ``arrived_at``."""
    valid = records(parsed).where((F.col("layout") == "listing") & F.col("reason").isNull())
    f = F.col("fields")
    return valid.select(
        *[f.getItem(i).alias(LISTING_FIELDS[i]) for i in range(5)],
        "file",
        "line_no",
        "arrived_at",
    )


def current_listings(listings: DataFrame) -> DataFrame:
    """One row per ticker: the record that arrived last, ties to the larger file name, then the
    larger line number. A maximum over that order, so repeated loads give the same table."""
    order = ["arrived_at", "file", "line_no", *LISTING_FIELDS[1:]]
    w = listings.groupBy("ticker").agg(F.max(F.struct(*order)).alias("_w"))
    return w.select("ticker", *[F.col(f"_w.{c}").alias(c) for c in [*LISTING_FIELDS[1:], "file", "line_no", "arrived_at"]])


def quarantine(parsed: DataFrame, include_blank: bool = True) -> DataFrame:
    """Lines that are not headers and not valid records for their layout, with the first reason.

    Blank lines get the reason ``blank``; ``include_blank=False`` leaves them out.
    """
    bad = parsed.where(~F.col("is_header") & F.col("layout").isNotNull())
    bad = bad.withColumn("reason", F.when(F.col("is_blank"), F.lit("blank")).otherwise(F.col("reason")))
    bad = bad.where(F.col("reason").isNotNull())
    if not include_blank:
        bad = bad.where(~F.col("is_blank"))
    return bad.select("file", "line_no", "line", "reason")


def files_with_prefix(feed_lines: DataFrame, prefix: str) -> DataFrame:
    return feed_lines.where(F.col("file").startswith(prefix))


def drop_header_lines(feed_lines: DataFrame) -> DataFrame:
    """Every line except headers, unchanged."""
    return feed_lines.where(~is_header(trim_line(F.col("line")))).select("file", "line_no", "line")


def line_fields(feed_lines: DataFrame) -> DataFrame:
    """Every line that is not blank after trimming, headers included, split into fields."""
    parsed = parse_lines(feed_lines)
    return parsed.where(~F.col("is_blank")).select("file", "line_no", "n_fields", "fields")


def route_mixed(feed_lines: DataFrame) -> DataFrame:
    """Records of combined files with their field count and target: ``prices``, ``listings`` or
    ``rejected``."""
    parsed = records(parse_lines(files_with_prefix(feed_lines, "combined_")))
    target = (
        F.when(F.col("reason").isNotNull(), "rejected")
        .when(F.col("layout") == "price", "prices")
        .otherwise("listings")
    )
    return parsed.select("file", "line_no", "n_fields", target.alias("target"))


def file_audit(feed_lines: DataFrame) -> DataFrame:
    """What became of every line of every file; files of an unknown kind have only rejected records."""
    name = F.col("file")
    layout = F.when(name.startswith("quotes_"), "prices").when(name.startswith("listings_"), "listings").when(name.startswith("combined_"), "mixed").otherwise("unknown")
    record = ~F.col("is_blank") & ~F.col("is_header")
    valid = record & F.col("layout").isNotNull() & F.col("reason").isNull()
    return parse_lines(feed_lines).groupBy("file", layout.alias("layout_of_file")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if("is_blank").alias("n_blank"),
        F.count_if("is_header").alias("n_headers"),
        F.count_if(valid & (F.col("layout") == "price")).alias("n_prices"),
        F.count_if(valid & (F.col("layout") == "listing")).alias("n_listings"),
        F.count_if(record & ~valid).alias("n_rejected"),
    ).withColumnRenamed("layout_of_file", "layout")


def listing_versions(listings: DataFrame) -> DataFrame:
    """Every version of a ticker's listing with the time it was valid; null ``valid_to`` for the last.

    ``listings`` holds typed listing records. Of records that arrived at once, the one with the larger
    file name, then line number, counts. Repeats without a change extend a version.
    """
    order = F.struct("file", "line_no", *LISTING_FIELDS[1:])
    arrivals = listings.groupBy("ticker", "arrived_at").agg(F.max(order).alias("record"))
    values = F.struct(*[F.col(f"record.{c}").alias(c) for c in LISTING_FIELDS[1:]]).alias("listing")
    by_arrival = Window.partitionBy("ticker").orderBy("arrived_at")
    changes = arrivals.select("ticker", "arrived_at", values).withColumn("before", F.lag("listing").over(by_arrival))
    versions = changes.where(~F.col("listing").eqNullSafe(F.col("before")))
    return versions.select(
        "ticker", "listing.*", F.col("arrived_at").alias("valid_from"), F.lead("arrived_at").over(by_arrival).alias("valid_to")
    )
