"""Property tests: the feed splitter inverts a CSV writer, and the offset set is the L1 ball."""

import csv
import io
from math import comb

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickerlens.functions import l1_offsets
from tickerlens.sources.feed import split_fields, trim_line

# Field text drawn from letters, digits, commas, quotes, spaces and a few non-ASCII letters.
FIELD = st.text(alphabet=st.sampled_from(list('abcXYZ019 ,."éö-')), min_size=0, max_size=12)
ROW = st.lists(FIELD, min_size=1, max_size=9)


def csv_line(fields, quoting):
    buf = io.StringIO()
    csv.writer(buf, quoting=quoting, lineterminator="").writerow(fields)
    return buf.getvalue()


@settings(max_examples=5, deadline=None, derandomize=True)
@given(st.lists(ROW, min_size=1, max_size=60), st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
def test_split_inverts_csv_writer(spark, rows, quoting):
    lines = []
    for fields in rows:
        line = csv_line(fields, quoting)
        # Lines are trimmed before splitting, so keep only lines without outer blanks.
        if line and line == line.strip(" \t\r"):
            lines.append((line, fields))
    if not lines:
        return
    df = spark.createDataFrame([(i, line) for i, (line, _) in enumerate(lines)], "i int, line string")
    got = {r.i: r.f for r in df.select("i", split_fields(trim_line(F.col("line"))).alias("f")).collect()}
    for i, (_, fields) in enumerate(lines):
        assert got[i] == fields


@given(st.integers(min_value=1, max_value=5), st.integers(min_value=0, max_value=3))
def test_offsets_are_the_l1_ball(dims, radius):
    offsets = l1_offsets(dims, radius)
    assert len(set(offsets)) == len(offsets)
    assert all(sum(abs(v) for v in o) <= radius and len(o) == dims for o in offsets)
    assert len(offsets) == sum(2**k * comb(dims, k) * comb(radius, k) for k in range(min(dims, radius) + 1))


def test_ticker_subset_keeps_whole_tickers_and_nests(spark):
    import datetime as dt

    from tickerlens.operators.profile import ticker_subset
    from tickerlens.schemas import QUOTES

    # Made-up tickers: 5,000 symbols with two records each.
    rows = []
    for i in range(5000):
        for day in (1, 2):
            rows.append((f"T{i:05d}", 1.0, 1.0, 1.0, 1.0, 1.0, 10, dt.date(2016, 1, day), dt.datetime(2016, 1, day, 20)))
    quotes = spark.createDataFrame(rows, QUOTES)
    quarter = {r.ticker for r in ticker_subset(quotes, 25).select("ticker").distinct().collect()}
    half = {r.ticker for r in ticker_subset(quotes, 50).select("ticker").distinct().collect()}
    assert quarter <= half
    assert abs(len(quarter) / 5000 - 0.25) <= 0.03 and abs(len(half) / 5000 - 0.50) <= 0.03
    per_ticker = ticker_subset(quotes, 50).groupBy("ticker").count().collect()
    assert all(r["count"] == 2 for r in per_ticker)
