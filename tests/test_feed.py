"""The feed parser agrees with a plain-Python, character-by-character reading of every line."""

import datetime as dt
import re

import pyarrow.parquet as pq
import pytest

from tickerlens.plans import queries
from tickerlens.sources import feed
from tickerlens.sources.tables import read_feed_lines
from tests.compare import assert_same_rows
from tests.conftest import data_dir

PRICE_HEADER = "ticker,open,close,adj_close,low,high,volume,date"
LISTING_HEADER = "ticker,exchange,name,sector,industry"


def py_split(text):
    fields, cur, in_quotes = [], "", False
    for ch in text:
        if ch == '"':
            in_quotes = not in_quotes
            cur += ch
        elif ch == "," and not in_quotes:
            fields.append(cur)
            cur = ""
        else:
            cur += ch
    fields.append(cur)
    return [f[1:-1].replace('""', '"') if len(f) >= 2 and f[0] == '"' and f[-1] == '"' else f for f in fields]


def py_number(s):
    return re.fullmatch(r"[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?", s) is not None


def py_whole(s):
    return re.fullmatch(r"[+-]?[0-9]+", s) is not None and -(2**63) <= int(s) < 2**63


def py_date(s):
    if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s) is None:
        return False
    try:
        dt.date.fromisoformat(s)
        return True
    except ValueError:
        return False


def py_reason(file, fields):
    n = len(fields)
    if file.startswith("quotes_"):
        layout = "price"
    elif file.startswith("listings_"):
        layout = "listing"
    elif file.startswith("combined_"):
        layout = "listing" if n == 5 else "price"
    else:
        return None, None
    if layout == "price":
        if n != 8:
            return layout, "field_count"
        if fields[0] == "":
            return layout, "empty_ticker"
        if not all(py_number(x) for x in fields[1:6]) or not py_whole(fields[6]):
            return layout, "bad_number"
        if not py_date(fields[7]):
            return layout, "bad_date"
        return layout, None
    if n != 5:
        return layout, "field_count"
    if fields[0] == "":
        return layout, "empty_ticker"
    if fields[2] == "":
        return layout, "empty_name"
    return layout, None


def py_parse(path):
    out = []
    for r in pq.read_table(path).to_pylist():
        text = r["line"].strip(" \t\r")
        fields = py_split(text)
        header = text in (PRICE_HEADER, LISTING_HEADER)
        layout, reason = py_reason(r["file"], fields)
        out.append(dict(r, text=text, fields=fields, header=header, layout=layout, reason=reason))
    return out


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def test_fields_match_python(spark, folder):
    expected = [(r["file"], r["line_no"], len(r["fields"]), r["fields"]) for r in py_parse(f"{folder}/feed_lines.parquet") if r["text"]]
    got = feed.line_fields(read_feed_lines(spark, folder)).collect()
    assert_same_rows(got, expected)


def test_quarantine_matches_python(spark, folder):
    expected = []
    for r in py_parse(f"{folder}/feed_lines.parquet"):
        if r["header"] or r["layout"] is None:
            continue
        reason = "blank" if not r["text"] else r["reason"]
        if reason:
            expected.append((r["file"], r["line_no"], r["line"], reason))
    got = feed.quarantine(feed.parse_lines(read_feed_lines(spark, folder))).collect()
    assert_same_rows(got, expected)


def test_typed_prices_match_python(spark, folder):
    expected = []
    for r in py_parse(f"{folder}/feed_lines.parquet"):
        if r["text"] and not r["header"] and r["file"].startswith("quotes_") and r["reason"] is None:
            f = r["fields"]
            expected.append(
                (f[0], *[float(x) for x in f[1:6]], int(f[6]), dt.date.fromisoformat(f[7]), r["file"], r["line_no"])
            )
    parsed = feed.parse_lines(feed.files_with_prefix(read_feed_lines(spark, folder), "quotes_"))
    assert_same_rows(feed.typed_prices(parsed).collect(), expected, rel=0.0)


def test_current_listing_is_latest_arrival(spark, folder):
    best = {}
    for r in py_parse(f"{folder}/feed_lines.parquet"):
        if r["text"] and not r["header"] and r["file"].startswith("listings_") and r["reason"] is None:
            f = r["fields"]
            key = (r["arrived_at"], r["file"], r["line_no"])
            if f[0] not in best or key > best[f[0]][0]:
                best[f[0]] = (key, (*f, r["file"], r["line_no"]))
    expected = [v[1] for v in best.values()]
    parsed = feed.parse_lines(feed.files_with_prefix(read_feed_lines(spark, folder), "listings_"))
    got = feed.current_listings(feed.typed_listings(parsed)).drop("arrived_at").collect()
    assert_same_rows(got, expected)


def test_odd_lines(spark):
    # Made-up feed lines covering quoting, trimming and each rejection reason.
    ts = dt.datetime(2020, 1, 1)
    lines = [
        ("quotes_a.csv", 1, "  ticker,open,close,adj_close,low,high,volume,date\r"),
        ("quotes_a.csv", 2, "AAA,1,2,3,4,5,6,2016-02-29\t "),
        ("quotes_a.csv", 3, "AAA,1,\"1,204.5\",3,4,5,6,2016-02-29"),
        ("quotes_a.csv", 4, "AAA,1,2,3,4,5,6,2016-02-30"),
        ("quotes_a.csv", 5, ",1,2,3,4,5,6,2016-02-01"),
        ("quotes_a.csv", 6, "AAA,1,2"),
        ("quotes_a.csv", 7, " \t\r"),
        ("listings_a.csv", 1, 'BBB,NYSE,"The ""Q"", LTD",N/A,N/A'),
        ("listings_a.csv", 2, "CCC,NYSE,,TECH,SOFT"),
        ("combined_a.csv", 1, "DDD,NASDAQ,Delta,TECH,SOFT"),
        ("combined_a.csv", 2, "DDD,1e2,2.5,3,-4,+5,7,2017-12-31"),
    ]
    df = spark.createDataFrame([(f, n, line, ts) for f, n, line in lines], "file string, line_no bigint, line string, arrived_at timestamp")
    parsed = feed.parse_lines(df)
    reasons = {(r.file, r.line_no): r.reason for r in feed.quarantine(parsed).collect()}
    assert reasons == {
        ("quotes_a.csv", 3): "bad_number",
        ("quotes_a.csv", 4): "bad_date",
        ("quotes_a.csv", 5): "empty_ticker",
        ("quotes_a.csv", 6): "field_count",
        ("quotes_a.csv", 7): "blank",
        ("listings_a.csv", 2): "empty_name",
    }
    names = {r.ticker: r.name for r in feed.typed_listings(parsed).collect()}
    assert names == {"BBB": 'The "Q", LTD', "DDD": "Delta"}
    prices = {(r.file, r.line_no): (r.open, r.low, r.volume) for r in feed.typed_prices(parsed).collect()}
    assert prices == {("quotes_a.csv", 2): (1.0, 4.0, 6), ("combined_a.csv", 2): (100.0, -4.0, 7)}
    routes = {(r.file, r.line_no): r.target for r in feed.route_mixed(df).collect()}
    assert routes == {("combined_a.csv", 1): "listings", ("combined_a.csv", 2): "prices"}


def test_drop_header_lines_keeps_every_other_line(spark, folder):
    expected = [(r["file"], r["line_no"], r["line"]) for r in py_parse(f"{folder}/feed_lines.parquet") if not r["header"]]
    got = feed.drop_header_lines(read_feed_lines(spark, folder)).collect()
    assert_same_rows(got, expected)


def test_mixed_routes_match_python(spark, folder):
    expected = []
    for r in py_parse(f"{folder}/feed_lines.parquet"):
        if r["file"].startswith("combined_") and r["text"] and not r["header"]:
            target = "rejected" if r["reason"] else ("prices" if r["layout"] == "price" else "listings")
            expected.append((r["file"], r["line_no"], len(r["fields"]), target))
    assert_same_rows(feed.route_mixed(read_feed_lines(spark, folder)).collect(), expected)


def all_lines(folder):
    return py_parse(f"{folder}/feed_lines.parquet") + py_parse(f"{folder}/recap_lines.parquet")


def test_file_audit_matches_python(spark, folder):
    kinds = {"quotes": "prices", "listings": "listings", "combined": "mixed"}
    files = {}
    for r in all_lines(folder):
        counts = files.setdefault(r["file"], [0] * 6)
        if not r["text"]:
            at = 1
        elif r["header"]:
            at = 2
        elif r["layout"] is None or r["reason"]:
            at = 5
        else:
            at = 3 if r["layout"] == "price" else 4
        counts[0] += 1
        counts[at] += 1
    expected = [(f, kinds.get(f.split("_")[0], "unknown"), *counts) for f, counts in files.items()]
    assert_same_rows(queries.feed_file_audit(spark, folder).collect(), expected)


def test_closes_that_differ_from_the_store(spark, folder):
    delivered, stored = {}, {}
    for r in all_lines(folder):
        if r["text"] and not r["header"] and r["file"].startswith("quotes_") and r["reason"] is None:
            key, close = (r["fields"][0], dt.date.fromisoformat(r["fields"][7])), float(r["fields"][2])
            delivered[key] = max(delivered.get(key, ()), (r["arrived_at"], close, r["file"], r["line_no"]))
    for r in pq.read_table(f"{folder}/quotes.parquet").to_pylist():
        if r["close"] is not None and r["volume"] is not None:
            key = (r["ticker"], r["date"])
            stored[key] = max(stored.get(key, ()), (r["received_at"], r["close"]))
    expected = [
        (*key, close, stored[key][1], file, line_no)
        for key, (_, close, file, line_no) in delivered.items()
        if key in stored and abs(close - stored[key][1]) > 0.005
    ]
    assert_same_rows(queries.feed_quotes_vs_store(spark, folder).collect(), expected)


def test_listing_versions_match_python(spark, folder):
    arrivals = {}
    for r in py_parse(f"{folder}/feed_lines.parquet"):
        if r["text"] and not r["header"] and r["file"].startswith("listings_") and r["reason"] is None:
            at = arrivals.setdefault(r["fields"][0], {})
            at[r["arrived_at"]] = max(at.get(r["arrived_at"], ()), (r["file"], r["line_no"], r["fields"][1:]))
    expected = []
    for ticker, at in arrivals.items():
        versions = []
        for when in sorted(at):
            if not versions or versions[-1][0] != at[when][2]:
                versions.append((at[when][2], when))
        ends = [when for _, when in versions[1:]] + [None]
        expected += [(ticker, *values, when, end) for (values, when), end in zip(versions, ends)]
    parsed = feed.parse_lines(feed.files_with_prefix(read_feed_lines(spark, folder), "listings_"))
    got = feed.listing_versions(feed.typed_listings(parsed)).collect()
    assert_same_rows(got, expected)
