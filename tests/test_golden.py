"""A small hand-made fixture whose answers are worked out by hand for every method.

All tickers, names and prices below are made up for the test. Unused columns hold constants
(open 1, adj_close 1, low 0.1, high 999), so reading them by mistake shows at once.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tickerlens.plans import analyses as a
from tickerlens.sources.tables import read_prices_csv, read_stocks_csv

STOCKS_CSV = """ticker,exchange,name,sector,industry
AAA,NYSE,ALPHA,TECH,SOFTWARE
AAB,NASDAQ,ALPHA,FINANCE,BANKS
BBB,NASDAQ,"BETA, INC.",TECH,HARDWARE
CCC,NYSE,CEDAR,N/A,N/A
DDD,NYSE,DELTA,FINANCE,BANKS
EEE,NYSE,EARLY,ENERGY,OIL
FFF,NYSE,FRESH,ENERGY,OIL
OLD,NYSE,OLDCO,ENERGY,COAL
NOP,NYSE,NOPRICE,TECH,SOFTWARE
"""

PRICES_CSV = """ticker,open,close,adj_close,low,high,volume,date
AAA,1,100,1,0.1,999,100,2016-01-04
AAA,1,120,1,0.1,999,200,2016-06-01
AAA,1,104,1,0.1,999,300,2016-12-30
AAA,1,100,1,0.1,999,100,2017-01-03
AAA,1,105,1,0.1,999,100,2017-12-29
AAA,1,100,1,0.1,999,100,2018-01-02
AAA,1,95,1,0.1,999,150,2018-08-24
AAB,1,50,1,0.1,999,10,2016-02-01
AAB,1,58,1,0.1,999,30,2016-11-30
BBB,1,200,1,0.1,999,1000,2016-01-05
BBB,1,220,1,0.1,999,1000,2016-12-29
BBB,1,200,1,0.1,999,1000,2017-01-04
BBB,1,210,1,0.1,999,1000,2017-12-28
BBB,1,200,1,0.1,999,1000,2018-01-03
BBB,1,190,1,0.1,999,1000,2018-08-23
CCC,1,100,1,0.1,999,50,2016-01-04
CCC,1,111,1,0.1,999,50,2016-12-30
CCC,1,100,1,0.1,999,50,2017-01-03
CCC,1,105,1,0.1,999,50,2017-12-29
CCC,1,100,1,0.1,999,50,2018-01-02
CCC,1,95,1,0.1,999,50,2018-08-24
DDD,1,25,1,0.1,999,40,2016-03-01
DDD,1,28,1,0.1,999,40,2016-12-30
DDD,1,20,1,0.1,999,40,2017-01-03
DDD,1,21,1,0.1,999,40,2017-12-29
DDD,1,20,1,0.1,999,40,2018-01-02
DDD,1,19,1,0.1,999,40,2018-08-24
EEE,1,10,1,0.1,999,5,2016-01-04
EEE,1,12,1,0.1,999,5,2016-12-30
EEE,1,12,1,0.1,999,5,2017-01-03
EEE,1,15,1,0.1,999,5,2017-06-30
FFF,1,40,1,0.1,999,7,2017-07-03
FFF,1,48,1,0.1,999,7,2017-12-29
FFF,1,48,1,0.1,999,7,2018-01-02
FFF,1,60,1,0.1,999,7,2018-08-24
OLD,1,2,1,0.1,999,1,2007-12-31
OLD,1,8,1,0.1,999,2,2008-01-01
OLD,1,9,1,0.1,999,3,2008-12-31
OLD,1,10.5,1,0.1,999,4,2009-06-01
OLD,1,21,1,0.1,999,6,2019-01-01
ORP,1,0.5,1,0.1,999,9,2018-01-02
ORP,1,1.5,1,0.1,999,9,2018-12-31
"""

YEARS = [2016, 2017, 2018]


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("golden")
    (folder / "stocks.csv").write_text(STOCKS_CSV)
    (folder / "prices.csv").write_text(PRICES_CSV)
    prices = read_prices_csv(spark, str(folder / "prices.csv"))
    quotes = prices.withColumn("received_at", F.lit(dt.datetime(2020, 1, 1)))
    stocks = read_stocks_csv(spark, str(folder / "stocks.csv"))
    return quotes, stocks


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_csv_readers_keep_quoted_names(golden):
    _, stocks = golden
    names = {r.ticker: r.name for r in stocks.collect()}
    assert names["BBB"] == "BETA, INC." and len(names) == 9


def test_ticker_stats(golden):
    quotes, _ = golden
    got = rows(a.ticker_stats(quotes), "ticker", "variation", "min_price", "max_price", "avg_volume")
    assert got == [
        ("ORP", 200, 0.5, 1.5, 9.0),
        ("EEE", 50, 10.0, 15.0, 5.0),
        ("FFF", 50, 40.0, 60.0, 7.0),
        ("OLD", 31, 8.0, 10.5, 3.0),
        ("AAB", 16, 50.0, 58.0, 20.0),
        ("AAA", -5, 95.0, 120.0, 150.0),
        ("BBB", -5, 190.0, 220.0, 1000.0),
        ("CCC", -5, 95.0, 111.0, 50.0),
        ("DDD", -24, 19.0, 28.0, 40.0),
    ]
    assert rows(a.ticker_stats(quotes, limit=10), "ticker") == [(r[0],) for r in got]


def test_ticker_stats_variants(golden):
    quotes, _ = golden
    whole = {r.ticker: r for r in a.ticker_stats(quotes, form="diff", rounding=None, truncate_close=True, limit=10).collect()}
    assert (whole["OLD"].variation, whole["OLD"].min_price, whole["OLD"].max_price) == (25.0, 8.0, 10.0)
    assert whole["ORP"].variation is None
    late = {r.ticker: r for r in a.ticker_stats(quotes, first_year=2009, last_year=None, form="diff", rounding=None).collect()}
    assert (late["OLD"].variation, late["OLD"].min_price, late["OLD"].max_price, late["OLD"].avg_volume) == (100.0, 10.5, 21.0, 5.0)


def test_sector_trend_per_ticker(golden):
    quotes, stocks = golden
    got = rows(a.sector_trend(quotes, stocks), "sector", "year", "avg_volume", "variation", "avg_close")
    assert got == [
        ("ENERGY", 2008, 2, 12, 8),
        ("ENERGY", 2009, 4, 0, 10),
        ("ENERGY", 2016, 5, 20, 11),
        ("ENERGY", 2017, 6, 22, 29),
        ("ENERGY", 2018, 7, 25, 54),
        ("FINANCE", 2016, 30, 14, 40),
        ("FINANCE", 2017, 40, 5, 20),
        ("FINANCE", 2018, 40, -5, 20),
        ("TECH", 2016, 600, 7, 159),
        ("TECH", 2017, 550, 5, 154),
        ("TECH", 2018, 562, -5, 146),
    ]


def test_sector_trend_day_weighted_and_pooled(golden):
    quotes, stocks = golden
    dw = {(r.sector, r.year): r for r in a.sector_trend(quotes, stocks, method="day_weighted", keep_unknown=True).collect()}
    pooled = {(r.sector, r.year): r for r in a.sector_trend(quotes, stocks, first_year=2009, last_year=None, method="pooled").collect()}
    assert (dw[("ENERGY", 2008)].avg_volume, dw[("ENERGY", 2008)].variation, dw[("ENERGY", 2008)].avg_close) == (2.5, 13.0, 8.5)
    assert dw[("FINANCE", 2016)].variation == 14.0 and dw[("FINANCE", 2016)].avg_close == 40.25
    assert dw[("N/A", 2016)].variation == 11.0 and dw[("N/A", 2016)].avg_close == 105.5
    assert dw[("TECH", 2016)].avg_volume == 520.0 and dw[("TECH", 2016)].variation == pytest.approx(6.4)
    assert dw[("TECH", 2016)].avg_close == pytest.approx(148.8)
    assert ("ENERGY", 2008) not in pooled
    assert pooled[("FINANCE", 2016)].variation == -44.0
    assert pooled[("N/A", 2016)].variation == pytest.approx(11.0)
    assert pooled[("TECH", 2016)].variation == pytest.approx(4.0)


def test_company_trends_by_method(golden):
    quotes, stocks = golden
    per = {r.company: r.trend for r in a.company_trends(quotes, stocks, YEARS, complete=False).collect()}
    dw = {r.company: r.trend for r in a.company_trends(quotes, stocks, YEARS, method="day_weighted", complete=False).collect()}
    pooled = {r.company: r.trend for r in a.company_trends(quotes, stocks, YEARS, method="pooled", complete=False).collect()}
    assert per["ALPHA"] == [10, 5, -5] and dw["ALPHA"] == [9, 5, -5] and pooled["ALPHA"] == [4.0, 5.0, -5.0]
    assert per["BETA, INC."] == [10, 5, -5] and per["CEDAR"] == [11, 5, -5] and per["DELTA"] == [12, 5, -5]
    assert per["EARLY"] == [20, 25] and per["FRESH"] == [20, 25]


def test_groups(golden):
    quotes, stocks = golden
    exact = rows(a.trend_groups(quotes, stocks, YEARS), "trend", "companies")
    assert exact == [([10, 5, -5], ["ALPHA", "BETA, INC."])]
    similar = sorted(rows(a.similar_trend_groups(quotes, stocks, YEARS), "anchor", "companies"))
    assert similar == [
        ("ALPHA", ["ALPHA", "BETA, INC.", "CEDAR"]),
        ("BETA, INC.", ["BETA, INC.", "CEDAR"]),
        ("CEDAR", ["CEDAR", "DELTA"]),
    ]
    partial = rows(a.trend_groups(quotes, stocks, YEARS, method="day_weighted", complete=False), "companies")
    assert partial == [(["EARLY", "FRESH"],)]
    singles = sorted(r[0] for r in rows(a.trend_groups(quotes, stocks, YEARS, method="pooled", min_size=1), "companies"))
    assert singles == [["ALPHA"], ["BETA, INC."], ["CEDAR"], ["DELTA"]]
    components = {r.company: (r.component, r.size) for r in a.similar_trend_components(quotes, stocks, YEARS).collect()}
    assert components == {c: ("ALPHA", 4) for c in ["ALPHA", "BETA, INC.", "CEDAR", "DELTA"]}
