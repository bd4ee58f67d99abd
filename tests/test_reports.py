"""Report lines equal the same rows rendered independently in Python."""

from tickerlens.plans import analyses as a
from tickerlens.plans import reports
from tickerlens.sources.tables import read_listings, read_quotes
from tests.conftest import data_dir


def inputs(spark):
    d = data_dir("sf0.01")
    return read_quotes(spark, d), read_listings(spark, d)


def number(x):
    return "\\N" if x is None else repr(float(x))


def test_ticker_report_lines(spark):
    quotes, _ = inputs(spark)
    top = a.ticker_stats(quotes, limit=10)
    expected = [
        (i + 1, "\t".join([r.ticker, f"{r.variation}%", number(r.min_price), number(r.max_price), number(r.avg_volume)]))
        for i, r in enumerate(top.collect())
    ]
    got = [(r.rank, r.line) for r in reports.ticker_report_lines(top).orderBy("rank").collect()]
    assert got == expected


def test_sector_report_lines(spark):
    quotes, listings = inputs(spark)
    trend = a.sector_trend(quotes, listings)
    expected = {
        (r.sector, r.year): "\t".join(str(v) for v in (r.sector, r.year, r.avg_volume, r.variation, r.avg_close))
        for r in trend.collect()
    }
    got = {(r.sector, r.year): r.line for r in reports.sector_report_lines(trend).collect()}
    assert got == expected


def test_trend_group_lines(spark):
    quotes, listings = inputs(spark)
    groups = a.trend_groups(quotes, listings, [2016, 2017, 2018])
    expected = {
        tuple(r.trend): ",".join(r.companies) + "\t" + ",".join(f"{v}.0" for v in r.trend) for r in groups.collect()
    }
    got = {tuple(r.trend): r.line for r in reports.trend_group_lines(groups).collect()}
    assert got == expected and got


def test_similar_group_lines(spark):
    quotes, listings = inputs(spark)
    years = [2016, 2017, 2018]
    groups = a.similar_trend_groups(quotes, listings, years)
    expected = {
        r.anchor: repr(list(r.companies)) + ":" + ",".join(f"{y}:{float(v)!r}%" for y, v in zip(years, r.trend))
        for r in groups.collect()
    }
    got = {r.anchor: r.line for r in reports.similar_group_lines(groups, years).collect()}
    assert got == expected and got


def test_tuple_lines(spark):
    quotes, _ = inputs(spark)
    stats = a.ticker_stats(quotes, first_year=2009, last_year=None, form="diff", rounding=None)
    expected = {r.ticker: repr([r.ticker, r.variation, r.min_price, r.max_price, r.avg_volume]) for r in stats.collect()}
    got = {r.ticker: r.line for r in reports.ticker_tuple_lines(stats).collect()}
    assert got == expected
