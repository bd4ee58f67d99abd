"""Sector reports by the listing of the day, and price quantiles within their stated error."""

from collections import defaultdict
from statistics import mean

import pytest

from tests.conftest import data_dir
from tickerlens.operators import quantiles, sectors
from tickerlens.operators.daily import daily_series
from tickerlens.sources import feed
from tickerlens.sources.tables import read_feed_lines, read_listings, read_quotes


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_as_listed_equals_a_look_at_every_day(spark, folder):
    daily = daily_series(read_quotes(spark, data_dir(folder)), "2008-01-01", "2018-12-31")
    listed = feed.typed_listings(feed.parse_lines(feed.files_with_prefix(read_feed_lines(spark, data_dir(folder)), "listings_")))
    versions = defaultdict(list)
    for r in listed.collect():
        versions[r.ticker].append((r.arrived_at, r.file, r.line_no, r.sector))

    years = defaultdict(lambda: defaultdict(list))
    for r in daily.collect():
        known = [v for v in versions[r.ticker] if (v[0].date() - r.date).days <= 0 or ((v[0].date() - r.date).days == 1 and v[0].time().isoformat() == "00:00:00")]
        sector = max(known)[-1] if known else None
        if sector not in (None, "", "N/A"):
            years[sector, r.date.year][r.ticker].append((r.date, r.close, r.volume))
    expected = {}
    for key, tickers in years.items():
        changes = [round(max(t)[1] / min(t)[1] * 100 - 100) for t in tickers.values() if min(t)[1]]
        expected[key] = (
            round(mean(round(sum(v for *_, v in t) / len(t)) for t in tickers.values())),
            round(mean(changes)) if changes else None,
            round(mean(sum(c for _, c, _ in t) / len(t) for t in tickers.values())),
        )
    found = sectors.sector_trend_as_listed(daily, listed).collect()
    assert {(r.sector, r.year): tuple(r)[2:] for r in found} == expected and len(found) == len(expected) > 20


def test_quantiles_keep_their_error_bound(spark):
    daily = daily_series(read_quotes(spark, data_dir("sf0.1"))).where("date >= '2008-01-01' AND date <= '2018-12-31'")
    listings = read_listings(spark, data_dir("sf0.1"))
    rows = defaultdict(list)
    for r in sectors.with_sector(daily, listings).selectExpr("sector", "year(date) AS year", "close", "volume").collect():
        rows[r.sector, r.year].append((r.close, r.volume))
        rows[r.sector, None].append((r.close, r.volume))
    found = quantiles.price_quantiles(quantiles.price_summaries(daily, listings), 200801, 201812).collect()
    assert {(r.sector, r.year): r.n_rows for r in found} == {k: len(v) for k, v in rows.items()}
    for r in found:
        for place, name in enumerate(("close", "volume")):
            values = [v[place] for v in rows[r.sector, r.year]]
            for level, q in quantiles.LEVELS.items():
                estimate = r[f"{name}_{level}"]
                assert estimate in values
                assert sum(v < estimate for v in values) / len(values) <= q + 0.01
                assert sum(v <= estimate for v in values) / len(values) >= q - 0.01
