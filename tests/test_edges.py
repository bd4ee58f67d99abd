"""Edge cases of the daily series, the rounding rules and the similarity joins.

Every ticker, company and price here is made up for the test.
"""

import datetime as dt
import itertools
import random

from pyspark.sql import functions as F

from tickerlens.functions import l1_offsets, pct_change, plain_number, py_str_literal, round_value
from tickerlens.operators import trends as t
from tickerlens.operators.daily import current_quotes, daily_series
from tickerlens.operators.profile import preview
from tickerlens.plans import analyses as a
from tickerlens.schemas import LISTINGS, QUOTES

D = dt.date
TS = dt.datetime


def quotes_df(spark, rows):
    full = [(tk, 1.0, close, 1.0, 0.5, 2.0, vol, day, ts) for tk, close, vol, day, ts in rows]
    return spark.createDataFrame(full, QUOTES)


def test_latest_delivery_wins_then_close_then_volume(spark):
    rows = [
        ("A", 10.0, 5, D(2016, 1, 4), TS(2016, 1, 4, 18)),
        ("A", 11.0, 5, D(2016, 1, 4), TS(2016, 1, 5, 1)),  # later delivery wins
        ("A", 12.0, 5, D(2016, 1, 5), TS(2016, 1, 6, 1)),
        ("A", 13.0, 1, D(2016, 1, 5), TS(2016, 1, 6, 1)),  # same time: larger close wins
        ("A", 14.0, 1, D(2016, 1, 6), TS(2016, 1, 7, 1)),
        ("A", 14.0, 9, D(2016, 1, 6), TS(2016, 1, 7, 1)),  # same time and close: larger volume
        ("A", None, 9, D(2016, 1, 7), TS(2016, 1, 9, 1)),  # no close: ignored
        ("A", 15.0, 2, D(2016, 1, 7), TS(2016, 1, 8, 1)),
        ("A", 15.0, 2, D(2016, 1, 7), TS(2016, 1, 8, 1)),  # exact repeat
    ]
    daily = {r.date: (r.close, r.volume) for r in daily_series(quotes_df(spark, rows)).collect()}
    assert daily == {
        D(2016, 1, 4): (11.0, 5),
        D(2016, 1, 5): (13.0, 1),
        D(2016, 1, 6): (14.0, 9),
        D(2016, 1, 7): (15.0, 2),
    }
    versions = {r.date: r.n_versions for r in current_quotes(quotes_df(spark, rows)).collect()}
    assert versions[D(2016, 1, 7)] == 2 and versions[D(2016, 1, 4)] == 2


def test_zero_first_close_gives_null_change_sorted_last(spark):
    rows = [
        ("Z", 0.0, 1, D(2010, 1, 4), TS(2010, 1, 5)),
        ("Z", 5.0, 1, D(2010, 6, 1), TS(2010, 6, 2)),
        ("B", 10.0, 1, D(2010, 1, 4), TS(2010, 1, 5)),
        ("B", 9.0, 1, D(2010, 6, 1), TS(2010, 6, 2)),
    ]
    got = [(r.ticker, r.variation) for r in a.ticker_stats(quotes_df(spark, rows)).collect()]
    assert got == [("B", -10), ("Z", None)]


def test_rounding_forms_and_modes(spark):
    df = spark.createDataFrame([(40.0, 49.0), (8.0, 9.0)], "f double, l double")
    r = df.select(
        round_value(pct_change("f", "l", "ratio"), "half_even").alias("ratio"),
        round_value(pct_change("f", "l", "diff"), "half_even").alias("diff"),
        round_value(pct_change("f", "l", "diff"), "half_up").alias("up"),
    ).collect()
    assert (r[0].ratio, r[0].diff, r[0].up) == (23, 22, 23)
    assert (r[1].ratio, r[1].diff, r[1].up) == (12, 12, 13)
    z = spark.createDataFrame([(-0.3,), (0.3,), (-0.5,), (2.5,)], "x double")
    assert [v[0] for v in z.select(round_value("x", "half_even")).collect()] == [0, 0, 0, 2]


def test_empty_input_keeps_schema(spark):
    quotes = spark.createDataFrame([], QUOTES)
    listings = spark.createDataFrame([], LISTINGS)
    assert a.ticker_stats(quotes).columns == ["ticker", "variation", "min_price", "max_price", "avg_volume"]
    assert a.ticker_stats(quotes).count() == 0
    assert a.sector_trend(quotes, listings).count() == 0
    assert a.trend_groups(quotes, listings, [2016, 2017, 2018]).columns == ["trend", "companies"]
    assert a.trend_groups(quotes, listings, [2016, 2017, 2018]).count() == 0


def test_repartitioned_input_gives_same_results(spark):
    from tests.conftest import data_dir
    from tickerlens.sources.tables import read_listings, read_quotes

    q, l = read_quotes(spark, data_dir("odd")), read_listings(spark, data_dir("odd"))
    shuffled = q.repartition(13, F.rand(seed=3))
    assert a.ticker_stats(q).collect() == a.ticker_stats(shuffled).collect()
    assert sorted(a.trend_groups(q, l, [2016, 2017, 2018]).collect()) == sorted(
        a.trend_groups(shuffled, l, [2016, 2017, 2018]).collect()
    )


def random_trends(n, dims, spread, seed):
    rng = random.Random(seed)
    return [(f"c{i:03d}", [rng.randint(-spread, spread) for _ in range(dims)]) for i in range(n)]


def brute_pairs(trends, tol):
    out = set()
    for (ca, ta), (cb, tb) in itertools.combinations(sorted(trends), 2):
        d = sum(abs(x - y) for x, y in zip(ta, tb))
        if d <= tol:
            out.add((ca, cb, d))
    return out


def test_offsets_count_matches_l1_ball():
    assert len(l1_offsets(3, 1)) == 7
    assert len(l1_offsets(6, 3)) == 377


def test_similarity_join_equals_all_pairs(spark):
    for dims, tol, spread in [(3, 1, 2), (4, 2, 2), (2, 3, 4), (5, 4, 2)]:
        data = random_trends(60, dims, spread, seed=dims * 10 + tol)
        df = spark.createDataFrame(data, "company string, trend array<bigint>")
        got = {tuple(r) for r in t.similar_trend_pairs_of(df, dims, tol).collect()}
        assert got == brute_pairs(data, tol)


def brute_components(trends, tol):
    parent = {c: c for c, _ in trends}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for ca, cb, _ in brute_pairs(trends, tol):
        ra, rb = find(ca), find(cb)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for c, _ in trends:
        groups.setdefault(find(c), []).append(c)
    return {c: (min(g), len(g)) for g in groups.values() if len(g) > 1 for c in g}


def test_components_equal_union_find(spark):
    # A chain of trends one step apart whose company names are in scrambled order, so the least
    # name sits mid-chain and labels must travel far, plus random trends.
    order = list(range(120))
    random.Random(7).shuffle(order)
    chain = [(f"k{order[i]:03d}", [i, 0, 0]) for i in range(120)]
    data = chain + random_trends(50, 3, 3, seed=5)
    df = spark.createDataFrame(data, "company string, trend array<bigint>")
    got = {r.company: (r.component, r.size) for r in t.similar_trend_components_of(df, 3, 1).collect()}
    assert got == brute_components(data, 1)


def test_plain_number_and_python_literals(spark):
    values = [17800.0, 1e7, 1.1e-5, 9.97999954223633, 123456789.123, -0.5, 1e21, -1.25e-7, 1.2345678e7, 5e-324]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(plain_number("x")).collect()]
    assert got == ["17800.0", "10000000.0", "0.000011", "9.97999954223633", "123456789.123", "-0.5",
                   "1000000000000000000000.0", "-0.000000125", "12345678.0", "0." + "0" * 323 + "49"]
    assert all(float(g) == v for g, v in zip(got, values))
    names = ["ALPHA", "O'Neil Corp", 'The "Q" Fund', "Mix 'a' \"b\"", "back\\slash", "Zürich AG"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    assert [r[0] for r in df.select(py_str_literal("n")).collect()] == [repr(n) for n in names]


def test_clusters_assign_nearest_centre(spark):
    from tickerlens.operators.clusters import trend_clusters_of

    data = random_trends(80, 3, 30, seed=11) + [("dup_a", [5, 5, 5]), ("dup_b", [5, 5, 5])]
    df = spark.createDataFrame(data, "company string, trend array<bigint>")
    out = trend_clusters_of(df, k=4).collect()
    assert len(out) == len(data)
    by_company = {r.company: r for r in out}
    assert by_company["dup_a"].cluster == by_company["dup_b"].cluster
    # Each company's distance is the least distance to any centre (centres recovered as means).
    members = {}
    for r in out:
        members.setdefault(r.cluster, []).append(r.trend)
    centres = {c: [sum(v[i] for v in vs) / len(vs) for i in range(3)] for c, vs in members.items()}
    for r in out:
        dists = {c: sum((x - y) ** 2 for x, y in zip(r.trend, ctr)) ** 0.5 for c, ctr in centres.items()}
        assert abs(r.distance - dists[r.cluster]) < 1e-6
        assert dists[r.cluster] <= min(dists.values()) + 1e-6
    empty = spark.createDataFrame([], "company string, trend array<bigint>")
    assert trend_clusters_of(empty).count() == 0


def test_components_of_a_scrambled_path(spark):
    from tickerlens.operators.graph import connected_components

    rng = random.Random(3)
    labels = [f"n{i:04d}" for i in range(400)]
    rng.shuffle(labels)
    edges = spark.createDataFrame([(labels[i], labels[i + 1]) for i in range(399)], "src string, dst string")
    nodes = spark.createDataFrame([(x,) for x in labels + ["alone"]], "node string")
    got = {r.node: r.component for r in connected_components(nodes, edges).collect()}
    assert got.pop("alone") == "alone"
    assert set(got.values()) == {"n0000"} and len(got) == 400


def test_last_years_ignore_records_dated_after_arrival(spark):
    # Made-up records: one carries a placeholder trading day far in the future.
    rows = [
        ("A", 10.0, 1, D(2018, 5, 2), TS(2018, 5, 3, 1)),
        ("A", 11.0, 1, D(2019, 3, 1), TS(2019, 3, 1, 15)),
        ("A", 12.0, 1, D(2099, 12, 31), TS(2019, 3, 2, 1)),
    ]
    assert a.last_years(quotes_df(spark, rows)) == [2017, 2018, 2019]


def test_pooled_ties_take_smallest_then_largest_ticker(spark):
    # Made-up sector with two tickers sharing the first and the last trading day of 2016.
    rows = [
        ("AAA", 10.0, 1, D(2016, 1, 4), TS(2016, 1, 5)),
        ("BBB", 20.0, 1, D(2016, 1, 4), TS(2016, 1, 5)),
        ("AAA", 30.0, 1, D(2016, 12, 30), TS(2016, 12, 31)),
        ("BBB", 15.0, 1, D(2016, 12, 30), TS(2016, 12, 31)),
    ]
    listings = spark.createDataFrame(
        [("AAA", "NYSE", "A Co", "TECH", "x"), ("BBB", "NYSE", "B Co", "TECH", "x")], LISTINGS
    )
    out = a.sector_trend(quotes_df(spark, rows), listings, 2016, 2016, method="pooled").collect()
    # First close from AAA (the smaller ticker), last close from BBB (the larger one).
    assert [(r.sector, r.year, r.variation) for r in out] == [("TECH", 2016, 50.0)]


def test_whole_prices_are_cut_before_the_daily_series_is_chosen(spark):
    """Closes 10.9 and 10.2 tie as whole prices, so the record with the larger volume counts."""
    rows = [("A", 10.9, 1, D(2016, 1, 4), TS(2016, 1, 5)), ("A", 10.2, 5, D(2016, 1, 4), TS(2016, 1, 5))]
    got = a.ticker_stats(quotes_df(spark, rows), form="diff", rounding=None, truncate_close=True, limit=10).collect()
    assert [tuple(r) for r in got] == [("A", 0.0, 10.0, 10.0, 5.0)]
    assert a.ticker_stats(quotes_df(spark, rows)).first()["avg_volume"] == 1.0


def test_preview_returns_given_records(spark):
    rows = [("A", float(i), i, D(2016, 1, 4), TS(2016, 1, 5)) for i in range(1, 13)] + [("B", None, None, D(2016, 1, 4), TS(2016, 1, 5))] * 2
    given = [tuple(r) for r in quotes_df(spark, rows).collect()]
    shown = [tuple(r) for r in preview(quotes_df(spark, rows)).collect()]
    assert len(shown) == 10 and all(shown.count(r) <= given.count(r) for r in shown)
    few = [tuple(r) for r in preview(quotes_df(spark, rows[-3:])).collect()]
    assert sorted(few, key=str) == sorted(given[-3:], key=str)
    assert preview(quotes_df(spark, [])).columns == QUOTES.names
