"""Companies that jump together, compared with a search through all sets. The days and prices are made up."""

import datetime as dt
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.conftest import data_dir
from tickerlens.operators import jumps as operators
from tickerlens.operators.daily import daily_series
from tickerlens.operators.jumps import half_shared, jump_days, jumping_together
from tickerlens.sources.tables import read_listings, read_quotes

DAY = dt.date(2016, 1, 4)


def all_sets(days, least=10):
    largest = {}
    for size in range(2, len(days) + 1):
        level = 0
        for companies in combinations(sorted(days), size):
            common = frozenset.intersection(*(days[c] for c in companies))
            if len(common) >= least and all(2 * len(common) >= len(days[c]) for c in companies):
                largest[common] = companies  # larger sets come later
                level += 1
        if not level:
            break
    return {(companies, len(common)) for common, companies in largest.items()}


def found(spark, days):
    rows = [(c, [DAY + dt.timedelta(int(d)) for d in sorted(held)]) for c, held in days.items()]
    result = jumping_together(spark.createDataFrame(rows, "company string, days array<date>")).collect()
    assert len({tuple(r.companies) for r in result}) == len(result)
    return {(tuple(r.companies), r.n_days) for r in result}


def test_equals_a_search_through_all_sets(spark):
    rng = np.random.default_rng(3)
    paths = [rng.choice(300, 30, replace=False) for _ in range(3)]
    days = {}
    for i in range(14):
        kept = [d for d in paths[i % 3] if rng.random() < 0.85]
        days[f"C{i:02}"] = frozenset([*map(int, kept), *map(int, rng.choice(300, rng.integers(0, 12))), 301, 302])
    days |= {"Copy": days["C00"], "Étoile": days["C00"], "Rare": frozenset(range(9)), "Alone": frozenset(range(400, 440))}
    expected = all_sets(days)
    assert len(expected) > 20 and max(len(c) for c, _ in expected) > 4
    assert found(spark, days) == expected


def test_many_companies_on_one_path_are_one_set(spark):
    days = {f"C{i:03}": frozenset(range(12)) for i in range(200)} | {"Wide": frozenset(range(24)), "Wider": frozenset(range(25))}
    assert found(spark, days) == {((*sorted(c for c in days if c != "Wider"),), 12), (("Wide", "Wider"), 24)}


@pytest.mark.parametrize("low, high", [(2, 2), (2, 5)])
def test_blocks_give_each_pair_that_shares_half_once(monkeypatch, low, high):
    """Every set has common days with every other; only those that share enough are given."""
    monkeypatch.setattr(operators, "ROWS", 7)
    rng = np.random.default_rng(4)
    sets = [{*map(int, rng.choice(40, rng.integers(10, 36), replace=False)), 99} for _ in range(50)]
    blocks = [low if i % 2 else high for i in range(50)]
    columns = {"profile": [f"P{i}" for i in range(50)], "days": pa.array(map(sorted, sets), pa.list_(pa.int32())), "block": blocks, "low": [low] * 50, "high": [high] * 50}
    pairs = half_shared(pa.table(columns), 12)
    given = [frozenset((a, b)) for a, b in zip(pairs["one"].to_pylist(), pairs["other"].to_pylist())]
    meet = [(i, j) for i in range(50) for j in range(i + 1) if low == high or blocks[i] != blocks[j]]
    expected = {frozenset((f"P{i}", f"P{j}")) for i, j in meet if len(sets[i] & sets[j]) >= max(12, len(sets[i]) / 2, len(sets[j]) / 2)}
    assert len(given) == len(set(given)) and set(given) == expected and 50 < len(expected) < len(meet) - 50


def test_no_companies(spark):
    assert found(spark, {}) == set()


def test_jump_days(spark):
    closes = {"A": [100, 105, 105, 0, 99, 99], "A.B": [10, 10, 10, 10, 10, 9], "B": [1, 1.01, 1, 1, 1, 1]}
    daily = spark.createDataFrame([(t, DAY + dt.timedelta(i), float(c)) for t, row in closes.items() for i, c in enumerate(row)], "ticker string, date date, close double")
    listings = spark.createDataFrame([("A", "One"), ("A.B", "One"), ("B", "Two")], "ticker string, name string")
    assert [(r.company, [(d - DAY).days for d in r.days]) for r in jump_days(daily, listings).collect()] == [("One", [1, 4, 5])]


def test_given_prices(spark):
    folder = data_dir("sf0.01")
    jumps = jump_days(daily_series(read_quotes(spark, folder), "2008-01-01", "2018-12-31"), read_listings(spark, folder)).checkpoint()
    result = {(tuple(r.companies), r.n_days) for r in jumping_together(jumps).collect()}
    assert result and result == all_sets({r.company: frozenset(r.days) for r in jumps.collect()})
