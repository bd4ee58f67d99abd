"""Every analysis with a reference statement returns what the statement returns."""

import pytest

from tickerlens.plans import queries
from tickerlens.streaming import runs
from tickerlens.plans.reference import reference_sql, reference_sql_names
from tests.compare import assert_same_rows, duckdb_rows
from tests.conftest import data_dir

# Analyses whose row order is part of the result.
ORDERED = {
    "ticker_stats", "ticker_stats_top10", "ticker_stats_whole_prices", "ticker_stats_unrounded",
    "sector_trend", "sector_trend_day_weighted", "sector_trend_pooled", "sector_trend_last_years",
}

# Statements checked against a runner of another name.
RUNNERS = {"current_quotes_streamed": runs.streaming_quote_upsert}

# Estimates and the relative error they may carry.
TOLERANCE = {"approx_profile_distinct_counts": 0.05}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference(spark, name, folder):
    d = data_dir(folder)
    df = RUNNERS.get(name, getattr(queries, name, None))(spark, d)
    cols, expected = duckdb_rows(d, reference_sql(name))
    assert df.columns == cols
    assert_same_rows(df.collect(), expected, ordered=name in ORDERED, rel=TOLERANCE.get(name, 1e-9))
