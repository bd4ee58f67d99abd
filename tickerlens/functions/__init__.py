"""Column expressions used across the analyses."""

from tickerlens.functions.expressions import (
    as_date,
    in_period,
    l1_offsets,
    offsets_column,
    pct_change,
    plain_number,
    py_str_literal,
    py_value_literal,
    round_half_even,
    round_half_up,
    round_value,
    trend_distance,
    year_bounds,
)
