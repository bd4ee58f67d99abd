"""Column expressions shared by the analyses.

Everything here returns a ``Column`` built from Spark's built-in functions, so it is evaluated in
the JVM inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

import datetime as _dt
import itertools
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date(value: str | _dt.date | None) -> _dt.date | None:
    """Parse an ISO ``yyyy-MM-dd`` text (or pass a date through)."""
    if value is None or isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(value)


def year_bounds(first_year: int | None, last_year: int | None):
    """Turn an inclusive range of years into an inclusive range of dates.

    Filtering on date literals, not on ``year(date)``, lets the predicate reach the Parquet scan.
    """
    start = _dt.date(first_year, 1, 1) if first_year is not None else None
    end = _dt.date(last_year, 12, 31) if last_year is not None else None
    return start, end


def in_period(date_col: ColumnOrName, start=None, end=None) -> Column:
    """True where the date lies between ``start`` and ``end``, both included; either may be open."""
    c = _col(date_col)
    cond = F.lit(True)
    if start is not None:
        cond = cond & (c >= F.lit(as_date(start)))
    if end is not None:
        cond = cond & (c <= F.lit(as_date(end)))
    return cond


def pct_change(first: ColumnOrName, last: ColumnOrName, form: str = "ratio") -> Column:
    """Percent change from ``first`` to ``last`` in double precision; null when ``first`` is 0.

    ``ratio`` evaluates ``(last / first) * 100 - 100`` and ``diff`` evaluates
    ``((last - first) / first) * 100``. The two can differ in the last bits, which matters when the
    result is later rounded, so each analysis names the form it uses.
    """
    first, last = _col(first), _col(last)
    if form == "ratio":
        value = F.try_divide(last, first) * 100 - 100
    elif form == "diff":
        value = F.try_divide(last - first, first) * 100
    else:
        raise ValueError(f"unknown percent-change form: {form!r}")
    return F.when(first != 0, value)


def round_half_even(x: ColumnOrName, scale: int = 0) -> Column:
    """Round halves to the even neighbour (banker's rounding)."""
    return F.bround(_col(x), scale)


def round_half_up(x: ColumnOrName, scale: int = 0) -> Column:
    """Round halves away from zero."""
    return F.round(_col(x), scale)


def round_value(x: ColumnOrName, rounding: str | None, scale: int = 0) -> Column:
    """Round by mode name: ``half_even``, ``half_up`` or ``None`` for no rounding.

    Whole-number results come back as ``bigint``; other results stay ``double``.
    """
    if rounding is None:
        return _col(x)
    if rounding == "half_even":
        value = round_half_even(x, scale)
    elif rounding == "half_up":
        value = round_half_up(x, scale)
    else:
        raise ValueError(f"unknown rounding mode: {rounding!r}")
    return value.cast("bigint") if scale == 0 else value


def trend_distance(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Sum of absolute differences between two equally long numeric arrays."""
    diffs = F.zip_with(_col(a), _col(b), lambda x, y: F.abs(x - y))
    return F.aggregate(diffs, F.lit(0).cast("bigint"), lambda acc, d: acc + d)


def l1_offsets(n_dims: int, radius: int) -> list[tuple[int, ...]]:
    """Every integer vector of length ``n_dims`` whose absolute values sum to at most ``radius``.

    Two integer trends lie within L1 distance ``radius`` exactly when one equals the other plus one
    of these offsets, which turns a similarity join into an equi-join.
    """
    out = []
    for combo in itertools.product(range(-radius, radius + 1), repeat=n_dims):
        if sum(abs(v) for v in combo) <= radius:
            out.append(combo)
    return out


def offsets_column(offsets: Iterable[Sequence[int]]) -> Column:
    """A literal ``array<struct<delta: array<bigint>, dist: bigint>>`` of offsets and their norms.

    Written as one SQL expression, so the driver builds it in a single call however many offsets
    there are; Catalyst folds it into a constant.
    """
    items = [
        "named_struct('delta', array({}), 'dist', {}L)".format(
            ", ".join(f"{v}L" for v in off), sum(abs(v) for v in off)
        )
        for off in offsets
    ]
    return F.expr("array({})".format(", ".join(items)))


def plain_number(x: ColumnOrName) -> Column:
    """Render a double as the shortest decimal that reads back to it, in plain notation.

    Spark already writes the shortest round-trip digits; for large and tiny magnitudes it uses
    ``1.0E7``-style exponents, which are expanded here through an exact decimal. Whole values keep
    one digit after the point (``17800.0``). Nulls stay null.
    """
    c = _col(x).cast("double")
    text = c.cast("string")
    pattern = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"
    sign = F.regexp_extract(text, pattern, 1)
    digits = F.regexp_replace(F.concat(F.regexp_extract(text, pattern, 2), F.regexp_extract(text, pattern, 3)), "0+$", "")
    exp = F.regexp_extract(text, pattern, 4).cast("int")
    n_int = exp + 1
    # Non-negative exponent: the first exp+1 digits (zero padded) form the integer part.
    int_part = F.substr(F.rpad(digits, F.greatest(n_int, F.length(digits)), "0"), F.lit(1), n_int)
    frac_part = F.substr(digits, n_int + 1, F.greatest(F.length(digits) - n_int, F.lit(0)))
    big = F.concat(sign, int_part, F.lit("."), F.when(F.length(frac_part) > 0, frac_part).otherwise(F.lit("0")))
    # Negative exponent: zeros after the point, then all digits.
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    expanded = F.when(exp >= 0, big).otherwise(small)
    return F.when(F.instr(text, "E") > 0, expanded).otherwise(text)


def py_str_literal(x: ColumnOrName) -> Column:
    """Render text the way Python's ``repr`` writes a ``str``: single quotes unless the text holds a
    single quote and no double quote; backslashes and the chosen quote escaped."""
    c = _col(x)
    escaped_single = F.concat(
        F.lit("'"),
        F.replace(F.replace(c, F.lit("\\"), F.lit("\\\\")), F.lit("'"), F.lit("\\'")),
        F.lit("'"),
    )
    double_quoted = F.concat(F.lit('"'), F.replace(c, F.lit("\\"), F.lit("\\\\")), F.lit('"'))
    use_double = (F.instr(c, "'") > 0) & (F.instr(c, '"') == 0)
    return F.when(use_double, double_quoted).otherwise(escaped_single)


def py_value_literal(x: ColumnOrName, kind: str) -> Column:
    """Render a value as Python prints it inside a list: ``None`` for null, repr otherwise."""
    c = _col(x)
    if kind == "string":
        rendered = py_str_literal(c)
    elif kind == "double":
        rendered = plain_number(c)
    else:
        rendered = c.cast("string")
    return F.coalesce(rendered, F.lit("None"))
