"""Rendering results as the text lines the reports print.

Each function returns a DataFrame with a ``line`` column (plus its key columns) built with
built-in string expressions; ``sources.sinks.write_lines`` writes it. Numbers follow one rule:
doubles as the shortest decimal that reads back to the same value, in plain notation with at least
one digit after the point; integers plainly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlens.functions import plain_number, py_str_literal, py_value_literal
from tickerlens.sources.sinks import NULL_TEXT


def ticker_report_lines(top: DataFrame) -> DataFrame:
    """``rank``, ``line``: ticker, change with a ``%`` sign, least close, greatest close and mean
    volume, joined by tabs. ``top`` is a short ranked list (a top-k), so numbering it in one
    window is cheap."""
    w = Window.orderBy(F.desc_nulls_last("variation"), F.asc("ticker"))
    change = F.concat(F.coalesce(F.col("variation").cast("string"), F.lit("null")), F.lit("%"))
    line = F.concat_ws(
        "\t",
        F.col("ticker"),
        change,
        F.coalesce(plain_number("min_price"), F.lit(NULL_TEXT)),
        F.coalesce(plain_number("max_price"), F.lit(NULL_TEXT)),
        F.coalesce(plain_number("avg_volume"), F.lit(NULL_TEXT)),
    )
    return top.select(F.row_number().over(w).cast("int").alias("rank"), line.alias("line"))


def sector_report_lines(trend: DataFrame) -> DataFrame:
    """``sector``, ``year``, ``line``: sector, year, volume, change and close joined by tabs."""
    values = [
        F.coalesce(F.col(c).cast("string"), F.lit(NULL_TEXT))
        for c in ("sector", "year", "avg_volume", "variation", "avg_close")
    ]
    return trend.select("sector", "year", F.concat_ws("\t", *values).alias("line"))


def trend_group_lines(groups: DataFrame) -> DataFrame:
    """``trend``, ``line``: the companies joined by commas, a tab, then the trend values, each an
    integer followed by ``.0``, joined by commas."""
    values = F.array_join(F.transform("trend", lambda v: F.concat(v.cast("string"), F.lit(".0"))), ",")
    line = F.concat(F.array_join("companies", ","), F.lit("\t"), values)
    return groups.select("trend", line.alias("line"))


def similar_group_lines(groups: DataFrame, years: Sequence[int]) -> DataFrame:
    """``anchor``, ``line``: the companies as a Python list literal, then each year with its
    change and a percent sign, as in ``['A', 'B']:2016:10.0%,2017:5.0%``."""
    names = F.concat(F.lit("["), F.array_join(F.transform("companies", py_str_literal), ", "), F.lit("]"))
    labelled = F.array_join(
        F.transform(
            "trend",
            lambda v, i: F.concat(
                F.element_at(F.array(*[F.lit(str(y)) for y in years]), i + 1),
                F.lit(":"),
                plain_number(v.cast("double")),
                F.lit("%"),
            ),
        ),
        ",",
    )
    return groups.select("anchor", F.concat(names, F.lit(":"), labelled).alias("line"))


def ticker_tuple_lines(stats: DataFrame) -> DataFrame:
    """``ticker``, ``line``: each row as a Python list literal
    ``['TICKER', variation, min_price, max_price, avg_volume]``."""
    parts = [
        py_value_literal("ticker", "string"),
        py_value_literal("variation", "double"),
        py_value_literal("min_price", "double"),
        py_value_literal("max_price", "double"),
        py_value_literal("avg_volume", "double"),
    ]
    return stats.select("ticker", F.concat(F.lit("["), F.concat_ws(", ", *parts), F.lit("]")).alias("line"))


def pooled_group_lines(groups: DataFrame) -> DataFrame:
    """``trend``, ``line``: each group as a Python tuple literal of the trend and the company list,
    as in ``((10.0, 5.0, -5.0), ['A', 'B'])``."""
    values = F.array_join(F.transform("trend", lambda v: plain_number(v)), ", ")
    values = F.when(F.size("trend") == 1, F.concat(values, F.lit(","))).otherwise(values)
    names = F.concat(F.lit("["), F.array_join(F.transform("companies", py_str_literal), ", "), F.lit("]"))
    return groups.select("trend", F.concat(F.lit("(("), values, F.lit("), "), names, F.lit(")")).alias("line"))
