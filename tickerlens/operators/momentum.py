"""Whether tickers that rose over the past year also rise in the following month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlens.functions import pct_change


def momentum_deciles(daily: DataFrame, first_month: str, last_month: str) -> DataFrame:
    """Per month and tenth of the tickers, ranked by their change over twelve months: mean past and next change.

    ``daily`` must reach from a year before ``first_month`` to a month after ``last_month`` (first days of
    months). A ticker is ranked in a month if it has a close then and twelve months earlier. Its tenth
    depends on nothing later than that month.
    """
    month = F.year("date") * 12 + F.month("date")
    closes = daily.where("close > 0").groupBy("ticker", month.alias("number")).agg(F.max_by("close", "date").alias("close"), F.trunc(F.max("date"), "month").alias("month"))
    by_month = Window.partitionBy("ticker").orderBy("number")
    earlier, later = (F.max("close").over(by_month.rangeBetween(n, n)) for n in (-12, 1))
    changes = closes.select("ticker", "month", pct_change(earlier, F.col("close")).alias("past"), pct_change(F.col("close"), later).alias("next"))
    ranked = changes.where(F.col("past").isNotNull() & F.col("month").between(F.lit(first_month).cast("date"), F.lit(last_month).cast("date")))
    rank = F.row_number().over(Window.partitionBy("month").orderBy(F.desc("past"), "ticker"))
    decile = 1 + F.floor(10 * (rank - 1) / F.count(F.lit(1)).over(Window.partitionBy("month")))
    return ranked.withColumn("decile", decile.cast("int")).groupBy("month", "decile").agg(
        F.count(F.lit(1)).alias("n_tickers"), F.count("next").alias("n_next"), F.avg("past").alias("past_change"), F.avg("next").alias("next_change")
    )
