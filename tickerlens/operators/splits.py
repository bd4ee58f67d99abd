"""Lasting price jumps that look like share splits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlens.functions import round_half_even

#: New shares for each old one in the usual splits.
FACTORS = (2.0, 3.0, 1.5)


def _near(ratio: Column, factor: float, tolerance: float) -> Column:
    return ratio.between((1 - tolerance) * factor, (1 + tolerance) * factor)


def likely_splits(daily: DataFrame, span: int = 5) -> DataFrame:
    """Days on which a ticker's price fell by a split factor and stayed there.

    The close must fall by the factor within 5 % from the day before, and the median of ``span`` closes
    by the factor within 10 %, so a single bad price is no split. ``variation`` is the ticker's change over
    the year, ``adjusted_variation`` the same with prices after each split raised by its factor; both are
    rounded half to even. ``daily`` is a daily series; closes not above 0 are left out.
    """
    by_day = Window.partitionBy("ticker").orderBy("date")
    year = F.year("date")

    def median(first: int, last: int) -> Column:
        closes = F.array_sort(F.collect_list("close").over(by_day.rowsBetween(first, last)))
        return F.when(F.size(closes) == span, F.get(closes, F.lit(span // 2)))

    fall, lasting = F.lag("close").over(by_day) / F.col("close"), median(-span, -1) / median(0, span - 1)
    prices = daily.where("close > 0").select("ticker", "date", "close", fall.alias("fall"), lasting.alias("lasting"))
    factor = F.coalesce(*[F.when(_near(F.col("fall"), f, 0.05) & _near(F.col("lasting"), f, 0.1), f) for f in FACTORS])
    years = prices.withColumn("factor", factor).groupBy("ticker", year.alias("year")).agg(
        F.min("date").alias("first_date"),
        F.min_by("close", "date").alias("first"),
        F.max_by("close", "date").alias("last"),
        F.collect_list(F.when(F.col("factor").isNotNull(), F.struct("date", "factor"))).alias("splits"),
    )
    within = F.filter("splits", lambda s: s["date"] > F.col("first_date"))
    raised = F.aggregate(within, F.lit(1.0), lambda product, s: product * s["factor"])
    return years.where(F.size("splits") > 0).select(
        "ticker",
        F.inline("splits"),
        round_half_even(F.col("last") / F.col("first") * 100 - 100).cast("bigint").alias("variation"),
        round_half_even(F.col("last") * raised / F.col("first") * 100 - 100).cast("bigint").alias("adjusted_variation"),
    )
