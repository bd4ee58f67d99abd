"""How far a ticker fell and how closely it follows its sector.

All functions take the daily series of a period. Closes that aren't above zero are errors and are
left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlens.operators.sectors import with_sector


def drawdowns(daily: DataFrame) -> DataFrame:
    """Per ticker, its deepest fall in percent from an earlier high, ties to the earliest day.

    A ticker that never falls has a fall of 0 and its first day as both dates.
    """
    so_far = Window.partitionBy("ticker").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    earliest = (-F.unix_date("date")).alias("order")
    peak = F.max(F.struct("close", earliest, "date")).over(so_far)
    days = daily.where("close > 0").select("ticker", "date", "close", peak.alias("peak"))
    fall = ((F.col("peak.close") - F.col("close")) / F.col("peak.close") * 100).alias("fall")
    deepest = days.groupBy("ticker").agg(F.max(F.struct(fall, earliest, "date", "close", "peak")).alias("low"))
    return deepest.select(
        "ticker",
        F.col("low.peak.date").alias("peak_date"),
        F.col("low.peak.close").alias("peak_close"),
        F.col("low.date").alias("low_date"),
        F.col("low.close").alias("low_close"),
        "low.fall",
    )


def monthly_returns(daily: DataFrame) -> DataFrame:
    """``ticker``, ``month`` (counted from year 0) and ``change``: last close over that of the month before, less 1.

    Months without a close in the month before are left out.
    """
    month = (F.year("date") * 12 + F.month("date")).alias("month")
    closes = daily.where("close > 0").groupBy("ticker", month).agg(F.max_by("close", "date").alias("close"))
    by_month = Window.partitionBy("ticker").orderBy("month")
    before = closes.select("*", F.lag("month").over(by_month).alias("month_before"), F.lag("close").over(by_month).alias("close_before"))
    return before.where("month = month_before + 1").select("ticker", "month", (F.col("close") / F.col("close_before") - 1).alias("change"))


def sector_beta(daily: DataFrame, listings: DataFrame, min_months: int = 12) -> DataFrame:
    """Per ticker, beta and correlation of its monthly returns with those of its sector's other tickers.

    The others' mean comes from the sector's sum without the ticker's own return, so no ticker is
    paired with another. Null where a return never varies.
    """
    returns = with_sector(monthly_returns(daily), listings)
    sectors = returns.groupBy("sector", "month").agg(F.sum("change").alias("total"), F.count("change").alias("tickers"))
    others = ((F.col("total") - F.col("change")) / (F.col("tickers") - 1)).alias("others")
    both = returns.join(sectors.where("tickers > 1"), ["sector", "month"]).select("ticker", "sector", "change", others)
    sums = both.groupBy("ticker", "sector").agg(
        F.count(F.lit(1)).alias("n_months"),
        F.covar_pop("change", "others").alias("together"),
        F.var_pop("others").alias("of_others"),
        F.var_pop("change").alias("own"),
    )
    return sums.where(F.col("n_months") >= min_months).select(
        "ticker",
        "sector",
        "n_months",
        F.expr("together / nullif(of_others, 0)").alias("beta"),
        F.expr("together / nullif(sqrt(of_others) * sqrt(own), 0)").alias("correlation"),
    )
