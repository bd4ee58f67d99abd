"""Quantiles of closes and volumes for any run of months, from small stored summaries.

A summary holds, for one sector and month, the number of daily rows and a KLL sketch of their closes and
of their volumes. Sketches can be merged, so a question about years reads a few kilobytes per sector and
month and not the price records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlens.operators.daily import month_key
from tickerlens.operators.sectors import with_sector

#: Size of the sketches. The rank of an estimate is off by about 0.3 % of the rows, seldom by 0.5 %.
SKETCH_SIZE = 1000
LEVELS = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def price_summaries(daily: DataFrame, listings: DataFrame) -> DataFrame:
    """Per known sector and month: ``n_rows`` and the sketches ``closes`` and ``volumes``."""
    return with_sector(daily, listings).groupBy("sector", month_key().alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.kll_sketch_agg_double("close", SKETCH_SIZE).alias("closes"),
        F.kll_sketch_agg_bigint("volume", SKETCH_SIZE).alias("volumes"),
    )


def quantiles_of(summaries: DataFrame, *keys: Column | str) -> DataFrame:
    """Rows and estimated quantiles per group of summaries; each estimate is a value that occurs."""
    merged = summaries.groupBy(*keys).agg(
        F.sum("n_rows").alias("n_rows"), F.kll_merge_agg_double("closes", SKETCH_SIZE).alias("closes"), F.kll_merge_agg_bigint("volumes", SKETCH_SIZE).alias("volumes")
    )
    closes = [F.kll_sketch_get_quantile_double("closes", F.lit(q)).alias(f"close_{name}") for name, q in LEVELS.items()]
    volumes = [F.kll_sketch_get_quantile_bigint("volumes", F.lit(q)).alias(f"volume_{name}") for name, q in LEVELS.items()]
    return merged.select(*[c for c in merged.columns if c not in ("closes", "volumes")], *closes, *volumes)


def price_quantiles(summaries: DataFrame, first_month: int, last_month: int) -> DataFrame:
    """Per sector and year, and per sector over all months (``year`` null), between two months (``yyyymm``)."""
    chosen = summaries.where(F.col("month").between(first_month, last_month))
    whole = quantiles_of(chosen, "sector").withColumn("year", F.lit(None).cast("int"))
    yearly = quantiles_of(chosen, "sector", F.floor(F.col("month") / 100).cast("int").alias("year"))
    return yearly.unionByName(whole)
