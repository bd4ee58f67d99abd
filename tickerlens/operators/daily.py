"""The daily series: one current price record per ticker and trading day.

The store keeps every delivery, so a (ticker, date) can hold exact repeats, re-deliveries and
corrections. Every analysis starts from the *current* record of each key: the one received last,
ties going to the larger close and then the larger volume. That choice is a maximum over a total
order, so it is computed as one aggregation keyed by (ticker, date):

* the partial aggregate collapses repeats on the map side before the shuffle, so a ticker that is
  refreshed many times a day sends one row per day and partition, not one row per refresh;
* the shuffle is keyed by (ticker, date), so even a ticker holding a large share of all rows is
  spread over many tasks;
* the winner is a maximum, so merging batches in any order, or merging the same batch twice,
  gives the same result (the streaming upserts rely on this).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens.functions import in_period

# Columns that decide which delivery of a (ticker, date) is current, in priority order.
ORDER_COLUMNS = ("received_at", "close", "volume")
PRICE_VALUE_COLUMNS = ("open", "close", "adj_close", "low", "high", "volume")


def valid_quotes(quotes: DataFrame, start=None, end=None) -> DataFrame:
    """Drop records with no close or no volume, and keep a date range when one is given."""
    cond = F.col("close").isNotNull() & F.col("volume").isNotNull()
    if start is not None or end is not None:
        cond = cond & in_period("date", start, end)
    return quotes.where(cond)


def whole_prices(quotes: DataFrame) -> DataFrame:
    """The records with every close cut to its integer part, toward zero.

    Applied before the daily series is chosen, since records that differ in the fraction only then
    tie, and the larger volume decides.
    """
    return quotes.withColumn("close", F.col("close").cast("long").cast("double"))


def _winner(columns: Sequence[str]):
    tie_breaks = [c for c in PRICE_VALUE_COLUMNS if c in columns and c not in ORDER_COLUMNS]
    order = [*ORDER_COLUMNS, *tie_breaks]
    return F.max(F.struct(*order)).alias("_w"), order


def daily_series(
    quotes: DataFrame,
    start=None,
    end=None,
    columns: Sequence[str] = ("close", "volume"),
) -> DataFrame:
    """Current record per (ticker, date) among records with a close and a volume.

    Returns ``ticker, date`` and the requested value ``columns``. Only the columns needed are read:
    asking for close and volume prunes the scan to five columns. When more value columns are asked
    for they act as final tie-breaks, so the result is deterministic whatever the input order.
    """
    winner, order = _winner(columns)
    daily = valid_quotes(quotes, start, end).groupBy("ticker", "date").agg(winner)
    return daily.select("ticker", "date", *[F.col(f"_w.{c}").alias(c) for c in columns])


def current_quotes(quotes: DataFrame) -> DataFrame:
    """Current record per (ticker, date) with all price columns, its arrival and ``n_versions``.

    ``n_versions`` counts the records with a close and a volume delivered for the key.
    """
    winner, order = _winner(PRICE_VALUE_COLUMNS)
    cur = valid_quotes(quotes).groupBy("ticker", "date").agg(winner, F.count(F.lit(1)).alias("n_versions"))
    return cur.select(
        "ticker",
        *[F.col(f"_w.{c}").alias(c) for c in ("open", "close", "adj_close", "low", "high", "volume")],
        "date",
        F.col("_w.received_at").alias("received_at"),
        "n_versions",
    )


def merge_current(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge current-quote rows into a current-quote table, keyed by (ticker, date).

    Both sides hold current rows with the same columns (``current_quotes`` columns, with or without
    ``n_versions``). Per key the row that wins the delivery order survives; on a full tie the
    larger ``n_versions`` is kept. The merge is
    idempotent and order-free: merging the same rows again, or older rows, changes nothing.
    """
    cols = target.columns
    order = [c for c in (*ORDER_COLUMNS, "open", "adj_close", "low", "high", "n_versions") if c in cols]
    rest = [c for c in cols if c not in order and c not in ("ticker", "date")]
    both = target.unionByName(updates.select(*cols))
    merged = both.groupBy("ticker", "date").agg(F.max(F.struct(*order, *rest)).alias("_w"))
    return merged.select(*[F.col(c) if c in ("ticker", "date") else F.col(f"_w.{c}").alias(c) for c in cols])


def month_key(date_col: str = "date"):
    """Partition key of current-quote tables: ``year * 100 + month`` of the trading day.

    Monthly partitions keep the rewrite of a merge to the months a batch touches, while reads of
    whole years still prune through an expression on the key.
    """
    return (F.year(date_col) * 100 + F.month(date_col)).cast("int")
