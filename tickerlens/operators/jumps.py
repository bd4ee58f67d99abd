"""Sets of companies whose prices often jump on the same days.

Every set of companies has its common jump days, and many sets have the same ones. So the search goes
through sets of days, not of companies: it starts with the jump days of single companies and cuts them with
those of others, as long as enough days are left. Companies with equal jump days count as one until the end.
A hundred companies on one price path therefore add one set of days, not 2^100 sets of companies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens.operators.comovement import daily_returns
from tickerlens.sources.storage import checkpoint_dir

#: Profiles are dealt into so many blocks, and each two blocks are compared by one task.
BLOCKS = 24
#: So many profiles are compared with so many others at a time.
ROWS = 1024


def jump_days(daily: DataFrame, listings: DataFrame, change: float = 0.05) -> DataFrame:
    """``company`` and ``days``: when any of its tickers rose or fell by ``change`` or more since the day before in its series."""
    jumps = daily_returns(daily).where((F.col("change") >= change) | (F.col("change") <= -change)).select("ticker", "date")
    companies = jumps.join(listings.select("ticker", F.col("name").alias("company")), "ticker")
    return companies.groupBy("company").agg(F.array_sort(F.collect_set("date")).alias("days"))


def enough(common, days, least: int):
    """Whether ``common`` days are at least ``least`` and half of ``days``."""
    return (F.size(common) >= least) & (2 * F.size(common) >= F.size(days))


def half_shared(group: pa.Table, least: int) -> pa.Table:
    """``one`` and ``other``: which profiles of two blocks share enough days for either.

    ``group`` has ``profile``, ``days``, the profile's ``block`` and the two blocks as ``low`` and ``high``, which may be one.
    """
    low, high = group["low"][0].as_py(), group["high"][0].as_py()
    names, blocks = group["profile"].combine_chunks(), group["block"].to_numpy()
    days = group["days"].combine_chunks()
    sizes, starts = days.value_lengths().to_numpy(), days.offsets.to_numpy()
    found, column = np.unique(days.values.to_numpy(), return_inverse=True)

    def chunks(block: int) -> list[np.ndarray]:
        rows = np.flatnonzero(blocks == block)
        rows = rows[np.argsort(sizes[rows], kind="stable")]
        return [rows[i : i + ROWS] for i in range(0, len(rows), ROWS)]

    def flags(rows: np.ndarray) -> np.ndarray:
        marked = np.zeros((len(rows), len(found)), np.float32)
        for i, row in enumerate(rows):
            marked[i, column[starts[row] : starts[row + 1]]] = 1
        return marked

    ones, others = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for some in chunks(low):
        marked = flags(some)
        for more in chunks(high):
            if 2 * sizes[some[-1]] < sizes[more[0]] or 2 * sizes[more[-1]] < sizes[some[0]]:
                continue  # all sets of one side are too small for the other
            common = marked @ flags(more).T
            i, j = np.nonzero((common >= least) & (2 * common >= np.maximum.outer(sizes[some], sizes[more])))
            i, j = some[i], more[j]
            once = (i <= j) | (low != high)
            ones.append(i[once])
            others.append(j[once])
    return pa.table({"one": names.take(pa.array(np.concatenate(ones))), "other": names.take(pa.array(np.concatenate(others)))})


def linked_profiles(profiles: DataFrame, least: int) -> DataFrame:
    """Which profiles (``profile``, ``days``) share enough days with one that has more: ``top``, ``top_days``, ``profile``, ``shared``.

    Each profile is linked to itself as well. There are only some thousand days, so among many companies any two have
    some of them in common, however rare. All pairs are therefore counted, by multiplying matrices of days, and only those that share
    enough leave the tasks. A profile is sent to BLOCKS tasks, however many profiles there are.
    """
    block = F.pmod(F.xxhash64("profile"), F.lit(BLOCKS)).cast("int")
    dealt = profiles.select("profile", F.transform("days", F.unix_date).alias("days"), block.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1))).alias("with"))
    units = dealt.select("profile", "days", "block", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"))
    pairs = units.groupBy("low", "high").applyInArrow(lambda group: half_shared(group, least), "one string, other string")
    first, second = (profiles.select(F.col("profile").alias(c), F.struct(F.size("days").alias("n"), "profile", "days").alias(f"{c}_set")) for c in ("one", "other"))
    both = pairs.join(first, "one").join(second, "other").select(F.greatest("one_set", "other_set").alias("top"), F.least("one_set", "other_set").alias("low"))
    return both.select(
        F.col("top.profile").alias("top"), F.col("top.days").alias("top_days"), F.col("low.profile").alias("profile"), F.array_sort(F.array_intersect("top.days", "low.days")).alias("shared")
    )


def jumping_together(jumps: DataFrame, least: int = 10) -> DataFrame:
    """Sets of two or more companies with at least ``least`` common jump days that are half or more of each member's.

    ``jumps`` is ``jump_days``. Of sets with the same common days only the largest is returned: ``companies``,
    sorted, and ``n_days``.
    """
    checkpoint_dir(jumps.sparkSession)
    named = jumps.where(F.size("days") >= least).groupBy("days").agg(F.array_sort(F.collect_list("company")).alias("companies"))
    named = named.select(F.element_at("companies", 1).alias("profile"), "days", "companies").checkpoint()
    links = linked_profiles(named.select("profile", "days"), least).checkpoint()

    # Each set of days is found from its member with the most jump days, which sets the limit.
    cuts = links.select("top", "top_days", "shared").distinct()
    newest = found = links.where("top = profile").select("top", F.col("shared").alias("days"))
    while not newest.isEmpty():
        cut = newest.join(cuts, "top").select("top", "top_days", F.array_sort(F.array_intersect("days", "shared")).alias("days"))
        newest = cut.where(enough("days", "top_days", least)).select("top", "days").distinct().join(found, ["top", "days"], "left_anti").checkpoint()
        found = found.unionByName(newest)

    members = (
        found.join(links, "top")
        .where(F.size(F.array_except("days", "shared")) == 0)
        .join(named.select("profile", "companies"), "profile")
        .groupBy("top", "top_days", "days")
        .agg(F.array_sort(F.flatten(F.collect_list("companies"))).alias("companies"))
    )
    # Seen from a smaller member, a set lacks its larger ones.
    largest = members.groupBy("days").agg(F.max_by("companies", F.struct(F.size("top_days"), "top")).alias("companies"))
    return largest.where(F.size("companies") >= 2).select("companies", F.size("days").cast("long").alias("n_days"))
