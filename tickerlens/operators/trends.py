"""Company trends and the grouping of companies that move alike (job 3).

A company is a listing name. Its value for a year combines the yearly changes of its tickers,
taken from the ticker-year summary, so the daily records are aggregated before any join. A trend
is the company's values over a list of years.

Similarity is an L1 distance on integer trends. Two trends lie within distance ``r`` exactly when
one equals the other plus an integer offset of norm at most ``r``; exploding those offsets turns
the similarity join into a hash equi-join on the trend. The join runs between *distinct* trends,
and companies are attached afterwards, so a popular trend is matched once, not once per company.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens.functions import (
    l1_offsets,
    offsets_column,
    pct_change,
    round_half_even,
    round_half_up,
    trend_distance,
)


def with_company(summary: DataFrame, listings: DataFrame) -> DataFrame:
    """Inner join on ticker, adding the listing name as ``company``."""
    return summary.join(listings.select("ticker", F.col("name").alias("company")), "ticker")


def in_years(df: DataFrame, years: Sequence[int] | None) -> DataFrame:
    return df if years is None else df.where(F.col("year").isin(list(years)))


def company_year_per_ticker(summary: DataFrame, listings: DataFrame) -> DataFrame:
    """Per company-year: tickers with a change, and the half-even mean of their half-even
    rounded changes."""
    s = with_company(summary, listings).where(F.col("variation").isNotNull())
    return s.groupBy("company", "year").agg(
        F.count(F.lit(1)).alias("n_tickers"),
        round_half_even(F.avg(round_half_even("variation"))).cast("bigint").alias("variation"),
    )


def company_year_day_weighted(summary: DataFrame, listings: DataFrame) -> DataFrame:
    """Per company-year: the mean of the tickers' half-up rounded changes weighted by their
    trading days (tickers without a change and their days left out)."""
    s = with_company(summary, listings).withColumn("_change", round_half_up("variation").cast("bigint"))
    s = s.where(F.col("_change").isNotNull())
    return s.groupBy("company", "year").agg(
        F.sum("n_days").alias("n_days"),
        (F.sum(F.col("_change") * F.col("n_days")) / F.sum("n_days")).alias("variation"),
    )


def company_year_pooled(summary: DataFrame, listings: DataFrame) -> DataFrame:
    """Per company-year: the change from the earliest close over all its tickers (ties to the
    smallest ticker) to the latest close (ties to the largest), in the ``diff`` form."""
    s = with_company(summary, listings)
    first = F.min_by("first_close", F.struct("first_date", "ticker"))
    last = F.max_by("last_close", F.struct("last_date", "ticker"))
    return s.groupBy("company", "year").agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        pct_change(first, last, "diff").alias("variation"),
    )


def company_trend(company_year: DataFrame, years: Sequence[int] | None = None) -> DataFrame:
    """Per company: the years that have a value, ascending, and the matching values.

    The list per company is bounded by the number of years asked for.
    """
    cy = in_years(company_year, years).where(F.col("variation").isNotNull())
    pairs = F.array_sort(F.collect_list(F.struct("year", "variation")))
    out = cy.groupBy("company").agg(pairs.alias("_p"))
    return out.select(
        "company",
        F.transform("_p", lambda p: p["year"]).alias("years"),
        F.transform("_p", lambda p: p["variation"]).alias("trend"),
    )


def company_trend_pivot(company_year: DataFrame, years: Sequence[int]) -> DataFrame:
    """Per company: one column ``v<year>`` per year, null where the year has no value."""
    cy = in_years(company_year, years).where(F.col("variation").isNotNull())
    cols = [F.max(F.when(F.col("year") == y, F.col("variation"))).alias(f"v{y}") for y in years]
    return cy.groupBy("company").agg(*cols)


def complete_trends(company_year: DataFrame, years: Sequence[int]) -> DataFrame:
    """Companies with a value in every year, and their trend in year order.

    Built with one fixed-width hash aggregation (a conditional maximum per year), so no list is
    collected.
    """
    pivot = company_trend_pivot(company_year, years)
    slots = [F.col(f"v{y}") for y in years]
    complete = F.lit(True)
    for s in slots:
        complete = complete & s.isNotNull()
    return pivot.where(complete).select("company", F.array(*slots).alias("trend"))


def present_trends(company_year: DataFrame, years: Sequence[int]) -> DataFrame:
    """Companies with at least one value, and the values they have in year order (no gaps)."""
    return company_trend(company_year, years).select("company", "trend")


def trend_groups(trends: DataFrame, min_size: int = 2) -> DataFrame:
    """One row per distinct trend shared by at least ``min_size`` companies, companies sorted by
    code point (Spark orders strings by their UTF-8 bytes, which is code-point order)."""
    groups = trends.groupBy("trend").agg(
        F.count(F.lit(1)).alias("_n"), F.array_sort(F.collect_list("company")).alias("companies")
    )
    return groups.where(F.col("_n") >= min_size).select("trend", "companies")


def company_slices(trends: DataFrame, slice_size: int) -> DataFrame:
    """The companies of each trend in slices of about ``slice_size``: ``trend``, ``slice``, ``companies``."""
    slices = trends.groupBy("trend").agg(F.ceil(F.count(F.lit(1)) / slice_size).alias("_slices"))
    dealt = trends.join(slices, "trend").withColumn("slice", F.pmod(F.xxhash64("company"), "_slices"))
    return dealt.groupBy("trend", "slice").agg(F.collect_list("company").alias("companies"))


def similar_trend_pairs_of(trends: DataFrame, n_years: int, tolerance: int = 1, slice_size: int = 500) -> DataFrame:
    """Pairs of different companies whose trends lie within L1 distance ``tolerance``.

    ``company_a`` sorts before ``company_b``. The exact search runs on distinct trends: each trend
    is shifted by every integer offset of norm at most ``tolerance`` and equi-joined with the set
    of trends. Companies follow in slices: every slice of one trend meets every slice of the other,
    and these meetings are dealt over all tasks before pairs are made from them. The pairs of a trend
    that most companies share are thus made by many tasks, each with lists of bounded length.
    """
    members = company_slices(trends, slice_size)
    slices = members.select("trend", "slice")

    def side(frame: DataFrame, name: str) -> DataFrame:
        return frame.select(*[F.col(c).alias(f"{c}_{name}") for c in frame.columns])

    meetings = similar_trend_links(trends, n_years, tolerance).join(side(slices, "a"), "trend_a").join(side(slices, "b"), "trend_b")
    lists = meetings.join(side(members, "a"), ["trend_a", "slice_a"]).join(side(members, "b"), ["trend_b", "slice_b"])
    spread = lists.repartition("trend_a", "slice_a", "trend_b", "slice_b")
    first = spread.select(F.explode("companies_a").alias("company_a"), "companies_b", "distance")
    later = F.filter("companies_b", lambda name: name > F.col("company_a"))
    return first.select("company_a", F.explode(later).alias("company_b"), "distance")


def _shifted(distinct: DataFrame, side: str, n_years: int, radius: int) -> DataFrame:
    """Every trend paired with each point within L1 ``radius`` of it (column ``point``)."""
    offsets = offsets_column(l1_offsets(n_years, radius))
    return distinct.select(F.col("trend").alias(side), F.explode(offsets).alias("o")).select(
        side, F.zip_with(side, F.col("o.delta"), lambda x, d: x + d).alias("point")
    )


def similar_trend_links(trends: DataFrame, n_years: int, tolerance: int) -> DataFrame:
    """Ordered pairs of distinct trends (``trend_a``, ``trend_b``) within the tolerance, including
    each trend paired with itself at distance 0, with their ``distance``.

    Up to tolerance 1 each trend is shifted by every offset of norm at most the tolerance and
    equi-joined with the set of trends. Beyond that the number of offsets grows combinatorially,
    so the join meets in the middle: two integer trends lie within distance r exactly when some
    lattice point lies within ceil(r/2) of the first and floor(r/2) of the second. Both sides are
    shifted by the smaller balls and joined on that point; every match is a true pair, and pairs
    met through several points are deduplicated.
    """
    distinct = trends.select("trend").distinct()
    if tolerance <= 1:
        near = _shifted(distinct, "trend_a", n_years, tolerance).withColumnRenamed("point", "trend_b")
        pairs = near.join(distinct.select(F.col("trend").alias("trend_b")), "trend_b")
    else:
        left = _shifted(distinct, "trend_a", n_years, (tolerance + 1) // 2)
        right = _shifted(distinct, "trend_b", n_years, tolerance // 2)
        pairs = left.join(right, "point").select("trend_a", "trend_b").distinct()
    return pairs.select("trend_b", "trend_a", trend_distance("trend_a", "trend_b").alias("distance"))


def similar_trend_groups_of(trends: DataFrame, n_years: int, tolerance: int = 1) -> DataFrame:
    """For each company with a later neighbour: the company (anchor), its trend, and the anchor
    followed by its later neighbours in code-point order. Groups may overlap.

    Each trend gets one sorted list of the companies around it, and each company the part of that
    list after its own name, so pairs of companies are never made or shuffled.
    """
    names = trends.groupBy(F.col("trend").alias("trend_b")).agg(F.collect_set("company").alias("_names"))
    around = (
        similar_trend_links(trends, n_years, tolerance)
        .join(names, "trend_b")
        .groupBy(F.col("trend_a").alias("trend"))
        .agg(F.array_sort(F.flatten(F.collect_list("_names"))).alias("_around"))
    )
    later = F.filter("_around", lambda name: name > F.col("anchor"))
    return (
        trends.select(F.col("company").alias("anchor"), "trend")
        .join(around, "trend")
        .select("anchor", "trend", F.concat(F.array("anchor"), later).alias("companies"))
        .where(F.size("companies") > 1)
    )


def similar_trend_components_of(trends: DataFrame, n_years: int, tolerance: int = 1) -> DataFrame:
    """Connected groups of companies linked by trends within the tolerance, transitively.

    Companies sharing a trend are linked to each other, so the graph is built on distinct trends:
    a node per trend, named by its least company, and an edge per pair of different trends within
    the tolerance. Components of that small graph are found iteratively; companies are attached
    afterwards. A company has a link exactly when its component holds at least two companies.
    Returns ``company``, ``component`` (least company of the component) and ``size``.
    """
    from tickerlens.operators.graph import connected_components

    nodes = trends.groupBy("trend").agg(F.min("company").alias("node"))
    links = similar_trend_links(trends, n_years, tolerance).where(F.col("distance") > 0)
    edges = (
        links.join(nodes.select(F.col("trend").alias("trend_a"), F.col("node").alias("src")), "trend_a")
        .join(nodes.select(F.col("trend").alias("trend_b"), F.col("node").alias("dst")), "trend_b")
        .select("src", "dst")
    )
    labels = connected_components(nodes.select("node"), edges)
    members = trends.join(nodes, "trend").join(labels, "node").select("company", "component")
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return members.join(sizes.where(F.col("size") >= 2), "component").select("company", "component", "size")
