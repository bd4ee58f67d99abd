"""Company names that differ by a few letters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Where the parts of a text of ``size`` letters begin, as SQL; part ``parts`` begins behind the last letter.
PART_START = "size * {part} div {parts}"


def similar_texts(texts: DataFrame, distance: int = 2) -> DataFrame:
    """Pairs of different texts that at most ``distance`` inserted, deleted or replaced letters tell apart.

    ``texts`` has the column ``text``. If a text is cut into one part more than letters may differ, one
    part stands unchanged in the other text, shifted by at most ``distance`` letters. Texts that share a part at
    such a place are compared; others aren't. Returns ``text_a``, ``text_b`` (the longer one; of equally
    long ones the greater) and ``distance``.
    """
    parts = distance + 1
    distinct = texts.select("text").distinct().withColumn("size", F.length("text"))
    part = F.expr(f"inline(transform(sequence(0, {distance}), part -> struct(part, {PART_START.format(part='part', parts=parts)} AS start, {PART_START.format(part='(part + 1)', parts=parts)} AS stop)))")
    kept = distinct.select("text", "size", part).select(F.col("text").alias("text_a"), "size", "part", F.expr("substr(text, start + 1, stop - start)").alias("letters"))
    wanted = distinct.select(F.col("text").alias("text_b"), F.explode(F.sequence(F.greatest(F.lit(0), F.col("size") - distance), F.col("size"))).alias("size"))
    places = wanted.select("text_b", "size", part).select("text_b", "size", "part", "start", "stop", F.explode(F.sequence(F.lit(0), F.lit(2 * distance))).alias("shift"))
    begin = F.col("start") + F.col("shift") - distance
    probes = places.where(begin >= 0).select("text_b", "size", "part", F.substr("text_b", begin.cast("int") + 1, (F.col("stop") - F.col("start")).cast("int")).alias("letters")).distinct()
    met = kept.join(probes, ["size", "part", "letters"]).where((F.length("text_b") > F.col("size")) | (F.col("text_b") > F.col("text_a")))
    compared = met.select("text_a", "text_b").distinct().withColumn("distance", F.levenshtein("text_a", "text_b", distance))
    return compared.where(F.col("distance") >= 0)


def renamed_companies(listings: DataFrame, distance: int = 2) -> DataFrame:
    """Pairs of names that may be one company: ``name_a``, ``name_b``, ``distance``, ``same_ticker``.

    ``listings`` has ``ticker`` and ``name``, in any number of versions. Case and spaces at the ends don't
    count as differences, so names that differ in nothing else have distance 0. ``same_ticker`` tells
    whether some ticker is listed under both names.
    """
    held = listings.select("ticker", "name").distinct()
    names = held.select("name").distinct().withColumn("text", F.trim(F.lower("name")))
    pairs = similar_texts(names, distance)
    same = names.select("text").distinct().select(F.col("text").alias("text_a"), F.col("text").alias("text_b"), F.lit(0).alias("distance"))
    first, second = (names.select(F.col("name").alias(f"name_{s}"), F.col("text").alias(f"text_{s}")) for s in "ab")
    both = pairs.unionByName(same).join(first, "text_a").join(second, "text_b")
    both = both.where((F.col("distance") > 0) | (F.col("name_a") < F.col("name_b")))
    ordered = both.select(F.least("name_a", "name_b").alias("name_a"), F.greatest("name_a", "name_b").alias("name_b"), "distance")
    a, b = (held.select("ticker", F.col("name").alias(f"name_{s}")) for s in "ab")
    shared = a.join(b, "ticker").where("name_a < name_b").select("name_a", "name_b").distinct().withColumn("same_ticker", F.lit(True))
    return ordered.join(shared, ["name_a", "name_b"], "left").select("name_a", "name_b", "distance", F.coalesce("same_ticker", F.lit(False)).alias("same_ticker"))
