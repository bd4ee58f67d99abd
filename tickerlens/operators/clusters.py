"""Clustering companies by their trend vectors.

A relaxation of the similar-trend grouping: instead of linking companies within a fixed distance,
k-means (Spark ML, which runs its assignment and update steps as distributed aggregations) learns
``k`` centres of movement and assigns each company to the nearest one.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def trend_clusters_of(trends: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 40) -> DataFrame:
    """Assign each company with a complete trend to one of ``k`` k-means clusters.

    Returns ``company``, ``trend``, ``cluster`` and ``distance`` (Euclidean distance to the
    cluster's centre). Only the ``k`` centres reach the driver.
    """
    data = trends.select("company", "trend", array_to_vector(F.col("trend").cast("array<double>")).alias("features"))
    if data.isEmpty():
        return trends.select("company", "trend", F.lit(None).cast("int").alias("cluster"), F.lit(None).cast("double").alias("distance"))
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster").fit(data)
    centres = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in model.clusterCenters()])
    assigned = model.transform(data)
    centre = F.element_at(centres, F.col("cluster") + 1)
    sq = F.aggregate(
        F.zip_with(F.col("trend").cast("array<double>"), centre, lambda x, c: (x - c) * (x - c)),
        F.lit(0.0),
        lambda acc, v: acc + v,
    )
    return assigned.select("company", "trend", F.col("cluster").cast("int").alias("cluster"), F.sqrt(sq).alias("distance"))
