"""Exact k-means rounds over integer vectors, with a file of vector approximations (VA-file).

Each dimension is cut into cells, and a vector's approximation holds its cell in every dimension in
one byte. In a round, tables of the cells' bounds give an interval for every vector's distance to every
centroid. If the interval of one centroid lies below all others, it is the nearest. The full vector
is fetched only where intervals overlap, or where the vector moves to another cluster and the sums
of both clusters change.

The intervals are those of ``|x - c|**2 - |x - r|**2`` with a reference point r amid the centroids. What
is subtracted is the same for all centroids and leaves a sum without squares of x, so the intervals
are several times narrower. All arithmetic is on whole numbers, which doubles hold exactly.

Vectors are dealt by a row number once. A fetch sends the numbers asked for to where the vectors lie,
not the vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens.llm.arrow_groups import bytes_column, bytes_matrix
from tickerlens.sources.storage import work_path

#: Cells per dimension: 6 bits. With fewer, most intervals overlap in 64 dimensions.
CELLS = 64
#: Tasks that add up what all tasks of a round report.
SUMMING_TASKS = 8
#: Largest whole number of a component for which squared distances stay exact.
LARGEST = 1 << 21

RESULT = "cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


class Cells(NamedTuple):
    """Per dimension: the first value of every cell but the lowest, and each cell's least and greatest value."""

    starts: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(s, x, "right") for s, x in zip(self.starts, vectors.T)], axis=1).astype(np.uint8)

    def bounds(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        places = np.arange(codes.shape[1])
        return self.low[places, codes], self.high[places, codes]


def make_cells(low: np.ndarray, high: np.ndarray, mean: np.ndarray, spread: np.ndarray, count: int = CELLS) -> Cells:
    """Cells of equal width over 2.5 standard deviations to both sides, and one beyond at each end."""
    starts = np.ceil(np.linspace(mean - 2.5 * spread, mean + 2.5 * spread, count - 1, axis=1))
    return Cells(starts, np.column_stack([np.minimum(low, starts[:, 0]), starts]), np.column_stack([starts - 1, np.maximum(high, starts[:, -1])]))


def distance_intervals(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the distance to each centroid, less that to a reference point, for vectors between ``low`` and ``high``."""
    reference = np.floor(centroids.mean(axis=0))
    slope = -2.0 * (centroids - reference)
    up, down = np.maximum(slope, 0).T, np.minimum(slope, 0).T
    constant = (centroids**2).sum(axis=1) - (reference**2).sum()
    return low @ up + high @ down + constant, high @ up + low @ down + constant


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (vectors**2).sum(axis=1)[:, None] - 2 * vectors @ centroids.T + (centroids**2).sum(axis=1)


def integer_vectors(vectors: DataFrame, id_column: str, vector_column: str, dimensions: int, scale: int) -> DataFrame:
    """``id`` and ``vector`` (whole numbers) of the vectors that take part."""
    scaled = F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale))
    inside = F.forall(vector_column, lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LARGEST, F.lit(False)))
    kept = vectors.where((F.size(vector_column) == dimensions) & inside)
    return kept.select(F.col(id_column).cast("long").alias("id"), scaled.cast("array<int>").alias("vector"))


def rows_of(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def matrix(column: pa.Array) -> np.ndarray:
    return rows_of(column).astype(np.float64)


def measured_cells(vectors: DataFrame) -> Cells:
    """Cells that fit all vectors; a few numbers per dimension reach the driver."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for batch in batches:
            if len(batch):
                x = matrix(batch.column(0))
                found.append([x.min(0), x.max(0), x.sum(0), (x**2).sum(0), np.full(x.shape[1], len(x))])
        if found:
            low, high, *sums = np.stack(found, axis=1)
            columns = [low.min(0), high.max(0), *(s.sum(0) for s in sums)]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(columns[0])), pa.int32()), *map(pa.array, columns)], ["place", "low", "high", "total", "squares", "n"])

    parts = vectors.select("vector").mapInArrow(measure, "place int, low double, high double, total double, squares double, n double")
    sums = [F.sum(c).alias(c) for c in ("total", "squares", "n")]
    rows = parts.groupBy("place").agg(F.min("low").alias("low"), F.max("high").alias("high"), *sums).orderBy("place").collect()
    low, high, total, squares, n = np.array([r[1:] for r in rows]).T
    return make_cells(low, high, total / n, np.sqrt(np.maximum(squares / n - (total / n) ** 2, 0.01)))


def compare(state: DataFrame, cells: Cells, centroids: np.ndarray) -> DataFrame:
    """``state`` with ``nearest``, the cluster as far as the approximations tell it (else -1)."""

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                low, high = distance_intervals(*cells.bounds(bytes_matrix(batch.column(1), np.uint8)), centroids)
                open_to = low <= high.min(axis=1)[:, None]
                nearest = np.where(open_to.sum(axis=1) == 1, open_to.argmax(axis=1), -1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nearest, pa.int32())], ["row", "cells", "cluster", "nearest"])

    return state.mapInArrow(decide, "row long, cells binary, cluster int, nearest int")


def settle(asked: DataFrame, centroids: np.ndarray) -> DataFrame:
    """The nearest centroid of fetched vectors, and per task one row with the changes of all clusters.

    That row has no ``row``. Its ``changes`` hold for each cluster what the sums of its vectors and
    their number gain.
    """
    k, dimensions = centroids.shape

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        changes = np.zeros((k, dimensions + 1), np.int64)
        names = ["row", "cells", "cluster", "changes"]
        for batch in batches:
            if not len(batch):
                continue
            vectors = matrix(batch.column(3))
            after = squared_distances(vectors, centroids).argmin(axis=1)
            before = batch.column(2).to_numpy(zero_copy_only=False)
            counted = np.column_stack([vectors, np.ones(len(vectors))]).astype(np.int64)
            moved = before != after
            np.add.at(changes, after[moved], counted[moved])
            left = moved & (before >= 0)
            np.subtract.at(changes, before[left], counted[left])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(after, pa.int32()), pa.nulls(len(batch), pa.list_(pa.int64()))], names)
        yield pa.RecordBatch.from_arrays([pa.array([None], pa.int64()), pa.array([None], pa.binary()), pa.array([None], pa.int32()), pa.array([changes.ravel()])], names)

    return asked.mapInArrow(move, "row long, cells binary, cluster int, changes array<long>")


def summed(rows: DataFrame) -> np.ndarray:
    """The sum of lists of equal length, one from each task of a step, added up by SUMMING_TASKS tasks."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [rows_of(batch.column(0)).sum(axis=0) for batch in batches if len(batch)]
        if parts:
            yield pa.RecordBatch.from_arrays([pa.array([np.sum(parts, axis=0)])], ["changes"])

    return np.sum([row["changes"] for row in rows.repartition(SUMMING_TASKS).mapInArrow(add, "changes array<long>").collect()], axis=0, dtype=np.int64)


def measure_distances(members: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``id``, the nearest centroid ``cluster`` and the squared ``distance`` to it."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                nearest = batch.column(1).to_numpy(zero_copy_only=False).copy()
                vectors = matrix(batch.column(2))
                unsure = nearest < 0
                nearest[unsure] = squared_distances(vectors[unsure], centroids).argmin(axis=1)
                away = ((vectors - centroids[nearest]) ** 2).sum(axis=1)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(nearest, pa.int32()), pa.array(away.astype(np.int64))], ["id", "cluster", "distance"])

    return members.mapInArrow(measure, "id long, cluster int, distance long")


def cluster_vectors(
    vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", clusters: int = 40, rounds: int = 5, dimensions: int = 64, scale: int = 256, seed: str = "2"
) -> DataFrame:
    """Assign vectors to centroids after some rounds of k-means on whole numbers.

    A component x becomes ``floor(scale * x)``. The first centroids are the ``clusters`` vectors with
    the smallest SHA-256 of ``<seed>:<id>``, in that order. Each of ``rounds`` rounds assigns every vector
    to its nearest centroid, ties to the smaller number, and replaces centroids by the floored means of
    their vectors; an empty one stays. Then vectors are assigned once more.

    Returns a row per vector: its id, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and
    ``inertia`` (distances summed over its cluster and over all) and ``centroid_sha256``, the hash of its
    centroid's components joined by commas. Left out are vectors that are null, have another number of
    dimensions, hold a null or non-finite component, or one of 2**21 or more once scaled. With fewer
    vectors than ``clusters`` each is a first centroid; without any there are no rows. Rows that repeat
    an id are vectors of their own. Other columns are ignored.
    """
    spark = vectors.sparkSession
    folder = work_path(spark, "vector_clusters")
    integer_vectors(vectors, id_column, vector_column, dimensions, scale).withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/given")
    given = spark.read.parquet(f"{folder}/given")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = given.orderBy(order.asc_nulls_last(), "vector").limit(clusters).collect()
    if not first:
        return spark.createDataFrame([], f"{id_column} long, {RESULT}")
    centroids = np.array([r["vector"] for r in first], np.float64)
    cells = measured_cells(given)

    def approximate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                codes = cells.codes(matrix(batch.column(1)))
                yield pa.RecordBatch.from_arrays([batch.column(0), bytes_column(codes), pa.array(np.full(len(batch), -1), pa.int32())], ["row", "cells", "cluster"])

    given.select("row", "vector").mapInArrow(approximate, "row long, cells binary, cluster int").write.parquet(f"{folder}/state")
    state = spark.read.parquet(f"{folder}/state")
    dealt = given.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "row").sortWithinPartitions("row").checkpoint()
    totals = np.zeros((len(centroids), dimensions + 1), np.int64)
    for number in range(rounds):
        compare(state, cells, centroids).write.parquet(f"{folder}/{number}/compared")
        compared = spark.read.parquet(f"{folder}/{number}/compared")
        asked = compared.where("nearest <> cluster OR nearest < 0")
        settle(asked.select("row", "cells", "cluster").join(dealt.select("row", "vector"), "row"), centroids).write.parquet(f"{folder}/{number}/settled")
        settled = spark.read.parquet(f"{folder}/{number}/settled")
        totals += summed(settled.where("row IS NULL").select("changes")).reshape(totals.shape)
        filled = totals[:, -1] > 0
        centroids[filled] = totals[filled, :-1] // totals[filled, -1:]
        state = compared.where("nearest = cluster AND nearest >= 0").select("row", "cells", "cluster").union(settled.where("row IS NOT NULL").select("row", "cells", "cluster"))

    members = compare(state, cells, centroids).select("row", "nearest").join(dealt, "row")
    measure_distances(members.select("id", "nearest", "vector"), centroids).write.parquet(f"{folder}/assigned")
    assigned = spark.read.parquet(f"{folder}/assigned")
    inertia = {r["cluster"]: r["inertia"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    hashes = [hashlib.sha256(",".join(str(int(x)) for x in c).encode()).hexdigest() for c in centroids]
    rows = [(c, total, sum(inertia.values()), hashes[c]) for c, total in inertia.items()]
    totals_of = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(totals_of), "cluster").select(F.col("id").alias(id_column), *[c.split()[0] for c in RESULT.split(", ")])
