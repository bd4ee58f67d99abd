"""Nearest neighbours by Euclidean distance, with a vantage-point tree per shard of the vectors.

A node of the tree has a vantage point and splits the other points by their distance to it. By the
triangle inequality, a subtree whose points lie between ``low`` and ``high`` from the vantage point
has none nearer to a query than ``max(low - d, d - high)``, where d is the query's distance to it.
The subtree is skipped if ``factor`` times that is beyond the query's k-th nearest so far. Factor 1
never skips a neighbour; a larger factor skips more subtrees and may miss some.

All queries of a block go through a shard's tree together.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlens.llm.arrow_groups import groups

LEAF = 128


class Node(NamedTuple):
    """Points ``[start, end)`` in tree order; an inner node has its vantage point at ``start``."""

    start: int
    end: int
    children: tuple[tuple[float, float, Node], ...]


def build_tree(points: np.ndarray) -> tuple[Node, np.ndarray]:
    """The tree, and the order of the points that its nodes refer to."""
    order = np.arange(len(points))

    def split(start: int, end: int) -> Node:
        if end - start <= LEAF:
            return Node(start, end, ())
        away = distances(points[order[start : start + 1]], points[order[start + 1 : end]])[0]
        ranks = np.argsort(away, kind="stable")
        order[start + 1 : end] = order[start + 1 : end][ranks]
        away = away[ranks]
        middle = len(away) // 2
        parts = ((0, middle), (middle, len(away)))
        return Node(start, end, tuple((away[a], away[b - 1], split(start + 1 + a, start + 1 + b)) for a, b in parts))

    return split(0, len(points)), order


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances between all rows of ``a`` and of ``b``, from the differences themselves."""
    out = np.empty((len(a), len(b)))
    step = max(1, 2_000_000 // max(1, b.size))
    for i in range(0, len(a), step):
        gap = a[i : i + step, None, :] - b[None, :, :]
        out[i : i + step] = np.sqrt(np.einsum("ijk,ijk->ij", gap, gap))
    return out


def nearest(points: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
    """Ids and distances of the k nearest points of each query, nearest first, ties to smaller ids.

    A point with the query's own id isn't a candidate. Missing places have infinite distance.
    """
    tree, order = build_tree(points)
    points, ids = points[order], ids[order]
    best = np.full((len(queries), k), np.inf)
    names = np.full((len(queries), k), np.iinfo(np.int64).max)

    def take(start: int, end: int, who: np.ndarray, away: np.ndarray) -> None:
        away = np.where(ids[start:end] == query_ids[who, None], np.inf, away)
        better = away.min(axis=1) <= best[who, -1]
        who, away = who[better], away[better]
        all_away = np.concatenate([best[who], away], axis=1)
        all_names = np.concatenate([names[who], np.where(np.isinf(away), np.iinfo(np.int64).max, ids[start:end])], axis=1)
        ranks = np.lexsort((all_names, all_away), axis=1)[:, :k]
        best[who], names[who] = np.take_along_axis(all_away, ranks, 1), np.take_along_axis(all_names, ranks, 1)

    def visit(node: Node, who: np.ndarray) -> None:
        if not node.children:
            take(node.start, node.end, who, distances(queries[who], points[node.start : node.end]))
            return
        away = distances(queries[who], points[node.start : node.start + 1])
        take(node.start, node.start + 1, who, away)
        away = away[:, 0]
        (_, inner_high, inner), (outer_low, _, outer) = node.children
        near = away * 2 <= inner_high + outer_low
        for side, nodes in ((near, node.children), (~near, node.children[::-1])):
            for low, high, child in nodes:
                beyond = np.maximum(low - away, away - high) * factor
                # The margin is for rounding: a point exactly as far as the k-th must be seen.
                open_to = side & (beyond <= best[who, -1] * (1 + 1e-9) + 1e-12)
                if open_to.any():
                    visit(child, who[open_to])

    visit(tree, np.arange(len(queries)))
    return names, best


def usable(vector: Column) -> Column:
    """Whether a vector can be compared: no null or non-finite component, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int = 10, factor: float = 1.0, id_column: str = "vec_id", vector_column: str = "embedding", shard_rows: int = 8192, block_rows: int = 4096
) -> DataFrame:
    """The ``k`` nearest vectors of every vector for which ``is_query`` holds.

    Columns: ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (the distance, in double
    precision). Ties go to the smaller id. Vectors that are null, all zero, or hold null or non-finite
    components take no part, nor do rows without an id. Vectors are compared with those of the same
    length. Ids are integers; of rows that repeat an id, the smallest vector counts.
    """
    rows = (
        vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"), is_query.alias("asks"))
        .where(F.col("id").isNotNull() & usable(F.col("vector")))
        .groupBy("id")
        .agg(F.min("vector").alias("vector"), F.bool_or("asks").alias("asks"))
        .withColumn("size", F.size("vector"))
    )
    total, asking = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    shards, blocks = -(-total // shard_rows) or 1, -(-asking // block_rows) or 1
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    own = lambda count: F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
    points = rows.select("size", own(shards).alias("shard"), every(blocks).alias("block"), F.lit(False).alias("asks"), "id", "vector")
    queries = rows.where("asks").select("size", every(shards).alias("shard"), own(blocks).alias("block"), F.lit(True).alias("asks"), "id", "vector")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, 3):
            asks = group.column(3).to_numpy(zero_copy_only=False)
            ids = group.column(4).to_numpy()
            data = group.column(5).flatten().to_numpy().reshape(len(ids), -1)
            if asks.all() or not asks.any():
                continue
            names, away = nearest(data[~asks], ids[~asks], data[asks], ids[asks], k, factor)
            found = np.isfinite(away)
            query = np.broadcast_to(ids[asks][:, None], away.shape)
            yield pa.RecordBatch.from_arrays([pa.array(x[found]) for x in (query, names, away)], ["query_id", "vec_id", "score"])

    keys = ["size", "shard", "block"]
    found = points.union(queries).repartition(*keys).sortWithinPartitions(*keys).mapInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
