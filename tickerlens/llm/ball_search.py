"""Exact ranked search over texts, with a ball tree over sparse vectors of term weights.

A document's vector holds, for each term of the queries, how much an occurrence counts in a document of
its length. A query's score is its inner product with that vector, in whole numbers.

A node of the tree has the centroid of its documents and the radius around it. No document of the node
scores more than the query's product with the centroid plus the query's length times the radius; both
are rounded up. Each query takes the node with the highest such bound first, and stops when that is
below its k-th best score. Documents in leaves are scored exactly.

For the balls, a term's weight is shared equally between both vectors: each has its square root as a
factor. Terms that stand in most documents then hardly widen them. With thousands of terms balls are
still wide, since they allow for a document that has nothing but the query's terms. A node therefore
also has the greatest value of every term among its documents, and the lower of both bounds counts.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlens.llm.arrow_groups import list_column
from tickerlens.llm.words import text_slices, words_of
from tickerlens.sources.storage import work_path

LEAF = 64
#: Queries are searched together as long as they have no more different terms than this.
TERMS_AT_ONCE = 8192
#: A tree holds about this many term counts, and its centroids as many numbers.
TREE_ENTRIES = 2_000_000

#: Terms consist of ASCII letters and digits and of all characters beyond ASCII.
BETWEEN_TERMS = np.array([byte < 128 and not chr(byte).isalnum() for byte in range(256)])


class Rows(NamedTuple):
    """Sparse vectors: row i has ``terms`` and ``values`` from ``starts[i]`` to ``starts[i + 1]``."""

    starts: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> Rows:
        sizes = self.starts[rows + 1] - self.starts[rows]
        starts = np.concatenate([[0], np.cumsum(sizes)])
        places = np.repeat(self.starts[rows] - starts[:-1], sizes) + np.arange(starts[-1])
        return Rows(starts, self.terms[places], self.values[places])

    def dot(self, dense: np.ndarray) -> np.ndarray:
        return np.add.reduceat(self.values * dense[self.terms], self.starts[:-1])


class Ball(NamedTuple):
    """A node; a leaf has the exact vectors ``rows`` of the documents ``ids``, others have ``parts``.

    ``peaks`` holds the greatest value of each term.
    """

    centroid: np.ndarray
    radius: float
    peaks: np.ndarray
    parts: tuple[Ball, ...]
    ids: np.ndarray | None = None
    rows: Rows | None = None


def build(ids: np.ndarray, rows: Rows, roots: np.ndarray) -> Ball:
    """A ball tree over documents with at least one term each. ``roots`` are the factors of the terms."""
    scaled = Rows(rows.starts, rows.terms, rows.values * roots[rows.terms])
    squares = np.add.reduceat(scaled.values**2, scaled.starts[:-1])

    def node(members: np.ndarray) -> Ball:
        part, own = scaled.take(members), squares[members]
        centroid = np.bincount(part.terms, part.values, len(roots)) / len(members)
        size = centroid @ centroid
        away = own - 2 * part.dot(centroid) + size
        radius = math.sqrt(max(0.0, away.max()) + 1e-9 * (own.max() + size))
        if len(members) <= LEAF:
            leaf, peaks = rows.take(members), np.zeros(len(roots), np.int64)
            np.maximum.at(peaks, leaf.terms, leaf.values)
            return Ball(centroid, radius, peaks, (), ids[members], leaf)
        far = part.take(away.argmax(keepdims=True))
        first = np.bincount(far.terms, far.values, len(roots))
        products = part.dot(first)
        other = part.take((own - 2 * products).argmax(keepdims=True))
        order = np.argsort(products - part.dot(np.bincount(other.terms, other.values, len(roots))), kind="stable")
        middle = len(members) // 2
        left, right = node(members[order[:middle]]), node(members[order[middle:]])
        return Ball(centroid, radius, np.maximum(left.peaks, right.peaks), (left, right))

    return node(np.arange(len(ids)))


class Best:
    """The k best documents of a query so far: highest score first, ties to the smaller id."""

    def __init__(self, k: int) -> None:
        self.k, self.ids, self.scores = k, np.empty(0, np.int64), np.empty(0, np.int64)

    @property
    def least(self) -> int:
        """A document must score at least this to get in."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.least
        if good.any():
            ids, scores = np.concatenate([self.ids, ids[good]]), np.concatenate([self.scores, scores[good]])
            order = np.lexsort((ids, -scores))[: self.k]
            self.ids, self.scores = ids[order], scores[order]


def search(tree: Ball, terms: np.ndarray, weights: np.ndarray, roots: np.ndarray, best: Best) -> None:
    """Add to ``best`` what the tree has for the query ``terms``. ``weights`` are those of all terms."""
    own, factors = roots[terms], weights[terms]
    length = math.sqrt(factors.sum())
    wanted = np.zeros(len(weights), np.int64)
    wanted[terms] = factors

    def bound(ball: Ball) -> float:
        around = (own @ ball.centroid[terms] + length * ball.radius) * (1 + 1e-9) + 1
        return min(around, int(factors @ ball.peaks[terms]))

    queue = [(-bound(tree), 0, tree)]
    number = 0
    while queue and -queue[0][0] >= best.least:
        ball = heapq.heappop(queue)[2]
        for part in ball.parts:
            number += 1
            heapq.heappush(queue, (-bound(part), number, part))
        if ball.rows is not None:
            best.add(ball.ids, ball.rows.dot(wanted))


def terms_of(column: pa.Array) -> Iterator[np.ndarray]:
    """For each text its terms as 64-bit hashes, repeats included."""
    for texts in text_slices(column):
        words = words_of(texts, BETWEEN_TERMS)
        bounds = np.searchsorted(words.text, np.arange(len(texts) + 1)).tolist()
        for a, b in zip(bounds[:-1], bounds[1:]):
            yield words.hash[a:b]


def count_terms(texts: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """How often each document has each term of ``vocabulary``, and its number of terms ``n``.

    One more row per task has in ``totals`` how many documents have each term, how many have any
    term at all, and the number of all terms.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(vocabulary) + 2, np.int64)
        names = ["id", "n", "terms", "times", "totals"]
        for batch in batches:
            sizes, terms, times = [], [], []
            for hashes in terms_of(batch.column(1)):
                place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                found, often = np.unique(place[vocabulary[place] == hashes], return_counts=True)
                totals[found] += 1
                sizes.append(len(hashes))
                terms.append(found)
                times.append(often)
            totals[-2] += np.count_nonzero(sizes)
            totals[-1] += sum(sizes)
            columns = [batch.column(0), pa.array(sizes, pa.int64()), list_column(terms), list_column(times), pa.nulls(len(batch), pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names)
        nothing = [pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), pa.nulls(1, pa.list_(pa.int64())), pa.nulls(1, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays([*nothing, pa.array([totals])], names)

    counted = texts.mapInArrow(count, "id long, n long, terms array<long>, times array<long>, totals array<long>")
    return counted.select("id", "n", F.col("terms").cast("array<int>"), F.col("times").cast("array<int>"), "totals")


def query_blocks(queries: DataFrame, terms_at_once: int) -> Iterator[dict[int | None, np.ndarray]]:
    """The queries' ids and distinct terms, in blocks. Rows that repeat an id are one query."""
    block: dict[int | None, np.ndarray] = {}
    held = 0
    for row in queries.orderBy("id").toLocalIterator():
        terms = np.unique(next(terms_of(pa.array([row["text"]], pa.string()))))
        if held and held + len(terms) > terms_at_once and row["id"] not in block:
            yield block
            block, held = {}, 0
        block[row["id"]] = np.union1d(block[row["id"]], terms) if row["id"] in block else terms
        held += len(terms)
    if held:
        yield block


def rank_block(texts: DataFrame, block: dict[int | None, np.ndarray], k: int) -> DataFrame:
    """Each task's k best documents for each query of the block: ``item``, ``doc``, ``score``."""
    spark, path = texts.sparkSession, work_path(texts.sparkSession, "ranked_search")
    vocabulary = np.unique(np.concatenate(list(block.values())))
    count_terms(texts, vocabulary).write.parquet(path)
    counted = spark.read.parquet(path)
    summed = counted.where("totals IS NOT NULL").select(F.posexplode("totals").alias("place", "total")).groupBy("place").agg(F.sum("total").alias("total"))
    totals = np.zeros(len(vocabulary) + 2, np.int64)
    for row in summed.collect():
        totals[row["place"]] = row["total"]
    documents, all_terms = totals[-2:].tolist()
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in totals[:-2].tolist()], np.int64)
    roots = np.sqrt(weights)
    wanted = [(item, np.searchsorted(vocabulary, terms)) for item, terms in block.items() if len(terms)]
    entries = max(LEAF, TREE_ENTRIES // len(vocabulary) * LEAF // 2)  # documents whose tree has that many numbers in centroids

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in wanted]
        for ids, rows in document_runs(batches, documents, all_terms, entries):
            tree = build(ids, rows, roots)
            for (_, terms), found in zip(wanted, best):
                search(tree, terms, weights, roots, found)
        for (item, _), found in zip(wanted, best):
            yield pa.RecordBatch.from_arrays([pa.array([item] * len(found.ids), pa.int64()), pa.array(found.ids), pa.array(found.scores)], ["item", "doc", "score"])

    held = counted.where("id IS NOT NULL AND size(terms) > 0").select("id", "n", "terms", "times")
    return held.mapInArrow(rank, "item long, doc long, score long")


def document_runs(batches: Iterator[pa.RecordBatch], documents: int, all_terms: int, most: int) -> Iterator[tuple[np.ndarray, Rows]]:
    """Ids and vectors of as many documents as one tree takes."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        for start in range(0, len(batch), most):
            part = batch.slice(start, most)
            if held and (sum(map(len, held)) + len(part) > most or sum(len(b.column(2).flatten()) for b in held) > TREE_ENTRIES):
                yield vectors(pa.concat_batches(held), documents, all_terms)
                held = []
            held.append(part)
    if sum(map(len, held)):
        yield vectors(pa.concat_batches(held), documents, all_terms)


def vectors(batch: pa.RecordBatch, documents: int, all_terms: int) -> tuple[np.ndarray, Rows]:
    """What each term counts in each document: more for repeats, less in long documents."""
    n = batch.column(1).to_numpy()
    starts = np.concatenate([[0], np.cumsum(batch.column(2).value_lengths().to_numpy())])
    times = batch.column(3).flatten().to_numpy().astype(np.int64)
    length = np.repeat(100 - 90 + 90 * n * documents // all_terms, np.diff(starts))
    return batch.column(0).to_numpy(), Rows(starts, batch.column(2).flatten().to_numpy(), 1_000_000_000 * times // (1000 * times + 8 * length))


def best_documents(
    documents: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
    query_id: str = "item_id",
    query_text: str = "text",
    terms_at_once: int = TERMS_AT_ONCE,
) -> DataFrame:
    """The k documents that score highest for each query: ``item_id``, ``rank``, ``doc_id``, ``score``.

    Terms are runs of ASCII letters, digits and characters beyond ASCII; A-Z count as a-z. A term that
    stands in df of the N documents with terms weighs ``floor(1000 * ln((2 * N + 2) / (2 * df + 1)))``. An
    occurrence counts less the longer its document is and the more often it repeats.

    Only scores above 0 are returned, so queries without known terms have no rows. Equal scores rank by
    ascending id. Null texts have no terms. Documents without an id count in the statistics, but
    aren't returned; rows that repeat an id are documents of their own. Other columns are ignored.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    asked = queries.select(F.col(query_id).cast("long").alias("id"), F.col(query_text).cast("string").alias("text"))
    found = spark.createDataFrame([], "item long, doc long, score long")
    for block in query_blocks(asked, terms_at_once):
        found = found.union(rank_block(texts, block, k))
    order = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc"))
    ranked = found.withColumn("rank", order).where(F.col("rank") <= k)
    return ranked.select(F.col("item").alias(query_id), "rank", F.col("doc").alias(id_column), "score")
