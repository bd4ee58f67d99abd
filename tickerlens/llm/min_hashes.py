"""Near-duplicate documents through circulant MinHash signatures.

All coordinates of a signature come from two permutations. The first gives every shingle a place on a
circle of POSITIONS places. The second gives every place a value, and is shifted along the circle by
one place for each further coordinate. A coordinate is the least value over the shingles of a text.
The values that a shingle has in all coordinates thus lie side by side in one table.

1. Coordinates are banded: BANDS times ROWS of them make a bucket each. Two texts with a similarity
   of 0.8 share none of their buckets once in 200,000 times, more similar ones less often.
2. Texts with equal sets of shingles are one node from here on.
3. Nodes that share buckets are linked into neighbourhoods. Before buckets are sent between tasks,
   each run of nodes keeps one node for every bucket and links the others to it, so a bucket that
   many texts share stays small.
4. Within a neighbourhood, nodes that share a bucket are compared on their full sets of shingles.
   Large neighbourhoods are cut by set size and into blocks, and each pair of blocks is a task.
5. Connected components over the confirmed links give the groups.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlens.llm.arrow_groups import list_column
from tickerlens.llm.near_copies import BLOCK_SHINGLES, similar_pairs
from tickerlens.llm.words import mix, shingle_sets
from tickerlens.operators.graph import connected_components
from tickerlens.sources.storage import checkpoint_dir

BANDS, ROWS = 40, 6
POSITIONS = 1 << 20
#: Shingles whose values are looked up at a time.
AT_ONCE = 4096

_circle: np.ndarray | None = None
_FACTORS = np.random.Generator(np.random.PCG64(21)).integers(0, 1 << 63, (BANDS, ROWS), np.uint64) * np.uint64(2) + np.uint64(1)


def shifted_values() -> np.ndarray:
    """Row p holds the values of place p under the second permutation and all its shifts."""
    global _circle
    if _circle is None:
        values = np.random.Generator(np.random.PCG64(22)).permutation(POSITIONS).astype(np.uint32)
        _circle = np.concatenate([values, values[: BANDS * ROWS]])
    return np.lib.stride_tricks.sliding_window_view(_circle, BANDS * ROWS)


def signature(tokens: np.ndarray) -> np.ndarray:
    """The coordinates of a set of 64-bit shingle hashes that isn't empty."""
    places = (mix(tokens) >> np.uint64(44)).astype(np.int64)
    values = shifted_values()
    return np.min([values[places[i : i + AT_ONCE]].min(axis=0) for i in range(0, len(places), AT_ONCE)], axis=0)


def buckets(tokens: np.ndarray) -> np.ndarray:
    """One 64-bit key per band."""
    bands = signature(tokens).reshape(BANDS, ROWS).astype(np.uint64)
    return mix((bands * _FACTORS).sum(axis=1, dtype=np.uint64))


def confirmed_pairs(tokens: np.ndarray, sizes: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Pairs (i, j) of similar sets that share a bucket, enough to connect all that such pairs connect.

    ``tokens`` holds the distinct shingles of every set, one set after the other, and ``sizes`` their
    numbers, all at least 1. A group is explored from its first set: each set found is compared with
    those in its buckets that no group has yet. No pair is compared twice.
    """
    ends = np.cumsum(sizes)
    starts = (ends - sizes).tolist()
    ends, sizes = ends.tolist(), sizes.tolist()
    keys = [buckets(tokens[a:b]).tolist() for a, b in zip(starts, ends)]
    waiting = defaultdict(list)
    for i, own in enumerate(keys):
        for key in own:
            waiting[key].append(i)
    distinct, numbers = np.unique(tokens, return_inverse=True)
    held = np.zeros(len(distinct), bool)
    taken = [False] * len(sizes)
    found = []
    for first in range(len(sizes)):
        if taken[first]:
            continue
        taken[first] = True
        group = [first]
        while group:
            i = group.pop()
            others = set()
            for key in keys[i]:
                if len(waiting[key]) > 1:
                    waiting[key] = [j for j in waiting[key] if not taken[j]]
                    others.update(waiting[key])
            own = numbers[starts[i] : ends[i]]
            held[own] = True
            for j in others:
                if 100 * min(sizes[i], sizes[j]) < percent * max(sizes[i], sizes[j]):
                    continue
                common = int(np.count_nonzero(held[numbers[starts[j] : ends[j]]]))
                if 100 * common >= percent * (sizes[i] + sizes[j] - common):
                    taken[j] = True
                    group.append(j)
                    found.append((i, j))
            held[own] = False
    return found


def set_buckets(texts: DataFrame, words: int) -> DataFrame:
    """Per document: ``id``, ``n`` (set size), a 128-bit print of the set, and its buckets."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, prints, keys = [], [], []
            for tokens in shingle_sets(batch.column(1), words):
                sizes.append(len(tokens))
                prints.append([tokens.sum(dtype=np.uint64), mix(tokens).sum(dtype=np.uint64)])
                keys.append(buckets(tokens) if len(tokens) else tokens)
            a, b = mix(np.array(prints, np.uint64).reshape(-1, 2)).view(np.int64).T
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(a), pa.array(b), list_column(keys)], ["id", "n", "print_a", "print_b", "buckets"])

    return texts.mapInArrow(profile, "id long, n long, print_a long, print_b long, buckets array<long>")


def bucket_links(nodes: DataFrame) -> DataFrame:
    """Links ``src``, ``dst`` that connect all nodes with a common bucket. ``nodes`` has ``id`` and ``buckets``."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            ids = np.repeat(batch.column(0).to_numpy(), BANDS)
            keys, first, place = np.unique(batch.column(1).flatten().to_numpy(), return_index=True, return_inverse=True)
            leaders = ids[first]
            # A node that isn't its bucket's first here meets that one in a bucket of their own.
            pairs = np.unique(np.column_stack([ids, leaders[place]])[ids != leaders[place]].reshape(-1, 2), axis=0)
            own = mix(mix(pairs[:, 0].astype(np.uint64)) + pairs[:, 1].astype(np.uint64)).view(np.int64)
            columns = [np.concatenate([keys, own, own]), np.concatenate([leaders, pairs[:, 0], pairs[:, 1]])]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["bucket", "id"])

    met = nodes.select("id", "buckets").mapInArrow(gather, "bucket long, id long")
    least = F.min("id").over(Window.partitionBy("bucket"))
    return met.select("id", least.alias("dst")).where("id <> dst").select(F.col("id").alias("src"), "dst").distinct()


def deduplicate(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5, percent: int = 80, block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """Group near copies, and keep the document with the smallest id of each group.

    Returns one row per row of ``documents``: ``doc_id``, ``n_shingles`` (distinct shingles of
    ``words`` words; a shorter text is one shingle, a text without words has none), ``component_id``
    (the smallest id reached through texts that share at least ``percent`` % of their shingles) and
    ``kept``. Ids are integers. Texts without words, null texts included, are linked with nothing. A row
    without an id is linked with nothing, has no component and isn't kept. Rows that repeat an id are
    rows of one document. Other columns are ignored.
    """
    checkpoint_dir(documents.sparkSession)
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    profiles = set_buckets(texts, words).checkpoint()

    prints = ["print_a", "print_b"]
    same_set = profiles.where("n > 0 AND id IS NOT NULL").groupBy(*prints).agg(F.min("id").alias("node"))
    chosen = profiles.where("n > 0").join(same_set.select(F.col("node").alias("id")), "id", "left_semi")
    links = bucket_links(chosen).checkpoint()
    around = connected_components(links.select(F.explode(F.array("src", "dst")).alias("node")), links)
    members = around.join(chosen.groupBy(F.col("id").alias("node")).agg(F.max("n").alias("n")), "node")
    confirmed = similar_pairs(texts, members, words, percent, block_shingles, confirmed_pairs).checkpoint()
    labels = connected_components(confirmed.select(F.explode(F.array("src", "dst")).alias("node")), confirmed)

    found = same_set.join(labels, "node", "left").select(*prints, F.coalesce("component", "node").alias("component"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return profiles.join(found, prints, "left").select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(False)).alias("kept")
    )
