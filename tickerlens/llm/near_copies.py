"""Near-duplicate documents: an exact Jaccard join over word shingles.

Two documents are linked when their sets of distinct shingles have at least the given similarity.
The result labels every document with the smallest document id that it reaches through links.

1. A fixed-size table of shingle frequencies, counted over all documents, ranks shingles from rare
   to common. In a large collection most of its bins are full of rare shingles, among which one that
   dozens of texts have doesn't show. So the rarest shingles by that table are counted one by one, and
   the more different sets have them, the later they come.
2. Texts with equal sets are one node from here on, so exact copies cost one row each.
3. Two similar sets always share one of their rarest shingles: of a set with n shingles, the
   ``n - ceil(similarity * n) + 1`` rarest are enough. Nodes that share such a shingle are linked
   into neighbourhoods, unless their sizes, the shingle's place in both orders or the bitmaps of
   their sets rule the similarity out.
4. Each neighbourhood is searched by signature trees (``signature_tree``). A large one is cut by set
   size and then into blocks, and every pair of blocks is searched by a tree of its own.
5. Connected components over the links found give the labels.

No step leaves out a pair: ranks only decide how much work there is.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlens.llm.arrow_groups import groups, list_column
from tickerlens.llm.signature_tree import connecting_pairs
from tickerlens.llm.words import mix, shingle_sets
from tickerlens.operators.graph import connected_components
from tickerlens.sources.storage import checkpoint_dir

#: Shingles are counted in this many hashed bins, sent between tasks in pieces.
BINS, PIECES = 1 << 20, 64
#: A block searched by one tree holds about this many shingles (8 bytes each).
BLOCK_SHINGLES = 2_000_000
#: Shingles that more different sets than these have are told from rarer ones, by their hashes, of which
#: there are so many. They are counted in so many parts.
OFTEN, UNKNOWN, MARKS, PARTS = (4, 16), 3, 1 << 26, 1 << 10
#: Up to this many sets with a common rare shingle are compared by their bitmaps, each with each.
FEW = 16
#: Ids of texts to be moved are first told from others by their hashes, of which there are so many.
ID_HASHES = 1 << 20


def shingle_ranks(texts: DataFrame, words: int) -> np.ndarray:
    """A rank from rare (0) to common (255) for each of the BINS bins of shingle hashes.

    ``texts`` has the one column ``text``. What reaches the driver is a megabyte, however many
    documents there are.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BINS, np.int64)
        for batch in batches:
            pending, held = [], 0
            for tokens in shingle_sets(batch.column(0), words):
                pending.append(tokens)
                held += len(tokens)
                if held > BINS:
                    total += _binned(pending)
                    pending, held = [], 0
            if pending:
                total += _binned(pending)
        yield _pieces(total)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                width = len(counts) * PIECES // BINS
                totals[piece] = totals.get(piece, 0) + np.frombuffer(counts, f"u{width}").astype(np.int64)
        ranks = [np.minimum(255, 8 * np.log2(1 + x)).astype(np.uint8).tobytes() for x in totals.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), pa.array(ranks, pa.binary())], ["piece", "counts"])

    schema = "piece int, counts binary"
    rows = texts.mapInArrow(count, schema).repartition("piece").mapInArrow(add, schema).collect()
    ranks = np.zeros((PIECES, BINS // PIECES), np.uint8)
    for row in rows:
        ranks[row["piece"]] = np.frombuffer(row["counts"], np.uint8)
    return ranks.ravel()


def _binned(sets: list[np.ndarray]) -> np.ndarray:
    return np.bincount((np.concatenate(sets) >> np.uint64(44)).astype(np.int64), minlength=BINS)


def _pieces(total: np.ndarray) -> pa.RecordBatch:
    """Counts in as few bytes each as the largest needs."""
    counts = [x.tobytes() for x in total.astype(np.min_scalar_type(total.max())).reshape(PIECES, -1)]
    return pa.RecordBatch.from_arrays([pa.array(range(PIECES), pa.int32()), pa.array(counts, pa.binary())], ["piece", "counts"])


def prefix_size(n: int, percent: int) -> int:
    """How many of the first shingles of a set with ``n``, in any order, hold one of each similar set."""
    return n + (-percent * n) // 100 + 1


def often_used(texts: DataFrame, words: int, percent: int, ranks: np.ndarray) -> np.ndarray:
    """For each of MARKS hashes, in two bits, how many of OFTEN are exceeded by the sets that have a shingle with it.

    Only the rarest shingles of a text by ``ranks`` are counted. Hashes of others are UNKNOWN, which
    comes last: else a shingle that wasn't counted would pass for a rare one.
    ``texts`` has the one column ``text``. Texts with equal sets count once, or every shingle of a text
    that comes several times would be taken for a common one. Twice as many shingles of a text are
    counted as it is later found by, since others take the place of those marked. At most 16 megabytes
    reach the driver.
    """
    shared = texts.sparkSession.sparkContext.broadcast(ranks)
    cuts = np.arange(1, PARTS, dtype=np.uint64) << np.uint64(54)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank = shared.value.astype(np.uint64) << np.uint64(54)
        for batch in batches:
            chosen = [np.empty(0, np.uint64)]
            for tokens in shingle_sets(batch.column(0), words):
                keep = min(len(tokens), 2 * prefix_size(len(tokens), percent))
                if keep:
                    key = rank[(tokens >> np.uint64(44)).astype(np.int64)] | (tokens >> np.uint64(10))
                    own = mix(tokens.sum(dtype=np.uint64, keepdims=True)) >> np.uint64(32)
                    chosen.append((tokens[np.argpartition(key, keep - 1)[:keep]] & ~np.uint64(0xFFFFFFFF)) | own)
            pairs = np.unique(np.concatenate(chosen))
            parts = [(i, part.tobytes()) for i, part in enumerate(np.split(pairs, np.searchsorted(pairs, cuts))) if len(part)]
            yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in parts], pa.int32()), pa.array([x for _, x in parts], pa.binary())], ["part", "pairs"])

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, 1):
            pairs = np.unique(np.concatenate([np.frombuffer(x, np.uint64) for x in group.column(1).to_pylist()]))
            hashes, sets_with = np.unique(pairs >> np.uint64(32), return_counts=True)
            places = (hashes >> np.uint64(6)).astype(np.int64) % (MARKS // PARTS)
            starts = np.flatnonzero(np.diff(places, prepend=-1))
            levels = np.full(MARKS // PARTS, UNKNOWN, np.uint8)
            levels[places[starts]] = np.maximum.reduceat(np.searchsorted(OFTEN, sets_with), starts)
            packed = (levels.reshape(-1, 4) << np.arange(0, 8, 2, dtype=np.uint8)).sum(axis=1, dtype=np.uint8)
            yield pa.RecordBatch.from_arrays([group.column(0)[:1], pa.array([zlib.compress(packed.tobytes(), 1)], pa.binary())], ["part", "levels"])

    counted = texts.mapInArrow(rarest, "part int, pairs binary").repartition("part").sortWithinPartitions("part")
    marks = np.full((PARTS, MARKS // PARTS // 4), 255, np.uint8)
    for row in counted.mapInArrow(mark, "part int, levels binary").collect():
        marks[row["part"]] = np.frombuffer(zlib.decompress(row["levels"]), np.uint8)
    return marks.ravel()


def set_profiles(texts: DataFrame, words: int, percent: int, ranks: np.ndarray, often: np.ndarray) -> DataFrame:
    """Per document: ``id``, ``n`` (set size), a 128-bit print of the set, its rarest shingles in order and its bitmap."""
    shared = texts.sparkSession.sparkContext.broadcast((ranks, often))

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, often = shared.value
        rank = ranks.astype(np.uint64) << np.uint64(54)
        for batch in batches:
            sizes, first, second, rare, bits = [], [], [], [], []
            for tokens in shingle_sets(batch.column(1), words):
                n = len(tokens)
                sizes.append(n)
                bits.append(bitmap(tokens))
                if not n:
                    first.append(None)
                    second.append(None)
                    rare.append(tokens)
                    continue
                prints = np.array([tokens.sum(dtype=np.uint64), mix(tokens).sum(dtype=np.uint64)])
                a, b = mix(prints).view(np.int64).tolist()
                first.append(a)
                second.append(b)
                keep = prefix_size(n, percent)
                level = (often[(tokens >> np.uint64(40)).astype(np.int64)] >> ((tokens >> np.uint64(37)) & np.uint64(6)).astype(np.uint8)) & 3
                key = (level.astype(np.uint64) << np.uint64(62)) | rank[(tokens >> np.uint64(44)).astype(np.int64)] | (tokens >> np.uint64(10))
                rarest = np.sort(np.argpartition(key, keep - 1)[:keep])
                rare.append(tokens[rarest[np.argsort(key[rarest], kind="stable")]])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(first, pa.int64()), pa.array(second, pa.int64()), list_column(rare), pa.array(bits, pa.binary())],
                ["id", "n", "print_a", "print_b", "rare", "bits"],
            )

    return texts.mapInArrow(profile, "id long, n long, print_a long, print_b long, rare array<long>, bits binary")


def bitmap(tokens: np.ndarray) -> bytes:
    """A bit for every token, among two to four times as many bits as there are tokens."""
    width = 1 << max(6, (2 * len(tokens)).bit_length())
    flags = np.zeros(width, bool)
    flags[(tokens & np.uint64(width - 1)).astype(np.int64)] = True
    return np.packbits(flags, bitorder="little").tobytes()


def may_be_similar(bits_a: bytes, n_a: int, bits_b: bytes, n_b: int, percent: int) -> bool:
    """False only if so many bits stand in one bitmap alone that the sets can't be similar."""
    a, b = int.from_bytes(bits_a, "little"), int.from_bytes(bits_b, "little")
    width_a, width_b = 8 * len(bits_a), 8 * len(bits_b)
    while width_a > width_b:  # halves of a wider bitmap are laid upon each other
        width_a //= 2
        a = (a >> width_a) | (a & ((1 << width_a) - 1))
    while width_b > width_a:
        width_b //= 2
        b = (b >> width_b) | (b & ((1 << width_b) - 1))
    common = -(-percent * (n_a + n_b) // (100 + percent))
    return (a & ~b).bit_count() <= n_a - common and (b & ~a).bit_count() <= n_b - common


def neighbourhoods(nodes: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``component``: sets linked by rare shingles; those in different ones aren't similar.

    Where few sets share a shingle, each two of them are linked if their bitmaps allow it. Where many
    do, each is linked with the next in size, if the sizes allow it, and nothing is compared yet.

    Of the shingles that two sets share, the rarest has only what follows it in either order left to
    share. A pair is looked at only for a shingle from which enough can follow.
    """
    together, by_size = Window.partitionBy("token"), Window.partitionBy("token").orderBy("n", "id")
    sharing = (
        nodes.select("id", "n", F.posexplode("rare").alias("place", "token"))
        .withColumn("left", F.col("n") - F.col("place"))
        .withColumn("sharing", F.count(F.lit(1)).over(together))
        .where("sharing > 1")
        .select(
            "id",
            "n",
            "left",
            "sharing",
            F.lag("id").over(by_size).alias("before"),
            F.lag("n").over(by_size).alias("n_before"),
            F.when(F.col("sharing") <= FEW, F.collect_list(F.struct("id", "n", "left")).over(by_size.rowsBetween(-FEW, -1))).alias("others"),
        )
        .checkpoint()
    )
    many = sharing.where((F.col("sharing") > FEW) & (100 * F.col("n_before") >= percent * F.col("n"))).select(F.col("id").alias("src"), F.col("before").alias("dst"))
    near = F.filter("others", lambda other: (100 + percent) * F.least("left", other["left"]) >= percent * (F.col("n") + other["n"]))
    pairs = sharing.where(F.col("sharing") <= FEW).select(F.col("id").alias("src"), F.explode(near["id"]).alias("dst")).where("src <> dst").distinct()
    sketches = nodes.select("id", "n", "bits")
    first, second = (sketches.select(F.col("id").alias(c), F.col("n").alias(f"n_{c}"), F.col("bits").alias(f"bits_{c}")) for c in ("src", "dst"))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [may_be_similar(*values, percent) for values in zip(*(c.to_pylist() for c in batch.columns[2:]))]
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    few = pairs.join(first, "src").join(second, "dst").select("src", "dst", "bits_src", "n_src", "bits_dst", "n_dst")
    edges = many.union(few.mapInArrow(check, "src long, dst long")).distinct().checkpoint()
    return connected_components(edges.select(F.explode(F.array("src", "dst")).alias("node")), edges)


def search_units(members: DataFrame, percent: int, block_shingles: int) -> DataFrame:
    """Where each member is searched: ``id``, ``component``, ``unit``, ``low`` and ``high``.

    Similar members meet in a unit. A neighbourhood that fits into a block is one unit. A larger one
    has a unit for each two neighbouring classes of set sizes; similar sets are at most one class
    apart. A unit beyond a block is cut into blocks by id, and ``low`` and ``high`` are two of them.
    """
    blocks = F.ceil(F.sum(F.col("n") + 64) / block_shingles).cast("int").alias("blocks")
    # Equal sizes are a class of their own where only equal sets are similar.
    size_class = F.floor(F.log("n") / (1.001 * F.log(F.lit(100 / min(percent, 99))))).cast("int")
    units = members.join(members.groupBy("component").agg(blocks), "component").select(
        "node", "n", "component", F.explode(F.when(F.col("blocks") > 1, F.array(size_class - 1, size_class)).otherwise(F.array(F.lit(-1)))).alias("unit")
    )
    placed = units.join(units.groupBy("component", "unit").agg(blocks), ["component", "unit"]).select(
        F.col("node").alias("id"), "component", "unit", F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("block"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    )
    return placed.select("id", "component", "unit", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))


def id_hash(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(ID_HASHES))


def similar_pairs(
    texts: DataFrame,
    members: DataFrame,
    words: int,
    percent: int,
    block_shingles: int,
    connect: Callable[[np.ndarray, np.ndarray, int], list[tuple[int, int]]] = connecting_pairs,
) -> DataFrame:
    """Pairs ``src``, ``dst`` of similar documents that connect each group of similar documents.

    ``connect`` finds them among the sets of one block, given as ``connecting_pairs`` takes them.
    ``members`` has ``node``, ``component`` and ``n``: the documents to compare, one per set. Texts are
    moved rather than their sets, which take twice the room. A broadcast of at most ID_HASHES numbers
    holds back most texts that have no one to be compared with.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, 4):
            sets = list(shingle_sets(group.column(5), words))
            pairs = np.array(connect(np.concatenate(sets), np.array([len(s) for s in sets]), percent), np.int64).reshape(-1, 2)
            if len(pairs):
                yield pa.RecordBatch.from_arrays([group.column(4).take(pa.array(pairs[:, k])) for k in (0, 1)], ["src", "dst"])

    keys = ["component", "unit", "low", "high"]
    places = search_units(members, percent, block_shingles).groupBy("id").agg(F.collect_list(F.struct(*keys)).alias("places"))
    hashed = members.select(id_hash("node").alias("hash")).distinct()
    return (
        texts.withColumn("hash", id_hash("id"))
        .join(F.broadcast(hashed), "hash", "left_semi")
        .join(places, "id")
        .select(F.inline("places"), "id", "text")
        .repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(search, "src long, dst long")
    )


def near_copy_groups(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5, percent: int = 80, block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """Label each document with the smallest id it reaches through near copies.

    Returns one row per row of ``documents``: ``doc_id``, ``n_shingles`` (distinct shingles of
    ``words`` words; a shorter text is one shingle, a text without words has none) and
    ``component_id``. Ids are integers. Texts without words, null texts included, are linked with
    nothing. A row without an id is linked with nothing and has no component. Rows that repeat an id
    are rows of one document. Other columns are ignored.
    """
    checkpoint_dir(documents.sparkSession)
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    ranks = shingle_ranks(texts.select("text"), words)
    often = often_used(texts.select("text"), words, percent, ranks)
    profiles = set_profiles(texts, words, percent, ranks, often).checkpoint()

    prints = ["print_a", "print_b"]
    same_set = profiles.where("n > 0").groupBy(*prints).agg(F.min("id").alias("node"))
    nodes = profiles.where("n > 0").join(same_set.select(F.col("node").alias("id")), "id", "left_semi")
    members = neighbourhoods(nodes, percent).join(nodes.groupBy(F.col("id").alias("node")).agg(F.max("n").alias("n")), "node")
    links = similar_pairs(texts, members, words, percent, block_shingles).checkpoint()
    labels = connected_components(links.select(F.explode(F.array("src", "dst")).alias("node")), links)

    found = same_set.join(labels, "node", "left").select(*prints, F.coalesce("component", "node").alias("component"))
    return profiles.join(found, prints, "left").select(
        F.col("id").alias("doc_id"),
        F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"),
    )
