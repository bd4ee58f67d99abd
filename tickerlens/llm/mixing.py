"""Mix sources to target weights.

Every source's documents are laid end to end and cut into blocks of ``block_words`` words. The mix
has a number of slots per source, as many as its target needs. Every output shard draws from a
multinomial distribution how many of its slots each source gets; the last shard takes the rest, so that
targets are met. Slot k of a source takes a block by index: slots go through the source's blocks in a pseudorandom order, and through all of them before any comes again. So a
source taken 1.4 times over has 40 % of its blocks twice and the others once.

Only word counts and positions are moved until the end, when ``mixed_documents`` cuts the texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tickerlens.llm.words import mix, text_slices, words_of
from tickerlens.sources.storage import checkpoint_dir


def word_counts(documents: DataFrame, id_column: str, text_column: str, source_column: str) -> DataFrame:
    """``id``, ``source`` and ``size`` (words; null texts have none) of each row."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [np.bincount(words_of(part).text, minlength=len(part)) for part in text_slices(batch.column(2))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(np.concatenate(sizes or [[]]), pa.int64())], ["id", "source", "size"])

    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(source_column).cast("string").alias("source"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(count, "id long, source string, size long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most_repeats: float) -> DataFrame:
    """One row per source: ``source``, ``source_no``, ``source_size``, ``documents`` and ``target``.

    Sources in code point order, null last, have the weights in turn, again and again. They share
    ``share`` times all words by weight. No target passes ``most_repeats`` times the source's own
    words; what a source can't take is shared among the others by weight, until none passes. The
    table has a row per source, and its few columns are ordered in one task.
    """
    order = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(0))
    by_need = everything.orderBy("need", "source_no").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda name: F.coalesce(F.sum(name).over(by_need), F.lit(0.0))
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
        .withColumn("source_no", F.row_number().over(order) - 1)
        .withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("source_no") % len(weights) + 1).cast("int")))
        .withColumn("limit", most_repeats * F.col("source_size"))
        .withColumn("need", F.col("limit") / F.col("weight"))
        .withColumn("all_words", share * F.sum("source_size").over(everything))
        .withColumn("all_weight", F.sum("weight").over(everything))
        # Sources reach their limits in the order of need; what comes before in that order is full.
        .withColumn("full", F.col("all_words") - before("limit") >= F.col("need") * (F.col("all_weight") - before("weight")))
        .withColumn("left_words", F.col("all_words") - F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0.0)).over(everything))
        .withColumn("left_weight", F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everything))
        .select(
            "source",
            "source_no",
            "source_size",
            "documents",
            F.when(F.col("full"), F.col("limit")).otherwise(F.col("weight") * F.col("left_words") / F.col("left_weight")).alias("target"),
        )
    )


def permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """Where a pseudorandom permutation of ``range(size)``, chosen by ``key``, sends each index."""
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    rounds = mix(np.arange(4, dtype=np.uint64) + np.uint64(4 * key))
    out = index.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):  # a value beyond the range goes through again, until it falls within
        left, right = out[todo] >> half, out[todo] & mask
        for r in rounds:
            left, right = right, left ^ (mix(right + r) & mask)
        out[todo] = (left << half) | right
        todo = todo[out[todo] >= size]
    return out.astype(np.int64)


def shard_draws(slots: np.ndarray, shards: int, seed: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """How many of its ``slots`` each source has in every output shard.

    All shards but the last are equally long, and each draws its sources' counts from one multinomial
    distribution. A source that has no slots left gets no more, and the last shard takes what the
    others left. Yields runs of shards: the first one's number, then an array with a row per shard and a column per
    source for the slots used before the shard, and another for those in it.
    """
    random = np.random.Generator(np.random.PCG64(seed))
    total, step = int(slots.sum()), max(1, 1_000_000 // len(slots))
    used = np.zeros((1, len(slots)), np.int64)
    for first in range(0, shards, step):
        drawn = random.multinomial(total // shards, slots / total, min(step, shards - first))
        after = np.minimum(used[-1] + np.cumsum(drawn, axis=0), slots)
        if first + len(drawn) == shards:
            after[-1] = slots
        used = np.concatenate([used[-1:], after])
        yield first, used[:-1], np.diff(used, axis=0)


def mix_slots(targets: DataFrame, block_words: int, shard_words: int, seed: int) -> DataFrame:
    """The slots of the mix: ``source_no``, ``pass``, ``block``, ``words``, ``shard`` and ``slot``."""

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sources in filter(None, batch.column(0).to_pylist()):
                number, size, target = (np.array([s[c] for s in sources], np.int64) for c in names[:3])
                # Whole passes over the source, then the slots of a last, partial pass.
                slots = target // size * -(-size // block_words) + -(-(target % size) // block_words)
                for first, before, counts in shard_draws(slots, -(-int(target.sum()) // shard_words), seed):
                    shard, source = np.nonzero(counts)
                    columns = (number[source], size[source], target[source], first + shard, before[shard, source], counts[shard, source])
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source, size, target, shard, first, count in zip(*(c.to_pylist() for c in batch.columns)):
                slot = np.arange(first, first + count)
                whole, per_pass = size // block_words, -(-size // block_words)
                turn, index = slot // per_pass, slot % per_pass
                block, inner = index.copy(), index < whole  # a shorter last block comes last in each pass
                for p in np.unique(turn[inner]).tolist():
                    at = inner & (turn == p)
                    block[at] = permuted(index[at], whole, (seed * 1_000_003 + source) * 1_000 + p)
                words = np.minimum(block_words, np.minimum(size, target - turn * size) - index * block_words)
                fixed = [pa.array(np.full(count, x), pa.int64()) for x in (source, shard)]
                yield pa.RecordBatch.from_arrays([*fixed, *(pa.array(x, pa.int64()) for x in (slot, turn, block, words))], slot_names)

    names = ["source_no", "size", "target", "shard", "first", "count"]
    slot_names = ["source_no", "shard", "slot", "pass", "block", "words"]
    schema = lambda columns: ", ".join(f"`{c}` long" for c in columns)
    return (
        targets.where("source_size > 0 AND target >= 0.5")
        .select(F.struct(F.col("source_no").cast("long").alias("source_no"), F.col("source_size").cast("long").alias("size"), F.round("target").cast("long").alias("target")).alias("source"))
        .groupBy()
        .agg(F.sort_array(F.collect_list("source")).alias("sources"))
        .mapInArrow(draw, schema(names))
        .repartition("source_no", "shard")
        .mapInArrow(fill, schema(slot_names))
    )


def document_pieces(sizes: DataFrame, targets: DataFrame, block_words: int) -> DataFrame:
    """Which words of which document each block holds.

    Columns: ``source_no``, ``block``, ``id``, ``at`` (position in the block), ``first_word``, ``words``.
    Running totals are taken within and over about as many buckets per source as a bucket has
    documents, so no task orders a whole source.
    """
    documents = targets.agg(F.sum("documents")).first()[0] or 1
    buckets = int(documents**0.5) + 1
    placed = sizes.join(targets.select("source", "source_no"), sizes["source"].eqNullSafe(targets["source"])).select(
        "id", "size", "source_no", F.pmod(F.xxhash64("id"), F.lit(buckets)).alias("bucket")
    )
    in_source = Window.partitionBy("source_no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    in_bucket = Window.partitionBy("source_no", "bucket").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    bases = placed.groupBy("source_no", "bucket").agg(F.sum("size").alias("words")).select("source_no", "bucket", F.coalesce(F.sum("words").over(in_source), F.lit(0)).alias("base"))
    start = F.col("base") + F.coalesce("before", F.lit(0))
    return (
        placed.where("size > 0")
        .withColumn("before", F.sum("size").over(in_bucket))
        .join(bases, ["source_no", "bucket"])
        .select("source_no", "id", start.alias("start"), (start + F.col("size")).alias("end"))
        .withColumn("block", F.explode(F.expr(f"sequence(start div {block_words}, (end - 1) div {block_words})")))
        .withColumn("from", F.greatest("start", F.col("block") * block_words))
        .withColumn("to", F.least("end", (F.col("block") + 1) * block_words))
        .select("source_no", "block", "id", (F.col("from") - F.col("block") * block_words).alias("at"), (F.col("from") - F.col("start")).alias("first_word"), (F.col("to") - F.col("from")).alias("words"))
    )


def mix_sources(sizes: DataFrame, targets: DataFrame, block_words: int = 1024, shard_words: int = 1_000_000, seed: int = 7) -> DataFrame:
    """The mix, as pieces of documents.

    ``sizes`` is ``word_counts`` and ``targets`` is ``source_targets`` of the documents. Columns:
    ``shard`` (output shard), ``source_no``, ``slot`` (slots of a source are in its order of use),
    ``at`` (position in the slot), ``id``, ``pass`` (0 for the first use of these words, 1 for the
    second, ...), ``first_word`` and ``words``. Each source gives exactly its target, rounded to
    words. Rows that repeat an id are one document with the most words of any. Rows without an id,
    and documents without words, aren't taken. The same input and seed give the same mix.
    """
    known = sizes.where("id IS NOT NULL").groupBy("id").agg(F.max_by("source", "size").alias("source"), F.max("size").alias("size"))
    slots = mix_slots(targets, block_words, shard_words, seed).withColumnRenamed("words", "slot_words")
    return (
        document_pieces(known, targets, block_words)
        .join(slots, ["source_no", "block"])
        .where("at < slot_words")
        .select("shard", "source_no", "slot", "at", "id", "pass", "first_word", F.least("words", F.col("slot_words") - F.col("at")).alias("words"))
    )


def mixed_documents(documents: DataFrame, pieces: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The taken text of every document: a row of ``documents`` for each use, with the words taken.

    A document that the mix uses twice has two rows. Where only some of its blocks are used again,
    the second row has the words of those. Text between taken words is kept as it is. Of rows that
    repeat an id, one with a longest text is used.
    """
    taken = pieces.groupBy("id", "pass").agg(F.sort_array(F.collect_list(F.struct("first_word", "words"))).alias("parts"))
    row = F.struct("*")
    rows = documents.select(F.col(id_column).cast("long").alias("id"), row.alias("row")).where("id IS NOT NULL")
    rows = rows.groupBy("id").agg(F.max_by("row", F.length(F.col("row").getField(text_column))).alias("row"))
    joined = rows.join(taken, "id").select(
        F.col("row").getField(text_column).cast("string").alias("text"),
        "row",
        F.transform("parts", lambda p: p["first_word"]).alias("first"),
        F.transform("parts", lambda p: p["words"]).alias("words"),
    )
    schema = StructType([StructField("row", joined.schema["row"].dataType), StructField("text", StringType()), StructField("words", LongType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            firsts, counts, texts = batch.column(2).to_pylist(), batch.column(3).to_pylist(), []
            for part in text_slices(batch.column(0)):
                words = words_of(part)
                bounds = np.searchsorted(words.text, np.arange(len(part) + 1))
                for i in range(len(part)):
                    a, b = bounds[i : i + 2]
                    # A piece goes from its first word up to the next piece's; the outer ones to the ends.
                    edges = np.concatenate([[part.offsets[i]], words.start[a + 1 : b], [part.offsets[i + 1]]])
                    row = part.first + i
                    texts.append(b"".join(part.data[edges[f] : edges[f + n]].tobytes() for f, n in zip(firsts[row], counts[row])).decode())
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(texts, pa.string()), pa.array([sum(c) for c in counts], pa.int64())], ["row", "text", "words"])

    columns = {c: F.col("row").getField(c) for c in documents.columns} | {text_column: F.col("text")}
    return joined.mapInArrow(cut, schema).select(*[value.alias(name) for name, value in columns.items()])


def mix_plan(documents: DataFrame, weights: Sequence[float], share: float, most_repeats: float, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> tuple[DataFrame, DataFrame]:
    """``word_counts`` and ``source_targets`` of the documents, stored so that all later steps agree."""
    checkpoint_dir(documents.sparkSession)
    sizes = word_counts(documents, id_column, text_column, source_column).checkpoint()
    return sizes, source_targets(sizes, weights, share, most_repeats).checkpoint()
