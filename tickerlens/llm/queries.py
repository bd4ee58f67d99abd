"""Named jobs over a folder of text tables: ``documents``, ``pages``, ``embeddings``, ``conversations``.

Each function takes a session and the folder, and returns one DataFrame over the whole table.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.llm.ball_search import best_documents
from tickerlens.llm.languages import identify_languages, learn_languages
from tickerlens.llm.min_hashes import deduplicate
from tickerlens.llm.mixing import mix_plan, mix_sources, mixed_documents, word_counts
from tickerlens.llm.near_copies import near_copy_groups
from tickerlens.llm.neighbours import nearest_neighbours
from tickerlens.llm.pieces import encode_texts
from tickerlens.llm.quality import judge_documents
from tickerlens.llm.repeated_passages import drop_repeated_passages
from tickerlens.llm.url_rules import judge_urls, site_rule
from tickerlens.llm.vector_clusters import cluster_vectors
from tickerlens.llm.warc import page_number, read_archives, write_archives
from tickerlens.sources.catalog import replace_table
from tickerlens.sources.storage import work_path

#: Sites taken into or left out of the collection.
SITE_RULES = (
    site_rule("block", "net/"),
    site_rule("allow", "example.net/en/"),
    site_rule("block", "example.com/de/"),
    site_rule("allow", "org/fr/"),
)
#: Weights of the sources in turn, words in the mix per word given, and most uses of a source.
MIX_WEIGHTS, MIX_SHARE, MOST_REPEATS = (5, 2, 1), 1.5, 2.0


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def model_path(folder: str | None = None) -> str:
    """The SentencePiece model in ``folder``, which the variable TOKENIZER_DIR names if it isn't given."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC, read the archives back, and list what each page became.

    Stretches that can't be read replace the table ``archive_gaps``. A page that doesn't come back is an error.
    """
    pages, archives, listed = table(spark, folder, "pages"), work_path(spark, "archives"), work_path(spark, "archived")
    write_archives(pages, archives, datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"))
    read_archives(spark, archives, payloads=False).write.parquet(listed)
    found = spark.read.parquet(listed)
    replace_table(found.where("problem IS NOT NULL").select("archive", "offset", "length", "problem"), "archive_gaps")
    records = found.where("problem IS NULL")
    missing = pages.count() - records.count()
    if missing:
        raise RuntimeError(f"{missing} pages can't be read back from {archives}; see the table archive_gaps")
    return records.select(
        page_number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page_number("refers_to").alias("refers_to")
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector, found among all others."""
    return nearest_neighbours(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Write the training mix, and count its words from each document, with the source's size and target."""
    documents, path = table(spark, folder, "documents"), work_path(spark, "mix")
    sizes, targets = mix_plan(documents, MIX_WEIGHTS, MIX_SHARE, MOST_REPEATS)
    mixed_documents(documents, mix_sources(sizes, targets)).write.parquet(path)
    taken = word_counts(spark.read.parquet(path), "doc_id", "text", "source").groupBy("id").agg(F.sum("size").alias("taken"))
    return (
        sizes.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .join(taken, "id", "left")
        .select(F.col("id").alias("doc_id"), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of documents that it shares 90 % of its three-word shingles with."""
    return near_copy_groups(table(spark, folder, "documents"), words=3, percent=90)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages the site rules let into the collection."""
    return judge_urls(table(spark, folder, "pages"), SITE_RULES).select("page_id", "host", "path", "rule", "verdict", "pattern_rule")


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, without passages that an earlier document has."""
    return drop_repeated_passages(table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, from a model trained on two thirds of the labelled ones."""
    documents = table(spark, folder, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 3 == 1)
    model = learn_languages(documents.where("NOT held_out"))
    return identify_languages(documents.select("doc_id", "held_out", "text"), model).select("doc_id", "held_out", "lang_pred", "score", "rejected")


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as piece ids, with the text that these give back."""
    encoded = encode_texts(table(spark, folder, "documents").select("doc_id", "text"), model_path(), back="text")
    return encoded.select("doc_id", F.size("tokens").alias("n_tokens"), "tokens", "text")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and the verdict for every document."""
    names = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    return judge_documents(table(spark, folder, "documents")).select(*names)


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near copies by two-word shingles, and whether it stays."""
    return deduplicate(table(spark, folder, "documents"), words=2, percent=80)


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every 64-dimensional vector with its cluster among 40, after five rounds of k-means."""
    return cluster_vectors(table(spark, folder, "embeddings"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """For every benchmark item, the ten documents that share most with it, to look for leaked passages."""
    return best_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
