"""From raw documents to training tokens, stage by stage.

Every stage takes (spark, docs, sf_dir) and works on all documents that the one before it kept. All
but the last return the columns of ``documents``. ``run`` stores each stage's result as Parquet and
reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.llm.mixing import mix_plan, mix_sources, mixed_documents
from tickerlens.llm.near_copies import near_copy_groups
from tickerlens.llm.pieces import encode_texts
from tickerlens.llm.quality import judge_documents
from tickerlens.llm.queries import MIX_SHARE, MIX_WEIGHTS, MOST_REPEATS, model_path, table
from tickerlens.llm.repeated_passages import drop_repeated_passages
from tickerlens.sources.storage import work_path


def with_text(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` with the column ``text`` as the new text, in the columns of ``documents``."""
    return docs.select("doc_id", F.col(text).alias("text"), "lang", "source", F.length(text).cast("long").alias("n_chars"))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that many documents of a source share, and documents that fail the rules."""
    return with_text(judge_documents(docs).where("kept"), "clean_text")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id."""
    copies = near_copy_groups(docs, words=5, percent=80).where("doc_id > component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that an earlier document has, and documents with nothing else."""
    return with_text(drop_repeated_passages(docs), "text").where(r"text RLIKE '[^\\x20\\x09-\\x0D]'")


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take words from the sources by weight; a document used twice has two rows."""
    sizes, targets = mix_plan(docs, MIX_WEIGHTS, MIX_SHARE, MOST_REPEATS)
    return with_text(mixed_documents(docs, mix_sources(sizes, targets)), "text")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of each document, and the text that they give back."""
    encoded = encode_texts(docs, model_path(), back="text")
    return encoded.select("doc_id", "lang", "source", "tokens", "text", F.size("tokens").alias("n_tokens"))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near copies", drop_near_copies),
    ("repeated passages", drop_passages),
    ("source mix", mix_by_source),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs, folder = table(spark, sf_dir, "documents"), work_path(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
