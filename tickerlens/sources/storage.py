"""Where jobs keep checkpoints and intermediate tables.

On a cluster, ``spark.checkpoint.dir`` names a folder every executor can reach. Iterative jobs cut
their lineage there with ``DataFrame.checkpoint()``, which writes reliably and survives the loss
of an executor. A local session that names none uses ``_checkpoints`` in its warehouse folder.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def _join(base: str, *parts: str) -> str:
    if "://" in base:
        return "/".join([base.rstrip("/"), *parts])
    return os.path.join(base, *parts)


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from the warehouse directory only when none is named."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local["):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        configured = _join(spark.conf.get("spark.sql.warehouse.dir"), "_checkpoints")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_path(spark: SparkSession, *parts: str) -> str:
    """A fresh folder under the checkpoint folder for one run of a job (never reused)."""
    return _join(checkpoint_dir(spark), *parts, uuid.uuid4().hex)


def lasting_path(spark: SparkSession, *parts: str) -> str:
    """A folder in the warehouse that stays the same from run to run: for reports and for streams."""
    return _join(spark.conf.get("spark.sql.warehouse.dir"), *parts)


def folder_id(folder: str) -> str:
    """A short name for an input folder, for what jobs keep about it."""
    return hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:16]


def read_parquet_if_exists(spark: SparkSession, path: str):
    """The Parquet dataset at ``path``, or None when nothing has been written there yet.

    Any other failure to read is raised, so a damaged table is never taken for an empty one.
    """
    from pyspark.errors import AnalysisException

    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):  # no folder, or no files in it
            return None
        raise


def partition_values(rows, partition_by: str) -> list:
    """The distinct values of the partition column in ``rows``.

    Fetched to the driver so that reads of the partitioned dataset are pruned to these
    partitions by a literal filter; the list is bounded by the number of partitions (years),
    not by the number of rows.
    """
    return [r[0] for r in rows.select(partition_by).distinct().collect()]


def sibling(path: str, suffix: str) -> str:
    return path.rstrip("/") + suffix


def overwrite_partitions(rows, path: str, partition_by: str) -> None:
    # Rebalanced by partition, so that each partition gets a few files and not one from every task.
    (
        rows.hint("rebalance", partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_by)
        .parquet(path)
    )


def upsert_partitions(rows, path: str, merge, partition_by: str, commit_key: str | None = None):
    """Merge ``rows`` into the Parquet dataset at ``path``, partitioned by ``partition_by``.

    Only the partitions that ``rows`` touch are read, merged with ``merge(existing, rows)`` and
    rewritten (dynamic partition overwrite); other partitions are left alone. ``merge`` must return
    the columns of ``rows`` in order.

    Without ``commit_key`` the merged rows are checkpointed and written over their partitions. With
    a ``commit_key`` (a stream and batch identity) the commit is staged so that it can be finished
    after a crash: the merged partitions are written in full to a staging folder beside the
    dataset, then a marker records the key, then the partitions are overwritten from the staged
    copy. A replay with the same key finds the marker and re-commits the staged copy instead of
    merging again from partitions a crash may have left half-written. The staging folder
    (``<path>_staging``) and the marker (``<path>_staging_key``) belong to the dataset and hold
    only the latest commit, so their size stays that of one batch's touched partitions.
    """
    spark = rows.sparkSession
    checkpoint_dir(spark)
    stage, marker = sibling(path, "_staging"), sibling(path, "_staging_key")
    if commit_key is not None:
        done = read_parquet_if_exists(spark, marker)
        last = done.first() if done is not None else None
        if last is not None and last["key"] == commit_key:
            overwrite_partitions(spark.read.parquet(stage), path, partition_by)
            return
    current = read_parquet_if_exists(spark, path)
    if current is None:
        merged = rows
    else:
        existing = current.where(F.col(partition_by).isin(partition_values(rows, partition_by))).select(*rows.columns)
        merged = merge(existing, rows).select(*rows.columns)
    if commit_key is None:
        overwrite_partitions(merged.checkpoint() if current is not None else merged, path, partition_by)
        return
    merged.write.mode("overwrite").parquet(stage)
    spark.createDataFrame([(commit_key,)], "key string").write.mode("overwrite").parquet(marker)
    overwrite_partitions(spark.read.parquet(stage), path, partition_by)
