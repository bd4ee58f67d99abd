"""Tables and views in the session catalog.

Jobs keep their inputs as tables and expose their stages as temporary views, so the
stages can be queried with SQL. Loads create a table when it is absent and replace its contents
otherwise, so a job can run again without doubling rows; drops remove each object by its kind and
are safe to repeat.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerlens.sources.storage import checkpoint_dir, lasting_path, partition_values, read_parquet_if_exists


def qualified(name: str, database: str | None = None) -> str:
    return f"{database}.{name}" if database else name


def ensure_table(schema: StructType, name: str, spark: SparkSession, database: str | None = None, partition_by: str | None = None) -> str:
    """Create the table if the catalog doesn't know it, and return its qualified name.

    Tables lie at a fixed place in the warehouse. A catalog may last for one session only, while the
    files stay; a table created again finds its rows there.
    """
    full = qualified(name, database)
    if not spark.catalog.tableExists(full):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        partitions = f"PARTITIONED BY (`{partition_by}`)" if partition_by else ""
        location = lasting_path(spark, *([f"{database}.db"] if database else []), name)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {full} ({columns}) USING parquet {partitions} LOCATION '{location}'")
        if partition_by and read_parquet_if_exists(spark, location) is not None:
            spark.sql(f"ALTER TABLE {full} RECOVER PARTITIONS")
    return full


def replace_table(df: DataFrame, name: str, database: str | None = None) -> DataFrame:
    """Create table ``name`` with ``df``'s schema if it is absent, then replace its contents.

    The schema of an existing table wins: ``df`` is written by column name into it, so every job
    loading the table shares one schema. Returns the table.
    """
    spark = df.sparkSession
    full = ensure_table(df.schema, name, spark, database)
    columns = spark.table(full).columns
    df.select(*columns).write.insertInto(full, overwrite=True)
    return spark.table(full)


def reload_table(df: DataFrame, name: str, database: str | None = None) -> DataFrame:
    """Create table ``name`` if it is absent, and let it hold the rows of ``df`` alone.

    Each load writes a folder of its own, to which the table then points. So sessions that load the
    same table in one warehouse don't remove each other's files, and queries under way keep theirs.
    As with ``replace_table``, the schema of an existing table wins.
    """
    spark = df.sparkSession
    full = qualified(name, database)
    known = spark.catalog.tableExists(full)
    schema = spark.table(full).schema if known else df.schema
    location = lasting_path(spark, *([f"{database}.db"] if database else []), f"{name}_loads", uuid.uuid4().hex)
    df.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema]).write.parquet(location)
    if known:
        spark.sql(f"ALTER TABLE {full} SET LOCATION '{location}'")
        spark.catalog.refreshTable(full)
    else:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        spark.sql(f"CREATE TABLE {full} ({columns}) USING parquet LOCATION '{location}'")
    return spark.table(full)


def upsert_table(df: DataFrame, name: str, merge, database: str | None = None) -> DataFrame:
    """Merge ``df`` into table ``name`` with ``merge(current, new)`` and store the result.

    The merged rows are checkpointed before the table is replaced, so the write never reads the
    files it overwrites.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    full = ensure_table(df.schema, name, spark, database)
    merged = merge(spark.table(full), df).checkpoint()
    return replace_table(merged, name, database)


def table_counts(spark: SparkSession, names: Iterable[str], database: str | None = None) -> DataFrame:
    """``table_name``, ``row_count`` for each table, counted by Spark."""
    frames = [
        spark.table(qualified(n, database)).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(n).alias("table_name"), "row_count"
        )
        for n in names
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def register_views(frames: dict[str, DataFrame]) -> list[str]:
    """Expose each DataFrame as a replaceable temporary view named by its key."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    return list(frames)


def drop_objects(
    spark: SparkSession, tables: Iterable[str] = (), views: Iterable[str] = (), database: str | None = None
) -> list[tuple[str, str, bool]]:
    """Empty and drop tables, and drop views with ``dropTempView``.

    Returns ``(name, kind, existed)`` for each object; missing objects are skipped, so repeating
    the call is safe.
    """
    out = []
    for v in views:
        out.append((v, "view", bool(spark.catalog.dropTempView(v))))
    for t in tables:
        full = qualified(t, database)
        existed = spark.catalog.tableExists(full)
        if existed:  # a table made again at its place starts without rows
            spark.createDataFrame([], spark.table(full).schema).write.insertInto(full, overwrite=True)
        spark.sql(f"DROP TABLE IF EXISTS {full}")
        out.append((t, "table", existed))
    return out


def _insert_partitions(df: DataFrame, full: str, partition_by: str) -> None:
    """Overwrite only the partitions present in ``df``. insertInto follows the session's overwrite
    mode rather than a writer option, so dynamic mode is set for this write and then restored."""
    spark = df.sparkSession
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        df.select(*spark.table(full).columns).hint("rebalance", partition_by).write.insertInto(full, overwrite=True)
    finally:
        spark.conf.set(key, previous)


def upsert_partitioned_table(
    rows: DataFrame,
    name: str,
    merge,
    partition_by: str,
    database: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Merge ``rows`` into the table ``name``, partitioned by ``partition_by``.

    Only the partitions present in ``rows`` are read (a literal partition filter) and rewritten.
    ``merge(existing, rows)`` returns the merged rows with the columns of ``rows``.

    With a ``run_id`` the commit is staged: the merged partitions go to a staging table, a marker
    table records the run, the target partitions are overwritten from the staging table, and the
    marker is cleared. Running again with the same ``run_id`` after a crash during the overwrite
    finds the marker and finishes the overwrite from the staging table instead of merging from
    half-written partitions. Without a ``run_id`` the merged rows are checkpointed and written.
    """
    spark = rows.sparkSession
    checkpoint_dir(spark)
    full = ensure_table(rows.schema, name, spark, database, partition_by)
    if run_id is not None:
        run_schema = StructType().add("run_id", "string")
        stage = ensure_table(rows.schema, f"{name}__staged", spark, database)
        marker = ensure_table(run_schema, f"{name}__staged_run", spark, database)
        last = spark.table(marker).first()
        if last is not None and last["run_id"] == run_id:
            _insert_partitions(spark.table(stage), full, partition_by)
            spark.createDataFrame([], run_schema).write.insertInto(marker, overwrite=True)
            return spark.table(full)
    touched = partition_values(rows, partition_by)
    existing = spark.table(full).where(F.col(partition_by).isin(touched)).select(*rows.columns)
    merged = merge(existing, rows).select(*rows.columns)
    if run_id is None:
        _insert_partitions(merged.checkpoint(), full, partition_by)
        return spark.table(full)
    merged.write.insertInto(stage, overwrite=True)
    spark.createDataFrame([(run_id,)], run_schema).write.insertInto(marker, overwrite=True)
    _insert_partitions(spark.table(stage), full, partition_by)
    spark.createDataFrame([], run_schema).write.insertInto(marker, overwrite=True)
    return spark.table(full)
