"""Connected components of a graph held as DataFrames.

The algorithm alternates the *large-star* and *small-star* operations of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014). Each operation is a grouping of the
edge list by node and a join, and the alternation reaches a star per component (every node linked
to the least node of its component) in O(log^2 n) rounds, even on long chains whose node order is
scrambled, where plain minimum-label propagation needs a round per hop.

The edges of each round are checkpointed to the session's checkpoint folder, so the plan and
lineage stay one round deep and a lost executor recomputes at most one round. The loop ends when a
round leaves the edges as they were, which their number and a combined hash tell.

Edges become fewer from round to round. What a round writes, to the checkpoint and for its joins,
is therefore dealt over as many tasks as its number of edges needs, and not over all shuffle
partitions: those would leave thousands of files that hold next to nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens.sources.storage import checkpoint_dir

#: A task handles about this many edges in one step of a round.
EDGES_PER_TASK = 1_000_000


def oriented(edges: DataFrame) -> DataFrame:
    """Edges as (greater, smaller) pairs without self-loops or repeats."""
    return (
        edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .where(F.col("src") != F.col("dst"))
        .distinct()
    )


def star_round(edges: DataFrame, tasks: int) -> DataFrame:
    """One large-star and small-star round over oriented edges.

    Large-star links every neighbour larger than a node to the least node of that node's
    neighbourhood. Small-star then links each node and its smaller neighbours to the least of them.
    """
    both_ways = edges.select(F.inline(F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")))))
    least = both_ways.groupBy("src").agg(F.min("dst").alias("least"))
    large = both_ways.where("dst > src").join(least, "src").select(F.col("dst").alias("node"), F.least("src", "least").alias("near")).coalesce(tasks)
    nearest = large.groupBy("node").agg(F.min("near").alias("least"))
    small = large.join(nearest, "node").select(F.inline(F.array(*[F.struct(F.col(c).alias("src"), F.col("least").alias("dst")) for c in ("near", "node")])))
    return oriented(small.coalesce(tasks))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the least node of its component.

    ``nodes`` has a column ``node``; ``edges`` has ``src`` and ``dst`` (either direction is
    enough). Node values must be comparable; the result has ``node`` and ``component``.
    """
    spark = nodes.sparkSession
    checkpoint_dir(spark)
    cores = spark.sparkContext.defaultParallelism
    current, state = oriented(edges.select("src", "dst")).checkpoint(), None
    while True:
        count, mark = current.coalesce(cores).agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("src", "dst"))).first()
        if (count, mark) == state or not count:
            break
        state, tasks = (count, mark), max(cores, count // EDGES_PER_TASK)
        current = star_round(current.coalesce(tasks), tasks).coalesce(tasks).checkpoint()
    star = current.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    return (
        nodes.select("node")
        .distinct()
        .join(star, "node", "left")
        .select("node", F.coalesce("component", "node").alias("component"))
    )
