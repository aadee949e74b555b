"""Graph traversal to any depth, in a number of iterations that is logarithmic in that depth.

Every iteration is checkpointed to scratch space, so lineage stays short and a lost executor costs at most one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.operators.frames import union_by_name
from wardlake.operators.lookup import lookup
from wardlake.sources.scratch import Scratch


def connected_components(
    df: DataFrame, src_col: str, dst_col: str, scratch: Scratch
) -> DataFrame:
    """Label each ``node`` with its ``component``, given edges between the non-null ``src_col`` and ``dst_col``.

    A component's ID is its minimum node. This alternates the large-star and small-star steps of Kiveris et
    al., "Connected Components in MapReduce and Beyond" (2014), until every edge points directly to that node.
    Neither step increases the edge count or collects a node's neighbours in one place.
    """
    all_edges_df = scratch.hold(
        df.select(
            F.greatest(src_col, dst_col).alias("high"),
            F.least(src_col, dst_col).alias("low"),
        )
    )
    edges_df = all_edges_df.filter("high != low")
    while not _is_star_forest(edges_df):
        edges_df = scratch.hold(_small_star(_large_star(edges_df)))
    nodes_df = all_edges_df.select(
        F.explode(F.array("high", "low")).alias("node")
    ).withColumn("low", F.col("node"))
    labelled_df = union_by_name(nodes_df, edges_df.withColumnRenamed("high", "node"))
    return labelled_df.groupBy("node").agg(F.min("low").alias("component"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.count("*").alias("links"), F.max("is_high").alias("is_high")
    )
    return degrees_df.filter("is_high = 1 AND links > 1").isEmpty()


def _min_neighbours(edges_df: DataFrame, node_col: str) -> DataFrame:
    return (
        edges_df.groupBy("high")
        .agg(F.min("low").alias("least"))
        .withColumnRenamed("high", node_col)
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of that node and its neighbours."""
    joined_df = lookup(edges_df, _min_neighbours(edges_df, "low"), ["low"])
    return joined_df.select("high", F.coalesce("least", "low").alias("low")).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node and its other smaller neighbours to its minimum neighbour."""
    joined_df = lookup(edges_df, _min_neighbours(edges_df, "high"), ["high"])
    high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    return joined_df.select(high.alias("high"), F.col("least").alias("low")).distinct()


def resolve_chains(
    edges_df: DataFrame, node_col: str, successor_col: str, scratch: Scratch
) -> DataFrame:
    """Return each node with the ``last`` node of its successor chain and the number of ``steps`` to reach it.

    The input must have one row per node, a null ``successor_col`` at the end of each chain, and no cycles. Uses
    pointer jumping: each iteration advances a node to its target's target, doubling the distance covered.
    Resolved nodes are not written again in later iterations.
    """
    has_successor = F.col(successor_col).isNotNull()
    state_df = scratch.hold(
        edges_df.select(
            node_col,
            F.coalesce(successor_col, node_col).alias("last"),
            has_successor.cast("long").alias("steps"),
            (~has_successor).alias("arrived"),
        )
    )
    resolved_dfs = [state_df.filter("arrived")]
    while not (pending_df := state_df.filter("NOT arrived")).isEmpty():
        targets_df = union_by_name(pending_df, *resolved_dfs).select(
            F.col(node_col).alias("last"),
            F.struct("last", "steps", "arrived").alias("ahead"),
        )
        next_state_df = lookup(pending_df, targets_df, ["last"], "inner").select(
            node_col,
            "ahead.last",
            (F.col("steps") + F.col("ahead.steps")).alias("steps"),
            "ahead.arrived",
        )
        state_df = scratch.hold(next_state_df)
        resolved_dfs.append(state_df.filter("arrived"))
    return union_by_name(*resolved_dfs).drop("arrived")
