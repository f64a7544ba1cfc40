"""Connected components and shortest paths on undirected graphs whose edges have the columns ``a`` and ``b``.

Both algorithms use the same code path at every scale and traverse a long chain in far fewer iterations than it has
edges. Neither a high-degree node nor a giant component has to fit in one task. Intermediate results are written to
the shared directory and removed at the end. Node and edge tables are never broadcast.
"""

import math
from itertools import count

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plazaflow.operators.graph_blocks import extend_routes
from plazaflow.operators.joins import join_group_values, force_shuffle_join
from plazaflow.settings import EDGES_PER_BLOCK
from plazaflow.sources.scratch import materialize, workspace

# Minimum number of regions a graph is partitioned into for shortest paths, even if it is small.
MIN_REGIONS = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one row per ``node`` in ``edges`` with its ``component``, identified by an arbitrary member.

    Each iteration contracts nodes into a randomly chosen nearby leader, which removes a constant fraction of
    them in expectation (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). The
    iteration count is therefore logarithmic, regardless of diameter. ``leaders`` lists a node's leaders, last
    iteration first; sorting by it keeps nearby nodes together.
    """
    with workspace(edges.sparkSession) as scratch_dir:
        edges, assignments = materialize(_to_undirected(edges), under=scratch_dir), []
        while not assignments or not edges.isEmpty():
            assignments.append(
                materialize(
                    _assign_leaders(edges, draw=len(assignments)), under=scratch_dir
                )
            )
            edges = materialize(
                _contract_edges(edges, assignments[-1]), under=scratch_dir
            )

        nodes = assignments.pop().select("node", F.array("leader").alias("leaders"))
        for assignment in reversed(assignments):
            parents = nodes.withColumnRenamed("node", "leader")
            leaders = F.coalesce(
                F.array_append("leaders", F.col("leader")), F.array("leader")
            )
            nodes = assignment.join(
                force_shuffle_join(parents), "leader", "left"
            ).select("node", leaders.alias("leaders"))
        return materialize(
            nodes.select("node", F.col("leaders")[0].alias("component"), "leaders")
        )


def _to_undirected(edges: DataFrame, *kept: str) -> DataFrame:
    return edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), *kept
    ).distinct()


def _assign_leaders(edges: DataFrame, draw: int) -> DataFrame:
    """Point each node at the lowest-ranked of itself and its neighbours, then use that parent's parent as its leader.

    Nodes are ranked by a hash seeded with ``draw``. The first iteration ranks by node ID instead, which resolves the
    common case of a star centred on its smallest node in one iteration.
    """
    endpoints = edges.select(F.explode(F.array("a", "b")).alias("node"), "a", "b")
    candidates = endpoints.select("node", F.explode(F.array("a", "b")).alias("option"))
    rank = F.xxhash64(F.lit(draw), "option") if draw else F.col("option")
    parents = candidates.groupBy("node").agg(F.min_by("option", rank).alias("pick"))
    return join_group_values(
        parents, force_shuffle_join(parents.toDF("pick", "leader")), ["pick"]
    ).drop("pick")


def _contract_edges(edges: DataFrame, assignment: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        leaders = assignment.withColumnRenamed("node", endpoint)
        edges = (
            edges.join(force_shuffle_join(leaders), endpoint)
            .drop(endpoint)
            .withColumnRenamed("leader", endpoint)
        )
    return _to_undirected(edges.where(F.col("a") != F.col("b")))


def find_shortest_paths(
    edges: DataFrame, origins: DataFrame, components: DataFrame
) -> DataFrame:
    """Return each reachable ``node`` with its minimum ``cost`` from ``origins`` and the fewest ``hops`` at that cost.

    Edges must have a non-negative ``bigint`` cost; ``components`` is their ``connected_components``. Each iteration
    extends routes to convergence within every block that has updates, and writes only the improved nodes. Updates
    propagate only through nodes shared between blocks, so the iteration count depends on the number of block
    boundaries a route crosses rather than its number of edges.
    """
    spark = edges.sparkSession
    with workspace(spark) as scratch_dir:
        edges = materialize(_partition_edges(edges, components), under=scratch_dir)
        endpoints = edges.select(F.explode(F.array("a", "b")).alias("node"), "block")
        members = materialize(endpoints.distinct(), under=scratch_dir)
        zero = F.lit(0).cast("bigint")
        no_block = F.lit(-1)
        updates = origins.select(
            "node", zero.alias("cost"), zero.alias("hops"), no_block.alias("found_in")
        )
        for iteration in count():
            updates = materialize(updates, under=f"{scratch_dir}/routes/{iteration}")
            routes = spark.read.schema(updates.schema).parquet(
                f"{scratch_dir}/routes", recursiveFileLookup=True
            )
            stale_blocks = materialize(
                _find_stale_blocks(members, updates), under=scratch_dir
            )
            if stale_blocks.isEmpty():
                return materialize(_select_best_routes(routes, "node").drop("found_in"))
            reached = _select_best_routes(
                members.join(stale_blocks, "block", "left_semi").join(
                    force_shuffle_join(routes), "node"
                ),
                "block",
                "node",
            )
            updates = _extend_in_blocks(
                edges.join(stale_blocks, "block", "left_semi"), reached
            )


def _select_best_routes(routes: DataFrame, *keys: str) -> DataFrame:
    best = F.min(F.struct("cost", "hops", "found_in")).alias("best")
    return routes.groupBy(*keys).agg(best).select(*keys, "best.*")


def _find_stale_blocks(members: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the blocks containing a node whose new best route was not found within that block."""
    block_updates = members.join(
        force_shuffle_join(_select_best_routes(updates, "node").drop("found_in")),
        "node",
    )
    local_updates = force_shuffle_join(updates.withColumnRenamed("found_in", "block"))
    return (
        block_updates.join(local_updates, block_updates.columns, "left_anti")
        .select("block")
        .distinct()
    )


def _partition_edges(edges: DataFrame, components: DataFrame) -> DataFrame:
    """Partition edges into blocks of bounded size, keeping nearby edges together.

    Each edge is assigned to the blocks of both endpoints, and consecutive blocks overlap by half, so a route along a
    boundary does not need an iteration for every crossing.
    """
    num_regions = max(
        MIN_REGIONS, math.ceil(edges.count() / EDGES_PER_BLOCK.get(edges.sparkSession))
    )
    bidirectional_edges = edges.select("a", "b", "cost").union(
        edges.select("b", "a", "cost")
    )
    with_leaders = bidirectional_edges.join(
        force_shuffle_join(components.withColumnRenamed("node", "a")), "a"
    )
    half_blocks = with_leaders.repartitionByRange(
        2 * num_regions, "leaders", "a", "b"
    ).withColumn("half", F.spark_partition_id())
    block_ids = F.sequence(
        F.greatest("half", F.lit(1)),
        F.least(F.col("half") + 1, F.lit(2 * num_regions - 1)),
    )
    return _to_undirected(
        half_blocks.withColumn("block", F.explode(block_ids)), "cost", "block"
    )


def _extend_in_blocks(edges: DataFrame, reached: DataFrame) -> DataFrame:
    def extend_block_routes(
        key: tuple[int], block_edges: pd.DataFrame, block_reached: pd.DataFrame
    ) -> pd.DataFrame:
        return extend_routes(block_edges, block_reached).assign(found_in=key[0])

    schema = reached.select(
        "node", "cost", "hops", F.col("block").alias("found_in")
    ).schema.toNullable()
    return (
        edges.groupBy("block")
        .cogroup(reached.groupBy("block"))
        .applyInPandas(extend_block_routes, schema)
    )
