"""Iterative graph algorithms. Each iteration is materialized to the shared scratch folder to truncate lineage."""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit, min_by, xxhash64

from starloom.operators.lookups import skew_aware_join
from starloom.operators.skew import get_max_group_rows
from starloom.runtime.scratch import materialize, release
from starloom.runtime.session import estimate_size_bytes

# Number of edges a task holds in memory at a time.
_EDGES_PER_CHUNK = 1_000_000

# Small files are coalesced up to this size, since a task can only merge nodes along edges in its own partition.
_MIN_TASK_BYTES = 2**22


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the `component` of each `node` that has an edge (`a`, `b`; bigint) to another. Its ID is a member node.

    Each iteration assigns new random priorities and merges every node into the top-priority node it is known to
    reach. The graph shrinks by a constant factor per iteration, so a chain of n nodes takes about log n iterations,
    and the total cost is a small multiple of the first iteration's.
    """
    leader_mappings = []
    edges = materialize(edges.where("a != b").select("a", "b").distinct())
    while not edges.isEmpty():
        # This hash is a permutation of the 64-bit integers, so priorities never collide.
        salt = lit(len(leader_mappings))
        ranked = edges.withColumns(
            {"priority_a": xxhash64(salt, "a"), "priority_b": xxhash64(salt, "b")}
        )
        ranked = ranked.coalesce(estimate_size_bytes(edges) // _MIN_TASK_BYTES + 1)
        local_leaders = ranked.mapInArrow(
            _make_local_leader_combiner(_EDGES_PER_CHUNK), "node bigint, leader bigint"
        )
        mapping = materialize(
            local_leaders.groupBy("node").agg(
                min_by("leader", xxhash64(salt, "leader")).alias("leader")
            )
        )
        leader_mappings.append(mapping)
        relabelled = edges
        for endpoint in ("a", "b"):
            relabelled = skew_aware_join(
                relabelled,
                mapping.toDF(endpoint, f"new_{endpoint}"),
                endpoint,
                skewed_like=edges,
            )
        contracted = relabelled.where("new_a != new_b").selectExpr(
            "least(new_a, new_b) as a", "greatest(new_a, new_b) as b"
        )
        previous_edges = edges
        edges = materialize(contracted.distinct())
        release(previous_edges)

    components = (leader_mappings.pop() if leader_mappings else edges).toDF(
        "node", "component"
    )
    for mapping in reversed(leader_mappings):
        joined = skew_aware_join(
            mapping,
            components.toDF("leader", "component"),
            "leader",
            skewed_like=mapping,
        )
        components = joined.selectExpr(
            "node", "coalesce(component, leader) as component"
        )
    return components


def _make_local_leader_combiner(chunk_size: int) -> Callable[[Iterator], Iterator]:
    """Build a map-side combiner that finds each node's top-priority reachable node within each chunk of edges.

    The functions are nested so that they are pickled by value and executors do not need this package.
    """

    def find_leaders(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        a, b, priority_a, priority_b = (
            column.to_numpy() for column in pa.Table.from_batches(batches).columns
        )
        _, first_indices, ranks = np.unique(
            np.concatenate([priority_a, priority_b]),
            return_index=True,
            return_inverse=True,
        )
        nodes = np.concatenate([a, b])[first_indices]
        endpoints = ranks.reshape(2, -1)
        leaders = np.arange(len(nodes))
        while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
            np.minimum.at(leaders, endpoints.max(axis=0), endpoints.min(axis=0))
            while (leaders != leaders[leaders]).any():
                leaders = leaders[leaders]
            endpoints = leaders[endpoints]
        return pa.record_batch({"node": nodes, "leader": nodes[leaders]})

    def find_leaders_by_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= chunk_size:
                yield find_leaders(chunk)
                chunk = []
        if chunk:
            yield find_leaders(chunk)

    return find_leaders_by_chunk


def basket_pagerank(
    items: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute weighted PageRank of items, where an edge's weight is the number of baskets containing both items.

    Input is one row per distinct `basket` and `item`. Returns each connected `item`, its weighted degree as
    `weight`, and its `score`. Scores propagate from items to baskets and back, so item-to-item edges are never
    built and each iteration is linear in the input, regardless of basket size.

    Edges are symmetric, so the scores per unit weight solve a positive definite system. The conjugate gradient method,
    in its single-pass form (Chronopoulos and Gear, 1989), needs far fewer iterations to solve it than power
    iteration. It runs until every score's relative error is provably within `tolerance`.
    """
    basket_sizes = items.groupBy("basket").count().where("count > 1")
    edges = materialize(
        skew_aware_join(items, basket_sizes, "basket", "inner", skewed_like=items)
    )
    spark = items.sparkSession
    num_blocks = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(edges.count() / _EDGES_PER_CHUNK),
    )
    block_expr = f"if(count <= {get_max_group_rows(spark)}, int(pmod(xxhash64(basket), {num_blocks})), null)"
    edges = edges.withColumn("block", F.expr(block_expr))
    aggregates = (
        F.expr("sum(count - 1) as weight"),
        count("*").alias("baskets"),
        collect_set("block").alias("blocks"),
    )
    nodes = materialize(edges.groupBy("item").agg(*aggregates))

    # Partition whole baskets into blocks once and cache them for all iterations. Oversized baskets have no block.
    huge = edges.where("block is null")
    regular = edges.where("block is not null").select("block", "basket", "item")
    placed = (
        regular.repartition(num_blocks, "block")
        .sortWithinPartitions("block", "basket")
        .persist()
    )
    try:
        placed.count()
        return _solve_scores(
            nodes,
            partial(_sum_basket_inflows, placed, None if huge.isEmpty() else huge),
            damping,
            tolerance,
        )
    finally:
        placed.unpersist()


def _solve_scores(
    nodes: DataFrame,
    sum_inflows: Callable[[DataFrame], DataFrame],
    damping: float,
    tolerance: float,
) -> DataFrame:
    node_count, total_weight = nodes.agg(count("*"), F.sum("weight")).first()
    if node_count == 0:
        return nodes.select("item", "weight", lit(0.0).alias("score"))

    # Scores proportional to weight are the stationary distribution, so their residual is known without a pass.
    restart = (1 - damping) / node_count
    state = nodes.withColumn("score", col("weight") / total_weight).selectExpr(
        "*",
        f"{restart}D - {1 - damping}D * score as residual",
        "0D as direction",
        "0D as effect",
    )
    previous_energy = math.inf
    step_size = 1.0
    checkpoints = []
    while True:
        # If no residual exceeds a given fraction of the restart term, that fraction bounds every score's relative
        # error. The same holds for a fraction of (1 - damping) * weight * min(score / weight).
        observation = Observation()
        state = materialize(
            _with_residual_reduction(state, sum_inflows(state), damping).observe(
                observation,
                F.expr("sum(residual * residual / weight) as energy"),
                F.expr("sum(residual * response / weight) as curvature"),
                F.expr(
                    f"max(abs(residual)) <= {tolerance * restart}D as close_by_restart"
                ),
                F.expr(
                    f"max(abs(residual) / weight) <= {tolerance * (1 - damping)}D * min(score / weight) as close"
                ),
            )
        )
        release(*checkpoints)
        metrics, checkpoints = observation.get, [state]
        if metrics["close"] or metrics["close_by_restart"]:
            return state.select("item", "weight", F.expr("score + residual as score"))
        momentum = metrics["energy"] / previous_energy
        step_size = metrics["energy"] / (
            metrics["curvature"] - momentum * metrics["energy"] / step_size
        )
        previous_energy = metrics["energy"]
        direction_update = {
            "direction": f"residual + {momentum}D * direction",
            "effect": f"response + {momentum}D * effect",
        }
        score_update = {
            "score": f"score + {step_size}D * direction",
            "residual": f"residual - {step_size}D * effect",
        }
        for update in (direction_update, score_update):
            state = state.withColumns(
                {name: F.expr(expr) for name, expr in update.items()}
            )


def _sum_basket_inflows(
    placed: DataFrame, huge: DataFrame | None, state: DataFrame
) -> DataFrame:
    """Sum the flows into each item's baskets. An item's flow is shuffled once to each block that contains it."""

    # Nested so that it is pickled by value for the executors.
    def sum_block_inflows(edges: pa.Table, flows: pa.Table) -> pa.Table:
        flows = flows.sort_by("item")
        item_indices = np.searchsorted(
            flows["item"].to_numpy(), edges["item"].to_numpy()
        )
        _, basket_indices = np.unique(edges["basket"].to_numpy(), return_inverse=True)
        basket_totals = np.bincount(
            basket_indices, flows["flow"].to_numpy()[item_indices]
        )
        return pa.table(
            {
                "item": flows["item"],
                "pool": np.bincount(item_indices, basket_totals[basket_indices]),
            }
        )

    flows = state.selectExpr("blocks", "item", "residual / weight as flow")
    flows_by_block = flows.selectExpr(
        "explode(blocks) as block", "item", "flow"
    ).groupBy("block")
    schema = flows.selectExpr("item", "flow as pool").schema
    inflows = (
        placed.groupBy("block")
        .cogroup(flows_by_block)
        .applyInArrow(sum_block_inflows, schema)
    )
    if huge is not None:
        huge_flows = skew_aware_join(
            huge, flows.drop("blocks"), "item", "inner", skewed_like=huge
        )
        huge_totals = huge_flows.groupBy("basket").agg(F.sum("flow").alias("pool"))
        inflows = inflows.union(
            skew_aware_join(huge, huge_totals, "basket", skewed_like=huge).select(
                "item", "pool"
            )
        )
    return inflows.groupBy("item").agg(F.sum("pool").alias("pools"))


def _with_residual_reduction(
    state: DataFrame, inflows: DataFrame, damping: float
) -> DataFrame:
    """Add `response`, the amount by which the residuals would decrease if they were added to the scores."""
    response = F.expr(f"residual - {damping}D * (pools - baskets * residual / weight)")
    return state.join(inflows, "item").withColumn("response", response).drop("pools")
