"""Iterative graph algorithms implemented with joins and aggregations.

Each iteration is materialized to shared storage and replaces the previous one, so losing an
executor requires recomputing at most one iteration.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewmeter.operators.skew import (
    HotKeys,
    find_hot_keys,
    in_few_files,
    lookup_join,
    salted_join,
    get_shuffle_partitions,
)
from viewmeter.sources.scratch import release_materialized, materialize


def _find_min_neighbours(edges: DataFrame, name: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(name)).agg(F.expr("min(low) as lowest"))


def _run_star_steps(edges: DataFrame) -> DataFrame:
    """Run one large-star and one small-star step on edges directed from ``high`` to ``low``."""
    hot_high_keys = find_hot_keys(edges, "high")
    hot_low_keys = find_hot_keys(edges, "low")
    large_star_edges = (
        salted_join(
            edges, _find_min_neighbours(edges, "low"), hot_low_keys, "high", "left"
        )
        .selectExpr("high", "coalesce(lowest, low) as low")
        .distinct()
    )
    return (
        salted_join(
            large_star_edges,
            _find_min_neighbours(large_star_edges, "high"),
            hot_high_keys,
            "low",
        )
        .selectExpr("if(low = lowest, high, low) as high", "lowest as low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a root or has a single edge pointing to a root."""
    return (
        edges.selectExpr("stack(2, high, 1, low, 0) as (node, points)")
        .groupBy("node")
        .agg(F.expr("count(*) > 1 and max(points) = 1 as unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def find_connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    Alternates large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce
    and Beyond", 2014). The edge count never grows, and a chain of n nodes converges in about
    log n iterations.
    """
    edges = materialize(
        edges.filter(f"{left} != {right}")
        .selectExpr(
            f"greatest({left}, {right}) as high", f"least({left}, {right}) as low"
        )
        .distinct()
        .transform(in_few_files)
    )
    while not _is_star_forest(edges):
        edges, previous_edges = materialize(in_few_files(_run_star_steps(edges))), edges
        release_materialized(previous_edges)
    return edges.selectExpr("high as node", "low as root")


_STEPS_PER_PASS = 12
_BLENDED_PASSES = 3
# A node's base weight, before inflow. Helper nodes have negative ids and a base weight of zero.
_BASE = "if(source < 0, 0d, 1d)"


def _build_weighted_edges(
    indexed_nodes: DataFrame, links: DataFrame, damping: float
) -> DataFrame:
    """Map link endpoints to numeric node ids and compute the damped edge weight ``flow``."""
    for endpoint, other_endpoint in (("source", "target"), ("target", "source")):
        node_ids = indexed_nodes.selectExpr(
            f"node as {endpoint}", f"number as {endpoint}_number"
        )
        links = lookup_join(links, node_ids, endpoint, other_endpoint)
    return links.selectExpr(
        "source_number as source",
        "target_number as target",
        f"{damping}d * share as flow",
    )


def _build_placeholder_self_loops(
    indexed_nodes: DataFrame, edges: DataFrame
) -> DataFrame:
    """Build zero-weight self-loops so propagation does not drop nodes without incoming edges."""
    zero_indegree_nodes = indexed_nodes.selectExpr("number as target").join(
        edges.select("target").distinct(), "target", "left_anti"
    )
    return zero_indegree_nodes.selectExpr("target as source", "target", "0d as flow")


def _split_hubs(edges: DataFrame, hubs: HotKeys) -> DataFrame:
    """Distribute each hub's outgoing edges across helper nodes with equal shares of its weight.

    The hub's flow is delayed by one step but preserved, so the fixed point is unchanged. Salting
    would instead require a second shuffle of all nodes at every step.
    """
    if not hubs:
        return edges
    num_splits = 4 * get_shuffle_partitions(edges)
    hub_index = F.array_position(F.lit(list(hubs.hashes)), F.xxhash64("source"))
    helper_id = -(hub_index * num_splits + F.pmod(F.xxhash64("target"), num_splits))
    hub_edges = edges.filter(hubs.matches).withColumn("helper", helper_id)
    return (
        edges.filter(~hubs.matches)
        .union(
            hub_edges.selectExpr("source", "helper", f"1d / {num_splits}").distinct()
        )
        .union(hub_edges.selectExpr("helper", "target", f"flow * {num_splits}"))
    )


def _join_source_weights(
    df: DataFrame, weights: DataFrame, name: str = "x"
) -> DataFrame:
    """Add each ``source``'s weight. A hash join reuses their partitioning and avoids a sort."""
    return df.join(
        weights.selectExpr("source", f"x as {name}").hint("shuffle_hash"), "source"
    )


def _propagate_weights(edges: DataFrame, weights: DataFrame) -> DataFrame:
    """Compute ``x = base + inflow`` with a single shuffle of at most one value per edge."""
    return (
        _join_source_weights(edges, weights)
        .groupBy(F.expr("target as source"))
        .agg(F.expr("coalesce(sum(flow * x), 0) as inflow"))
        .selectExpr("source", f"{_BASE} + inflow as x")
    )


def _run_iteration(edges: DataFrame, start: DataFrame) -> DataFrame:
    """Run one iteration from weights ``x0`` to ``x``, recording the last step's ``change``.

    ``results`` and ``gains`` hold the outputs and residuals of recent iterations. They are joined
    at the end to keep them out of the intermediate propagation steps.
    """
    weights = start.selectExpr("source", "x0 as x")
    for _ in range(_STEPS_PER_PASS - 1):
        weights = _propagate_weights(edges, weights)
    final_state = _join_source_weights(
        _join_source_weights(start, weights, "before"),
        _propagate_weights(edges, weights),
    )
    return final_state.selectExpr(
        "source",
        "x",
        "x - before as change",
        "array_append(results, x) as results",
        "array_append(gains, x - x0) as gains",
    )


def _measure_convergence(
    state: DataFrame, history_size: int
) -> tuple[float, float, np.ndarray]:
    """Return the last step's max relative and total change, and the residuals' Gram matrix."""
    product_exprs = (
        f"sum(gains[{i}] * gains[{j}] / x)"
        for i in range(history_size)
        for j in range(history_size)
    )
    max_relative_change, total_change, *inner_products = (
        value or 0.0
        for value in state.selectExpr(
            "max(abs(change) / x)", "sum(abs(change))", *product_exprs
        ).first()
    )
    return (
        max_relative_change,
        total_change,
        np.reshape(inner_products, (history_size, history_size)),
    )


def _build_extrapolation_expr(gram_matrix: np.ndarray) -> str:
    """Build SQL for the weighted combination of recent results that minimizes the residual."""
    scale = 1 / np.sqrt(np.diag(gram_matrix))
    regularized = gram_matrix * np.outer(scale, scale) + 1e-14 * np.eye(len(scale))
    coefficients = scale * np.linalg.solve(regularized, scale)
    terms = (
        f"{coefficient:.17e}d * results[{i}]"
        for i, coefficient in enumerate(coefficients / coefficients.sum())
    )
    return f"greatest({_BASE}, {' + '.join(terms)})"


def page_rank(
    nodes: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute each ``node``'s PageRank ``score`` from links (``source``, ``target``, ``share``).

    Dangling nodes distribute their score uniformly, just as teleportation does. This only scales
    the fixed point, so scores are normalized once at the end and no step needs a global sum. Each
    iteration starts from a combination of the last few results (Anderson acceleration).
    Acceleration is disabled if it ever falls behind the convergence bound of plain iteration.
    Iteration stops when no score's relative change in a step exceeds ``tolerance``.
    """
    # Numeric ids are much cheaper than names to hash and shuffle at every step.
    indexed_nodes = materialize(
        nodes.withColumn("number", F.monotonically_increasing_id())
    )
    direct_edges = materialize(_build_weighted_edges(indexed_nodes, links, damping))
    hubs = find_hot_keys(direct_edges, "source")
    edges = materialize(
        _split_hubs(direct_edges, hubs).union(
            _build_placeholder_self_loops(indexed_nodes, direct_edges)
        )
    )
    release_materialized(direct_edges)
    # The step from a hub to its helper nodes is not damped.
    contraction = damping ** (_STEPS_PER_PASS // 2 if hubs else _STEPS_PER_PASS)
    history_columns = ("results", "gains")
    start = (
        indexed_nodes.selectExpr("number as source")
        .union(edges.filter("target < 0").select("target"))
        .withColumn("x0", F.expr(_BASE))
        .withColumns(dict.fromkeys(history_columns, F.array().cast("array<double>")))
    )
    history_size = 1
    change_bound = None
    use_acceleration = True
    previous_states = []
    while True:
        state = materialize(_run_iteration(edges, start))
        release_materialized(*previous_states)
        previous_states = [state]
        max_relative_change, total_change, gram_matrix = _measure_convergence(
            state, history_size
        )
        if max_relative_change <= tolerance:
            weights = state.filter("source >= 0").selectExpr("source as number", "x")
            score = F.col("x") / weights.agg(F.sum("x")).scalar()
            return indexed_nodes.join(weights, "number").select(
                "node", score.alias("score")
            )
        change_bound = (
            total_change if change_bound is None else change_bound * contraction
        )
        use_acceleration = use_acceleration and total_change <= change_bound
        num_retained = min(history_size, _BLENDED_PASSES - 1)
        start = state.selectExpr(
            "source",
            f"{_build_extrapolation_expr(gram_matrix) if use_acceleration else 'x'} as x0",
            *(
                f"slice({name}, -{num_retained}, {num_retained}) as {name}"
                for name in history_columns
            ),
        )
        history_size = num_retained + 1
