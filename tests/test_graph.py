"""Compare graph algorithm results with reference solutions."""

import random

import numpy as np
import pytest

from tests.compare import assert_rows_equal, sql
from tests.probes import sum_plan_metric
from viewmeter.operators import graph
from viewmeter.operators.graph import page_rank, find_connected_components
from viewmeter.plans.sessions import view_navigation_rank
from viewmeter.plans.sessions_sql import VIEW_TRANSITIONS
from viewmeter.sources.scratch import materialize


def solve_page_rank(nodes: list, edges: list[tuple]) -> dict:
    n = len(nodes)
    transition_matrix = np.zeros((n, n))
    for source, target, weight in edges:
        transition_matrix[nodes.index(target), nodes.index(source)] = weight
    transition_matrix[:, transition_matrix.sum(axis=0) == 0] = 1 / n
    return dict(
        zip(
            nodes,
            np.linalg.solve(np.eye(n) - 0.85 * transition_matrix, np.full(n, 0.15 / n)),
        )
    )


def test_sheet_ranks_converge_to_fixed_point(spark, data_dir):
    source_dir = str(data_dir / "sf0.001")
    sheets_sql = """select distinct currentsheet from http_requests
                where vizql_session is not null and currentsheet is not null"""
    nodes = [sheet for (sheet,) in sql(source_dir, sheets_sql).fetchall()]
    edges = sql(
        source_dir, f"select from_sheet, to_sheet, share from ({VIEW_TRANSITIONS})"
    ).fetchall()
    ranks = dict(view_navigation_rank(spark, source_dir).collect())
    assert ranks == pytest.approx(solve_page_rank(nodes, edges), rel=1e-9)


@pytest.mark.usefixtures("as_if_large")
def test_page_rank_handles_hub_cycle_dangling_and_isolated_nodes(spark):
    hub_edges = [(0, leaf, 1 / 8) for leaf in range(1, 9)]
    edges = [
        *hub_edges,
        (1, 0, 1.0),
        (2, 9, 1.0),
        (9, 10, 1.0),
        (10, 11, 1.0),
        (11, 9, 1.0),
    ]
    edges_df = spark.createDataFrame(edges, "source long, target long, share double")
    ranks = dict(page_rank(spark.range(13).toDF("node"), edges_df).collect())
    assert ranks == pytest.approx(solve_page_rank(list(range(13)), edges), rel=1e-9)


@pytest.mark.usefixtures("as_if_large")
def test_page_rank_iteration_shuffles_about_one_value_per_edge(spark, monkeypatch):
    """Nodes 0 and 1 are hubs that link to each other; nodes 550 and up have no incoming edges."""
    rng, nodes = random.Random(0), list(range(600))
    edges = [(hub, target, 1 / 550) for hub in nodes[:2] for target in nodes[:550]]
    edges += [
        (node, target, 1 / 4)
        for node in nodes[2:]
        for target in rng.sample(nodes[:550], 4)
    ]
    shuffle_bytes, max_routes_per_source = [], []

    def materialize_spy(df):
        shuffle_bytes.append(sum_plan_metric(df, "Exchange", "dataSize"))
        if "flow" in df.columns:
            max_routes_per_source.append(
                max(count for _, count in df.groupBy("source").count().collect())
            )
        return materialize(df)

    monkeypatch.setattr(graph, "materialize", materialize_spy)
    edges_df = spark.createDataFrame(edges, "source long, target long, share double")
    ranks = dict(page_rank(spark.range(600).toDF("node"), edges_df).collect())
    assert ranks == pytest.approx(solve_page_rank(nodes, edges), rel=1e-9)
    # A row with one node ID and one numeric value takes 24 bytes.
    assert max(shuffle_bytes) / graph._STEPS_PER_PASS < 24 * len(edges)
    assert max_routes_per_source[-1] < 50


@pytest.mark.usefixtures("as_if_large")
def test_finds_connected_components_of_chain_star_and_pair(spark):
    chain_nodes = random.Random(0).sample(range(100, 160), 60)
    star_edges = [(999, leaf) for leaf in range(-5, 30)]
    edges = [
        *zip(chain_nodes, chain_nodes[1:]),
        *star_edges,
        (500, 501),
        (501, 500),
        (600, 600),
        (700, None),
    ]
    components_df = find_connected_components(
        spark.createDataFrame(edges, "a long, b long"), "a", "b"
    )
    expected = [
        *((node, 100) for node in range(101, 160)),
        *((node, -5) for node in [*range(-4, 30), 999]),
        (501, 500),
    ]
    assert_rows_equal(components_df, expected)
