"""Test that estimates match the exact values within their documented error bounds."""

import math

import pytest

from tests.compare import sql
from viewmeter.operators import sketches
from viewmeter.plans import estimates
from viewmeter.plans.shared_sql import LABELLED_EVENTS, LOADS, PERIODS
from viewmeter.plans.users_sql import VIEW_USERS_BY_PERIOD


@pytest.fixture(params=["sample", "awkward"])
def folder(request, data_dir, awkward):
    return str(data_dir / "sf0.1") if request.param == "sample" else awkward


def assert_users_close(estimated, exact):
    """Assert that user counts are within tolerance. Rows in both inputs hold keys followed by a count."""
    actual, expected = (
        {tuple(row[:-1]): row[-1] for row in rows} for rows in (estimated, exact)
    )
    assert actual.keys() == expected.keys() and len(estimated) == len(exact)
    for key, user_count in expected.items():
        assert abs(actual[key] - user_count) <= (
            max(1, 0.05 * user_count) if user_count else 0
        )


def test_view_users(spark, folder):
    estimated = estimates.approx_view_users(spark, folder).collect()
    assert_users_close(estimated, sql(folder, VIEW_USERS_BY_PERIOD).fetchall())


def test_users_from_hourly_sketches(spark, folder):
    exact_sql = f"""
        select project, period, date_trunc(period, created_at)::date, count(*),
               count(distinct hist_actor_user_id)
        from {LABELLED_EVENTS}, {PERIODS} where period != 'hour' group by all"""
    estimated = estimates.approx_users_rollup(spark, folder).collect()
    assert_users_close(estimated, sql(folder, exact_sql).fetchall())


def test_percentiles(spark, folder):
    durations_expr = "list(duration_seconds order by duration_seconds)"
    exact = dict(
        sql(
            folder, f"select project, {durations_expr} from {LOADS} group by all"
        ).fetchall()
    )
    rows = estimates.approx_response_percentiles(spark, folder).collect()
    assert sorted(row.project for row in rows) == sorted(exact)
    for project, load_count, *estimated in rows:
        assert load_count == len(exact[project])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimated):
            min_rank = max(1, math.floor((quantile - 0.005) * load_count))
            max_rank = min(load_count, math.ceil((quantile + 0.005) * load_count))
            assert (
                exact[project][min_rank - 1] <= estimate <= exact[project][max_rank - 1]
            )


def assert_heavy_hitters(estimated: dict, counts: dict):
    total = sum(counts.values())
    assert {
        value for value, count in counts.items() if count >= 0.002 * total
    } <= estimated.keys()
    for value, estimate in estimated.items():
        assert counts[value] >= 0.001 * total >= abs(estimate - counts[value])


def test_busiest_sheets(spark, folder):
    exact_sql = "select currentsheet, count(*) from http_requests where currentsheet is not null"
    counts = dict(sql(folder, f"{exact_sql} group by all").fetchall())
    assert_heavy_hitters(
        dict(estimates.approx_busiest_sheets(spark, folder).collect()), counts
    )


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(200_000).selectExpr(
        """case when id % 500 = 0 then 'just enough' when id % 1010 = 1 then 'just too few'
                when id % 3 = 0 then 'hot' else string(id) end as value"""
    )
    counts = dict(df.groupBy("value").count().collect())
    assert_heavy_hitters(
        dict(sketches.find_frequent_values(df, "value", 0.002).collect()), counts
    )
