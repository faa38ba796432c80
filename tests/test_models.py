"""Models must beat a naive baseline on held-out data and satisfy their invariants on any data."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, assert_rows_equal, sql
from tests.tables import NOW, ago, make_hit, repository, make_request
from viewmeter import Repository
from viewmeter.models.anomalies import compute_residuals, detect_slowdowns
from viewmeter.models.forecast import forecast_week, count_hourly_hits
from viewmeter.models.segments import segment_users
from viewmeter.models.slow_loads import (
    SlowLoadModel,
    label_slow_requests,
    compute_sheet_sizes,
)
from viewmeter.operators.content import get_sheet_labels
from viewmeter.plans import learned
from viewmeter.plans.shared_sql import EVENTS_AS_OF, LABELLED_EVENTS, REQUESTS_AS_OF

HELD_OUT_REQUESTS = f"""
    select id as request_id, completed_at > created_at + interval 5 second as slow
    from http_requests
    where action in ('show', 'bootstrapSession') and completed_at is not null
      and created_at >= {REQUESTS_AS_OF} - interval 7 day"""


def test_slow_load_model_meets_auc_threshold(spark, data_dir):
    source_dir = str(data_dir / "sf0.01")
    scored_df = learned.slow_load_model(spark, source_dir)
    assert_matches_sql(scored_df.drop("probability"), source_dir, HELD_OUT_REQUESTS)
    rows = scored_df.collect()
    slow_scores, fast_scores = (
        [row.probability for row in rows if row.slow == label]
        for label in (True, False)
    )
    assert np.greater.outer(slow_scores, fast_scores).mean() >= 0.75


def test_prediction_does_not_require_outcome_columns(spark, awkward):
    tables = Repository.from_folder(spark, awkward)
    train_df = label_slow_requests(tables.requests)
    model = SlowLoadModel.fit(
        train_df, compute_sheet_sizes(tables.views, tables.workbooks)
    )
    unlabeled_df = train_df.select(
        "id", "action", "created_at", "worker", "currentsheet"
    )
    predictions = model.predict(unlabeled_df).select("id", "probability").collect()
    assert len(predictions) == train_df.count()
    assert all(0 <= row.probability <= 1 for row in predictions)


def test_model_trained_without_slow_loads_predicts_low_base_rate(spark):
    tables = repository(spark, http_requests=[make_request(NOW)] * 8)
    train_df = label_slow_requests(tables.requests)
    model = SlowLoadModel.fit(
        train_df, compute_sheet_sizes(tables.views, tables.workbooks)
    )
    assert_rows_equal(model.predict(train_df).select("probability"), [(0.1,)] * 8)


def test_forecast_beats_mean_baseline(spark, data_dir):
    source_dir = str(data_dir / "sf0.01")
    start_sql = f"(date_trunc('hour', {EVENTS_AS_OF}) - interval 168 hour)"
    hours_sql = f"date_diff('hour', (select min(created_at) from historical_events), {start_sql})"
    means_sql = f"""select project, count(*) / {hours_sql} as mean
                from {LABELLED_EVENTS} where created_at < {start_sql} group by project"""
    actuals_sql = f"""
        select project, hour_start, count(id) as hits
        from (select project, {start_sql} + to_hours(n) as hour_start from ({means_sql}), range(168) t(n))
        left join (select *, date_trunc('hour', created_at) as hour_start from {LABELLED_EVENTS})
             using (project, hour_start)
        group by all"""
    forecast_df = learned.hourly_hits_forecast(spark, source_dir)
    assert_matches_sql(forecast_df.drop("forecast"), source_dir, actuals_sql)
    mean_by_project = dict(sql(source_dir, means_sql).fetchall())
    rows = forecast_df.collect()
    total_abs_error = sum(abs(row.forecast - row.hits) for row in rows)
    assert total_abs_error <= 0.85 * sum(
        abs(mean_by_project[row.project] - row.hits) for row in rows
    )


def test_forecast_captures_weekly_seasonality_without_leakage(spark):
    start = NOW.replace(minute=0)
    past_hits = [make_hit(start - timedelta(weeks=weeks)) for weeks in (1, 2)] * 30
    tables = repository(
        spark, historical_events=past_hits + [make_hit(ago(days=-1))] * 50
    )
    forecast_df = forecast_week(
        count_hourly_hits(tables.events, tables.names("project")), start
    )
    assert forecast_df.count() == 168
    nonzero_df = forecast_df.filter("forecast > 0 or hits > 0").withColumn(
        "forecast", F.round("forecast")
    )
    assert_rows_equal(
        nonzero_df,
        [("Sales", start, 0, 30.0), ("Sales", start + timedelta(days=1), 50, 0.0)],
    )


def recommendations_and_history(spark, source_dir):
    """Return each user's validated recommendations and their training and holdout workbooks."""
    train = defaultdict(set)
    holdout = defaultdict(set)
    interactions_sql = f"""
        select distinct hist_actor_user_id, workbook, created_at < {EVENTS_AS_OF} - interval 7 day
        from {LABELLED_EVENTS} where hist_actor_user_id is not null and workbook != ''"""
    for user, workbook, is_train in sql(source_dir, interactions_sql).fetchall():
        (train if is_train else holdout)[user].add(workbook)
    recommendations = {user: [] for user in train}
    for user, rank, workbook in sorted(
        learned.workbook_recommendations(spark, source_dir).collect()
    ):
        recommendations[user].append(workbook)
        assert rank == len(recommendations[user])
    known_workbooks = set().union(*train.values())
    for user, workbooks in recommendations.items():
        unseen = known_workbooks - train[user]
        assert (
            len(unseen.intersection(workbooks)) == len(workbooks) == min(5, len(unseen))
        )
    return recommendations, train, holdout


def test_recommendations_beat_popularity_baseline(spark, data_dir):
    recommendations, train, holdout = recommendations_and_history(
        spark, str(data_dir / "sf0.1")
    )
    user_counts = Counter(
        workbook for workbooks in train.values() for workbook in sorted(workbooks)
    )
    ranking = [workbook for workbook, _ in user_counts.most_common()]
    baseline = {
        user: [workbook for workbook in ranking if workbook not in train[user]][:5]
        for user in train
    }

    def count_relevant(workbooks_by_user) -> int:
        return sum(
            len(holdout[user].intersection(workbooks))
            for user, workbooks in workbooks_by_user.items()
        )

    assert count_relevant(recommendations) > 1.3 * count_relevant(baseline)


@pytest.mark.usefixtures("as_if_large")
def test_recommends_remaining_workbooks_when_few_are_unseen(spark, awkward):
    recommendations, _, _ = recommendations_and_history(spark, awkward)
    assert min(map(len, recommendations.values())) < 5


def test_segments_explain_time_of_day_variance(spark, data_dir):
    source_dir = str(data_dir / "sf0.01")
    counts_sql = ", ".join(
        f"count(*) filter (hour(created_at) // 4 = {block})" for block in range(6)
    )
    block_hits_sql = f"""select hist_actor_user_id, [{counts_sql}] as block_hits from historical_events
                 where hist_actor_user_id is not null group by 1"""
    users_df = learned.user_segments(spark, source_dir)
    assert_matches_sql(users_df.drop("segment"), source_dir, block_hits_sql)
    _, hits, segments = map(np.array, zip(*users_df.collect()))
    profiles = hits / hits.sum(axis=1, keepdims=True)

    def sum_squared_deviations(points) -> float:
        return ((points - points.mean(axis=0)) ** 2).sum()

    assert set(segments) <= {0, 1, 2, 3}
    within_cluster_sse = sum(
        sum_squared_deviations(profiles[segments == segment])
        for segment in set(segments)
    )
    assert within_cluster_sse <= 0.65 * sum_squared_deviations(profiles)


def test_identical_profiles_get_same_segment(spark):
    events = [make_hit(NOW, 1), *[make_hit(NOW, 2)] * 9, make_hit(NOW, None)]
    users_df = segment_users(repository(spark, historical_events=events).events)
    assert_rows_equal(
        users_df, [(1, [0, 0, 0, 1, 0, 0], 0), (2, [0, 0, 0, 9, 0, 0], 0)]
    )


def test_injected_slowdowns_are_detected_with_correct_cause(spark):
    rng = random.Random(0)
    start = datetime(2024, 5, 1)
    rows = []
    for _ in range(12_000):
        hour, worker = rng.uniform(0, 48), rng.choice([0, 0, 1, 2])
        sheet = rng.choice([0] * 8 + list(range(1, 12)))
        baseline_seconds = 0.3 * (sheet + 1) * (worker + 1) ** 2
        is_anomalous = (worker == 0 and 10 <= hour < 13) or (
            sheet == 0 and 30 <= hour < 32
        )
        seconds = (
            baseline_seconds * math.exp(rng.gauss(0, 0.4)) * (6 if is_anomalous else 1)
        )
        dimensions = {"worker": f"node{worker}", "currentsheet": f"sheet{sheet}"}
        rows.append(make_request(start + timedelta(hours=hour), seconds, **dimensions))
    rows += [
        make_request(start, seconds, currentsheet="sheet1")
        for seconds in (None, -1, 0, 9000)
    ]
    views = [{"name": "Map", "view_url": "sheet0", "workbook_id": 1}]
    tables = repository(spark, http_requests=rows, site_views=views)
    slowdowns_df = detect_slowdowns(
        tables.requests, get_sheet_labels(tables.views, tables.workbooks)
    )

    actual_df = slowdowns_df.selectExpr(
        "cause", "worker", "view", "start_at", "end_at", "round(slowdown)"
    )
    bounds = [start + timedelta(hours=hour) for hour in (10, 13, 30, 32)]
    expected = [
        ("worker", "node0", None, *bounds[:2], 6.0),
        ("view", None, "Map", *bounds[2:], 6.0),
    ]
    assert_rows_equal(actual_df, expected)


@pytest.mark.parametrize("rare_sheet", [lambda n: f"rare{n // 4}", lambda n: None])
def test_detects_slow_worker_with_rare_or_null_sheets(spark, rare_sheet):
    rng = random.Random(1)
    start = datetime(2024, 5, 1)
    rows = []

    def make_load_request(hour, worker, sheet, slowdown=1):
        seconds = slowdown * math.exp(rng.gauss(0, 0.4))
        return make_request(
            start + timedelta(hours=hour), seconds, worker=worker, currentsheet=sheet
        )

    while len(rows) < 4000:
        hour, worker = rng.uniform(0, 48), rng.choice("abc")
        if not (worker == "a" and 10 <= hour < 13):
            rows.append(
                make_load_request(hour, worker, rng.choice([None, "x", "y", "z"]))
            )
    rows += [
        make_load_request(rng.uniform(10, 13), "a", rare_sheet(n), slowdown=50)
        for n in range(200)
    ]
    rows += [
        make_request(start, seconds, currentsheet="lonely") for seconds in (-1, 0, 1)
    ]
    tables = repository(spark, http_requests=[*rows, make_request(start, None)])
    residuals_df = compute_residuals(tables.requests).filter("abs(excess) < 99")
    assert_rows_equal(residuals_df.select("id"), zip(range(1, len(rows) + 1)))

    slowdowns_df = detect_slowdowns(
        tables.requests, get_sheet_labels(tables.views, tables.workbooks)
    )
    expected = [
        ("worker", "a", *(start + timedelta(hours=hour) for hour in (10, 13)), 200)
    ]
    assert_rows_equal(
        slowdowns_df.select("cause", "worker", "start_at", "end_at", "loads"), expected
    )
