"""Test edge cases of each metric definition on inputs small enough to verify by hand."""

from datetime import datetime, timedelta

import pytest

from tests.compare import assert_rows_equal
from tests.tables import (
    NOW,
    SITE_TABLES,
    MICROSECOND,
    ago,
    make_hit,
    repository,
    make_request,
)
from viewmeter.functions.buckets import RESPONSE_BUCKETS, Buckets
from viewmeter.functions.clock import (
    HOUR,
    earliest_period_start,
    period_starts,
    time_slot_start,
    time_slot_index,
)
from viewmeter.functions.labels import LABELS
from viewmeter.operators import audience, capacity, histograms, hits, loads, sessions
from viewmeter.operators.content import get_sheet_labels
from viewmeter.operators.counters import compare_counts

MAP_VIEW_LABELS = ("Sales", "Orders", "Map")


def response_histograms(tables):
    users = sessions.shared_sessions(tables.requests, tables.users)
    sheets = get_sheet_labels(tables.views, tables.workbooks)
    bucket_counts = loads.label_bucket_counts(
        loads.build_weighted_bucket_counts(tables.requests, users), sheets
    )
    return histograms.build_cumulative_histograms(
        bucket_counts, LABELS, RESPONSE_BUCKETS
    )


def test_periods_start_on_calendar_boundaries():
    assert period_starts(NOW) == {
        "month": datetime(2024, 5, 1),
        "week": datetime(2024, 4, 29),
        "day": datetime(2024, 5, 2),
        "hour": datetime(2024, 5, 2, 15),
    }
    assert earliest_period_start(NOW) == datetime(2024, 4, 29)
    assert earliest_period_start(datetime(2024, 5, 20)) == datetime(2024, 5, 1)


def test_hourly_slots_ignore_dst_and_handle_pre_epoch_timestamps(spark):
    times = [datetime(2024, 3, 31, 2, 30), datetime(1969, 12, 31, 23, 59)]
    events = repository(
        spark, historical_events=[make_hit(time) for time in times]
    ).events
    hours = events.select(time_slot_index("created_at", HOUR).alias("n")).select(
        time_slot_start("n", HOUR)
    )
    assert_rows_equal(hours, [(time.replace(minute=0),) for time in times])


def test_weekly_users_can_exceed_monthly_users(spark):
    events = [
        make_hit(datetime(2024, 4, 29) - MICROSECOND, actor=1),
        make_hit(datetime(2024, 4, 29), actor=2),
        make_hit(datetime(2024, 5, 1), actor=3),
        make_hit(NOW, actor=None),
        make_hit(NOW + timedelta(days=60), actor=4),
    ]
    users = audience.count_current_users(
        repository(spark, historical_events=events).events, {}, NOW
    )
    assert_rows_equal(
        users.drop("period_start"), [("month", 2), ("week", 3), ("day", 1), ("hour", 1)]
    )


def test_anonymous_hits_produce_series_with_zero_users(spark):
    tables = repository(spark, historical_events=[make_hit(ago(hours=2), actor=None)])
    users = audience.count_current_users(tables.events, tables.names(), NOW).drop(
        "period_start"
    )
    assert_rows_equal(
        users, [(period, *MAP_VIEW_LABELS, 0) for period in ("month", "week", "day")]
    )


def test_labels_group_by_name_without_separator_collisions(spark):
    ids = [(1, 1), (2, 2), (3, 1), (4, 1), (99, 1), (None, 1), (5, 1)]
    tables = repository(
        spark,
        hist_projects=[{"name": name} for name in ("a/b", "a", "", None, "a/b")],
        hist_workbooks=[{"name": "c"}, {"name": "b/c"}],
        historical_events=[
            make_hit(NOW, hist_project_id=p, hist_workbook_id=w) for p, w in ids
        ],
    )
    counts = hits.aggregate_activity(tables.events, tables.names()).drop("last_hit_at")
    assert_rows_equal(
        counts, [("a/b", "c", "Map", 2), ("a", "b/c", "Map", 1), ("", "c", "Map", 4)]
    )
    collisions = hits.find_path_collisions(tables.events, tables.names())
    assert_rows_equal(collisions, [("a/b/c/Map/", 2, 2, 3), ("/c/Map/", 2, 1, 4)])


def test_session_closes_after_exactly_one_hour_of_inactivity(spark):
    requests = [
        make_request(NOW, 0, session=None),
        make_request(ago(hours=1), 0, "on time"),
        make_request(ago(hours=1) + MICROSECOND, 0, "a tick short"),
        make_request(ago(days=9), None, "never completed"),
        make_request(ago(hours=5), None, "unfinished ends"),
        make_request(ago(hours=4), 1, "unfinished ends"),
        make_request(NOW, None, "unfinished ends"),
    ]
    closed = sessions.closed_sessions(
        repository(spark, http_requests=requests).requests
    )
    assert_rows_equal(
        closed,
        [
            ("on time", ago(hours=1), ago(hours=1), 1),
            ("unfinished ends", ago(hours=5), ago(hours=4, seconds=-1), 3),
        ],
    )


def test_bucket_bounds_are_inclusive_at_microsecond_precision(spark):
    durations = [-1, 0.5, 0.500001, 60, 60.000001, None]
    tables = repository(
        spark, http_requests=[make_request(NOW, seconds) for seconds in durations]
    )
    assert_rows_equal(
        response_histograms(tables),
        [(*MAP_VIEW_LABELS, [2, *[3] * 11, 4, 5], 5, 120.000002)],
    )


def test_load_is_counted_per_known_session_user_and_per_view(spark):
    requests = [
        make_request(NOW, 1, "shared"),
        make_request(NOW, 1, "shared", action="ping", user_id=2),
        make_request(NOW, 1, "shared", action="ping", user_id=404),
        make_request(NOW, 100, None),
        make_request(NOW, 1, None, action="Show", user_id=3),
    ]
    tables = repository(
        spark, http_requests=requests, site_views=SITE_TABLES["site_views"] * 2
    )
    assert_rows_equal(
        response_histograms(tables), [(*MAP_VIEW_LABELS, [0, *[4] * 12, 6], 6, 204.0)]
    )


def test_duration_sums_do_not_overflow(spark):
    long_requests = [
        make_request(datetime(1, 1, 1), completed_at=datetime(9001, 1, 1))
    ] * 100
    histogram = response_histograms(
        repository(spark, http_requests=long_requests)
    ).first()
    expected = 100 * (datetime(9001, 1, 1) - datetime(1, 1, 1)).total_seconds()
    assert histogram.sum_seconds == pytest.approx(expected)


def test_bucket_quantiles_interpolate_and_clamp_to_last_bound(spark):
    durations = [0.1] * 4 + [7] * 5 + [500]
    tables = repository(
        spark, http_requests=[make_request(NOW, seconds) for seconds in durations]
    )
    quantiles = (
        histograms.bucket_quantile(p, RESPONSE_BUCKETS) for p in (20, 50, 90, 99)
    )
    assert_rows_equal(
        response_histograms(tables).select(*quantiles), [(0.25, 6.0, 10.0, 60.0)]
    )


@pytest.mark.parametrize("bounds", [(), (2, 1), (1, 1)])
def test_bucket_bounds_must_be_non_empty_and_strictly_increasing(bounds):
    with pytest.raises(ValueError, match="rise"):
        Buckets(bounds)


def test_counter_handles_resets_and_missing_series(spark):
    before = spark.sql("from values ('rose', 5), ('fell', 5), ('gone', 5) as t(key, n)")
    after = spark.sql("from values ('rose', 8), ('fell', 2), ('new', 1) as t(key, n)")
    assert_rows_equal(
        compare_counts(before, after, ["key"], "n"),
        [
            ("rose", 5, 8, False, 3, 8),
            ("fell", 5, 2, True, 2, 7),
            ("gone", 5, None, False, 0, 5),
            ("new", 0, 1, False, 1, 1),
        ],
    )


def test_adjacent_sessions_do_not_overlap_even_across_week_boundary(spark):
    monday = datetime(2024, 4, 29)
    hour = timedelta(hours=1)
    requests = [
        make_request(monday - hour, 3600, "ends at midnight"),
        make_request(monday, 1800, "first half"),
        make_request(monday + hour / 2, 1800, "second half"),
        make_request(monday - MICROSECOND, 7200.000002, "throughout"),
    ]
    assert_rows_equal(
        capacity.open_sessions_by_hour(
            repository(spark, http_requests=requests).requests
        ),
        [
            (monday - hour, 2, 2, 2),
            (monday, 3, 2, 2),
            (monday + hour, 1, 0, 1),
            (monday + 2 * hour, 1, 0, 1),
        ],
    )
