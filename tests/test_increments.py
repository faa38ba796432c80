"""Tests for tables that are updated incrementally across runs."""

from datetime import date, datetime, timedelta

import pytest

from tests.compare import assert_matches_sql, assert_rows_equal
from tests.tables import NOW, MICROSECOND, ago, make_hit, repository, make_request, spec
from viewmeter import Repository, Store
from viewmeter.functions.clock import period_starts
from viewmeter.jobs import history, increments
from viewmeter.jobs.audience import (
    USER_GAUGES,
    filter_current_gauges,
    update_user_gauges,
)
from viewmeter.operators.audience import last_seen
from viewmeter.operators.families import SERIES, build_user_aggregates
from viewmeter.plans.custom_sql import METRIC_HISTORY_COMPACTION
from viewmeter.sources.recency import latest
from viewmeter.sources.store import Commit


def test_records_deltas_between_count_snapshots(spark, store):
    for values_sql in ("('a', 2L)", "('a', 5L), ('b', 1L)", "('a', 5L), ('b', 1L)"):
        counts_df = spark.sql(f"from values {values_sql} as t(key, n)")
        increments.record_count_deltas(store, counts_df, ["key"], "n")
    deltas_df = store.read(increments.DELTAS).select("snapshot", "key", "delta")
    assert_rows_equal(deltas_df, [(1, "a", 2), (2, "a", 3), (2, "b", 1)])


def test_gauge_upsert_ignores_stale_duplicate_and_invalid_rows(spark, store):
    def make_row(row_id, polled_at, label, reading):
        series = {"metric": "m", "label_values": [label]}
        return {"row_id": row_id, "polled_at": polled_at, "reading": reading, **series}

    latest_rows = [
        make_row(5, ago(hours=1), None, 1.0),
        make_row(6, ago(hours=1), "", 2.0),
        make_row(7, NOW, "b", 3.0),
    ]
    ignored_rows = [
        make_row(9, ago(hours=2), "", 9.0),
        make_row(4, ago(hours=1), "", 9.0),
        make_row(8, NOW, "", None),
    ]
    for batch in (latest_rows, ignored_rows, ignored_rows):
        tables = repository(
            spark, poll_rows=batch, metric_specs=[spec("m", "gauge", ["x"])]
        )
        gauges_df = increments.upsert_gauges(
            store, tables["poll_rows"], tables["metric_specs"]
        )
    assert_rows_equal(
        gauges_df, [("m", [""], 2.0, ago(hours=1), True), ("m", ["b"], 3.0, NOW, False)]
    )


def test_last_seen_is_monotonic_and_drops_expired_periods(spark, store):
    april_end = datetime(2024, 4, 30)
    batches = [
        (
            april_end,
            [make_hit(april_end, actor=1), make_hit(datetime(2024, 4, 28), actor=2)],
        ),
        (NOW, [make_hit(datetime(2024, 4, 29), actor=1), make_hit(NOW, actor=None)]),
    ]
    for as_of, events in [*batches, batches[0]]:
        tables = repository(spark, historical_events=events)
        with store.commit() as commit:
            increments.merge_last_seen(commit, tables.events, tables.names(), as_of)
    last_seen_df = store.read(increments.LAST_SEEN).select(
        "hist_actor_user_id", "last_seen"
    )
    assert_rows_equal(last_seen_df, [(1, april_end), (None, NOW)])


def test_backfill_overwrites_only_recomputed_days(spark, store):
    def run_backfill(actors, since=None):
        days = (datetime(2024, 4, 30), datetime(2024, 5, 1))
        events = [make_hit(day, actor + day.day) for day in days for actor in actors]
        tables = repository(spark, historical_events=events)
        return increments.backfill_user_history(
            store, tables.events, tables.names(), since
        )

    run_backfill([0])
    weekly_df = run_backfill([0, 1], since=date(2024, 5, 1)).filter("period = 'week'")
    assert_rows_equal(
        weekly_df.select("day", "users"),
        [(date(2024, 4, 30), 1), (date(2024, 5, 1), 4)],
    )


def test_session_merge_is_idempotent(spark, store):
    session_age_hours = {"same": 9, "reopened": 9, "extended": 5}
    rows = [
        make_request(ago(hours=hours), 0, name)
        for name, hours in session_age_hours.items()
    ]
    rows += [make_request(NOW, 0, name) for name in ("reopened", "extended", "new")]
    requests_df = repository(spark, http_requests=rows).requests
    for until in (ago(hours=5), NOW, NOW):
        merged_df = increments.merge_sessions(
            Store(spark, store.root), requests_df, until
        )
    request_counts = {"same": 1, "reopened": 2, "extended": 2, "new": 1}
    expected = [(name, name, count) for name, count in request_counts.items()]
    assert_rows_equal(merged_df.select("vizql_session", "change", "requests"), expected)


def test_watermark_ensures_each_load_is_counted_once(spark, store, tmp_path):
    def append_and_count(target_store, rows, watermark=None) -> int:
        appended_df = increments.append_response_histograms(
            target_store, repository(spark, http_requests=rows), watermark
        )
        return sum(row.total_count for row in appended_df.collect())

    rows = [make_request(ago(hours=2), 0), make_request(NOW, 0)]
    assert append_and_count(store, rows) == 2
    assert append_and_count(store, rows) == 0
    assert (
        append_and_count(store, [*rows, make_request(ago(hours=1) + MICROSECOND, 3600)])
        == 1
    )
    assert (
        append_and_count(
            Store(spark, str(tmp_path / "other")), rows, watermark=ago(hours=2)
        )
        == 1
    )


def test_zero_baseline_is_persisted(spark, store):
    assert increments.baseline(store, lambda: 0) == 0
    assert increments.baseline(Store(spark, store.root), lambda: 7) == 0


def test_history_compaction_is_incremental_idempotent_and_atomic(
    spark, awkward, store, monkeypatch
):
    tables = Repository.from_folder(spark, awkward)
    history.record_history(store, tables["poll_rows"], tables["metric_specs"])
    cutoff = period_starts(latest(tables["poll_rows"], "polled_at"))[
        "hour"
    ] - timedelta(hours=1)
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Commit, "replace")
        history.compact_history(store, cutoff)
    assert (
        history.read_history(Store(spark, store.root))
        .filter("resolution = 'hour'")
        .isEmpty()
    )
    for minutes in (95, 25, 0, 0):
        history.compact_history(store, cutoff - timedelta(minutes=minutes))
    assert_matches_sql(history.read_history(store), awkward, METRIC_HISTORY_COMPACTION)


def test_incremental_gauges_match_full_recompute_after_each_batch(
    spark, awkward, store, settings
):
    settings({"spark.viewmeter.store.fanIn": "3"})
    tables = Repository.from_folder(spark, awkward)
    watermark = None
    # Cover batches within an hour and across hour, day, week and month boundaries.
    boundaries = [datetime(2024, 4, 29), datetime(2024, 5, 1), datetime(2024, 5, 2, 15)]
    batch_ends = [
        boundary + timedelta(minutes=minutes)
        for boundary in boundaries
        for minutes in (-1, 0, 39)
    ]
    for until in [*batch_ends, NOW]:
        new_events_df = tables.stored_between(watermark, until).events
        watermark = until
        with store.commit() as commit:
            update_user_gauges(commit, new_events_df, tables.names(), until)
        last_seen_df = last_seen(
            tables.stored_between(None, until).events, tables.names(), until
        )
        expected_df = build_user_aggregates(last_seen_df, until).select(
            *SERIES, "count"
        )
        assert_rows_equal(
            filter_current_gauges(store.read(USER_GAUGES), until).drop("since"),
            expected_df.collect(),
        )
