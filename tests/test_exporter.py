"""Test one-off snapshots and the polling exporter."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_rows_equal
from tests.tables import (
    NOW,
    SITE_TABLES,
    MICROSECOND,
    ago,
    to_arrow_table,
    make_hit,
    repository,
    make_request,
    write_tables,
)
from viewmeter import Repository, Store
from viewmeter.jobs import exporter as polling, ledger
from viewmeter.jobs.exporter import Exporter, RunLog
from viewmeter.jobs.snapshot import SNAPSHOTS, take_snapshot
from viewmeter.sources.schemas import SourceError


def values(samples) -> dict[str, float]:
    """Return non-bucket sample values keyed by name and period. Assumes a site with one view."""
    rows = samples.filter("le = ''").collect()
    return {f"{row.metric}{row.suffix} {row.period}".strip(): row.value for row in rows}


def test_rerun_overwrites_only_its_own_snapshot(spark, store):
    earlier_as_of = ago(days=1) + MICROSECOND
    events = [make_hit(ago(days=2)), make_hit(NOW)]
    take_snapshot(repository(spark, historical_events=events), store, earlier_as_of)
    take_snapshot(repository(spark, historical_events=events), store)
    take_snapshot(repository(spark, historical_events=events * 2), store)
    hits = (
        store.read(SNAPSHOTS)
        .filter("metric = 'server_hits_total'")
        .select("as_of", "value")
    )
    assert_rows_equal(hits, [(earlier_as_of, 1.0), (NOW, 4.0)])


def test_missing_column_fails_without_publishing(spark, store, tmp_path):
    folder = write_tables(
        tmp_path / "in", historical_events=[make_hit(NOW)], **SITE_TABLES
    )
    views = to_arrow_table("site_views", SITE_TABLES["site_views"]).drop(["view_url"])
    pq.write_table(views, f"{folder}/site_views.parquet")
    with pytest.raises(SourceError, match="view_url"):
        take_snapshot(Repository.from_folder(spark, folder), store)
    assert not (tmp_path / "store").exists()


def test_observations_are_recorded_once_and_never_updated(spark, store):
    poll_times = [ago(hours=hours) for hours in (30, 20, 10, 0)]
    requests = [
        *(make_request(time, 0, None, action="ping") for time in poll_times),
        make_request(ago(hours=40), 1, "closed at the baseline"),
        make_request(ago(hours=20), 0, "closed at the baseline", action="ping"),
        make_request(ago(hours=30, minutes=1), 7, "closes in silence"),
        make_request(ago(hours=25), 2, "reopens"),
        make_request(ago(hours=10, minutes=1), 4, "reopens", user_id=2),
    ]
    tables = repository(spark, http_requests=requests)
    Exporter(lambda: tables, store).run(interval_seconds=0, times=poll_times)
    metrics = values(store.read("samples"))
    assert (
        metrics["session_duration_seconds_count"],
        metrics["session_duration_seconds_sum"],
    ) == (2, 9)
    assert (
        metrics["response_time_seconds_count"],
        metrics["response_time_seconds_sum"],
    ) == (3, 10)


def test_counters_handle_failures_reruns_purges_and_late_data(
    spark, store, tmp_path, monkeypatch
):
    run_log = RunLog(Store(spark, str(tmp_path / "log")))

    def make_exporter(events) -> Exporter:
        tables = repository(spark, historical_events=events)
        return Exporter(lambda: tables, Store(spark, store.root), run_log)

    def raise_disk_full(*_, **__):
        raise OSError("the disk is full")

    make_exporter([make_hit(ago(hours=3, minutes=2), actor) for actor in (1, 2)]).poll(
        ago(hours=3)
    )
    before_failure = values(make_exporter([]).samples())
    # Late-arriving event: stored before the first poll, but not yet visible in the source.
    after_purge = [make_hit(ago(hours=3, minutes=1), actor=3)]
    exporter = make_exporter(after_purge)
    with monkeypatch.context() as patched, pytest.raises(OSError, match="disk"):
        patched.setattr(ledger, "publish", raise_disk_full)
        exporter.poll(NOW)
    assert values(make_exporter([]).samples()) == before_failure

    exporter.poll(NOW)
    make_exporter(after_purge).run(interval_seconds=0, times=[NOW, ago(hours=3)])
    metrics = values(make_exporter([]).samples())
    assert (
        metrics["server_hits_total"]
        == metrics["hits_total"]
        == metrics["users_count day"]
        == 3
    )
    assert metrics["server_users_count hour"] == 0
    assert (
        metrics["users_count hour"] == 2
    ), "a series that the poll did not give keeps its value"
    log_entries = (
        run_log.read().filter("metric = 'hits_total'").select("poll", "total", "added")
    )
    assert_rows_equal(log_entries, [(1, 2, 2), (2, 3, 1)])


def test_poll_interval_defaults_to_five_seconds(store, monkeypatch):
    calls = []
    monkeypatch.setattr(polling, "sleep", calls.append)
    monkeypatch.setattr(Exporter, "poll", lambda _, at: calls.append(at))
    Exporter(lambda: None, store).run(times=[ago(hours=1), NOW])
    assert calls == [ago(hours=1), 5, NOW]


def test_rows_at_or_just_before_watermark_are_counted_once(spark, store):
    watermark, events = ago(minutes=10), []
    for poll, stored_at in enumerate(
        [
            watermark,
            watermark,
            watermark - timedelta(minutes=1),
            watermark + MICROSECOND,
        ]
    ):
        events.append(make_hit(stored_at))
        tables = repository(spark, historical_events=events)
        exporter = Exporter(lambda tables=tables: tables, Store(spark, store.root))
        exporter.poll(ago(minutes=5 - poll))
        assert values(exporter.samples())["server_hits_total"] == len(events)
