"""Streaming output must not depend on arrival order, micro-batch boundaries or crashes."""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_matches_sql, assert_rows_equal
from tests.tables import (
    NOW,
    MICROSECOND,
    ago,
    to_arrow_table,
    make_hit,
    repository,
    make_request,
)
from viewmeter import Repository, Store
from viewmeter.functions.buckets import RESPONSE_BUCKETS
from viewmeter.functions.labels import LABELS
from viewmeter.jobs.snapshot import SAMPLES
from viewmeter.operators.content import get_sheet_labels
from viewmeter.operators.histograms import explode_buckets
from viewmeter.plans import streams_sql
from viewmeter.sources.landing import read_stream
from viewmeter.streaming import counters, events, requests
from viewmeter.streaming.exporter import start_exporter

EVENTS = "historical_events"
REQUESTS = "http_requests"

# Per job: the streamed tables, how to start it, and how to read its result.
JOBS = {
    "STREAM_VIEW_HITS": (
        [EVENTS],
        lambda tables: (events.start_view_hits, tables.names()),
        lambda store: store.read(events.VIEW_HITS),
    ),
    "STREAM_VIEW_USERS": (
        [EVENTS],
        lambda tables: (events.start_view_users, tables.names()),
        lambda store: store.read(events.VIEW_USERS),
    ),
    "STREAM_HOURLY_TRAFFIC": (
        [EVENTS],
        lambda tables: (events.start_hourly_traffic, tables["hist_projects"]),
        lambda store: store.read(events.HOURLY_TRAFFIC),
    ),
    "STREAM_RESPONSE_HISTOGRAM": (
        [REQUESTS],
        lambda tables: (
            requests.start_response_histogram,
            get_sheet_labels(tables.views, tables.workbooks),
        ),
        lambda store: explode_buckets(
            requests.read_response_histograms(store), LABELS, RESPONSE_BUCKETS
        ),
    ),
    "STREAM_CLOSED_SESSIONS": (
        [REQUESTS],
        lambda tables: (requests.start_closed_sessions,),
        requests.closed_sessions,
    ),
    "STREAM_COUNTER_TOTALS": (
        ["poll_rows"],
        lambda tables: (counters.start_counter_totals, tables["metric_specs"]),
        counters.current_counters,
    ),
    "METRICS_STREAM_RUN": (
        [EVENTS, REQUESTS],
        lambda tables: (start_exporter, tables),
        lambda store: store.read(SAMPLES),
    ),
}


class LandingZone:
    def __init__(self, spark, folder: Path, table: str):
        self.folder, self.table = folder / table, table
        self.folder.mkdir()
        self.stream = read_stream(spark, str(self.folder), table)

    def add(self, rows) -> None:
        rows = to_arrow_table(self.table, rows) if isinstance(rows, list) else rows
        staging_path = self.folder / "_draft"
        pq.write_table(rows, staging_path)
        staging_path.rename(self.folder / f"{len(list(self.folder.iterdir()))}.parquet")


class CrashingStore(Store):
    """Simulate a crash after a batch is published but before Spark commits it to the checkpoint."""

    def _remove_own_leftovers(self, in_use):
        raise OSError("power cut")


@pytest.mark.parametrize("name", JOBS)
def test_output_matches_sql_after_out_of_order_arrival_and_crash(
    spark, awkward, store, tmp_path, name
):
    streamed_tables, build_job, read_result = JOBS[name]
    start_query, *static_inputs = build_job(Repository.from_folder(spark, awkward))
    landing_zones = [LandingZone(spark, tmp_path, table) for table in streamed_tables]

    def run_query(store_cls):
        streams = (landing.stream for landing in landing_zones)
        start_query(
            *streams, *static_inputs, store_cls(spark, store.root), None
        ).awaitTermination()

    def write_batch(batch_index: int):
        for landing in landing_zones:
            rows = pq.read_table(f"{awkward}/{landing.table}.parquet")
            shuffled_indices = random.Random(0).sample(range(len(rows)), len(rows))
            landing.add(rows.take(shuffled_indices[batch_index::2]))

    write_batch(0)
    with pytest.raises(StreamingQueryException, match="power cut"):
        run_query(CrashingStore)
    write_batch(1)
    run_query(Store)
    assert Store(spark, store.root).version == 2
    assert_matches_sql(
        read_result(Store(spark, store.root)), awkward, getattr(streams_sql, name)
    )


def test_running_query_emits_retracts_and_corrects_session(spark, store, tmp_path):
    landing = LandingZone(spark, tmp_path, REQUESTS)
    query = requests.start_closed_sessions(landing.stream, store, interval_seconds=0.1)

    def process_batch(*rows):
        landing.add(list(rows))
        query.processAllAvailable()
        return requests.closed_sessions(store).select("requests", "duration_seconds")

    try:
        assert_rows_equal(
            process_batch(
                make_request(ago(hours=9), 5), make_request(ago(hours=7), 0, None)
            ),
            [(1, 5.0)],
        )
        assert_rows_equal(process_batch(make_request(ago(hours=7), 0)), [])
        assert_rows_equal(
            process_batch(make_request(ago(hours=6), 0, None)), [(2, 7200.0)]
        )
    finally:
        query.stop()


def test_routes_late_events_to_side_table(spark, store, tmp_path):
    created_at = ago(minutes=10)
    rows = [
        make_hit(created_at, stored_at=NOW),
        make_hit(created_at, actor=2, stored_at=NOW + MICROSECOND),
    ]
    landing = LandingZone(spark, tmp_path, EVENTS)
    tables = repository(spark, historical_events=rows)
    landing.add(rows)
    events.start_hourly_traffic(
        landing.stream,
        tables["hist_projects"],
        store,
        None,
        allowed_delay=timedelta(minutes=10),
    ).awaitTermination()
    assert_rows_equal(
        store.read(events.HOURLY_TRAFFIC), [("Sales", ago(minutes=40), 1, 1, 1)]
    )
    assert_rows_equal(
        store.read(events.LATE_EVENTS), tables.events.filter("id = 2").collect()
    )


def test_rejects_store_without_checkpoint(spark, store, tmp_path):
    with store.commit(batch=0):
        pass
    with pytest.raises(ValueError, match="no checkpoint"):
        requests.start_closed_sessions(
            LandingZone(spark, tmp_path, REQUESTS).stream, store
        )
