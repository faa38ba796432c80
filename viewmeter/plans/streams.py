"""Reports produced by replaying historical data through each streaming job.

The data is replayed in several batches. The job stops after each batch and restarts from its
checkpoint, as it would when run by a scheduler.
"""

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewmeter.functions.buckets import RESPONSE_BUCKETS
from viewmeter.functions.clock import SECOND, time_slot_index
from viewmeter.functions.labels import LABELS
from viewmeter.jobs.snapshot import SAMPLES
from viewmeter.operators.content import get_sheet_labels
from viewmeter.operators.histograms import explode_buckets
from viewmeter.session import run_concurrently
from viewmeter.sources.landing import Replay
from viewmeter.sources.repository import Repository
from viewmeter.sources.schemas import DESCRIPTIVE_COLUMNS
from viewmeter.sources.scratch import open_output_store
from viewmeter.sources.store import Store
from viewmeter.streaming import counters, events, requests
from viewmeter.streaming.exporter import start_exporter

DELIVERIES = 3
EVENTS = "historical_events"
REQUESTS = "http_requests"


def _replay(
    tables: Repository,
    table_names: list[str],
    start: Callable[..., StreamingQuery],
    *static_args
) -> Store:
    """Stream ``table_names`` into ``start(*streams, *static_args, store)`` and return the store."""
    spark = tables[table_names[0]].sparkSession

    def create_replay(table: str) -> Replay:
        arrival = (
            F.col("row_id")
            if table == "poll_rows"
            else time_slot_index("stored_at", SECOND)
        )
        return Replay(
            tables[table].drop(*DESCRIPTIVE_COLUMNS), table, arrival, DELIVERIES
        )

    replays = run_concurrently(
        spark, *(partial(create_replay, table) for table in table_names)
    )
    root = open_output_store(spark).root
    for batch_index in range(DELIVERIES):
        for replay in replays:
            replay.deliver(batch_index)
        streams = (replay.stream for replay in replays)
        start(
            *streams, *static_args, Store(spark, root), interval_seconds=None
        ).awaitTermination()
    for replay in replays:
        replay.close()
    return Store(spark, root)


def stream_view_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the hit count and latest hit time per view from the event stream."""
    tables = Repository.from_folder(spark, folder)
    return _replay(tables, [EVENTS], events.start_view_hits, tables.names()).read(
        events.VIEW_HITS
    )


def stream_view_users(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact distinct-user gauges per view from the event stream, resetting each period."""
    tables = Repository.from_folder(spark, folder)
    store = _replay(tables, [EVENTS], events.start_view_users, tables.names())
    return store.read(events.VIEW_USERS)


def stream_hourly_traffic(
    spark: SparkSession, folder: str, allowed_delay: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Aggregate streamed hits and users by project and hour, counting late events separately."""
    tables = Repository.from_folder(spark, folder)
    start = partial(events.start_hourly_traffic, allowed_delay=allowed_delay)
    return _replay(tables, [EVENTS], start, tables["hist_projects"]).read(
        events.HOURLY_TRAFFIC
    )


def stream_response_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Build load-time histograms per view from the request stream, counting each load once."""
    tables = Repository.from_folder(spark, folder)
    sheet_labels_df = get_sheet_labels(tables.views, tables.workbooks)
    store = _replay(
        tables, [REQUESTS], requests.start_response_histogram, sheet_labels_df
    )
    return explode_buckets(
        requests.read_response_histograms(store), LABELS, RESPONSE_BUCKETS
    )


def stream_closed_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sessions that timed out in the request stream, corrected for any that reopened."""
    tables = Repository.from_folder(spark, folder)
    return requests.closed_sessions(
        _replay(tables, [REQUESTS], requests.start_closed_sessions)
    )


def stream_counter_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute site-defined counters from polled readings that may be duplicated or out of order."""
    tables = Repository.from_folder(spark, folder)
    store = _replay(
        tables, ["poll_rows"], counters.start_counter_totals, tables["metric_specs"]
    )
    return counters.current_counters(store)


def metrics_stream_run(spark: SparkSession, folder: str) -> DataFrame:
    """Compute all seven metric families from the event and request streams."""
    tables = Repository.from_folder(spark, folder).opened()
    return _replay(tables, [EVENTS, REQUESTS], start_exporter, tables).read(SAMPLES)
