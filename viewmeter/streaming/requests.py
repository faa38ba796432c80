"""Streaming queries that incrementally update tables from the web request stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewmeter.functions.buckets import RESPONSE_BUCKETS
from viewmeter.functions.clock import timestamp_literal, seconds_between
from viewmeter.functions.labels import LABELS
from viewmeter.operators.content import SHEET
from viewmeter.operators.gauges import newest
from viewmeter.operators.histograms import (
    merge_bucket_counts,
    build_cumulative_histograms,
)
from viewmeter.operators.loads import label_bucket_counts, build_request_bucket_counts
from viewmeter.operators.sessions import SESSION, is_closed, aggregate_session_spans
from viewmeter.settings import DEFAULT_INTERVAL_SECONDS
from viewmeter.sources.recency import latest
from viewmeter.sources.store import Commit, MergeTable, Store
from viewmeter.streaming.sink import start

_RESPONSE_COUNTS = MergeTable(
    "response_tallies", lambda df: merge_bucket_counts(df, LABELS)
)
_SESSIONS = MergeTable("sessions", lambda df: newest(df, [SESSION], ["batch"]))
_WATCHED_SESSIONS = "watched_sessions"


def start_response_histogram(
    requests: DataFrame,
    sheets: DataFrame,
    store: Store,
    interval_seconds: float | None = DEFAULT_INTERVAL_SECONDS,
) -> StreamingQuery:
    """Start a query that records each view load once; see :func:`read_response_histograms`."""

    def process_batch(commit: Commit, batch_df: DataFrame) -> None:
        commit.merge(
            _RESPONSE_COUNTS,
            merge_bucket_counts(label_bucket_counts(batch_df, sheets), LABELS),
        )

    bucket_counts = build_request_bucket_counts(requests).select(
        SHEET, "bucket", "count", "micros"
    )
    return start(bucket_counts, store, process_batch, interval_seconds)


def read_response_histograms(store: Store) -> DataFrame:
    """Return the current cumulative response time histogram for each label set."""
    return build_cumulative_histograms(
        store.read(_RESPONSE_COUNTS.name), LABELS, RESPONSE_BUCKETS
    )


def start_closed_sessions(
    requests: DataFrame,
    store: Store,
    interval_seconds: float | None = DEFAULT_INTERVAL_SECONDS,
) -> StreamingQuery:
    """Start a query that writes sessions as they close; see :func:`closed_sessions`.

    Spark's state store tracks each session's start and end and emits those a micro-batch updates.
    These are checked along with the sessions that were still open, then upserted, which corrects
    or retracts a reopened session. A micro-batch never reads any other sessions.
    """

    def process_batch(commit: Commit, sessions: DataFrame) -> None:
        if _WATCHED_SESSIONS in store:
            was_closed = is_closed("end_at", timestamp_literal(store.marks["clock"]))
            open_sessions = (
                store.read(_WATCHED_SESSIONS)
                .filter("end_at is not null")
                .filter(~was_closed)
            )
            sessions = newest(
                sessions.unionByName(open_sessions), [SESSION], ["requests"]
            )
        watched_sessions = commit.replace(_WATCHED_SESSIONS, sessions)
        max_event_time = commit.advance("clock", latest(watched_sessions, "end_at"))
        session_updates = watched_sessions.filter(f"{SESSION} is not null").withColumns(
            {
                "closed": is_closed("end_at", timestamp_literal(max_event_time)),
                "batch": F.lit(commit.marks["batch"]),
            }
        )
        commit.merge(_SESSIONS, session_updates)

    return start(
        aggregate_session_spans(requests), store, process_batch, interval_seconds
    )


def closed_sessions(store: Store) -> DataFrame:
    """Return the sessions that are closed as of the last committed micro-batch."""
    duration = seconds_between("start_at", "end_at").alias("duration_seconds")
    closed_df = store.read(_SESSIONS).filter("closed")
    return closed_df.select(SESSION, "start_at", "end_at", "requests", duration)
