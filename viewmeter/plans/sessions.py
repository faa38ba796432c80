"""Reports on viewing sessions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from viewmeter.functions.buckets import SESSION_BUCKETS
from viewmeter.functions.clock import subtract_interval, seconds_between
from viewmeter.jobs.increments import baseline, merge_sessions
from viewmeter.operators import capacity, navigation, sessions
from viewmeter.operators.histograms import explode_buckets, build_cumulative_histograms
from viewmeter.operators.ordering import apply_offset
from viewmeter.operators.sessions import IDLE_LIMIT, SESSION
from viewmeter.sources.recency import latest, stored_between
from viewmeter.sources.repository import Repository
from viewmeter.sources.scratch import open_output_store


def server_sessions_total(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sessions counter (requests that have a session) and the distinct session count."""
    requests = Repository.from_folder(spark, folder).requests
    return sessions.aggregate_session_spans(
        requests.filter(f"{SESSION} is not null")
    ).selectExpr(
        "coalesce(sum(requests), 0) as sessions", "count(*) as distinct_sessions"
    )


def session_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the start, end and duration of every session, open or closed.

    Requests without a session are grouped into a single row.
    """
    return sessions.compute_session_durations(
        Repository.from_folder(spark, folder).requests
    )


def closed_sessions(
    spark: SparkSession, folder: str, idle: timedelta = IDLE_LIMIT
) -> DataFrame:
    """Return sessions that have been inactive for at least ``idle``, measured in event time."""
    requests = Repository.from_folder(spark, folder).requests
    closed = sessions.closed_sessions(requests, idle)
    return closed.withColumn("clock", sessions.latest_completion_time(requests)).select(
        SESSION,
        "start_at",
        "end_at",
        seconds_between("start_at", "end_at").alias("duration_seconds"),
        seconds_between("end_at", "clock").alias("idle_seconds"),
    )


def session_duration_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Build the duration histogram of all closed sessions."""
    closed = sessions.closed_sessions(Repository.from_folder(spark, folder).requests)
    histogram = build_cumulative_histograms(
        sessions.build_duration_bucket_counts(closed), (), SESSION_BUCKETS
    )
    return explode_buckets(histogram, (), SESSION_BUCKETS)


def session_duration_offset(
    spark: SparkSession,
    folder: str,
    age: timedelta = timedelta(days=1),
    output: str | None = None,
) -> DataFrame:
    """Return closed sessions by end time, offset by the baseline count from ``age`` ago."""
    requests = Repository.from_folder(spark, folder).requests

    def compute_baseline_count() -> int:
        baseline_requests = stored_between(
            requests, None, subtract_interval(latest(requests), age)
        )
        return sessions.closed_sessions(baseline_requests).count()

    durations = sessions.closed_sessions(requests).select(
        SESSION,
        "end_at",
        seconds_between("start_at", "end_at").alias("duration_seconds"),
    )
    offset = baseline(open_output_store(spark, output), compute_baseline_count)
    return apply_offset(durations, ["end_at", SESSION], offset)


def session_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return the known users of each session, with their account, licence and domain."""
    tables = Repository.from_folder(spark, folder)
    return sessions.get_session_accounts(tables.requests, tables.users)


def session_state_merge(
    spark: SparkSession,
    folder: str,
    age: timedelta = timedelta(days=1),
    output: str | None = None,
) -> DataFrame:
    """Upsert into the session table and return it, flagging new, extended and reopened sessions.

    If ``output`` has no session table, it is initialized with one as of ``age`` ago.
    """
    requests = Repository.from_folder(spark, folder).requests
    store = open_output_store(spark, output)
    as_of = latest(requests)
    if not store.version:
        merge_sessions(store, requests, subtract_interval(as_of, age))
    return merge_sessions(store, requests, as_of)


def session_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Split sessions, which can span days, into visits at inactivity gaps of an hour or more."""
    return sessions.split_into_visits(Repository.from_folder(spark, folder).requests)


def concurrent_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute peak concurrent sessions per hour, for capacity planning."""
    return capacity.open_sessions_by_hour(
        Repository.from_folder(spark, folder).requests
    )


def view_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Count sheet-to-sheet transitions within sessions."""
    return navigation.transitions(Repository.from_folder(spark, folder).requests)


def view_navigation_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each sheet's PageRank in the navigation graph."""
    return navigation.rank_sheets(Repository.from_folder(spark, folder).requests)


def shared_session_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group accounts connected by shared sessions, which suggest shared screens or logins."""
    return navigation.group_linked_accounts(
        Repository.from_folder(spark, folder).requests
    )
