"""Viewing sessions: time spans, users and idle timeouts.

A session consists of all requests with the same ``vizql_session``, regardless of gaps between them.
It is closed after an hour of inactivity in *event time*. The current event time is the latest
completion of any request, so replaying history gives the same result as live processing.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewmeter.functions.buckets import SESSION_BUCKETS
from viewmeter.functions.clock import (
    HOUR,
    micros_between,
    timestamp_literal,
    seconds_between,
    time_slot_index,
)
from viewmeter.operators.histograms import to_bucket_counts
from viewmeter.operators.skew import find_hot_keys, ensure_size_stats
from viewmeter.sources.scratch import materialize

SESSION = "vizql_session"
IDLE_LIMIT = timedelta(seconds=3600)


def is_closed(
    end_column: str, as_of: Column, idle_timeout: timedelta = IDLE_LIMIT
) -> Column:
    """Return whether a session is closed at ``as_of``. Sessions with no end time stay open."""
    idle_interval = F.expr(f"interval '{idle_timeout.total_seconds():.6f}' second")
    return F.coalesce(F.col(end_column) <= as_of - idle_interval, F.lit(False))


def aggregate_session_spans(requests: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate ``start_at``, ``end_at`` and ``requests`` per session; null is its own session."""
    return requests.groupBy(SESSION, *extra_keys).agg(
        F.expr("min(created_at) as start_at"),
        F.expr("max(completed_at) as end_at"),
        F.expr("count(*) as requests"),
    )


def merge_spans(
    spans: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Merge partial :func:`aggregate_session_spans` results per key, adding ``extra_aggs``."""
    return spans.groupBy(*keys).agg(
        F.expr("min(start_at) as start_at"),
        F.expr("max(end_at) as end_at"),
        F.expr("sum(requests) as requests"),
        *extra_aggs,
    )


def compare_spans(
    spans: DataFrame,
    old_as_of: datetime | None,
    as_of: datetime | None,
    *extra_aggs: Column,
) -> DataFrame:
    """Return each session's current state alongside its previous state at ``old_as_of``.

    The previous state is aggregated from the partial spans flagged ``old``.
    """
    return merge_spans(
        spans,
        [SESSION],
        F.expr("min(start_at) filter (where old) as old_start_at"),
        F.expr("max(end_at) filter (where old) as old_end_at"),
        F.expr("sum(if(old, requests, 0)) as old_requests"),
        *extra_aggs,
    ).withColumns(
        {
            "closed": is_closed("end_at", timestamp_literal(as_of)),
            "old_closed": is_closed("old_end_at", timestamp_literal(old_as_of)),
        }
    )


def compute_session_durations(requests: DataFrame) -> DataFrame:
    """Compute each session's bounds and the seconds until its last request and last completion."""
    return (
        requests.groupBy(SESSION)
        .agg(
            F.expr("count(*) as requests"),
            F.expr("min(created_at) as min_created_at"),
            F.expr("max(completed_at) as max_completed_at"),
            seconds_between("min(created_at)", "max(created_at)").alias("span_seconds"),
        )
        .withColumn(
            "duration_seconds", seconds_between("min_created_at", "max_completed_at")
        )
    )


def filter_closed_spans(
    spans: DataFrame, as_of: Column, idle_timeout: timedelta = IDLE_LIMIT
) -> DataFrame:
    """Return the sessions in ``spans`` that are closed at ``as_of``."""
    return spans.filter(
        F.col(SESSION).isNotNull() & is_closed("end_at", as_of, idle_timeout)
    )


def latest_completion_time(df: DataFrame, column: str = "completed_at") -> Column:
    """Return the latest completion time as a scalar subquery."""
    return df.agg(F.max(column)).scalar()


def closed_sessions(
    requests: DataFrame, idle_timeout: timedelta = IDLE_LIMIT
) -> DataFrame:
    """Return the sessions that are closed as of the latest completion time in ``requests``."""
    return filter_closed_spans(
        aggregate_session_spans(requests),
        latest_completion_time(requests),
        idle_timeout,
    )


def build_duration_bucket_counts(
    spans: DataFrame, start_column: str = "start_at", end_column: str = "end_at"
) -> DataFrame:
    """Build one bucket count row for each session's duration."""
    return to_bucket_counts(
        spans.select(micros_between(start_column, end_column).alias("micros")),
        SESSION_BUCKETS,
    )


def get_session_accounts(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Return distinct pairs of session and known user, with the user's account columns."""
    accounts = users.withColumnRenamed("id", "user_id")
    session_users = requests.select(SESSION, "user_id").distinct()
    return session_users.join(accounts, "user_id").select(SESSION, *accounts.columns)


def aggregate_session_user_spans(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate spans per session and user, flagging ``known`` users of non-null sessions."""
    return (
        aggregate_session_spans(requests, "user_id")
        .join(users.selectExpr("id as user_id", "true as known"), "user_id", "left")
        .withColumn("known", F.expr(f"known is not null and {SESSION} is not null"))
    )


def summarize_sessions(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Compute each session's span and number of known ``users`` in a single scan."""
    return merge_spans(
        aggregate_session_user_spans(requests, users),
        [SESSION],
        F.expr("count_if(known) as users"),
    )


def shared_sessions(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Return sessions with multiple known users, with the user count in ``users``."""
    session_users = get_session_accounts(
        requests.filter(f"{SESSION} is not null"), users
    )
    return ensure_size_stats(
        session_users.groupBy(SESSION)
        .agg(F.expr("count(*) as users"))
        .filter("users > 1")
    )


def _number_visits(
    intervals: DataFrame, start_column: str, end_column: str
) -> DataFrame:
    """Number each session's visits. Input intervals must not contain a gap of an hour or more."""
    window = Window.partitionBy(SESSION).orderBy(start_column)
    is_new_visit = F.coalesce(
        micros_between("before", start_column) >= HOUR, F.lit(True)
    )
    return intervals.withColumn("before", F.lag(end_column).over(window)).withColumn(
        "visit", F.count_if(is_new_visit).over(window)
    )


def _aggregate_visits_per_sheet(requests: DataFrame) -> DataFrame:
    visit_requests = _number_visits(requests, "created_at", "created_at")
    return aggregate_session_spans(visit_requests, "visit", "currentsheet")


def _aggregate_hot_visits_per_sheet(requests: DataFrame) -> DataFrame:
    """Aggregate visits per sheet for hot sessions, sorting hourly buckets instead of requests.

    A gap long enough to start a new visit cannot fall within a single hourly bucket.
    """
    hourly_sheet_spans = requests.groupBy(
        SESSION, "currentsheet", time_slot_index("created_at", HOUR).alias("hour")
    ).agg(
        F.expr("min(created_at) as start_at"),
        F.expr("max(created_at) as last_start_at"),
        F.expr("max(completed_at) as end_at"),
        F.expr("count(*) as requests"),
    )
    hourly_sheet_spans = materialize(hourly_sheet_spans)
    hourly_spans = hourly_sheet_spans.groupBy(SESSION, "hour").agg(
        F.expr("min(start_at) as first_at"), F.expr("max(last_start_at) as last_at")
    )
    visit_numbers = _number_visits(hourly_spans, "first_at", "last_at").select(
        SESSION, "hour", "visit"
    )
    return merge_spans(
        hourly_sheet_spans.join(visit_numbers, [SESSION, "hour"]),
        [SESSION, "visit", "currentsheet"],
    )


def split_into_visits(requests: DataFrame) -> DataFrame:
    """Split sessions into visits at gaps of an hour or more between request start times.

    Regular sessions need one shuffle. Hot sessions are pre-aggregated before sorting.
    """

    def summarize_visits(per_sheet: DataFrame) -> DataFrame:
        return merge_spans(
            per_sheet, [SESSION, "visit"], F.expr("count(currentsheet) as sheets")
        )

    session_requests = requests.filter(f"{SESSION} is not null")
    hot_keys = find_hot_keys(session_requests, SESSION)
    if not hot_keys:
        return summarize_visits(_aggregate_visits_per_sheet(session_requests))
    regular_visits = summarize_visits(
        _aggregate_visits_per_sheet(session_requests.filter(~hot_keys.matches))
    )
    return regular_visits.unionByName(
        summarize_visits(
            _aggregate_hot_visits_per_sheet(session_requests.filter(hot_keys.matches))
        )
    )
