"""DuckDB SQL equivalents of the ``exporter`` reports."""

from collections.abc import Sequence

from viewmeter.plans.hits_sql import SERVER_HITS_TOTAL, VIEW_HITS_TOTAL
from viewmeter.plans.responses_sql import RESPONSE_TIME_HISTOGRAM
from viewmeter.plans.sessions_sql import (
    SERVER_SESSIONS_TOTAL,
    SESSION_DURATION_HISTOGRAM,
)
from viewmeter.plans.shared_sql import (
    EVENTS_AS_OF,
    LABELLED_EVENTS,
    LOADS,
    PERIODS,
    per_session_user,
    response_histogram,
    session_histogram,
    sessions,
    stored_until,
)
from viewmeter.plans.users_sql import (
    SERVER_USERS_BY_PERIOD,
    VIEW_USERS_BY_PERIOD,
    latest_view_users,
)

_VIEW_LABEL_COLUMNS = "project, workbook, view,"


def sample_table_sql(
    server_sessions: str,
    view_users: str,
    session_durations: str,
    response_times: str,
    server_hits: str = SERVER_HITS_TOTAL,
    view_hits: str = VIEW_HITS_TOTAL,
    server_users: str = SERVER_USERS_BY_PERIOD,
) -> str:
    """Build the sample table query, given queries for the families that depend on poll history."""
    sample_specs = [
        ("server_hits_total", "counter", "hits", server_hits),
        ("server_sessions_total", "counter", "sessions", server_sessions),
        ("hits_total", "counter", f"{_VIEW_LABEL_COLUMNS} hits", view_hits),
        ("server_users_count", "gauge", "period, users", server_users),
        ("users_count", "gauge", f"period, {_VIEW_LABEL_COLUMNS} users", view_users),
    ]
    for metric, labels, buckets in (
        ("session_duration_seconds", "", session_durations),
        ("response_time_seconds", _VIEW_LABEL_COLUMNS, response_times),
    ):
        inf_bucket = f"from ({buckets}) where le = '+Inf'"
        sample_specs += [
            (
                metric,
                "histogram",
                f"{labels} '_bucket' as suffix, le, bucket_count",
                buckets,
            ),
            (
                metric,
                "histogram",
                f"{labels} '_sum' as suffix, sum_seconds",
                inf_bucket,
            ),
            (
                metric,
                "histogram",
                f"{labels} '_count' as suffix, total_count",
                inf_bucket,
            ),
        ]
    samples = " union all by name ".join(
        f"select '{metric}' as metric, '{kind}' as kind, {columns}::double as value from ({source})"
        for metric, kind, columns, source in sample_specs
    )
    string_cols = ("suffix", "period", "project", "workbook", "view", "le")
    coalesced_cols = ", ".join(
        f"coalesce({name}, '') as {name}" for name in string_cols
    )
    return f"select metric, kind, {coalesced_cols}, value, {EVENTS_AS_OF} as as_of from ({samples})"


METRICS_POLL_RUN = sample_table_sql(
    SERVER_SESSIONS_TOTAL,
    VIEW_USERS_BY_PERIOD,
    SESSION_DURATION_HISTOGRAM,
    RESPONSE_TIME_HISTOGRAM,
)


def _poll_time_sql(hours_ago: int) -> str:
    return f"({EVENTS_AS_OF} - interval {hours_ago} hour)"


def _visible_requests_sql(hours_ago: int) -> str:
    return stored_until("http_requests", _poll_time_sql(hours_ago))


def _new_loads_sql(polls: Sequence[int]) -> str:
    """Build SQL for the loads newly observed by the latest poll. A first poll observes none."""
    previous_poll = polls[-2:][0]
    new_loads = f"(from {LOADS} where stored_at > {_poll_time_sql(previous_poll)} and stored_at <= {_poll_time_sql(polls[-1])})"
    return f"from {per_session_user(new_loads, _visible_requests_sql(polls[-1]))}"


def _new_sessions_sql(polls: Sequence[int]) -> str:
    """Build SQL for the newly closed sessions at the latest poll. A first poll observes none."""
    previously_closed = " union ".join(
        f"select vizql_session from {sessions(_visible_requests_sql(hours))} where closed"
        for hours in polls[:-1] or polls
    )
    return f"""from {sessions(_visible_requests_sql(polls[-1]))}
               where closed and vizql_session not in ({previously_closed})"""


def _accumulated_observations_sql(build_query, polls: Sequence[int]) -> str:
    return f"({' union all '.join(build_query(polls[: n + 1]) for n in range(len(polls)))})"


_POLL_HOURS_AGO = (7 * 24, 24, 0)

METRICS_POLL_LOOP = sample_table_sql(
    f"select count(vizql_session) as sessions from {_visible_requests_sql(0)}",
    latest_view_users(*_POLL_HOURS_AGO),
    session_histogram(
        _accumulated_observations_sql(_new_sessions_sql, _POLL_HOURS_AGO)
    ),
    response_histogram(_accumulated_observations_sql(_new_loads_sql, _POLL_HOURS_AGO)),
)


def _run_log_sql(poll_number: int, polls: Sequence[int]) -> str:
    """Build SQL for the latest poll's run log rows, given all polls since the exporter started."""
    now = _poll_time_sql(polls[-1])
    is_new = f"stored_at > {_poll_time_sql(polls[-2])}" if len(polls) > 1 else "true"
    counter_aggs = f"count(*), count(*) filter ({is_new})"
    events = stored_until(LABELLED_EVENTS, now)
    series_count = "count(distinct (project, workbook, view))"
    return f"""
        select {poll_number} as poll, metric, series::bigint as series, total::bigint as total, added
        from (
            select 'server_hits_total', 1, {counter_aggs} from {events}
            union all select 'hits_total', {series_count}, {counter_aggs} from {events}
            union all select 'server_sessions_total', 1, {counter_aggs}
                from {_visible_requests_sql(polls[-1])} where vizql_session is not null
            union all select 'server_users_count', 4, count(*), null
                from (select distinct period, hist_actor_user_id from {events}, {PERIODS}
                      where created_at >= date_trunc(period, {now})
                        and hist_actor_user_id is not null)
            union all select 'users_count', count(*), coalesce(sum(users), 0), null
                from ({latest_view_users(*polls)})
            union all select 'session_duration_seconds', 1, count(*),
                             (select count(*) {_new_sessions_sql(polls)})
                from {_accumulated_observations_sql(_new_sessions_sql, polls)}
            union all select 'response_time_seconds', {series_count}, count(*),
                             (select count(*) {_new_loads_sql(polls)})
                from {_accumulated_observations_sql(_new_loads_sql, polls)}
        ) families(metric, series, total, added)"""


METRICS_COLD_RESTART = " union all ".join(
    _run_log_sql(poll_number, polls)
    for poll_number, polls in enumerate([(72,), (72, 48), (24,), (24, 0)], 1)
)
