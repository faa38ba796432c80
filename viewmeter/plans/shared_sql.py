"""DuckDB SQL fragments shared by several report queries.

These deliberately use naive, row-level definitions so that they share no optimizations with the
Spark jobs they validate.
"""

from collections.abc import Sequence

EVENTS_AS_OF = "(select max(stored_at) from historical_events)"
REQUESTS_AS_OF = "(select max(stored_at) from http_requests)"
LATEST_COMPLETION = "(select max(completed_at) from http_requests)"
PERIODS = "(select unnest(['month', 'week', 'day', 'hour']) as period)"

# The ``le`` labels of the two built-in histograms.
RESPONSE_BOUNDS = "0.5 1 2 3 4 5 10 15 20 30 40 50 60 +Inf".split()
SESSION_BOUNDS = "10 60 300 600 900 1800 3600 7200 10800 14400 28800 +Inf".split()


def seconds(start: str, end: str) -> str:
    return f"(date_diff('microsecond', {start}, {end}) / 1e6)"


def bounds(le_labels: Sequence[str]) -> str:
    """Build a subquery pairing each ``le`` label with its numeric ``bound``."""
    return f"(select le, le::double as bound from (select unnest({list(le_labels)}) as le))"


def stored_until(table: str, as_of: str) -> str:
    return f"(select * from {table} where stored_at <= {as_of})"


NAMED_EVENTS = """(
    select e.*,
           (select name from hist_projects n where n.id = e.hist_project_id) as raw_project,
           (select name from hist_workbooks n where n.id = e.hist_workbook_id) as raw_workbook,
           (select name from hist_views n where n.id = e.hist_view_id) as raw_view
    from historical_events e)"""

LABELLED_EVENTS = f"""(
    select *, coalesce(raw_project, '') as project, coalesce(raw_workbook, '') as workbook,
           coalesce(raw_view, '') as view
    from {NAMED_EVENTS})"""

# Requests that open a view, with one row per view matching the requested URL.
VIEW_REQUESTS = f"""(
    select r.id as request_id, r.vizql_session, r.created_at, r.completed_at, r.stored_at,
           v.id as view_id, w.project_name as project, coalesce(w.name, '') as workbook,
           coalesce(v.name, '') as view,
           {seconds("r.created_at", "r.completed_at")} as duration_seconds
    from http_requests r
    join site_views v on v.view_url = r.currentsheet
    join site_workbooks w on w.id = v.workbook_id
    where r.action in ('show', 'bootstrapSession') and w.project_name is not null)"""

LOADS = f"(select * from {VIEW_REQUESTS} where duration_seconds is not null)"


def session_user_pairs(requests: str = "http_requests") -> str:
    """Build a subquery of distinct (session, known user) pairs."""
    return f"""(select distinct vizql_session, user_id from {requests}
                where user_id in (select id from site_users))"""


def per_session_user(subquery: str, requests: str = "http_requests") -> str:
    """Build SQL that repeats each ``subquery`` row per known session user, and at least once."""
    # DuckDB 2.0 fails an internal check if this join shares a pipeline with upstream joins.
    return f"""(with once as materialized {subquery}
                select * from once left join {session_user_pairs(requests)} using (vizql_session))"""


OBSERVED_LOADS = per_session_user(LOADS)


def sessions(requests: str = "http_requests") -> str:
    """Build a subquery of each session's start, end and closed status."""
    idle_seconds = seconds(
        "max(completed_at)", f"(select max(completed_at) from {requests})"
    )
    return f"""(
        select vizql_session, min(created_at) as start_at, max(completed_at) as end_at,
               count(*) as requests,
               {seconds("min(created_at)", "max(completed_at)")} as duration_seconds,
               {idle_seconds} as idle_seconds, coalesce({idle_seconds} >= 3600, false) as closed
        from {requests} where vizql_session is not null group by vizql_session)"""


def view_users(as_of: str, events: str = LABELLED_EVENTS) -> str:
    """Build a subquery counting distinct users per period and label set for a poll at ``as_of``."""
    return f"""(
        select period, project, workbook, view,
               date_trunc(period, {as_of})::timestamp as period_start,
               count(distinct hist_actor_user_id) as users
        from {events} join {PERIODS} on created_at >= date_trunc(period, {as_of})
        where stored_at <= {as_of} group by period, project, workbook, view)"""


def response_histogram(
    observations: str, group_keys: str = "project, workbook, view"
) -> str:
    return f"""
        select {group_keys}, le, count(*) filter (duration_seconds <= bound) as bucket_count,
               count(*) as total_count,
               sum(round(duration_seconds * 1e6)) / 1e6 as sum_seconds
        from {observations}, {bounds(RESPONSE_BOUNDS)} group by all"""


def session_histogram(observations: str) -> str:
    return f"""
        select le, count(*) filter (duration_seconds <= bound) as bucket_count,
               count(duration_seconds) as total_count,
               coalesce(sum(round(duration_seconds * 1e6)), 0) / 1e6 as sum_seconds
        from {bounds(SESSION_BOUNDS)} left join {observations} on true group by le"""


VALID_POLL_ROWS = """(
    select distinct row_id, polled_at, metric, kind, reading,
           list_transform(label_values, lambda v: coalesce(v, '')) as label_values
    from poll_rows join metric_specs using (metric)
    where len(poll_rows.label_values) = len(label_names) and isfinite(reading))"""

COUNTER_READING_DELTAS = f"""(
    select *, case when reading < previous then reading
                   else reading - coalesce(previous, 0) end as delta
    from (
        select *, lag(reading) over (partition by metric, label_values order by polled_at)
                  as previous
        from (select metric, label_values, polled_at, arg_max(reading, row_id) as reading
              from {VALID_POLL_ROWS} where kind = 'counter' group by all)))"""
