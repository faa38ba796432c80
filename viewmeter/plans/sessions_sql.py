"""DuckDB SQL equivalents of the ``sessions`` reports."""

from viewmeter.plans.shared_sql import (
    REQUESTS_AS_OF,
    session_user_pairs,
    seconds,
    session_histogram,
    sessions,
    stored_until,
)

SERVER_SESSIONS_TOTAL = """
    select count(vizql_session) as sessions, count(distinct vizql_session) as distinct_sessions
    from http_requests"""

SESSION_BOUNDS = f"""
    select vizql_session, count(*) as requests, min(created_at) as min_created_at,
           max(completed_at) as max_completed_at,
           {seconds("min(created_at)", "max(created_at)")} as span_seconds,
           {seconds("min(created_at)", "max(completed_at)")} as duration_seconds
    from http_requests group by vizql_session"""

CLOSED_SESSIONS = f"select * exclude (requests, closed) from {sessions()} where closed"

SESSION_DURATION_HISTOGRAM = session_histogram(f"({CLOSED_SESSIONS})")

SESSION_USERS = f"""
    select m.*, u.* exclude (id) from {session_user_pairs()} m join site_users u on u.id = m.user_id"""

_REQUESTS_A_DAY_AGO = stored_until(
    "http_requests", f"{REQUESTS_AS_OF} - interval 24 hour"
)

SESSION_DURATION_OFFSET = f"""
    select row_number() over (order by end_at, vizql_session) as position,
           vizql_session, end_at, duration_seconds
    from {sessions()} where closed
    qualify position > (select count(*) from {sessions(_REQUESTS_A_DAY_AGO)} where closed)"""

SESSION_STATE_MERGE = f"""
    select vizql_session, now.start_at, now.end_at, now.requests, now.closed,
           case when before.requests is null then 'new'
                when before.requests = now.requests then 'same'
                when before.closed then 'reopened' else 'extended' end as change
    from {sessions()} now left join {sessions(_REQUESTS_A_DAY_AGO)} before using (vizql_session)"""

SESSION_VISITS = """
    with paused as (
        select *, coalesce(created_at >= lag(created_at) over in_order + interval 1 hour, true)
                  as begins
        from http_requests where vizql_session is not null
        window in_order as (partition by vizql_session order by created_at, id)),
    numbered as (
        select *, count(*) filter (begins) over in_order as visit from paused
        window in_order as (partition by vizql_session order by created_at, id))
    select vizql_session, visit, min(created_at) as start_at, max(completed_at) as end_at,
           count(*) as requests, count(distinct currentsheet) as sheets
    from numbered group by all"""

CONCURRENT_SESSIONS = f"""
    with spans as (select * from {sessions()} where end_at > start_at),
    present as (
        select start_at, end_at,
               unnest(range(date_trunc('hour', start_at), end_at, interval 1 hour)) as hour_start
        from spans),
    instants as (select distinct hour_start, greatest(start_at, hour_start) as t from present),
    levels as (
        select hour_start, t, count(*) as open from instants join present using (hour_start)
        where start_at <= t and t < end_at group by all)
    select hour_start, count(*) as sessions, count(*) filter (start_at >= hour_start) as started,
           any_value(peak) as peak_open
    from present join (select hour_start, max(open) as peak from levels group by all)
         using (hour_start)
    group by hour_start"""

VIEW_TRANSITIONS = """
    with steps as (
        select vizql_session, currentsheet as to_sheet,
               lag(currentsheet) over (partition by vizql_session order by created_at, id)
                   as from_sheet
        from http_requests where vizql_session is not null and currentsheet is not null)
    select from_sheet, to_sheet, count(*) as moves, count(distinct vizql_session) as sessions,
           count(*) / sum(count(*)) over (partition by from_sheet) as share
    from steps where from_sheet != to_sheet group by from_sheet, to_sheet"""

SHARED_SESSION_GROUPS = """
    with recursive
    seats as (select distinct vizql_session, user_id from http_requests where user_id is not null),
    links as (select distinct a.user_id as one, b.user_id as other
              from seats a join seats b using (vizql_session)),
    reached as (
        select distinct user_id, user_id as origin from seats
        union
        select other, origin from reached join links on one = user_id where origin < other)
    select user_id, min(origin) as group_id, count(*) over (partition by min(origin)) as group_size
    from reached group by user_id"""
