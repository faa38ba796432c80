"""DuckDB SQL equivalents of the ``users`` reports."""

from viewmeter.plans.shared_sql import (
    EVENTS_AS_OF,
    LABELLED_EVENTS,
    PERIODS,
    view_users,
)

SERVER_USERS_BY_PERIOD = f"""
    select period, period_start,
           (select count(distinct hist_actor_user_id) from historical_events
            where created_at >= period_start) as users
    from (select period, date_trunc(period, {EVENTS_AS_OF})::timestamp as period_start
          from {PERIODS})"""

VIEW_USERS_BY_PERIOD = (
    f"select * exclude (period_start) from {view_users(EVENTS_AS_OF)}"
)


def latest_view_users(*hours_ago: int) -> str:
    """Build a query for the latest value of each users gauge series across the given polls."""
    poll_times = (f"({EVENTS_AS_OF} - interval {hours} hour)" for hours in hours_ago)
    poll_queries = (
        f"select *, {time} as updated_at from {view_users(time)}" for time in poll_times
    )
    return f"""
        select period, project, workbook, view, arg_max(users, updated_at) as users,
               max(updated_at) as updated_at, max(updated_at) < {EVENTS_AS_OF} as stale
        from ({" union all ".join(poll_queries)}) group by period, project, workbook, view"""


VIEW_USERS_CARRY_FORWARD = latest_view_users(24, 1, 0)

LAST_SEEN_MERGE = f"""
    select project, workbook, view, hist_actor_user_id, max(created_at) as last_seen
    from {LABELLED_EVENTS} group by all
    having last_seen >= date_trunc('month', {EVENTS_AS_OF})
        or last_seen >= date_trunc('week', {EVENTS_AS_OF})"""

SERVER_USERS_BACKFILL = f"""
    with visits as (select distinct hist_actor_user_id, date_trunc('hour', created_at) as hour
                    from historical_events),
         hours as (select unnest(generate_series(min(hour), max(hour), interval 1 hour))
                          as hour_start from visits),
         spans as (select *, date_trunc(period, hour_start) as start from hours, {PERIODS})
    select period, hour_start, count(distinct hist_actor_user_id) as users
    from spans left join visits on hour between start and hour_start group by all"""

VIEW_USERS_BACKFILL = f"""
    with days as (select distinct created_at::date as day from historical_events),
         spans as (select *, date_trunc(period, day) as start from days, {PERIODS}
                   where period != 'hour')
    select day, period, project, workbook, view, count(distinct hist_actor_user_id) as users
    from spans join {LABELLED_EVENTS} on created_at >= start and created_at < day + 1
    group by all"""

ROLLING_ACTIVE_USERS = f"""
    with visits as (select distinct project, created_at::date as day, hist_actor_user_id as actor
                    from {LABELLED_EVENTS})
    select d.project, d.day,
           count(distinct actor) filter (v.day = d.day) as users_1d,
           count(distinct actor) filter (v.day > d.day - 7) as users_7d,
           count(distinct actor) as users_28d
    from (select distinct project, day from visits) d
    join visits v on v.project = d.project and v.day between d.day - 27 and d.day
    group by d.project, d.day"""

USER_RETENTION_COHORTS = """
    with cohorts as (
        select hist_actor_user_id, date_trunc('week', min(created_at))::date as cohort_week
        from historical_events where hist_actor_user_id is not null group by all),
    sizes as (select cohort_week, count(*) as cohort_size from cohorts group by all)
    select cohort_week, ((created_at::date - cohort_week) // 7)::int as weeks_since,
           count(distinct hist_actor_user_id) as users, cohort_size, users / cohort_size as share
    from historical_events join cohorts using (hist_actor_user_id) join sizes using (cohort_week)
    group by cohort_week, weeks_since, cohort_size"""
