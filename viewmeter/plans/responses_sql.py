"""DuckDB SQL equivalents of the ``responses`` reports."""

from viewmeter.plans.shared_sql import (
    LATEST_COMPLETION,
    LOADS,
    OBSERVED_LOADS,
    REQUESTS_AS_OF,
    VIEW_REQUESTS,
    per_session_user,
    response_histogram,
    seconds,
    stored_until,
)

RESPONSE_TIME_HISTOGRAM = response_histogram(OBSERVED_LOADS)


def _bucket_lists_sql(observations: str, count_alias: str) -> str:
    return f"""
        select project, workbook, view, list(bucket_count order by le::double) as bucket_counts,
               max(total_count) as {count_alias}, max(sum_seconds) as sum_seconds
        from ({response_histogram(observations)}) group by all"""


RESPONSE_TIME_PER_REQUEST = f"""
    select *, sum_seconds / loads as mean_seconds from ({_bucket_lists_sql(LOADS, "loads")})"""

RESPONSE_TIME_SINCE = _bucket_lists_sql(
    f"(from {OBSERVED_LOADS} where completed_at > {LATEST_COMPLETION} - interval 24 hour)",
    "observations",
)

_AT_EACH_LEVEL = f"""(
    select 'server' as level, '' as project, '' as workbook, duration_seconds from {OBSERVED_LOADS}
    union all select 'project', project, '', duration_seconds from {OBSERVED_LOADS}
    union all select 'workbook', project, workbook, duration_seconds from {OBSERVED_LOADS})"""

RESPONSE_HISTOGRAM_ROLLUP = f"""
    select * exclude (total_count)
    from ({response_histogram(_AT_EACH_LEVEL, "level, project, workbook")})"""

RESPONSE_BUCKET_QUANTILES = f"""
    with buckets as (
        select *, le::double as upper, lag(le::double, 1, 0) over rising as lower,
               lag(bucket_count, 1, 0) over rising as below
        from ({RESPONSE_TIME_HISTOGRAM})
        window rising as (partition by project, workbook, view order by le::double)),
    found as (
        select *, case when le = '+Inf' then 60 else
                  lower + (upper - lower) * (q * total_count - below) / (bucket_count - below)
                  end as estimate
        from buckets, (select unnest([0.50, 0.90, 0.99]) as q)
        where below < q * total_count and q * total_count <= bucket_count)
    select project, workbook, view, total_count as observations,
           max(estimate) filter (q = 0.5) as p50, max(estimate) filter (q = 0.9) as p90,
           max(estimate) filter (q = 0.99) as p99
    from found group by project, workbook, view, total_count"""

RESPONSE_EXACT_PERCENTILES = f"""
    select project, workbook, view, loads, sorted[ceil(50 * loads / 100)::bigint] as p50,
           sorted[ceil(90 * loads / 100)::bigint] as p90,
           sorted[ceil(99 * loads / 100)::bigint] as p99, sorted[loads] as max_seconds
    from (select project, workbook, view, count(*) as loads,
                 list(duration_seconds order by duration_seconds) as sorted
          from {LOADS} group by all)"""

RESPONSE_OBSERVATIONS = f"""
    select request_id, user_id, view_id, project, workbook, view, created_at, duration_seconds
    from {per_session_user(VIEW_REQUESTS)}"""

_A_DAY_AGO = f"{REQUESTS_AS_OF} - interval 24 hour"
_BASELINE_ROWS = per_session_user(
    stored_until(VIEW_REQUESTS, _A_DAY_AGO), stored_until("http_requests", _A_DAY_AGO)
)

RESPONSE_TIME_OFFSET = f"""
    select row_number() over (order by created_at, request_id, user_id nulls first, view_id)
               as position, *
    from ({RESPONSE_OBSERVATIONS}) qualify position > (select count(*) from {_BASELINE_ROWS})"""

RESPONSE_FANOUT_AUDIT = f"""
    with sharing as (
        select request_id, count(distinct (project, workbook, view)) > 1 as shared
        from {LOADS} group by all)
    select project, workbook, view, count(distinct request_id) as requests,
           count(distinct (request_id, view_id)) as loads, count(*) as observations,
           count(distinct request_id) filter (shared) as shared_requests,
           observations / requests as inflation
    from {OBSERVED_LOADS} join sharing using (request_id) group by project, workbook, view"""

SLOW_RESPONSE_ALERTS = """
    with bad as (
        select coalesce(worker, '') as worker, date_trunc('hour', created_at) as hour,
               count(*) as requests,
               count(*) filter (completed_at > created_at + interval 5 second) as slow
        from http_requests
        where action in ('show', 'bootstrapSession') and completed_at is not null
        group by 1, 2 having slow * 4 > requests),
    starts as (
        select worker, hour as first_hour from bad b
        where not exists (from bad p where p.worker = b.worker
                          and p.hour = b.hour - interval 1 hour))
    select bad.worker, first_hour, count(*) as hours, sum(requests)::bigint as requests,
           sum(slow)::bigint as slow_requests, count(*) >= 2 as firing
    from bad asof join starts on starts.worker = bad.worker and hour >= first_hour group by all"""

_BUSY_IN_HOUR = seconds(
    "greatest(created_at, hour_start)", "least(ends, hour_start + interval 1 hour)"
)

WORKER_LOAD = f"""
    with touched as (
        select coalesce(worker, '') as worker, created_at, completed_at,
               greatest(created_at, completed_at) as ends,
               unnest(range(date_trunc('hour', created_at),
                            greatest(created_at + interval 1 microsecond, completed_at),
                            interval 1 hour)) as hour_start
        from http_requests)
    select worker, hour_start, count(*) filter (created_at >= hour_start) as requests,
           count(*) filter (created_at >= hour_start and completed_at is null) as unfinished,
           sum(round({_BUSY_IN_HOUR} * 1e6)) / 1e6 as busy_seconds
    from touched group by worker, hour_start"""

WORKBOOK_UPDATE_IMPACT = f"""
    with loads as (
        select distinct w.id as workbook_id, w.name, w.owner_name, w.updated_at, r.id,
               r.created_at >= w.updated_at as later,
               {seconds("r.created_at", "r.completed_at")} as duration
        from http_requests r
        join site_views v on v.view_url = r.currentsheet
        join site_workbooks w on w.id = v.workbook_id
        where r.action in ('show', 'bootstrapSession') and r.completed_at is not null),
    pairs as (
        select workbook_id, avg((1 + sign(b.duration - a.duration)) / 2) as slower_share
        from loads a join loads b using (workbook_id) where b.later and not a.later group by 1),
    ranked as (
        select *, row_number() over (side order by duration) = (count(*) over side + 1) // 2
                  as middle
        from loads window side as (partition by workbook_id, later))
    select workbook_id, name, owner_name, updated_at,
           count(*) filter (not later) as requests_before,
           count(*) filter (later) as requests_after,
           max(duration) filter (middle and not later) as median_before,
           max(duration) filter (middle and later) as median_after, slower_share
    from ranked join pairs using (workbook_id) group by all"""
