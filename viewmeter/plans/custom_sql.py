"""DuckDB reference queries for the ``custom`` reports."""

from viewmeter.plans.shared_sql import (
    COUNTER_READING_DELTAS,
    REQUESTS_AS_OF,
    RESPONSE_BOUNDS,
    VALID_POLL_ROWS,
    seconds,
)

STATEMENT_TO_METRIC = f"""
    select 'requests_total' as metric, 'counter' as kind, ['worker', 'action'] as label_names,
           [coalesce(worker, ''), coalesce(action, '')] as label_values, count(*)::double as value
    from http_requests group by 4
    union all
    select 'slowest_seconds', 'gauge', ['sheet'], [coalesce(currentsheet, '')],
           max({seconds("created_at", "completed_at")})
    from http_requests where completed_at is not null group by 4
    union all
    select 'unfinished_requests', 'gauge', [], [], count(*) - count(completed_at)
    from http_requests"""

_REQUEST_TIMES = f"""(
    select [coalesce(worker, '')] as label_values,
           {seconds("created_at", "completed_at")} as reading
    from http_requests where completed_at is not null)"""

STATEMENT_ROW_COUNTS = f"""
    select 'requests_total' as metric, count(distinct [worker, action]) as result_rows,
           count(distinct [worker, action]) as readings,
           count(distinct [coalesce(worker, ''), coalesce(action, '')]) as series
    from http_requests
    union all
    select 'slowest_seconds', count(distinct [currentsheet]),
           count(distinct [currentsheet]) filter (completed_at is not null),
           count(distinct coalesce(currentsheet, '')) filter (completed_at is not null)
    from http_requests
    union all select 'unfinished_requests', 1, 1, 1
    union all
    select 'request_seconds', (select count(*) from http_requests), count(*),
           count(distinct label_values)
    from {_REQUEST_TIMES}"""

STATEMENT_METRICS_EXPORT = f"""
    select metric, label_values, '' as suffix, 0 as bucket, value from ({STATEMENT_TO_METRIC})
    union all
    select 'request_seconds', label_values, '_bucket', bucket::int,
           count(*) filter (reading <= [0.1, 0.5, 1, 5, 30, 'inf'::double][bucket])
    from {_REQUEST_TIMES}, generate_series(1, 6) buckets(bucket) group by label_values, bucket
    union all
    select 'request_seconds', label_values, unnest(['_sum', '_count']), 0,
           unnest([sum(reading), count(*)])
    from {_REQUEST_TIMES} group by label_values"""


def _requests_visible_at(poll: int) -> str:
    retention_filter = (
        f"created_at >= {REQUESTS_AS_OF} - interval 30 day" if poll > 2 else "true"
    )
    return f"""(from http_requests
                where stored_at <= {REQUESTS_AS_OF} - interval {24 * (4 - poll)} hour and {retention_filter})"""


_READINGS = " union all ".join(
    f"select {poll} as read_at, * from ({STATEMENT_TO_METRIC.replace('http_requests', source)})"
    for poll, source in enumerate(map(_requests_visible_at, (1, 2, 3, 4)), 1)
)
_OBSERVATIONS = " union all ".join(
    f"""select {poll} as read_at, [coalesce(worker, '')] as label_values,
               {seconds("created_at", "completed_at")} as reading
        from {_requests_visible_at(poll)}
        qualify row_number() over (order by created_at, id)
                > (select count(*) from {_requests_visible_at(poll - 1)})"""
    for poll in (2, 3, 4)
)
_LATER_POLLS = "join generate_series(1, 4) polls(poll) on read_at <= poll"
_CUMULATIVE_BUCKET_COUNTS = ", ".join(
    f"count(*) filter (reading <= '{le}'::double)" for le in RESPONSE_BOUNDS
)

STATEMENT_POLL_LOOP = f"""
    select poll::int as poll, metric, kind, label_values,
           case kind when 'gauge' then arg_max(value, read_at)
                     else sum(if(value >= previous, value - previous, value)) end as value,
           []::bigint[] as bucket_counts
    from (select *, lag(value) over (partition by metric, label_values order by read_at) as previous
          from ({_READINGS})) {_LATER_POLLS}
    group by poll, metric, kind, label_values
    union all
    select poll::int, 'request_seconds', 'histogram', label_values,
           sum(round(reading * 1e6)) / 1e6, [{_CUMULATIVE_BUCKET_COUNTS}]
    from ({_OBSERVATIONS}) {_LATER_POLLS} where reading is not null group by poll, label_values"""

METRIC_HISTORY_COMPACTION = f"""
    with points as (
        select metric, kind, label_values, polled_at, arg_max(reading, row_id) as value
        from {VALID_POLL_ROWS} where kind = 'gauge' group by all
        union all
        select metric, 'counter', label_values, polled_at,
               sum(delta) over (partition by metric, label_values order by polled_at)
        from {COUNTER_READING_DELTAS}),
    aged as (
        select *, polled_at < (select date_trunc('hour', max(polled_at)) - interval 1 hour
                               from poll_rows) as old
        from points)
    select metric, kind, label_values, if(old, 'hour', 'poll') as resolution,
           if(old, date_trunc('hour', polled_at), polled_at) as start_at, count(*) as points,
           min(value) as min_value, max(value) as max_value, avg(value) as mean_value,
           arg_max(value, polled_at) as last_value
    from aged group by 1, 2, 3, 4, 5"""

POLL_ROWS_VALIDATION = """
    select row_id, polled_at, r.metric,
           case when s.metric is null then 'unknown_metric'
                when len(label_values) is distinct from len(label_names) then 'label_count'
                when isfinite(reading) then 'ok' else 'no_number' end as status,
           count(*) as deliveries
    from poll_rows r left join metric_specs s on s.metric = r.metric group by all"""

GAUGE_UPSERT = f"""
    select metric, label_values, reading as value, polled_at as updated_at,
           polled_at < (select max(polled_at) from poll_rows) as stale
    from {VALID_POLL_ROWS} where kind = 'gauge'
    qualify row_number() over (partition by metric, label_values
                               order by polled_at desc, row_id desc) = 1"""

COUNTER_DELTAS = f"""
    select metric, label_values, polled_at, reading, coalesce(previous, 0) as previous, delta,
           reading < coalesce(previous, 0) as is_reset,
           sum(delta) over (partition by metric, label_values order by polled_at) as total
    from {COUNTER_READING_DELTAS} where reading != coalesce(previous, 0)"""

COUNTER_RATES = f"""
    select metric, label_values, time_bucket(interval 15 minute, polled_at) as quarter_start,
           sum(delta) as increase, sum(delta) / 900 as per_second,
           count(*) filter (reading < previous) as resets
    from {COUNTER_READING_DELTAS} where previous is not null group by 1, 2, 3"""

_BUCKETS = f"""(
    with bounds as (
        select metric, bound from (select metric, unnest(bucket_bounds) as bound from metric_specs)
        where isfinite(bound)
        union select metric, 'inf'::double from metric_specs)
    select metric, label_values, bound, count(*) filter (reading <= bound) as bucket_count,
           count(*) as observations, sum(reading) as reading_sum
    from {VALID_POLL_ROWS} join bounds using (metric) where kind = 'histogram'
    group by metric, label_values, bound)"""

HISTOGRAM_OBSERVE = f"""
    select metric, label_values, list(bucket_count order by bound) as bucket_counts,
           max(observations) as observations, max(reading_sum) as reading_sum
    from {_BUCKETS} group by all"""

# All columns of ``custom_metrics_export`` except the formatted ``line``.
CUSTOM_SAMPLES = f"""
    select metric, label_values, '' as suffix, 0 as bucket, value from ({GAUGE_UPSERT})
    union all
    select metric, label_values, '', 0, sum(delta) from {COUNTER_READING_DELTAS} group by 1, 2
    union all
    select metric, label_values, '_bucket',
           row_number() over (partition by metric, label_values order by bound)::int, bucket_count
    from {_BUCKETS}
    union all select metric, label_values, '_sum', 0, reading_sum from ({HISTOGRAM_OBSERVE})
    union all select metric, label_values, '_count', 0, observations from ({HISTOGRAM_OBSERVE})"""
