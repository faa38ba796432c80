"""DuckDB SQL equivalents of the ``streams`` reports, as batch queries over the full tables."""

from viewmeter.plans.exporter_sql import METRICS_POLL_RUN
from viewmeter.plans.shared_sql import (
    COUNTER_READING_DELTAS,
    EVENTS_AS_OF,
    LABELLED_EVENTS,
    LOADS,
    response_histogram,
    sessions,
    view_users,
)

STREAM_VIEW_HITS = f"""
    select project, workbook, view, count(*) as hits, max(created_at) as last_hit_at
    from {LABELLED_EVENTS} group by all"""

STREAM_VIEW_USERS = f"select * from {view_users(EVENTS_AS_OF)}"

STREAM_HOURLY_TRAFFIC = f"""
    select project, date_trunc('hour', created_at) as hour_start,
           count(*) filter (not late) as hits,
           count(distinct hist_actor_user_id) filter (not late) as users,
           count(*) filter (late) as late_hits
    from (select *, stored_at > created_at + interval 1 hour as late from {LABELLED_EVENTS})
    group by 1, 2"""

STREAM_RESPONSE_HISTOGRAM = response_histogram(LOADS)

STREAM_CLOSED_SESSIONS = (
    f"select * exclude (idle_seconds, closed) from {sessions()} where closed"
)

STREAM_COUNTER_TOTALS = f"""
    select metric, label_values, sum(delta) as total,
           count(*) filter (reading < previous) as resets,
           arg_max(reading, polled_at) as last_reading, max(polled_at) as last_polled_at
    from {COUNTER_READING_DELTAS} group by metric, label_values"""

METRICS_STREAM_RUN = METRICS_POLL_RUN
