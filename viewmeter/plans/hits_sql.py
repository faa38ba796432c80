"""DuckDB SQL equivalents of the ``hits`` reports."""

from viewmeter.plans.shared_sql import EVENTS_AS_OF, LABELLED_EVENTS, NAMED_EVENTS

SERVER_HITS_TOTAL = "select count(id) as hits from historical_events"

VIEW_HITS_TOTAL = f"""
    select project, workbook, view, count(*) as hits from {LABELLED_EVENTS} group by all"""

VIEW_HITS_DELTA = f"""
    select *, hits - previous_hits as delta
    from (select project, workbook, view,
                 count(*) filter (stored_at <= {EVENTS_AS_OF} - interval 24 hour) as previous_hits,
                 count(*) as hits
          from {LABELLED_EVENTS} group by project, workbook, view)
    where hits != previous_hits"""

VIEW_HITS_AFTER_PURGE = f"""
    with polls as (
        select project, workbook, view,
               count(*) filter (stored_at <= {EVENTS_AS_OF} - interval 7 day) as previous_hits,
               nullif(count(*) filter (created_at >= {EVENTS_AS_OF} - interval 30 day), 0) as hits
        from {LABELLED_EVENTS} group by project, workbook, view)
    select *, coalesce(hits < previous_hits, false) as is_reset,
           case when hits is null then 0 when is_reset then hits
                else hits - previous_hits end as delta,
           previous_hits + delta as total
    from polls where previous_hits > 0 or hits > 0"""

VIEW_HITS_BACKFILL = f"""
    select *, sum(hits) over (partition by project, workbook, view order by day)::bigint
              as hits_total
    from (select project, workbook, view, created_at::date as day, count(*) as hits
          from {LABELLED_EVENTS} group by all)"""

_USAGE = f"""count(*) as hits, count(distinct hist_actor_user_id) as users,
             max(created_at) as last_hit_at from {LABELLED_EVENTS}"""

USAGE_ROLLUP = f"""
    select 'server' as level, '' as project, '' as workbook, '' as view, {_USAGE}
    union all select 'project', project, '', '', {_USAGE} group by project
    union all select 'workbook', project, workbook, '', {_USAGE} group by project, workbook
    union all select 'view', project, workbook, view, {_USAGE} group by project, workbook, view"""

TOP_VIEWS_PER_PROJECT = f"""
    select project,
           row_number() over (partition by project order by hits desc, workbook, view)::int
               as place,
           workbook, view, hits, users, hits / sum(hits) over (partition by project) as share
    from (select project, workbook, view, {_USAGE} where view != '' group by all)
    qualify place <= 5"""

LABEL_COLLISIONS = f"""
    select concat(raw_project, '/', raw_workbook, '/', raw_view, '/') as path,
           count(distinct [raw_project, raw_workbook, raw_view]) as raw_sets,
           count(distinct [coalesce(raw_project, ''), coalesce(raw_workbook, ''),
                           coalesce(raw_view, '')]) as series,
           count(*) as hits
    from {NAMED_EVENTS} group by path having raw_sets > 1"""
