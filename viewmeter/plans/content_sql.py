"""DuckDB reference queries for the ``content`` reports."""

from viewmeter.plans.shared_sql import (
    EVENTS_AS_OF,
    REQUESTS_AS_OF,
    session_user_pairs,
    sessions,
)

VIEW_WORKBOOKS = """
    select v.id as view_id, v.name as view_name, v.view_url, v.created_at as view_created_at,
           v.owner_id as view_owner_id, v.owner_name as view_owner_name,
           v.sheet_index as view_sheet_index, v.title as view_title, v.caption as view_caption,
           v.site_id as view_site_id, w.id as workbook_id, w.name as workbook_name, w.workbook_url,
           w.created_at as workbook_created_at, w.updated_at as workbook_updated_at,
           w.owner_id as workbook_owner_id, w.owner_name as workbook_owner_name,
           w.project_id as workbook_project_id, w.project_name as workbook_project_name,
           w.size as workbook_size, w.view_count as workbook_view_count,
           w.system_user_id as workbook_system_user_id, w.site_id as workbook_site_id
    from site_views v join site_workbooks w on w.id = v.workbook_id"""

REQUEST_DATASET = f"""
    select r.id as request_id, r.* exclude (id, user_id, stored_at),
           u.id as user_id, u.name as user_name, u.login_at as user_login_at,
           u.friendly_name as user_friendly_name, u.system_user_id as user_system_user_id,
           u.domain_name as user_domain_name, u.domain_short_name as user_domain_short_name,
           view_id, view_name, view_url, view_created_at, view_title, workbook_id, workbook_name,
           workbook_url, workbook_created_at, workbook_updated_at, workbook_owner_id,
           workbook_size, workbook_owner_name, workbook_project_name,
           s.end_at as session_max_completed_at, s.start_at as session_min_created_at
    from http_requests r
    left join {sessions()} s on s.vizql_session = r.vizql_session
    left join {session_user_pairs()} m on m.vizql_session = r.vizql_session
    left join site_users u on u.id = m.user_id
    left join ({VIEW_WORKBOOKS}) on view_url = r.currentsheet"""

_A_MONTH_AGO = f"{REQUESTS_AS_OF} - interval 30 day"

UNUSED_WORKBOOKS = f"""
    select w.id as workbook_id, w.name, w.project_name, w.owner_name, w.size,
           count(distinct r.id) as requests, max(r.created_at) as last_used_at
    from site_workbooks w
    left join site_views v on v.workbook_id = w.id
    left join http_requests r on r.currentsheet = v.view_url
    group by all having last_used_at is null or last_used_at < {_A_MONTH_AGO}"""

LICENSE_USAGE = f"""
    select coalesce(licensing_role_name, '') as licensing_role_name,
           coalesce(domain_name, '') as domain_name, count(*) as accounts,
           count(*) filter (recent) as active, count(*) filter (seen and not recent) as idle,
           count(*) filter (not seen) as never_seen
    from (select *, exists (from http_requests r where r.user_id = u.id) as seen,
                 exists (from http_requests r
                         where r.user_id = u.id and r.created_at >= {_A_MONTH_AGO}) as recent
          from site_users u)
    group by 1, 2"""


def _orphan_key_condition(
    foreign_key: str, parent_table: str, parent_key: str = "id"
) -> str:
    return f"t.{foreign_key} is not null and not exists (from {parent_table} o where o.{parent_key} = t.{foreign_key})"


def _duplicate_condition(table: str) -> str:
    deduplicated = f"select min(id) as id, * exclude (id) from {table} group by all"
    return f"id not in (select id from ({deduplicated}))"


_LATE = "stored_at > created_at + interval 3600 second"
_RULES = {
    "historical_events": {
        "no_actor": "hist_actor_user_id is null",
        "unknown_project": _orphan_key_condition("hist_project_id", "hist_projects"),
        "unknown_workbook": _orphan_key_condition("hist_workbook_id", "hist_workbooks"),
        "unknown_view": _orphan_key_condition("hist_view_id", "hist_views"),
        "late": _LATE,
        "repeated": _duplicate_condition("historical_events"),
    },
    "http_requests": {
        "unfinished": "completed_at is null",
        "negative_duration": "completed_at < created_at",
        "unknown_user": _orphan_key_condition("user_id", "site_users"),
        "unknown_sheet": _orphan_key_condition(
            "currentsheet", "site_views", "view_url"
        ),
        "late": _LATE,
        "repeated": _duplicate_condition("http_requests"),
    },
    "site_views": {
        "no_workbook": "not exists (from site_workbooks o where o.id = t.workbook_id)",
        "shared_url": "exists (from site_views o where o.view_url = t.view_url and o.id != t.id)",
    },
}

REPOSITORY_QUALITY_REPORT = " union all ".join(
    f"""select '{table}' as source_table, '{rule}' as rule, count(*) as failing_rows,
               (select count(*) from {table}) as table_rows
        from {table} t where {violation_condition}"""
    for table, rules in _RULES.items()
    for rule, violation_condition in rules.items()
)

REPOSITORY_INCREMENTAL_LOAD = " union all ".join(
    f"""select '{table}' as source_table, created_at::date as day, count(*) as row_count,
               count(*) filter (stored_at::date > created_at::date) as late_rows,
               case when max(stored_at) <= {EVENTS_AS_OF} - interval 7 day then 1
                    when max(stored_at) <= {EVENTS_AS_OF} - interval 1 day then 2
                    else 3 end as last_load
        from {table} group by day"""
    for table in ("historical_events", "http_requests")
)
