"""The site's views, workbooks and accounts, and how requests relate to them."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewmeter.functions.clock import timestamp_literal
from viewmeter.functions.labels import label
from viewmeter.operators.fanout import RequestKeyStats, fanout_join
from viewmeter.operators.sessions import SESSION, get_session_accounts
from viewmeter.operators.skew import lookup_join, ensure_size_stats
from viewmeter.sources.schemas import DATE_COLUMNS

SHEET = "currentsheet"


def _prefix_columns(prefix: str, *columns: str) -> list[str]:
    return [f"{column} as {prefix}_{column}" for column in columns]


def build_view_catalog(views: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Inner join views to their workbooks, prefixing columns with ``view_`` and ``workbook_``."""
    prefixed_views = views.selectExpr(
        *_prefix_columns("view", "id", "name"),
        "view_url",
        *_prefix_columns("view", "created_at", "owner_id", "owner_name", "sheet_index"),
        *_prefix_columns("view", "title", "caption", "site_id"),
        "workbook_id",
    )
    prefixed_workbooks = workbooks.selectExpr(
        *_prefix_columns("workbook", "id", "name"),
        "workbook_url",
        *_prefix_columns(
            "workbook", "created_at", "updated_at", "owner_id", "owner_name"
        ),
        *_prefix_columns(
            "workbook", "project_id", "project_name", "size", "view_count"
        ),
        *_prefix_columns("workbook", "system_user_id", "site_id"),
    )
    joined = prefixed_views.join(prefixed_workbooks, "workbook_id")
    return joined.selectExpr(*prefixed_views.columns, *prefixed_workbooks.columns[1:])


def get_sheet_labels(views: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Return the labels of each view in a project, keyed by the view URL used in requests.

    View URLs are not unique; a request for a shared URL counts toward every matching view.
    """
    workbook_labels = workbooks.filter("project_name is not null").select(
        F.expr("id as workbook_id"),
        label("project_name", "project"),
        label("name", "workbook"),
    )
    view_labels = views.select(
        F.expr(f"view_url as {SHEET}"),
        F.expr("id as view_id"),
        "workbook_id",
        label("name", "view"),
    )
    return view_labels.join(workbook_labels, "workbook_id").drop("workbook_id")


def enrich_requests(
    requests: DataFrame, users: DataFrame, views: DataFrame, workbooks: DataFrame
) -> DataFrame:
    """Left join each request to every view matching its URL and every user in its session.

    Session attributes are combined first, so the wide request rows are shuffled by session at
    most once. The session join runs last because it has the largest potential fan-out.
    """
    key_stats = RequestKeyStats(requests, F.lit(True))
    base_requests = requests.withColumnRenamed("id", "request_id").drop(
        "user_id", "stored_at", *DATE_COLUMNS.values()
    )
    session_users = get_session_accounts(key_stats.visitors(), users).selectExpr(
        SESSION,
        "user_id",
        *_prefix_columns("user", "name", "login_at", "friendly_name", "system_user_id"),
        *_prefix_columns("user", "domain_name", "domain_short_name"),
    )
    session_bounds = (
        key_stats.visitors()
        .groupBy(SESSION)
        .agg(
            F.expr("max(end_at) as session_max_completed_at"),
            F.expr("min(start_at) as session_min_created_at"),
        )
    )
    unmatched_sessions = session_bounds.join(
        session_users.select(SESSION).distinct(), SESSION, "left_anti"
    )
    sessions = lookup_join(
        session_users, session_bounds, SESSION, "user_id"
    ).unionByName(unmatched_sessions, allowMissingColumns=True)
    view_catalog = build_view_catalog(views, workbooks).selectExpr(
        f"view_url as {SHEET}",
        *(f"view_{name}" for name in ("id", "name", "url", "created_at", "title")),
        *(
            f"workbook_{name}"
            for name in ("id", "name", "url", "created_at", "updated_at")
        ),
        *(
            f"workbook_{name}"
            for name in ("owner_id", "size", "owner_name", "project_name")
        ),
    )
    enriched = base_requests
    for join_key, lookup_df in (
        (SHEET, view_catalog.dropna(subset=SHEET)),
        (SESSION, sessions),
    ):
        enriched = fanout_join(
            enriched,
            ensure_size_stats(lookup_df),
            join_key,
            "request_id",
            "left",
            key_stats.row_counts(join_key),
        )
    added_columns = [
        column
        for df in (session_users, view_catalog, session_bounds)
        for column in df.columns[1:]
    ]
    return enriched.selectExpr(*base_requests.columns, *added_columns)


def find_unused_workbooks(
    requests: DataFrame, views: DataFrame, workbooks: DataFrame, since: datetime | None
) -> DataFrame:
    """Return workbooks with no requests for any of their view URLs at or after ``since``."""
    sheet_usage = requests.groupBy(SHEET).agg(
        F.expr("count(*) as requests"), F.expr("max(created_at) as last_used_at")
    )
    view_urls = views.selectExpr("workbook_id", f"view_url as {SHEET}").distinct()
    workbook_usage = (
        lookup_join(view_urls, sheet_usage, SHEET, "workbook_id")
        .groupBy("workbook_id")
        .agg(
            F.expr("sum(requests) as requests"),
            F.expr("max(last_used_at) as last_used_at"),
        )
    )
    return (
        workbooks.selectExpr(
            "id as workbook_id", "name", "project_name", "owner_name", "size"
        )
        .join(workbook_usage, "workbook_id", "left")
        .filter(
            F.col("last_used_at").isNull()
            | (F.col("last_used_at") < timestamp_literal(since))
        )
        .fillna(0, "requests")
    )


def summarize_account_activity(
    requests: DataFrame, users: DataFrame, since: datetime | None
) -> DataFrame:
    """Count active, idle and never-seen accounts per licensing role and domain.

    An account is active if its latest request is at or after ``since``, and idle if it is earlier.
    """
    last_requests = requests.groupBy(F.col("user_id").alias("id")).agg(
        F.expr("max(created_at) as last_request_at")
    )
    last_request_at = F.col("last_request_at")
    return (
        users.join(last_requests, "id", "left")
        .groupBy(label("licensing_role_name"), label("domain_name"))
        .agg(
            F.expr("count(*) as accounts"),
            F.count_if(last_request_at >= timestamp_literal(since)).alias("active"),
            F.count_if(last_request_at < timestamp_literal(since)).alias("idle"),
            F.count_if(last_request_at.isNull()).alias("never_seen"),
        )
    )
