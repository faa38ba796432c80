"""Declared schemas of the input tables. Timestamps are timezone-naive and represent UTC."""

SCHEMAS: dict[str, dict[str, str]] = {
    "historical_events": {
        "id": "bigint",
        "created_at": "timestamp_ntz",
        "hist_actor_user_id": "bigint",
        "hist_project_id": "bigint",
        "hist_workbook_id": "bigint",
        "hist_view_id": "bigint",
        "stored_at": "timestamp_ntz",
    },
    "hist_projects": {"id": "bigint", "name": "string"},
    "hist_workbooks": {"id": "bigint", "name": "string"},
    "hist_views": {"id": "bigint", "name": "string"},
    "http_requests": {
        "id": "bigint",
        "action": "string",
        "http_referer": "string",
        "http_user_agent": "string",
        "http_request_uri": "string",
        "created_at": "timestamp_ntz",
        "completed_at": "timestamp_ntz",
        "worker": "string",
        "vizql_session": "string",
        "user_ip": "string",
        "user_id": "bigint",
        "currentsheet": "string",
        "stored_at": "timestamp_ntz",
    },
    "site_views": {
        "id": "bigint",
        "name": "string",
        "view_url": "string",
        "created_at": "timestamp_ntz",
        "owner_id": "bigint",
        "owner_name": "string",
        "workbook_id": "bigint",
        "sheet_index": "int",
        "title": "string",
        "caption": "string",
        "site_id": "bigint",
    },
    "site_workbooks": {
        "id": "bigint",
        "name": "string",
        "workbook_url": "string",
        "created_at": "timestamp_ntz",
        "updated_at": "timestamp_ntz",
        "owner_id": "bigint",
        "owner_name": "string",
        "project_id": "bigint",
        "project_name": "string",
        "size": "bigint",
        "view_count": "int",
        "system_user_id": "bigint",
        "site_id": "bigint",
    },
    "site_users": {
        "id": "bigint",
        "name": "string",
        "login_at": "timestamp_ntz",
        "friendly_name": "string",
        "licensing_role_id": "bigint",
        "licensing_role_name": "string",
        "domain_id": "bigint",
        "system_user_id": "bigint",
        "domain_name": "string",
        "domain_short_name": "string",
        "site_id": "bigint",
    },
    "metric_specs": {
        "metric": "string",
        "kind": "string",
        "help_text": "string",
        "label_names": "array<string>",
        "bucket_bounds": "array<double>",
    },
    "poll_rows": {
        "row_id": "bigint",
        "polled_at": "timestamp_ntz",
        "metric": "string",
        "label_values": "array<string>",
        "reading": "double",
    },
}

# Tables sourced from the server; the other two describe site-defined metrics.
SERVER_TABLES = tuple(
    name for name in SCHEMAS if name not in ("metric_specs", "poll_rows")
)

# Large, append-only tables.
FACT_TABLES = ("historical_events", "http_requests")

# The server's native table and column names; a source may use the declared or the native name.
NATIVE_TABLES = {
    "site_users": "_users",
    "site_views": "_views",
    "site_workbooks": "_workbooks",
}
NATIVE_COLUMNS = {"sheet_index": "index"}

# Optional date columns of a fact table, keyed by the timestamp column they are derived from.
DATE_COLUMNS = {"created_at": "day", "stored_at": "stored_day"}

# These make up most of a request row's size but are not used by any of the seven metric families.
DESCRIPTIVE_COLUMNS = (
    "http_referer",
    "http_user_agent",
    "http_request_uri",
    "user_ip",
    "worker",
)


class SourceError(RuntimeError):
    """Raised when an input is missing, unreachable or invalid."""


def get_schema_ddl(table: str) -> str:
    """Return a table's declared schema as a DDL string for Spark readers."""
    return ", ".join(f"{column} {dtype}" for column, dtype in SCHEMAS[table].items())


def require_columns(table: str, source_columns: list[str]) -> dict[str, str]:
    """Validate the source columns and map each declared column name to its source name.

    Only ``stored_at`` is optional. Any other missing column raises :class:`SourceError`, because
    Spark would silently read it as null.
    """
    present = {column.lower() for column in source_columns}
    column_map = {
        c: c if c in present else NATIVE_COLUMNS.get(c) for c in SCHEMAS[table]
    }
    column_map = {
        c: source_name
        for c, source_name in column_map.items()
        if source_name in present
    }
    if missing := [c for c in SCHEMAS[table] if c not in (*column_map, "stored_at")]:
        raise SourceError(f"table {table} lacks the columns {', '.join(missing)}")
    return column_map
