"""Build small input tables from dict rows. Omitted row IDs are sequential; other columns default to null."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from viewmeter import Repository
from viewmeter.sources.schemas import SCHEMAS, get_schema_ddl

# A Thursday in a week that starts in the previous month.
NOW = datetime(2024, 5, 2, 15, 40)
MICROSECOND = timedelta(microseconds=1)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<double>": pa.list_(pa.float64()),
}

# One view, "Sales / Orders / Map", with the URL "orders/map", and three users.
SITE_TABLES = {
    "hist_projects": [{"name": "Sales"}],
    "hist_workbooks": [{"name": "Orders"}],
    "hist_views": [{"name": "Map"}],
    "site_workbooks": [{"name": "Orders", "project_name": "Sales"}],
    "site_views": [{"name": "Map", "view_url": "orders/map", "workbook_id": 1}],
    "site_users": [{}, {}, {}],
}


def ago(**duration) -> datetime:
    return NOW - timedelta(**duration)


def make_hit(at: datetime, actor: int | None = 1, **columns) -> dict:
    """Build an event for the view in ``SITE_TABLES``, with no ingestion delay."""
    ids = {"hist_project_id": 1, "hist_workbook_id": 1, "hist_view_id": 1}
    return {
        "created_at": at,
        "stored_at": at,
        "hist_actor_user_id": actor,
        **ids,
        **columns,
    }


def make_request(
    at: datetime, seconds: float | None = 1, session: str | None = "s", **columns
) -> dict:
    """Build a request that loads the view in ``SITE_TABLES`` and is stored on completion."""
    completed_at = None if seconds is None else at + timedelta(seconds=seconds)
    return {
        "action": "show",
        "created_at": at,
        "completed_at": completed_at,
        "stored_at": completed_at or at,
        "vizql_session": session,
        "user_id": 1,
        "currentsheet": "orders/map",
        **columns,
    }


def spec(metric: str, kind: str, label_names=(), **columns) -> dict:
    return {
        "metric": metric,
        "kind": kind,
        "help_text": "",
        "label_names": label_names,
        **columns,
    }


def to_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in SCHEMAS[table].items()}
    )
    rows_with_ids = [
        {"id": row_id, "row_id": row_id, **row} for row_id, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(rows_with_ids, schema)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``folder`` as Parquet; omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in SCHEMAS:
        pq.write_table(
            to_arrow_table(table, tables.get(table, [])), folder / f"{table}.parquet"
        )
    return str(folder)


def repository(spark, **tables: list[dict]) -> Repository:
    """Build a repository from ``tables``; omitted tables come from ``SITE_TABLES`` or are empty."""
    rows_by_table = SITE_TABLES | tables
    return Repository(
        lambda table: spark.createDataFrame(
            to_arrow_table(table, rows_by_table.get(table, [])), get_schema_ddl(table)
        )
    )
