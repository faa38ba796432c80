"""Time-based filters for events and requests.

Spark can push date predicates down to Parquet, but not ``timestamp_ntz`` predicates. If a table
has ``day`` or ``stored_day`` (the dates of ``created_at`` and ``stored_at``), these filters also
use those columns, so queries for recent rows avoid a full table scan.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from viewmeter.functions.clock import timestamp_literal_sql
from viewmeter.sources.schemas import DATE_COLUMNS, SourceError


def _require_column(df: DataFrame, column: str) -> None:
    if column not in df.columns:
        raise SourceError(f"this job needs the column {column}, which the source lacks")


def latest(df: DataFrame, column: str = "stored_at") -> datetime | None:
    """Return the maximum value of a timestamp column, or ``None`` if it has no values."""
    _require_column(df, column)
    return df.selectExpr(f"max({column})").collect()[0][0]


def _filter_by_time(
    df: DataFrame, column: str, operator: str, time: datetime | None
) -> DataFrame:
    _require_column(df, column)
    condition = f"{column} {operator} {timestamp_literal_sql(time)}"
    if DATE_COLUMNS[column] in df.columns:
        condition += f" and {DATE_COLUMNS[column]} {operator[0]}= date({timestamp_literal_sql(time)})"
    return df.filter(condition)


def filter_created_since(df: DataFrame, since: datetime | None) -> DataFrame:
    """Return rows created at or after ``since``, or no rows if ``since`` is ``None``."""
    return _filter_by_time(df, "created_at", ">=", since)


def stored_between(
    df: DataFrame, after: datetime | None, until: datetime | None
) -> DataFrame:
    """Return rows with ``after < stored_at <= until``; ``None`` leaves that side unbounded."""
    if after is not None:
        df = _filter_by_time(df, "stored_at", ">", after)
    if until is not None:
        df = _filter_by_time(df, "stored_at", "<=", until)
    return df
