"""Arithmetic on ``timestamp_ntz`` values, which the server writes in UTC.

Spark's ``date_trunc`` and ``timestampdiff`` convert these values through the session time zone,
which shifts them around daylight-saving transitions. These helpers avoid that conversion. Durations
are integer microseconds, so comparisons with a bound are exact.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1_000_000
HOUR = 3600 * SECOND
DAY = 24 * HOUR
WEEK = 7 * DAY

PERIODS = ("month", "week", "day", "hour")

# Midnight on a Monday before all data, so hour, day and week slots align with the calendar.
_EPOCH_SQL = "timestamp_ntz'0001-01-01 00:00:00'"
_MICROSECOND_SQL = "interval '0.000001' second"


def timestamp_literal_sql(value: datetime | None) -> str:
    """Return a SQL timestamp literal.

    ``None``, the maximum timestamp of an empty table, becomes null and matches no rows.
    """
    return (
        f"timestamp_ntz'{value.isoformat()}'"
        if value
        else "cast(null as timestamp_ntz)"
    )


def timestamp_literal(value: datetime | None) -> Column:
    """Return :func:`timestamp_literal_sql` as a column."""
    return F.expr(timestamp_literal_sql(value))


def now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def subtract_interval(value: datetime | None, interval: timedelta) -> datetime | None:
    """Return ``value - interval``, or ``None`` if ``value`` is ``None``."""
    return value and value - interval


def micros_between(start: str, end: str) -> Column:
    """Return microseconds from column ``start`` to column ``end``, negative if reversed."""
    return F.expr(f"({end} - {start}) div {_MICROSECOND_SQL}")


def seconds_between(start: str, end: str) -> Column:
    """Return seconds from column ``start`` to column ``end``, with microsecond precision."""
    return micros_between(start, end) / SECOND


def time_slot_index(column: str, step: int = 1) -> Column:
    """Return the index of the ``step``-microsecond slot containing each timestamp."""
    return F.expr(f"({column} - {_EPOCH_SQL}) div ({_MICROSECOND_SQL} * {step})")


def time_slot_start(column: str, step: int = 1) -> Column:
    """Return the start timestamp of a slot indexed by :func:`time_slot_index`."""
    return F.expr(f"{_EPOCH_SQL} + {_MICROSECOND_SQL} * {step} * {column}")


def period_first_day(period: str, date_col: str) -> Column:
    """Truncate a date column to the start of its month, week or day."""
    return F.col(date_col) if period == "day" else F.trunc(date_col, period)


def period_starts(as_of: datetime | None) -> dict[str, datetime | None]:
    """Return the start of the calendar month, week (from Monday), day and hour of ``as_of``."""
    if as_of is None:
        return dict.fromkeys(PERIODS)
    hour = as_of.replace(minute=0, second=0, microsecond=0)
    day = hour.replace(hour=0)
    week = day - timedelta(days=day.weekday())
    return {"month": day.replace(day=1), "week": week, "day": day, "hour": hour}


def earliest_period_start(as_of: datetime | None) -> datetime | None:
    """Return the earliest start of any current period; the week may start before the month."""
    return as_of and min(period_starts(as_of).values())
