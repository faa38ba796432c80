"""Exact distinct user counts over time.

These operators avoid a separate distinct count per period. A user is active in an ongoing period
if and only if their latest hit falls in it, and only their first hit in a period increments its
running total, so one pass over the events covers all periods. Hits with a null actor keep a series
active but are not counted as users. Window partitions hold at most one row per day or hour.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewmeter.functions.clock import (
    HOUR,
    PERIODS,
    earliest_period_start,
    timestamp_literal_sql,
    period_first_day,
    period_starts,
    time_slot_start,
    time_slot_index,
)
from viewmeter.operators.hits import (
    ACTOR,
    NameTables,
    aggregate_activity,
    aggregate_daily_activity,
)
from viewmeter.sources.recency import filter_created_since

_DAY_PERIODS = ("month", "week", "day")


def last_seen(
    events: DataFrame, name_tables: NameTables, as_of: datetime | None
) -> DataFrame:
    """Return the latest hit time per actor and label set in the periods containing ``as_of``."""
    recent_events = filter_created_since(events, earliest_period_start(as_of))
    return aggregate_activity(recent_events, name_tables, ACTOR).selectExpr(
        *name_tables, ACTOR, "last_hit_at as last_seen"
    )


def latest_sightings(last_seen_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate :func:`last_seen` rows to the latest timestamp per actor and ``keys``."""
    return last_seen_df.groupBy(*keys, ACTOR).agg(F.expr("max(last_seen) as last_seen"))


def unpivot_current_periods(
    wide_df: DataFrame, keys: Sequence[str], as_of: datetime | None, value_col: str
) -> DataFrame:
    """Unpivot the period columns into rows, dropping periods that began after ``last_seen``.

    The unlabeled series always keeps all four rows.
    """
    stack_args = ", ".join(
        f"'{period}', {timestamp_literal_sql(start)}, {period}"
        for period, start in period_starts(as_of).items()
    )
    long_df = wide_df.selectExpr(
        "*", f"stack(4, {stack_args}) as (period, period_start, {value_col})"
    )
    if keys:
        long_df = long_df.filter("last_seen >= period_start")
    return long_df.selectExpr("period", *keys, "period_start", value_col)


def count_period_users(
    last_seen_df: DataFrame, keys: Sequence[str], as_of: datetime | None
) -> DataFrame:
    """Count users in the month, week, day and hour of ``as_of``.

    ``last_seen_df`` must have one row per key and actor.
    """
    user_counts = [
        F.expr(
            f"count(if(last_seen >= {timestamp_literal_sql(start)}, {ACTOR}, null)) as {period}"
        )
        for period, start in period_starts(as_of).items()
    ]
    wide_df = last_seen_df.groupBy(*keys).agg(
        F.expr("max(last_seen) as last_seen"), *user_counts
    )
    return unpivot_current_periods(wide_df, keys, as_of, "users")


def count_current_users(
    events: DataFrame, name_tables: NameTables, as_of: datetime | None
) -> DataFrame:
    """Compute :func:`count_period_users` from events, server-wide if ``name_tables`` is empty."""
    return count_period_users(
        last_seen(events, name_tables, as_of), list(name_tables), as_of
    )


def _count_new_users(
    visits: DataFrame, keys: Sequence[str], slot_col: str
) -> DataFrame:
    """Count actors per key and time slot, and how many are new to the month, week and day."""
    previous_day = F.lag("day").over(Window.partitionBy(*keys, ACTOR).orderBy(slot_col))
    new_user_counts = []
    for period in _DAY_PERIODS:
        is_new = F.col("before").isNull() | (
            F.col("before") < period_first_day(period, "day")
        )
        new_user_counts.append(
            F.count(F.when(is_new, F.col(ACTOR))).alias(f"new_in_{period}")
        )
    return (
        visits.withColumn("before", previous_day)
        .groupBy(*keys, slot_col)
        .agg(F.count(ACTOR).alias("actors"), *new_user_counts)
    )


def _cumulative_users(keys: Sequence[str], slot_col: str, period: str) -> Column:
    """Return the running sum of :func:`_count_new_users` within each calendar period."""
    period_window = Window.partitionBy(*keys, period_first_day(period, "day")).orderBy(
        slot_col
    )
    return F.sum(f"new_in_{period}").over(period_window).alias(period)


def hourly_user_history(events: DataFrame) -> DataFrame:
    """Count server-wide period-to-date users at the end of each hour, including empty hours."""
    day = F.to_date(time_slot_start("slot", HOUR))
    visits = events.select(
        ACTOR, time_slot_index("created_at", HOUR).alias("slot")
    ).distinct()
    all_hours = (
        events.selectExpr("min(created_at) as earliest", "max(created_at) as latest")
        .select(
            F.explode(
                F.sequence(
                    time_slot_index("earliest", HOUR), time_slot_index("latest", HOUR)
                )
            ).alias("slot")
        )
        .join(
            _count_new_users(visits.withColumn("day", day), (), "slot"), "slot", "left"
        )
        .fillna(0)
        .withColumn("day", day)
    )
    return (
        all_hours.select(
            time_slot_start("slot", HOUR).alias("hour_start"),
            F.col("actors").alias("hour"),
            *(_cumulative_users((), "slot", period) for period in _DAY_PERIODS),
        )
        .unpivot("hour_start", list(PERIODS), "period", "users")
        .select("period", "hour_start", "users")
    )


def daily_user_history(events: DataFrame, name_tables: NameTables) -> DataFrame:
    """Count month-, week- and day-to-date users per series for every day with any event."""
    keys = list(name_tables)
    next_active_day = F.lead("day").over(Window.partitionBy(*keys).orderBy("day"))
    # Forward-fill each count until the series' next active day or the end of the period.
    filled_counts = (
        _count_new_users(
            aggregate_daily_activity(events, name_tables, ACTOR), keys, "day"
        )
        .withColumn("next", next_active_day)
        .select(
            "*",
            *(_cumulative_users(keys, "day", period) for period in ("month", "week")),
        )
        .selectExpr(
            "*",
            """stack(3, 'month', month, last_day(day), 'week', week, trunc(day, 'week') + 6,
                        'day', actors, day) as (period, users, period_end)""",
        )
        .selectExpr(
            "explode(sequence(day, least(next - 1, period_end))) as day",
            "period",
            *keys,
            "users",
        )
    )
    active_days = events.selectExpr("to_date(created_at) as day").distinct()
    # Safe to broadcast: one row per calendar day, regardless of event volume.
    return filled_counts.join(F.broadcast(active_days), "day", "left_semi")


def count_rolling_users(
    events: DataFrame, name_tables: NameTables, window_days: Sequence[int]
) -> DataFrame:
    """Count distinct users per series and active day over each trailing window in ``window_days``.

    A visit counts only until the same user's next visit, so no user is counted twice on any day.
    Visits valid for the same number of days are aggregated before being exploded into daily rows.
    """
    keys = list(name_tables)
    max_days = max(window_days)
    next_visit = F.lead("day").over(Window.partitionBy(*keys, ACTOR).orderBy("day"))
    return (
        aggregate_daily_activity(events, name_tables, ACTOR)
        .withColumn("lasts", F.least(F.datediff(next_visit, "day"), F.lit(max_days)))
        .groupBy(*keys, "day", "lasts")
        .agg(F.count(ACTOR).alias("users"))
        .selectExpr("*", "explode(sequence(0, lasts - 1)) as age")
        .groupBy(*keys, F.expr("day + age as day"))
        .agg(
            F.expr("min(age) = 0 as active"),
            *(
                F.expr(f"sum(if(age < {days}, users, 0)) as users_{days}d")
                for days in window_days
            ),
        )
        .filter("active")
        .drop("active")
    )


def compute_weekly_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts of users grouped by the week of their first hit."""
    return (
        events.filter(f"{ACTOR} is not null")
        .selectExpr(ACTOR, "trunc(to_date(created_at), 'week') as week")
        .distinct()
        .selectExpr("week", f"min(week) over (partition by {ACTOR}) as cohort_week")
        .groupBy(
            "cohort_week",
            F.expr("int(datediff(week, cohort_week) div 7) as weeks_since"),
        )
        .agg(F.expr("count(*) as users"))
        .selectExpr("*", "max(users) over (partition by cohort_week) as cohort_size")
        .selectExpr("*", "users / cohort_size as share")
    )
