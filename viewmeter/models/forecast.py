"""Forecast one week of hourly hits per project using weekly seasonality.

The baseline distributes a project's volume according to the server-wide hour-of-week profile. Each
hour is then adjusted by the project's own history, which gains weight as its hit count grows.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewmeter.functions.clock import (
    HOUR,
    WEEK,
    timestamp_literal,
    time_slot_start,
    time_slot_index,
)
from viewmeter.operators.hits import NameTables, aggregate_activity
from viewmeter.sources.scratch import materialize

HOURS_PER_WEEK = WEEK // HOUR
# Expected hit count at which a project's own history for an hour of the week gets half the weight.
_PRIOR_HITS = 200


def count_hourly_hits(events: DataFrame, name_tables: NameTables) -> DataFrame:
    """Count ``hits`` per project and ``hour`` index."""
    events_with_hour = events.withColumn("hour", time_slot_index("created_at", HOUR))
    return aggregate_activity(events_with_hour, name_tables, "hour").select(
        "project", "hour", "hits"
    )


def forecast_week(hourly_hits: DataFrame, start: datetime | None) -> DataFrame:
    """Return the ``forecast`` and actual ``hits`` for the 168 hours from ``start``.

    ``hourly_hits`` comes from :func:`count_hourly_hits`. Only hours before ``start`` are used for
    training.
    """
    hourly_hits = materialize(hourly_hits)
    with_start = hourly_hits.withColumn("start", timestamp_literal(start)).withColumn(
        "start", time_slot_index("start", HOUR)
    )
    # Map each historical hour to the same hour of the week in the forecast window.
    history = with_start.filter("hour < start").selectExpr(
        "*", f"start + pmod(hour - start, {HOURS_PER_WEEK}) as target"
    )
    project_profile = history.groupBy("project", "target").agg(
        F.expr("sum(hits) as own_hits")
    )
    server_profile = history.groupBy("target").agg(F.expr("sum(hits) as server_hits"))
    global_stats = history.selectExpr(
        "struct(sum(hits) as hits, min(hour) as first_hour)"
    ).scalar()
    correction_sql = f"(own_hits + {_PRIOR_HITS}) / (expected + {_PRIOR_HITS})"
    hourly_mean_sql = "project_hits / (start - overall.first_hour)"
    return (
        history.groupBy("project", "start")
        .agg(F.expr("sum(hits) as project_hits"))
        .selectExpr(
            "*", f"explode(sequence(start, start + {HOURS_PER_WEEK - 1})) as target"
        )
        .join(server_profile, "target", "left")
        .join(project_profile, ["project", "target"], "left")
        .join(
            hourly_hits.withColumnRenamed("hour", "target"),
            ["project", "target"],
            "left",
        )
        .fillna(0, ["server_hits", "own_hits", "hits"])
        .withColumn("overall", global_stats)
        .selectExpr(
            "*",
            f"(target - overall.first_hour) div {HOURS_PER_WEEK} as weeks",
            "server_hits * (project_hits / overall.hits) as expected",
        )
        .select(
            "project",
            time_slot_start("target", HOUR).alias("hour_start"),
            "hits",
            F.expr(
                f"if(weeks > 0, {correction_sql} * expected / weeks, {hourly_mean_sql}) as forecast"
            ),
        )
    )
