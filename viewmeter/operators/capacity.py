"""Hourly load metrics for the server and its workers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewmeter.functions.clock import (
    HOUR,
    SECOND,
    WEEK,
    time_slot_start,
    time_slot_index,
)
from viewmeter.functions.labels import label
from viewmeter.operators.loads import SLOW_MICROS, filter_finished_view_requests
from viewmeter.operators.sessions import SESSION, aggregate_session_spans


def _downsample_changes(changes: DataFrame, step_micros: int) -> DataFrame:
    """Aggregate changes in the open session count into slots of ``step_micros`` microseconds.

    ``net`` is a slot's total change, and ``peak`` is the maximum of its running sum.
    """
    preceding_net = F.sum("net").over(Window.partitionBy("slot").orderBy("at")) - F.col(
        "net"
    )
    return (
        changes.selectExpr("*", f"at - at % {step_micros} as slot")
        .withColumn("peak", preceding_net + F.col("peak"))
        .groupBy(F.col("slot").alias("at"))
        .agg(
            F.expr("max(peak) as peak"),
            *(
                F.sum(name).alias(name)
                for name in ("net", "started", "on_hour", "after_hour")
            ),
        )
    )


def open_sessions_by_hour(requests: DataFrame) -> DataFrame:
    """Count open sessions, started sessions and peak concurrent sessions per clock hour.

    Runs a sweep line over session starts and ends within each second, then each hour, then each
    week. Sessions are split at week boundaries so that weeks can be processed independently.
    """
    changes = (
        aggregate_session_spans(requests.filter(f"{SESSION} is not null"))
        .filter("end_at > start_at")
        .select(
            time_slot_index("start_at").alias("opens"),
            time_slot_index("end_at").alias("closes"),
        )
        .selectExpr(
            "*",
            f"explode(sequence(opens - opens % {WEEK}, closes - 1, {WEEK})) as week",
        )
        .selectExpr(
            "week",
            """stack(2, greatest(opens, week), 1, int(opens >= week), closes, -1, 0)
               as (at, net, started)""",
        )
        .filter(f"at < week + {WEEK}")
        .groupBy("at")
        .agg(F.expr("sum(net) as net"), F.expr("sum(started) as started"))
        .selectExpr(
            "*",
            "net as peak",
            f"if(at % {HOUR} = 0, net, 0) as on_hour",
            f"if(at % {HOUR} = 0, 0, started) as after_hour",
        )
    )
    week_window_sql = "over (partition by week order by at)"
    hourly_changes = (
        _downsample_changes(_downsample_changes(changes, SECOND), HOUR)
        .selectExpr("*", f"at - at % {WEEK} as week")
        .selectExpr(
            "*",
            f"sum(net) {week_window_sql} - net as carried",
            f"coalesce(lead(at) {week_window_sql}, week + {WEEK}) as next",
        )
        .selectExpr("*", f"explode(sequence(at, next - 1, {HOUR})) as hour")
    )
    return hourly_changes.select(
        time_slot_start("hour").alias("hour_start"),
        F.expr("carried + if(hour = at, on_hour + after_hour, net) as sessions"),
        F.expr("if(hour = at, started, 0) as started"),
        F.expr("carried + if(hour = at, greatest(on_hour, peak), net) as peak_open"),
    ).filter("sessions > 0")


def aggregate_hourly_worker_load(requests: DataFrame) -> DataFrame:
    """Aggregate created requests, unfinished requests and busy seconds per worker and clock hour.

    Requests that span the same hours are aggregated before being exploded into hourly rows.
    """
    spans = (
        requests.select(
            label("worker"),
            time_slot_index("created_at").alias("begins"),
            time_slot_index("greatest(created_at, completed_at)").alias("ends"),
            "completed_at",
        )
        .groupBy(
            "worker",
            F.expr(f"begins div {HOUR} as first_hour"),
            F.expr(f"greatest(begins, ends - 1) div {HOUR} as last_hour"),
        )
        .agg(
            F.expr("count(*) as requests"),
            F.expr("count_if(completed_at is null) as unfinished"),
            F.expr(
                f"sum(double(least(ends - begins, {HOUR} - begins % {HOUR}))) as in_first"
            ),
            F.expr(f"sum(double((ends - 1) % {HOUR} + 1)) as in_last"),
        )
    )
    busy_micros_sql = f"""case hour when first_hour then in_first
                         when last_hour then in_last else double(requests) * {HOUR} end"""
    return (
        spans.selectExpr("*", "explode(sequence(first_hour, last_hour)) as hour")
        .groupBy("worker", time_slot_start("hour", HOUR).alias("hour_start"))
        .agg(
            F.expr("sum(if(hour = first_hour, requests, 0)) as requests"),
            F.expr("sum(if(hour = first_hour, unfinished, 0)) as unfinished"),
            F.expr(f"sum({busy_micros_sql}) / {SECOND} as busy_seconds"),
        )
    )


def find_slow_episodes(
    requests: DataFrame,
    slow_micros: int = SLOW_MICROS,
    threshold_percent: int = 25,
    min_firing_hours: int = 2,
) -> DataFrame:
    """Find each worker's consecutive hours with over ``threshold_percent`` slow view requests."""
    slow_hours = (
        filter_finished_view_requests(requests)
        .groupBy(label("worker"), time_slot_index("created_at", HOUR).alias("hour"))
        .agg(
            F.expr("count(*) as requests"),
            F.expr(f"count_if(micros > {slow_micros}) as slow"),
        )
        .filter(f"100 * slow > {threshold_percent} * requests")
    )
    return (
        slow_hours.selectExpr(
            "*",
            "hour - row_number() over (partition by worker order by hour) as episode",
        )
        .groupBy("worker", "episode")
        .agg(
            time_slot_start("min(hour)", HOUR).alias("first_hour"),
            F.expr("count(*) as hours"),
            F.expr("sum(requests) as requests"),
            F.expr("sum(slow) as slow_requests"),
            F.expr(f"count(*) >= {min_firing_hours} as firing"),
        )
        .drop("episode")
    )
