"""Stored history of custom gauges and counters, with hourly downsampling of older data."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewmeter.functions.clock import (
    HOUR,
    timestamp_literal,
    time_slot_start,
    time_slot_index,
)
from viewmeter.operators.counters import with_counter_deltas
from viewmeter.operators.custom import (
    SERIES,
    get_counter_readings,
    deduplicate_readings,
    filter_valid_rows,
)
from viewmeter.sources.store import MergeTable, Store

_HISTORY_KEY = ("metric", "kind", "label_values", "resolution", "start_at")


def _merge_summaries(rows: DataFrame) -> DataFrame:
    """Aggregate raw points or partial summaries, so an hour can be compacted incrementally."""
    return rows.groupBy(*_HISTORY_KEY).agg(
        F.expr("sum(points) as points"),
        F.expr("min(min_value) as min_value"),
        F.expr("max(max_value) as max_value"),
        F.expr("sum(sum_value) as sum_value"),
        F.expr("max_by(last_value, last_at) as last_value"),
        F.expr("max(last_at) as last_at"),
    )


# Each resolution has its own table so that compaction never rewrites existing hourly summaries.
_POLL_HISTORY = MergeTable("history_polls")
_HOURLY_HISTORY = MergeTable("history_hours", _merge_summaries)


def record_history(store: Store, poll_rows: DataFrame, specs: DataFrame) -> None:
    """Overwrite the history with one gauge reading or counter total per series and poll."""
    gauges = deduplicate_readings(filter_valid_rows(poll_rows, specs, "gauge"))
    counters = with_counter_deltas(get_counter_readings(poll_rows, specs), SERIES)
    points = gauges.selectExpr(
        *SERIES, "'gauge' as kind", "polled_at", "reading as value"
    ).union(counters.selectExpr(*SERIES, "'counter'", "polled_at", "total"))
    rows = points.withColumns(
        {"resolution": F.lit("poll"), "start_at": F.col("polled_at")}
    )
    value_exprs = (f"value as {name}_value" for name in ("min", "max", "sum", "last"))
    rows = rows.selectExpr(
        *_HISTORY_KEY, "1L as points", *value_exprs, "polled_at as last_at"
    )
    with store.commit() as commit:
        commit.replace(
            _HOURLY_HISTORY, commit.replace(_POLL_HISTORY, rows).filter("false")
        )


def compact_history(store: Store, cutoff: datetime) -> None:
    """Downsample points before ``cutoff`` to one summary per series and clock hour."""
    points = store.read(_POLL_HISTORY)
    before_cutoff = F.col("start_at") < timestamp_literal(cutoff)
    hourly = points.filter(before_cutoff).withColumn(
        "hour", time_slot_index("start_at", HOUR)
    )
    hourly = hourly.withColumns(
        {"resolution": F.lit("hour"), "start_at": time_slot_start("hour", HOUR)}
    )
    with store.commit() as commit:
        commit.merge(_HOURLY_HISTORY, _merge_summaries(hourly))
        commit.replace(_POLL_HISTORY, points.filter(~before_cutoff))


def read_history(store: Store) -> DataFrame:
    """Return all raw points and hourly summaries with their min, max, mean and last values."""
    return (
        store.read(_POLL_HISTORY)
        .unionByName(store.read(_HOURLY_HISTORY))
        .withColumn("mean_value", F.expr("sum_value / points"))
        .select(
            *_HISTORY_KEY,
            "points",
            "min_value",
            "max_value",
            "mean_value",
            "last_value",
        )
    )
