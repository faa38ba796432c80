"""Incrementally update site-defined counters from duplicated, out-of-order poll rows.

A late reading can reveal a reset between two readings that were already counted, so the readings
are stored along with a snapshot of each series at the start of each of its hours. A micro-batch
recomputes only the affected series, each from its earliest affected hour.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewmeter.functions.clock import HOUR, time_slot_index
from viewmeter.operators.counters import (
    END_OF_TIME,
    summarize_hourly_readings,
    standings,
)
from viewmeter.operators.custom import SERIES, deduplicate_readings, filter_valid_rows
from viewmeter.operators.gauges import newest
from viewmeter.settings import DEFAULT_INTERVAL_SECONDS
from viewmeter.sources.store import Commit, MergeTable, Store
from viewmeter.streaming.sink import start

COUNTERS = MergeTable("counters", lambda df: newest(df, SERIES, ["version"]))
READINGS = MergeTable("readings", DataFrame.distinct, slot="hour")
HOURLY_COUNTER_SNAPSHOTS = MergeTable(
    "standings", lambda df: newest(df, [*SERIES, "hour"], ["version"]), slot="hour"
)


def start_counter_totals(
    poll_rows: DataFrame,
    specs: DataFrame,
    store: Store,
    interval_seconds: float | None = DEFAULT_INTERVAL_SECONDS,
) -> StreamingQuery:
    """Start a query that maintains the totals returned by :func:`current_counters`."""

    def process_batch(commit: Commit, batch_df: DataFrame) -> None:
        polled = deduplicate_readings(filter_valid_rows(batch_df, specs, "counter"))
        readings = commit.merge(
            READINGS, polled.withColumn("hour", time_slot_index("polled_at", HOUR))
        )
        initial_snapshots = None
        if HOURLY_COUNTER_SNAPSHOTS in store:
            affected_series = readings.groupBy(*SERIES).agg(
                F.expr("min(hour) as since")
            )
            slot_filter = f"slot >= {affected_series.agg(F.min('since')).first()[0] or END_OF_TIME}"

            def read_affected_rows(table: MergeTable) -> DataFrame:
                rows = commit.read(table.name, slot_filter).join(
                    affected_series, list(SERIES)
                )
                return rows.filter("hour >= since").drop("since")

            readings = deduplicate_readings(read_affected_rows(READINGS))
            negated_hour_snapshots = read_affected_rows(
                HOURLY_COUNTER_SNAPSHOTS
            ).withColumn("hour", -F.col("hour"))
            initial_snapshots = newest(
                negated_hour_snapshots, SERIES, ["hour", "version"]
            )
        snapshots = standings(
            summarize_hourly_readings(readings, SERIES), SERIES, initial_snapshots
        )
        written = commit.merge(
            HOURLY_COUNTER_SNAPSHOTS,
            snapshots.withColumn("version", F.lit(commit.version)),
        )
        commit.merge(
            COUNTERS, written.filter(F.col("hour") == END_OF_TIME).drop("hour")
        )

    return start(poll_rows, store, process_batch, interval_seconds)


def current_counters(store: Store) -> DataFrame:
    """Return the total, reset count and latest reading for each series."""
    return store.read(COUNTERS).selectExpr(
        *SERIES,
        "peaks + last_reading as total",
        "resets",
        "last_reading",
        "last_polled_at",
    )
