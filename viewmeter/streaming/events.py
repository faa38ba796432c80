"""Streaming queries that incrementally update tables from the event stream.

None of these queries sets a watermark, which would drop rows depending on when they arrive. Every
event is counted exactly once, however late it is.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewmeter.functions.clock import HOUR, time_slot_start, time_slot_index
from viewmeter.functions.labels import LABELS
from viewmeter.jobs.audience import (
    USER_GAUGES,
    filter_current_gauges,
    update_user_gauges,
)
from viewmeter.operators import families
from viewmeter.operators.hits import (
    ACTOR,
    NameTables,
    aggregate_activity,
    merge_activity,
)
from viewmeter.operators.quality import is_late
from viewmeter.session import run_concurrently
from viewmeter.settings import DEFAULT_INTERVAL_SECONDS
from viewmeter.sources.recency import latest
from viewmeter.sources.store import Commit, MergeTable, Store
from viewmeter.streaming.sink import start

VIEW_HITS = MergeTable("view_hits", lambda df: merge_activity(df, *LABELS))
VIEW_USERS = "view_users"
LATE_EVENTS = MergeTable("late_events")
HOURLY_TRAFFIC = MergeTable(
    "hourly_traffic",
    lambda df: df.groupBy("project", "hour_start").agg(
        *(F.sum(name).alias(name) for name in ("hits", "users", "late_hits"))
    ),
)
_VISITORS = MergeTable("visitors")
_VISITOR_KEY_COLUMNS = ("project", "hour", ACTOR)


def start_view_hits(
    events: DataFrame,
    names: NameTables,
    store: Store,
    interval_seconds: float | None = DEFAULT_INTERVAL_SECONDS,
) -> StreamingQuery:
    """Start a query that maintains ``VIEW_HITS``. Each micro-batch writes only changed series."""

    def process_batch(commit: Commit, batch_df: DataFrame) -> None:
        commit.merge(VIEW_HITS, aggregate_activity(batch_df, names))

    return start(events, store, process_batch, interval_seconds)


def start_view_users(
    events: DataFrame,
    names: NameTables,
    store: Store,
    interval_seconds: float | None = DEFAULT_INTERVAL_SECONDS,
) -> StreamingQuery:
    """Start a query that maintains ``VIEW_USERS`` for the periods of the latest stored event.

    The state holds the last access time per user and view, retained for at most a month and a few
    days. Each micro-batch looks up state only for the users it contains.
    """

    def process_batch(commit: Commit, batch_df: DataFrame) -> None:
        update_user_gauges(commit, batch_df, names, latest(batch_df))
        gauges = filter_current_gauges(commit.read(USER_GAUGES), commit.marks["as_of"])
        view_gauges = gauges.filter(F.col("metric") == families.VIEW_USERS.name)
        columns = ("period", *LABELS, "since as period_start", "count as users")
        commit.replace(VIEW_USERS, view_gauges.selectExpr(*columns))

    return start(events, store, process_batch, interval_seconds)


def start_hourly_traffic(
    events: DataFrame,
    projects: DataFrame,
    store: Store,
    interval_seconds: float | None = DEFAULT_INTERVAL_SECONDS,
    allowed_delay: timedelta = timedelta(hours=1),
) -> StreamingQuery:
    """Start a query that maintains ``HOURLY_TRAFFIC`` and writes late events to ``LATE_EVENTS``.

    Users are deduplicated per project and hour against a visitors table, so distinct user counts
    can be summed like the other columns. Each micro-batch reads only its own range of hours.
    """
    late_condition = is_late(allowed_delay)
    hour_index = time_slot_index("created_at", HOUR)

    def update_hourly_traffic(commit: Commit, batch_df: DataFrame) -> None:
        enriched = batch_df.withColumns({"hour": hour_index, "late": late_condition})
        on_time = enriched.filter(f"not late and {ACTOR} is not null")
        visitors = aggregate_activity(
            on_time, {"project": projects}, "hour", ACTOR
        ).select(*_VISITOR_KEY_COLUMNS)
        if _VISITORS in store:
            min_hour, max_hour = on_time.selectExpr("min(hour)", "max(hour)").first()
            existing_visitors = store.read(_VISITORS).filter(
                F.col("hour").between(min_hour, max_hour)
            )
            visitors = visitors.join(
                existing_visitors, list(_VISITOR_KEY_COLUMNS), "left_anti"
            )
        new_visitors = commit.merge(_VISITORS, visitors)
        traffic_deltas = (
            aggregate_activity(enriched, {"project": projects}, "hour", "late")
            .unionByName(new_visitors, allowMissingColumns=True)
            .groupBy("project", time_slot_start("hour", HOUR).alias("hour_start"))
            .agg(
                F.expr("sum(if(not late, hits, 0)) as hits"),
                F.expr(f"count({ACTOR}) as users"),
                F.expr("sum(if(late, hits, 0)) as late_hits"),
            )
        )
        commit.merge(HOURLY_TRAFFIC, traffic_deltas)

    def process_batch(commit: Commit, batch_df: DataFrame) -> None:
        run_concurrently(
            store.spark,
            lambda: update_hourly_traffic(commit, batch_df),
            lambda: commit.merge(LATE_EVENTS, batch_df.filter(late_condition)),
        )

    return start(events, store, process_batch, interval_seconds)
