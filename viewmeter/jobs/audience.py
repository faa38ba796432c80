"""Incremental updates of both user gauges, at a cost proportional to the new events.

A gauge is incremented when a user's ``last_seen`` moves into the period. An update therefore looks
up only the actors in its events and stores only the delta for each series. When a period rolls
over, its series are rebuilt from the few ``last_seen`` records that fall in the new period.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewmeter.functions.clock import (
    timestamp_literal,
    timestamp_literal_sql,
    period_starts,
)
from viewmeter.functions.labels import LABELS
from viewmeter.jobs.increments import LAST_SEEN, merge_last_seen
from viewmeter.operators.families import SERIES, SERVER_USERS, VIEW_USERS
from viewmeter.operators.hits import ACTOR, NameTables
from viewmeter.sources.store import Commit, MergeTable


def _merge_latest_totals(parts: DataFrame) -> DataFrame:
    return (
        parts.repartition(*SERIES)
        .groupBy(*SERIES, "since")
        .agg(F.expr("sum(count) as count"))
        .groupBy(*SERIES)
        .agg(
            F.expr("max(since) as since"),
            F.expr("coalesce(max_by(count, since), 0) as count"),
        )
    )


# Rows of a series with the same period start (``since``) are summed; a later start replaces them.
USER_GAUGES = MergeTable("user_gauges", _merge_latest_totals)


def _count_new_users(
    activity: DataFrame, starts: dict[str, datetime | None], new_periods: list[str]
) -> DataFrame:
    """Count new users per series from ``last_seen`` and its previous value, ``before``."""
    max_timestamps = [
        F.expr(f"max({name}) as {name}") for name in ("last_seen", "before")
    ]
    view_users = activity.groupBy(*LABELS, ACTOR).agg(*max_timestamps)
    server_users = (
        view_users.groupBy(ACTOR)
        .agg(*max_timestamps)
        .withColumn("metric", F.lit(SERVER_USERS.name))
    )
    # Emit the server-level series even for a period with no hits.
    placeholder = activity.sparkSession.sql(
        f"select '{SERVER_USERS.name}' as metric, true as always"
    )
    periods = (
        f"'{name}', {timestamp_literal_sql(start)}, {name in new_periods}"
        for name, start in starts.items()
    )
    return (
        view_users.withColumn("metric", F.lit(VIEW_USERS.name))
        .unionByName(server_users, allowMissingColumns=True)
        .unionByName(placeholder, allowMissingColumns=True)
        .fillna("", list(LABELS))
        .selectExpr(
            "*", f"stack({len(starts)}, {', '.join(periods)}) as (period, since, begun)"
        )
        .filter(
            "always or last_seen >= since and (begun or before is null or before < since)"
        )
        .groupBy(*SERIES, "since")
        .agg(F.count(ACTOR).alias("count"))
    )


def update_user_gauges(
    commit: Commit, events: DataFrame, name_tables: NameTables, as_of: datetime | None
) -> None:
    """Merge new events, however late, into the gauges for the periods containing ``as_of``."""
    store = commit.store
    new_activity = merge_last_seen(commit, events, name_tables, as_of)
    starts = period_starts(commit.marks["as_of"])
    previous_starts = period_starts(store.marks.get("as_of"))
    new_periods = [
        period for period, start in starts.items() if start != previous_starts[period]
    ]
    activity = new_activity.withColumn("before", timestamp_literal(None))
    if LAST_SEEN in store:
        stored_activity = LAST_SEEN.parts_of(store, new_activity)
        if new_periods:
            in_new_period = F.col("last_seen") >= timestamp_literal(
                min(starts[period] for period in new_periods)
            )
            stored_activity = stored_activity.union(
                store.read(LAST_SEEN.name).filter(in_new_period)
            )
        activity = activity.unionByName(
            stored_activity.withColumn("before", F.col("last_seen"))
        )
    commit.merge(USER_GAUGES, _count_new_users(activity, starts, new_periods))


def filter_current_gauges(gauges: DataFrame, as_of: datetime | None) -> DataFrame:
    """Return the gauge series whose period contains ``as_of``."""
    starts = period_starts(as_of)
    cases = (
        f"when '{period}' then {timestamp_literal_sql(starts[period])}"
        for period in starts
    )
    return gauges.filter(f"since <=> case period {' '.join(cases)} end")
