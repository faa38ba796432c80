"""Shared exporter logic for incrementally updating all metric families.

An update reads state only for affected sessions and writes only the series that changed. Only
publishing scans all series, since it has to write out every one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewmeter.functions.clock import timestamp_literal
from viewmeter.jobs.audience import USER_GAUGES, filter_current_gauges
from viewmeter.jobs.keyed import KeyedTable
from viewmeter.jobs.snapshot import SAMPLES
from viewmeter.operators import families
from viewmeter.operators.sessions import (
    SESSION,
    compare_spans,
    is_closed,
    aggregate_session_user_spans,
    merge_spans,
)
from viewmeter.sources.recency import latest
from viewmeter.sources.store import Commit, MergeTable, Store

TOTALS = MergeTable(
    "totals",
    lambda df: df.groupBy(*families.SERIES, "bucket").agg(
        *map(
            F.expr,
            ("sum(count) as count", "sum(micros) as micros", "max(version) as version"),
        )
    ),
)
MEMBERS = KeyedTable(
    "session_members",
    lambda df: merge_spans(df, [SESSION, "user_id"], F.expr("max(known) as known")),
    key=SESSION,
)
_CHANGES = "session_changes"


def _get_idle_open_sessions(commit: Commit, updated_sessions: DataFrame) -> DataFrame:
    """Return previously open sessions with no new requests, marking timed-out ones as closed."""
    old_columns = {
        f"old_{name}": F.col(name)
        for name in ("start_at", "end_at", "requests", "users")
    }
    timed_out = is_closed("end_at", timestamp_literal(commit.marks["clock"]))
    return (
        commit.store.read(_CHANGES)
        .filter("end_at is not null and not closed")
        .join(updated_sessions, SESSION, "left_anti")
        .withColumns({**old_columns, "closed": timed_out, "old_closed": F.lit(False)})
    )


def update_session_state(
    commit: Commit, requests: DataFrame, users: DataFrame
) -> DataFrame:
    """Merge new requests into session state; return old and new values for affected sessions.

    A session is affected if it has a new request, or was still open and may have timed out. The
    result has the columns of ``compare_spans`` plus ``users`` and ``old_users``.
    """
    store = commit.store
    # Requests without a session only advance event time, so collapse them into a single row.
    session_user_id = F.when(F.isnotnull(SESSION), F.col("user_id"))
    new_spans = commit.merge(
        MEMBERS,
        aggregate_session_user_spans(
            requests.withColumn("user_id", session_user_id), users
        ),
    )
    clock = commit.advance("clock", latest(new_spans, "end_at"))
    updated_sessions = new_spans.filter(f"{SESSION} is not null")
    spans = updated_sessions.withColumn("old", F.lit(False))
    if MEMBERS in store:
        spans = spans.unionByName(
            MEMBERS.parts_of(store, updated_sessions).withColumn("old", F.lit(True))
        )
    changes = compare_spans(
        spans,
        store.marks.get("clock"),
        clock,
        F.expr("count(distinct if(known, user_id, null)) as users"),
        F.expr("count(distinct if(known and old, user_id, null)) as old_users"),
    )
    if _CHANGES in store:
        changes = changes.unionByName(_get_idle_open_sessions(commit, updated_sessions))
    return commit.replace(_CHANGES, changes)


def add_totals(commit: Commit, *increments: DataFrame) -> None:
    """Add ``increments`` to the stored counters and histograms."""
    rows = families.union(
        families.build_zero_aggregates(commit.store.spark), *increments
    )
    commit.merge(TOTALS, TOTALS.fold(rows.withColumn("version", F.lit(commit.version))))


def read_stored_tallies(state: Store | Commit, keep_stale: bool = True) -> DataFrame:
    """Return aggregates for all seven families, with the latest update's increments in ``added``.

    With ``keep_stale``, a gauge series with no hits in the current period retains its last value.
    """
    added = F.when(F.col("version") == state.version, F.col("count"))
    gauges = state.read(USER_GAUGES)
    if not keep_stale:
        gauges = filter_current_gauges(gauges, state.marks["as_of"])
    return (
        state.read(TOTALS.name)
        .withColumn("added", added)
        .unionByName(
            gauges.selectExpr("* except (since)", "0 as bucket", "0d as micros"),
            allowMissingColumns=True,
        )
    )


def publish(commit: Commit, keep_stale: bool = True) -> DataFrame:
    """Write and return the samples for all stored series."""
    aggregates = read_stored_tallies(commit, keep_stale)
    return commit.replace(
        SAMPLES, families.to_samples(aggregates, commit.marks["as_of"])
    )
