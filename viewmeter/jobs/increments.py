"""Incremental jobs that each update a single table from the data added since the last run."""

from collections.abc import Callable, Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewmeter.functions.buckets import RESPONSE_BUCKETS
from viewmeter.functions.clock import (
    subtract_interval,
    earliest_period_start,
    timestamp_literal,
)
from viewmeter.functions.labels import LABELS
from viewmeter.jobs.keyed import KeyedTable
from viewmeter.operators.audience import daily_user_history, last_seen, latest_sightings
from viewmeter.operators.content import get_sheet_labels
from viewmeter.operators.counters import compare_counts
from viewmeter.operators.custom import get_latest_gauge_values, newest_gauge_values
from viewmeter.operators.gauges import mark_stale, newest
from viewmeter.operators.histograms import build_cumulative_histograms
from viewmeter.operators.hits import ACTOR, NameTables
from viewmeter.operators.loads import (
    filter_finished_view_requests,
    label_bucket_counts,
    build_weighted_bucket_counts,
)
from viewmeter.operators.sessions import (
    SESSION,
    compare_spans,
    merge_spans,
    aggregate_session_spans,
    shared_sessions,
)
from viewmeter.operators.sieve import apply_bloom_filter
from viewmeter.session import run_concurrently
from viewmeter.sources.recency import filter_created_since, latest, stored_between
from viewmeter.sources.repository import Repository
from viewmeter.sources.schemas import DESCRIPTIVE_COLUMNS
from viewmeter.sources.scratch import materialize
from viewmeter.sources.store import Commit, MergeTable, Store

COUNTS = "counts"
DELTAS = "deltas"
INCREMENTS = "increments"
USER_HISTORY = "user_history"
LAST_SEEN = KeyedTable("last_seen", lambda df: latest_sightings(df, LABELS), key=ACTOR)
CUSTOM_GAUGES = MergeTable("custom_gauges", newest_gauge_values)
SESSIONS = MergeTable(
    "sessions", lambda df: merge_spans(df, [SESSION], F.expr("max(poll) as poll"))
)


def record_count_deltas(
    store: Store, counts: DataFrame, key_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Store ``counts`` as the snapshot; append and return nonzero deltas from the previous one."""
    with store.commit() as commit:
        current = commit.replace(COUNTS, counts.select(*key_cols, value_col))
        previous = store.read(COUNTS) if COUNTS in store else current.filter("false")
        deltas = (
            compare_counts(previous, current, key_cols, value_col)
            .filter("delta != 0")
            .drop("total")
        )
        return commit.append(
            DELTAS, deltas.withColumn("snapshot", F.lit(store.version + 1))
        )


def carry_gauge_forward(
    store: Store,
    readings: DataFrame,
    key_cols: Sequence[str],
    polled_at: datetime | None,
) -> DataFrame:
    """Upsert one poll into the gauge table, retaining missing series, and return the table."""
    gauge_table = MergeTable("gauges", lambda df: newest(df, key_cols, ["updated_at"]))
    with store.commit() as commit:
        commit.merge(
            gauge_table, readings.withColumn("updated_at", timestamp_literal(polled_at))
        )
        commit.advance("polled_at", polled_at)
    return mark_stale(store.read(gauge_table), store.marks["polled_at"])


def upsert_gauges(store: Store, poll_rows: DataFrame, specs: DataFrame) -> DataFrame:
    """Upsert polled rows into the custom gauge table. Idempotent and order-independent."""
    with store.commit() as commit:
        run_concurrently(
            store.spark,
            lambda: commit.merge(
                CUSTOM_GAUGES, get_latest_gauge_values(poll_rows, specs)
            ),
            lambda: commit.advance("polled_at", latest(poll_rows, "polled_at")),
        )
    return mark_stale(store.read(CUSTOM_GAUGES), store.marks["polled_at"]).drop(
        "row_id"
    )


def merge_last_seen(
    commit: Commit, events: DataFrame, names: NameTables, as_of: datetime | None
) -> DataFrame:
    """Merge events into the last-seen table and return their last-seen records.

    The table is rewritten only when a new week or month allows expired rows to be dropped.
    """
    previous_as_of = commit.store.marks.get("as_of")
    as_of = commit.advance("as_of", as_of)
    if LAST_SEEN in commit.store and earliest_period_start(
        as_of
    ) != earliest_period_start(previous_as_of):
        stored_rows = commit.store.read(LAST_SEEN.name)
        retained_rows = stored_rows.filter(
            F.col("last_seen") >= timestamp_literal(earliest_period_start(as_of))
        )
        commit.replace(LAST_SEEN, LAST_SEEN.fold(retained_rows))
    return commit.merge(LAST_SEEN, last_seen(events, names, as_of))


def backfill_user_history(
    store: Store, events: DataFrame, names: NameTables, since: date | None = None
) -> DataFrame:
    """Recompute the daily user gauges from ``since`` onward and return the full history.

    Earlier partitions are unchanged, and events are read only as far back as the periods require.
    """
    if since is None:
        history = daily_user_history(events, names)
    else:
        lookback_events = filter_created_since(
            events, earliest_period_start(datetime.combine(since, time.min))
        )
        history = daily_user_history(lookback_events, names).filter(
            F.col("day") >= since
        )
    with store.commit() as commit:
        commit.replace_partitions(USER_HISTORY, history.hint("rebalance", "day"), "day")
    return store.read(USER_HISTORY)


def merge_sessions(
    store: Store, requests: DataFrame, until: datetime | None = None
) -> DataFrame:
    """Merge requests stored since the last run into the sessions table, optionally up to ``until``.

    Returns all sessions, with a ``change`` column describing the effect of the latest merge.
    """
    until = until or latest(requests)
    if not store.has_reached("stored_until", until):
        poll = store.marks.get("poll", 0) + 1
        new_spans = aggregate_session_spans(
            stored_between(requests, store.marks.get("stored_until"), until)
        )
        marks = {
            "poll": poll,
            "stored_until": until,
            "old_clock": store.marks.get("clock"),
        }
        with store.commit(**marks) as commit:
            written_spans = commit.merge(
                SESSIONS, new_spans.withColumn("poll", F.lit(poll))
            )
            commit.advance("clock", latest(written_spans, "end_at"))
    partial_spans = store.read(SESSIONS.name).filter(f"{SESSION} is not null")
    flagged_spans = partial_spans.withColumn("old", F.col("poll") < store.marks["poll"])
    change_expr = """case when old_requests = 0 then 'new' when old_requests = requests then 'same'
                     when old_closed then 'reopened' else 'extended' end as change"""
    return compare_spans(
        flagged_spans, store.marks["old_clock"], store.marks["clock"]
    ).selectExpr(SESSION, "start_at", "end_at", "requests", "closed", change_expr)


def append_response_histograms(
    store: Store,
    repository: Repository,
    mark: datetime | None = None,
    first_span: timedelta | None = None,
) -> DataFrame:
    """Append and return response time histograms for view loads completed after a watermark.

    The watermark is ``mark``, falling back to the one stored by the last run, then to the latest
    completion time minus ``first_span``. With no watermark, all loads are included. Older requests
    are shuffled only if they belong to a session with a new load.
    """
    requests = repository.requests
    sheet_labels = get_sheet_labels(repository.views, repository.workbooks)
    with store.commit() as commit:
        until = commit.advance("completed_until", latest(requests, "completed_at"))
        mark = mark or store.marks.get("completed_until")
        if mark is None and first_span is not None:
            mark = subtract_interval(until, first_span)
        new_loads = filter_finished_view_requests(requests).filter(
            F.col("completed_at") <= timestamp_literal(until)
        )
        if mark is not None:
            new_loads = new_loads.filter(
                F.col("completed_at") > timestamp_literal(mark)
            )
            new_loads, session_hash = materialize(
                new_loads.drop(*DESCRIPTIVE_COLUMNS)
            ), F.xxhash64(SESSION)
            requests = apply_bloom_filter(
                requests, session_hash, new_loads.select(session_hash)
            )
        bucket_counts = build_weighted_bucket_counts(
            new_loads, shared_sessions(requests, repository.users)
        )
        histograms = build_cumulative_histograms(
            label_bucket_counts(bucket_counts, sheet_labels), LABELS, RESPONSE_BUCKETS
        )
        return commit.append(
            INCREMENTS,
            histograms.withColumn("completed_until", timestamp_literal(until)),
        )


def baseline(store: Store, count: Callable[[], int]) -> int:
    """Return the baseline, storing ``count()`` on first use. It is never recomputed, even if 0."""
    if "baseline" not in store.marks:
        with store.commit() as commit:
            commit.advance("baseline", count())
    return store.marks["baseline"]
