"""Streaming exporter for all seven metric families. Output matches a full poll of the rows so far.

Unlike the polling exporter, it corrects its histograms. When a session changes, its old duration
is retracted. When a session gains a user, its earlier view loads are counted again.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from viewmeter.jobs import ledger
from viewmeter.jobs.audience import update_user_gauges
from viewmeter.jobs.keyed import KeyedTable
from viewmeter.jobs.snapshot import write_text
from viewmeter.operators import families
from viewmeter.operators.content import SHEET, get_sheet_labels
from viewmeter.operators.histograms import merge_bucket_counts, scale_bucket_counts
from viewmeter.operators.hits import aggregate_activity
from viewmeter.operators.loads import (
    label_bucket_counts,
    build_request_bucket_counts,
    with_session_weight,
)
from viewmeter.operators.sessions import SESSION, build_duration_bucket_counts
from viewmeter.operators.skew import lookup_join
from viewmeter.session import run_concurrently
from viewmeter.settings import DEFAULT_INTERVAL_SECONDS
from viewmeter.sources.recency import latest
from viewmeter.sources.repository import Repository
from viewmeter.sources.store import Commit, Store
from viewmeter.streaming.sink import start

_SESSION_LOADS = KeyedTable(
    "session_loads", lambda df: merge_bucket_counts(df, [SESSION, SHEET]), key=SESSION
)


def _compute_duration_corrections(sessions: DataFrame) -> DataFrame:
    old_counts = build_duration_bucket_counts(
        sessions.filter("old_closed"), "old_start_at", "old_end_at"
    )
    return build_duration_bucket_counts(sessions.filter("closed")).unionByName(
        scale_bucket_counts(old_counts, -1)
    )


def _compute_response_corrections(
    store: Store, new_loads: DataFrame, sessions: DataFrame
) -> DataFrame:
    weighted_loads = with_session_weight(new_loads, sessions, spread_by=SHEET)
    if _SESSION_LOADS in store:
        existing_sessions = sessions.filter("old_requests > 0")
        weight_deltas = existing_sessions.selectExpr(
            SESSION, "users - greatest(old_users, 1) as weight"
        )
        weight_deltas = weight_deltas.filter("weight > 0")
        reweighted_loads = lookup_join(
            _SESSION_LOADS.parts_of(store, weight_deltas), weight_deltas, SESSION, SHEET
        )
        weighted_loads = weighted_loads.unionByName(reweighted_loads)
    return scale_bucket_counts(weighted_loads, "weight")


def _update_totals(
    commit: Commit, events: DataFrame, requests: DataFrame, static: Repository
) -> None:
    sessions, new_loads = run_concurrently(
        commit.store.spark,
        lambda: ledger.update_session_state(commit, requests, static.users),
        lambda: commit.merge(
            _SESSION_LOADS, _SESSION_LOADS.fold(build_request_bucket_counts(requests))
        ),
    )
    response_corrections = _compute_response_corrections(
        commit.store, new_loads, sessions
    )
    sheet_labels = get_sheet_labels(static.views, static.workbooks)
    ledger.add_totals(
        commit,
        families.build_hit_aggregates(aggregate_activity(events, static.names())),
        families.build_session_request_aggregates(sessions, "requests - old_requests"),
        families.SESSION_DURATION.tallies(_compute_duration_corrections(sessions)),
        families.RESPONSE_TIME.tallies(
            label_bucket_counts(response_corrections, sheet_labels)
        ),
    )


def start_exporter(
    events: DataFrame,
    requests: DataFrame,
    static: Repository,
    store: Store,
    interval_seconds: float | None = DEFAULT_INTERVAL_SECONDS,
    text_prefix: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains the sample table; ``static`` supplies the six other tables.

    Both streams run in one query, so all published tables reflect the same pair of stream offsets.
    """
    names = static.names()
    request_columns = (
        "action",
        "created_at",
        "completed_at",
        SESSION,
        "user_id",
        SHEET,
    )
    combined_stream = events.selectExpr(
        "* except (id)", "true as is_event"
    ).unionByName(
        requests.selectExpr(*request_columns, "false as is_event"),
        allowMissingColumns=True,
    )

    def process_batch(commit: Commit, batch_df: DataFrame) -> None:
        batch_events = batch_df.filter("is_event")
        run_concurrently(
            store.spark,
            lambda: update_user_gauges(
                commit, batch_events, names, latest(batch_events)
            ),
            lambda: _update_totals(
                commit, batch_events, batch_df.filter("not is_event"), static
            ),
        )
        samples = ledger.publish(commit, keep_stale=False)
        if text_prefix is not None:
            write_text(commit, samples, text_prefix)

    return start(combined_stream, store, process_batch, interval_seconds)
