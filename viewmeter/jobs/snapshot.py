"""Compute a metrics snapshot over the full history and publish it as a table or as text."""

from datetime import datetime

from pyspark.sql import DataFrame

from viewmeter.functions.clock import now
from viewmeter.operators import families
from viewmeter.operators.audience import last_seen
from viewmeter.operators.content import get_sheet_labels
from viewmeter.operators.exposition import build_export_lines, format_sample_line
from viewmeter.operators.hits import aggregate_activity
from viewmeter.operators.loads import label_bucket_counts, build_weighted_bucket_counts
from viewmeter.operators.sessions import (
    SESSION,
    filter_closed_spans,
    latest_completion_time,
    build_duration_bucket_counts,
    summarize_sessions,
)
from viewmeter.operators.skew import ensure_size_stats
from viewmeter.session import run_concurrently
from viewmeter.settings import DEFAULT_PREFIX
from viewmeter.sources.paths import SharedPath
from viewmeter.sources.recency import latest
from viewmeter.sources.repository import Repository
from viewmeter.sources.schemas import SourceError
from viewmeter.sources.scratch import materialize
from viewmeter.sources.store import Commit, Store

SNAPSHOTS = "snapshots"
SAMPLES = "samples"
TEXT = "text"


def _compute_event_tallies(repository: Repository, as_of: datetime | None) -> DataFrame:
    events = repository.events
    names = repository.names()
    return families.union(
        families.build_hit_aggregates(aggregate_activity(events, names)),
        families.build_user_aggregates(last_seen(events, names, as_of), as_of),
    )


def _compute_request_tallies(repository: Repository) -> DataFrame:
    requests = repository.requests
    sessions = materialize(summarize_sessions(requests, repository.users))
    closed_sessions = filter_closed_spans(
        sessions, latest_completion_time(sessions, "end_at")
    )
    multi_user_sessions = ensure_size_stats(
        sessions.filter("users > 1").select(SESSION, "users")
    )
    sheet_labels = get_sheet_labels(repository.views, repository.workbooks)
    return families.union(
        families.build_session_request_aggregates(sessions, "requests"),
        families.SESSION_DURATION.tallies(
            build_duration_bucket_counts(closed_sessions)
        ),
        families.RESPONSE_TIME.tallies(
            label_bucket_counts(
                build_weighted_bucket_counts(requests, multi_user_sessions),
                sheet_labels,
            )
        ),
    )


def poll_samples(repository: Repository, as_of: datetime | None = None) -> DataFrame:
    """Compute samples for all seven metric families, scanning events and requests twice each.

    If ``as_of`` is given, only rows stored up to that time are included. Otherwise all rows are
    included and the latest stored event sets the sample timestamp. A source without ``stored_at``
    is always read in full, and the timestamp defaults to the current time.
    """
    if repository.opened().records_arrivals:
        source = repository.stored_between(None, as_of)
    else:
        source, as_of = repository, as_of or now()
    spark = source.events.sparkSession

    def aggregate_events() -> tuple[datetime | None, DataFrame]:
        polled_at = as_of or latest(source.events)
        return polled_at, _compute_event_tallies(source, polled_at)

    (polled_at, event_aggregates), request_aggregates = run_concurrently(
        spark, aggregate_events, lambda: _compute_request_tallies(source)
    )
    aggregates = families.union(
        families.build_zero_aggregates(spark), event_aggregates, request_aggregates
    )
    return families.to_samples(aggregates, polled_at)


def take_snapshot(
    repository: Repository, store: Store, as_of: datetime | None = None
) -> DataFrame:
    """Compute samples, overwrite their ``as_of`` snapshot partition, and return the written rows."""
    samples = poll_samples(repository, as_of)
    with store.commit() as commit:
        return commit.replace_partitions(SNAPSHOTS, samples, "as_of")


def write_text(
    commit: Commit,
    samples: DataFrame,
    prefix: str = DEFAULT_PREFIX,
    extra_lines: DataFrame | None = None,
) -> None:
    """Replace the store's text export with the built-in samples followed by ``extra_lines``.

    The previous export remains available until the new one is complete.
    """
    lines = build_export_lines(
        samples.selectExpr("*", "metric as name"),
        sorted(families.SAMPLE_LABELS),
        format_sample_line(families.format_label_pairs(), prefix),
        families.build_family_table(samples.sparkSession).withColumnRenamed(
            "metric", "name"
        ),
        prefix,
    )
    commit.replace_text(
        TEXT, lines if extra_lines is None else lines.union(extra_lines)
    )


def export_text(samples: DataFrame, store: Store, prefix: str = DEFAULT_PREFIX) -> None:
    """Publish built-in samples as a table, and as text with ``prefix`` on each metric name."""
    with store.commit() as commit:
        write_text(commit, commit.replace(SAMPLES, samples), prefix)


def read_text(store: Store) -> DataFrame:
    """Read the store's text export into a ``line`` column, splitting only on line feeds."""
    return store.spark.read.text(store.folders(TEXT), lineSep="\n").toDF("line")


def list_text_files(store: Store) -> list[str]:
    """Return the file paths of the store's text export, in order."""
    if TEXT not in store:
        raise SourceError(f"{store.root} holds no text export")
    folder = SharedPath(store.spark, store.folders(TEXT)[0])
    return [f"{folder}/{name}" for name in folder.children()]
