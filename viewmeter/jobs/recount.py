"""Full-scan exporter for sources without ingestion timestamps."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewmeter.functions.clock import timestamp_literal
from viewmeter.jobs import ledger
from viewmeter.jobs.audience import USER_GAUGES
from viewmeter.jobs.exporter import Exporter
from viewmeter.operators import families
from viewmeter.operators.audience import last_seen
from viewmeter.operators.content import get_sheet_labels
from viewmeter.operators.counters import compare_counts
from viewmeter.operators.hits import aggregate_activity
from viewmeter.operators.loads import (
    filter_finished_view_requests,
    label_bucket_counts,
    build_weighted_bucket_counts,
)
from viewmeter.operators.sessions import (
    SESSION,
    filter_closed_spans,
    latest_completion_time,
    build_duration_bucket_counts,
    summarize_sessions,
)
from viewmeter.session import run_concurrently
from viewmeter.sources.repository import Repository
from viewmeter.sources.schemas import DESCRIPTIVE_COLUMNS
from viewmeter.sources.scratch import temporary_tables
from viewmeter.sources.store import Commit, MergeTable

_LAST_COUNTS = "last_counts"
_FINISHED_LOADS = "finished_loads"
_CLOSED_SESSIONS = MergeTable("closed_sessions")


class RecountExporter(Exporter):
    """Recounts the entire source on each poll and adds the deltas to the stored totals.

    Does not require ``stored_at``, and tolerates rows that arrive late, are completed in place or
    are purged. A decrease is treated as a counter reset. A view load is observed by the first poll
    that finds it finished, and a session by the first that finds it closed. The cost of a poll
    scales with the size of the source, so prefer :class:`Exporter` when the source supports it.
    """

    RECOUNTS = True

    def _take_in(self, commit: Commit, source: Repository, at: datetime) -> bool:
        commit.advance("as_of", at)
        user_counts = families.build_user_aggregates(
            last_seen(source.events, source.names(), at), at
        )
        gauges = user_counts.select(
            *families.SERIES, timestamp_literal(at).alias("since"), "count"
        )
        finished_requests = filter_finished_view_requests(source.requests).drop(
            *DESCRIPTIVE_COLUMNS
        )
        with temporary_tables() as write_temp_table:
            # A live source can change between scans, so materialize any DataFrame that is reused.
            sessions, loads, _ = run_concurrently(
                self.state.spark,
                lambda: write_temp_table(
                    summarize_sessions(source.requests, source.users)
                ),
                lambda: write_temp_table(finished_requests),
                lambda: commit.merge(USER_GAUGES, gauges),
            )
            counter_deltas, newly_closed, _ = run_concurrently(
                self.state.spark,
                lambda: self._rises(commit, source, sessions),
                lambda: self._newly_closed(commit, sessions),
                # Keep only the latest poll's load IDs, since purged loads never reappear.
                lambda: commit.replace(_FINISHED_LOADS, loads.select("id")),
            )
            histogram_deltas = (
                []
                if self._is_baseline
                else self._observed(source, loads, sessions, newly_closed)
            )
            ledger.add_totals(commit, counter_deltas, *histogram_deltas)
        return True

    def _observed(
        self,
        source: Repository,
        loads: DataFrame,
        sessions: DataFrame,
        newly_closed: DataFrame,
    ) -> list[DataFrame]:
        bucket_counts = build_weighted_bucket_counts(
            loads.join(self.state.read(_FINISHED_LOADS), "id", "left_anti"), sessions
        )
        sheet_labels = get_sheet_labels(source.views, source.workbooks)
        return [
            families.RESPONSE_TIME.tallies(
                label_bucket_counts(bucket_counts, sheet_labels)
            ),
            families.SESSION_DURATION.tallies(
                build_duration_bucket_counts(newly_closed)
            ),
        ]

    def _rises(
        self, commit: Commit, source: Repository, sessions: DataFrame
    ) -> DataFrame:
        """Store current counts and return positive deltas. Missing series keep their last count."""
        current_counts = (
            families.union(
                families.build_zero_aggregates(self.state.spark),
                families.build_hit_aggregates(
                    aggregate_activity(source.events, source.names())
                ),
                families.build_session_request_aggregates(sessions, "requests"),
            )
            .groupBy(*families.SERIES)
            .agg(F.expr("sum(count) as count"))
        )
        previous_counts = (
            current_counts.filter("false")
            if self._is_baseline
            else self.state.read(_LAST_COUNTS)
        )
        counts_with_deltas = compare_counts(
            previous_counts, current_counts, families.SERIES, "count"
        ).selectExpr(
            *families.SERIES, "coalesce(count, previous_count) as count", "delta"
        )
        return (
            commit.replace(_LAST_COUNTS, counts_with_deltas)
            .filter("delta > 0")
            .selectExpr(
                *families.SERIES, "delta as count", "0 as bucket", "0d as micros"
            )
        )

    def _newly_closed(self, commit: Commit, sessions: DataFrame) -> DataFrame:
        closed_sessions = filter_closed_spans(
            sessions, latest_completion_time(sessions, "end_at")
        )
        if not self._is_baseline:
            closed_sessions = closed_sessions.join(
                self.state.read(_CLOSED_SESSIONS), SESSION, "left_anti"
            )
        return commit.merge(
            _CLOSED_SESSIONS, closed_sessions.select(SESSION, "start_at", "end_at")
        )
