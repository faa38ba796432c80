"""Polling exporter that incrementally updates all seven metric families from the source."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import datetime, timedelta
from functools import partial
from time import sleep

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewmeter.functions.clock import timestamp_literal, now, period_starts
from viewmeter.jobs import ledger
from viewmeter.jobs.arrivals import DEFAULT_OVERLAP, IncrementalReader
from viewmeter.jobs.audience import update_user_gauges
from viewmeter.jobs.custom import poll_statements
from viewmeter.jobs.keyed import KeyedTable
from viewmeter.jobs.snapshot import SAMPLES, TEXT, write_text
from viewmeter.operators import families
from viewmeter.operators.content import get_sheet_labels
from viewmeter.operators.hits import aggregate_activity
from viewmeter.operators.loads import label_bucket_counts, build_weighted_bucket_counts
from viewmeter.operators.sessions import SESSION, build_duration_bucket_counts
from viewmeter.operators.statements import StatementMetric
from viewmeter.session import run_concurrently
from viewmeter.settings import DEFAULT_INTERVAL_SECONDS
from viewmeter.sources.recency import latest, stored_between
from viewmeter.sources.repository import Repository
from viewmeter.sources.schemas import DESCRIPTIVE_COLUMNS, FACT_TABLES
from viewmeter.sources.store import Commit, MergeTable, Store

# Sessions that reopened after closing, tracked so their duration is not observed twice.
_REOPENED = KeyedTable("reopened_sessions", DataFrame.distinct, key=SESSION)
_POLLS = MergeTable("polls")

log = logging.getLogger(__name__)


def generate_poll_times(lag: timedelta = timedelta(0)) -> Iterator[datetime]:
    """Yield the current time minus ``lag`` indefinitely."""
    while True:
        yield now() - lag


class RunLog:
    """Audit table with one row per poll and family, stored separately so it outlives the state."""

    def __init__(self, store: Store):
        self.store = store

    def read(self) -> DataFrame:
        """Return the run log.

        Columns are ``poll``, ``polled_at``, ``metric``, the stored ``series`` count and ``total``,
        and the amount ``added`` by the poll.
        """
        return self.store.read(_POLLS)

    def record(self, state: Store) -> None:
        """Append a summary of the latest poll in ``state``, unless it is already logged."""
        polled_at = state.marks.get("polled_at")
        if polled_at is None or self.store.has_reached("polled_at", polled_at):
            return
        metric_names = families.build_family_table(state.spark).select("metric")
        summary = (
            ledger.read_stored_tallies(state)
            .unionByName(metric_names, allowMissingColumns=True)
            .groupBy("metric")
            .agg(
                F.count_distinct(*families.SAMPLE_LABELS).alias("series"),
                F.expr("coalesce(sum(count), 0) as total"),
                F.expr("coalesce(sum(added), 0) as added"),
            )
            .withColumn(
                "added", F.when(families.family_kind() != "gauge", F.col("added"))
            )
        )
        with self.store.commit(polled_at=polled_at) as commit:
            poll_id = F.lit(commit.version).alias("poll")
            commit.merge(
                _POLLS,
                summary.select(
                    poll_id, timestamp_literal(polled_at).alias("polled_at"), "*"
                ),
            )


class PollLoop(ABC):
    """Base class for polling a repository and writing the results to a state store.

    Each poll commits its state, samples and watermarks atomically. A failed poll therefore changes
    nothing, a repeated poll is skipped, and a new loop on the same store resumes from the last
    commit.
    """

    def __init__(self, open_repository: Callable[[], Repository], state: Store):
        self.open_repository = open_repository
        self.state = state

    def run(
        self,
        interval_seconds: float = DEFAULT_INTERVAL_SECONDS,
        times: Iterable[datetime] | None = None,
    ) -> None:
        """Poll for each of ``times``, or indefinitely if omitted, sleeping between polls."""
        for poll_index, at in enumerate(
            generate_poll_times() if times is None else times
        ):
            if poll_index:
                sleep(interval_seconds)
            self.poll(at)

    def poll(self, at: datetime) -> None:
        """Update the state as of ``at`` and publish all samples."""
        if not self.state.has_reached("polled_at", at):
            with self.state.commit(polled_at=at) as commit:
                self._update(commit, self.open_repository(), at)
            log.info("published the poll of %s", at)

    @abstractmethod
    def _update(self, commit: Commit, source: Repository, at: datetime) -> None:
        """Write all changes for a single poll to ``commit``."""


class StatementExporter(PollLoop):
    """Exports only metrics defined by SQL statements; see ``poll_statements`` for semantics."""

    def __init__(
        self,
        open_repository: Callable[[], Repository],
        state: Store,
        statements: Sequence[StatementMetric],
        text_prefix: str = "",
    ):
        super().__init__(open_repository, state)
        self.statements = statements
        self.text_prefix = text_prefix

    def _update(self, commit: Commit, source: Repository, at: datetime) -> None:
        lines = poll_statements(commit, source, self.statements, self.text_prefix)
        commit.replace_text(TEXT, lines)


class Exporter(PollLoop):
    """Exports the seven metric families together with any metrics defined by ``statements``.

    The families are updated incrementally from rows stored since the last poll, which may arrive
    out of order by up to ``overlap``. Counters accumulate new rows, so purging the source cannot
    decrease them. Gauges retain series with no hits in their current period. Histograms start
    empty at the first (baseline) poll and never revise an observation.
    """

    RECOUNTS = False

    def __init__(
        self,
        open_repository: Callable[[], Repository],
        state: Store,
        run_log: RunLog | None = None,
        text_prefix: str | None = None,
        statements: Sequence[StatementMetric] = (),
        overlap: timedelta = DEFAULT_OVERLAP,
    ):
        if state.marks.get("recounts", self.RECOUNTS) != self.RECOUNTS:
            raise ValueError(
                f"{state.root} holds the state of the other way of polling"
            )
        super().__init__(open_repository, state)
        self.run_log = run_log
        self.text_prefix = text_prefix
        self.statements = statements
        self.overlap = overlap
        self._first_version = state.version + 1

    def samples(self) -> DataFrame:
        """Return the samples published by the latest poll for the seven metric families."""
        return self.state.read(SAMPLES)

    def poll(self, at: datetime) -> None:
        super().poll(at)
        if self.run_log:
            self.run_log.record(self.state)

    @property
    def _is_baseline(self) -> bool:
        return "polled_at" not in self.state.marks

    def _update(self, commit: Commit, source: Repository, at: datetime) -> None:
        commit.marks["recounts"] = self.RECOUNTS
        if changed := self._take_in(commit, source.opened(), at):
            samples = ledger.publish(commit)
        else:
            samples = commit.replace(
                SAMPLES, self.samples().withColumn("as_of", timestamp_literal(at))
            )
        statement_lines = None
        if self.statements:
            statement_lines = poll_statements(
                commit, source, self.statements, self.text_prefix or ""
            )
        # The text export has no timestamps, so unchanged metrics only need rewriting after a
        # restart, which may have changed the settings.
        is_text_stale = (
            changed or self.statements or commit.version == self._first_version
        )
        if self.text_prefix is not None and is_text_stale:
            write_text(commit, samples, self.text_prefix, statement_lines)

    def _arrived(
        self, commit: Commit, source: Repository, table: str, at: datetime
    ) -> DataFrame | None:
        """Return the table's new rows, or ``None`` if there are none.

        Rows in the time range that may still receive late data are materialized so they are read
        from the source only once.
        """
        reader = IncrementalReader(self.state, table, self.overlap)
        new_rows = reader.unseen(source, at).drop(*DESCRIPTIVE_COLUMNS)
        history = new_rows.filter("false")
        if not reader.started and (max_timestamp := latest(new_rows)):
            watermark = reader.settled_by(max_timestamp)
            history = stored_between(new_rows, None, watermark)
            new_rows = stored_between(new_rows, watermark, None)
        staged_rows = commit.replace(f"new_{table}", new_rows)
        if not reader.record(commit, staged_rows):
            return None
        return staged_rows if reader.started else history.union(staged_rows)

    def _take_in(self, commit: Commit, source: Repository, at: datetime) -> bool:
        """Update the stored series and return whether any of them may have changed."""
        spark, names = self.state.spark, source.names()
        read_tasks = (
            partial(self._arrived, commit, source, table, at) for table in FACT_TABLES
        )
        events, requests = run_concurrently(spark, *read_tasks)
        rolled_over = period_starts(at) != period_starts(self.state.marks.get("as_of"))
        commit.advance("as_of", at)

        def update_gauges() -> None:
            if events is not None or rolled_over:
                hits = source.events.limit(0) if events is None else events
                update_user_gauges(commit, hits, names, at)

        def update_totals() -> None:
            increments = (
                []
                if events is None
                else [families.build_hit_aggregates(aggregate_activity(events, names))]
            )
            if requests is not None:
                increments += self._from_requests(commit, source, requests)
            if increments or self._is_baseline:
                ledger.add_totals(commit, *increments)

        run_concurrently(spark, update_gauges, update_totals)
        return rolled_over or events is not None or requests is not None

    def _from_requests(
        self, commit: Commit, source: Repository, new: DataFrame
    ) -> list[DataFrame]:
        """Return aggregates for requests, view loads and sessions closed for the first time."""
        sessions = ledger.update_session_state(commit, new, source.users)
        request_counts = families.build_session_request_aggregates(
            sessions, "requests - old_requests"
        )
        if self._is_baseline:
            return [request_counts]
        newly_closed = sessions.filter("closed and not old_closed")
        if _REOPENED in self.state:
            newly_closed = newly_closed.join(
                _REOPENED.parts_of(self.state, newly_closed), SESSION, "left_anti"
            )
        commit.merge(
            _REOPENED, sessions.filter("old_closed and not closed").select(SESSION)
        )
        sheet_labels = get_sheet_labels(source.views, source.workbooks)
        return [
            request_counts,
            families.RESPONSE_TIME.tallies(
                label_bucket_counts(
                    build_weighted_bucket_counts(new, sessions), sheet_labels
                )
            ),
            families.SESSION_DURATION.tallies(
                build_duration_bucket_counts(newly_closed)
            ),
        ]
