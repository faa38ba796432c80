"""Incremental reads of the rows a job has not yet processed.

A high-water mark on ``stored_at`` alone would miss a row that ties with the last one processed, or
whose transaction commits after that of a later row. Each read therefore includes a lookback window
before the high-water mark and deduplicates by id against the rows already processed in that window.
"""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from viewmeter.sources.recency import latest, stored_between
from viewmeter.sources.repository import Repository
from viewmeter.sources.store import Commit, Store

DEFAULT_OVERLAP = timedelta(minutes=1)
_DEDUP_KEY = ["id", "stored_at"]


@dataclass(frozen=True)
class IncrementalReader:
    """Track a job's progress through one table. Rows may arrive up to ``overlap`` out of order."""

    store: Store
    table: str
    overlap: timedelta = DEFAULT_OVERLAP

    @property
    def _taken(self) -> str:
        return f"{self.table}_taken"

    @property
    def started(self) -> bool:
        return self._taken in self.store

    def settled_by(self, max_stored_at: datetime) -> datetime:
        """Return the cutoff up to which all rows have arrived, given the latest ``stored_at``."""
        return max_stored_at - self.overlap - timedelta.resolution

    def unseen(self, source: Repository, until: datetime | None) -> DataFrame:
        """Return unprocessed rows stored up to ``until``, or all of them if it is ``None``."""
        if not self.started:
            return stored_between(
                source[self.table], self.store.marks.get(self.table), until
            )
        recent_rows = source.stored_after(
            self.table, self.store.marks[f"{self.table}_settled"]
        )
        new_rows = recent_rows.join(
            self.store.read(self._taken), _DEDUP_KEY, "left_anti"
        )
        return stored_between(new_rows.select(recent_rows.columns), None, until)

    def record(self, commit: Commit, batch: DataFrame) -> bool:
        """Record a materialized batch as processed and return whether it has any rows.

        The high-water mark advances only to the batch's latest ``stored_at``, so no rows from a
        lagging source are skipped.
        """
        if (max_stored_at := latest(batch)) is None:
            return False
        high_water_mark = commit.advance(self.table, max_stored_at)
        cutoff = commit.advance(
            f"{self.table}_settled", self.settled_by(high_water_mark)
        )
        recent_keys = stored_between(batch, cutoff, None).select(_DEDUP_KEY)
        if self.started:
            recent_keys = recent_keys.union(
                stored_between(self.store.read(self._taken), cutoff, None)
            )
        commit.replace(self._taken, recent_keys)
        return True
