"""Reports covering all seven metric families. "Now" is the latest event's ``stored_at``."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmeter.functions.clock import timestamp_literal
from viewmeter.jobs import snapshot
from viewmeter.jobs.exporter import Exporter, RunLog
from viewmeter.operators.exposition import parse_lines
from viewmeter.operators.families import FAMILIES
from viewmeter.settings import DEFAULT_PREFIX
from viewmeter.sources.recency import latest
from viewmeter.sources.repository import Repository
from viewmeter.sources.scratch import open_output_store

# Poll times in hours before now, with one sequence per exporter run.
Schedule = Sequence[Sequence[int]]

# Fallback for "now" when there are no events. It predates any row that could have been stored.
_NEVER = datetime(1970, 1, 1)


def _resolve_poll_times(tables: Repository, schedule: Schedule) -> list[list[datetime]]:
    now = latest(tables.events) or _NEVER
    return [
        [now - timedelta(hours=hours) for hours in run_offsets]
        for run_offsets in schedule
    ]


def metrics_poll_run(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Run one full poll, store it as the snapshot for ``as_of`` and read it back."""
    tables = Repository.from_folder(spark, folder)
    return snapshot.take_snapshot(tables, open_output_store(spark, output), as_of)


def metrics_text_export(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    prefix: str = DEFAULT_PREFIX,
) -> DataFrame:
    """Run one full poll, export it in the text exposition format and parse it back."""
    store = open_output_store(spark, output)
    samples = snapshot.poll_samples(Repository.from_folder(spark, folder))
    snapshot.export_text(samples, store, prefix)
    histogram_names = [prefix + family.name for family in FAMILIES if family.buckets]
    return parse_lines(snapshot.read_text(store), histogram_names)


def metrics_poll_loop(
    spark: SparkSession,
    folder: str,
    schedule: Schedule = ((7 * 24, 24), (0,)),
    output: str | None = None,
) -> DataFrame:
    """Return the exporter's samples after it has polled, stopped and resumed from saved state."""
    tables = Repository.from_folder(spark, folder)
    root = open_output_store(spark, output).root
    for poll_times in _resolve_poll_times(tables, schedule):
        exporter = Exporter(lambda: tables, open_output_store(spark, root))
        exporter.run(interval_seconds=0, times=poll_times)
    return exporter.samples().withColumn(
        "as_of", F.nullif("as_of", timestamp_literal(_NEVER))
    )


def metrics_cold_restart(
    spark: SparkSession, folder: str, schedule: Schedule = ((72, 48), (24, 0))
) -> DataFrame:
    """Return totals and increments per family and poll when every run starts without state.

    Counters recover fully, but earlier histogram observations and stale gauge series are lost.
    """
    tables = Repository.from_folder(spark, folder)
    run_log = RunLog(open_output_store(spark))
    for poll_times in _resolve_poll_times(tables, schedule):
        Exporter(lambda: tables, open_output_store(spark), run_log).run(
            interval_seconds=0, times=poll_times
        )
    return run_log.read().drop("polled_at")
