"""Hit count reports for the server and its views."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from viewmeter.functions.clock import subtract_interval
from viewmeter.functions.labels import LABELS
from viewmeter.jobs.increments import record_count_deltas
from viewmeter.operators import hits
from viewmeter.operators.counters import compare_counts
from viewmeter.sources.recency import filter_created_since, latest, stored_between
from viewmeter.sources.repository import Repository
from viewmeter.sources.scratch import open_output_store


def server_hits_total(spark: SparkSession, folder: str) -> DataFrame:
    """Count all hits on the server."""
    return Repository.from_folder(spark, folder).events.selectExpr("count(*) as hits")


def view_hits_total(spark: SparkSession, folder: str) -> DataFrame:
    """Count hits per project, workbook and view."""
    tables = Repository.from_folder(spark, folder)
    return hits.aggregate_activity(tables.events, tables.names()).drop("last_hit_at")


def view_hits_delta(
    spark: SparkSession,
    folder: str,
    age: timedelta = timedelta(days=1),
    output: str | None = None,
) -> DataFrame:
    """Return the increase in each view's hit counter since the last stored snapshot.

    If ``output`` has no snapshot, it is initialized with one as of ``age`` ago. New events are
    identified by ``stored_at``, so late-arriving events count regardless of their event time.
    """
    tables = Repository.from_folder(spark, folder)
    store = open_output_store(spark, output)

    def record_hit_deltas(events: DataFrame) -> DataFrame:
        return record_count_deltas(
            store, hits.aggregate_activity(events, tables.names()), LABELS, "hits"
        )

    if not store.version:
        record_hit_deltas(
            stored_between(
                tables.events, None, subtract_interval(latest(tables.events), age)
            )
        )
    return record_hit_deltas(tables.events).select(
        *LABELS, "previous_hits", "hits", "delta"
    )


def view_hits_after_purge(
    spark: SparkSession,
    folder: str,
    retention: timedelta = timedelta(days=30),
    last_poll_age: timedelta = timedelta(days=7),
) -> DataFrame:
    """Simulate how purging events older than ``retention`` affects the hit counters.

    Polled counts may decrease or disappear, but the cumulative totals remain monotonic.
    """
    tables = Repository.from_folder(spark, folder)
    events = tables.events
    names = tables.names()
    as_of = latest(tables.events)
    previous_events = stored_between(
        events, None, subtract_interval(as_of, last_poll_age)
    )
    retained_events = filter_created_since(events, subtract_interval(as_of, retention))
    return compare_counts(
        hits.aggregate_activity(previous_events, names),
        hits.aggregate_activity(retained_events, names),
        LABELS,
        "hits",
    )


def view_hits_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill each view's daily hit counter history for the period before polling began."""
    tables = Repository.from_folder(spark, folder)
    return hits.build_hit_history(tables.events, tables.names())


def usage_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up hits and distinct users from view to server level. User counts are not additive."""
    tables = Repository.from_folder(spark, folder)
    return hits.aggregate_usage_by_level(tables.events, tables.names())


def top_views_per_project(
    spark: SparkSession, folder: str, places: int = 5
) -> DataFrame:
    """Return each project's top views by hits, with distinct users and share of project hits."""
    tables = Repository.from_folder(spark, folder)
    return hits.get_top_views(tables.events, tables.names(), places)


def label_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find label sets that collide when series are keyed by a slash-separated path."""
    tables = Repository.from_folder(spark, folder)
    return hits.find_path_collisions(tables.events, tables.names())
