"""Distinct-user reports. The latest event's ``stored_at`` is used as the current time."""

from collections.abc import Sequence
from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from viewmeter.functions.clock import subtract_interval
from viewmeter.functions.labels import LABELS
from viewmeter.jobs import increments
from viewmeter.operators import audience
from viewmeter.sources.recency import latest, stored_between
from viewmeter.sources.repository import Repository
from viewmeter.sources.scratch import open_output_store


def server_users_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct users on the server in the current month, week, day and hour."""
    events_df = Repository.from_folder(spark, folder).events
    return audience.count_current_users(events_df, {}, latest(events_df))


def view_users_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct users per view in the current month, week, day and hour."""
    tables = Repository.from_folder(spark, folder)
    users_df = audience.count_current_users(
        tables.events, tables.names(), latest(tables.events)
    )
    return users_df.drop("period_start")


def view_users_carry_forward(
    spark: SparkSession,
    folder: str,
    hours_ago: Sequence[int] = (24, 1, 0),
    output: str | None = None,
) -> DataFrame:
    """Return the users gauge as exposed to a scraper after several polls.

    A series missing from the last poll keeps its previous value and is marked ``stale``.
    """
    tables = Repository.from_folder(spark, folder)
    store = open_output_store(spark, output)
    as_of = latest(tables.events)
    for hours in hours_ago:
        polled_at = subtract_interval(as_of, timedelta(hours=hours))
        events_df = stored_between(tables.events, None, polled_at)
        users_df = audience.count_current_users(
            events_df, tables.names(), polled_at
        ).drop("period_start")
        gauge_df = increments.carry_gauge_forward(
            store, users_df, ["period", *LABELS], polled_at
        )
    return gauge_df


def last_seen_merge(
    spark: SparkSession,
    folder: str,
    days_ago: Sequence[int] = (7, 1, 0),
    output: str | None = None,
) -> DataFrame:
    """Incrementally upsert the last-seen time per user and view.

    This is the only state needed to compute the period gauges.
    """
    tables = Repository.from_folder(spark, folder)
    store = open_output_store(spark, output)
    as_of = latest(tables.events)
    cutoffs = [subtract_interval(as_of, timedelta(days=days)) for days in days_ago]
    for after, until in pairwise([None, *cutoffs]):
        with store.commit() as commit:
            batch_df = stored_between(tables.events, after, until)
            increments.merge_last_seen(commit, batch_df, tables.names(), until)
    return store.read(increments.LAST_SEEN)


def server_users_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the server's four user gauges as of the end of each past hour."""
    return audience.hourly_user_history(Repository.from_folder(spark, folder).events)


def view_users_backfill(
    spark: SparkSession,
    folder: str,
    since: date | None = None,
    output: str | None = None,
) -> DataFrame:
    """Backfill each view's end-of-day month, week and day user gauges, partitioned by day."""
    tables = Repository.from_folder(spark, folder)
    store = open_output_store(spark, output)
    return increments.backfill_user_history(store, tables.events, tables.names(), since)


def rolling_active_users(
    spark: SparkSession, folder: str, spans: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Count active users per project over rolling windows of ``spans`` days.

    Unlike the period gauges, these counts do not reset at period boundaries.
    """
    tables = Repository.from_folder(spark, folder)
    return audience.count_rolling_users(tables.events, tables.names("project"), spans)


def user_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly retention, grouping users into cohorts by the week of their first hit."""
    return audience.compute_weekly_retention(
        Repository.from_folder(spark, folder).events
    )
