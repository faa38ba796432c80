"""Reports on site content, accounts, and repository data quality and incremental loads."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from viewmeter.functions.clock import subtract_interval
from viewmeter.jobs.copies import daily_inventory, load_increment
from viewmeter.operators import content
from viewmeter.operators.quality import count_violations
from viewmeter.sources.recency import latest
from viewmeter.sources.repository import Repository
from viewmeter.sources.scratch import open_output_store


def view_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the content catalog: each view with its workbook, owner and project."""
    repository = Repository.from_folder(spark, folder)
    return content.build_view_catalog(repository.views, repository.workbooks)


def request_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Denormalize requests for analysis, adding session users and bounds, view and workbook."""
    repository = Repository.from_folder(spark, folder)
    return content.enrich_requests(
        repository.requests, repository.users, repository.views, repository.workbooks
    )


def unused_workbooks(
    spark: SparkSession, folder: str, unused_for: timedelta = timedelta(days=30)
) -> DataFrame:
    """List workbooks with no recent requests as archiving candidates, with owner and size."""
    repository = Repository.from_folder(spark, folder)
    cutoff = subtract_interval(latest(repository.requests), unused_for)
    return content.find_unused_workbooks(
        repository.requests, repository.views, repository.workbooks, cutoff
    )


def license_usage(
    spark: SparkSession, folder: str, idle_after: timedelta = timedelta(days=30)
) -> DataFrame:
    """Count active, idle and never-seen accounts per license role and domain."""
    repository = Repository.from_folder(spark, folder)
    cutoff = subtract_interval(latest(repository.requests), idle_after)
    return content.summarize_account_activity(
        repository.requests, repository.users, cutoff
    )


def repository_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count data quality violations that cause empty labels, lost observations or inflated metrics."""
    return count_violations(Repository.from_folder(spark, folder))


def repository_incremental_load(
    spark: SparkSession,
    folder: str,
    days_ago: Sequence[int] = (7, 1, 1),
    output: str | None = None,
) -> DataFrame:
    """Incrementally load events and requests into daily partitions and summarize each partition.

    Runs one load per cutoff in ``days_ago``, then a final load for the remaining rows. Each load
    resumes from the stored high-water marks, so rerunning one (e.g. after a restart) is idempotent.
    """
    repository = Repository.from_folder(spark, folder)
    root = open_output_store(spark, output).root
    as_of = latest(repository.events)
    for cutoff in [
        *(subtract_interval(as_of, timedelta(days=days)) for days in days_ago),
        None,
    ]:
        load_increment(repository, open_output_store(spark, root), cutoff)
    return daily_inventory(open_output_store(spark, root))
