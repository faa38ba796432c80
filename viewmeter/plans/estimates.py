"""Approximate reports that use fixed-size sketches with a small, bounded error."""

from pyspark.sql import DataFrame, SparkSession

from viewmeter.operators import sketches
from viewmeter.operators.content import SHEET, get_sheet_labels
from viewmeter.plans.responses import PERCENTS
from viewmeter.sources.recency import latest
from viewmeter.sources.repository import Repository
from viewmeter.sources.scratch import open_output_store


def approx_view_users(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct users per view and period without retaining every user id."""
    tables = Repository.from_folder(spark, folder)
    return sketches.estimate_period_users(
        tables.events, tables.names(), latest(tables.events)
    )


def approx_users_rollup(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Estimate daily, weekly and monthly users per project from stored hourly sketches."""
    tables = Repository.from_folder(spark, folder)
    hourly_sketches = sketches.build_hourly_user_sketches(
        tables.events, tables.names("project")
    )
    with open_output_store(spark, output).commit() as commit:
        stored_sketches = commit.replace("hourly_users", hourly_sketches)
    return sketches.combine_user_sketches(stored_sketches, ["project"])


def approx_response_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate load time percentiles per project, more precisely than the fixed buckets allow."""
    tables = Repository.from_folder(spark, folder)
    sheet_labels = get_sheet_labels(tables.views, tables.workbooks)
    return sketches.estimate_percentiles(
        tables.requests, sheet_labels, ["project"], PERCENTS
    )


def approx_busiest_sheets(
    spark: SparkSession, folder: str, share: float = 0.002
) -> DataFrame:
    """Find sheets with at least ``share`` of all requests, as candidates for their own series."""
    requests = Repository.from_folder(spark, folder).requests
    frequent_sheets = sketches.find_frequent_values(requests, SHEET, share)
    return frequent_sheets.withColumnRenamed("estimate", "approx_requests")
