"""Reports on server response times."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmeter.functions.buckets import RESPONSE_BUCKETS
from viewmeter.functions.clock import subtract_interval
from viewmeter.functions.labels import LABELS
from viewmeter.jobs import increments
from viewmeter.operators import capacity, histograms, loads
from viewmeter.operators.content import get_sheet_labels
from viewmeter.operators.sessions import shared_sessions
from viewmeter.operators.updates import compute_update_impact
from viewmeter.sources.recency import latest
from viewmeter.sources.repository import Repository
from viewmeter.sources.scratch import open_output_store

PERCENTS = (50, 90, 99)


def _sheets(tables: Repository) -> DataFrame:
    return get_sheet_labels(tables.views, tables.workbooks)


def _observed(spark: SparkSession, folder: str) -> DataFrame:
    """Return labelled bucket counts, counting each load once per user of its session."""
    tables = Repository.from_folder(spark, folder)
    sessions = shared_sessions(tables.requests, tables.users)
    return loads.label_bucket_counts(
        loads.build_weighted_bucket_counts(tables.requests, sessions), _sheets(tables)
    )


def response_time_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Build the load time histogram per view, as published by the exporter."""
    view_histograms = histograms.build_cumulative_histograms(
        _observed(spark, folder), LABELS, RESPONSE_BUCKETS
    )
    return histograms.explode_buckets(view_histograms, LABELS, RESPONSE_BUCKETS)


def response_time_per_request(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the load time histogram and mean per view, without weighting by session users."""
    tables = Repository.from_folder(spark, folder)
    bucket_counts = loads.label_bucket_counts(
        loads.build_request_bucket_counts(tables.requests), _sheets(tables)
    )
    return histograms.build_cumulative_histograms(
        bucket_counts, LABELS, RESPONSE_BUCKETS
    ).selectExpr(
        *LABELS,
        "bucket_counts",
        "total_count as loads",
        "sum_seconds",
        "sum_seconds / total_count as mean_seconds",
    )


def response_histogram_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up load time histograms to the workbook, project and server levels."""
    labels = ("project", "workbook")
    rollup = histograms.rollup_histograms(
        _observed(spark, folder), labels, RESPONSE_BUCKETS
    )
    return histograms.explode_buckets(
        rollup, ["level", *labels], RESPONSE_BUCKETS
    ).drop("total_count")


def response_bucket_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate load time percentiles per view from histogram buckets, as a dashboard would."""
    return histograms.build_cumulative_histograms(
        _observed(spark, folder), LABELS, RESPONSE_BUCKETS
    ).select(
        *LABELS,
        F.col("total_count").alias("observations"),
        *(
            histograms.bucket_quantile(p, RESPONSE_BUCKETS).alias(f"p{p}")
            for p in PERCENTS
        ),
    )


def response_exact_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact load time percentiles per view, including the tail beyond the last bucket."""
    tables = Repository.from_folder(spark, folder)
    return loads.compute_exact_percentiles(tables.requests, _sheets(tables), PERCENTS)


def response_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the individual observations in the response histogram, for drill-down."""
    tables = Repository.from_folder(spark, folder)
    return loads.Observations(tables.requests, tables.users, _sheets(tables)).rows()


def response_time_offset(
    spark: SparkSession,
    folder: str,
    age: timedelta = timedelta(days=1),
    output: str | None = None,
) -> DataFrame:
    """Return the observations after a row offset equal to the baseline count from ``age`` ago.

    A late-arriving request shifts all subsequent positions, so :func:`response_time_since` is
    safer for incremental reads.
    """
    tables = Repository.from_folder(spark, folder)
    observations = loads.Observations(tables.requests, tables.users, _sheets(tables))

    def compute_baseline_count() -> int:
        return sum(
            observations.per_day(
                subtract_interval(latest(tables.requests), age)
            ).values()
        )

    return observations.after(
        increments.baseline(open_output_store(spark, output), compute_baseline_count)
    )


def response_time_since(
    spark: SparkSession,
    folder: str,
    age: timedelta = timedelta(days=1),
    output: str | None = None,
) -> DataFrame:
    """Return response histogram increments for loads completed after the stored watermark.

    If ``output`` has no watermark, processing starts ``age`` before the latest completion.
    """
    tables = Repository.from_folder(spark, folder)
    store = open_output_store(spark, output)
    return increments.append_response_histograms(
        store, tables, first_span=age
    ).selectExpr(*LABELS, "bucket_counts", "total_count as observations", "sum_seconds")


def response_fanout_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how join fan-out from shared URLs and sessions inflates each view's histogram."""
    tables = Repository.from_folder(spark, folder)
    return loads.measure_fanout(tables.requests, tables.users, _sheets(tables))


def workbook_update_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each workbook's load times before and after its latest update, for its owner."""
    tables = Repository.from_folder(spark, folder)
    return compute_update_impact(tables.requests, tables.views, tables.workbooks)


def slow_response_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Find periods per worker when a slow-response alert would have been pending or firing."""
    return capacity.find_slow_episodes(Repository.from_folder(spark, folder).requests)


def worker_load(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate request counts, unfinished requests and busy time per worker and hour."""
    return capacity.aggregate_hourly_worker_load(
        Repository.from_folder(spark, folder).requests
    )
