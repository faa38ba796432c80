"""Reports on custom (site-defined) metrics."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmeter.functions.buckets import RESPONSE_BUCKETS
from viewmeter.functions.clock import period_starts
from viewmeter.jobs import history
from viewmeter.jobs.custom import (
    HELD_SAMPLES,
    export_polled,
    export_statements,
    validate_and_route_rows,
)
from viewmeter.jobs.exporter import StatementExporter
from viewmeter.jobs.increments import upsert_gauges
from viewmeter.operators import counters, custom
from viewmeter.operators.custom import SERIES
from viewmeter.operators.statements import StatementMetric, build_statement_specs
from viewmeter.sources.landing import build_range_predicates
from viewmeter.sources.recency import filter_created_since, latest, stored_between
from viewmeter.sources.repository import Repository, read_table
from viewmeter.sources.scratch import open_output_store

REQUEST_METRICS = (
    StatementMetric(
        "requests_total",
        "counter",
        "select worker, action, count(*) from http_requests group by worker, action",
        label_names=("worker", "action"),
        help_text="Requests per worker and action.",
    ),
    StatementMetric(
        "slowest_seconds",
        "gauge",
        """select currentsheet, cast(max(completed_at - created_at) as decimal(20, 6))
           from http_requests group by currentsheet""",
        label_names=("sheet",),
        help_text="Longest request for each sheet.",
    ),
    StatementMetric(
        "unfinished_requests",
        "gauge",
        "select count(*) from http_requests where completed_at is null",
        help_text="Requests that have not completed.",
    ),
)
REQUEST_TIMES = StatementMetric(
    "request_seconds",
    "histogram",
    "select worker, cast(completed_at - created_at as decimal(20, 6)) from http_requests",
    label_names=("worker",),
    help_text="Duration of all requests per worker.",
    bucket_bounds=(0.1, 0.5, 1, 5, 30),
)
NEW_REQUEST_TIMES = StatementMetric(
    "request_seconds",
    "histogram",
    """select created_at, id, worker, cast(completed_at - created_at as decimal(20, 6))
       from http_requests""",
    label_names=("worker",),
    help_text="Duration of the requests since the first poll, per worker.",
    bucket_bounds=tuple(map(float, RESPONSE_BUCKETS.bounds)),
    row_order=("created_at", "id"),
)


def _read_poll_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "poll_rows"), read_table(
        spark, folder, "metric_specs"
    )


def statement_to_metric(
    spark: SparkSession,
    folder: str,
    metrics: Sequence[StatementMetric] = REQUEST_METRICS,
) -> DataFrame:
    """Evaluate SQL-defined counters and gauges and return one row per series."""
    repository = Repository.from_folder(spark, folder)
    return reduce(
        DataFrame.unionByName, (metric.series(spark, repository) for metric in metrics)
    )


def statement_row_counts(
    spark: SparkSession,
    folder: str,
    metrics: Sequence[StatementMetric] = (*REQUEST_METRICS, REQUEST_TIMES),
) -> DataFrame:
    """Count rows, readings and series per statement to check a new metric's cardinality."""
    repository = Repository.from_folder(spark, folder)
    return reduce(
        DataFrame.unionByName, (metric.size(spark, repository) for metric in metrics)
    )


def statement_metrics_export(
    spark: SparkSession,
    folder: str,
    metrics: Sequence[StatementMetric] = (*REQUEST_METRICS, REQUEST_TIMES),
    output: str | None = None,
) -> DataFrame:
    """Export SQL-defined counters, gauges and histograms as text and return their samples."""
    repository = Repository.from_folder(spark, folder)
    samples = export_statements(repository, metrics, open_output_store(spark, output))
    return samples.select(*SERIES, "suffix", "bucket", "value")


def statement_poll_loop(
    spark: SparkSession,
    folder: str,
    metrics: Sequence[StatementMetric] = (*REQUEST_METRICS, NEW_REQUEST_TIMES),
    hours_ago: Sequence[int] = (72, 48, 24, 0),
    retention: timedelta = timedelta(days=30),
    purged_from_poll: int = 3,
) -> DataFrame:
    """Snapshot SQL-defined metrics after each poll, simulating restarts and a retention purge."""
    requests = read_table(spark, folder, "http_requests")
    root = open_output_store(spark).root
    as_of = latest(requests) or datetime(1970, 1, 1)
    snapshots = []
    for poll, hours in enumerate(hours_ago, 1):
        polled_at = as_of - timedelta(hours=hours)
        store = open_output_store(spark, root)
        visible_requests = stored_between(requests, None, polled_at)
        if poll >= purged_from_poll:
            visible_requests = filter_created_since(visible_requests, as_of - retention)
        source = Repository.from_folder(spark, folder).replacing(
            "http_requests", visible_requests
        )
        StatementExporter(lambda source=source: source, store, metrics).poll(polled_at)
        snapshots.append(store.read(HELD_SAMPLES).withColumn("poll", F.lit(poll)))
    bucket_counts_expr = (
        "sort_array(collect_list(if(bucket > 0, (bucket, bigint(value) as n), null))).n"
    )
    return (
        reduce(DataFrame.unionByName, snapshots)
        .join(build_statement_specs(spark, metrics), "metric")
        .groupBy("poll", "metric", "kind", "label_values")
        .agg(
            F.expr("max(if(suffix in ('', '_sum'), value, null)) as value"),
            F.expr(f"{bucket_counts_expr} as bucket_counts"),
        )
    )


def poll_rows_validation(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return each polled row's validation status, reporting invalid rows without failing the poll."""
    rows = validate_and_route_rows(
        *_read_poll_tables(spark, folder), open_output_store(spark, output)
    )
    return rows.select("row_id", "polled_at", "metric", "status", "deliveries")


def gauge_upsert(
    spark: SparkSession, folder: str, batches: int = 3, output: str | None = None
) -> DataFrame:
    """Upsert polled gauges in ``batches`` steps and return the latest value of every series."""
    (rows, specs), store = _read_poll_tables(spark, folder), open_output_store(
        spark, output
    )
    for batch_predicate in build_range_predicates(rows, F.col("row_id"), batches):
        gauges = upsert_gauges(store, rows.filter(batch_predicate), specs)
    return gauges


def counter_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Convert cumulative counter readings to deltas per series, handling counter resets."""
    return counters.get_counter_changes(
        custom.get_counter_readings(*_read_poll_tables(spark, folder)), SERIES
    )


def counter_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each counter's increase and rate per 15-minute window, handling counter resets."""
    readings = custom.get_counter_readings(*_read_poll_tables(spark, folder))
    rates = counters.compute_counter_rates(readings, SERIES, seconds=15 * 60)
    return rates.withColumnRenamed("slot_start", "quarter_start")


def metric_history_compaction(
    spark: SparkSession,
    folder: str,
    cutoff: datetime | None = None,
    output: str | None = None,
) -> DataFrame:
    """Store and return gauge and counter history, downsampling older polls to hourly aggregates.

    By default, the latest poll's clock hour and the previous hour stay at full resolution.
    """
    (rows, specs), store = _read_poll_tables(spark, folder), open_output_store(
        spark, output
    )
    history.record_history(store, rows, specs)
    if cutoff is None and (last_polled_at := latest(rows, "polled_at")):
        cutoff = period_starts(last_polled_at)["hour"] - timedelta(hours=1)
    if cutoff is not None:
        history.compact_history(store, cutoff)
    return history.read_history(store)


def histogram_observe(spark: SparkSession, folder: str) -> DataFrame:
    """Build a cumulative histogram per series using the bucket bounds from its metric spec."""
    return custom.build_polled_histograms(*_read_poll_tables(spark, folder))


def custom_metrics_export(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export the final samples of all custom metrics as text and return them."""
    samples = export_polled(
        *_read_poll_tables(spark, folder), open_output_store(spark, output)
    )
    return samples.select(*SERIES, "suffix", "bucket", "value", "line")
