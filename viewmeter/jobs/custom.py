"""Publish custom metrics from polled rows or SQL statements."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewmeter.jobs.snapshot import SAMPLES, TEXT
from viewmeter.operators import custom
from viewmeter.operators.exposition import build_export_lines
from viewmeter.operators.families import RESERVED_METRIC_NAMES
from viewmeter.operators.ordering import apply_offset
from viewmeter.operators.statements import (
    StatementError,
    StatementMetric,
    build_statement_specs,
)
from viewmeter.session import run_concurrently
from viewmeter.sources.repository import Repository
from viewmeter.sources.scratch import temporary_tables
from viewmeter.sources.store import Commit, Store

ACCEPTED = "accepted"
QUARANTINE = "quarantine"
HELD_SAMPLES = "statement_samples"

_SAMPLE_KEY = [*custom.SERIES, "suffix", "bucket"]
# Up to this many rows, take the top N per task and merge; above it, a global sort is worthwhile.
_FEW_ROWS = 20_000


def validate_and_route_rows(
    poll_rows: DataFrame, specs: DataFrame, store: Store
) -> DataFrame:
    """Write each polled row to either the accepted or the quarantine table; return their union."""
    validated = custom.validate_poll_rows(poll_rows, specs)
    valid_rows = custom.fill_null_labels(validated.filter("status = 'ok'"))
    with store.commit() as commit:
        accepted, quarantined = run_concurrently(
            store.spark,
            lambda: commit.replace(ACCEPTED, valid_rows),
            lambda: commit.replace(QUARANTINE, validated.filter("status != 'ok'")),
        )
    return accepted.unionByName(quarantined)


def _write_rendered_samples(
    commit: Commit,
    table: str,
    samples: DataFrame,
    sanitized_specs: DataFrame,
    prefix: str,
) -> tuple[DataFrame, DataFrame]:
    """Write samples with their exposition lines; return them and the full, ordered text export."""
    written = commit.replace(
        table, custom.with_exposition_lines(samples, sanitized_specs, prefix)
    )
    return written, build_export_lines(
        written, ["label_values"], F.col("line"), sanitized_specs, prefix
    )


def _publish(
    commit: Commit, samples: DataFrame, specs: DataFrame, prefix: str
) -> DataFrame:
    written, lines = _write_rendered_samples(
        commit, SAMPLES, samples, custom.sanitize_specs(specs), prefix
    )
    commit.replace_text(TEXT, lines)
    return written


def export_polled(
    poll_rows: DataFrame, specs: DataFrame, store: Store, prefix: str = ""
) -> DataFrame:
    """Publish polled metrics as a table and as text, and quarantine invalid rows.

    Returns the samples with the ``line`` written for each.
    """
    invalid_rows = custom.validate_poll_rows(poll_rows, specs).filter("status != 'ok'")
    with store.commit() as commit:
        samples, _ = run_concurrently(
            store.spark,
            lambda: _publish(
                commit, custom.build_polled_samples(poll_rows, specs), specs, prefix
            ),
            lambda: commit.replace(QUARANTINE, invalid_rows),
        )
    return samples


def export_statements(
    repository: Repository,
    metrics: Sequence[StatementMetric],
    store: Store,
    prefix: str = "",
) -> DataFrame:
    """Run each metric's statement, publish the samples as a table and as text, and return them."""
    specs = build_statement_specs(store.spark, metrics)
    samples = (metric.samples(store.spark, repository) for metric in metrics)
    with store.commit() as commit:
        return _publish(commit, reduce(DataFrame.unionByName, samples), specs, prefix)


def _get_new_observations(
    commit: Commit, metric: StatementMetric, df: DataFrame
) -> DataFrame:
    """Build histogram samples from rows past the previous row count (none on the first poll)."""
    order_cols = df.columns[: len(metric.row_order)]
    row_count = df.count()
    offset_key = f"rows of {metric.name}"
    offset, commit.marks[offset_key] = (
        commit.store.marks.get(offset_key, row_count),
        row_count,
    )
    if row_count - offset <= _FEW_ROWS:
        new_rows = df.orderBy(*map(F.desc, order_cols)).limit(
            max(row_count - offset, 0)
        )
    else:
        new_rows = apply_offset(df, order_cols, offset)
    histograms = custom.build_histograms(
        new_rows.filter("reading is not null"), metric.spec(df.sparkSession)
    )
    return custom.build_histogram_samples(histograms)


def _merge_with_stored_samples(store: Store, readings: DataFrame) -> DataFrame:
    """Merge new readings by ``rule``; return each sample's ``value`` and latest ``reading``."""
    empty_samples = readings.selectExpr("*", "reading as value").filter("false")
    stored_samples = (
        store.read(HELD_SAMPLES) if HELD_SAMPLES in store else empty_samples
    )
    value = """case when rule = 'gauge' or held is null then reading
                    when reading is null then held
                    when rule = 'counter' and reading >= previous then held + (reading - previous)
                    else held + reading end as value"""
    return readings.join(
        stored_samples.selectExpr(*_SAMPLE_KEY, "value as held", "reading as previous"),
        _SAMPLE_KEY,
        "full",
    ).selectExpr(*_SAMPLE_KEY, value, "coalesce(reading, previous) as reading")


def poll_statements(
    commit: Commit,
    source: Repository,
    metrics: Sequence[StatementMetric],
    prefix: str = "",
) -> DataFrame:
    """Run the statements for one poll, update ``HELD_SAMPLES``, and return the exposition lines.

    A gauge is set to its new reading. A counter adds the increase in its reading, or the full
    reading after a reset. A histogram observes the rows past its offset. Series missing from the
    poll keep their previous values.
    """
    spark = commit.store.spark
    sanitized_specs = custom.sanitize_specs(
        build_statement_specs(spark, metrics), taken=RESERVED_METRIC_NAMES
    )
    with temporary_tables() as materialize:

        def poll_metric(metric: StatementMetric) -> DataFrame:
            if metric.kind != "histogram":
                samples = metric.samples(spark, source)
            elif metric.row_order:
                # Materialize so a live source cannot change between counting and selecting rows.
                samples = _get_new_observations(
                    commit, metric, materialize(metric.rows(spark, source))
                )
            else:
                raise StatementError(
                    f"{metric.name}: a polled histogram needs a row_order"
                )
            return samples.selectExpr(
                *_SAMPLE_KEY, f"'{metric.kind}' as rule", "value as reading"
            )

        readings = run_concurrently(
            spark, *(partial(poll_metric, metric) for metric in metrics)
        )
        samples = _merge_with_stored_samples(
            commit.store, reduce(DataFrame.unionByName, readings)
        )
        return _write_rendered_samples(
            commit, HELD_SAMPLES, samples, sanitized_specs, prefix
        )[1]
