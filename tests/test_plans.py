"""Check query plans for scan counts, column pruning, predicate pushdown and forbidden operators."""

import re

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tests.probes import ScanCounter, sum_plan_metric
from viewmeter import Repository
from viewmeter.jobs.snapshot import poll_samples
from viewmeter.operators.quality import count_duplicates
from viewmeter.plans.catalog import REPORTS


@pytest.fixture
def plan(spark, awkward, settings):
    """Provide a function that runs a report or DataFrame and returns its final physical plan."""
    settings({"spark.sql.maxMetadataStringLength": "2000"})

    def get_executed_plan(report) -> str:
        result_df = (
            REPORTS[report](spark, awkward) if isinstance(report, str) else report
        )
        result_df.collect()
        plan_text = (
            result_df._jdf.queryExecution().executedPlan().executedPlan().toString()
        )
        assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan_text)
        return plan_text

    return get_executed_plan


def scans(plan_text: str, table_name: str) -> list[set[str]]:
    """Return the columns read by each scan of a table."""
    schemas = re.findall(
        rf"FileScan .*/{table_name}\.parquet.*ReadSchema: struct<(.*)>", plan_text
    )
    return [set(re.findall(r"(\w+):", schema)) for schema in schemas]


def test_poll_scans_events_twice_and_pushes_down_request_filter(spark, awkward, plan):
    plan_text = plan(poll_samples(Repository.from_folder(spark, awkward)))
    id_columns = {"hist_project_id", "hist_workbook_id", "hist_view_id"}
    recent_event_columns = id_columns | {"hist_actor_user_id", "created_at"}
    assert sorted(scans(plan_text, "historical_events")) == [
        id_columns,
        recent_event_columns,
    ]
    assert len(scans(plan_text, "http_requests")) == 1
    assert "In(action, [bootstrapSession,show])" in plan_text


def test_all_periods_share_one_scan(plan):
    plan_text = plan("view_users_by_period")
    assert len(scans(plan_text, "historical_events")) == 1 and "Expand" not in plan_text


def test_response_histogram_prunes_wide_columns(plan):
    plan_text = plan("response_time_histogram")
    required_columns = {
        "action",
        "created_at",
        "completed_at",
        "vizql_session",
        "user_id",
        "currentsheet",
    }
    assert set().union(*scans(plan_text, "http_requests")) == required_columns
    assert scans(plan_text, "site_users") == [{"id"}]


def test_counter_delta_branches_share_one_scan(plan):
    assert len(scans(plan("counter_deltas"), "poll_rows")) == 1


@pytest.mark.parametrize(
    "report", ["concurrent_sessions", "response_exact_percentiles"]
)
def test_ordered_reports_avoid_single_partition(plan, report):
    assert "SinglePartition" not in plan(report)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "report, most",
    [
        ("request_dataset", 2),
        ("response_observations", 2),
        ("response_time_offset", 5),
        ("response_time_since", 3),
        ("response_time_anomalies", 1),
        ("metrics_poll_run", 3),
    ],
)
def test_large_request_table_scans_are_bounded_across_jobs(
    spark, awkward, monkeypatch, report, most
):
    tables = Repository.from_folder(spark, awkward)
    scan_counter = ScanCounter(tables.requests)
    instrumented_tables = tables.replacing("http_requests", scan_counter.rows)
    monkeypatch.setattr(Repository, "from_folder", lambda *_: instrumented_tables)
    REPORTS[report](spark, awkward).collect()
    assert 1 <= scan_counter.scans <= most


@pytest.mark.usefixtures("as_if_large")
def test_hash_based_duplicate_count_is_exact_and_reduces_shuffle(spark, data_dir):
    requests_df = Repository.from_folder(spark, str(data_dir / "sf0.01")).requests
    distinct_df = requests_df.drop("id").distinct()
    expected = [
        (
            "t",
            "repeated",
            requests_df.count() - distinct_df.count(),
            requests_df.count(),
        )
    ]
    report_df = count_duplicates("t", requests_df)
    assert_rows_equal(report_df, expected)
    assert_rows_equal(
        count_duplicates("t", requests_df, lambda *columns: F.xxhash64(*columns) % 3),
        expected,
    )
    hashed_bytes, full_row_bytes = (
        sum_plan_metric(df, "Exchange", "dataSize") for df in (report_df, distinct_df)
    )
    assert hashed_bytes < full_row_bytes / 5
