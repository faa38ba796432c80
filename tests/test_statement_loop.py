"""Tests for SQL-defined metrics polled alongside the built-in metric families."""

from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException

from tests.tables import NOW, ago, repository, make_request
from tests.test_text import check_layout, read_exported_lines, parse
from viewmeter import Store
from viewmeter.jobs import custom
from viewmeter.jobs.exporter import Exporter, StatementExporter
from viewmeter.operators.statements import StatementError, StatementMetric

REQUEST_COUNTER = StatementMetric(
    "requests", "counter", "select count(*) from http_requests"
)
ID_HISTOGRAM = StatementMetric(
    "ids",
    "histogram",
    "select created_at, id as size from http_requests",
    bucket_bounds=(2.0,),
    row_order=("created_at",),
)


def read_exported_values(store) -> dict[str, float]:
    samples = map(parse, check_layout(read_exported_lines(store)))
    return {name: value for name, labels, value in samples if not labels}


def test_counter_is_monotonic_across_purge_restart_and_failure(spark, store):
    def poll(poll_time, ids, *metrics):
        tables = repository(
            spark, http_requests=[make_request(ago(days=1), id=n) for n in ids]
        )
        Exporter(lambda: tables, Store(spark, store.root), None, "", metrics).poll(
            poll_time
        )
        return read_exported_values(store)

    conflicting_metric = replace(
        REQUEST_COUNTER,
        name="server_sessions_total",
        kind="gauge",
        statement="select 9",
    )
    first_poll = poll(ago(minutes=2), [1, 2, 3], REQUEST_COUNTER, conflicting_metric)
    assert (
        first_poll["requests"] == first_poll["server_sessions_total"] == 3
        and 9 in first_poll.values()
    )
    assert poll(ago(minutes=1), [3], REQUEST_COUNTER)["requests"] == 4
    with pytest.raises(AnalysisException):
        poll(
            NOW,
            [3, 4],
            REQUEST_COUNTER,
            replace(REQUEST_COUNTER, name="broken", statement="select nothing"),
        )
    assert read_exported_values(store)["requests"] == 4
    assert (
        poll(NOW, [3, 4], REQUEST_COUNTER)["requests"]
        == poll(NOW, [3, 4, 5], REQUEST_COUNTER)["requests"]
        == 5
    )


@pytest.mark.parametrize("few_rows", [0, 10])
def test_histogram_observes_only_rows_after_offset(spark, store, monkeypatch, few_rows):
    monkeypatch.setattr(custom, "_FEW_ROWS", few_rows)
    sums = []
    for minute, ids in enumerate([[], [1, 2], [2], [8, 4, 2]]):
        tables = repository(
            spark, http_requests=[make_request(ago(days=9 - n), id=n) for n in ids]
        )
        StatementExporter(lambda tables=tables: tables, store, [ID_HISTOGRAM]).poll(
            ago(minutes=-minute)
        )
        sums.append(read_exported_values(store).get("ids_sum"))
    assert sums == [None, 3, 3, 15]


def test_polled_histogram_requires_valid_row_order(spark, store):
    for row_order, message in (
        ((), "needs a row_order"),
        (("absent",), "lacks absent"),
    ):
        exporter = StatementExporter(
            lambda: repository(spark),
            store,
            [replace(ID_HISTOGRAM, row_order=row_order)],
        )
        with pytest.raises(StatementError, match=message):
            exporter.poll(NOW)
