import pytest

from tests.compare import assert_rows_equal
from tests.tables import NOW, repository, make_request
from viewmeter.operators.statements import (
    StatementError,
    StatementMetric,
    build_statement_specs,
)

BY_WORKER_SQL = "select worker as x, user_id as x from http_requests"


@pytest.fixture
def series(spark):
    readings = [(None, 1), ("", 2), ("a", 4), ("a", None), ("b", None)]
    rows = [
        make_request(NOW, worker=worker, user_id=value) for worker, value in readings
    ]
    tables = repository(spark, http_requests=rows)

    def evaluate_metric(kind, statement, *label_names):
        metric = StatementMetric("m", kind, statement, label_names)
        return metric.series(spark, tables).select("label_values", "value")

    return evaluate_metric


def test_series_rows_are_aggregated_according_to_metric_kind(series):
    assert_rows_equal(
        series("counter", BY_WORKER_SQL, "worker"), [([""], 3.0), (["a"], 4.0)]
    )
    assert_rows_equal(
        series("gauge", BY_WORKER_SQL, "worker"), [([""], 2.0), (["a"], 4.0)]
    )


def test_accepts_arbitrary_query_text(spark, series):
    statement = """with own as (select * from HTTP_Requests)
                   select '{x}', 7, count(*) from own join site_users u on u.id = user_id -- known
                   ;"""
    assert_rows_equal(
        series("gauge", statement, "text", "number"), [(["{x}", "7"], 2.0)]
    )
    assert not spark.catalog.listTables()


@pytest.mark.parametrize(
    "kind, statement, message",
    [
        ("gauge", BY_WORKER_SQL, "has 2 columns"),
        ("gauge", "select max(worker) from http_requests", "not numeric"),
        ("summary", "select 1", "kind must be"),
    ],
)
def test_rejects_invalid_result_schema_or_metric_kind(series, kind, statement, message):
    with pytest.raises(StatementError, match=message):
        series(kind, statement)


@pytest.mark.parametrize(
    "ending", ["; -- it's a note", " /* ; */ ;;\n/* end */", " -- ;"]
)
def test_accepts_trailing_semicolons_and_comments(series, ending):
    assert_rows_equal(
        series("gauge", f"select '; --', 1{ending}", "text"), [(["; --"], 1.0)]
    )


@pytest.mark.parametrize(
    "statement", ["create temporary view sneaky as select 1", "select 1; select 2", ""]
)
def test_statement_must_be_single_query(spark, series, statement):
    with pytest.raises(StatementError, match="not a single query"):
        series("gauge", statement)
    assert not spark.catalog.listTables()


def test_rejects_duplicate_metric_names(spark):
    with pytest.raises(StatementError, match="different names"):
        build_statement_specs(spark, [StatementMetric("m", "gauge", "select 1")] * 2)
