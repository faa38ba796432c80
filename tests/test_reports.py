"""Every report that can be expressed in SQL must match its reference query exactly."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_matches_sql, sql
from viewmeter.plans.catalog import REPORTS


def _find_statement(report_name: str) -> str | None:
    module_name = f"{REPORTS[report_name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), report_name.upper(), None)


STATEMENTS = {
    name: statement for name in REPORTS if (statement := _find_statement(name))
}
CASES = [
    *((tables, name) for tables in ("sample", "awkward") for name in STATEMENTS),
    *(("empty", name) for name in REPORTS),
]


@pytest.fixture(scope="module")
def outcomes(request, spark, spark_as_if_large, data_dir, awkward, empty):
    """Run the selected cases concurrently, since one small report leaves most cores idle."""
    source_dirs = {
        "sample": str(data_dir / "sf0.001"),
        "awkward": awkward,
        "empty": empty,
    }

    def check_report(tables: str, name: str) -> None:
        result_df = REPORTS[name](
            spark_as_if_large if tables == "awkward" else spark, source_dirs[tables]
        )
        if tables == "awkward":
            assert sql(
                awkward, STATEMENTS[name]
            ).fetchall(), "the tables should give it work"
        if name in STATEMENTS:
            assert_matches_sql(result_df, source_dirs[tables], STATEMENTS[name])
        else:
            assert all(row.value == 0 for row in result_df.collect())

    module_items = (
        item for item in request.session.items if item.module is request.module
    )
    selected_cases = [item.callspec.params for item in module_items]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["tables"], case["name"]): pool.submit(check_report, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables, name", CASES)
def test_report(outcomes, tables, name):
    outcomes[tables, name].result()
