"""Retrying tasks that fail partway through must not change results."""

import pytest
from pyspark import TaskContext

from tests.compare import assert_matches_sql
from viewmeter import Repository
from viewmeter.jobs.snapshot import take_snapshot
from viewmeter.operators.navigation import transitions
from viewmeter.plans.exporter_sql import METRICS_POLL_RUN
from viewmeter.plans.sessions_sql import VIEW_TRANSITIONS

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def unreliable(spark, awkward, tmp_path):
    """Yield the edge-case tables, with each request scan task failing partway on its first attempt."""
    failure_marker = tmp_path / "a task died"

    def fail_first_attempt(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch.slice(0, 50)
                failure_marker.touch()
                raise OSError("the executor is gone")
            yield batch

    tables = Repository.from_folder(spark, awkward)
    requests_df = tables.requests.mapInArrow(fail_first_attempt, tables.requests.schema)
    yield Repository(
        lambda name: requests_df if name == "http_requests" else tables[name]
    )
    assert failure_marker.exists()


def test_poll_is_correct_after_task_retries(unreliable, awkward, store):
    assert_matches_sql(take_snapshot(unreliable, store), awkward, METRICS_POLL_RUN)


def test_hot_session_ordering_is_correct_after_task_retries(unreliable, awkward):
    assert_matches_sql(transitions(unreliable.requests), awkward, VIEW_TRANSITIONS)
