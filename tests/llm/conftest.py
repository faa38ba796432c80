import pytest
from pyspark.cloudpickle import cloudpickle


@pytest.fixture(autouse=True)
def tasks_import_nothing_of_the_library(monkeypatch):
    """The tests' workers could import the library, but a cluster's executors need not have it."""
    by_reference = cloudpickle._should_pickle_by_reference

    def checked(code, name=None):
        referred = by_reference(code, name)
        module = getattr(code, "__module__", None) or code.__name__
        assert not (
            referred and module.startswith("viewmeter")
        ), f"tasks would import {module}"
        return referred

    monkeypatch.setattr(cloudpickle, "_should_pickle_by_reference", checked)
