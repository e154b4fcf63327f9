import pytest
from pyspark.serializers import CloudPickleSerializer
from pyspark.sql.udf import UserDefinedFunction


@pytest.fixture
def without_python(monkeypatch):
    """Fail if any step would run Python on the executors, including materialized steps absent from the plan."""

    def fail_on_call(*_, **__):
        raise AssertionError("A Python function was about to be sent to the executors.")

    monkeypatch.setattr(UserDefinedFunction, "__call__", fail_on_call)
    monkeypatch.setattr(CloudPickleSerializer, "dumps", fail_on_call)
