"""Fixtures for the corpus operators."""

import pytest

from tests.support import settings
from tillhouse.llm import tables


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, spark, monkeypatch):
    """Run a test twice, joining lookup tables with a broadcast join and then a shuffle join."""
    if request.param == "shuffled":
        monkeypatch.setattr(tables, "BROADCAST_BYTES", -1)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
