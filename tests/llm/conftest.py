import pytest

from tallyhouse.llm import decontamination
from tallyhouse.operators import skew
from tests.support import settings


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, spark, monkeypatch):
    """Run a test with the default join strategy, then with broadcasts disabled and many keys treated as skewed."""
    if request.param == "shuffled":
        monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", -1)
        monkeypatch.setattr(decontamination, "MAX_BROADCAST_SHINGLES", -1)
        monkeypatch.setattr(skew, "PROBE_FRACTION", 1.0)
        monkeypatch.setattr(skew, "MIN_PROBE_HITS", 2)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
