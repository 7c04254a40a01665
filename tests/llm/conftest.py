import pytest


@pytest.fixture
def no_broadcasts(settings):
    """Disable automatic broadcast joins to exercise the join strategies used for large tables."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
