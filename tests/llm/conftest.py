"""Fixtures for the corpus tests."""

import pytest

from tidebook.llm import frames


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force large-table query plans by disabling broadcast joins and partition coalescing."""
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    monkeypatch.setattr(frames, "BROADCAST_BYTES", -1)
    for key, value in conf_overrides.items():
        spark.conf.set(key, value)
    yield
    for key in conf_overrides:
        spark.conf.unset(key)
