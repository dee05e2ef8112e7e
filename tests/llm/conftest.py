"""Fixtures for the corpus operator tests."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter

from moodatlas.session import temporary_settings
from tests.comparison import physical_plan


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small shuffles exercise partition boundaries."""
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture
def stored_plans(monkeypatch):
    """Capture the plans of tables written during a test, which the result's own plan omits."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        plans.append(physical_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans
