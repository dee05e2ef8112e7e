"""Tests that every job with a reference SQL query returns the same rows as that query."""

from __future__ import annotations

import importlib
import importlib.util
import re

import pytest

from moodatlas.plans.catalog import all_jobs
from tests.comparison import assert_matches_sql, physical_plan

JOBS = all_jobs()


def get_reference_sql(job_name: str) -> str | None:
    module_name = f"{JOBS[job_name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job_name.upper(), None)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
@pytest.mark.parametrize("name", [name for name in JOBS if get_reference_sql(name)])
def test_job_matches_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    result_df = JOBS[name](spark, data_dir)
    assert_matches_sql(result_df, data_dir, get_reference_sql(name))
    assert not re.findall(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", physical_plan(result_df)
    )


@pytest.mark.parametrize(
    "name", [name for name in JOBS if name != "pretrained_sentiment_scores"]
)
def test_job_accepts_empty_tables(spark, empty_dir, name):
    result_df = JOBS[name](spark, empty_dir)
    if get_reference_sql(name):
        assert_matches_sql(result_df, empty_dir, get_reference_sql(name))
    else:
        assert result_df.collect() == []
