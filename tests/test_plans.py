"""Physical plans: partition pruning reaches the scan, and Python runs only where user code is the point."""

from __future__ import annotations

import inspect
import os

import pytest

from branchflow.operators import reports
from tests.conftest import data_root

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
ALLOWED_PYTHON = {"journal_mask_customers"}


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_one_day_report_prunes_partitions(spark, tmp_path):
    path = str(tmp_path / "journal_by_day")
    spark.read.parquet(os.path.join(data_root(), "odd", "journal.parquet")).write.partitionBy("day").parquet(path)
    durations = reports.service_duration(spark.read.parquet(path), day="20190120")
    plan = executed_plan(durations)
    assert "PartitionFilters: [isnotnull(day" in plan and "(day#" in plan and "= 20190120)" in plan
