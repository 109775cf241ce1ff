"""Restated totals and customer profiles against SQL, and runs that fail, repeat or undo each other."""

from __future__ import annotations

import os
from datetime import date

import pytest

from branchflow.plans import restatements as rs
from branchflow.session import ensure_database, run_table_name
COLUMNS = "journal_id long, inc_flag string, branch_id string, currency string, out_amount string, modified_time string"


def totals(spark, books):
    return {(r[0].day, r[1], r[2]): tuple(float(v) for v in r[3:]) for r in rs.report(spark, books).collect()}


def test_runs_that_fail_and_repeat(spark, tmp_path, monkeypatch):
    """Made-up entries: 1 is corrected, 2 deleted, 3 lands late, 4 moves to another branch and 5 to another day."""
    ensure_database(spark)
    books = rs.open_books(spark, str(tmp_path), run_table_name("restated_test"))
    first = spark.createDataFrame([
        (1, "I", "a", "cny ", "10", "2024-03-01 09:00:00"), (1, "I", "a", "cny ", "10", "2024-03-01 09:00:00"),
        (2, "I", "a", "CNY", "5", "2024-03-01 10:00:00"), (4, "I", "a", None, "x", "2024-03-01 10:00:00"),
        (5, "I", "c", "CNY", "1", "2024-03-04 10:00:00"), (6, "I", "a", "CNY", "1", "0000-00-00 00:00:00"),
    ], COLUMNS)
    second = spark.createDataFrame([
        (1, "U", "a", "CNY", "12.5", "2024-03-01 09:00:00"), (2, "D", "a", "CNY", "5", "2024-03-02 10:00:00"),
        (3, "I", "a", "CNY", "7", "2024-03-01 11:00:00"), (4, "U", "b", None, None, "2024-03-01 12:00:00"),
        (5, "U", "c", "CNY", "1", "2024-03-05 10:00:00"),
    ], COLUMNS)
    rs.take_in_day(first, "20240301", books)
    assert totals(spark, books) == {(1, "a", "CNY"): (2, 15, 2, 15), (1, "a", None): (1, 0, 1, 0), (4, "c", "CNY"): (1, 1, 1, 1)}

    for step in ("keyed.upsert", "overwrite_partitions"):
        with monkeypatch.context() as patch:
            def fail(*args, **kwargs):
                raise RuntimeError("lost")
            patch.setattr(f"branchflow.plans.restatements.{step}", fail)
            with pytest.raises(RuntimeError, match="lost"):
                rs.take_in_day(second, "20240302", books)
    after = {
        (1, "a", "CNY"): (2, 15, 2, 19.5), (1, "a", None): (1, 0, 0, 0), (1, "b", None): (0, 0, 1, 0), (5, "c", "CNY"): (1, 1, 1, 1),
    }
    for rows, day in ((second, "20240302"), (first, "20240301"), (second, "20240302")):
        rs.take_in_day(rows, day, books)
        assert totals(spark, books) == after
    assert {r[0] for r in spark.table(books.table).select("business_day").distinct().collect()} == {date(2024, 3, d) for d in (1, 4, 5)}


def test_stored_entries_are_not_shuffled(spark, tmp_path):
    ensure_database(spark)
    books = rs.open_books(spark, str(tmp_path), run_table_name("restated_test"))
    rows = spark.createDataFrame([(i, "I", "a", "CNY", "1", "2024-03-01 09:00:00") for i in range(9)], COLUMNS)
    rs.take_in_day(rows, "20240301", books)
    plan = rs._changes(rows, spark.table(books.entries))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1  # of the new rows
    rs.take_in_day(rows, "20240301", books)
    assert spark.table(books.entries).count() == 9
