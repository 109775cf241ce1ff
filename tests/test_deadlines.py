"""Deadlines of scenario instances: SQL on the test tables, and made-up messages in every order."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from branchflow.plans import streams
from branchflow.session import run_folder
from branchflow.streaming.deadlines import complete_in_time, last_reports
from branchflow.streaming.runner import run
from tests.compare import assert_same_rows
from tests.conftest import data_root, duck_views

START = datetime(2024, 5, 1, 9)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, folder):
    path = os.path.join(data_root(), folder)
    assert_same_rows(streams.scenario_deadline_watch(spark, path), duck_views(path), streams.SCENARIO_DEADLINE_WATCH_SQL)


def test_reports_come_once_and_are_corrected(spark):
    """Batches arrive one by one, each to a query that was started anew from its checkpoint."""
    folder, schema = run_folder(spark, "deadline-test"), "key string, at timestamp, face boolean"
    spark.createDataFrame([], schema).write.parquet(f"{folder}/in")

    def arrive(*rows) -> list[tuple]:
        """New reports after these messages; times are in seconds."""
        before = spark.read.schema("key string, outcome string, number long").parquet(f"{folder}/out").count() if os.path.exists(f"{folder}/out".removeprefix("file:")) else 0
        spark.createDataFrame([(k, START + timedelta(seconds=s), face) for k, s, face in rows], schema).coalesce(1).write.mode("append").parquet(f"{folder}/in")
        records = spark.readStream.schema(schema).parquet(f"{folder}/in")
        reports = complete_in_time(records, "key", "at", F.col("face"), 600)
        run(reports.writeStream.format("parquet").option("path", f"{folder}/out").option("checkpointLocation", f"{folder}/cp"))
        found = sorted((r.number, r.key, r.outcome) for r in spark.read.parquet(f"{folder}/out").collect())
        assert len(found) >= before
        new = [r for r in found if r not in seen]
        seen.extend(new)
        return sorted((key, outcome) for _, key, outcome in new)

    seen: list[tuple] = []
    assert arrive(("pair", 0, True), ("alone", 0, True), ("trans", 5, False)) == [("alone", "waiting"), ("pair", "waiting"), ("trans", "waiting")]
    assert arrive(("pair", 600, False), ("pair", 600, False)) == [("pair", "in_time")]
    assert arrive(("clock", 5_000, True)) == [("alone", "no_second"), ("clock", "waiting"), ("trans", "no_first")]
    assert arrive(("clock", 5_000, True)) == []  # a repeated message changes nothing
    assert arrive(("alone", 601, False)) == [("alone", "late")]  # older than the watermark, and still counted
    assert arrive(("alone", 1, True), ("alone", 30, False)) == [("alone", "in_time")]
    last = {r.key: r.outcome for r in last_reports(spark.read.parquet(f"{folder}/out")).collect()}
    assert last == {"pair": "in_time", "alone": "in_time", "trans": "no_first", "clock": "waiting"}


def test_keys_of_one_cell_have_deadlines_of_their_own(spark):
    """All of these made-up instances share one state and one timer."""
    folder, schema = run_folder(spark, "deadline-cell"), "key string, at timestamp, face boolean"
    last = {}
    for rows in [("a", 0, True), ("b", 300, False), ("c", 10, True), ("c", 20, False)], [("clock", 650, True)], [("clock", 950, True)], [("a", 5, False)]:
        spark.createDataFrame([(k, START + timedelta(seconds=s), face) for k, s, face in rows], schema).coalesce(1).write.mode("append").parquet(f"{folder}/in")
        reports = complete_in_time(spark.readStream.schema(schema).parquet(f"{folder}/in"), "key", "at", F.col("face"), 600, cells=1)
        run(reports.writeStream.format("parquet").option("path", f"{folder}/out").option("checkpointLocation", f"{folder}/cp"))
        found = {r.key: r.outcome for r in last_reports(spark.read.parquet(f"{folder}/out")).collect()}
        last[rows[0][:2]] = "".join(f"{key}:{outcome} " for key, outcome in sorted(found.items()) if key != "clock")
    assert last == {
        ("a", 0): "a:waiting b:waiting c:in_time ",
        ("clock", 650): "a:no_second b:waiting c:in_time ",
        ("clock", 950): "a:no_second b:no_first c:in_time ",
        ("a", 5): "a:in_time b:no_first c:in_time ",
    }
    assert spark.read.parquet(f"{folder}/out").where("key != 'clock'").count() == 6  # three first reports, two deadlines, one correction
