"""Stream jobs over made-up topics: pairs far apart, jobs left running, and work that does not grow with history."""

from __future__ import annotations

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from branchflow.functions.records import ENVELOPE_SCHEMA
from branchflow.plans import streams
from branchflow.session import ensure_database, run_table_name
from branchflow.sinks import keyed
from branchflow.sources.topics import mirror_to_folder_topic, stream_folder_topic
from branchflow.streaming import windows

START = dt.datetime(2019, 1, 20, 8, tzinfo=dt.timezone.utc)


def message(topic, partition, offset, seconds, key, value):
    return (key and key.encode(), value.encode(), topic, partition, offset, START + dt.timedelta(seconds=seconds), 0)


def face(offset, seconds, instance):
    fields = ["I"] + ["x"] * 20 + [instance] + ["x"] * 10
    return message("scenario_log", 0, offset, seconds, f"facerecglog-{offset}", "|".join(fields))


def transaction(offset, seconds, instance):
    fields = ["I"] + ["x"] * 9 + [instance] + ["x"] * 19
    return message("scenario_log", 1, offset, seconds, f"transactionlog-{offset}", "|".join(fields))


def add_file(spark, topic, rows):
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(topic)


@pytest.fixture()
def scenarios(spark, tmp_path):
    """Two files, read as two batches: `near` pairs inside the first one, the others across both."""
    topic = str(tmp_path / "topic")
    add_file(spark, topic, [face(0, 0, "near"), transaction(0, 30, "near"), face(1, 0, "far"), transaction(1, 7_300, "late")])
    time.sleep(1.1)  # files are taken in the order of their times
    add_file(spark, topic, [transaction(2, 7_200, "far"), face(2, 3_600, "late"), face(3, 7_300, "alone"), transaction(3, 7_300, "near")])
    return lambda: stream_folder_topic(spark, topic, max_files_per_trigger=1)


def test_pairs_are_found_however_far_apart(spark, scenarios):
    pairs = streams.face_trans_stream_join(spark, "unused", stream=scenarios())
    got = sorted((r.scenario_instance_id, r.face_offset, r.trans_offset) for r in pairs.collect())
    assert got == [("far", 1, 2), ("late", 2, 1), ("near", 0, 0), ("near", 0, 3)]
    counts = streams.face_trans_join_counts(spark, "unused", stream=scenarios())
    assert {r.scenario_instance_id: r.pairs for r in counts.collect()} == {"far": 1, "late": 1, "near": 2}


def test_batch_join_only_pairs_records_of_one_batch(spark, scenarios):
    pairs = streams.face_trans_batch_join(spark, "unused", stream=scenarios()).collect()
    assert [(r.scenario_instance_id, r.face_offset, r.trans_offset) for r in pairs] == [("near", 0, 0)]


def test_branch_counts_of_each_batch(spark, tmp_path):
    def row(offset, branch):
        return message("org_level", 0, offset, offset, None, "|".join(["x"] * 6 + [branch, "name", "20190120"]))

    topic, tables = str(tmp_path / "topic"), tmp_path / "tables"
    lines = [("bsms_trans/day=1/part-0.txt", n, "|".join(["x"] * 6 + [b] + ["x"] * 32)) for n, b in enumerate(["1", "1", "2", "4"])]
    spark.createDataFrame(lines, "file_name string, line_no long, line string").write.parquet(str(tables / "trans_files.parquet"))
    add_file(spark, topic, [row(0, "1"), row(1, "1"), row(2, "3")])
    time.sleep(1.1)
    add_file(spark, topic, [row(3, "1"), row(4, "2")])
    got = streams.org_branch_batch_counts(spark, str(tables), stream=stream_folder_topic(spark, topic, max_files_per_trigger=1))
    assert sorted(tuple(r) for r in got.collect()) == [(0, "1", 4), (1, "1", 2), (1, "2", 1)]


def test_a_running_job_takes_up_new_files(spark, tmp_path):
    topic, out = str(tmp_path / "topic"), str(tmp_path / "out")
    add_file(spark, topic, [message("words", 0, 0, 0, None, "first")])
    counts = windows.sliding_counts(windows.word_values(stream_folder_topic(spark, topic)), "timestamp", ["word"], "10 seconds", "5 seconds")
    query = windows.counts_to_hashes(counts, F.col("word"), F.col("window_start").cast("string"), F.col("n").cast("string"),
                                     out, str(tmp_path / "checkpoint"), trigger="1 second")

    def words():
        return {r.key for r in keyed.current(spark, out).collect()}

    try:
        query.processAllAvailable()
        assert query.isActive and words() == {"first"}
        add_file(spark, topic, [message("words", 0, 1, 5, None, "second")])
        query.processAllAvailable()
        assert query.isActive and words() == {"first", "second"}
    finally:
        query.stop()


def test_paced_topic_drains_partitions_side_by_side(spark, tmp_path):
    rows = [message("cash_plan", p, o, 0, None, "x") for p in (0, 1, 2) for o in range(25 if p else 7)]
    mirror_to_folder_topic(spark.createDataFrame(rows, ENVELOPE_SCHEMA).repartition(4), str(tmp_path / "topic"), 10)
    parts = spark.read.parquet(str(tmp_path / "topic")).groupBy("_part", "partition").count().collect()
    assert {(r["_part"], r["partition"]): r["count"] for r in parts} == {(0, 0): 7, (0, 1): 10, (0, 2): 10, (1, 1): 10, (1, 2): 10, (2, 1): 5, (2, 2): 5}
