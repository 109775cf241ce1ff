"""The keyed store: replays, half-written runs and untouched buckets."""

from __future__ import annotations

import random

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from branchflow.session import run_folder
from branchflow.sinks import keyed

ROWS = "key string, at long, value map<string,int>, gone boolean"


def put(spark, path, rows, batch, **options):
    df = spark.createDataFrame([(k, at, {"v": v}, gone) for k, at, v, gone in rows], ROWS)
    keyed.upsert(df.drop("gone") if not any(r[3] for r in rows) else df, path, ["key"], [F.col("at")], batch, deleted=F.col("gone") if any(r[3] for r in rows) else None, **options)


def state(spark, path):
    return {r.key: (r.at, r.value["v"]) for r in keyed.current(spark, path).collect()}


def test_latest_row_wins_over_many_batches_and_replays(spark):
    rng, path, want = random.Random(1), run_folder(spark, "keyed-test"), {}
    for batch in range(6):
        rows = [(f"k{rng.randrange(30)}", rng.randrange(40), 1_000 * batch + i, False) for i in range(25)]
        rows = list({(k, at): (k, at, v, gone) for k, at, v, gone in rows}.values())
        for _ in range(1 + batch % 2):  # every other batch is delivered twice
            put(spark, path, rows, batch, buckets=4)
        for k, at, v, _ in rows:
            want[k] = max(want.get(k, (-1, -1)), (at, v))
        assert state(spark, path) == want


def test_an_upsert_writes_only_its_own_buckets(spark):
    path = run_folder(spark, "keyed-test")
    put(spark, path, [(f"k{i}", 1, i, False) for i in range(200)], 0)
    before = keyed._folders(spark, path)[1]
    put(spark, path, [("k7", 2, -1, False)], 1)
    after = keyed._folders(spark, path)[1]
    assert len(before) == keyed.BUCKETS + 1 and sum(before[b] != after[b] for b in before) == 1
    assert state(spark, path) == {f"k{i}": (1, i) for i in range(200)} | {"k7": (2, -1)}


def test_what_a_failed_run_left_is_never_read(spark, monkeypatch):
    """The run dies after writing its rows and before listing them; then its batch is replayed."""
    path = run_folder(spark, "keyed-test")
    put(spark, path, [(f"k{i}", 1, i, False) for i in range(50)], 0)
    with monkeypatch.context() as broken:
        broken.setattr(type(spark), "createDataFrame", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            keyed.upsert(keyed.current(spark, path).withColumn("at", F.lit(9).cast("long")).limit(3), path, ["key"], [F.col("at")], 1)
    assert state(spark, path) == {f"k{i}": (1, i) for i in range(50)}
    put(spark, path, [("k1", 2, 100, False)], 1)
    assert state(spark, path) == {f"k{i}": (1, i) for i in range(50)} | {"k1": (2, 100)}


def test_deleted_keys_and_empty_batches(spark):
    path = run_folder(spark, "keyed-test")
    with pytest.raises(AnalysisException):
        keyed.current(spark, path)
    put(spark, path, [], 0)
    assert state(spark, path) == {}
    rows = spark.createDataFrame([("a", 1, {"v": 1}, False), ("b", 1, {"v": 1}, False), ("a", 2, {"v": 2}, True)], ROWS)
    keyed.upsert(rows, path, ["key"], [F.col("at")], 1, deleted=F.col("gone"))
    assert {r.key for r in keyed.current(spark, path).collect()} == {"b"}
