import os

import pytest
from pyspark.sql import functions as F

from branchflow.plans import streams as st
from tests.compare import assert_same_rows
from tests.conftest import data_root, duck_views

CASES = [
    (st.cash_plan_to_table, st.CASH_PLAN_LANDED_SQL),
    (st.cash_plan_ingest_restart, st.CASH_PLAN_LANDED_SQL),
    (st.cash_plan_to_jdbc, st.CASH_PLAN_LANDED_SQL),
    (st.cash_plan_to_hashes, st.CASH_PLAN_TO_HASHES_SQL),
    (st.cash_plan_upsert_documents, st.CASH_PLAN_UPSERT_DOCUMENTS_SQL),
    (st.cash_plan_offset_ledger, st.CASH_PLAN_OFFSET_LEDGER_SQL),
    (st.org_level_stream_to_table, st.ORG_LEVEL_STREAM_TO_TABLE_SQL),
    (st.word_sliding_counts, st.WORD_SLIDING_COUNTS_SQL),
    (st.word_watermarked_counts, st.WORD_WATERMARKED_COUNTS_SQL),
    (st.word_counts_to_files, st.WORD_WATERMARKED_COUNTS_SQL),
    (st.word_counts_to_hashes, st.WORD_COUNTS_TO_HASHES_SQL),
    (st.face_trans_stream_join, st.FACE_TRANS_STREAM_JOIN_SQL),
    (st.face_trans_join_counts, st.FACE_TRANS_JOIN_COUNTS_SQL),
    (st.face_log_file_join, st.FACE_LOG_FILE_JOIN_SQL),
    (st.org_branch_windowed_counts, st.ORG_BRANCH_WINDOWED_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, folder, job, sql):
    path = os.path.join(data_root(), folder)
    assert_same_rows(job(spark, path), duck_views(path), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_json_decode_matches_sql(spark, folder):
    path = os.path.join(data_root(), folder)
    assert_same_rows(st.cash_plan_json_decode(spark, path, trigger="1 second"), duck_views(path),
                     st.CASH_PLAN_JSON_DECODE_SQL)


def test_paced_ingest_bounds_batches(spark, odd, duck_odd):
    out = st.cash_plan_paced_ingest(spark, odd, trigger="1 second")
    assert out.where(F.col("records") > 10_000).count() == 0
    got = {r.partition: r.total for r in out.groupBy("partition").agg(F.sum("records").alias("total")).collect()}
    want = dict(duck_odd.sql("SELECT partition, count(*) FROM envelopes WHERE topic = 'cash_plan' GROUP BY 1").fetchall())
    assert got == want


def test_keyed_store_replay_changes_nothing(spark, tmp_path):
    from branchflow.sinks import keyed

    rows = spark.createDataFrame([("a", 1, "x"), ("a", 2, "y"), ("b", 1, None)], "k string, o int, v string")
    store = str(tmp_path / "store")
    keyed.upsert(rows, store, ["k"], [F.col("o")], batch_id=0)
    first = sorted(map(tuple, keyed.current(spark, store).select("k", "v").collect()), key=repr)
    keyed.upsert(rows, store, ["k"], [F.col("o")], batch_id=0)
    assert sorted(map(tuple, keyed.current(spark, store).select("k", "v").collect()), key=repr) == first
    assert first == [("a", "y"), ("b", None)]


def test_new_consumer_resumes_from_the_ledger(spark, tmp_path):
    import datetime as dt

    from branchflow.functions.records import ENVELOPE_SCHEMA
    from branchflow.sources.topics import stream_folder_topic

    def records(partition, offsets):
        # Made-up cash-plan messages, one per offset.
        at = dt.datetime(2019, 1, 20, tzinfo=dt.timezone.utc)
        return [(None, f"{partition}-{o},m,d, CNY, 1, 2, t, 3, 4".encode(), "cash_plan", partition, o, at, 0)
                for o in offsets]

    topic = str(tmp_path / "topic")
    spark.createDataFrame(records(0, range(10)) + records(1, range(5)), ENVELOPE_SCHEMA).coalesce(1) \
        .write.mode("append").parquet(topic)
    ledger = str(tmp_path / "ledger")
    first = st.cash_plan_offset_ledger(spark, "unused", ledger=ledger, stream=stream_folder_topic(spark, topic))
    assert sorted((r.partition, r.next_offset) for r in first.collect()) == [(0, 10), (1, 5)]

    # More records arrive, including one from a partition the ledger has not seen.
    spark.createDataFrame(records(0, range(10, 15)) + records(1, range(5, 7)) + records(2, range(3)),
                          ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(topic)
    second = st.cash_plan_offset_ledger(spark, "unused", ledger=ledger, stream=stream_folder_topic(spark, topic))
    assert sorted((r.partition, r.next_offset) for r in second.collect()) == [(0, 15), (1, 7), (2, 3)]
