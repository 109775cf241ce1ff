"""Stream jobs on a topic table that is stored as a folder of several files."""

from __future__ import annotations

import datetime as dt
import json

import duckdb
import pytest

from branchflow.functions.records import ENVELOPE_SCHEMA
from branchflow.plans import streams as st
from tests.compare import assert_same_rows

START = dt.datetime(2019, 1, 20, 8, tzinfo=dt.timezone.utc)
CASES = [
    (st.cash_plan_json_decode, st.CASH_PLAN_JSON_DECODE_SQL, {"trigger": "1 second"}),
    (st.cash_plan_to_hashes, st.CASH_PLAN_TO_HASHES_SQL, {}),
    (st.cash_plan_offset_ledger, st.CASH_PLAN_OFFSET_LEDGER_SQL, {}),
    (st.cash_plan_upsert_documents, st.CASH_PLAN_UPSERT_DOCUMENTS_SQL, {}),
    (st.face_trans_batch_join, None, {}),
    (st.face_log_file_join, st.FACE_LOG_FILE_JOIN_SQL, {}),
    (st.face_trans_join_counts, st.FACE_TRANS_JOIN_COUNTS_SQL, {}),
    (st.face_trans_stream_join, st.FACE_TRANS_STREAM_JOIN_SQL, {}),
    (st.org_branch_batch_counts, None, {}),
    (st.org_branch_windowed_counts, st.ORG_BRANCH_WINDOWED_COUNTS_SQL, {}),
    (st.scenario_deadline_watch, st.SCENARIO_DEADLINE_WATCH_SQL, {}),
    (st.unpaired_scenario_records, st.UNPAIRED_SCENARIO_RECORDS_SQL, {}),
    (st.word_counts_to_files, st.WORD_WATERMARKED_COUNTS_SQL, {}),
    (st.word_counts_to_hashes, st.WORD_COUNTS_TO_HASHES_SQL, {}),
    (st.word_sliding_counts, st.WORD_SLIDING_COUNTS_SQL, {}),
    (st.word_watermarked_counts, st.WORD_WATERMARKED_COUNTS_SQL, {"trigger": "1 second"}),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made-up messages of every topic, and made-up lines of filed transactions."""
    folder = tmp_path_factory.mktemp("tables")
    rows = []
    for i in range(12):
        plan = {"machineNo": f"m{i}", "termPaymentDay": "d", "currency": "CNY", "branchNo": "b", "tellerID": "t", "operTime": "o", "cashNum": i, "faceValue": 100}
        face, transaction = ["I"] + ["x"] * 20 + [f"s{i % 9}"] + ["x"] * 10, ["I"] + ["x"] * 9 + [f"s{i % 7}"] + ["x"] * 19
        for topic, key, value in (
            ("cash_plan", None, f"{i % 8},m{i},d,CNY,b,t,o,{i},100"), ("cash_plan_json", None, json.dumps(plan)),
            ("scenario_log", f"facerecglog-{i}", "|".join(face)), ("scenario_log", f"transactionlog-{i}", "|".join(transaction)),
            ("words", None, f"w{i % 3}"), ("org_level", None, "|".join(f"{n}-{i % 4}" for n in range(9))),
        ):
            rows.append((key and key.encode(), value.encode(), topic, i % 2, len(rows), START + dt.timedelta(seconds=7 * i), 0))
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).repartition(3).write.parquet(f"{folder}/envelopes.parquet")
    lines = [("bsms_trans/1", i, "|".join(f"{n}-{i % 3}" for n in range(39))) for i in range(6)]
    lines += [("transaction_log/1", i, "|".join(["I"] + ["x"] * 9 + [f"s{i}"] + ["x"] * 19)) for i in range(6)]
    spark.createDataFrame(lines, "file_name string, line_no long, line string").write.parquet(f"{folder}/trans_files.parquet")
    return str(folder)


@pytest.mark.parametrize("job,sql,options", CASES, ids=[c[0].__name__ for c in CASES])
def test_every_file_is_read(spark, tables, job, sql, options):
    found = job(spark, tables, **options)
    if sql is None:  # how records are dealt out to batches is open
        assert found.count() > 0
        return
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("envelopes", "trans_files"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables}/{name}.parquet/*.parquet')")
    assert_same_rows(found, con, sql)


def test_a_resumed_job_takes_what_is_left_together(spark, tables, monkeypatch):
    sizes, land = [], st.ingest.land_batch

    def counted(batch, *names):
        sizes.append(batch.count())
        return land(batch, *names)

    monkeypatch.setattr(st.ingest, "land_batch", counted)
    monkeypatch.setattr(st, "PACED_RECORDS_PER_PARTITION", 1)  # six files of two records
    assert st.cash_plan_ingest_restart(spark, tables).count() == sum(sizes) == 12
    assert sizes[0] == 2 and len(sizes) <= 3
