"""Streaming jobs over topic records: landing, keyed stores, window counts and stream joins.

Each job here runs until the available input is processed, stops, and returns what its
sink then holds. Its source is ``stream``, any stream of envelopes such as a broker's
(``sources.topics.read_topics``), or else the topic dump in ``data_dir``, read as a file
stream. ``trigger`` paces the batches. To leave a job running, start the function of
``branchflow.streaming`` that it is built on with a trigger: that returns the query.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchflow.functions.records import BSMS_TRANS_FIELDS, ORG_LEVEL_FIELDS, field, split_fields, text_of, with_fields
from branchflow.plans.messages import cash_plan_json_decode_batch
from branchflow.session import ensure_database, run_folder, run_table_name, use_utc
from branchflow.sinks import keyed
from branchflow.sinks.jdbc import local_database_url, read_jdbc
from branchflow.sinks.rows import DbApiRowWriter, local_database, read_rows, stream_to_writer
from branchflow.sources.tables import read_table
from branchflow.sources.topics import mirror_to_folder_topic, stream_envelopes, stream_folder_topic
from branchflow.streaming import deadlines, ingest, joins, windows
from branchflow.streaming.runner import checkpoint_folder, finish, read_batches, run, stop_between_batches

PACED_RECORDS_PER_PARTITION = 10_000

_CASH_PLAN_ROWS_SQL = """
SELECT DISTINCT partition, "offset", timestamp, f FROM (
  SELECT partition, "offset", timestamp, string_split(decode(value), ',') AS f FROM envelopes WHERE topic = 'cash_plan')
WHERE len(f) >= 9
"""

CASH_PLAN_LANDED_SQL = f"""
SELECT partition, "offset", f[1] AS id, f[2] AS machine_no, f[3] AS term_payment_day, f[4] AS currency,
       f[5] AS branch_no, f[6] AS teller_id, f[7] AS oper_time, f[8] AS cash_num, f[9] AS face_value
FROM ({_CASH_PLAN_ROWS_SQL})
"""

CASH_PLAN_TO_HASHES_SQL = f"""
WITH k AS (SELECT 'cashplan:' || f[1] AS key,
                  MAP {{'MachineNo': f[2], 'currency': f[4], 'operTime': f[7], 'cashNum': f[8], 'faceValue': f[9]}} AS fields,
                  partition, "offset", timestamp FROM ({_CASH_PLAN_ROWS_SQL})),
s AS (SELECT *, min(partition) OVER (PARTITION BY key) = max(partition) OVER (PARTITION BY key) AS one FROM k)
SELECT key, fields FROM (
  SELECT key, fields, row_number() OVER (PARTITION BY key ORDER BY CASE WHEN one THEN "offset" END DESC NULLS LAST,
         timestamp DESC, partition DESC, "offset" DESC) AS rn FROM s)
WHERE rn = 1
"""

CASH_PLAN_UPSERT_DOCUMENTS_SQL = f"""
SELECT _id, machine_no, term_payment_day, currency, branch_no, teller_id, oper_time, cash_num, face_value FROM (
  SELECT f[1] AS _id, f[2] AS machine_no, f[3] AS term_payment_day, f[4] AS currency, f[5] AS branch_no,
         f[6] AS teller_id, f[7] AS oper_time, f[8] AS cash_num, f[9] AS face_value,
         row_number() OVER (PARTITION BY f[1] ORDER BY timestamp DESC, partition DESC, "offset" DESC) AS rn
  FROM ({_CASH_PLAN_ROWS_SQL}))
WHERE rn = 1
"""

CASH_PLAN_OFFSET_LEDGER_SQL = """
SELECT topic, partition, max("offset") + 1 AS next_offset FROM envelopes WHERE topic = 'cash_plan' GROUP BY ALL
"""


def _json_int_sql(member: str) -> str:
    return f"CASE WHEN json_type(v, '$.{member}') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(v->>'$.{member}' AS INTEGER) END"


CASH_PLAN_JSON_DECODE_SQL = f"""
SELECT partition, "offset", v->>'$.machineNo' AS machineNo, v->>'$.termPaymentDay' AS termPaymentDay,
       v->>'$.currency' AS currency, v->>'$.branchNo' AS branchNo, v->>'$.tellerID' AS tellerID,
       v->>'$.operTime' AS operTime, {_json_int_sql('cashNum')} AS cashNum, {_json_int_sql('faceValue')} AS faceValue
FROM (SELECT partition, "offset",
             CASE WHEN json_type(CASE WHEN json_valid(t) THEN t ELSE 'null' END) = 'OBJECT' THEN t ELSE '{{}}' END AS v
      FROM (SELECT partition, "offset", decode(value) AS t FROM envelopes WHERE topic = 'cash_plan_json'))
"""

ORG_LEVEL_STREAM_TO_TABLE_SQL = """
SELECT DISTINCT partition, "offset", p[7] AS branch_id, p[8] AS branch_name, p[5] AS adm_branch_id, p[9] AS day
FROM (SELECT partition, "offset", string_split(decode(value), '|') AS p FROM envelopes WHERE topic = 'org_level')
WHERE len(p) >= 9
"""

_WORD_WINDOWS_SQL = """
SELECT start AS window_start, start + INTERVAL 10 SECOND AS window_end, word, count(*) AS n FROM (
  SELECT decode(value) AS word,
         unnest([to_timestamp(floor(epoch(timestamp) / 5) * 5), to_timestamp(floor(epoch(timestamp) / 5) * 5 - 5)]) AS start
  FROM envelopes WHERE topic = 'words')
GROUP BY ALL
"""

WORD_SLIDING_COUNTS_SQL = _WORD_WINDOWS_SQL

WORD_WATERMARKED_COUNTS_SQL = f"""
SELECT * FROM ({_WORD_WINDOWS_SQL})
WHERE window_end <= (SELECT max(timestamp) FROM envelopes WHERE topic = 'words') - INTERVAL 10 SECOND
"""

WORD_COUNTS_TO_HASHES_SQL = f"""
SELECT word AS key, strftime(window_start, '%Y-%m-%d %H:%M:%S') AS field, CAST(n AS VARCHAR) AS value
FROM ({_WORD_WINDOWS_SQL})
"""

_SCENARIO_SQL = """
SELECT partition, "offset", timestamp, decode(key) AS k, string_split(decode(value), '|') AS p
FROM envelopes WHERE topic = 'scenario_log'
"""

FACE_TRANS_STREAM_JOIN_SQL = f"""
WITH s AS ({_SCENARIO_SQL}),
f AS (SELECT * FROM s WHERE starts_with(k, 'facerecglog') AND len(p) >= 32),
t AS (SELECT * FROM s WHERE starts_with(k, 'transactionlog') AND len(p) >= 30)
SELECT f.p[22] AS scenario_instance_id, f.partition AS face_partition, f."offset" AS face_offset,
       t.partition AS trans_partition, t."offset" AS trans_offset, f.p[1] AS increase_flag
FROM f JOIN t ON f.p[22] = t.p[11]
"""

FACE_TRANS_JOIN_COUNTS_SQL = f"""
SELECT scenario_instance_id, count(*) AS pairs FROM ({FACE_TRANS_STREAM_JOIN_SQL}) GROUP BY scenario_instance_id
"""

UNPAIRED_SCENARIO_RECORDS_SQL = f"""
WITH s AS ({_SCENARIO_SQL}),
r AS (SELECT p[22] AS id, timestamp, 'transaction' AS missing FROM s WHERE starts_with(k, 'facerecglog') AND len(p) >= 32
      UNION ALL
      SELECT p[11], timestamp, 'face' FROM s WHERE starts_with(k, 'transactionlog') AND len(p) >= 30)
SELECT id AS scenario_instance_id, min(missing) AS missing, count(*) AS records, min(timestamp) AS first_at
FROM r GROUP BY id HAVING count(DISTINCT missing) = 1
"""

WORD_MESSAGES_SQL = """
SELECT DISTINCT partition, "offset", timestamp AS event_time, decode(value) AS word, 1 AS n FROM envelopes WHERE topic = 'words'
"""

FACE_LOG_FILE_JOIN_SQL = f"""
WITH s AS ({_SCENARIO_SQL}),
f AS (SELECT * FROM s WHERE starts_with(k, 'facerecglog') AND len(p) >= 32),
l AS (SELECT file_name, line_no, string_split(line, '|') AS p FROM trans_files
      WHERE starts_with(file_name, 'transaction_log/'))
SELECT f.p[22] AS scenario_instance_id, f.partition AS face_partition, f."offset" AS face_offset,
       l.file_name, l.line_no, f.p[1] AS increase_flag
FROM f JOIN l ON f.p[22] = l.p[11] WHERE len(l.p) >= 30
"""

ORG_BRANCH_WINDOWED_COUNTS_SQL = """
WITH o AS (SELECT timestamp, string_split(decode(value), '|')[7] AS branch_id FROM envelopes WHERE topic = 'org_level'),
b AS (SELECT p[7] AS branch_id, count(*) AS static_rows FROM (
        SELECT string_split(line, '|') AS p FROM trans_files WHERE starts_with(file_name, 'bsms_trans/'))
      WHERE len(p) >= 39 GROUP BY 1),
w AS (SELECT unnest([to_timestamp(floor(epoch(timestamp) / 5) * 5), to_timestamp(floor(epoch(timestamp) / 5) * 5 - 5)])
             AS window_start, branch_id FROM o)
SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end, branch_id, sum(static_rows) AS pairs
FROM w JOIN b USING (branch_id)
WHERE window_start + INTERVAL 10 SECOND <= (SELECT max(timestamp) FROM o) - INTERVAL 5 SECOND
GROUP BY ALL
"""


def _stream(spark: SparkSession, data_dir: str, topic: str, stream: DataFrame | None = None) -> DataFrame:
    use_utc(spark)
    return stream_envelopes(spark, data_dir, topic) if stream is None else stream.where(F.col("topic") == F.lit(topic))


def _landing(spark: SparkSession, name: str) -> tuple[str, str, str]:
    ensure_database(spark)
    landing, quarantine = run_table_name(f"{name}_landed"), run_table_name(f"{name}_quarantine")
    folder = run_folder(spark, name)
    ingest.create_landing_tables(spark, landing, quarantine, folder)
    return landing, quarantine, folder


def _landed(spark: SparkSession, landing: str) -> DataFrame:
    # The stream wrote through its own session; drop this session's cached file listing.
    spark.catalog.refreshTable(landing)
    return spark.table(landing).select(*ingest.LANDED_COLUMNS)


def cash_plan_to_table(
    spark: SparkSession, data_dir: str, stream: DataFrame | None = None, trigger: str | None = None
) -> DataFrame:
    """Decoded cash-plan messages landed in a catalog table, short records quarantined."""
    landing, quarantine, folder = _landing(spark, "cash_plan")
    source = _stream(spark, data_dir, "cash_plan", stream)
    finish(ingest.cash_plans_to_table(source, landing, quarantine, f"{folder}/checkpoint", trigger))
    return _landed(spark, landing)


def cash_plan_ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landing job stopped after its first batch and resumed from its checkpoint until drained.

    The first run reads one file of a folder topic per batch, so it really stops part-way.
    The resumed one takes all that is left together, as a batch has a cost of its own; a final
    restart finds nothing new.
    """
    import time

    landing, quarantine, folder = _landing(spark, "cash_plan_restart")
    topic = f"{folder}/topic"
    mirror_to_folder_topic(_topic_dump(spark, data_dir, "cash_plan"), topic, PACED_RECORDS_PER_PARTITION)
    checkpoint = f"{folder}/checkpoint"

    def writer(max_files: int | None = None):
        stream = stream_folder_topic(spark, topic, "cash_plan", max_files_per_trigger=max_files)

        def write(batch: DataFrame, batch_id: int) -> None:
            ingest.land_batch(batch, landing, quarantine).unpersist()

        return stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)

    # Idle after its first batch: with a short interval the next would begin before it could be stopped.
    first = writer(max_files=1).trigger(processingTime="1 hour").start()
    deadline = time.monotonic() + 120
    while first.isActive and not first.recentProgress and time.monotonic() < deadline:
        time.sleep(0.2)
    stop_between_batches(first)
    run(writer())
    run(writer())
    return _landed(spark, landing)


def _topic_dump(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    from branchflow.sources.topics import read_envelopes

    return read_envelopes(spark, data_dir, topic)


def cash_plan_paced_ingest(spark: SparkSession, data_dir: str, trigger: str = "5 seconds") -> DataFrame:
    """Backlog drained in micro-batches of up to 10,000 records of every partition on a 5 s trigger.

    Records per (batch, partition) are returned; the landed rows equal those of
    the plain landing job.
    """
    landing, quarantine, folder = _landing(spark, "cash_plan_paced")
    topic = f"{folder}/topic"
    mirror_to_folder_topic(_topic_dump(spark, data_dir, "cash_plan"), topic, PACED_RECORDS_PER_PARTITION)
    counts = f"{folder}/batch_counts"
    stream = stream_folder_topic(spark, topic, "cash_plan", max_files_per_trigger=1)
    finish(ingest.cash_plans_to_table(stream, landing, quarantine, f"{folder}/checkpoint", trigger,
                                      after_batch=ingest.paced_counts_writer(counts)))
    return read_batches(spark, counts).select(F.col("batch_id").cast("bigint"), "partition", "records")


def cash_plan_offset_ledger(
    spark: SparkSession, data_dir: str, ledger: str | None = None, stream: DataFrame | None = None,
    trigger: str | None = None,
) -> DataFrame:
    """Landed cash plans with a per-partition ledger of the next offset to read.

    The ledger is written after each batch's records; on start, each partition
    is read from its ledger offset (0 when it has none). ``stream`` replaces the
    topic folder of ``data_dir`` as the source.
    """
    landing, quarantine, folder = _landing(spark, "cash_plan_ledger")
    ledger = ledger or f"{folder}/ledger"
    saved = _read_ledger(spark, ledger)
    stream = ingest.resume_from_ledger(_stream(spark, data_dir, "cash_plan", stream), saved)
    finish(ingest.cash_plans_to_table(stream, landing, quarantine, f"{folder}/checkpoint", trigger,
                                      after_batch=ingest.ledger_writer(ledger)))
    return keyed.current(spark, ledger).select(
        "topic", "partition", F.col("next_offset").cast("bigint")
    )


def _read_ledger(spark: SparkSession, path: str) -> DataFrame | None:
    """The saved next offsets, or None before the first batch has written any."""
    from pyspark.errors import AnalysisException

    try:
        return keyed.current(spark, path).select("topic", "partition", "next_offset")
    except AnalysisException:
        return None


def cash_plan_to_jdbc(
    spark: SparkSession, data_dir: str, url: str | None = None, table: str | None = None,
    properties: dict[str, str] | None = None, stream: DataFrame | None = None, trigger: str | None = None,
) -> DataFrame:
    """Decoded cash plans bulk-appended per batch to a relational table; a replayed batch adds no row twice.

    Without a URL an in-memory Derby database inside this JVM is used, which
    only a local session can reach.
    """
    url = url or local_database_url(spark)
    table = table or f"CASH_PLAN_{uuid.uuid4().hex[:8].upper()}"
    checkpoint = checkpoint_folder(spark, "cash_plan_jdbc")
    source = _stream(spark, data_dir, "cash_plan", stream)
    finish(ingest.cash_plans_to_jdbc(source, url, table, checkpoint, properties, trigger))
    back = read_jdbc(spark, url, table, properties)
    return back.select(*[F.col(c) for c in ingest.LANDED_COLUMNS])


def cash_plan_to_hashes(
    spark: SparkSession, data_dir: str, stream: DataFrame | None = None, trigger: str | None = None
) -> DataFrame:
    """One keyed hash per cash-plan record with five fields, last write winning."""
    folder = run_folder(spark, "cash_plan_hashes")
    source = _stream(spark, data_dir, "cash_plan", stream)
    finish(ingest.cash_plans_to_hashes(source, f"{folder}/store", f"{folder}/audit", f"{folder}/checkpoint", trigger=trigger))
    return ingest.resolve_hashes(keyed.current(spark, f"{folder}/store"))


def cash_plan_upsert_documents(
    spark: SparkSession, data_dir: str, stream: DataFrame | None = None, trigger: str | None = None
) -> DataFrame:
    """Cash plans as documents by record id; a replayed or retried record replaces itself."""
    folder = run_folder(spark, "cash_plan_documents")
    source = _stream(spark, data_dir, "cash_plan", stream)
    finish(ingest.cash_plans_to_documents(source, f"{folder}/store", f"{folder}/checkpoint", trigger))
    return keyed.current(spark, f"{folder}/store").select("_id", *ingest.DOCUMENT_FIELDS)


def cash_plan_json_decode(
    spark: SparkSession, data_dir: str, stream: DataFrame | None = None, trigger: str = "5 seconds"
) -> DataFrame:
    """JSON cash-plan messages decoded with a fixed schema, sunk per batch on a 5 s trigger."""
    folder = run_folder(spark, "cash_plan_json")
    decoded = cash_plan_json_decode_batch(_stream(spark, data_dir, "cash_plan_json", stream))
    finish(run(decoded.writeStream.format("parquet").option("path", f"{folder}/out")
               .option("checkpointLocation", f"{folder}/checkpoint"), trigger))
    return spark.read.parquet(f"{folder}/out")


def org_level_stream_to_table(
    spark: SparkSession, data_dir: str, stream: DataFrame | None = None, trigger: str | None = None
) -> DataFrame:
    """Streamed organisation rows landed in a catalog table partitioned by their day field."""
    ensure_database(spark)
    table = run_table_name("org_levels_landed")
    folder = run_folder(spark, "org_levels_landed")
    spark.sql(
        f"CREATE TABLE {table} (partition int, offset bigint, "
        + ", ".join(f"{c} string" for c in ORG_LEVEL_FIELDS)
        + f") USING parquet PARTITIONED BY (day) LOCATION '{folder}/table'"
    )
    finish(ingest.org_levels_to_table(_stream(spark, data_dir, "org_level", stream), table, f"{folder}/checkpoint", trigger))
    spark.catalog.refreshTable(table)
    return spark.table(table).select("partition", "offset", "branch_id", "branch_name", "adm_branch_id", "day")


def _words(spark: SparkSession, data_dir: str, stream: DataFrame | None) -> DataFrame:
    return windows.word_values(_stream(spark, data_dir, "words", stream))


def word_sliding_counts(
    spark: SparkSession, data_dir: str, stream: DataFrame | None = None, trigger: str | None = None
) -> DataFrame:
    """Counts of each word message in 10 s windows sliding by 5 s (complete mode, no watermark)."""
    folder = run_folder(spark, "word_sliding")
    counts = windows.sliding_counts(_words(spark, data_dir, stream), "timestamp", ["word"], "10 seconds", "5 seconds")
    finish(windows.complete_counts_to_folder(counts, f"{folder}/snapshots", f"{folder}/checkpoint", trigger))
    return windows.latest_snapshot(read_batches(spark, f"{folder}/snapshots"))


def _watermarked_words(
    spark: SparkSession, data_dir: str, name: str, stream: DataFrame | None, trigger: str | None
) -> DataFrame:
    folder = run_folder(spark, name)
    counts = windows.sliding_counts(
        _words(spark, data_dir, stream), "timestamp", ["word"], "10 seconds", "5 seconds", delay="10 seconds"
    )
    finish(windows.counts_to_folder(counts, f"{folder}/out", f"{folder}/checkpoint", trigger))
    return spark.read.parquet(f"{folder}/out")


def word_watermarked_counts(
    spark: SparkSession, data_dir: str, stream: DataFrame | None = None, trigger: str = "10 seconds"
) -> DataFrame:
    """Sliding-window word counts emitted once per window after a 10 s watermark closes it."""
    return _watermarked_words(spark, data_dir, "word_watermarked", stream, trigger)


def word_counts_to_files(
    spark: SparkSession, data_dir: str, stream: DataFrame | None = None, trigger: str | None = None
) -> DataFrame:
    """Closed-window word counts appended to Parquet files, restart-safe."""
    return _watermarked_words(spark, data_dir, "word_files", stream, trigger)


def word_counts_to_hashes(
    spark: SparkSession, data_dir: str, stream: DataFrame | None = None, trigger: str | None = None
) -> DataFrame:
    """Sliding-window word counts served from a keyed store: key word, field window start, value count."""
    folder = run_folder(spark, "word_hashes")
    counts = windows.sliding_counts(_words(spark, data_dir, stream), "timestamp", ["word"], "10 seconds", "5 seconds")
    finish(windows.counts_to_hashes(
        counts, F.col("word"), F.date_format("window_start", "yyyy-MM-dd HH:mm:ss"), F.col("n").cast("string"),
        f"{folder}/store", f"{folder}/checkpoint", trigger,
    ))
    return keyed.current(spark, f"{folder}/store").select("key", "field", "value")


def face_trans_batch_join(
    spark: SparkSession, data_dir: str, stream: DataFrame | None = None, trigger: str | None = None
) -> DataFrame:
    """Face and transaction logs of the scenario topic joined within each micro-batch."""
    folder = run_folder(spark, "face_trans_batches")
    source = _stream(spark, data_dir, "scenario_log", stream)
    finish(joins.join_within_batches(source, f"{folder}/pairs", f"{folder}/checkpoint", trigger))
    return read_batches(spark, f"{folder}/pairs")


def face_trans_stream_join(
    spark: SparkSession, data_dir: str, stream: DataFrame | None = None, trigger: str | None = None
) -> DataFrame:
    """Face and transaction logs joined across batches on ScenarioInstanceId (append mode)."""
    folder = run_folder(spark, "face_trans_pairs")
    pairs = joins.stream_pairs(_stream(spark, data_dir, "scenario_log", stream))
    finish(run(pairs.writeStream.outputMode("append").format("parquet").option("path", f"{folder}/pairs")
               .option("checkpointLocation", f"{folder}/checkpoint"), trigger))
    return spark.read.parquet(f"{folder}/pairs")


def face_trans_join_counts(
    spark: SparkSession, data_dir: str, stream: DataFrame | None = None, trigger: str | None = None
) -> DataFrame:
    """Running number of pairs of face and transaction records per scenario instance."""
    folder = run_folder(spark, "face_trans_counts")
    source = _stream(spark, data_dir, "scenario_log", stream)
    finish(joins.side_counts_per_batch(source, f"{folder}/counts", f"{folder}/checkpoint", trigger))
    return joins.pair_counts(read_batches(spark, f"{folder}/counts"))


def unpaired_scenario_records(
    spark: SparkSession, data_dir: str, stream: DataFrame | None = None, trigger: str | None = None
) -> DataFrame:
    """Scenario instances whose face check has no transaction, or whose transaction has no face check, so far."""
    folder = run_folder(spark, "scenario_sides")
    source = _stream(spark, data_dir, "scenario_log", stream)
    finish(joins.side_counts_per_batch(source, f"{folder}/counts", f"{folder}/checkpoint", trigger))
    return joins.unpaired(read_batches(spark, f"{folder}/counts"))


SCENARIO_DEADLINE_WATCH_SQL = """
WITH k AS (SELECT decode(key) AS key, string_split(decode(value), '|') AS p, timestamp FROM envelopes WHERE topic = 'scenario_log' AND key IS NOT NULL),
r AS (SELECT p[22] AS id, timestamp AS face, NULL AS trans FROM k WHERE starts_with(key, 'facerecglog') AND len(p) >= 32
      UNION ALL SELECT p[11], NULL, timestamp FROM k WHERE starts_with(key, 'transactionlog') AND len(p) >= 30)
SELECT id AS scenario_instance_id, min(face) AS face_at, min(trans) AS transaction_at,
       CASE WHEN min(trans) IS NULL THEN 'no_transaction' WHEN min(face) IS NULL THEN 'no_face'
            WHEN abs(epoch_us(min(face)) - epoch_us(min(trans))) <= 600000000 THEN 'in_time' ELSE 'late' END AS outcome
FROM r GROUP BY id
"""


def scenario_deadline_watch(
    spark: SparkSession, data_dir: str, limit_seconds: int = 600, stream: DataFrame | None = None, trigger: str | None = None
) -> DataFrame:
    """Whether each scenario instance had both its face check and its transaction within ten minutes.

    Reports are appended to files as records arrive and deadlines pass; the last one on each
    instance is returned. An instance still waiting when the topic ends counts as incomplete.
    """
    folder = run_folder(spark, "scenario_deadlines")
    reports = joins.watched_scenarios(_stream(spark, data_dir, "scenario_log", stream), limit_seconds)
    finish(run(reports.writeStream.format("parquet").option("path", f"{folder}/reports").option("checkpointLocation", f"{folder}/checkpoint"), trigger))
    last = deadlines.last_reports(spark.read.parquet(f"{folder}/reports"))
    missing = F.when(F.col("first_at").isNull(), "no_face").when(F.col("second_at").isNull(), "no_transaction")
    return last.select(
        F.col("key").alias("scenario_instance_id"), F.col("first_at").alias("face_at"), F.col("second_at").alias("transaction_at"),
        F.coalesce(missing, "outcome").alias("outcome"),
    )


WORD_TABLE = 'CREATE TABLE words ("partition" INT, "offset" INT, event_time TEXT, word TEXT, n INT, PRIMARY KEY ("partition", "offset"))'
WORD_ROWS = "partition int, offset long, event_time string, word string, n int"


def word_messages_row_writer(
    spark: SparkSession, data_dir: str, writer: Any | None = None, read_back: Callable[[], DataFrame] | None = None,
    stream: DataFrame | None = None, trigger: str = "10 seconds",
) -> DataFrame:
    """Every word message written row by row to a table, once however often it is delivered.

    ``writer`` is any object with ``open``, ``process`` and ``close`` as ``foreach`` calls them,
    and ``read_back`` returns what its table holds then. A replayed row must change nothing:
    (partition, offset) is its key. Without them a local session writes to an SQLite file.
    """
    if writer is None:
        connect = local_database(spark, "word_rows", WORD_TABLE)
        writer = DbApiRowWriter(connect, "INSERT OR IGNORE INTO words VALUES (?, ?, ?, ?, ?)", ["partition", "offset", "event_time", "word", "n"])
        read_back = partial(read_rows, spark, connect, 'SELECT * FROM words WHERE "offset" % ? = ?', WORD_ROWS)
    rows = _stream(spark, data_dir, "words", stream).select(
        "partition", "offset", F.date_format("timestamp", "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("event_time"),
        text_of("value").alias("word"), F.lit(1).alias("n"),
    )
    finish(stream_to_writer(rows, writer, checkpoint_folder(spark, "word_rows"), trigger=trigger))
    return read_back().withColumn("event_time", F.to_timestamp("event_time"))


def _transaction_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table(spark, data_dir, "trans_files").where(F.col("file_name").startswith("transaction_log/"))
    parts = lines.select("file_name", "line_no", split_fields("line", "|").alias("_parts"))
    return parts.where(F.size("_parts") >= joins.TRANSACTION_FIELDS).select(
        "file_name", "line_no", field(F.col("_parts"), joins.TRANSACTION_KEY_AT).alias("scenario_instance_id")
    )


def face_log_file_join(
    spark: SparkSession, data_dir: str, stream: DataFrame | None = None, trigger: str | None = None
) -> DataFrame:
    """Streamed face logs matched against transaction-log files re-read by every batch."""
    folder = run_folder(spark, "face_file_pairs")
    finish(joins.join_with_files(
        _stream(spark, data_dir, "scenario_log", stream), lambda: _transaction_log_lines(spark, data_dir),
        f"{folder}/pairs", f"{folder}/checkpoint", trigger,
    ))
    return read_batches(spark, f"{folder}/pairs").drop("batch_id")


def _bsms_branch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table(spark, data_dir, "trans_files").where(F.col("file_name").startswith("bsms_trans/"))
    split = with_fields(lines, "line", BSMS_TRANS_FIELDS, "|").where(F.size("_parts") >= len(BSMS_TRANS_FIELDS))
    return split.groupBy(F.col("BranchID").alias("branch_id")).agg(F.count(F.lit(1)).alias("static_rows"))


def _org_branches(spark: SparkSession, data_dir: str, stream: DataFrame | None) -> DataFrame:
    rows = _stream(spark, data_dir, "org_level", stream)
    return rows.select(
        "partition", "offset", "timestamp",
        field(split_fields(text_of("value"), "|"), 6).alias("branch_id"),
    )


def org_branch_batch_counts(
    spark: SparkSession, data_dir: str, stream: DataFrame | None = None, trigger: str | None = None
) -> DataFrame:
    """Per micro-batch, joined pairs of streamed organisation rows and filed BSMS lines per branch."""
    folder = run_folder(spark, "org_branch_batches")
    finish(joins.branch_pair_counts_per_batch(
        _org_branches(spark, data_dir, stream), lambda: _bsms_branch_counts(spark, data_dir),
        f"{folder}/counts", f"{folder}/checkpoint", trigger,
    ))
    return read_batches(spark, f"{folder}/counts").select(F.col("batch_id").cast("bigint"), "branch_id", "pairs")


def org_branch_windowed_counts(
    spark: SparkSession, data_dir: str, stream: DataFrame | None = None, trigger: str | None = None
) -> DataFrame:
    """Organisation rows joined with filed BSMS lines by branch, pairs counted in sliding windows."""
    folder = run_folder(spark, "org_branch_windows")
    counts = joins.windowed_branch_pairs(
        _org_branches(spark, data_dir, stream), _bsms_branch_counts(spark, data_dir),
        "10 seconds", "5 seconds", "5 seconds",
    )
    finish(windows.counts_to_folder(counts, f"{folder}/out", f"{folder}/checkpoint", trigger))
    return spark.read.parquet(f"{folder}/out")
