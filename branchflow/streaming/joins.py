"""Stream joins: within one micro-batch, across batches, and against re-read files.

* within a batch (``foreachBatch``): pairs whose two records land in different
  batches are missed, by design of that mode;
* stream-stream: Spark keeps both sides in state, so a pair is found whichever batches
  its records arrive in; a watermark and a bound on their distance in time are optional
  and let it drop old state at the price of later pairs;
* stream-static: the static side is re-read by every batch, so changed files
  are seen; the static side is pre-aggregated where only counts are needed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from branchflow.functions.records import field, split_fields, text_of
from branchflow.operators.messages import FACE_PREFIX, TRANSACTION_PREFIX
from branchflow.streaming.deadlines import complete_in_time
from branchflow.streaming.runner import run, write_batch

FACE_FIELDS, FACE_KEY_AT = 32, 21
TRANSACTION_FIELDS, TRANSACTION_KEY_AT = 30, 10


def scenario_records(stream: DataFrame, prefix: str, min_fields: int, key_at: int) -> DataFrame:
    """Records of one type from the scenario topic with their join key and first field."""
    rows = stream.where(F.col("topic") == "scenario_log").select(
        "partition", "offset", "timestamp", text_of("key").alias("_key"),
        split_fields(text_of("value"), "|").alias("_parts"),
    )
    return rows.where(F.col("_key").startswith(prefix) & (F.size("_parts") >= min_fields)).select(
        "partition", "offset", "timestamp",
        field(F.col("_parts"), key_at).alias("scenario_instance_id"),
        field(F.col("_parts"), 0).alias("increase_flag"),
    )


def faces(stream: DataFrame) -> DataFrame:
    return scenario_records(stream, FACE_PREFIX, FACE_FIELDS, FACE_KEY_AT)


def transactions(stream: DataFrame) -> DataFrame:
    return scenario_records(stream, TRANSACTION_PREFIX, TRANSACTION_FIELDS, TRANSACTION_KEY_AT)


def pair_columns() -> list:
    """Output columns of a face (alias f) and transaction (alias t) pair."""
    return [
        F.col("f.scenario_instance_id").alias("scenario_instance_id"),
        F.col("f.partition").alias("face_partition"), F.col("f.offset").alias("face_offset"),
        F.col("t.partition").alias("trans_partition"), F.col("t.offset").alias("trans_offset"),
        F.col("f.increase_flag").alias("increase_flag"),
    ]


def join_pairs(face: DataFrame, trans: DataFrame) -> DataFrame:
    f, t = face.alias("f"), trans.alias("t")
    return f.join(t, F.col("f.scenario_instance_id") == F.col("t.scenario_instance_id")).select(*pair_columns())


def join_within_batches(stream: DataFrame, path: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Per micro-batch: split the scenario topic and join face and transaction records of that batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(join_pairs(faces(batch), transactions(batch)), path, batch_id)
        batch.unpersist()

    return run(stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), trigger)


def stream_pairs(stream: DataFrame, delay: str | None = None, within: str | None = None) -> DataFrame:
    """Face and transaction records joined across batches (append mode).

    By default every pair is found and all records stay in state. ``delay`` is a watermark
    on both sides and ``within`` the longest time between a pair's messages; together they
    let Spark forget older records, and pairs beyond them are then lost.
    """
    face, trans = faces(stream), transactions(stream)
    if delay is not None:
        face, trans = face.withWatermark("timestamp", delay), trans.withWatermark("timestamp", delay)
    face, trans = face.alias("f"), trans.alias("t")
    condition = F.col("f.scenario_instance_id") == F.col("t.scenario_instance_id")
    if within is not None:
        condition = condition & F.col("t.timestamp").between(
            F.col("f.timestamp") - F.expr(f"INTERVAL {within}"), F.col("f.timestamp") + F.expr(f"INTERVAL {within}")
        )
    return face.join(trans, condition).select(*pair_columns())


def side_counts_per_batch(stream: DataFrame, path: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Store how many face and transaction records each batch has per scenario instance."""

    def write(batch: DataFrame, batch_id: int) -> StreamingQuery:
        face, trans = faces(batch).withColumn("faces", F.lit(1)), transactions(batch).withColumn("transactions", F.lit(1))
        both = face.unionByName(trans, allowMissingColumns=True).where(F.col("scenario_instance_id").isNotNull())
        counts = both.groupBy("scenario_instance_id").agg(
            F.count("faces").alias("faces"), F.count("transactions").alias("transactions"), F.min("timestamp").alias("first_at")
        )
        write_batch(counts, path, batch_id)

    return run(stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), trigger)


def pair_counts(side_counts: DataFrame) -> DataFrame:
    """Pairs per scenario instance: its face records times its transaction records so far.

    No pair is formed and no record kept, so the cost follows the records, not the pairs.
    """
    pairs = (F.sum("faces") * F.sum("transactions")).alias("pairs")
    return side_counts.groupBy("scenario_instance_id").agg(pairs).where("pairs > 0")


def unpaired(side_counts: DataFrame) -> DataFrame:
    """Scenario instances with records of only one kind so far, and which kind is missing."""
    totals = side_counts.groupBy("scenario_instance_id").agg(
        F.sum("faces").alias("faces"), F.sum("transactions").alias("transactions"), F.min("first_at").alias("first_at")
    )
    missing = F.when(F.col("faces") == 0, "face").when(F.col("transactions") == 0, "transaction")
    return totals.withColumn("missing", missing).where("missing IS NOT NULL").select(
        "scenario_instance_id", "missing", (F.col("faces") + F.col("transactions")).alias("records"), "first_at"
    )


def join_with_files(
    stream: DataFrame, read_files: Callable[[], DataFrame], path: str, checkpoint: str, trigger: str | None = None
) -> StreamingQuery:
    """Face records of each batch matched with the file side as it is when the batch runs."""

    def write(batch: DataFrame, batch_id: int) -> None:
        face = faces(batch).alias("f")
        lines = read_files().alias("l")
        pairs = face.join(lines, F.col("f.scenario_instance_id") == F.col("l.scenario_instance_id")).select(
            F.col("f.scenario_instance_id"), F.col("f.partition").alias("face_partition"),
            F.col("f.offset").alias("face_offset"), "l.file_name", "l.line_no", F.col("f.increase_flag"),
        )
        write_batch(pairs, path, batch_id)

    return run(stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), trigger)


def branch_pair_counts_per_batch(
    stream: DataFrame, static_counts: Callable[[], DataFrame], path: str, checkpoint: str, trigger: str | None = None
) -> StreamingQuery:
    """Per batch: joined (stream row, static row) pairs per branch.

    The static side is counted per branch first (re-read each batch), so the
    pairs are the stream rows' sum of static counts rather than materialised pairs.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        pairs = batch.join(static_counts(), "branch_id").groupBy("branch_id").agg(F.sum("static_rows").alias("pairs"))
        write_batch(pairs, path, batch_id)

    return run(stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), trigger)


def windowed_branch_pairs(
    stream: DataFrame, static_counts: DataFrame, size: str, slide: str, delay: str
) -> DataFrame:
    """Stream-static join by branch, then pair counts per branch in sliding windows (append mode)."""
    joined = stream.withWatermark("timestamp", delay).join(static_counts, "branch_id")
    counts = joined.groupBy(F.window("timestamp", size, slide), "branch_id").agg(F.sum("static_rows").alias("pairs"))
    return counts.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "branch_id", "pairs"
    )


def watched_scenarios(stream: DataFrame, limit_seconds: int) -> DataFrame:
    """Reports on whether face checks (first) and transactions (second) of an instance come in time."""
    rows = stream.where(F.col("topic") == "scenario_log").select("timestamp", text_of("key").alias("_key"), split_fields(text_of("value"), "|").alias("_parts"))
    is_record = lambda prefix, fields: F.col("_key").startswith(prefix) & (F.size("_parts") >= fields)
    is_face = is_record(FACE_PREFIX, FACE_FIELDS)
    instance = F.when(is_face, field(F.col("_parts"), FACE_KEY_AT)).when(is_record(TRANSACTION_PREFIX, TRANSACTION_FIELDS), field(F.col("_parts"), TRANSACTION_KEY_AT))
    records = rows.select("timestamp", instance.alias("scenario_instance_id"), is_face.alias("is_face"))
    return complete_in_time(records, "scenario_instance_id", "timestamp", F.col("is_face"), limit_seconds)
