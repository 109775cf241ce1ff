"""Starting, draining and stopping streaming queries.

A job's checkpoint holds its source progress and state; restarting with the
same checkpoint resumes after the last committed batch. Sinks used with
``foreachBatch`` are idempotent, so a batch replayed after a crash between its
write and its commit leaves the same result as one delivery.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from branchflow.session import run_folder


def checkpoint_folder(spark: SparkSession, name: str) -> str:
    return f"{run_folder(spark, name)}/checkpoint"


def with_trigger(writer: DataStreamWriter, trigger: str | None) -> DataStreamWriter:
    """``None`` drains what is available and stops; otherwise a fixed processing-time trigger."""
    if trigger is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def run(writer: DataStreamWriter, trigger: str | None = None) -> StreamingQuery:
    """Start a query on its trigger and leave it running, or drain what is there without one.

    With an interval such as ``"10 seconds"`` the query goes on until it is stopped; the
    caller gets it back at once. Without a trigger it ends by itself, and its error, if
    any, is raised here.
    """
    query = with_trigger(writer, trigger).start()
    if trigger is None:
        query.awaitTermination()
    return query


def finish(query: StreamingQuery) -> StreamingQuery:
    """Let a query process what has arrived so far, then stop it cleanly; raises its error."""
    if query.isActive:
        query.processAllAvailable()
        query.stop()
    if query.exception() is not None:
        raise query.exception()
    return query


def stop_between_batches(query: StreamingQuery, timeout_seconds: float = 120.0) -> None:
    """Stop a query once no batch is running, so the batch in flight finishes first.

    After the timeout the query is stopped anyway; the sinks here are
    idempotent, so an interrupted batch is simply replayed on restart.
    """
    deadline = time.monotonic() + timeout_seconds
    while query.isActive and query.status.get("isTriggerActive") and time.monotonic() < deadline:
        time.sleep(0.1)
    query.stop()


def preview(stream: DataFrame, mode: str = "append", rows: int = 20, trigger: str | None = None) -> StreamingQuery:
    """Print each batch's result to the driver's console (for inspection, not for data)."""
    return run(
        stream.writeStream.outputMode(mode).format("console").option("numRows", str(rows)).option("truncate", "false"),
        trigger,
    )


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Append one micro-batch's rows under ``batch_id=<n>/attempt=<id>`` (nothing is overwritten).

    A replay of the batch adds a second, identical attempt; readers keep one
    attempt per batch (see :func:`read_batches`).
    """
    attempt = f"{time.time_ns()}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(f"{path}/batch_id={batch_id}/attempt={attempt}")


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """All batches written by :func:`write_batch`, one attempt per batch."""
    from pyspark.sql import functions as F

    written = spark.read.parquet(path)
    chosen = written.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    return written.join(F.broadcast(chosen), ["batch_id", "attempt"], "left_semi").drop("attempt")
