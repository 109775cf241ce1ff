"""Event-time window counts over message streams.

Sliding windows are ``window(time, size, slide)``: each row falls in
``size / slide`` windows. Without a watermark the state holds every window for
ever (complete or update mode); with one, closed windows are emitted once in
append mode and their state is dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from branchflow.functions.records import text_of
from branchflow.sinks import keyed
from branchflow.streaming.runner import run, write_batch


def word_values(stream: DataFrame, topic: str = "words") -> DataFrame:
    """Each message value of the topic as one whole word (no splitting, trimming or case folding)."""
    return stream.where(F.col("topic") == F.lit(topic)).select("timestamp", text_of("value").alias("word"))


def sliding_counts(
    stream: DataFrame, time: str, keys: Sequence[str], size: str, slide: str, delay: str | None = None
) -> DataFrame:
    """Row counts per key in windows of ``size`` starting every ``slide``; optional watermark."""
    if delay is not None:
        stream = stream.withWatermark(time, delay)
    counts = stream.groupBy(F.window(time, size, slide), *keys).agg(F.count(F.lit(1)).alias("n"))
    return counts.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), *keys, "n"
    )


def counts_to_folder(counts: DataFrame, path: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Append closed-window counts to a Parquet folder (exactly once, via the file sink's log)."""
    return run(
        counts.writeStream.outputMode("append").format("parquet").option("path", path)
        .option("checkpointLocation", checkpoint),
        trigger,
    )


def complete_counts_to_folder(counts: DataFrame, path: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Complete mode: every batch writes the whole current result as that batch's snapshot."""
    return run(
        counts.writeStream.outputMode("complete")
        .foreachBatch(lambda batch, batch_id: write_batch(batch, path, batch_id))
        .option("checkpointLocation", checkpoint),
        trigger,
    )


def latest_snapshot(batches: DataFrame) -> DataFrame:
    """The snapshot of the last batch among those written by :func:`complete_counts_to_folder`."""
    last = batches.agg(F.max("batch_id").alias("batch_id"))
    return batches.join(F.broadcast(last), "batch_id", "left_semi").drop("batch_id")


def counts_to_hashes(
    counts: DataFrame, key: Column, field: Column, value: Column, store: str, checkpoint: str,
    trigger: str | None = None,
) -> StreamingQuery:
    """Update mode: upsert changed counts on (key, field) of a keyed store each batch.

    Counts only grow, so the greatest value (then the latest batch) wins; a
    replayed batch adds identical candidates and changes nothing.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(key.alias("key"), field.alias("field"), value.alias("value"), F.col("n"))
        keyed.upsert(rows, store, ["key", "field"], [F.col("n")], batch_id)

    return run(counts.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint), trigger)
