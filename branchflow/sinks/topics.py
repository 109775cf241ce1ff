"""Publishing rows as keyed messages, with the partition routing done in Spark.

Routing is a column expression: a NULL key fails the job, pinned keys go to
their fixed partition and every other key to a stable hash of itself, so equal
keys always share a partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def route_partition(key: Column, partitions: int, pinned: dict[str, int] | None = None) -> Column:
    """Topic partition of each message key (Murmur3 hash modulo the partition count)."""
    pinned = {"1": 1} if pinned is None else pinned
    for k, p in pinned.items():
        if not 0 <= p < partitions:
            raise ValueError(f"pinned partition {p} for key {k!r} is outside 0..{partitions - 1}")
    routed = F.pmod(F.hash(key), F.lit(partitions))
    for k, p in pinned.items():
        routed = F.when(key == F.lit(k), F.lit(p)).otherwise(routed)
    return F.when(key.isNull(), F.raise_error(F.lit("message key must not be NULL"))).otherwise(routed).cast("int")


def as_messages(df: DataFrame, key: Column, value: Column, topic: str, partitions: int,
                pinned: dict[str, int] | None = None) -> DataFrame:
    """Rows as (key, value, topic, partition) messages with text key and value."""
    return df.select(
        key.alias("key"), value.alias("value"), F.lit(topic).alias("topic"),
        route_partition(key, partitions, pinned).alias("partition"),
    )


def publish_to_folder(messages: DataFrame, path: str) -> None:
    """Append messages to a folder topic in envelope layout, one sub-folder per partition.

    Offsets are unique and rise with write order within a partition (gaps allowed).
    """
    envelopes = messages.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        "topic",
        "partition",
        F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    envelopes.write.mode("append").partitionBy("topic", "partition").parquet(path)


def publish_to_broker(messages: DataFrame, bootstrap_servers: str) -> None:
    """Write messages to broker topics (needs the Kafka connector); partition taken from the row."""
    messages.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).save()
