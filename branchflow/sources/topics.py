"""Message topics: the broker itself, or folders of envelope-shaped Parquet.

An envelope has the broker's record layout (key, value, topic, partition,
offset, timestamp, timestampType), so jobs run unchanged on either transport.
A folder topic is read as a file stream; a broker topic needs the Kafka
connector on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchflow.functions.records import ENVELOPE_SCHEMA
from branchflow.operators.positions import row_positions
from branchflow.sources.tables import read_table


def read_envelopes(spark: SparkSession, data_dir: str, topic: str | None = None) -> DataFrame:
    """A landed dump of topic records as a batch table, optionally one topic."""
    df = read_table(spark, data_dir, "envelopes")
    return df.where(F.col("topic") == F.lit(topic)) if topic else df


def stream_envelopes(
    spark: SparkSession,
    folder: str,
    topic: str | None = None,
    file_glob: str | None = "envelopes.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Envelope files of a folder as an unbounded stream (new files are new records).

    What ``file_glob`` names there may be single files or, as large tables are stored, folders of files.
    """
    reader = spark.readStream.schema(ENVELOPE_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # In braces even a plain name is a pattern; without them Spark refuses a path that is a single file.
    df = reader.load(f"{folder.rstrip('/')}/{{{file_glob}}}" if file_glob else folder)
    return df.where(F.col("topic") == F.lit(topic)) if topic else df


def mirror_to_folder_topic(envelopes: DataFrame, path: str, max_records_per_partition: int) -> None:
    """Copy topic records unchanged into a folder topic that can be read at a steady pace.

    Each file holds the next ``max_records_per_partition`` records of every partition, so a
    stream that takes one file per trigger drains all partitions side by side.
    """
    numbered = row_positions(envelopes, ["topic", "partition"], [F.col("offset").asc(), F.col("timestamp").asc()])
    part = F.floor(F.col("_pos") / F.lit(max_records_per_partition))
    numbered.withColumn("_part", part).drop("_pos").repartition("_part").write.partitionBy("_part").parquet(path)


def stream_folder_topic(
    spark: SparkSession, path: str, topic: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A folder topic written by :func:`mirror_to_folder_topic` as a stream."""
    reader = spark.readStream.schema(ENVELOPE_SCHEMA).format("parquet").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.load(path)
    return df.where(F.col("topic") == F.lit(topic)) if topic else df


def read_topics(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: list[str],
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to broker topics as a stream of envelopes (needs the Kafka connector)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()


def read_from_offsets(
    spark: SparkSession, bootstrap_servers: str, topic: str, next_offsets: dict[int, int], partitions: list[int]
) -> DataFrame:
    """Read broker partitions from saved offsets; a partition without one starts at 0."""
    import json

    start = {topic: {str(p): int(next_offsets.get(p, 0)) for p in partitions}}
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("assign", json.dumps({topic: partitions}))
        .option("startingOffsets", json.dumps(start))
        .load()
    )
