"""Placing records in weighted shards by rendezvous hashing.

Every shard draws a score from the record's key and its own number; the best score
wins. The place of a record therefore depends on its key and the list of weights
only, and a shard added at the end takes records into itself without moving any
between the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from branchflow.llm.common import stored
from branchflow.session import run_folder
from branchflow.sources.tables import read_table

DOCUMENT_SHARDS = 24
# Rows numbered together by one window; keeps each group far below one task's memory.
BLOCK_ROWS = 4_000


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0 to ``len(weights) - 1``) that wins the key.

    Shard ``i`` scores ``-ln(u) / weights[i]`` with ``u`` uniform in (0, 1) from the
    hash of key and ``i``; the smallest score wins, which gives each shard a share in
    proportion to its weight. A NULL key is a key like any other.
    """
    shards = F.array(*(F.struct(F.lit(i).alias("shard"), F.lit(float(w)).alias("weight")) for i, w in enumerate(weights)))

    def score(s: Column) -> Column:
        u = (F.shiftrightunsigned(F.xxhash64(key, s["shard"]), 11) + F.lit(0.5)) / F.lit(2.0**53)
        return F.struct((-F.log(u) / s["weight"]).alias("score"), s["shard"].alias("shard"))

    return F.array_min(F.transform(shards, score))["shard"]


def assign_shards(df: DataFrame, key: str, weights: Sequence[float], block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``shard`` and ``slot``: the record's place and its gapless number in the shard, from 0.

    A shard may hold far more rows than one task can number, so it is cut into blocks
    by a hash of the whole row. Blocks are counted first (no row moves for that), and
    a row's slot is its number in the block plus the rows of the shard's earlier blocks.
    Equal rows share a shard and take slots in an arbitrary order among themselves.
    """
    df = df.drop("shard", "slot", "_block")
    per_shard = -(-df.count() // max(1, len(weights)))
    blocks = max(1, -(-per_shard // block_rows))
    row_hash = F.xxhash64(*(F.col(f"`{c}`") for c, kind in df.dtypes if not kind.startswith("map")))
    placed = df.withColumns({"shard": rendezvous_shard(F.col(key), weights), "_block": F.pmod(row_hash, F.lit(blocks))})
    before = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored(
        placed.groupBy("shard", "_block").count()
        .select("shard", "_block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset")),
        "shard-offsets",
    )
    in_block = Window.partitionBy("shard", "_block").orderBy(F.col(key))
    return (
        placed.join(offsets, ["shard", "_block"])
        .withColumn("slot", F.col("_offset") + F.row_number().over(in_block) - 1)
        .select(*df.columns, "shard", "slot")
    )


def write_shards(df: DataFrame, path: str, key: str, weights: Sequence[float]) -> DataFrame:
    """Write the records into one folder per shard under ``path`` and return them as read back."""
    placed = assign_shards(df, key, weights)
    placed.write.partitionBy("shard").parquet(path)
    return df.sparkSession.read.schema(placed.schema).parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents into 24 equal shards; size, checksum and place of each, read from the shard files.

    ``grown_shard`` is the document's place if there were one more shard.
    """
    docs = read_table(spark, data_dir, "documents")
    weights = [1.0] * DOCUMENT_SHARDS
    text = F.coalesce(F.col("text"), F.lit(""))
    return write_shards(docs, run_folder(spark, "document-shards"), "doc_id", weights).select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        rendezvous_shard(F.col("doc_id"), [*weights, 1.0]).alias("grown_shard"),
    )
