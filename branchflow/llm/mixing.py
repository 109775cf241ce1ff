"""Mixing sources to target weights with hash thresholds.

Each document gets a fixed hash; a source's share of the mix is the set of its documents
below a threshold on that hash. The threshold comes from histograms of words by source
and hash bucket: the bucket in which the running sum crosses the target is found, and only
that bucket is split further. Nothing is sorted, and reruns select the same documents.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from branchflow.llm.common import stored, word_count
from branchflow.sources.tables import read_table

# Weights of the sources in the order of their names (NULL last), repeating.
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
# Words in the mix as a share of all words, and how often one document may be used.
SHARE = 1.5
REPEATS = 2
# Hashes have 60 bits; each round of the histogram resolves 12 of them.
HASH_BITS = 60
ROUND_BITS = 12
ROUNDS = 4


def _position(key: Column) -> Column:
    """Where a document stands in its source's order of selection: 60 hash bits."""
    return F.shiftrightunsigned(F.xxhash64(key, F.lit("mix")), 64 - HASH_BITS)


def source_targets(totals: DataFrame, weights: Sequence[float], share: float, repeats: int) -> DataFrame:
    """Add ``target`` to a table of ``source, source_size`` with one row per source.

    Targets follow the weights but stop at ``repeats`` times the source's size; what is
    cut off is shared out again by weight. That is one common level: a source gets the
    smaller of its limit and ``level * weight``. With sources ordered by limit / weight,
    the level is the largest of (budget - limits so far) / (weights still open).
    """
    everything = Window.partitionBy()
    by_name = everything.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    limited = totals.select("source", "source_size", weight.alias("w"), (F.lit(float(repeats)) * F.col("source_size")).alias("limit"))
    by_limit = everything.orderBy(F.col("limit") / F.col("w"), F.col("source").asc_nulls_last())
    earlier, onward = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    open_level = (
        F.lit(float(share)) * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))
    ) / F.sum("w").over(onward)
    return limited.withColumn("open_level", open_level).select(
        "source", "source_size", F.least("limit", F.max("open_level").over(everything) * F.col("w")).alias("target")
    )


def mix_thresholds(
    sized: DataFrame,
    key: str = "doc_id",
    weights: Sequence[float] = SOURCE_WEIGHTS,
    share: float = SHARE,
    repeats: int = REPEATS,
) -> DataFrame:
    """One row per source: ``source, source_size, target, whole, cutoff``.

    ``sized`` has the key, ``source`` and ``size`` of each document. A document is used
    ``whole`` times, and once more if its position is below ``cutoff``.
    """
    rows = sized.select("source", "size", _position(F.col(key)).alias("position"))
    totals = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = (
        source_targets(totals, weights, share, repeats)
        .withColumn("whole", whole)
        .withColumn("need", F.col("target") - F.col("whole") * F.col("source_size"))
        .withColumn("cutoff", F.lit(0).cast("long"))
    )

    def refine(state: DataFrame, step: int) -> DataFrame:
        """Move each cutoff to the start of the bucket that crosses what is still needed."""
        shift = HASH_BITS - ROUND_BITS * (step + 1)
        state = stored(state, "mix-thresholds").alias("s")
        same = F.col("r.source").eqNullSafe(F.col("s.source"))
        inside = F.shiftright("position", shift + ROUND_BITS) == F.shiftright("cutoff", shift + ROUND_BITS)
        histogram = (
            rows.alias("r").join(state, same & inside)
            .groupBy(F.col("r.source").alias("source"), F.shiftright("position", shift).alias("bucket"))
            .agg(F.sum("size").alias("words"), F.first("need").alias("limit"))
        )
        running = Window.partitionBy("source").orderBy("bucket")
        crossing = (
            histogram.withColumn("upto", F.sum("words").over(running))
            .where(F.col("upto") > F.col("limit"))
            .groupBy("source")
            .agg(F.min_by(F.struct("bucket", "upto", "words"), "bucket").alias("at"))
        )
        start = F.shiftleft(F.col("at.bucket"), shift)
        left = F.col("need") - (F.col("at.upto") - F.col("at.words"))
        if step == ROUNDS - 1:  # the last bucket is taken whole where that comes nearer to the target
            start = F.when(left * 2 > F.col("at.words"), start + F.lit(1 << shift)).otherwise(start)
        return state.join(crossing.alias("c"), F.col("s.source").eqNullSafe(F.col("c.source")), "left").select(
            "s.source", "source_size", "target", "whole",
            F.coalesce(left, "need").alias("need"), F.coalesce(start, "cutoff").alias("cutoff"),
        )

    return stored(reduce(refine, range(ROUNDS), state).drop("need"), "mix-thresholds")


def mix(df: DataFrame, thresholds: DataFrame, key: str = "doc_id") -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies``, the number of times each document is used.

    The join is on the source only and has one row per source on its right, so documents
    stay where they are as long as that table is small enough for Spark to broadcast.
    """
    added = ["source_size", "target", "copies"]
    df = df.drop(*added)
    limits = thresholds.select(F.col("source").alias("_source"), "source_size", "target", "whole", "cutoff")
    copies = (F.col("whole") + (_position(F.col(key)) < F.col("cutoff")).cast("int")).cast("int")
    return df.join(limits, F.col("source").eqNullSafe(F.col("_source")), "left").withColumn("copies", copies).select(*df.columns, *added)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of each document, with its source's size and target."""
    docs = read_table(spark, data_dir, "documents")
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")
    return mix(sized, mix_thresholds(sized)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).cast("long").alias("taken")
    )
