"""A keyed store on shared files: upserts that replace only the buckets they touch.

Keys are dealt out to buckets by their hash. An upsert merges its rows with those of their
buckets and writes these buckets anew, into a folder of its own; the others stay as they are.
Which folder holds which bucket is written down last, as a list in a single file. That file is
there as a whole or not at all, so what a failed run left half-written is never read, and a
replayed batch leads to the same state. Earlier folders stay for readers that still use them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "_batch"
ORDER = "_order"
DELETED = "_deleted"
BUCKET = "_bucket"
BUCKETS = 16
NO_ROWS = -1  # stands in the list for an empty folder, which keeps the columns of a store without rows


def _folders(spark: SparkSession, path: str) -> tuple[int, dict[int, str]]:
    """The number of the latest list and its folder for each bucket; there are few of both."""
    lists = spark.read.parquet(f"{path}/lists")
    latest = lists.agg(F.max("number")).first()[0]
    return latest, {row["bucket"]: row["folder"] for row in lists.where(F.col("number") == latest).collect()}


def version(spark: SparkSession, path: str) -> int:
    """How many upserts the store has taken in; 0 before the first."""
    try:
        return _folders(spark, path)[0]
    except AnalysisException:
        return 0


def _winners(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key the row with the greatest (order, batch), deleted ones included."""
    payload = [c for c in rows.columns if c not in keys]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*payload), F.struct(ORDER, BATCH)).alias("_best")).select(*keys, "_best.*")


def upsert(
    df: DataFrame, path: str, keys: Sequence[str], order: Sequence[Column], batch_id: int, deleted: Column | None = None, buckets: int = BUCKETS
) -> None:
    """Keep the latest row per key among those of this batch and of the store.

    ``order`` decides (greatest wins, then the later batch) and is stored with the row.
    ``deleted`` marks rows whose key should disappear. ``buckets`` stays the same for a store;
    take so many that one of them is a small part of a batch's work.
    """
    spark, folder = df.sparkSession, f"{path}/rows/{uuid.uuid4().hex}"
    marks = {ORDER: F.struct(*order), DELETED: F.lit(False) if deleted is None else deleted, BATCH: F.lit(batch_id).cast("long")}
    new = _winners(df.select("*", *[mark.alias(name) for name, mark in marks.items()]), keys)
    bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")
    new = new.withColumn(BUCKET, bucket).persist()
    touched = [row[0] for row in new.select(BUCKET).distinct().collect()]
    try:
        number, folders = _folders(spark, path)
    except AnalysisException:  # a new store
        number, folders = 0, {NO_ROWS: f"{folder}-empty"}
        new.drop(BUCKET).limit(0).write.parquet(folders[NO_ROWS])
    held = [folders[b] for b in touched if b in folders]
    rows = new.drop(BUCKET)
    if held:
        rows = rows.unionByName(spark.read.schema(rows.schema).parquet(*held))
    _winners(rows, keys).withColumn(BUCKET, bucket).hint("rebalance", BUCKET).write.partitionBy(BUCKET).parquet(folder)
    folders |= {b: f"{folder}/{BUCKET}={b}" for b in touched}
    listed = spark.createDataFrame([(number + 1, b, f) for b, f in folders.items()], "number long, bucket int, folder string")
    listed.coalesce(1).write.mode("append").parquet(f"{path}/lists")
    new.unpersist()


def current(spark: SparkSession, path: str) -> DataFrame:
    """The store's rows, one per key, without the deleted ones. Raises AnalysisException before the first upsert."""
    _, folders = _folders(spark, path)
    return spark.read.parquet(*folders.values()).where(~F.col(DELETED)).drop(DELETED, ORDER, BATCH)
