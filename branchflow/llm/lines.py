"""Removing lines that earlier documents have too, batch after batch.

The lines seen so far are kept as runs: tables of line hashes, bucketed and sorted alike, so
that a new batch is merged with them without moving them. A batch loses the lines that any
run holds and adds a run with its own. Once a level has gathered a few runs, they become one
run of the next level; the number of runs grows only with the logarithm of the batches.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from branchflow.llm.common import bind, stored
from branchflow.session import ensure_database, run_folder, run_table_name
from branchflow.sinks.tables import create_table_as
from branchflow.sources.tables import read_table

BLANKS = " \t\n\v\f\r"
LEAST_CHARS = 10
BATCHES = 6
RUNS_PER_LEVEL = 4
NO_ID = (1 << 63) - 1


def split_lines(text: Column) -> Column:
    """The lines of a text; a NULL or empty one has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_key(line: Column) -> Column:
    """Hash of a line without blanks at its ends and with A-Z lower-cased, NULL if it is too short to count."""
    plain = F.translate(F.btrim(line, F.lit(BLANKS)), ascii_uppercase, ascii_lowercase)
    return bind(plain, lambda key: F.when(F.length(key) >= LEAST_CHARS, F.unhex(F.md5(key.cast("binary")))))


@dataclass
class LineRuns:
    """The hashes of all lines seen so far. ``levels`` names the tables of each level."""

    spark: SparkSession
    buckets: int
    levels: list[list[str]] = field(default_factory=list)

    def add(self, lines: DataFrame) -> DataFrame:
        """Take in a batch of ``key, id, ...`` and return those of its lines that are to go.

        A line stays in the document with the smallest id of the batch that holds it, and
        nowhere if an earlier batch had it.
        """
        new = lines.groupBy("key").agg(F.min("id").alias("first"))
        for table in [table for level in self.levels for table in level]:
            new = new.hint("merge").join(self.spark.table(table).select("key"), "key", "left_anti")
        run = self._write(new, 0)
        kept = self.spark.table(run).toDF("_key", "_first")
        return lines.join(kept, (F.col("key") == F.col("_key")) & (F.col("id") == F.col("_first")), "left_anti")

    def _write(self, run: DataFrame, level: int) -> str:
        """Add a run to a level; a full level is merged into the next. Merged runs stay readable."""
        ensure_database(self.spark)
        table = run_table_name("line_run")
        create_table_as(run.repartition(self.buckets, "key"), table, run_folder(self.spark, "line-run"), bucket_by=["key"], buckets=self.buckets, sort_by=["key"])
        self.levels += [[]] * (level + 1 - len(self.levels))
        full = [*self.levels[level], table]
        self.levels[level] = full
        if len(full) == RUNS_PER_LEVEL:
            self.levels[level] = []
            merged = self.spark.table(full[0])
            for other in full[1:]:
                merged = merged.unionByName(self.spark.table(other))
            self._write(merged, level + 1)
        return table


def _batches(ids: DataFrame, batches: int) -> Column:
    """The batch of each ``id``: batches hold about as many rows each and follow the ids' order."""
    shares = [i / batches for i in range(1, batches)]
    limits = ids.agg(F.percentile_approx("id", shares, 100 * batches)).first()[0] if shares else None
    return sum((F.when(F.col("id") > limit, 1).otherwise(0) for limit in limits or []), F.lit(0))


def without_seen_lines(df: DataFrame, key: str = "doc_id", text: str = "text", batches: int = BATCHES) -> DataFrame:
    """``key, n_lines, n_dropped, kept``: texts without lines that a document with a smaller key has.

    Lines are compared by :func:`line_key`; those too short to count always stay, and so do
    repeats inside one document. Rows with equal keys count as one document, and so do those
    without a key, which come last. Documents are taken in by ascending key, in ``batches``.
    """
    row = {"id": F.coalesce(F.col(key).cast("long"), F.lit(NO_ID)), "digest": F.xxhash64(text)}
    lines = df.select(*[value.alias(name) for name, value in row.items()], F.posexplode(F.transform(split_lines(F.col(text)), line_key)).alias("place", "key"))
    lines = stored(lines.where("key IS NOT NULL").withColumn("batch", _batches(df.select(row["id"].alias("id")), batches)), "lines", ["batch"])
    runs = LineRuns(df.sparkSession, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    dropped = runs.add(lines.where("batch = 0"))
    for batch in range(1, batches):
        dropped = dropped.unionByName(runs.add(lines.where(F.col("batch") == batch)))
    places = dropped.groupBy("id", "digest").agg(F.sort_array(F.collect_set("place")).alias("places")).toDF("_id", "_digest", "_places")

    docs = df.select(F.col(key), F.col(text).alias("_text"), *[value.alias(f"_{name}_") for name, value in row.items()])
    found = docs.join(places, (F.col("_id") == F.col("_id_")) & (F.col("_digest") == F.col("_digest_")), "left")
    return found.select(
        key, F.size(split_lines(F.col("_text"))).cast("long").alias("n_lines"), F.coalesce(F.size("_places"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("_places").isNull(), F.coalesce("_text", F.lit(""))).otherwise(_without(F.col("_text"), F.col("_places"))).alias("kept"),
    )


def _without(text: Column, places: Column) -> Column:
    """A text without the lines at the given ascending places."""
    before = lambda i: F.when(i > 0, F.get(places, i - 1)).otherwise(-1)
    stays = lambda place, i: F.concat(F.array_repeat(F.lit(True), place - before(i) - 1), F.array(F.lit(False)))
    left = lambda mask: F.filter(split_lines(text), lambda line, i: F.coalesce(F.get(mask, i), F.lit(True)))
    return F.array_join(bind(F.flatten(F.transform(places, stays)), left), "\n")


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines of every document repeat earlier ones, and a digest of what is left of it."""
    kept = without_seen_lines(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
