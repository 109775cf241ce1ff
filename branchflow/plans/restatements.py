"""Restated daily totals: what late rows, corrections and deletions changed after a day had closed.

The journal is taken in one landing day at a time. A run compares the day's rows with the
stored state of the entries and notes the differences they make to the totals of each
(business day, branch, currency). These notes are small and never altered; every total of
the report is a sum over them: of those up to the business day's own landing day for the
closed totals, of all for the final ones.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from branchflow.functions.text import amount
from branchflow.operators.journal import precise_time, state_order
from branchflow.plans.journal_tables import PRECISE_TIME_SQL
from branchflow.session import ensure_database, run_folder, run_table_name, use_utc
from branchflow.sinks import keyed
from branchflow.sinks.tables import create_table, overwrite_partitions
from branchflow.sources.tables import read_table

TIES = ["branch_id", "currency", "out_amount"]
VERSION = ["inc_flag", "modified_time", *TIES]
KEYS = ["business_day", "branch_id", "currency"]
BUCKETS = 32  # of stored entries; a task holds one bucket of a day's rows and of all that is stored
TOTALS = ["closed_entries", "closed_total", "final_entries", "final_total"]
REPORT_COLUMNS = (
    "branch_id string, currency string, closed_entries bigint, closed_total decimal(28,2), "
    "final_entries bigint, final_total decimal(28,2), business_day date"
)

RESTATED_BRANCH_DAYS_SQL = f"""
WITH v AS (SELECT DISTINCT journal_id, branch_id, currency, out_amount, inc_flag, day, {PRECISE_TIME_SQL} AS t,
                  CASE inc_flag WHEN 'I' THEN 0 WHEN 'U' THEN 1 WHEN 'D' THEN 2 ELSE -1 END AS f FROM journal),
b AS (SELECT DISTINCT CAST(t AS DATE) AS business_day, strftime(t, '%Y%m%d') AS upto FROM v WHERE t IS NOT NULL),
s AS (SELECT b.business_day, v.*, row_number() OVER (PARTITION BY b.business_day, journal_id ORDER BY t DESC NULLS LAST, f DESC,
             branch_id DESC NULLS LAST, currency DESC NULLS LAST, out_amount DESC NULLS LAST) AS rn FROM b JOIN v ON v.day <= b.upto),
l AS (SELECT *, row_number() OVER (PARTITION BY journal_id ORDER BY t DESC NULLS LAST, f DESC,
             branch_id DESC NULLS LAST, currency DESC NULLS LAST, out_amount DESC NULLS LAST) AS rn FROM v),
e AS (SELECT business_day, branch_id, currency, out_amount, 1 AS closed FROM s
      WHERE rn = 1 AND inc_flag <> 'D' AND CAST(t AS DATE) = business_day
      UNION ALL SELECT CAST(t AS DATE), branch_id, currency, out_amount, 0 FROM l WHERE rn = 1 AND inc_flag <> 'D' AND t IS NOT NULL)
SELECT business_day, branch_id, upper(trim(currency)) AS currency, count(*) FILTER (closed = 1) AS closed_entries,
       CAST(coalesce(sum(TRY_CAST(out_amount AS DECIMAL(18,2))) FILTER (closed = 1), 0) AS DECIMAL(28,2)) AS closed_total,
       count(*) FILTER (closed = 0) AS final_entries,
       CAST(coalesce(sum(TRY_CAST(out_amount AS DECIMAL(18,2))) FILTER (closed = 0), 0) AS DECIMAL(28,2)) AS final_total
FROM e GROUP BY 1, 2, 3
"""


@dataclass(frozen=True)
class Books:
    """Where the report and what it grows from are kept.

    ``table`` is the report and ``entries`` the table of all entry versions that were the latest
    when they came. ``differences`` and ``runs`` are folders: of each run's differences, and of
    the list of finished runs. What a run left that isn't listed there counts nowhere.
    """

    entries: str
    differences: str
    runs: str
    table: str


def open_books(spark: SparkSession, folder: str, table: str) -> Books:
    """The books in a folder; their tables are created if they are absent."""
    create_table(spark, table, REPORT_COLUMNS, f"{folder}/report", partition_by=["business_day"])
    entries = f"{table}_entries"
    columns = ", ".join(["journal_id bigint", *[f"{c} string" for c in VERSION], "run string"])
    create_table(spark, entries, columns, f"{folder}/entries", partition_by=["run"], bucket_by=["journal_id"], buckets=BUCKETS)
    return Books(entries, f"{folder}/differences", f"{folder}/runs", table)


def _order() -> list[Column]:
    return [*state_order(precise_time("modified_time")), *[F.col(c) for c in TIES]]


def _latest(rows: DataFrame, name: str) -> DataFrame:
    """The latest version of each entry and what it is ordered by, as ``name`` and ``name_order``."""
    version, order = F.struct(*VERSION), F.struct(*_order())
    return rows.groupBy("journal_id").agg(F.max_by(version, order).alias(name), F.max(order).alias(f"{name}_order"))


def _changes(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Entries whose latest version is among ``rows``, with the stored one that it replaces, if any.

    Stored versions lie in buckets by entry. The new rows are dealt out alike, so only they are
    shuffled, however much is stored.
    """
    new, old = _latest(rows.repartition(BUCKETS, "journal_id"), "_new"), _latest(stored, "_old")
    later = F.col("_old").isNull() | (F.col("_new_order") > F.col("_old_order"))
    return new.join(old.hint("merge"), "journal_id", "left").where(later).select("journal_id", "_new", "_old")


def _differences(changes: DataFrame) -> DataFrame:
    """What the changes make to the totals.

    A replaced version is taken from its totals and the new one added to its own. Deleted
    versions and those without a readable time count nowhere.
    """
    both = F.array(*[F.struct(F.col(c).alias("row"), F.lit(sign).alias("sign")) for c, sign in (("_new", 1), ("_old", -1))])
    signed = changes.select(F.explode(both).alias("_v")).select("_v.row.*", F.col("_v.sign").alias("_sign"))
    counted = signed.where("inc_flag <> 'D'").select(
        F.to_date(precise_time("modified_time")).alias("business_day"), "branch_id", F.upper(F.trim("currency")).alias("currency"),
        F.col("_sign").alias("entries"), (F.coalesce(amount("out_amount"), F.lit(0)) * F.col("_sign")).alias("total"),
    ).where("business_day IS NOT NULL")
    sums = counted.groupBy(*KEYS).agg(F.sum("entries").alias("entries"), F.sum("total").cast("decimal(28,2)").alias("total"))
    return sums.where("entries <> 0 OR total <> 0")


def _totals(differences: DataFrame) -> DataFrame:
    """Closed and final totals, in the order of the report table's columns."""
    closed = F.col("landing_day") <= F.date_format("business_day", "yyyyMMdd")
    total = lambda name, when: F.coalesce(F.sum(F.when(when, F.col(name))), F.lit(0))
    return differences.groupBy(*KEYS).agg(
        total("entries", closed).alias("closed_entries"), total("total", closed).cast("decimal(28,2)").alias("closed_total"),
        total("entries", F.lit(True)).alias("final_entries"), total("total", F.lit(True)).cast("decimal(28,2)").alias("final_total"),
    ).select("branch_id", "currency", *TOTALS, "business_day")


def take_in_day(rows: DataFrame, day: str, books: Books) -> None:
    """Take in the journal rows that landed on ``day`` and bring the business days that they change up to date.

    Days come in ascending order. A run's entries and differences count only once it is listed
    as finished, so one that failed anywhere can be repeated; repeating a finished one changes
    no total.
    """
    spark, run = rows.sparkSession, uuid.uuid4().hex
    finished = [r[0] for r in keyed.current(spark, books.runs).select("run").collect()] if keyed.version(spark, books.runs) else []
    stored = spark.table(books.entries).where(F.col("run").isin(finished))
    changes = _changes(rows.select("journal_id", *VERSION), stored).persist()
    changes.select("journal_id", "_new.*", F.lit(run)).write.insertInto(books.entries)
    _differences(changes).withColumn("landing_day", F.lit(day)).write.parquet(f"{books.differences}/{run}")
    changes.unpersist()
    listed = spark.createDataFrame([(run, day)], "run string, day string")
    keyed.upsert(listed, books.runs, ["run"], [F.col("day")], batch_id=len(finished), buckets=1)
    noted = spark.read.parquet(*[f"{books.differences}/{r}" for r in [*finished, run]])
    changed_days = noted.where(F.col("landing_day") == day).select("business_day").distinct()
    overwrite_partitions(_totals(noted.join(changed_days, "business_day", "left_semi")), books.table)


def report(spark: SparkSession, books: Books) -> DataFrame:
    """The totals as they stand. The table may also hold zeros for totals that lost all their entries."""
    return spark.table(books.table).where("closed_entries > 0 OR final_entries > 0").select(*KEYS, *TOTALS)


def restated_branch_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per business day, branch and currency at the day's close and now, from the journal taken in day by day."""
    use_utc(spark)
    ensure_database(spark)
    books = open_books(spark, run_folder(spark, "restated_days"), run_table_name("restated_days"))
    journal = read_table(spark, data_dir, "journal")
    for (day,) in sorted(journal.select("day").distinct().collect()):
        take_in_day(journal.where(F.col("day") == day), day, books)
    return report(spark, books)
