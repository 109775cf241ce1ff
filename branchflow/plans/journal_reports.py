"""Report jobs over the transaction journal: durations, counts and teller statistics.

Each job takes a session and the folder holding the landed tables and returns a
DataFrame. The ``*_SQL`` constants state the same results as plain SQL over the
tables (as views named after them); the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchflow.operators import reports
from branchflow.session import ensure_database, run_folder, run_table_name, use_utc
from branchflow.sinks.tables import create_table, insert_partition, overwrite_partitions
from branchflow.sources.tables import read_table, scan_table

DEFAULT_DAY = "20190120"


def parsed_time_sql(col: str) -> str:
    """SQL for a text column read as a whole-second timestamp (NULL when malformed)."""
    return (
        f"CASE WHEN regexp_matches(trim({col}), '^\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?$') "
        f"THEN try_strptime(substr(trim({col}), 1, 19), '%Y-%m-%d %H:%M:%S') END"
    )


PARSED_TIME_SQL = parsed_time_sql("modified_time")

SERVICE_DURATION_REPORT_SQL = f"""
SELECT branch_id, teller_id, customer_no,
       CAST(ceil(date_diff('second', min(t), max(t)) / 60.0) AS BIGINT) AS eclipse_time,
       '{DEFAULT_DAY}' AS day
FROM (SELECT *, {PARSED_TIME_SQL} AS t FROM journal
      WHERE day = '{DEFAULT_DAY}' AND customer_no <> ''
        AND substr(replace(trim(modified_time), '-', ''), 1, 8) = '{DEFAULT_DAY}')
GROUP BY branch_id, teller_id, customer_no
"""

SERVICE_DURATION_ALL_DAYS_SQL = f"""
SELECT day, branch_id, teller_id, customer_no,
       CAST(ceil(date_diff('second', min(t), max(t)) / 60.0) AS BIGINT) AS eclipse_time
FROM (SELECT *, {PARSED_TIME_SQL} AS t FROM journal
      WHERE customer_no <> '' AND substr(replace(trim(modified_time), '-', ''), 1, 8) = day)
GROUP BY day, branch_id, teller_id, customer_no
"""

TOP_SERVICE_DURATIONS_SQL = f"""
SELECT * FROM ({SERVICE_DURATION_ALL_DAYS_SQL}) WHERE eclipse_time IS NOT NULL
ORDER BY eclipse_time DESC, day, branch_id, teller_id, customer_no LIMIT 100
"""

DAILY_COUNTS_SQL = """
SELECT day, inc_flag, count(*) AS n FROM journal GROUP BY GROUPING SETS ((day, inc_flag), ())
"""

TELLER_DAILY_STATS_SQL = """
SELECT day, teller_id, count(*) AS n, count(DISTINCT customer_no) AS customers,
       min(TRY_CAST(out_amount AS DECIMAL(18,2))) AS min_amount,
       max(TRY_CAST(out_amount AS DECIMAL(18,2))) AS max_amount
FROM journal GROUP BY day, teller_id HAVING count(*) >= 20
"""

APPRAISAL_BANDS_SQL = """
WITH b AS (
  SELECT teller_id,
         CASE WHEN appraisal IN ('4', '5') THEN 'good' WHEN appraisal = '3' THEN 'neutral'
              WHEN appraisal IN ('1', '2') THEN 'poor' ELSE 'unrated' END AS band
  FROM journal)
SELECT teller_id, band, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY teller_id) AS share
FROM b GROUP BY teller_id, band
"""

BUSY_BRANCH_DAYS_SQL = """
WITH c AS (SELECT day, branch_id, count(*) AS n FROM journal GROUP BY day, branch_id)
SELECT day, branch_id, n, avg_n FROM (
  SELECT *, avg(n) OVER (PARTITION BY day) AS avg_n FROM c) WHERE n > avg_n
"""


def _journal(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "journal")


def service_duration_report(
    spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY, table: str | None = None
) -> DataFrame:
    """Service durations of one landing day, written into that day's partition.

    The result table is partitioned by day; the day's partition is overwritten,
    so a rerun replaces it and leaves other days alone. Returns the partition as
    written, longest durations first.
    """
    ensure_database(spark)
    if table is None:
        table = run_table_name("service_duration")
        create_table(
            spark,
            table,
            "branch_id string, teller_id string, customer_no string, eclipse_time bigint, day string",
            run_folder(spark, "service_duration"),
            partition_by=["day"],
        )
    durations = reports.service_duration(_journal(spark, data_dir), day=day)
    insert_partition(durations.drop("day"), table, {"day": day})
    return reports.longest_first(scan_table(spark, table, {"day": day}))


def service_duration_all_days(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Service durations for every landing day, stored in a table partitioned by day.

    Each day's partition is replaced, so a rerun leaves one copy of every row.
    """
    ensure_database(spark)
    if table is None:
        table = run_table_name("service_duration_days")
        create_table(
            spark,
            table,
            "branch_id string, teller_id string, customer_no string, eclipse_time bigint, day string",
            run_folder(spark, "service_duration_days"),
            partition_by=["day"],
        )
    durations = reports.service_duration(_journal(spark, data_dir))
    overwrite_partitions(durations.select("branch_id", "teller_id", "customer_no", "eclipse_time", "day"), table)
    return spark.table(table).select("day", "branch_id", "teller_id", "customer_no", "eclipse_time")


def top_service_durations(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k longest service durations over all days (ties by day and keys)."""
    durations = reports.service_duration(_journal(spark, data_dir)).where(F.col("eclipse_time").isNotNull())
    order = [F.col("eclipse_time").desc(), *[F.col(c).asc() for c in ("day", "branch_id", "teller_id", "customer_no")]]
    return reports.top_k(durations, order, k)


def daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Journal rows per day and flag, with a grand-total row."""
    return reports.counts_with_total(_journal(spark, data_dir), ["day", "inc_flag"])


def teller_daily_stats(spark: SparkSession, data_dir: str, min_rows: int = 20) -> DataFrame:
    """Busy tellers per day: rows, distinct customers, smallest and largest amount."""
    return reports.teller_daily_stats(_journal(spark, data_dir), min_rows)


def appraisal_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each teller's transactions per satisfaction band."""
    return reports.appraisal_bands(_journal(spark, data_dir))


def busy_branch_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branch days busier than the day's average active branch."""
    return reports.busy_branch_days(_journal(spark, data_dir))


BRANCH_HOURLY_LOAD_SQL = f"""
WITH h AS (SELECT branch_id, day, CAST(hour(t) AS INT) AS hour, count(*) AS n
           FROM (SELECT *, {PARSED_TIME_SQL} AS t FROM journal) WHERE t IS NOT NULL GROUP BY ALL)
SELECT branch_id, day, hour, n, n / sum(n) OVER (PARTITION BY branch_id, day) AS share FROM h
"""


def branch_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions per branch, landing day and hour of day, with the hour's share of the branch's day.

    Counts come from one aggregation; the per-day totals are a second, smaller
    aggregation joined back, so no branch's rows meet in one task.
    """
    return reports.hourly_load(_journal(spark, data_dir))
