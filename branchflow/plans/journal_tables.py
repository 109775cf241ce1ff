"""Journal table jobs: cleaning, current state, typed views, layouts and encodings.

Jobs that write take a session and the folder of landed tables, write under the
session's shared work folder (``spark.checkpoint.dir``) or into the catalog, and
return what was written, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchflow.functions.text import present
from branchflow.operators import journal as ops
from branchflow.operators import reports
from branchflow.operators.relational import distinct_rows, sample_rows
from branchflow.plans.journal_reports import PARSED_TIME_SQL, SERVICE_DURATION_ALL_DAYS_SQL
from branchflow.session import ensure_database, run_folder, run_table_name, use_utc
from branchflow.sinks import keyed
from branchflow.sinks.tables import create_table, create_table_as, insert_select, overwrite_partitions, point_table
from branchflow.sources.tables import read_table

JOURNAL_COLUMNS = (
    "journal_id bigint, inc_flag string, branch_id string, teller_id string, customer_no string, "
    "transaction_no string, group_id string, group_name string, currency string, out_amount string, "
    "ticket_no string, arrive_time string, win_id string, appraisal string, memo string, "
    "modified_time string, day string"
)

PRECISE_TIME_SQL = (
    "CASE WHEN regexp_matches(trim(modified_time), '^\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}(\\.\\d+)?$') "
    "THEN TRY_CAST(trim(modified_time) AS TIMESTAMP) END"
)

JOURNAL_DEDUP_SQL = "SELECT DISTINCT * FROM journal"

JOURNAL_CURRENT_STATE_SQL = f"""
SELECT journal_id, branch_id, teller_id, customer_no, out_amount, modified_time, day FROM (
  SELECT *, row_number() OVER (PARTITION BY journal_id ORDER BY t IS NOT NULL DESC, t DESC,
         CASE inc_flag WHEN 'I' THEN 0 WHEN 'U' THEN 1 WHEN 'D' THEN 2 ELSE -1 END DESC) AS rn
  FROM (SELECT *, {PARSED_TIME_SQL} AS t FROM journal))
WHERE rn = 1 AND inc_flag <> 'D'
"""

JOURNAL_TYPED_VIEW_SQL = f"""
SELECT journal_id, {PRECISE_TIME_SQL} AS modified_at, TRY_CAST(out_amount AS DECIMAL(18,2)) AS amount,
       CAST(try_strptime(day, '%Y%m%d') AS DATE) AS day_date, upper(trim(currency)) AS currency,
       {PRECISE_TIME_SQL} + INTERVAL 8 HOURS AS local_time
FROM journal
"""

JOURNAL_QUARANTINE_SQL = f"""
SELECT journal_id, inc_flag, day, reason FROM (
  SELECT *, CASE WHEN t IS NULL THEN 'bad_time'
                 WHEN customer_no IS NULL OR trim(customer_no) = '' THEN 'no_customer'
                 WHEN out_amount IS NOT NULL AND TRY_CAST(out_amount AS DECIMAL(18,2)) IS NULL THEN 'bad_amount'
                 WHEN strftime(t, '%Y%m%d') <> day THEN 'late' END AS reason
  FROM (SELECT *, {PRECISE_TIME_SQL} AS t FROM journal))
WHERE reason IS NOT NULL
"""

JOURNAL_CLUSTER_BY_BRANCH_SQL = "SELECT journal_id, branch_id, modified_time, day FROM journal"

JOURNAL_ROUTE_BY_FLAG_SQL = """
SELECT CASE inc_flag WHEN 'I' THEN 'inserts' WHEN 'U' THEN 'corrections' ELSE 'deletes' END AS target,
       count(*) AS n
FROM journal WHERE inc_flag IN ('I', 'U', 'D') GROUP BY 1
"""

JOURNAL_MASK_CUSTOMERS_SQL = """
SELECT journal_id, branch_id,
       CASE WHEN customer_no IS NULL OR length(customer_no) <= 4 OR trim(customer_no) = '' THEN customer_no
            ELSE repeat('*', length(customer_no) - 4) || right(customer_no, 4) END AS masked_customer
FROM journal
"""

JOURNAL_TO_DELIMITED_SQL = f"""
SELECT journal_id, concat_ws(',', coalesce(CAST(journal_id AS VARCHAR), ''), coalesce(branch_id, ''),
       coalesce(teller_id, ''), coalesce(customer_no, ''), coalesce(currency, ''), coalesce(out_amount, ''),
       coalesce(strftime({PARSED_TIME_SQL}, '%Y-%m-%d %H:%M:%S'), '')) AS payload
FROM journal
"""

MEMO_TOKENS_SQL = """
SELECT journal_id, CAST(pos - 1 AS INT) AS pos, token FROM (
  SELECT journal_id, unnest(string_split(memo, ' ')) AS token,
         unnest(generate_series(1, len(string_split(memo, ' ')))) AS pos
  FROM journal WHERE memo IS NOT NULL)
UNION ALL
SELECT journal_id, CAST(NULL AS INT), CAST(NULL AS VARCHAR) FROM journal WHERE memo IS NULL
"""

MEMO_WORD_COUNT_SQL = """
SELECT word, count(*) AS n FROM (
  SELECT unnest(string_split(rtrim(memo), ' ')) AS word FROM journal WHERE memo IS NOT NULL)
GROUP BY word
"""

DAILY_COUNTS_APPEND_SQL = "SELECT day AS d, inc_flag AS flag, count(*) AS cnt FROM journal GROUP BY day, inc_flag"

DURATION_TABLE_SQL = f"""
SELECT branch_id, teller_id, customer_no, eclipse_time, day FROM ({SERVICE_DURATION_ALL_DAYS_SQL})
"""

APPROX_DURATION_COUNTS_SQL = f"""
SELECT branch_id, count(eclipse_time) AS n FROM ({SERVICE_DURATION_ALL_DAYS_SQL})
WHERE eclipse_time IS NOT NULL GROUP BY branch_id
"""


def _journal(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "journal")


def journal_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The journal with whole-row repeats (re-landed copies) removed."""
    return distinct_rows(_journal(spark, data_dir))


def journal_current_state(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Inserts, corrections and deletes merged into the current state of each entry.

    The merge is an upsert into a keyed store: rerunning leaves the state
    unchanged; deleted entries disappear.
    """
    store = store or run_folder(spark, "journal_state")
    rows, order, deleted = ops.current_state_candidates(_journal(spark, data_dir))
    keyed.upsert(rows, store, ["journal_id"], order, batch_id=0, deleted=deleted)
    return keyed.current(spark, store).select(
        "journal_id", "branch_id", "teller_id", "customer_no", "out_amount", "modified_time", "day"
    )


def journal_typed_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw journal strings cast to typed columns (time, amount, day, currency, local time)."""
    return ops.typed_view(_journal(spark, data_dir))


def journal_quarantine(spark: SparkSession, data_dir: str, clean_table: str | None = None,
                       quarantine_table: str | None = None) -> DataFrame:
    """Split raw rows into a clean table and a quarantine table with the failed check.

    Both tables are fed from one scan: the rows are written once, in a folder for each
    outcome, and each table shows its folder, which may be empty. A rerun on the same tables replaces
    what they show.
    """
    ensure_database(spark)
    folder = run_folder(spark, "journal_checks")
    journal = _journal(spark, data_dir)
    checked = journal.withColumn("reason", ops.failed_check(journal))
    status = F.when(F.col("reason").isNull(), "passed").otherwise("failed")
    checked.withColumn("_status", status).write.partitionBy("_status").parquet(folder)
    clean_table = clean_table or run_table_name("journal_clean")
    quarantine_table = quarantine_table or run_table_name("journal_quarantine")
    point_table(spark, clean_table, JOURNAL_COLUMNS, f"{folder}/_status=passed")
    point_table(spark, quarantine_table, f"{JOURNAL_COLUMNS}, reason string", f"{folder}/_status=failed")
    return spark.table(quarantine_table).select("journal_id", "inc_flag", "day", "reason")


def journal_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """About one percent of the journal rows, the same rows on every rerun."""
    return sample_rows(_journal(spark, data_dir), fraction, seed).select(
        "journal_id", "branch_id", "customer_no", "modified_time", "day"
    )


def journal_cluster_by_branch(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The journal rewritten with one partition folder per branch, sorted by time inside it.

    Rows are range-partitioned on (branch, time) and sorted within each task, then
    written partitioned by branch: a branch lookup reads only its folder, and a
    very large branch is written by many tasks as files covering disjoint time
    ranges, each sorted, instead of by a single task.
    """
    path = path or run_folder(spark, "journal_by_branch")
    rows = _journal(spark, data_dir).select("journal_id", "branch_id", "modified_time", "day")
    clustered = rows.repartitionByRange("branch_id", "modified_time").sortWithinPartitions("branch_id", "modified_time")
    clustered.write.partitionBy("branch_id").parquet(path)
    # Branch ids are text with leading zeros: read the folder names back as strings.
    written = spark.read.schema("journal_id bigint, modified_time string, day string, branch_id string").parquet(path)
    return written.select("journal_id", "branch_id", "modified_time", "day")


ROUTES = {"I": "inserts", "U": "corrections", "D": "deletes"}


def journal_route_by_flag(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Inserts, corrections and deletes fed to three tables from a single scan.

    One write partitioned by target produces the three tables' folders in one
    pass over the journal; each table is registered on its folder. Returns the
    number of rows each table received.
    """
    ensure_database(spark)
    path = path or run_folder(spark, "journal_routes")
    journal = _journal(spark, data_dir)
    target = F.coalesce(*[F.when(F.col("inc_flag") == F.lit(f), F.lit(t)) for f, t in ROUTES.items()])
    journal.withColumn("_target", target).where(F.col("_target").isNotNull()).write.partitionBy("_target").parquet(path)
    counts = []
    for name in ROUTES.values():
        table = run_table_name(name)
        create_table(spark, table, JOURNAL_COLUMNS, f"{path}/_target={name}")
        counts.append(spark.table(table).agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("target"), "n"))
    result = counts[0]
    for more in counts[1:]:
        result = result.unionByName(more)
    return result


def journal_mask_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer numbers masked to their last four characters by a per-partition function."""
    rows = _journal(spark, data_dir).select("journal_id", "branch_id", "customer_no")
    return ops.map_partitions(rows, ops.mask_partitions, "journal_id long, branch_id string, masked_customer string")


def journal_to_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comma-separated payloads of seven fields with a normalised 24-hour time."""
    return ops.to_delimited(_journal(spark, data_dir))


def journal_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """JSON payloads of the journal rows, NULL members left out."""
    return ops.to_json_payload(_journal(spark, data_dir))


def memo_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each memo as one row per word with its position."""
    return ops.memo_tokens(_journal(spark, data_dir))


def memo_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact word counts over the journal's memo lines."""
    return ops.word_count(_journal(spark, data_dir), "memo")


def daily_counts_append(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Append per-day, per-flag counts by position into a history table (d, flag, cnt)."""
    ensure_database(spark)
    if table is None:
        table = run_table_name("daily_counts_history")
        create_table(spark, table, "d string, flag string, cnt bigint", run_folder(spark, "daily_counts_history"))
    counts = reports.count_rows(_journal(spark, data_dir), ["day", "inc_flag"])
    insert_select(counts, table)
    return spark.table(table)


def _durations(spark: SparkSession, data_dir: str, days: list[str] | None = None) -> DataFrame:
    journal = _journal(spark, data_dir)
    if days:
        journal = journal.where(F.col("day").isin(days))
    return reports.service_duration(journal).select("branch_id", "teller_id", "customer_no", "eclipse_time", "day")


def duration_table_partitioned(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """All-days durations stored as a table partitioned by day and bucketed by branch (8 buckets)."""
    ensure_database(spark)
    table = table or run_table_name("durations_bucketed")
    create_table_as(
        _durations(spark, data_dir), table, run_folder(spark, "durations_bucketed"),
        partition_by=["day"], bucket_by=["branch_id"], buckets=8, sort_by=["branch_id"],
    )
    return spark.table(table)


def duration_overwrite_days(
    spark: SparkSession, data_dir: str, days: tuple[str, ...] = ("20190119", "20190120"), table: str | None = None
) -> DataFrame:
    """Recompute durations for some days and replace only those days' partitions."""
    if table is None:
        table = run_table_name("durations_bucketed")
        duration_table_partitioned(spark, data_dir, table)
    overwrite_partitions(_durations(spark, data_dir, list(days)), table)
    return spark.table(table)


def approx_distinct_customers(spark: SparkSession, data_dir: str, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct customers per branch and day (HyperLogLog++, mergeable per task)."""
    journal = _journal(spark, data_dir)
    customer = F.when(present("customer_no"), F.trim(F.col("customer_no")))
    return journal.groupBy("day", "branch_id").agg(F.approx_count_distinct(customer, rsd).alias("est"))


def approx_duration_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of service duration per branch, with exact counts."""
    durations = reports.service_duration(_journal(spark, data_dir)).where(F.col("eclipse_time").isNotNull())
    return durations.groupBy("branch_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("eclipse_time", [0.5, 0.9], accuracy).alias("_q"),
    ).select("branch_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
