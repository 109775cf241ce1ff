"""Jobs over landed delimited files (one row per line): staging loads and lenient decoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchflow.functions.records import BSMS_TRANS_FIELDS, TRANSACTION_LOG_FIELDS, decode_lenient, with_fields
from branchflow.plans.journal_reports import DEFAULT_DAY
from branchflow.session import ensure_database, run_folder, run_table_name
from branchflow.sinks.tables import create_table, insert_partition, point_table
from branchflow.sources.tables import read_table

BSMS_PREFIX = "bsms_trans/"
TRANSACTION_LOG_PREFIX = "transaction_log/"

BSMS_FILE_LOAD_SQL = """
SELECT DISTINCT file_name, line_no, parts[4] AS transaction_journal_id, parts[7] AS branch_id,
       parts[10] AS modified_time
FROM (SELECT file_name, line_no, string_split(line, '|') AS parts FROM trans_files
      WHERE starts_with(file_name, 'bsms_trans/'))
WHERE len(parts) >= 39
"""

BSMS_DAY_TO_JOURNAL_SQL = f"""
SELECT TRY_CAST(parts[4] AS BIGINT) AS journal_id, parts[1] AS inc_flag, parts[7] AS branch_id,
       parts[6] AS teller_id, parts[10] AS modified_time, '{DEFAULT_DAY}' AS day
FROM (SELECT DISTINCT file_name, line_no, string_split(line, '|') AS parts FROM trans_files
      WHERE starts_with(file_name, 'bsms_trans/day={DEFAULT_DAY}'))
WHERE len(parts) >= 39
"""

TRANSACTION_LOG_LENIENT_DECODE_SQL = """
SELECT file_name, line_no, parts[1] AS increase_flag, parts[6] AS branch_no, parts[11] AS scenario_instance_id,
       parts[20] AS amount, parts[30] AS day
FROM (SELECT file_name, line_no, string_split(line, '|') AS parts FROM trans_files
      WHERE starts_with(file_name, 'transaction_log/'))
"""


def _lines(spark: SparkSession, data_dir: str, prefix: str) -> DataFrame:
    return read_table(spark, data_dir, "trans_files").where(F.col("file_name").startswith(prefix))


def filed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The BSMS transaction lines with all their fields, by field name; short lines are left out."""
    lines = _lines(spark, data_dir, BSMS_PREFIX).dropDuplicates(["file_name", "line_no"])
    return with_fields(lines, "line", BSMS_TRANS_FIELDS, "|").where(F.size("_parts") >= len(BSMS_TRANS_FIELDS)).drop("_parts")


def bsms_file_load(
    spark: SparkSession, data_dir: str, staging_table: str | None = None, quarantine_table: str | None = None
) -> DataFrame:
    """Load BSMS transaction lines into a staging table by field name; short lines go to quarantine.

    Lines copied twice load once. The lines are split and written in one pass,
    partitioned into accepted and quarantined parts; the staging table holds the
    39 named fields of accepted lines and the quarantine table the raw short lines.
    A rerun on the same tables replaces what they show.
    """
    ensure_database(spark)
    folder = run_folder(spark, "bsms_load")
    lines = _lines(spark, data_dir, BSMS_PREFIX).dropDuplicates(["file_name", "line_no"])
    split = with_fields(lines, "line", BSMS_TRANS_FIELDS, "|")
    status = F.when(F.size("_parts") >= F.lit(len(BSMS_TRANS_FIELDS)), "accepted").otherwise("quarantined")
    split.withColumn("_status", status).drop("_parts").write.partitionBy("_status").parquet(folder)

    staging_table = staging_table or run_table_name("bsms_staging")
    quarantine_table = quarantine_table or run_table_name("bsms_quarantine")
    field_ddl = ", ".join(f"`{name}` string" for name in BSMS_TRANS_FIELDS)
    point_table(spark, staging_table, f"file_name string, line_no bigint, {field_ddl}", f"{folder}/_status=accepted")
    point_table(spark, quarantine_table, "file_name string, line_no bigint, line string", f"{folder}/_status=quarantined")
    return spark.table(staging_table).select(
        "file_name", "line_no",
        F.col("TransactionJournalID").alias("transaction_journal_id"),
        F.col("BranchID").alias("branch_id"),
        F.col("ModifiedTime").alias("modified_time"),
    )


def bsms_day_to_journal(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY, table: str | None = None) -> DataFrame:
    """One day's BSMS file lines loaded into that day's partition of a journal table (rerun replaces it)."""
    ensure_database(spark)
    if table is None:
        table = run_table_name("bsms_journal")
        create_table(
            spark, table,
            "journal_id bigint, inc_flag string, branch_id string, teller_id string, modified_time string, day string",
            run_folder(spark, "bsms_journal"), partition_by=["day"],
        )
    lines = _lines(spark, data_dir, f"{BSMS_PREFIX}day={day}").dropDuplicates(["file_name", "line_no"])
    split = with_fields(lines, "line", BSMS_TRANS_FIELDS, "|").where(F.size("_parts") >= F.lit(len(BSMS_TRANS_FIELDS)))
    rows = split.select(
        F.col("TransactionJournalID").try_cast("bigint").alias("journal_id"),
        F.col("IncFlg").alias("inc_flag"),
        F.col("BranchID").alias("branch_id"),
        F.col("TellerID").alias("teller_id"),
        F.col("ModifiedTime").alias("modified_time"),
    )
    insert_partition(rows, table, {"day": day})
    return spark.table(table).where(F.col("day") == F.lit(day))


def transaction_log_lenient_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction-log lines decoded leniently: fields missing from short lines are NULL."""
    decoded = decode_lenient(_lines(spark, data_dir, TRANSACTION_LOG_PREFIX), "line", TRANSACTION_LOG_FIELDS, "|")
    return decoded.select(
        "file_name", "line_no",
        F.col("IncreaseFlag").alias("increase_flag"),
        F.col("BranchNo").alias("branch_no"),
        F.col("ScenarioInstanceId").alias("scenario_instance_id"),
        F.col("Amount").alias("amount"),
        F.col("Day").alias("day"),
    )
