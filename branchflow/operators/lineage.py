"""Table lineage and run history read from Spark event logs, as Spark jobs.

Event-log lines are JSON events. Plan trees nest to any depth, so instead of a
recursive schema the scan and insert nodes are found with regular expressions
over the raw line (in the JVM, one pass per line). Lines that are not valid JSON
(a truncated last line, for example) parse to NULL events and drop out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SQL_START = "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart"
SQL_END = "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionEnd"
APP_START = "SparkListenerApplicationStart"
APP_END = "SparkListenerApplicationEnd"

EVENT_SCHEMA = (
    "Event string, `App Name` string, `App ID` string, Timestamp long, executionId long, "
    "errorMessage string, time long"
)

# An input is a scan node named 'Scan parquet spark_catalog.<db>.<table>'.
SCAN_NODE = r'"nodeName"\s*:\s*"Scan parquet spark_catalog\.([^"]+)"'
# An insert node's simpleString names its target as `spark_catalog`.`<db>`.`<table>`.
INSERT_NODE = r'"nodeName"\s*:\s*"Execute InsertIntoHadoopFsRelationCommand"\s*,\s*"simpleString"\s*:\s*"((?:[^"\\]|\\.)*)"'
CATALOG_NAME = r"`spark_catalog`\.`([^`]+)`\.`([^`]+)`"


def events(event_log: DataFrame) -> DataFrame:
    """Parsed events: one row per valid JSON line with the fields the reports need."""
    parsed = event_log.select("app_id", "line_no", "line", F.from_json("line", EVENT_SCHEMA).alias("e"))
    return parsed.where(F.col("e.Event").isNotNull()).select("app_id", "line_no", "line", "e.*")


def has_error(ev_error: str = "errorMessage"):
    """An end event failed when it carries a non-empty errorMessage (Spark writes "" on success)."""
    return F.coalesce(F.col(ev_error) != F.lit(""), F.lit(False))


def ended_executions(ev: DataFrame) -> DataFrame:
    """(app_id, executionId, start line, end time, failed) of executions with an end event."""
    starts = ev.where(F.col("Event") == SQL_START).select("app_id", "executionId", "line").dropDuplicates(
        ["app_id", "executionId"]
    )
    ends = ev.where(F.col("Event") == SQL_END).groupBy("app_id", "executionId").agg(
        F.max("time").alias("ended"), F.max(has_error().cast("int")).alias("failed")
    )
    return starts.join(ends, ["app_id", "executionId"])


def tables_of(executions: DataFrame) -> DataFrame:
    """Input and output tables ('db.table') of executions, with their end time and outcome."""
    keys = ["app_id", F.col("executionId").alias("execution_id"), "ended", "failed"]
    inputs = executions.select(
        *keys, F.lit("input").alias("role"), F.explode(F.regexp_extract_all("line", F.lit(SCAN_NODE), 1)).alias("table_name")
    )
    inserts = executions.select(*keys, F.explode(F.regexp_extract_all("line", F.lit(INSERT_NODE), 1)).alias("_simple"))
    target = F.try_element_at(F.regexp_extract_all("_simple", F.lit(CATALOG_NAME), 0), F.lit(-1))
    outputs = inserts.withColumn("role", F.lit("output")).withColumn(
        "table_name", F.regexp_replace(target, CATALOG_NAME, "$1.$2")
    ).where(F.col("table_name").isNotNull())
    return inputs.unionByName(outputs.drop("_simple")).distinct()


def table_lineage(event_log: DataFrame) -> DataFrame:
    """Input and output tables of every successful query execution."""
    tables = tables_of(ended_executions(events(event_log)).where("failed = 0"))
    return tables.select("app_id", "execution_id", "role", "table_name").distinct()


def outdated_tables(event_log: DataFrame) -> DataFrame:
    """Tables whose last write failed (depth 0), and those fed from them in ``depth`` steps and no fewer."""
    tables = tables_of(ended_executions(events(event_log))).checkpoint()
    written = tables.where("role = 'output'").groupBy("table_name")
    failed = written.agg(F.max(F.struct("ended", "failed")).alias("last")).where("last.failed = 1")
    edges = lineage_edges(tables.where("failed = 0")).checkpoint()
    rounds = [failed.select("table_name", F.lit(0).alias("depth")).checkpoint()]
    while not rounds[-1].isEmpty():
        reached = rounds[-1].join(edges, F.col("table_name") == F.col("src")).select(F.col("dst").alias("table_name")).distinct()
        fresh = reached.join(reduce(DataFrame.unionByName, rounds), "table_name", "left_anti")
        rounds.append(fresh.withColumn("depth", F.lit(len(rounds))).checkpoint())
    return reduce(DataFrame.unionByName, rounds)


def run_history(event_log: DataFrame) -> DataFrame:
    """Per application: name, start and end time, query count, failures and unfinished queries."""
    ev = events(event_log)
    apps = ev.where(F.col("Event") == APP_START).groupBy("app_id").agg(
        F.first("App Name").alias("app_name"), F.min("Timestamp").alias("_started")
    )
    ended = ev.where(F.col("Event") == APP_END).groupBy("app_id").agg(F.max("Timestamp").alias("_ended"))
    starts = ev.where(F.col("Event") == SQL_START).select("app_id", "executionId")
    ends = ev.where(F.col("Event") == SQL_END).select("app_id", "executionId", "errorMessage")
    queries = starts.groupBy("app_id").agg(F.count(F.lit(1)).alias("queries"))
    failed = ends.groupBy("app_id").agg(F.count(F.when(has_error(), F.lit(1))).alias("failed"))
    unfinished = starts.join(ends.select("app_id", "executionId").distinct(), ["app_id", "executionId"], "left_anti")
    unfinished = unfinished.groupBy("app_id").agg(F.count(F.lit(1)).alias("unfinished"))
    out = apps.join(ended, "app_id", "left").join(queries, "app_id", "left").join(failed, "app_id", "left").join(
        unfinished, "app_id", "left"
    )
    return out.select(
        "app_id", "app_name",
        F.timestamp_millis("_started").alias("started"),
        F.timestamp_millis("_ended").alias("ended"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("queries", "failed", "unfinished")],
    )


def lineage_edges(lineage: DataFrame) -> DataFrame:
    """Distinct edges input -> output over all successful executions that wrote a table."""
    ins = lineage.where(F.col("role") == "input").select("app_id", "execution_id", F.col("table_name").alias("src"))
    outs = lineage.where(F.col("role") == "output").select("app_id", "execution_id", F.col("table_name").alias("dst"))
    return ins.join(outs, ["app_id", "execution_id"]).select("src", "dst").distinct()


def closure(edges: DataFrame, max_depth: int | None = None) -> DataFrame:
    """All (table, upstream, shortest depth) pairs reachable through one or more edges.

    Breadth-first: each round joins the newest pairs with the edges and keeps
    only pairs not seen before, so every pair is found first at its shortest
    depth. The rounds run as joins; the driver only checks whether a round
    found anything. Each round's new pairs are checkpointed once, to keep plans short.
    """
    spark = edges.sparkSession
    from branchflow.session import work_root

    work_root(spark)
    e = edges.select(F.col("src"), F.col("dst")).distinct().checkpoint()
    rounds = [e.select(F.col("dst").alias("table_name"), F.col("src").alias("upstream"), F.lit(1).alias("depth"))]
    while max_depth is None or len(rounds) < max_depth:
        newest = rounds[-1]
        step = newest.join(e, newest["upstream"] == e["dst"]).select("table_name", F.col("src").alias("upstream")).distinct()
        fresh = step.join(reduce(DataFrame.unionByName, rounds), ["table_name", "upstream"], "left_anti")
        fresh = fresh.withColumn("depth", F.lit(len(rounds) + 1)).checkpoint()
        if fresh.isEmpty():
            break
        rounds.append(fresh)
    return reduce(DataFrame.unionByName, rounds)
