"""Lineage jobs over job event logs: table lineage, run history, upstream closure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from branchflow.operators import lineage
from branchflow.session import use_utc, work_root
from branchflow.sources.tables import read_table

_EVENTS_SQL = """
SELECT app_id, line_no, line, json_extract_string(line, '$.Event') AS event,
       TRY_CAST(json_extract(line, '$.executionId') AS BIGINT) AS execution_id,
       json_extract_string(line, '$.errorMessage') AS error_message
FROM event_log WHERE json_valid(line)
"""

_DONE_SQL = f"""
WITH ev AS ({_EVENTS_SQL}),
starts AS (SELECT app_id, execution_id, any_value(line) AS line FROM ev
           WHERE event = 'org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart' GROUP BY ALL),
ends AS (SELECT app_id, execution_id, max(CASE WHEN coalesce(error_message, '') <> '' THEN 1 ELSE 0 END) AS failed
         FROM ev WHERE event = 'org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionEnd' GROUP BY ALL)
SELECT s.* FROM starts s JOIN ends e USING (app_id, execution_id) WHERE e.failed = 0
"""

TABLE_LINEAGE_SQL = f"""
WITH done AS ({_DONE_SQL})
SELECT DISTINCT app_id, execution_id, 'input' AS role,
       unnest(regexp_extract_all(line, '"nodeName"\\s*:\\s*"Scan parquet spark_catalog\\.([^"]+)"', 1)) AS table_name
FROM done
UNION
SELECT DISTINCT app_id, execution_id, 'output', regexp_replace(n[-1], '`spark_catalog`\\.`([^`]+)`\\.`([^`]+)`', '\\1.\\2')
FROM (SELECT app_id, execution_id, regexp_extract_all(s, '`spark_catalog`\\.`[^`]+`\\.`[^`]+`') AS n FROM (
        SELECT app_id, execution_id, unnest(regexp_extract_all(line,
          '"nodeName"\\s*:\\s*"Execute InsertIntoHadoopFsRelationCommand"\\s*,\\s*"simpleString"\\s*:\\s*"((?:[^"\\\\]|\\\\.)*)"', 1)) AS s
        FROM done))
WHERE len(n) > 0
"""

RUN_HISTORY_SQL = f"""
WITH ev AS ({_EVENTS_SQL}),
apps AS (SELECT app_id, any_value(json_extract_string(line, '$."App Name"')) AS app_name,
                min(CAST(json_extract(line, '$.Timestamp') AS BIGINT)) AS started
         FROM ev WHERE event = 'SparkListenerApplicationStart' GROUP BY app_id),
ended AS (SELECT app_id, max(CAST(json_extract(line, '$.Timestamp') AS BIGINT)) AS ended
          FROM ev WHERE event = 'SparkListenerApplicationEnd' GROUP BY app_id),
s AS (SELECT app_id, execution_id FROM ev WHERE event = 'org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart'),
e AS (SELECT app_id, execution_id, error_message FROM ev
      WHERE event = 'org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionEnd')
SELECT a.app_id, a.app_name, make_timestamp(a.started * 1000) AS started, make_timestamp(d.ended * 1000) AS ended,
       (SELECT count(*) FROM s WHERE s.app_id = a.app_id) AS queries,
       (SELECT count(*) FROM e WHERE e.app_id = a.app_id AND coalesce(error_message, '') <> '') AS failed,
       (SELECT count(*) FROM s WHERE s.app_id = a.app_id AND NOT EXISTS (
          SELECT 1 FROM e WHERE e.app_id = s.app_id AND e.execution_id = s.execution_id)) AS unfinished
FROM apps a LEFT JOIN ended d USING (app_id)
"""

LINEAGE_CLOSURE_SQL = f"""
WITH RECURSIVE l AS ({TABLE_LINEAGE_SQL}),
edges AS (SELECT DISTINCT i.table_name AS src, o.table_name AS dst FROM l i JOIN l o
          ON i.app_id = o.app_id AND i.execution_id = o.execution_id AND i.role = 'input' AND o.role = 'output'),
n AS (SELECT count(*) AS c FROM (SELECT src FROM edges UNION SELECT dst FROM edges)),
p(table_name, upstream, depth) AS (
  SELECT dst, src, 1 FROM edges
  UNION
  SELECT p.table_name, e.src, p.depth + 1 FROM p JOIN edges e ON p.upstream = e.dst
  WHERE p.depth < (SELECT c FROM n))
SELECT table_name, upstream, CAST(min(depth) AS INT) AS depth FROM p GROUP BY table_name, upstream
"""


_TABLES_SQL = f"""
WITH ev AS ({_EVENTS_SQL}),
starts AS (SELECT app_id, execution_id, any_value(line) AS line FROM ev
           WHERE event = 'org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart' GROUP BY ALL),
ends AS (SELECT app_id, execution_id, max(CASE WHEN coalesce(error_message, '') <> '' THEN 1 ELSE 0 END) AS failed,
                max(TRY_CAST(json_extract(line, '$.time') AS BIGINT)) AS ended
         FROM ev WHERE event = 'org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionEnd' GROUP BY ALL),
e AS (SELECT * FROM starts JOIN ends USING (app_id, execution_id)),
o AS (SELECT app_id, execution_id, failed, ended, regexp_extract_all(s, '`spark_catalog`\\.`[^`]+`\\.`[^`]+`')[-1] AS n
      FROM (SELECT *, unnest(regexp_extract_all(line,
              '"nodeName"\\s*:\\s*"Execute InsertIntoHadoopFsRelationCommand"\\s*,\\s*"simpleString"\\s*:\\s*"((?:[^"\\\\]|\\\\.)*)"', 1)) AS s FROM e))
SELECT app_id, execution_id, failed, ended, 'input' AS role,
       unnest(regexp_extract_all(line, '"nodeName"\\s*:\\s*"Scan parquet spark_catalog\\.([^"]+)"', 1)) AS table_name FROM e
UNION
SELECT app_id, execution_id, failed, ended, 'output', regexp_replace(n, '`spark_catalog`\\.`([^`]+)`\\.`([^`]+)`', '\\1.\\2')
FROM o WHERE n IS NOT NULL
"""

OUTDATED_TABLES_SQL = f"""
WITH RECURSIVE t AS MATERIALIZED ({_TABLES_SQL}),
edges AS (SELECT DISTINCT i.table_name AS src, o.table_name AS dst FROM t i JOIN t o USING (app_id, execution_id)
          WHERE i.role = 'input' AND o.role = 'output' AND i.failed = 0),
w AS (SELECT table_name, failed, ended, max(ended) OVER (PARTITION BY table_name) AS latest FROM t WHERE role = 'output'),
p(table_name, depth) AS (
  SELECT DISTINCT table_name, 0 FROM w WHERE ended = latest AND failed = 1
  UNION
  SELECT e.dst, p.depth + 1 FROM p JOIN edges e ON e.src = p.table_name WHERE p.depth < (SELECT count(DISTINCT table_name) FROM t))
SELECT table_name, CAST(min(depth) AS INT) AS depth FROM p GROUP BY table_name
"""


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "event_log")


def table_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Input and output tables of every successful query in the event logs."""
    return lineage.table_lineage(_log(spark, data_dir))


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name, start, end, query count, failures and unfinished queries per application."""
    return lineage.run_history(_log(spark, data_dir))


def lineage_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every upstream table of each written table with its shortest distance."""
    edges = lineage.lineage_edges(lineage.table_lineage(_log(spark, data_dir)))
    return lineage.closure(edges).select("table_name", "upstream", "depth")


def outdated_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables with outdated data, because their last write failed or that of a table upstream of them."""
    work_root(spark)
    return lineage.outdated_tables(_log(spark, data_dir))
