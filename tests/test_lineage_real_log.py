"""Lineage read from an event log written by a real Spark application."""

from __future__ import annotations

import glob
import os
import subprocess
import sys
import textwrap

from branchflow.operators.lineage import run_history, table_lineage

APP = textwrap.dedent(
    """
    import sys
    from pyspark.sql import SparkSession

    log_dir, warehouse = sys.argv[1], sys.argv[2]
    spark = (SparkSession.builder.master("local[2]").appName("lineage-probe")
             .config("spark.ui.enabled", "false")
             .config("spark.eventLog.enabled", "true").config("spark.eventLog.dir", log_dir)
             .config("spark.eventLog.compress", "false")
             .config("spark.sql.warehouse.dir", warehouse).getOrCreate())
    spark.sql("CREATE DATABASE ods")
    spark.sql("CREATE DATABASE ads")
    spark.range(10).selectExpr("id", "id % 3 AS k").write.saveAsTable("ods.visits")
    spark.sql("CREATE TABLE ads.visit_pairs (id BIGINT, k BIGINT) USING parquet")
    spark.sql("INSERT INTO ads.visit_pairs SELECT a.id, b.k FROM ods.visits a JOIN ods.visits b ON a.id = b.id ORDER BY a.id")
    spark.stop()
    """
)


def test_lineage_of_a_sorted_self_join_insert(spark, tmp_path):
    log_dir = tmp_path / "events"
    log_dir.mkdir()
    script = tmp_path / "app.py"
    script.write_text(APP)
    subprocess.run([sys.executable, str(script), str(log_dir), str(tmp_path / "warehouse")], check=True,
                   timeout=600, capture_output=True)
    [log] = glob.glob(os.path.join(str(log_dir), "*"))
    parts = sorted(glob.glob(os.path.join(log, "events_*"))) if os.path.isdir(log) else [log]
    text = [line for part in parts for line in open(part, encoding="utf-8")]
    lines = [(os.path.basename(log), i + 1, line) for i, line in enumerate(text)]
    event_log = spark.createDataFrame(lines, "app_id string, line_no long, line string")

    found = {(r.role, r.table_name) for r in table_lineage(event_log).collect()}
    assert ("input", "ods.visits") in found
    assert ("output", "ads.visit_pairs") in found
    insert_runs = table_lineage(event_log).where("table_name = 'ads.visit_pairs'").select("execution_id").collect()
    execution = insert_runs[0].execution_id
    per_run = {(r.role, r.table_name) for r in table_lineage(event_log).where(f"execution_id = {execution}").collect()}
    assert per_run == {("input", "ods.visits"), ("output", "ads.visit_pairs")}

    [app] = run_history(event_log).collect()
    assert app.app_name == "lineage-probe" and app.ended is not None and app.failed == 0
