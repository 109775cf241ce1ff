"""The branch hierarchy: latest snapshot per branch, roll-ups, grids and paths.

The hierarchy (province, second-level branch, admin branch, branch) is a small
dimension. Journal facts are aggregated per branch before they meet it, so the
joins below run on one row per branch (or branch and day), not per transaction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchflow.functions.text import amount
from branchflow.operators.relational import join_keys, latest_per_key

LEVELS = ["prov_bank_code", "snd_branch_id", "adm_branch_id", "branch_id"]


def latest_hierarchy(org_levels: DataFrame) -> DataFrame:
    """One row per branch: its snapshot with the latest day."""
    return latest_per_key(org_levels, ["branch_id"], ["day"])


def branch_totals(journal: DataFrame, keys: list[str]) -> DataFrame:
    return journal.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.sum(amount("out_amount")).alias("amount")
    )


def hierarchy_rollup(journal: DataFrame, org_levels: DataFrame) -> DataFrame:
    """Transaction counts and amounts rolled up province > second-level > admin > branch.

    ``gid`` is the grouping id over the four levels (8, 4, 2, 1 for a level
    rolled up): 0 per branch, then 1, 3, 7 and 15 for the grand total.
    """
    per_branch = branch_totals(journal, ["branch_id"])
    levels = latest_hierarchy(org_levels.select(*LEVELS, "day")).select(*LEVELS)
    facts = per_branch.join(levels, "branch_id")
    return facts.rollup(*LEVELS).agg(
        F.grouping_id(*LEVELS).cast("int").alias("gid"),
        F.sum("n").alias("n"),
        F.sum("amount").cast("decimal(28,2)").alias("amount"),
    ).select(*LEVELS, "gid", "n", "amount")


def reconciliation(journal: DataFrame, org_levels: DataFrame) -> DataFrame:
    """Branch ids found on only one side, with the journal's row count (0 for hierarchy-only)."""
    seen = journal.groupBy("branch_id").agg(F.count(F.lit(1)).alias("journal_rows"))
    known = org_levels.select("branch_id").distinct().withColumn("_known", F.lit(True))
    both = join_keys(seen, known, ["branch_id"], how="full", null_safe=False)
    return both.where(F.col("journal_rows").isNull() | F.col("_known").isNull()).select(
        "branch_id",
        F.when(F.col("_known").isNull(), "journal_only").otherwise("hierarchy_only").alias("side"),
        F.coalesce(F.col("journal_rows"), F.lit(0)).alias("journal_rows"),
    )


def active_on(journal: DataFrame, org_levels: DataFrame, day: str) -> DataFrame:
    """Hierarchy rows (repeats kept) of branches with a journal row on ``day``."""
    active = journal.where(F.col("day") == F.lit(day)).select("branch_id").distinct()
    return org_levels.join(active, "branch_id", "left_semi")


def day_grid(journal: DataFrame, org_levels: DataFrame) -> DataFrame:
    """Counts for every hierarchy branch on every journal day, zeros included.

    The journal's days come in as one scalar subquery (an array bounded by the
    calendar), exploded per branch; counts per (branch, day) are then joined on.
    """
    days = journal.agg(F.array_sort(F.collect_set("day"))).scalar()
    grid = org_levels.select("branch_id").distinct().select("branch_id", F.explode(days).alias("day"))
    counts = journal.groupBy("branch_id", "day").agg(F.count(F.lit(1)).alias("n"))
    return grid.join(counts, ["branch_id", "day"], "left").select(
        "branch_id", "day", F.coalesce(F.col("n"), F.lit(0)).alias("n")
    )


def day_share(journal: DataFrame, org_levels: DataFrame) -> DataFrame:
    """Branch counts per day with the day's and the province's totals and the day share."""
    counts = journal.groupBy("day", "branch_id").agg(F.count(F.lit(1)).alias("n"))
    provinces = org_levels.groupBy("branch_id").agg(F.first("prov_bank_code").alias("prov_bank_code"))
    rows = join_keys(counts, provinces, ["branch_id"], how="left", null_safe=False)
    day_totals = rows.groupBy("day").agg(F.sum("n").alias("day_total"))
    prov_totals = rows.groupBy("day", "prov_bank_code").agg(F.sum("n").alias("prov_total"))
    rows = join_keys(join_keys(rows, day_totals, ["day"]), prov_totals, ["day", "prov_bank_code"])
    return rows.select(
        "day", "branch_id", "prov_bank_code", "n", "day_total", "prov_total",
        (F.col("n") / F.col("day_total")).alias("share"),
    )


def paths(org_levels: DataFrame) -> DataFrame:
    """Per branch: ancestor ids as a struct and an array, and level names as a map."""
    latest = latest_hierarchy(org_levels)
    return latest.select(
        "branch_id",
        F.struct(
            F.col("prov_bank_code").alias("prov"), F.col("snd_branch_id").alias("snd"), F.col("adm_branch_id").alias("adm")
        ).alias("path"),
        F.array("prov_bank_code", "snd_branch_id", "adm_branch_id").alias("ancestors"),
        F.create_map(
            F.lit("prov"), F.col("prov_bank_name"), F.lit("snd"), F.col("snd_branch_name"),
            F.lit("adm"), F.col("adm_branch_name"), F.lit("branch"), F.col("branch_name"),
        ).alias("names"),
    )
