"""Aggregate reports over the transaction journal.

All of these are hash aggregations with map-side partial aggregation, so a hot
branch or teller only makes one partial row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchflow.functions.text import amount, day_key, elapsed_minutes, parse_time
from branchflow.operators.relational import join_keys

DURATION_KEYS = ("branch_id", "teller_id", "customer_no")


def service_duration(
    journal: DataFrame,
    day: str | None = None,
    keys: Sequence[str] = DURATION_KEYS,
    customer: str = "customer_no",
    time: str = "modified_time",
    day_col: str = "day",
) -> DataFrame:
    """Minutes from first to last transaction per branch, teller and customer.

    With ``day`` given, only that landing day is read (the filter on the day
    column reaches the scan, pruning partitions of a partitioned table) and only
    rows whose time text falls on that day count. Without it, every landing day
    is reported, each row counting for its own day, so late-landed rows are left
    out. Customers that are NULL or the empty string are walk-ins and dropped.
    The span uses whole seconds: one transaction gives 0, up to 60 s gives 1.
    """
    rows = journal.where(F.col(customer).isNotNull() & (F.col(customer) != F.lit("")))
    if day is not None:
        rows = rows.where((F.col(day_col) == F.lit(day)) & (day_key(time) == F.lit(day)))
    else:
        rows = rows.where(day_key(time) == F.col(day_col))
    rows = rows.select(day_col, *keys, parse_time(time).alias("_at"))
    durations = rows.groupBy(day_col, *keys).agg(F.min("_at").alias("_first"), F.max("_at").alias("_last"))
    return durations.select(
        day_col, *keys, elapsed_minutes("_first", "_last").alias("eclipse_time")
    )


def longest_first(df: DataFrame, col: str = "eclipse_time") -> DataFrame:
    return df.orderBy(F.col(col).desc_nulls_last())


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first k rows in an order (Spark plans this as a per-task top-k, then a merge)."""
    return df.orderBy(*order).limit(k)


def count_rows(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def counts_with_total(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Row counts per key combination plus one grand-total row (keys NULL)."""
    return df.groupingSets([list(keys), []], *keys).agg(F.count(F.lit(1)).alias("n"))


def teller_daily_stats(journal: DataFrame, min_rows: int = 20) -> DataFrame:
    """Per teller and day: rows, distinct customers and amount range; busy tellers only.

    Two aggregation steps, first per (day, teller, customer) and then per
    (day, teller), count distinct customers without the row-copying ``Expand``
    that a distinct count next to other aggregates would need.
    """
    per_customer = (
        journal.select("day", "teller_id", "customer_no", amount("out_amount").alias("_amount"))
        .groupBy("day", "teller_id", "customer_no")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("_amount").alias("_lo"), F.max("_amount").alias("_hi"))
    )
    return (
        per_customer.groupBy("day", "teller_id")
        .agg(
            F.sum("_n").alias("n"),
            F.count("customer_no").alias("customers"),
            F.min("_lo").alias("min_amount"),
            F.max("_hi").alias("max_amount"),
        )
        .where(F.col("n") >= F.lit(min_rows))
    )


def appraisal_band(c: str | Column) -> Column:
    """Satisfaction band of an appraisal score: good (4-5), neutral (3), poor (1-2), else unrated."""
    c = F.col(c) if isinstance(c, str) else c
    return (
        F.when(c.isin("4", "5"), "good")
        .when(c == "3", "neutral")
        .when(c.isin("1", "2"), "poor")
        .otherwise("unrated")
    )


def appraisal_bands(journal: DataFrame) -> DataFrame:
    """Rows per teller and band, with the band's share of the teller's rows.

    The teller total comes from a second small aggregate joined back on the
    teller, not from a window, so a very busy teller never lands in one task.
    """
    bands = journal.groupBy("teller_id", appraisal_band("appraisal").alias("band")).agg(
        F.count(F.lit(1)).alias("n")
    )
    totals = bands.groupBy("teller_id").agg(F.sum("n").alias("_teller_rows"))
    return join_keys(bands, totals, ["teller_id"]).select(
        "teller_id", "band", "n", (F.col("n") / F.col("_teller_rows")).alias("share")
    )


def busy_branch_days(journal: DataFrame) -> DataFrame:
    """Branch days with more rows than that day's mean over active branches."""
    per_branch = count_rows(journal, ["day", "branch_id"])
    day_mean = per_branch.groupBy("day").agg(F.avg("n").alias("avg_n"))
    return (
        per_branch.join(day_mean, "day")
        .where(F.col("n") > F.col("avg_n"))
        .select("day", "branch_id", "n", "avg_n")
    )


def hourly_load(journal: DataFrame) -> DataFrame:
    """Rows per (branch, day, hour of the parsed time) and the hour's share of the branch's day."""
    hours = journal.select("branch_id", "day", F.hour(parse_time("modified_time")).alias("hour")).where(
        F.col("hour").isNotNull()
    ).groupBy("branch_id", "day", "hour").agg(F.count(F.lit(1)).alias("n"))
    totals = hours.groupBy("branch_id", "day").agg(F.sum("n").alias("_day_rows"))
    return join_keys(hours, totals, ["branch_id", "day"]).select(
        "branch_id", "day", "hour", "n", (F.col("n") / F.col("_day_rows")).alias("share")
    )
