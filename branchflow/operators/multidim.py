"""Multi-dimensional totals: grouping sets, rollups, cubes and distinct counts.

Spark evaluates these with one ``Expand`` that copies each input row once per
grouping set, followed by a partial and a final aggregation; the input is first
reduced to one row per combination of dimension values. ``grouping_id`` tells a
subtotal's NULL apart from a NULL in the data (bit = 1 for a column not grouped,
first column most significant).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pre_aggregated(df: DataFrame, dims: Sequence[str], measure: str) -> DataFrame:
    """One row per combination of dimension values with its sum, non-NULL count and row count.

    The measures are additive, so grouping sets over this table equal grouping
    sets over the rows, while ``Expand`` copies one row per combination instead
    of one per order.
    """
    return df.groupBy(*dims).agg(
        F.coalesce(F.sum(measure), F.lit(0)).cast("bigint").alias("_sum"),
        F.count(measure).alias("_valued"),
        F.count(F.lit(1)).alias("_rows"),
    )


def _measures(dims: Sequence[str]) -> list[Column]:
    return [
        F.grouping_id(*dims).cast("int").alias("gid"),
        F.when(F.sum("_valued") > 0, F.sum("_sum")).cast("bigint").alias("total"),
        F.sum("_rows").cast("bigint").alias("orders"),
    ]


def totals_by_sets(df: DataFrame, sets: Sequence[Sequence[str]], dims: Sequence[str], measure: str) -> DataFrame:
    """Totals for chosen combinations of dimensions."""
    return _pre_aggregated(df, dims, measure).groupingSets([list(s) for s in sets], *dims).agg(*_measures(dims))


def totals_by_dimension(df: DataFrame, dims: Sequence[str], measure: str) -> DataFrame:
    """One total per value of each single dimension."""
    return totals_by_sets(df, [[d] for d in dims], dims, measure)


def totals_rollup(df: DataFrame, dims: Sequence[str], measure: str) -> DataFrame:
    """Hierarchical subtotals (first dimension outermost) and the grand total."""
    return _pre_aggregated(df, dims, measure).rollup(*dims).agg(*_measures(dims))


def totals_cube(df: DataFrame, dims: Sequence[str], measure: str) -> DataFrame:
    """Totals for every subset of the dimensions."""
    return _pre_aggregated(df, dims, measure).cube(*dims).agg(*_measures(dims))


def distinct_counts(df: DataFrame, cols: dict[str, str], by: str) -> DataFrame:
    """Exact distinct counts of several columns, overall (scope 'all') and per value of ``by``."""
    counts = [F.count_distinct(c).alias(name) for name, c in cols.items()]
    overall = df.agg(*counts).select(F.lit("all").alias("scope"), F.lit(None).cast("string").alias(by), *cols)
    per_value = df.groupBy(by).agg(*counts).select(F.lit(by).alias("scope"), by, *cols)
    return overall.unionByName(per_value)
