"""Relational building blocks: keyed joins, de-duplication, set operations, sampling.

These are thin on purpose: each is one or two DataFrame calls that Catalyst plans
(hash or sort-merge join, partial aggregation), named for what they do.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: bool = True,
) -> DataFrame:
    """Equi-join on same-named keys, keeping one copy of each key column.

    With ``null_safe`` a NULL key matches a NULL key (SQL ``<=>``); Spark still
    plans it as an equi-join. The right side's key columns are renamed first, so
    joining a DataFrame with an aggregate of itself is never ambiguous.
    """
    renamed = right.select(
        *[F.col(k).alias(f"_right_{k}") for k in keys], *[c for c in right.columns if c not in keys]
    )
    conditions = [
        left[k].eqNullSafe(renamed[f"_right_{k}"]) if null_safe else left[k] == renamed[f"_right_{k}"]
        for k in keys
    ]
    joined = left.join(renamed, reduce(lambda a, b: a & b, conditions), how)
    if how in ("right", "right_outer", "full", "full_outer", "outer"):
        for k in keys:
            joined = joined.withColumn(k, F.coalesce(left[k], F.col(f"_right_{k}")))
    if how in ("left_semi", "semi", "left_anti", "anti"):
        return joined
    return joined.drop(*[f"_right_{k}" for k in keys])


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Whole-row (or per-column-set) duplicates removed; NULLs compare equal."""
    return df.dropDuplicates(list(cols)) if cols else df.distinct()


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` values.

    Done as an aggregation of ``max_by`` over a struct, so each task keeps only
    its best row per key before the shuffle, unlike a window over all rows.
    """
    payload = [c for c in df.columns if c not in keys]
    best = F.max_by(F.struct(*payload), F.struct(*order))
    return df.groupBy(*keys).agg(best.alias("_best")).select(*keys, "_best.*")


def sample_rows(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Each row of a file-backed table kept with probability ``fraction``, the same ones on every run.

    A row is chosen by a hash of its file, its place in the file and the seed, so neither
    the number of tasks nor the way files are split changes the sample.
    """
    place = F.xxhash64(F.col("_metadata.file_name"), F.col("_metadata.row_index"), F.lit(seed))
    return df.where(F.pmod(place, F.lit(1 << 30)) < int(fraction * (1 << 30)))


def union_rows(a: DataFrame, b: DataFrame, keep_duplicates: bool = True) -> DataFrame:
    both = a.union(b)
    return both if keep_duplicates else both.distinct()


def intersect_rows(a: DataFrame, b: DataFrame, keep_duplicates: bool = False) -> DataFrame:
    return a.intersectAll(b) if keep_duplicates else a.intersect(b)


def except_rows(a: DataFrame, b: DataFrame, keep_duplicates: bool = False) -> DataFrame:
    return a.exceptAll(b) if keep_duplicates else a.subtract(b)
