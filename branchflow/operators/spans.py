"""Joins on time: the latest earlier row of a history, and periods that overlap.

Neither pairs up rows that do not belong together, however large a group is or however much
the lengths of its periods differ.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchflow.operators.positions import prefix_sums


def as_of_join(df: DataFrame, history: DataFrame, by: Sequence[str], at: str, history_at: str, values: Sequence[str]) -> DataFrame:
    """Add the ``values`` that ``history`` had for each row's key at the row's time.

    They come from the row with the same ``by`` columns and the latest ``history_at`` up to
    ``at``; of several such rows, from the one with the greatest values. Without one, or with
    a NULL key or time, they are NULL. Both tables are put in one order, in which the last
    known values run along, so rows never meet in pairs.
    """
    known = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in [*by, history_at]])
    rows = df.select(*by, F.col(at).alias("_at"), F.lit(1).alias("_side"), F.struct(*[c for c in df.columns if c not in values]).alias("_row"))
    past = history.where(known).select(
        *by, F.col(history_at).alias("_at"), F.lit(0).alias("_side"), F.struct(F.col(history_at).alias("at"), F.struct(*values).alias("values")).alias("_past")
    )
    both = rows.unionByName(past, allowMissingColumns=True)
    seen = prefix_sums(both, by, [F.col("_at").asc_nulls_first(), F.col("_side").asc()], {"_last": F.col("_past")}, kinds={"_last": "max"})
    return seen.where("_side = 1").select("_row.*", "_last.values.*")


def _length_class(start: Column, end: Column) -> Column:
    """The smallest power of four, as its exponent, that is longer than the period in microseconds."""
    return F.ceil(F.log2(F.unix_micros(end) - F.unix_micros(start) + 1) / 2).cast("int")


def overlap_join(left: DataFrame, right: DataFrame, by: Sequence[str], left_span: tuple[str, str], right_span: tuple[str, str]) -> DataFrame:
    """All pairs of rows with the same ``by`` columns whose periods have a moment in common.

    Periods hold their first and last moment. Beside ``by``, the tables have no column name in
    common. Periods of similar length share a grid of time slots a little longer than they
    are, so each touches few slots. A pair meets once: in the grid of the longer period, in the
    slot where the later one starts.
    """
    columns = [*left.columns, *[c for c in right.columns if c not in by]]
    sized = lambda df, span, name: df.withColumn(name, _length_class(F.col(span[0]), F.col(span[1]))).where(F.col(span[0]) <= F.col(span[1]))
    left, right = sized(left, left_span, "_left_class"), sized(right, right_span, "_right_class")
    classes = left.select("_left_class").union(right.select("_right_class")).distinct()
    grids = F.array(*[F.lit(row[0]) for row in classes.orderBy("_left_class").collect()]).cast("array<int>")  # one for each factor of four

    def placed(df: DataFrame, span: tuple[str, str], wanted: Column) -> DataFrame:
        slot = lambda moment: F.floor(F.unix_micros(moment) / F.pow(F.lit(4), F.col("_grid"))).cast("long")
        return df.withColumn("_grid", F.explode(wanted)).withColumn("_slot", F.explode(F.sequence(slot(F.col(span[0])), slot(F.col(span[1])))))

    def met(long: DataFrame, other: DataFrame) -> DataFrame:
        later = F.greatest(F.col(left_span[0]), F.col(right_span[0]))
        here = F.floor(F.unix_micros(later) / F.pow(F.lit(4), F.col("_grid"))).cast("long") == F.col("_slot")
        return long.join(other, [*by, "_grid", "_slot"]).where(here & (later <= F.least(F.col(left_span[1]), F.col(right_span[1])))).select(*columns)

    own = lambda name: F.array(name)
    longer = lambda name, least: F.filter(grids, lambda grid: grid >= F.col(name) + least)
    return met(placed(left, left_span, own("_left_class")), placed(right, right_span, longer("_right_class", 0))).unionByName(
        met(placed(right, right_span, own("_right_class")), placed(left, left_span, longer("_left_class", 1)))
    )
