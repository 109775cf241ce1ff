"""Ordered positions and running sums that stay distributed when one group is huge.

``Window.partitionBy(key)`` sends every row of a key to one task. When one cookie,
user or branch holds a large share of the rows, that task holds that share of the
data. The functions here compute the same quantities (row numbers, ranks,
running and framed sums, neighbouring values) without that bottleneck:

1. Rows are range-partitioned on (group, order). The range partitioner samples
   the keys, so a hot group is cut into many contiguous slices, one per task
   (adaptive execution may merge small neighbouring slices).
2. Inside each (group, slice) a window computes the local exclusive prefix sum
   and the slice total; a slice holds at most one task's share of rows.
3. Only the first group of a slice can have started in an earlier slice, so the
   table of non-zero slice offsets has at most one row per slice. It is built
   from the slice totals and broadcast (its size is bounded by the partition
   count, not by the data) to finish each prefix sum.

Neighbouring values (``lag`` / ``lead``) are taken inside the slice too; only
rows at the edge of a group piece that continues into another slice look up a
broadcast table of edge rows, bounded by the number of slices.

The sliced rows are checkpointed once, so the slice number stays the same for
every consumer and after executor loss.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from branchflow.session import work_root

SLICE = "_slice"


def prefix_sums(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    weights: dict[str, Column],
    slices: int | None = None,
    kinds: dict[str, str] | None = None,
    neighbours: dict[str, tuple[str, int]] | None = None,
) -> DataFrame:
    """Add ``<name>`` = aggregate of the weight over earlier rows of the same group.

    The aggregate is a sum (default; weights must not be NULL, use ``coalesce``)
    or, where ``kinds[name] == "max"``, a running maximum over earlier rows
    (NULL when there is none). ``order`` is a list of sort expressions
    (``F.col(c).asc_nulls_first()`` etc.). Rows tied on the whole order are
    placed in an arbitrary but fixed sequence, so pass an order that is unique
    within a group when positions must be exact.

    ``neighbours`` maps an output name to ``(column, k)``: the column's value
    ``k`` rows later in the group (negative ``k`` = earlier; NULL past the
    ends), like ``lead`` / ``lag``. Inside a slice it is a local window value;
    rows near the edge of a group that continues into another slice take it
    from a broadcast table of the at most ``2 * max|k|`` edge rows of each such
    slice piece.
    """
    kinds = kinds or {}
    neighbours = neighbours or {}
    spark = df.sparkSession
    work_root(spark)
    if neighbours:
        weights = {**weights, "_nb_pos": F.lit(1)}
    weight_cols = {f"_w_{name}": w for name, w in weights.items()}
    kind_of = {f"_w_{name}": kinds.get(name, "sum") for name in weights}
    agg = {"sum": F.sum, "max": F.max}
    keys = [*[F.col(c) for c in by], *order]
    weighted = df.select("*", *[w.alias(c) for c, w in weight_cols.items()])
    # Without a fixed count, adaptive execution may merge neighbouring ranges into
    # one task; a merged slice is still one contiguous key range.
    ranged = weighted.repartitionByRange(slices, *keys) if slices else weighted.repartitionByRange(*keys)
    sliced = ranged.withColumn(SLICE, F.spark_partition_id())
    within = Window.partitionBy(*by, SLICE).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    whole_slice = Window.partitionBy(*by, SLICE)
    for c in weight_cols:
        local = agg[kind_of[c]](c).over(within)
        if kind_of[c] == "sum":
            local = F.coalesce(local, F.lit(0))
        sliced = sliced.withColumn(f"{c}_local", local).withColumn(f"{c}_slice", agg[kind_of[c]](c).over(whole_slice))
    if neighbours:
        ordered = Window.partitionBy(*by, SLICE).orderBy(*order)
        sliced = sliced.withColumn("_nb_count", F.count(F.lit(1)).over(whole_slice))
        for name, (col, k) in neighbours.items():
            shifted = F.lead(col, k) if k > 0 else F.lag(col, -k)
            sliced = sliced.withColumn(f"_nb_local_{name}", shifted.over(ordered))
    sliced = sliced.checkpoint(eager=True)

    totals = sliced.groupBy(*by, SLICE).agg(*[F.first(f"{c}_slice").alias(f"{c}_slice") for c in weight_cols])
    earlier = Window.partitionBy(*by).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *[F.col(c).alias(f"_o_{c}") for c in by],
        F.col(SLICE).alias("_o_slice"),
        F.count(F.lit(1)).over(earlier).alias("_earlier_slices"),
        *[agg[kind_of[c]](f"{c}_slice").over(earlier).alias(f"{c}_offset") for c in weight_cols],
    ).where(F.col("_earlier_slices") > 0)

    on = reduce(
        lambda a, b: a & b,
        [sliced[c].eqNullSafe(offsets[f"_o_{c}"]) for c in by] + [sliced[SLICE] == offsets["_o_slice"]],
    )
    joined = sliced.join(F.broadcast(offsets), on, "left")

    def combined(c: str) -> Column:
        if kind_of[c] == "max":
            return F.greatest(F.col(f"{c}_local"), F.col(f"{c}_offset"))
        return F.col(f"{c}_local") + F.coalesce(F.col(f"{c}_offset"), F.lit(0))

    out = joined.select(
        *df.columns,
        *[combined(c).alias(name) for name, c in zip(weights, weight_cols)],
        *([F.col("_w__nb_pos_local").alias("_nb_index"), "_nb_count", SLICE,
           *[f"_nb_local_{n}" for n in neighbours]] if neighbours else []),
    )
    if not neighbours:
        return out
    return _with_neighbours(out, totals, by, neighbours).select(
        *df.columns, *[n for n in weights if n != "_nb_pos"], *neighbours
    )


def _with_neighbours(
    rows: DataFrame, totals: DataFrame, by: Sequence[str], neighbours: dict[str, tuple[str, int]]
) -> DataFrame:
    """Finish neighbour values across slice edges (see :func:`prefix_sums`)."""
    reach = max(abs(k) for _, k in neighbours.values())
    pieces = Window.partitionBy(*by)
    spanning = totals.select(*by, SLICE, F.count(F.lit(1)).over(pieces).alias("_pieces")).where("_pieces > 1")
    spanning = spanning.select(*[F.col(c).alias(f"_s_{c}") for c in by], F.col(SLICE).alias("_s_slice"))
    on_piece = reduce(
        lambda a, b: a & b,
        [rows[c].eqNullSafe(spanning[f"_s_{c}"]) for c in by] + [rows[SLICE] == spanning["_s_slice"]],
    )
    value_cols = sorted({col for col, _ in neighbours.values()})
    edges = rows.join(F.broadcast(spanning), on_piece, "left_semi").where(
        (F.col("_nb_index") < reach) | (F.col("_nb_index") >= F.col("_nb_count") - reach)
    ).select(*[F.col(c).alias(f"_e_{c}") for c in by], F.col("_nb_pos").alias("_e_pos"),
             *[F.col(c).alias(f"_e_v_{c}") for c in value_cols])

    for name, (col, k) in neighbours.items():
        edge = edges.select(*[F.col(f"_e_{c}").alias(f"_e_{name}_{c}") for c in by],
                            F.col("_e_pos").alias(f"_e_{name}_pos"), F.col(f"_e_v_{col}").alias(f"_e_{name}_value"))
        on = reduce(
            lambda a, b: a & b,
            [rows[c].eqNullSafe(edge[f"_e_{name}_{c}"]) for c in by]
            + [(rows["_nb_pos"] + F.lit(k)) == edge[f"_e_{name}_pos"]],
        )
        inside = (F.col("_nb_index") + F.lit(k) >= 0) & (F.col("_nb_index") + F.lit(k) < F.col("_nb_count"))
        rows = rows.join(F.broadcast(edge), on, "left").withColumn(
            name, F.when(inside, F.col(f"_nb_local_{name}")).otherwise(F.col(f"_e_{name}_value"))
        ).drop(*edge.columns)
    return rows


def row_positions(df: DataFrame, by: Sequence[str], order: Sequence[Column], name: str = "_pos") -> DataFrame:
    """0-based row number within the group in ``order`` (ties in arbitrary fixed order)."""
    return prefix_sums(df, by, order, {name: F.lit(1)})


def value_ranks(
    df: DataFrame,
    by: Sequence[str],
    order_cols: Sequence[str],
    order: Sequence[Column],
    counted: dict[str, Column] | None = None,
) -> DataFrame:
    """Per distinct (group, order value): rows before it, rows at it, distinct values before it.

    Works on the distinct order values of each group, so ties (repeated rows)
    share a value exactly as SQL ``rank``, ``dense_rank`` and ``cume_dist`` do.
    Returns one row per distinct value with ``_rows_before``, ``_rows_here``,
    ``_values_before`` and, for each entry of ``counted`` (a 0/1 column),
    ``<name>_before`` and ``<name>_here``.
    """
    counted = counted or {}
    values = df.groupBy(*by, *order_cols).agg(
        F.count(F.lit(1)).alias("_rows_here"),
        *[F.sum(c.cast("long")).alias(f"{name}_here") for name, c in counted.items()],
    )
    weights = {"_rows_before": F.col("_rows_here"), "_values_before": F.lit(1)}
    weights.update({f"{name}_before": F.col(f"{name}_here") for name in counted})
    return prefix_sums(values, by, order, weights)


def attach(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join per-key values back onto rows, NULL keys matching NULL keys.

    The lookup has one row per key, so the join never multiplies rows; when one
    key is hot on the row side, adaptive execution splits that partition.
    """
    renamed = lookup.select(*[F.col(k).alias(f"_k_{k}") for k in keys], *[c for c in lookup.columns if c not in keys])
    on = reduce(lambda a, b: a & b, [df[k].eqNullSafe(renamed[f"_k_{k}"]) for k in keys])
    return df.join(renamed, on, "left").drop(*[f"_k_{k}" for k in keys])
