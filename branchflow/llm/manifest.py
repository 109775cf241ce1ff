"""A manifest of a dataset as a tree of hashes, with which any row can be checked by itself.

Rows are leaves. Every eight neighbouring nodes of a group are hashed into one, level by
level, until a single node stands for the group; the groups' nodes are joined into one root
in the same way. On each level, lag and lead columns at fixed distances bring a node's
siblings to its side, masked by its slot among the eight; the first of each run of siblings
makes their parent.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from branchflow.llm.common import stored
from branchflow.operators.positions import row_positions

CHILDREN = 8
# Nodes in one window; a multiple of CHILDREN, so that siblings are never apart.
WINDOW_NODES = CHILDREN**4


def digest_of(*parts: str | Column) -> Column:
    """Lowercase hex SHA-256 of strings joined together."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def leaf_digest(values: Sequence[str | Column]) -> Column:
    """Digest of a row's values. Their lengths are hashed too, so no two rows read alike."""
    written = [(F.col(value) if isinstance(value, str) else value).cast("string") for value in values]
    return digest_of(*[F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")) for value in written])


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """Add the digests of the siblings before and after each node, and whether it is all that is left of its group."""
    near = Window.partitionBy("_group", F.floor(F.col("_pos") / WINDOW_NODES)).orderBy("_pos")
    slot = F.col("_pos") % CHILDREN
    before = [F.when(slot >= k, F.lag("_digest", k).over(near)) for k in range(CHILDREN - 1, 0, -1)]
    after = [F.when(slot + k < CHILDREN, F.lead("_digest", k).over(near)) for k in range(1, CHILDREN)]
    alone = (F.col("_pos") == 0) & F.lead("_digest", 1).over(near).isNull()
    return nodes.select("*", F.concat_ws("", *before).alias("_before"), F.concat_ws("", *after).alias("_after"), alone.alias("_alone"))


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """All nodes from the leaves up, until every group is down to one."""
    levels = [stored(_with_siblings(leaves), "manifest-level")]
    while not (joined := levels[-1].where("NOT _alone")).isEmpty():
        firsts = joined.where(F.col("_pos") % CHILDREN == 0)
        parents = firsts.select("_group", F.expr(f"_pos div {CHILDREN}").alias("_pos"), digest_of("_digest", "_after").alias("_digest"))
        levels.append(stored(_with_siblings(parents), "manifest-level"))
    return levels


def _with_paths(levels: list[DataFrame]) -> DataFrame:
    """The leaves with the siblings on their way up to the group's last node, nearest first."""
    siblings = F.array(F.struct(F.col("_before").alias("before"), F.col("_after").alias("after")))
    own = F.when(F.col("_alone"), F.slice(siblings, 1, 0)).otherwise(siblings)
    with_path = lambda nodes, path: nodes.withColumn("path", path).drop("_before", "_after", "_alone")
    found = with_path(levels[-1], own)
    for nodes in reversed(levels[:-1]):
        above = found.select(F.col("_group").alias("_above"), F.col("_pos").alias("_above_pos"), F.col("path").alias("_rest"))
        parent = F.col("_group").eqNullSafe(F.col("_above")) & (F.expr(f"_pos div {CHILDREN}") == F.col("_above_pos")) & ~F.col("_alone")
        joined = nodes.join(above, parent, "left")
        found = with_path(joined, F.when(F.col("_rest").isNull(), own).otherwise(F.concat(own, "_rest"))).drop("_above", "_above_pos", "_rest")
    return found


def manifest(df: DataFrame, group: str, order: Sequence[str], digest: str) -> DataFrame:
    """Add ``subroot``, ``root`` and ``path`` to each row of a table that has a digest per row.

    ``subroot`` stands for all rows of the same ``group``, ``root`` for the whole table. Rows
    of a group follow ``order``, NULLs first, then their digests; groups follow their own
    order. ``path`` lists the siblings on the way up to the root, as one string of digests
    before and one after the node at each level: see :func:`folded` and :func:`proof_digest`.
    """
    df = df.drop("subroot", "root", "path")
    keys = dict.fromkeys([*order, digest])
    leaves = stored(df.withColumns({"_group": F.col(group), "_digest": F.col(digest)}), "manifest-leaves")  # hashed once
    placed = row_positions(leaves, ["_group"], [F.col(c).asc_nulls_first() for c in keys])
    levels = _levels(placed)
    lone = [nodes.where("_alone").select("_group", "_digest") for nodes in levels]
    subroots = reduce(DataFrame.unionByName, lone).select(F.lit(0).alias("_table"), F.col("_group").alias("_name"), "_digest")
    ranked = row_positions(subroots, ["_table"], [F.col("_name").asc_nulls_first()]).withColumnRenamed("_table", "_group")
    tops = _levels(ranked)
    top = tops[-1].select("_digest").first()  # a single node, or none in an empty table
    root = F.lit(top[0] if top else None).cast("string")
    groups = stored(_with_paths(tops).select("_name", F.col("_digest").alias("subroot"), root.alias("root"), F.col("path").alias("_top")), "manifest-groups")
    found = _with_paths(levels).join(groups, F.col("_group").eqNullSafe(F.col("_name")))
    return found.select(*df.columns, "subroot", "root", F.concat("path", "_top").alias("path"))


def folded(digest: str | Column, path: str | Column) -> Column:
    """The root that follows from a row's digest and its path; another digest gives another root."""
    start = F.col(digest) if isinstance(digest, str) else digest
    return F.reduce(path, start, lambda node, level: digest_of(level["before"], node, level["after"]))


def proof_digest(path: str | Column) -> Column:
    """Digest of all siblings on a path, from the leaf up."""
    return digest_of(F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), ""))
