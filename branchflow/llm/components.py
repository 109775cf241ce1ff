"""Connected components of a table of links, by rounds of joins.

Links never gather in one task: a round only takes minima per node and joins them back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchflow.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every linked node but the roots; the root is the component's smallest node.

    ``links`` has two columns of comparable ids, in any direction and with repeats. Each
    round ties the larger neighbours of a node to its smallest one, then the smaller ones
    as well, until every node hangs directly from its root. The number of rounds grows
    with the logarithm of the longest chain.
    """
    a, b = links.columns
    ends = lambda left, right: (F.greatest(left, right).alias("node"), F.least(left, right).alias("root"))
    edges = stored(links.where(F.col(a) != F.col(b)).select(*ends(F.col(a), F.col(b))).distinct(), "links")
    while not _flat(edges):
        both = edges.union(edges.select("root", "node")).toDF("at", "to")
        lowest = both.groupBy("at").agg(F.least(F.col("at"), F.min("to")).alias("low"))
        upward = both.where("to > at").join(lowest, "at").select(F.col("to").alias("node"), F.col("low").alias("root"))
        upward = stored(upward.distinct(), "links")
        lowest = upward.groupBy("node").agg(F.min("root").alias("low"))
        downward = upward.join(lowest, "node").select(F.explode(F.array("node", "root")).alias("node"), F.col("low").alias("root"))
        edges = stored(downward.where("node != root").distinct(), "links")
    return edges


def _flat(edges: DataFrame) -> bool:
    """Whether every node has one link, to a node that has none upward itself."""
    twice = edges.groupBy("node").count().where("count > 1")
    return twice.isEmpty() and edges.join(edges.select(F.col("node").alias("root")), "root", "left_semi").isEmpty()
