"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velomart.llm.stored import Workspace


def connected_components(links: DataFrame, work: Workspace, label: str) -> DataFrame:
    """Nodes with the smallest node they reach, for every node that has a smaller one.

    ``links`` has long columns ``a`` and ``b``; direction, repeats and self-links
    do not matter, and a link with a NULL end is ignored.  Returns ``node`` and
    ``component``; the smallest node of a component and nodes without links have
    no row.

    Each round first hangs the larger neighbours of every node on its smallest
    neighbour, then its smaller ones, until every component is a star around its
    smallest node.  A node's neighbours are only ever aggregated or joined,
    never gathered, so one node may have any number of them.
    """
    edges = (links.where("a <> b")
             .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")).distinct())
    before, step = None, 0
    while True:
        edges = work.keep(edges, f"{label}-{step}")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "component") % (1 << 40))).first()
        if state == before or not state[0]:
            return edges
        before, step = state, step + 1
        edges = _hang_smaller(_hang_larger(edges))


def _hang_larger(edges: DataFrame) -> DataFrame:
    least = (edges.select(F.col("component").alias("near"), "node")
             .unionByName(edges.select(F.col("node").alias("near"), F.col("component").alias("node")))
             .groupBy("near").agg(F.least(F.min("node"), F.col("near")).alias("least")))
    return (edges.join(least, F.col("component") == F.col("near"))
            .select("node", F.col("least").alias("component")).distinct())


def _hang_smaller(edges: DataFrame) -> DataFrame:
    least = edges.groupBy(F.col("node").alias("near")).agg(F.min("component").alias("least"))
    return (edges.join(least, F.col("node") == F.col("near"))
            .select(F.explode(F.array("node", "component")).alias("node"), F.col("least").alias("component"))
            .where("node <> component").distinct())
