"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.plans.publish import materialize


def _towards_smallest(links: DataFrame) -> DataFrame:
    """One round: hang each node's larger neighbours, then its smaller ones, on its smallest neighbour.

    Both steps keep components as they are. Minimums are aggregated before
    the shuffle and joined back, so a node with very many links is no hot task.
    """
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    smallest = large.groupBy("a").agg(F.min("b").alias("low"))
    small = large.join(smallest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
    return small.where("a <> b").distinct()


def _is_settled(links: DataFrame) -> bool:
    """True when every node hangs on one node that hangs on none."""
    ends = links.selectExpr("a AS node", "1 AS up", "0 AS down").union(links.selectExpr("b", "0", "1"))
    nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return nodes.where("up > 1 OR up = 1 AND down = 1").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a`` and ``b``, any order, repeats allowed).

    A component is named by its smallest node. Links with a null end are
    ignored; a node linked only to itself is left out. Every round is written to
    the shared checkpoint folder, so a lost executor costs one round at most.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"), F.expr("a <> b").alias("real"))
    links = materialize(links.where("real").select("a", "b").distinct(), "links")
    while not _is_settled(links):
        links = materialize(_towards_smallest(links), "links")
    centres = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(centres)
