"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.plans.workspace import freeze


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.hash("node", "to").cast("long"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """One row (node, root) for every linked node but the roots; root is the component's smallest node.

    `links` has two BIGINT columns `node` and `to`; direction, repeats and self-links don't matter.
    Every round points each node's larger neighbours, then its smaller ones, at its smallest
    neighbour. Rounds end when nothing changes, after a number that grows with the logarithm of
    the longest chain. Only per-node minima are aggregated, so a node with very many links is
    combined before the shuffle. Each round is written to the shared folder, which cuts the
    lineage and outlives any executor.
    """
    spark = links.sparkSession
    links = freeze(
        links.where("node <> to").select(F.greatest("node", "to").alias("node"), F.least("node", "to").alias("to")).distinct(),
        spark, "links",
    )
    before = _signature(links)
    while before[0]:
        both = links.union(links.select("to", "node"))
        hubs = both.groupBy("node").agg(F.min("to").alias("hub"))
        up = both.where("to > node").join(hubs, "node").select(F.col("to").alias("node"), F.least("hub", "node").alias("to")).distinct()
        lowest = up.groupBy("node").agg(F.min("to").alias("hub"))
        down = up.join(lowest, "node").where("to <> hub").select(F.col("to").alias("node"), F.col("hub").alias("to"))
        links = freeze(down.union(lowest).distinct(), spark, "links")
        after = _signature(links)
        if after == before:
            break
        before = after
    return links.select("node", F.col("to").alias("root"))
