"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourtally.llm.tables import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    around = edges.union(edges.select("v", "u")).toDF("u", "v")
    least = around.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return around.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = down.groupBy("u").agg(F.min("v").alias("m"))
    moved = down.join(least, "u").where("v <> m").select("v", "m")
    return moved.union(least.select("u", "m")).toDF("u", "v").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node.

    ``links`` has two columns of comparable ids, in any direction, repeated or
    not; self-links and links with a null end are ignored. Returns (node,
    component) for each node that is not itself the smallest of its component;
    the component is named by that smallest node. No links give no rows.

    Neighbours are only ever reduced to their minimum, so a node with very many
    links needs no task that holds them all. Each round is written to the shared
    work folder; the loop ends when a round changes nothing.
    """
    edges = links.toDF("u", "v").where("u <> v").distinct()
    seen = None
    while True:
        edges = stored(_small_star(_large_star(edges)), "components")
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == seen:
            return edges.toDF("node", "component")
        seen = now
