"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folderflow.llm.storage import discard, materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node with a link; a component's id is its smallest node.

    Takes rows of ``a, b``. Each round links every node to its smallest
    neighbour, first from the larger side, then from the smaller side, until
    each component is a star around its smallest node. The number of rounds
    grows with the logarithm of the longest chain. Every round is a table in
    the shared folder, so lineage stays short. Null nodes and loops are ignored.
    """
    stars = materialize(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where(
        "a is not null and b is not null and u <> v").distinct())
    state = None
    while True:
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        moved = larger.join(least, "u").select(F.explode(F.array(
            F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("l"))
        previous, stars = stars, materialize(moved.select("l.u", "l.v").where("u <> v").distinct())
        discard(previous)
        seen = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
