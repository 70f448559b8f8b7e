"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimhistory.llm.columns import materialize


def _step(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link each node's neighbours to the smallest node among them.

    ``links`` holds pairs ``(high, low)`` with high > low.  With ``both_ways`` the larger
    neighbours move to the node's minimum, otherwise the smaller ones do.  The minimum is an
    aggregate with map-side combining and comes back by a join, so no node's neighbours are
    ever gathered in one place.
    """
    pairs = links.select(F.col("high").alias("node"), F.col("low").alias("near"))
    if both_ways:
        pairs = pairs.unionByName(links.select(F.col("low").alias("node"), F.col("high").alias("near")))
    least = pairs.groupBy("node").agg(F.min("near").alias("least"))
    if both_ways:
        least = least.withColumn("least", F.least("node", "least"))
        moved = pairs.join(least, "node").where("near > node").select(F.col("near").alias("high"), F.col("least").alias("low"))
    else:
        moved = pairs.join(least, "node").where("near <> least").select(F.col("near").alias("high"), F.col("least").alias("low"))
        moved = moved.unionByName(least.select(F.col("node").alias("high"), F.col("least").alias("low")))
    return moved.where("high > low").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``; root is the smallest node it can reach.

    Alternates two star steps until each node hangs directly on its root; the number of
    rounds grows with the logarithm of the longest chain.  Each round is written to the
    shared folder.  Links from a node to itself are allowed and ignored.
    """
    spark = links.sparkSession
    found = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("high > low").distinct()
    found = materialize(spark, found, "links")
    while True:
        # Finished when no node both hangs on another one and has nodes of its own, and none hangs twice.
        hanging = found.select(F.col("high").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
        holding = found.select(F.col("low").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))
        ends = hanging.unionByName(holding).groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
        if not ends.where("up > 1 or (up > 0 and down > 0)").limit(1).count():
            break
        found = materialize(spark, _step(_step(found, True), False), "links")
    return found.select(F.col("high").alias("node"), F.col("low").alias("root")).unionByName(
        found.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct()
    )
