"""Stores that closed, and the stores that took over their sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimhistory.plans.corrections import written


def chain_ends(links: DataFrame) -> DataFrame:
    """``links(node, next)`` with ``last``, where the chain from a node ends, and ``steps`` to it.

    Each round doubles the length of the chains followed, so their number grows with the logarithm
    of the longest chain.  Links must not form a circle.
    """
    reached = written(links.select("node", "next", F.coalesce("next", "node").alias("last"), F.when(F.col("next").isNull(), 0).otherwise(1).cast("bigint").alias("steps")), "chains")
    while True:
        ahead = reached.select(F.col("node").alias("_at"), F.col("last").alias("_last"), F.col("steps").alias("_steps")).where("_steps > 0")
        if reached.join(ahead, F.col("last") == F.col("_at"), "left_semi").isEmpty():
            return reached
        joined = reached.join(ahead, F.col("last") == F.col("_at"), "left")
        reached = written(joined.select("node", "next", F.coalesce("_last", "last").alias("last"), (F.col("steps") + F.coalesce("_steps", F.lit(0))).alias("steps")), "chains")


def store_successions(closed: DataFrame) -> DataFrame:
    """One row per store of ``closed``, which holds versions with a real end only.

    A store's site is the location of the version that ended last.  Its successor is the store
    whose version there starts first afterwards.
    """
    day = F.datediff("day", F.lit("1970-01-01").cast("date"))
    # Ties: the latest start, a missing one last; then the least location, a missing one last.
    order = Window.partitionBy("store_id").orderBy(F.col("end_date").desc(), F.col("start_date").desc_nulls_last(), F.col("location").asc_nulls_last())
    site = closed.withColumn("_rank", F.row_number().over(order)).where("_rank = 1").select("store_id", "location", F.col("end_date").alias("closed_on"))
    closings = site.select("location", F.col("closed_on").alias("day"), "store_id", F.lit(None).cast("struct<start_date: date, store_id: string>").alias("opened"))
    openings = closed.where("start_date is not null").select("location", F.col("start_date").alias("day"), F.lit(None).cast("string").alias("store_id"), F.struct("start_date", "store_id").alias("opened"))
    events = closings.unionByName(openings).where("location is not null").withColumn("_day", day)
    after = Window.partitionBy("location").orderBy("_day").rangeBetween(1, Window.unboundedFollowing)
    followed = events.withColumn("_next", F.min("opened").over(after)).where("store_id is not null").select("store_id", F.col("_next.store_id").alias("next"))
    links = site.join(followed, "store_id", "left")
    chains = chain_ends(links.select(F.col("store_id").alias("node"), "next"))
    found = site.select("store_id", "closed_on").join(chains.withColumnRenamed("node", "store_id"), "store_id")
    return found.select("store_id", "closed_on", F.col("next").alias("successor"), F.col("last").alias("last_store"), "steps")
