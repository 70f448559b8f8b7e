"""A reporting star schema: store versions with lasting numbers, and receipts that point to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimhistory.operators.facts import as_of_join
from dimhistory.plans.corrections import written
from dimhistory.plans.receipts import RECEIPT_KEY, distinct_receipts, sale_day
from dimhistory.plans.replay import HISTORY_FROM_SNAPSHOTS_SQL, snapshot_history, usable_snapshots
from dimhistory.sources.tables import read_table

ORDER = ("start_date", "store_id")


def numbered(rows: DataFrame, order: tuple[str, ...], first: int = 1, name: str = "version_key") -> DataFrame:
    """``rows`` numbered in order without gaps.

    The rows are sorted over all tasks; each task's rows are then numbered on from the count of
    those before them, so no task sees them all.
    """
    placed = written(rows.orderBy(*order).withColumn("_part", F.spark_partition_id()), "sorted_versions")
    before = F.coalesce(F.sum("n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).select("_part", before.alias("_before"))  # one row per task
    place = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    return placed.join(F.broadcast(offsets), "_part").withColumn(name, (place + F.col("_before") + first - 1).cast("bigint")).drop("_part", "_before")


def load_dimension(versions: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """The dimension table for ``versions``; those that ``known`` has keep their numbers."""
    if known is None:
        return written(numbered(versions, ORDER), "store_dimension")
    keep = known.select(*ORDER, "version_key")
    last = known.agg(F.coalesce(F.max("version_key"), F.lit(0))).first()[0]
    fresh = numbered(versions.join(keep, list(ORDER), "left_anti"), ORDER, last + 1)
    return written(versions.join(keep, list(ORDER)).unionByName(fresh), "store_dimension")


def receipts_star_schema(spark: SparkSession, base: str) -> DataFrame:
    """Receipts with the number of the store version valid on their sale day.

    The dimension is loaded twice, without and with the last snapshot, as a running job would.
    """
    batches = read_table(spark, base, "store_batches")
    snapshots = written(usable_snapshots(read_table(spark, base, "load_runs"), batches, "store_id"), "snapshots")
    last = snapshots.agg(F.max("run_date")).first()[0]
    dimension = None
    for loaded in (snapshots.where(F.col("run_date") < F.lit(last)), snapshots):
        dimension = load_dimension(snapshot_history(batches, loaded, "store_id", ["location", "value"]), dimension)
    receipts = read_table(spark, base, "store_receipts")
    sales = distinct_receipts(receipts, "store_id", "receipt_ts", "total").withColumn("sale_day", sale_day())
    facts = as_of_join(sales, dimension, "store_id", F.col("sale_day"), F.col(RECEIPT_KEY), ["version_key"], key_counts_from=receipts)
    return written(facts.select(RECEIPT_KEY, "store_id", "sale_day", "version_key", "total"), "receipt_facts")


# Receipts with the number of their store version, versions numbered by opening date, then store.
RECEIPTS_STAR_SCHEMA_SQL = f"""
WITH v AS (SELECT *, row_number() OVER (ORDER BY start_date, store_id) AS version_key FROM ({HISTORY_FROM_SNAPSHOTS_SQL})),
sale AS (SELECT DISTINCT receipt_id, store_id, CAST(receipt_ts AS DATE) AS sale_day, total FROM store_receipts)
SELECT s.receipt_id, s.store_id, s.sale_day, v.version_key, s.total
FROM sale s LEFT JOIN v ON v.store_id = s.store_id AND s.sale_day BETWEEN v.start_date AND v.end_date
"""
