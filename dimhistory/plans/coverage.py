"""Which days the store history covers, and what to do about the others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.functions.predicates import OPEN_END, date_lit, is_tombstone
from dimhistory.operators.intervals import calendar, overlaps
from dimhistory.plans.corrections import written
from dimhistory.plans.receipts import sale_day
from dimhistory.plans.replay import usable_snapshots
from dimhistory.sources.tables import read_table


def store_assortment_timeline(spark: SparkSession, base: str) -> DataFrame:
    """Which price applied at which location, from which day to which.

    One row per assortment version and store version that share a day, and one per unbroken
    stretch of an assortment version's days on which its store has none.
    """
    prices = read_table(spark, base, "assortment_history").distinct().where(~is_tombstone("start_date", "end_date"))
    prices = prices.select("store_id", "sku", "shelf_price", "start_date", F.coalesce("end_date", date_lit(OPEN_END)).alias("end_date"))
    stores = calendar(read_table(spark, base, "store_history"), ["store_id"], ["location"])
    shared = (prices["store_id"] == stores["store_id"]) & overlaps(stores, prices["start_date"], prices["end_date"])
    # A store without any version has no calendar; its prices stay whole.
    return prices.join(stores, shared, "left").select(
        prices["store_id"],
        "sku",
        F.greatest("start_date", "_from").alias("valid_from"),
        F.least("end_date", "_to").alias("valid_to"),
        "shelf_price",
        "location",
        F.coalesce("_covered", F.lit(False)).alias("has_store"),
    )


def placeholder_versions(spark: SparkSession, base: str) -> DataFrame:
    """The store history with a placeholder version for every sale that none covers.

    A placeholder reaches from the first such sale to the end of the uncovered stretch.  The latest
    usable full snapshot completes those that are still open, in place.
    """
    history = read_table(spark, base, "store_history")
    batches = read_table(spark, base, "store_batches")
    sales = read_table(spark, base, "store_receipts").select("store_id", sale_day().alias("day")).distinct()
    days = calendar(history, ["store_id"], []).withColumnRenamed("store_id", "_store")
    uncovered = sales.join(days, (F.col("store_id") == F.col("_store")) & overlaps(days, F.col("day"), F.col("day")), "left").where("_covered is null or not _covered")
    stretch = uncovered.groupBy("store_id", "_from", F.coalesce("_to", date_lit(OPEN_END)).alias("end_date")).agg(F.min("day").alias("start_date"))

    latest = usable_snapshots(read_table(spark, base, "load_runs"), batches, "store_id").agg(F.max("run_id")).first()[0]
    loaded = batches.where(F.col("run_id") == F.lit(latest)).select("store_id", "location", "value", F.lit(True).alias("_loaded"))
    is_open = F.col("end_date") == date_lit(OPEN_END)
    completed = stretch.join(loaded, "store_id", "left").withColumn("_done", is_open & F.col("_loaded").isNotNull())
    placeholders = completed.select(
        "store_id",
        F.when(F.col("_done"), F.col("location")).alias("location"),
        F.when(F.col("_done"), F.col("value")).alias("value"),
        "start_date",
        "end_date",
        F.when(is_open, "Y").otherwise("N").alias("active_flag"),
        F.when(F.col("_done"), "completed").otherwise("placeholder").alias("state"),
    )
    return written(history.withColumn("state", F.lit("given")).unionByName(placeholders), "history_with_placeholders")


# One row per assortment and store version that share a day, and per stretch without a store version.
STORE_ASSORTMENT_TIMELINE_SQL = """
WITH a AS (
  SELECT row_number() OVER () AS id, store_id, sku, shelf_price, start_date AS real_start,
         coalesce(start_date, DATE '0001-01-01') AS s, coalesce(end_date, DATE '9999-12-31') AS e
  FROM (SELECT DISTINCT * FROM assortment_history) WHERE NOT coalesce(end_date < start_date, FALSE)),
h AS (
  SELECT store_id, location, start_date AS real_start, coalesce(start_date, DATE '0001-01-01') AS s, coalesce(end_date, DATE '9999-12-31') AS e
  FROM (SELECT DISTINCT * FROM store_history) WHERE NOT coalesce(end_date < start_date, FALSE)),
hit AS (
  SELECT a.*, h.location, greatest(a.s, h.s) AS f, least(a.e, h.e) AS t
  FROM a JOIN h ON a.store_id = h.store_id AND h.s <= a.e AND h.e >= a.s),
edge AS (
  SELECT id, s AS open_from FROM a
  UNION SELECT id, t + 1 FROM hit WHERE t < e),
gap AS (
  SELECT a.id, x.open_from AS f,
         coalesce((SELECT min(hit.f) - 1 FROM hit WHERE hit.id = a.id AND hit.f > x.open_from), a.e) AS t
  FROM edge x JOIN a ON a.id = x.id
  WHERE NOT EXISTS (SELECT 1 FROM hit WHERE hit.id = a.id AND hit.f <= x.open_from AND hit.t >= x.open_from))
SELECT store_id, sku, nullif(f, DATE '0001-01-01') AS valid_from, t AS valid_to, shelf_price, location, TRUE AS has_store FROM hit
UNION ALL
SELECT a.store_id, a.sku, nullif(g.f, DATE '0001-01-01'), g.t, a.shelf_price, NULL, FALSE FROM gap g JOIN a ON a.id = g.id
"""

# Store history plus a placeholder per uncovered stretch with sales, completed by the latest full snapshot.
PLACEHOLDER_VERSIONS_SQL = """
WITH bad AS (SELECT run_id FROM store_batches GROUP BY run_id HAVING count(*) > count(DISTINCT store_id)),
latest AS (
  SELECT max(run_id) AS run_id FROM load_runs
  WHERE target_table = 'stores' AND lower(trim(load_mode)) = 'full' AND run_id NOT IN (SELECT run_id FROM bad)),
sale AS (
  SELECT DISTINCT store_id, CAST(receipt_ts AS DATE) AS day FROM store_receipts r
  WHERE NOT EXISTS (SELECT 1 FROM store_history h WHERE h.store_id = r.store_id
                    AND (h.start_date IS NULL OR h.start_date <= CAST(r.receipt_ts AS DATE))
                    AND (h.end_date IS NULL OR h.end_date >= CAST(r.receipt_ts AS DATE)))),
ended AS (
  SELECT s.*, coalesce((SELECT min(h.start_date) - 1 FROM store_history h WHERE h.store_id = s.store_id AND h.start_date > s.day
                        AND NOT coalesce(h.end_date < h.start_date, FALSE)), DATE '9999-12-31') AS stop FROM sale s),
p AS (SELECT store_id, stop, min(day) AS day FROM ended GROUP BY store_id, stop)
SELECT *, 'given' AS state FROM store_history
UNION ALL
SELECT p.store_id, b.location, b.value, p.day, p.stop, CASE WHEN p.stop = DATE '9999-12-31' THEN 'Y' ELSE 'N' END,
       CASE WHEN b.store_id IS NULL THEN 'placeholder' ELSE 'completed' END
FROM p LEFT JOIN (SELECT store_batches.* FROM store_batches JOIN latest USING (run_id)) b
  ON b.store_id = p.store_id AND p.stop = DATE '9999-12-31'
"""
