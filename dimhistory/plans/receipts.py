"""Till receipts against the store history: as-of enrichment, takings per version,
orphans, resent and late receipts, and the stores with the largest share of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.operators.facts import as_of_join
from dimhistory.sources.tables import read_table

RECEIPT_KEY = "receipt_id"
DAY_MICROS = 24 * 3600 * 1_000_000


def distinct_receipts(receipts: DataFrame, *columns: str) -> DataFrame:
    """One row per receipt id, with the given other columns (all by default).

    Resent copies are identical rows, so the distinct rows are the distinct receipts, on any
    columns that include the id.  Columns that are not needed are neither read nor shuffled,
    and the partial aggregate collapses copies inside each task first."""
    return (receipts.select(RECEIPT_KEY, *columns) if columns else receipts).distinct()


def sale_day(col: str = "receipt_ts"):
    return F.to_date(F.col(col))


def enrich_receipts(receipts: DataFrame, history: DataFrame) -> DataFrame:
    """Each distinct receipt with every store version valid on its sale day (or NULLs)."""
    r = distinct_receipts(receipts, "store_id", "receipt_ts", "total")
    return as_of_join(
        r, history, "store_id", sale_day(), F.col(RECEIPT_KEY), ["location", "value", "start_date"], key_counts_from=receipts
    )


def receipts_as_of_join(spark: SparkSession, base: str) -> DataFrame:
    """Receipts with the store version valid on the day of the sale."""
    return enrich_receipts(read_table(spark, base, "store_receipts"), read_table(spark, base, "store_history"))


def receipts_by_location_version(spark: SparkSession, base: str) -> DataFrame:
    """Receipts and takings per store version valid on the sale days."""
    enriched = receipts_as_of_join(spark, base)
    return enriched.groupBy("store_id", "start_date", "location").agg(
        F.count(F.lit(1)).alias("receipts"), F.sum("total").alias("takings")
    )


def daily_takings_per_version(spark: SparkSession, base: str) -> DataFrame:
    """Receipts and takings per store, store version (its start and location) and sale day,
    to follow a store's takings through its moves; receipts without a valid version form
    groups with NULL version columns."""
    enriched = enrich_receipts(read_table(spark, base, "store_receipts"), read_table(spark, base, "store_history"))
    return enriched.groupBy("store_id", "start_date", "location", sale_day().alias("sale_day")).agg(
        F.count(F.lit(1)).alias("receipts"), F.sum("total").alias("takings")
    )


def orphan_receipts(spark: SparkSession, base: str) -> DataFrame:
    """Per store id as written: receipts whose store had no valid version on the sale day."""
    raw = read_table(spark, base, "store_receipts")
    receipts = distinct_receipts(raw, "store_id", "receipt_ts")
    history = read_table(spark, base, "store_history")
    orphans = as_of_join(receipts, history, "store_id", sale_day(), F.col(RECEIPT_KEY), [], how="left_anti", key_counts_from=raw)
    return orphans.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("receipt_ts").alias("first_ts"), F.max("receipt_ts").alias("last_ts")
    )


def dedupe_receipts(spark: SparkSession, base: str) -> DataFrame:
    """One row per receipt id, all columns kept."""
    return distinct_receipts(read_table(spark, base, "store_receipts"))


def late_receipts(spark: SparkSession, base: str) -> DataFrame:
    """Per store: receipts that arrived more than a day after the sale, and the worst delay."""
    receipts = read_table(spark, base, "store_receipts")
    delay = F.expr("timestampdiff(MICROSECOND, receipt_ts, ingested_at)")
    late = distinct_receipts(receipts, "store_id", "receipt_ts", "ingested_at").withColumn("_delay", delay).filter(F.col("_delay") > DAY_MICROS)
    return late.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("n"), F.floor(F.max("_delay") / 1_000_000).cast("bigint").alias("max_delay_s")
    )


def late_version_mismatch(receipts: DataFrame, history: DataFrame) -> DataFrame:
    """Receipts whose store version on arrival differs from that on the sale day, to size the
    effect of late data on reports.

    The version on a day is the valid one with the latest start.  A receipt is returned when
    the two starts differ, or when only one of the days has a version.  Receipts that arrive
    on their sale day never differ and are left out before the join.
    """
    sale, arrival = sale_day(), sale_day("ingested_at")
    late = distinct_receipts(receipts, "store_id", "receipt_ts", "ingested_at", "total").filter(sale != arrival)
    days = F.explode(F.array(F.struct(F.lit(True).alias("on_sale"), sale.alias("day")), F.struct(F.lit(False).alias("on_sale"), arrival.alias("day"))))
    asked = late.select("*", days.alias("_at")).select(*late.columns, "_at.*")
    versions = as_of_join(asked, history.withColumn("known", F.lit(True)), "store_id", F.col("day"), F.col(RECEIPT_KEY), ["start_date", "known"])
    # The earliest date stands for an open start, so that any dated start counts as later.
    latest = lambda on_sale: F.max(F.when((F.col("on_sale") == on_sale) & F.col("known"), F.struct(F.col("start_date").isNotNull().alias("dated"), "start_date")))
    per_receipt = versions.groupBy(RECEIPT_KEY, "store_id", "receipt_ts", "ingested_at", "total").agg(latest(True).alias("_sale"), latest(False).alias("_arrival"))
    return per_receipt.filter(~F.col("_sale").eqNullSafe(F.col("_arrival"))).select(
        RECEIPT_KEY,
        "store_id",
        sale.alias("sale_day"),
        arrival.alias("arrival_day"),
        "total",
        F.col("_sale.start_date").alias("sale_start"),
        F.col("_arrival.start_date").alias("arrival_start"),
    )


def top_stores_by_receipts(receipts: DataFrame, share: float = 0.01) -> DataFrame:
    """Stores holding at least ``share`` of all receipt rows (repeats included).

    Counts are exact: a per-store count with map-side partial aggregation costs one pass and
    yields one row per store, so there is no need to trade accuracy for memory.
    """
    counts = receipts.groupBy("store_id").agg(F.count(F.lit(1)).alias("_n"))
    total = receipts.count()
    return counts.filter(F.col("_n") >= F.lit(share * total)).select("store_id", F.col("_n").cast("double").alias("est_rows"))


def approx_top_stores_by_receipts(spark: SparkSession, base: str) -> DataFrame:
    """The stores that take the largest share (1% or more) of receipt rows."""
    return top_stores_by_receipts(read_table(spark, base, "store_receipts").select("store_id"))


_VALID = """(h.start_date IS NULL OR h.start_date <= CAST(r.receipt_ts AS DATE))
   AND (h.end_date IS NULL OR h.end_date >= CAST(r.receipt_ts AS DATE))
   AND NOT coalesce(h.end_date < h.start_date, FALSE)"""

# Distinct receipts with every store version valid on the sale day.
RECEIPTS_AS_OF_JOIN_SQL = f"""
SELECT r.receipt_id, r.store_id, r.receipt_ts, r.total, h.location, h.value, h.start_date
FROM (SELECT DISTINCT * FROM store_receipts) r
LEFT JOIN store_history h ON h.store_id = r.store_id AND {_VALID}
"""

# Receipts and takings per (store, version start, location).
RECEIPTS_BY_LOCATION_VERSION_SQL = f"""
SELECT r.store_id, h.start_date, h.location, count(*) AS receipts, sum(r.total) AS takings
FROM (SELECT DISTINCT * FROM store_receipts) r
LEFT JOIN store_history h ON h.store_id = r.store_id AND {_VALID}
GROUP BY r.store_id, h.start_date, h.location
"""

# Receipts without a valid store version, per store id.
ORPHAN_RECEIPTS_SQL = f"""
SELECT r.store_id, count(*) AS n, min(r.receipt_ts) AS first_ts, max(r.receipt_ts) AS last_ts
FROM (SELECT DISTINCT * FROM store_receipts) r
WHERE NOT EXISTS (SELECT 1 FROM store_history h WHERE h.store_id = r.store_id AND {_VALID})
GROUP BY r.store_id
"""

# One row per receipt id.
DEDUPE_RECEIPTS_SQL = "SELECT DISTINCT * FROM store_receipts"

# Late receipts per store and the worst delay in whole seconds.
LATE_RECEIPTS_SQL = """
SELECT store_id, count(*) AS n, max(floor(epoch_us(ingested_at - receipt_ts) / 1000000))::BIGINT AS max_delay_s
FROM (SELECT DISTINCT * FROM store_receipts)
WHERE epoch_us(ingested_at - receipt_ts) > 86400000000
GROUP BY store_id
"""

# Receipts and takings per store, version and sale day.
DAILY_TAKINGS_PER_VERSION_SQL = f"""
SELECT r.store_id, h.start_date, h.location, CAST(r.receipt_ts AS DATE) AS sale_day,
       count(*) AS receipts, sum(r.total) AS takings
FROM (SELECT DISTINCT * FROM store_receipts) r
LEFT JOIN store_history h ON h.store_id = r.store_id AND {_VALID}
GROUP BY r.store_id, h.start_date, h.location, CAST(r.receipt_ts AS DATE)
"""

# Receipts with different store versions on the sale day and on the day of arrival.  It reads
# the receipts from the view moved_receipts.
LATE_VERSION_MISMATCH_SQL = """
WITH r AS (SELECT DISTINCT receipt_id, store_id, CAST(receipt_ts AS DATE) AS sale_day,
                  CAST(ingested_at AS DATE) AS arrival_day, total FROM moved_receipts),
v AS (SELECT r.receipt_id, day, start_date, row_number() OVER (PARTITION BY r.receipt_id, day ORDER BY start_date DESC NULLS LAST) AS n
      FROM (SELECT receipt_id, store_id, sale_day AS day FROM r UNION SELECT receipt_id, store_id, arrival_day FROM r) r
      JOIN store_history h ON h.store_id = r.store_id
       AND (h.start_date IS NULL OR h.start_date <= day) AND (h.end_date IS NULL OR h.end_date >= day))
SELECT r.*, s.start_date AS sale_start, a.start_date AS arrival_start
FROM r LEFT JOIN v s ON s.receipt_id = r.receipt_id AND s.day = sale_day AND s.n = 1
       LEFT JOIN v a ON a.receipt_id = r.receipt_id AND a.day = arrival_day AND a.n = 1
WHERE s.start_date IS DISTINCT FROM a.start_date OR (s.receipt_id IS NULL) <> (a.receipt_id IS NULL)
"""
