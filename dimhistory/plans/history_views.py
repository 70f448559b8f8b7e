"""Reports over the store and assortment histories as they are stored."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimhistory.functions.predicates import OPEN_END, is_current
from dimhistory.functions.text import fingerprint
from dimhistory.operators import timeline as tl
from dimhistory.session import list_names, new_location, read_text, write_text
from dimhistory.sources.tables import read_table

AS_OF_DAY = _dt.date(2023, 6, 30)
STORE_VALUES = ["location", "value"]


def current_versions(spark: SparkSession, base: str, marker: _dt.date | None = OPEN_END) -> DataFrame:
    """Store history rows whose end is NULL or the open-end marker."""
    return read_table(spark, base, "store_history").filter(is_current("end_date", marker))


def row_fingerprint(spark: SparkSession, base: str) -> DataFrame:
    """Every store history row with a fingerprint of its key and tracked values."""
    history = read_table(spark, base, "store_history")
    return history.withColumn("fingerprint", fingerprint("store_id", "location", "value"))


def history_as_of(spark: SparkSession, base: str, day: _dt.date = AS_OF_DAY) -> DataFrame:
    """The store versions valid on a day."""
    return tl.as_of(read_table(spark, base, "store_history"), day)


def assortment_as_of(spark: SparkSession, base: str, day: _dt.date = AS_OF_DAY) -> DataFrame:
    """The assortment versions valid on a day, lists and structs unchanged."""
    history = read_table(spark, base, "assortment_history")
    s, e, d = F.col("start_date"), F.col("end_date"), F.lit(day).cast("date")
    return history.filter((s.isNull() | (s <= d)) & (e.isNull() | (e >= d)))


def history_integrity_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per store and issue, how often the store history breaks a rule of versioning."""
    return tl.integrity_audit(read_table(spark, base, "store_history"), ["store_id"])


def assortment_integrity_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per store, SKU and issue, how often the assortment history breaks a rule of versioning."""
    return tl.integrity_audit(read_table(spark, base, "assortment_history"), ["store_id", "sku"])


def history_change_log(spark: SparkSession, base: str) -> DataFrame:
    """Dated create, change, reopen and close events per store."""
    return tl.change_log(read_table(spark, base, "store_history"), ["store_id"], STORE_VALUES)


def compact_adjacent_versions(spark: SparkSession, base: str) -> DataFrame:
    """Store history with back-to-back equal versions merged."""
    return tl.compact_adjacent(read_table(spark, base, "store_history"), ["store_id"], STORE_VALUES)


def version_duration_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per store: versions, closed versions and how long they lasted."""
    return tl.duration_stats(read_table(spark, base, "store_history"), ["store_id"])


def key_churn_top(spark: SparkSession, base: str) -> DataFrame:
    """The hundred stores with the most versions."""
    return tl.churn_top(read_table(spark, base, "store_history"), "store_id", 100)


def location_moves(spark: SparkSession, base: str) -> DataFrame:
    """How often stores moved from one location to another between versions."""
    return tl.value_moves(read_table(spark, base, "store_history"), ["store_id"], "location", STORE_VALUES)


def active_stores_per_day(spark: SparkSession, base: str) -> DataFrame:
    """Stores with a valid version on each day of 2023."""
    history = read_table(spark, base, "store_history")
    return tl.active_per_day(history, "store_id", _dt.date(2023, 1, 1), _dt.date(2023, 12, 31), "active_stores")


def price_change_log(spark: SparkSession, base: str) -> DataFrame:
    """Each shelf-price change between consecutive assortment versions."""
    history = read_table(spark, base, "assortment_history")
    return tl.value_changes(history, ["store_id", "sku"], "shelf_price", "old_price", "new_price")


ASSORTMENT_EXPORT_COLUMNS = ["store_id", "sku", "shelf_price", "on_promo", "tags", "dims"]
EXACT_ID = "exact_store_id"


def export_current_assortment(spark: SparkSession, history: DataFrame, export_root: str) -> str:
    """Write the current assortment partitioned by store; publish it only after success.

    Each export goes to a new folder; after the write succeeded a new pointer file naming
    it is added under ``export_root/_published`` (names sort by time), so readers never see
    a half-written export and no earlier export or pointer is touched.  The rebalance hint
    lets adaptive execution split a store with many rows across tasks while keeping the
    files of one store together.  Folder names cannot tell an empty store id from a missing
    one, so the files hold the id too, as ``exact_store_id``.
    """
    current = history.filter(is_current("end_date", OPEN_END)).select(*ASSORTMENT_EXPORT_COLUMNS, F.col("store_id").alias(EXACT_ID))
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    target = f"{export_root.rstrip('/')}/export-{stamp}-{uuid.uuid4().hex[:8]}"
    current.hint("rebalance", "store_id").write.mode("errorifexists").partitionBy("store_id").parquet(target)
    write_text(spark, f"{export_root.rstrip('/')}/_published/{stamp}-{uuid.uuid4().hex[:8]}.txt", target)
    return target


def read_current_export(spark: SparkSession, export_root: str, schema: T.StructType) -> DataFrame | None:
    """The latest published export, in the columns of ``schema``."""
    pointers = list_names(spark, f"{export_root.rstrip('/')}/_published")
    pointers = [p for p in pointers if p.endswith(".txt")]
    if not pointers:
        return None
    target = read_text(spark, f"{export_root.rstrip('/')}/_published/{pointers[-1]}").strip()
    written = T.StructType([*schema.fields, T.StructField(EXACT_ID, schema["store_id"].dataType)])
    exported = spark.read.schema(written).parquet(target)
    return exported.withColumn("store_id", F.col(EXACT_ID)).select(*schema.fieldNames())


def current_assortment_export(spark: SparkSession, base: str) -> DataFrame:
    """Export the current assortment by store and read the published export back."""
    history = read_table(spark, base, "assortment_history")
    root = new_location(spark, "assortment_export")
    export_current_assortment(spark, history, root)
    schema = T.StructType([history.schema[c] for c in ASSORTMENT_EXPORT_COLUMNS])
    return read_current_export(spark, root, schema)


_VALID_2023_06_30 = """(start_date IS NULL OR start_date <= DATE '2023-06-30')
  AND (end_date IS NULL OR end_date >= DATE '2023-06-30')"""

# Current store versions under the 9999-12-31 marker.
CURRENT_VERSIONS_SQL = "SELECT * FROM store_history WHERE end_date IS NULL OR end_date = DATE '9999-12-31'"

# Store history rows with a SHA-256 fingerprint over length-prefixed key and values.
ROW_FINGERPRINT_SQL = """
SELECT *, sha256(concat_ws('|',
  CASE WHEN store_id IS NULL THEN '~' ELSE length(store_id)::VARCHAR || ':' || store_id END,
  CASE WHEN location IS NULL THEN '~' ELSE length(location)::VARCHAR || ':' || location END,
  CASE WHEN value IS NULL THEN '~' ELSE length(value::VARCHAR)::VARCHAR || ':' || value::VARCHAR END)) AS fingerprint
FROM store_history
"""

# Store versions valid on 2023-06-30 (tombstones never are).
HISTORY_AS_OF_SQL = f"""
SELECT * FROM store_history WHERE {_VALID_2023_06_30}
  AND NOT coalesce(end_date < start_date, FALSE)
"""

# Assortment versions valid on 2023-06-30.
ASSORTMENT_AS_OF_SQL = f"SELECT * FROM assortment_history WHERE {_VALID_2023_06_30}"

# Current assortment rows without audit columns.
CURRENT_ASSORTMENT_EXPORT_SQL = """
SELECT store_id, sku, shelf_price, on_promo, tags, dims FROM assortment_history
WHERE end_date IS NULL OR end_date = DATE '9999-12-31'
"""

_DATED = """(SELECT DISTINCT * FROM store_history
  WHERE start_date IS NOT NULL AND NOT coalesce(end_date < start_date, FALSE))"""

# Per store: versions, closed versions, mean closed length, first start, open or not.
VERSION_DURATION_STATS_SQL = f"""
SELECT store_id, count(*) AS versions,
  count(*) FILTER (WHERE end_date IS NOT NULL AND end_date <> DATE '9999-12-31') AS closed,
  avg(CASE WHEN end_date IS NOT NULL AND end_date <> DATE '9999-12-31' THEN (end_date - start_date) + 1 END)::DOUBLE AS mean_closed_days,
  min(start_date) AS first_start,
  bool_or(end_date IS NULL OR end_date = DATE '9999-12-31') AS open
FROM {_DATED} v GROUP BY store_id
"""

# The hundred stores with the most distinct rows.
KEY_CHURN_TOP_SQL = """
SELECT CAST(row_number() OVER (ORDER BY versions DESC, store_id) AS INTEGER) AS rank, store_id, versions
FROM (SELECT store_id, count(*) AS versions FROM (SELECT DISTINCT * FROM store_history) GROUP BY store_id)
ORDER BY versions DESC, store_id LIMIT 100
"""

# Location transitions between consecutive dated versions.
LOCATION_MOVES_SQL = f"""
SELECT from_location, to_location, count(*) AS n FROM (
  SELECT lag(location) OVER w AS from_location, location AS to_location, row_number() OVER w AS rn
  FROM {_DATED} v
  WINDOW w AS (PARTITION BY store_id ORDER BY start_date, end_date NULLS LAST, location NULLS LAST, value NULLS LAST))
WHERE rn > 1 AND from_location IS DISTINCT FROM to_location
GROUP BY from_location, to_location
"""

# Create, change, reopen and close events per store.
HISTORY_CHANGE_LOG_SQL = f"""
WITH v AS (
  SELECT *, lag(end_date) OVER w AS prev_end, row_number() OVER w AS rn,
         row_number() OVER (PARTITION BY store_id ORDER BY start_date DESC, end_date DESC NULLS FIRST,
                            location DESC NULLS FIRST, value DESC NULLS FIRST) AS rn_desc
  FROM {_DATED} d
  WINDOW w AS (PARTITION BY store_id ORDER BY start_date, end_date NULLS LAST, location NULLS LAST, value NULLS LAST))
SELECT store_id, start_date AS event_date,
       CASE WHEN rn = 1 THEN 'create' WHEN start_date > prev_end + 1 THEN 'reopen' ELSE 'change' END AS event,
       location, value
FROM v
UNION ALL
SELECT store_id, end_date + 1, 'close', NULL, NULL FROM v
WHERE rn_desc = 1 AND end_date IS NOT NULL AND end_date <> DATE '9999-12-31'
"""

# Back-to-back equal versions merged.
COMPACT_ADJACENT_VERSIONS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM store_history),
v AS (
  SELECT *, CASE WHEN start_date = lag(end_date) OVER w + 1
                  AND location IS NOT DISTINCT FROM lag(location) OVER w
                  AND value IS NOT DISTINCT FROM lag(value) OVER w THEN 0 ELSE 1 END AS new_island
  FROM d WHERE start_date IS NOT NULL AND NOT coalesce(end_date < start_date, FALSE)
  WINDOW w AS (PARTITION BY store_id ORDER BY start_date, end_date NULLS LAST, location NULLS LAST, value NULLS LAST)),
i AS (SELECT *, sum(new_island) OVER (PARTITION BY store_id ORDER BY start_date, end_date NULLS LAST,
                location NULLS LAST, value NULLS LAST ROWS UNBOUNDED PRECEDING) AS island FROM v)
SELECT store_id, arg_min(location, start_date) AS location, arg_min(value, start_date) AS value,
       min(start_date) AS start_date, arg_max(end_date, start_date) AS end_date, arg_max(active_flag, start_date) AS active_flag
FROM i GROUP BY store_id, island
UNION ALL
SELECT * FROM d WHERE start_date IS NULL OR coalesce(end_date < start_date, FALSE)
"""

# Per store and issue, how many rows break a rule of versioning.
HISTORY_INTEGRITY_AUDIT_SQL = """
WITH c AS (SELECT store_id, location, value, start_date, end_date, active_flag, count(*) AS copies
           FROM store_history GROUP BY ALL),
r AS (
  SELECT store_id,
    sum(copies - 1) AS repeated_row,
    sum(CASE WHEN start_date IS NULL THEN copies ELSE 0 END) AS null_audit,
    sum(CASE WHEN end_date < start_date THEN copies ELSE 0 END) AS tombstone,
    CASE WHEN count(*) FILTER (WHERE end_date IS NULL OR end_date = DATE '9999-12-31') > 1
         THEN count(*) FILTER (WHERE end_date IS NULL OR end_date = DATE '9999-12-31') ELSE 0 END AS two_current,
    count(*) FILTER (WHERE CASE WHEN end_date IS NULL OR end_date = DATE '9999-12-31'
                                THEN active_flag IS DISTINCT FROM 'Y' ELSE active_flag IS DISTINCT FROM 'N' END) AS flag
  FROM c GROUP BY store_id),
p AS (
  SELECT store_id,
    count(*) FILTER (WHERE rn > 1 AND (prev_end IS NULL OR start_date <= prev_end)) AS overlap,
    count(*) FILTER (WHERE rn > 1 AND prev_end IS NOT NULL AND start_date > prev_end + 1) AS gap
  FROM (SELECT store_id, start_date, lag(end_date) OVER w AS prev_end, row_number() OVER w AS rn
        FROM c WHERE start_date IS NOT NULL AND NOT coalesce(end_date < start_date, FALSE)
        WINDOW w AS (PARTITION BY store_id ORDER BY start_date, end_date NULLS LAST))
  GROUP BY store_id),
w AS (SELECT r.*, coalesce(p.overlap, 0) AS overlap, coalesce(p.gap, 0) AS gap FROM r LEFT JOIN p USING (store_id))
SELECT store_id, issue, n::BIGINT AS n FROM w
UNPIVOT (n FOR issue IN (repeated_row, null_audit, tombstone, two_current, flag, overlap, gap))
WHERE n > 0
"""

# Distinct stores with a valid version on each day of 2023.
ACTIVE_STORES_PER_DAY_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2023-01-01', DATE '2024-01-01', INTERVAL 1 DAY) t(d))
SELECT days.day, count(DISTINCT h.store_id) AS active_stores
FROM days LEFT JOIN store_history h
  ON (h.start_date IS NULL OR h.start_date <= days.day)
 AND (h.end_date IS NULL OR h.end_date >= days.day)
 AND NOT coalesce(h.end_date < h.start_date, FALSE)
GROUP BY days.day
"""

# Shelf-price changes between consecutive assortment versions.
PRICE_CHANGE_LOG_SQL = """
WITH v AS (
  SELECT store_id, sku, start_date, shelf_price,
         lag(shelf_price) OVER w AS prev_price, row_number() OVER w AS rn
  FROM (SELECT DISTINCT * FROM assortment_history
        WHERE start_date IS NOT NULL AND (end_date IS NULL OR end_date >= start_date))
  WINDOW w AS (PARTITION BY store_id, sku ORDER BY start_date, end_date NULLS LAST, shelf_price NULLS LAST))
SELECT store_id, sku, start_date AS changed_on, prev_price AS old_price, shelf_price AS new_price
FROM v WHERE rn > 1 AND NOT coalesce(
  (prev_price IS NULL AND shelf_price IS NULL)
  OR (isnan(prev_price) AND isnan(shelf_price))
  OR prev_price = shelf_price, FALSE)
"""
