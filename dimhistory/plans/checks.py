"""Load checks over the store tables, for every run of the run list at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.functions.predicates import OPEN_END, is_current
from dimhistory.operators import checks as ck
from dimhistory.operators.staging import profile, quarantine_reasons, write_split
from dimhistory.session import new_location
from dimhistory.sources.tables import read_table, runs_for
from dimhistory.spec import STORE_SPEC

STORES = "stores"


def _store_runs(spark: SparkSession, base: str) -> DataFrame:
    return runs_for(read_table(spark, base, "load_runs"), STORES)


def null_key_check(spark: SparkSession, base: str) -> DataFrame:
    """Staged rows without a store key per run, and current history rows without one."""
    batches = read_table(spark, base, "store_batches")
    history = read_table(spark, base, "store_history")
    per_run = batches.filter(F.col("store_id").isNull()).groupBy("run_id").agg(F.count(F.lit(1)).alias("n"))
    in_history = (
        history.filter(is_current("end_date", OPEN_END) & F.col("store_id").isNull())
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 0)
        .select(F.lit(None).cast("bigint").alias("run_id"), "n")
    )
    return per_run.unionByName(in_history)


def backdated_run_check(spark: SparkSession, base: str) -> DataFrame:
    """Per stores run: closed history rows ending on or after its run date."""
    history = read_table(spark, base, "store_history")
    return ck.stale_end_counts(history, _store_runs(spark, base), STORE_SPEC)


def check_run_date(spark: SparkSession, base: str) -> DataFrame:
    """Per stores run: whether no history version starts after its run date."""
    history = read_table(spark, base, "store_history").select("start_date")
    return ck.run_date_check(history, _store_runs(spark, base), STORE_SPEC)


def check_open_end(spark: SparkSession, base: str) -> DataFrame:
    """Per stores run: whether no history version ends after its open-end marker."""
    history = read_table(spark, base, "store_history").select("end_date")
    return ck.open_end_check(history, _store_runs(spark, base), STORE_SPEC)


def load_preflight(spark: SparkSession, base: str) -> DataFrame:
    """Every load check for every stores run, each against the given history."""
    history = read_table(spark, base, "store_history")
    batches = read_table(spark, base, "store_batches")
    return ck.runs_preflight(history, batches, _store_runs(spark, base), STORE_SPEC)


def duplicate_source_keys(spark: SparkSession, base: str) -> DataFrame:
    """Store keys occurring more than once within one staged run."""
    batches = read_table(spark, base, "store_batches")
    return ck.duplicate_keys(batches, ["store_id"], ["run_id"])


def duplicate_current_keys(spark: SparkSession, base: str) -> DataFrame:
    """Stores with more than one current version under the 9999-12-31 marker."""
    history = read_table(spark, base, "store_history")
    return ck.duplicate_current_keys(history, STORE_SPEC, OPEN_END)


def staging_profile(spark: SparkSession, base: str) -> DataFrame:
    """Row, key, NULL and value-range profile of each staged run."""
    return profile(read_table(spark, base, "store_batches"), "run_id", "store_id", "location", "value")


def staging_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Every staged row with its quarantine reason (NULL when loadable).

    Loadable and quarantined rows are written to two separate tables; the result is read
    back from both.
    """
    batches = read_table(spark, base, "store_batches")
    marked = quarantine_reasons(batches, ["store_id"], ["run_id"])
    loadable, quarantined = write_split(marked, new_location(spark, "staging_quarantine"))
    return loadable.unionByName(quarantined)


def load_schema_check(spark: SparkSession, base: str) -> DataFrame:
    """What the staged batches and the store history lack for a versioned load, one row per violation."""
    source = read_table(spark, base, "store_batches").drop("run_id")
    target = read_table(spark, base, "store_history")
    return ck.schema_violations(spark, source.schema, target.schema, STORE_SPEC)


_STORE_RUNS = "SELECT * FROM load_runs WHERE target_table = 'stores'"

# Per run, staged rows without a key; plus current history rows without one.
NULL_KEY_CHECK_SQL = """
SELECT run_id, count(*) AS n FROM store_batches WHERE store_id IS NULL GROUP BY run_id
UNION ALL
SELECT NULL::BIGINT, count(*) FROM store_history
WHERE store_id IS NULL AND (end_date IS NULL OR end_date = DATE '9999-12-31')
HAVING count(*) > 0
"""

# Per stores run, closed rows ending on or after the run date.
BACKDATED_RUN_CHECK_SQL = f"""
SELECT r.run_id, count(h.end_date)::BIGINT AS stale, count(h.end_date) = 0 AS passes
FROM ({_STORE_RUNS}) r
LEFT JOIN store_history h
  ON h.end_date >= r.run_date AND NOT (h.end_date IS NOT DISTINCT FROM r.end_marker)
GROUP BY r.run_id
"""

# Per stores run, the latest start and whether it is not after the run date.
CHECK_RUN_DATE_SQL = f"""
SELECT r.run_id, r.run_date, m.max_start, (m.max_start IS NULL OR m.max_start <= r.run_date) AS passes
FROM ({_STORE_RUNS}) r, (SELECT max(start_date) AS max_start FROM store_history) m
"""

# Per stores run, the latest end and whether it is within the marker.
CHECK_OPEN_END_SQL = f"""
SELECT r.run_id, r.end_marker, m.max_end,
       (r.end_marker IS NULL OR m.max_end IS NULL OR m.max_end <= r.end_marker) AS passes
FROM ({_STORE_RUNS}) r, (SELECT max(end_date) AS max_end FROM store_history) m
"""

# Keys staged twice or more within a run.
DUPLICATE_SOURCE_KEYS_SQL = """
SELECT run_id, store_id, count(*) AS n FROM store_batches
WHERE store_id IS NOT NULL GROUP BY run_id, store_id HAVING count(*) > 1
"""

# Stores with two or more current rows.
DUPLICATE_CURRENT_KEYS_SQL = """
SELECT store_id, count(*) AS n FROM store_history
WHERE end_date IS NULL OR end_date = DATE '9999-12-31'
GROUP BY store_id HAVING count(*) > 1
"""

# Profile of each staged run.
STAGING_PROFILE_SQL = """
WITH k AS (SELECT run_id, store_id, count(*) AS c FROM store_batches WHERE store_id IS NOT NULL GROUP BY 1, 2)
SELECT b.run_id, count(*) AS rows,
       count(DISTINCT b.store_id) AS distinct_keys,
       count(*) FILTER (WHERE b.store_id IS NULL) AS null_keys,
       count(*) FILTER (WHERE b.location IS NULL) AS null_locations,
       count(*) FILTER (WHERE b.value IS NULL) AS null_values,
       min(b.value) AS min_value, max(b.value) AS max_value,
       coalesce((SELECT count(*) FROM k WHERE k.run_id = b.run_id AND k.c > 1), 0) AS repeated_keys
FROM store_batches b GROUP BY b.run_id
"""

# Every staged row with its quarantine reason.
STAGING_QUARANTINE_SQL = """
WITH k AS (SELECT run_id, store_id, count(*) AS c FROM store_batches WHERE store_id IS NOT NULL GROUP BY 1, 2)
SELECT b.run_id, b.store_id, b.location, b.value,
       CASE WHEN b.store_id IS NULL THEN 'null_key' WHEN k.c > 1 THEN 'duplicate_key' END AS reason
FROM store_batches b LEFT JOIN k ON k.run_id = b.run_id AND k.store_id = b.store_id
"""

# Every check each stores run fails against the given history.
LOAD_PREFLIGHT_SQL = f"""
WITH r AS ({_STORE_RUNS}),
bk AS (SELECT run_id, store_id, count(*) AS c FROM store_batches GROUP BY 1, 2),
bf AS (SELECT run_id, bool_or(store_id IS NULL) AS null_key, bool_or(store_id IS NOT NULL AND c > 1) AS dup_key
       FROM bk GROUP BY run_id),
mx AS (SELECT max(start_date) AS max_start, max(end_date) AS max_end FROM store_history),
checks AS (
  SELECT r.run_id, list_filter([
    CASE WHEN EXISTS (SELECT 1 FROM store_history h
                      WHERE h.end_date IS NULL OR h.end_date = r.end_marker
                      GROUP BY h.store_id HAVING count(*) > 1) THEN 'duplicate_current' END,
    CASE WHEN coalesce(bf.dup_key, FALSE) THEN 'duplicate_key' END,
    CASE WHEN lower(trim(r.load_mode)) NOT IN ('full', 'delta') THEN 'mode' END,
    CASE WHEN coalesce(bf.null_key, FALSE) THEN 'null_key' END,
    CASE WHEN r.end_marker IS NOT NULL AND mx.max_end > r.end_marker THEN 'open_end' END,
    CASE WHEN mx.max_start > r.run_date THEN 'run_date' END,
    CASE WHEN EXISTS (SELECT 1 FROM store_history h
                      WHERE h.end_date >= r.run_date AND NOT (h.end_date IS NOT DISTINCT FROM r.end_marker))
         THEN 'stale_end' END], lambda x: x IS NOT NULL) AS failed
  FROM r LEFT JOIN bf ON bf.run_id = r.run_id, mx)
SELECT run_id, len(failed) = 0 AS passes, list_sort(failed) AS failed FROM checks
"""
