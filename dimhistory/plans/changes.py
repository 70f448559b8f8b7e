"""Pending changes of a store run, shown without writing: new, changed, superseded,
vanished and returning keys, the labelled changeset, a preview and per-run counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimhistory.operators import changes as ch
from dimhistory.operators.checks import failed_checks, normalized_mode, runs_preflight
from dimhistory.operators.counts import change_counts_per_run
from dimhistory.operators.versioning import CHANGE, changeset as changeset_of
from dimhistory.sources.tables import batch_of, earliest_run, read_table, runs_for
from dimhistory.plans.checks import LOAD_PREFLIGHT_SQL
from dimhistory.spec import ASSORTMENT_SPEC, DELTA, FULL, STORE_SPEC, HistorySpec

STORES = "stores"
HISTORY_COLUMNS = ["store_id", "location", "value", "start_date", "end_date", "active_flag"]


def _inputs(spark: SparkSession, base: str, mode: str):
    runs = read_table(spark, base, "load_runs")
    run = earliest_run(runs, STORES, mode)
    history = read_table(spark, base, "store_history")
    batch = batch_of(read_table(spark, base, "store_batches"), run.run_id)
    return history, batch, run


def new_keys(spark: SparkSession, base: str) -> DataFrame:
    """Staged rows of the earliest delta run whose store has no current version."""
    history, batch, run = _inputs(spark, base, DELTA)
    return ch.new_keys(batch, history, STORE_SPEC, run)


def changed_rows(spark: SparkSession, base: str) -> DataFrame:
    """Staged rows of the earliest delta run whose values differ from the current version."""
    history, batch, run = _inputs(spark, base, DELTA)
    return ch.changed_rows(batch, history, STORE_SPEC, run)


def superseded_versions(spark: SparkSession, base: str) -> DataFrame:
    """Current versions the earliest delta run closes (changed, not opened on its date)."""
    history, batch, run = _inputs(spark, base, DELTA)
    return ch.superseded_versions(batch, history, STORE_SPEC, run)


def vanished_keys(spark: SparkSession, base: str) -> DataFrame:
    """Current versions whose store is missing from the earliest full snapshot."""
    history, batch, run = _inputs(spark, base, FULL)
    return ch.vanished_keys(batch, history, STORE_SPEC, run)


def returning_keys(spark: SparkSession, base: str) -> DataFrame:
    """Stores in the earliest full snapshot that were closed before and come back."""
    history, batch, run = _inputs(spark, base, FULL)
    return ch.returning_keys(batch, history, STORE_SPEC, run).select("store_id", "location", "value", "last_end")


def changeset(spark: SparkSession, base: str) -> DataFrame:
    """Every row the earliest delta run would write, labelled; empty if the run is rejected."""
    history, batch, run = _inputs(spark, base, DELTA)
    rows = changeset_of(history, batch, STORE_SPEC, run).select(*HISTORY_COLUMNS, CHANGE)
    if failed_checks(history, batch, STORE_SPEC, run):
        return rows.limit(0)
    return rows


def change_preview(spark: SparkSession, base: str, per_kind: int = 5) -> DataFrame:
    """The first rows of each kind of pending change of the earliest delta run.

    A top-k per kind: ``row_number`` filtered to ``per_kind``, which Spark plans as a
    group limit applied before the shuffle, so no kind is gathered whole in one task.
    """
    history, batch, run = _inputs(spark, base, DELTA)
    rows = changeset_of(history, batch, STORE_SPEC, run)
    order = Window.partitionBy(CHANGE).orderBy(F.col("store_id").asc(), F.col("start_date").asc_nulls_first())
    return (
        rows.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= per_kind)
        .select(CHANGE, F.col("rank").cast("int"), *HISTORY_COLUMNS)
    )


def _counts_per_valid_run(spark: SparkSession, base: str, name: str, target: str, spec: HistorySpec) -> DataFrame:
    history = read_table(spark, base, f"{name}_history")
    batches = read_table(spark, base, f"{name}_batches")
    runs = runs_for(read_table(spark, base, "load_runs"), target)
    checked = runs_preflight(history, batches, runs, spec).filter("passes").select("run_id")
    valid = runs.join(checked, "run_id").select("run_id", "run_date", "end_marker", normalized_mode().alias("mode"))
    # One row per run, taken to the driver so that the checks run once, not per use.
    return change_counts_per_run(history, batches, spark.createDataFrame(valid.collect(), valid.schema), spec)


def change_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per valid stores run, applied alone to the given history: how many of each change."""
    return _counts_per_valid_run(spark, base, "store", STORES, STORE_SPEC)


def assortment_change_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per valid assortment run, applied alone to the given assortment history: how many
    store-and-SKU keys (or current rows, for delete and keep) fall in each kind of change."""
    return _counts_per_valid_run(spark, base, "assortment", "assortment", ASSORTMENT_SPEC)


_EARLIEST = """
  SELECT run_id, run_date AS d, end_marker AS m
  FROM load_runs
  WHERE target_table = 'stores' AND lower(trim(load_mode)) = '{mode}'
  ORDER BY run_id LIMIT 1"""

_CURRENT = "(h.end_date IS NULL OR coalesce(h.end_date = r.m, FALSE))"

# Batch rows of the earliest delta run whose store has no current version.
NEW_KEYS_SQL = f"""
WITH r AS ({_EARLIEST.format(mode='delta')}),
b AS (SELECT s.store_id, s.location, s.value FROM store_batches s JOIN r USING (run_id)),
c AS (SELECT h.store_id FROM store_history h, r WHERE {_CURRENT})
SELECT * FROM b WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.store_id = b.store_id)
"""

# Batch rows of the earliest delta run whose values differ from a current version of the store.
CHANGED_ROWS_SQL = f"""
WITH r AS ({_EARLIEST.format(mode='delta')}),
b AS (SELECT s.store_id, s.location, s.value FROM store_batches s JOIN r USING (run_id)),
c AS (SELECT h.* FROM store_history h, r WHERE {_CURRENT})
SELECT * FROM b WHERE EXISTS (
  SELECT 1 FROM c WHERE c.store_id = b.store_id
   AND (c.location IS DISTINCT FROM b.location OR c.value IS DISTINCT FROM b.value))
"""

# Current versions that the earliest delta run closes.
SUPERSEDED_VERSIONS_SQL = f"""
WITH r AS ({_EARLIEST.format(mode='delta')}),
b AS (SELECT s.store_id, s.location, s.value FROM store_batches s JOIN r USING (run_id)),
c AS (SELECT h.* FROM store_history h, r WHERE {_CURRENT} AND h.start_date IS DISTINCT FROM r.d)
SELECT * FROM c WHERE EXISTS (
  SELECT 1 FROM b WHERE c.store_id = b.store_id
   AND (c.location IS DISTINCT FROM b.location OR c.value IS DISTINCT FROM b.value))
"""

# Current versions whose store is missing from the earliest full snapshot.
VANISHED_KEYS_SQL = f"""
WITH r AS ({_EARLIEST.format(mode='full')}),
b AS (SELECT s.store_id FROM store_batches s JOIN r USING (run_id)),
c AS (SELECT h.* FROM store_history h, r WHERE {_CURRENT})
SELECT * FROM c WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.store_id = c.store_id)
"""

# Snapshot rows of stores without a current version but with earlier versions.
RETURNING_KEYS_SQL = f"""
WITH r AS ({_EARLIEST.format(mode='full')}),
b AS (SELECT s.store_id, s.location, s.value FROM store_batches s JOIN r USING (run_id)),
k AS (SELECT h.store_id, bool_or({_CURRENT}) AS has_cur, max(h.end_date) AS last_end
      FROM store_history h, r GROUP BY h.store_id)
SELECT b.store_id, b.location, b.value, k.last_end FROM b JOIN k ON k.store_id = b.store_id WHERE NOT k.has_cur
"""

# Per valid stores run, applied alone: how many keys or current rows fall in each class.
CHANGE_COUNTS_SQL = f"""
WITH pf AS ({LOAD_PREFLIGHT_SQL}),
v AS (
  SELECT l.run_id, l.run_date AS d, l.end_marker AS m, lower(trim(l.load_mode)) AS mode
  FROM load_runs l JOIN pf USING (run_id) WHERE l.target_table = 'stores' AND pf.passes),
b AS (SELECT s.run_id, s.store_id, s.location, s.value, v.d, v.m FROM store_batches s JOIN v USING (run_id)),
cls AS (
  SELECT b.run_id,
    CASE WHEN c.store_id IS NULL AND NOT EXISTS (
              SELECT 1 FROM store_history t WHERE t.store_id = b.store_id AND t.start_date = b.d AND t.end_date = b.d - 1)
           THEN 'insert'
         WHEN c.store_id IS NULL THEN 'reopen'
         WHEN b.location IS NOT DISTINCT FROM c.location AND b.value IS NOT DISTINCT FROM c.value THEN 'unchanged'
         WHEN c.start_date IS NOT DISTINCT FROM b.d THEN 'overwrite'
         ELSE 'close' END AS change
  FROM b LEFT JOIN store_history c
    ON c.store_id = b.store_id AND (c.end_date IS NULL OR coalesce(c.end_date = b.m, FALSE))),
absent AS (
  SELECT v.run_id, CASE WHEN v.mode = 'full' THEN 'delete' ELSE 'keep' END AS change, count(*) AS n
  FROM v JOIN store_history c ON (c.end_date IS NULL OR coalesce(c.end_date = v.m, FALSE))
  WHERE NOT EXISTS (SELECT 1 FROM store_batches s WHERE s.run_id = v.run_id AND s.store_id = c.store_id)
  GROUP BY 1, 2)
SELECT run_id, change, count(*) AS n FROM cls GROUP BY 1, 2
UNION ALL
SELECT run_id, change, n FROM absent WHERE n > 0
"""
