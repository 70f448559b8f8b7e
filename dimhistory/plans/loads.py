"""Store and assortment loads over a folder of tables.

Each function takes a SparkSession and the folder holding the tables (``store_history``,
``store_batches``, ``load_runs``, ``assortment_history``, ``assortment_batches``) and returns
the resulting history as a DataFrame read back from where the job wrote it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.functions.predicates import OPEN_END, date_lit
from dimhistory.plans.job import history_after, load, load_tables
from dimhistory.sources.tables import batch_of, create_history_table, earliest_run, read_table, rows_by_run, runs_in_order
from dimhistory.spec import ASSORTMENT_SPEC, DELTA, FULL, STORE_SPEC, HistorySpec, RunParams

STORES = "stores"
ASSORTMENT = "assortment"
# Checks that guard the keys only: NULL and repeated batch keys, two current versions.
KEY_CHECKS = ("null_key", "duplicate_key", "duplicate_current")


def load_one_run(
    spark: SparkSession,
    base: str,
    run: RunParams,
    target: str = STORES,
    spec: HistorySpec = STORE_SPEC,
) -> DataFrame:
    """Apply one run of the batches to the given history; return the history after it."""
    history = read_table(spark, base, f"{'store' if target == STORES else target}_history")
    batches = read_table(spark, base, f"{'store' if target == STORES else target}_batches")
    result = load(history, batch_of(batches, run.run_id), spec, run)
    return history_after(spark, history, result)


def delta_load(spark: SparkSession, base: str) -> DataFrame:
    """The store history after its earliest delta run."""
    run = earliest_run(read_table(spark, base, "load_runs"), STORES, DELTA)
    return load_one_run(spark, base, run)


def full_load(spark: SparkSession, base: str) -> DataFrame:
    """The store history after its earliest full-snapshot run, which also closes absent stores."""
    run = earliest_run(read_table(spark, base, "load_runs"), STORES, FULL)
    return load_one_run(spark, base, run)


def composite_key_load(spark: SparkSession, base: str) -> DataFrame:
    """The assortment history after its earliest delta run, keyed by store and SKU.

    Prices, promotion flags, tag lists and dimension structs are all tracked.
    """
    run = earliest_run(read_table(spark, base, "load_runs"), ASSORTMENT, DELTA)
    history = read_table(spark, base, "assortment_history")
    batch = batch_of(read_table(spark, base, "assortment_batches"), run.run_id)
    result = load(history, batch, ASSORTMENT_SPEC, run, checks=KEY_CHECKS)
    return history_after(spark, history, result)


def history_diff_after_delta(spark: SparkSession, base: str) -> DataFrame:
    """What the earliest delta run changes in the store history: rows added and removed."""
    from dimhistory.operators.timeline import history_diff

    return history_diff(read_table(spark, base, "store_history"), delta_load(spark, base))


def new_table_name(stem: str) -> str:
    """A table name that no other job uses."""
    return f"{stem}_{uuid.uuid4().hex[:12]}"


def initial_load(spark: SparkSession, base: str) -> DataFrame:
    """First load of the store dimension: the earliest full run into a newly created table.

    The table has the staging columns plus the audit columns; a batch with a NULL or repeated key
    is rejected before anything is written, leaving it empty.
    """
    run = earliest_run(read_table(spark, base, "load_runs"), STORES, FULL)
    batch = batch_of(read_table(spark, base, "store_batches"), run.run_id)
    table = new_table_name("store_history")
    create_history_table(spark, table, batch.schema, STORE_SPEC)
    result = load_tables(spark, batch, table, STORE_SPEC, run.mode, run.run_date, run.marker)
    if not result.applied and not result.rejected:
        raise RuntimeError(result.message)
    return spark.table(table)


def build_dimension(spark: SparkSession, base: str) -> DataFrame:
    """The store dimension built under a table name, from its creation through every run.

    One row per run: its outcome, how many rows and open versions the table then has, and the
    latest start in it if that lies after the run date.
    """
    table = new_table_name("store_dimension")
    batches = read_table(spark, base, "store_batches")
    create_history_table(spark, table, batches.drop("run_id").schema, STORE_SPEC)
    staged = rows_by_run(spark, batches)
    is_open = F.col("end_date").isNull() | (F.col("end_date") == date_lit(OPEN_END))
    report = []
    for run in runs_in_order(read_table(spark, base, "load_runs"), STORES):
        result = load_tables(spark, batch_of(staged, run.run_id), table, STORE_SPEC, run.raw_mode, run.run_date, run.marker)
        if not result.applied and not result.rejected:
            raise RuntimeError(result.message)
        state = spark.table(table).agg(F.count(F.lit(1)).alias("rows"), F.count_if(is_open).alias("open"), F.max("start_date").alias("latest")).first()
        late = state["latest"] if state["latest"] and state["latest"] > run.run_date else None
        report.append((run.run_id, result.return_code, state["rows"], state["open"], late, result.message))
    return spark.createDataFrame(report, "run_id bigint, return_code int, all_rows bigint, open_rows bigint, conflict_start date, message string")


def run_ctes_sql(run_select: str, history_select: str = "SELECT * FROM store_history", checks=None) -> str:
    """Common table expressions (DuckDB dialect) describing one store run against a history.

    ``run_select`` yields one row ``(run_id, d, m, mode)``; ``history_select`` the history
    before the run.  Defines ``run``, ``batch``, ``hist``, ``hc`` (history with currency and
    same-day tombstone flags), ``flags`` (whether a check rejects the run), ``curk`` (current
    rows) and ``bk`` (batch keys with their current version, if any).
    """
    checks = set(checks or ("mode", "null_key", "duplicate_key", "duplicate_current", "run_date", "open_end", "stale_end"))
    conditions = ["FALSE"]
    if "mode" in checks:
        conditions.append("(SELECT mode FROM run) IS NULL")
    if "null_key" in checks:
        conditions.append("EXISTS (SELECT 1 FROM batch WHERE store_id IS NULL)")
    if "duplicate_key" in checks:
        conditions.append("EXISTS (SELECT 1 FROM batch WHERE store_id IS NOT NULL GROUP BY store_id HAVING count(*) > 1)")
    if "duplicate_current" in checks:
        conditions.append("EXISTS (SELECT 1 FROM hc WHERE cur GROUP BY store_id HAVING count(*) > 1)")
    if "run_date" in checks:
        conditions.append("EXISTS (SELECT 1 FROM hc, run WHERE hc.start_date > run.d)")
    if "open_end" in checks:
        conditions.append("EXISTS (SELECT 1 FROM hc, run WHERE run.m IS NOT NULL AND hc.end_date > run.m)")
    if "stale_end" in checks:
        conditions.append("EXISTS (SELECT 1 FROM hc, run WHERE NOT hc.cur AND hc.end_date >= run.d)")
    rejected = "\n    OR ".join(conditions)
    return f"""WITH run AS ({run_select}),
batch AS (SELECT b.store_id, b.location, b.value FROM store_batches b JOIN run r ON b.run_id = r.run_id),
hist AS ({history_select}),
hc AS (
  SELECT h.*,
         (h.end_date IS NULL OR coalesce(h.end_date = r.m, FALSE)) AS cur,
         (h.start_date IS NOT DISTINCT FROM r.d AND h.end_date IS NOT DISTINCT FROM r.d - 1) AS tomb
  FROM hist h, run r),
flags AS (SELECT ({rejected}) AS rejected),
curk AS (SELECT * FROM hc WHERE cur),
bk AS (
  SELECT b.store_id, b.location, b.value,
         c.store_id IS NOT NULL AS has_cur,
         c.start_date AS c_start, c.location AS c_location, c.value AS c_value,
         (b.location IS DISTINCT FROM c.location OR b.value IS DISTINCT FROM c.value) AS differs,
         EXISTS (SELECT 1 FROM hc t WHERE t.tomb AND NOT t.cur AND t.store_id = b.store_id) AS has_tomb
  FROM batch b LEFT JOIN curk c ON c.store_id = b.store_id)"""


def run_applied_sql(run_select: str, history_select: str = "SELECT * FROM store_history", checks=None) -> str:
    """Standard SQL for the store history after one run, as a set of rows.

    Written as a changeset followed by an upsert, independently of the single-join plan,
    so that each checks the other.  A rejected run leaves the history as it was.
    """
    return run_ctes_sql(run_select, history_select, checks) + """,
tomb_ranked AS (
  SELECT hc.*, row_number() OVER (PARTITION BY store_id ORDER BY location NULLS FIRST, value NULLS FIRST) AS rn
  FROM hc WHERE tomb AND NOT cur),
reopened AS (
  SELECT t.* FROM tomb_ranked t
  WHERE t.rn = 1
    AND t.store_id IN (SELECT store_id FROM bk WHERE NOT has_cur)
    AND t.store_id NOT IN (SELECT store_id FROM curk)),
kept AS (
  SELECT store_id, location, value, start_date, end_date, active_flag FROM hc
  WHERE NOT (cur AND store_id IN (SELECT store_id FROM bk WHERE has_cur AND differs))
    AND NOT (cur AND (SELECT mode FROM run) = 'full' AND store_id NOT IN (SELECT store_id FROM batch WHERE store_id IS NOT NULL))
    AND NOT tomb
  UNION ALL
  SELECT store_id, location, value, start_date, end_date, active_flag FROM tomb_ranked
  WHERE NOT (rn = 1 AND store_id IN (SELECT store_id FROM reopened))),
fresh AS (
  SELECT b.store_id, b.location, b.value, r.d AS start_date, r.m AS end_date, 'Y' AS active_flag
  FROM bk b, run r WHERE NOT b.has_cur OR b.differs
  UNION ALL
  SELECT b.store_id, b.c_location, b.c_value, b.c_start, r.d - 1, 'N'
  FROM bk b, run r
  WHERE b.has_cur AND b.differs AND b.c_start IS DISTINCT FROM r.d
  UNION ALL
  SELECT c.store_id, c.location, c.value, c.start_date, r.d - 1, 'N'
  FROM curk c, run r
  WHERE r.mode = 'full' AND c.store_id NOT IN (SELECT store_id FROM batch WHERE store_id IS NOT NULL)),
after AS (SELECT * FROM kept UNION ALL SELECT * FROM fresh)
SELECT store_id, location, value, start_date, end_date, active_flag FROM after WHERE NOT (SELECT rejected FROM flags)
UNION ALL
SELECT store_id, location, value, start_date, end_date, active_flag FROM hist WHERE (SELECT rejected FROM flags)
"""


def earliest_run_sql(mode: str, target: str = STORES) -> str:
    """One-row run selector: the first run of a target with the given mode."""
    return f"""
  SELECT run_id, run_date AS d, end_marker AS m,
         CASE WHEN lower(trim(load_mode)) IN ('full', 'delta') THEN lower(trim(load_mode)) END AS mode
  FROM load_runs
  WHERE target_table = '{target}' AND lower(trim(load_mode)) = '{mode}'
  ORDER BY run_id LIMIT 1"""


# Store history after the earliest delta run.
HISTORY_AFTER_FIRST_DELTA_SQL = run_applied_sql(earliest_run_sql(DELTA))
# Store history after the earliest full run.
HISTORY_AFTER_FIRST_FULL_SQL = run_applied_sql(earliest_run_sql(FULL))
# First full run loaded into an empty history; empty if the batch has NULL or repeated keys.
INITIAL_HISTORY_SQL = run_applied_sql(
    earliest_run_sql(FULL),
    "SELECT * FROM store_history WHERE FALSE",
    ("null_key", "duplicate_key"),
)


def changeset_sql(run_select: str, gated: bool = True) -> str:
    """Standard SQL for the rows one run writes, labelled by kind of change.

    With ``gated`` the result is empty when a check rejects the run.
    """
    gate = "WHERE NOT (SELECT rejected FROM flags)" if gated else ""
    return run_ctes_sql(run_select) + f""",
labelled AS (
  SELECT b.store_id, b.location, b.value, r.d AS start_date, r.m AS end_date, 'Y' AS active_flag,
         CASE WHEN b.has_tomb THEN 'reopen' ELSE 'insert' END AS change
  FROM bk b, run r WHERE NOT b.has_cur
  UNION ALL
  SELECT b.store_id, b.location, b.value, r.d, r.m, 'Y',
         CASE WHEN b.c_start IS NOT DISTINCT FROM r.d THEN 'overwrite' ELSE 'insert' END
  FROM bk b, run r WHERE b.has_cur AND b.differs
  UNION ALL
  SELECT b.store_id, b.c_location, b.c_value, b.c_start, r.d - 1, 'N', 'close'
  FROM bk b, run r
  WHERE b.has_cur AND b.differs AND b.c_start IS DISTINCT FROM r.d
  UNION ALL
  SELECT c.store_id, c.location, c.value, c.start_date, r.d - 1, 'N', 'delete'
  FROM curk c, run r
  WHERE r.mode = 'full' AND c.store_id NOT IN (SELECT store_id FROM batch WHERE store_id IS NOT NULL))
SELECT * FROM labelled {gate}
"""


# Rows the earliest delta run writes, labelled; empty when the run is rejected.
CHANGESET_SQL = changeset_sql(earliest_run_sql(DELTA))
# First five changes of each kind of the earliest delta run, by store key.
CHANGE_PREVIEW_SQL = (
    "WITH c AS (" + changeset_sql(earliest_run_sql(DELTA), gated=False) + ")\n"
    "SELECT change, CAST(rank AS INTEGER) AS rank, store_id, location, value, start_date, end_date, active_flag FROM ("
    "SELECT *, row_number() OVER (PARTITION BY change ORDER BY store_id, start_date NULLS FIRST) AS rank FROM c) "
    "WHERE rank <= 5"
)

# Assortment history after its earliest delta run, keyed by store and SKU.
ASSORTMENT_AFTER_FIRST_DELTA_SQL = """
WITH r AS (
  SELECT run_id, run_date AS d, end_marker AS m FROM load_runs
  WHERE target_table = 'assortment' AND lower(trim(load_mode)) = 'delta' ORDER BY run_id LIMIT 1),
b AS (SELECT a.store_id, a.sku, a.shelf_price, a.on_promo, a.tags, a.dims FROM assortment_batches a JOIN r USING (run_id)),
hc AS (SELECT h.*, (h.end_date IS NULL OR coalesce(h.end_date = r.m, FALSE)) AS cur,
              (h.start_date IS NOT DISTINCT FROM r.d AND h.end_date IS NOT DISTINCT FROM r.d - 1) AS tomb
       FROM assortment_history h, r),
rejected AS (SELECT
    EXISTS (SELECT 1 FROM b WHERE store_id IS NULL OR sku IS NULL)
 OR EXISTS (SELECT 1 FROM b WHERE store_id IS NOT NULL AND sku IS NOT NULL GROUP BY store_id, sku HAVING count(*) > 1)
 OR EXISTS (SELECT 1 FROM hc WHERE cur GROUP BY store_id, sku HAVING count(*) > 1) AS x),
curk AS (SELECT * FROM hc WHERE cur),
bk AS (
  SELECT b.*, c.store_id IS NOT NULL AS has_cur, c.start_date AS c_start,
         NOT (b.shelf_price IS NOT DISTINCT FROM c.shelf_price AND b.on_promo IS NOT DISTINCT FROM c.on_promo
              AND b.tags IS NOT DISTINCT FROM c.tags AND b.dims IS NOT DISTINCT FROM c.dims) AS differs
  FROM b LEFT JOIN curk c ON c.store_id = b.store_id AND c.sku = b.sku),
reopen_keys AS (
  SELECT DISTINCT t.store_id, t.sku FROM hc t JOIN bk ON bk.store_id = t.store_id AND bk.sku = t.sku
  WHERE t.tomb AND NOT t.cur AND NOT bk.has_cur),
tomb_ranked AS (
  SELECT hc.*, row_number() OVER (PARTITION BY store_id, sku ORDER BY shelf_price NULLS FIRST) AS rn
  FROM hc WHERE tomb AND NOT cur),
kept AS (
  SELECT store_id, sku, shelf_price, on_promo, tags, dims, start_date, end_date, active_flag FROM hc
  WHERE NOT tomb AND NOT (cur AND (store_id, sku) IN (SELECT store_id, sku FROM bk WHERE has_cur AND differs))
  UNION ALL
  SELECT store_id, sku, shelf_price, on_promo, tags, dims, start_date, end_date, active_flag FROM tomb_ranked
  WHERE NOT (rn = 1 AND (store_id, sku) IN (SELECT store_id, sku FROM reopen_keys))),
fresh AS (
  SELECT b.store_id, b.sku, b.shelf_price, b.on_promo, b.tags, b.dims, r.d, r.m, 'Y'
  FROM bk b, r WHERE NOT b.has_cur OR b.differs
  UNION ALL
  SELECT c.store_id, c.sku, c.shelf_price, c.on_promo, c.tags, c.dims, c.start_date, r.d - 1, 'N'
  FROM curk c JOIN bk b ON b.store_id = c.store_id AND b.sku = c.sku, r
  WHERE b.differs AND c.start_date IS DISTINCT FROM r.d)
SELECT * FROM kept WHERE NOT (SELECT x FROM rejected)
UNION ALL SELECT * FROM fresh WHERE NOT (SELECT x FROM rejected)
UNION ALL SELECT * FROM assortment_history WHERE (SELECT x FROM rejected)
"""

# Rows the earliest delta run adds to and removes from the store history, as multisets.
HISTORY_DIFF_AFTER_DELTA_SQL = f"""
WITH after AS ({HISTORY_AFTER_FIRST_DELTA_SQL}),
added AS (SELECT * FROM after EXCEPT ALL SELECT * FROM store_history),
removed AS (SELECT * FROM store_history EXCEPT ALL SELECT * FROM after)
SELECT 'added' AS change, store_id, location, value, start_date, end_date, active_flag, count(*) AS n
FROM added GROUP BY ALL
UNION ALL
SELECT 'removed', store_id, location, value, start_date, end_date, active_flag, count(*)
FROM removed GROUP BY ALL
"""
