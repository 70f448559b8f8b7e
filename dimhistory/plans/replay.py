"""Applying many runs: replays in submission order, same-day reruns, per-run status by
table name, backfill from snapshots and rollback."""

from __future__ import annotations

import datetime as _dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimhistory.functions.predicates import date_lit
from dimhistory.operators.checks import runs_preflight
from dimhistory.operators.known import known_history
from dimhistory.plans.job import LoadResult, load
from dimhistory.plans.changes import CHANGE_COUNTS_SQL
from dimhistory.plans.checks import LOAD_PREFLIGHT_SQL
from dimhistory.plans.loads import run_applied_sql
from dimhistory.plans.run_log import LoadedHistory
from dimhistory.session import new_location
from dimhistory.sources.tables import batch_of, read_table, rows_by_run, runs_in_order, table_path
from dimhistory.spec import ASSORTMENT_SPEC, STORE_SPEC, HistorySpec, RunParams

SAME_DAY = _dt.date(2024, 3, 5)


def replay(history: LoadedHistory, batches: DataFrame, runs: list[RunParams], spec: HistorySpec, stop_after: int | None = None) -> LoadedHistory:
    """Apply runs in order, each to the history left by the previous one.

    Finished runs are skipped, so calling again after a stop resumes after the last one.
    ``stop_after`` ends the call after that many new runs.
    """
    for run in [r for r in runs if not history.is_finished(r.run_id)][:stop_after]:
        history.apply(batch_of(batches, run.run_id), spec, run)
    return history


def _replayed(spark: SparkSession, base: str, target: str, spec: HistorySpec, keep=None) -> LoadedHistory:
    name = "store" if target == "stores" else target
    runs = [r for r in runs_in_order(read_table(spark, base, "load_runs"), target) if keep is None or keep(r)]
    history = LoadedHistory(spark, new_location(spark, f"{target}_replay"), table_path(base, f"{name}_history"))
    return replay(history, rows_by_run(spark, read_table(spark, base, f"{name}_batches")), runs, spec)


def replay_store_runs(spark: SparkSession, base: str) -> DataFrame:
    """The store history after every stores run in submission order (bad runs rejected)."""
    return _replayed(spark, base, "stores", STORE_SPEC).current()


def replay_assortment_runs(spark: SparkSession, base: str) -> DataFrame:
    """The assortment history after every assortment run in submission order."""
    return _replayed(spark, base, "assortment", ASSORTMENT_SPEC).current()


def same_day_rerun(spark: SparkSession, base: str) -> DataFrame:
    """The store history after every stores run dated 2024-03-05, in submission order."""
    return _replayed(spark, base, "stores", STORE_SPEC, keep=lambda r: r.run_date == SAME_DAY).current()


def rollback_last_run(spark: SparkSession, base: str) -> DataFrame:
    """Apply every stores run, then undo the last applied one.

    The result is the history as it stood before the undone run; its folder is untouched.
    """
    history = _replayed(spark, base, "stores", STORE_SPEC)
    history.rollback()
    return history.current()


STATUS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("return_code", T.IntegerType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("rows_inserted", T.LongType()),
        T.StructField("rows_updated", T.LongType()),
        T.StructField("message", T.StringType()),
    ]
)


def load_runs_by_name(
    spark: SparkSession,
    source_table: str,
    history_table: str,
    runs: DataFrame,
    spec: HistorySpec,
    out_root: str,
    parallel: int = 4,
) -> list[LoadResult]:
    """Run each listed load alone against the named history and staging tables.

    All runs are checked together in one set-based preflight.  For each open-end marker in
    use, the history is split once into rows no run with that marker can touch (closed
    versions, never rewritten) and rows a run may touch (current versions and tombstones).
    Each passing run then joins only the second part to its batch and writes the result to
    its own folder; its new history is that folder plus the shared closed part, listed in
    ``history_path`` separated by commas.  Runs are independent, so a few are submitted at
    once.  Counts come from the writes.  Rejected runs write nothing.
    """
    from dimhistory.functions.predicates import is_current, is_tombstone

    history = spark.table(history_table)
    batches = rows_by_run(spark, spark.table(source_table))
    spec = spec.resolve(history.columns)
    outcomes = {r["run_id"]: list(r["failed"]) for r in runs_preflight(history, batches, runs, spec).collect()}
    params = {r.run_id: r for r in (RunParams.of(x["run_date"], x["end_marker"], x["load_mode"], x["run_id"]) for x in runs.collect())}
    passing = [rid for rid, failed in outcomes.items() if not failed]

    bases = {}
    for marker in sorted({params[rid].marker for rid in passing}, key=lambda m: (m is None, m)):
        touchable = is_current(spec.end, marker) | is_tombstone(spec.start, spec.end)
        split = f"{out_root}/base-{marker.isoformat() if marker else 'null'}"
        history.withColumn("_touchable", touchable).write.partitionBy("_touchable").parquet(split)
        bases[marker] = (f"{split}/_touchable=false", f"{split}/_touchable=true")

    def apply(run_id):
        run = params[run_id]
        closed, open_part = bases[run.marker]
        live = _read_or_empty(spark, open_part, history.schema)
        result = load(live, batch_of(batches, run_id), spec, run, f"{out_root}/run-{run_id}", checks=())
        paths = ",".join(p for p in (result.history_path, closed if _exists(spark, closed) else None) if p)
        return LoadResult(result.return_code, result.message, result.run_date, result.rows_inserted, result.rows_updated, paths, run_id)

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        applied = dict(zip(passing, pool.map(apply, passing)))
    results = []
    for rid in sorted(outcomes):
        if outcomes[rid]:
            results.append(LoadResult(-1, "rejected: " + ", ".join(outcomes[rid]), params[rid].run_date, run_id=rid))
        else:
            r = applied[rid]
            results.append(LoadResult(r.return_code, "applied" if r.applied else r.message, r.run_date, r.rows_inserted, r.rows_updated, r.history_path, rid))
    return results


def _exists(spark: SparkSession, path: str) -> bool:
    from dimhistory.session import path_exists

    return path_exists(spark, path)


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if _exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def load_by_name(spark: SparkSession, base: str) -> DataFrame:
    """One status row per stores run, each run loaded alone by table name.

    The tables are registered under temporary view names of this call's own, so views the
    session already has are left alone.
    """
    suffix = uuid.uuid4().hex[:12]
    history_view, batches_view = f"store_history_{suffix}", f"store_batches_{suffix}"
    read_table(spark, base, "store_history").createTempView(history_view)
    read_table(spark, base, "store_batches").createTempView(batches_view)
    runs = read_table(spark, base, "load_runs").filter(F.col("target_table") == "stores")
    try:
        results = load_runs_by_name(spark, batches_view, history_view, runs, STORE_SPEC, new_location(spark, "by_name"))
    finally:
        spark.catalog.dropTempView(history_view)
        spark.catalog.dropTempView(batches_view)
    rows = [(r.run_id, r.return_code, r.run_date, r.rows_inserted, r.rows_updated, r.message) for r in results]
    return spark.createDataFrame(rows, STATUS_SCHEMA)


def snapshot_history(
    batches: DataFrame,
    snapshots: DataFrame,
    key: str,
    values: list[str],
    marker: _dt.date = _dt.date(9999, 12, 31),
    added: dict[str, _dt.date] | None = None,
) -> DataFrame:
    """Versions built in one pass from ordered full snapshots.

    ``snapshots`` lists ``run_id`` and ``run_date`` of the snapshots to use.  They are
    numbered in date order (a small list); each key's presence and values per snapshot
    then form islands of unchanged consecutive snapshots, and each island is one version,
    ending the day before the next snapshot that lacks or changes it.

    ``added`` names columns that staging gained later, with the first day that has them.  Two
    snapshots are compared on the columns both have, so a new column opens no version by itself;
    a version takes the column's value from its first snapshot that has it.
    """
    numbered = snapshots.withColumn("_i", F.row_number().over(Window.orderBy("run_date", "run_id")))
    listed = numbered.collect()  # a few columns of the run list; finding the usable runs reads every batch, so once only
    last_i = len(listed)
    since = {c: sum(r["run_date"] < day for r in listed) + 1 for c, day in (added or {}).items()}
    numbered = batches.sparkSession.createDataFrame(listed, numbered.schema)
    rows = batches.join(F.broadcast(numbered), "run_id").select(key, *values, "_i")
    order = Window.partitionBy(key).orderBy("_i")
    continues = F.lag("_i").over(order) == F.col("_i") - 1
    for v in values:
        continues &= F.lag(v).over(order).eqNullSafe(F.col(v)) | (F.col("_i") <= since.get(v, 0))
    islands = rows.withColumn("_new", F.when(F.coalesce(continues, F.lit(False)), 0).otherwise(1)).withColumn(
        "_island", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0))
    )
    first_values = [F.min_by(v, F.when(F.col("_i") >= since.get(v, 0), F.col("_i"))).alias(v) for v in values]
    spans = islands.groupBy(key, "_island").agg(*first_values, F.min("_i").alias("_first"), F.max("_i").alias("_last"))
    dates = F.broadcast(numbered.select(F.col("_i").alias("_j"), F.col("run_date").alias("_date")))
    starts = spans.join(dates, F.col("_first") == F.col("_j")).select(key, *values, "_last", F.col("_date").alias("start_date"))
    nexts = dates.select(F.col("_j").alias("_n"), F.col("_date").alias("_next_date"))
    ended = starts.join(nexts, F.col("_last") + 1 == F.col("_n"), "left")
    is_open = F.col("_last") == F.lit(last_i)
    return ended.select(
        key,
        *values,
        "start_date",
        F.when(is_open, date_lit(marker)).otherwise(F.date_sub("_next_date", 1)).alias("end_date"),
        F.when(is_open, F.lit("Y")).otherwise(F.lit("N")).alias("active_flag"),
    )


def usable_snapshots(runs: DataFrame, batches: DataFrame, key: str) -> DataFrame:
    """Full runs without NULL or repeated keys; of those sharing a date, the last one."""
    full = runs.filter((F.col("target_table") == "stores") & (F.lower(F.trim("load_mode")) == "full")).select("run_id", "run_date")
    bad = (
        batches.join(F.broadcast(full.select("run_id")), "run_id")
        .groupBy("run_id", key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col(key).isNull() | (F.col("_n") > 1))
        .select("run_id")
        .distinct()
    )
    good = full.join(bad, "run_id", "left_anti")
    last_of_day = Window.partitionBy("run_date").orderBy(F.col("run_id").desc())
    return good.withColumn("_r", F.row_number().over(last_of_day)).filter("_r = 1").drop("_r")


def store_history_as_known(spark: SparkSession, base: str) -> DataFrame:
    """The store history on two time axes, so that any earlier report can be reproduced."""
    runs = read_table(spark, base, "load_runs").where(F.col("target_table") == "stores")
    found = known_history(read_table(spark, base, "store_history"), read_table(spark, base, "store_batches"), runs, STORE_SPEC)
    path = new_location(spark, "history_as_known")
    found.write.parquet(path)
    return spark.read.schema(found.schema).parquet(path)


def history_from_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """A store history backfilled from every usable full snapshot in one pass."""
    runs = read_table(spark, base, "load_runs")
    batches = read_table(spark, base, "store_batches")
    snaps = usable_snapshots(runs, batches, "store_id")
    return snapshot_history(batches, snaps, "store_id", ["location", "value"])


def _nth_run_sql(where: str, n: int) -> str:
    return f"""
  SELECT run_id, run_date AS d, end_marker AS m,
         CASE WHEN lower(trim(load_mode)) IN ('full', 'delta') THEN lower(trim(load_mode)) END AS mode
  FROM load_runs WHERE {where} ORDER BY run_id LIMIT 1 OFFSET {n}"""


def replay_sql(where: str, stages: int) -> str:
    """Standard SQL for the store history after the first ``stages`` runs matching ``where``,
    applied in run-id order, each stage a materialised common table expression."""
    parts = ["s0 AS MATERIALIZED (SELECT * FROM store_history)"]
    for i in range(1, stages + 1):
        body = run_applied_sql(_nth_run_sql(where, i - 1), f"SELECT * FROM s{i - 1}")
        parts.append(f"s{i} AS MATERIALIZED ({body})")
    return "WITH " + ",\n".join(parts) + f"\nSELECT * FROM s{stages}"


# Store history after all stores runs dated 2024-03-05, in submission order.
SAME_DAY_RERUN_SQL = replay_sql("target_table = 'stores' AND run_date = DATE '2024-03-05'", 8)
# Store history after every stores run in submission order.
REPLAY_STORE_RUNS_SQL = replay_sql("target_table = 'stores'", 72)

# The usable full snapshots, numbered by date, as the common table expression ``snaps``.
USABLE_SNAPSHOTS_SQL = """
WITH full_runs AS (
  SELECT run_id, run_date FROM load_runs WHERE target_table = 'stores' AND lower(trim(load_mode)) = 'full'),
bad AS (
  SELECT b.run_id FROM store_batches b JOIN full_runs USING (run_id)
  GROUP BY b.run_id HAVING count(*) FILTER (WHERE b.store_id IS NULL) > 0 OR count(b.store_id) > count(DISTINCT b.store_id)),
good AS (SELECT * FROM full_runs WHERE run_id NOT IN (SELECT run_id FROM bad)),
snaps AS (
  SELECT run_id, run_date, row_number() OVER (ORDER BY run_date, run_id) AS i
  FROM (SELECT *, row_number() OVER (PARTITION BY run_date ORDER BY run_id DESC) AS r FROM good) WHERE r = 1)"""

# Full snapshots backfilled into versions.
HISTORY_FROM_SNAPSHOTS_SQL = USABLE_SNAPSHOTS_SQL + """,
k AS (SELECT count(*) AS n FROM snaps),
p AS (SELECT b.store_id, b.location, b.value, s.i FROM store_batches b JOIN snaps s USING (run_id)),
q AS (
  SELECT *, CASE WHEN lag(i) OVER w = i - 1 AND lag(location) OVER w IS NOT DISTINCT FROM location
                  AND lag(value) OVER w IS NOT DISTINCT FROM value THEN 0 ELSE 1 END AS new_version
  FROM p WINDOW w AS (PARTITION BY store_id ORDER BY i)),
g AS (SELECT *, sum(new_version) OVER (PARTITION BY store_id ORDER BY i ROWS UNBOUNDED PRECEDING) AS grp FROM q),
v AS (SELECT store_id, grp, min(i) AS first_i, max(i) AS last_i, arg_min(location, i) AS location, arg_min(value, i) AS value
      FROM g GROUP BY store_id, grp)
SELECT v.store_id, v.location, v.value, s1.run_date AS start_date,
       CASE WHEN v.last_i < k.n THEN s2.run_date - 1 ELSE DATE '9999-12-31' END AS end_date,
       CASE WHEN v.last_i < k.n THEN 'N' ELSE 'Y' END AS active_flag
FROM v CROSS JOIN k
JOIN snaps s1 ON s1.i = v.first_i
LEFT JOIN snaps s2 ON s2.i = v.last_i + 1
"""

# One status row per stores run, each loaded alone against the given history.
LOAD_BY_NAME_SQL = f"""
WITH pf AS ({LOAD_PREFLIGHT_SQL}),
cc AS ({CHANGE_COUNTS_SQL}),
agg AS (
  SELECT run_id,
         sum(CASE WHEN change IN ('insert', 'close') THEN n ELSE 0 END) AS ins,
         sum(CASE WHEN change IN ('overwrite', 'close', 'reopen', 'delete') THEN n ELSE 0 END) AS upd
  FROM cc GROUP BY run_id)
SELECT l.run_id, CAST(CASE WHEN pf.passes THEN 0 ELSE -1 END AS INTEGER) AS return_code, l.run_date,
       CAST(CASE WHEN pf.passes THEN coalesce(agg.ins, 0) ELSE 0 END AS BIGINT) AS rows_inserted,
       CAST(CASE WHEN pf.passes THEN coalesce(agg.upd, 0) ELSE 0 END AS BIGINT) AS rows_updated,
       CASE WHEN pf.passes THEN 'applied' ELSE 'rejected: ' || array_to_string(pf.failed, ', ') END AS message
FROM load_runs l JOIN pf USING (run_id) LEFT JOIN agg USING (run_id)
WHERE l.target_table = 'stores'
"""
