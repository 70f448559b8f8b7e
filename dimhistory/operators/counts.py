"""Counting what every run of a run list would change, each applied alone to one history.

Rather than applying runs one by one, all staged rows of all runs meet the history in one
join on the key.  The history side is cut down first to the rows a run can touch (open
ends, ends equal to a marker in use, tombstones), and the count of keys a full run would
close comes from per-marker totals minus the matched keys, so no run is paired with the
whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimhistory.functions.predicates import values_struct
from dimhistory.operators.versioning import CLOSE, DELETE, INSERT, KEEP, OVERWRITE, REOPEN, UNCHANGED
from dimhistory.spec import HistorySpec


def change_counts_per_run(history: DataFrame, batches: DataFrame, runs: DataFrame, spec: HistorySpec) -> DataFrame:
    """Rows ``(run_id, change, n)`` for every run in ``runs`` and every class with n > 0.

    ``runs`` holds ``run_id``, ``run_date``, ``end_marker`` and a normalised ``mode``;
    it should list only runs that pass their checks (one current row per key at most).
    Classes: insert, reopen, unchanged, overwrite, close (batch keys), and delete (full
    runs) or keep (delta runs) for current rows whose key the batch lacks.
    """
    spec = spec.resolve(history.columns)
    keys = list(spec.keys)
    tracked = spec.tracked(history.columns)
    start, end = spec.start, spec.end
    runs = runs.select("run_id", F.col("run_date").alias("_d"), F.col("end_marker").alias("_m"), F.col("mode").alias("_mode"))
    markers = runs.select(F.col("_m").alias("_used")).filter("_used is not null").distinct()

    staged = batches.join(runs, "run_id").select(
        "run_id", "_d", "_m", "_mode", *keys, *[F.col(c).alias("_s_" + c) for c in tracked]
    )
    tomb = F.coalesce(F.col(end) == F.date_sub(F.col(start), 1), F.lit(False))
    marked = history.join(markers, F.col(end) == F.col("_used"), "left")
    touchable = marked.filter(F.col("_used").isNotNull() | F.col(end).isNull() | tomb).select(*keys, start, end, *tracked, F.lit(True).alias("_h"))

    matched = F.col("_h").isNotNull()
    is_cur = matched & (F.col(end).isNull() | F.coalesce(F.col(end) == F.col("_m"), F.lit(False)))
    is_tomb_today = matched & F.col(start).eqNullSafe(F.col("_d")) & F.col(end).eqNullSafe(F.date_sub(F.col("_d"), 1))
    joined = staged.join(touchable, keys, "left").withColumn("_cur", is_cur)
    same = values_struct(joined, tracked, "_s_").eqNullSafe(values_struct(joined, tracked))
    per_key = joined.groupBy("run_id", *keys).agg(
        F.max("_cur").alias("has_cur"),
        F.max(F.coalesce(~F.col("_cur") & is_tomb_today, F.lit(False))).alias("tomb"),
        F.max(F.col("_cur") & same).alias("same"),
        F.max(F.col("_cur") & F.col(start).eqNullSafe(F.col("_d"))).alias("today"),
    )
    batch_classes = per_key.select(
        "run_id",
        F.when(~F.col("has_cur") & ~F.col("tomb"), F.lit(INSERT))
        .when(~F.col("has_cur"), F.lit(REOPEN))
        .when(F.col("same"), F.lit(UNCHANGED))
        .when(F.col("today"), F.lit(OVERWRITE))
        .otherwise(F.lit(CLOSE))
        .alias("change"),
        F.col("has_cur").cast("int").alias("_matched"),
    )
    counted = batch_classes.groupBy("run_id", "change").agg(F.count(F.lit(1)).alias("n"), F.sum("_matched").alias("_matched"))

    # Current rows per run (those that end on its marker or have no end), less the matched ones.
    per_end = history.groupBy(F.col(end).alias("_end")).agg(F.count(F.lit(1)).alias("_rows"))
    endless = next((r["_rows"] for r in per_end.filter("_end is null").collect()), 0)
    matched_keys = counted.groupBy("run_id").agg(F.sum("_matched").alias("_matched"))
    absent = (
        runs.join(per_end, F.col("_m") == F.col("_end"), "left")
        .join(matched_keys, "run_id", "left")
        .select(
            "run_id",
            F.when(F.col("_mode") == "full", F.lit(DELETE)).otherwise(F.lit(KEEP)).alias("change"),
            (F.coalesce(F.col("_rows"), F.lit(0)) + F.lit(endless) - F.coalesce(F.col("_matched"), F.lit(0))).cast("bigint").alias("n"),
        )
    )
    return counted.select("run_id", "change", F.col("n").cast("bigint")).unionByName(absent).filter(F.col("n") > 0)
