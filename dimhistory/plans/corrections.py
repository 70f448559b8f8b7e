"""Correcting a store history: repairs, runs that arrive late, and the receipts they change.

Every job writes the new history to a new folder and leaves its input as it is.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimhistory.functions.predicates import OPEN_END, date_lit
from dimhistory.operators.facts import as_of_join
from dimhistory.operators.intervals import insert_run, late_run_conflicts, late_run_effects, repair_versions
from dimhistory.plans.receipts import RECEIPT_KEY, distinct_receipts, sale_day
from dimhistory.session import new_location
from dimhistory.spec import STORE_SPEC


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder and read back."""
    path = new_location(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def repair_history(history: DataFrame) -> DataFrame:
    """The store history with at most one version of a store on any day, so that loads accept it again."""
    return written(repair_versions(history, STORE_SPEC), "repaired_history")


def insert_backdated_run(history: DataFrame, batch: DataFrame, day: _dt.date) -> DataFrame:
    """The store history after a batch that tells how its stores stood from ``day`` on.

    A batch that cannot be worked in changes nothing.
    """
    if late_run_conflicts(history, batch, STORE_SPEC, day):
        return history.distinct()
    return written(insert_run(history, batch, STORE_SPEC, day), "history_with_late_run")


def receipts_to_rebook(receipts: DataFrame, history: DataFrame, batch: DataFrame, day: _dt.date) -> DataFrame:
    """Receipts whose store version a late run replaces, with the old and the new location.

    ``history`` is the one before the run.  The result is empty if the run cannot be worked in.
    """
    old, new = F.col("_old"), F.col("_new")
    effects = late_run_effects(history, batch, STORE_SPEC, day)
    if late_run_conflicts(history.join(batch.select("store_id"), "store_id", "left_semi"), batch, STORE_SPEC, day):
        effects = effects.limit(0)
    changed = old.isNull() | ~F.struct(old["location"].alias("location"), old["value"].alias("value")).eqNullSafe(new)
    replaced = effects.where(changed).select(
        "store_id",
        date_lit(day).alias("start_date"),
        F.when(old.isNull(), F.coalesce(F.date_sub("_next", 1), date_lit(OPEN_END))).otherwise(old["end_date"]).alias("end_date"),
        old["start_date"].alias("old_start"),
        old["location"].alias("old_location"),
        new["location"].alias("new_location"),
    )
    sales = distinct_receipts(receipts, "store_id", "receipt_ts", "total").withColumn("sale_day", sale_day()).where(F.col("sale_day") >= date_lit(day))
    found = as_of_join(
        sales, replaced, "store_id", F.col("sale_day"), F.col(RECEIPT_KEY), ["old_start", "old_location", "new_location"], how="inner", key_counts_from=receipts
    )
    return found.select(RECEIPT_KEY, "store_id", "sale_day", "total", "old_start", "old_location", "new_location")
