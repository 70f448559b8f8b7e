"""Upsert of version rows into a history, without a transactional MERGE.

A change matches the history rows with the same key and the same start (NULL equal to
NULL).  Matched rows take the change's values and end; unmatched changes are inserted;
unmatched history rows stay, repeats included; nothing is deleted.  Because a change
replaces its match with the change row itself, the result is the history rows without a
match plus every change: one anti join and one union, written to a new location.

An ambiguous upsert (a change matching two rows, or two changes for the same key and start)
is rejected before anything is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimhistory.spec import HistorySpec


def _match(left: DataFrame, right: DataFrame, spec: HistorySpec):
    cond = left[spec.start].eqNullSafe(right[spec.start])
    for k in spec.keys:
        cond = cond & (left[k] == right[k])
    return cond


def is_ambiguous(history: DataFrame, changes: DataFrame, spec: HistorySpec) -> bool:
    """True when a change matches two or more history rows, or two changes share a match key."""
    spec = spec.resolve(history.columns)
    ident = [*spec.keys, spec.start]
    repeated_changes = changes.groupBy(*ident).count().filter(F.col("count") > 1).select(F.lit(1).alias("x"))
    c = changes.select(*ident)
    # Only history rows that a change can match are counted, not the whole history.
    touched = history.select(*ident)
    touched = touched.join(c, _match(touched, c, spec), "left_semi")
    h = touched.groupBy(*ident).agg(F.count(F.lit(1)).alias("_rows")).filter(F.col("_rows") > 1)
    multi_match = c.join(h, _match(c, h, spec), "left_semi").select(F.lit(1).alias("x"))
    return len(repeated_changes.unionByName(multi_match).limit(1).collect()) > 0


def merge_upsert(history: DataFrame, changes: DataFrame, spec: HistorySpec) -> DataFrame:
    """History rows without a matching change, plus every change (in history columns)."""
    spec = spec.resolve(history.columns)
    c = changes.select(*[F.col(col).cast(history.schema[col].dataType).alias(col) for col in history.columns])
    kept = history.join(c.select(*spec.keys, spec.start), _match(history, c, spec), "left_anti")
    return kept.unionByName(c)
