"""Change detection between a staged batch and the current versions of a history.

Each operator is one semi or anti join on the keys, with the value comparison as a
null-safe struct equality in the join condition, so no row is duplicated and a small
side can be broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimhistory.functions.predicates import date_lit, is_current
from dimhistory.spec import HistorySpec, RunParams


def current_versions(history: DataFrame, spec: HistorySpec, marker) -> DataFrame:
    """Rows whose end is NULL or equals the marker; repeats stay."""
    spec = spec.resolve(history.columns)
    return history.filter(is_current(spec.end, marker))


def _key_condition(left: DataFrame, right: DataFrame, keys) -> F.Column:
    cond = None
    for k in keys:
        c = left[k] == right[k]
        cond = c if cond is None else cond & c
    return cond


def _differs(left: DataFrame, right: DataFrame, tracked) -> F.Column:
    lv = F.struct(*[left[c].alias(c) for c in tracked])
    rv = F.struct(*[right[c].alias(c) for c in tracked])
    return ~lv.eqNullSafe(rv)


def new_keys(batch: DataFrame, history: DataFrame, spec: HistorySpec, run: RunParams) -> DataFrame:
    """Batch rows whose key has no current version (NULL keys never match, so they stay)."""
    spec = spec.resolve(history.columns)
    cur = current_versions(history, spec, run.marker).select(*spec.keys)
    b = batch.alias("b")
    return b.join(cur.alias("c"), _key_condition(b, cur, spec.keys), "left_anti")


def changed_rows(batch: DataFrame, history: DataFrame, spec: HistorySpec, run: RunParams) -> DataFrame:
    """Batch rows whose current version has other values (once per batch row)."""
    spec = spec.resolve(history.columns)
    tracked = spec.tracked(history.columns)
    cur = current_versions(history, spec, run.marker).select(*spec.keys, *tracked)
    return batch.join(cur, _key_condition(batch, cur, spec.keys) & _differs(batch, cur, tracked), "left_semi")


def superseded_versions(batch: DataFrame, history: DataFrame, spec: HistorySpec, run: RunParams) -> DataFrame:
    """Current versions the run closes: other values in the batch, not opened on the run date."""
    spec = spec.resolve(history.columns)
    tracked = spec.tracked(history.columns)
    cur = current_versions(history, spec, run.marker).filter(~F.col(spec.start).eqNullSafe(date_lit(run.run_date)))
    src = batch.select(*spec.keys, *tracked)
    return cur.join(src, _key_condition(cur, src, spec.keys) & _differs(cur, src, tracked), "left_semi")


def vanished_keys(batch: DataFrame, history: DataFrame, spec: HistorySpec, run: RunParams) -> DataFrame:
    """Current versions whose key is missing from a full snapshot (NULL keys included)."""
    spec = spec.resolve(history.columns)
    cur = current_versions(history, spec, run.marker)
    src = batch.select(*spec.keys)
    return cur.join(src, _key_condition(cur, src, spec.keys), "left_anti")


def returning_keys(batch: DataFrame, history: DataFrame, spec: HistorySpec, run: RunParams) -> DataFrame:
    """Batch rows of keys with no current version but some earlier one, with its last end."""
    spec = spec.resolve(history.columns)
    staged = batch.select(*spec.keys)
    per_key = history.join(staged, list(spec.keys), "left_semi").groupBy(*spec.keys).agg(
        F.max(is_current(spec.end, run.marker)).alias("_has_current"),
        F.max(spec.end).alias("last_end"),
    )
    closed_only = per_key.filter(~F.col("_has_current")).drop("_has_current")
    return batch.join(closed_only, list(spec.keys), "inner")
