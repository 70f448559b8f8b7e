"""Applying one load run to a history: the versioning plan.

One run compares a staged batch (one row per key) with the history and writes dated
versions.  Per batch key, with ``d`` the run date and ``m`` the open-end marker:

* no current version: a new version ``[d, m, 'Y']``; if the key has a tombstone
  ``[d, d-1]`` (deleted on ``d`` by an earlier same-day run) that row is reopened instead;
* current version with equal values: nothing changes;
* current version with other values that started on ``d``: overwritten in place;
* current version with other values that started earlier (or has no start): closed to
  ``[start, d-1, 'N']`` beside a new ``[d, m, 'Y']``.

A full run also closes the current versions of keys missing from the batch.  Everything
else passes through untouched.

Closed versions are appended without a shuffle.  The current versions meet the batch in one left
join, which needs no shuffle of the history where the batch is small.  Batch keys without a
current version come from an anti join that reads only the keys of the history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimhistory.functions.predicates import has_map, date_lit, is_current, values_struct
from dimhistory.spec import HistorySpec, RunParams

CHANGE = "change"

INSERT = "insert"
REOPEN = "reopen"
OVERWRITE = "overwrite"
CLOSE = "close"
DELETE = "delete"
UNCHANGED = "unchanged"
KEEP = "keep"

# Kinds of change a run writes (rows that the history gains or that are rewritten).
WRITTEN_CHANGES = (INSERT, REOPEN, OVERWRITE, CLOSE, DELETE)
# Changes counted as updates of existing rows; inserts are the rest.
UPDATES = (REOPEN, OVERWRITE, CLOSE, DELETE)

_S = "_s_"
_H = "_h_"


def live_predicate(spec: HistorySpec, run: RunParams) -> Column:
    """Rows a run can touch: current versions and tombstones dated on the run date.

    Written without ``coalesce`` so that Parquet receives it as pushed filters.
    """
    start, end = F.col(spec.start), F.col(spec.end)
    tomb_today = (start == date_lit(run.run_date)) & (end == date_lit(run.day_before))
    return is_current(spec.end, run.marker) | tomb_today


def frozen_predicate(spec: HistorySpec, run: RunParams) -> Column:
    """The exact complement of :func:`live_predicate`, never NULL."""
    start, end = F.col(spec.start), F.col(spec.end)
    tomb_today = start.eqNullSafe(date_lit(run.run_date)) & end.eqNullSafe(date_lit(run.day_before))
    closed = end.isNotNull() if run.marker is None else end.isNotNull() & (end != date_lit(run.marker))
    return closed & ~tomb_today


def classify(history: DataFrame, batch: DataFrame, spec: HistorySpec, run: RunParams) -> DataFrame:
    """Every row of the history after the run, with a ``change`` column.

    ``change`` names what the run did to the row (insert, reopen, overwrite, close, delete)
    and is NULL for rows it left as they were.  The history's column order is kept.
    """
    spec = spec.resolve(history.columns)
    cols = history.columns
    keys = list(spec.keys)
    tracked = spec.tracked(cols)
    start, end, flag = spec.start, spec.end, spec.flag
    d = date_lit(run.run_date)
    m = date_lit(run.marker)
    d_1 = date_lit(run.day_before)

    src_cols = {c.lower(): c for c in batch.columns}
    src = batch.select(
        *[F.col(src_cols[k.lower()]).alias(k) for k in keys],
        *[F.col(src_cols[c.lower()]).cast(history.schema[c].dataType).alias(_S + c) for c in tracked],
        F.lit(True).alias("_s"),
    )
    cur = is_current(spec.end, run.marker)
    held = [*keys, *[F.col(c).alias(_H + c) for c in cols if c not in keys]]

    def row(values_from: str, start_c: Column, end_c: Column, flag_c: Column | None, change: str | None | Column) -> Column:
        given = {start: start_c, end: end_c, flag: flag_c}
        fields = [F.col(c) if c in keys else given[c].alias(c) if c in given else F.col(values_from + c).alias(c) for c in cols]
        return F.struct(*fields, (change if isinstance(change, Column) else F.lit(change).cast("string")).alias(CHANGE))

    def flag_lit(v):
        return F.lit(v).cast(history.schema[flag].dataType) if flag else None

    def closed_old(kind: str) -> Column:
        return row(_H, F.col(_H + start), d_1, flag_lit("N"), kind)

    def new_version(kind: str | Column) -> Column:
        return row(_S, d, m, flag_lit("Y"), kind)

    as_it_was = row(_H, F.col(_H + start), F.col(_H + end), F.col(_H + flag) if flag else None, None)
    joined = history.filter(cur).select(*held).join(src, keys, "left")
    staged = F.col("_s").isNotNull()
    same = values_struct(joined, tracked, _S).eqNullSafe(values_struct(joined, tracked, _H))
    current = joined.select(
        F.inline(
            F.when(~staged, F.array(closed_old(DELETE) if run.is_full else as_it_was))
            .when(same, F.array(as_it_was))
            .when(F.col(_H + start).eqNullSafe(d), F.array(new_version(OVERWRITE)))
            .otherwise(F.array(closed_old(CLOSE), new_version(INSERT)))
        )
    )

    # Keys that are new or come back: the first tombstone of the run date, if any, is reopened.
    orderable = [F.col(_H + c).asc_nulls_first() for c in tracked if not has_map(history.schema[c].dataType)]
    first = F.row_number().over(Window.partitionBy(*keys).orderBy(*(orderable or [F.lit(1)]))) == 1
    tombstones = history.filter((F.col(start) == d) & (F.col(end) == d_1) & ~cur).select(*held).withColumn("_first", first)
    opened = src.join(history.filter(cur).select(*keys), keys, "left_anti").join(tombstones, keys, "full_outer")
    opened = opened.select(
        F.when(F.col("_s").isNotNull() & F.coalesce("_first", F.lit(True)), new_version(F.when(F.col("_first"), REOPEN).otherwise(INSERT)))
        .otherwise(as_it_was)
        .alias("_row")
    ).select("_row.*")

    frozen = history.filter(frozen_predicate(spec, run)).select(*cols, F.lit(None).cast("string").alias(CHANGE))
    changed = current.unionByName(opened).hint("rebalance")  # few rows; without this, many small files
    return changed.unionByName(frozen)


def apply_run(history: DataFrame, batch: DataFrame, spec: HistorySpec, run: RunParams) -> DataFrame:
    """The history after the run, in the history's columns (no check is made here)."""
    return classify(history, batch, spec, run).drop(CHANGE)


def changeset(history: DataFrame, batch: DataFrame, spec: HistorySpec, run: RunParams) -> DataFrame:
    """Only the rows the run writes, each labelled with its kind of change."""
    return classify(history, batch, spec, run).filter(F.col(CHANGE).isNotNull())
