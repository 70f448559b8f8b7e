"""Correcting and combining the validity intervals of versions.

Both ends of an interval are inclusive.  A NULL start means no first day, a NULL end no last day.
Windows here are over the versions of one key, which gains at most one per load.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimhistory.functions.predicates import OPEN_END, date_lit, is_tombstone, valid_on, values_struct
from dimhistory.spec import HistorySpec


def repair_versions(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """The history with at most one version of a key on any day.

    Missing ends become 9999-12-31.  Of versions with the same key and start, the one that ends
    last stays (ties: the greatest values); a version that reaches the next one ends the day
    before it.  Tombstones keep their dates and cut nothing.  The flag follows from the end.
    Repairing twice changes nothing.
    """
    spec = spec.resolve(history.columns)
    start, end, tracked = spec.start, spec.end, spec.tracked(history.columns)
    last = F.max(F.struct(F.coalesce(end, date_lit(OPEN_END)).alias(end), *tracked)).alias("_last")
    kept = history.groupBy(*spec.keys, start).agg(last).select(*spec.keys, start, "_last.*")
    order = Window.partitionBy(*spec.keys, "_tombstone").orderBy(F.col(start).asc_nulls_first())
    cut = kept.withColumn("_tombstone", is_tombstone(start, end)).withColumn("_next", F.lead(start).over(order))
    reaches = ~F.col("_tombstone") & (F.col(end) >= F.col("_next"))
    repaired = cut.withColumn(end, F.when(reaches, F.date_sub("_next", 1)).otherwise(F.col(end)))
    if spec.flag:
        repaired = repaired.withColumn(spec.flag, F.when(F.col(end) == date_lit(OPEN_END), "Y").otherwise("N"))
    return repaired.select(*history.columns)


def late_run_conflicts(history: DataFrame, batch: DataFrame, spec: HistorySpec, day: _dt.date) -> list[str]:
    """Why a batch cannot be worked in on ``day``: NULL or repeated keys, or two versions valid that day."""
    spec = spec.resolve(history.columns)
    keys = list(spec.keys)
    missing = F.greatest(*[F.col(k).isNull() for k in keys], F.lit(False))
    staged = batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).select(
        F.when(missing, "null_key").when(F.col("n") > 1, "duplicate_key").alias("problem")
    )
    valid = history.where(valid_on(day, spec.start, spec.end)).distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    found = staged.unionByName(valid.select(F.when(F.col("n") > 1, "two_valid").alias("problem")))
    return sorted(r.problem for r in found.where("problem is not null").distinct().collect())


def late_run_effects(history: DataFrame, batch: DataFrame, spec: HistorySpec, day: _dt.date) -> DataFrame:
    """Per batch key, the version valid on ``day`` and the first start after it.

    Columns: the keys, ``_new`` (batch values), ``_old`` (the valid version as a struct, or NULL)
    and ``_next`` (the next start of a version that is no tombstone).
    """
    spec = spec.resolve(history.columns)
    keys, start = list(spec.keys), F.col(spec.start)
    versions = history.join(batch.select(*keys), keys, "left_semi").groupBy(*keys).agg(
        F.max(F.when(valid_on(day, spec.start, spec.end), F.struct(*[c for c in history.columns if c not in keys]))).alias("_old"),
        F.min(F.when((start > date_lit(day)) & ~is_tombstone(spec.start, spec.end), start)).alias("_next"),
    )
    return batch.select(*keys, values_struct(batch, spec.tracked(history.columns)).alias("_new")).join(versions, keys, "left")


def insert_run(history: DataFrame, batch: DataFrame, spec: HistorySpec, day: _dt.date) -> DataFrame:
    """The distinct versions after a batch that tells how its keys stood from ``day`` on.

    The version valid on ``day`` is split there, and its later part takes the new values up to its
    old end.  A key without one gets a version up to its next start.  Later versions stay.  Check
    the batch with :func:`late_run_conflicts` first.
    """
    spec = spec.resolve(history.columns)
    keys, start, end, flag = list(spec.keys), spec.start, spec.end, spec.flag
    d, day_before = date_lit(day), date_lit(day - _dt.timedelta(days=1))
    tracked = spec.tracked(history.columns)
    old, new = F.col("_old"), F.col("_new")

    def version(values: Column, first: Column, last: Column, state: Column) -> Column:
        given = {start: first, end: last, flag: state}
        return F.struct(*[F.col(c) if c in keys else (given[c] if c in given else values[c]).alias(c) for c in history.columns])

    effects = late_run_effects(history, batch, spec, day)
    same = F.struct(*[old[c].alias(c) for c in tracked]).eqNullSafe(new)
    old_flag = old[flag] if flag else F.lit(None)
    follows = F.col("_next").isNotNull()
    written = effects.select(
        *keys,
        F.when(old.isNull(), F.array(version(new, d, F.when(follows, F.date_sub("_next", 1)).otherwise(date_lit(OPEN_END)), F.when(follows, "N").otherwise("Y"))))
        .when(same, F.array(version(old, old[start], old[end], old_flag)))
        .when(old[start] == d, F.array(version(new, d, old[end], old_flag)))
        .otherwise(F.array(version(old, old[start], day_before, F.lit("N")), version(new, d, old[end], old_flag)))
        .alias("_rows"),
        old.isNull().alias("_fresh"),
    )
    # The valid version of a batch key gives way to what is written; so do tombstones of the day where a key is new.
    touched = written.select(*keys, "_fresh")
    gone = F.when(F.col("_fresh"), F.coalesce((F.col(start) == d) & (F.col(end) == day_before), F.lit(False))).otherwise(valid_on(day, start, end))
    kept = history.distinct().join(touched, keys, "left").where(F.col("_fresh").isNull() | ~gone).select(*history.columns)
    return kept.unionByName(written.select(F.inline("_rows")))


def calendar(history: DataFrame, keys: list[str], columns: list[str], start: str = "start_date", end: str = "end_date") -> DataFrame:
    """Every distinct version that is valid on some day, and every unbroken stretch of days without one.

    Columns: the keys, ``_from`` (NULL: no first day), ``_to``, ``_covered`` and the given columns,
    NULL in a stretch without a version.  For a key of the result, each day lies in some row.
    """
    versions = history.distinct().where(~is_tombstone(start, end)).select(
        *keys, F.col(start).alias("_from"), F.coalesce(end, date_lit(OPEN_END)).alias("_to"), *columns
    )
    order = Window.partitionBy(*keys).orderBy(F.col("_from").asc_nulls_first(), "_to")
    reached = F.max("_to").over(order.rowsBetween(Window.unboundedPreceding, -1))
    ahead = versions.withColumn("_reached", reached).withColumn("_more", F.lead("_to").over(order).isNotNull())
    until = F.greatest("_reached", "_to")
    before = F.when(F.col("_from").isNotNull() & (F.col("_reached").isNull() | (F.col("_from") > F.date_add("_reached", 1))),
                    F.struct(F.date_add("_reached", 1).alias("_from"), F.date_sub("_from", 1).alias("_to")))
    after = F.when(~F.col("_more") & (until < date_lit(OPEN_END)), F.struct(F.date_add(until, 1).alias("_from"), date_lit(OPEN_END).alias("_to")))
    gaps = ahead.select(*keys, F.inline(F.array_compact(F.array(before, after))))
    return versions.withColumn("_covered", F.lit(True)).unionByName(gaps.withColumn("_covered", F.lit(False)), allowMissingColumns=True)


def overlaps(calendar_rows: DataFrame, first: Column, last: Column) -> Column:
    """Whether a calendar row shares a day with the stretch from ``first`` (NULL: no first day) to ``last``."""
    begins, ends = calendar_rows["_from"], calendar_rows["_to"]
    return (begins.isNull() | (begins <= last)) & (first.isNull() | (ends >= first))
