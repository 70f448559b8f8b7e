"""Reading a version history along time: as-of views, audits, event logs, compaction.

Operators that compare consecutive versions use a window per key ordered by start date.
Such a window holds the versions of one key, and a key gains at most one version per load
run, so its size is bounded by the number of runs, not by the size of the table.  Rows are
made distinct first, so repeated copies never inflate a window.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimhistory.functions.predicates import OPEN_END, date_lit, is_tombstone, valid_on


def as_of(history: DataFrame, day: _dt.date, start: str = "start_date", end: str = "end_date") -> DataFrame:
    """Every version valid on ``day``, repeats included."""
    return history.filter(valid_on(day, start, end))


def _dated_versions(history: DataFrame, start: str, end: str) -> DataFrame:
    """Distinct rows that have a start and are not tombstones."""
    return history.distinct().filter(F.col(start).isNotNull() & ~is_tombstone(start, end))


def _open_ended(end: Column) -> Column:
    return end.isNull() | (end == date_lit(OPEN_END))


def integrity_audit(history: DataFrame, keys: list[str], start: str = "start_date", end: str = "end_date", flag: str = "active_flag") -> DataFrame:
    """Per key and issue, how many rows show it (issues with none are left out).

    repeated_row (extra copies of identical rows), null_audit (no start), tombstone (end
    before start), two_current (distinct open rows when more than one), flag (a flag that
    disagrees with the end), overlap and gap (between consecutive dated versions).
    """
    s, e, f = F.col(start), F.col(end), F.col(flag)
    copies = history.groupBy(*history.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_row = copies.select(
        *keys,
        (F.col("_copies") - 1).alias("repeated_row"),
        F.when(s.isNull(), F.col("_copies")).otherwise(0).alias("null_audit"),
        F.when(is_tombstone(start, end), F.col("_copies")).otherwise(0).alias("tombstone"),
        F.when(_open_ended(e), 1).otherwise(0).alias("_open"),
        F.when(
            F.when(_open_ended(e), ~f.eqNullSafe(F.lit("Y"))).otherwise(~f.eqNullSafe(F.lit("N"))), 1
        ).otherwise(0).alias("flag"),
    )
    row_issues = per_row.groupBy(*keys).agg(
        F.sum("repeated_row").alias("repeated_row"),
        F.sum("null_audit").alias("null_audit"),
        F.sum("tombstone").alias("tombstone"),
        F.when(F.sum("_open") > 1, F.sum("_open")).otherwise(0).alias("two_current"),
        F.sum("flag").alias("flag"),
    )
    dated = copies.drop("_copies").filter(s.isNotNull() & ~is_tombstone(start, end))
    order = Window.partitionBy(*keys).orderBy(s.asc(), e.asc_nulls_last())
    prev_end = F.lag(e).over(order)
    first = F.row_number().over(order) == 1
    pairs = dated.select(
        *keys,
        F.when(~first & (prev_end.isNull() | (s <= prev_end)), 1).otherwise(0).alias("overlap"),
        F.when(~first & prev_end.isNotNull() & (s > F.date_add(prev_end, 1)), 1).otherwise(0).alias("gap"),
    )
    pair_issues = pairs.groupBy(*keys).agg(F.sum("overlap").alias("overlap"), F.sum("gap").alias("gap"))
    issues = ["repeated_row", "null_audit", "tombstone", "two_current", "flag", "overlap", "gap"]
    wide = row_issues.join(pair_issues, keys, "left")
    stacked = wide.select(
        *keys,
        F.explode(
            F.array(*[F.struct(F.lit(i).alias("issue"), F.coalesce(F.col(i), F.lit(0)).cast("bigint").alias("n")) for i in issues])
        ).alias("_i"),
    )
    return stacked.select(*keys, "_i.issue", "_i.n").filter(F.col("n") > 0)


def _tie_order(keys, start, end, values):
    return Window.partitionBy(*keys).orderBy(
        F.col(start).asc(), F.col(end).asc_nulls_last(), *[F.col(v).asc_nulls_last() for v in values]
    )


def change_log(history: DataFrame, keys: list[str], values: list[str], start: str = "start_date", end: str = "end_date") -> DataFrame:
    """Dated create, change, reopen and close events per key.

    The first dated version creates the key; each later one is a change, or a reopen when it
    starts more than a day after the previous one ended.  A last version with a real end
    adds a close event the day after it.
    """
    versions = _dated_versions(history, start, end)
    order = _tie_order(keys, start, end, values)
    prev_end = F.lag(end).over(order)
    rn = F.row_number().over(order)
    backwards = Window.partitionBy(*keys).orderBy(
        F.col(start).desc(), F.col(end).desc_nulls_first(), *[F.col(v).desc_nulls_first() for v in values]
    )
    last = F.row_number().over(backwards) == 1
    marked = versions.select(
        *keys, *values, start, end,
        F.when(rn == 1, F.lit("create"))
        .when(F.coalesce(F.col(start) > F.date_add(prev_end, 1), F.lit(False)), F.lit("reopen"))
        .otherwise(F.lit("change"))
        .alias("event"),
        last.alias("_last"),
    )
    opened = marked.select(*keys, F.col(start).alias("event_date"), "event", *values)
    closes = marked.filter(F.col("_last") & F.col(end).isNotNull() & (F.col(end) != date_lit(OPEN_END))).select(
        *keys,
        F.date_add(F.col(end), 1).alias("event_date"),
        F.lit("close").alias("event"),
        *[F.lit(None).cast(history.schema[v].dataType).alias(v) for v in values],
    )
    return opened.unionByName(closes)


def compact_adjacent(history: DataFrame, keys: list[str], values: list[str], start: str = "start_date", end: str = "end_date", flag: str = "active_flag") -> DataFrame:
    """Merge back-to-back versions with equal values (NULL equal to NULL) into one.

    A merged version keeps the first start, the last end and the last flag.  Rows without
    a start and tombstones pass unchanged.
    """
    distinct = history.distinct()
    dated_pred = F.col(start).isNotNull() & ~is_tombstone(start, end)
    passthrough = distinct.filter(~dated_pred)
    dated = distinct.filter(dated_pred)
    order = _tie_order(keys, start, end, values)
    vals = F.struct(*[F.col(v) for v in values])
    prev_vals = F.lag(vals).over(order)
    prev_end = F.lag(end).over(order)
    joins_prev = F.coalesce(F.col(start) == F.date_add(prev_end, 1), F.lit(False)) & vals.eqNullSafe(prev_vals)
    islands = dated.withColumn("_new", F.when(joins_prev, 0).otherwise(1)).withColumn(
        "_island", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0))
    )
    merged = islands.groupBy(*keys, "_island").agg(
        F.min_by(vals, F.col(start)).alias("_v"),
        F.min(start).alias(start),
        F.max_by(F.col(end), F.col(start)).alias(end),
        F.max_by(F.col(flag), F.col(start)).alias(flag),
    )
    result = merged.select(*keys, *[F.col("_v")[v].alias(v) for v in values], start, end, flag)
    return result.select(*history.columns).unionByName(passthrough)


def duration_stats(history: DataFrame, keys: list[str], start: str = "start_date", end: str = "end_date") -> DataFrame:
    """Per key: versions, closed versions, their mean length in days, first start, open or not."""
    versions = _dated_versions(history, start, end)
    e, s = F.col(end), F.col(start)
    closed = ~_open_ended(e)
    return versions.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if(closed).alias("closed"),
        F.avg(F.when(closed, F.datediff(e, s) + 1)).alias("mean_closed_days"),
        F.min(s).alias("first_start"),
        F.max(_open_ended(e)).alias("open"),
    )


def churn_top(history: DataFrame, key: str, n: int = 100) -> DataFrame:
    """The ``n`` keys with the most distinct rows, highest first, ties by key.

    The top-k is taken with a global ``orderBy().limit()``, which Spark runs as a per-task
    top-k followed by a merge of ``n`` rows per task; the rank is assigned on those rows.
    """
    counts = history.distinct().groupBy(key).agg(F.count(F.lit(1)).alias("versions"))
    top = counts.orderBy(F.col("versions").desc(), F.col(key).asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("versions").desc(), F.col(key).asc()))
    return top.select(rank.cast("int").alias("rank"), key, "versions")


def value_moves(history: DataFrame, keys: list[str], value: str, values: list[str], start: str = "start_date", end: str = "end_date") -> DataFrame:
    """Count transitions of one column between consecutive dated versions of each key."""
    versions = _dated_versions(history, start, end)
    order = _tie_order(keys, start, end, values)
    prev = F.lag(value).over(order)
    rn = F.row_number().over(order)
    moves = versions.select(prev.alias("from_" + value), F.col(value).alias("to_" + value), (rn > 1).alias("_has_prev"))
    return (
        moves.filter(F.col("_has_prev") & ~F.col("from_" + value).eqNullSafe(F.col("to_" + value)))
        .groupBy("from_" + value, "to_" + value)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def active_per_day(
    history: DataFrame, key: str, first: _dt.date, last: _dt.date, out: str = "active", start: str = "start_date", end: str = "end_date"
) -> DataFrame:
    """Number of distinct keys with a valid version on each day from ``first`` to ``last``.

    Versions are clipped to the span and merged per key into disjoint islands; each island
    adds +1 on its first day and -1 the day after its last.  The per-day sums form a table
    bounded by the span's length, whose running total is the count.
    """
    lo, hi = date_lit(first), date_lit(last)
    s = F.greatest(F.coalesce(F.col(start), lo), lo)
    e = F.least(F.coalesce(F.col(end), hi), hi)
    clipped = (
        history.filter(~is_tombstone(start, end))
        .select(key, s.alias("_s"), e.alias("_e"))
        .filter(F.col("_s") <= F.col("_e"))
        .distinct()
    )
    order = Window.partitionBy(key).orderBy("_s", "_e")
    reach = F.max("_e").over(order.rowsBetween(Window.unboundedPreceding, -1))
    islands = clipped.withColumn(
        "_new", F.when(reach.isNull() | (F.col("_s") > F.date_add(reach, 1)), 1).otherwise(0)
    ).withColumn("_island", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    spans = islands.groupBy(key, "_island").agg(F.min("_s").alias("_s"), F.max("_e").alias("_e"))
    events = spans.select(F.explode(F.array(
        F.struct(F.col("_s").alias("day"), F.lit(1).alias("delta")),
        F.struct(F.date_add("_e", 1).alias("day"), F.lit(-1).alias("delta")),
    )).alias("ev")).groupBy("ev.day").agg(F.sum("ev.delta").alias("delta"))
    spark = history.sparkSession
    days = spark.range(1).select(F.explode(F.sequence(lo, hi)).alias("day"))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (
        days.join(events, "day", "left")
        .select("day", F.sum(F.coalesce(F.col("delta"), F.lit(0))).over(running).cast("bigint").alias(out))
    )


def value_changes(
    history: DataFrame, keys: list[str], value: str, old: str, new: str, start: str = "start_date", end: str = "end_date"
) -> DataFrame:
    """Each change of one column between consecutive versions of a key, dated by the later.

    Uses distinct rows with a start whose end is open or not before the start.  Values
    compare null-safely: NaN equals NaN and 0.0 equals -0.0.
    """
    versions = history.distinct().filter(F.col(start).isNotNull() & (F.col(end).isNull() | (F.col(end) >= F.col(start))))
    order = Window.partitionBy(*keys).orderBy(F.col(start).asc(), F.col(end).asc_nulls_last(), F.col(value).asc_nulls_last())
    prev = F.lag(value).over(order)
    rn = F.row_number().over(order)
    pairs = versions.select(*keys, F.col(start).alias("changed_on"), prev.alias(old), F.col(value).alias(new), (rn > 1).alias("_p"))
    return pairs.filter(F.col("_p") & ~F.col(old).eqNullSafe(F.col(new))).drop("_p")


def history_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows added and removed between two versions of a history, as multisets.

    Both sides are counted per distinct row (partial aggregation collapses repeats before
    the shuffle) and joined on the whole row, NULL equal to NULL; a row whose count changed
    appears once with ``change`` 'added' or 'removed' and ``n`` the difference.
    """
    cols = before.columns
    b = before.groupBy(*cols).agg(F.count(F.lit(1)).alias("_nb"))
    a = after.select(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("_na"))
    cond = None
    for c in cols:
        e = b[c].eqNullSafe(a[c])
        cond = e if cond is None else cond & e
    joined = b.join(a, cond, "full_outer")
    delta = F.coalesce(F.col("_na"), F.lit(0)) - F.coalesce(F.col("_nb"), F.lit(0))
    return joined.select(
        F.when(delta > 0, F.lit("added")).otherwise(F.lit("removed")).alias("change"),
        *[F.coalesce(b[c], a[c]).alias(c) for c in cols],
        F.abs(delta).cast("bigint").alias("n"),
    ).filter(F.col("n") > 0)
