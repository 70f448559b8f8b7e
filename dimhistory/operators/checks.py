"""Data checks a load runs before it writes.

Each check names a way a run could corrupt the history:

* ``mode``: the load mode, trimmed and case-folded, is neither full nor delta;
* ``null_key``: a staged row has a NULL key (it would never match and be re-inserted);
* ``duplicate_key``: a key occurs twice in the batch, identical rows included;
* ``duplicate_current``: a key already has two current versions;
* ``run_date``: a version starts after the run date;
* ``open_end``: the marker is set and a version ends after it;
* ``stale_end``: a non-current version ends on or after the run date, which a changed
  marker or a back-dated run would otherwise hide and so open a second current version.

Single-run checks collect one row per check.  The multi-run form checks every run of a
run-control table against one history in a handful of set-based jobs: the history is
reduced to small aggregates (maxima, an end-date histogram, keys with two current rows)
before it meets the run list.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimhistory.functions.predicates import date_lit, is_current
from dimhistory.spec import CHECK_NAMES, HistorySpec, RunParams


def _flags_row(df: DataFrame) -> dict[str, bool]:
    row = df.first()
    return {k: bool(v) for k, v in row.asDict().items()} if row else {}


def history_flags(history: DataFrame, spec: HistorySpec, run: RunParams) -> DataFrame:
    """One row of booleans for the history-side checks of one run."""
    spec = spec.resolve(history.columns)
    start, end = F.col(spec.start), F.col(spec.end)
    cur = is_current(spec.end, run.marker)
    d = date_lit(run.run_date)
    scalars = history.agg(
        F.coalesce(F.max(start) > d, F.lit(False)).alias("run_date"),
        (F.coalesce(F.max(end) > date_lit(run.marker), F.lit(False)) if run.marker else F.lit(False)).alias("open_end"),
        F.coalesce(F.max(~cur & (end >= d)), F.lit(False)).alias("stale_end"),
    )
    dup = (
        history.filter(cur)
        .groupBy(*spec.keys)
        .count()
        .agg(F.coalesce(F.max(F.col("count") > 1), F.lit(False)).alias("duplicate_current"))
    )
    return scalars.unionByName(dup, allowMissingColumns=True).agg(
        *[F.coalesce(F.max(c), F.lit(False)).alias(c) for c in ("run_date", "open_end", "stale_end", "duplicate_current")]
    )


def batch_flags(batch: DataFrame, spec: HistorySpec) -> DataFrame:
    """One row of booleans for the batch-side checks: NULL keys and repeated keys."""
    keys = [c for c in batch.columns if c.lower() in {k.lower() for k in spec.keys}]
    any_null = F.greatest(*[F.col(k).isNull() for k in keys]) if len(keys) > 1 else F.col(keys[0]).isNull()
    return (
        batch.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(
            F.coalesce(F.max(any_null), F.lit(False)).alias("null_key"),
            F.coalesce(F.max(~any_null & (F.col("n") > 1)), F.lit(False)).alias("duplicate_key"),
        )
    )


def failed_checks(
    history: DataFrame,
    batch: DataFrame,
    spec: HistorySpec,
    run: RunParams,
    checks: tuple[str, ...] = CHECK_NAMES,
) -> list[str]:
    """Names of the checks one run fails, sorted.

    The two schemas are compared first (no job); a schema that does not fit fails the run
    with ``schema:<check>`` names.  The data checks then run as one small job.
    """
    problems = schema_problems(batch.schema, history.schema, spec)
    if problems:
        return sorted({f"schema:{check}" for check, _ in problems})
    failed = []
    if "mode" in checks and run.mode is None:
        failed.append("mode")
    if not set(checks) - {"mode"}:
        return failed
    both = batch_flags(batch, spec).unionByName(history_flags(history, spec, run), allowMissingColumns=True)
    flags = _flags_row(both.agg(*[F.coalesce(F.max(c), F.lit(False)).alias(c) for c in both.columns]))
    failed += [name for name, bad in flags.items() if bad and name in checks]
    return sorted(failed)


def conflicts(history: DataFrame, batch: DataFrame, spec: HistorySpec, run: RunParams, failed: list[str], shown: int = 5) -> dict[str, str]:
    """What made each failed check fail: the latest conflicting date, or the first few keys."""
    spec = spec.resolve(history.columns)
    start, end, cur = F.col(spec.start), F.col(spec.end), is_current(spec.end, run.marker)
    dates = {
        "run_date": ("latest start", F.max(start)),
        "open_end": ("latest end", F.max(end)),
        "stale_end": ("latest closed end", F.max(F.when(~cur, end))),
    }
    found = {}
    asked = [c for c in dates if c in failed]
    if asked:
        latest = history.agg(*[dates[c][1].alias(c) for c in asked]).first()
        found |= {c: f"{dates[c][0]} {latest[c]}" for c in asked}
    repeated = {
        "duplicate_key": lambda: duplicate_keys(batch, list(spec.keys)),
        "duplicate_current": lambda: duplicate_current_keys(history, spec, run.marker),
    }
    for check, keys in repeated.items():
        if check in failed:
            rows = keys().select(*spec.keys).orderBy(*spec.keys).limit(shown).collect()
            found[check] = "keys " + ", ".join("/".join(map(str, r)) for r in rows)
    if "null_key" in failed:
        without = F.greatest(*[F.col(k).isNull() for k in spec.keys], F.lit(False))
        found["null_key"] = f"{batch.filter(without).count()} rows without {' or '.join(spec.keys)}"
    if "mode" in failed:
        found["mode"] = repr(run.raw_mode)
    return found


def normalized_mode(col: str = "load_mode"):
    folded = F.lower(F.trim(F.col(col)))
    return F.when(folded.isin("full", "delta"), folded)


def runs_preflight(history: DataFrame, batches: DataFrame, runs: DataFrame, spec: HistorySpec) -> DataFrame:
    """Every check for every run, each run taken alone against the given history.

    ``runs`` has ``run_id``, ``run_date``, ``end_marker`` and ``load_mode``; ``batches``
    has ``run_id`` beside the staged columns.  Returns ``run_id``, ``passes`` and ``failed``
    (sorted names of the failed checks).
    """
    spec = spec.resolve(history.columns)
    keys = list(spec.keys)
    start, end = F.col(spec.start), F.col(spec.end)
    runs = runs.select("run_id", "run_date", "end_marker", "load_mode")
    small_runs = runs

    # History maxima: one aggregate, one row, taken to the driver.
    top = history.agg(F.max(start).alias("max_start"), F.max(end).alias("max_end")).first()
    max_start, max_end = top["max_start"], top["max_end"]

    # Non-current rows ending on or after each run date: an end-date histogram (bounded by
    # the calendar) against the run list.
    hist_ends = history.filter(end.isNotNull()).groupBy(end.alias("h_end")).agg(F.count(F.lit(1)).alias("rows"))
    stale = (
        hist_ends.join(
            small_runs,
            (F.col("h_end") >= F.col("run_date")) & ~F.col("h_end").eqNullSafe(F.col("end_marker")),
        )
        .groupBy("run_id")
        .agg(F.sum("rows").alias("stale"))
    )

    # Keys with two current rows, per marker in use.
    dup_markers = _markers_with_duplicate_current(history, spec, runs.select(F.col("end_marker").alias("marker")).distinct())

    key_null = F.greatest(*[F.col(k).isNull() for k in keys]) if len(keys) > 1 else F.col(keys[0]).isNull()
    batch_side = (
        batches.groupBy("run_id", *keys)
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("run_id")
        .agg(
            F.max(key_null).alias("null_key"),
            F.max(~key_null & (F.col("n") > 1)).alias("duplicate_key"),
        )
    )

    d = F.col("run_date")
    checked = (
        runs.join(batch_side, "run_id", "left")
        .join(stale, "run_id", "left")
        .join(dup_markers, runs["end_marker"].eqNullSafe(dup_markers["marker"]), "left")
        .select(
            "run_id",
            F.array(
                F.when(F.col("dup_marker").isNotNull(), F.lit("duplicate_current")),
                F.when(F.coalesce(F.col("duplicate_key"), F.lit(False)), F.lit("duplicate_key")),
                F.when(normalized_mode().isNull(), F.lit("mode")),
                F.when(F.coalesce(F.col("null_key"), F.lit(False)), F.lit("null_key")),
                F.when(F.col("end_marker").isNotNull() & F.coalesce(date_lit(max_end) > F.col("end_marker"), F.lit(False)), F.lit("open_end")),
                F.when(F.coalesce(date_lit(max_start) > d, F.lit(False)), F.lit("run_date")),
                F.when(F.coalesce(F.col("stale"), F.lit(0)) > 0, F.lit("stale_end")),
            ).alias("all"),
        )
        .select("run_id", F.array_sort(F.filter("all", lambda x: x.isNotNull())).alias("failed"))
        .select("run_id", (F.size("failed") == 0).alias("passes"), "failed")
    )
    return checked


def _markers_with_duplicate_current(history: DataFrame, spec: HistorySpec, markers: DataFrame) -> DataFrame:
    """Markers under which some key has two or more current rows (a NULL marker included).

    A row is current under a marker when it ends on it or has no end.  The history is counted
    once per key and end, however many markers there are.
    """
    keys = list(spec.keys)
    counts = history.groupBy(*keys, F.col(spec.end).alias("marker")).agg(F.count(F.lit(1)).alias("n"))
    endless = counts.filter(F.col("marker").isNull())
    dated = counts.join(markers, "marker", "left_semi")
    twice = dated.filter(F.col("n") > 1).select("marker")
    beside_endless = dated.join(endless.select(*keys), keys, "left_semi").select("marker")
    dups = twice.unionByName(beside_endless)
    if not endless.filter(F.col("n") > 1).isEmpty():
        dups = markers  # two rows without an end are both current whatever the marker
    return dups.distinct().withColumn("dup_marker", F.lit(True))


def run_date_check(history: DataFrame, runs: DataFrame, spec: HistorySpec) -> DataFrame:
    """Per run: the latest start in the history and whether it is not after the run date."""
    spec = spec.resolve(history.columns)
    max_start = history.agg(F.max(spec.start)).first()[0]
    ms = date_lit(max_start)
    return runs.select(
        "run_id",
        "run_date",
        ms.alias("max_start"),
        (ms.isNull() | (ms <= F.col("run_date"))).alias("passes"),
    )


def open_end_check(history: DataFrame, runs: DataFrame, spec: HistorySpec) -> DataFrame:
    """Per run: the latest end in the history and whether it is within the run's marker."""
    spec = spec.resolve(history.columns)
    max_end = history.agg(F.max(spec.end)).first()[0]
    me = date_lit(max_end)
    return runs.select(
        "run_id",
        "end_marker",
        me.alias("max_end"),
        (F.col("end_marker").isNull() | me.isNull() | (me <= F.col("end_marker"))).alias("passes"),
    )


def stale_end_counts(history: DataFrame, runs: DataFrame, spec: HistorySpec) -> DataFrame:
    """Per run: non-current history rows that end on or after its run date."""
    spec = spec.resolve(history.columns)
    end = F.col(spec.end)
    hist_ends = history.filter(end.isNotNull()).groupBy(end.alias("h_end")).agg(F.count(F.lit(1)).alias("rows"))
    per_run = (
        hist_ends.join(
            runs.select("run_id", "run_date", "end_marker"),
            (F.col("h_end") >= F.col("run_date")) & ~F.col("h_end").eqNullSafe(F.col("end_marker")),
        )
        .groupBy("run_id")
        .agg(F.sum("rows").alias("stale"))
    )
    return (
        runs.select("run_id")
        .join(per_run, "run_id", "left")
        .select("run_id", F.coalesce(F.col("stale"), F.lit(0)).cast("bigint").alias("stale"))
        .withColumn("passes", F.col("stale") == 0)
    )


def duplicate_keys(batch: DataFrame, keys: list[str], group: list[str] | None = None) -> DataFrame:
    """Non-NULL keys occurring more than once (per group), with their row count ``n``."""
    group = group or []
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    return (
        batch.filter(not_null)
        .groupBy(*group, *keys)
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
    )


def duplicate_current_keys(history: DataFrame, spec: HistorySpec, marker: _dt.date | None) -> DataFrame:
    """Keys with two or more current versions, and how many."""
    spec = spec.resolve(history.columns)
    return (
        history.filter(is_current(spec.end, marker))
        .groupBy(*spec.keys)
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
    )


def schema_problems(source, target, spec: HistorySpec) -> list[tuple[str, str | None]]:
    """Every way two schemas do not fit a versioned load, as ``(check, column)`` pairs.

    Names match without regard to case.  Checks: no_key, key_missing, audit_missing,
    column_mismatch, type_mismatch and uncomparable (map columns).  Empty when all pass.
    """
    from pyspark.sql import types as T

    src = {f.name.lower(): f for f in source.fields}
    tgt = {f.name.lower(): f for f in target.fields}
    out: list[tuple[str, str | None]] = []
    if not spec.keys:
        out.append(("no_key", None))
    for k in spec.keys:
        if k.lower() not in src or k.lower() not in tgt:
            out.append(("key_missing", k))
    for a in (spec.start, spec.end, spec.flag):
        if a is not None and a.lower() not in tgt:
            out.append(("audit_missing", a))
    audit = {a.lower() for a in spec.audit}
    for name in sorted(set(src) ^ set(tgt)):
        if name not in audit:
            field = src.get(name) or tgt.get(name)
            out.append(("column_mismatch", field.name))
    for name in sorted(set(src) & set(tgt)):
        if name not in audit and src[name].dataType != tgt[name].dataType:
            out.append(("type_mismatch", tgt[name].name))
    for fields in (src, tgt):
        for f in fields.values():
            if isinstance(f.dataType, T.MapType):
                out.append(("uncomparable", f.name))
    return sorted(set(out), key=lambda x: (x[0], x[1] or ""))


def schema_violations(spark, source, target, spec: HistorySpec) -> DataFrame:
    """:func:`schema_problems` as a DataFrame ``(check, column)``."""
    return spark.createDataFrame(schema_problems(source, target, spec), "check string, column string")
