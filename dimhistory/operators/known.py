"""A history on two time axes: when a version was valid, and when the loads had made it known.

All runs are applied at once, key by key, since a run touches each key on its own.  Only whether a
run is rejected depends on all keys together.  So the runs are tried as if the rest were sound; the
first run that any key turns down is rejected for certain, and the runs are tried again without it.
Each key brings its versions and its staged rows as one short row (at most a version and a staged
row per run); values are compared in Spark and go along as numbers.
"""

from __future__ import annotations

import datetime as _dt

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimhistory.functions.predicates import values_struct
from dimhistory.session import new_location
from dimhistory.spec import HistorySpec, RunParams

SPANS = "array<struct<row: int, start: int, end: int, flag: string, from: int, to: int>>"
SPAN_TYPE = pa.list_(
    pa.struct([("row", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("flag", pa.string()), ("from", pa.int32()), ("to", pa.int32())])
)


def day_number(day: _dt.date | None) -> int | None:
    return None if day is None else (day - _dt.date(1970, 1, 1)).days


def is_turned_down(versions: list[tuple], current: list[tuple], day: int, marker: int | None) -> bool:
    """Whether one key's versions make a run fail its checks."""
    return len(current) > 1 or any(
        (start is not None and start > day) or (end is not None and ((marker is not None and end > marker) or (end != marker and end >= day)))
        for _, start, end, _ in versions
    )


def after_run(versions: list[tuple], current: list[tuple], staged: int | None, day: int, marker: int | None, full: bool) -> list[tuple]:
    """One key's versions ``(value, start, end, flag)`` after a run that stages the value ``staged``."""
    opened = (staged, day, marker, "Y")
    if staged is None:
        replaced = {v: [(v[0], v[1], day - 1, "N")] for v in current} if full else {}
    elif current:
        old = current[0]
        if old[0] == staged:
            return versions
        replaced = {old: [opened] if old[1] == day else [(old[0], old[1], day - 1, "N"), opened]}
    else:
        ended_today = sorted((v for v in versions if v[1] == day and v[2] == day - 1), key=lambda v: v[0])
        if not ended_today:
            return [*versions, opened]
        replaced = {ended_today[0]: [opened]}
    return [new for v in versions for new in replaced.get(v, [v])]


def play(rows: list[dict], runs: list[tuple[int, int | None, bool]], rejected: set[int]) -> tuple[int | None, list[dict]]:
    """The first run that this key turns down, or None and every version with the runs it stood between."""
    example = {r["value"]: i for i, r in enumerate(rows)}
    versions = list({(r["value"], r["start"], r["end"], r["flag"]): None for r in rows if r["run"] is None})
    staged = {r["run"]: r["value"] for r in rows if r["run"] is not None}
    since: dict[tuple, int | None] = dict.fromkeys(versions)
    spans = []

    def ended(version: tuple, run: int | None) -> None:
        value, start, end, flag = version
        spans.append({"row": example[value], "start": start, "end": end, "flag": flag, "from": since.pop(version), "to": run})

    for i, (day, marker, full) in enumerate(runs):
        if i in rejected:
            continue
        current = [v for v in versions if v[2] is None or v[2] == marker]
        if is_turned_down(versions, current, day, marker):
            return i, []
        versions = after_run(versions, current, staged.get(i), day, marker, full)
        standing = set(versions)
        for version in [v for v in since if v not in standing]:
            ended(version, i)
        for version in standing:
            since.setdefault(version, i)
    for version in list(since):
        ended(version, None)
    return None, spans


def known_history(history: DataFrame, batches: DataFrame, runs: DataFrame, spec: HistorySpec) -> DataFrame:
    """The distinct versions after each run of ``runs``, with ``known_from`` and ``known_to``.

    ``runs`` has run_id, run_date, end_marker, load_mode and requested_at, in whose order they apply.
    The two new columns are the requests of the runs that brought and altered a version; NULL where
    it was given or still stands.
    """
    spark, spec = history.sparkSession, spec.resolve(history.columns)
    keys, start, end, tracked = list(spec.keys), spec.start, spec.end, spec.tracked(history.columns)
    missing = F.greatest(*[F.col(k).isNull() for k in keys], F.lit(False))
    bad = batches.groupBy("run_id", *keys).agg(F.count(F.lit(1)).alias("n")).where(missing | (F.col("n") > 1)).select("run_id").distinct()
    order = Window.orderBy("requested_at", "run_id")  # the run list has one row per run
    listed = runs.join(bad.withColumn("bad", F.lit(True)), "run_id", "left").withColumn("run", F.row_number().over(order) - 1).orderBy("run").collect()
    rejected = {r["run"] for r in listed if r["bad"] or RunParams.of(r["run_date"], r["end_marker"], r["load_mode"]).mode is None}
    params = [(day_number(r["run_date"]), day_number(r["end_marker"]), RunParams.of(r["run_date"], None, r["load_mode"]).is_full) for r in listed]
    numbers = spark.createDataFrame([(r["run_id"], r["run"]) for r in listed if r["run"] not in rejected], "run_id bigint, run int")

    flag = F.col(spec.flag) if spec.flag else F.lit(None).cast("string")
    given = history.distinct().select(*keys, F.lit(None).cast("int").alias("run"), F.unix_date(start).alias("start"), F.unix_date(end).alias("end"), flag.alias("flag"), values_struct(history, tracked).alias("values"))
    nothing = F.lit(None).cast("int")
    staged = batches.join(numbers, "run_id").select(*keys, "run", nothing.alias("start"), nothing.alias("end"), F.lit(None).cast("string").alias("flag"), values_struct(batches, tracked).alias("values"))
    rows = given.unionByName(staged).withColumn("value", F.dense_rank().over(Window.partitionBy(*keys).orderBy("values")))
    path = new_location(spark, "rows_by_key")
    rows.groupBy(*keys).agg(F.collect_list(F.struct("run", "value", "start", "end", "flag")).alias("rows"), F.collect_list("values").alias("values")).write.parquet(path)
    by_key = spark.read.parquet(path)

    while True:
        skipped = frozenset(rejected)

        @F.arrow_udf("int")
        def turned_down(rows: pa.Array) -> pa.Array:
            return pa.array([play(r, params, skipped)[0] for r in rows.to_pylist()], pa.int32())

        first = by_key.select(turned_down("rows").alias("first")).agg(F.min("first")).first()[0]
        if first is None:
            break
        rejected.add(first)

    @F.arrow_udf(SPANS)
    def spans(rows: pa.Array) -> pa.Array:
        return pa.array([play(r, params, skipped)[1] for r in rows.to_pylist()], SPAN_TYPE)

    found = by_key.select(*keys, "values", F.explode(spans("rows")).alias("s")).withColumn("_v", F.col("values")[F.col("s.row")])
    columns = {start: F.date_from_unix_date("s.start"), end: F.date_from_unix_date("s.end"), spec.flag: F.col("s.flag")}
    dated = found.select(*[F.col(c) if c in keys else (columns[c] if c in columns else F.col("_v")[c]).alias(c) for c in history.columns], "s.from", "s.to")
    times = spark.createDataFrame([(r["run"], r["run_id"]) for r in listed], "run int, run_id bigint").join(runs.select("run_id", "requested_at"), "run_id")
    for column, known in (("from", "known_from"), ("to", "known_to")):
        at = F.broadcast(times.select(F.col("run").alias(column), F.col("requested_at").alias(known)))  # one row per run
        dated = dated.join(at, column, "left").drop(column)
    return dated.select(*history.columns, "known_from", "known_to")
