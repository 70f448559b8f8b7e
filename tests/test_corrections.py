"""Repairs, late runs, calendars, successions and the two-axis history, on hand-written and random rows."""

import datetime as dt
import os
import random

import pytest
from helpers import D, OPEN, STAGE, as_set, hist, stage
from pyspark.sql import functions as F

from dimhistory.operators.intervals import calendar, insert_run, late_run_conflicts, repair_versions
from dimhistory.operators.known import known_history
from dimhistory.plans.corrections import insert_backdated_run, receipts_to_rebook
from dimhistory.plans.job import load_tables
from dimhistory.plans.loads import new_table_name
from dimhistory.plans.replay import replay, snapshot_history, store_history_as_known
from dimhistory.plans.run_log import LoadedHistory
from dimhistory.plans.star_schema import load_dimension
from dimhistory.plans.successions import chain_ends, store_successions
from dimhistory.sources.tables import create_history_table, read_table, runs_in_order, table_path
from dimhistory.spec import STORE_SPEC


def test_repair_closes_the_second_open_version(spark):
    damaged = hist(
        spark,
        [
            ("A", "old", 1, D(2020, 1, 1), OPEN, "Y"),
            ("A", "new", 2, D(2024, 1, 1), None, "Y"),
            ("A", "new", 2, D(2024, 1, 1), None, "Y"),
            ("A", "less", 2, D(2024, 1, 1), D(2024, 5, 1), "N"),
            ("A", "gone", 3, D(2022, 1, 1), D(2021, 12, 31), "N"),
            ("B", None, None, None, None, None),
            ("B", "b", 1, D(2021, 1, 1), D(2021, 2, 1), "Y"),
        ],
    )
    repaired = repair_versions(damaged, STORE_SPEC)
    assert as_set(repaired.fillna({"location": "-", "value": 0}).withColumn("start_date", F.coalesce("start_date", F.lit(D(1900, 1, 1))))) == [
        ("A", "gone", 3, D(2022, 1, 1), D(2021, 12, 31), "N"),
        ("A", "new", 2, D(2024, 1, 1), OPEN, "Y"),
        ("A", "old", 1, D(2020, 1, 1), D(2023, 12, 31), "N"),
        ("B", "-", 0, D(1900, 1, 1), D(2020, 12, 31), "N"),
        ("B", "b", 1, D(2021, 1, 1), D(2021, 2, 1), "N"),
    ]
    assert repair_versions(repaired, STORE_SPEC).exceptAll(repaired).isEmpty()


HISTORY = [
    ("keep", "a", 1, D(2020, 1, 1), OPEN, "Y"),
    ("split", "a", 1, D(2020, 1, 1), D(2022, 1, 1), "N"),
    ("split", "b", 2, D(2022, 1, 2), OPEN, "Y"),
    ("day", "a", 1, D(2021, 6, 30), OPEN, "Y"),
    ("later", "z", 9, D(2023, 1, 1), OPEN, "Y"),
    ("ended", "e", 5, D(2021, 6, 30), D(2021, 6, 29), "N"),
    ("other", "o", 7, D(2019, 1, 1), OPEN, "Y"),
]
LATE = [("keep", "a", 1), ("split", "x", 8), ("day", "x", 8), ("later", "x", 8), ("ended", "x", 8), ("new", None, None)]


def test_late_run_leaves_later_versions_alone(spark):
    found = insert_run(hist(spark, HISTORY), stage(spark, LATE), STORE_SPEC, D(2021, 6, 30)).fillna({"location": "-", "value": 0})
    assert as_set(found) == sorted(
        [
            HISTORY[0],
            ("split", "a", 1, D(2020, 1, 1), D(2021, 6, 29), "N"),
            ("split", "x", 8, D(2021, 6, 30), D(2022, 1, 1), "N"),
            HISTORY[2],
            ("day", "x", 8, D(2021, 6, 30), OPEN, "Y"),
            ("later", "x", 8, D(2021, 6, 30), D(2022, 12, 31), "N"),
            HISTORY[4],
            ("ended", "x", 8, D(2021, 6, 30), OPEN, "Y"),
            ("new", "-", 0, D(2021, 6, 30), OPEN, "Y"),
            HISTORY[6],
        ]
    )


@pytest.mark.parametrize(
    "batch, versions, problem",
    [([(None, "a", 1)], [], "null_key"), ([("A", "a", 1)] * 2, [], "duplicate_key"), ([], [("A", "a", 1, None, None, "Y"), ("A", "b", 1, None, OPEN, "Y")], "two_valid")],
)
def test_late_run_that_cannot_be_worked_in(spark, batch, versions, problem):
    history, staged = hist(spark, versions), spark.createDataFrame(batch, STAGE)
    assert late_run_conflicts(history, staged, STORE_SPEC, D(2021, 6, 30)) == [problem]
    assert insert_backdated_run(history, staged, D(2021, 6, 30)).count() == len(versions)


def test_receipts_on_replaced_days(spark):
    rows = [(i, s, dt.datetime(y, m, 1), 1.0) for i, (s, y, m) in enumerate([("keep", 2022, 1), ("split", 2021, 6), ("split", 2021, 8), ("split", 2022, 3), ("later", 2022, 5), ("later", 2023, 5), ("other", 2022, 1)])]
    receipts = spark.createDataFrame(rows * 2, "receipt_id bigint, store_id string, receipt_ts timestamp, total double")
    found = receipts_to_rebook(receipts, hist(spark, HISTORY), stage(spark, LATE), D(2021, 6, 30)).collect()
    assert sorted((r.receipt_id, r.old_start, r.old_location, r.new_location) for r in found) == [(2, D(2020, 1, 1), "a", "x"), (4, None, None, "x")]


def test_calendar_has_every_day_of_a_random_history(spark):
    rng, first = random.Random(1), D(2020, 1, 1)
    rows = []
    for key in range(60):
        for _ in range(rng.randint(1, 5)):
            start = first + dt.timedelta(rng.randint(0, 60))
            rows.append((str(key), rng.choice("ab"), 1, rng.choice([start, start, None]), rng.choice([start + dt.timedelta(rng.randint(-1, 20)), OPEN, None] if rng.random() < 0.3 else [start + dt.timedelta(rng.randint(-1, 20))]), "N"))
    found = calendar(hist(spark, rows), ["store_id"], ["location"]).collect()
    for key in {r.store_id for r in found}:
        versions = {r[1:5] for r in rows if r[0] == key}
        for day in [first + dt.timedelta(n) for n in range(-2, 90)]:
            valid = sum((s is None or s <= day) and (e is None or e >= day) for _, _, s, e in versions)
            here = [r for r in found if r.store_id == key and (r["_from"] is None or r["_from"] <= day) and r["_to"] >= day]
            assert [r["_covered"] for r in here] == ([True] * valid or [False])


def test_chains_match_a_plain_walk(spark):
    rng = random.Random(2)
    following = {n: rng.choice([None, rng.randint(n + 1, n + 4)]) if n < 300 else None for n in range(300)} | {n: n + 1 for n in range(400, 470)} | {470: None}
    following = {n: t if t in following else None for n, t in following.items()}
    links = spark.createDataFrame([(str(n), None if t is None else str(t)) for n, t in following.items()], "node string, next string")
    for row in chain_ends(links).collect():
        at, steps = int(row.node), 0
        while following[at] is not None:
            at, steps = following[at], steps + 1
        assert (row.last, row.steps) == (str(at), steps)


def test_successor_is_the_next_store_on_the_site(spark):
    closed = hist(
        spark,
        [
            ("A", "site", 1, None, D(2020, 1, 1), "N"),
            ("B", "site", 1, D(2020, 1, 2), D(2021, 1, 1), "N"),
            ("C", "site", 1, D(2020, 1, 2), D(2020, 6, 1), "N"),
            ("C", "moved", 1, D(2020, 6, 2), D(2022, 1, 1), "N"),
            ("D", None, 1, D(2023, 1, 1), D(2023, 2, 1), "N"),
        ],
    )
    found = {r.store_id: tuple(r)[2:] for r in store_successions(closed).collect()}
    assert found == {"A": ("B", "B", 1), "B": (None, "B", 0), "C": (None, "C", 0), "D": (None, "D", 0)}


def test_history_as_known_equals_a_replay_stopped_then(spark, sf0001, tmp_path):
    known = store_history_as_known(spark, sf0001).cache()
    times = {r.run_id: r.requested_at for r in read_table(spark, sf0001, "load_runs").collect()}
    runs = runs_in_order(read_table(spark, sf0001, "load_runs"), "stores")
    replayed = LoadedHistory(spark, str(tmp_path / "replay"), table_path(sf0001, "store_history"))
    for stop in (14, 30):
        replay(replayed, read_table(spark, sf0001, "store_batches"), runs[:stop], STORE_SPEC)
        at = F.lit(times[runs[stop - 1].run_id]).cast("timestamp_ntz")
        then = known.where((F.col("known_from").isNull() | (F.col("known_from") <= at)) & (F.col("known_to").isNull() | (F.col("known_to") > at)))
        then, now = then.drop("known_from", "known_to"), replayed.current().distinct()
        assert then.exceptAll(now).isEmpty() and now.exceptAll(then).isEmpty()
    known.unpersist()


def test_known_history_of_nothing(spark):
    runs = spark.createDataFrame([], "run_id bigint, run_date date, end_marker date, load_mode string, requested_at timestamp_ntz")
    batches = stage(spark, []).withColumn("run_id", F.lit(1).cast("bigint"))
    assert known_history(hist(spark, []), batches, runs, STORE_SPEC).count() == 0
    assert known_history(hist(spark, HISTORY), batches, runs, STORE_SPEC).where("known_from is null and known_to is null").count() == len(HISTORY)


def test_version_numbers_last(spark):
    batches = spark.createDataFrame([(1, s, s, 1) for s in "cab"] + [(2, s, s, 1) for s in "cbd"] + [(3, "a", "new", 1)], "run_id bigint, store_id string, location string, value bigint")
    snapshots = spark.createDataFrame([(n, D(2024, n, 1)) for n in (1, 2, 3)], "run_id bigint, run_date date")
    dimension = None
    for last, numbers in ((1, {"a": 1, "b": 2, "c": 3}), (2, {"a": 1, "b": 2, "c": 3, "d": 4}), (3, {"b": 2, "c": 3, "d": 4, "a": 5})):
        versions = snapshot_history(batches, snapshots.where(F.col("run_id") <= last), "store_id", ["location", "value"])
        dimension = load_dimension(versions, dimension)
        assert {r.store_id: r.version_key for r in dimension.orderBy("start_date").collect()} == numbers
    assert dimension.where("store_id = 'a'").count() == 2


def test_added_column_opens_no_version(spark):
    rows = [(1, "A", None, 1), (1, "B", None, 1), (2, "A", "here", 1), (2, "B", "there", 2), (3, "A", "gone", 1), (3, "B", "there", 2)]
    batches = spark.createDataFrame(rows, "run_id bigint, store_id string, location string, value bigint")
    snapshots = spark.createDataFrame([(n, D(2024, n, 1)) for n in (1, 2, 3)], "run_id bigint, run_date date")
    found = snapshot_history(batches, snapshots, "store_id", ["location", "value"], added={"location": D(2024, 2, 1)})
    assert as_set(found.fillna({"location": "-"})) == [
        ("A", "gone", 1, D(2024, 3, 1), OPEN, "Y"),
        ("A", "here", 1, D(2024, 1, 1), D(2024, 2, 29), "N"),
        ("B", "-", 1, D(2024, 1, 1), D(2024, 1, 31), "N"),
        ("B", "there", 2, D(2024, 2, 1), OPEN, "Y"),
    ]


def test_named_table_moves_on_with_each_load(spark):
    table = new_table_name("stores")
    create_history_table(spark, table, STAGE, STORE_SPEC)
    assert spark.table(table).count() == 0
    first = load_tables(spark, stage(spark, [("A", "a", 1), ("B", "b", 2)]), table, STORE_SPEC, " Full ", "2024-01-01")
    second = load_tables(spark, stage(spark, [("A", "a2", 1)]), table, STORE_SPEC, "delta", "2024-02-01")
    assert (first.return_code, second.return_code) == (0, 0)
    expected = [
        ("A", "a", 1, D(2024, 1, 1), D(2024, 1, 31), "N"),
        ("A", "a2", 1, D(2024, 2, 1), OPEN, "Y"),
        ("B", "b", 2, D(2024, 1, 1), OPEN, "Y"),
    ]
    assert as_set(spark.table(table)) == expected
    late = load_tables(spark, stage(spark, [("A", "x", 1)]), table, STORE_SPEC, "delta", "2024-01-15")
    twice = load_tables(spark, stage(spark, [("A", "x", 1), ("A", "y", 1)]), table, STORE_SPEC, "delta", "2024-03-01")
    assert late.message == "rejected: run_date (latest start 2024-02-01), stale_end (latest closed end 2024-01-31)"
    assert twice.message == "rejected: duplicate_key (keys A)"
    broken = load_tables(spark, stage(spark, [("C", "c", 1)]), table, STORE_SPEC, "delta", "2024-03-01", path=os.path.dirname(first.history_path))
    assert broken.return_code == -1 and not broken.rejected
    assert as_set(spark.table(table)) == expected
