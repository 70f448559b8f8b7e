"""Replays: resume after a stop without applying a run twice, and rollback."""

import pytest
from helpers import D, OPEN, as_set, hist, stage
from dimhistory.plans import job
from dimhistory.plans.job import history_after, load
from dimhistory.plans.replay import replay
from dimhistory.plans.run_log import LoadedHistory
from dimhistory.spec import STORE_SPEC, RunParams


def batches(spark):
    rows = [
        (1, "A", "a", 1),
        (1, "B", "b", 2),
        (2, "A", "a2", 1),
        (3, "B", "b", 2),
        (4, "C", "c", 3),
        (4, "C", "c", 3),  # a repeated key: the run is rejected
        (5, "A", "a3", 1),
    ]
    return spark.createDataFrame(rows, "run_id bigint, store_id string, location string, value bigint")


RUNS = [
    RunParams.of(D(2024, 1, 1), OPEN, "full", 1),
    RunParams.of(D(2024, 1, 2), OPEN, "delta", 2),
    RunParams.of(D(2024, 1, 3), OPEN, "full", 3),
    RunParams.of(D(2024, 1, 4), OPEN, "delta", 4),
    RunParams.of(D(2024, 1, 5), OPEN, "delta", 5),
]


def start(spark, tmp_path, name):
    initial = str(tmp_path / f"{name}-initial")
    hist(spark, []).write.parquet(initial)
    return LoadedHistory(spark, str(tmp_path / name), initial)


def test_resume_gives_same_history(spark, tmp_path):
    straight = start(spark, tmp_path, "straight")
    replay(straight, batches(spark), RUNS, STORE_SPEC)
    stopped = start(spark, tmp_path, "stopped")
    replay(stopped, batches(spark), RUNS, STORE_SPEC, stop_after=2)
    assert len(stopped.runs()) == 2
    again = LoadedHistory(spark, stopped.root, stopped.initial_path)
    replay(again, batches(spark), RUNS, STORE_SPEC)
    assert as_set(again.current()) == as_set(straight.current())
    listed = again.run_list().orderBy("position").collect()
    assert [(r.run_id, r.return_code) for r in listed] == [("1", 0), ("2", 0), ("3", 0), ("4", -1), ("5", 0)]
    assert listed[3].message == "rejected: duplicate_key (keys C)"


def test_rollback_restores_previous_version(spark, tmp_path):
    store = start(spark, tmp_path, "rb")
    replay(store, batches(spark), RUNS[:2], STORE_SPEC)
    before_last = as_set(spark.read.parquet(store.runs()[0].history_path))
    store.rollback()
    assert as_set(store.current()) == before_last
    assert ("A", "a", 1, D(2024, 1, 1), OPEN, "Y") in before_last


def test_undone_run_is_applied_again_by_the_next_replay(spark, tmp_path):
    store = start(spark, tmp_path, "redo")
    replay(store, batches(spark), RUNS, STORE_SPEC)
    complete = as_set(store.current())
    store.rollback()
    assert as_set(store.current()) != complete
    replay(store, batches(spark), RUNS, STORE_SPEC)
    assert as_set(store.current()) == complete


def test_run_that_failed_while_writing_is_applied_after_a_restart(spark, tmp_path, monkeypatch):
    straight = start(spark, tmp_path, "unbroken")
    replay(straight, batches(spark), RUNS, STORE_SPEC)
    store = start(spark, tmp_path, "broken")

    def fails_on_run_2(classified, path):
        if path_of_run.pop() == 2:
            raise OSError("disk lost")  # made up for the test
        return write(classified, path)

    write, path_of_run = job.write_classified, [2, 1]
    monkeypatch.setattr(job, "write_classified", fails_on_run_2)
    with pytest.raises(RuntimeError, match="disk lost"):
        replay(store, batches(spark), RUNS, STORE_SPEC)
    assert [r.run_id for r in store.runs()] == ["1"]
    monkeypatch.undo()
    again = LoadedHistory(spark, store.root, store.initial_path)
    replay(again, batches(spark), RUNS, STORE_SPEC)
    assert as_set(again.current()) == as_set(straight.current())


def test_failed_load_is_not_taken_for_a_rejection(spark, tmp_path):
    history, batch = hist(spark, []), stage(spark, [("A", "a", 1)])
    taken = str(tmp_path / "taken")
    history.write.parquet(taken)  # the load cannot write where something lies already
    result = load(history, batch, STORE_SPEC, RUNS[0], path=taken)
    assert result.return_code == -1 and not result.rejected
    with pytest.raises(RuntimeError):
        history_after(spark, history, result)


def test_repeated_run_changes_nothing(spark, tmp_path):
    store = start(spark, tmp_path, "rep")
    twice = [RUNS[0], RunParams.of(D(2024, 1, 1), OPEN, "full", 6)]
    b = batches(spark).unionByName(stage(spark, [("A", "a", 1), ("B", "b", 2)]).selectExpr("6L AS run_id", "*"))
    replay(store, b, twice, STORE_SPEC)
    last = store.runs()[-1]
    assert last.rows_inserted == 0 and last.rows_updated == 0


def test_history_after_all_runs(spark, tmp_path):
    store = start(spark, tmp_path, "all")
    replay(store, batches(spark), RUNS, STORE_SPEC)
    assert as_set(store.current()) == as_set(
        hist(
            spark,
            [
                ("A", "a", 1, D(2024, 1, 1), D(2024, 1, 1), "N"),
                ("A", "a2", 1, D(2024, 1, 2), D(2024, 1, 2), "N"),
                ("A", "a3", 1, D(2024, 1, 5), OPEN, "Y"),
                ("B", "b", 2, D(2024, 1, 1), OPEN, "Y"),
            ],
        )
    )


def straight_replay(spark, history, batches, runs, spec):
    """Brute force: apply each run in order, in memory, with the same checks."""
    from dimhistory.operators.checks import failed_checks
    from dimhistory.operators.versioning import apply_run
    from dimhistory.sources.tables import batch_of

    rows = history.collect()
    schema = history.schema
    for run in runs:
        current = spark.createDataFrame(rows, schema)
        batch = batch_of(batches, run.run_id)
        if not failed_checks(current, batch, spec, run):
            rows = apply_run(current, batch, spec, run).collect()
    return spark.createDataFrame(rows, schema)


def test_assortment_replay_matches_straight_replay(spark):
    import os

    from dimhistory.plans.replay import replay_assortment_runs
    from dimhistory.sources.tables import read_table, runs_in_order
    from dimhistory.spec import ASSORTMENT_SPEC
    from compare import rows_of_spark

    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    runs = runs_in_order(read_table(spark, base, "load_runs"), "assortment")
    expected = straight_replay(
        spark, read_table(spark, base, "assortment_history"), read_table(spark, base, "assortment_batches"), runs, ASSORTMENT_SPEC
    )
    assert rows_of_spark(replay_assortment_runs(spark, base)) == rows_of_spark(expected)


def test_assortment_change_counts_match_one_run_at_a_time(spark):
    """Set-based counts for all runs against counts from classifying each run alone."""
    import os
    from collections import Counter

    from pyspark.sql import functions as F

    from dimhistory.operators.checks import failed_checks
    from dimhistory.operators.versioning import classify, live_predicate
    from dimhistory.plans.changes import assortment_change_counts
    from dimhistory.sources.tables import batch_of, read_table, runs_in_order
    from dimhistory.spec import ASSORTMENT_SPEC

    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    history = read_table(spark, base, "assortment_history")
    batches = read_table(spark, base, "assortment_batches")
    expected = Counter()
    for run in runs_in_order(read_table(spark, base, "load_runs"), "assortment"):
        batch = batch_of(batches, run.run_id)
        if failed_checks(history, batch, ASSORTMENT_SPEC, run):
            continue
        kinds = Counter(r.change for r in classify(history, batch, ASSORTMENT_SPEC, run).select("change").collect())
        current = history.filter(live_predicate(ASSORTMENT_SPEC, run) & ~((F.col("start_date") == F.lit(run.run_date)) & (F.col("end_date") < F.col("start_date"))))
        n_current = current.count()
        n_batch = batch.count()
        matched = current.join(batch.select("store_id", "sku"), ["store_id", "sku"], "left_semi").count()
        counts = {
            "insert": kinds["insert"] - kinds["close"],
            "reopen": kinds["reopen"],
            "overwrite": kinds["overwrite"],
            "close": kinds["close"],
            "unchanged": matched - kinds["overwrite"] - kinds["close"],
            ("delete" if run.is_full else "keep"): n_current - matched,
        }
        assert counts["insert"] + counts["reopen"] + matched == n_batch
        for kind, n in counts.items():
            if n > 0:
                expected[(run.run_id, kind)] = n
    got = Counter({(r.run_id, r.change): r.n for r in assortment_change_counts(spark, base).collect()})
    assert got == expected


def test_runs_by_name_share_the_closed_rows(spark, tmp_path):
    """Each run's written history (its folder plus the shared closed part) equals the
    history after applying that run alone to the whole table."""
    from dimhistory.operators.versioning import apply_run
    from dimhistory.plans.replay import load_runs_by_name

    history = hist(
        spark,
        [
            ("A", "a", 1, D(2023, 1, 1), D(2023, 12, 31), "N"),
            ("A", "a1", 1, D(2024, 1, 1), OPEN, "Y"),
            ("B", "b", 2, D(2023, 6, 1), OPEN, "Y"),
            ("C", "c", 3, D(2024, 1, 1), D(2023, 12, 31), "N"),
        ],
    )
    history.createOrReplaceTempView("by_name_history")
    batches(spark).createOrReplaceTempView("by_name_batches")
    runs = spark.createDataFrame(
        [(r.run_id, r.run_date, r.marker, r.raw_mode) for r in RUNS],
        "run_id bigint, run_date date, end_marker date, load_mode string",
    )
    results = load_runs_by_name(spark, "by_name_batches", "by_name_history", runs, STORE_SPEC, str(tmp_path / "out"))
    assert [r.return_code for r in results] == [0, 0, 0, -1, 0]
    for r, run in zip(results, RUNS):
        if r.return_code == 0:
            written = spark.read.schema(history.schema).parquet(*r.history_path.split(","))
            batch = batches(spark).filter(f"run_id = {run.run_id}").drop("run_id")
            assert as_set(written) == as_set(apply_run(history, batch, STORE_SPEC, run))


def test_back_dated_run_reopens_a_tombstone(spark, tmp_path):
    initial = str(tmp_path / "tomb-initial")
    hist(spark, [("K", "k", 1, D(2024, 1, 5), OPEN, "Y")]).write.parquet(initial)
    runs = [
        RunParams.of(D(2024, 1, 5), OPEN, "full", 1),
        RunParams.of(D(2024, 1, 6), OPEN, "delta", 2),
        RunParams.of(D(2024, 1, 5), OPEN, "delta", 3),
    ]
    b = spark.createDataFrame([(3, "K", "k2", 2)], "run_id bigint, store_id string, location string, value bigint")
    store = LoadedHistory(spark, str(tmp_path / "tomb"), initial)
    replay(store, b, runs, STORE_SPEC)
    assert [r.return_code for r in store.runs()] == [0, 0, 0]
    expected = straight_replay(spark, spark.read.parquet(initial), b, runs, STORE_SPEC)
    assert as_set(store.current()) == as_set(expected)
    assert as_set(store.current()) == as_set(hist(spark, [("K", "k2", 2, D(2024, 1, 5), OPEN, "Y")]))
