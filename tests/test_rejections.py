"""Inputs that a load must reject, leaving the history as it was."""

import pytest
from pyspark.sql import functions as F

from helpers import D, OPEN, as_set, hist, stage
from dimhistory.operators.checks import failed_checks, schema_violations
from dimhistory.plans.job import load
from dimhistory.spec import STORE_SPEC, HistorySpec, RunParams

BASE = [
    ("A", "x", 1, D(2024, 1, 1), OPEN, "Y"),
    ("B", "y", 2, D(2023, 1, 1), D(2023, 12, 31), "N"),
]


@pytest.mark.parametrize(
    "history_rows,batch_rows,run,check",
    [
        (BASE, [("A", "x", 1), ("A", "x", 1)], RunParams.of(D(2024, 2, 1)), "duplicate_key"),
        (BASE, [(None, "x", 1)], RunParams.of(D(2024, 2, 1)), "null_key"),
        (BASE + [("A", "z", 3, D(2023, 6, 1), None, "Y")], [("A", "x", 1)], RunParams.of(D(2024, 2, 1)), "duplicate_current"),
        (BASE, [("A", "x", 1)], RunParams.of(D(2023, 12, 1)), "run_date"),
        (BASE, [("A", "x", 1)], RunParams.of(D(2024, 2, 1), D(2024, 12, 31)), "open_end"),
        (BASE, [("A", "x", 1)], RunParams.of(D(2024, 2, 1), None), "stale_end"),
        (BASE, [("A", "x", 1)], RunParams.of(D(2023, 12, 20)), "stale_end"),
        (BASE, [("A", "x", 1)], RunParams.of(D(2024, 2, 1), OPEN, "fulll"), "mode"),
        (BASE, [("A", "x", 1)], RunParams.of(D(2024, 2, 1), OPEN, "full\t"), "mode"),  # only spaces are trimmed
    ],
)
def test_rejected_runs_leave_history(spark, tmp_path, history_rows, batch_rows, run, check):
    history = hist(spark, history_rows)
    batch = stage(spark, batch_rows)
    assert check in failed_checks(history, batch, STORE_SPEC, run)
    result = load(history, batch, STORE_SPEC, run, str(tmp_path / "out"))
    assert result.return_code == -1 and check in result.message
    assert not (tmp_path / "out").exists()


def test_valid_run_passes(spark):
    assert failed_checks(hist(spark, BASE), stage(spark, [("A", "x", 2)]), STORE_SPEC, RunParams.of(D(2024, 2, 1))) == []


def test_mode_is_trimmed_and_case_folded():
    assert RunParams.of(D(2024, 1, 1), OPEN, " Full ").mode == "full"
    assert RunParams.of(D(2024, 1, 1), OPEN, "DELTA ").mode == "delta"
    assert RunParams.of(D(2024, 1, 1), OPEN, "fulll").mode is None


def test_malformed_date_is_rejected():
    with pytest.raises(ValueError):
        RunParams.of("2024-13-45")


def test_schema_violations(spark):
    src = stage(spark, []).schema
    tgt = hist(spark, []).schema
    assert schema_violations(spark, src, tgt, STORE_SPEC).count() == 0
    bad = schema_violations(spark, src, hist(spark, []).drop("location").schema, HistorySpec(("store_id", "nope"), flag="flag"))
    got = {(r.check, r.column) for r in bad.collect()}
    assert ("key_missing", "nope") in got
    assert ("audit_missing", "flag") in got
    assert ("column_mismatch", "location") in got
    typed = stage(spark, []).withColumn("value", F.col("value").cast("string")).schema
    assert {r.check for r in schema_violations(spark, typed, tgt, STORE_SPEC).collect()} == {"type_mismatch"}


def test_load_by_table_names(spark, tmp_path):
    from dimhistory.plans.job import load_tables
    from dimhistory.sources.tables import create_tables

    create_tables(spark, "stage_stores", "hist_stores", stage(spark, []).schema, STORE_SPEC)
    stage(spark, [("A", "x", 1), ("B", "y", 2)]).write.insertInto("stage_stores")
    result = load_tables(spark, "stage_stores", "hist_stores", STORE_SPEC, "DELTA", "2022-10-26", "9999-12-31", str(tmp_path / "v1"))
    assert result.return_code == 0 and (result.rows_inserted, result.rows_updated) == (2, 0)
    assert spark.read.parquet(result.history_path).count() == 2


def test_store_tables_fit_a_versioned_load(spark):
    import os

    from dimhistory.plans.checks import load_schema_check

    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    assert load_schema_check(spark, base).count() == 0
