"""A seven-run scenario covering every case of one run, with a far-future and a NULL marker."""

import datetime as dt

import pytest

from helpers import D, OPEN, as_set, hist, stage
from dimhistory.operators.versioning import apply_run, changeset
from dimhistory.operators.merge import merge_upsert
from dimhistory.plans.job import load
from dimhistory.spec import STORE_SPEC, RunParams

RUNS = [
    (D(2024, 2, 28), "delta", [("K1", "North", 10), ("K2", "South", 20), ("K3", "East", None)], 3, 0),
    (D(2024, 3, 1), "delta", [("K1", "North", 11), ("K3", "East", None), ("K4", "West", 40)], 2, 1),
    (D(2024, 3, 1), "delta", [("K1", "North", 12)], 0, 1),
    (D(2024, 3, 1), "full", [("K1", "North", 12), ("K3", "East", None)], 0, 2),
    (D(2024, 3, 1), "delta", [("K4", "West", 41)], 0, 1),
    (D(2024, 3, 5), "full", [("K1", "North", 12), ("K2", "South", 20), ("K3", "East", 30), ("K4", "West", 41)], 2, 1),
    (D(2024, 3, 5), "full", [("K1", "North", 12), ("K2", "South", 20), ("K3", "East", 30), ("K4", "West", 41)], 0, 0),
]


def expected(marker):
    return sorted(
        [
            ("K1", "North", 10, D(2024, 2, 28), D(2024, 2, 29), "N"),
            ("K1", "North", 12, D(2024, 3, 1), marker, "Y"),
            ("K2", "South", 20, D(2024, 2, 28), D(2024, 2, 29), "N"),
            ("K2", "South", 20, D(2024, 3, 5), marker, "Y"),
            ("K3", "East", None, D(2024, 2, 28), D(2024, 3, 4), "N"),
            ("K3", "East", 30, D(2024, 3, 5), marker, "Y"),
            ("K4", "West", 41, D(2024, 3, 1), marker, "Y"),
        ],
        key=lambda r: tuple((x is None, x) for x in r),
    )


@pytest.mark.parametrize("marker", [OPEN, None])
def test_seven_runs(spark, tmp_path, marker):
    history = hist(spark, [])
    for i, (day, mode, rows, inserted, updated) in enumerate(RUNS):
        run = RunParams.of(day, marker, mode, i)
        result = load(history, stage(spark, rows), STORE_SPEC, run, str(tmp_path / f"h{i}"))
        assert result.return_code == 0, result.message
        assert (result.rows_inserted, result.rows_updated) == (inserted, updated), (i, result)
        history = spark.read.parquet(result.history_path)
    got = sorted((tuple(r) for r in history.collect()), key=lambda r: tuple((x is None, x) for x in r))
    assert got == expected(marker)


def test_apply_equals_upsert_of_changeset(spark):
    base = hist(
        spark,
        [
            ("A", "x", 1, D(2024, 1, 1), OPEN, "Y"),
            ("B", "y", 2, D(2024, 3, 1), OPEN, "Y"),
            ("C", "z", None, None, None, None),
            ("D", "w", 4, D(2024, 3, 1), D(2024, 2, 29), "N"),
            ("E", "v", 5, D(2023, 1, 1), D(2023, 12, 31), "N"),
        ],
    )
    src = stage(spark, [("A", "x2", 1), ("B", "y2", 2), ("C", "z", None), ("D", "w2", 4), ("F", "new", 6)])
    for mode in ("delta", "full"):
        run = RunParams.of(D(2024, 3, 1), OPEN, mode)
        direct = as_set(apply_run(base, src, STORE_SPEC, run))
        via_merge = as_set(merge_upsert(base, changeset(base, src, STORE_SPEC, run).drop("change"), STORE_SPEC))
        assert direct == via_merge


def test_cases_of_one_run(spark):
    d = D(2024, 3, 1)
    base = hist(
        spark,
        [
            ("K2", "a", 1, D(2024, 1, 1), OPEN, "Y"),  # unchanged
            ("K3", "a", 1, D(2024, 1, 1), OPEN, "Y"),  # changed, opened earlier
            ("K4", "a", 1, d, OPEN, "Y"),  # changed, opened on the run date
            ("K5", "a", 1, D(2024, 1, 1), OPEN, "Y"),  # absent
            ("K7", "a", 1, d, OPEN, "Y"),  # absent, opened on the run date
            ("K8", "a", 1, d, d - dt.timedelta(days=1), "N"),  # tombstone from the run date
            ("K9", "a", 1, D(2020, 1, 1), D(2020, 12, 31), "N"),  # closed long ago
        ],
    )
    src = stage(spark, [("K1", "n", 1), ("K2", "a", 1), ("K3", "b", 2), ("K4", "b", 2), ("K8", "c", 3), ("K9", "d", 4)])
    got = {(r.store_id, r.change) for r in changeset(base, src, STORE_SPEC, RunParams.of(d, OPEN, "full")).collect()}
    assert got == {
        ("K1", "insert"),
        ("K3", "close"),
        ("K3", "insert"),
        ("K4", "overwrite"),
        ("K5", "delete"),
        ("K7", "delete"),
        ("K8", "reopen"),
        ("K9", "insert"),
    }
    after = as_set(apply_run(base, src, STORE_SPEC, RunParams.of(d, OPEN, "full")))
    assert ("K7", "a", 1, d, d - dt.timedelta(days=1), "N") in after
    assert ("K8", "c", 3, d, OPEN, "Y") in after
    assert ("K9", "a", 1, D(2020, 1, 1), D(2020, 12, 31), "N") in after


def test_nested_values_compare_by_value(spark):
    """Maps compare by sorted entries, lists by order, structs field by field, NaN = NaN."""
    schema = (
        "k string, attrs map<string,int>, tags array<string>, dims struct<w:double,h:double>, price double, "
        "start_date date, end_date date, active_flag string"
    )
    d0, d1 = D(2024, 1, 1), D(2024, 2, 1)
    history = spark.createDataFrame(
        [
            ("a", {"x": 1, "y": 2}, ["p", "q"], (1.0, None), float("nan"), d0, OPEN, "Y"),
            ("b", {"x": 1}, ["p", "q"], (1.0, 2.0), 0.0, d0, OPEN, "Y"),
            ("c", None, [], None, None, d0, OPEN, "Y"),
        ],
        schema,
    )
    batch = spark.createDataFrame(
        [
            ("a", {"y": 2, "x": 1}, ["p", "q"], (1.0, None), float("nan")),
            ("b", {"x": 1}, ["q", "p"], (1.0, 2.0), -0.0),
            ("c", None, None, None, None),
        ],
        "k string, attrs map<string,int>, tags array<string>, dims struct<w:double,h:double>, price double",
    )
    from dimhistory.spec import HistorySpec

    spec = HistorySpec(keys=("k",))
    got = {(r.k, r.change) for r in changeset(history, batch, spec, RunParams.of(d1)).collect()}
    assert got == {("b", "close"), ("b", "insert"), ("c", "close"), ("c", "insert")}
