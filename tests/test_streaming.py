"""Streaming jobs over several input files: resent copies, late rows, restarts."""

import datetime as dt
import glob
import os
import shutil
import tempfile

from helpers import D, OPEN, as_set, hist
from dimhistory.streaming import jobs

RECEIPT_SCHEMA = (
    "receipt_id bigint, store_id string, receipt_ts timestamp_ntz, ingested_at timestamp_ntz, "
    "total double, item_count int, tender string"
)
T0 = dt.datetime(2024, 5, 1, 10, 0)


def receipt(i, store, day_offset, total, late_days=0):
    ts = T0 + dt.timedelta(days=day_offset)
    return (i, store, ts, ts + dt.timedelta(days=late_days, minutes=5), total, 1, "card")


def drop_file(df, folder, name):
    """Write one Parquet file into ``folder``, as a new arrival for a file stream."""
    staging = tempfile.mkdtemp(prefix="arrival-")
    df.coalesce(1).write.mode("overwrite").parquet(staging + "/out")
    part = glob.glob(staging + "/out/part-*.parquet")[0]
    os.makedirs(folder, exist_ok=True)
    shutil.copy(part, os.path.join(folder, name + ".parquet"))


def write_file(spark, folder, name, rows):
    drop_file(spark.createDataFrame(rows, RECEIPT_SCHEMA), folder, name)


def test_takings_stream_counts_each_receipt_once(spark, tmp_path):
    src = str(tmp_path / "receipts")
    write_file(spark, src, "b1", [receipt(1, "S1", 0, 10.0), receipt(2, "S1", 0, None), receipt(3, "S2", 1, 5.0)])
    write_file(spark, src, "b2", [receipt(1, "S1", 0, 10.0), receipt(4, "S1", 0, 2.5, late_days=3)])
    root = str(tmp_path / "job")
    first = {tuple(r) for r in jobs.run_takings_stream(spark, src, root, max_files=1).collect()}
    assert first == {("S1", D(2024, 5, 1), 3, 12.5), ("S2", D(2024, 5, 2), 1, 5.0)}
    # Made-up later arrivals: a copy resent days later, and a receipt with no total.
    write_file(spark, src, "b3", [receipt(2, "S1", 0, None), receipt(5, "S2", 1, None)])
    second = {tuple(r) for r in jobs.run_takings_stream(spark, src, root, max_files=1).collect()}
    assert second == {("S1", D(2024, 5, 1), 3, 12.5), ("S2", D(2024, 5, 2), 2, 5.0)}


def test_enrich_stream_emits_each_receipt_once(spark, tmp_path):
    src = str(tmp_path / "receipts")
    write_file(spark, src, "b1", [receipt(1, "S1", 0, 1.0), receipt(2, "web01", 0, 1.0)])
    write_file(spark, src, "b2", [receipt(1, "S1", 0, 1.0), receipt(3, "S1", 40, 1.0)])
    history = hist(
        spark,
        [
            ("S1", "old", 1, D(2024, 1, 1), D(2024, 5, 31), "N"),
            ("S1", "new", 2, D(2024, 6, 1), OPEN, "Y"),
            ("S1", "gone", 3, D(2024, 5, 1), D(2024, 4, 30), "N"),
        ],
    )
    out = jobs.run_enrich_stream(spark, src, history, str(tmp_path / "job"), max_files=1)
    got = sorted((r.receipt_id, r.location) for r in out.collect())
    assert got == [(1, "old"), (2, None), (3, "new")]


def test_runs_stream_applies_each_run_once(spark, tmp_path):
    src = str(tmp_path / "batches")
    schema = "run_id bigint, store_id string, location string, value bigint"
    drop_file(spark.createDataFrame([(1, "A", "a", 1), (1, "B", "b", 2)], schema), src, "p1")
    drop_file(spark.createDataFrame([(2, "A", "a2", 1)], schema), src, "p2")
    runs = spark.createDataFrame(
        [(1, "stores", D(2024, 1, 1), "full", OPEN), (2, "stores", D(2024, 1, 2), "delta", OPEN), (3, "stores", D(2024, 1, 3), "full", OPEN)],
        "run_id bigint, target_table string, run_date date, load_mode string, end_marker date",
    )
    initial = str(tmp_path / "initial")
    hist(spark, []).write.parquet(initial)
    result = jobs.run_runs_stream(spark, src, runs, initial, str(tmp_path / "job"), max_files=1)
    # Run 3 is listed but none of its rows has arrived, so it waits.
    closed, moved = ("A", "a", 1, D(2024, 1, 1), D(2024, 1, 1), "N"), ("A", "a2", 1, D(2024, 1, 2), OPEN, "Y")
    assert as_set(result) == as_set(hist(spark, [closed, moved, ("B", "b", 2, D(2024, 1, 1), OPEN, "Y")]))
    again = jobs.run_runs_stream(spark, src, runs, initial, str(tmp_path / "job"), max_files=1)
    assert as_set(again) == as_set(result)
    # Rows of run 3 arrive, and with them a row of run 1 that came late.
    drop_file(spark.createDataFrame([(3, "A", "a2", 1), (1, "C", "c", 3)], schema), src, "p3")
    last = jobs.run_runs_stream(spark, src, runs, initial, str(tmp_path / "job"), max_files=1)
    gone = [("B", "b", 2, D(2024, 1, 1), D(2024, 1, 2), "N"), ("C", "c", 3, D(2024, 1, 1), D(2024, 1, 2), "N")]
    assert as_set(last) == as_set(hist(spark, [closed, moved, *gone]))


def test_landing_stream_lands_each_file_once(spark, tmp_path):
    src = str(tmp_path / "lines")
    schema = "line_id bigint, file_name string, line_no int, line string"
    drop_file(spark.createDataFrame([(1, "a.csv", 1, "h"), (2, "a.csv", 2, "A1,x,1")], schema), src, "p1")
    drop_file(spark.createDataFrame([(3, "b.csv", 1, "h"), (4, "b.csv", 2, "B1,x,zz")], schema), src, "p2")
    drop_file(spark.createDataFrame([(5, "a.csv", 1, "h"), (6, "a.csv", 2, "A1,x,1")], schema), src, "p3")
    out = jobs.run_landing_stream(spark, src, str(tmp_path / "job"), max_files=1)
    assert sorted((r.file_name, r.store_id) for r in out.collect()) == [("a.csv", "A1")]


def test_landing_stream_joins_the_parts_of_a_file(spark, tmp_path):
    src, root = str(tmp_path / "lines"), str(tmp_path / "job")
    schema = "line_id bigint, file_name string, line_no int, line string"
    drop_file(spark.createDataFrame([(3, "a.csv", 3, "A2,y,2"), (1, "a.csv", 1, "h")], schema), src, "p1")
    drop_file(spark.createDataFrame([(2, "a.csv", 2, "A1,x,1")], schema), src, "p2")
    out = jobs.run_landing_stream(spark, src, root, max_files=1)
    assert sorted(r.store_id for r in out.collect()) == ["A1", "A2"]
    # A line that comes after its file has landed is reported, not lost.
    drop_file(spark.createDataFrame([(4, "a.csv", 4, "A3,z,3"), (5, "b.csv", 1, "h"), (6, "b.csv", 2, "B1,x,1")], schema), src, "p3")
    out = jobs.run_landing_stream(spark, src, root, max_files=1)
    assert sorted(r.store_id for r in out.collect()) == ["A1", "A2", "B1"]
    assert [r.line for r in jobs.late_lines(spark, root).collect()] == ["A3,z,3"]
