"""CSV landing rules: header skipped, fields by position, NULL rules, whole-file rejection."""

import gzip

from pyspark.sql import types as T

from dimhistory.sources import landing as ld


def lines(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def test_field_rules(spark):
    # Made-up lines covering each quoting and NULL rule.
    df = lines(
        spark,
        [
            ("f.csv", 1, "Whatever,Header,Names,"),
            ("f.csv", 2, 'A1,"x,y",5'),
            ("f.csv", 3, "A2,NULL,"),
            ("f.csv", 4, 'A3,"",null'),
            ("f.csv", 5, 'A4,"  spaced ",7\r'),
            ("f.csv", 6, "A5, raw space ,8,extra"),
            ("f.csv", 7, "A6"),
            ("f.csv", 8, 'A7,"say ""hi""",9'),
            ("f.csv", 9, ",x,1"),
            ("f.csv", 10, ",,"),
            ("f.csv", 11, 'A8, "x,y",5'),
            ("f.csv", 12, 'A9,"one\u2028two",6'),
            ("f.csv", 13, 'B1,"' + "long, " * 20_000 + '",7'),
            ("f.csv", 14, 'B2,5" pipe,8'),
        ],
    )
    got = {r.line_no: (r.field1, r.field2, r.field3) for r in ld.field_split(df).collect()}
    assert 1 not in got
    assert got[2] == ("A1", "x,y", "5")
    assert got[3] == ("A2", None, None)
    assert got[4] == ("A3", "", "null")
    assert got[5] == ("A4", "  spaced ", "7")
    assert got[6] == ("A5", " raw space ", "8")
    assert got[7] == ("A6", None, None)
    assert got[8] == ("A7", 'say "hi"', "9")
    assert got[9] == (None, "x", "1")
    assert got[10] == (None, None, None)
    assert got[11] == ("A8", ' "x,y"', "5")
    assert got[12] == ("A9", "one\u2028two", "6")
    assert got[13] == ("B1", "long, " * 20_000, "7")
    assert got[14][0] == "B2" and got[14][1].startswith('5" pipe')


def test_bad_files_fail_whole(spark):
    # Made-up files; the bad values in them are deliberate.
    df = lines(
        spark,
        [
            ("good.csv", 1, "id,loc,val"),
            ("good.csv", 2, "A1,x,-5"),
            ("good.csv", 3, "A1,x,9223372036854775807"),
            ("text.csv", 1, "id,loc,val"),
            ("text.csv", 2, "B1,x,1"),
            ("text.csv", 3, "B2,x,12a"),
            ("long.csv", 1, "C0,x,1"),
            ("long.csv", 2, "C12345,x,1"),
            ("over.csv", 1, "h"),
            ("over.csv", 2, "D1,x,9223372036854775808"),
            ("dec.csv", 1, "h"),
            ("dec.csv", 2, "E1,x,1.5"),
            ("exp.csv", 1, "h"),
            ("exp.csv", 2, "F1,x,1e3"),
        ],
    )
    rows, failed = ld.land(df)
    assert {(r.file_name, r.line_no, r.value) for r in rows.collect()} == {
        ("good.csv", 2, -5),
        ("good.csv", 3, 9223372036854775807),
    }
    assert {(r.file_name, r.first_bad_line) for r in failed.collect()} == {
        ("text.csv", 3),
        ("long.csv", 2),
        ("over.csv", 2),
        ("dec.csv", 2),
        ("exp.csv", 2),
    }


def test_headerless_file_loses_its_first_line(spark):
    rows, _ = ld.land(lines(spark, [("n.csv", 1, "A1,x,1"), ("n.csv", 2, "A2,y,2")]))
    assert [r.store_id for r in rows.collect()] == ["A2"]


def test_inventory(spark):
    df = lines(
        spark,
        [
            ("landing/stores/2025-01-06/stores_delta_20250106_1.csv.gz", 1, "h"),
            ("landing/stores/2025-01-06/stores_delta_20250106_1.csv.gz", 2, "é"),
            ("other/file.csv", 1, "abc"),
        ],
    )
    got = {r.file_name: r for r in ld.inventory(df).collect()}
    a = got["landing/stores/2025-01-06/stores_delta_20250106_1.csv.gz"]
    assert (a.line_count, a.text_bytes, a.compressed, str(a.landed_on), a.kind) == (2, 5, True, "2025-01-06", "delta")
    b = got["other/file.csv"]
    assert (b.line_count, b.text_bytes, b.compressed, b.landed_on, b.kind) == (1, 4, False, None, None)


def test_read_real_csv_files(spark, tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    (folder / "a.csv").write_text('Store,Loc,Val\nS1,"x,y",1\nS2,NULL,\nS3,"",\n')
    with gzip.open(folder / "b.csv.gz", "wt") as f:
        f.write("h1,h2,h3\nS4,z,4\n")
    landed = ld.read_landed_lines(spark, str(folder))
    rows, failed = ld.land(landed)
    got = sorted((r.store_id, r.location, r.value) for r in rows.collect())
    assert got == [("S1", "x,y", 1), ("S2", None, None), ("S3", "", None), ("S4", "z", 4)]
    assert failed.count() == 0
    schema = T.StructType([T.StructField(n, t) for n, t in [("store_id", T.StringType()), ("location", T.StringType()), ("value", T.LongType())]])
    typed = ld.read_csv_typed(spark, str(folder / "a.csv"), schema)
    assert sorted((r.store_id, r.location) for r in typed.collect()) == [("S1", "x,y"), ("S2", None), ("S3", "")]
    listed = ld.staged_files(spark, str(folder)).collect()
    assert len(listed) == 2 and all(r.length > 0 for r in listed)


def test_land_and_load_applies_files_in_date_order(spark, tmp_path):
    import datetime as dt

    from helpers import OPEN, as_set, hist
    from dimhistory.plans.landing import land_and_load

    initial = str(tmp_path / "history")
    hist(spark, [("A", "old", 1, dt.date(2024, 1, 1), OPEN, "Y")]).write.parquet(initial)
    full = "landing/stores/2025-01-02/stores_full_20250102_1.csv"
    delta = "landing/stores/2025-01-05/stores_delta_20250105_2.csv"
    bad = "landing/stores/2025-01-03/stores_delta_20250103_3.csv"
    df = lines(
        spark,
        [
            (delta, 1, "id,loc,val"),
            (delta, 2, "C,c,3"),
            (full, 1, "id,loc,val"),
            (full, 2, "A,new,1"),
            (full, 3, "B,b,2"),
            (bad, 1, "id,loc,val"),
            (bad, 2, "B,b,two"),
        ],
    )
    store = land_and_load(spark, df, initial, str(tmp_path / "job"))
    assert as_set(store.current()) == as_set(
        hist(
            spark,
            [
                ("A", "old", 1, dt.date(2024, 1, 1), dt.date(2025, 1, 1), "N"),
                ("A", "new", 1, dt.date(2025, 1, 2), OPEN, "Y"),
                ("B", "b", 2, dt.date(2025, 1, 2), OPEN, "Y"),
                ("C", "c", 3, dt.date(2025, 1, 5), OPEN, "Y"),
            ],
        )
    )


def test_line_numbers_across_splits(spark, tmp_path):
    folder = tmp_path / "big"
    folder.mkdir()
    body = "".join(f"S{i},loc{i},{i}\n" for i in range(1, 20001))
    (folder / "big.csv").write_text("id,loc,val\n" + body)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "32768")
    try:
        landed = ld.read_landed_lines(spark, str(folder))
        assert landed.rdd.getNumPartitions() > 1
        got = {r.line_no: r.line for r in landed.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(got) == 20001 and got[1] == "id,loc,val"
    assert all(got[i + 1] == f"S{i},loc{i},{i}" for i in range(1, 20001))


def test_daily_job_resumes_without_reloading(spark, tmp_path):
    import datetime as dt

    from helpers import OPEN, hist
    from dimhistory.plans.landing import land_and_load

    initial = str(tmp_path / "history")
    hist(spark, []).write.parquet(initial)
    first = "landing/stores/2025-01-02/stores_full_20250102_1.csv"
    later = "landing/stores/2025-01-09/stores_delta_20250109_2.csv"
    day1 = [(first, 1, "h"), (first, 2, "A,a,1")]
    store = land_and_load(spark, lines(spark, day1), initial, str(tmp_path / "job"))
    assert [r.return_code for r in store.runs()] == [0]
    store = land_and_load(spark, lines(spark, day1 + [(later, 1, "h"), (later, 2, "B,b,2")]), initial, str(tmp_path / "job"))
    assert [r.return_code for r in store.runs()] == [0, 0]
    assert {(r.store_id, r.start_date, r.end_date) for r in store.current().collect()} == {
        ("A", dt.date(2025, 1, 2), OPEN),
        ("B", dt.date(2025, 1, 9), OPEN),
    }
