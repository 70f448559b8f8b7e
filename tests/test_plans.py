"""Physical plans: no shuffle of untouched history, no Python functions, filters pushed to the scan."""

import os
import re
from dimhistory.plans import receipts


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def base():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_receipt_joins_read_only_needed_columns(spark):
    text = plan_text(receipts.receipts_as_of_join(spark, base()))
    read = next(x for x in re.findall(r"ReadSchema: struct<([^>]*)>", text) if "receipt_id" in x)
    assert {c.split(":")[0] for c in read.split(",")} == {"receipt_id", "store_id", "receipt_ts", "total"}


def test_hot_store_is_salted(spark):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        text = plan_text(receipts.receipts_as_of_join(spark, base()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert "_salt" in text and "explode" in text


def test_salted_join_matches_sql(spark):
    """With enough partitions the hot store is salted; the rows must not change."""
    from compare import assert_same

    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "32")
    try:
        assert_same(receipts.receipts_as_of_join(spark, base()), base(), receipts.RECEIPTS_AS_OF_JOIN_SQL)
        assert_same(receipts.orphan_receipts(spark, base()), base(), receipts.ORPHAN_RECEIPTS_SQL)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
