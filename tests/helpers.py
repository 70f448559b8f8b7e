"""Small tables built by the tests."""

import datetime as dt

from pyspark.sql import types as T

D = dt.date
OPEN = D(9999, 12, 31)

STAGE = T.StructType(
    [T.StructField("store_id", T.StringType()), T.StructField("location", T.StringType()), T.StructField("value", T.LongType())]
)
HIST = T.StructType(
    list(STAGE.fields)
    + [
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("active_flag", T.StringType()),
    ]
)


def stage(spark, rows):
    return spark.createDataFrame(rows, STAGE)


def hist(spark, rows):
    return spark.createDataFrame(rows, HIST)


def as_set(df):
    return sorted(tuple(r) for r in df.collect())
