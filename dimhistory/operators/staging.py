"""Staging-side operators: profiles, quarantine of unloadable rows.

Both aggregate per (group, key) first, with map-side partial aggregation, so a key that
repeats many times collapses before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

NULL_KEY = "null_key"
DUPLICATE_KEY = "duplicate_key"


def profile(batches: DataFrame, group: str, key: str, text_col: str, value_col: str) -> DataFrame:
    """Per group: rows, distinct and NULL keys, NULL texts and values, value range, repeated keys."""
    per_key = batches.groupBy(group, key).agg(
        F.count(F.lit(1)).alias("c"),
        F.count_if(F.col(text_col).isNull()).alias("nt"),
        F.count_if(F.col(value_col).isNull()).alias("nv"),
        F.min(value_col).alias("lo"),
        F.max(value_col).alias("hi"),
    )
    k = F.col(key)
    return per_key.groupBy(group).agg(
        F.sum("c").cast("bigint").alias("rows"),
        F.count(k).cast("bigint").alias("distinct_keys"),
        F.coalesce(F.sum(F.when(k.isNull(), F.col("c"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.sum("nt").cast("bigint").alias(f"null_{text_col}s"),
        F.sum("nv").cast("bigint").alias(f"null_{value_col}s"),
        F.min("lo").alias(f"min_{value_col}"),
        F.max("hi").alias(f"max_{value_col}"),
        F.count_if(k.isNotNull() & (F.col("c") > 1)).cast("bigint").alias("repeated_keys"),
    )


def quarantine_reasons(batches: DataFrame, keys: list[str], group: list[str]) -> DataFrame:
    """Every staged row with ``reason``: null_key, duplicate_key, or NULL when loadable.

    Repeated keys are found by an aggregate joined back on (group, keys); a hot key is
    split by the adaptive skew-join handling of the shuffled join.  Rows without a key stay out of
    the join, which would send all those of a group to one task.
    """
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    repeated = (
        batches.filter(not_null)
        .groupBy(*group, *keys)
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > 1)
        .select(*group, *keys, F.lit(True).alias("_dup"))
    )
    keyed = batches.filter(not_null).join(repeated, [*group, *keys], "left")
    keyless = batches.filter(~not_null).select(*batches.columns, F.lit(NULL_KEY).alias("reason"))
    return keyed.select(*batches.columns, F.when(F.col("_dup"), F.lit(DUPLICATE_KEY)).alias("reason")).unionByName(keyless)


def write_split(marked: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write loadable rows (no reason) and quarantined rows to two folders below ``path``, in one pass.

    Returns both, read back.
    """
    flag = "_quarantined"
    marked.withColumn(flag, F.col("reason").isNotNull()).write.partitionBy(flag).parquet(path)
    schema = StructType(list(marked.schema.fields)).add(flag, "boolean")
    written = marked.sparkSession.read.schema(schema).parquet(path)
    return written.filter(~F.col(flag)).drop(flag), written.filter(F.col(flag)).drop(flag)
