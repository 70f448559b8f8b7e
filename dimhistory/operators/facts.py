"""Joining facts (such as till receipts) to the dimension version valid on their day.

Facts are skewed: one key may carry a large share of all rows.  A plain shuffled join on
the key would send all of that key's facts to one task.  The join here first finds the
hot keys with an aggregate (partial aggregation makes it cheap, and at most
``partitions`` keys can each exceed ``1/partitions`` of the rows, so the list is bounded),
then spreads each hot key's facts over ``partitions`` salt buckets and copies only that
key's versions into every bucket.  Cold keys keep salt 0.  The day condition is part of
the join, so a fact without a valid version keeps one row with NULL dimension columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimhistory.functions.predicates import is_tombstone

_SALT = "_salt"


def hot_keys(facts: DataFrame, key: str, partitions: int) -> list:
    """Keys holding more than ``1/partitions`` of the fact rows (a bounded list)."""
    total = facts.count()
    if total == 0:
        return []
    threshold = max(1, total // max(1, partitions))
    rows = (
        facts.groupBy(key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > threshold)
        .select(key)
        .limit(partitions + 1)
        .collect()
    )
    return [r[0] for r in rows]


def _salted(facts: DataFrame, dims: DataFrame, key: str, salt_source: Column, partitions: int, hot: list):
    if not hot:
        return facts.withColumn(_SALT, F.lit(0)), dims.withColumn(_SALT, F.lit(0))
    is_hot = F.col(key).isin(hot)
    salted_facts = facts.withColumn(_SALT, F.when(is_hot, F.pmod(F.xxhash64(salt_source), F.lit(partitions))).otherwise(0))
    buckets = F.sequence(F.lit(0), F.lit(partitions - 1))
    salted_dims = dims.withColumn(_SALT, F.explode(F.when(is_hot, buckets).otherwise(F.array(F.lit(0)))))
    return salted_facts, salted_dims


def as_of_join(
    facts: DataFrame,
    dims: DataFrame,
    key: str,
    day: Column,
    salt_source: Column,
    dim_columns: list[str],
    how: str = "left",
    start: str = "start_date",
    end: str = "end_date",
    partitions: int | None = None,
    key_counts_from: DataFrame | None = None,
) -> DataFrame:
    """Each fact with every dimension version of its key valid on ``day``.

    ``how='left'`` keeps facts without a valid version once, with NULL dimension columns;
    ``how='left_anti'`` returns only those facts.  ``salt_source`` is a deterministic
    column (such as the fact id) used to spread hot keys.  Hot keys are counted on
    ``key_counts_from`` when given (for example the raw input of a de-duplicated frame,
    whose key column is read without waiting for the de-duplication), else on ``facts``.
    """
    spark = facts.sparkSession
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    valid = dims.filter(~is_tombstone(start, end)).select(
        F.col(key).alias("_dk"), F.col(start).alias("_ds"), F.col(end).alias("_de"), *[F.col(c).alias("_d_" + c) for c in dim_columns]
    )
    f = facts.withColumn("_day", day)
    hot = hot_keys((key_counts_from if key_counts_from is not None else facts).select(key), key, partitions)
    f, valid = _salted(f, valid.withColumnRenamed("_dk", key), key, salt_source, partitions, hot)
    valid = valid.withColumnRenamed(key, "_dk").withColumnRenamed(_SALT, "_dsalt")
    cond = (
        (f[key] == valid["_dk"])
        & (f[_SALT] == valid["_dsalt"])
        & (valid["_ds"].isNull() | (valid["_ds"] <= f["_day"]))
        & (valid["_de"].isNull() | (valid["_de"] >= f["_day"]))
    )
    joined = f.join(valid, cond, how)
    if how in ("left_anti", "left_semi"):
        return joined.drop("_day", _SALT)
    return joined.select(*facts.columns, *[F.col("_d_" + c).alias(c) for c in dim_columns])
