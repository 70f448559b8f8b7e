"""Small helpers shared by the corpus operations."""

from __future__ import annotations

import ctypes
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.session import new_location


def temp_name(stem: str) -> str:
    """A column name that cannot clash with a column of the caller."""
    return f"__{stem}_{uuid.uuid4().hex[:12]}"


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared folder and read it back.

    Cuts the lineage, so a lost executor never repeats the work before this point.
    """
    path = new_location(spark, "llm", name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def add_fields(df: DataFrame, column, fields: list[str]) -> DataFrame:
    """Add the named fields of a struct column, computing the struct once."""
    held = temp_name("struct")
    clash = [c for c in df.columns if c.lower() in {f.lower() for f in fields}]
    return df.drop(*clash).withColumn(held, column).select("*", *[F.col(held)[f].alias(f) for f in fields]).drop(held)


def release_memory() -> None:
    """Give freed memory back to the system.

    Spark goes on using a worker process after a stage; what the process keeps then counts against
    the executor in every later one.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
    if trim:
        trim(0)
