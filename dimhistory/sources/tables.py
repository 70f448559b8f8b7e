"""Reading the dimension tables, staged batches and the run-control list.

Tables are Parquet folders or files named after the table below a base path, or catalog
tables.  Reads select only the columns an operator needs, so the scan's ``ReadSchema``
stays narrow and filters reach Parquet as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimhistory.session import new_location
from dimhistory.spec import HistorySpec, RunParams


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A table stored as ``<base>/<name>.parquet``."""
    return spark.read.parquet(table_path(base, name))


def read_named(spark: SparkSession, name: str) -> DataFrame:
    """A catalog table or temporary view by name, schema-qualified or not."""
    return spark.table(name)


def runs_for(runs: DataFrame, target: str) -> DataFrame:
    """The run-control rows of one target table."""
    return runs.filter(F.col("target_table") == target)


def run_params(row) -> RunParams:
    return RunParams.of(row["run_date"], row["end_marker"], row["load_mode"], row["run_id"])


def earliest_run(runs: DataFrame, target: str, mode: str | None = None) -> RunParams | None:
    """The first run of a target (by run id, i.e. submission order), optionally of one mode.

    Modes compare trimmed and case-folded.
    """
    selected = runs_for(runs, target)
    if mode is not None:
        selected = selected.filter(F.lower(F.trim("load_mode")) == mode)
    row = selected.orderBy("run_id").select("run_id", "run_date", "end_marker", "load_mode").first()
    return run_params(row) if row else None


def runs_in_order(runs: DataFrame, target: str) -> list[RunParams]:
    """Every run of a target in submission order.  The run list is a small control table."""
    rows = runs_for(runs, target).orderBy("run_id").select("run_id", "run_date", "end_marker", "load_mode").collect()
    return [run_params(r) for r in rows]


def batch_of(batches: DataFrame, run_id: int) -> DataFrame:
    """The staged rows of one run, without the run id."""
    return batches.filter(F.col("run_id") == F.lit(run_id)).drop("run_id")


def rows_by_run(spark: SparkSession, batches: DataFrame, key: str = "run_id") -> DataFrame:
    """Staged rows written once, in a folder per run, so that each run reads its own rows only."""
    path = new_location(spark, "rows_by_run")
    batches.hint("rebalance", key).write.partitionBy(key).parquet(path)
    return spark.read.schema(batches.schema).parquet(path)


def history_schema(staging_schema: T.StructType, spec: HistorySpec) -> T.StructType:
    """The staging columns plus the start and end dates and, if the spec names one, the active flag."""
    fields = [*staging_schema.fields, T.StructField(spec.start, T.DateType()), T.StructField(spec.end, T.DateType())]
    return T.StructType(fields + ([T.StructField(spec.flag, T.StringType())] if spec.flag else []))


def create_history_table(spark: SparkSession, name: str, staging_schema: T.StructType, spec: HistorySpec) -> None:
    """Create an empty history table of this name in a folder of its own, if there is none."""
    if not spark.catalog.tableExists(name):
        path, schema = new_location(spark, "history"), history_schema(staging_schema, spec)
        spark.createDataFrame([], schema).write.parquet(path)
        spark.catalog.createTable(name, path=path, source="parquet", schema=schema)


def create_tables(spark: SparkSession, staging_table: str, history_table: str, staging_schema: T.StructType, spec: HistorySpec) -> None:
    """Create a Parquet staging table and its history table, each only if missing."""
    if not spark.catalog.tableExists(staging_table):
        spark.createDataFrame([], staging_schema).write.format("parquet").saveAsTable(staging_table)
    create_history_table(spark, history_table, staging_schema, spec)


def publish(spark: SparkSession, name: str, path: str) -> None:
    """Point a table at another folder.  The catalog changes in one step, so readers see the old
    rows or the new ones."""
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
    spark.catalog.refreshTable(name)
