"""Landing jobs: CSV lines to staging, file inventory, seeding and the daily land-and-load.

Each landing writes a folder of its own: a list of failed files with their first bad line, then
the rows of the others, which carry their ``file_name``.  The landing counts once Spark has marked
the rows complete, so one that stops half-way leaves nothing behind and lands again.  Files that an
earlier landing has are removed from the input, so each file lands at most once.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimhistory.plans.replay import replay
from dimhistory.plans.run_log import LoadedHistory
from dimhistory.session import list_names, new_location, path_exists
from dimhistory.sources import landing as ld
from dimhistory.sources.tables import earliest_run, read_table, rows_by_run, table_path
from dimhistory.spec import STORE_SPEC, RunParams

STAGING_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("value", T.LongType()),
    ]
)
FAILED_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("first_bad_line", T.IntegerType())])


class StagingArea:
    """Staging rows and failed files of every landing, below one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.landings = f"{root.rstrip('/')}/landings"

    def _read(self, part: str, schema: T.StructType) -> DataFrame:
        complete = [f"{self.landings}/{n}" for n in list_names(self.spark, self.landings) if path_exists(self.spark, f"{self.landings}/{n}/rows/_SUCCESS")]
        return self.spark.read.schema(schema).parquet(*[f"{n}/{part}" for n in complete]) if complete else self.spark.createDataFrame([], schema)

    def staging(self) -> DataFrame:
        return self._read("rows", STAGING_SCHEMA)

    def failed(self) -> DataFrame:
        return self._read("failed", FAILED_SCHEMA)

    def seen_files(self) -> DataFrame:
        return self.staging().select("file_name").union(self.failed().select("file_name")).distinct()

    def land(self, lines: DataFrame) -> int:
        """Land the files of ``lines`` not landed before; return how many files failed.

        The parsed lines are written once for the two passes a whole-file rejection needs:
        one to list the failed files, one to land the rest.  The list is a table, not a
        collected one, since it grows with the input.
        """
        fresh = lines.join(self.seen_files(), "file_name", "left_anti")
        landing = f"{self.landings}/{uuid.uuid4().hex}"
        ld.typed_lines(fresh).write.parquet(f"{landing}/parsed")
        typed = self.spark.read.parquet(f"{landing}/parsed")
        ld.failed_files(typed).select("file_name", F.col("first_bad_line").cast("int")).write.parquet(f"{landing}/failed")
        failed = self.spark.read.schema(FAILED_SCHEMA).parquet(f"{landing}/failed")
        rows = typed.join(failed.select("file_name"), "file_name", "left_anti")
        rows.select(*STAGING_SCHEMA.fieldNames()).write.parquet(f"{landing}/rows")
        return failed.count()


def land_store_csv(spark: SparkSession, base: str) -> DataFrame:
    """Land every landed CSV file of store rows into a staging table; return its rows."""
    area = StagingArea(spark, new_location(spark, "landing"))
    area.land(read_table(spark, base, "store_landing"))
    return area.staging()


def csv_field_split(spark: SparkSession, base: str) -> DataFrame:
    """Landed CSV data lines split by position into three text fields."""
    return ld.field_split(read_table(spark, base, "store_landing"))


def landing_file_inventory(spark: SparkSession, base: str) -> DataFrame:
    """Landed files with line counts, sizes, compression, date and kind."""
    return ld.inventory(read_table(spark, base, "store_landing"))


def append_rows(rows: DataFrame, table_path: str, table_schema: T.StructType) -> None:
    """Append rows to a table, by name, padding columns the rows lack with typed NULLs."""
    have = {c.lower(): c for c in rows.columns}
    padded = rows.select(
        *[
            (F.col(have[f.name.lower()]).cast(f.dataType) if f.name.lower() in have else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in table_schema.fields
        ]
    )
    padded.write.mode("append").parquet(table_path)


def seed_history_append(spark: SparkSession, base: str) -> DataFrame:
    """Append the earliest full batch to a store history table as plain rows (audit NULL)."""
    history = read_table(spark, base, "store_history")
    run = earliest_run(read_table(spark, base, "load_runs"), "stores", "full")
    batch = read_table(spark, base, "store_batches").filter(F.col("run_id") == run.run_id).drop("run_id")
    table = new_location(spark, "history_table")
    history.write.parquet(table)
    append_rows(batch, table, history.schema)
    return spark.read.schema(history.schema).parquet(table)


def land_and_load(spark: SparkSession, lines: DataFrame, history_path: str, root: str,
                  marker: _dt.date | None = _dt.date(9999, 12, 31)) -> LoadedHistory:
    """The daily job: land each file, then load it as a run dated and typed by its path.

    Files are taken in order of their landing date, then name; each landed file becomes one
    run applied to the history left by the previous one.  The run list, kept by full file name,
    lets a restarted job skip files already loaded.  A file that failed landing, has no date in
    its path, or whose run is rejected changes nothing.
    """
    area = StagingArea(spark, f"{root}/landing")
    area.land(lines)
    files = (
        ld.inventory(lines).where("landed_on is not null").select("file_name", "landed_on", "kind")
        .join(area.failed().select("file_name"), "file_name", "left_anti")
        .orderBy("landed_on", "file_name")
        .collect()  # one row per file
    )
    runs = [RunParams.of(f["landed_on"], marker, f["kind"], f["file_name"]) for f in files]
    staged = area.staging().select("store_id", "location", "value", F.col("file_name").alias("run_id"))
    return replay(LoadedHistory(spark, f"{root}/history", history_path), rows_by_run(spark, staged), runs, STORE_SPEC)


def land_and_load_files(spark: SparkSession, base: str) -> DataFrame:
    """Land the landed CSV files and load each into the store history in date order."""
    root = new_location(spark, "daily")
    return land_and_load(spark, read_table(spark, base, "store_landing"), table_path(base, "store_history"), root).current()


_SPLIT = r"""
WITH f AS (SELECT file_name, min(line_no) AS first_no FROM store_landing GROUP BY file_name),
l AS (
  SELECT s.file_name, s.line_no,
         regexp_extract_all(',' || regexp_replace(s.line, '\r$', ''), ',((?:"(?:[^"]|"")*"|[^,"]|")*)', 1) AS raw
  FROM store_landing s JOIN f USING (file_name) WHERE s.line_no > f.first_no),
c AS (
  SELECT file_name, line_no, list_transform(raw, lambda x:
    CASE WHEN length(x) >= 2 AND regexp_matches(x, '(?s)^"(.*)"$') THEN replace(regexp_extract(x, '(?s)^"(.*)"$', 1), '""', '"')
         WHEN x = 'NULL' OR x = '' THEN NULL ELSE x END) AS fields
  FROM l)
"""

# First three fields of every landed data line, as text.
CSV_FIELD_SPLIT_SQL = _SPLIT + """
SELECT file_name, line_no, fields[1] AS field1, fields[2] AS field2, fields[3] AS field3 FROM c
"""

# Typed staging rows of landed files without a bad value or over-long key.
LAND_STORE_CSV_SQL = _SPLIT + """,
t AS (
  SELECT file_name, line_no, fields[1] AS store_id, fields[2] AS location, fields[3] AS value_text,
         (fields[3] IS NOT NULL AND (NOT regexp_matches(fields[3], '^-?[0-9]+$') OR TRY_CAST(fields[3] AS BIGINT) IS NULL))
         OR coalesce(length(fields[1]) > 5, FALSE) AS bad
  FROM c)
SELECT file_name, line_no, store_id, location, TRY_CAST(value_text AS BIGINT) AS value FROM t
WHERE file_name NOT IN (SELECT file_name FROM t WHERE bad)
"""

# One row per landed file: lines, bytes, compression, date and kind from the path.
LANDING_FILE_INVENTORY_SQL = r"""
SELECT file_name, count(*) AS line_count, sum(octet_length(encode(line)) + 1)::BIGINT AS text_bytes,
       file_name LIKE '%.gz' AS compressed,
       TRY_CAST(nullif(regexp_extract(file_name, 'landing/stores/(\d{4}-\d{2}-\d{2})/', 1), '') AS DATE) AS landed_on,
       nullif(regexp_extract(regexp_extract(file_name, '[^/]*$'), '(full|delta)', 1), '') AS kind
FROM store_landing GROUP BY file_name
"""

# Store history plus the earliest full batch as rows with NULL audit columns.
SEED_HISTORY_APPEND_SQL = """
SELECT * FROM store_history
UNION ALL
SELECT b.store_id, b.location, b.value, NULL::DATE, NULL::DATE, NULL::VARCHAR
FROM store_batches b
WHERE b.run_id = (SELECT min(run_id) FROM load_runs WHERE target_table = 'stores' AND lower(trim(load_mode)) = 'full')
"""
