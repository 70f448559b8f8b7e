"""Landing CSV files of store rows into typed staging rows.

Input is the landed text, one row per line: ``file_name``, ``line_no`` and ``line``
(read from files with :func:`read_landed_lines`, or given as a table).  A file's first line
is a header and is skipped whatever it holds; fields are taken by position
(``store_id, location, value``).  A file with an unparsable value or an over-long key fails
as a whole and lands nothing; the first bad line is reported.

Per-file facts (first line number, first bad line) are aggregates with one row per file,
joined back with a size-checked broadcast, so the lines are never shuffled by file and one
very large file is spread over as many tasks as its lines fill.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimhistory.functions.text import field_at, is_int64_text, split_csv_fields

STORE_FIELDS = ("store_id", "location", "value")
MAX_KEY_LENGTH = 5
# Landed paths look like landing/stores/YYYY-MM-DD/<name>.csv[.gz]; the date names the load day.
LANDED_ON_PATTERN = r"landing/stores/(\d{4}-\d{2}-\d{2})/"
# A file name says whether it holds a full snapshot or a delta.
KIND_PATTERN = r"(full|delta)"


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines of every file except its first (the header), with the fields split out."""
    first = lines.groupBy("file_name").agg(F.min("line_no").alias("_first"))
    body = lines.join(first, "file_name").filter(F.col("line_no") > F.col("_first"))
    fields = split_csv_fields(F.col("line"))
    return body.select(
        "file_name",
        "line_no",
        *[field_at(fields, i + 1).alias(name) for i, name in enumerate(STORE_FIELDS)],
    )


def field_split(lines: DataFrame) -> DataFrame:
    """Every data line's first three fields as text, nothing rejected."""
    return data_lines(lines).select(
        "file_name",
        "line_no",
        F.col("store_id").alias("field1"),
        F.col("location").alias("field2"),
        F.col("value").alias("field3"),
    )


def typed_lines(lines: DataFrame) -> DataFrame:
    """Data lines with a typed value and a flag for lines that fail their file."""
    parsed = data_lines(lines)
    bad_value = F.col("value").isNotNull() & ~is_int64_text(F.col("value"))
    long_key = F.coalesce(F.char_length("store_id") > MAX_KEY_LENGTH, F.lit(False))
    return parsed.select(
        "file_name",
        "line_no",
        "store_id",
        "location",
        F.col("value").try_cast("bigint").alias("value"),
        (bad_value | long_key).alias("_bad"),
    )


def failed_files(typed: DataFrame) -> DataFrame:
    """Files with a bad line, and the first such line (one row per failed file)."""
    return typed.filter("_bad").groupBy("file_name").agg(F.min("line_no").alias("first_bad_line"))


def land(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split landed lines into typed staging rows of good files and a list of failed files.

    Returns ``(rows, failed)``: rows ``(file_name, line_no, store_id, location, value)`` and
    failed files ``(file_name, first_bad_line)``.
    """
    typed = typed_lines(lines)
    failed = failed_files(typed)
    rows = typed.join(failed.select("file_name"), "file_name", "left_anti").drop("_bad")
    return rows.select("file_name", "line_no", "store_id", "location", "value"), failed


def inventory(lines: DataFrame) -> DataFrame:
    """One row per file: line count, text bytes, compression, landing date and kind."""
    name = F.col("file_name")
    base_name = F.element_at(F.split(name, "/"), -1)
    kind = F.regexp_extract(base_name, KIND_PATTERN, 1)
    landed = F.regexp_extract(name, LANDED_ON_PATTERN, 1)
    per_file = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum(F.octet_length("line") + 1).cast("bigint").alias("text_bytes"),
    )
    return per_file.select(
        "file_name",
        "line_count",
        "text_bytes",
        name.endswith(".gz").alias("compressed"),
        F.when(landed != "", F.to_date(landed)).alias("landed_on"),
        F.when(kind != "", kind).alias("kind"),
    )


def read_landed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files (plain or gzip, by suffix) as landed lines with file name and number.

    Line numbers are computed without gathering a file in one task: each line gets its
    position within its file block (a read split) from a per-task increasing id, and each
    block its offset from the line counts of the earlier blocks of the same file.  Both
    per-block tables have one row per block.
    """
    text = spark.read.option("lineSep", "\n").text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    blocks = text.groupBy("file_name", "_block").agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    numbered = text.join(offsets.select("file_name", "_block", "_first", "_offset"), ["file_name", "_block"])
    return numbered.select(
        "file_name",
        (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("int").alias("line_no"),
        "line",
    )


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Spark's CSV reader with the landing rules: header skipped, fields by position,
    ``NULL`` or empty as NULL, malformed values failing the read once a column is parsed."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("sep", ",")
        .option("nullValue", "NULL")
        .option("mode", "FAILFAST")
        .option("enforceSchema", True)
        .csv(path)
    )


def staged_files(spark: SparkSession, path: str) -> DataFrame:
    """Files in a landing folder with their sizes (contents are not read)."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(path)
        .select("path", "length", "modificationTime")
    )
