"""Structured Streaming jobs: takings, enrichment, CSV landing and run-by-run loading.

Each job reads its table as a stream (new files of a folder are new input), keeps its
progress in a checkpoint below the shared work folder, and is run with an
``availableNow`` trigger: it processes everything present and stops, and a restart with
the same checkpoint continues where it stopped.  Results go to file sinks that are only
appended to: each micro-batch writes a new attempt folder, and readers take one committed
attempt per batch, so a batch replayed after a failure neither adds rows twice nor replaces
anything.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.plans.landing import StagingArea
from dimhistory.plans.receipts import RECEIPT_KEY, enrich_receipts
from dimhistory.plans.replay import replay
from dimhistory.plans.run_log import LoadedHistory
from dimhistory.session import list_names, new_location, path_exists, read_text, write_text
from dimhistory.sources.tables import read_table, runs_in_order, table_path
from dimhistory.spec import STORE_SPEC

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_path(spark: SparkSession, path: str) -> str:
    """The path to give the file stream source: a folder as is; a single file as a glob
    pattern that matches only that file (the source lists a folder or a pattern)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isDirectory():
        return path
    parent, name = path.rstrip("/").rsplit("/", 1)
    return f"{parent}/[{name[0]}]{name[1:]}"


def read_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """A Parquet table read as a stream, with the schema taken from the table itself."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_path(spark, path))


def write_attempt(df: DataFrame, root: str, batch_id: int, by: str | None = None) -> None:
    """Write one micro-batch's output to a new attempt folder of that batch.

    A micro-batch replayed after a failure writes a second attempt beside the first; no
    folder is ever replaced.  Readers take one committed attempt per batch.  ``by`` splits
    the attempt into a folder per value of a column."""
    writer = df.hint("rebalance", by).write.partitionBy(by) if by else df.write
    writer.parquet(f"{root}/batch={batch_id}/attempt={uuid.uuid4().hex}")


def committed_attempts(spark: SparkSession, root: str) -> list[str]:
    """One committed attempt folder (with Spark's success marker) per micro-batch."""
    chosen = []
    for batch in list_names(spark, root):
        if not batch.startswith("batch="):
            continue
        done = [a for a in list_names(spark, f"{root}/{batch}") if path_exists(spark, f"{root}/{batch}/{a}/_SUCCESS")]
        if done:
            chosen.append(f"{root}/{batch}/{done[0]}")
    return chosen


def read_attempts(spark: SparkSession, root: str, schema) -> DataFrame:
    paths = committed_attempts(spark, root)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def read_runs(spark: SparkSession, root: str, schema) -> DataFrame:
    """Attempts that are split by run, so that a filter on ``run_id`` reads only its folders."""
    parts = [spark.read.schema(schema).parquet(path) for path in committed_attempts(spark, root)]
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)


def _use_disk_state(spark: SparkSession) -> None:
    """Keep large streaming state (one entry per receipt id) in RocksDB on local disk
    rather than in executor memory, unless the session already chose a provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        try:
            spark.conf.set(key, ROCKSDB)
        except Exception:
            pass


def daily_takings(receipts: DataFrame) -> DataFrame:
    """Streaming receipts and takings per store and sale day, each receipt id counted once.

    The de-duplication keeps every receipt id seen (no watermark), so a copy resent
    however late is still dropped; the aggregation state keeps every (store, day) so a late
    receipt updates its own day.
    """
    unique = receipts.dropDuplicates([RECEIPT_KEY])
    return unique.groupBy("store_id", F.to_date("receipt_ts").alias("sale_day")).agg(
        F.count(F.lit(1)).alias("receipts"), F.sum("total").alias("takings")
    )


def latest_per_key(changelog: DataFrame, keys: list[str], order: str = "batch_id") -> DataFrame:
    """The last row of each key in an update-mode change log."""
    values = [c for c in changelog.columns if c not in keys and c != order]
    latest = changelog.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(order)).alias("_v"))
    return latest.select(*keys, *[F.col("_v")[c].alias(c) for c in values])


def run_takings_stream(spark: SparkSession, source: str, root: str, max_files: int | None = None) -> DataFrame:
    """Run the takings stream over ``source`` until drained; return the final takings."""
    _use_disk_state(spark)
    log_path = f"{root}/changelog"

    def write_batch(df: DataFrame, batch_id: int) -> None:
        write_attempt(df.withColumn("batch_id", F.lit(batch_id).cast("bigint")), log_path, batch_id)

    query = (
        daily_takings(read_stream(spark, source, max_files))
        .writeStream.outputMode("update")
        .option("checkpointLocation", f"{root}/checkpoint")
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    log = read_attempts(spark, log_path, "store_id string, sale_day date, receipts bigint, takings double, batch_id bigint")
    return latest_per_key(log, ["store_id", "sale_day"]).select("store_id", "sale_day", "receipts", "takings")


def store_takings_stream(spark: SparkSession, base: str) -> DataFrame:
    """Daily takings per store from the receipts read as a stream."""
    return run_takings_stream(spark, table_path(base, "store_receipts"), new_location(spark, "takings_stream"))


def run_enrich_stream(spark: SparkSession, source: str, history: DataFrame, root: str, max_files: int | None = None) -> DataFrame:
    """Enrich each new receipt with its valid store version; resent copies are dropped
    by the stream's de-duplication state.  Returns the enriched rows written so far."""
    _use_disk_state(spark)
    out = f"{root}/enriched"

    def write_batch(df: DataFrame, batch_id: int) -> None:
        df.persist()  # read for the hot stores and for the join
        try:
            write_attempt(enrich_receipts(df, history), out, batch_id)
        finally:
            df.unpersist()

    query = (
        read_stream(spark, source, max_files)
        .dropDuplicates([RECEIPT_KEY])
        .writeStream.option("checkpointLocation", f"{root}/checkpoint")
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    schema = enrich_receipts(spark.createDataFrame([], spark.read.parquet(source).schema), history).schema
    return read_attempts(spark, out, schema)


def receipts_stream_enrich(spark: SparkSession, base: str) -> DataFrame:
    """Receipts read as a stream, each with the store version valid on its sale day."""
    history = read_table(spark, base, "store_history")
    return run_enrich_stream(spark, table_path(base, "store_receipts"), history, new_location(spark, "enrich_stream"))


def run_landing_stream(spark: SparkSession, source: str, root: str, max_files: int | None = None) -> DataFrame:
    """Land CSV lines arriving as a stream; a file's lines may arrive apart and in any order.

    Lines are held as pending until the stream has drained; then every file not landed before
    is landed whole.  Exact repeats of a line count once.  Lines that arrive for a file after
    it has landed are kept for :func:`late_lines`.
    """
    area = StagingArea(spark, f"{root}/area")
    drains = len(list_names(spark, f"{root}/drained"))
    pending = f"{root}/pending/{drains}"
    schema = spark.read.parquet(source).schema

    query = (
        read_stream(spark, source, max_files)
        .writeStream.option("checkpointLocation", f"{root}/checkpoint")
        .foreachBatch(lambda df, batch_id: write_attempt(df, pending, batch_id))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    lines = read_attempts(spark, pending, schema).dropDuplicates(["file_name", "line_no", "line"])
    if not path_exists(spark, f"{root}/late/{drains}/_SUCCESS"):
        earlier = [read_attempts(spark, f"{root}/pending/{n}", schema) for n in range(drains)]
        late = lines.join(area.seen_files(), "file_name", "left_semi")
        for held in earlier:
            late = late.join(held, ["file_name", "line_no", "line"], "left_anti")
        late.select(*schema.fieldNames()).write.mode("ignore").parquet(f"{root}/late/{drains}")
    area.land(lines)
    write_text(spark, f"{root}/drained/{drains}", "landed")
    return area.staging()


def late_lines(spark: SparkSession, root: str) -> DataFrame | None:
    """Lines that arrived for files already landed, by ``root`` of the landing stream."""
    parts = [f"{root}/late/{n}" for n in list_names(spark, f"{root}/late")]
    return spark.read.parquet(*parts) if parts else None


def stream_land_csv(spark: SparkSession, base: str) -> DataFrame:
    """Landed CSV lines read as a stream and landed file by file into staging."""
    return run_landing_stream(spark, table_path(base, "store_landing"), new_location(spark, "landing_stream"))


def _note(spark: SparkSession, folder: str, text: str) -> None:
    """Add a numbered note to a folder; notes are never replaced."""
    write_text(spark, f"{folder}/{len(list_names(spark, folder)):08d}", text)


def _latest_note(spark: SparkSession, folder: str) -> str | None:
    names = list_names(spark, folder)
    return read_text(spark, f"{folder}/{names[-1]}") if names else None


def run_runs_stream(spark: SparkSession, source: str, runs_table: DataFrame, history_path: str, root: str, max_files: int | None = None) -> DataFrame:
    """Apply store runs as their staged rows arrive as a stream.

    Each micro-batch writes its rows in a folder per run, and how many it has of each.  A run
    counts as complete once rows of a later run have arrived, or when the stream has drained; no
    run later than the latest one that has arrived is applied.  Complete runs are applied in
    order, each at most once across restarts.  If rows arrive for a run already applied, the
    history goes back to the version before it and is replayed from there.
    """
    history = LoadedHistory(spark, f"{root}/history", history_path)
    runs = runs_in_order(runs_table, "stores")
    schema = spark.read.parquet(source).schema

    def apply_arrived(drained: bool) -> None:
        arrived = read_attempts(spark, f"{root}/counts", "run_id bigint, rows bigint")
        counts = {r.run_id: r["rows"] for r in arrived.groupBy("run_id").agg(F.sum("rows").alias("rows")).collect()}  # one row per run
        last = max((k for k in counts if k is not None), default=None)
        if last is None:
            return
        due = [r for r in runs if r.run_id < last or (drained and r.run_id == last)]
        applied_with = json.loads(_latest_note(spark, f"{root}/applied") or "{}")
        changed = next((r.run_id for r in due if history.is_finished(r.run_id) and applied_with.get(str(r.run_id), 0) != counts.get(r.run_id, 0)), None)
        if changed is not None:
            history.undo_from(changed)
        # Noted first: should the replay stop half-way, the runs it missed are not in the run list.
        _note(spark, f"{root}/applied", json.dumps({str(r.run_id): counts.get(r.run_id, 0) for r in due}))
        replay(history, read_runs(spark, f"{root}/pending", schema), due, STORE_SPEC)

    def write_batch(df: DataFrame, batch_id: int) -> None:
        write_attempt(df, f"{root}/pending", batch_id, by="run_id")
        write_attempt(df.groupBy("run_id").agg(F.count(F.lit(1)).alias("rows")), f"{root}/counts", batch_id)
        apply_arrived(drained=False)

    query = (
        read_stream(spark, source, max_files)
        .writeStream.option("checkpointLocation", f"{root}/checkpoint")
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    apply_arrived(drained=True)
    return history.current()


def stream_store_runs(spark: SparkSession, base: str) -> DataFrame:
    """The store history after every stores run, with the staged rows read as a stream."""
    return run_runs_stream(
        spark,
        table_path(base, "store_batches"),
        read_table(spark, base, "load_runs"),
        table_path(base, "store_history"),
        new_location(spark, "runs_stream"),
    )


# Final takings per store and sale day over distinct receipt ids.
STORE_TAKINGS_SQL = """
SELECT store_id, CAST(receipt_ts AS DATE) AS sale_day, count(*) AS receipts, sum(total) AS takings
FROM (SELECT DISTINCT * FROM store_receipts) GROUP BY 1, 2
"""

