"""A history loaded run by run, and the list of its runs.

Both are plain Parquet tables below one folder.  Each applied run writes the whole new history
to a folder of its own; then one row of the run list names the run, its outcome, its counts and
that folder.  A run counts once it is listed, so a restarted job goes on after the last listed
run, and one that failed half-way leaves nothing but an unused folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from dimhistory.plans.job import LoadResult, load
from dimhistory.session import path_exists
from dimhistory.spec import CHECK_NAMES, HistorySpec, RunParams

RUN_LIST = (
    "position bigint, run_id string, undone boolean, return_code int, message string, run_date date, "
    "rows_inserted bigint, rows_updated bigint, history_path string"
)


class LoadedHistory:
    def __init__(self, spark: SparkSession, root: str, initial_path: str):
        self.spark, self.root, self.initial_path = spark, root.rstrip("/"), initial_path
        self.schema = spark.read.parquet(initial_path).schema
        self.listed = spark.createDataFrame([], RUN_LIST).schema
        # One row per run; read once, then kept in step by this writer.
        self._rows: list[Row] = self.run_list().orderBy("position").collect()

    def run_list(self) -> DataFrame:
        """Every run in the order of its outcome, and every undoing, as a table."""
        path = f"{self.root}/runs"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], RUN_LIST)
        return self.spark.read.schema(RUN_LIST).parquet(path)

    def _add(self, run_id, undone: bool, *outcome) -> None:
        row = Row(*[f.name for f in self.listed.fields])(len(self._rows), str(run_id), undone, *outcome)
        values = [F.lit(row[f.name]).cast(f.dataType).alias(f.name) for f in self.listed.fields]
        self.spark.range(1).coalesce(1).select(*values).write.mode("append").parquet(f"{self.root}/runs")
        self._rows.append(row)

    def runs(self) -> list[Row]:
        """The runs that stand: those listed, without the undone ones."""
        standing: list[Row] = []
        for row in self._rows:
            if row.undone:
                standing = standing[: next((i for i, r in enumerate(standing) if r.run_id == row.run_id), len(standing))]
            else:
                standing.append(row)
        return standing

    def is_finished(self, run_id) -> bool:
        return any(r.run_id == str(run_id) for r in self.runs())

    def current(self) -> DataFrame:
        """The history after the last applied run."""
        path = next((r.history_path for r in reversed(self.runs()) if r.return_code == 0), self.initial_path)
        return self.spark.read.schema(self.schema).parquet(path)

    def apply(self, batch: DataFrame, spec: HistorySpec, run: RunParams, checks: tuple[str, ...] = CHECK_NAMES) -> LoadResult:
        """Check one run against the current history; if it passes, write the next history.

        Applied and rejected runs are listed.  A run that fails for another reason raises, and is
        applied when the job starts again.
        """
        result = load(self.current(), batch, spec, run, f"{self.root}/history/{uuid.uuid4().hex}", checks)
        if not result.applied and not result.rejected:
            raise RuntimeError(result.message)
        self._add(run.run_id, False, result.return_code, result.message, run.run_date, result.rows_inserted, result.rows_updated, result.history_path)
        return result

    def undo_from(self, run_id) -> None:
        """Go back to the history before a run.  It and the runs after it, which were judged
        against its result, no longer count as finished, so the next replay applies them."""
        self._add(run_id, True, None, None, None, None, None, None)

    def rollback(self) -> None:
        """Undo the last applied run, if there is one."""
        applied = [r.run_id for r in self.runs() if r.return_code == 0]
        if applied:
            self.undo_from(applied[-1])
