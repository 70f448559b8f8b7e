"""One load as a job: check, apply, write to a new location, report.

The history is never overwritten in place: Parquet has no transactional ``MERGE`` and a
plan that overwrites a path it reads deletes its input first.  Each applied run writes a
complete new history folder; the caller repoints readers (a view, a pointer file) only
after the write succeeded, so a failed or rejected run leaves the previous history
readable.  Insert and update counts are observed on the write itself.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from dimhistory.operators.checks import conflicts, failed_checks
from dimhistory.operators.versioning import CHANGE, INSERT, UPDATES, classify
from dimhistory.session import new_location
from dimhistory.sources.tables import publish
from dimhistory.spec import CHECK_NAMES, HistorySpec, RunParams


@dataclass(frozen=True)
class LoadResult:
    """Outcome of one run: 0 when applied, -1 when rejected (nothing written)."""

    return_code: int
    message: str
    run_date: _dt.date
    rows_inserted: int = 0
    rows_updated: int = 0
    history_path: str | None = None
    run_id: int | None = None

    @property
    def applied(self) -> bool:
        return self.return_code == 0

    @property
    def rejected(self) -> bool:
        """A check turned the run down, as opposed to a failure while it ran."""
        return self.message.startswith("rejected")


def write_classified(classified: DataFrame, path: str) -> tuple[int, int]:
    """Write the history part of a classified frame; return (inserted, updated) from the write."""
    obs = Observation("load_counts")
    change = F.col(CHANGE)
    observed = classified.observe(
        obs,
        F.count_if(change == INSERT).alias("inserted"),
        F.count_if(change.isin(*UPDATES)).alias("updated"),
    )
    observed.drop(CHANGE).write.mode("errorifexists").parquet(path)
    metrics = obs.get
    return int(metrics.get("inserted", 0) or 0), int(metrics.get("updated", 0) or 0)


def rejection(history: DataFrame, batch: DataFrame, spec: HistorySpec, run: RunParams, failed: list[str]) -> str:
    """A message that names each failed check with the dates or keys in conflict."""
    found = {} if failed[0].startswith("schema:") else conflicts(history, batch, spec, run, failed)
    return "rejected: " + ", ".join(f"{check} ({found[check]})" if check in found else check for check in failed)


def load(
    history: DataFrame,
    batch: DataFrame,
    spec: HistorySpec,
    run: RunParams,
    path: str | None = None,
    checks: tuple[str, ...] = CHECK_NAMES,
) -> LoadResult:
    """Check one run, and if every check passes write the new history to ``path``.

    ``path`` must not exist; by default a fresh folder below the shared work folder.
    """
    try:
        failed = failed_checks(history, batch, spec, run, checks)
        if failed:
            return LoadResult(-1, rejection(history, batch, spec, run, failed), run.run_date, run_id=run.run_id)
        target = path or new_location(history.sparkSession, "history")
        inserted, updated = write_classified(classify(history, batch, spec, run), target)
        return LoadResult(
            0,
            f"applied: {inserted} inserted, {updated} updated, run date {run.run_date.isoformat()}",
            run.run_date,
            inserted,
            updated,
            target,
            run.run_id,
        )
    except Exception as exc:  # the run fails as a whole; the previous history stays readable
        return LoadResult(-1, f"execution error: {type(exc).__name__}: {exc}", run.run_date, run_id=run.run_id)


def load_tables(
    spark: SparkSession,
    source: str | DataFrame,
    history_table: str,
    spec: HistorySpec,
    mode: str,
    run_date,
    marker=_dt.date(9999, 12, 31),
    path: str | None = None,
) -> LoadResult:
    """Load a staging table into the history table of that name.

    The new history is written to a new folder, and then the table is pointed at it, so the next
    call, and every reader, finds it under the same name.  A rejected or failed call leaves the
    table as it was.
    """
    run = RunParams.of(run_date, marker, mode)
    batch = spark.table(source) if isinstance(source, str) else source
    result = load(spark.table(history_table), batch, spec, run, path)
    if result.applied:
        publish(spark, history_table, result.history_path)
    return result


def history_after(spark: SparkSession, history: DataFrame, result: LoadResult) -> DataFrame:
    """The history to read after a run: the new folder if applied, the old history if rejected.

    Raises when the run failed for any other reason, so a failure never looks like a rejection.
    """
    if not result.applied and not result.rejected:
        raise RuntimeError(result.message)
    return spark.read.parquet(result.history_path) if result.applied else history
