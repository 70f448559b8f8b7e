"""A bounded, repeatable sample of labelled documents for fitting small models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """``(doc_id, text, label)`` for about ``max_rows`` rows of ``labels(doc_id, label)``.

    All rows are used when there are no more than that.  Otherwise rows are drawn by a hash
    of their id, so that the same rows come back on a retry.  Rows without an id or a label
    are left out.
    """
    usable = labels.where("doc_id is not null and label is not null").select("doc_id", "label").dropDuplicates(["doc_id"])
    n = usable.count()
    if n > max_rows:
        share = int(max_rows / n * 1_000_000)
        usable = usable.where(F.pmod(F.xxhash64(F.lit("fit"), F.col("doc_id")), F.lit(1_000_000)) < share)
    # The sampled labels are bounded by max_rows, so they may go to every task.
    return docs.select("doc_id", "text").join(F.broadcast(usable), "doc_id")
