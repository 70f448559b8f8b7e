"""Mixing sources to target weights, to the word.

Every source has a target number of words.  Whole copies of the source fill it as far as they go;
the rest is a subset-sum problem over its documents.  Documents are counted by exact length, so a
source is a short table of lengths however many documents it has.  Each length gives its
proportional share, up to a margin of a few times the longest document; a bounded-knapsack dynamic
program over the lengths left then fills the remaining budget, exactly where any choice of
documents can.  How many documents of a length are taken is thus settled; which ones is decided by
a seeded hash of their id, so reruns agree.

Defined results for odd input: a document without words or with a NULL size is size zero and adds
nothing; NULL is a source of its own; a source without words has target zero; rows that share id,
source and size are interchangeable; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Documents of one length and source are ranked in this many slices, so that no task ranks them all.
SLICES = 1024
# Budget left to the dynamic program, in lengths of the longest document.
MARGIN = 16


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_sizes(docs: DataFrame) -> dict[str | None, int]:
    """Words per source, from ``docs(source, size)``.  The result has one entry per source."""
    return {r["source"]: r["words"] for r in docs.groupBy("source").agg(F.sum(F.coalesce("size", F.lit(0))).alias("words")).collect()}


def target_words(sizes: Mapping, weights: Mapping, share: float, most: float) -> dict:
    """Words each source should give: ``share`` of all words, split by weight.

    No target exceeds ``most`` times its source; what is cut off goes to the other sources by weight.
    """
    left = share * sum(sizes.values())
    open_sources, targets = set(sizes), {}
    while open_sources:
        unit = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if unit * weights[s] > most * sizes[s]}
        if not full:
            return targets | {s: unit * weights[s] for s in open_sources}
        targets |= {s: most * sizes[s] for s in full}
        left -= sum(targets[s] for s in full)
        open_sources -= full
    return targets


def knapsack(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length make the sum nearest to ``budget``, at most ``counts``."""
    picked = np.zeros(len(lengths), np.int64)
    if budget <= 0 or not len(lengths):
        return picked
    unit = int(np.gcd.reduce(lengths))  # every sum is a multiple of it
    lengths, wanted, budget = lengths // unit, budget / unit, round(budget / unit)
    size = budget + int(lengths.max()) + 2  # a sum beyond this is further off than it would be without one of its documents
    first = np.full(size, -1, np.int32)  # the part by which a sum was first reached
    reached = np.zeros(size, bool)
    reached[0] = True
    parts: list[tuple[int, int]] = []
    for i in np.argsort(lengths)[::-1]:
        left, step = min(int(counts[i]), size // int(lengths[i])), 1
        while left > 0 and not reached[budget]:
            n = min(step, left)
            weight = n * int(lengths[i])
            if weight < size:
                new = reached[:-weight] & ~reached[weight:]
                first[weight:][new] = len(parts)
                reached[weight:] |= new
                parts.append((int(i), n))
            left, step = left - n, step * 2
    sums = np.flatnonzero(reached)
    total = int(sums[np.argmin(np.abs(sums - wanted))])
    while total:
        i, n = parts[first[total]]
        picked[i] += n
        total -= n * int(lengths[i])
    return picked


def fit_counts(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take for ``budget`` words; lengths rise."""
    words = [int(n) * int(c) for n, c in zip(lengths, counts)]
    total, goal = sum(words), max(budget - MARGIN * int(lengths[-1]), 0)
    picked, got, seen = np.zeros(len(lengths), np.int64), 0, 0
    for i, length in enumerate(lengths.tolist()):
        seen += words[i]
        picked[i] = min(int(counts[i]), (goal * seen // total - got) // length)
        got += int(picked[i]) * length
    return picked + knapsack(lengths, counts - picked, budget - got)


def _fit(table: pd.DataFrame) -> pd.DataFrame:
    table = table.sort_values("size", ignore_index=True)
    picked = fit_counts(table["size"].to_numpy(), table["n"].to_numpy(), int(table["rest"].iloc[0]))
    return table[["source_key", "size"]].assign(picked=picked)


def mix_sources(docs: DataFrame, weights: Mapping, share: float = 1.5, most: int = 2, sizes: Mapping | None = None, seed: int = 0) -> DataFrame:
    """``docs(doc_id, source, size, ...)`` with ``source_size``, ``target`` and ``copies``.

    ``copies`` says how often the mix takes a document, at most ``most`` times.  ``weights`` has an
    entry for every source.  Columns of the three names are replaced.  Rows are shuffled as they
    are, so leave long texts out and join them to the result.
    """
    spark = docs.sparkSession
    sizes = source_sizes(docs) if sizes is None else sizes
    targets = target_words(sizes, weights, share, most)
    rows = []
    for source, size in sizes.items():
        whole = min(int(targets[source] // size), most) if size else 0
        rows.append((_key(source), size, float(targets[source]), whole, round(targets[source] - whole * size)))
    plan = spark.createDataFrame(rows, "source_key string, source_size bigint, target double, whole int, rest bigint")

    added = {"source_size", "target", "copies"}
    source = F.col("source").cast("string")
    keyed = docs.select(
        F.struct(*[c for c in docs.columns if c.lower() not in added]).alias("doc"),
        F.when(source.isNull(), F.lit(_key(None))).otherwise(F.concat(F.lit("="), source)).alias("source_key"),
        F.coalesce("size", F.lit(0)).cast("bigint").alias("size"),
        F.xxhash64(F.lit(seed), "doc_id").alias("draw"),
    ).withColumn("slice", F.pmod("draw", F.lit(SLICES)))
    counted = keyed.where("size > 0").groupBy("source_key", "size", "slice").agg(F.count(F.lit(1)).alias("n"))
    lengths = counted.groupBy("source_key", "size").agg(F.sum("n").alias("n")).join(plan.where("rest > 0"), "source_key")
    picked = lengths.select("source_key", "size", "n", "rest").groupBy("source_key").applyInPandas(_fit, "source_key string, size bigint, picked bigint")

    # The slices of a length are used up in order: each knows how many documents those before it hold.
    before = F.coalesce(F.sum("n").over(Window.partitionBy("source_key", "size").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    quota = counted.join(picked, ["source_key", "size"]).select("source_key", "size", "slice", (F.col("picked") - before).alias("quota")).where("quota > 0")
    rank = F.row_number().over(Window.partitionBy("source_key", "size", "slice").orderBy("draw", "doc.doc_id"))
    drawn = keyed.join(quota, ["source_key", "size", "slice"], "left").withColumn("drawn", F.coalesce(rank <= F.col("quota"), F.lit(False)))
    return drawn.join(F.broadcast(plan), "source_key").select(  # one row per source
        "doc.*", "source_size", "target", F.when(F.col("size") > 0, F.col("whole") + F.col("drawn").cast("int")).otherwise(0).alias("copies")
    )


def _key(source) -> str:
    return "" if source is None else f"={source}"
