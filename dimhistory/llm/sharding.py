"""Shards from fixed virtual slots and a versioned slot-to-shard map.

Records hash into a fixed number of virtual slots.  Only the bytes per slot are gathered, a
table of fixed size, and from it a map says which shard holds each slot.  Rebalancing edits
the map: slots leave crowded shards for empty ones until sizes are near equal, and all other
slots stay where they are.  Every version of the map is kept as its own table.

Defined results for odd input: a NULL text has size 1 (its bytes plus one); rows with equal or
NULL ids share a slot; an empty table gives an empty result and a map of empty slots.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimhistory.llm.columns import materialize
from dimhistory.session import list_names

SLOTS = 4096


def slot_of(key: Column, slots: int = SLOTS) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def slot_sizes(records: DataFrame, slots: int = SLOTS) -> list[int]:
    """Bytes per slot of ``records(slot, size)``; the result has ``slots`` numbers whatever the input."""
    sizes = [0] * slots
    for row in records.groupBy("slot").agg(F.sum("size").alias("size")).collect():
        sizes[row.slot] = row.size
    return sizes


def rebalance(sizes: list[int], shards: int, current: list[int] | None = None, tolerance: float = 0.001) -> list[int]:
    """Shard of each slot, near equal in bytes, moving few slots of the ``current`` map.

    Without a current map every slot is placed, the largest first, into the lightest shard.
    With one, slots of shards that no longer exist are placed that way, and then slots move
    from the heaviest to the lightest shard while this narrows the gap beyond ``tolerance``
    of the mean.
    """
    owner = [s if s is not None and s < shards else None for s in (current or [None] * len(sizes))]
    load = [0] * shards
    for slot, shard in enumerate(owner):
        if shard is not None:
            load[shard] += sizes[slot]
    free = sorted((slot for slot, shard in enumerate(owner) if shard is None), key=lambda s: (-sizes[s], s))
    lightest = [(load[s], s) for s in range(shards)]
    heapq.heapify(lightest)
    for slot in free:
        weight, shard = heapq.heappop(lightest)
        owner[slot], load[shard] = shard, weight + sizes[slot]
        heapq.heappush(lightest, (load[shard], shard))
    mean = sum(sizes) / shards
    for _ in range(len(sizes)):
        high, low = max(range(shards), key=load.__getitem__), min(range(shards), key=load.__getitem__)
        gap = load[high] - load[low]
        movable = [s for s, shard in enumerate(owner) if shard == high and 0 < sizes[s] < gap]
        if gap <= tolerance * mean or not movable:
            break
        best = min(movable, key=lambda s: (abs(gap / 2 - sizes[s]), s))
        owner[best] = low
        load[high] -= sizes[best]
        load[low] += sizes[best]
    return owner


def save_map(spark: SparkSession, path: str, owner: list[int], sizes: list[int]) -> int:
    """Store a new version of the map below ``path``; returns its number."""
    version = 1 + max([0, *map_versions(spark, path)])
    rows = [(slot, shard, size) for slot, (shard, size) in enumerate(zip(owner, sizes))]
    spark.createDataFrame(rows, "slot int, shard int, size bigint").coalesce(1).write.parquet(f"{path}/version={version}")
    return version


def map_versions(spark: SparkSession, path: str) -> list[int]:
    return sorted(int(n.split("=")[1]) for n in list_names(spark, path) if n.startswith("version="))


def load_map(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """``(slot, shard, size)`` of one version, the latest by default."""
    number = version or max(map_versions(spark, path))
    return spark.read.schema("slot int, shard int, size bigint").parquet(f"{path}/version={number}")


def assign_shards(docs: DataFrame, shards: int, map_path: str, slots: int = SLOTS) -> DataFrame:
    """``(doc_id, size, text_crc32, virtual_slot, shard, position)`` for every document.

    Rebalances the map stored at ``map_path`` for these documents (or makes the first one) and
    saves it as a new version.  ``position`` numbers the rows of a shard from 0 without gaps:
    each slot gets a range of its shard, and rows are ordered within their slot.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    records = docs.select("doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"), slot_of(F.col("doc_id"), slots).alias("slot"))
    records = materialize(spark, records, "records")
    sizes = slot_sizes(records, slots)
    versions = map_versions(spark, map_path)
    current = None
    if versions:
        current = [None] * slots
        for row in load_map(spark, map_path, versions[-1]).collect():
            current[row.slot] = row.shard
    save_map(spark, map_path, rebalance(sizes, shards, current), sizes)

    owner = {row.slot: row.shard for row in load_map(spark, map_path).collect()}
    counts = {row.slot: row["count"] for row in records.groupBy("slot").count().collect()}
    filled, places = [0] * shards, []
    for slot in range(slots):
        places.append((slot, owner[slot], filled[owner[slot]]))
        filled[owner[slot]] += counts.get(slot, 0)
    placed = spark.createDataFrame(places, "slot int, shard int, first bigint")  # one row per slot
    rank = F.row_number().over(Window.partitionBy("slot").orderBy("doc_id", "text_crc32", "size"))
    return (
        records.withColumn("rank", rank)
        .join(F.broadcast(placed), "slot")
        .select("doc_id", "size", "text_crc32", F.col("slot").alias("virtual_slot"), "shard", (F.col("first") + F.col("rank") - 1).alias("position"))
    )
