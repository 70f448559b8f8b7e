"""The corpus operations applied to a folder of tables.

Each function takes a session and a folder that holds ``documents`` (doc_id, text, ...),
``labels`` (doc_id, quality, toxic) and ``benchmark`` (item_id, text), and returns one
DataFrame over all documents.  The last two functions take the rows themselves.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.llm import (
    conversation_repair,
    decontamination,
    line_dedup,
    periodic_runs,
    personal_data,
    quality_classifier,
    quality_rules,
    segmentation,
    sharding,
    simhash_dedup,
    source_mixing,
    toxicity,
)
from dimhistory.llm.columns import materialize
from dimhistory.session import new_location

SHARDS = 16
VOCABULARY_FILE = "piece_bpe_32k.model"
# Weights of the sources in order of their name, repeated as often as needed.
SOURCE_WEIGHTS = (3, 1, 2)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int) -> Column:
    """Fold of a document, from a checksum of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def _graded(docs: DataFrame, held_out: Column, score: Column) -> DataFrame:
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; fold 1 of 3 is held out from the fit."""
    docs, held_out = _table(spark, folder, "documents"), _fold(3) == 1
    labels = _table(spark, folder, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    model = quality_classifier.fit(docs, labels)
    return _graded(docs, held_out, quality_classifier.quality(F.col("text"), model))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; fold 0 of 5 is held out from the fit."""
    docs, held_out = _table(spark, folder, "documents"), _fold(5) == 0
    return _graded(docs, held_out, toxicity.toxicity(F.col("text"), toxicity_model(spark, folder)))


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    labels = _table(spark, folder, "labels").where(_fold(5) != 0).select("doc_id", F.col("toxic").alias("label"))
    return toxicity.fit(_table(spark, folder, "documents"), labels)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one has, and how many lines it lost."""
    return line_dedup.drop_repeated_lines(_table(spark, folder, "documents"), removed="removed_lines").select("doc_id", "text", "removed_lines")


def repetition_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts, repeated shares and verdict of every document."""
    return quality_rules.apply_rules(_table(spark, folder, "documents").select("doc_id", "text")).drop("text")


def benchmark_quotations(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item quoted by a document, with its place and similarity."""
    found = decontamination.quotations(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.drop("text_hash")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and place of every document, with shards near equal in bytes."""
    placed = sharding.assign_shards(_table(spark, folder, "documents"), SHARDS, new_location(spark, "llm", "slot_map"))
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash_dedup.group_near_duplicates(_table(spark, folder, "documents"))
    return groups.select("doc_id", simhash_dedup.fingerprint_text(F.col("fp")).alias("fingerprint"), "component_id")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in every document."""
    return personal_data.find_personal_data(_table(spark, folder, "documents").select("doc_id", "text")).drop("text")


def vocabulary(path: str | None = None) -> segmentation.Vocabulary:
    """The vocabulary at ``path``; by default the standard file in the folder TOKENIZER_DIR."""
    return segmentation.Vocabulary.load(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


def sampled_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Two distinct sampled segmentations of every document."""
    docs = _table(spark, folder, "documents")
    return segmentation.encode_documents(docs, vocabulary())


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes from every document, sources weighing 3, 1 and 2 in turn."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", source_mixing.word_count(F.col("text")).alias("size"))
    docs = materialize(spark, docs, "document_sizes")  # the texts are read once
    sizes = source_mixing.source_sizes(docs)
    ordered = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: SOURCE_WEIGHTS[i % len(SOURCE_WEIGHTS)] for i, source in enumerate(ordered)}
    mix = source_mixing.mix_sources(docs, weights, share=1.5, most=2, sizes=sizes)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")


def conversation_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest repair and digest of the repaired turns of every conversation in ``conversations(conv_id)``."""
    ids = conversations.select(F.col("conv_id").alias("id")).distinct()
    found = conversation_repair.repair_conversations(turns)
    joined = ids.join(found, F.col("id").eqNullSafe(F.col("conv_id")), "left")
    lines = F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    digest = F.sha2(F.coalesce(F.array_join(lines, "\n"), F.lit("")), 256)
    return joined.select(F.col("id").alias("conv_id"), *counts, F.coalesce("audit", F.lit("")).alias("audit"), digest.alias("repaired_sha256"))


def document_runs(docs: DataFrame) -> DataFrame:
    """Number, longest and digest of the periodic runs of every document, and digest of its text without them."""
    runs = F.col("runs")
    ranked = F.transform(runs, lambda r: F.struct((-r["length"] / r["period"]).alias("rank"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length")))
    lines = F.transform(runs, lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size(runs) > 0, F.lit("\n")).otherwise(""))
    found = periodic_runs.find_runs(docs.select("doc_id", "text")).withColumn("best", F.array_min(ranked))
    return found.select(
        "doc_id",
        F.size(runs).cast("bigint").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
