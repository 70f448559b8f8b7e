"""From raw documents to training tokens, in stages.

``STAGES`` lists the stages in order; each takes the session, the documents its predecessor
kept, and the folder of tables, and returns a DataFrame.  ``run`` writes every stage's result
to the shared folder and reads it back, so a lost executor repeats one stage at most and a
stage never recomputes the ones before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.llm import decontamination, line_dedup, segmentation, simhash_dedup, toxicity
from dimhistory.llm.columns import materialize
from dimhistory.llm.queries import toxicity_model, vocabulary


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity grammar does not reject."""
    return docs.where(toxicity.toxicity(F.col("text"), toxicity_model(spark, sf_dir)) < 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that an earlier one has."""
    return line_dedup.drop_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash_dedup.drop_near_duplicates(docs, shingle=3, max_distance=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that quote no benchmark item."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sampled segmentations of each document, as piece ids."""
    return segmentation.encode_documents(docs, vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("line de-duplication", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
