"""From raw documents to packed training sequences.

Each stage takes the rows its predecessor kept and returns a DataFrame, which is written
to the session's shared folder and read again: a stage never recomputes earlier ones, and
a lost executor costs at most the stage that is running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexigraph.llm import mixing, near_duplicates, packing, quality, toxicity
from lexigraph.llm.tables import read, stored


def good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are too short or repeat themselves too much."""
    return quality.keep_good(docs)


def harmless(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop toxic documents, by a lexicon learned from the labelled ones."""
    return toxicity.keep_harmless(docs, read(spark, folder, "labels"))


def different(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.keep_one_of_each_class(docs)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Use each source's documents as often as the target weights ask for, in random order."""
    return mixing.mixed(docs).drop("shard")


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents in training sequences."""
    return packing.packed(docs)


STAGES = [
    ("quality rules", good),
    ("toxicity", harmless),
    ("near duplicates", different),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
