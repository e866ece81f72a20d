"""From raw documents to packed training sequences, one operator a stage.

Each stage takes what the one before kept and is written to shared storage in between, so a lost
executor costs one stage at most and any stage can be inspected or run again by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm.exact_dedup import drop_copies
from tessera.llm.mixing import mix_sources
from tessera.llm.packing import pack
from tessera.llm.quality import keep_good
from tessera.llm.simhash import drop_near_copies
from tessera.session import materialise, run_folder
from tessera.sources.tables import read_table


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return keep_good(docs, read_table(spark, sf_dir, "labels"))


def dedup_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each distinct text."""
    return drop_copies(docs)


def dedup_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin documents until each source has its target share."""
    return mix_sources(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document its place in sequences of equal length."""
    return pack(docs)


STAGES = [
    ("quality classifier", classify_quality),
    ("exact dedup", dedup_exact),
    ("near dedup", dedup_near),
    ("source mix", mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order over the ``documents`` table under ``sf_dir``; returns the packing."""
    docs = read_table(spark, sf_dir, "documents")
    folder = run_folder(spark, "corpus_pipeline")
    for k, (name, stage) in enumerate(STAGES):
        docs = materialise(stage(spark, docs, sf_dir), f"{folder}/{k}_{name.replace(' ', '_')}")
    return docs
