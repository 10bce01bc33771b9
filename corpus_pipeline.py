"""The corpus pipeline: from raw documents to packed training sequences.

Each stage reads what the stage before it kept, written as Parquet, and passes on documents with
the same columns; the last returns the packed pieces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.llm import exact, mixing, near, packing, quality
from shelfcast.llm.common import read, saved


def quality_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    judged = quality.quality_rules(docs, quality.trusted_documents(spark, sf_dir))
    return judged.where("kept").select(docs.columns)


def exact_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact.drop_exact_copies(docs)


def near_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near.drop_near_copies(docs)


def mixing_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated so that smaller languages gain weight; none is dropped."""
    return mixing.mix(docs, mixing.languages(docs), lowest=1.0)


def packing_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of fixed length, by piece."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", quality_stage),
    ("exact copies", exact_stage),
    ("near duplicates", near_stage),
    ("mixing", mixing_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order over the documents in ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), "corpus-" + name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
