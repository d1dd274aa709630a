"""Pipeline that turns raw documents into a packing plan for training sequences.

Each stage is a function of `(spark, docs, sf_dir)`, where `sf_dir` is the directory of the corpus
tables. Filter stages return the retained rows with all their columns; the last stage returns chunks.
See the operators' docstrings for how nulls, empty texts and duplicate rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.llm.classifier.quality import drop_low_quality
from ledgerloom.llm.dedup.near_duplicates import drop_near_duplicates
from ledgerloom.llm.quality_rules import filter_by_quality_rules
from ledgerloom.llm.queries import (
    packing_plan,
    read_table,
    train_classifier,
    train_rules,
)
from ledgerloom.storage import ScratchDir, freeze


def classify(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the line-level quality classifier, including null and blank texts."""
    return drop_low_quality(docs, train_classifier(docs, sf_dir))


def apply_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or too dissimilar to those labelled good."""
    return filter_by_quality_rules(docs, train_rules(docs, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group (80% five-word shingle overlap)."""
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and pack its chunks into sequences of 2,048 tokens."""
    return packing_plan(docs)


STAGES = [
    ("quality_classifier", classify),
    ("quality_rules", apply_rules),
    ("near_dedup", deduplicate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing intermediate results in the shared scratch directory."""
    *filter_stages, (_, last_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with ScratchDir(spark) as scratch:
        for _, stage in filter_stages:
            docs = scratch.freeze(stage(spark, docs, sf_dir))
        return freeze(last_stage(spark, docs, sf_dir))
