"""From raw documents to training sequences, in stages that each keep what the one before has kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from itemflow.llm.decontaminate import drop_contaminated
from itemflow.llm.jaccard import drop_near_duplicates
from itemflow.llm.packing import pack_documents
from itemflow.llm.pii import find_personal_data, mask_personal_data
from itemflow.llm.quality import fit_quality, judge_quality
from itemflow.llm.storage import packed, read_corpus, stored, unpacked
from itemflow.llm.tokenize import read_tokenizer


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    trees = fit_quality(docs, read_corpus(spark, sf_dir, "labels"))
    return unpacked(judge_quality(packed(docs, "doc_id", "text"), trees).where("kept"), docs.columns)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs).select(*docs.columns)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return unpacked(drop_contaminated(packed(docs, "doc_id", "text"), read_corpus(spark, sf_dir, "benchmark")), docs.columns)


def mask_personal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by marks."""
    return unpacked(mask_personal_data(find_personal_data(packed(docs, "doc_id", "text"))), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deal the documents out to training sequences."""
    return pack_documents(docs, read_tokenizer())


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", keep_distinct),
    ("benchmark decontamination", keep_uncontaminated),
    ("personal data", mask_personal),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each stage's result is stored before the next one starts."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline/{name.replace(' ', '_')}")
    return docs
