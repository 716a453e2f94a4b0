"""From raw documents to packed training sequences, stage by stage.

Every stage takes the documents that the one before it kept and works on all of
them.  The stages' results are written and read again, so a lost executor never
costs more than the stage at hand.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.config import read_table
from skyledger.llm import contamination, lines, packing, simhash, toxicity
from skyledger.llm.queries import PACKING_VOCABULARY
from skyledger.llm.storage import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that are not judged toxic."""
    return toxicity.judge_documents(docs, read_table(spark, sf_dir, "labels")).where("not is_toxic").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages that repeat earlier text."""
    shorter = lines.remove_repeats(docs).select(docs.columns)
    return shorter.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the least id, of each group of near-duplicates."""
    surplus = simhash.near_duplicates(docs, shingle_words=4, radius=4).where("doc_id <> component_id")
    return docs.join(surplus.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that hold no passage of a benchmark."""
    found = contamination.find_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every remaining document in sequences of 4,096 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], PACKING_VOCABULARY), capacity=4096)


STAGES = [
    ("toxicity", drop_toxic),
    ("repeated passages", drop_repeated_passages),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
