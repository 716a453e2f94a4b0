"""The operators applied to a folder of tables, each a function of
``(spark, base)``, with the settings used in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.config import read_table
from skyledger.llm import contamination, language, likelihood, lines, packing, quality, simhash, toxicity

#: The vocabulary that documents are packed with, in the folder TOKENIZER_DIR.
PACKING_VOCABULARY = "word_bpe_49k.json"
#: The vocabulary whose pieces documents are scored with, in the same folder.
SCORING_VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def simhash_groups(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups of all documents: 4-word shingles, at most 4 bits apart."""
    return simhash.near_duplicates(read_table(spark, base, "documents"), shingle_words=4, radius=4)


def language_predictions(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    return language.identify_languages(read_table(spark, base, "documents"))


def quality_rules(spark: SparkSession, base: str) -> DataFrame:
    """Quality verdicts on all documents; at most 5 % of a language's good
    documents are rejected by the learned cutoffs, with 95 % confidence."""
    return quality.quality_verdicts(read_table(spark, base, "documents"), read_table(spark, base, "labels"),
                                    max_false_rejection=0.05, error=0.05)


def repeated_passages_removed(spark: SparkSession, base: str) -> DataFrame:
    """All documents without the passages of 25 or more words that repeat earlier text."""
    return lines.remove_repeats(read_table(spark, base, "documents"), min_words=25, line_words=16, window=16)


def benchmark_passages(spark: SparkSession, base: str) -> DataFrame:
    """Every benchmark item found in a document, with up to a quarter of the words changed."""
    return contamination.find_benchmark_passages(read_table(spark, base, "documents"),
                                                 read_table(spark, base, "benchmark"),
                                                 overlap_words=13, min_equal=0.75)


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens."""
    return packing.pack_documents(read_table(spark, base, "documents"),
                                  os.path.join(os.environ["TOKENIZER_DIR"], PACKING_VOCABULARY), capacity=4096)


def toxic_documents(spark: SparkSession, base: str) -> DataFrame:
    """The toxicity of every document, learned from at most 20,000 labelled ones."""
    judged = toxicity.judge_documents(read_table(spark, base, "documents"), read_table(spark, base, "labels"),
                                      threshold=0.5)
    return judged.select("doc_id", "p_low_quality", "p_toxic", "is_toxic")


def document_likelihoods(spark: SparkSession, base: str) -> DataFrame:
    """The probability of every document's text, learned from six sevenths of them."""
    docs = read_table(spark, base, "documents").select(
        "doc_id", "text", F.coalesce(language.held_out(7, 2), F.lit(False)).alias("held_out"))
    return likelihood.score_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], SCORING_VOCABULARY), rounds=2)
