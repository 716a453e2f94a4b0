"""Language identification: held-out accuracy, odd texts and plain n-gram counts."""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from skyledger.config import read_table
from skyledger.llm import language

DOCS = "doc_id long, text string, lang string, score string, lang_pred string"


def plain_ngrams(text):
    words = "".join(c if c.isalpha() else " " for c in text.lower()).split()
    spaced = " " + " ".join(words) + " " if words else " "
    return Counter(spaced[i:i + 3] for i in range(len(spaced) - 2))


def unpacked(n):
    return "".join(chr(int(n) >> shift & 0x1FFFFF) for shift in (42, 21, 0))


def test_held_out_documents_are_recognised(spark, sf01):
    docs = read_table(spark, sf01, "documents")
    judged = language.identify_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert len(judged) == docs.count()
    tested = [r for r in judged if r.held_out and r.lang is not None and r.lang_pred != "und"]
    assert len(tested) > 200 and sum(r.lang == r.lang_pred for r in tested) >= 0.98 * len(tested)
    assert all(0 <= r.score <= 1 for r in judged)


def test_ngrams_are_those_of_a_plain_count(spark, monkeypatch):
    texts = ["Die Straße, the été!", "a", "", "12 34", "x" * 50 + " ÀÉ " * 40, "  spaced   out  "]
    for size in (7, 1 << 20):  # also with texts that are read in several blocks
        monkeypatch.setattr(language, "CHARS_AT_ONCE", size)
        for text in texts:
            found = np.concatenate(list(language.ngrams(text)) or [np.zeros(0, np.int64)])
            assert Counter(map(unpacked, found)) == plain_ngrams(text), (size, text)
    counts = language.count_ngrams(spark.createDataFrame([(t, "l") for t in texts], "text string, lang string"))
    assert {unpacked(r.ngram): r.n for r in counts.collect()} == sum(map(plain_ngrams, texts), Counter())


def test_filters_hold_all_ngrams_of_their_language():
    rng = np.random.default_rng(1)
    packed = rng.integers(0, 1 << 62, 3000)
    owners = rng.integers(0, 70, 3000)
    filters = language.LanguageFilters.build([f"l{i:02}" for i in range(70)], owners, packed)
    masks = np.bitwise_and.reduce([filters.table[s] for s in language._slots(packed, len(filters.table))])
    assert all(int(masks[i, o // 64]) >> int(o % 64) & 1 for i, o in enumerate(owners))


def test_odd_texts_and_tables(spark):
    rows = [(i, "the cat and the dog went out", "en", "clash", "clash") for i in range(40)]
    rows += [(i, "der Hund und die Katze sind da", "de", "clash", "clash") for i in range(40, 80)]
    rows += [(100, None, "en", "", ""), (101, "", "en", "", ""), (102, "12 – 34", "de", "", ""), (103, "the dog", None, "", ""),
             (103, "the dog", None, "", ""), (None, "der Hund", None, "", "")]
    judged = language.identify_languages(spark.createDataFrame(rows, DOCS)).collect()
    assert len(judged) == len(rows)
    by_id = {r.doc_id: r.lang_pred for r in judged}
    assert [by_id[i] for i in (0, 79, 100, 101, 102, 103, None)] == ["en", "de", "und", "und", "und", "en", "de"]
    assert language.identify_languages(spark.createDataFrame([], DOCS)).count() == 0
    unlabelled = spark.createDataFrame(rows, DOCS).withColumn("lang", F.lit(None).cast("string"))
    assert {r.lang_pred for r in language.identify_languages(unlabelled).collect()} == {"und"}
