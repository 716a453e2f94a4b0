"""Quality measures, exact bounds and cutoffs."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from skyledger.llm import quality

DOCS = "doc_id long, text string, lang string, kept string"
LABELS = "doc_id long, quality int, text string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    repeated = {i + k for i, w in enumerate(windows) if w in often for k in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))


def test_measures_match_plain_counts(spark):
    rng = random.Random(1)
    texts = [None, "", " \n\t ", "a", "a b c d e", "a b c d e a b c d e", "x " * 300, "é ß *** \U0001F600|",
             "one two\n\none two\n \n \nthree", " lead\r\ntrail \x0b\x0c x\x1cy"]
    texts += ["".join(rng.choice(["a", "b", "C", "#", " ", " ", "\n", "\t"]) for _ in range(rng.randrange(400)))
              for _ in range(150)]
    texts.append(" ".join(str(rng.randrange(40)) for _ in range(30_000)))
    got = quality.quality_verdicts(
        spark.createDataFrame([(i, t, None, "") for i, t in enumerate(texts)], DOCS),
        spark.createDataFrame([], LABELS)).collect()
    assert len(got) == len(texts)
    for row in got:
        counts = plain_counts(texts[row.doc_id])
        assert tuple(row)[1:6] == counts, texts[row.doc_id]
        assert row.base_failed == (counts[0] < 10 or 100 * counts[4] > 20 * counts[0])
        assert row.kept != row.base_failed  # no labels: no cutoff applies


def test_allowed_rejections_are_exact(spark):
    cases = [(n, share, error) for n in (0, 1, 58, 59, 300, 5000, 100_000) for share in (0.01, 0.05) for error in (0.05, 1e-4)]

    def plain(n, share, error):
        total, k = 0.0, -1
        while k < n:
            total += math.exp(math.lgamma(n + 1) - math.lgamma(k + 2) - math.lgamma(n - k)
                              + (k + 1) * math.log(share) + (n - k - 1) * math.log(1 - share))
            if total > error:
                break
            k += 1
        return k

    for share in (0.01, 0.05):
        mine = [c for c in cases if c[1] == share]
        rows = spark.createDataFrame(mine, "n long, share double, error double").select(
            "n", "error", quality.allowed_rejections(F.col("n"), share, F.col("error")).alias("k")).collect()
        assert {(r.n, r.error): r.k for r in rows} == {(n, e): plain(n, s, e) for n, s, e in mine}


def test_cutoffs_reject_junk_and_keep_good_documents(spark):
    """Invented texts: some good ones hold a few symbols, junk is full of them."""
    rng = random.Random(2)
    docs, labels = [], []
    for i in range(6060):
        junk = i % 10 == 0
        words = [f"w{rng.randrange(10_000)}" + ("%%%" if junk or rng.random() < 0.02 else "") for _ in range(20)]
        docs.append((i, " ".join(words), "aa" if i < 5800 else "bb" if i < 6000 else "cc", ""))
        labels.append((i, None if i % 3 == 0 else 0 if junk else 1, ""))
    got = quality.quality_verdicts(
        spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, LABELS)).collect()
    kept = {r.doc_id: r.kept for r in got}
    good = [kept[i] for i in range(5800) if i % 10]
    assert sum(good) > 0.95 * len(good)
    assert not any(kept[i] for i in range(0, 5800, 10))
    assert not any(kept[i] for i in range(5800, 6000, 10)), "120 good labels are enough for a cutoff"
    assert sum(kept[i] for i in range(5800, 6000) if i % 10) > 0.95 * 180
    assert all(kept[i] for i in range(6000, 6060)), "too few labels to bound the error: no cutoff"
    assert all(r.has_cutoff == (r.doc_id < 6000) for r in got)


def test_empty_tables(spark):
    assert quality.quality_verdicts(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)).count() == 0
