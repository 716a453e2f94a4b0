"""The toxicity chain on invented texts with known insults."""

from __future__ import annotations

import random

from skyledger.llm import toxicity

DOCS = "doc_id long, text string, p_toxic string, quality string"
LABELS = "doc_id long, quality int, toxic int, text string"


def invented(n, seed):
    rng = random.Random(seed)
    for i in range(n):
        words = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([10, 60, 300]))]
        toxic, poor = rng.random() < 0.2, rng.random() < 0.2
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(["insultone,", "INSULTTWO", "insultthree."])
        if poor:
            words[rng.randrange(len(words))] = "click"
        yield i, " ".join(words), int(not poor), int(toxic)


def test_held_out_documents_are_judged_right(spark):
    rows = list(invented(1200, 1))
    docs = spark.createDataFrame([(i, t, "clash", "") for i, t, _, _ in rows] + [(-1, None, "", ""), (-2, "", "", "")], DOCS)
    labels = spark.createDataFrame([(i, q, x if i % 7 else None, "") for i, _, q, x in rows if i < 800], LABELS)
    got = toxicity.judge_documents(docs, labels)
    assert got.columns == ["doc_id", "text", "quality", "p_low_quality", "p_toxic", "is_toxic"]
    judged = {r.doc_id: r for r in got.collect()}
    assert len(judged) == 1202 and not judged[-1].is_toxic and not judged[-2].is_toxic
    right = [judged[i].is_toxic == bool(x) for i, _, _, x in rows[800:]]
    assert sum(right) >= 0.97 * len(right)
    poor = [(judged[i].p_low_quality > 0.5) == (not q) for i, _, q, _ in rows[800:]]
    assert sum(poor) >= 0.97 * len(poor)


def test_few_or_no_labels(spark):
    docs = spark.createDataFrame([(1, "a b", "", ""), (2, "c", "", ""), (2, "c", "", "")], DOCS)
    nothing = toxicity.judge_documents(docs, spark.createDataFrame([], LABELS)).collect()
    assert [r.is_toxic for r in nothing] == [False] * 3
    alike = toxicity.judge_documents(docs, spark.createDataFrame([(1, 1, 1, ""), (2, 1, 1, "")], LABELS)).collect()
    assert {(round(r.p_low_quality, 6), round(r.p_toxic, 6)) for r in alike} == {(0.0, 1.0)}
    assert toxicity.judge_documents(docs.limit(0), spark.createDataFrame([(1, 1, 0, "")], LABELS)).count() == 0
