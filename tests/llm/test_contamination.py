"""Benchmark passages in invented documents, with and without changed words."""

from __future__ import annotations

import itertools
import random

import pytest

from skyledger.llm import contamination

DOCS = "doc_id long, text string, hashes string, item_id string"
ITEMS = "item_id long, text string, at string"


def words(rng, n):
    return [f"w{rng.randrange(50_000)}" for _ in range(n)]


@pytest.mark.parametrize("seeds_per_block", [contamination.SEEDS_PER_BLOCK, 150])
def test_changed_words_are_tolerated(spark, seeds_per_block):
    rng = random.Random(8)
    items = {i: words(rng, rng.choice([9, 16, 40])) for i in range(20)}
    docs, expected = {}, set()
    for d in range(200):
        text = words(rng, rng.choice([5, 30, 300]))
        if d % 4 == 0:
            item = rng.randrange(20)
            passage = list(items[item])
            for at in range(rng.randrange(4), len(passage), 8) if d % 8 == 0 and len(passage) > 9 else []:
                passage[at] = "changed"
            at = rng.randrange(len(text))
            text[at:at] = passage
            expected.add((d, item))
        docs[d] = "; ".join(text).title() if d % 3 else " ".join(text)
    got = contamination.find_benchmark_passages(
        spark.createDataFrame([(d, t, "", "") for d, t in docs.items()], DOCS),
        spark.createDataFrame([(i, " ".join(t), "") for i, t in items.items()], ITEMS),
        seeds_per_block=seeds_per_block).collect()
    assert {(r.doc_id, r.item_id) for r in got} == expected and len(got) == len(expected)
    assert all(r.n_equal >= 0.75 * r.n_compared for r in got)


@pytest.mark.parametrize("n, changes", [(13, 3), (12, 3), (9, 2)])
def test_changes_at_any_places_are_tolerated(spark, n, changes):
    """Every choice of changed words in an overlap, inside a longer item or not."""
    rng = random.Random(9)
    item = words(rng, n if n < 13 else 40)
    docs = []
    for number, places in enumerate(itertools.combinations(range(n), changes)):
        start = number % (len(item) - n + 1)
        passage = ["changed" if i in places else w for i, w in enumerate(item[start:start + n])]
        docs.append((number, " ".join(words(rng, 20) + passage + words(rng, 20)), "", ""))
    got = contamination.find_benchmark_passages(
        spark.createDataFrame(docs, DOCS), spark.createDataFrame([(1, " ".join(item), "")], ITEMS)).collect()
    assert {r.doc_id for r in got} == {d[0] for d in docs}
    assert all(r.n_equal == n - changes and r.n_compared == n for r in got)


def test_every_fourth_word_changed(spark):
    rng = random.Random(10)
    item = words(rng, 60)
    docs = [(k, " ".join("changed" if i % 4 == k else w for i, w in enumerate(item)), "", "") for k in range(4)]
    got = contamination.find_benchmark_passages(
        spark.createDataFrame(docs, DOCS), spark.createDataFrame([(1, " ".join(item), "")], ITEMS)).collect()
    assert {r.doc_id for r in got} == {0, 1, 2, 3}


def test_short_items_are_found_with_a_quarter_changed(spark):
    items = [(1, "Who wrote it?", ""), (2, "a b c d e f g h", ""), (3, "alone", ""), (4, "?", "")]
    docs = [(1, "They asked: who wrote it", "", ""), (2, "who wrote that, a b c d e f g x", "", ""),
            (3, "x a b c d e f g h alone", "", ""), (4, "who", "", "")]
    got = contamination.find_benchmark_passages(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS))
    assert sorted(map(tuple, got.collect())) == [(1, 1, 2, 3, 3), (2, 2, 3, 7, 8), (3, 2, 1, 8, 8), (3, 3, 9, 1, 1)]


def test_nulls_repeats_and_empty_tables(spark):
    text = " ".join(f"word{i}" for i in range(30))
    docs = spark.createDataFrame([(1, text, "", ""), (1, text, "", ""), (2, None, "", ""), (3, "", "", ""),
                                  (None, text, "", "")], DOCS)
    items = spark.createDataFrame([(7, text, ""), (7, text, ""), (8, None, ""), (None, "too short", "")], ITEMS)
    got = contamination.find_benchmark_passages(docs, items).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(1, 7), (None, 7)} and len(got) == 2
    assert contamination.find_benchmark_passages(docs.limit(0), items).count() == 0
    assert contamination.find_benchmark_passages(docs, items.limit(0)).count() == 0


def test_items_of_any_length(spark):
    """Made-up items: a very long one, quoted anywhere, and short ones with a changed word."""
    rng = random.Random(11)
    words = [f"w{rng.randrange(10 ** 6)}" for _ in range(50_000)]
    short = [f"s{i}" for i in range(6)]
    items = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(short))], "item_id long, text string")
    texts = [(i, " ".join(["own", "text"] * 5 + words[at:at + 13] + ["own", "text"] * 5))
             for i, at in enumerate([0, 190, 199, 213, 30_007, 49_987])]
    texts += [(10, " ".join(["own", *short[:3], "changed", *short[4:]])), (11, " ".join(["own", *short[:2], "a", "b", *short[4:]]))]
    found = contamination.find_benchmark_passages(spark.createDataFrame(texts, "doc_id long, text string"), items).collect()
    assert {(r.doc_id, r.item_id, r.n_equal) for r in found} == {*[(i, 1, 13) for i in range(6)], (10, 2, 5)}


def test_a_large_benchmark_takes_one_pass_and_is_not_sent_whole(spark):
    """However many seeds the benchmark has, documents are read once and no task gets them all."""
    rng = random.Random(12)
    items = spark.createDataFrame([(i, " ".join(words(rng, 20)), "") for i in range(50)], ITEMS)
    docs = spark.createDataFrame([(1, " ".join(words(rng, 50)), "", "")], DOCS)
    plans = [contamination.find_benchmark_passages(docs, items, seeds_per_block=n)._jdf.queryExecution().optimizedPlan().toString()
             for n in (1000, 10)]
    assert plans[0].count("Join") == plans[1].count("Join") == 1
    assert not any("strategy=broadcast" in plan for plan in plans)
