"""SimHash fingerprints of small made-up texts, against a plain recomputation."""

from __future__ import annotations

import random

import xxhash

from skyledger.llm import fingerprints


def plain_fingerprint(text):
    words = (text or "").split()
    votes = [0] * 64
    for i, word in enumerate(words):
        h = xxhash.xxh64_intdigest(word, 42)
        if i + 1 < len(words):
            h = xxhash.xxh64_intdigest(words[i + 1], h)
        for bit in range(64):
            votes[bit] += len(word) if h >> bit & 1 else -len(word)
    value = sum(1 << bit for bit in range(64) if votes[bit] > 0)
    return value - (1 << 64) if value >> 63 else value


def test_fingerprints_are_weighted_votes(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choice(["a", "the", "été", "longer", "😀"]) + str(rng.randrange(50)) for _ in range(n))
             for n in (1, 2, 30, 3000)] + [None, "", " \n", "\ttwo  words\n", "same", "same"]
    rows = spark.createDataFrame([(i, t, 7, "x") for i, t in enumerate(texts)], "_row long, text string, fingerprint int, `a.b` string")
    got = fingerprints.text_fingerprints(rows)
    assert got.columns == ["_row", "a.b", "fingerprint"]
    assert {r["_row"]: r["fingerprint"] for r in got.collect()} == {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert fingerprints.text_fingerprints(rows.limit(0)).count() == 0


def test_other_columns_are_kept_without_sorting_the_terms(spark):
    rows = spark.createDataFrame([(1, "a b", {"k": 1}, None), (1, "a b", {"k": 2}, "x")],
                                 "id long, text string, tags map<string,int>, digest string")
    got = fingerprints.text_fingerprints(rows).drop("fingerprint").collect()
    assert sorted(map(tuple, got), key=str) == [(1, {"k": 1}, None), (1, {"k": 2}, "x")]
    plan = fingerprints.text_fingerprints(rows.drop("tags"))._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "Sort" not in plan


def test_search_finds_all_within_the_radius(spark):
    rng = random.Random(2)
    values = [rng.getrandbits(64) for _ in range(40)]
    for _ in range(400):
        value = rng.choice(values)
        for bit in rng.sample(range(64), rng.randrange(6)):
            value ^= 1 << bit
        values.append(value)
    signed = [v - (1 << 64) if v >> 63 else v for v in values] + [None, 0, 0]
    rows = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    known = [v for v in signed if v is not None]
    for radius, blocks in ((0, 1), (3, 2), (4, 1)):
        near = fingerprints.near_fingerprints(rows.limit(60), rows, radius, blocks)
        expected = {(a, b) for a in set(signed[:60]) for b in set(known) if ((a ^ b) & (1 << 64) - 1).bit_count() <= radius}
        assert {tuple(r) for r in near.collect()} == expected and near.count() == len(expected)
    counts = {r.fingerprint: r.n_near for r in fingerprints.count_near(rows, rows).collect()}
    assert counts == {a: sum(((a ^ b) & (1 << 64) - 1).bit_count() <= 3 for b in known) for a in known}
