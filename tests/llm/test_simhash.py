"""SimHash groups against a comparison of every pair of small documents."""

from __future__ import annotations

import random

import pytest
import xxhash

from skyledger.llm import simhash
from skyledger.llm.components import connected_components

SCHEMA = "doc_id long, text string, fp string"


def plain_fingerprint(text, k):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").split()
    shingles = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(fps, radius):
    """Least reachable id of each id, by comparing all pairs until nothing changes."""
    group = {i: i for i in fps}
    changed = True
    while changed:
        changed = False
        for a in fps:
            for b in fps:
                if (fps[a] ^ fps[b]).bit_count() <= radius and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


def test_groups_match_all_pairs(spark):
    rng = random.Random(5)
    vocabulary = [f"W{i}" for i in range(300)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.choice([1, 3, 60, 400]))) for _ in range(25)]
    for base in texts[:12]:
        words = base.split()
        for _ in range(5):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append("  \n".join(words))
    texts += [None, "", " \t\n", texts[0], "Äé ß x"]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    got = simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA), 4, 4).collect()
    fps = {i: plain_fingerprint(t, 4) for i, t, _ in rows}
    expected = plain_groups(fps, 4)
    assert len(set(expected.values())) < len(rows) - 8
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in got} == \
        {(i, f"{fps[i]:016x}", expected[i]) for i in fps}


@pytest.mark.parametrize("radius", [0, 1, 3, 4])
def test_links_find_every_close_pair(spark, monkeypatch, radius):
    """Small memory limits force many codes and several rounds in each."""
    monkeypatch.setattr(simhash, "VARIANTS_AT_ONCE", 1 << 14)
    rng = random.Random(radius)
    fps = {}
    for i in range(60):
        fp = rng.getrandbits(64)
        for j in range(4):
            fps[i * 4 + j] = fp
            for bit in rng.sample(range(64), radius + j % 2):
                fp ^= 1 << bit
    signed = {i: f - (1 << 64) if f >> 63 else f for i, f in fps.items()}
    links = simhash.fingerprint_links(
        spark.createDataFrame([(f,) for f in set(signed.values())], "fp long"), radius)
    root = {r.node: r.root for r in connected_components(links).collect()}
    expected = plain_groups(fps, radius)
    same = {}
    for i, f in signed.items():
        same.setdefault(expected[i], set()).add(root.get(f, f))
    assert all(len(roots) == 1 for roots in same.values())
    assert len({r for roots in same.values() for r in roots}) == len(same)


def test_empty_and_repeated_rows(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(3, "a b c d e", None), (3, "a b c d e", None), (None, "a b c d e", None)]
    got = simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == 3 and {r.component_id for r in got} == {3}


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 90), (7, 7), (None, 3)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 90, 90: 90}


def test_an_odd_radius_links_holders_through_the_nearest(spark):
    """Of four holders of a variant, the first is too far from the others."""
    fps = spark.createDataFrame([(0b0011,), (0b1100,), (0b10100,), (0x7F << 40,)], "fp long")
    links = simhash.fingerprint_links(fps, 3)
    roots = {r.node: r.root for r in connected_components(links).collect()}
    assert roots == {0b1100: 0b1100, 0b10100: 0b1100}
