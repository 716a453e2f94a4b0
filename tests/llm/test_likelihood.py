"""Subword likelihoods against a listing of all ways to cut a word."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import pytest

from skyledger.llm import lattice, likelihood


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def ways(word, scores):
    """Every way to cut ``word`` into pieces."""
    if not word:
        yield []
    for end in range(1, len(word) + 1):
        if word[:end] in scores:
            yield from ([word[:end], *rest] for rest in ways(word[end:], scores))


def test_recursion_adds_up_all_ways():
    pieces = [b"a", b"b", b"c", b"ab", b"bc", b"abc", b"aa", b"ca"]
    scores = {p: math.log((i + 1) / 40) for i, p in enumerate(pieces)}
    for word in (b"a", b"abcab", b"aaaaabc", b"cabcabcaab"):
        chances = [(way, math.exp(sum(scores[p] for p in way))) for way in ways(word, scores)]
        total = sum(p for _, p in chances)
        assert math.isclose(math.exp(lattice.forward(word, scores, 3)[-1]), total, rel_tol=1e-9)
        expected, got = Counter(), Counter()
        for way, chance in chances:
            for piece in way:
                expected[piece] += chance / total
        for piece, times in lattice.expected_pieces(word, scores, 3):
            got[piece] += times
        assert all(math.isclose(expected[p], got[p], abs_tol=1e-9) for p in pieces)
    assert lattice.forward(b"axa", scores, 3)[-1] == -math.inf


def test_words_side_by_side_match_single_words():
    rng = random.Random(9)
    pieces = {bytes(rng.choices(b"abcd", k=rng.randrange(1, 6))): 0.0 for _ in range(200)} | {b"a": 0, b"b": 0, b"c": 0}
    scores = {p: math.log(rng.random() / 100) for p in pieces}
    table = lattice.PieceTable(scores)
    words = [bytes(rng.choices(b"abcx" if i % 9 == 0 else b"abc", k=rng.choice([1, 7, 12, 60]))) for i in range(300)]
    times, used = np.arange(300.0), np.zeros(len(scores))
    possible = [i for i, w in enumerate(words) if b"x" not in w]
    got = table.log_chances([words[i] for i in possible], times[possible], used)
    assert np.allclose(got, [lattice.forward(words[i], scores, 5)[-1] for i in possible])
    expected = Counter()
    for i in possible:
        for piece, share in lattice.expected_pieces(words[i], scores, 5):
            expected[piece] += times[i] * share
    assert np.allclose(used, [expected[p] for p in scores])
    assert np.isneginf(table.log_chances([b"axa"]))


@pytest.mark.parametrize("frequent_share", [1e-9, 0.01, 2.0])
def test_documents_match_plain_sums(spark, vocabulary, frequent_share):
    rng = random.Random(3)
    texts = [" ".join(rng.choice(["The", "the", "dog", "été", "Haus", "x\U0001F600y", f"w{rng.randrange(99)}"])
                      for _ in range(rng.randrange(60))) for _ in range(80)] + [None, "", " \n", "z" * 3000, "same", "same"]
    rows = [(i if i else None, t, i % 5 == 1, 0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean, score int")
    got = {r.doc_id: r for r in likelihood.score_documents(docs, vocabulary, 1, frequent_share).collect()}
    assert len(got) == len(rows)
    tokens = {i: [*likelihood.split_words(t), None] for i, t, _, _ in rows}
    seen = Counter(token for i, _, held_out, _ in rows if not held_out for token in tokens[i])
    total = sum(seen.values())
    for i, _, held_out, _ in rows:
        row = got[i]
        assert (row.held_out, row.n_tokens, row.train_tokens) == (held_out, len(tokens[i]), total)
        assert row.n_known == sum(seen[t] > 0 for t in tokens[i])
        base = sum(math.log10((seen[t] + 1) / (total + len(seen) + 1)) for t in tokens[i])
        assert math.isclose(row.base_score, base, rel_tol=1e-9)
        assert -math.inf < row.score < 0
    # A text's score is the sum over its words and its end.
    assert math.isclose(got[81].score, got[82].score) and got[84].score == got[85].score < got[81].score


def test_empty_table(spark, vocabulary):
    docs = spark.createDataFrame([], "doc_id long, text string, held_out boolean")
    assert likelihood.score_documents(docs, vocabulary, 1).count() == 0
