"""Removal of repeated passages from small invented documents."""

from __future__ import annotations

import random

import pytest

from skyledger.llm import lines

DOCS = "doc_id long, text string, n_removed string, words string"


def sentence(rng, n=9):
    return " ".join(f"w{rng.randrange(100_000)}" for _ in range(n)) + ". "


def cleaned(spark, texts, **settings):
    rows = spark.createDataFrame([(i, t, "x", "clash") for i, t in texts], DOCS).select("doc_id", "text", "words")
    return lines.remove_repeats(rows, **settings)


@pytest.fixture(scope="module")
def passages():
    """Three passages of over 50 words, each put into several documents, in the
    middle of a sentence, of a line or as lines of its own."""
    rng = random.Random(3)
    shared = ["".join(sentence(rng) for _ in range(n)) for n in (6, 8, 20)]
    texts = []
    for i in range(60):
        own = [sentence(rng, rng.choice([1, 3, 9, 20])) for _ in range(12)]
        if i % 3 == 0:
            own[5] = f"starts {i} in the middle of {shared[i // 3 % 3]}and goes {i} on. "
        if i % 3 == 1:
            own[7] = "\n" + shared[i // 3 % 3].strip() + "\n"
        texts.append((i, "".join(own)))
    return shared, texts


def test_only_the_first_holder_keeps_a_passage(spark, passages):
    shared, texts = passages
    before, after = dict(texts), {r.doc_id: r for r in cleaned(spark, texts).collect()}
    for number, passage in enumerate(shared):
        middle = passage.split(". ")[2]
        holders = [i for i, t in texts if middle in t]
        assert len(holders) > 5
        assert [i for i in holders if middle in after[i].text] == holders[:1]
    for i, text in texts:
        if i % 3 == 2 or after[i].n_removed == 0:
            assert after[i].text == before[i] and after[i].n_removed == 0
        else:
            # Only the passage goes: everything else stays, in order.
            rest = before[i]
            for part in after[i].text.split(". "):
                assert part in rest
                rest = rest[rest.index(part):]
            assert len(before[i]) - len(after[i].text) <= max(map(len, shared)) + len("\n")


def test_copies_repeats_and_short_runs(spark):
    rng = random.Random(4)
    base = "".join(sentence(rng) for _ in range(10))
    short = sentence(rng) + sentence(rng)
    looped = sentence(rng, 12)
    texts = [(5, base), (6, base), (7, short + "tail one"), (8, short + "tail two"), (9, looped * 40),
             (10, None), (11, ""), (12, " \n"), (13, "one line without an end " * 3), (None, base)]
    after = {r.doc_id: r.text for r in cleaned(spark, texts).collect()}
    assert after[None] == after[5] == base and after[6] == ""
    assert after[7] == short + "tail one" and after[8] == short + "tail two"
    assert after[9] == looped
    assert after[10] is None and after[11] == "" and after[12] == " \n" and after[13] == texts[8][1]


def test_repeated_rows_and_empty_tables(spark):
    rng = random.Random(6)
    base = "".join(sentence(rng) for _ in range(10))
    got = cleaned(spark, [(1, base), (1, base), (2, base)])
    assert got.columns == ["doc_id", "text", "words", "n_removed"]
    assert sorted((r.doc_id, r.text) for r in got.collect()) == [(1, base), (1, base), (2, "")]
    assert cleaned(spark, []).count() == 0


def test_a_passage_goes_though_its_sentences_are_quoted_singly_before(spark):
    rng = random.Random(7)
    quotes = [sentence(rng, 15) for _ in range(5)]
    texts = [(i, sentence(rng, 20) + q + sentence(rng, 20)) for i, q in enumerate(quotes)]
    texts += [(i, sentence(rng) + "".join(quotes) + sentence(rng)) for i in range(10, 14)]
    before, after = dict(texts), {r.doc_id: r.text for r in cleaned(spark, texts).collect()}
    assert all(after[i] == before[i] for i in [*range(5), 10])
    for i in range(11, 14):
        assert after[i] == before[i].replace("".join(quotes), "")


def test_passages_of_50_words_in_long_sentences(spark):
    """They start and end in the middle of sentences of 60 and more words."""
    rng = random.Random(8)
    texts, expected = [], {}
    for i in range(0, 200, 2):
        passage = sentence(rng, 50).replace(".", "")
        for doc in (i, i + 1):
            start, end = sentence(rng, rng.randrange(20, 60)).replace(".", ""), sentence(rng, rng.randrange(20, 60))
            texts.append((doc, start + passage + end))
            expected[doc] = start + end if doc > i else start + passage + end
    assert {r.doc_id: r.text for r in cleaned(spark, texts).collect()} == expected
