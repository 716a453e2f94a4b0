"""Token ids, bin plans and packed sequences."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict
from functools import lru_cache
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skyledger.llm import packing
from skyledger.llm.tokens import word_tokenizer


@lru_cache
def exact_tokenizer(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@settings(max_examples=400, deadline=None)
@given(text=st.text(max_size=60) | st.text("aàÀÉß 'sŚ\n\t.,!12½²İЖ|<>_endoftxt…“", max_size=80))
def test_ids_are_those_of_the_vocabulary(text):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert word_tokenizer(path).encode(text).tolist() == exact_tokenizer(path).encode(text, add_special_tokens=False).ids


@given(st.lists(st.integers(1, 30), max_size=9), st.integers(0, 60))
def test_fullest_matches_all_subsets(lengths, room):
    chosen = packing.fullest(Counter(lengths), room)
    assert all(n <= Counter(lengths)[length] for length, n in chosen.items())
    best = max(sum(c) for k in range(len(lengths) + 1) for c in combinations(lengths, k) if sum(c) <= room)
    assert sum(length * n for length, n in chosen.items()) == best


@given(st.dictionaries(st.integers(1, 50), st.integers(1, 400), max_size=30))
def test_plans_use_every_piece_once(lengths):
    used, bins = Counter(), 0
    for pattern, times in packing.plan_bins(lengths, 50):
        assert 0 < sum(length * n for length, n in pattern.items()) <= 50
        used.update({length: n * times for length, n in pattern.items()})
        bins += times
    assert used == Counter(lengths)
    assert bins <= 2 * sum(length * n for length, n in lengths.items()) / 50 + 1


def first_fit(lengths, capacity):
    """Bins needed when each piece, longest first, goes to the first bin with room."""
    room = []
    for length in sorted(lengths, reverse=True):
        bin_ = next((i for i, free in enumerate(room) if free >= length), None)
        if bin_ is None:
            room.append(capacity - length)
        else:
            room[bin_] -= length
    return len(room)


def test_documents_fill_sequences(spark, vocabulary, monkeypatch):
    monkeypatch.setattr(packing, "NUMBERED_AT_ONCE", 40)
    rng = random.Random(1)
    texts = {i: " ".join(rng.choice(["the", "dog", "Éan", "x!"]) for _ in range(rng.choice([3, 3, 20, 90, 700])))
             for i in range(300)} | {300: None, 301: "", 302: "same", 303: "same"}
    rows = [*texts.items(), (303, "same"), (None, "no id")]
    got = packing.pack_documents(spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, piece int"),
                                 vocabulary, 256).collect()
    exact = exact_tokenizer(vocabulary)
    expected = Counter()
    for doc_id, text in rows:
        ids = [*exact.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), 256)):
            part = np.array(ids[start:start + 256], "<u4")
            expected[doc_id, piece, start, len(part), zlib.crc32(part.tobytes())] += 1
    assert Counter(tuple(r)[:5] for r in got) == expected
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for placed in sequences.values():
        at = 0
        for offset, length in sorted(placed):
            assert offset == at
            at += length
        assert at <= 256
    assert len(sequences) <= first_fit([r.length for r in got], 256)


def test_empty_table(spark, vocabulary):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), vocabulary).count() == 0
