"""Periodic runs in small made-up texts, against a search over all periods."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from skyledger.llm import periodic


def plain_runs(words, min_length, min_exponent):
    found = {}
    for q in range(1, len(words) // min_exponent + 1):
        start = 0
        for i in range(q, len(words) + 1):
            if i == len(words) or words[i] != words[i - q]:
                length = i - start
                if length >= max(min_length, min_exponent * q):
                    found.setdefault((start, length), q)  # the smallest period comes first
                start = i - q + 1
    return sorted((start, length, q) for (start, length), q in found.items())


@pytest.mark.parametrize("min_length, min_exponent", [(24, 3), (6, 2), (10, 3), (2, 2)])
def test_runs_equal_those_of_a_plain_search(min_length, min_exponent):
    rng = random.Random(min_length)
    for _ in range(300):
        words = []
        while len(words) < rng.choice([0, 20, 100, 300]):
            period = [b"%d" % rng.randrange(rng.choice([1, 2, 3, 50])) for _ in range(rng.randrange(1, 20))]
            words += (period * rng.choice([1, 1, 2, 3, 4, 9]))[:rng.randrange(1, 120)]
        assert periodic.find_runs(words, min_length, min_exponent) == plain_runs(words, min_length, min_exponent)


def test_a_long_run_takes_little_time():
    words = [b"a"] * 20_000 + [b"b", b"c"] * 10_000
    assert periodic.find_runs(words) == [(0, 20_000, 1), (20_000, 20_000, 2)]


def test_rows_of_odd_texts(spark):
    looped = "x y\tz\n" * 20
    texts = [(1, looped + "end"), (1, looped + "end"), (2, None), (3, ""), (4, " \n"), (5, "no run here"), (None, "é " * 30)]
    got = periodic.periodic_runs(spark.createDataFrame([(i, t, 0) for i, t in texts], "doc_id long, text string, start int"))
    rows = got.collect()
    assert len(rows) == 7
    first = [r for r in rows if r.doc_id == 1]
    assert first[0] == first[1] and first[0].collapsed == "x y z end"
    assert tuple(first[0])[1:6] == (1, 0, 60, 3, 20_000)
    assert first[0].runs_sha256 == sha256(b"0,60,3\n").hexdigest()
    by_id = {r.doc_id: r for r in rows}
    empty = sha256(b"").hexdigest()
    assert all(by_id[i].collapsed_sha256 == empty and by_id[i].n_runs == 0 and by_id[i].start is None for i in (2, 3, 4))
    assert by_id[5].collapsed == "no run here" and by_id[None].collapsed == "é"
    assert periodic.periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
