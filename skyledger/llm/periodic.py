"""Runs of words that repeat with a period, found where each word ends a square.

All substrings of a text are the nodes of its suffix automaton, whose links form a
tree.  Appending a word visits the path of all suffixes of the text so far and
gives it a new colour, the place of that word.  The path consists of segments of
equal old colour: the longest suffix of a segment last ended at that place.  If it
is no further back than the suffix is long, the two overlap or touch, which makes
a square, and the stretch that both cover repeats with that distance.  Link-cut
access keeps the segments, so a word costs a logarithmic number of steps.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

#: Words that must come again within a text before it is looked at more closely.
SEED_WORDS = 16


class Run(NamedTuple):
    start: int
    length: int
    period: int


def suffix_automaton(words: list) -> tuple[list[int], list[int], list[int]]:
    """Link and longest length of every state, and the state of every prefix.
    States count from 1, the empty text; 0 is no state."""
    following: list[dict] = [{}, {}]
    link, length, prefixes = [0, 0], [0, 0], []
    last = 1
    for word in words:
        state = len(link)
        following.append({})
        length.append(length[last] + 1)
        link.append(1)
        p = last
        while p and word not in following[p]:
            following[p][word] = state
            p = link[p]
        if p:
            q = following[p][word]
            if length[q] == length[p] + 1:
                link[state] = q
            else:
                clone = len(link)
                following.append(following[q].copy())
                length.append(length[p] + 1)
                link.append(link[q])
                link[q] = link[state] = clone
                while p and following[p].get(word) == q:
                    following[p][word] = clone
                    p = link[p]
        last = state
        prefixes.append(state)
    return link, length, prefixes


def _lift(x: int, up: list[int], down: tuple[list[int], list[int]], colour: list[int]) -> None:
    """Make ``x`` the top of the balanced tree that holds its segment."""
    left, right = down
    while (p := up[x]) and (left[p] == x or right[p] == x):
        g = up[p]
        inner = g and (left[g] == p or right[g] == p)
        # Two steps at once: the parent goes first if both lean the same way.
        for node in ((p if (left[g] == p) == (left[p] == x) else x), x) if inner else (x,):
            parent = up[node]
            above = up[parent]
            near, far = (left, right) if left[parent] == node else (right, left)
            moved = far[node]
            near[parent] = moved
            if moved:
                up[moved] = parent
            far[node] = parent
            up[parent], up[node] = node, above
            if above and left[above] == parent:
                left[above] = node
            elif above and right[above] == parent:
                right[above] = node
            else:
                colour[node] = colour[parent]  # the top of a segment holds its colour


def runs_of_region(words: list, min_length: int, min_exponent: int) -> dict[tuple[int, int], int]:
    """``{(start, period): end}`` of all runs among ``words``, none longer on either side."""
    up, length, prefixes = suffix_automaton(words)
    down = left, right = [0] * len(up), [0] * len(up)
    colour = [-1] * len(up)
    runs = {}
    for place, state in enumerate(prefixes):
        below, x = 0, state
        while x:
            _lift(x, up, down, colour)
            before = colour[x]
            if before >= 0:
                period, matched = place - before, length[x]
                if matched >= (min_exponent - 1) * period and matched + period >= min_length:
                    runs[place + 1 - matched - period, period] = place + 1
            if right[x]:
                colour[right[x]] = before
            right[x] = below
            below, x = x, up[x]
        colour[below] = place
    return runs


def repeating_regions(words: np.ndarray, seed: int, min_exponent: int) -> Iterator[tuple[int, int]]:
    """Stretches ``(start, end)`` that hold every run whole.  Of a run, the first
    and the last ``seed`` words, and those beside them, come again one period on or
    back, within a fraction of the stretch; together they cover the run."""
    n = len(words) - seed + 1
    if n < 2:
        return
    hashes, width = words.view(np.uint64), 1
    while width < seed:
        step = min(width, seed - width)
        hashes = (hashes[:-step] ^ (hashes[:-step] >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + hashes[step:]
        width += step
    order = np.argsort(hashes, kind="stable")
    same = hashes[order[1:]] == hashes[order[:-1]]
    if not same.any():
        return
    distance = np.full(n, n)
    apart = np.diff(order)[same]
    distance[order[1:][same]] = apart
    distance[order[:-1][same]] = np.minimum(distance[order[:-1][same]], apart)

    def stretches(places: np.ndarray) -> Iterator[np.ndarray]:
        return iter(np.split(places, np.flatnonzero(np.diff(places) > seed) + 1)) if len(places) else iter(())

    for stretch in stretches(np.flatnonzero(distance < n)):
        near = stretch[distance[stretch] * min_exponent <= stretch[-1] - stretch[0] + seed]
        for part in stretches(near):
            yield int(part[0]), int(part[-1]) + seed


def find_runs(words: list[bytes], min_length: int = 24, min_exponent: int = 3) -> list[Run]:
    """All runs by start, then period: longest stretches of at least ``min_length``
    words, and ``min_exponent`` periods, that repeat with that smallest period."""
    hashes = np.fromiter(map(hash, words), np.int64, len(words))
    # A run goes on for (1 - 1 / min_exponent) of its length after the first period.
    seed = max(1, min(SEED_WORDS, min_length - -(-min_length // min_exponent)))
    return sorted(Run(start + at, end - at, period)
                  for start, stop in repeating_regions(hashes, seed, min_exponent)
                  for (at, period), end in runs_of_region(words[start:stop], min_length, min_exponent).items())


def collapse(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """The words without those that any run holds after its first period."""
    kept = np.ones(len(words), bool)
    for run in runs:
        kept[run.start + run.period:run.start + run.length] = False
    return [words[i] for i in np.flatnonzero(kept)] if runs else words


def _strongest(runs: list[Run]) -> Run:
    return min(runs, key=lambda r: (-Fraction(r.length, r.period), r.start, r.period))


def periodic_runs(docs: DataFrame, min_length: int = 24, min_exponent: int = 3) -> DataFrame:
    """What repeats periodically in every text of ``docs (doc_id, text)``.

    Returns for every row ``doc_id``, ``n_runs``, the ``start``, ``length``,
    ``period`` and ``exponent_milli`` of the run with most periods (the first one on
    ties, nulls if there is none), ``runs_sha256`` over all runs, one line each, and
    the text with each run cut to one period: ``collapsed`` and its digest.  Words
    are separated by ASCII white space.  Null and empty texts have no words, repeated
    rows stay repeated, and an empty table gives an empty result.  Memory grows with
    the longest text's repeating part, by about 1 KB a word.
    """
    if min_length < 2 or min_exponent < 2:
        raise ValueError("a run needs at least two words and two periods")

    def rows(doc_id, text: str | None) -> tuple:
        words = (text or "").encode("utf-8", "replace").split()
        runs = find_runs(words, min_length, min_exponent)
        best = _strongest(runs) if runs else None
        collapsed = b" ".join(collapse(words, runs))
        return (doc_id, len(runs), *(best or (None,) * 3), best and 1000 * best.length // best.period,
                sha256("".join(f"{r.start},{r.length},{r.period}\n" for r in runs).encode()).hexdigest(),
                sha256(collapsed).hexdigest(), collapsed.decode())

    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [f.name for f in schema]
        for batch in batches:
            made = pd.DataFrame(map(rows, batch["doc_id"], batch["text"]), columns=names)
            yield made.astype({name: "Int64" for name in names[1:6]})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    layout = (f"doc_id {id_type}, n_runs long, start long, length long, period long, exponent_milli long, "
              "runs_sha256 string, collapsed_sha256 string, collapsed string")
    schema = docs.sparkSession.createDataFrame([], layout).schema
    return docs.select("doc_id", "text").mapInPandas(of_batches, schema)
