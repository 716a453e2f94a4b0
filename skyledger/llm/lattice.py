"""Sums over all ways to build a word from the pieces of a vocabulary.

``forward`` and ``expected_pieces`` work on one word.  ``PieceTable`` does the
same for many words at once: words of one length go through the recursion side
by side, and pieces are found by a rolling hash of the words' bytes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

BASE = 0x9E3779B97F4A7C15
WRAP = (1 << 64) - 1
TABLE_BITS = 21
#: Longer words are rare and go through the recursion one by one.
LONGEST_TOGETHER = 40


def forward(word: bytes, scores: dict[bytes, float], longest: int) -> list[float]:
    """``sums[j]``: log probability of all ways to build the first j bytes."""
    sums = [0.0]
    for end in range(1, len(word) + 1):
        ways = [sums[start] + score for start in range(max(0, end - longest), end)
                if (score := scores.get(word[start:end])) is not None]
        most = max(ways, default=-math.inf)
        sums.append(most + math.log(sum([math.exp(way - most) for way in ways])) if most > -math.inf else most)
    return sums


def expected_pieces(word: bytes, scores: dict[bytes, float], longest: int) -> Iterator[tuple[bytes, float]]:
    """How often each piece is used, on average over all ways to build ``word``."""
    before = forward(word, scores, longest)
    after = [-math.inf] * len(word) + [0.0]
    for start in range(len(word) - 1, -1, -1):
        ways = [(word[start:end], score + after[end]) for end in range(start + 1, min(len(word), start + longest) + 1)
                if (score := scores.get(word[start:end])) is not None]
        most = max((way for _, way in ways), default=-math.inf)
        if most > -math.inf:
            after[start] = most + math.log(sum([math.exp(way - most) for _, way in ways]))
            for piece, way in ways:
                yield piece, math.exp(before[start] + way - before[-1])


def _hash(piece: bytes) -> int:
    value = 0
    for byte in piece:
        value = (value * BASE + byte + 1) & WRAP
    return value


class PieceTable:
    """Pieces with log scores, found by hash; a slot holds at most two pieces."""

    def __init__(self, scores: dict[bytes, float]):
        self.scores, self.pieces = scores, list(scores)
        self.place = {piece: i for i, piece in enumerate(self.pieces)}
        self.longest = max(map(len, self.pieces), default=1)
        # Entry 0 stands for no piece.
        self.score = np.array([-np.inf, *scores.values()])
        self.keys = np.array([0, *map(_hash, self.pieces)], np.uint64)
        draw = np.random.default_rng(0)
        while True:
            self.turn = np.uint64(int(draw.integers(1 << 62)) * 2 + 1)
            slots = self._slots(self.keys[1:])
            order = np.argsort(slots, kind="stable")
            ordered = slots[order]
            if not np.any(ordered[2:] == ordered[:-2]):
                break
        again = np.r_[False, ordered[1:] == ordered[:-1]]
        self.first, self.second = (np.zeros(1 << TABLE_BITS, np.int32) for _ in range(2))
        self.first[ordered[~again]] = order[~again] + 1
        self.second[ordered[again]] = order[again] + 1

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes * self.turn >> np.uint64(64 - TABLE_BITS)).astype(np.int64)

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where a hash is that of a piece, and which."""
        slots = self._slots(hashes)
        entry = self.first[slots]
        other = self.second[slots]
        shared = np.flatnonzero(other)
        entry[shared] = np.where(self.keys[other[shared]] == hashes[shared], other[shared], entry[shared])
        at = np.flatnonzero((self.keys[entry] == hashes) & (entry > 0))
        return at, entry[at]

    def _edges(self, words: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """``(start, end, at, entry)`` for words (one per column) of one length."""
        length = len(words)
        hashes = [np.zeros(words.shape[1], np.uint64)]
        for byte in words:
            hashes.append(hashes[-1] * np.uint64(BASE) + byte.astype(np.uint64) + np.uint64(1))
        for start in range(length):
            for end in range(start + 1, min(length, start + self.longest) + 1):
                at, entry = self._find(hashes[end] - hashes[start] * np.uint64(pow(BASE, end - start, 1 << 64)))
                if len(at):
                    yield start, end, at, entry

    def log_chances(self, words: list[bytes], times: np.ndarray | None = None,
                    used: np.ndarray | None = None) -> np.ndarray:
        """Log probability of each word.  With ``times`` each piece's expected use,
        a word counting so often, is added to ``used`` (by place in ``pieces``)."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        result = np.zeros(len(words))
        for length in np.unique(lengths):
            members = np.flatnonzero(lengths == length)
            if length > LONGEST_TOGETHER:
                for i in members:
                    result[i] = forward(words[i], self.scores, self.longest)[-1]
                    if times is not None:
                        for piece, share in expected_pieces(words[i], self.scores, self.longest):
                            used[self.place[piece]] += times[i] * share
                continue
            bytes_ = np.frombuffer(b"".join([words[i] for i in members]), np.uint8).reshape(-1, length).T
            edges = list(self._edges(bytes_))
            before = np.full((length + 1, len(members)), -np.inf)
            before[0] = 0
            for start, end, at, entry in edges:
                before[end, at] = np.logaddexp(before[end, at], before[start, at] + self.score[entry])
            result[members] = before[-1]
            if times is None:
                continue
            after = np.full((length + 1, len(members)), -np.inf)
            after[-1] = 0
            for start, end, at, entry in reversed(edges):
                way = self.score[entry] + after[end, at]
                after[start, at] = np.logaddexp(after[start, at], way)
                share = np.exp(before[start, at] + way - before[-1, at]) * times[members[at]]
                np.add.at(used, entry - 1, share)
        return result
