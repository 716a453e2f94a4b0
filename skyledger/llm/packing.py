"""Packing of tokenized documents into as few full sequences as possible.

The bins are filled one by one: with the longest piece left, and then with the
combination of other pieces that leaves the least slack, found by a subset-sum
search over the lengths still available.  How a bin can be filled depends on
lengths alone, and there are no more lengths than a sequence has tokens.  So
the plan is made from a count of pieces per length, whatever the number of
documents, and each pattern of lengths is used as often as the counts allow.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.storage import stored
from skyledger.llm.tokens import word_tokenizer

END_ID = 1
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
#: Pieces of one length that are numbered in one task.
NUMBERED_AT_ONCE = 100_000


def fullest(counts: dict[int, int], room: int) -> Counter[int]:
    """The lengths, each used at most ``counts[length]`` times, whose sum comes
    nearest to ``room`` without passing it.

    Bit ``s`` of ``sums`` says that the sum ``s`` can be reached.  Counts are
    split into powers of two, so each length takes few steps; the search stops
    as soon as the room can be filled exactly.
    """
    sums, steps = 1, []
    whole = (1 << room + 1) - 1
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left, times = min(counts[length], room // length), 1
        while left and not sums >> room & 1:
            times = min(times, left)
            steps.append((length, times, sums))
            sums |= sums << length * times & whole
            left, times = left - times, 2 * times
        if sums >> room & 1:
            break
    total, chosen = sums.bit_length() - 1, Counter()
    for length, times, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] += times
            total -= length * times
    return chosen


def plan_bins(lengths: dict[int, int], capacity: int) -> Iterator[tuple[Counter[int], int]]:
    """Patterns of lengths and how many bins are filled with each, until no
    piece is left."""
    left = {n: c for n, c in lengths.items() if c}
    while left:
        longest = max(left)
        left[longest] -= 1
        pattern = fullest({n: c for n, c in left.items() if c}, capacity - longest)
        left[longest] += 1
        pattern[longest] += 1
        bins = min(left[n] // c for n, c in pattern.items())
        for n, c in pattern.items():
            left[n] -= bins * c
            if not left[n]:
                del left[n]
        yield pattern, bins


@dataclass
class Places:
    """Where the pieces go: those of one length are numbered from 0, and each
    run of numbers fills one place of successive sequences."""
    first: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray

    SHIFT = 44

    @classmethod
    def of(cls, lengths: dict[int, int], capacity: int) -> Places:
        runs, used, sequence = [], Counter(), 0
        for pattern, bins in plan_bins(lengths, capacity):
            offset = 0
            for length, times in pattern.items():
                for _ in range(times):
                    runs.append((length << cls.SHIFT | used[length], sequence, offset))
                    used[length] += bins
                    offset += length
            sequence += bins
        runs.sort()
        return cls(*np.array(runs, np.int64).reshape(-1, 3).T)

    def find(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        wanted = length << self.SHIFT | number
        run = np.searchsorted(self.first, wanted, "right") - 1
        return self.sequence[run] + wanted - self.first[run], self.offset[run]


def tokenize(docs: DataFrame, vocabulary: str, capacity: int) -> DataFrame:
    """The pieces of every document: all its tokens and an end token, cut only
    where they are more than ``capacity``."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = word_tokenizer(vocabulary)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(tokenizer.encode(text or ""), END_ID).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start:start + capacity]
                    rows.append((doc_id, piece, start, len(part), zlib.crc32(part.tobytes())))
            made = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield made.astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(cut, PIECES)


def number_by_length(pieces: DataFrame) -> DataFrame:
    """``pieces`` with a ``number`` from 0 up among those of the same length.

    A common length may hold most rows, so each length is dealt out over
    buckets that are numbered on their own and then moved up by the sizes of
    the buckets before them.
    """
    buckets = 1 + pieces.count() // NUMBERED_AT_ONCE
    dealt = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(buckets)))
    before = Window.partitionBy("length").orderBy("bucket")
    sizes = (dealt.groupBy("length", "bucket").count()
             .select("length", "bucket", (F.sum("count").over(before) - F.col("count")).alias("before")))
    within = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece")
    return (dealt.withColumn("within", F.row_number().over(within)).join(sizes, ["length", "bucket"])
            .withColumn("number", F.col("before") + F.col("within") - 1).drop("bucket", "before", "within"))


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 4096) -> DataFrame:
    """Place all of ``docs (doc_id, text)`` into sequences of ``capacity`` tokens.

    Returns a row per piece: ``doc_id``, ``piece``, ``start`` (its document's
    tokens before it), ``length``, ``ids_crc32`` (of its little-endian 32-bit
    ids), ``sequence_id`` and ``offset``.  Pieces fill a sequence from 0 on
    without gaps.  A null text is an empty document, which is one end token.
    Repeated rows are packed as often as they come.
    """
    pieces = stored(tokenize(docs, vocabulary, capacity), "pieces")
    lengths = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    places = docs.sparkSession.sparkContext.broadcast(Places.of(lengths, capacity))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        sequence, offset = places.value.find(length.to_numpy(), number.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    return (number_by_length(pieces).withColumn("at", place("length", "number"))
            .select("doc_id", "piece", "start", "length", "ids_crc32", "at.sequence_id", "at.offset"))
