"""Document probabilities under a unigram model of subwords.

A word can be cut into pieces of the vocabulary in many ways.  Its probability
is the sum over all of them of the product of the pieces' probabilities; a
recursion over the word's bytes adds them up without listing them.  Pieces start
at a word's leading space and never cross into the next, so a text's probability
is the product over its words and its end, and each distinct word of the corpus
is worked out once.
"""

from __future__ import annotations

import base64
import math
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.lattice import PieceTable
from skyledger.llm.storage import stored

HASH_SEED = 42
#: Distinct words that one task counts before it hands them on.
WORDS_AT_ONCE = 400_000
#: What every piece is given beside its expected count.
PRIOR = 0.01
#: Words whose ways are summed up side by side.
LATTICE_WORDS = 50_000


def split_words(text: str | None) -> list[bytes]:
    """The words between ASCII white space, with A to Z in lower case."""
    return (text or "").encode("utf-8", "replace").lower().split()


@lru_cache(maxsize=2)
def vocabulary_scores(path: str) -> dict[bytes, float]:
    """Natural log scores of the pieces in a ``tiktoken`` rank file.

    Ranks follow how frequent pieces are, so they start with a probability in
    inverse proportion to the rank.  Pieces that cannot stand in one lower-case
    word are left out; all single bytes are there, so any word can be built.
    """
    with open(path, "rb") as file:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, file)}
    usable = {p: 1 / (r + 10) for p, r in ranks.items() if p == p.lower() and (len(p) == 1 or p[1:].split() == [p[1:]])}
    total = sum(usable.values())
    return {p: math.log(w / total) for p, w in usable.items()}


def count_words(docs: DataFrame) -> DataFrame:
    """``(word, n)``: every word of ``docs (text, held_out)`` and how often it
    comes in documents that are not held out."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            for text, held_out in zip(batch["text"], batch["held_out"]):
                words = split_words(text)
                found.update(dict.fromkeys(words, 0) if held_out else words)
                if len(found) >= WORDS_AT_ONCE:
                    yield pd.DataFrame({"word": found.keys(), "n": found.values()})
                    found = Counter()
        yield pd.DataFrame({"word": found.keys(), "n": found.values()})

    return (docs.select("text", "held_out").mapInPandas(count, "word binary, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """Words with their leading space and their counts, many at a time."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= LATTICE_WORDS:
            whole, held = pd.concat(held), []
            yield [b" " + w for w in whole["word"]], whole["n"].to_numpy(float)
    if held:
        whole = pd.concat(held)
        yield [b" " + w for w in whole["word"]], whole["n"].to_numpy(float)


def learn_scores(words: DataFrame, n_ends: int, vocabulary: str, rounds: int) -> tuple[dict[bytes, float], float]:
    """Piece scores fitted to all counted words by expectation maximization, from
    the vocabulary's own scores; and the score of a text's end."""
    scores = vocabulary_scores(vocabulary)
    total = 0.0
    for _ in range(rounds):
        shared = words.sparkSession.sparkContext.broadcast(scores)

        def expect(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            table = PieceTable(shared.value)
            used = np.zeros(len(table.pieces))
            for some, times in _blocks(batches):
                table.log_chances(some, times, used)
            yield pd.DataFrame({"piece": np.flatnonzero(used), "times": used[used > 0]})

        times = np.full(len(scores), PRIOR)
        for row in (words.where("n > 0").mapInPandas(expect, "piece int, times double")
                    .groupBy("piece").agg(F.sum("times").alias("times")).collect()):
            times[row["piece"]] += row["times"]
        total = math.log(times.sum() + n_ends + PRIOR)
        scores = dict(zip(scores, (np.log(times) - total).tolist()))
    return scores, math.log(n_ends + PRIOR) - total


def score_words(words: DataFrame, scores: dict[bytes, float]) -> DataFrame:
    """``(word, n, score)`` with the log10 probability of each word."""
    shared = words.sparkSession.sparkContext.broadcast(scores)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = PieceTable(shared.value)
        for some, times in _blocks(batches):
            yield pd.DataFrame({"word": [w[1:] for w in some], "n": times.astype(np.int64),
                                "score": table.log_chances(some) / math.log(10)})

    return words.mapInPandas(score, "word binary, n long, score double")


def score_documents(docs: DataFrame, vocabulary: str, rounds: int = 2, frequent_share: float = 5e-6) -> DataFrame:
    """Score whole texts of ``docs (doc_id, text, held_out)``; what is held out
    is not learned from.

    Returns a row per input row: ``doc_id``, ``held_out``, ``n_tokens`` (words
    and one end), ``n_known`` (those seen in training), ``train_tokens``,
    ``base_score`` (a unigram model of whole words, add-one smoothed) and
    ``score``, both as log10 probabilities.  A null text is an empty one.

    Words that make up at least ``frequent_share`` of the training tokens, of
    which there are at most 1 / frequent_share, are looked up in a table sent to
    every task.  The others, none of which can dominate a join, are joined.
    """
    spark = docs.sparkSession
    counted = stored(count_words(docs), "words")
    n_ends = docs.where("not held_out").count()
    totals = counted.agg(F.sum("n"), F.count_if(F.col("n") > 0)).first()
    train_tokens, distinct = (totals[0] or 0) + n_ends, totals[1] + (n_ends > 0)
    scores, end_score = learn_scores(counted, n_ends, vocabulary, rounds)
    words = stored(score_words(counted, scores), "scored-words")
    often = words.where(F.col("n") >= max(1.0, frequent_share * train_tokens)).toPandas()
    frequent = spark.sparkContext.broadcast(dict(zip(map(bytes, often["word"]), zip(np.log10(often["n"] + 1.0), often["score"]))))
    end = (math.log10(n_ends + 1), end_score / math.log(10))

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = frequent.value
        for batch in batches:
            rows = []
            for doc_id, text, held_out in zip(batch["doc_id"], batch["text"], batch["held_out"]):
                words = split_words(text)
                known, counts, score, rare = int(n_ends > 0), end[0], end[1], []
                for word, n in Counter(words).items():
                    if (entry := table.get(word)) is None:
                        rare.append((xxhash.xxh64_intdigest(word, HASH_SEED), n))
                    else:
                        known, counts, score = known + n, counts + n * entry[0], score + n * entry[1]
                rows.append((doc_id, held_out, len(words) + 1, known, counts, score,
                             np.array([h for h, _ in rare], np.uint64).view(np.int64), [n for _, n in rare]))
            yield pd.DataFrame(rows, columns=["doc_id", "held_out", "n_tokens", "known", "counts", "lattice",
                                              "hashes", "times"]).astype({"doc_id": "Int64"})

    parts = stored(docs.select("doc_id", "text", "held_out").mapInPandas(
        look_up, "doc_id long, held_out boolean, n_tokens long, known long, counts double, lattice double, "
                 "hashes array<long>, times array<long>").withColumn("row", F.monotonically_increasing_id()), "documents")
    # Should two words ever share a hash, they share an entry.
    entries = words.groupBy(F.xxhash64("word").alias("hash")).agg(F.sum("n").alias("n"), F.max("score").alias("score"))
    rest = (parts.select("row", F.inline(F.arrays_zip("hashes", "times"))).withColumnRenamed("hashes", "hash")
            .join(entries, "hash").groupBy("row").agg(
                F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("rare_known"),
                F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("rare_counts"),
                F.sum(F.col("times") * F.col("score")).alias("rare_lattice")))

    def both(name: str, rare: str):
        return F.col(name) + F.coalesce(rare, F.lit(0))

    return parts.drop("hashes", "times").join(rest, "row", "left").select(
        "doc_id", "held_out", "n_tokens", both("known", "rare_known").alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (both("counts", "rare_counts") - F.col("n_tokens") * math.log10(train_tokens + distinct + 1)).alias("base_score"),
        both("lattice", "rare_lattice").alias("score"))
