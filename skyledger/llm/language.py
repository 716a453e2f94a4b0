"""Language identification with n-gram filters that answer for all languages.

A table of bitmasks serves as one Bloom filter per language, cut into slices:
each n-gram addresses a few slots, and the languages whose bit is set in all of
them may contain it.  A text's n-grams are counted per language, what chance
hits would add is taken off, and the language that explains most n-grams wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
HASHES = 3
#: Slots per stored n-gram: about 1 in 100 n-grams passes a filter by chance.
SLOTS_PER_ENTRY = 8
CHARS_AT_ONCE = 1 << 20
MIX = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)

_letters: np.ndarray | None = None


def _is_letter(points: np.ndarray) -> np.ndarray:
    global _letters
    if _letters is None:
        _letters = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    return _letters[points]


def ngrams(text: str | None) -> Iterator[np.ndarray]:
    """The text's character trigrams, packed into integers, in blocks.

    Letters are lower-cased and all else between words counts as one space, so
    the trigrams of a word include its start and end.
    """
    text = text or ""
    tail = np.array([32], np.int64)
    for at in range(0, len(text), CHARS_AT_ONCE):
        points = np.frombuffer(text[at:at + CHARS_AT_ONCE].lower().encode("utf-32-le", "replace"), "<u4")
        points = np.concatenate([tail, np.where(_is_letter(points), points, 32)])
        if at + CHARS_AT_ONCE >= len(text):
            points = np.append(points, 32)
        points = points[np.r_[True, (points[1:] != 32) | (points[:-1] != 32)]]
        packed = points[:-2] << 42 | points[1:-1] << 21 | points[2:] if len(points) > 2 else points[:0]
        yield packed
        tail = points[-2:]


def count_ngrams(docs: DataFrame) -> DataFrame:
    """``(lang, ngram, n)`` over the whole of ``docs (text, lang)``; counted
    within each batch before anything is shuffled."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                held: list[np.ndarray] = []
                size = 0
                for block in (b for text in texts for b in ngrams(text)):
                    held.append(block)
                    size += len(block)
                    if size >= 4 * CHARS_AT_ONCE:
                        yield _counted(lang, held)
                        held, size = [], 0
                if held:
                    yield _counted(lang, held)

    return (docs.select("text", "lang").mapInPandas(count, "lang string, ngram long, n long")
            .groupBy("lang", "ngram").agg(F.sum("n").alias("n")))


def _counted(lang: str, blocks: list[np.ndarray]) -> pd.DataFrame:
    found, n = np.unique(np.concatenate(blocks), return_counts=True)
    return pd.DataFrame({"lang": lang, "ngram": found, "n": n})


def _slots(packed: np.ndarray, size: int) -> list[np.ndarray]:
    """The places of each n-gram in a table of ``size`` (a power of two) slots."""
    shift = np.uint64(64 - size.bit_length() + 1)
    return [(packed.astype(np.uint64) * np.uint64(m) >> shift).astype(np.int64) for m in MIX[:HASHES]]


@dataclass
class LanguageFilters:
    """``table[slot]`` holds 64 languages' bits per column."""
    languages: list[str]
    table: np.ndarray
    by_chance: np.ndarray

    @classmethod
    def build(cls, languages: list[str], owners: np.ndarray, packed: np.ndarray) -> LanguageFilters:
        most = int(np.bincount(owners, minlength=1).max())
        size = 1 << max(6, (SLOTS_PER_ENTRY * most).bit_length())
        table = np.zeros((size, -(-len(languages) // 64)), np.uint64)
        for slots in _slots(packed, size):
            np.bitwise_or.at(table, (slots, owners // 64), np.uint64(1) << (owners % 64).astype(np.uint64))
        filled = np.array([(table[:, i // 64] >> np.uint64(i % 64) & np.uint64(1)).mean()
                           for i in range(len(languages))])
        return cls(languages, table, filled ** HASHES)

    def judge(self, text: str | None) -> tuple[str, float]:
        """The language and its share of the evidence for all languages."""
        hits, total = np.zeros(len(self.languages)), 0
        for packed in ngrams(text):
            first, *others = [self.table[slots] for slots in _slots(packed, len(self.table))]
            for masks in others:
                first &= masks
            for i in range(len(self.languages)):
                hits[i] += np.count_nonzero(first[:, i // 64] & np.uint64(1 << i % 64))
            total += len(packed)
        if total == 0 or not self.languages:
            return UNKNOWN, 0.0
        real = np.clip((hits - total * self.by_chance) / (1 - self.by_chance), 0, None)
        best = int(np.argmax(real))
        return self.languages[best], float(real[best] / real.sum()) if real.any() else 0.0


def learn_filters(docs: DataFrame, min_share: float = 2e-4) -> LanguageFilters:
    """Filters from all of ``docs (text, lang)`` with a known language.

    A language contains an n-gram that makes up at least ``min_share`` of its
    own; so it has at most 1 / min_share of them, whatever the corpus, and the
    filters are small enough to send to every task.
    """
    counts = count_ngrams(docs.where(F.col("lang").isNotNull()))
    totals = Window.partitionBy("lang")
    common = (counts.withColumn("all", F.sum("n").over(totals)).where(F.col("n") >= min_share * F.col("all"))
              .groupBy("lang").agg(F.sort_array(F.collect_list("ngram")).alias("ngrams")).orderBy("lang").collect())
    owners = np.repeat(np.arange(len(common)), [len(row["ngrams"]) for row in common])
    packed = np.array([n for row in common for n in row["ngrams"]], np.int64)
    return LanguageFilters.build([row["lang"] for row in common], owners, packed)


def predict_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), from ``text`` alone.

    A text that is null or has no letter gets ``und`` and score 0, as does
    every text if no language was learned.  Languages that explain a text
    equally well are told apart by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    @F.pandas_udf("lang_pred string, score double")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([shared.value.judge(t) for t in texts], columns=["lang_pred", "score"])

    return docs.withColumn("_judged", judge("text")).select(
        *[F.col(f"`{c}`") for c in docs.columns if c not in ("lang_pred", "score")], "_judged.lang_pred", "_judged.score")


def held_out(modulus: int, remainder: int):
    """Whether a document is kept for testing, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % modulus == remainder


def identify_languages(docs: DataFrame) -> DataFrame:
    """Predict every document's language after learning from three quarters.

    Returns ``doc_id``, ``held_out``, ``lang_pred`` and ``score`` for every row.  Null,
    empty and letterless texts are ``und``; so are all if no language is known.
    Repeated rows stay repeated and an empty table gives an empty result.
    """
    marked = docs.select("doc_id", F.coalesce(held_out(4, 2), F.lit(False)).alias("held_out"), "text", "lang")
    filters = learn_filters(marked.where("not held_out").select("text", "lang"))
    return predict_languages(marked.select("doc_id", "held_out", "text"), filters)\
        .select("doc_id", "held_out", "lang_pred", "score")
