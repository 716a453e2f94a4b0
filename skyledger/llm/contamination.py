"""Benchmark passages inside documents, found by spaced-seed hashing.

A seed is the hash of some of the words in a short span; the others may differ.
Several fixed masks say which words count.  Every span of a benchmark item is
hashed under every mask, and so is every span of every document.  Where two
seeds meet, the texts around them are laid side by side and compared word by
word, so a passage with a few words exchanged is still found.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 1: the word counts, 0: any word will do.  Wherever three of 12 or 13 words or
#: two of 9 to 11 are changed, one of the masks fits between the changes.
MASKS = ("110111", "110001011", "11101001", "101100101", "100011011")
#: Items of fewer words are hashed whole, once for each choice of changed words.
LEAST_WORDS = 9
#: Long items are searched for in pieces that overlap by more than an overlap.
PIECE_WORDS = 200
#: Seeds of benchmark items that are sent to every task with the words around them.
#: Of a larger benchmark only marks are sent, and what they let pass is shuffled.
SEEDS_PER_BLOCK = 300_000
#: The marks of a benchmark are kept in blocks of 2 to this power numbers.
MARKS_BLOCK_BITS = 10
NOT_WORD = r"[^\p{L}\p{N}]+"


def word_hashes(rows: DataFrame, id_column: str) -> DataFrame:
    """``(id_column, hashes)``: the hashes of the text's words, in lower case and
    without punctuation; a null text has none."""
    words = rows.select(id_column, F.array_remove(F.split(F.lower(F.coalesce("text", F.lit(""))), NOT_WORD), "")
                        .alias("words"))
    return words.select(id_column, F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))


def _seeds(at: Column, masks: tuple[str, ...]) -> Column:
    """The seeds of the span that starts at word ``at``, one for each mask; null
    where the text ends too soon."""
    def seed(mask: str) -> Column:
        counted = [F.get("hashes", at + i) for i, c in enumerate(mask) if c == "1"]
        return F.when(at + len(mask) <= F.size("hashes"), F.xxhash64(F.lit(mask), *counted))
    return F.array(*[seed(mask) for mask in masks])


def seeds(texts: DataFrame, masks: tuple[str, ...] = MASKS) -> DataFrame:
    """``texts`` with a row for every seed and its place ``at``."""
    shortest = min(map(len, masks))
    places = texts.select("*", F.explode(F.when(
        F.size("hashes") >= shortest, F.sequence(F.lit(0), F.size("hashes") - shortest))).alias("at"))
    return places.select("*", F.explode(_seeds(F.col("at"), masks)).alias("seed")).where("seed is not null")


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, overlap_words: int = 13,
                            min_equal: float = 0.75, seeds_per_block: int = SEEDS_PER_BLOCK) -> DataFrame:
    """``(doc_id, item_id, at, n_equal, n_compared)``: where ``docs (doc_id,
    text)`` hold text of ``benchmark (item_id, text)``.

    Around each meeting of seeds, every run of ``overlap_words`` words (a shorter
    item: all of it) that holds the seed is compared; a share of ``min_equal`` of
    them must be equal, place by place.  One row per document and item, for its
    best overlap.  Null texts and those without a word match nothing; repeated rows
    count once; items may be of any length.
    """
    given = word_hashes(benchmark, "item_id").distinct()
    items = _with_surroundings(seeds(_pieces(given.where(F.size("hashes") >= LEAST_WORDS), overlap_words)), overlap_words)
    items = items.withColumnsRenamed({"at": "item_at", "hashes": "item_hashes"}).drop("skipped")
    n_seeds = items.count()
    places = seeds(word_hashes(docs, "doc_id"))
    if n_seeds <= seeds_per_block:
        met = places.withColumn("skipped", F.lit(0)).join(F.broadcast(items), "seed")
    else:
        # Items look small by their files, but their seeds are too many to be sent to every task.
        met = _with_surroundings(_probably_in(places, items, n_seeds), overlap_words).join(items.hint("merge"), "seed")
    found = [_overlaps(met, overlap_words, min_equal)]
    found += _short_items(word_hashes(docs, "doc_id"), given.where(F.size("hashes").between(1, LEAST_WORDS - 1)), min_equal)
    best = F.max(F.struct("n_equal", (-F.col("at")).alias("before"), "n_compared")).alias("best")
    return (reduce(DataFrame.unionByName, found).groupBy("doc_id", "item_id").agg(best)
            .select("doc_id", "item_id", (-F.col("best.before")).alias("at"), "best.n_equal", "best.n_compared"))


def _pieces(items: DataFrame, overlap_words: int) -> DataFrame:
    """Items cut into pieces, any ``overlap_words`` neighbouring words whole in one."""
    more = F.lit(2 * overlap_words)
    starts = F.sequence(F.lit(0), F.greatest(F.lit(0), F.size("hashes") - more - 1), F.lit(PIECE_WORDS))
    return items.select("item_id", F.explode(F.transform(
        starts, lambda start: F.slice("hashes", start + 1, more + PIECE_WORDS))).alias("hashes"))


def _with_surroundings(places: DataFrame, overlap_words: int) -> DataFrame:
    """``places`` with only those ``hashes`` that an overlap around the seed can hold,
    and the number of words ``skipped`` before them."""
    before = F.least(F.col("at"), F.lit(overlap_words - min(map(len, MASKS))))
    others = [c for c in places.columns if c not in ("at", "hashes")]
    return places.select(*others, (F.col("at") - before).alias("skipped"), before.alias("at"), F.slice(
        "hashes", F.col("at") - before + 1, before + overlap_words).alias("hashes"))


def _probably_in(places: DataFrame, items: DataFrame, n_seeds: int) -> DataFrame:
    """All ``places`` whose seed ``items`` have too, and about one in a thousand others.

    Each seed sets four bits of one number in a table of half as many numbers as there
    are seeds, so the table takes four bytes a seed.
    """
    size = n_seeds // 2 + 1
    number = F.pmod("seed", F.lit(size))
    marks = F.lit(0).cast("long")
    for shift in (40, 46, 52, 58):
        marks = marks.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned("seed", shift)
                                                .bitwiseAND(F.lit(63)).cast("int")))
    empty = items.sparkSession.range(size).select(F.col("id").alias("number"), F.lit(0).cast("long").alias("marks"))
    numbers = (items.select(number.alias("number"), marks.alias("marks")).unionByName(empty)
               .groupBy("number").agg(F.bit_or("marks").alias("marks")))

    def in_order(rows: DataFrame, place: str, *keys: str) -> DataFrame:
        listed = F.array_sort(F.collect_list(F.struct(place, "marks")))
        return rows.groupBy(*keys).agg(F.transform(listed, lambda x: x["marks"]).alias("marks"))

    blocks = in_order(numbers.withColumn("block", F.shiftright("number", MARKS_BLOCK_BITS)), "number", "block")
    table = in_order(blocks, "block").scalar()
    known = F.get(F.get(table, F.shiftright(number, MARKS_BLOCK_BITS).cast("int")),
                  number.bitwiseAND(F.lit((1 << MARKS_BLOCK_BITS) - 1)).cast("int"))
    return places.where(F.bitwise_not(known).bitwiseAND(marks) == 0)


def _short_items(texts: DataFrame, items: DataFrame, min_equal: float) -> list[DataFrame]:
    """Places of ``items`` of few words.  Texts are only searched for the lengths
    that occur, with one hash for every choice of words that may differ."""
    def wholes(rows: DataFrame, n: int) -> DataFrame:
        choices = [kept for k in range(ceil(min_equal * n), n + 1) for kept in combinations(range(n), k)]
        places = rows.where(F.size("hashes") >= n).select("*", F.explode(F.sequence(F.lit(0), F.size("hashes") - n)).alias("at"))
        return places.select("*", F.lit(n).alias("n_compared"), F.inline(F.array(*[F.struct(
            F.lit(len(kept)).alias("n_equal"), F.xxhash64(F.lit(f"{n} {kept}"), *[F.get("hashes", F.col("at") + i) for i in kept]).alias("whole"))
            for kept in choices if kept])))

    found = []
    for row in items.select(F.size("hashes").alias("n")).distinct().collect():  # at most LEAST_WORDS - 1 lengths
        short = wholes(items.where(F.size("hashes") == row.n), row.n).select("item_id", "whole")
        found.append(wholes(texts, row.n).join(short, "whole").select("doc_id", "item_id", "at", "n_compared", "n_equal"))
    return found


def _overlaps(met: DataFrame, overlap_words: int, min_equal: float) -> DataFrame:
    # The overlap starts at the seed or before it, but no earlier than either
    # text and late enough to fit into both.
    length = F.least(F.lit(overlap_words), F.size("item_hashes"), F.size("hashes"))
    most = F.least(length - min(map(len, MASKS)), "item_at", "at")
    least = F.least(most, F.greatest(F.lit(0), F.col("item_at") + length - F.size("item_hashes"),
                                     F.col("at") + length - F.size("hashes")))
    equal = F.zip_with(F.slice("hashes", F.col("at") - most + 1, length + most - least),
                       F.slice("item_hashes", F.col("item_at") - most + 1, length + most - least),
                       lambda a, b: F.coalesce((a == b).cast("int"), F.lit(0)))
    # The comparison sits in a generator so that it stays above the join: as a
    # join condition it would copy a text's hashes for each of its seeds.
    compared = met.select("doc_id", "item_id", F.inline(F.array(F.struct(
        (F.col("skipped") + F.col("at") - most).alias("first"), (most - least).alias("more"), length.alias("n_compared"),
        equal.alias("equal")))))

    def total(flags: Column) -> Column:
        return F.aggregate(flags, F.lit(0), lambda n, e: n + e)

    enough = min_equal * F.col("n_compared")
    best = F.array_max(F.transform(F.sequence(F.lit(0), "more"), lambda i: F.struct(
        total(F.slice("equal", i + 1, F.col("n_compared"))).alias("n_equal"), (-i).alias("before"))))
    return (compared.where(total(F.col("equal")) >= enough).withColumn("best", best)
            .select("doc_id", "item_id", (F.col("first") - F.col("best.before")).alias("at"), "n_compared",
                    F.col("best.n_equal").alias("n_equal")).where(F.col("n_equal") >= enough))
