"""SimHash fingerprints of texts, and the search for all that are close.

Every term of a text, a word with the next one, has a hash whose 64 bits vote for
or against the bits of the fingerprint with the weight of the term.  Two texts
agree in the more bits, the more weight they share.

Fingerprints within a few bits of each other are found with block tables: the 64
bits are cut into more blocks than may differ, so some blocks are equal.  Each
table brings another choice of blocks to the front and looks up exactly those.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BITS = 64
EDGES = " \t\r\n"
#: Two counters of 32 bits fit into a long, so 32 sums hold the votes on 64 bits.
HALF = BITS // 2
PAIR = (1 << HALF) + 1
#: Types whose values come out of a grouping exactly as they went in.
PLAIN = (T.StringType, T.IntegralType, T.BooleanType, T.DateType, T.TimestampType)


def text_fingerprints(texts: DataFrame) -> DataFrame:
    """Every row of ``texts``, with ``fingerprint`` (a long) in place of ``text``.

    A term weighs as much as it has characters, at each of its occurrences, so
    function words count little.  Equal texts have equal fingerprints; a null,
    empty or blank text has fingerprint 0.  Repeated rows stay repeated and an
    empty table stays empty.  An input column named ``fingerprint`` is replaced.
    """
    kept = [f for f in texts.schema if f.name not in ("text", "fingerprint")]
    # Grouping by plain columns beside the row's number keeps them without sorting the terms.
    plain = {f.name: f"_k{i}" for i, f in enumerate(kept) if isinstance(f.dataType, PLAIN)}
    words = texts.select(
        F.monotonically_increasing_id().alias("_row"), *[F.col(f"`{c}`").alias(k) for c, k in plain.items()],
        *([F.struct(*[F.col(f"`{f.name}`") for f in kept if f.name not in plain]).alias("_kept")] if len(plain) < len(kept) else []),
        F.split(F.btrim(F.coalesce("text", F.lit("")), F.lit(EDGES)), f"[{EDGES}]+").alias("_words"))
    carried = words.columns[:-1]
    terms = words.select(*carried, F.inline(F.arrays_zip(
        F.col("_words").alias("word"), F.slice("_words", 2, F.size("_words")).alias("next"))))
    hashed = terms.select(*carried, F.xxhash64("word", "next").alias("h"), F.length("word").cast("long").alias("w"))
    votes = hashed.groupBy("_row", *plain.values()).agg(
        F.sum("w").alias("total"), *[F.any_value(c).alias(c) for c in carried if c == "_kept"],
        *[F.sum(F.shiftrightunsigned("h", j).bitwiseAND(F.lit(PAIR)) * F.col("w")).alias(f"v{j}") for j in range(HALF)])
    bits = F.lit(0).cast("long")
    for j in range(HALF):
        for bit, ones in ((j, F.col(f"v{j}").bitwiseAND(F.lit((1 << HALF) - 1))), (j + HALF, F.shiftrightunsigned(f"v{j}", HALF))):
            bits = bits.bitwiseOR(F.shiftleft((ones * 2 > F.col("total")).cast("long"), bit))
    return votes.select(*[F.col(plain.get(f.name, f"_kept.`{f.name}`")).alias(f.name) for f in kept], bits.alias("fingerprint"))


def bits_apart(a: str | Column, b: str | Column) -> Column:
    return F.bit_count((F.col(a) if isinstance(a, str) else a).bitwiseXOR(F.col(b) if isinstance(b, str) else b))


def likeness(a: str | Column, b: str | Column) -> Column:
    """The share of bits in which two fingerprints agree, from 0 to 1."""
    return 1 - bits_apart(a, b) / BITS


def hex_text(fingerprint: str) -> Column:
    """A fingerprint as 16 hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), BITS // 4, "0"))


def _table_keys(fingerprint: str, radius: int, equal_blocks: int) -> Column:
    """One ``(table, key)`` for each choice of ``equal_blocks`` out of ``radius +
    equal_blocks`` blocks: the fingerprint with all other bits cleared."""
    n = radius + equal_blocks
    starts = [BITS * i // n for i in range(n + 1)]
    blocks = [sum(1 << b for b in range(start, end)) for start, end in zip(starts, starts[1:])]
    masks = [sum(choice) for choice in combinations(blocks, equal_blocks)]
    return F.array(*[F.struct(F.lit(i).alias("table"), F.col(fingerprint).bitwiseAND(
        F.lit(m - (1 << BITS) if m >> (BITS - 1) else m)).alias("key")) for i, m in enumerate(masks)])


def near_fingerprints(queries: DataFrame, indexed: DataFrame, radius: int = 3, equal_blocks: int = 2) -> DataFrame:
    """All pairs ``(query, fingerprint)`` of a ``fingerprint`` of ``queries`` and one
    of ``indexed`` that differ in at most ``radius`` bits, equal ones included.

    Each distinct fingerprint is looked up once, however many rows have it, so
    copies never multiply.  More ``equal_blocks`` mean more and finer tables:
    their keys should have about as many bits as the number of fingerprints.
    Null fingerprints are near nothing.
    """
    if not 0 <= radius < BITS or equal_blocks < 1 or radius + equal_blocks > BITS:
        raise ValueError("the blocks must be fewer than the bits and more than may differ")
    def tables(rows: DataFrame, name: str) -> DataFrame:
        distinct = rows.where("fingerprint is not null").select(F.col("fingerprint").alias(name)).distinct()
        return distinct.select(name, F.inline(_table_keys(name, radius, equal_blocks)))

    return (tables(queries, "query").join(tables(indexed, "fingerprint"), ["table", "key"])
            .where(bits_apart("query", "fingerprint") <= radius).select("query", "fingerprint").distinct())


def count_near(queries: DataFrame, indexed: DataFrame, radius: int = 3, equal_blocks: int = 2) -> DataFrame:
    """Per distinct fingerprint of ``queries``, the rows ``n_near`` of ``indexed``
    within ``radius`` bits."""
    copies = indexed.groupBy("fingerprint").agg(F.count("*").alias("n"))
    return (near_fingerprints(queries, copies, radius, equal_blocks).join(copies, "fingerprint")
            .groupBy(F.col("query").alias("fingerprint")).agg(F.sum("n").alias("n_near")))
