"""Near-duplicate documents by SimHash fingerprints and ball hashing.

Two fingerprints that differ in at most ``radius`` bits have a value halfway
between them.  So each fingerprint stands for all values within half the
radius of it (its *variants*), and fingerprints that share a variant are
candidates.  A 64-bit fingerprint has 2,081 variants within two bits; sending
each through the shuffle would move hundreds of times the input, so variants
are dealt out by a short parity code.  A fingerprint travels once to every code
that one of its variants can have, and the variants are written out there.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import batched, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.components import connected_components
from skyledger.llm.storage import stored

BITS = 64
HASH_SEED = 42
#: Shingles and variants that one task holds at a time.
SHINGLES_AT_ONCE = 1 << 16
VARIANTS_AT_ONCE = 1 << 21


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text's word shingles: a bit is set if it is set in more
    than half of the shingle hashes.  A text without words has fingerprint 0."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    length = min(shingle_words, len(words))
    n = len(words) - length + 1
    shingles = map(b" ".join, zip(*[words[i:n + i] for i in range(length)]))
    ones = np.zeros(BITS, np.int64)
    for some in batched(shingles, SHINGLES_AT_ONCE):
        hashes = b"".join([xxhash.xxh64_digest(s, HASH_SEED) for s in some])
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
        ones += np.add.reduce(bits, axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > n).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``(doc_id, fp)`` with the fingerprint of every document as a signed long."""
    @F.pandas_udf("long")
    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.select("doc_id", of_texts("text").alias("fp"))


def _flips(most: int) -> np.ndarray:
    """All 64-bit masks with at most ``most`` bits set."""
    return np.array([sum(1 << b for b in bits) for n in range(most + 1)
                     for bits in combinations(range(BITS), n)], np.uint64)


def _code(values: np.ndarray, code_bits: int) -> np.ndarray:
    """Bit ``j`` of the code is the parity of the value's bits j, j + code_bits, …"""
    code = np.zeros(len(values), np.int64)
    for bit in range(BITS if code_bits else 0):
        code ^= ((values >> np.uint64(bit)) & np.uint64(1)).astype(np.int64) << (bit % code_bits)
    return code


def _forest(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For nodes 0..n-1 and links a-b, the least node each one can reach."""
    root = np.arange(n)
    while True:
        before = root.copy()
        least = np.minimum(root[a], root[b])
        np.minimum.at(root, a, least)
        np.minimum.at(root, b, least)
        root = root[root]
        if np.array_equal(root, before):
            return root


def _collisions(fps: np.ndarray, code: int, code_bits: int, flips: np.ndarray,
                flip_codes: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of fingerprints that share a variant with this code, each
    linked to the variant's nearest holder, after a check of the distance.

    With an odd radius, two holders that are both half of it away may be too far
    apart; those that are not also meet at a variant nearer to both."""
    syndromes = _code(fps, code_bits) ^ code
    groups = [(np.flatnonzero(syndromes == s), flips[flip_codes == s]) for s in np.unique(syndromes)]
    rounds = -(-sum(len(i) * len(m) for i, m in groups) // VARIANTS_AT_ONCE)
    found: list[np.ndarray] = []
    for now in range(rounds):
        variants, owners = [], []
        for index, masks in groups:
            step = max(1, VARIANTS_AT_ONCE // len(masks))
            for at in range(0, len(index), step):
                part = index[at:at + step]
                made = (fps[part][:, None] ^ masks[None, :]).ravel()
                owner = np.repeat(part, len(masks)) + np.tile(np.bitwise_count(masks).astype(np.int64) * len(fps), len(part))
                if rounds > 1:
                    # Equal variants meet in one round, so memory stays bounded.
                    mine = (made * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)) % np.uint64(rounds) == now
                    made, owner = made[mine], owner[mine]
                variants.append(made)
                owners.append(owner)
        made, owner = np.concatenate(variants), np.concatenate(owners)
        order = np.argsort(made)
        made, owner = made[order], owner[order]
        starts = np.flatnonzero(np.r_[True, made[1:] != made[:-1]])
        first = np.repeat(np.minimum.reduceat(owner, starts) % len(fps), np.diff(np.r_[starts, len(made)]))
        owner %= len(fps)
        apart = owner != first
        found.append(np.unique(first[apart] * len(fps) + owner[apart]))
    pairs = np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)
    a, b = pairs // len(fps), pairs % len(fps)
    near = np.bitwise_count(fps[a] ^ fps[b]) <= radius
    return a[near], b[near]


def fingerprint_links(distinct_fps: DataFrame, radius: int) -> DataFrame:
    """Links ``(a, b)`` that connect exactly the fingerprints ``fp`` which a
    chain of steps of at most ``radius`` bits connects.

    Holders of one variant are linked to its nearest holder, not to each other,
    and links that close a circle within a code are left out, so a group of n
    near copies yields about n links per code and never n * n.
    """
    half = (radius + 1) // 2
    flips = _flips(half)
    n = distinct_fps.count()
    code_bits = min(BITS, max(0, math.ceil(math.log2(max(1, n * len(flips)) / VARIANTS_AT_ONCE)) + 1))
    flip_codes = _code(flips, code_bits)
    own_code = F.lit(0).cast("long")
    for j in range(code_bits):
        mask = sum(1 << b for b in range(j, BITS, code_bits))
        signed = mask - (1 << BITS) if mask >> (BITS - 1) else mask
        own_code = own_code.bitwiseOR(
            F.shiftleft((F.bit_count(F.col("fp").bitwiseAND(F.lit(signed))) % 2).cast("long"), j))
    sent = distinct_fps.select("fp", own_code.alias("own")).select(
        "fp", F.explode(F.array([F.lit(int(s)) for s in np.unique(flip_codes)])).alias("step"), "own"
    ).select("fp", F.col("own").bitwiseXOR(F.col("step")).alias("code"))

    def links(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        fps = np.unique(group["fp"].to_numpy())
        a, b = _collisions(fps.view(np.uint64), key[0], code_bits, flips, flip_codes, radius)
        root = _forest(a, b, len(fps))
        linked = np.flatnonzero(root != np.arange(len(fps)))
        return pd.DataFrame({"a": fps[linked], "b": fps[root[linked]]})

    return sent.groupBy("code").applyInPandas(links, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``radius`` bits,
    directly or through other documents.

    Takes ``doc_id`` and ``text``; returns one row per input row with
    ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the least
    ``doc_id`` of the group.  A null or blank text has fingerprint zero and
    links like any other.  Repeated rows stay repeated; a null ``doc_id`` keeps
    its row and never names a group unless the group has no other id.
    """
    of_docs = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(of_docs.groupBy("fp").agg(F.min("doc_id").alias("first_doc")), "distinct-fingerprints")
    roots = connected_components(fingerprint_links(distinct, radius))
    rooted = distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first_doc", F.coalesce("root", "fp").alias("root"))
    named = rooted.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    return (of_docs.join(rooted.join(named, "root").select("fp", "component_id"), "fp")
            .select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"))
