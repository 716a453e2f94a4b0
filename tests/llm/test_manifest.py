"""Merkle trees over small made-up records, against a plain recomputation."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from skyledger.llm import manifest


def h(parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        last = levels[-1]
        levels.append([h(last[i:i + 8]) for i in range(0, len(last), 8)])
    return levels


def plain_proof(levels, i):
    siblings = []
    for nodes in levels[:-1]:
        run = i - i % 8
        siblings += nodes[run:i] + nodes[i + 1:run + 8]
        i //= 8
    return siblings


@pytest.mark.parametrize("n", [1, 2, 8, 9, 64, 65, 513, 600])
def test_positions_are_those_of_an_appending_writer(n):
    log, waiting = [], {}

    def write(level, index):
        log.append((level, index))
        waiting.setdefault(level + 1, []).append(index)
        if len(waiting[level + 1]) == 8:
            waiting[level + 1] = []
            write(level + 1, index // 8)

    for leaf in range(n):
        write(0, leaf)
    for level in range(1, manifest.height(n) + 1):
        if waiting.get(level):
            last = waiting[level][-1]
            waiting[level] = []
            write(level, last // 8)
    nodes = [(level, i) for level, i in log if level <= manifest.height(n)]
    assert [manifest.log_position(level, i, n) for level, i in nodes] == list(range(len(nodes)))


def plain_audit(rows):
    """``{(tree, id): (subroot, root, proof)}`` for rows (tree, id, digest)."""
    trees = {}
    for tree, i, d in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1])):
        trees.setdefault(tree, []).append((i, d))
    levels = {t: plain_levels([d for _, d in leaves]) for t, leaves in trees.items()}
    top = plain_levels([levels[t][-1][0] for t in trees])
    return {(t, i): (levels[t][-1][0], top[-1][0], h(plain_proof(levels[t], place) + plain_proof(top, k)))
            for k, t in enumerate(trees) for place, (i, _) in enumerate(trees[t])}


def check(spark, rows, altered):
    frame = spark.createDataFrame([(t, i, d, h(["x"]) if i in altered else d) for t, i, d in rows],
                                  "tree string, id long, digest string, received string")
    got = manifest.audit(frame, ["id"]).collect()
    expected = plain_audit(rows)
    assert len(got) == len(rows)
    assert {(r.tree, r.id): (r.subroot, r.root, r.proof_sha256) for r in got} == expected
    assert {r.id for r in got if not r.verified} == set(altered)
    assert all((r.folded_root == r.root) == r.verified for r in got)


def test_trees_of_many_sizes(spark):
    sizes = {None: 1, "": 3, "de": 8, "en": 700, "fr": 65, "é": 9, "z": 2}
    rows = [(t, 1000 * k + i, h([str(t), str(i)])) for k, (t, n) in enumerate(sizes.items()) for i in range(n)]
    check(spark, rows, {0, 1001, 3005, 3699, 6001})


def test_trees_of_more_than_one_part(spark):
    sizes = {"a": 4096, "b": 4097, "c": 9000, "d": 5}
    rows = [(t, 10_000 * k + i, h([t, str(i)])) for k, (t, n) in enumerate(sizes.items()) for i in range(n)]
    check(spark, rows, {0, 14_096, 28_999, 30_002})


def test_one_record_and_none(spark):
    check(spark, [("en", 5, h(["only"]))], set())
    empty = spark.createDataFrame([], "tree string, id long, digest string, received string")
    assert manifest.audit(empty, ["id"]).count() == 0


def test_record_digest(spark):
    row = spark.createDataFrame([(12, None, "é:")], "a long, b string, c string")
    assert row.select(manifest.record_digest([F.col("a"), F.col("b"), F.col("c")])).first()[0] == h(["2:12", "-", "3:é:"])
