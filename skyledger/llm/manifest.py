"""Merkle trees over records: one digest vouches for a whole dataset.

The leaves of a tree are the digests of its records; every eight neighbours have
one parent, up to a single root.  Nodes are kept in a log in the order in which
an appending writer completes them, children before their parent.  Where a node
stands in the log follows from the sizes of the subtrees before it, so builders
write their own aligned parts of the log at the same time, and whoever proves a
record reads its siblings without searching.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.storage import stored
from skyledger.operators.ranking import rank_with_running_total

WIDTH = 8
#: Levels that one builder completes: a part of the log holds up to 4,096 leaves.
PART_LEVELS = 4
SPAN = WIDTH ** PART_LEVELS
PATH = "array<struct<left: string, right: string>>"


def record_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of a record: each value with its number of bytes before it, so no
    two records read alike; ``-`` for null."""
    def field(value: Column) -> Column:
        value = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))
    return F.sha2(F.concat(*[field(v) for v in values]).cast("binary"), 256)


def digest(parts: Sequence[str]) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def height(n: int) -> int:
    """Levels above the leaves of a tree of ``n`` leaves."""
    levels = 0
    while n > 1:
        n, levels = -(-n // WIDTH), levels + 1
    return levels


def log_position(level: int, index: int, n: int) -> int:
    """Where node ``index`` of a level stands in the log of a tree of ``n`` leaves:
    after its own subtree, the nodes before it and the parents those completed."""
    below = sum(min((index + 1) * WIDTH ** (level - k), -(-n // WIDTH ** k)) for k in range(level))
    above, earlier = 0, index // WIDTH
    while earlier:
        above, earlier = above + earlier, earlier // WIDTH
    return below + index + above


def placed(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """``leaves (tree, digest, …)`` with the ``place`` of each in its tree, from 0 by
    ``order``, and the number ``n`` of leaves there.  A tree may hold most rows:
    places are counted over ranges of rows, not tree by tree."""
    ranked = rank_with_running_total(leaves.withColumn("_one", F.lit(1)), [F.col(c).asc() for c in ["tree", *order, "digest"]],
                                     "_one", running_col="_place").drop("_one", "rank", "grand_total")
    ranked = stored(ranked, "places")
    trees = ranked.groupBy("tree").agg(F.min("_place").alias("_first"), F.count("*").alias("n"))
    return ranked.join(trees, "tree").withColumn("place", F.col("_place") - F.col("_first")).drop("_place", "_first")


def build_log(leaves: DataFrame) -> list[DataFrame]:
    """The log ``(tree, part, position, digest, n)`` of the trees of ``leaves (tree,
    place, n, digest)``, as one table for every four levels, lowest first.

    ``n`` counts the leaves of the tree that the part belongs to, taking the nodes
    four levels down as leaves; positions count from its first node.
    """
    def build(group: pd.DataFrame) -> pd.DataFrame:
        tree, part, n = group["tree"].iat[0], int(group["part"].iat[0]), int(group["n"].iat[0])
        nodes, first = list(group.sort_values("place")["digest"]), part * SPAN
        log = [(log_position(0, first + i, n), d) for i, d in enumerate(nodes)]
        for level in range(1, min(PART_LEVELS, height(n)) + 1):
            nodes, first = [digest(nodes[i:i + WIDTH]) for i in range(0, len(nodes), WIDTH)], first // WIDTH
            log += [(log_position(level, first + i, n), d) for i, d in enumerate(nodes)]
        return pd.DataFrame([(tree, part, at, d, n) for at, d in sorted(log)],
                            columns=["tree", "part", "position", "digest", "n"])

    log = []
    while True:
        parts = leaves.select("tree", "place", "n", "digest", F.floor(F.col("place") / SPAN).alias("part"))
        log.append(stored(parts.groupBy("tree", "part").applyInPandas(
            build, "tree string, part long, position long, digest string, n long"), "manifest-log"))
        leaves = _part_roots(log[-1]).where(F.col("n") > SPAN).select(
            "tree", F.col("part").alias("place"), F.ceil(F.col("n") / SPAN).alias("n"), "digest")
        if leaves.isEmpty():
            return log


def _part_roots(log: DataFrame) -> DataFrame:
    """The last node of every part: the root of what the part holds."""
    return log.groupBy("tree", "part").agg(F.max("n").alias("n"), F.max_by("digest", "position").alias("digest"))


def tree_roots(log: list[DataFrame]) -> DataFrame:
    """``(tree, root)`` of every tree of a log."""
    tops = [_part_roots(part).where(F.col("n") <= SPAN).select("tree", F.col("digest").alias("root")) for part in log]
    roots = tops[0]
    for top in tops[1:]:
        roots = roots.unionByName(top)
    return roots


def _local_paths(log: list[str], index: int, n: int) -> list[list[tuple[str, str]]]:
    """For each leaf of part ``index`` in turn, its siblings to the left and to the
    right at every level, read from the log at the positions where they must stand."""
    first, count = index * SPAN, min(SPAN, n - index * SPAN)
    start = log_position(0, first, n)
    runs: list[list[list[str]]] = []
    for level in range(min(PART_LEVELS, height(n))):
        size = -(-count // WIDTH ** level)
        nodes = [log[log_position(level, first // WIDTH ** level + i, n) - start] for i in range(size)]
        runs.append([nodes[i:i + WIDTH] for i in range(0, size, WIDTH)])
    paths = []
    for leaf in range(count):
        path, i = [], leaf
        for level in runs:
            run, own = level[i // WIDTH], i % WIDTH
            path.append(("".join(run[:own]), "".join(run[own + 1:])))
            i //= WIDTH
        paths.append(path)
    return paths


def _read_part(part: pd.DataFrame) -> tuple[list[list[tuple[str, str]]], list[tuple[str, str]]]:
    """The paths of a part's leaves within it, and the path that all of them go on with."""
    log = part[part["position"] >= 0].sort_values("position")
    upper = part.loc[part["position"] < 0, "path"]
    return (_local_paths(list(log["digest"]), int(log["part"].iat[0]), int(log["n"].iat[0])),
            [(step["left"], step["right"]) for step in upper.iat[0]] if len(upper) else [])


def _parts(log: list[DataFrame], above: DataFrame | None) -> DataFrame:
    """The lowest table of ``log``, grouped by part, with a row at position -1 that
    holds the ``path`` from the part's root on."""
    lowest, rest = log[0], log[1:]
    tops = []
    if rest:
        tops.append(leaf_paths(rest, above).withColumnRenamed("place", "part"))
    if above is not None:
        # Trees that end in this table go on at their own root.
        ends = lowest.where((F.col("n") <= SPAN) & (F.col("position") == 0)).select("tree")
        tops.append(above.join(ends, "tree").select("tree", F.lit(0).cast("long").alias("part"), "path"))
    rows = lowest.withColumn("path", F.lit(None).cast(PATH))
    for top in tops:
        rows = rows.unionByName(top.withColumn("position", F.lit(-1).cast("long")), allowMissingColumns=True)
    return rows


def leaf_paths(log: list[DataFrame], above: DataFrame | None = None) -> DataFrame:
    """``(tree, place, path)``: the siblings from every leaf of ``log`` to the root,
    and on along ``above (tree, path)``, which leads from there to a higher root."""
    def paths(part: pd.DataFrame) -> pd.DataFrame:
        local, upper = _read_part(part)
        first = int(part["part"].iat[0]) * SPAN
        return pd.DataFrame({"tree": part["tree"].iat[0], "place": range(first, first + len(local)),
                             "path": [[{"left": a, "right": b} for a, b in path + upper] for path in local]})

    return _parts(log, above).groupBy("tree", "part").applyInPandas(paths, f"tree string, place long, path {PATH}")


def fold(leaf: str, path: Sequence[tuple[str, str]]) -> str:
    """The root that a leaf and its siblings lead to."""
    for left, right in path:
        leaf = digest([left, leaf, right])
    return leaf


def audit(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """Prove every record of a dataset, and check a received copy of it.

    ``leaves`` holds ``tree`` (text, null for none), the columns of ``order``, the
    record's ``digest`` and that of its copy, ``received``.  Each tree has its own
    root, ``subroot``; these, by tree, nulls first, are the leaves of a tree with the
    dataset's ``root``.  Adds both, ``proof_sha256`` (the digest of all siblings on
    the way to the root), ``folded_root`` (where the copy leads with them) and
    ``verified``.  Repeated rows are leaves of their own, ties go by digest.  An
    empty table has an empty result.
    """
    columns = [*order, "digest", "received"]
    keyed = leaves.select(F.coalesce(F.concat(F.lit("="), "tree"), F.lit("")).alias("tree"), *columns)
    records = stored(placed(keyed, order), "leaves")
    log = build_log(records)
    subroots = stored(placed(tree_roots(log).select(F.lit("").alias("tree"), F.col("tree").alias("name"),
                                                    F.col("root").alias("digest")), ["name"]), "subroots")
    top = build_log(subroots)
    above = leaf_paths(top).drop("tree").join(subroots.select("place", F.col("name").alias("tree")), "place").drop("place")
    kept = records.select("tree", "place", F.floor(F.col("place") / SPAN).alias("part"), "received")

    def check(rows: pd.DataFrame, part: pd.DataFrame) -> pd.DataFrame:
        local, upper = _read_part(part)
        end, known = "".join(a + b for a, b in upper), {}
        found = []
        for place, received in zip(rows["place"], rows["received"]):
            path = local[place % SPAN]
            inner = fold(received, path)
            if inner not in known:
                known[inner] = fold(inner, upper)
            found.append((digest([a + b for a, b in path] + [end]), known[inner]))
        return pd.DataFrame({"tree": rows["tree"], "place": rows["place"], "proof_sha256": [p for p, _ in found],
                             "folded_root": [r for _, r in found]})

    checked = kept.groupBy("tree", "part").cogroup(_parts(log, above).groupBy("tree", "part")).applyInPandas(
        check, "tree string, place long, proof_sha256 string, folded_root string")
    root = tree_roots(top).select("root")
    return (records.join(checked, ["tree", "place"])
            .join(subroots.select(F.col("name").alias("tree"), F.col("digest").alias("subroot")), "tree")
            .join(F.broadcast(root))  # one row
            .select(F.when(F.col("tree") != "", F.expr("substring(tree, 2)")).alias("tree"), *columns, "subroot", "root",
                    "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")))
