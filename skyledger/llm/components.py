"""Connected components of a link table too large for any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.storage import stored


def _both_ways(links: DataFrame) -> DataFrame:
    return links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _with_least(links: DataFrame) -> DataFrame:
    """``links`` with the least node among each ``a`` and its partners ``b``."""
    least = links.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    return links.join(least, "a")


def _attach_larger(links: DataFrame) -> DataFrame:
    """Link every node's larger partners to the least node of its neighbourhood."""
    return (_with_least(_both_ways(links)).where("b > a")
            .select(F.col("b").alias("a"), F.col("least").alias("b")))


def _attach_smaller(links: DataFrame) -> DataFrame:
    """Link every node and its smaller partners to the least of them.  Links
    point from a larger node ``a`` to a smaller node ``b``."""
    marked = _with_least(links)
    return (marked.select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
            .unionByName(marked.select("a", F.col("least").alias("b"))))


def connected_components(links: DataFrame) -> DataFrame:
    """Rows ``(node, root)`` for every node of ``links (a, b)``, where ``root``
    is the least node it can reach.

    The links are rewired in alternating star steps, each of which keeps the
    components and brings every node nearer to its root; after about log(n)
    passes every node points straight at its root and nothing changes.  No step
    gathers a node's partners in one place.  Links with a null end and links of
    a node to itself are ignored; an empty table gives an empty result.
    """
    current = stored(links.where("a <> b")
                     .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                     .distinct(), "links")
    state = None
    while True:
        seen = current.agg(F.count("*").alias("n"),
                           F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")).first()
        if state == seen or seen["n"] == 0:
            break
        state = seen
        current = stored(_attach_smaller(_attach_larger(current).distinct()).distinct(), "links")
    return (current.select(F.col("a").alias("node"), F.col("b").alias("root"))
            .unionByName(current.select(F.col("b").alias("node"), F.col("b").alias("root")))
            .distinct())
