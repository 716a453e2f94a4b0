"""The route network: hop distances, connected parts and PageRank of airports.

Airports and routes grow with the network, not with the number of flights:
flights are first reduced to one row per directed route, and every iteration
works on those rows.  Each iteration's result is checkpointed to the shared
folder so lineage stays short and a lost executor recomputes one step only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.flights import operated

DAMPING = 0.85


def route_counts(flights: DataFrame) -> DataFrame:
    """Operated flights per directed route, also from an airport to itself, stored
    once: everything below starts from it and never reads the flights again."""
    return (flights.where(operated()).groupBy(F.col("origin").alias("src"), F.col("dest").alias("dst"))
            .agg(F.count(F.lit(1)).alias("weight")).checkpoint())


def airports(routes: DataFrame) -> DataFrame:
    """Every airport at either end of a route."""
    return routes.select(F.explode(F.array("src", "dst")).alias("airport")).distinct()


def between_airports(routes: DataFrame) -> DataFrame:
    """The routes that lead to another airport."""
    return routes.where(F.col("src") != F.col("dst"))


def hop_distances(flights: DataFrame) -> DataFrame:
    """Least number of flights from each airport to each other reachable airport.

    Breadth-first search from all airports at once: the frontier of pairs first
    reached at distance h is joined to the routes leaving its end airport, and
    pairs already reached are removed with an anti-join.
    """
    edges = between_airports(route_counts(flights)).select("src", "dst")
    reached = (edges.select(F.col("src").alias("from_airport"), F.col("dst").alias("to_airport"),
                            F.lit(1).alias("hops")).checkpoint())
    frontier = reached
    hops = 1
    while True:
        step = (frontier.join(edges, frontier["to_airport"] == edges["src"])
                .select("from_airport", F.col("dst").alias("to_airport"))
                .where(F.col("from_airport") != F.col("to_airport"))
                .distinct())
        fresh = (step.join(reached, ["from_airport", "to_airport"], "left_anti")
                 .withColumn("hops", F.lit(hops + 1)).checkpoint())
        if fresh.isEmpty():
            break
        reached = reached.unionByName(fresh).checkpoint()
        frontier = fresh
        hops += 1
    return reached.select("from_airport", "to_airport", F.col("hops").cast("int").alias("hops"))


def least_reachable(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``(node, component)``: each of ``nodes (node)`` with the least node it can reach
    over ``links (src, dst)`` in either direction.  Labels spread until none changes."""
    undirected = (links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
                  .distinct().checkpoint())
    labels = nodes.select("node", F.col("node").alias("component")).checkpoint()
    while True:
        offered = (labels.join(undirected, labels["node"] == undirected["src"])
                   .select(F.col("dst").alias("node"), "component"))
        updated = (labels.unionByName(offered).groupBy("node")
                   .agg(F.min("component").alias("component")).checkpoint())
        changed = (updated.join(labels.withColumnRenamed("component", "_old"), "node")
                   .where(F.col("component") != F.col("_old")).limit(1).count())
        labels = updated
        if changed == 0:
            return labels


def connected_components(flights: DataFrame) -> DataFrame:
    """Each airport labelled with the least airport code of its connected part,
    ignoring direction."""
    counts = route_counts(flights)
    return (least_reachable(airports(counts).withColumnRenamed("airport", "node"), between_airports(counts).select("src", "dst"))
            .withColumnRenamed("node", "airport"))


def pagerank(flights: DataFrame, damping: float = DAMPING, tolerance: float = 1e-12,
             max_iterations: int = 500) -> DataFrame:
    """PageRank over the flight-weighted directed route network.

    s(v) = (1-d)/n + d * (sum_u s(u) w(u,v)/W(u) + sum over airports without
    outgoing routes of s(u)/n).  Power iteration until the L1 change is below
    ``tolerance``; the dangling mass is one number per iteration.  Scores that
    have not settled after ``max_iterations`` are an error.
    """
    counts = route_counts(flights)
    weights = between_airports(counts)
    out_weight = weights.groupBy(F.col("src").alias("airport")).agg(F.sum("weight").alias("_W"))
    nodes = (airports(counts).join(out_weight, "airport", "left")
             .select("airport", F.col("_W").isNull().alias("dangling")).checkpoint())
    n = nodes.count()
    if n == 0:
        return nodes.select("airport", F.lit(0.0).alias("score"))
    transitions = (weights.join(out_weight.withColumnRenamed("airport", "src"), "src")
                   .select("src", "dst", (F.col("weight") / F.col("_W")).alias("p")).checkpoint())
    scores = nodes.select("airport", "dangling", F.lit(1.0 / n).alias("score")).checkpoint()
    dangling_mass = scores.where("dangling").agg(F.sum("score")).first()[0] or 0.0
    for _ in range(max_iterations):
        inflow = (scores.join(transitions, scores["airport"] == transitions["src"])
                  .groupBy(F.col("dst").alias("airport"))
                  .agg(F.sum(F.col("score") * F.col("p")).alias("_in")))
        updated = (scores.select("airport", "dangling", F.col("score").alias("_old"))
                   .join(inflow, "airport", "left")
                   .select("airport", "dangling", "_old",
                           (F.lit((1 - damping) / n)
                            + F.lit(damping) * (F.coalesce("_in", F.lit(0.0))
                                                + F.lit(dangling_mass / n))).alias("score"))
                   .checkpoint())
        stats = updated.agg(F.sum(F.abs(F.col("score") - F.col("_old"))).alias("change"),
                            F.sum(F.when(F.col("dangling"), F.col("score"))).alias("mass")).first()
        scores = updated.drop("_old")
        dangling_mass = stats["mass"] or 0.0
        if stats["change"] < tolerance:
            return scores.select("airport", "score")
    raise RuntimeError(f"PageRank still changes by {stats['change']} after {max_iterations} iterations")
