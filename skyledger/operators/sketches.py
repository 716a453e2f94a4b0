"""Approximate answers from bounded-memory summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.flights import operated, truncated
from skyledger.operators.ranking import top_k

QUANTILES = (0.5, 0.9, 0.99)


def approx_top_airports(flights: DataFrame, k: int = 10, tracked: int = 10_000) -> DataFrame:
    """The k busiest airports from one pass over flight ends.

    Each task keeps a frequent-items sketch of at most ``tracked`` airports, so an
    estimate is off by at most about 3.5 / ``tracked`` of all movements, and is
    exact while there are fewer airports than that.
    """
    ends = (flights.where(operated())
            .select(F.explode(F.array("origin", "dest")).alias("airport")))
    found = ends.agg(F.expr(f"approx_top_k(airport, {k}, {tracked})").alias("found")).select(F.inline("found"))
    counts = found.select(F.col("item").alias("airport"), F.col("count").alias("est_movements"))
    return (top_k(counts, [F.col("est_movements").desc(), F.col("airport").desc()], k)
            .select("rank", "airport", "est_movements"))


def approx_distinct_destinations(flights: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct destinations per origin (relative
    standard deviation ``rsd``), partially aggregated per task."""
    return (flights.where(operated()).groupBy("origin")
            .agg(F.approx_count_distinct("dest", rsd).alias("est_destinations")))


def approx_delay_quantiles(flights: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of truncated arrival delay
    per carrier; each is a value of the carrier within rank error n/accuracy."""
    delay = truncated("arr_delay")
    q = (flights.where(operated()).select("carrier", delay.alias("_d"))
         .where(F.col("_d").isNotNull())
         .groupBy("carrier")
         .agg(F.percentile_approx("_d", list(QUANTILES), accuracy).alias("_q")))
    return q.select("carrier", *[F.col("_q")[i].cast("double").alias(name)
                                 for i, name in enumerate(["p50", "p90", "p99"])])
