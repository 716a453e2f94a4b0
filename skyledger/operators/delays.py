"""Delay statistics per key and the rankings built on them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.flights import finite_or_null, is_finite, operated, truncated
from skyledger.operators.ranking import top_k, top_k_per_group


def delay_stats(flights: DataFrame, keys: Sequence[str], measure: str,
                truncate: bool = True) -> DataFrame:
    """flights, total_delay and mean_delay of a delay measure per key.

    Operated rows with a finite measure count, each truncated toward zero
    (``truncate=False`` keeps fractions and sums doubles).  Sums stay integral
    (long) and the mean divides once at the end, so partial results merge
    exactly.  The aggregate runs partially before the shuffle.
    """
    delay = truncated(measure) if truncate else finite_or_null(measure)
    partial = (flights.where(operated())
               .select(*keys, delay.alias("_delay"))
               .where(F.col("_delay").isNotNull())
               .groupBy(*keys)
               .agg(F.count(F.lit(1)).alias("flights"), F.sum("_delay").alias("total_delay")))
    return with_mean(partial)


def delay_partials(flights: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Per key, ``<measure>_flights`` and ``<measure>_total`` of several delay measures,
    counted as ``delay_stats`` does, from one scan."""
    return flights.where(operated()).groupBy(*keys).agg(*[
        f(truncated(m)).alias(f"{m}_{name}") for m in measures for name, f in (("flights", F.count), ("total", F.sum))])


def with_mean(stats: DataFrame) -> DataFrame:
    return stats.withColumn("mean_delay", F.col("total_delay") / F.col("flights"))


def monthly_trend(flights: DataFrame, keys: Sequence[str], measure: str) -> DataFrame:
    """Delay statistics per key and calendar month, with the change of the mean on
    the same month of the year before; null where that month has no flights."""
    months = delay_stats(flights, [*keys, "year", "month"], measure)
    before = months.select(*keys, (F.col("year") + 1).alias("year"), "month", F.col("mean_delay").alias("_before"))
    return (months.join(before, [*keys, "year", "month"], "left")
            .select(*months.columns, (F.col("mean_delay") - F.col("_before")).alias("change_on_year")))


def merge_delay_stats(partials: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge (flights, total_delay) partials per key, dividing last."""
    merged = (partials.groupBy(*keys)
              .agg(F.sum("flights").alias("flights"), F.sum("total_delay").alias("total_delay")))
    return with_mean(merged)


def score_order(metric: str, member: str):
    """Ascending score, then the lesser member first."""
    if metric not in ("mean", "total"):
        raise ValueError(f"metric must be 'mean' or 'total', not {metric!r}")
    return [F.col(f"{metric}_delay").asc(), F.col(member).asc()]


def best_members(stats: DataFrame, keys: Sequence[str], member: str, metric: str = "mean",
                 k: int = 10) -> DataFrame:
    """Per key, the k members with the lowest total or mean delay, ranked from 1."""
    ranked = top_k_per_group(stats, keys, score_order(metric, member), k)
    return ranked.select(*keys, "rank", member, "flights", "total_delay", "mean_delay")


def best_overall(stats: DataFrame, member: str, metric: str = "mean", k: int = 10) -> DataFrame:
    """The k members with the lowest delay overall."""
    return (top_k(stats, score_order(metric, member), k)
            .select("rank", member, "flights", "total_delay", "mean_delay"))


def on_time_share(flights: DataFrame, keys: Sequence[str], late_minutes: int = 15) -> DataFrame:
    """Per key, operated flights with a finite arrival delay, how many arrived
    less than ``late_minutes`` late, and their share."""
    counted = (flights.where(operated() & is_finite("arr_delay"))
               .groupBy(*keys)
               .agg(F.count(F.lit(1)).alias("flights"),
                    F.count(F.when(F.col("arr_delay") < late_minutes, True)).alias("on_time")))
    return counted.withColumn("on_time_share", F.col("on_time") / F.col("flights"))


def cancellation_rate(flights: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key, scheduled flights, cancelled flights (flag 1) and their share."""
    counted = (flights.groupBy(*keys)
               .agg(F.count(F.lit(1)).alias("scheduled"),
                    F.count(F.when(F.col("cancelled") == 1, True)).alias("cancelled")))
    return counted.withColumn("cancellation_rate", F.col("cancelled") / F.col("scheduled"))
