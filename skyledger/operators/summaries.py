"""Monthly summaries of departures, from which any span of months is answered.

A summary holds, per origin and month, the number of flights and two sketches of
bounded size: one of the delays and one of the destinations.  Sketches of several
months merge into that of the whole span, so the flights are read only once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.flights import operated, truncated
from skyledger.sources import tables

#: Size of a delay sketch; ranks are off by about 0.45 % of the flights at most in 99 of 100 cases.
DELAY_SKETCH = 1000
#: Binary logarithm of the registers of a destination sketch: a standard error of 0.8 %.
DESTINATION_SKETCH = 14
SUMMARIES = "origin string, flights long, destinations binary, delays binary, year int, month int"


def monthly_summaries(flights: DataFrame) -> DataFrame:
    """One summary per origin and month, over operated flights with a finite departure
    delay.  An origin that has none in a month gets an empty one."""
    delay = F.when(operated(), truncated("dep_delay"))
    return (flights.select("origin", "year", "month", "dest", delay.alias("delay"))
            .groupBy("origin", "year", "month").agg(
                F.count("delay").alias("flights"),
                F.hll_sketch_agg(F.when(F.col("delay").isNotNull(), F.col("dest")), DESTINATION_SKETCH).alias("destinations"),
                F.kll_sketch_agg_bigint("delay", DELAY_SKETCH).alias("delays")))


def store_months(flights: DataFrame, path: str) -> None:
    """Store the summaries of all months in ``flights``, in place of earlier ones of
    these months.  Other months stay as they are."""
    tables.publish_partitioned(monthly_summaries(flights), path, ["year", "month"], [F.col("origin")])


def stored_months(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SUMMARIES).parquet(path).where("flights > 0")


def month_number(year: str | Column = "year", month: str | Column = "month") -> Column:
    """Calendar months counted without gaps."""
    return F.col(year) * 12 + F.col(month) - 1


def _answers(merged: DataFrame) -> DataFrame:
    return merged.select(
        *[c for c in merged.columns if c not in ("destinations", "delays")],
        F.hll_sketch_estimate("destinations").alias("destinations"),
        *[F.kll_sketch_get_quantile_bigint("delays", F.lit(q)).cast("double").alias(name)
          for name, q in (("median_delay", 0.5), ("p90_delay", 0.9))])


def _merged(summaries: DataFrame) -> list[Column]:
    return [F.sum("flights"), F.hll_union_agg("destinations"), F.kll_merge_agg_bigint("delays")]


def span_of_months(summaries: DataFrame, first: tuple[int, int], last: tuple[int, int]) -> DataFrame:
    """Per origin, its flights, destinations, median and 90th percentile of delay from
    one ``(year, month)`` to another, both included."""
    within = summaries.where(month_number().between(first[0] * 12 + first[1] - 1, last[0] * 12 + last[1] - 1))
    names = ["flights", "destinations", "delays"]
    return _answers(within.groupBy("origin").agg(*[c.alias(n) for c, n in zip(_merged(within), names)]))


def rolling_months(summaries: DataFrame, months: int = 12) -> DataFrame:
    """The answers of ``span_of_months`` for every origin and month that has flights,
    over that month and those before it, ``months`` in all.  The sketches are shuffled
    once, by origin."""
    span = Window.partitionBy("origin").orderBy(month_number()).rangeBetween(1 - months, 0)
    names = ["flights", "destinations", "delays"]
    return _answers(summaries.select("origin", "year", "month", *[
        c.over(span).alias(n) for c, n in zip(_merged(summaries), names)]))
