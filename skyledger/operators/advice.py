"""Which carrier to book, judged by what was known on the day of asking."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.flights import flight_date, is_first_leg, is_second_leg, truncated
from skyledger.operators.trips import normalize_requests

ROUTE = ["origin", "dest"]


def punctual_carriers_before(legs: DataFrame, asked: DataFrame) -> DataFrame:
    """``(origin, dest, date, best)`` for every ``(origin, dest, date)`` of ``asked``
    with earlier flights in ``legs``: the carrier with the least mean arrival delay
    before that date, the lesser code on ties, as ``(mean_delay, carrier, flights)``.

    Flights become one row per route, carrier and day before they meet the
    questions.  A question is one more row among those days, which sums up what
    precedes it; flights and questions are never paired.
    """
    days = (legs.join(asked.select(*ROUTE).distinct(), ROUTE, "left_semi")
            .select(*ROUTE, "carrier", flight_date().alias("date"), truncated("arr_delay").alias("delay"))
            .where("date is not null and delay is not null")
            .groupBy(*ROUTE, "carrier", "date").agg(F.count("*").alias("flights"), F.sum("delay").alias("total"))
            .withColumn("asked", F.lit(False)).checkpoint())
    questions = asked.distinct().join(days.select(*ROUTE, "carrier").distinct(), ROUTE).select(
        *ROUTE, "carrier", "date", F.lit(0).cast("long").alias("flights"), F.lit(0).cast("long").alias("total"),
        F.lit(True).alias("asked"))
    earlier = (Window.partitionBy(*ROUTE, "carrier").orderBy(F.unix_date("date"))
               .rangeBetween(Window.unboundedPreceding, -1))
    known = days.unionByName(questions).select(
        *ROUTE, "carrier", "date", "asked", F.sum("flights").over(earlier).alias("flights"),
        F.sum("total").over(earlier).alias("total"))
    return known.where("asked and flights > 0").groupBy(*ROUTE, "date").agg(
        F.min(F.struct((F.col("total") / F.col("flights")).alias("mean_delay"), "carrier", "flights")).alias("best"))


def trip_advice(flights: DataFrame, requests: DataFrame) -> DataFrame:
    """For each trip request, the most punctual carrier of its morning leg to ``via``
    and of its afternoon leg on from there, and the arrival delay to expect of both.

    Only flights before the day of ``requested_at`` count, so advice can be checked
    against what happened later.  A leg without such flights has no advice.
    """
    wanted = normalize_requests(requests.withColumn("trip_date", F.to_date("requested_at"))).withColumnRenamed("trip_date", "date")
    for leg, ends, flown in (("first", ("origin", "via"), is_first_leg()), ("second", ("via", "dest"), is_second_leg())):
        asked = wanted.select(F.col(ends[0]).alias("origin"), F.col(ends[1]).alias("dest"), "date")
        best = punctual_carriers_before(flights.where(flown), asked).select(
            F.col("origin").alias(ends[0]), F.col("dest").alias(ends[1]), "date", F.col("best.carrier").alias(f"{leg}_carrier"),
            F.col("best.flights").alias(f"{leg}_flights"), F.col("best.mean_delay").alias(f"{leg}_mean_delay"))
        wanted = wanted.join(best, [*ends, "date"], "left")
    return wanted.select(
        "request_id", "origin", "via", "dest", "first_carrier", "first_flights", "first_mean_delay", "second_carrier",
        "second_flights", "second_mean_delay", (F.col("first_mean_delay") + F.col("second_mean_delay")).alias("expected_delay"))
