"""Queries over the typed flight table ``ontime`` (and the request tables).

Each public function takes ``(spark, base)``, reads the Parquet tables it
needs from ``base`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.config import read_table
from skyledger.operators import advice, comparison, connections, delays, itineraries, traffic, trips
from skyledger.operators.ranking import top_k_per_group


def flights(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "ontime")


# --- traffic -----------------------------------------------------------------

def airport_movements(spark: SparkSession, base: str) -> DataFrame:
    return traffic.airport_movements(flights(spark, base))


def airport_traffic(spark: SparkSession, base: str) -> DataFrame:
    return traffic.airport_traffic(flights(spark, base))


def top_airports(spark: SparkSession, base: str) -> DataFrame:
    return traffic.top_airports(airport_traffic(spark, base))


def yearly_top_airports(spark: SparkSession, base: str) -> DataFrame:
    return traffic.yearly_top_airports(flights(spark, base))


def airport_popularity_distribution(spark: SparkSession, base: str) -> DataFrame:
    return traffic.popularity_distribution(airport_traffic(spark, base))


def airport_popularity_fit(spark: SparkSession, base: str) -> DataFrame:
    return traffic.popularity_fit(airport_traffic(spark, base))


# --- delay statistics ----------------------------------------------------------

def carrier_arrival_delay(spark: SparkSession, base: str) -> DataFrame:
    return delays.delay_stats(flights(spark, base), ["carrier"], "arr_delay")


def airport_carrier_delay(spark: SparkSession, base: str) -> DataFrame:
    return delays.delay_stats(flights(spark, base), ["origin", "carrier"], "dep_delay")


def airport_delay_trend(spark: SparkSession, base: str) -> DataFrame:
    return delays.monthly_trend(flights(spark, base), ["origin"], "dep_delay")


def missed_connections(spark: SparkSession, base: str) -> DataFrame:
    return connections.missed_connections(flights(spark, base))


def airport_destination_delay(spark: SparkSession, base: str) -> DataFrame:
    return delays.delay_stats(flights(spark, base), ["origin", "dest"], "dep_delay")


def route_carrier_delay(spark: SparkSession, base: str) -> DataFrame:
    return delays.delay_stats(flights(spark, base), ["origin", "dest", "carrier"], "arr_delay")


def top_carriers(spark: SparkSession, base: str) -> DataFrame:
    return delays.best_overall(carrier_arrival_delay(spark, base), "carrier")


def yearly_top_carriers(spark: SparkSession, base: str) -> DataFrame:
    stats = delays.delay_stats(flights(spark, base), ["year", "carrier"], "arr_delay")
    return delays.best_members(stats, ["year"], "carrier", "mean")


def top_carriers_by_airport_total(spark: SparkSession, base: str) -> DataFrame:
    return delays.best_members(airport_carrier_delay(spark, base), ["origin"], "carrier", "total")


def top_carriers_by_airport_mean(spark: SparkSession, base: str) -> DataFrame:
    return delays.best_members(airport_carrier_delay(spark, base), ["origin"], "carrier", "mean")


def top_destinations_by_airport_total(spark: SparkSession, base: str) -> DataFrame:
    return delays.best_members(airport_destination_delay(spark, base), ["origin"], "dest", "total")


def top_destinations_by_airport_mean(spark: SparkSession, base: str) -> DataFrame:
    return delays.best_members(airport_destination_delay(spark, base), ["origin"], "dest", "mean")


def top_carriers_by_route_total(spark: SparkSession, base: str) -> DataFrame:
    return delays.best_members(route_carrier_delay(spark, base), ["origin", "dest"], "carrier",
                               "total")


def top_carriers_by_route_mean(spark: SparkSession, base: str) -> DataFrame:
    return delays.best_members(route_carrier_delay(spark, base), ["origin", "dest"], "carrier",
                               "mean")


def merge_delay_partials(spark: SparkSession, base: str) -> DataFrame:
    """Per-year partial (flights, total_delay) merged into overall statistics.

    The partials are what separate yearly runs would store; merging adds both
    columns and divides last, so the result equals a single pass exactly.
    """
    partials = (delays.delay_stats(flights(spark, base), ["year", "origin", "carrier"],
                                   "dep_delay")
                .select("origin", "carrier", "flights", "total_delay"))
    return delays.merge_delay_stats(partials, ["origin", "carrier"])


def top_carriers_at_busiest_airports(spark: SparkSession, base: str) -> DataFrame:
    """Best ten carriers by mean departure delay at each of the ten busiest airports.

    The busiest-airport side holds at most ten rows, so it is broadcast.
    """
    busiest = top_airports(spark, base).select(
        F.col("rank").alias("airport_rank"), F.col("airport").alias("origin"))
    ranked = top_carriers_by_airport_mean(spark, base)
    return (ranked.join(F.broadcast(busiest), "origin")
            .select("airport_rank", "origin", "rank", "carrier", "flights", "total_delay",
                    "mean_delay"))


def airport_carrier_summary(spark: SparkSession, base: str) -> DataFrame:
    from skyledger.operators.scores import ranking_summary
    return ranking_summary(top_carriers_by_airport_mean(spark, base), "origin", "carrier",
                           "carriers")




def monthly_airport_traffic(spark: SparkSession, base: str) -> DataFrame:
    """Movements per airport and calendar month, to show seasonality."""
    return (traffic.airport_traffic(flights(spark, base), extra_keys=("year", "month"))
            .select("year", "month", "airport", "movements"))


def carrier_cancellation_rate(spark: SparkSession, base: str) -> DataFrame:
    """Share of scheduled flights each carrier cancelled, per year."""
    return (delays.cancellation_rate(flights(spark, base), ["year", "carrier"])
            .select("year", "carrier", "scheduled", "cancelled", "cancellation_rate"))


def route_on_time_share(spark: SparkSession, base: str) -> DataFrame:
    """Per directed route, the share of operated flights arriving under 15 minutes late."""
    return delays.on_time_share(flights(spark, base), ["origin", "dest"])


def carriers_on_equal_routes(spark: SparkSession, base: str) -> DataFrame:
    return comparison.delays_on_equal_routes(flights(spark, base))


# --- two-leg trips ----------------------------------------------------------------

def first_legs(spark: SparkSession, base: str) -> DataFrame:
    return trips.first_legs(flights(spark, base))


def second_legs(spark: SparkSession, base: str) -> DataFrame:
    return trips.second_legs(flights(spark, base))


def trip_options_weekday(spark: SparkSession, base: str) -> DataFrame:
    return trips.trip_options(flights(spark, base), "weekday")


def trip_options_calendar(spark: SparkSession, base: str) -> DataFrame:
    return trips.trip_options(flights(spark, base), "calendar")


def best_legs_per_day(spark: SparkSession, base: str) -> DataFrame:
    return trips.best_legs_per_day(flights(spark, base))


def best_trips_weekday(spark: SparkSession, base: str) -> DataFrame:
    return trips.best_trips(flights(spark, base), "weekday")


def best_trips_calendar(spark: SparkSession, base: str) -> DataFrame:
    return trips.best_trips(flights(spark, base), "calendar")


def best_trip_for_requests_weekday(spark: SparkSession, base: str) -> DataFrame:
    return trips.best_trip_for_requests(flights(spark, base),
                                        read_table(spark, base, "trip_requests"), "weekday")


def best_trip_for_requests_calendar(spark: SparkSession, base: str) -> DataFrame:
    return trips.best_trip_for_requests(flights(spark, base),
                                        read_table(spark, base, "trip_requests"), "calendar")


def layover_pair_counts(spark: SparkSession, base: str) -> DataFrame:
    return trips.layover_pair_counts(flights(spark, base))


def trip_rule_comparison(spark: SparkSession, base: str) -> DataFrame:
    legs = trips.best_legs_per_day(flights(spark, base)).checkpoint()
    weekday = trips.least_per_triple(trips.trips_from_best_legs(legs, "weekday"))
    calendar = trips.least_per_triple(trips.trips_from_best_legs(legs, "calendar"))
    return trips.compare_rules(weekday, calendar)


def earliest_arrival_for_requests(spark: SparkSession, base: str) -> DataFrame:
    return itineraries.earliest_arrival_for_requests(flights(spark, base), read_table(spark, base, "trip_requests"))


def trip_advice_for_requests(spark: SparkSession, base: str) -> DataFrame:
    return advice.trip_advice(flights(spark, base), read_table(spark, base, "trip_requests"))
