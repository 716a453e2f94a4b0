"""Two-leg trips origin -> via -> dest: a morning first leg into the layover
airport and an afternoon second leg out of it, two days later.

Two day rules exist.  ``weekday`` pairs legs whose day-of-week numbers differ by
exactly two, whatever their dates (so different weeks pair and the second leg
may fly first); ``calendar`` needs the second leg's date to be the first leg's
date plus two days.  A leg's delay is its arrival delay, not truncated.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.joins import grid_join
from skyledger.functions.flights import finite_or_null, flight_date, is_first_leg, is_leg, \
    is_second_leg, NOON

GAP_DAYS = 2
RULES = ("weekday", "calendar")
DATE_COLUMNS = ["year", "month", "day_of_month"]
LEG_COLUMNS = ["origin", "dest", "arr_delay", "year", "month", "day_of_month", "day_of_week"]
TRIP_COLUMNS = ["origin", "via", "dest", "total_delay", "year", "month", "day_of_month"]
LEG_KEYS = ["origin", "dest", "year", "month", "day_of_month", "day_of_week"]
# Column holding a leg's flight date in stored best-leg tables.
LEG_DATE = "leg_date"


def _check_rule(rule: str) -> None:
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}, not {rule!r}")


def first_legs(flights: DataFrame, cutoff: int = NOON) -> DataFrame:
    """Operated legs leaving at or before ``cutoff``; a non-finite delay becomes null."""
    return (flights.where(is_first_leg(cutoff))
            .select("origin", "dest", finite_or_null("arr_delay").alias("arr_delay"),
                    *DATE_COLUMNS, "day_of_week"))


def second_legs(flights: DataFrame, cutoff: int = NOON) -> DataFrame:
    """Operated legs leaving at or after ``cutoff``."""
    return (flights.where(is_second_leg(cutoff))
            .select("origin", "dest", finite_or_null("arr_delay").alias("arr_delay"),
                    *DATE_COLUMNS, "day_of_week"))


def _pair_keys(first: DataFrame, second: DataFrame, rule: str, gap: int):
    """Equi-join keys for the day rule: the theta condition |dow_a - dow_b| = gap
    becomes an equality by emitting each first leg once per matching weekday."""
    if rule == "weekday":
        a = first.withColumn("_day", F.explode(F.array(F.col("day_of_week") - gap,
                                                       F.col("day_of_week") + gap)))
        b = second.withColumn("_day", F.col("day_of_week"))
    else:
        a = first.withColumn("_day", F.date_add(flight_date(), gap))
        b = second.withColumn("_day", flight_date())
    return a, b


def trip_options(flights: DataFrame, rule: str = "calendar", gap: int = GAP_DAYS,
                 grid: int = 4) -> DataFrame:
    """Every (first leg, second leg) pair meeting at the layover airport under ``rule``.

    Repeated rows multiply pairs.  The join is an equi-join on (layover, day).
    Under the weekday rule there are only seven days per layover, with very many
    pairs each, so every key is spread over ``grid`` x ``grid`` cells.  Calendar
    keys spread a hub over every date, and adaptive execution splits what is
    still too large.
    """
    _check_rule(rule)
    if gap <= 0:
        raise ValueError("gap must be positive")
    a, b = _pair_keys(first_legs(flights), second_legs(flights), rule, gap)
    a = a.select(F.col("origin"), F.col("dest").alias("via"), F.col("arr_delay").alias("_a"),
                 *DATE_COLUMNS, "_day")
    b = b.select(F.col("origin").alias("via"), F.col("dest").alias("_dest"),
                 F.col("arr_delay").alias("_b"), "_day")
    pairs = grid_join(a, b, ["via", "_day"], grid) if rule == "weekday" else a.join(b, ["via", "_day"])
    return pairs.select("origin", "via", F.col("_dest").alias("dest"),
                        (F.col("_a") + F.col("_b")).alias("total_delay"), *DATE_COLUMNS)


def best_legs_per_day(flights: DataFrame, cutoff: int = NOON) -> DataFrame:
    """Per directed route and day, the least delay of a first leg and of a second leg.

    One scan and one partially-aggregated shuffle; every best trip is built from
    these per-day minima, since the least sum of two legs is the sum of the
    least legs.
    """
    delay = finite_or_null("arr_delay")
    dep = F.col("dep_time")
    return (flights.where(is_leg() & delay.isNotNull())
            .groupBy("origin", "dest", *DATE_COLUMNS, "day_of_week")
            .agg(F.min(F.when(dep <= cutoff, delay)).alias("best_first_delay"),
                 F.min(F.when(dep >= cutoff, delay)).alias("best_second_delay"))
            .where(F.col("best_first_delay").isNotNull() | F.col("best_second_delay").isNotNull()))


def _best_first(best_legs: DataFrame) -> DataFrame:
    return best_legs.where(F.col("best_first_delay").isNotNull()).select(
        "origin", F.col("dest").alias("via"), F.col("best_first_delay").alias("_a"),
        *DATE_COLUMNS, "day_of_week")


def _best_second(best_legs: DataFrame) -> DataFrame:
    return best_legs.where(F.col("best_second_delay").isNotNull()).select(
        F.col("origin").alias("via"), F.col("dest").alias("_dest"),
        F.col("best_second_delay").alias("_b"), *DATE_COLUMNS, "day_of_week")


def least_per_triple(candidates: DataFrame) -> DataFrame:
    """The least total per (origin, via, dest) of candidates, which all have one; the
    earliest first-leg date on ties.

    A struct minimum compares (total, year, month, day) in order and aggregates
    partially before the shuffle, but Spark sorts all candidates for it.  The total is
    a minimum of its own, so that a query that reads no dates needs no such sort.
    """
    best = (candidates.groupBy("origin", "via", "dest")
            .agg(F.min("total_delay").alias("total_delay"),
                 F.min(F.struct("total_delay", *DATE_COLUMNS)).alias("_best")))
    return best.select("origin", "via", "dest", "total_delay",
                       *[F.col(f"_best.{c}").alias(c) for c in DATE_COLUMNS])


def trips_from_best_legs(best_legs: DataFrame, rule: str = "calendar",
                         gap: int = GAP_DAYS, yearly: bool = False) -> DataFrame:
    """Candidate (origin, via, dest, total, first-leg date) rows from per-day minima.

    calendar: first-leg minima per day joined to second-leg minima two days on.  With
    ``yearly``, the days of a year are compared where they are paired and give only
    its least trips; else Spark sorts those of every day to find their dates.
    weekday: the second leg's date does not matter, so second legs reduce to one
    minimum per (route, weekday) and first legs to one per (route, weekday)
    keeping the earliest date of the least delay; the join is then tiny.
    """
    _check_rule(rule)
    if rule == "calendar" and yearly:
        return changed_trips(best_legs, F.lit(True), gap)
    a, b = _best_first(best_legs), _best_second(best_legs)
    if rule == "calendar":
        a = a.withColumn("_day", F.date_add(flight_date(), gap))
        b = b.withColumn("_day", flight_date()).drop(*DATE_COLUMNS)
    else:
        a = (a.groupBy("origin", "via", "day_of_week")
             .agg(F.min("_a").alias("_a"), F.min(F.struct("_a", *DATE_COLUMNS)).alias("_m"))
             .select("origin", "via", "day_of_week", "_a", *[f"_m.{c}" for c in DATE_COLUMNS])
             .withColumn("_day", F.explode(F.array(F.col("day_of_week") - gap,
                                                   F.col("day_of_week") + gap))))
        b = (b.groupBy("via", "_dest", "day_of_week").agg(F.min("_b").alias("_b"))
             .withColumnRenamed("day_of_week", "_day"))
    return (a.join(b, ["via", "_day"], "inner")
            .select("origin", "via", F.col("_dest").alias("dest"),
                    (F.col("_a") + F.col("_b")).alias("total_delay"), *DATE_COLUMNS))


def merge_best_legs(legs: DataFrame) -> DataFrame:
    """The least first-leg and second-leg delay per route and day of several tables
    of best legs, and the last ``sent_date`` and ``_batch``."""
    return legs.groupBy(*LEG_KEYS, LEG_DATE).agg(*[f(c).alias(c) for c, f in [
        ("best_first_delay", F.min), ("best_second_delay", F.min), ("sent_date", F.max), ("_batch", F.max)]])


def new_or_better(best: DataFrame, stored: DataFrame) -> DataFrame:
    """The rows of a table of best legs that ``stored`` lacks, or holds with a longer
    delay.  The tables are merged, since stored legs may be too many to be sent whole
    to every task."""
    known = stored.select(*LEG_KEYS, F.col("best_first_delay").alias("_a"), F.col("best_second_delay").alias("_b"))
    return best.join(known.hint("merge"), LEG_KEYS, "left").where(
        "coalesce(best_first_delay < _a, best_first_delay is not null and _a is null)"
        " or coalesce(best_second_delay < _b, best_second_delay is not null and _b is null)").drop("_a", "_b")


def _least_sums(legs: pa.Table) -> pa.Table:
    """The least trip between every two airports over one layover airport, from the
    ``delay`` of its legs by ``airport`` and ``day``, the day on which trips go on.

    Days in which no leg has ``changed`` are left out.  The others are taken in order,
    so the earliest wins a tie.  A leg that is not flown is NaN, which no total is.
    """
    day, delay, lands, changed = (legs[name].to_numpy() for name in ("day", "delay", "lands", "changed"))
    airports = legs["airport"].combine_chunks().dictionary_encode("encode")
    code, days = airports.indices.to_numpy(), np.unique(day[changed])
    paired = np.isin(day, days)

    def by_day(side: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ends, column = np.unique(code[side], return_inverse=True)
        delays = np.full((len(days), len(ends)), np.nan)
        np.fmin.at(delays, (np.searchsorted(days, day[side]), column), delay[side])
        return ends, delays

    (origins, into), (dests, out) = by_day(paired & lands), by_day(paired & ~lands)
    least = np.full((len(origins), len(dests)), np.nan)
    on = np.zeros(least.shape, np.int32)
    for today, a, b in zip(days, into, out):
        total = a[:, None] + b
        better = (total < least) | (np.isnan(least) & ~np.isnan(total))
        np.copyto(least, total, where=better)
        np.copyto(on, today, where=better)
    i, j = np.nonzero(~np.isnan(least))
    return pa.table({"origin": airports.dictionary.take(pa.array(origins[i])), "via": legs["via"].take(pa.array(np.zeros_like(i))),
                     "dest": airports.dictionary.take(pa.array(dests[j])), "total_delay": least[i, j], "day": on[i, j]})


def changed_trips(best_legs: DataFrame, changed: Column, gap: int = GAP_DAYS) -> DataFrame:
    """Calendar-rule candidates from per-day minima, for the days of a layover airport
    in which one is ``changed``.

    The trips of a day grow with the product of the routes into and out of an airport.
    So they are compared day by day where they are made, and each year of an airport
    gives only its least trip between every two others.
    """
    date = flight_date()
    ends = best_legs.select(changed.alias("changed"), F.inline(F.array(
        F.struct(F.col("dest").alias("via"), F.col("origin").alias("airport"), F.date_add(date, gap).alias("date"),
                 F.col("best_first_delay").alias("delay"), F.lit(True).alias("lands")),
        F.struct(F.col("origin").alias("via"), F.col("dest").alias("airport"), date.alias("date"),
                 F.col("best_second_delay").alias("delay"), F.lit(False).alias("lands")))))
    # Few bytes take long to compare, so their tasks are not made fewer.
    tasks = int(best_legs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = (ends.where("via is not null and date is not null and delay is not null")
             .select("via", F.year("date").alias("year"), "airport", F.unix_date("date").alias("day"), "delay", "lands", "changed")
             .repartition(tasks, "via", "year").groupBy("via", "year").applyInArrow(_least_sums, "origin string, via string, dest string, total_delay double, day int"))
    left = F.date_sub(F.date_from_unix_date("day"), gap)
    return found.select("origin", "via", "dest", "total_delay", F.year(left).alias("year"), F.month(left).alias("month"),
                        F.dayofmonth(left).alias("day_of_month"))


def best_trips(flights: DataFrame, rule: str = "calendar", gap: int = GAP_DAYS) -> DataFrame:
    """Per (origin, via, dest), the trip with the least total arrival delay;
    trips with a missing delay never win; the earliest first-leg date breaks ties.

    The per-day minima are checkpointed once (routes x days rows) and serve
    both legs of a trip, so the flight table is scanned once."""
    legs = best_legs_per_day(flights).checkpoint()
    return least_per_triple(trips_from_best_legs(legs, rule, gap, yearly=True))


def normalize_requests(requests: DataFrame) -> DataFrame:
    """Request codes with surrounding white space removed and letters upper-cased."""
    def clean(c: str):
        return F.upper(F.regexp_replace(F.col(c), r"^\s+|\s+$", ""))
    return requests.select("request_id", clean("origin").alias("origin"),
                           clean("via").alias("via"), clean("dest").alias("dest"), "trip_date")


def best_trip_for_requests(flights: DataFrame, requests: DataFrame, rule: str = "calendar",
                           gap: int = GAP_DAYS) -> DataFrame:
    """For each request (origin, via, dest, trip_date), the least total delay of a
    matching trip whose first leg flies on trip_date; null when there is none.

    Legs reduce to per-day minima before they meet the requests, so each request
    joins a handful of rows whatever the number of flights.
    """
    _check_rule(rule)
    req = normalize_requests(requests)
    legs = best_legs_per_day(flights).checkpoint()
    a = (_best_first(legs).withColumn("_date", flight_date())
         .select("origin", "via", "_date", "day_of_week", "_a"))
    b = _best_second(legs)
    matched = req.join(a, (req["origin"] == a["origin"]) & (req["via"] == a["via"])
                       & (req["trip_date"] == a["_date"]), "inner") \
        .select("request_id", req["via"].alias("via"), req["dest"].alias("_dest"),
                "trip_date", "day_of_week", "_a")
    if rule == "calendar":
        b = b.withColumn("_day", flight_date()).select("via", "_dest", "_day", "_b")
        matched = matched.withColumn("_day", F.date_add("trip_date", gap))
    else:
        b = (b.groupBy("via", "_dest", "day_of_week").agg(F.min("_b").alias("_b"))
             .withColumnRenamed("day_of_week", "_day"))
        matched = matched.withColumn("_day", F.explode(F.array(F.col("day_of_week") - gap,
                                                               F.col("day_of_week") + gap)))
    totals = (matched.join(b, ["via", "_dest", "_day"], "inner")
              .groupBy("request_id").agg(F.min(F.col("_a") + F.col("_b")).alias("total_delay")))
    return (req.join(totals, "request_id", "left")
            .select("request_id", "origin", "via", "dest", "trip_date", "total_delay"))


def leg_counts_per_day(flights: DataFrame, cutoff: int = NOON) -> DataFrame:
    """Per (airport, day_of_week, date): first legs arriving and second legs
    leaving, from one scan and one partially aggregated shuffle.  A noon leg
    counts on both sides."""
    dep = F.col("dep_time")
    ends = (flights.where(is_leg())
            .select(F.inline(F.array(
                F.struct(F.col("dest").alias("via"), F.lit(1).alias("_first"),
                         F.lit(0).alias("_second")),
                F.struct(F.col("origin").alias("via"), F.lit(0).alias("_first"),
                         F.lit(1).alias("_second")))),
                    "day_of_week", flight_date().alias("_date"), dep.alias("_dep"))
            .where(((F.col("_first") == 1) & (F.col("_dep") <= cutoff))
                   | ((F.col("_second") == 1) & (F.col("_dep") >= cutoff))))
    return (ends.groupBy("via", "day_of_week", "_date")
            .agg(F.sum("_first").cast("long").alias("_na"),
                 F.sum("_second").cast("long").alias("_nb")))


def layover_pair_counts(flights: DataFrame, gap: int = GAP_DAYS) -> DataFrame:
    """Per layover airport, the number of (first leg in, second leg out) pairs in
    all and under each day rule, counted from per-day leg counts without
    forming the pairs.  The counts are checkpointed (they grow with airports and
    days, not flights) so the flight table is scanned once."""
    counts = leg_counts_per_day(flights).checkpoint()
    all_pairs = (counts.groupBy("via")
                 .agg((F.sum("_na") * F.sum("_nb")).alias("pairs")))
    a_dow = counts.groupBy("via", "day_of_week").agg(F.sum("_na").alias("_na"))
    b_dow = counts.groupBy("via", "day_of_week").agg(F.sum("_nb").alias("_nb"))
    weekday = (a_dow.where(F.col("_na") > 0)
               .withColumn("_day", F.explode(F.array(F.col("day_of_week") - gap,
                                                     F.col("day_of_week") + gap)))
               .drop("day_of_week")
               .join(b_dow.where(F.col("_nb") > 0).withColumnRenamed("day_of_week", "_day"),
                     ["via", "_day"])
               .groupBy("via").agg(F.sum(F.col("_na") * F.col("_nb")).alias("weekday_pairs")))
    dated = counts.where(F.col("_date").isNotNull())
    a_date = (dated.where(F.col("_na") > 0)
              .groupBy("via", F.date_add("_date", gap).alias("_day"))
              .agg(F.sum("_na").alias("_na")))
    b_date = (dated.where(F.col("_nb") > 0)
              .groupBy("via", F.col("_date").alias("_day")).agg(F.sum("_nb").alias("_nb")))
    calendar = (a_date.join(b_date, ["via", "_day"])
                .groupBy("via").agg(F.sum(F.col("_na") * F.col("_nb")).alias("calendar_pairs")))
    return (all_pairs.where(F.col("pairs") > 0)
            .join(weekday, "via", "left").join(calendar, "via", "left")
            .select("via", F.col("pairs").cast("long").alias("pairs"),
                    F.coalesce("weekday_pairs", F.lit(0)).cast("long").alias("weekday_pairs"),
                    F.coalesce("calendar_pairs", F.lit(0)).cast("long").alias("calendar_pairs")))


def compare_rules(weekday: DataFrame, calendar: DataFrame) -> DataFrame:
    """Best totals of both rules side by side per (origin, via, dest)."""
    keys = ["origin", "via", "dest"]
    return (weekday.select(*keys, F.col("total_delay").alias("weekday_total"))
            .join(calendar.select(*keys, F.col("total_delay").alias("calendar_total")),
                  keys, "full_outer"))
