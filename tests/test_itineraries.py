"""Earliest arrivals against a plain search, and fits of popularity by hand."""

from __future__ import annotations

import datetime
import math
import random

from pyspark.sql import functions as F

from skyledger.operators import traffic

FLIGHT = "year int, month int, day_of_month int, origin string, dest string, crs_dep_time int, crs_arr_time int"


def plain_search(flights, start, goal, day):
    """(arrival, legs) by trying all flights of the day in rounds."""
    def minutes(t):
        return t // 100 * 60 + t % 100
    legs = [f for f in flights if f[2] == day and f[6] is not None and f[6] > f[5]]
    here, known, found = {start: None}, {}, None
    for n in range(1, len(legs) + 1):
        there = {}
        for f in legs:
            if f[3] in here and (here[f[3]] is None or minutes(f[5]) >= minutes(here[f[3]]) + 30):
                there[f[4]] = min(f[6], there.get(f[4], 9999))
        here = {a: t for a, t in there.items() if t < known.get(a, 9999)}
        known.update(here)
        if goal in here:
            found = (here[goal], n)
        if not here:
            break
    return found or (None, None)


def test_popularity_fit(spark):
    counts = [3, 5, 5, 40, 1000]
    rows = {r.model: r for r in traffic.popularity_fit(spark.createDataFrame(
        [(str(i), x) for i, x in enumerate(counts)], "airport string, movements long")).collect()}
    a = 1 + 5 / sum(math.log(x / 3) for x in counts)
    mean = sum(map(math.log, counts)) / 5
    sd = math.sqrt(sum((math.log(x) - mean) ** 2 for x in counts) / 5)
    power = sum(math.log((a - 1) / 3 * (x / 3) ** -a) for x in counts)
    normal = sum(math.log(math.exp(-(math.log(x) - mean) ** 2 / (2 * sd * sd)) / (x * sd * math.sqrt(2 * math.pi))) for x in counts)
    assert math.isclose(rows["power_law"].exponent, a) and math.isclose(rows["power_law"].log_likelihood, power)
    assert math.isclose(rows["log_normal"].log_mean, mean) and math.isclose(rows["log_normal"].log_stddev, sd)
    assert math.isclose(rows["log_normal"].log_likelihood, normal)
    assert rows["power_law"].log_mean is None and rows["log_normal"].exponent is None
    assert (rows["power_law"].rank == 1) == (power > normal)


def test_popularity_of_equal_airports(spark):
    equal = spark.range(4).select(F.col("id").cast("string").alias("airport"), F.lit(7).cast("long").alias("movements"))
    rows = traffic.popularity_fit(equal).collect()
    assert {(r.model, r.airports, r.rank, r.exponent, r.log_mean, r.log_likelihood) for r in rows} == {
        (m, 4, None, None, None, None) for m in ("power_law", "log_normal")}
    assert traffic.popularity_fit(equal.limit(0)).count() == 0
