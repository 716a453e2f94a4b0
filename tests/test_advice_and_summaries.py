"""Carrier advice, carriers on equal routes and monthly summaries, by hand and by brute force."""

from __future__ import annotations

import datetime
import math
import tempfile
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from skyledger.operators import advice, comparison, summaries
from skyledger.plans import batch

LEG = "carrier string, origin string, dest string, year int, month int, day_of_month int, dep_time double, arr_delay double, cancelled int"


def test_advice_ignores_later_flights(spark):
    flights = spark.createDataFrame([
        ("X1", "AAA", "BBB", 2008, 1, 1, 900.0, 10.0, 0), ("X1", "AAA", "BBB", 2008, 1, 2, 900.0, 20.9, 0),
        ("X2", "AAA", "BBB", 2008, 1, 2, 1200.0, 15.0, 0), ("X3", "AAA", "BBB", 2008, 1, 3, 900.0, -60.0, 0),
        ("X4", "AAA", "BBB", 2008, 1, 1, 1300.0, -60.0, 0), ("X5", "AAA", "BBB", 2008, 1, 1, 900.0, -60.0, 1),
        ("X6", "BBB", "CCC", 2008, 1, 2, 1500.0, -5.0, 0)], LEG)
    requests = spark.createDataFrame(
        [(i, " aaa", "BBB", "CCC", None, datetime.datetime(2008, 1, day, 8)) for i, day in enumerate([1, 2, 3, 4, 4])],
        "request_id long, origin string, via string, dest string, trip_date date, requested_at timestamp")
    rows = {r.request_id: tuple(r)[4:] for r in advice.trip_advice(flights, requests).collect()}
    assert rows == {0: (None,) * 7, 1: ("X1", 1, 10.0, None, None, None, None),
                    2: ("X1", 2, 15.0, "X6", 1, -5.0, 10.0),  # X2 has the same mean, but a greater code
                    3: ("X3", 1, -60.0, "X6", 1, -5.0, -65.0), 4: ("X3", 1, -60.0, "X6", 1, -5.0, -65.0)}


def test_equal_routes_solve_least_squares(spark, sf001):
    flights = batch.flights(spark, sf001).where("origin < 'J'")
    alone = flights.limit(1).select(*[F.lit("ZZ").alias(c) if c in ("carrier", "origin", "dest") else F.lit(7.0).alias(c)
                                      if c == "arr_delay" else F.lit(0).alias(c) if c == "cancelled" else F.col(c) for c in flights.columns])
    flights = flights.unionByName(alone)
    got = {r.carrier: r for r in comparison.delays_on_equal_routes(flights).collect()}
    rows = [(r.carrier, (r.origin, r.dest), math.trunc(r.arr_delay)) for r in flights.collect()
            if r.cancelled != 1 and r.arr_delay is not None and math.isfinite(r.arr_delay)]
    carriers, routes = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    design = np.zeros((len(rows), len(carriers) + len(routes)))
    for i, (carrier, route, _) in enumerate(rows):
        design[i, carriers.index(carrier)] = design[i, len(carriers) + routes.index(route)] = 1
    shares = np.linalg.lstsq(design, np.array([r[2] for r in rows], float), rcond=None)[0]
    assert set(got) == set(carriers)
    assert got["ZZ"].peer_group == "ZZ" and got["ZZ"].adjusted_delay == got["ZZ"].mean_delay == 7
    for group in {r.peer_group for r in got.values()}:
        members = [c for c in carriers if got[c].peer_group == group]
        assert group == min(members)
        here = [r for r in rows if r[0] in members]
        of_routes = np.mean([shares[len(carriers) + routes.index(r[1])] for r in here])
        for c in members:
            assert math.isclose(got[c].adjusted_delay, shares[carriers.index(c)] + of_routes, abs_tol=1e-6), c
        assert math.isclose(sum(got[c].adjusted_delay * got[c].flights for c in members), sum(r[2] for r in here), rel_tol=1e-9)


def _check(row, delays, dests):
    assert row.flights == len(delays) and abs(row.destinations - len(dests)) <= max(1, 0.05 * len(dests))
    for q, value in ((0.5, row.median_delay), (0.9, row.p90_delay)):
        places = [i for i, x in enumerate(sorted(delays), 1) if x == value]
        assert min(abs(i - q * len(delays)) for i in places) <= 0.01 * len(delays) + 1


def test_rolling_year_against_all_flights(spark, sf01):
    flights = batch.flights(spark, sf01).withColumn("origin", F.substring("origin", 1, 1))
    path = tempfile.mkdtemp(prefix="summaries-")
    # January comes with wrong delays first, and is loaded again.
    summaries.store_months(flights.withColumn("dep_delay", F.when(F.col("month") == 1, 999.0).otherwise(F.col("dep_delay"))), path)
    summaries.store_months(flights.where("month = 1"), path)
    stored = summaries.stored_months(spark, path)
    months = defaultdict(list)
    for r in flights.where("cancelled is null or cancelled <> 1").select("origin", "year", "month", "dest", "dep_delay").collect():
        if r.dep_delay is not None and math.isfinite(r.dep_delay):
            months[r.origin, r.year * 12 + r.month - 1].append((math.trunc(r.dep_delay), r.dest))
    rows = summaries.rolling_months(stored).collect()
    assert {(r.origin, r.year * 12 + r.month - 1) for r in rows} == set(months) and len(rows) == len(months)
    for r in rows:
        last = r.year * 12 + r.month - 1
        covered = [x for m in range(last - 11, last + 1) for x in months.get((r.origin, m), [])]
        _check(r, [d for d, _ in covered], {dest for _, dest in covered})
    for r in summaries.span_of_months(stored, (2007, 11), (2008, 2)).collect():
        covered = [x for m in range(2007 * 12 + 10, 2008 * 12 + 2) for x in months.get((r.origin, m), [])]
        _check(r, [d for d, _ in covered], {dest for _, dest in covered})


def test_month_without_flights_left_is_emptied(spark, sf001):
    flights = batch.flights(spark, sf001).where("year = 2008 and month <= 2")
    path = tempfile.mkdtemp(prefix="summaries-")
    summaries.store_months(flights, path)
    summaries.store_months(flights.where("month = 2").withColumn("cancelled", F.lit(1)), path)
    assert {r.month for r in summaries.stored_months(spark, path).select("month").distinct().collect()} == {1}
