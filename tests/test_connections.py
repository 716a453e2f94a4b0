"""Missed connections against a plain count of every pair."""

from __future__ import annotations

import datetime
import random

from skyledger.operators import connections

FLIGHTS = ("year int, month int, day_of_month int, crs_dep_time int, crs_arr_time int, dep_delay double, arr_delay double, "
           "origin string, dest string, cancelled int")


def _flight(rng: random.Random) -> tuple:
    def clock() -> int:
        return rng.randrange(24) * 100 + rng.randrange(60)

    def delay() -> float | None:
        return rng.choice([None, float("nan"), -20.5, *[rng.gauss(20, 90) for _ in range(9)]])
    day = datetime.date(2008, 1, 20) + datetime.timedelta(days=rng.randrange(14))
    return (day.year, day.month, day.day, clock(), rng.choice([None, 2400, *[clock() for _ in range(8)]]), delay(), delay(),
            rng.choice(["A", "B", None]), rng.choice("AB"), rng.choice([None, 0, 0, 0, 1]))


def _counted(rows: list[tuple]) -> dict:
    arrivals, departures = [], []
    for year, month, day, dep, arr, dep_delay, arr_delay, origin, dest, cancelled in rows:
        start = datetime.date(year, month, day).toordinal() * 1440
        if cancelled == 1:
            continue
        if arr is not None and arr_delay is not None and arr_delay == arr_delay:
            arrivals.append((dest, start + arr // 100 * 60 + arr % 100 + 1440 * (arr < dep), int(arr_delay)))
        if dep_delay is not None and dep_delay == dep_delay:
            departures.append((origin, start + dep // 100 * 60 + dep % 100, int(dep_delay)))
    found: dict = {}
    for via, due_in, late_in in arrivals:
        for origin, due_out, late_out in departures:
            if via == origin and 30 <= due_out - due_in <= 180:
                n, missed = found.get(via, (0, 0))
                found[via] = (n + 1, missed + (due_in + late_in > due_out + late_out))
    return found


def test_missed_connections_equal_a_count_of_all_pairs(spark, monkeypatch):
    rng = random.Random(3)
    rows = [_flight(rng) for _ in range(900)]
    rows += rows[:50]
    # Short periods, so that connections cross from one to the next.
    monkeypatch.setattr(connections, "PERIOD_MINUTES", 100)
    result = connections.missed_connections(spark.createDataFrame(rows, FLIGHTS)).collect()
    assert {r.via: (r.connections, r.missed) for r in result} == _counted(rows)


def test_very_many_connections_are_counted_without_being_formed(spark):
    n = 300_000
    # Half arrive at ten, half leave at eleven: n * n / 4 connections.
    flights = spark.range(n).selectExpr(
        "2008 year", "1 month", "5 day_of_month", "if(id % 2 = 0, 800, 1100) crs_dep_time", "if(id % 2 = 0, 1000, 1300) crs_arr_time",
        "0D dep_delay", "if(id % 4 = 0, 90D, 0D) arr_delay", "if(id % 2 = 0, 'A', 'B') origin", "if(id % 2 = 0, 'B', 'C') dest",
        "0 cancelled")
    assert [tuple(r) for r in connections.missed_connections(flights).collect()] == [("B", n * n // 4, n * n // 8, 0.5)]
