"""Hand-checked answers on a ten-flight table: cancellation, truncation, ties,
self-loops, both day rules of the trip search and missing delays."""

from __future__ import annotations

import pytest

from skyledger.operators import delays, traffic, trips
from tests.fixtures import ten_flights


@pytest.fixture(scope="module")
def flights(spark):
    return ten_flights(spark).cache()


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_traffic_counts_self_loops_twice_and_skips_cancelled(flights):
    got = dict(_rows(traffic.airport_traffic(flights), "airport", "movements"))
    assert got == {"AAA": 7, "BBB": 5, "CCC": 4, "DDD": 1, "EEE": 1}


def test_top_airports_greater_code_wins_tie(flights):
    top = traffic.top_airports(traffic.airport_traffic(flights), 4)
    assert [r["airport"] for r in top.orderBy("rank").collect()] == ["AAA", "BBB", "CCC", "EEE"]


def test_carrier_means_truncate_and_skip_missing(flights):
    stats = delays.delay_stats(flights, ["carrier"], "arr_delay")
    got = dict(_rows(stats, "carrier", "mean_delay"))
    assert got == {"X2": -5.0, "X1": 5.75, "X3": 8.0, "ZZ (1)": 8.0}
    best = delays.best_overall(stats, "carrier", "mean", 3)
    assert [r["carrier"] for r in best.orderBy("rank").collect()] == ["X2", "X1", "X3"]


def test_total_and_mean_order_differ(flights):
    stats = delays.delay_stats(flights, ["origin", "carrier"], "dep_delay")
    aaa = stats.where("origin = 'AAA'")
    by_total = delays.best_members(aaa, ["origin"], "carrier", "total").orderBy("rank")
    by_mean = delays.best_members(aaa, ["origin"], "carrier", "mean").orderBy("rank")
    assert [(r["carrier"], r["total_delay"]) for r in by_total.collect()] == \
        [("X2", -1), ("ZZ (1)", 8), ("X1", 11)]
    assert [(r["carrier"], r["mean_delay"]) for r in by_mean.collect()] == \
        [("X2", -1.0), ("X1", 5.5), ("ZZ (1)", 8.0)]


def test_destinations_use_departure_delay(flights):
    stats = delays.delay_stats(flights, ["origin", "dest"], "dep_delay").where("origin = 'BBB'")
    assert _rows(stats, "dest", "total_delay", "mean_delay") == [("AAA", 20, 20.0),
                                                                  ("CCC", -2, -1.0)]


def test_route_without_arrival_delay_has_no_row(flights):
    stats = delays.delay_stats(flights, ["origin", "dest", "carrier"], "arr_delay")
    assert stats.where("origin = 'BBB' AND dest = 'AAA'").count() == 0
    assert _rows(stats.where("origin = 'AAA' AND dest = 'BBB'"), "carrier", "total_delay") == \
        [("X1", 10), ("X2", -1)]


def _approx(rows):
    return sorted((o, v, d, None if t is None else round(t, 6)) for o, v, d, t in rows)


def test_weekday_options(flights):
    got = _rows(trips.trip_options(flights, "weekday"), "origin", "via", "dest", "total_delay")
    assert _approx(got) == _approx([
        ("AAA", "BBB", "CCC", 14.0), ("AAA", "BBB", "AAA", None), ("AAA", "BBB", "CCC", 1.0),
        ("AAA", "BBB", "CCC", 2.3), ("AAA", "BBB", "AAA", None), ("AAA", "BBB", "CCC", -10.7),
        ("AAA", "AAA", "DDD", 15.0)])


def test_calendar_options(flights):
    got = _rows(trips.trip_options(flights, "calendar"), "origin", "via", "dest", "total_delay")
    assert _approx(got) == _approx([
        ("AAA", "BBB", "CCC", 14.0), ("AAA", "BBB", "AAA", None), ("AAA", "BBB", "CCC", 2.3),
        ("AAA", "BBB", "AAA", None), ("CCC", "AAA", "DDD", 9.0)])


def test_best_trips_per_rule(flights):
    cal = _rows(trips.best_trips(flights, "calendar"), "origin", "via", "dest", "total_delay")
    assert _approx(cal) == _approx([("AAA", "BBB", "CCC", 2.3), ("CCC", "AAA", "DDD", 9.0)])
    week = _rows(trips.best_trips(flights, "weekday"), "origin", "via", "dest", "total_delay")
    assert _approx(week) == _approx([("AAA", "AAA", "DDD", 15.0), ("AAA", "BBB", "CCC", -10.7)])


def test_best_trips_of_odd_legs(spark):
    # Made-up legs: repeated, with missing airports or delays, equal totals, an impossible
    # date and delays whose sum is too large for a double.
    legs = spark.createDataFrame([
        ("AAA", "HUB", 2008, 2, 28, 4, 5.0, None), ("AAA", "HUB", 2008, 2, 28, 4, 5.0, None),
        ("AAA", "HUB", 2008, 2, 27, 3, 5.0, None), ("AAA", "HUB", 2008, 2, 30, 6, -9.0, None),
        (None, "HUB", 2008, 2, 28, 4, 1.0, None), ("AAA", None, 2008, 2, 28, 4, 0.0, None),
        ("HUB", "BBB", 2008, 3, 1, 6, None, 2.0), ("HUB", "BBB", 2008, 2, 29, 5, None, 2.0),
        ("HUB", None, 2008, 3, 1, 6, None, 3.0), (None, "BBB", 2008, 3, 1, 6, None, 0.0),
        ("HUB", "CCC", 2008, 3, 1, 6, None, None), ("HUB", "DDD", 2007, 1, 4, 4, None, 1.0),
        ("AAA", "FAR", 2008, 2, 28, 4, 1e308, None), ("FAR", "BBB", 2008, 3, 1, 6, None, 1e308)],
        "origin string, dest string, year int, month int, day_of_month int, day_of_week int, "
        "best_first_delay double, best_second_delay double")
    both = {("AAA", "HUB", "BBB", 7.0, 2008, 2, 27), ("AAA", "HUB", None, 8.0, 2008, 2, 28),
            (None, "HUB", "BBB", 3.0, 2008, 2, 28), (None, "HUB", None, 4.0, 2008, 2, 28),
            ("AAA", "FAR", "BBB", float("inf"), 2008, 2, 28)}
    weekday = {("AAA", "HUB", "DDD", -8.0, 2008, 2, 30)}
    for rule, yearly, more in (("calendar", False, set()), ("calendar", True, set()), ("weekday", True, weekday)):
        found = trips.least_per_triple(trips.trips_from_best_legs(legs, rule, yearly=yearly)).select(trips.TRIP_COLUMNS)
        assert len(rows := found.collect()) == len(both | more)
        assert {tuple(r) for r in rows} == both | more


def test_rule_guard(flights):
    with pytest.raises(ValueError):
        trips.trip_options(flights, "monthly")


def test_untruncated_arithmetic_keeps_fractions(flights):
    stats = delays.delay_stats(flights, ["carrier"], "arr_delay", truncate=False)
    got = dict(_rows(stats, "carrier", "total_delay"))
    assert got["X2"] == pytest.approx(-10.7)
