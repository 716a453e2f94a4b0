"""Physical plans: filters and columns reach the scan, top-k runs in bounded
operators, and no join degenerates into a Cartesian product."""

from __future__ import annotations

from skyledger.config import read_table
from skyledger.plans import batch
from skyledger.sources import feed


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(batch.carrier_arrival_delay(spark, sf001))
    schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "carrier" in schema and "arr_delay" in schema and "dep_delay" not in schema


def test_global_top_k_is_take_ordered(spark, sf001):
    assert "TakeOrderedAndProject" in _plan(batch.top_airports(spark, sf001))


def test_per_group_top_k_limits_each_group(spark, sf001):
    df = batch.top_carriers_by_airport_mean(spark, sf001)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_trip_joins_are_equi_joins(spark, sf001):
    for df in (batch.trip_options_weekday(spark, sf001), batch.best_trips_calendar(spark, sf001),
               batch.best_trip_for_requests_weekday(spark, sf001)):
        plan = _plan(df)
        assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_comparing_totals_of_trips_sorts_no_candidates(spark, sf001):
    # Only a minimum that holds dates is found by sorting.
    assert "SortAggregate" not in _plan(batch.trip_rule_comparison(spark, sf001))


def test_best_calendar_trips_do_not_join_every_pair_of_legs(spark, sf001):
    assert "Join" not in _plan(batch.best_trips_calendar(spark, sf001))


def test_no_python_udf_in_batch_queries(spark, sf001):
    for name in ("airport_traffic", "top_carriers_by_route_mean", "best_trips_weekday",
                 "layover_pair_counts"):
        plan = _plan(getattr(batch, name)(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_a_feed_line_is_split_once(spark, sf001):
    plan = _plan(feed.parse_flight_lines(read_table(spark, sf001, "flight_feed")))
    assert plan.count("split(") == 1
