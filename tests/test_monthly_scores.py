"""Score tables loaded month by month, in stores without folders."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from skyledger.plans import batch, exports
from skyledger.plans.monthly_scores import LOG, MEASURES, MonthlyScores
from skyledger.operators import delays
from skyledger.schema import FLIGHT_SCHEMA
from tests.compare import same_rows
from tests.fixtures import ten_flights


def _store(spark, fmt="parquet", **options):
    return MonthlyScores(spark, fmt, {"path": tempfile.mkdtemp(prefix="scores-") + "/log", **options})


def _expected(flights):
    """The tables straight from all flights."""
    one_load = delays.delay_partials(flights, ["origin", "dest", "carrier"], MEASURES)
    return MonthlyScores(flights.sparkSession)._tables(one_load)


@pytest.mark.parametrize("fmt,options", [("orc", {"compression": "zlib"}), ("csv", {"header": "true", "sep": ";"})])
def test_months_in_any_order_and_format(spark, sf001, fmt, options):
    flights = batch.flights(spark, sf001).where("month <= 2")
    store = _store(spark, fmt, **options)
    for year, month in [(2008, 2), (2007, 1), (2008, 1), (2007, 2), (2007, 1)]:
        store.load(flights.where((F.col("year") == year) & (F.col("month") == month)))
    assert same_rows(store.tables(), _expected(flights))
    assert {r.target for r in store.tables().select("target").distinct().collect()} == set(exports.SCORE_TABLES)


def test_broken_load_has_no_effect_and_is_repeated(spark):
    flights = ten_flights(spark)
    store = _store(spark)
    store.load(flights)
    # A load of corrected flights that ends before its closing row.
    late = flights.withColumn("dep_delay", F.col("dep_delay") + 100)
    store._append(delays.delay_partials(late, ["year", "month", "origin", "dest", "carrier"], MEASURES)
                  .withColumn("load", F.lit(2).cast("long")))
    assert same_rows(store.tables(), _expected(flights))
    store.load(late)
    assert same_rows(store.tables(), _expected(late))


def test_correction_removes_scores_without_flights(spark):
    flights = ten_flights(spark)
    store = _store(spark)
    store.load(flights)
    store.load(flights.where("month = 3").withColumn("cancelled", F.lit(1)))
    left = flights.where("month = 2")
    assert left.count() == 1
    assert same_rows(store.tables(), _expected(left))


def test_lookups(spark):
    store = _store(spark)
    store.load(ten_flights(spark))
    # From AAA to BBB: X1 left 5 minutes late; X2 1 minute early, and once cancelled.
    best = [(r.member, r.flights, r.mean_delay) for r in store.best("carrier_by_route", 5, "AAA", "BBB").collect()]
    assert best == [("X2", 1, -1.0), ("X1", 1, 10.0)]
    lookups = spark.createDataFrame([(1, "carrier_by_route", "AAA", "BBB", 1), (2, "carrier_by_airport", "XXX", None, 3)],
                                    "lookup_id long, target string, origin string, dest string, k int")
    assert [(r.lookup_id, r.rank, r.member) for r in store.answer(lookups).collect()] == [(1, 1, "X2")]


def test_empty_file(spark):
    store = _store(spark)
    store.load(spark.createDataFrame([], FLIGHT_SCHEMA))
    assert store.tables().count() == 0
    assert len(LOG.split(", ")) == len(store._log().columns)
