"""Network, approximate and model queries over the typed flight table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import graph, models, sketches
from skyledger.plans.batch import flights


def airport_hop_distances(spark: SparkSession, base: str) -> DataFrame:
    return graph.hop_distances(flights(spark, base))


def airport_connected_components(spark: SparkSession, base: str) -> DataFrame:
    return graph.connected_components(flights(spark, base))


def airport_pagerank(spark: SparkSession, base: str) -> DataFrame:
    return graph.pagerank(flights(spark, base))


def approx_top_airports(spark: SparkSession, base: str) -> DataFrame:
    return sketches.approx_top_airports(flights(spark, base))


def approx_distinct_destinations(spark: SparkSession, base: str) -> DataFrame:
    return sketches.approx_distinct_destinations(flights(spark, base))


def approx_arrival_delay_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return sketches.approx_delay_quantiles(flights(spark, base))


def late_arrival_classifier(spark: SparkSession, base: str) -> DataFrame:
    return models.late_arrival_classifier(flights(spark, base))


def arrival_delay_regression(spark: SparkSession, base: str) -> DataFrame:
    return models.arrival_delay_regression(flights(spark, base))
