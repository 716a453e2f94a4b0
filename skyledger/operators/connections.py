"""Connections between flights at an airport, by their scheduled times."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.flights import flight_date, operated, truncated

LEAST_MINUTES = 30
MOST_MINUTES = 180
#: Connections are counted by airport and by the period in which they leave.
PERIOD_MINUTES = 28 * 1440


def _due(clock: Column) -> Column:
    """Minutes from a fixed day to a clock time (hhmm) on the flight's date."""
    minutes = F.floor(clock / 100) * 60 + clock % 100
    return F.unix_date(flight_date()).cast("long") * 1440 + minutes


def _count_below(values: np.ndarray, ends: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """For each of ``ends`` and ``limits``, how many of the first ``end`` values are
    less than the limit.

    The first ``end`` values are blocks of falling powers of two, one for each bit of
    ``end``.  Sorting the values within all blocks of one size answers that bit for
    every end at once.
    """
    known = np.unique(values)
    values, limits = np.searchsorted(known, values), np.searchsorted(known, limits)
    counts, place = np.zeros(len(ends), np.int64), np.arange(len(values))
    for bit in range(len(values).bit_length()):
        asked = np.flatnonzero(ends >> bit & 1)
        block = (ends[asked] >> bit) - 1
        in_blocks = np.sort((place >> bit) * (len(known) + 1) + values)
        counts[asked] += np.searchsorted(in_blocks, block * (len(known) + 1) + limits[asked]) - (block << bit)
    return counts


def missed_connections(flights: DataFrame, least: int = LEAST_MINUTES, most: int = MOST_MINUTES) -> DataFrame:
    """Per layover airport, the connections due within ``least`` to ``most``
    minutes and how many of them a late arrival would have missed.

    Connections are counted without being formed: their number grows with the square
    of an airport's flights, the work only with the flights.  Every arrival is sent to
    the periods in which its connections can leave.
    """
    flown = flights.where(operated())
    overnight = F.when(F.col("crs_arr_time") < F.col("crs_dep_time"), 1440).otherwise(0)
    arrivals = flown.select(
        F.col("dest").alias("via"), (_due(F.col("crs_arr_time")) + overnight).cast("long").alias("due"),
        truncated("arr_delay").alias("late"), F.lit(True).alias("arrives"))
    departures = flown.select(
        F.col("origin").alias("via"), _due(F.col("crs_dep_time")).cast("long").alias("due"),
        truncated("dep_delay").alias("late"), F.lit(False).alias("arrives"))
    periods = F.sequence(*[F.floor((F.col("due") + F.when(F.col("arrives"), minutes).otherwise(0)) / PERIOD_MINUTES)
                           for minutes in (least, most)])
    ends = (arrivals.unionByName(departures).where("via is not null and due is not null and late is not null")
            .withColumn("period", F.explode(periods)))

    def count(group: pa.Table) -> pa.Table:
        arrives, due, late = (group[name].to_numpy() for name in ("arrives", "due", "late"))
        order = np.argsort(due[~arrives])
        leaves, left = due[~arrives][order], (due + late)[~arrives][order]
        first = np.searchsorted(leaves, due[arrives] + least)
        end = np.searchsorted(leaves, due[arrives] + most, side="right")
        before, all_missed = np.split(_count_below(left, np.append(first, end), np.tile((due + late)[arrives], 2)), 2)
        return pa.table({"via": group["via"][:1], "connections": [(end - first).sum()],
                         "missed": [(all_missed - before).sum()]})

    counted = ends.groupBy("via", "period").applyInArrow(count, "via string, connections long, missed long")
    return (counted.groupBy("via").agg(F.sum("connections").alias("connections"), F.sum("missed").alias("missed"))
            .where("connections > 0").withColumn("missed_share", F.col("missed") / F.col("connections")))
