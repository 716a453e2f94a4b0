"""Carriers compared as if all flew the same routes."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators import graph
from skyledger.operators.delays import delay_stats

ROUTE = ["origin", "dest"]
ADJUSTED = "carrier string, peer_group string, flights long, mean_delay double, adjusted_delay double"


def _solve_peers(rows: pd.DataFrame) -> pd.DataFrame:
    """The carriers' shares of delay in one peer group, from the equations left once
    every route's share is expressed by those of its carriers."""
    carriers = rows.drop_duplicates("carrier").sort_values("carrier").reset_index(drop=True)
    place = {carrier: i for i, carrier in enumerate(carriers.carrier)}
    flights, total = carriers.flights.to_numpy(float), carriers.total_delay.to_numpy(float)
    equations = np.diag(flights)
    equations[rows.carrier.map(place), rows.peer.map(place)] -= rows.overlap
    # Only differences between peers are determined, so the first one's share is zero.
    share = np.zeros(len(carriers))
    share[1:] = np.linalg.solve(equations[1:, 1:], carriers.excess.to_numpy(float)[1:])
    of_routes = (total.sum() - flights @ share) / flights.sum()
    return pd.DataFrame({"carrier": carriers.carrier, "peer_group": carriers.peer_group, "flights": carriers.flights,
                         "mean_delay": total / flights, "adjusted_delay": share + of_routes})


def delays_on_equal_routes(flights: DataFrame) -> DataFrame:
    """Each carrier's mean arrival delay, and what it would be on the routes of all its peers.

    A delay is the sum of a share of the carrier and one of the route, fitted by least
    squares.  Carriers that share routes, directly or through others, are peers; only
    they compare.  Spark reduces the flights to one row per pair of carriers that meet
    on a route.  The equations of a peer group, as many as it has carriers, are then
    solved in one task: their number does not grow with the flights.
    """
    cells = delay_stats(flights, [*ROUTE, "carrier"], "arr_delay").drop("mean_delay").checkpoint()
    routes = cells.groupBy(*ROUTE).agg(F.sum("flights").alias("route_flights"), F.sum("total_delay").alias("route_delay"))
    on_routes = cells.join(routes, ROUTE)
    part = F.col("flights") / F.col("route_flights")
    carriers = on_routes.groupBy("carrier").agg(
        F.sum("flights").alias("flights"), F.sum("total_delay").alias("total_delay"),
        F.sum(F.col("total_delay") - part * F.col("route_delay")).alias("excess"))
    others = cells.select(*ROUTE, F.col("carrier").alias("peer"), F.col("flights").alias("peer_flights"))
    meetings = (on_routes.join(others, ROUTE).groupBy("carrier", "peer")
                .agg(F.sum(part * F.col("peer_flights")).alias("overlap")).checkpoint())
    groups = graph.least_reachable(meetings.select(F.col("carrier").alias("node")).distinct(),
                                   meetings.where("carrier <> peer").select(F.col("carrier").alias("src"), F.col("peer").alias("dst")))
    return (meetings.join(carriers, "carrier").join(groups.select(F.col("node").alias("carrier"), F.col("component").alias("peer_group")), "carrier")
            .groupBy("peer_group").applyInPandas(_solve_peers, ADJUSTED))
