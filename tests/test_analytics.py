"""Network, approximate and model queries against brute-force answers."""

from __future__ import annotations

from collections import Counter, defaultdict, deque

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.config import read_table
from skyledger.operators import graph, models, sketches


@pytest.fixture(scope="module")
def flights(spark, sf001):
    return read_table(spark, sf001, "ontime")


def _operated(flights):
    return [(r["origin"], r["dest"]) for r in
            flights.where(~F.col("cancelled").eqNullSafe(1)).select("origin", "dest").collect()]


def test_hop_distances_match_breadth_first_search(flights):
    pairs = _operated(flights)
    out = defaultdict(set)
    for o, d in pairs:
        if o != d:
            out[o].add(d)
    expected = {}
    for start in {a for p in pairs for a in p}:
        seen = {start: 0}
        queue = deque([start])
        while queue:
            node = queue.popleft()
            for nxt in out[node]:
                if nxt not in seen:
                    seen[nxt] = seen[node] + 1
                    queue.append(nxt)
        expected.update({(start, t): h for t, h in seen.items() if t != start})
    got = {(r[0], r[1]): r[2] for r in graph.hop_distances(flights).collect()}
    assert got == expected


def test_components_match_union_find(flights):
    pairs = _operated(flights)
    parent = {a: a for p in pairs for a in p}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a
    for o, d in pairs:
        ra, rb = find(o), find(d)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for a in parent:
        groups[find(a)].append(a)
    expected = {a: min(g) for g in groups.values() for a in g}
    got = {r[0]: r[1] for r in graph.connected_components(flights).collect()}
    assert got == expected


def test_pagerank_matches_power_iteration(flights):
    pairs = _operated(flights)
    nodes = sorted({a for p in pairs for a in p})
    index = {a: i for i, a in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for o, d in pairs:
        if o != d:
            w[index[o], index[d]] += 1
    out = w.sum(axis=1)
    s = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = s[out == 0].sum()
        flow = (s[out > 0] / out[out > 0]) @ w[out > 0]
        s = 0.15 / n + 0.85 * (flow + dangling / n)
    got = {r[0]: r[1] for r in graph.pagerank(flights).collect()}
    assert abs(sum(got.values()) - 1) < 1e-9
    for a, i in index.items():
        assert abs(got[a] - s[i]) < 1e-9


def test_heavy_hitter_bounds(flights):
    ends = [a for p in _operated(flights) for a in p]
    counts = Counter(ends)
    n = len(ends)
    top = sketches.approx_top_airports(flights).collect()
    tenth = sorted(counts.values(), reverse=True)[9]
    names = {r["airport"] for r in top}
    for r in top:
        assert abs(r["est_movements"] - counts[r["airport"]]) <= 0.001 * n
    assert all(a in names for a, c in counts.items() if c > tenth + 0.002 * n)
    assert not any(a in names for a, c in counts.items() if c < tenth - 0.002 * n)


def test_distinct_destinations_within_five_percent(flights):
    truth = defaultdict(set)
    for o, d in _operated(flights):
        truth[o].add(d)
    for r in sketches.approx_distinct_destinations(flights).collect():
        exact = len(truth[r["origin"]])
        assert abs(r["est_destinations"] - exact) <= max(1, 0.05 * exact)


def test_quantiles_are_values_within_rank_error(flights):
    rows = (flights.where(~F.col("cancelled").eqNullSafe(1))
            .where(F.abs("arr_delay") < float("inf"))
            .select("carrier", F.col("arr_delay").cast("long").alias("d")).collect())
    per = defaultdict(list)
    for r in rows:
        per[r["carrier"]].append(r["d"])
    for r in sketches.approx_delay_quantiles(flights).collect():
        xs = sorted(per[r["carrier"]])
        n = len(xs)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            ok = [i for i, x in enumerate(xs, start=1) if x == r[col]]
            assert ok and min(abs(i - q * n) for i in ok) <= 0.01 * n + 1


def test_classifier_beats_chance_on_held_out_year(spark, sf01):
    flights = read_table(spark, sf01, "ontime")
    scored = models.late_arrival_classifier(flights)
    assert scored.where((F.col("late_probability") < 0) | (F.col("late_probability") > 1)).count() == 0
    assert models.area_under_roc(scored, "late_probability", F.col("arr_delay") >= 15) >= 0.6


def test_regression_predicts_every_flight(spark, sf01):
    flights = read_table(spark, sf01, "ontime")
    scored = models.arrival_delay_regression(flights).toPandas()
    assert len(scored) == flights.count() and scored["predicted_arr_delay"].notna().all()
    known = scored[np.isfinite(scored["arr_delay"])]
    before, after = known[known["year"] == 2007], known[known["year"] == 2008]
    errors = (after["arr_delay"] - after["predicted_arr_delay"]) ** 2
    assert errors.mean() < ((after["arr_delay"] - before["arr_delay"].mean()) ** 2).mean()
