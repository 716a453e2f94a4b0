"""Path-based jobs: written files, their order, reloads and required paths."""

from __future__ import annotations

import glob
import os

import pytest

from skyledger.config import read_table
from skyledger.plans import exports
from skyledger.sources import feed, tables
from tests.compare import same_rows


@pytest.fixture(scope="module")
def feed_text(spark, sf001, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("feed") / "lines")
    (read_table(spark, sf001, "flight_feed").dropDuplicates(["msg_offset"])
     .select("value").write.text(path))
    return path


def _text_lines(path):
    files = [f for f in glob.glob(os.path.join(path, "part-*")) if os.path.getsize(f) > 0]
    assert len(files) == 1
    with open(files[0]) as handle:
        return handle.read().splitlines()


def test_snapshot_upsert_is_idempotent(spark, sf001, tmp_path):
    from skyledger.operators import traffic
    flights = read_table(spark, sf001, "ontime")
    old = traffic.airport_traffic(flights.where("year = 2007"))
    new = traffic.airport_traffic(flights.where("year = 2008"))
    root = str(tmp_path / "snapshots")
    tables.write_snapshot(old, root, 1)
    for version in (2, 2, 3):
        base = spark.read.parquet(tables.latest_snapshot(spark, root, before=version))
        tables.write_snapshot(traffic.upsert_by_key(base, new, ["airport"]), root, version)
    result = spark.read.parquet(tables.latest_snapshot(spark, root))
    assert result.count() == result.select("airport").distinct().count()
    assert same_rows(result.select("airport", "movements"),
                     exports.upsert_airport_traffic(spark, sf001))


def test_reloading_one_member_keeps_the_others(spark, tmp_path):
    """Made-up score lines: the second load names one member of a key only."""
    out, schema = str(tmp_path / "tables"), "line_id long, dialect string, line string"
    first = [(1, "carrier_by_airport", "AAA\tX1_5,X2_3"), (2, "carrier_by_airport", "BBB\tX1_1")]
    exports.load_score_exports(spark, spark.createDataFrame(first, schema), out)
    exports.load_score_exports(spark, spark.createDataFrame([(9, "carrier_by_airport", "AAA\tX1_2")], schema), out)
    table = spark.read.parquet(f"{out}/carrier_by_airport")
    assert {(r["key"], r["member"], r["score"], r["rank"]) for r in table.collect()} == {
        ("AAA", "X1", 2.0, 1), ("AAA", "X2", 3.0, 2), ("BBB", "X1", 1.0, 1)}
