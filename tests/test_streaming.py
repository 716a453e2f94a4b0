"""Streams equal their batch counterparts after several micro-batches and a
restart, with replayed messages and late messages."""

from __future__ import annotations

import datetime
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from skyledger.config import read_table
from skyledger.operators import delays, traffic, trips
from skyledger.schema import FEED_SCHEMA, FLIGHT_COLUMNS
from skyledger.sources import feed, tables
from skyledger.streaming import history, jobs
from skyledger.streaming.runner import await_queries
from tests.compare import same_rows


@pytest.fixture(scope="module")
def halves(spark, sf001):
    messages = read_table(spark, sf001, "flight_feed")
    replays = messages.orderBy("msg_offset").limit(50)
    first = messages.where(F.col("msg_offset") % 2 == 0)
    second = messages.where(F.col("msg_offset") % 2 == 1).unionByName(replays)
    return messages, first.repartition(3), second.repartition(3)


def _two_phases(spark, halves, job):
    root = tempfile.mkdtemp(prefix="stream-test-")
    source, out, ckpt = (os.path.join(root, p) for p in ("source", "out", "checkpoint"))
    _, first, second = halves
    first.write.parquet(source)
    job(spark, source, out, ckpt, max_files=1)
    second.write.mode("append").parquet(source)
    return job(spark, source, out, ckpt, max_files=1)


def _same(a, b):
    return same_rows(a, b)


def test_traffic_stream_equals_batch(spark, halves):
    result = _two_phases(spark, halves, jobs.stream_airport_traffic_table)
    expected = traffic.airport_traffic(feed.parse_flight_lines(halves[0]))
    assert _same(result, expected)


def test_best_trips_stream_equals_batch(spark, halves):
    result = _two_phases(spark, halves, jobs.stream_best_trips)
    expected = trips.best_trips(feed.parse_flight_lines(halves[0]), "calendar")
    assert _same(result, expected)


def test_parsed_stream_keeps_each_message_once(spark, halves):
    result = _two_phases(spark, halves, jobs.stream_parsed_flights)
    expected = feed.parse_flight_lines(halves[0])
    assert result.count() == result.select("msg_offset").distinct().count()
    assert _same(result, expected)


def _messages(spark, rows):
    """Messages (partition, offset) that all hold the same made-up flight."""
    values = {"year": 2008, "month": 1, "day_of_month": 3, "day_of_week": 4, "carrier": "KA",
              "origin": "AAA", "dest": "BBB", "cancelled": 0}
    line = ",".join(str(values.get(c, 100)) for c in FLIGHT_COLUMNS)
    return spark.createDataFrame([(offset, part, None, line, None) for part, offset in rows], FEED_SCHEMA)


def _folders():
    root = tempfile.mkdtemp(prefix="stream-test-")
    return tuple(os.path.join(root, p) for p in ("source", "out", "checkpoint"))


def test_equal_offsets_of_two_partitions_are_two_messages(spark):
    source, out, checkpoint = _folders()
    _messages(spark, [(0, 5), (1, 5), (1, 5), (1, 6)]).write.parquet(source)
    assert jobs.stream_parsed_flights(spark, source, out, checkpoint).count() == 3


def test_a_fresh_start_ignores_earlier_results(spark):
    source, out, checkpoint = _folders()
    smaller, _, fresh = _folders()
    _messages(spark, [(0, i) for i in range(30)]).repartition(3).write.parquet(source)
    _messages(spark, [(0, i) for i in range(4)]).write.parquet(smaller)
    for job in (jobs.stream_airport_traffic, jobs.stream_airport_traffic_table):
        where = f"{out}-{job.__name__}"
        before = job(spark, source, where, f"{checkpoint}-{job.__name__}", max_files=1)
        assert {r["movements"] for r in before.collect()} == {30}
        after = job(spark, smaller, where, f"{fresh}-{job.__name__}")
        assert {r["movements"] for r in after.collect()} == {4}


def test_a_long_micro_batch_is_not_idle(spark):
    source, _, checkpoint = _folders()
    _messages(spark, [(0, 1)]).write.parquet(source)
    seen = []

    def slow(batch, batch_id):
        time.sleep(5)
        seen.append(batch.count())

    query = (spark.readStream.schema(spark.read.parquet(source).schema).parquet(source).writeStream
             .option("checkpointLocation", checkpoint).foreachBatch(slow).trigger(processingTime="1 second").start())
    started = time.monotonic()
    await_queries([query], idle_seconds=2)
    assert seen == [1] and not query.isActive and time.monotonic() - started < 40


def test_a_deadline_before_any_output_gives_an_empty_table(spark):
    source, out, checkpoint = _folders()
    os.makedirs(source)
    result = jobs.stream_top_carriers(spark, source, out, checkpoint, trigger="1 second", timeout=3)
    assert result.count() == 0 and "mean_delay" in result.columns


DAYS = "msg_offset long, msg_partition int, msg_key string, value string, sent_at timestamp"


def _flight_message(offset, day, origin, dest, dep, delay, sent, carrier="KA"):
    """A made-up flight of January 2008, sent on day ``sent`` of the year."""
    values = {"year": 2008, "month": 1, "day_of_month": day, "day_of_week": 1, "dep_time": dep, "carrier": carrier,
              "origin": origin, "dest": dest, "arr_delay": delay, "dep_delay": delay, "cancelled": 0}
    when = datetime.datetime(2008, 1, 1, tzinfo=datetime.UTC) + datetime.timedelta(days=sent - 1, hours=5)
    return offset, 0, None, ",".join(str(values.get(c, 100)) for c in FLIGHT_COLUMNS), when


def _run_batches(spark, job, batches, folders=None, **options):
    source, out, checkpoint = folders or _folders()
    result = None
    for rows in batches:
        spark.createDataFrame(rows, DAYS).coalesce(1).write.mode("append").parquet(source)
        result = job(spark, source, out, checkpoint, **options)
    return result


def test_expired_legs_pair_with_nothing_and_trips_stay(spark):
    batches = [[_flight_message(1, 1, "AAA", "BBB", 900, 5, 1)], [_flight_message(2, 3, "BBB", "CCC", 1500, 4, 3)],
               # Too old when it is sent, though its partner of the third is better than before.
               [_flight_message(3, 3, "BBB", "CCC", 1500, 1, 20), _flight_message(4, 20, "AAA", "BBB", 900, 2, 20)],
               [_flight_message(5, 22, "BBB", "CCC", 1500, 9, 22)]]
    short = _run_batches(spark, jobs.stream_best_trips, batches, retention_days=3).collect()
    assert [(r.total_delay, r.day_of_month) for r in short] == [(9.0, 1)]
    for days in (None, 30):
        whole = _run_batches(spark, jobs.stream_best_trips, batches, retention_days=days).collect()
        assert [(r.total_delay, r.day_of_month) for r in whole] == [(6.0, 1)]


def test_stored_legs_expire(spark, monkeypatch):
    change_log = tables.ChangeLog
    monkeypatch.setattr(jobs.tables, "ChangeLog", lambda *args, **kw: change_log(*args, **{**kw, "every": 2}))
    for retention, kept in ((2, {7, 9, 11, 13}), (None, set(range(1, 14, 2)))):
        folders = _folders()
        _run_batches(spark, jobs.stream_best_trips, [[_flight_message(d, d, "AAA", "BBB", 900, 5, d)] for d in range(1, 14, 2)],
                     folders, retention_days=retention)
        last = sorted(p for p in os.listdir(f"{folders[1]}/best_legs") if p.startswith("v="))[-1]
        assert {r.day_of_month for r in spark.read.parquet(f"{folders[1]}/best_legs/{last}").collect()} == kept


LEGS = ("origin string, dest string, year int, month int, day_of_month int, day_of_week int, "
        "best_first_delay double, best_second_delay double")


def test_trips_of_many_days_are_compared_where_they_are_made(spark):
    # Every airport sends a morning flight to the hub each day, and gets one in the afternoon.
    legs = [(f"A{a}", "HUB", 2008, 1, day, 1, float((7 * a + day) % 11), None) for a in range(5) for day in range(1, 29)]
    legs += [("HUB", f"A{a}", 2008, 1, day, 1, None, float((5 * a + 3 * day) % 13)) for a in range(5) for day in range(1, 29)]
    table = spark.createDataFrame(legs, LEGS)
    for changed in (range(1, 29), range(9, 12)):
        best = {}
        for a, _, _, _, day, _, first, _ in (leg for leg in legs if leg[1] == "HUB"):
            for _, b, _, _, on, _, _, second in (leg for leg in legs if leg[0] == "HUB"):
                if on == day + 2 and (day in changed or on in changed):
                    best[a, b] = min((first + second, day), best.get((a, b), (99.0, 0)))
        found = trips.changed_trips(table, F.col("day_of_month").isin(*changed)).collect()
        assert len(found) == 25
        assert {(r.origin, r.dest): (r.total_delay, r.day_of_month) for r in found} == best
        assert {(r.via, r.year, r.month) for r in found} == {("HUB", 2008, 1)}


def test_stored_legs_are_not_sent_to_every_task(spark):
    stored = spark.createDataFrame([("A", "B", 2008, 1, 1, 2, 5.0, None), ("A", "C", 2008, 1, 1, 2, 5.0, 1.0)], LEGS)
    best = spark.createDataFrame([("A", "B", 2008, 1, 1, 2, 5.0, 7.0), ("A", "C", 2008, 1, 1, 2, 5.0, 2.0),
                                  ("A", "D", 2008, 1, 1, 2, None, 2.0)], LEGS)
    changed = trips.new_or_better(best, stored)
    assert {r.dest for r in changed.collect()} == {"B", "D"}
    assert "Broadcast" not in changed._jdf.queryExecution().executedPlan().toString()


def test_a_micro_batch_that_broke_off_is_repeated(spark, monkeypatch):
    folders = _folders()
    first = [_flight_message(1, 1, "AAA", "BBB", 900, 5, 1)]
    second = [_flight_message(2, 3, "BBB", "CCC", 1500, 4, 3)]
    _run_batches(spark, jobs.stream_best_trips, [first], folders)
    write = tables.SnapshotSeries.write
    monkeypatch.setattr(tables.SnapshotSeries, "write", lambda *_: 1 / 0)
    with pytest.raises(Exception):
        _run_batches(spark, jobs.stream_best_trips, [second], folders)  # its legs are stored, its trips are not
    monkeypatch.setattr(tables.SnapshotSeries, "write", write)
    result = jobs.stream_best_trips(spark, *folders).collect()
    assert [(r.origin, r.via, r.dest, r.total_delay) for r in result] == [("AAA", "BBB", "CCC", 9.0)]


def test_only_changed_keys_are_ranked_again(spark):
    folders = _folders()
    result = _run_batches(spark, jobs.stream_top_carriers_by_airport, [
        [_flight_message(1, 1, "AAA", "BBB", 900, 5, 1), _flight_message(2, 1, "BBB", "CCC", 900, 5, 1)],
        [_flight_message(3, 1, "BBB", "CCC", 900, 1, 1, "X1")]], folders)
    last = sorted(os.listdir(f"{folders[1]}/ranking"))[-1]
    assert {r.origin for r in spark.read.parquet(f"{folders[1]}/ranking/{last}").collect()} == {"BBB"}
    assert {(r.origin, r["rank"], r.carrier) for r in result.collect()} == {("AAA", 1, "KA"), ("BBB", 1, "X1"), ("BBB", 2, "KA")}


def test_finished_hours_leave_the_state(spark):
    source, out, checkpoint = _folders()
    for day in range(1, 8):
        rows = [_flight_message(100 * day + i, day, "AAA", f"D{i:02}", 900, 20, day) for i in range(20)]
        spark.createDataFrame(rows + rows[:5], DAYS).coalesce(1).write.mode("append").parquet(source)
    held = []

    class Listener(StreamingQueryListener):
        def onQueryStarted(self, event): ...
        def onQueryTerminated(self, event): ...
        def onQueryProgress(self, event):
            held.append([s.numRowsTotal for s in event.progress.stateOperators])

    listener = Listener()
    spark.streams.addListener(listener)
    board = jobs.stream_arrival_board(spark, source, out, checkpoint, max_files=1).collect()
    time.sleep(2)
    spark.streams.removeListener(listener)
    assert len(board) == 140 and all((r.landed, r.late, r.mean_delay, r.sent_hour) == (1, 1, 20.0, 5) for r in board)
    assert len(held) >= 7 and max(n for rows in held for n in rows) <= 40  # never more than two hours' rows


def _from_history(past):
    return lambda spark, source, out, ckpt, **kwargs: history.stream_ranking_from_history(
        spark, source, out, ckpt, past, **kwargs)


def test_ranking_from_history_counts_past_and_live_flights_once(spark, halves, sf001):
    past = read_table(spark, sf001, "ontime")
    stats = delays.delay_stats(past, ["origin", "carrier"], "dep_delay")
    loads = []

    def job(spark, source, out, ckpt, **kwargs):
        # A restart is given other flights as its history, and must not read them.
        loads.append(past if not loads else past.limit(7))
        return history.stream_ranking_from_history(spark, source, out, ckpt, loads[-1], **kwargs)

    result = _two_phases(spark, halves, job)
    live = delays.delay_stats(feed.parse_flight_lines(halves[0]), ["origin", "carrier"], "dep_delay")
    both = delays.merge_delay_stats(stats.unionByName(live), ["origin", "carrier"])
    assert _same(result.drop("past_rank"), delays.best_members(both, ["origin"], "carrier"))
    places = {(r.origin, r.carrier): r.rank for r in delays.best_members(stats, ["origin"], "carrier", k=1000).collect()}
    rows = result.collect()
    assert all(r.past_rank == places.get((r.origin, r.carrier)) for r in rows)
    assert any(r.past_rank is not None and r.past_rank != r.rank for r in rows)


def test_ranking_from_history_without_messages_or_past(spark, halves, sf001):
    past = read_table(spark, sf001, "ontime")
    nothing = (None, halves[0].limit(0), halves[0].limit(0))
    result = _two_phases(spark, nothing, _from_history(past))
    expected = delays.best_members(delays.delay_stats(past, ["origin", "carrier"], "dep_delay"), ["origin"], "carrier")
    assert _same(result, expected.withColumn("past_rank", F.col("rank")))
    alone = _two_phases(spark, halves, _from_history(past.limit(0)))
    assert alone.where("past_rank is not null").isEmpty()
    assert _same(alone.drop("past_rank"), delays.best_members(
        delays.delay_stats(feed.parse_flight_lines(halves[0]), ["origin", "carrier"], "dep_delay"), ["origin"], "carrier"))
