"""Streaming jobs: running counts, live rankings and running best trips.

Each job takes the feed ``source`` (a folder of feed files, or a topic with
``fmt='kafka'``), an output folder ``out`` and a ``checkpoint`` folder.
Restarting a job with the same checkpoint resumes where it stopped without
recounting.  Results are written as versions named by micro-batch id, whole
snapshots of small tables or the changed rows of large ones, so a replayed
micro-batch rewrites its own version with the same content.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.config import build_session
from skyledger.functions.flights import flight_date, truncated
from skyledger.operators import delays, scores, traffic, trips
from skyledger.schema import PARSED_FLIGHT_SCHEMA
from skyledger.sources import feed, tables
from skyledger.streaming.runner import await_queries, state_partitions, with_trigger
from skyledger.streaming.source import flights_stream, quarantine_stream, read_feed_stream

def _messages(spark: SparkSession, source: str, fmt: str, options, max_files: int | None):
    return read_feed_stream(spark, source, fmt, options, max_files)


def run_batches(stream: DataFrame, checkpoint: str, mode: str,
         on_batch: Callable[[DataFrame, int], None], trigger: str | None,
         timeout: float | None, idle_seconds: float | None, partitions: int | None,
         count_rows: bool = False) -> None:
    writer = (stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
              .foreachBatch(on_batch))
    with state_partitions(stream.sparkSession, partitions, count_rows):
        query = with_trigger(writer, trigger).start()
    await_queries([query], timeout, idle_seconds)


COUNTS = "airport string, movements long"
LEADERBOARD = "rank int, airport string, movements long"
TRIPS = ("origin string, via string, dest string, total_delay double, year int, month int, "
         "day_of_month int")


def stream_parsed_flights(spark: SparkSession, source: str, out: str, checkpoint: str,
                          fmt: str = "parquet", options=None, max_files: int | None = None,
                          trigger: str | None = None, timeout: float | None = None,
                          idle_seconds: float | None = None,
        partitions: int | None = None) -> DataFrame:
    """Typed flights to ``out/flights`` and rejected lines to ``out/quarantine``,
    each message once; file sinks commit each micro-batch exactly once."""
    messages = _messages(spark, source, fmt, options, max_files)
    started = []
    for name, stream in (("flights", flights_stream(messages)),
                         ("quarantine", quarantine_stream(messages))):
        writer = (stream.writeStream.format("parquet").option("path", f"{out}/{name}")
                  .option("checkpointLocation", f"{checkpoint}/{name}").outputMode("append"))
        with state_partitions(spark, partitions):
            started.append(with_trigger(writer, trigger).start())
    await_queries(started, timeout, idle_seconds)
    return spark.read.schema(PARSED_FLIGHT_SCHEMA).parquet(f"{out}/flights")


def _airport_counts(messages: DataFrame) -> DataFrame:
    return traffic.airport_traffic(flights_stream(messages))


def stream_airport_traffic(spark: SparkSession, source: str, out: str, checkpoint: str,
                           fmt: str = "parquet", options=None, max_files: int | None = None,
                           trigger: str | None = None, timeout: float | None = None,
                           idle_seconds: float | None = None,
        partitions: int | None = None) -> DataFrame:
    """Running movements per airport; the full count table after each micro-batch."""
    counts = _airport_counts(_messages(spark, source, fmt, options, max_files))
    results = tables.SnapshotSeries(spark, out, checkpoint)
    run_batches(counts, checkpoint, "complete", results.write, trigger, timeout, idle_seconds, partitions)
    return results.read(COUNTS).select("airport", "movements")


def stream_top_airports_leaderboard(spark: SparkSession, source: str, out: str,
                                    checkpoint: str, k: int = 10, echo: bool = False,
                                    fmt: str = "parquet", options=None,
                                    max_files: int | None = None, trigger: str | None = None,
                                    timeout: float | None = None,
                                    idle_seconds: float | None = None,
        partitions: int | None = None) -> DataFrame:
    """The k busiest airports after every micro-batch (printed with ``echo``)."""
    counts = _airport_counts(_messages(spark, source, fmt, options, max_files))

    def leaderboard(batch: DataFrame, batch_id: int) -> None:
        path = results.write(traffic.top_airports(batch, k), batch_id)
        if echo:
            batch.sparkSession.read.parquet(path).orderBy("rank").show(k, truncate=False)

    results = tables.SnapshotSeries(spark, out, checkpoint)
    run_batches(counts, checkpoint, "complete", leaderboard, trigger, timeout, idle_seconds, partitions)
    return results.read(LEADERBOARD).select("rank", "airport", "movements")


def stream_airport_traffic_table(spark: SparkSession, source: str, out: str, checkpoint: str,
                                 fmt: str = "parquet", options=None,
                                 max_files: int | None = None, trigger: str | None = None,
                                 timeout: float | None = None,
                                 idle_seconds: float | None = None,
        partitions: int | None = None) -> DataFrame:
    """Running totals of the airports changed in each micro-batch (update mode)
    upserted into a stored table; each version reads only older versions."""
    counts = _airport_counts(_messages(spark, source, fmt, options, max_files))

    def upsert(changed: DataFrame, batch_id: int) -> None:
        previous = results.newest(before_batch=batch_id)
        table = (changed if previous is None else traffic.upsert_by_key(
            changed.sparkSession.read.parquet(previous), changed, ["airport"]))
        results.write(table, batch_id)

    results = tables.SnapshotSeries(spark, out, checkpoint)
    run_batches(counts, checkpoint, "update", upsert, trigger, timeout, idle_seconds, partitions)
    return results.read(COUNTS).select("airport", "movements")


def _stats_schema(keys: list[str], member: str) -> str:
    return "".join(f"{key} string, " for key in [*keys, member]) + \
        "rank int, flights long, total_delay long, mean_delay double"


def _overall_ranking_job(spark: SparkSession, source: str, out: str, checkpoint: str, member: str, measure: str, k: int,
                         fmt, options, max_files, trigger, timeout, idle_seconds, partitions) -> DataFrame:
    stats = delays.delay_stats(flights_stream(_messages(spark, source, fmt, options, max_files)), [member], measure)
    rankings = tables.SnapshotSeries(spark, f"{out}/ranking", checkpoint)

    def rank(batch: DataFrame, batch_id: int) -> None:
        rankings.write(delays.best_overall(batch, member, "mean", k), batch_id)

    run_batches(stats, checkpoint, "complete", rank, trigger, timeout, idle_seconds, partitions)
    return rankings.read(_stats_schema([], member)).select("rank", member, "flights", "total_delay", "mean_delay")


def ranking_job(flights: DataFrame, out: str, checkpoint: str, keys: list[str], member: str, measure: str, k: int,
                trigger: str | None = None, timeout: float | None = None, idle_seconds: float | None = None,
                partitions: int | None = None, summary: str | None = None,
                publish: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Live ranking of the ``k`` best members of each key over a stream of flights.

    A micro-batch stores the totals of the members it changed, and ranks their keys
    again; no other key is read or written.  ``publish`` gets the whole ranking after
    every micro-batch.
    """
    spark = flights.sparkSession
    columns = [*keys, "rank", member, "flights", "total_delay", "mean_delay"]
    totals = tables.ChangeLog(spark, f"{out}/totals", checkpoint, tables.newest_rows(*keys, member))
    rankings = tables.ChangeLog(spark, f"{out}/ranking", checkpoint, tables.newest_rows(*keys))
    summaries = tables.ChangeLog(spark, f"{out}/summary", checkpoint, tables.newest_rows(*keys))

    def rank(batch: DataFrame, batch_id: int) -> None:
        added = spark.read.parquet(totals.write(batch, batch_id)).where(F.col("_batch") == batch_id)
        members = totals.before(batch_id + 1).join(added.select(*keys).distinct(), keys, "left_semi")
        path = rankings.write(delays.best_members(members, keys, member, "mean", k), batch_id)
        if summary:
            ranked = spark.read.parquet(path).where(F.col("_batch") == batch_id)
            summaries.write(scores.ranking_summary(ranked, keys[0], member, summary), batch_id)
        if publish:
            publish(rankings.before(batch_id + 1).select(*columns))

    run_batches(delays.delay_stats(flights, [*keys, member], measure), checkpoint, "update", rank, trigger, timeout,
         idle_seconds, partitions)
    return rankings.read(_stats_schema(keys, member)).select(*columns)


def _ranking_job(spark: SparkSession, source: str, out: str, checkpoint: str, keys: list[str], member: str, measure: str,
                 k: int, fmt, options, max_files, trigger, timeout, idle_seconds, partitions,
                 summary: str | None = None) -> DataFrame:
    flights = flights_stream(_messages(spark, source, fmt, options, max_files))
    return ranking_job(flights, out, checkpoint, keys, member, measure, k, trigger, timeout, idle_seconds, partitions, summary)


def stream_top_carriers(spark: SparkSession, source: str, out: str, checkpoint: str,
                        k: int = 10, fmt: str = "parquet", options=None,
                        max_files: int | None = None, trigger: str | None = None,
                        timeout: float | None = None,
                        idle_seconds: float | None = None,
        partitions: int | None = None) -> DataFrame:
    """The k carriers with the least mean arrival delay, re-ranked every micro-batch."""
    return _overall_ranking_job(spark, source, out, checkpoint, "carrier", "arr_delay", k, fmt, options, max_files,
                                trigger, timeout, idle_seconds, partitions)


def stream_top_carriers_by_airport(spark: SparkSession, source: str, out: str,
                                   checkpoint: str, k: int = 10, fmt: str = "parquet",
                                   options=None, max_files: int | None = None,
                                   trigger: str | None = None, timeout: float | None = None,
                                   idle_seconds: float | None = None,
        partitions: int | None = None) -> DataFrame:
    """Per origin, the k carriers with the least mean departure delay, plus the
    ``carrier=value`` summary string per origin in ``out/summary``."""
    return _ranking_job(spark, source, out, checkpoint, ["origin"], "carrier", "dep_delay", k,
                        fmt, options, max_files, trigger, timeout, idle_seconds, partitions,
                        summary="carriers")


def stream_top_destinations_by_airport(spark: SparkSession, source: str, out: str,
                                       checkpoint: str, k: int = 10, fmt: str = "parquet",
                                       options=None, max_files: int | None = None,
                                       trigger: str | None = None,
                                       timeout: float | None = None,
                                       idle_seconds: float | None = None,
        partitions: int | None = None) -> DataFrame:
    """Per origin, the k destinations with the least mean departure delay."""
    return _ranking_job(spark, source, out, checkpoint, ["origin"], "dest", "dep_delay", k,
                        fmt, options, max_files, trigger, timeout, idle_seconds, partitions)


def stream_top_carriers_by_route(spark: SparkSession, source: str, out: str, checkpoint: str,
                                 k: int = 10, fmt: str = "parquet", options=None,
                                 max_files: int | None = None, trigger: str | None = None,
                                 timeout: float | None = None,
                                 idle_seconds: float | None = None,
        partitions: int | None = None) -> DataFrame:
    """Per directed route, the k carriers with the least mean arrival delay."""
    return _ranking_job(spark, source, out, checkpoint, ["origin", "dest"], "carrier",
                        "arr_delay", k, fmt, options, max_files, trigger, timeout,
                        idle_seconds, partitions)


def _recent_legs(retention_days: int) -> Callable[[DataFrame], DataFrame]:
    """Drop the days of stored best legs that no later timely flight can pair with."""
    def expire(legs: DataFrame) -> DataFrame:
        latest = legs.agg(F.max("sent_date").alias("_latest"))
        return legs.join(F.broadcast(latest)).where(  # one row
            F.col(trips.LEG_DATE) >= F.date_sub("_latest", retention_days + trips.GAP_DAYS)).drop("_latest")
    return expire


def stream_best_trips(spark: SparkSession, source: str, out: str, checkpoint: str,
                      fmt: str = "parquet", options=None, max_files: int | None = None,
                      trigger: str | None = None, timeout: float | None = None,
                      idle_seconds: float | None = None,
                      partitions: int | None = None, retention_days: int | None = None) -> DataFrame:
    """Running best two-leg trip per (origin, via, dest), second leg two days later.

    A micro-batch is reduced to the least first-leg and second-leg delay per route
    and day, and adds those that are new or better to the stored best legs.  Only
    days in which they meet others at an airport are paired again, and compete with
    the stored best trips.  The least delay does not depend on the order or the
    number of copies of messages.

    With ``retention_days``, flights older than so many days when they are sent are
    ignored, and stored legs go once no later message can pair with them.  The feed
    must then be read in the order of ``sent_at``.  Trips found stay.
    """
    flights = feed.typed_lines(_messages(spark, source, fmt, options, max_files), keep=("sent_at",)).withColumn(
        "sent_date", F.to_date("sent_at"))
    if retention_days is not None:
        flights = flights.where(flight_date() >= F.date_sub("sent_date", retention_days))
    results = tables.SnapshotSeries(spark, f"{out}/best_trips", checkpoint)
    legs = tables.ChangeLog(spark, f"{out}/best_legs", checkpoint, trips.merge_best_legs,
                            expire=None if retention_days is None else _recent_legs(retention_days))

    def merge(batch: DataFrame, batch_id: int) -> None:
        best = (trips.best_legs_per_day(batch).withColumn(trips.LEG_DATE, flight_date())
                .where(F.col(trips.LEG_DATE).isNotNull()))
        if retention_days is None:
            best = best.withColumn("sent_date", F.lit(None).cast("date"))
        else:
            best = best.join(F.broadcast(batch.agg(F.max("sent_date").alias("sent_date"))))  # one row
        stored = legs.before(batch_id)
        if stored is not None:
            best = trips.new_or_better(best, stored)
        legs.write(best, batch_id)
        candidates = trips.changed_trips(legs.before(batch_id + 1), F.col("_batch") == batch_id)
        previous_trips = results.newest(before_batch=batch_id)
        if previous_trips is not None:
            candidates = candidates.unionByName(spark.read.parquet(previous_trips))
        results.write(trips.least_per_triple(candidates), batch_id)

    run_batches(flights, checkpoint, "append", merge, trigger, timeout, idle_seconds, partitions)
    return results.read(TRIPS).select("origin", "via", "dest", "total_delay", "year",
                                            "month", "day_of_month")


BOARD = "dest string, sent_date date, sent_hour int, landed long, late long, cancelled long, mean_delay double"


def stream_arrival_board(spark: SparkSession, source: str, out: str, checkpoint: str, late_minutes: int = 15,
                         lateness: str = "10 minutes", fmt: str = "parquet", options=None, max_files: int | None = None,
                         trigger: str | None = None, timeout: float | None = None, idle_seconds: float | None = None,
                         partitions: int | None = None) -> DataFrame:
    """Each airport's landed, late and cancelled arrivals by the hour of their messages.

    Messages count if they are sent on the day of the flight or the next.  The feed is
    read in the order of ``sent_at``, give or take ``lateness``: an hour that ended
    longer ago leaves the state store, as do the messages known from then.  The
    current hour shows what has come so far.
    """
    messages = _messages(spark, source, fmt, options, max_files)
    flights = feed.typed_lines(messages, keep=(*feed.MESSAGE_ID, "sent_at"))
    landed = ~F.col("cancelled").eqNullSafe(F.lit(1)) & F.col("arr_delay").isNotNull()
    current = (flights.where(F.datediff(F.to_date("sent_at"), flight_date()).between(0, 1))
               .where((F.col("cancelled") == 1) | landed).withWatermark("sent_at", lateness)
               .dropDuplicates([*feed.MESSAGE_ID, "sent_at"]))
    hours = current.groupBy("dest", F.window("sent_at", "1 hour").alias("hour")).agg(
        F.count_if(landed).alias("landed"), F.count_if(landed & (F.col("arr_delay") >= late_minutes)).alias("late"),
        F.count_if(F.col("cancelled") == 1).alias("cancelled"), F.sum(F.when(landed, truncated("arr_delay"))).alias("total"))
    board = hours.select("dest", F.to_date("hour.start").alias("sent_date"), F.hour("hour.start").alias("sent_hour"),
                         "landed", "late", "cancelled",
                         F.when(F.col("landed") > 0, F.col("total") / F.col("landed")).alias("mean_delay"))
    results = tables.ChangeLog(spark, out, checkpoint, tables.newest_rows("dest", "sent_date", "sent_hour"))
    # The count of rows shows whether finished hours leave the state.
    run_batches(board, checkpoint, "update", results.write, trigger, timeout, idle_seconds, partitions, count_rows=True)
    return results.read(BOARD)


JOBS = {job.__name__: job for job in (
    stream_parsed_flights, stream_airport_traffic, stream_top_airports_leaderboard,
    stream_airport_traffic_table, stream_top_carriers, stream_top_carriers_by_airport,
    stream_top_destinations_by_airport, stream_top_carriers_by_route, stream_best_trips,
    stream_arrival_board)}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m skyledger.streaming.jobs")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--source", default="", help="folder of feed files; not used with kafka")
    parser.add_argument("--output", required=True)
    parser.add_argument("--checkpoint", required=True)
    parser.add_argument("--format", default="parquet", help="parquet, or kafka for a topic")
    parser.add_argument("--option", action="append", default=[], metavar="KEY=VALUE", help="option of the source")
    parser.add_argument("--trigger", help="such as '1 second'; without it, stop when all is read")
    parser.add_argument("--max-per-trigger", type=int)
    parser.add_argument("--timeout", type=float, help="seconds after which to stop")
    parser.add_argument("--idle", type=float, help="seconds without work after which to stop")
    args = parser.parse_args(argv)
    JOBS[args.job](build_session(args.job), args.source, args.output, args.checkpoint, fmt=args.format,
                   options=dict(o.split("=", 1) for o in args.option), max_files=args.max_per_trigger,
                   trigger=args.trigger, timeout=args.timeout, idle_seconds=args.idle).show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
