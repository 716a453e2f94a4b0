"""A live ranking that starts from flights already on record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import delays, scores
from skyledger.sources import tables
from skyledger.streaming import jobs
from skyledger.streaming.source import flights_stream, read_feed_stream

KEYS, MEMBER, MEASURE = ["origin"], "carrier", "dep_delay"
TOTALS = [*KEYS, MEMBER, "flights", "total_delay"]
COLUMNS = [*KEYS, "rank", MEMBER, "flights", "total_delay", "mean_delay", "past_rank"]
RANKING = "origin string, rank int, carrier string, flights long, total_delay long, mean_delay double, past_rank int"


def stream_ranking_from_history(spark: SparkSession, source: str, out: str, checkpoint: str, history: DataFrame, k: int = 10,
                                fmt: str = "parquet", options=None, max_files: int | None = None, trigger: str | None = None,
                                timeout: float | None = None, idle_seconds: float | None = None,
                                partitions: int | None = None) -> DataFrame:
    """Per origin, the ``k`` carriers with the least mean departure delay over past and
    live flights together; ``past_rank`` is the place that each had by the past alone.

    ``history`` is summed up on the first start, and its ranking is the first one
    stored.  Restarts with the same checkpoint read those sums and never ``history``.
    A micro-batch ranks only the origins that it has flights of.
    """
    past_totals = tables.SnapshotSeries(spark, f"{out}/history", checkpoint)
    live_totals = tables.ChangeLog(spark, f"{out}/totals", checkpoint, tables.newest_rows(*KEYS, MEMBER))
    rankings = tables.ChangeLog(spark, f"{out}/ranking", checkpoint, tables.newest_rows(*KEYS))

    if past_totals.newest() is None:
        stats = delays.delay_stats(history, [*KEYS, MEMBER], MEASURE)
        past_totals.write(scores.rank_all(stats, KEYS, MEMBER, "mean_delay").withColumnRenamed("rank", "past_rank"), 0)
    past = spark.read.parquet(past_totals.newest())
    if rankings.newest() is None:
        rankings.write(past.where(F.col("past_rank") <= k).withColumn("rank", F.col("past_rank")).select(*COLUMNS), 0)

    def rank(batch: DataFrame, batch_id: int) -> None:
        added = spark.read.parquet(live_totals.write(batch, batch_id)).where(F.col("_batch") == batch_id)
        changed = added.select(*KEYS).distinct()
        both = live_totals.before(batch_id + 1).select(*TOTALS).unionByName(past.select(*TOTALS)).join(changed, KEYS, "left_semi")
        best = delays.best_members(delays.merge_delay_stats(both, [*KEYS, MEMBER]), KEYS, MEMBER, "mean", k)
        # Version 0 holds the ranking of the past.
        rankings.write(best.join(past.select(*KEYS, MEMBER, "past_rank"), [*KEYS, MEMBER], "left").select(*COLUMNS), batch_id + 1)

    flights = flights_stream(read_feed_stream(spark, source, fmt, options, max_files))
    jobs.run_batches(delays.delay_stats(flights, [*KEYS, MEMBER], MEASURE), checkpoint, "update", rank, trigger, timeout,
                     idle_seconds, partitions)
    return rankings.read(RANKING).select(*COLUMNS)
