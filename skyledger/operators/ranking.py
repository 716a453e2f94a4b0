"""Top-k, per-group top-k and distributed rank with running totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` (a total order), numbered from 1.

    ``orderBy().limit()`` plans as a two-phase TakeOrderedAndProject: each task
    keeps its own best k and one task merges them, so at most k rows per task
    ever reach the final step.  Numbering then runs over those k rows only.
    """
    best = df.orderBy(*order).limit(k)
    numbered = best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order``; short groups stay short.

    A ``row_number() <= k`` filter lets Spark insert a WindowGroupLimit before
    and after the shuffle, so each group ships at most k rows per task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
              .where(F.col(rank_col) <= k))


def rank_with_running_total(df: DataFrame, order: Sequence[Column], value: str,
                            rank_col: str = "rank", running_col: str = "running_total",
                            total_col: str = "grand_total",
                            partitions: int | None = None) -> DataFrame:
    """Number every row by a global total ``order`` and add the running sum of ``value``.

    Rows are range-partitioned on the order key, each range is ranked locally,
    and per-range counts and sums (one row per range, a proven small size) are
    turned into offsets with a broadcast join; ``total_col`` carries the sum of
    ``value`` over all rows.  Without ``partitions`` adaptive execution sizes
    the ranges (merging neighbours keeps them in order).  No step gathers all
    rows into a single task, unlike an unpartitioned window.
    """
    ranged = (df.repartitionByRange(partitions, *order) if partitions
              else df.repartitionByRange(*order))
    ranged = ranged.withColumn("_range", F.spark_partition_id()).checkpoint()
    w = Window.partitionBy("_range").orderBy(*order)
    local = (ranged
             .withColumn("_local_rank", F.row_number().over(w))
             .withColumn("_local_sum", F.sum(value).over(
                 w.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding,
                                                      Window.unboundedFollowing)
    offsets = (ranged.groupBy("_range")
               .agg(F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_s"))
               .select("_range",
                       F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_rank_offset"),
                       F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_sum_offset"),
                       F.sum("_s").over(everything).alias(total_col)))
    return (local.join(F.broadcast(offsets), "_range")
            .withColumn(rank_col, (F.col("_rank_offset") + F.col("_local_rank")).cast("int"))
            .withColumn(running_col, F.col("_sum_offset") + F.col("_local_sum"))
            .drop("_range", "_local_rank", "_local_sum", "_rank_offset", "_sum_offset"))
