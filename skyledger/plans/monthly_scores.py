"""The three score tables, kept current as monthly flight files arrive or are corrected.

    python -m skyledger.plans.monthly_scores --input 2008-03.csv --store-format orc --store-option path=SCORES

The store is a log in any format that Spark can append to and read; it needs neither
folders nor transactions.  A load appends the delay totals of its months per route and
carrier, and then one closing row a month.  Of each month, readers take the last load
that was closed.  So a load that broke off has no effect and is simply repeated, and
a corrected month takes the place of all that it held before.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.config import build_session
from skyledger.operators import delays, scores
from skyledger.plans.exports import SCORE_TABLES, merged_scores, table_key
from skyledger.sources import feed

MEASURES = ["dep_delay", "arr_delay"]
LOG = ("year int, month int, origin string, dest string, carrier string, dep_delay_flights long, dep_delay_total long, "
       "arr_delay_flights long, arr_delay_total long, load long")


class MonthlyScores:
    """The score tables in the store that ``fmt`` and ``options`` name.  One load runs
    at a time; lookups may run beside it."""

    def __init__(self, spark: SparkSession, fmt: str = "parquet", options: dict[str, str] | None = None):
        self.spark, self.fmt, self.options = spark, fmt, options or {}

    def _append(self, rows: DataFrame, mode: str = "append") -> None:
        columns = [field.split()[0] for field in LOG.split(", ")]
        rows.select(*columns).write.format(self.fmt).options(**self.options).mode(mode).save()

    def _log(self) -> DataFrame:
        return self.spark.read.schema(LOG).format(self.fmt).options(**self.options).load()

    def load(self, flights: DataFrame) -> None:
        """Take in a file of flights, which replaces every month that it holds."""
        self._append(self.spark.createDataFrame([], LOG), mode="ignore")
        number = F.lit((self._log().agg(F.max("load")).first()[0] or 0) + 1).cast("long")
        totals = delays.delay_partials(flights, ["year", "month", "origin", "dest", "carrier"], MEASURES)
        self._append(totals.withColumn("load", number))
        closing = flights.select("year", "month").distinct().withColumn("load", number)
        self._append(self.spark.createDataFrame([], LOG).unionByName(closing, allowMissingColumns=True))

    def _totals(self) -> DataFrame:
        """The totals of the last closed load of each month."""
        log = self._log()
        closed = log.where("origin is null").groupBy("year", "month").agg(F.max("load").alias("load"))
        return log.where("origin is not null").join(closed, ["year", "month", "load"], "left_semi")

    def _tables(self, totals: DataFrame) -> DataFrame:
        parts = []
        for target, stats in merged_scores(totals).items():
            keys, member, _ = SCORE_TABLES[target]
            parts.append(scores.rank_all(stats, keys, member, "mean_delay").select(
                F.lit(target).alias("target"), table_key(keys).alias("key"), F.col(member).alias("member"),
                "flights", "total_delay", "mean_delay", "rank"))
        return parts[0].unionByName(parts[1]).unionByName(parts[2])

    def tables(self) -> DataFrame:
        """Every member of every key of the three tables, ranked by mean delay."""
        return self._tables(self._totals())

    def best(self, target: str, k: int, origin: str, dest: str | None = None) -> DataFrame:
        """The ``k`` best members of an airport, or of a route.  The store is asked for
        the rows of that airport or route only."""
        rows = self._totals().where(F.col("origin") == origin)
        if dest is not None:
            rows = rows.where(F.col("dest") == dest)
        return self._tables(rows).where((F.col("target") == target) & (F.col("rank") <= k)).orderBy("rank")

    def answer(self, lookups: DataFrame) -> DataFrame:
        """Best-k rows for many lookups at once."""
        asked = self._totals().join(lookups.select("origin").distinct(), "origin", "left_semi")
        return scores.answer_lookups(lookups, self._tables(asked).withColumnRenamed("target", "dialect"), ["flights", "mean_delay"])


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m skyledger.plans.monthly_scores")
    parser.add_argument("--input", required=True, help="flight CSV files with a header line")
    parser.add_argument("--store-format", default="parquet")
    parser.add_argument("--store-option", action="append", required=True, metavar="KEY=VALUE")
    args = parser.parse_args(argv)
    spark = build_session("monthly-scores")
    store = MonthlyScores(spark, args.store_format, dict(o.split("=", 1) for o in args.store_option))
    store.load(feed.read_flights_csv(spark, args.input))
    return 0


if __name__ == "__main__":
    sys.exit(main())
