"""Airport traffic: movements per airport, the busiest airports and their distribution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.flights import operated
from skyledger.operators.ranking import rank_with_running_total, top_k, top_k_per_group

def traffic_order():
    """Most movements first; the greater airport code wins a tie."""
    return [F.col("movements").desc(), F.col("airport").desc()]


def airport_movements(flights: DataFrame) -> DataFrame:
    """Two rows per operated flight: its origin as a departure, its destination as an arrival."""
    return (flights.where(operated())
            .select(F.inline(F.array(
                F.struct(F.col("origin").alias("airport"), F.lit("departure").alias("role")),
                F.struct(F.col("dest").alias("airport"), F.lit("arrival").alias("role"))))))


def airport_traffic(flights: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Departures plus arrivals of operated flights per airport (a self-loop counts twice).

    One scan emits both ends of each flight and a partial aggregate combines
    them before the shuffle, so even a hub holding a third of all rows sends
    one row per task, not its flights.
    """
    ends = (flights.where(operated())
            .select(*extra_keys, F.explode(F.array("origin", "dest")).alias("airport")))
    return ends.groupBy(*extra_keys, "airport").agg(F.count(F.lit(1)).alias("movements"))


def top_airports(traffic: DataFrame, k: int = 10) -> DataFrame:
    """The k airports with the most movements; the greater code wins a tie."""
    return top_k(traffic, traffic_order(), k).select("rank", "airport", "movements")


def yearly_top_airports(flights: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest airports of each year."""
    traffic = airport_traffic(flights, extra_keys=("year",))
    return (top_k_per_group(traffic, ["year"], traffic_order(), k)
            .select("year", "rank", "airport", "movements"))


def popularity_distribution(traffic: DataFrame) -> DataFrame:
    """Rank-frequency table of all airports with share and running share."""
    ranked = rank_with_running_total(traffic, traffic_order(), "movements",
                                     running_col="_running", total_col="_all")
    return (ranked.select("rank", "airport", "movements",
                    (F.col("movements") / F.col("_all")).alias("share"),
                    (F.col("_running") / F.col("_all")).alias("cumulative_share")))


def upsert_by_key(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``new``, plus rows of ``old`` whose key ``new`` does not hold."""
    return old.join(new.select(*keys), keys, "left_anti").unionByName(new)


def popularity_fit(counts: DataFrame) -> DataFrame:
    """Whether the movements of all airports follow a power law or a log-normal
    distribution: both fitted by greatest likelihood, the likelier one first.

    One row per model with its own parameters.  Equal counts everywhere fit
    neither, so parameters, likelihood and rank are null; no airports, no rows.
    """
    x = F.ln("movements")
    sums = counts.agg(F.count("movements").alias("airports"), F.min("movements").alias("least"), F.max("movements").alias("most"),
                      F.sum(x).alias("logs"), F.mean(x).alias("log_mean"), F.stddev_pop(x).alias("log_stddev")).where("airports > 0")
    n, spread = F.col("airports"), F.col("logs") - F.col("airports") * F.ln("least")
    varied = sums.where("least < most").withColumn("exponent", 1 + n / spread)
    power_law = n * F.ln((F.col("exponent") - 1) / F.col("least")) - F.col("exponent") * spread
    log_normal = -F.col("logs") - n * (F.ln("log_stddev") + F.ln(2 * F.pi()) / 2 + F.lit(0.5))
    no_number = F.lit(None).cast("double")
    fitted = varied.select("airports", F.inline(F.array(
        F.struct(F.lit("power_law").alias("model"), "exponent", no_number.alias("log_mean"), no_number.alias("log_stddev"),
                 power_law.alias("log_likelihood")),
        F.struct(F.lit("log_normal").alias("model"), no_number.alias("exponent"), "log_mean", "log_stddev",
                 log_normal.alias("log_likelihood")))))
    ranked = top_k(fitted, [F.col("log_likelihood").desc(), F.col("model")], 2)
    equal = sums.where("least = most").select("airports", F.explode(F.array(F.lit("power_law"), F.lit("log_normal"))).alias("model"))
    return (ranked.unionByName(equal, allowMissingColumns=True)
            .select("model", "rank", "airports", "exponent", "log_mean", "log_stddev", "log_likelihood"))
