"""Queries that cross a storage boundary: feed parsing and validation, text
exports and round trips, packed score files and published lookup tables.

Each takes ``(spark, base)``: it reads the Parquet tables under ``base`` and
writes its own outputs to a fresh folder under the shared folder named by
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.config import new_work_dir, read_table
from skyledger.operators import delays, scores, summaries, traffic
from skyledger.operators.ranking import rank_with_running_total
from skyledger.plans import batch
from skyledger.schema import PARSED_FLIGHT_SCHEMA
from skyledger.sources import feed, messages, tables, text


# --- the message feed -------------------------------------------------------------

def parse_flight_lines(spark: SparkSession, base: str) -> DataFrame:
    """Typed flights from the feed, written as a Parquet table and read back."""
    out = new_work_dir(spark, "parsed_flights")
    feed.parse_flight_lines(read_table(spark, base, "flight_feed")).write.parquet(out)
    return spark.read.schema(PARSED_FLIGHT_SCHEMA).parquet(out)


def validate_feed(spark: SparkSession, feed_df: DataFrame, out: str) -> DataFrame:
    """Split a feed into typed flights (``out/flights``), rejected lines with a
    reason (``out/quarantine``) and the count per reason (``out/reasons``), which
    is returned."""
    feed.parse_flight_lines(feed_df).write.mode("overwrite").parquet(f"{out}/flights")
    feed.quarantine(feed_df).write.mode("overwrite").parquet(f"{out}/quarantine")
    (spark.read.parquet(f"{out}/quarantine").groupBy("reason").count()
     .write.mode("overwrite").parquet(f"{out}/reasons"))
    return spark.read.parquet(f"{out}/reasons")


def quarantine_bad_lines(spark: SparkSession, base: str) -> DataFrame:
    out = new_work_dir(spark, "feed_validation")
    validate_feed(spark, read_table(spark, base, "flight_feed"), out)
    return spark.read.parquet(f"{out}/quarantine").select("msg_offset", "value", "reason")


def parse_flight_csv(spark: SparkSession, base: str) -> DataFrame:
    return feed.parse_flight_csv(read_table(spark, base, "flight_feed"))


def flight_feed_publish(spark: SparkSession, base: str) -> DataFrame:
    """One message per flight sent to a text folder, read back as (key, value)."""
    out = new_work_dir(spark, "flight_topic")
    messages.publish_messages(messages.flight_messages(batch.flights(spark, base)), out)
    return text.read_text_lines(spark, out).select(F.lit(None).cast("string").alias("key"),
                                                   "value")


# --- text exports -------------------------------------------------------------------

def airport_counts_text_round_trip(spark: SparkSession, base: str) -> DataFrame:
    out = new_work_dir(spark, "airport_counts")
    text.write_key_values(batch.airport_traffic(spark, base), "airport", "movements", out)
    return text.read_key_values(spark, out, "airport", "movements", "bigint")


def _read_packed_back(spark: SparkSession, path: str, route: bool) -> DataFrame:
    lines = text.read_text_lines(spark, path).withColumnRenamed("value", "line")
    key = F.substring_index("line", "\t", 1)
    if route:
        return lines.select(F.substring_index(key, "->", 1).alias("origin"),
                            F.expr("substring(substring_index(line, '\t', 1), "
                                   "instr(line, '->') + 2)").alias("dest"), "line")
    return lines.select(key.alias("origin"), "line")


def _packed_export(spark: SparkSession, stats: DataFrame, keys: list[str], member: str,
                   separator: str, trailing: bool, label: str) -> DataFrame:
    out = new_work_dir(spark, label)
    packed = scores.pack_scores(stats, keys, member, "total_delay", separator, trailing)
    packed.select("line").write.mode("overwrite").text(out)
    return _read_packed_back(spark, out, route=len(keys) == 2)


def packed_carrier_totals_by_airport(spark: SparkSession, base: str) -> DataFrame:
    return _packed_export(spark, batch.airport_carrier_delay(spark, base), ["origin"], "carrier",
                          ",", False, "packed_carriers_by_airport")


def packed_destination_totals_by_airport(spark: SparkSession, base: str) -> DataFrame:
    return _packed_export(spark, batch.airport_destination_delay(spark, base), ["origin"], "dest",
                          " ", False, "packed_destinations_by_airport")


def packed_carrier_totals_by_route(spark: SparkSession, base: str) -> DataFrame:
    return _packed_export(spark, batch.route_carrier_delay(spark, base), ["origin", "dest"],
                          "carrier", ",", True, "packed_carriers_by_route")


def ranking_text_lines(spark: SparkSession, base: str) -> DataFrame:
    """The per-airport carrier ranking by total delay as numbered text lines,
    origins ascending and, within one, worst first; also written as one file."""
    ranked = batch.top_carriers_by_airport_total(spark, base)
    lines = ranked.select("origin", "rank", F.concat(
        "origin", F.lit("\t"), "carrier", F.lit("_"),
        F.col("total_delay").cast("string")).alias("line"), F.lit(1).alias("_one"))
    numbered = rank_with_running_total(lines, [F.col("origin").asc(), F.col("rank").desc()],
                                       "_one", rank_col="_line_rank", running_col="line_no")
    result = numbered.select(F.col("line_no").cast("long").alias("line_no"), "line").checkpoint()
    text.write_single_text(result, [F.col("line_no")], new_work_dir(spark, "ranking_text"))
    return result


# --- score exports and lookups ---------------------------------------------------------

def read_packed_scores(spark: SparkSession, base: str) -> DataFrame:
    items = scores.read_packed_scores(read_table(spark, base, "score_exports"))
    return items.select("line_id", "dialect", "key", "origin", "dest", "member", "score")


def load_score_exports(spark: SparkSession, lines: DataFrame, out: str) -> DataFrame:
    """Load packed export lines into one table per dialect under ``out``,
    partitioned by key and sorted by score; the newest line wins per member.

    A member that is already stored gets its new score; other members of its key
    stay.  Returns the keys that the lines name, with all their members.
    """
    loaded = scores.latest_scores(scores.read_packed_scores(lines))
    stored = [spark.read.schema("member string, score double, rank int, dialect string, key string")
              .parquet(f"{out}/{dialect}").withColumn("dialect", F.lit(dialect))
              for dialect in scores.DIALECT_SEPARATORS if tables.path_exists(spark, f"{out}/{dialect}")]
    for table in stored:
        loaded = scores.merge_scores(table, loaded)
    loaded = loaded.checkpoint()
    for dialect in scores.DIALECT_SEPARATORS:
        tables.publish_partitioned(loaded.where(F.col("dialect") == dialect), f"{out}/{dialect}",
                                   ["key"], [F.col("score").asc(), F.col("member").asc()])
    return loaded


def score_export_load(spark: SparkSession, base: str) -> DataFrame:
    out = new_work_dir(spark, "score_tables")
    return load_score_exports(spark, read_table(spark, base, "score_exports"), out)


def published_score_lookups(spark: SparkSession, base: str) -> DataFrame:
    """Load the exports, then answer all lookups in one join against the loaded rows."""
    out = new_work_dir(spark, "score_tables")
    loaded = load_score_exports(spark, read_table(spark, base, "score_exports"), out)
    return scores.answer_lookups(read_table(spark, base, "score_lookups"), loaded, ["score"])


# The three score tables: key columns, ranked member and delay measure.
SCORE_TABLES = {
    "carrier_by_airport": (["origin"], "carrier", "dep_delay"),
    "destination_by_airport": (["origin"], "dest", "dep_delay"),
    "carrier_by_route": (["origin", "dest"], "carrier", "arr_delay"),
}


def delay_scores(flights: DataFrame) -> dict[str, DataFrame]:
    """Delay statistics per key and member of each score table.  The flights are read
    once; each table sums up partial results per route and carrier."""
    return merged_scores(delays.delay_partials(flights, ["origin", "dest", "carrier"], ["dep_delay", "arr_delay"]).checkpoint())


def merged_scores(partials: DataFrame) -> dict[str, DataFrame]:
    """The same from ``delay_partials`` per route and carrier, of any number of loads."""
    return {target: delays.merge_delay_stats(partials.where(F.col(f"{measure}_flights") > 0).select(
        "origin", "dest", "carrier", F.col(f"{measure}_flights").alias("flights"),
        F.col(f"{measure}_total").alias("total_delay")), [*keys, member])
        for target, (keys, member, measure) in SCORE_TABLES.items()}


def table_key(keys: list[str]):
    return F.col("origin") if len(keys) == 1 else scores.route_key("origin", "dest")


def publish_delay_scores(spark: SparkSession, flights: DataFrame, out: str) -> DataFrame:
    """Publish the three mean-delay score tables, every member ranked per key,
    partitioned by key (the airport, or ``origin->dest`` for routes); returns
    the published rows (dialect, key, member, flights, mean_delay, rank)."""
    parts = []
    for target, stats in delay_scores(flights).items():
        keys, member, _ = SCORE_TABLES[target]
        ranked = scores.rank_all(stats, keys, member, "mean_delay")
        parts.append(ranked.select(F.lit(target).alias("dialect"), table_key(keys).alias("key"),
                                   F.col(member).alias("member"), "flights", "mean_delay",
                                   "rank"))
    table = parts[0].unionByName(parts[1]).unionByName(parts[2]).checkpoint()
    for target in SCORE_TABLES:
        tables.publish_partitioned(table.where(F.col("dialect") == target), f"{out}/{target}",
                                   ["key"], [F.col("mean_delay").asc(), F.col("member").asc()])
    return table


def reconcile_scores(lines: DataFrame, flights: DataFrame) -> DataFrame:
    """Scores of packed export lines beside those computed from the flights.

    A whole exported number is compared with the total delay, another with the mean;
    they are the same within a millionth, as exports hold about seven digits.
    """
    exported = scores.latest_scores(scores.read_packed_scores(lines)).select(
        "dialect", "key", "member", F.col("score").alias("exported"))
    parts = [stats.select(F.lit(target).alias("dialect"), table_key(SCORE_TABLES[target][0]).alias("key"),
                          F.col(SCORE_TABLES[target][1]).alias("member"), "total_delay", "mean_delay")
             for target, stats in delay_scores(flights).items()]
    known = parts[0].unionByName(parts[1]).unionByName(parts[2])
    score = F.col("exported")
    computed = F.when(score.isNull() | (score == F.floor(score)), F.col("total_delay").cast("double")).otherwise(F.col("mean_delay"))
    both = exported.join(known, ["dialect", "key", "member"], "full_outer").select(
        "dialect", "key", "member", "exported", computed.alias("computed"))
    return both.withColumn("outcome", F.when(F.col("computed").isNull(), "only exported").when(score.isNull(), "only computed")
                           .when(F.abs(score - F.col("computed")) <= F.abs("computed") * 1e-6, "same").otherwise("different"))


def score_exports_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    return reconcile_scores(read_table(spark, base, "score_exports"), batch.flights(spark, base))


def score_lookups_on_ontime(spark: SparkSession, base: str) -> DataFrame:
    """Publish the three score tables, then answer all best-k lookups in one join
    against the same ranked rows."""
    out = new_work_dir(spark, "delay_scores")
    table = publish_delay_scores(spark, batch.flights(spark, base), out)
    return scores.answer_lookups(read_table(spark, base, "score_lookups"), table,
                                 ["flights", "mean_delay"])


def airport_rolling_year(spark: SparkSession, base: str) -> DataFrame:
    """Store a summary per airport and month, then answer each month's last twelve
    months from the stored summaries."""
    path = new_work_dir(spark, "monthly_summaries")
    summaries.store_months(batch.flights(spark, base), path)
    return summaries.rolling_months(summaries.stored_months(spark, path))


def upsert_airport_traffic(spark: SparkSession, base: str) -> DataFrame:
    """Write 2007 counts as snapshot 1 and the upsert of 2008 counts as
    snapshot 2, reading only snapshot 1 while writing snapshot 2."""
    flights = batch.flights(spark, base)
    root = new_work_dir(spark, "airport_counts_snapshots")
    old = traffic.airport_traffic(flights.where(F.col("year") == 2007))
    tables.write_snapshot(old, root, 1)
    new = traffic.airport_traffic(flights.where(F.col("year") == 2008))
    current = spark.read.parquet(tables.latest_snapshot(spark, root, before=2))
    tables.write_snapshot(traffic.upsert_by_key(current, new, ["airport"]), root, 2)
    return spark.read.parquet(tables.latest_snapshot(spark, root))
