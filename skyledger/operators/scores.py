"""Packed score lists, display summaries, score tables and best-k lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.text import PLAIN_DECIMAL, hundredths_text

# Dialects of packed score lines and the separator between their items.
DIALECT_SEPARATORS = {
    "carrier_by_airport": ",",
    "destination_by_airport": " ",
    "carrier_by_route": ",",
}
ROUTE_ARROW = "->"


def route_key(origin: str | Column = "origin", dest: str | Column = "dest") -> Column:
    o = F.col(origin) if isinstance(origin, str) else origin
    d = F.col(dest) if isinstance(dest, str) else dest
    return F.concat(o, F.lit(ROUTE_ARROW), d)


def pack_scores(stats: DataFrame, keys: Sequence[str], member: str, score: str = "total_delay",
                separator: str = ",", trailing: bool = False) -> DataFrame:
    """One ``key<TAB>member_score...`` line per key, members in code order.

    ``keys`` of two columns form a route key ``origin->dest``.  Each item is
    ``member_score`` with the score as an integer; with ``trailing`` every item
    is followed by the separator.
    """
    key_text = F.col(keys[0]) if len(keys) == 1 else route_key(keys[0], keys[1])
    item = F.concat(F.col(member), F.lit("_"), F.col(score).cast("long").cast("string"))
    grouped = (stats.groupBy(*keys)
               .agg(F.array_sort(F.collect_list(F.struct(F.col(member).alias("m"),
                                                           item.alias("i")))).alias("_items")))
    items = F.transform("_items", lambda x: x["i"])
    body = (F.concat(F.array_join(items, separator), F.lit(separator)) if trailing
            else F.array_join(items, separator))
    return grouped.select(*keys, F.concat(key_text, F.lit("\t"), body).alias("line"))


def ranking_summary(ranked: DataFrame, key: str, member: str, out: str) -> DataFrame:
    """Per key, ``member=value`` items in rank order, joined by single spaces.

    value is total_delay / flights rounded half away from zero to hundredths,
    written with two decimals.  Each key holds at most k ranked rows.
    """
    item = F.concat(F.col(member), F.lit("="), hundredths_text(F.col("total_delay"),
                                                               F.col("flights")))
    grouped = ranked.groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct(F.col("rank").alias("r"),
                                             item.alias("i")))).alias("_items"))
    return grouped.select(key, F.array_join(F.transform("_items", lambda x: x["i"]), " ")
                          .alias(out))


def read_packed_scores(lines: DataFrame) -> DataFrame:
    """Expand packed score lines of the three dialects into one row per item.

    Input columns: line_id, dialect, line.  A line splits at its first tab into
    a trimmed key and a list; the list splits on the dialect's separator, empty
    items are dropped, and each item splits at its last underscore into member
    and a decimal score.  Route keys ``origin->dest`` also yield origin and dest.
    """
    tab = F.instr("line", "\t")
    separated = (lines
                 .where(tab > 0)
                 .select("line_id", "dialect",
                         F.trim(F.substring_index("line", "\t", 1)).alias("key"),
                         F.expr("substring(line, instr(line, '\t') + 1)").alias("_list"))
                 .where(F.col("_list") != ""))
    items = F.when(F.col("dialect") == "destination_by_airport", F.split("_list", " ", -1)) \
        .otherwise(F.split("_list", ",", -1))
    exploded = separated.select("line_id", "dialect", "key",
                                F.posexplode(items).alias("item_pos", "_item"))
    pattern = r"^(.*)_([^_]*)$"
    member = F.regexp_extract("_item", pattern, 1)
    score_text = F.regexp_extract("_item", pattern, 2)
    is_route = F.col("dialect") == "carrier_by_route"
    has_arrow = F.col("key").contains(ROUTE_ARROW)
    return (exploded
            .where((F.col("_item") != "") & F.col("_item").contains("_")
                   & score_text.rlike(PLAIN_DECIMAL))
            .select("line_id", "dialect", "key",
                    F.when(is_route & has_arrow, F.substring_index("key", ROUTE_ARROW, 1))
                     .otherwise(F.col("key")).alias("origin"),
                    F.when(is_route & has_arrow,
                           F.expr("substring(key, instr(key, '->') + 2)")).alias("dest"),
                    member.alias("member"),
                    score_text.cast("double").alias("score"),
                    "item_pos"))


def latest_scores(items: DataFrame) -> DataFrame:
    """One row per (dialect, key, member): the greatest line_id wins, then the
    last item on that line; members ranked per (dialect, key) by score, then member.

    ``max_by`` aggregates partially before the shuffle, so a reloaded key costs
    one row per task, not one per reload.
    """
    latest = (items.groupBy("dialect", "key", "member")
              .agg(F.max_by("score", F.struct("line_id", "item_pos")).alias("score")))
    return _ranked(latest)


def _ranked(table: DataFrame) -> DataFrame:
    w = Window.partitionBy("dialect", "key").orderBy(F.col("score").asc(), F.col("member").asc())
    return table.withColumn("rank", F.row_number().over(w).cast("int")) \
        .select("dialect", "key", "member", "score", "rank")


def merge_scores(stored: DataFrame, newer: DataFrame) -> DataFrame:
    """``newer`` with the members that only ``stored`` has of the same keys, ranked anew."""
    names = ["dialect", "key", "member"]
    others = (stored.join(newer.select("dialect", "key").distinct(), ["dialect", "key"], "left_semi")
              .join(newer.select(*names), names, "left_anti"))
    return _ranked(newer.select(*names, "score").unionByName(others.select(*names, "score")))


def rank_all(stats: DataFrame, keys: Sequence[str], member: str, score: str) -> DataFrame:
    """Number every member of each key by score ascending, then member."""
    w = Window.partitionBy(*keys).orderBy(F.col(score).asc(), F.col(member).asc())
    return stats.withColumn("rank", F.row_number().over(w).cast("int"))


def lookup_key(lookups: DataFrame) -> Column:
    """The score-table key a lookup names: the airport, or origin->dest for routes."""
    return F.when(F.col("target") == "carrier_by_route", route_key("origin", "dest")) \
        .otherwise(F.col("origin"))


def answer_lookups(lookups: DataFrame, table: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Best-k rows of ``table`` (dialect, key, member, rank, ...) for each lookup.

    An equi-join on (target, key) followed by ``rank <= k``; lookups without a
    match give no rows.
    """
    wanted = lookups.select("lookup_id", "target", "k", lookup_key(lookups).alias("_key"))
    joined = wanted.join(table, (wanted["target"] == table["dialect"])
                         & (wanted["_key"] == table["key"]), "inner")
    return (joined.where(F.col("rank") <= F.col("k"))
            .select("lookup_id", "rank", "member", *extra))
