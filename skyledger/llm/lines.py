"""Removal of passages that repeat earlier text, by winnowing over line hashes.

A text is read as overlapping lines of a fixed number of words.  Of every few
neighbouring places, the one whose word has the least hash starts a line, so
equal words are cut into equal lines wherever they stand, and two documents that
share a long enough run of words share a line.  Each line is hashed once and
shuffled once.  A line that stood anywhere before is a repeat.  Repeated lines
that touch make up a passage, which then grows both ways, word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.storage import stored

EDGES = " \t\r\n"
WORD_START = r"(?<=[ \t\r\n])(?=[^ \t\r\n])"
#: A written line ends at a line break or at punctuation before a space, since a
#: copied passage often starts in the middle of one.
LINE_END = r"\n|[.,;:!?] "


def _word_hashes(docs: DataFrame, *others: str) -> DataFrame:
    """``(doc, words)`` and the columns ``others``: the hash of every word of a document, without the space
    around it.  White space before the first word counts as a word."""
    texts = docs.where("doc_id is not null").select(
        F.col("doc_id").alias("doc"), *others,
        F.split(F.rtrim(F.coalesce("text", F.lit("")), F.lit(EDGES)), f"[{EDGES}]+").alias("words"))
    return texts.select("doc", *others, F.transform("words", lambda w: F.hash(w)).alias("words"))


def line_hashes(docs: DataFrame, line_words: int, window: int) -> DataFrame:
    """``(hash, doc, at)``: the lines of ``line_words`` words that start where a
    word has the least hash of ``window`` neighbouring places, the first on ties."""
    marked = _word_hashes(docs).where(F.size("words") >= line_words).select("doc", "words", F.slice(
        F.transform("words", lambda w, i: F.shiftleft(w.cast("long"), 32) + i),
        1, F.size("words") - (line_words - 1)).alias("least"))
    # Place and hash in one number: the least number of a window names its place.
    # Windows grow by doubling.  A text with fewer places than a window is one.
    width = 1
    while width < window:
        step = min(width, window - width)
        marked = marked.withColumn("least", F.zip_with("least", F.slice("least", step + 1, F.size("least")), lambda a, b: F.least(a, b)))
        width += step
    starts = marked.select("doc", "words", F.transform(
        F.array_distinct(F.slice("least", 1, F.greatest(F.lit(1), F.size("least") - (window - 1)))),
        lambda x: x.bitwiseAND(F.lit(0xFFFFFFFF)).cast("int")).alias("starts"))
    return starts.select("doc", F.inline(F.transform("starts", lambda at: F.struct(
        F.xxhash64(*[F.get("words", at + k) for k in range(line_words)]).alias("hash"), at.alias("at"))))
    ).select("hash", "doc", "at")


def repeated_lines(lines: DataFrame) -> DataFrame:
    """The lines that stood anywhere before, with the place ``(other, other_at)``
    where each stood first."""
    order = Window.partitionBy("hash").orderBy("doc", "at")
    return (lines.withColumn("other", F.first("doc").over(order)).withColumn("other_at", F.first("at").over(order))
            .where("doc <> other or at <> other_at").drop("hash"))


def passages(repeats: DataFrame, line_words: int) -> DataFrame:
    """``(doc, start, end, edges)``: runs of repeated lines that touch, ``end``
    excluded.  An edge ``(at, forward, other, other_at)`` names the place where
    the text before the run's first line, or after its last, stood first."""
    order = Window.partitionBy("doc").orderBy("at")
    parts = (repeats.withColumn("new", F.coalesce(F.col("at") - F.lag("at").over(order) > line_words, F.lit(True)))
             .withColumn("part", F.count_if("new").over(order)))
    line = F.struct("at", "other", "other_at")
    runs = parts.groupBy("doc", "part").agg(F.min(line).alias("first"), F.max(line).alias("last"))
    end = F.col("last.at") + line_words
    return runs.select("doc", F.col("first.at").alias("start"), end.alias("end"), F.array(
        F.struct(F.col("first.at").alias("at"), F.lit(False).alias("forward"), "first.other", "first.other_at"),
        F.struct(end.alias("at"), F.lit(True).alias("forward"), "last.other",
                 (F.col("last.other_at") + line_words).alias("other_at"))).alias("edges"))


def _next_words(docs: DataFrame, places: DataFrame, reach: int) -> DataFrame:
    """``(doc, at, forward, next)`` for every distinct place: the hashes of
    ``reach`` words from there on, or before it, nearest first."""
    wanted = places.distinct().groupBy("doc").agg(F.collect_list(F.struct("at", "forward")).alias("places"))
    found = _word_hashes(docs.join(wanted.withColumnRenamed("doc", "doc_id"), "doc_id"), "places")
    return found.select("doc", F.inline(F.transform("places", lambda p: F.struct(
        p["at"].alias("at"), p["forward"].alias("forward"), F.transform(
            F.sequence(F.lit(0), F.lit(reach - 1)),
            lambda k: F.get("words", F.when(p["forward"], p["at"] + k).otherwise(p["at"] - 1 - k))).alias("next"))))
    ).dropDuplicates(["doc", "at", "forward"])


def grown(docs: DataFrame, runs: DataFrame, min_words: int, reach: int) -> DataFrame:
    """``(doc, start, end)``: the runs, the equal words next to them, and what
    else repeats ``min_words`` words within ``reach`` of them, past a changed word."""
    edges = runs.select("doc", F.inline("edges"))
    places = edges.select("doc", "at", "forward").unionByName(
        edges.select(F.col("other").alias("doc"), F.col("other_at").alias("at"), "forward"))
    words = stored(_next_words(docs, places, reach), "words-around")
    there = words.select(F.col("doc").alias("other"), F.col("at").alias("other_at"), "forward", F.col("next").alias("there"))
    differs = F.filter(F.sequence(F.lit(0), F.lit(reach)), lambda k: F.coalesce(
        F.get("next", k) != F.get("there", k), F.lit(True)))
    compared = edges.join(words, ["doc", "at", "forward"]).join(there, ["other", "other_at", "forward"]).select(
        "doc", "at", "forward", differs.alias("breaks"))
    equal = F.filter(F.transform("breaks", lambda b, j: F.struct(
        F.when(j > 0, F.get("breaks", j - 1) + 1).otherwise(0).alias("start"), b.alias("end"))),
        lambda part: ((part["start"] == 0) & (part["end"] > 0)) | (part["end"] - part["start"] >= min_words))
    found = compared.select("doc", F.inline(F.transform(equal, lambda part: F.when(
        F.col("forward"), F.struct((F.col("at") + part["start"]).alias("start"), (F.col("at") + part["end"]).alias("end")))
        .otherwise(F.struct((F.col("at") - part["end"]).alias("start"), (F.col("at") - part["start"]).alias("end"))))))
    return runs.select("doc", "start", "end").unionByName(found)


def _joined_runs(runs: DataFrame, min_words: int) -> DataFrame:
    """``(_doc, _runs)``: the runs of a document in order, those that touch made
    one, and then those of at least ``min_words`` words."""
    order = Window.partitionBy("doc").orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    parts = runs.withColumn("new", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
    joined = (parts.withColumn("part", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
              .groupBy("doc", "part").agg(F.min("start").alias("start"), F.max("end").alias("end"))
              .where(F.col("end") - F.col("start") >= min_words))
    return joined.groupBy(F.col("doc").alias("_doc")).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("_runs"))


def _edge(at: Column, forward: bool, whole_line_words: int) -> Column:
    """Where to cut ``_words`` for a passage that starts (``forward``) or ends at
    ``at``: there, or at the end or start of a short written line around it."""
    def line_starts(i: Column) -> Column:
        return (i <= 0) | (i >= F.size("_words")) | F.get("_words", i - 1).rlike(LINE_END)

    reach = F.lit(whole_line_words)
    start = F.array_max(F.filter(F.sequence(F.greatest(F.lit(0), at - reach), at), line_starts))
    end = F.array_min(F.filter(F.sequence(at, F.least(F.size("_words"), at + reach)), line_starts))
    return F.when(end - start <= reach, end if forward else start).otherwise(at)


def remove_repeats(docs: DataFrame, min_words: int = 25, line_words: int = 16, window: int = 16,
                   whole_line_words: int = 15) -> DataFrame:
    """``docs`` without the passages that repeat an earlier one.

    Takes ``doc_id`` and ``text`` and returns every row and column, with
    ``text`` shortened and ``n_removed`` lines, whole or in part, counted.  The
    document with the least id keeps a passage; so does the first place within a
    text.  Passages of under ``min_words`` words stay; parts of a passage may come
    from different earlier texts.  Every run of ``line_words + window - 1`` words
    is found, most shorter ones too.  A written line of up to
    ``whole_line_words`` words that a passage covers in part stays whole.  A copy
    of a whole document keeps its row, with an empty text.  Null and empty texts
    and rows without an id stay as they are; repeated rows are one document.
    """
    if window > line_words:
        raise ValueError("lines of line_words words must reach the next one, at most window words on")
    texts = docs.select("doc_id", "text")
    repeats = stored(repeated_lines(line_hashes(texts, line_words, window)), "repeated-lines")
    runs = stored(passages(repeats, line_words), "passages")
    dropped = _joined_runs(grown(texts, runs, min_words, reach=2 * min_words), min_words)
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("text", "n_removed")]
    joined = docs.join(dropped, F.col("doc_id") == F.col("_doc"), "left")
    split = joined.select(*others, "text", "_runs", F.when(F.col("_runs").isNotNull(), F.split("text", WORD_START)).alias("_words"))
    cut = split.select(*others, "text", "_words", F.transform("_runs", lambda run: F.struct(
        _edge(run["start"], True, whole_line_words).alias("start"),
        _edge(run["end"], False, whole_line_words).alias("end"))).alias("_runs"))

    def part(start: Column, end: Column) -> Column:
        return F.array_join(F.slice("_words", start + 1, F.greatest(F.lit(0), end - start)), "")

    kept = F.concat(
        F.array_join(F.transform("_runs", lambda run, j: part(
            F.when(j > 0, F.get("_runs", j - 1)["end"]).otherwise(0), run["start"])), ""),
        part(F.element_at("_runs", -1)["end"], F.size("_words")))
    removed = F.aggregate("_runs", F.lit(0), lambda n, run: n + F.when(run["end"] > run["start"], F.size(
        F.split(F.btrim(part(run["start"], run["end"]), F.lit(EDGES)), f"(?<={LINE_END})"))).otherwise(0))
    return cut.select(*others, F.when(F.col("_runs").isNull(), F.col("text")).otherwise(kept).alias("text"),
                      F.coalesce(removed, F.lit(0)).alias("n_removed"))\
        .select(*docs.columns, *[c for c in ["n_removed"] if c not in docs.columns])
