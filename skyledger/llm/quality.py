"""Quality rules whose cutoffs are chosen to keep good documents.

Each rule has a measure and a level that it tolerates.  What counts is how far a
document exceeds a level at most, over all rules; it is rejected if that lies
above a cutoff.  A labelled holdout sets the cutoffs, one per stratum: the
strictest for which an exact binomial bound shows that at most a given share of
good documents is rejected.  The allowed error is divided over the strata, so
all bounds hold together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"
WINDOW = 5
#: Each rule's measure in thousandths, and a level that it always tolerates.
RULES = {
    "symbols": ("1000 * n_symbols div nullif(n_words, 0)", 100),
    "repeated_words": ("1000 * n_repeat_words div nullif(n_words, 0)", 100),
    "repeated_lines": ("1000 * n_dup_lines div nullif(n_lines, 0)", 100),
    "capitals": ("1000 * n_capitals div nullif(word_chars, 0)", 300),
    "word_length": ("1000 * word_chars div nullif(n_words, 0)", 8000),
}
#: The greatest measure as a multiple of its tolerated level; 1 if all are tolerated.
EXCESS = f"greatest(1D, {', '.join(f'({measure}) / {tolerated}D' for measure, tolerated in RULES.values())})"


def measures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``stratum`` and the counts that the rules use, for whole texts.

    A null text counts as empty.  ``n_repeat_words`` is the number of words
    covered by five-word windows that occur twice or more in the text; windows
    are looked at one by one only in texts where two of them are equal.
    """
    words = docs.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("stratum"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).select("*", F.array_remove(F.split("text", GAP), "").alias("words"),
             F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD)).alias("lines"))
    counted = words.select(
        "doc_id", "stratum", "words",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count("text", F.lit("[A-Z]")).cast("long").alias("n_capitals"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("words") >= WINDOW, F.transform(
            F.sequence(F.lit(0), F.size("words") - WINDOW),
            lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(WINDOW)]))).alias("windows"))
    kept = [c for c in counted.columns if c not in ("words", "windows")]
    # Equal windows are neighbours once sorted; their places, in order, show
    # how many new words each one covers.
    by_hash = counted.select(*kept, F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    ).alias("w"))
    places = by_hash.select(*kept, F.sort_array(F.transform(
        F.filter("w", lambda x, j: (x["h"] == F.get("w", j - 1)["h"]) | (x["h"] == F.get("w", j + 1)["h"])
                 | F.lit(False)),
        lambda x: x["i"])).alias("at"))
    covered = F.aggregate("at", F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
                          lambda a, i: F.struct((a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n"),
                                                i.alias("last")))["n"]
    return places.select(*kept, F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def _log_factorial(x: Column) -> Column:
    """ln(x!) by Stirling's series, moved up by eight so that it is exact to 1e-12."""
    z = x + F.lit(9.0)
    series = (z - 0.5) * F.log(z) - z + F.lit(0.9189385332046727) + 1 / (12 * z) - 1 / (360 * z * z * z)
    return series - F.log(reduce(lambda a, k: a * (x + F.lit(float(k))), range(2, 9), x + F.lit(1.0)))


def allowed_rejections(n: Column, share: float, error: Column) -> Column:
    """The greatest k for which k rejections among n good documents show, with
    at most ``error`` chance of being wrong, that the true rejected share is
    below ``share``; -1 if n is too small to show it for any k."""
    def chance(k: Column) -> Column:
        return F.exp(_log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)
                     + k * F.log(F.lit(share)) + (n - k) * F.log(F.lit(1 - share)))

    start = F.struct(F.lit(0.0).alias("sum"), F.lit(-1).cast("long").alias("k"))
    return F.aggregate(
        F.sequence(F.lit(0).cast("long"), F.ceil(n * share).cast("long")), start,
        lambda a, k: F.struct((a["sum"] + chance(k)).alias("sum"),
                              F.when(a["sum"] + chance(k) <= error, k).otherwise(a["k"]).alias("k")))["k"]


def cutoffs(good: DataFrame, max_false_rejection: float, error: float) -> DataFrame:
    """``(stratum, cutoff)`` from good documents with their measures.

    A stratum with too few good documents to bound its error has no row.  Levels
    are counted before they are ordered, so a large stratum costs one row per
    level.
    """
    levels = good.select("stratum", F.expr(EXCESS).alias("level")).groupBy("stratum", "level").count()
    size = levels.groupBy("stratum").agg(F.sum("count").alias("n"))
    strata = size.agg(F.count("*").alias("strata"))
    allowed = size.join(F.broadcast(strata)).select(
        "stratum", allowed_rejections(F.col("n"), max_false_rejection, error / F.col("strata")).alias("allowed"))
    above = levels.withColumn("above", F.expr(
        "sum(count) over (partition by stratum order by level desc) - count"))
    return (above.join(allowed, "stratum").where("above <= allowed")
            .groupBy("stratum").agg(F.min("level").alias("cutoff")))


def quality_verdicts(docs: DataFrame, labels: DataFrame, max_false_rejection: float = 0.05,
                     error: float = 0.05) -> DataFrame:
    """Judge every document by the base rules and the bounded cutoffs.

    Takes ``doc_id``, ``text``, ``lang`` (the stratum; null is a stratum of its
    own) and labels ``doc_id, quality`` (1: good; other labels are not used).
    Returns one row per input row: the counts of ``measures``, ``base_failed``
    (under ten words, or over a fifth of them repeated), ``kept`` and
    ``has_cutoff``: false where a stratum has too few labels, so that only the
    base rules apply.
    """
    judged = stored(measures(docs).withColumn("base_failed", F.expr(
        "n_words < 10 or 100 * n_repeat_words > 20 * n_words")), "measures")
    good = judged.where("not base_failed").join(
        labels.where("quality = 1").select("doc_id").distinct(), "doc_id", "left_semi")
    limits = cutoffs(good, max_false_rejection, error)
    return judged.join(F.broadcast(limits), "stratum", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~F.coalesce(F.expr(EXCESS) > F.col("cutoff"), F.lit(False))).alias("kept"),
        F.col("cutoff").isNotNull().alias("has_cutoff"))
